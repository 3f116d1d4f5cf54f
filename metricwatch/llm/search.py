"""Ranked search for words: the documents that fit each query best, by Block-Max MaxScore over shards.

A shard holds some thousand documents as inverted lists: for each term the documents
that have it and its impact there, in compressed blocks of 128, with the largest impact
of each block and of the whole list beside them.

Within a shard, a query takes its lists in the order of their bounds, largest first.
While the lists still to come could lift a new document over the score of the best k so
far, the next list is essential and is read in full.  The lists after that cannot add new
documents.  They only raise the candidates at hand, and only where the block that would
hold a candidate has an impact large enough to matter: the other blocks are never
decompressed.  The best k of all shards are merged in the end.  No document that belongs
to the result is lost.

Scores are integers.  An impact grows with the occurrences of the term and falls with
the length of the document, saturating like BM25; a query adds up its terms' impacts
times their weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metricwatch.llm.tables import corpus_table, run_folder, stored
from metricwatch.llm.terms import LETTERS_AND_DIGITS, split_terms

BEST = 50
BLOCK = 128
# A shard is closed at so many documents or distinct (document, term) pairs.
SHARD_DOCUMENTS = 50_000
SHARD_POSTINGS = 1_500_000
# Queries searched for in one pass over the index, and distinct terms that they may have together.
QUERIES_AT_ONCE = 10_000
QUERY_TERMS_AT_ONCE = 200_000

INDEX_SCHEMA = ("shard long, term string, n int, most int, last array<int>, most_of_block array<int>, "
                "ends array<int>, data binary")


def pack(values: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Numbers below 2**28 in groups of seven bits, lowest first, and where each number ends."""
    values = values.astype(np.uint32)
    sizes = 1 + (values >= 1 << 7).astype(int) + (values >= 1 << 14) + (values >= 1 << 21)
    ends = np.cumsum(sizes)
    out = np.zeros(int(sizes.sum()), np.uint8)
    for i in range(4):
        has = sizes > i
        more = (sizes[has] > i + 1).astype(np.uint8) << 7
        out[(ends - sizes + i)[has]] = (values[has] >> (7 * i) & 0x7F).astype(np.uint8) | more
    return out.tobytes(), ends


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    ends = np.flatnonzero(data < 0x80)
    starts = np.concatenate([[0], ends[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((data & 0x7F).astype(np.int64) << (7 * place), starts)


class Postings:
    """One term's list in a shard, opened block by block."""

    def __init__(self, row):
        self.most, self.last, self.most_of_block = int(row.most), row.last, np.asarray(row.most_of_block, np.int64)
        self.starts, self.data = np.concatenate([[0], row.ends]), np.frombuffer(row.data, np.uint8)
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.whole = None

    def read(self) -> tuple[np.ndarray, np.ndarray]:
        """All documents of the list, ascending, and their impacts."""
        if self.whole is None:
            numbers = unpack(self.data)
            self.whole = np.cumsum(numbers[::2]), numbers[1::2]
        return self.whole

    def impacts_of(self, documents: np.ndarray, needed: np.ndarray) -> np.ndarray:
        """Impacts in ``documents`` (ascending), 0 where the term is missing or the block has less than ``needed``."""
        found = np.zeros(len(documents), np.int64)
        block = np.searchsorted(self.last, documents)
        there = np.flatnonzero(block < len(self.last))
        there = there[self.most_of_block[block[there]] >= needed[there]]
        if not len(there):
            return found
        if self.whole is not None:
            return self._matched(*self.whole, documents, there, found)
        wanted = np.unique(block[there])
        if len(wanted) * 2 > len(self.last):
            return self._matched(*self.read(), documents, there, found)
        for b in wanted.tolist():
            if b not in self.opened:
                numbers = unpack(self.data[self.starts[b]:self.starts[b + 1]])
                before = self.last[b - 1] if b else 0
                self.opened[b] = before + np.cumsum(numbers[::2]), numbers[1::2]
        blocks = [self.opened[b] for b in wanted.tolist()]
        return self._matched(np.concatenate([b[0] for b in blocks]), np.concatenate([b[1] for b in blocks]),
                             documents, there, found)

    @staticmethod
    def _matched(held: np.ndarray, impacts: np.ndarray, documents: np.ndarray, there: np.ndarray, found: np.ndarray):
        at = np.minimum(np.searchsorted(held, documents[there]), len(held) - 1)
        found[there] = np.where(held[at] == documents[there], impacts[at], 0)
        return found


def best_of_shard(lists: dict[str, Postings], weights: dict[str, int], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of a shard's ``k`` best documents for one query, best first, ties by place."""
    terms = sorted(((lists[t].most * w, t, w) for t, w in weights.items() if w and t in lists), reverse=True)
    to_come = np.cumsum([bound for bound, _, _ in reversed(terms)])[::-1].tolist() + [0]
    scores, least, at = np.zeros(size, np.int64), 0, 0
    while at < len(terms) and to_come[at] >= least:  # essential lists
        documents, impacts = lists[terms[at][1]].read()
        scores[documents] += impacts * terms[at][2]
        at += 1
        if at < len(terms):
            least = max(least, _kth(scores, k))
    candidates = np.flatnonzero(scores)
    scores = scores[candidates]
    for rest, (_, term, weight) in zip(to_come[at + 1:], terms[at:]):
        # What this list must add for a candidate to stay in reach; blocks with less are passed over.
        needed = -((scores + rest - least) // weight)
        may_stay = needed <= lists[term].most
        candidates, scores, needed = candidates[may_stay], scores[may_stay], needed[may_stay]
        scores = scores + lists[term].impacts_of(candidates, needed) * weight
        least = max(least, _kth(scores, k))
    order = np.lexsort((candidates, -scores))[:k]
    return candidates[order], scores[order]


def _kth(scores: np.ndarray, k: int) -> int:
    """The k-th largest score; no document below it can be among the best k."""
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    documents = terms = 0
    for batch in batches:
        counts = [len(split_terms(t, LETTERS_AND_DIGITS)) for t in batch["text"].to_pylist()]
        documents, terms = documents + sum(map(bool, counts)), terms + sum(counts)
    yield pa.RecordBatch.from_pydict({"documents": [documents], "terms": [terms]})


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Documents with a term, and terms of all documents."""
    total = docs.select("text").mapInArrow(_sizes, "documents long, terms long").agg(F.sum("documents"), F.sum("terms"))
    return tuple(int(n or 0) for n in total.first())


class Shard:
    """Documents gathered for one shard."""

    def __init__(self):
        self.number: dict[bytes, int] = {}
        self.ids, self.lengths, self.terms, self.counts, self.postings = [], [], [], [], 0

    def add(self, doc_id: int, text: str | None) -> None:
        terms = split_terms(text, LETTERS_AND_DIGITS)
        if terms:
            counted, number = Counter(terms), self.number
            self.terms.append(np.fromiter((number.setdefault(t, len(number)) for t in counted), np.int32, len(counted)))
            self.counts.append(np.fromiter(counted.values(), np.int64, len(counted)))
            self.ids.append(doc_id)
            self.lengths.append(len(terms))
            self.postings += len(counted)

    def lists(self, shard: int, documents: int, length: int) -> Iterator[pa.RecordBatch]:
        """The documents' ids, as the list of the empty term, then the list of each term."""
        order = np.argsort(np.array(self.ids, np.int64), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        none = np.zeros(2, np.int64)
        yield _index_rows(shard, [b""], [len(order)], [0], none, none[:0], none[:0], none[:0],
                          np.array([0, 8 * len(order)]), np.array(self.ids, "<i8")[order].tobytes())

        relative = [50 + 50 * n * documents // length for n in self.lengths]
        sizes = [len(t) for t in self.terms]
        terms, counts = np.concatenate(self.terms).astype(np.int64), np.concatenate(self.counts)
        impacts = 10**9 * counts // (1000 * counts + 20 * np.repeat(np.array(relative, np.int64), sizes))
        places = np.repeat(place, sizes)
        order = np.argsort(terms << 32 | places)
        terms, places, impacts = terms[order], places[order], impacts[order]
        starts = np.searchsorted(terms, np.arange(len(self.number) + 1))
        # Places are kept as steps from the document before.
        steps = np.diff(places, prepend=0)
        steps[starts[:-1]] = places[starts[:-1]]
        data, ends = pack(np.stack([steps, impacts], 1).ravel())
        blocks = np.flatnonzero((np.arange(len(terms)) - np.repeat(starts[:-1], np.diff(starts))) % BLOCK == 0)
        last_of_block = np.append(blocks[1:], len(terms)) - 1
        list_blocks = np.searchsorted(blocks, starts)
        block_ends = ends[2 * last_of_block + 1]
        list_bytes = np.concatenate([[0], block_ends[list_blocks[1:] - 1]])
        yield _index_rows(shard, list(self.number), np.diff(starts), np.maximum.reduceat(impacts, starts[:-1]), list_blocks,
                          places[last_of_block], np.maximum.reduceat(impacts, blocks),
                          block_ends - np.repeat(list_bytes[:-1], np.diff(list_blocks)), list_bytes, data)


def _index_rows(shard, terms, n, most, list_blocks, last, most_of_block, ends, list_bytes, data) -> pa.RecordBatch:
    """Rows of the index from columns that hold all lists one after the other."""
    blocks = pa.array(list_blocks.astype("i4"))
    of_blocks = [pa.ListArray.from_arrays(blocks, pa.array(column.astype("i4"))) for column in (last, most_of_block, ends)]
    offsets = pa.py_buffer(list_bytes.astype("i4").tobytes())
    columns = [pa.array(np.full(len(terms), shard, np.int64)), pa.array(terms, pa.binary()).cast(pa.string()),
               pa.array(n, pa.int32()), pa.array(most, pa.int32()), *of_blocks,
               pa.Array.from_buffers(pa.binary(), len(terms), [None, offsets, pa.py_buffer(data)])]
    return pa.RecordBatch.from_arrays(columns, ["shard", "term", "n", "most", "last", "most_of_block", "ends", "data"])


def build_index(docs: DataFrame) -> DataFrame:
    """The inverted lists of all ``docs`` (doc_id, text), in shards; a null text has no terms, a row without id is left out."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    documents, length = corpus_size(docs)

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = TaskContext.get().partitionId() << 32, Shard()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                shard.add(doc_id, text)
                if shard.postings >= SHARD_POSTINGS or len(shard.ids) >= SHARD_DOCUMENTS:
                    yield from shard.lists(number, documents, length)
                    number, shard = number + 1, Shard()
        if shard.ids:
            yield from shard.lists(number, documents, length)

    return docs.mapInArrow(lists, INDEX_SCHEMA)


def _blocks_of_queries(queries: DataFrame) -> Iterator[dict[int, set[str]]]:
    """Terms of each query, in blocks of bounded size; queries with the same id are one."""
    block, terms = {}, set()
    for row in queries.orderBy("query_id").toLocalIterator():
        if row["query_id"] not in block and (len(block) >= QUERIES_AT_ONCE or len(terms) >= QUERY_TERMS_AT_ONCE):
            yield block
            block, terms = {}, set()
        found = {t.decode() for t in split_terms(row["text"], LETTERS_AND_DIGITS)}
        block.setdefault(row["query_id"], set()).update(found)
        terms |= found
    yield block


def _best_of_shards(index: DataFrame, block: dict[int, set[str]], k: int) -> DataFrame:
    """The best ``k`` documents of every shard for each query of a block."""
    spark = index.sparkSession
    terms = spark.createDataFrame([(t,) for t in {""}.union(*block.values())], "term string")
    lists = index.join(F.broadcast(terms), "term", "left_semi")  # bounded by the size of a block
    held = {row["term"]: row["n"] for row in lists.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents = held.pop("", 0)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in held.items()}
    shared = spark.sparkContext.broadcast({q: {t: weight[t] for t in of if t in weight} for q, of in block.items()})

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        lists = {row.term: row for row in rows.itertuples()}
        ids = np.frombuffer(lists.pop("").data, "<i8")
        lists = {t: Postings(row) for t, row in lists.items()}
        found = [(q, *best_of_shard(lists, weights, len(ids), k)) for q, weights in shared.value.items()]
        return pd.DataFrame({"query_id": np.repeat([q for q, _, _ in found], [len(s) for _, _, s in found]),
                             "doc_id": ids[np.concatenate([places for _, places, _ in found])],
                             "score": np.concatenate([scores for _, _, scores in found])})

    return lists.groupBy("shard").applyInPandas(search, "query_id long, doc_id long, score long")


def search(index: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """query_id, rank (from 1), doc_id and score of each query's ``k`` best documents with a score above 0.

    ``queries`` has query_id and text; queries without an id are left out, queries with the same id count as one.
    Equal scores go to the smaller doc_id.  A query without a known term has no rows.  Documents that stand
    in the index several times are ranked each time.
    """
    queries = queries.select(F.col("query_id").cast("long"), F.col("text").cast("string")).where("query_id is not null")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    found = None
    for block in _blocks_of_queries(queries):
        best = _best_of_shards(index, block, k).withColumn("rank", rank).where(F.col("rank") <= k)
        found = best if found is None else found.unionByName(best)
    return found.select("query_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    index = stored(build_index(corpus_table(spark, data_dir, "documents")), run_folder(spark, "search"))
    items = corpus_table(spark, data_dir, "benchmark")
    return search(index, items.select(F.col("item_id").alias("query_id"), "text")).withColumnRenamed("query_id", "item_id")

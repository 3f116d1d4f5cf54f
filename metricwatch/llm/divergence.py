"""How far the sources of a language differ in their choice of words.

Every source of a language gets a smoothed share for each word of the language's
vocabulary, in billionths, and two sources are as far apart as the sum of
``(p - q)**2 / (p + q)`` over all words.  Most words are equally frequent in most
sources, so the vocabulary is put in an order that brings equal counts together:
words with the same counts in every source become one entry with a length, and the
entries are sorted by their counts.  Each source's column then consists of few runs.
For a pair of sources the boundaries of both columns' runs are intersected, and the
term is worked out once for each common run and multiplied by its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metricwatch.llm.tables import corpus_table, run_folder, stored
from metricwatch.llm.terms import LETTERS, split_terms

LEAST_DOCUMENTS = 10  # of a language, for a word to be in its vocabulary
TOP_TERMS = 10
BILLION = 1_000_000_000
# Words that a task counts before it hands them on, and entries of a vocabulary that are compared at a time.
COUNTED_AT_ONCE = 200_000
ENTRIES_AT_ONCE = 20_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word of each (lang, source), in parts that are still to be added up."""
    counts: dict[tuple, dict[bytes, int]] = defaultdict(lambda: defaultdict(int))
    documents: dict[tuple, dict[bytes, int]] = defaultdict(lambda: defaultdict(int))

    def parts() -> Iterator[pa.RecordBatch]:
        for (lang, source), of_group in counts.items():
            seen, size = documents[lang, source], len(of_group)
            columns = [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()),
                       pa.array(list(of_group), pa.binary()).cast(pa.string()),
                       pa.array(list(of_group.values()), pa.int64()), pa.array([seen[t] for t in of_group], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
        counts.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            terms = split_terms(text, LETTERS)
            of_group, seen = counts[lang, source], documents[lang, source]
            for term in terms:
                of_group[term] += 1
            for term in set(terms):
                seen[term] += 1
            if sum(map(len, counts.values())) > COUNTED_AT_ONCE:
                yield from parts()
    yield from parts()


def vocabulary(docs: DataFrame) -> DataFrame:
    """Words in at least ten documents of a language, nulls counting as ''.

    lang, term, n (occurrences in the language) and of_source, the (source, n) of each source that has the word.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    parts = texts.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    # Dealt out by word once, for both steps of adding up.
    of_source = (parts.repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    words = of_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"),
                                                  F.array_sort(F.collect_list(F.struct("source", "n"))).alias("of_source"))
    return words.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs")


def group_sizes(docs: DataFrame, words: DataFrame) -> DataFrame:
    """lang, source, total (kept words), lang_total and size (of the vocabulary) of every group that occurs."""
    there = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    totals = (words.select("lang", F.explode("of_source").alias("of")).groupBy("lang", "of.source")
              .agg(F.sum("of.n").alias("total")))
    langs = words.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("size"))
    return (there.join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
            .fillna(0, ["total", "lang_total", "size"]))


def _share(count: int, total: int, size: int) -> int:
    """Smoothed share of a word, in billionths; Python's integers don't overflow."""
    return 1 + BILLION * (count + 2) // (total + 2 * size)


def _runs(column: np.ndarray) -> np.ndarray:
    """Where the runs of equal values start."""
    return np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))


def compare_columns(counts: np.ndarray, lengths: np.ndarray, totals: list[int], size: int) -> Iterator[tuple[int, int, int]]:
    """(i, j, divergence) of every two rows of ``counts``.

    ``counts``: one row for each source, one column for each entry of the vocabulary; ``lengths``: words
    that an entry stands for; ``totals``: words of each source; ``size``: words of the vocabulary.
    """
    order = np.lexsort(counts[::-1])
    counts, ends = counts[:, order], np.concatenate([[0], np.cumsum(lengths[order])])
    starts = [_runs(row) for row in counts]
    shares = [np.array([_share(int(c), total, size) for c in row[at]], np.int64)
              for row, at, total in zip(counts, starts, totals)]
    for i in range(len(counts)):
        for j in range(i + 1, len(counts)):
            common = np.union1d(starts[i], starts[j])
            p = shares[i][np.searchsorted(starts[i], common, "right") - 1]
            q = shares[j][np.searchsorted(starts[j], common, "right") - 1]
            run_lengths = np.diff(ends[np.append(common, counts.shape[1])])
            yield i, j, int(((p - q) ** 2 // (p + q) * run_lengths).sum())


def _pairs_of_block(key: tuple, entries: pd.DataFrame, languages: pd.DataFrame) -> pd.DataFrame:
    """Divergence of all pairs of a language's sources over one block of its vocabulary."""
    names, totals = languages["sources"].iloc[0].tolist(), [int(n) for n in languages["totals"].iloc[0]]
    if entries.empty:
        found = ((i, j, 0) for i in range(len(names)) for j in range(i + 1, len(names)))
    else:
        place = {name: i for i, name in enumerate(names)}
        counts = np.zeros((len(names), len(entries)), np.int64)
        for column, of_source in enumerate(entries["of_source"]):
            for one in of_source:
                counts[place[one["source"]], column] = one["n"]
        found = compare_columns(counts, entries["length"].to_numpy(), totals, int(languages["size"].iloc[0]))
    rows = [(key[0], names[i], names[j], value) for i, j, value in found]
    return pd.DataFrame(rows, columns=["lang", "source", "item", "value"], dtype=object)


def source_pairs(words: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (another source of the language) and value (their divergence), each pair both ways."""
    blocks = F.greatest(F.lit(1), F.ceil(F.col("size") / ENTRIES_AT_ONCE)).cast("long")
    languages = (groups.groupBy("lang", "size").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("of"))
                 .select("lang", "size", F.col("of.source").alias("sources"), F.col("of.total").alias("totals"),
                         blocks.alias("blocks")))
    # Words with the same counts everywhere are one entry.
    entries = words.groupBy("lang", "of_source").agg(F.count("*").alias("length"))
    entries = (entries.join(languages.select("lang", "blocks"), "lang")
               .withColumn("block", F.pmod(F.xxhash64("of_source"), "blocks")).drop("blocks"))
    languages = languages.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    parts = (entries.groupBy("lang", "block").cogroup(languages.groupBy("lang", "block"))
             .applyInPandas(_pairs_of_block, "lang string, source string, item string, value long"))
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return pairs.select("lang", both.alias("pair"), "value").select("lang", "pair.*", "value")


def telling_terms(words: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (a word) and value, for the words that a source has more often than its language."""
    share = "1 + 1000000000BD * (cast({0} as decimal(20, 0)) + 2) div (cast({1} as decimal(20, 0)) + 2 * size)"
    each = words.select("lang", F.col("term").alias("item"), F.col("n").alias("lang_n"), F.explode("of_source").alias("of"))
    shares = (each.select("lang", "of.source", "item", "lang_n", "of.n").join(groups, ["lang", "source"])
              .select("lang", "source", "item", F.expr(share.format("n", "total")).alias("p"),
                      F.expr(share.format("lang_n", "lang_total")).alias("q")))
    return shares.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))


def audit(docs: DataFrame, folder: str) -> DataFrame:
    """For every (lang, source) its distance to each other source of the language, and its ten most telling words.

    ``part`` is 'pair' (``item``: the other source) or 'term' (``item``: the word); ``rank`` counts from the
    largest value, ties in the order of ``item``.  A null lang, source or text counts as ''; a language without
    a vocabulary has distances of 0; a table without rows gives none.  Other columns are ignored, and repeated
    rows count each time.  The vocabulary is kept in ``folder``.
    """
    words = stored(vocabulary(docs), f"{folder}/words")
    groups = stored(group_sizes(docs, words), f"{folder}/groups")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [found.withColumn("rank", rank).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
              for part, found in (("pair", source_pairs(words, groups)), ("term", telling_terms(words, groups)))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= TOP_TERMS))


def audited_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit(corpus_table(spark, data_dir, "documents"), run_folder(spark, "divergence"))

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, strategies as st

from metricwatch.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def brute_force(docs, queries, k):
    """Every document scored for every query."""
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    holds = Counter(t for _, c in counted for t in c)
    n_docs, length = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    found = []
    for query_id, text in queries:
        scores = []
        for doc_id, c in counted:
            m = 50 + 50 * c.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holds[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms_of(text)) if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        found += [(query_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return found


@pytest.mark.parametrize("shard, k", [(60, 5), (10**6, 50), (3000, 1)])
def test_finds_what_scoring_every_document_finds(spark, words, root, monkeypatch, shard, k):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(search, "BLOCK", 8)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 7)
    # Made-up texts: frequent and rare words, many copies (ties), long and empty ones.
    docs = [(i * 7 % 1009, " ".join(words(5 + i % 40, i % 300, 30 + i % 7 * 100)).upper()) for i in range(1000)]
    docs += [(2000, None), (2001, ""), (2002, "!?"), (2003, " ".join(words(20000, 5, 200))), (2004, "Éa éa naïve-x")]
    queries = [(i, " ".join(words(1 + i, i, 400))) for i in range(25)] + [(90, None), (91, "nowhere"), (92, "éa X x")]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, term string").repartition(3)
    asked = spark.createDataFrame(queries + queries[:3] + [(None, "w1")], "query_id long, text string")
    search.build_index(table).write.parquet(root)
    found = search.search(spark.read.parquet(root), asked, k).collect()
    assert sorted(tuple(r) for r in found) == sorted(brute_force(docs, queries, k))


def test_empty_tables(spark, root):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "query_id long, text string")
    search.build_index(docs).write.parquet(root)
    index = spark.read.parquet(root)
    assert search.search(index, asked).collect() == [] and search.search(index, asked.limit(0)).collect() == []


@given(st.lists(st.integers(0, 2**28 - 1), min_size=1))
def test_packed_numbers_come_back(numbers):
    data, ends = search.pack(np.array(numbers, np.int64))
    assert search.unpack(np.frombuffer(data, np.uint8)).tolist() == numbers
    assert ends[-1] == len(data)


def test_blocks_below_the_bound_stay_closed():
    shard = search.Shard()
    for i in range(4000):
        shard.add(i, "rare common" if i < 60 else "common " * (2 if i == 3000 else 1) + "filler " * 20)
    [ids, lists] = [batch.to_pandas() for batch in shard.lists(0, 4000, 4000 * 20)]
    lists = {row.term: search.Postings(row) for row in lists.itertuples()}
    search.best_of_shard(lists, {"rare": 900, "common": 1}, 4000, 50)
    assert lists["rare"].whole is not None and lists["filler"].whole is None
    assert lists["common"].whole is None and set(lists["common"].opened) <= {0}

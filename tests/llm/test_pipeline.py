"""The stages of the corpus pipeline on small tables with repeated rows, nulls and clashing column names."""

from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, copies string, id string"


@pytest.fixture
def table(spark):
    def make(rows):
        return spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA)
    return make


@pytest.fixture
def hundred(words):
    """Made-up documents of two sources, about equally long."""
    return [(i, " ".join(words(30 + i % 5, i)), "en", "ab"[i % 2]) for i in range(100)]


def ids(docs):
    return sorted(row["doc_id"] for row in docs.collect())


def test_repeated_rows_are_one_document(spark, table, hundred):
    docs = table(hundred + hundred)
    once = pipeline.distinct_texts(spark, docs, "")
    assert once.columns == docs.columns and ids(once) == list(range(100))
    mixed = Counter(ids(pipeline.weighted_mix(spark, once, "")))
    assert 70 <= mixed.total() <= 130 and max(mixed.values()) <= 3


def test_rows_that_share_only_an_id_keep_their_texts(spark, table):
    rows = [(5, "one text", "en", "a"), (3, "one  text", "en", "a"), (5, "another", "en", "a"), (7, None, "en", None),
            (8, "", "en", "a")]
    kept = pipeline.distinct_texts(spark, table(rows), "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept if r["text"]) == [(3, "one  text"), (5, "another")]
    assert [r["doc_id"] for r in kept if not r["text"]] == [7]


def test_one_of_each_group_of_near_copies_stays(spark, table, hundred, words):
    near = [(200 + i, hundred[i][1] + " more", "en", "a") for i in range(5)]
    long = " ".join(words(400, 1000))
    docs = table(hundred[:20] + near + [(300, long, "en", "a"), (301, long + " end", "en", "a"), (302, None, "en", "a")])
    kept = ids(pipeline.distinct_contents(spark, docs, ""))
    assert kept == [*range(20), 300, 302]


def test_tokens_decode_to_the_text(spark, table, hundred):
    found = pipeline.tokenised(spark, table(hundred[:3] + [(7, None, None, None), (8, "naïve  \n x", "en", "a")]), "").collect()
    assert len(found) == 5 and all(r["exact"] and r["n_tokens"] == len(r["ids"]) // 4 for r in found)


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES], ids=[name for name, _ in pipeline.STAGES])
def test_empty_tables_stay_empty(spark, table, stage):
    assert stage(spark, table([]), "").collect() == []

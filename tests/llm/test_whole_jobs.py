"""Jobs on whole tables against plain computations: odd rows, ties, repeated rows, empty tables, clashing columns."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricwatch.llm import exact_dedup, mixing, neighbours, warc

# The extra columns bear names that the jobs use themselves.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, key string, size long"
PAGES = "page_id long, url string, html string, digest string, bytes long"
VECTORS = "vec_id long, embedding array<float>, label int, id long, shard long, vector string"


@pytest.fixture
def stored(spark, tmp_path):
    def store(name, rows, schema):
        width = schema.count(",") + 1
        padded = [(*r, *[None] * (width - len(r))) for r in rows]
        spark.createDataFrame(padded, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return store


def test_every_exact_copy_is_found(spark, stored, words):
    texts = [None, "", " ", "\t\n", "a b", "a\x0b b", "a  b ", "a b", "A b", "é", "é",
             *[" ".join(words(3, seed % 7, 2)) for seed in range(40)], " ".join(words(50_000, 1))]
    docs = [(100 - i, t) for i, t in enumerate(texts * 3)]
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    true = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    found = exact_dedup.document_copies(spark, stored("documents", docs, DOCS)).collect()
    assert len(found) == len(docs)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in found} == true


def test_full_buckets_split_and_change_nothing(spark, words):
    docs = spark.createDataFrame([(i, " ".join(words(3, i % 300))) for i in range(900)], "doc_id long, text string")
    wide, narrow = (sorted(exact_dedup.exact_copies(docs, bucket_rows=n).collect()) for n in (1_000_000, 10))
    assert wide == narrow and sum(r["kept"] for r in wide) == 300


def test_texts_with_the_same_hash_key_stay_apart(spark, words):
    """A poor hash gives every key a chain of many texts, of which only those with equal bytes are copies."""
    texts = [" ".join(words(3, i % 90)) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = exact_dedup.exact_copies(docs, hash_key=lambda body: F.crc32(body) % 5 * 2 ** 60).collect()
    assert {r["id"]: r["keep_id"] for r in found} == {i: texts.index(t) for i, t in enumerate(texts)}
    assert {r["id"]: r["group_size"] for r in found} == {i: texts.count(t) for i, t in enumerate(texts)}
    assert len(found) == len(texts)


def test_texts_are_found_through_the_buckets_that_own_them(spark, words, tmp_path):
    texts = spark.createDataFrame([(i, " ".join(words(3, i))) for i in range(400)], "id long, body string")
    texts = texts.withColumn("key", F.xxhash64("body"))
    index = exact_dedup.build_index(texts, texts.select("key"), str(tmp_path), bucket_rows=50)
    cells, depth = exact_dedup.directory(texts.select("key"), 50)
    buckets = {r["cell"]: r["bucket"] for r in cells.collect()}
    rows = index.collect()
    assert len(rows) == 400 and len({r["bucket"] for r in rows}) >= 8
    assert all(buckets[(r["key"] % 2 ** 64) >> (64 - depth)] == r["bucket"] for r in rows)
    assert max(Counter(r["bucket"] for r in rows).values()) <= 50


def test_mix_reaches_its_targets_and_repeats(spark, stored, words):
    docs = [(i, " ".join(words(20 + i % 9, i)), "en", "abc"[min(2, i % 10)]) for i in range(600)]
    docs += [(1000, None, "en", "a"), (1001, " \n", "en", None), (1002, "one word two", "en", None)]
    folder = stored("documents", docs, DOCS)
    found = {r["doc_id"]: r for r in mixing.document_mix(spark, folder).collect()}
    assert found == {r["doc_id"]: r for r in mixing.document_mix(spark, folder).collect()} and len(found) == len(docs)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in docs}
    totals, taken = Counter(), Counter()
    for i, _, _, source in docs:
        totals[source] += size[i]
        taken[source] += found[i]["taken"]
        assert found[i]["size"] == size[i] and found[i]["taken"] <= 3 * size[i]
    # Source a would get 5/13 of a corpus of which it has a tenth, so it stops at three times its size.
    assert sum({s: found[i]["target"] for i, _, _, s in docs}.values()) == pytest.approx(sum(totals.values()))
    for i, _, _, source in docs:
        assert found[i]["source_size"] == totals[source] and found[i]["target"] <= 3 * totals[source] + 1e-6
        assert abs(taken[source] - found[i]["target"]) <= 60


def test_nearest_vectors_of_odd_rows(spark, stored):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(300)]
    rows += [(300 + i, rows[40][1]) for i in range(45)]  # more repeated vectors than a result holds
    rows += [(400, None), (420, [0.0] * 8), (440, [float("nan")] * 8), (460, [None] + [1.0] * 7), (480, [float("inf")] * 8)]
    found = defaultdict(list)
    for r in neighbours.nearest_embeddings(spark, stored("embeddings", rows, VECTORS)).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    good = {i: np.array(v, float) for i, v in rows if i < 400}
    assert set(found) == {i for i in good if i % 20 == 0}
    hits = 0
    for query, answers in found.items():
        true = sorted((-float((good[query] * v).sum()), i) for i, v in good.items() if i != query)[:20]
        assert [a[0] for a in answers] == list(range(1, 21)) and answers == sorted(answers, key=lambda a: (-a[2], a[1]))
        assert all(score == pytest.approx(good[query] @ good[i]) for _, i, score in answers)
        hits += len({a[1] for a in answers} & {i for _, i in true})
    assert hits >= 0.9 * 20 * len(found)


def test_archives_hold_every_page(spark, stored):
    page = "é" * 499
    pages = [(1, "u", page + "ab"), (2, None, page + "ab"), (3, "u", page + "ab"), (4, "u", page + "a"), (5, "u", page + "a"),
             (6, "u v", None), (7, "u", ""), (8, "u", "<p>x\r\n\r\ny" * 300_000)]
    found = {r["page_id"]: r for r in warc.archived_pages(spark, stored("pages", pages, PAGES)).collect()}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        refers_to = 3 if page_id in (1, 2) else None  # the others are alone, or a byte short of being worth it
        assert (row["record_type"], row["refers_to"]) == ("revisit" if refers_to else "response", refers_to)


def test_empty_tables_give_no_rows(spark, stored):
    for job, name, schema in ((exact_dedup.document_copies, "documents", DOCS), (warc.archived_pages, "pages", PAGES),
                              (neighbours.nearest_embeddings, "embeddings", VECTORS)):
        folder = stored(name, [], schema)
        assert job(spark, folder).collect() == []
    assert mixing.document_mix(spark, folder).collect() == []

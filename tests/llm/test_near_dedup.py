import random

import pytest

from metricwatch.llm import near_dedup

SCHEMA = "doc_id long, text string, id long, n long, component string"


def brute_force(rows, width, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def edited_copies(base, n, most, seed):
    """Copies of ``base`` with up to ``most`` words replaced: some stay similar, others do not."""
    rng = random.Random(seed)
    for _ in range(n):
        copy = list(base)
        for _ in range(rng.randrange(most + 1)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
        yield " ".join(copy)


@pytest.mark.parametrize("small_key", [50, 2])
def test_same_classes_as_comparing_all_pairs(spark, words, small_key):
    texts = [None, "", " \t\n", "One", "one", "two words", "Two  words", "é É", "É É"]
    texts += list(edited_copies(words(150, 1), 70, 14, 1)) + list(edited_copies(words(40, 2), 30, 4, 2))
    passage = " ".join(words(60, 3))  # shared by documents that differ otherwise
    texts += [passage + " " + " ".join(words(50, 100 + i)) for i in range(30)]
    texts += [" ".join(words(30_000, 4)), " ".join(words(30_000, 4)) + " end"]
    rows = [(i * 3 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 0, 0, "x") for i, t in rows], SCHEMA)
    found = near_dedup.near_copies(docs, width=3, percent=85, small_key=small_key).collect()
    assert {r["id"]: (r["n_shingles"], r["component"]) for r in found} == brute_force(rows, 3, 85)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")] * 3 + [(2, None)] * 2, "doc_id long, text string")
    found = near_dedup.near_copies(docs).collect()
    assert sorted((r["id"], r["component"]) for r in found) == [(1, 1)] * 3 + [(2, 2)] * 2
    assert near_dedup.near_copies(docs.where("doc_id < 0")).count() == 0


def test_chunks_cover_the_similarity():
    assert near_dedup.chunk_length(98) > near_dedup.chunk_length(85) >= near_dedup.chunk_length(80)
    with pytest.raises(ValueError):
        near_dedup.chunk_length(20)

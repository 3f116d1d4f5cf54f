import random

import numpy as np

from metricwatch.llm import substring_dedup


def brute_force(rows, length):
    seen, out = {}, {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            seen.setdefault(data[k:k + length], i)
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            if seen[data[k:k + length]] < i:
                gone[k:k + length] = [True] * length
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_same_bytes_removed_as_by_comparing_all_strings(spark):
    rng = random.Random(5)

    def text(n):
        return "".join(rng.choice("abcdé ") for _ in range(n))

    shared = [text(49), text(50), text(51), text(400), "x" * 130, "ab" * 60]
    texts = [None, "", "short", *shared, *shared, text(30_000)]
    for _ in range(60):
        parts = [text(rng.randrange(80)) + rng.choice(shared)[rng.randrange(5):] for _ in range(rng.randrange(4))]
        texts.append("".join(parts) + text(rng.randrange(60)))
    ids = rng.sample(range(10_000), len(texts))
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, range string")
    for range_bytes in (16_000_000, 5_000):
        found = substring_dedup.without_repeats(docs, range_bytes=range_bytes).collect()
        got = {r["id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found}
        assert got == brute_force(rows, 50)
    assert substring_dedup.without_repeats(docs.where("doc_id < 0")).count() == 0


def test_strings_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(substring_dedup.PrefixHashes, "__call__",
                        lambda self, text, length: np.zeros(len(text) - length + 1, dtype=np.uint64))
    data = b"a" * 50 + b"b" * 50 + b"a" * 50 + b"b" * 50
    piece, offset = substring_dedup.repeated_strings(np.array([4, 3, 7, 5]), np.full(4, 50), np.frombuffer(data, np.uint8))
    assert sorted(zip(piece.tolist(), offset.tolist())) == [(2, 0), (3, 0)]

"""Near-duplicate documents: MinHash signatures joined by Hamming distance, then exact comparison.

A document's signature has ``SIGNATURE`` values of 16 bits, one for each MinHash.
Similar documents differ in few values.  The signature is split into chunks; by the
pigeonhole principle, two signatures that differ in at most ``2 * chunks - 1`` values
have a chunk with one difference at most.  Every chunk is therefore indexed once
without each of its values, and all pairs within that distance meet under some key.
The chunk length is chosen so that a pair at the similarity asked for exceeds the
distance with a probability below 1 in 10,000.

Links are confirmed on the full shingle sets.  Documents with equal sets are joined
beforehand.  Within a key, every document is first compared with the key's most
connected one, which settles groups of copies in a number of comparisons that grows
with their rows.  What is left are documents of different components under one key:
small keys compare these pairwise, large ones only where two documents share a rare
shingle, as every pair above the similarity must (prefix filter).  No pair is lost.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.components import connected_components
from metricwatch.llm.tables import corpus_table, run_folder, stored

SIGNATURE = 40
# Keys with at most so many documents compare all pairs of different components.
SMALL_KEY = 50

_SEEDS = np.random.default_rng(7).integers(1, 2**63, size=(2, SIGNATURE, 1), dtype=np.uint64)
_MULTIPLIERS = np.random.default_rng(8).integers(1, 2**63, size=4, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MULTIPLIERS[3]
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles; A-Z are lower-cased.

    A text with fewer words has all of them as its one shingle; one without words has none.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = min(width, len(words))
    out = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        out = _mixed(out * _MULTIPLIERS[0] + hashes[i:len(words) - n + 1 + i])
    return np.unique(out)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The signature of a non-empty shingle set."""
    least = np.full((SIGNATURE, 1), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):  # long texts in blocks, so that memory stays small
        block = (shingles[start:start + 4096] * (_SEEDS[0] | np.uint64(1)) + _SEEDS[1]).min(axis=1, keepdims=True)
        least = np.minimum(least, block)
    return (_mixed(least[:, 0]) >> np.uint64(48)).astype(np.int32)


def described(text: Column, width: int) -> Column:
    """Set size, two hashes of the whole set, and signature of each text."""

    @F.pandas_udf("n long, h1 long, h2 long, sig array<int>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            s = shingle_set(text, width)
            whole = [int(f(_mixed(s * m), initial=0).astype(np.int64)) for f, m in
                     ((np.add.reduce, _MULTIPLIERS[1]), (np.bitwise_xor.reduce, _MULTIPLIERS[2]))]
            out.append((len(s), *whole, signature(s) if len(s) else None))
        return pd.DataFrame(out, columns=["n", "h1", "h2", "sig"])

    return describe(text)


def shingles_of(text: Column, width: int) -> Column:
    @F.pandas_udf("array<long>")
    def full_sets(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, width).astype(np.int64) for t in texts], dtype=object)

    return full_sets(text)


def chunk_length(percent: int) -> int:
    """Longest chunk whose guaranteed distance covers pairs at ``percent`` similarity."""
    q = 1 - percent / 100
    for length in (8, 5, 4, 2):
        most = 2 * (SIGNATURE // length) - 1
        beyond = sum(math.comb(SIGNATURE, k) * q**k * (1 - q) ** (SIGNATURE - k) for k in range(most + 1, SIGNATURE + 1))
        if beyond < 1e-4:
            return length
    raise ValueError("similarity is too low for this signature")


def chunk_keys(length: int) -> Column:
    """Keys of a signature: each chunk without each of its values."""
    return F.array(*[F.xxhash64(F.lit(start * SIGNATURE + gone), *[F.col("sig")[i] for i in range(start, start + length)
                                                                  if i != gone])
                     for start in range(0, SIGNATURE, length) for gone in range(start, start + length)])


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                percent: int = 80, small_key: int = SMALL_KEY) -> DataFrame:
    """Component of every row under links of at least ``percent`` shingle similarity: id, n_shingles, component.

    The component is the smallest id reachable.  Texts that are null, empty or blank have no
    shingles and stand alone.
    """
    spark, length = docs.sparkSession, chunk_length(percent)
    most = 2 * (SIGNATURE // length) - 1
    folder = run_folder(spark, "near-copies")
    at = lambda name: os.path.join(folder, name)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described_ = stored(texts.select("id", described(F.col("text"), width).alias("d")).select("id", "d.*"), at("sets"))
    sets = stored(described_.where("n > 0").groupBy("h1", "h2", "n")
                  .agg(F.min("id").alias("id"), F.min_by("sig", "id").alias("sig")), at("distinct"))

    keyed = sets.select("id", F.explode(chunk_keys(length)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(keyed.join(shared, "key"), at("members"))
    weight = members.groupBy("id").agg(F.sum("size").alias("weight"))
    full = stored(texts.join(members.select("id").distinct(), "id").dropDuplicates(["id"])
                  .select("id", shingles_of(F.col("text"), width).alias("shingles"))
                  .join(sets.select("id", "n", "sig"), "id"), at("full"))

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) whose full sets are similar enough."""
        slim = full.select("id", "n", "sig")
        near = (pairs.join(slim.toDF("a", "n_a", "sig_a"), "a").join(slim.toDF("b", "n_b", "sig_b"), "b")
                .where((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                       & (distance(F.col("sig_a"), F.col("sig_b")) <= most)).select("a", "b", "n_a", "n_b"))
        whole = full.select("id", "shingles")
        common = F.size(F.array_intersect("s_a", "s_b"))
        return stored(near.join(whole.toDF("a", "s_a"), "a").join(whole.toDF("b", "s_b"), "b")
                      .where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b"), at(name))

    weighed = members.join(weight, "id").groupBy("key").agg(F.max(F.struct("weight", -F.col("id"))).alias("top"))
    centres = stored(weighed.select("key", (-F.col("top.col2")).alias("centre")), at("centres"))
    stars = (members.join(centres, "key").select(F.col("id").alias("a"), F.col("centre").alias("b"))
             .where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = confirmed(stars, "star-links")
    found = connected_components(links, at("first"))

    grouped = (members.join(found, "id", "left")
               .select("key", "size", "id", F.coalesce("component", "id").alias("component")))
    open_keys = (grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low != high").select("key"))
    left = stored(grouped.join(open_keys, "key"), at("open"))
    small = left.where(F.col("size") <= small_key).select("key", "id", "component")
    pairs = (small.toDF("key", "a", "c_a").join(small.toDF("key", "b", "c_b"), "key")
             .where("a < b and c_a != c_b").select("a", "b"))
    # The centres of many keys are copies of each other: one of their component stands for all of them.
    centres = (centres.join(found.toDF("centre", "group"), "centre", "left")
               .select("key", F.coalesce("group", "centre").alias("centre")))
    large = (left.where(F.col("size") > small_key).join(centres, "key")
             .select("centre", "id", "component").distinct().join(full.select("id", "n", "shingles"), "id")
             .join(full.select(F.col("id").alias("centre"), F.col("shingles").alias("central")), "centre"))
    first = stored(rare_shingles(large, percent), at("rare"))
    pairs = pairs.union(pairs_of_rare_shingles(first, percent)).distinct()
    found = connected_components(links.union(confirmed(pairs, "other-links")), at("second"))

    classes = (sets.join(found, "id", "left")
               .select("h1", "h2", "n", F.coalesce("component", "id").alias("component")))
    return (described_.join(classes, ["h1", "h2", "n"], "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component")))


def distance(a: Column, b: Column) -> Column:
    """Number of values in which two signatures differ."""
    return sum(((a[i] != b[i]).cast("int") for i in range(1, SIGNATURE)), (a[0] != b[0]).cast("int"))


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which documents of one centre can be paired: centre, id, component, n, place, shingle.

    Shingles that the centre lacks come first, as few others have them, then the rest.  In
    any such order, two sets that reach ``percent`` similarity share one among their first
    ``n - ceil(percent * n) + 1``.
    """
    order = F.concat(F.array_sort(F.array_except("shingles", "central")),
                     F.array_sort(F.array_intersect("shingles", "central")))
    length = (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int")
    return sets.select("centre", "id", "component", "n", F.posexplode(F.slice(order, 1, length)).alias("place", "shingle"))


def pairs_of_rare_shingles(first: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that share a rare shingle with enough shingles behind it in both."""
    mixed = (first.groupBy("centre", "shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("centre", "shingle"))
    entries = first.join(mixed, ["centre", "shingle"]).select("centre", "shingle", "id", "component", "n", "place")
    a, b = (entries.toDF("centre", "shingle", *[f"{c}_{side}" for c in ("id", "component", "n", "place")])
            for side in ("a", "b"))
    most_common = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    return (a.join(b, ["centre", "shingle"]).where("id_a < id_b and component_a != component_b")
            .where((100 + percent) * most_common >= percent * (F.col("n_a") + F.col("n_b")))
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: three-word shingles, 85% similarity."""
    found = near_copies(corpus_table(spark, data_dir, "documents"), width=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))

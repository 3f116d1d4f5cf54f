"""Mixing sources to target weights by pivotal dependent rounding.

Each source has a target number of words.  A document of the source should be
taken ``target / source size`` times; the whole part is certain, the fraction is a
probability.  Pivotal rounding settles the fractions: a document is paired with
another, or with the pool of smaller ones, and word mass moves at random from one
to the other until one fraction becomes 0 or 1.  The move keeps both expectations
and the pair's words, so what a source gives differs from its target by less than
one document, a small one as a rule.

Pairing runs in groups of ``GROUP_ROWS`` documents.  Each group leaves at most one
open fraction, and these meet in the next level's groups, as a reduction tree, until one is
left for each source.  Draws depend only on the seed and the rows, so reruns agree.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from metricwatch.llm.tables import corpus_table, run_folder, stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
GROUP_ROWS = 1000


@F.pandas_udf(LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Number of words between ASCII white space; null has none."""
    return pd.Series([len(t.encode().split()) if t else 0 for t in texts], dtype="int64")


def share_out(sizes: list[int], weights: list[float], most: float = MOST_COPIES) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``most`` times its size; excess goes to the others."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        over = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in over or open_:
            targets[i] = float(most * sizes[i]) if over else unit * weights[i]
        left -= sum(targets[i] for i in over)
        open_ = open_ - over if over else set()
    return targets


def settle_pairs(p: list[float], sizes: list[int], rng: np.random.Generator) -> list[float]:
    """Settle the fractions ``p`` pair by pair: all become 0 or 1 but one at most."""
    out, last = list(p), None
    for i in range(len(out)):
        if not 0 < out[i] < 1:
            continue
        if last is not None:
            out[last], out[i] = transfer(out[last], sizes[last], out[i], sizes[i], rng)
            last = next((j for j in (last, i) if 0 < out[j] < 1), None)
        else:
            last = i
    return out


def settle_source(p: float, sizes: list[int], rng: np.random.Generator) -> list[float]:
    """Settle documents that all have the fraction ``p``, the largest first.

    Each is paired with the pool of all smaller ones, which share one fraction and
    can take up its mass, so what stays open at the end is a small document.
    """
    out, rest = [p] * len(sizes), sum(sizes)
    for i, size in enumerate(sizes):
        rest -= size
        if not 0 < p < 1 or not rest:
            out[i:] = [p] * (len(sizes) - i)
            break
        out[i], p = transfer(p, size, p, rest, rng)
        if 0 < out[i] < 1:  # the pool became whole before the document did
            out[i + 1:] = [p] * (len(sizes) - i - 1)
            break
    return out


def transfer(a: float, x: int, b: float, y: int, rng: np.random.Generator) -> tuple[float, float]:
    """Move word mass at random between fractions ``a`` of ``x`` words and ``b`` of ``y`` until one is 0 or 1."""
    up, down = min((1 - a) * x, b * y), min(a * x, (1 - b) * y)
    if rng.random() * (up + down) < down:
        return (1.0, max(0.0, b - up / y)) if (1 - a) * x <= b * y else (min(1.0, a + up / x), 0.0)
    return (0.0, min(1.0, b + down / y)) if a * x <= (1 - b) * y else (max(0.0, a - down / x), 1.0)


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = WEIGHTS, seed: int = 1) -> DataFrame:
    """How often each document is taken: id, source, size, source_size, target, copies, taken.

    Sources in code point order (null last) weigh ``weights`` in turn and share the
    words of all documents; no document is taken more than three times.  One row per
    source reaches the driver.  Documents without words are taken 0 times.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "mix")
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), os.path.join(folder, "sizes"))
    totals = sorted(((r["source"], r["words"], r["n"]) for r in
                     sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()),
                    key=lambda r: (r[0] is None, r[0] or ""))
    shares = share_out([r[1] for r in totals], [weights[i % len(weights)] for i in range(len(totals))])
    plan = spark.createDataFrame(
        [(name, i, words, target, target / words if words else 0.0, -(-n // GROUP_ROWS))
         for i, ((name, words, n), target) in enumerate(zip(totals, shares, strict=True))],
        "name string, source_rank long, source_size long, target double, rate double, groups long")
    rated = (sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
             .withColumn("rate", F.when(F.col("size") > 0, F.col("rate")).otherwise(0.0))
             .withColumn("p", F.col("rate") - F.floor("rate"))
             .withColumn("node", F.pmod(F.xxhash64("id"), F.col("groups")))
             .select("id", "source", "size", "source_size", "target", F.floor("rate").alias("whole"), "p",
                     "source_rank", "node"))

    settled, open_, groups, level = None, rated, max([-(-r[2] // GROUP_ROWS) for r in totals], default=1), 0
    while True:
        last = groups <= 1
        level_rows = stored(open_.groupBy("source_rank", "node").applyInPandas(
            _settle_group(seed, level, last), open_.schema), os.path.join(folder, f"level-{level}"))
        done = level_rows.where("p <= 0 or p >= 1")
        settled = done if settled is None else settled.unionByName(done)
        if last:
            break
        open_ = level_rows.where("p > 0 and p < 1").withColumn("node", F.floor(F.col("node") / GROUP_ROWS))
        groups, level = -(-groups // GROUP_ROWS), level + 1
    copies = (F.col("whole") + F.col("p")).cast("long")
    return settled.select("id", "source", "size", "source_size", "target", copies.alias("copies"),
                          (copies * F.col("size")).alias("taken"))


def _settle_group(seed: int, level: int, last: bool):
    def settle_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "id"], ascending=[False, True], ignore_index=True)
        rng = np.random.default_rng([seed, level, int(rows["source_rank"][0]), int(rows["node"][0])])
        p, worded = rows["p"].tolist(), int((rows["size"] > 0).sum())
        if level == 0:
            p[:worded] = settle_source(p[0], rows["size"].tolist()[:worded], rng)
        else:
            p = settle_pairs(p, rows["size"].tolist(), rng)
        if last:
            p = [float(rng.random() < x) if 0 < x < 1 else x for x in p]
        return rows.assign(p=p)

    return settle_group


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents."""
    return mix(corpus_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")

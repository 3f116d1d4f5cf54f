"""Connected components of a distributed set of links."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.tables import stored


def connected_components(links: DataFrame, path: str) -> DataFrame:
    """Smallest reachable id of every linked id: (id, component).

    ``links`` has the integer columns a and b.  Large-star and small-star steps move
    each id's links to its smallest neighbour until nothing changes, in a number of
    steps that grows with the logarithm of the component's size.  Each round's links
    are a table of their own under ``path``.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state, step = stored(edges, os.path.join(path, "links-0")), None, 0
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        step += 1
        edges = stored(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(),
                       os.path.join(path, f"links-{step}"))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now

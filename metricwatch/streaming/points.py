"""Streaming upsert of reported metric points into the current-value table.

Each micro-batch is reduced together with the stored days that it touches, by the same
rule as the batch compaction (latest ``reported_at``, ties to the larger value, NULL and
NaN lowest).  That rule is commutative and idempotent, so any arrival order or batch
split gives the same table and a replayed batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from metricwatch.operators.points import current_points
from metricwatch.sources import schemas, store


def point_table(spark: SparkSession, root: str) -> store.DayTable:
    return store.DayTable(spark, os.path.join(root, "current"), schemas.METRIC_POINTS)


def points_batch_writer(root: str):
    """The ``foreachBatch`` function merging each batch into the table below ``root``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.select(*schemas.METRIC_POINTS.fieldNames())
        point_table(batch.sparkSession, root).merge(incoming, current_points, batch_id)

    return process


def current_table(spark: SparkSession, root: str) -> DataFrame:
    return point_table(spark, root).read()

"""Pre-aggregated metric points: reduction of re-reports and completeness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.timefns import ntz

POINT_KEY = ("slice", "metric", "bucket")


def current_points(points: DataFrame, *more: Column) -> DataFrame:
    """One row per (slice, metric, bucket): the report with the latest ``reported_at``.  ``more``: further aggregates.

    Ties go to the larger value, a NULL ranking below every number and NaN
    counting as NULL.  ``max`` over a struct led by ``reported_at`` is a plain
    aggregate, so it is order-independent, idempotent and combines map-side.
    """
    clean = points.withColumn("value", F.nanvl(F.col("value"), F.lit(None).cast("double")))
    best = F.max(F.struct(F.col("reported_at"), F.col("value").isNotNull().alias("has"), F.col("value")))
    return (clean.groupBy(*POINT_KEY).agg(best.alias("_b"), *more)
            .select("*", F.col("_b.value").alias("value"), F.col("_b.reported_at").alias("reported_at")).drop("_b"))


def completeness(points: DataFrame, first_bucket: dt.datetime, last_bucket: dt.datetime,
                 expected: int) -> DataFrame:
    """Per (slice, metric): buckets present in the span, missing ones, NULL current values, reports."""
    in_span = (F.col("bucket") >= ntz(first_bucket)) & (F.col("bucket") <= ntz(last_bucket))
    reports = points.groupBy("slice", "metric").agg(F.count(F.lit(1)).alias("reports"))
    current = current_points(points).where(in_span)
    spans = current.groupBy("slice", "metric").agg(
        F.count(F.lit(1)).alias("present"), F.count_if(F.col("value").isNull()).alias("null_values"))
    return (reports.join(spans, ["slice", "metric"], "left")
            .select("slice", "metric",
                    F.coalesce("present", F.lit(0)).alias("present"),
                    (F.lit(expected) - F.coalesce("present", F.lit(0))).cast("long").alias("missing"),
                    F.coalesce("null_values", F.lit(0)).alias("null_values"),
                    "reports"))

"""Data-quality rules and audits for the raw event logs and the detector settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.config import DETECTORS, METRICS
from metricwatch.functions.timefns import bucket_start, micros_between, plus_seconds

WEEK_SECONDS = 7 * 86_400


def _time_rules() -> list[tuple[str, Column]]:
    late_ok = F.col("time") <= F.col("ingested_at")
    fresh_ok = F.col("time") >= plus_seconds("ingested_at", -WEEK_SECONDS)
    return [("future_time", ~late_ok), ("stale_time", ~fresh_ok)]


def feed_rules() -> list[tuple[str, Column]]:
    """Feed rules in order; the first one broken is a row's rejection reason."""
    return [("null_user", F.col("user_id").isNull()),
            ("null_time", F.col("time").isNull()),
            ("bad_action", ~F.coalesce(F.col("action").isin("view", "like"), F.lit(False))),
            *_time_rules()]


def message_rules() -> list[tuple[str, Column]]:
    """Message rules in order (no action column; the receiver must be known too)."""
    return [("null_user", F.col("user_id").isNull() | F.col("receiver_id").isNull()),
            ("null_time", F.col("time").isNull()),
            *_time_rules()]


def reject_reason(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first broken rule, NULL for a valid row."""
    expr = None
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def duplicate_profile(events: DataFrame, source: str) -> DataFrame:
    """Per day of ``time``: rows, exact repeats and re-deliveries (equal but for ``ingested_at``).

    Two aggregations over all columns (NULLs group together): distinct rows,
    then distinct rows without the arrival time; both combine map-side.
    """
    cols = events.columns
    body = [c for c in cols if c != "ingested_at"]
    per_row = events.withColumn("day", F.to_date("time")).groupBy("day", *cols).agg(F.count(F.lit(1)).alias("_n"))
    per_event = per_row.groupBy("day", *body).agg(F.count(F.lit(1)).alias("_copies"), F.sum("_n").alias("_rows"))
    daily = per_event.groupBy("day").agg(F.sum("_rows").alias("rows"), F.sum("_copies").alias("_distinct"),
                                         F.count(F.lit(1)).alias("_events"))
    return daily.select(F.lit(source).alias("source"), "day", "rows",
                        (F.col("rows") - F.col("_distinct")).alias("exact_repeats"),
                        (F.col("_distinct") - F.col("_events")).alias("redelivered"))


def lateness_profile(events: DataFrame, source: str, allowance_seconds: int = 3600,
                     bucket_seconds: int = 900) -> DataFrame:
    """Per hour of ``time``: rows, rows arriving after bucket end + allowance, worst lag in seconds."""
    ev = events.where(F.col("time").isNotNull())
    bucket_end = plus_seconds(bucket_start("time", bucket_seconds), bucket_seconds)
    late = F.col("ingested_at") >= plus_seconds(bucket_end, allowance_seconds)
    lag_us = micros_between("time", "ingested_at")
    return (ev.groupBy(bucket_start("time", 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
                 F.max(lag_us).alias("_lag"))
            .select(F.lit(source).alias("source"), "hour", "rows", "late_rows",
                    F.floor(F.col("_lag") / F.lit(1_000_000)).cast("long").alias("max_lag_s")))


def settings_problems(settings: DataFrame) -> DataFrame:
    """One row per problem in the detector settings: missing, repeated, bad or unknown rows."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(d).alias("detector"))
                      for m in METRICS for d in DETECTORS])
    expected = settings.sparkSession.range(1).select(F.inline(pairs))
    missing = (expected.join(settings.select("metric", "detector"), ["metric", "detector"], "left_anti")
               .withColumn("problem", F.lit("missing")))
    repeated = (settings.groupBy("metric", "detector").agg(F.count(F.lit(1)).alias("_n"))
                .where("_n > 1").join(expected, ["metric", "detector"], "left_semi")
                .select("metric", "detector", F.lit("repeated").alias("problem")))
    bad_rolling = (F.col("detector") == "rolling") & (
        F.col("window_rows").isNull() | (F.col("window_rows") < 1) | F.col("k").isNull() | (F.col("k") <= 0))
    bad_seasonal = (F.col("detector") == "seasonal") & (
        F.col("smooth_slots").isNull() | (F.col("smooth_slots") < 1) | F.col("k").isNull() | (F.col("k") <= 0)
        | F.col("pre_offset").isNull() | F.col("post_offset").isNull())
    known = F.coalesce(F.col("metric").isin(*METRICS) & F.col("detector").isin(*DETECTORS), F.lit(False))
    per_row = settings.select(
        "metric", "detector",
        F.when(~known, F.lit("unknown"))
         .when(F.coalesce(bad_rolling, F.lit(False)), F.lit("bad_rolling"))
         .when(F.coalesce(bad_seasonal, F.lit(False)), F.lit("bad_seasonal")).alias("problem")
    ).where(F.col("problem").isNotNull())
    return missing.select("metric", "detector", "problem").unionByName(repeated).unionByName(per_row)

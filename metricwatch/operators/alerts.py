"""Alert records: ids, de-duplication against the log, messages and log audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.config import MonitorSettings, by_metric
from metricwatch.functions.text import alert_message, escape_markdown, shortest_decimal, ts_text
from metricwatch.functions.timefns import micros_between, ntz

ALERT_KEY = ("detector", "slice", "metric", "bucket")

ALERT_LOG_COLUMNS = ("alert_id", "detector", "slice", "metric", "bucket", "value", "lower", "upper",
                     "deviation_pct", "sent_at", "destination", "message")


def alert_id(detector="detector", slice_="slice", metric="metric", bucket="bucket", *more):
    """16 lower-case hex digits from (detector, slice, metric, bucket) and ``more``: equal on every rerun."""
    key = F.concat_ws("\u001f", F.col(detector), F.col(slice_), F.col(metric), ts_text(F.col(bucket)), *more)
    return F.substring(F.sha2(key, 256), 1, 16)


def to_alert_records(verdicts: DataFrame, detector: str, settings: MonitorSettings,
                     slice_col: str | None = None, sent_at: dt.datetime | Column | None = None,
                     mention: str | None = None) -> DataFrame:
    """One alert-log row per anomalous verdict, with destination, label and message text.

    ``verdicts`` holds ``metric, bucket, value, lower, upper, deviation_pct`` (and
    ``slice_col`` when it is per slice; otherwise the slice is ``'all'``).
    """
    specs = settings.seasonal if detector == "seasonal" else settings.rolling
    dest = by_metric({m: s.destination for m, s in specs.items()})
    label = by_metric({m: s.label for m, s in specs.items()})
    chart = by_metric({m: s.chart_url for m, s in specs.items()})
    board = by_metric({m: s.dashboard_url for m, s in specs.items()})
    rows = (verdicts.where(F.col("is_anomaly"))
            .withColumn("detector", F.lit(detector))
            .withColumn("slice", F.col(slice_col) if slice_col else F.lit("all"))
            .withColumn("destination", dest)
            .withColumn("label", label)
            .withColumn("alert_id", alert_id())
            .withColumn("sent_at", sent_at if isinstance(sent_at, Column)
                        else ntz(sent_at) if sent_at else F.lit(None).cast("timestamp_ntz"))
            .withColumn("message", alert_message(F.lit(detector), label, F.col("bucket"), F.col("value"),
                                                 F.col("deviation_pct"), chart, board, mention)))
    return rows.select(*ALERT_LOG_COLUMNS, "label")


def addressed_to(records: DataFrame, destination: str | None) -> DataFrame:
    """Alert records for one chat (null: each metric's own), with an id for every alert and chat."""
    chat = F.col("destination") if destination is None else F.lit(destination)
    return records.withColumn("destination", chat).withColumn(
        "alert_id", alert_id("detector", "slice", "metric", "bucket", "destination"))


def not_yet_logged(candidates: DataFrame, log: DataFrame, key: tuple[str, ...] = ALERT_KEY) -> DataFrame:
    """Candidates whose ``key`` (detector, slice, metric, bucket) is not in the log (exact match)."""
    return candidates.join(log.select(*key).distinct(), list(key), "left_anti")


def first_sends(log: DataFrame) -> DataFrame:
    """The first alert per (detector, slice, metric, bucket): earliest ``sent_at``, then smallest id.

    A ``min`` over a struct led by (sent_at, alert_id) is a plain aggregate, so a
    key repeated many times is folded map-side instead of landing in one task.
    """
    rest = [c for c in log.columns if c not in ALERT_KEY and c not in ("sent_at", "alert_id")]
    first = F.min(F.struct("sent_at", "alert_id", *rest)).alias("_first")
    return (log.groupBy(*ALERT_KEY).agg(first)
            .select(*[F.col(f"_first.{c}").alias(c) if c not in ALERT_KEY else F.col(c) for c in log.columns]))


def resend_audit(log: DataFrame) -> DataFrame:
    """Keys alerted more than once, with send count, first/last send and destination count."""
    return (log.groupBy(*ALERT_KEY)
            .agg(F.count(F.lit(1)).alias("sends"),
                 F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at"),
                 F.count_distinct("destination").alias("destinations"))
            .where(F.col("sends") > 1))


def volume_by_destination(log: DataFrame) -> DataFrame:
    """Daily sends per destination, distinct alerts among them and distinct slices."""
    return (log.withColumn("day", F.to_date("sent_at"))
            .groupBy("destination", "day")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_distinct(*ALERT_KEY).alias("distinct_alerts"),
                 F.count_distinct("slice").alias("slices")))


def delivery_lag(log: DataFrame, bucket_seconds: int = 900) -> DataFrame:
    """Per destination and day of the first send: alerts, mean and worst delay after the bucket closed.

    Only the first send of each (detector, slice, metric, bucket) counts; the
    delay is whole seconds from the bucket's end to that send.  Mean and max are
    plain aggregates, so a busy destination-day never gathers its alerts in one task.
    """
    first = first_sends(log)
    lag_us = micros_between(F.timestamp_add("SECOND", F.lit(bucket_seconds), F.col("bucket")), F.col("sent_at"))
    lag = F.floor(lag_us / F.lit(1_000_000)).cast("long")
    return (first.withColumn("day", F.to_date("sent_at")).withColumn("_lag", lag)
            .groupBy("destination", "day")
            .agg(F.count(F.lit(1)).alias("alerts"), F.avg("_lag").alias("mean_lag_s"),
                 F.max("_lag").alias("max_lag_s")))


def escaped_fields(log: DataFrame) -> DataFrame:
    """Alert fields as Markdown-safe text: slice, bucket, value and deviation."""
    return log.select(
        "alert_id",
        escape_markdown("slice").alias("slice_md"),
        escape_markdown(ts_text("bucket")).alias("bucket_md"),
        escape_markdown(shortest_decimal("value")).alias("value_md"),
        escape_markdown(F.col("deviation_pct").cast("string")).alias("deviation_md"))

"""Detection over many series at once: the pre-aggregated metric points per slice.

Every grouping, window and join carries the ``slice`` key, so the work spreads
over the cluster by series.  The reduction of re-reported points is a plain
aggregate per (slice, metric, bucket).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.config import (BUCKET_SECONDS, DAY_SECONDS, DEFAULT_AS_OF, FEED_METRICS, MESSAGE_METRICS,
                                ROLLING_SPAN_SECONDS, SEASONAL_SPAN_SECONDS, MonitorSettings)
from metricwatch.functions.timefns import bucket_start, ntz, plus_seconds
from metricwatch.operators import alerts, points, rolling, rollup, seasonal
from metricwatch.plans import checks, product
from metricwatch.sources import schemas, store, tables

KEYS = ["slice"]
SPAN_START = dt.datetime(2025, 3, 3)
SPAN_BUCKETS = 1344


def _series(spark: SparkSession, data_dir: str, lo: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Current point values with ``lo <= bucket`` and ``bucket + 15 min <= as_of``."""
    pts = tables.metric_points(spark, data_dir).where(
        (F.col("bucket") >= ntz(lo)) & (F.col("bucket") <= ntz(as_of - dt.timedelta(seconds=BUCKET_SECONDS))))
    # One row per series and bucket, used for both history and today: materialised once.
    return store.cut_lineage(points.current_points(pts).select("slice", "metric", "bucket", "value"))


def _of_slices(events: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """slice, bucket, users and ``counts`` of the whole product, each country, each OS and each country/OS.

    The events of a user and bucket are brought together once and counted per country and OS; only
    these counts are repeated for the slices that they belong to.
    """
    country, os_name = (F.nullif(F.lower(F.trim(c)), F.lit("")).alias(c) for c in ("country", "os"))
    marked = events.where("time IS NOT NULL").select(
        country, os_name, bucket_start("time", BUCKET_SECONDS).alias("bucket"), "user_id", *[c.alias(n) for n, c in counts.items()])
    per_user = (rollup.dealt_out(marked, "bucket", "user_id").groupBy("country", "os", "bucket", "user_id")
                .agg(*[F.count_if(n).alias(n) for n in counts]))
    names = F.array(F.lit("all"), F.col("country"), F.col("os"), F.concat("country", F.lit("/"), "os"))
    sliced = per_user.select(F.explode(F.array_distinct(F.array_compact(names))).alias("slice"), "bucket", "user_id", *counts)
    sums = [F.sum(n).alias(n) for n in counts]
    return (sliced.groupBy("slice", "bucket", "user_id").agg(*sums)
            .groupBy("slice", "bucket").agg(F.count("user_id").alias("users"), *sums))


def _slice_series(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The six metrics of every slice as one long series."""
    post = F.col("post_id").isNotNull()
    of_feed = _of_slices(feed, {"views": (F.col("action") == "view") & post, "likes": (F.col("action") == "like") & post})
    of_feed = of_feed.withColumnRenamed("users", "feed_users").withColumn("ctr", rollup.ctr_of(F.col("likes"), F.col("views")))
    of_messages = _of_slices(messages, {"messages": F.col("user_id").isNotNull()}).withColumnRenamed("users", "msg_users")
    return (rollup.to_long(of_feed, FEED_METRICS, KEYS).unionByName(rollup.to_long(of_messages, MESSAGE_METRICS, KEYS)))


def slice_points_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Metric points of the whole product, each country, each OS and each country/OS, from the event logs.

    They are stored, by day, as the ``metric_points`` table of the folder ``<root>/slice_points``,
    which the slice checks take as ``points_dir``; a rerun replaces the days it finds.
    """
    series = _slice_series(tables.feed_actions(spark, data_dir), tables.message_actions(spark, data_dir))
    folder = os.path.join(root or store.dataset_root(spark, data_dir), "slice_points")
    reported = series.withColumn("reported_at", plus_seconds("bucket", BUCKET_SECONDS))
    store.write_partitioned(reported.withColumn("day", F.to_date("bucket")).repartition("day", "metric"),
                            tables.table_path(folder, "metric_points"), ["day"])
    return tables.metric_points(spark, folder).select("slice", "metric", "bucket", "value")


def alert_drilldown(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """For each metric that alerts, every slice's value in the alerting bucket and a day earlier.

    Only the events of these buckets are read.  A slice without events in one of them counts
    zero there; its CTR is NULL.
    """
    day = dt.timedelta(days=1)
    latest = rollup.latest_per_series(product.seasonal_verdicts_today(spark, data_dir, as_of))
    found = latest.where("is_anomaly").select("metric", F.col("bucket").alias("at")).collect()  # one row a metric
    alerting = spark.createDataFrame(found, "metric string, at timestamp_ntz")
    due = F.lit(False)
    for start in sorted({b for r in found for b in (r["at"], r["at"] - day)}):
        due = due | ((F.col("time") >= ntz(start)) & (F.col("time") < ntz(start + dt.timedelta(seconds=BUCKET_SECONDS))))
    series = _slice_series(tables.feed_actions(spark, data_dir).where(due), tables.message_actions(spark, data_dir).where(due))
    before = plus_seconds("at", -DAY_SECONDS)
    none = F.when(F.col("metric") != "ctr", F.lit(0.0))
    return (series.join(F.broadcast(alerting), "metric").where((F.col("bucket") == F.col("at")) | (F.col("bucket") == before))
            .groupBy("metric", "slice", F.col("at"))
            .agg(F.max(F.when(F.col("bucket") == F.col("at"), F.col("value"))).alias("now"),
                 F.max(F.when(F.col("bucket") == before, F.col("value"))).alias("then"))
            .select("metric", "slice", F.col("at").alias("bucket"), F.coalesce("now", none).alias("value"),
                    F.coalesce("then", none).alias("value_prev"))
            .withColumn("change", F.col("value") - F.col("value_prev")))


def metric_points_compact(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the points into the stored current-value table, day by day.

    The stored days and the new reports are reduced together with the same
    rule, so later reports replace earlier ones and a replay changes nothing.
    """
    path = os.path.join(root or store.dataset_root(spark, data_dir), "metric_points_current")
    current = store.DayTable(spark, path, schemas.METRIC_POINTS)
    current.merge(tables.metric_points(spark, data_dir), points.current_points)
    return current.read()


def metric_points_gaps(spark: SparkSession, data_dir: str, first_bucket: dt.datetime = SPAN_START,
                       buckets: int = SPAN_BUCKETS) -> DataFrame:
    """Per reported series: present and missing quarter-hours, NULL values and report count."""
    last = first_bucket + dt.timedelta(seconds=BUCKET_SECONDS * (buckets - 1))
    return points.completeness(tables.metric_points(spark, data_dir), first_bucket, last, buckets)


def _settings(spark: SparkSession, data_dir: str) -> MonitorSettings:
    return tables.load_settings(spark, data_dir)


def slice_seasonal_profile(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Seasonal band per slice, metric and slot from nine days of points (no offsets)."""
    series = _series(spark, data_dir, as_of - dt.timedelta(seconds=SEASONAL_SPAN_SECONDS), as_of)
    history, _ = seasonal.split_history_today(series, as_of)
    band = seasonal.seasonal_band(seasonal.slot_quartiles(history, KEYS), _settings(spark, data_dir), KEYS,
                                  offsets=False)
    return band.select("slice", "metric", "slot", "q1", "q3", "lo", "hi", "lower", "upper")


def slice_seasonal_verdicts_today(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                                  points_dir: str | None = None) -> DataFrame:
    """Seasonal verdict for every bucket of the last day in every slice and metric."""
    series = _series(spark, points_dir or data_dir, as_of - dt.timedelta(seconds=SEASONAL_SPAN_SECONDS), as_of)
    return seasonal.seasonal_verdicts(series, as_of, _settings(spark, data_dir), KEYS, offsets=False)


def slice_seasonal_check(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         points_dir: str | None = None) -> DataFrame:
    """Latest seasonal verdict per slice and metric; the points may lie in a folder of their own."""
    return rollup.latest_per_series(slice_seasonal_verdicts_today(spark, data_dir, as_of, points_dir), KEYS)


def slice_rolling_verdicts_today(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                                 points_dir: str | None = None) -> DataFrame:
    """Rolling verdict for every bucket of the last 85,000 s in every slice and metric."""
    series = _series(spark, points_dir or data_dir, as_of - dt.timedelta(seconds=ROLLING_SPAN_SECONDS), as_of)
    return rolling.rolling_verdicts(series, _settings(spark, data_dir), KEYS)


def slice_rolling_check(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        points_dir: str | None = None) -> DataFrame:
    """Latest rolling verdict per slice and metric; the points may lie in a folder of their own."""
    return rollup.latest_per_series(slice_rolling_verdicts_today(spark, data_dir, as_of, points_dir), KEYS)


def top_anomalous_slices(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         top: int = 20) -> DataFrame:
    """The ``top`` slices with the most anomalous buckets over the last day.

    A global ``orderBy(...).limit`` runs as a per-partition top-k and a small
    merge, so no single task sees every slice.
    """
    counts = (slice_seasonal_verdicts_today(spark, data_dir, as_of).where(F.col("is_anomaly"))
              .groupBy("slice").agg(F.count(F.lit(1)).alias("anomalies")))
    best = counts.orderBy(F.col("anomalies").desc(), F.col("slice").asc()).limit(top)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("anomalies").desc(), F.col("slice").asc())
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


def slice_alert_outbox(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       root: str | None = None) -> DataFrame:
    """Alert records for anomalous slice verdicts the log lacks; appended to the log."""
    settings = checks.require_valid_settings(spark, data_dir)
    verdicts = slice_seasonal_check(spark, data_dir, as_of)
    candidates = alerts.to_alert_records(verdicts, "seasonal", settings, slice_col="slice", sent_at=as_of)
    stamp = as_of.strftime("%Y%m%dT%H%M%S")
    added = checks.append_alerts(spark, data_dir, candidates, f"seasonal-slices-{stamp}", root)
    label = alerts.by_metric({m: s.label for m, s in settings.seasonal.items()})
    return added.select("slice", "metric", "bucket", "value", "lower", "upper", "deviation_pct",
                        label.alias("label"), "destination")

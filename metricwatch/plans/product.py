"""Jobs on the six product metrics rolled up from the two event logs.

Every function takes ``(spark, data_dir)`` plus keyword parameters with
defaults (``as_of`` is the check time) and returns a DataFrame.  Each scan is
restricted to the time range the job needs, and the filter reaches the Parquet
reader as a pushed predicate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.config import (BUCKET_SECONDS, DAY_SECONDS, DEFAULT_AS_OF, FEED_METRICS, MESSAGE_METRICS,
                                ROLLING_SPAN_SECONDS, SEASONAL_SPAN_SECONDS, MonitorSettings, by_metric)
from metricwatch.functions.timefns import floor_to, ntz, plus_seconds, time_slot
from metricwatch.operators import rolling, rollup, seasonal
from metricwatch.sources import store, tables

SECOND = dt.timedelta(seconds=1)


def _ago(as_of: dt.datetime, seconds: int) -> dt.datetime:
    return as_of - seconds * SECOND


def _events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.feed_actions(spark, data_dir), tables.message_actions(spark, data_dir)


# ---------------------------------------------------------------- rollups of the last day

def feed_metrics_today(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Feed metrics of the closed buckets among events of the last 24 hours (oldest bucket partial)."""
    feed = tables.feed_actions(spark, data_dir)
    wide = rollup.feed_rollup(rollup.in_time_range(feed, _ago(as_of, DAY_SECONDS), as_of))
    return rollup.closed_only(wide, as_of)


def message_metrics_today(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Messenger metrics of the closed buckets among events of the last 24 hours."""
    msgs = tables.message_actions(spark, data_dir)
    wide = rollup.message_rollup(rollup.in_time_range(msgs, _ago(as_of, DAY_SECONDS), as_of))
    return rollup.closed_only(wide, as_of)


def feed_metrics_history(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Feed metrics over the nine days before the last day: the seasonal history scan."""
    feed = tables.feed_actions(spark, data_dir)
    lo, hi = _ago(as_of, SEASONAL_SPAN_SECONDS), _ago(as_of, DAY_SECONDS)
    return rollup.feed_rollup(rollup.in_time_range(feed, lo, hi))


def metrics_long_today(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The six metrics of the last day as one long series ``(metric, bucket, value)``."""
    return (rollup.to_long(feed_metrics_today(spark, data_dir, as_of), FEED_METRICS)
            .unionByName(rollup.to_long(message_metrics_today(spark, data_dir, as_of), MESSAGE_METRICS)))


def latest_closed_values(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Newest non-null value of each metric among the last day's closed buckets."""
    series = metrics_long_today(spark, data_dir, as_of).where(F.col("value").isNotNull())
    return rollup.latest_per_series(series).select("metric", "bucket", "value")


def gap_filled_metrics(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The last day's six metrics with every bucket present; an empty bucket counts zero."""
    feed, msgs = _events(spark, data_dir)
    lo = _ago(as_of, DAY_SECONDS)
    first = floor_to(lo, BUCKET_SECONDS)
    last = floor_to(as_of, BUCKET_SECONDS) - BUCKET_SECONDS * SECOND
    return rollup.gap_filled_product_series(feed, msgs, lo, as_of, first, last)


def day_over_day_metrics(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         how: str = "left") -> DataFrame:
    """Each closed bucket of the rolling check's day beside the same time of day yesterday.

    With ``how="inner"``, buckets that yesterday lacks are left out.
    """
    feed, msgs = _events(spark, data_dir)
    today = rollup.product_series(feed, msgs, _ago(as_of, ROLLING_SPAN_SECONDS), as_of, closed_at=as_of)
    yday = rollup.product_series(feed, msgs, _ago(as_of, ROLLING_SPAN_SECONDS + DAY_SECONDS),
                                 _ago(as_of, DAY_SECONDS))
    prev = yday.select("metric", F.col("bucket").alias("bucket_prev"), F.col("value").alias("value_prev"))
    return (today.withColumn("bucket_prev", plus_seconds("bucket", -DAY_SECONDS))
            .join(prev, ["metric", "bucket_prev"], how)
            .select("metric", "bucket", "value", "bucket_prev", "value_prev"))


# ---------------------------------------------------------------- whole-log rollups

def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily growth of each metric over the quarter-hours that both the day and the day before have."""
    series = rollup.product_series(*_events(spark, data_dir), None, None).where(F.col("value").isNotNull())
    # Every value counts for its own bucket and, as the earlier value, for the same one a day later.
    uses = F.array(F.struct("bucket", "value", F.lit(None).cast("double").alias("prev")),
                   F.struct(plus_seconds("bucket", DAY_SECONDS).alias("bucket"), F.lit(None).cast("double").alias("value"),
                            F.col("value").alias("prev")))
    matched = (series.select("metric", F.inline(uses)).groupBy("metric", "bucket")
               .agg(F.max("value").alias("value"), F.max("prev").alias("prev"))
               .where("value IS NOT NULL AND prev IS NOT NULL"))
    daily = matched.groupBy("metric", F.to_date("bucket").alias("day")).agg(
        F.count("*").alias("matched"), F.avg("value").alias("mean_value"), F.avg("prev").alias("mean_prev"))
    growth = F.try_divide(100 * (F.col("mean_value") - F.col("mean_prev")), F.col("mean_prev"))
    return daily.withColumn("growth_pct", growth)


def approx_active_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct feed users per bucket over the whole log (relative error ~1%)."""
    return rollup.approx_feed_users(tables.feed_actions(spark, data_dir), rsd=rsd)


def feed_metrics_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed metrics per country (as stored; NULL is its own group) and bucket, whole log."""
    return rollup.feed_rollup(tables.feed_actions(spark, data_dir), keys=["country"])


def message_metrics_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messenger metrics per sender country and bucket, whole log."""
    return rollup.message_rollup(tables.message_actions(spark, data_dir), keys=["country"])


# ---------------------------------------------------------------- seasonal detector

def seasonal_series(spark: SparkSession, data_dir: str, as_of: dt.datetime,
                    bucket_seconds: int = BUCKET_SECONDS, keys=()) -> DataFrame:
    """The six metrics per closed bucket from events of the ten days up to ``as_of``.

    The series feeds both the history profile and today's verdicts.  It is one
    row per series and bucket, so it is materialised once in the shared
    checkpoint folder; the event logs are scanned once, not once per use.
    """
    feed, msgs = _events(spark, data_dir)
    return store.cut_lineage(rollup.product_series(feed, msgs, _ago(as_of, SEASONAL_SPAN_SECONDS), as_of,
                                                   closed_at=as_of, bucket_seconds=bucket_seconds, keys=keys))


def slot_quartiles(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per metric and time of day: count and exact quartiles of the nine history days."""
    history, _ = seasonal.split_history_today(seasonal_series(spark, data_dir, as_of), as_of)
    return seasonal.slot_quartiles(history)


def seasonal_profile(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per metric and slot: quartiles, raw fences plus ``pre``, smoothed bounds plus ``post``."""
    settings = tables.load_settings(spark, data_dir)
    band = seasonal.seasonal_band(slot_quartiles(spark, data_dir, as_of), settings)
    return band.select("metric", "slot", "q1", "q3", "lo", "hi", "lower", "upper")


def seasonal_verdicts_today(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                            settings: MonitorSettings | None = None) -> DataFrame:
    """Seasonal verdict for every non-null bucket of the last day whose slot has history."""
    settings = settings or tables.load_settings(spark, data_dir)
    return seasonal.seasonal_verdicts(seasonal_series(spark, data_dir, as_of), as_of, settings)


def _with_label(verdicts: DataFrame, settings_specs: dict) -> DataFrame:
    label = by_metric({m: s.label for m, s in settings_specs.items()})
    return (verdicts.where(F.col("is_anomaly")).withColumn("label", label)
            .select("metric", "bucket", "label", "value", "lower", "upper", "deviation_pct"))


def seasonal_anomalies_today(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Only the out-of-band buckets of the last day, with the metric's display label."""
    settings = tables.load_settings(spark, data_dir)
    return _with_label(seasonal_verdicts_today(spark, data_dir, as_of, settings), settings.seasonal)


def latest_seasonal(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    settings: MonitorSettings | None = None) -> DataFrame:
    """The seasonal check's verdict: per metric, the latest scored bucket of the last day."""
    return rollup.latest_per_series(seasonal_verdicts_today(spark, data_dir, as_of, settings))


def hourly_seasonal_check(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Seasonal check on hourly buckets without the growth offsets (suits sparse streams)."""
    settings = tables.load_settings(spark, data_dir)
    series = seasonal_series(spark, data_dir, as_of, bucket_seconds=3600)
    verdicts = seasonal.seasonal_verdicts(series, as_of, settings, offsets=False)
    return rollup.latest_per_series(verdicts).select(*seasonal.VERDICT_COLUMNS)


def outage_aware_seasonal_check(spark: SparkSession, data_dir: str,
                                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Seasonal check where an empty bucket is a zero, so a total outage is judged."""
    settings = tables.load_settings(spark, data_dir)
    feed, msgs = _events(spark, data_dir)
    lo = _ago(as_of, SEASONAL_SPAN_SECONDS)
    first = floor_to(lo, BUCKET_SECONDS)
    last = floor_to(as_of, BUCKET_SECONDS) - BUCKET_SECONDS * SECOND
    series = store.cut_lineage(rollup.gap_filled_product_series(feed, msgs, lo, as_of, first, last))
    verdicts = seasonal.seasonal_verdicts(series, as_of, settings)
    return rollup.latest_per_series(verdicts).select(*seasonal.VERDICT_COLUMNS)


def seasonal_check_by_country(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Latest seasonal verdict per country and metric (offsets are product-wide, so none)."""
    settings = tables.load_settings(spark, data_dir)
    series = seasonal_series(spark, data_dir, as_of, keys=["country"])
    verdicts = seasonal.seasonal_verdicts(series, as_of, settings, keys=["country"], offsets=False,
                                          null_safe=["country"])
    return rollup.latest_per_series(verdicts, keys=["country"]).select("country", *seasonal.VERDICT_COLUMNS)


# ---------------------------------------------------------------- rolling detector

def rolling_series(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    """The six metrics per closed bucket from events of the rolling check's 85,000 s."""
    feed, msgs = _events(spark, data_dir)
    return rollup.product_series(feed, msgs, _ago(as_of, ROLLING_SPAN_SECONDS), as_of, closed_at=as_of)


def rolling_bands(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Chart band per metric and bucket: IQR fences of the window including the bucket."""
    settings = tables.load_settings(spark, data_dir)
    return rolling.rolling_bands(rolling_series(spark, data_dir, as_of), settings)


def rolling_verdicts_today(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                           settings: MonitorSettings | None = None) -> DataFrame:
    """Rolling verdict for every bucket, each against the band of the buckets before it."""
    settings = settings or tables.load_settings(spark, data_dir)
    return rolling.rolling_verdicts(rolling_series(spark, data_dir, as_of), settings)


def rolling_sigma_band(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Three-sigma band of the window including each bucket, with its verdict."""
    settings = tables.load_settings(spark, data_dir)
    return rolling.rolling_sigma_band(rolling_series(spark, data_dir, as_of), settings)


def rolling_anomalies_today(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Only the out-of-band buckets under the rolling detector, with display labels."""
    settings = tables.load_settings(spark, data_dir)
    return _with_label(rolling_verdicts_today(spark, data_dir, as_of, settings), settings.rolling)


def latest_rolling(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   settings: MonitorSettings | None = None) -> DataFrame:
    """The rolling check's verdict: per metric, its latest bucket."""
    return rollup.latest_per_series(rolling_verdicts_today(spark, data_dir, as_of, settings))


# ---------------------------------------------------------------- chart series

def seasonal_chart_series(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          settings: MonitorSettings | None = None, series: DataFrame | None = None,
                          latest: DataFrame | None = None) -> DataFrame:
    """For alerting metrics: twelve observed hours in the band, the band twelve hours ahead.

    Today's buckets before ``cut = floor(as_of) - 12 h`` move one day ahead with
    a NULL value (the forecast half); later ones keep their value.  ``series``
    and ``latest`` let a check run pass the bucket series and verdicts it has
    already materialised.
    """
    settings = settings or tables.load_settings(spark, data_dir)
    series = series if series is not None else seasonal_series(spark, data_dir, as_of)
    history, today = seasonal.split_history_today(series, as_of)
    band = seasonal.seasonal_band(seasonal.slot_quartiles(history), settings)
    if latest is None:
        latest = rollup.latest_per_series(seasonal.seasonal_verdicts(series, as_of, settings))
    alerting = latest.where(F.col("is_anomaly")).select("metric")
    cut = ntz(floor_to(as_of, BUCKET_SECONDS) - dt.timedelta(hours=12))
    forecast = F.col("is_forecast")
    rows = (today.join(alerting, "metric", "left_semi")
            .withColumn("is_forecast", F.col("bucket") < cut)
            .withColumn("bucket", F.when(forecast, plus_seconds("bucket", DAY_SECONDS)).otherwise(F.col("bucket")))
            .withColumn("value", F.when(forecast, F.lit(None).cast("double")).otherwise(F.col("value")))
            .withColumn("slot", time_slot("bucket")))
    title = by_metric({m: s.label for m, s in settings.seasonal.items()})
    return rollup.time_ordered(rows.join(band.select("metric", "slot", "lower", "upper"), ["metric", "slot"])
                               .withColumn("title", title)
                               .select("metric", "bucket", "value", "lower", "upper", "is_forecast", "title"))


def rolling_chart_series(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         settings: MonitorSettings | None = None, series: DataFrame | None = None,
                         latest: DataFrame | None = None) -> DataFrame:
    """For alerting metrics: today's line, yesterday's line and the band including each bucket."""
    settings = settings or tables.load_settings(spark, data_dir)
    series = series if series is not None else rolling_series(spark, data_dir, as_of)
    if latest is None:
        latest = rollup.latest_per_series(rolling.rolling_verdicts(series, settings))
    alerting = latest.where(F.col("is_anomaly")).select("metric")
    bands = rolling.rolling_bands(series.join(alerting, "metric", "left_semi"), settings)
    feed, msgs = _events(spark, data_dir)
    yday = rollup.product_series(feed, msgs, _ago(as_of, ROLLING_SPAN_SECONDS + DAY_SECONDS),
                                 _ago(as_of, DAY_SECONDS))
    prev = yday.select("metric", plus_seconds("bucket", DAY_SECONDS).alias("bucket"),
                       F.col("value").alias("value_prev"))
    title = by_metric({m: s.label for m, s in settings.rolling.items()})
    return rollup.time_ordered(bands.join(prev, ["metric", "bucket"], "left")
                               .withColumn("is_forecast", F.lit(False)).withColumn("title", title)
                               .select("metric", "bucket", "value", "value_prev", "lower", "upper", "is_forecast",
                                       "title"))

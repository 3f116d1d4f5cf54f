"""The scheduled checks and the alert log they feed.

A check run fixes one ``as_of`` and then, as one batch of Spark jobs:

1. refuses to run on broken detector settings;
2. computes the latest verdict of each of the six metrics;
3. writes the verdicts to a verdict table (one folder per detector and as_of);
4. appends one alert per anomalous verdict to the alert log unless the log
   already holds its (detector, slice, metric, bucket); rows in the log never
   change, so a rerun adds nothing, or only what late events have brought up;
5. writes chart series for the alerting metrics.

Odd values in one metric do not stop the others: divisions are ``try_divide``,
sums of very large values fall back to doubles, non-finite values become NULL, and
a metric whose value or band is NULL gets a NULL verdict and no alert.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.config import DEFAULT_AS_OF, MonitorSettings
from metricwatch.operators import alerts, quality, rolling, rollup, seasonal
from metricwatch.plans import product
from metricwatch.sources import schemas, store, tables


class SettingsError(ValueError):
    """The detector settings have problems; the check does not run."""


def require_valid_settings(spark: SparkSession, data_dir: str) -> MonitorSettings:
    """Stop when ``settings_problems`` finds anything; otherwise return the parsed settings."""
    raw = tables.monitor_settings(spark, data_dir)
    found = quality.settings_problems(raw)
    problems = found.limit(20).collect()
    if problems:
        listed = ", ".join(f"{r['metric']}/{r['detector']}: {r['problem']}" for r in problems)
        raise SettingsError(f"detector settings are not usable, {found.count()} problems: {listed}")
    return MonitorSettings.from_table(raw)


def _stamp(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y%m%dT%H%M%S")


def _root(spark: SparkSession, data_dir: str, root: str | None) -> str:
    return root or store.dataset_root(spark, data_dir)


def alert_log_path(root: str) -> str:
    return os.path.join(root, "alert_log_appends")


def current_alert_log(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The alert log as it stands: the input table plus every committed appended batch."""
    base = tables.alert_log(spark, data_dir)
    appended = store.read_batches(spark, alert_log_path(root), schemas.ALERT_LOG)
    return base if appended is None else base.unionByName(appended)


def append_alerts(spark: SparkSession, data_dir: str, candidates: DataFrame, batch_id: str,
                  root: str | None = None) -> DataFrame:
    """Append the candidates the log does not hold yet to batch ``batch_id``; return the whole batch.

    The log includes what earlier runs of the same batch added, so a rerun leaves those rows as they are.
    """
    root = _root(spark, data_dir, root)
    log = current_alert_log(spark, data_dir, root)
    new = alerts.not_yet_logged(candidates, log).select(*alerts.ALERT_LOG_COLUMNS)
    store.append_part(new, alert_log_path(root), batch_id)
    return store.read_batches(spark, alert_log_path(root), schemas.ALERT_LOG, batch_id)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _run(spark: SparkSession, data_dir: str, detector: str, as_of: dt.datetime, root: str | None) -> DataFrame:
    settings = require_valid_settings(spark, data_dir)
    root = _root(spark, data_dir, root)
    stamp = _stamp(as_of)
    # The bucket series is scanned and aggregated once; verdicts, alerts and charts reuse it.
    if detector == "seasonal":
        series = product.seasonal_series(spark, data_dir, as_of)
        latest = rollup.latest_per_series(seasonal.seasonal_verdicts(series, as_of, settings))
    else:
        series = store.cut_lineage(product.rolling_series(spark, data_dir, as_of))
        latest = rollup.latest_per_series(rolling.rolling_verdicts(series, settings))
    verdicts = _write_and_read(latest.select(*seasonal.VERDICT_COLUMNS),
                               os.path.join(root, "verdicts", detector, f"as_of={stamp}"))
    candidates = alerts.to_alert_records(verdicts, detector, settings, sent_at=as_of)
    append_alerts(spark, data_dir, candidates, f"{detector}-all-{stamp}", root)
    chart = product.seasonal_chart_series if detector == "seasonal" else product.rolling_chart_series
    _write_and_read(chart(spark, data_dir, as_of, settings, series=series, latest=verdicts),
                    os.path.join(root, "charts", detector, f"as_of={stamp}"))
    return verdicts


def seasonal_check_run(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       root: str | None = None) -> DataFrame:
    """The scheduled seasonal check: six verdicts written, alerts appended, charts written."""
    return _run(spark, data_dir, "seasonal", as_of, root)


def rolling_check_run(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      root: str | None = None) -> DataFrame:
    """The manual rolling check: six verdicts written, alerts appended, charts written."""
    return _run(spark, data_dir, "rolling", as_of, root)


def alert_log_merge(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    root: str | None = None) -> DataFrame:
    """Append the seasonal run's anomalous verdicts to the alert log; return the rows it adds.

    Keys already in the log are skipped, so it never gains a second alert; a rerun
    of the same as_of returns the rows it added before.
    """
    settings = require_valid_settings(spark, data_dir)
    verdicts = product.latest_seasonal(spark, data_dir, as_of, settings)
    candidates = alerts.to_alert_records(verdicts, "seasonal", settings, sent_at=as_of)
    added = append_alerts(spark, data_dir, candidates, f"seasonal-all-{_stamp(as_of)}", root)
    return added.select("alert_id", "detector", "slice", "metric", "bucket", "value", "lower", "upper",
                        "deviation_pct", "destination")


def alert_messages(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   root: str | None = None) -> DataFrame:
    """Chat text of each alert the seasonal run adds: heading, label, bucket, value, deviation, links."""
    settings = require_valid_settings(spark, data_dir)
    verdicts = product.latest_seasonal(spark, data_dir, as_of, settings)
    candidates = alerts.to_alert_records(verdicts, "seasonal", settings, sent_at=as_of)
    added = append_alerts(spark, data_dir, candidates, f"seasonal-all-{_stamp(as_of)}", root)
    return added.select("alert_id", "detector", "slice", "metric", "bucket", "destination", "message")


def manual_check_delivery(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          destination: str | None = "oncall-product", mention: str | None = "@duty_lead",
                          root: str | None = None) -> DataFrame:
    """Messages of a rolling check for one chat (null: each metric's own), mentioning one person.

    Alerts that the input log already has for that chat are left out; alerts sent
    only elsewhere are not.  The messages are appended to the alert log once.
    """
    settings = require_valid_settings(spark, data_dir)
    root, key = _root(spark, data_dir, root), (*alerts.ALERT_KEY, "destination")
    records = alerts.to_alert_records(product.latest_rolling(spark, data_dir, as_of, settings), "rolling", settings,
                                      sent_at=as_of, mention=mention)
    due = store.cut_lineage(alerts.not_yet_logged(alerts.addressed_to(records, destination),
                                                  tables.alert_log(spark, data_dir), key))
    new = alerts.not_yet_logged(due, current_alert_log(spark, data_dir, root), key)
    store.append_part(new.select(*alerts.ALERT_LOG_COLUMNS), alert_log_path(root), f"manual-all-{_stamp(as_of)}")
    return due.select("destination", "metric", "bucket", "label", "value", "deviation_pct", "message")


# ---------------------------------------------------------------- alert log maintenance and audits

def alert_log_dedup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Compact the alert log to the first send per key, written as a new table version."""
    root = _root(spark, data_dir, root)
    compact = alerts.first_sends(tables.alert_log(spark, data_dir)).select(*alerts.ALERT_LOG_COLUMNS)
    path = store.write_version(compact, os.path.join(root, "alert_log_compacted"))
    return spark.read.schema(schemas.ALERT_LOG).parquet(path)


def alert_resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts sent more than once for the same detector, slice, metric and bucket."""
    return alerts.resend_audit(tables.alert_log(spark, data_dir))


def alert_volume_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sends per destination, distinct alerts and slices among them."""
    return alerts.volume_by_destination(tables.alert_log(spark, data_dir))


def alert_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after a bucket closed its first alert went out, per destination and day."""
    return alerts.delivery_lag(tables.alert_log(spark, data_dir))


def escaped_alert_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert fields rendered as Markdown-safe text."""
    return alerts.escaped_fields(tables.alert_log(spark, data_dir))


def settings_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems in the detector settings (no rows when the settings are usable)."""
    return quality.settings_problems(tables.monitor_settings(spark, data_dir))


# ---------------------------------------------------------------- stored bucket tables

def _rollup_table(df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    store.write_partitioned(df.withColumn("day", F.to_date("bucket")), path, ["day"])
    return df.sparkSession.read.parquet(path).select(*columns)


def feed_bucket_rollup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Whole feed log as the quarter-hour bucket table, partitioned by day (reruns replace days)."""
    from metricwatch.operators import rollup
    wide = rollup.feed_rollup(tables.feed_actions(spark, data_dir))
    path = os.path.join(_root(spark, data_dir, root), "feed_buckets")
    return _rollup_table(wide, path, list(("bucket",) + rollup.FEED_COLUMNS))


def message_bucket_rollup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Whole message log as the quarter-hour bucket table, partitioned by day."""
    from metricwatch.operators import rollup
    wide = rollup.message_rollup(tables.message_actions(spark, data_dir))
    path = os.path.join(_root(spark, data_dir, root), "message_buckets")
    return _rollup_table(wide, path, list(("bucket",) + rollup.MESSAGE_COLUMNS))

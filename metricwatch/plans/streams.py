"""Streaming jobs over the raw logs and the metric points.

Each function starts its stream over the table in ``data_dir`` (a file-stream
source; in production point it at the landing folder the collector fills),
runs it until the available input is consumed (``availableNow``), and returns
the table it maintains.  Checkpoints and output tables live under the shared
dataset folder, so a restart resumes after the last committed micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from metricwatch.config import FEED_METRICS, MESSAGE_METRICS
from metricwatch.operators import rollup as batch_rollup
from metricwatch.plans import checks
from metricwatch.sources import schemas, store, tables
from metricwatch.streaming import alerts as stream_alerts
from metricwatch.streaming import dedup, points, rollup, slices


def _root(spark: SparkSession, data_dir: str, name: str, root: str | None) -> str:
    return os.path.join(root or store.dataset_root(spark, data_dir), "streams", name)


def source_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream of the table ``name`` in ``folder`` with its declared schema.

    The table is a folder of part files, or one or more files whose names start with its name;
    in ``catalog:<database>`` it is a table of the catalog.
    """
    if store.in_catalog(folder):
        reader = spark.readStream.option("maxFilesPerTrigger", max_files) if max_files else spark.readStream
        return tables.with_declared_types(reader.table(tables.catalog_name(folder, name)), name)
    reader = spark.readStream.schema(schemas.BY_NAME[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    table = tables.table_path(folder, name)
    if store.is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def _run_to_end(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _dedup(spark: SparkSession, data_dir: str, name: str, root: str | None, max_files: int | None) -> DataFrame:
    base = _root(spark, data_dir, f"{name}_dedup", root)
    out = os.path.join(base, "clean")
    schema = schemas.BY_NAME[name]
    writer = source_stream(spark, data_dir, name, max_files).writeStream.foreachBatch(
        dedup.dedup_batch_writer(out, schema))
    _run_to_end(writer, os.path.join(base, "checkpoint"))
    store.make_folder(spark, out)
    return spark.read.schema(schema).parquet(out).select(*schema.fieldNames())


def stream_feed_dedup(spark: SparkSession, data_dir: str, root: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Feed events without repeats or re-deliveries within 24 hours of the kept copy."""
    return _dedup(spark, data_dir, "feed_actions", root, max_files)


def stream_message_dedup(spark: SparkSession, data_dir: str, root: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Message events without repeats or re-deliveries within 24 hours of the kept copy."""
    return _dedup(spark, data_dir, "message_actions", root, max_files)


def _bucket_stream(spark: SparkSession, data_dir: str, name: str, kind: str, approx: bool,
                   root: str | None, max_files: int | None = None) -> str:
    base = _root(spark, data_dir, f"{name}_buckets" + ("_approx" if approx else ""), root)
    writer = source_stream(spark, data_dir, name, max_files).writeStream.foreachBatch(
        rollup.bucket_batch_writer(base, kind, approx))
    _run_to_end(writer, os.path.join(base, "checkpoint"))
    return base


def stream_feed_metrics(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Closed feed buckets (one-hour lateness allowance), each emitted once; exact users."""
    base = _bucket_stream(spark, data_dir, "feed_actions", rollup.FEED, False, root, max_files)
    return rollup.bucket_table(spark, base, rollup.FEED).select("bucket", *batch_rollup.FEED_COLUMNS)


def stream_message_metrics(spark: SparkSession, data_dir: str, root: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Closed messenger buckets (one-hour lateness allowance), each emitted once."""
    base = _bucket_stream(spark, data_dir, "message_actions", rollup.MESSAGE, False, root, max_files)
    return rollup.bucket_table(spark, base, rollup.MESSAGE).select("bucket", *batch_rollup.MESSAGE_COLUMNS)


def stream_feed_metrics_approx(spark: SparkSession, data_dir: str, root: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Closed feed buckets with HLL-sketched distinct users (fixed state per bucket)."""
    base = _bucket_stream(spark, data_dir, "feed_actions", rollup.FEED, True, root, max_files)
    return rollup.bucket_table(spark, base, rollup.FEED).select("bucket", *batch_rollup.FEED_COLUMNS)


def stream_points_upsert(spark: SparkSession, data_dir: str, root: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """The current-value table of the metric points, maintained from a stream of reports."""
    base = _root(spark, data_dir, "metric_points_current", root)
    writer = source_stream(spark, data_dir, "metric_points", max_files).writeStream.foreachBatch(
        points.points_batch_writer(base))
    _run_to_end(writer, os.path.join(base, "checkpoint"))
    return points.current_table(spark, base)


def _streamed_long(spark: SparkSession, feed_base: str, msg_base: str, streaming: bool) -> DataFrame:
    def read(base: str, kind: str, metrics, cols) -> DataFrame:
        df = rollup.bucket_stream(spark, base, kind) if streaming else rollup.bucket_table(spark, base, kind)
        return batch_rollup.to_long(df.select("bucket", *cols), metrics)
    return (read(feed_base, rollup.FEED, FEED_METRICS, batch_rollup.FEED_COLUMNS)
            .unionByName(read(msg_base, rollup.MESSAGE, MESSAGE_METRICS, batch_rollup.MESSAGE_COLUMNS)))


def _alert_stream(spark: SparkSession, data_dir: str, detector: str, root: str | None) -> DataFrame:
    settings = checks.require_valid_settings(spark, data_dir)
    feed_base = _bucket_stream(spark, data_dir, "feed_actions", rollup.FEED, False, root)
    msg_base = _bucket_stream(spark, data_dir, "message_actions", rollup.MESSAGE, False, root)
    base = _root(spark, data_dir, f"{detector}_alerts", root)
    out = os.path.join(base, "alerts")
    log_root = root or store.dataset_root(spark, data_dir)

    def history() -> DataFrame:
        return _streamed_long(spark, feed_base, msg_base, streaming=False)

    def append(candidates: DataFrame, batch_id: str) -> DataFrame:
        return checks.append_alerts(spark, data_dir, candidates, batch_id, log_root)

    writer = _streamed_long(spark, feed_base, msg_base, streaming=True).writeStream.foreachBatch(
        stream_alerts.alert_batch_writer(detector, settings, history, out, append))
    _run_to_end(writer, os.path.join(base, "checkpoint"))
    schema = "metric string, bucket timestamp_ntz, value double, lower double, upper double, deviation_pct bigint"
    return spark.read.schema(schema).parquet(out)


def stream_seasonal_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Anomalous streamed buckets under the seasonal band (history read from the bucket tables)."""
    return _alert_stream(spark, data_dir, "seasonal", root)


def stream_rolling_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Anomalous streamed buckets under the rolling band of their preceding buckets."""
    return _alert_stream(spark, data_dir, "rolling", root)


def stream_slice_alerts(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Anomalous points of every slice, each judged when it is first reported with a value; known alerts are left out."""
    settings = checks.require_valid_settings(spark, data_dir)
    base, log_root = _root(spark, data_dir, "slice_alerts", root), root or store.dataset_root(spark, data_dir)

    def append(candidates: DataFrame, batch_id: str) -> DataFrame:
        return checks.append_alerts(spark, data_dir, candidates, batch_id, log_root)

    writer = source_stream(spark, data_dir, "metric_points", max_files).writeStream.foreachBatch(
        slices.slice_batch_writer(spark, settings, tables.alert_log(spark, data_dir), base, append))
    _run_to_end(writer, os.path.join(base, "checkpoint"))
    return slices.alert_table(spark, base)

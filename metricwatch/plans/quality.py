"""Loading the raw logs: validation, de-duplication, quarantine, and audits of the dirt."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.operators import quality
from metricwatch.sources import store, tables


# Rules and quarantine columns of each log.
_LOADS = {
    "feed_actions": (quality.feed_rules, ["user_id", "action", "time", "ingested_at"]),
    "message_actions": (quality.message_rules, ["user_id", "receiver_id", "time", "ingested_at"]),
}


def _tagged(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw log with the first rule each row breaks, null for valid rows."""
    return tables.read_table(spark, data_dir, name).withColumn("_reason", quality.reject_reason(_LOADS[name][0]()))


def _load(spark: SparkSession, data_dir: str, name: str, root: str | None) -> DataFrame:
    """Write the clean table as a new version, so that readers and a failed load keep the old one."""
    _quarantine(spark, data_dir, name, root)
    clean = (_tagged(spark, data_dir, name).where(F.col("_reason").isNull()).drop("_reason")
             .dropDuplicates()                            # rows equal in every column kept once
             .withColumn("event_date", F.to_date("time")))
    # Large days are split over tasks and small ones share one, so a day has few files.
    path = store.write_version(clean.hint("rebalance", "event_date"),
                               os.path.join(root or store.dataset_root(spark, data_dir), "clean", name), ("event_date",))
    return spark.read.schema(clean.schema).parquet(path)


def _quarantine(spark: SparkSession, data_dir: str, name: str, root: str | None) -> DataFrame:
    """Write the invalid rows as a new version of the quarantine table."""
    rejects = (_tagged(spark, data_dir, name).where(F.col("_reason").isNotNull())
               .select(*_LOADS[name][1], F.col("_reason").alias("reason")))
    path = store.write_version(rejects, os.path.join(root or store.dataset_root(spark, data_dir), "quarantine", name))
    return spark.read.schema(rejects.schema).parquet(path)


def feed_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean feed table: valid rows, exact repeats dropped, partitioned by event date."""
    return _load(spark, data_dir, "feed_actions", root)


def feed_rejects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Quarantined feed rows with the first rule each breaks."""
    return _quarantine(spark, data_dir, "feed_actions", root)


def message_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean message table: valid rows, exact repeats dropped, partitioned by event date."""
    return _load(spark, data_dir, "message_actions", root)


def message_rejects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Quarantined message rows with the first rule each breaks."""
    return _quarantine(spark, data_dir, "message_actions", root)


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and re-delivered copies per log and day."""
    return (quality.duplicate_profile(tables.feed_actions(spark, data_dir), "feed")
            .unionByName(quality.duplicate_profile(tables.message_actions(spark, data_dir), "message")))


def late_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and hour: rows, rows a one-hour lateness allowance would lose, worst lag."""
    return (quality.lateness_profile(tables.feed_actions(spark, data_dir), "feed")
            .unionByName(quality.lateness_profile(tables.message_actions(spark, data_dir), "message")))

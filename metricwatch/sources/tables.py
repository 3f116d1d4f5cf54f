"""Read the monitor's tables from a folder of Parquet tables or from a catalog database, with declared schemas.

Where jobs take a ``data_dir``, ``catalog:<database>`` names a database of the session's catalog.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.config import MonitorSettings
from metricwatch.sources import schemas, store


# Event logs may be stored in a folder for each day of ``time``, as the ingestion jobs write them.
DAY_COLUMN = "event_date"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def catalog_name(data_dir: str, name: str) -> str:
    return f"{data_dir.removeprefix(store.CATALOG)}.{name}"


def with_declared_types(found: DataFrame, name: str) -> DataFrame:
    """The declared columns of a table, and the day that its folders are named for, if there is one."""
    day = [DAY_COLUMN] if DAY_COLUMN in found.columns else []
    return found.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.BY_NAME[name]], *day)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the declared schema of ``name``.

    A declared schema avoids a footer-inference pass over every file and pins the
    column types the jobs rely on; filters and projections still push down.
    """
    if store.in_catalog(data_dir):
        return with_declared_types(spark.read.table(catalog_name(data_dir, name)), name)
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(data_dir, name))


def feed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_actions")


def message_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_actions")


def metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_points")


def alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_log")


def monitor_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_settings")


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")


def load_settings(spark: SparkSession, data_dir: str) -> MonitorSettings:
    return MonitorSettings.from_table(monitor_settings(spark, data_dir))

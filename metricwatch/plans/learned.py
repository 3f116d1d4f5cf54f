"""Jobs on the learned band: judge past days, judge today with what is stored, and report how well the band fits."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.config import DEFAULT_AS_OF
from metricwatch.functions.timefns import ntz
from metricwatch.operators import learned, rollup
from metricwatch.sources import store, tables

FIRST_DAY = dt.date(2025, 3, 13)
LAST_DAY = dt.date(2025, 3, 16)
BANDS = "metric string, slot int, expected double, lower double, upper double, day date"


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())


def _folder(spark: SparkSession, data_dir: str, root: str | None) -> str:
    return os.path.join(root or store.dataset_root(spark, data_dir), "learned_bands")


def _stored(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    return spark.read.schema(BANDS).parquet(path).where(F.col("day").between(F.lit(first), F.lit(last)))


def _series(spark: SparkSession, data_dir: str, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """The six metrics of the quarter-hours from ``lo`` to before ``hi``."""
    feed, messages = tables.feed_actions(spark, data_dir), tables.message_actions(spark, data_dir)
    return rollup.product_series(feed, messages, lo, hi, closed_at=hi)


def learn(spark: SparkSession, data_dir: str, series: DataFrame, first: dt.date, last: dt.date,
          root: str | None = None) -> DataFrame:
    """Learn the bands of the days ``first`` to ``last`` and store them by day; learning a day again replaces it.

    ``series`` has to reach back 16 days before ``first``, as far as the log does.
    """
    lo = _midnight(first) - dt.timedelta(days=learned.LOOK_BACK_DAYS)
    values = learned.observed(series, tables.incidents(spark, data_dir), lo, _midnight(last))
    expected = store.cut_lineage(
        learned.expectations(values, first - dt.timedelta(days=learned.CALIBRATION_DAYS), last))
    path = _folder(spark, data_dir, root)
    store.write_partitioned(learned.bands(values, expected, first, last), path, ["day"])
    return _stored(spark, path, first, last)


def _replayed(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date,
              root: str | None) -> tuple[DataFrame, DataFrame]:
    """Bucket series with the days before ``first``, and the verdicts of the days ``first`` to ``last``."""
    end = _midnight(last) + dt.timedelta(days=1)
    series = store.cut_lineage(_series(spark, data_dir, _midnight(first) - dt.timedelta(days=learned.LOOK_BACK_DAYS), end))
    found = learn(spark, data_dir, series, first, last, root)
    return series, learned.judge(series.where(F.col("bucket") >= ntz(_midnight(first))), found)


def learned_band_backfill(spark: SparkSession, data_dir: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY,
                          root: str | None = None) -> DataFrame:
    """Judge every quarter-hour of past days against the band learned from the days before it."""
    return _replayed(spark, data_dir, first, last, root)[1]


def learned_check_today(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        root: str | None = None) -> DataFrame:
    """Judge the closed quarter-hours of today with the stored band; only the day's first check has to learn it."""
    today, path = as_of.date(), _folder(spark, data_dir, root)
    if store.exists(spark, os.path.join(path, f"day={today}")):
        found = _stored(spark, path, today, today)
    else:
        history = _series(spark, data_dir, _midnight(today) - dt.timedelta(days=learned.LOOK_BACK_DAYS), _midnight(today))
        found = learn(spark, data_dir, store.cut_lineage(history), today, today, root)
    return learned.judge(_series(spark, data_dir, _midnight(today), as_of), found)


def learned_band_quality(spark: SparkSession, data_dir: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY,
                         root: str | None = None) -> DataFrame:
    """Per metric, how well the learned band fits the quarter-hours outside incidents.

    Shares of normal values by day and by night, the band's mean width, and the mean error of its
    expectation beside that of the nine-day median of the same quarter-hour.
    """
    series, verdicts = _replayed(spark, data_dir, first, last, root)
    values = learned.observed(series, tables.incidents(spark, data_dir), _midnight(first) - dt.timedelta(days=9),
                              _midnight(last) + dt.timedelta(days=1))
    medians = (values.withColumn("day", F.explode(F.expr("sequence(date_add(day, 1), date_add(day, 9))")))
               .groupBy("metric", "day", "slot").agg(F.median("value").alias("median")))
    quiet = (verdicts.join(values.where("incident_end IS NULL").select("metric", "bucket", "day", "slot"), ["metric", "bucket"])
             .join(medians, ["metric", "day", "slot"], "left"))
    daytime, normal = learned.is_daytime(F.col("slot")), F.when(F.col("is_anomaly"), 0.0).otherwise(1.0)
    return quiet.groupBy("metric").agg(
        F.count("*").alias("judged"), F.avg(F.when(daytime, normal)).alias("normal_by_day"),
        F.avg(F.when(~daytime, normal)).alias("normal_by_night"), F.avg(F.col("upper") - F.col("lower")).alias("mean_width"),
        F.avg(F.abs(F.col("value") - F.col("expected"))).alias("mean_error"),
        F.avg(F.abs(F.col("value") - F.col("median"))).alias("median_error"))

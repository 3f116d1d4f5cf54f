"""Seasonal bands of many slices, kept current day by day.

For every series and time of day a ring of the last days' values is stored.  A new day adds
the reports made since the last one and drops the oldest value, so neither the bands nor a
check has to read nine days of points again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.config import BUCKET_SECONDS, DAY_SECONDS, DEFAULT_AS_OF, SEASONAL_SPAN_SECONDS
from metricwatch.functions.timefns import ntz, time_slot
from metricwatch.operators import points, rollup, seasonal
from metricwatch.sources import store, tables

FIRST_DAY = dt.date(2025, 3, 13)
LAST_DAY = dt.date(2025, 3, 17)
SLOT = ["slice", "metric", "slot"]
RINGS = "slice string, metric string, slot int, since timestamp_ntz, " \
        "ring array<struct<bucket:timestamp_ntz,reported_at:timestamp_ntz,has:boolean,value:double>>"
BANDS = "slice string, metric string, slot int, lower double, upper double, day date"


def _merged(stored: Column, new: Column, since: dt.datetime) -> Column:
    """The latest report of each bucket from ``since`` on, in the order of the buckets."""
    both = F.array_sort(F.concat(F.coalesce(stored, F.array()), F.coalesce(new, F.array())))
    is_last = lambda report, i: ((i == F.size(both) - 1) | (F.get(both, i + 1)["bucket"] != report["bucket"]))
    return F.filter(both, lambda report, i: is_last(report, i) & (report["bucket"] >= ntz(since)))


def update_rings(spark: SparkSession, data_dir: str, since: dt.datetime, root: str | None = None) -> DataFrame:
    """The stored rings with all reports made so far, for buckets from ``since`` on.

    Only reports at least as new as the newest stored one are read.  Rings that don't reach back to
    ``since`` are built anew from all points.
    """
    path = os.path.join(root or store.dataset_root(spark, data_dir), "slice_rings")
    latest = store.latest_version(spark, path)
    stored = spark.read.schema(RINGS).parquet(latest) if latest else spark.createDataFrame([], RINGS)
    known = stored.agg(F.max("since").alias("since"), F.max(F.array_max(F.col("ring.reported_at"))).alias("newest")).first()
    reports = tables.metric_points(spark, data_dir).where(F.col("bucket") >= ntz(since))
    if known["since"] is not None and known["since"] <= since:
        reports = reports.where(F.col("reported_at") >= ntz(known["newest"]))
    else:
        stored = stored.limit(0)
    report = F.struct("bucket", "reported_at", F.col("value").isNotNull().alias("has"), "value")
    new = (points.current_points(reports).withColumn("slot", time_slot("bucket"))
           .groupBy(*SLOT).agg(F.collect_list(report).alias("new")))
    rings = (stored.drop("since").join(new, SLOT, "full")
             .select(*SLOT, ntz(since).alias("since"), _merged(F.col("ring"), F.col("new"), since).alias("ring")))
    return spark.read.schema(RINGS).parquet(store.write_version(rings.where(F.size("ring") > 0), path))


def _history_quartiles(rings: DataFrame, as_of: Column, extra: tuple[str, ...] = ()) -> DataFrame:
    """Quartiles of each time of day as a check at ``as_of`` sees them: closed buckets of nine days, up to a day ago."""
    ago = lambda seconds: F.timestamp_add("SECOND", F.lit(-seconds), as_of)
    in_history = lambda r: (r["bucket"] >= ago(SEASONAL_SPAN_SECONDS)) & (r["bucket"] < ago(DAY_SECONDS)) & r["has"]
    values = F.array_sort(F.transform(F.filter("ring", in_history), lambda r: r["value"]))
    return seasonal.quartiles_of(rings.select(*SLOT, *extra, values.alias("_v")).where(F.size("_v") > 0), "_v")


def slice_check_from_rings(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                           root: str | None = None) -> DataFrame:
    """Latest seasonal verdict per slice and metric, from the stored rings and the reports made since."""
    settings = tables.load_settings(spark, data_dir)
    rings = update_rings(spark, data_dir, as_of - dt.timedelta(seconds=SEASONAL_SPAN_SECONDS), root)
    band = seasonal.seasonal_band(_history_quartiles(rings, ntz(as_of)), settings, ["slice"], offsets=False)
    today = rings.select("slice", "metric", F.inline("ring")).where(
        (F.col("bucket") >= ntz(as_of - dt.timedelta(seconds=DAY_SECONDS)))
        & (F.col("bucket") <= ntz(as_of - dt.timedelta(seconds=BUCKET_SECONDS))))
    scored = seasonal.score_against_band(today.select("slice", "metric", "bucket", "value"), band, ["slice"])
    return rollup.latest_per_series(scored, ["slice"])


def slice_band_daily(spark: SparkSession, data_dir: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY,
                     root: str | None = None) -> DataFrame:
    """Size of the band of every slice and metric at the start of each day, beside that of the day before.

    The bands themselves are stored by day, for checks to read; a rerun of a day replaces its bands.
    """
    settings = tables.load_settings(spark, data_dir)
    start = dt.datetime.combine(first, dt.time()) - dt.timedelta(seconds=SEASONAL_SPAN_SECONDS)
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    rings = update_rings(spark, data_dir, start, root).select("*", days)
    quartiles = _history_quartiles(rings, F.col("day").cast("timestamp_ntz"), ("day",))
    band = seasonal.seasonal_band(quartiles, settings, ["slice"], extra=["day"], offsets=False)
    path = os.path.join(root or store.dataset_root(spark, data_dir), "slice_bands")
    store.write_partitioned(band.select("slice", "metric", "slot", "lower", "upper", "day"), path, ["day"])
    stored = spark.read.schema(BANDS).parquet(path).where(F.col("day").between(F.lit(first), F.lit(last)))
    sizes = stored.groupBy("day", "slice", "metric").agg(
        F.count("*").alias("slots"), F.avg((F.col("lower") + F.col("upper")) / 2).alias("mean_center"),
        F.avg(F.col("upper") - F.col("lower")).alias("mean_width"))
    of_series = Window.partitionBy("slice", "metric").orderBy("day")
    is_next = F.lag("day").over(of_series) == F.date_sub("day", 1)
    return sizes.withColumn("width_prev", F.when(is_next, F.lag("mean_width").over(of_series)))

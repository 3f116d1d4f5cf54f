"""Judge the points of every slice as they are reported.

A point is judged once, when it first has a value, against the seasonal band of the
values that stood in the current-value table at that moment.  The reports of a
micro-batch are therefore put in the order in which they were made, series by series,
and a point that gets its first value looks up the history that stood at that moment.
The bands and verdicts are then worked out for all points together.

Batches may split the reports anywhere, as long as one moment's reports stay together.
"""

from __future__ import annotations

import datetime as dt
import os
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.config import BUCKET_SECONDS, MonitorSettings, by_metric
from metricwatch.functions.stats import array_mean, iqr_lower, iqr_upper, r2
from metricwatch.operators import alerts, points, seasonal
from metricwatch.sources import store

# Functions sent to executors carry this module's code, so workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY_BUCKETS = 86_400 // BUCKET_SECONDS
HISTORY_DAYS = 9
POINTS = "slice string, metric string, bucket timestamp_ntz, value double, reported_at timestamp_ntz, judged boolean"
FIRST_VALUES = ("slice string, metric string, bucket timestamp_ntz, value double, reported_at timestamp_ntz, "
                "q1 array<double>, q3 array<double>")
ALERTS = ("slice string, metric string, bucket timestamp_ntz, value double, lower double, upper double, "
          "deviation_pct bigint")
ALERT_COLUMNS = ("slice", "metric", "bucket", "value", "lower", "upper", "deviation_pct")


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    """A column as numbers: times as microseconds from the epoch, missing values as NaN."""
    kind = pa.int64() if pa.types.is_timestamp(column.type) else column.type
    return column.cast(kind).to_numpy()


def _two_sum(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    s = x + y
    back = s - x
    return s, (x - (s - back)) + (y - back)


def quantile_of_rows(values: np.ndarray, p: float) -> np.ndarray:
    """``stats.quantile_of_sorted`` for the rows of a matrix, to the last bit; NaN stands behind a row's values."""
    rank = ((~np.isnan(values)).sum(axis=1) - 1) * p
    lo, hi, row = np.floor(rank).astype(int), np.ceil(rank).astype(int), np.arange(len(values))
    lo_v, hi_v, f = values[row, lo], values[row, hi], rank - lo
    head34, tail34 = _two_sum(lo_v * 0.5, lo_v * 0.25)
    s, t = _two_sum(np.where(f == 0.25, head34, lo_v * (1 - f)), hi_v * f)
    return np.where(lo == hi, lo_v, s + (t + np.where(f == 0.25, tail34, 0.0)))


class _Reports:
    """All values that the points of one series had, and since when; stored ones since before the first report."""

    def __init__(self, reports: pa.Table, stored: pa.Table):
        rows = pa.concat_tables([stored, reports])
        place = _numbers(rows["bucket"]) // (BUCKET_SECONDS * 1_000_000)
        self.moments, rank = np.unique(_numbers(reports["reported_at"]), return_inverse=True)
        rank = np.concatenate([np.zeros(len(stored), np.int64), rank + 1])
        value = _numbers(rows["value"]).astype(float)
        # Of values reported for one place at one moment the largest counts.
        order = np.lexsort((value, ~np.isnan(value), rank, place))
        place, rank, value = place[order], rank[order], value[order]
        last = np.append((place[1:] != place[:-1]) | (rank[1:] != rank[:-1]), True)
        self.place, self.rank, self.value = place[last], rank[last], value[last]
        self.keys = self._key(self.place, self.rank)

    def _key(self, place: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return place * (len(self.moments) + 1) + rank

    def first_values(self, judged: np.ndarray) -> np.ndarray:
        """Where the places that are not ``judged`` yet get their first value."""
        new = np.flatnonzero((self.rank > 0) & ~np.isnan(self.value) & ~np.isin(self.place, judged))
        return new[np.unique(self.place[new], return_index=True)[1]]

    def at(self, place: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The values that stood at ``place`` at the moment of ``rank``."""
        found = np.searchsorted(self.keys, self._key(place, rank), side="right") - 1
        return np.where((found >= 0) & (self.place[found] == place), self.value[found], np.nan)

    def quartiles(self, points: np.ndarray, slots: int) -> list[pa.Array]:
        """Quartiles of the earlier days' values at up to ``slots`` times of day that have any, ending at that of each point."""
        place, rank, taken = self.place[points], self.rank[points], np.zeros(len(points), np.int64)
        open_, owners, values = np.arange(len(points)), [], []
        for back in range(DAY_BUCKETS):
            open_ = open_[(place[open_] % DAY_BUCKETS >= back) & (taken[open_] < slots)]
            if not len(open_):
                break
            days = (place[open_] - back)[:, None] - DAY_BUCKETS * np.arange(1, HISTORY_DAYS + 1)
            same_time = np.sort(self.at(days, rank[open_][:, None]), axis=1)  # missing ones last
            has = ~np.isnan(same_time[:, 0])
            owners.append(open_[has])
            values.append(same_time[has])
            taken[open_[has]] += 1
            if back == 0:
                open_ = open_[has]
        owner = np.concatenate([np.zeros(0, np.int64), *owners])
        value = np.concatenate([np.zeros((0, HISTORY_DAYS)), *values])[np.argsort(owner, kind="stable")]
        ends = pa.array(np.concatenate([[0], np.cumsum(taken)]), pa.int32())
        return [pa.ListArray.from_arrays(ends, pa.array(quantile_of_rows(value, p))) for p in (0.25, 0.75)]


def first_values(new: DataFrame, known: DataFrame, slots: dict[str, int]) -> DataFrame:
    """Points that get their first value from the reports ``new``, with the quartiles of the history they are judged by.

    ``known``: the points as they stood before; ``slots``: times of day that a metric's band is averaged over.
    All points of a series are worked out together.
    """
    def follow(key: tuple, reports: pa.Table, stored: pa.Table) -> pa.Table:
        name, metric = (k.as_py() for k in key)
        if metric not in slots:
            reports = reports.slice(0, 0)
        series = _Reports(reports, stored)
        points = series.first_values(series.place[:0] if not len(stored) else
                                     _numbers(stored.filter(stored["judged"])["bucket"]) // (BUCKET_SECONDS * 1_000_000))
        moment, (q1, q3) = pa.timestamp("us"), series.quartiles(points, slots.get(metric, 0))
        return pa.table({
            "slice": pa.array([name] * len(points), pa.string()), "metric": pa.array([metric] * len(points), pa.string()),
            "bucket": pa.array(series.place[points] * BUCKET_SECONDS * 1_000_000).cast(moment),
            "value": pa.array(series.value[points]),
            "reported_at": pa.array(series.moments[series.rank[points] - 1]).cast(moment),
            "q1": q1, "q3": q3})

    series = ["slice", "metric"]
    return new.groupBy(*series).cogroup(known.groupBy(*series)).applyInArrow(follow, FIRST_VALUES)


def judge(firsts: DataFrame, settings: MonitorSettings) -> DataFrame:
    """Verdicts of ``first_values``; a point without history at its time of day has none."""
    k = by_metric({m: s.k for m, s in settings.seasonal.items()})

    mean_of = lambda fence: r2(array_mean(F.zip_with("q1", "q3", lambda q1, q3: fence(q1, q3, k))))
    banded = firsts.where(F.size("q1") > 0).select("*", mean_of(iqr_lower).alias("lower"), mean_of(iqr_upper).alias("upper"))
    return seasonal.judge(banded)


def slice_batch_writer(spark: SparkSession, settings: MonitorSettings, given_log: DataFrame, root: str,
                       append: Callable[[DataFrame, str], DataFrame]):
    """``foreachBatch`` function: judge new points, append alerts, write the alerts of the batch, update the points.

    The points are updated last.  A batch that is replayed before that gives the same alerts, which the log
    takes once; after that it is known to be done.
    """
    specs = {m: s for m, s in settings.seasonal.items() if s.k is not None and s.smooth_slots}
    current = store.DayTable(spark, os.path.join(root, "points"), POINTS)

    def reduced(rows: DataFrame) -> DataFrame:
        ever = F.coalesce(F.bool_or(F.col("judged") | (F.col("value").isNotNull() & ~F.isnan("value"))), F.lit(False))
        return points.current_points(rows, ever.alias("judged"))

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= current.last_batch():
            return
        new = batch.select("slice", "metric", "bucket", F.nanvl("value", F.lit(None).cast("double")).alias("value"),
                           "reported_at", F.lit(False).alias("judged"))
        days = {row["day"] for row in new.select(F.to_date("bucket").alias("day")).distinct().collect()}
        days = {day - dt.timedelta(days=back) for day in days for back in range(HISTORY_DAYS + 2)}
        firsts = first_values(new, current.read(days), {m: s.smooth_slots for m, s in specs.items()})
        anomalies = store.cut_lineage(judge(firsts, settings).where("is_anomaly").select(*ALERT_COLUMNS, "is_anomaly", "reported_at"))
        candidates = alerts.to_alert_records(anomalies, "seasonal", settings, "slice", sent_at=F.col("reported_at"))
        append(candidates, f"stream-slices-{batch_id}")
        unknown = alerts.not_yet_logged(anomalies.withColumn("detector", F.lit("seasonal")), given_log)
        unknown.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(os.path.join(root, "alerts", f"batch={batch_id}"))
        current.merge(new, reduced, batch_id)

    return process


def alert_table(spark: SparkSession, root: str) -> DataFrame:
    """The alerts of all batches."""
    path = os.path.join(root, "alerts")
    store.make_folder(spark, path)
    return spark.read.schema(ALERTS).parquet(path).select(*ALERT_COLUMNS)

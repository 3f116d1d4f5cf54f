"""Seasonal detector: a band per time of day from the same slot on earlier days.

For every series (``keys`` + metric) and time-of-day slot, the exact quartiles
of the history values give Tukey fences ``Q1 - k*IQR`` and ``Q3 + k*IQR``; the
fences are lifted by ``pre``, smoothed by a trailing mean over the previous
``m`` slots of the same day (no wrap at midnight) and lifted by ``post``.  A
value is anomalous unless it lies strictly inside the band.

Everything here runs on bucket-level rows (at most one per series and bucket),
grouped and windowed by series, so work spreads over the cluster with the
number of series.  The profile is joined to today's rows by an equi-join on
(series, slot); Spark broadcasts it at run time when it is small (AQE) and
shuffles both sides by series when it is not.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.config import DAY_SECONDS, MonitorSettings, by_metric
from metricwatch.functions.stats import (array_mean, deviation_pct, iqr_lower, iqr_upper, outside_band,
                                         quantile_of_sorted, r2)
from metricwatch.functions.timefns import ntz, time_slot
from metricwatch.operators.joins import join_keys


def last_n(arr: Column, n: Column) -> Column:
    """The last ``n`` elements of an array (all of them when shorter)."""
    return F.slice(arr, F.greatest(F.size(arr) - n + 1, F.lit(1)), n)


def slot_quartiles(history: DataFrame, keys: Sequence[str] = (), extra: Sequence[str] = ()) -> DataFrame:
    """Per series and slot: ``n, q1, median, q3, iqr`` of the non-null history values.

    A slot holds one value per history day, so each group is a handful of
    values; they are gathered into a sorted array and the quartiles are read off
    it with linear interpolation.  ``extra`` adds grouping columns, e.g. the
    replay day of a backfill.
    """
    q = (history.where(F.col("value").isNotNull())
         .withColumn("slot", time_slot("bucket"))
         .groupBy(*keys, *extra, "metric", "slot")
         .agg(F.array_sort(F.collect_list("value")).alias("_v")))
    return quartiles_of(q, "_v").select(*keys, *extra, "metric", "slot", "n", "q1", "median", "q3", "iqr")


def quartiles_of(rows: DataFrame, values: str) -> DataFrame:
    """Replace the ascending array ``values`` of each row with its ``n, q1, median, q3, iqr``."""
    stats = F.transform(F.array(F.col(values)), lambda v: F.struct(
        F.size(v).cast("long").alias("n"), quantile_of_sorted(v, 0.25).alias("q1"),
        quantile_of_sorted(v, 0.5).alias("median"), quantile_of_sorted(v, 0.75).alias("q3")))[0]
    return (rows.withColumn("_s", stats).drop(values)
            .select("*", "_s.*", (F.col("_s.q3") - F.col("_s.q1")).alias("iqr")).drop("_s"))


def seasonal_band(quartiles: DataFrame, settings: MonitorSettings, keys: Sequence[str] = (),
                  extra: Sequence[str] = (), offsets: bool = True, k_col: str | None = None) -> DataFrame:
    """Add ``lo, hi`` (raw fences plus ``pre``) and ``lower, upper`` (smoothed plus ``post``).

    The smoothing mean runs over the up to ``m`` profile rows of the series
    ending at this slot, ordered by slot.  ``k_col`` names a column holding the
    IQR multiplier (for tuning); by default it is the metric's setting.
    """
    specs = settings.seasonal
    k = F.col(k_col) if k_col else by_metric({m: s.k for m, s in specs.items()})
    m = by_metric({m: s.smooth_slots for m, s in specs.items()})
    pre = by_metric({m: (s.pre_offset if offsets else 0.0) for m, s in specs.items()})
    post = by_metric({m: (s.post_offset if offsets else 0.0) for m, s in specs.items()})
    max_m = settings.max_smooth_slots()
    partition = [*keys, *extra, "metric"] + ([k_col] if k_col else [])
    w = Window.partitionBy(*partition).orderBy("slot").rowsBetween(-(max_m - 1), 0)
    out = (quartiles.where(F.col("metric").isin(list(specs)))
           .withColumn("lo", iqr_lower("q1", "q3", k) + pre)
           .withColumn("hi", iqr_upper("q1", "q3", k) + pre)
           .withColumn("_lo_w", last_n(F.collect_list("lo").over(w), m))
           .withColumn("_hi_w", last_n(F.collect_list("hi").over(w), m))
           .withColumn("lower", r2(array_mean("_lo_w")) + post)
           .withColumn("upper", r2(array_mean("_hi_w")) + post))
    # A profile row without bounds (unusable settings) cannot score anything.
    return out.drop("_lo_w", "_hi_w").where(F.col("lower").isNotNull() & F.col("upper").isNotNull())


def judge(rows: DataFrame) -> DataFrame:
    """Add ``center, is_anomaly, deviation_pct`` to rows holding ``value, lower, upper``."""
    return (rows.withColumn("center", (F.col("lower") + F.col("upper")) / 2)
            .withColumn("is_anomaly", outside_band("value", "lower", "upper"))
            .withColumn("deviation_pct", deviation_pct("value", "center")))


VERDICT_COLUMNS = ("metric", "bucket", "value", "lower", "upper", "center", "is_anomaly", "deviation_pct")


def score_against_band(today: DataFrame, band: DataFrame, keys: Sequence[str] = (),
                       extra: Sequence[str] = (), null_safe: Sequence[str] = ()) -> DataFrame:
    """Judge each non-null today row against the band of its slot; slots without history drop out."""
    t = today.where(F.col("value").isNotNull()).withColumn("slot", time_slot("bucket"))
    b = band.select(*keys, *extra, "metric", "slot", "lower", "upper")
    joined = join_keys(t, b, [*keys, *extra, "metric", "slot"], "inner", null_safe)
    return judge(joined).select(*keys, *extra, *VERDICT_COLUMNS)


def split_history_today(series: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """History = buckets starting before ``as_of - 1 day``; today = the others."""
    cut = ntz(as_of - dt.timedelta(seconds=DAY_SECONDS))
    return series.where(F.col("bucket") < cut), series.where(F.col("bucket") >= cut)


def seasonal_verdicts(series: DataFrame, as_of: dt.datetime, settings: MonitorSettings,
                      keys: Sequence[str] = (), offsets: bool = True,
                      null_safe: Sequence[str] = ()) -> DataFrame:
    """Verdict for every today bucket of every series whose slot has history."""
    history, today = split_history_today(series, as_of)
    band = seasonal_band(slot_quartiles(history, keys), settings, keys, offsets=offsets)
    return score_against_band(today, band, keys, null_safe=null_safe)


def replay_profiles(series: DataFrame, first_day: dt.date, last_day: dt.date, settings: MonitorSettings,
                    keys: Sequence[str] = (), history_days: int = 9, k_values: Sequence[float] | None = None
                    ) -> DataFrame:
    """Seasonal bands as a check running at the end of each bucket of each replay day would see them.

    For a bucket starting at slot ``s`` of day ``D``, judged at its end ``e``,
    the history window ``[e - 10 days, e - 1 day)`` holds, for every slot up to
    ``s``, exactly the days ``D-9 .. D-1``.  Trailing smoothing only looks at
    slots up to ``s``, so one profile per replay day serves all its buckets.
    Each history row is fanned out to the (at most nine) days it serves.
    ``k_values`` fans the band out over candidate multipliers (column ``k``).
    """
    offsets = F.sequence(F.lit(1), F.lit(history_days))
    fanned = (series.where(F.col("value").isNotNull())
              .select(*keys, "metric", "bucket", "value",
                      F.explode(offsets).alias("_ahead"))
              .withColumn("day", F.date_add(F.to_date("bucket"), F.col("_ahead")))
              .where((F.col("day") >= F.lit(first_day)) & (F.col("day") <= F.lit(last_day)))
              .drop("_ahead"))
    quartiles = slot_quartiles(fanned, keys, extra=["day"])
    if k_values is None:
        return seasonal_band(quartiles, settings, keys, extra=["day"])
    ks = quartiles.withColumn("k", F.explode(F.array(*[F.lit(float(k)) for k in k_values])))
    return seasonal_band(ks, settings, keys, extra=["day"], k_col="k")

"""Rolling detector: a band from the series' own preceding buckets.

For each series (``keys`` + metric) ordered by bucket, the prior window holds
the up to ``n`` rows before the current one (rows, not time; NULL values are
skipped inside the window).  Its exact quartiles give Tukey fences
``r2(Q1 - k*IQR)``, ``r2(Q3 + k*IQR)`` and its mean the centre.  Judging against
the *previous* rows means a value can never widen its own band.  Charts draw a
band that includes the current row.

Windows are partitioned by series and framed by a bounded number of rows, so
each window task holds one series and at most ``n`` values per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.config import MonitorSettings, by_metric
from metricwatch.functions.stats import (array_mean, deviation_pct, iqr_lower, iqr_upper,
                                         outside_band, quantile_of_sorted, r2, sorted_values)
from metricwatch.functions.timefns import plus_seconds
from metricwatch.operators.seasonal import last_n


def _series_window(keys: Sequence[str]):
    return Window.partitionBy(*keys, "metric").orderBy("bucket")


def _values(frame_rows: Column) -> Column:
    return F.transform(frame_rows, lambda s: s["v"])


def window_values(keys: Sequence[str], n: Column, max_n: int, include_current: bool) -> Column:
    """Values (NULLs kept) of the up to ``n`` rows before (or ending at) the current row."""
    w = _series_window(keys)
    frame = w.rowsBetween(-(max_n - 1), 0) if include_current else w.rowsBetween(-max_n, -1)
    rows = F.collect_list(F.struct(F.col("value").alias("v"))).over(frame)
    return last_n(_values(rows), n)


def _n_and_k(settings: MonitorSettings):
    specs = settings.rolling
    n = by_metric({m: s.window_rows for m, s in specs.items()})
    k = by_metric({m: s.k for m, s in specs.items()})
    return n, k, settings.max_window_rows()


def rolling_bands(series: DataFrame, settings: MonitorSettings, keys: Sequence[str] = ()) -> DataFrame:
    """Chart band per row: quartiles and fences of the window ending at (and including) the row."""
    n, k, max_n = _n_and_k(settings)
    out = (series.where(F.col("metric").isin(list(settings.rolling)))
           .withColumn("_s", sorted_values(window_values(keys, n, max_n, include_current=True)))
           .withColumn("q1", quantile_of_sorted("_s", 0.25))
           .withColumn("q3", quantile_of_sorted("_s", 0.75))
           .withColumn("iqr", F.col("q3") - F.col("q1"))
           .withColumn("lower", iqr_lower("q1", "q3", k))
           .withColumn("upper", iqr_upper("q1", "q3", k)))
    return out.select(*keys, "metric", "bucket", "value", "q1", "q3", "iqr", "lower", "upper")


def _bind(value: Column, body) -> Column:
    """Evaluate ``body(v)`` with ``v`` bound to ``value`` once (a one-element ``transform``).

    Later filters and projections that reference the result copy one node
    instead of re-expanding ``value``'s whole expression at every use.
    """
    return F.transform(F.array(value), body)[0]


def verdict_of_prior(prior: Column, value: Column, k: Column) -> Column:
    """Struct ``(lower, upper, center, is_anomaly, deviation_pct)`` of ``value`` against ``prior``.

    IQR fences of the prior's exact quartiles, centre = its mean.  Every field
    is NULL when the prior holds no value or the value is NULL.
    """
    def fields(p: Column, s: Column) -> Column:
        ok = (F.size(s) > 0) & value.isNotNull()
        q1, q3 = quantile_of_sorted(s, 0.25), quantile_of_sorted(s, 0.75)
        lower = F.when(ok, iqr_lower(q1, q3, k))
        upper = F.when(ok, iqr_upper(q1, q3, k))
        center = F.when(ok, r2(array_mean(p)))
        return F.struct(lower.alias("lower"), upper.alias("upper"), center.alias("center"))

    band = _bind(prior, lambda p: _bind(sorted_values(p), lambda s: fields(p, s)))

    def judged(b: Column) -> Column:
        return F.struct(b["lower"].alias("lower"), b["upper"].alias("upper"), b["center"].alias("center"),
                        outside_band(value, b["lower"], b["upper"]).alias("is_anomaly"),
                        deviation_pct(value, b["center"]).alias("deviation_pct"))

    return _bind(band, judged)


def prior_quartiles(prior: Column) -> Column:
    """Struct ``(count, q1, q3)`` of the non-null values of ``prior``, sorted once."""
    return _bind(sorted_values(prior), lambda s: F.struct(
        F.size(s).alias("count"), quantile_of_sorted(s, 0.25).alias("q1"), quantile_of_sorted(s, 0.75).alias("q3")))


def score_prior(rows: DataFrame, prior_col: str, k: Column) -> DataFrame:
    """Judge ``value`` against the IQR band and mean of the array ``prior_col``."""
    v = verdict_of_prior(F.col(prior_col), F.col("value"), k)
    out = rows.withColumn("_v", v)
    return out.select("*", *[F.col(f"_v.{c}").alias(c)
                             for c in ("lower", "upper", "center", "is_anomaly", "deviation_pct")]).drop("_v")


VERDICT_COLUMNS = ("metric", "bucket", "value", "lower", "upper", "center", "is_anomaly", "deviation_pct")


def rolling_verdicts(series: DataFrame, settings: MonitorSettings, keys: Sequence[str] = ()) -> DataFrame:
    """Verdict for every row of every series against the band of the rows before it."""
    n, k, max_n = _n_and_k(settings)
    rows = (series.where(F.col("metric").isin(list(settings.rolling)))
            .withColumn("_prior", window_values(keys, n, max_n, include_current=False)))
    return score_prior(rows, "_prior", k).select(*keys, *VERDICT_COLUMNS)


def rolling_sigma_band(series: DataFrame, settings: MonitorSettings, keys: Sequence[str] = ()) -> DataFrame:
    """Mean +- 3 population standard deviations of the window ending at each row."""
    specs = settings.rolling
    w = _series_window(keys)
    mean = sd = None
    for n in sorted({s.window_rows for s in specs.values() if s.window_rows}):
        frame = w.rowsBetween(-(n - 1), 0)
        metrics = [m for m, s in specs.items() if s.window_rows == n]
        hit = F.col("metric").isin(metrics)
        mean = F.when(hit, F.avg("value").over(frame)) if mean is None else mean.when(hit, F.avg("value").over(frame))
        sd = (F.when(hit, F.stddev_pop("value").over(frame)) if sd is None
              else sd.when(hit, F.stddev_pop("value").over(frame)))
    none = F.lit(None).cast("double")
    out = (series.where(F.col("metric").isin(list(specs)))
           .withColumn("mean", none if mean is None else mean).withColumn("sd", none if sd is None else sd)
           .withColumn("lower", r2(F.col("mean") - 3 * F.col("sd")))
           .withColumn("upper", r2(F.col("mean") + 3 * F.col("sd")))
           .withColumn("is_anomaly", outside_band("value", "lower", "upper")))
    return out.select(*keys, "metric", "bucket", "value", "mean", "sd", "lower", "upper", "is_anomaly")


def replay_prior(series: DataFrame, span_seconds: int, bucket_seconds: int, max_n: int,
                 partial: DataFrame | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Prior rows of each bucket ``b`` as a check run at ``e = b + width`` would see them.

    That check scans events in ``[e - span, e]``.  Buckets fully inside that
    range keep their values.  If the range starts inside a bucket ``B0``, the
    check sees that bucket only partly: ``partial`` holds its value from the
    covered tail, as rows ``(keys, metric, bucket, value)`` keyed by ``B0``'s
    start, present only when the tail has events.

    Adds ``_frame`` (values, NULLs kept, of the up to ``max_n`` full rows before
    ``b`` inside the range, oldest first), ``_b0_seen`` and ``_b0_value``;
    ``prior_rows`` turns them into the up to ``n`` rows of a window.
    """
    w = _series_window(keys)
    reach = span_seconds - bucket_seconds                     # from b back to e - span
    full_back = (reach // bucket_seconds) * bucket_seconds    # oldest full bucket is b - full_back
    rows = F.collect_list(F.struct(F.col("bucket").alias("b"), F.col("value").alias("v"))).over(
        w.rowsBetween(-max_n, -1))
    lo = plus_seconds("bucket", -full_back)
    out = series.withColumn("_frame", _values(F.filter(rows, lambda s: s["b"] >= lo)))
    if reach % bucket_seconds == 0 or partial is None:
        return out.withColumn("_b0_seen", F.lit(False)).withColumn("_b0_value", F.lit(None).cast("double"))
    p = partial.select(*keys, "metric", F.col("bucket").alias("_b0"), F.col("value").alias("_b0_value"),
                       F.lit(True).alias("_b0_seen"))
    joined = (out.withColumn("_b0", plus_seconds("bucket", -(full_back + bucket_seconds)))
              .join(p, [*keys, "metric", "_b0"], "left")
              .withColumn("_b0_seen", F.coalesce(F.col("_b0_seen"), F.lit(False))))
    return joined.drop("_b0")


def prior_rows(n: Column) -> Column:
    """The up to ``n`` rows before ``b`` from ``replay_prior``'s columns, oldest first."""
    frame = F.col("_frame")
    short = F.size(frame) < n
    return (F.when(n.isNull(), F.array().cast("array<double>"))
            .when(~short, last_n(frame, n))
            .when(F.col("_b0_seen"), F.concat(F.array(F.col("_b0_value")), frame))
            .otherwise(frame))

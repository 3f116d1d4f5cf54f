"""Replays of the checks over past buckets, and their evaluation against labelled incidents.

A replay judges every bucket as the scheduled check would have judged it at
the bucket's end, without running one job per bucket:

* seasonal: the history a check at ``e`` uses for the slots up to its own is
  exactly the nine previous calendar days, so one profile per replay day
  serves all of that day's buckets (history rows fan out to the nine days
  they serve);
* rolling: a window over the bucket series gives each bucket its preceding
  rows; the one bucket that a check at ``e`` sees only partly (its 85,000 s
  scan starts inside it) is rolled up separately from the same scan and used
  in its place.

Tuning fans the candidate parameters out as columns of the same plan.
Incidents are a small labelled table; it is broadcast only after its size is
checked.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.config import (BUCKET_SECONDS, FEED_METRICS, MESSAGE_METRICS, ROLLING_SPAN_SECONDS,
                                MonitorSettings, by_metric)
from metricwatch.functions.stats import array_mean, array_pop_sd, iqr_lower, iqr_upper, outside_band, r2
from metricwatch.functions.timefns import bucket_start, micros_between, ntz, plus_seconds
from metricwatch.operators import points, rolling, rollup, seasonal
from metricwatch.sources import store, tables

SEASONAL_REPLAY_FROM = dt.date(2025, 3, 13)
SEASONAL_REPLAY_TO = dt.date(2025, 3, 17)          # exclusive
ROLLING_REPLAY_FROM = dt.datetime(2025, 3, 4)
ROLLING_REPLAY_TO = dt.datetime(2025, 3, 17)       # exclusive
HISTORY_DAYS = 9
SEASONAL_K_GRID = (0.5, 0.7, 1.0, 1.5, 2.0, 3.0, 3.5, 5.0, 7.0)
ROLLING_N_GRID = (6, 8, 10, 12, 16, 24)
ROLLING_K_GRID = (1.0, 1.5, 2.0, 3.0)
MAX_BROADCAST_INCIDENTS = 100_000
# A value this close to a lifted bound counts as outside, whatever the rounding of the sums.
BOUND_MARGIN = 1e-6

VERDICT_COLUMNS = ("metric", "bucket", "value", "lower", "upper", "center", "is_anomaly", "deviation_pct")


def _day_start(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day)


# ---------------------------------------------------------------- seasonal replay

def _replay_series(spark: SparkSession, data_dir: str, first_day: dt.date, end_day: dt.date) -> DataFrame:
    """Bucket series of the replay days and the history before them."""
    feed, msgs = tables.feed_actions(spark, data_dir), tables.message_actions(spark, data_dir)
    lo = _day_start(first_day) - dt.timedelta(days=HISTORY_DAYS)
    hi = _day_start(end_day)
    # Profiles and judged buckets both read the series: materialise it once.
    return store.cut_lineage(rollup.product_series(feed, msgs, lo, hi, closed_at=hi))


def _seasonal_replay(spark: SparkSession, data_dir: str, first_day: dt.date, end_day: dt.date,
                     settings: MonitorSettings, k_values: Sequence[float] | None = None,
                     series: DataFrame | None = None) -> DataFrame:
    series = series if series is not None else _replay_series(spark, data_dir, first_day, end_day)
    last_day = end_day - dt.timedelta(days=1)
    bands = seasonal.replay_profiles(series, first_day, last_day, settings, history_days=HISTORY_DAYS,
                                     k_values=k_values)
    today = (series.where((F.col("bucket") >= ntz(_day_start(first_day))) & (F.col("bucket") < ntz(_day_start(end_day))))
             .withColumn("day", F.to_date("bucket")))
    extra = ["day"] + (["k"] if k_values is not None else [])
    if k_values is not None:
        today = today.withColumn("k", F.explode(F.array(*[F.lit(float(k)) for k in k_values])))
    return seasonal.score_against_band(today, bands, extra=extra)


def seasonal_backfill(spark: SparkSession, data_dir: str, first_day: dt.date = SEASONAL_REPLAY_FROM,
                      end_day: dt.date = SEASONAL_REPLAY_TO) -> DataFrame:
    """Seasonal verdict of every bucket of the replay days, as judged at the bucket's end."""
    settings = tables.load_settings(spark, data_dir)
    return _seasonal_replay(spark, data_dir, first_day, end_day, settings).select(*VERDICT_COLUMNS)


# ---------------------------------------------------------------- rolling replay

def _rolling_rows(spark: SparkSession, data_dir: str, first: dt.datetime, end: dt.datetime,
                  max_n: int) -> DataFrame:
    """Bucket series with each bucket's replayed prior rows (see ``rolling.replay_prior``)."""
    feed, msgs = tables.feed_actions(spark, data_dir), tables.message_actions(spark, data_dir)
    span = ROLLING_SPAN_SECONDS
    lo = first - dt.timedelta(seconds=span)
    tail_from = (BUCKET_SECONDS - span) % BUCKET_SECONDS          # where a check's scan starts inside B0
    tail = micros_between(bucket_start("time", BUCKET_SECONDS), F.col("time")) >= tail_from * 1_000_000
    variants = {"": None, "_tail": tail}
    # Full and partial buckets come from the same aggregation: materialise it once.
    f = store.cut_lineage(rollup.feed_rollup(rollup.in_time_range(feed, lo, end), variants=variants))
    m = store.cut_lineage(rollup.message_rollup(rollup.in_time_range(msgs, lo, end), variants=variants))
    full = (rollup.to_long(f.where("rows > 0"), FEED_METRICS)
            .unionByName(rollup.to_long(m.where("rows > 0"), MESSAGE_METRICS)))
    part = (rollup.to_long(f.where("rows_tail > 0").select(
                "bucket", *[F.col(f"{c}_tail").alias(c) for c in FEED_METRICS]), FEED_METRICS)
            .unionByName(rollup.to_long(m.where("rows_tail > 0").select(
                "bucket", *[F.col(f"{c}_tail").alias(c) for c in MESSAGE_METRICS]), MESSAGE_METRICS)))
    rows = rolling.replay_prior(full, span, BUCKET_SECONDS, max_n, partial=part)
    return rows.where((F.col("bucket") >= ntz(first)) & (F.col("bucket") < ntz(end)))


def _judge_prior(rows: DataFrame, n: Column, k: Column) -> DataFrame:
    """Rolling verdict of judged rows: non-null value and a non-empty prior."""
    prior = rolling.prior_rows(n)
    out = (rows.withColumn("_prior", F.filter(prior, lambda x: x.isNotNull()))
           .where(F.col("value").isNotNull() & (F.size("_prior") > 0)))
    return rolling.score_prior(out, "_prior", k)


def rolling_backfill(spark: SparkSession, data_dir: str, first: dt.datetime = ROLLING_REPLAY_FROM,
                     end: dt.datetime = ROLLING_REPLAY_TO) -> DataFrame:
    """Rolling verdict of every bucket in ``[first, end)``, as judged at the bucket's end."""
    settings = tables.load_settings(spark, data_dir)
    specs = settings.rolling
    n = by_metric({m: s.window_rows for m, s in specs.items()})
    k = by_metric({m: s.k for m, s in specs.items()})
    max_n = settings.max_window_rows()
    rows = _rolling_rows(spark, data_dir, first, end, max_n).where(F.col("metric").isin(list(specs)))
    return _judge_prior(rows, n, k).select(*VERDICT_COLUMNS)


def slice_rolling_backfill(spark: SparkSession, data_dir: str, n_by_metric: dict[str, int] | None = None,
                           k_by_metric: dict[str, float] | None = None) -> DataFrame:
    """Rolling verdict of every bucket of every slice, as judged at the bucket's end.

    Window lengths and multipliers default to the settings; a metric that lacks either gives no rows.
    """
    specs = tables.load_settings(spark, data_dir).rolling
    ns = n_by_metric if n_by_metric is not None else {m: s.window_rows for m, s in specs.items()}
    ks = k_by_metric if k_by_metric is not None else {m: s.k for m, s in specs.items()}
    usable = [m for m in ns if ns[m] is not None and ks.get(m) is not None]
    series = points.current_points(tables.metric_points(spark, data_dir)).where(F.col("metric").isin(usable))
    rows = rolling.replay_prior(series.select("slice", "metric", "bucket", "value"), ROLLING_SPAN_SECONDS,
                                BUCKET_SECONDS, max([ns[m] for m in usable], default=1), keys=["slice"])
    judged = _judge_prior(rows, by_metric({m: ns[m] for m in usable}).cast("int"),
                          by_metric({m: float(ks[m]) for m in usable}).cast("double"))
    return judged.select("slice", *VERDICT_COLUMNS)


# ---------------------------------------------------------------- evaluation against incidents

def _labelled(verdicts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``positive``: the bucket starts inside an incident of the same metric."""
    inc = incidents.where(F.col("metric").isNotNull()).select(
        F.col("metric").alias("_im"), "started_at", "ended_at")
    if inc.limit(MAX_BROADCAST_INCIDENTS + 1).count() <= MAX_BROADCAST_INCIDENTS:
        inc = F.broadcast(inc)
    inside = (F.col("metric") == F.col("_im")) & (F.col("bucket") >= F.col("started_at")) \
        & (F.col("bucket") < F.col("ended_at"))
    positives = (verdicts.select("metric", "bucket").distinct().join(inc, inside, "left_semi")
                 .withColumn("positive", F.lit(True)))
    return (verdicts.join(positives, ["metric", "bucket"], "left")
            .withColumn("positive", F.coalesce("positive", F.lit(False))))


def incident_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled incident: buckets judged, anomalies, first anomaly, detected or not."""
    incidents = tables.incidents(spark, data_dir).where(F.col("metric").isNotNull())
    verdicts = seasonal_backfill(spark, data_dir).select("metric", "bucket", "is_anomaly")
    inside = (F.col("v.metric") == F.col("i.metric")) & (F.col("v.bucket") >= F.col("i.started_at")) \
        & (F.col("v.bucket") < F.col("i.ended_at"))
    joined = incidents.alias("i").join(verdicts.alias("v"), inside, "left")
    return (joined.groupBy(F.col("i.incident_id").alias("incident_id"), F.col("i.metric").alias("metric"))
            .agg(F.count("v.bucket").alias("judged"),
                 F.count_if(F.col("v.is_anomaly")).alias("anomalies"),
                 F.min(F.when(F.col("v.is_anomaly"), F.col("v.bucket"))).alias("first_anomaly"))
            .withColumn("detected", F.col("anomalies") > 0))


def false_alarm_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric: judged buckets, anomalies, anomalies outside any incident, and their rate."""
    labelled = _labelled(seasonal_backfill(spark, data_dir), tables.incidents(spark, data_dir))
    return (labelled.groupBy("metric")
            .agg(F.count(F.lit(1)).alias("judged"), F.count_if("is_anomaly").alias("anomalies"),
                 F.count_if(F.col("is_anomaly") & ~F.col("positive")).alias("false_alarms"))
            .withColumn("rate", F.col("false_alarms") / F.col("judged").cast("double")))


def _lifted_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal replay rows beside a band without offsets that is lifted to the metric's level.

    ``lift`` is the median distance of the values outside incidents from the band's centre.
    """
    days = SEASONAL_REPLAY_FROM, SEASONAL_REPLAY_TO
    settings, series = tables.load_settings(spark, data_dir), _replay_series(spark, data_dir, *days)
    preset = (_seasonal_replay(spark, data_dir, *days, settings, series=series)
              .select("metric", "bucket", F.col("is_anomaly").alias("preset")))
    plain = (_seasonal_replay(spark, data_dir, *days, settings.without_offsets(), series=series)
             .select("metric", "bucket", "value", "lower", "upper", "center"))
    rows = store.cut_lineage(_labelled(plain.join(preset, ["metric", "bucket"]), tables.incidents(spark, data_dir)))
    lifts = rows.where(~F.col("positive")).groupBy("metric").agg(F.median(F.col("value") - F.col("center")).alias("lift"))
    above = F.col("value") > F.col("lower") + F.col("lift") + BOUND_MARGIN
    below = F.col("value") < F.col("upper") + F.col("lift") - BOUND_MARGIN
    return (rows.join(lifts, "metric", "left").withColumn("lifted", ~(above & below))
            .withColumn("expected", F.col("center") + F.col("lift")))


def tune_band_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric, the lift that fits its seasonal band to the data, and the anomalies with and without it."""
    return (_lifted_verdicts(spark, data_dir).groupBy("metric")
            .agg(F.count(F.lit(1)).alias("judged"), F.max("lift").alias("lift"),
                 F.count_if("preset").alias("preset_anomalies"), F.count_if("lifted").alias("lifted_anomalies"))
            .withColumn("lifted_anomalies", F.when(F.col("lift").isNotNull(), F.col("lifted_anomalies"))))


def incident_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive buckets outside the lifted band, and whether a labelled incident overlaps them."""
    in_order = F.row_number().over(Window.partitionBy("metric").orderBy("bucket"))
    episodes = (_lifted_verdicts(spark, data_dir).where("lifted")
                .withColumn("place", in_order)
                .withColumn("run", plus_seconds("bucket", F.col("place") * -BUCKET_SECONDS))
                .groupBy("metric", "run")
                .agg(F.min("bucket").alias("started_at"), plus_seconds(F.max("bucket"), BUCKET_SECONDS).alias("ended_at"),
                     F.count(F.lit(1)).alias("buckets"), F.avg("value").alias("mean_value"),
                     F.avg("expected").alias("mean_expected")).drop("run"))
    known = tables.incidents(spark, data_dir).select(F.col("metric").alias("of"), F.col("started_at").alias("since"),
                                                     F.col("ended_at").alias("until"))
    overlaps = (F.col("metric") == F.col("of")) & (F.col("since") < F.col("ended_at")) & (F.col("until") > F.col("started_at"))
    return (episodes.join(known, overlaps, "left")
            .groupBy("metric", "started_at", "ended_at", "buckets", "mean_value", "mean_expected")
            .agg((F.count("of") > 0).alias("labelled")))


def _f1_table(labelled: DataFrame, params: list[str]) -> DataFrame:
    tp = F.count_if(F.col("is_anomaly") & F.col("positive"))
    fp = F.count_if(F.col("is_anomaly") & ~F.col("positive"))
    fn = F.count_if(~F.col("is_anomaly") & F.col("positive"))
    scored = labelled.groupBy("metric", *params).agg(tp.alias("tp"), fp.alias("fp"), fn.alias("fn"),
                                                     F.count_if("is_anomaly").alias("anomalies"))
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    scored = scored.withColumn("f1", F.when(denom == 0, F.lit(1.0)).otherwise(2 * F.col("tp") / denom))
    w = Window.partitionBy("metric").orderBy(F.col("f1").desc(), *[F.col(p).desc() for p in params])
    return scored.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def tune_seasonal_k(spark: SparkSession, data_dir: str, k_values: Sequence[float] = SEASONAL_K_GRID) -> DataFrame:
    """Per metric, the seasonal IQR multiplier with the best F1 against the incidents."""
    settings = tables.load_settings(spark, data_dir)
    verdicts = _seasonal_replay(spark, data_dir, SEASONAL_REPLAY_FROM, SEASONAL_REPLAY_TO, settings, k_values)
    best = _f1_table(_labelled(verdicts, tables.incidents(spark, data_dir)), ["k"])
    return best.select("metric", "k", "f1", "anomalies")


def tune_rolling_window(spark: SparkSession, data_dir: str, n_values: Sequence[int] = ROLLING_N_GRID,
                        k_values: Sequence[float] = ROLLING_K_GRID) -> DataFrame:
    """Per metric, the rolling window length and multiplier with the best F1 against the incidents.

    Quartiles and means are computed once per window length; the multipliers
    only move the fences, so they fan out afterwards.
    """
    rows = _rolling_rows(spark, data_dir, ROLLING_REPLAY_FROM, ROLLING_REPLAY_TO, max(n_values))
    rows = rows.withColumn("n", F.explode(F.array(*[F.lit(int(n)) for n in n_values])))
    prior = F.filter(rolling.prior_rows(F.col("n")), lambda x: x.isNotNull())
    stats = rolling.prior_quartiles(prior)
    judged = (rows.withColumn("_q", stats)
              .where(F.col("value").isNotNull() & (F.col("_q.count") > 0))
              .withColumn("k", F.explode(F.array(*[F.lit(float(k)) for k in k_values]))))
    q1, q3 = F.col("_q.q1"), F.col("_q.q3")
    verdicts = judged.select("metric", "bucket", "n", "k", outside_band(
        "value", iqr_lower(q1, q3, F.col("k")), iqr_upper(q1, q3, F.col("k"))).alias("is_anomaly"))
    best = _f1_table(_labelled(verdicts, tables.incidents(spark, data_dir)), ["n", "k"])
    return best.select("metric", F.col("n").cast("int").alias("n"), "k", "f1", "anomalies")


def detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric, buckets of the replay days judged by both detectors and how their verdicts agree."""
    s = seasonal_backfill(spark, data_dir).select("metric", "bucket", F.col("is_anomaly").alias("s"))
    r = (rolling_backfill(spark, data_dir, _day_start(SEASONAL_REPLAY_FROM), _day_start(SEASONAL_REPLAY_TO))
         .select("metric", "bucket", F.col("is_anomaly").alias("r")))
    both = s.join(r, ["metric", "bucket"])
    return (both.groupBy("metric")
            .agg(F.count(F.lit(1)).alias("judged_both"), F.count_if(F.col("s") & F.col("r")).alias("both"),
                 F.count_if(F.col("s") & ~F.col("r")).alias("seasonal_only"),
                 F.count_if(~F.col("s") & F.col("r")).alias("rolling_only")))


def sigma_vs_iqr_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric, the rolling replay's IQR verdicts beside a three-sigma band of the same prior."""
    settings = tables.load_settings(spark, data_dir)
    specs = settings.rolling
    n = by_metric({m: s.window_rows for m, s in specs.items()})
    k = by_metric({m: s.k for m, s in specs.items()})
    rows = _rolling_rows(spark, data_dir, ROLLING_REPLAY_FROM, ROLLING_REPLAY_TO,
                         settings.max_window_rows()).where(F.col("metric").isin(list(specs)))
    judged = _judge_prior(rows, n, k)
    mean, sd = array_mean("_prior"), array_pop_sd("_prior")
    lower, upper = r2(mean - 3 * sd), r2(mean + 3 * sd)
    judged = judged.withColumn("sigma", outside_band("value", lower, upper))
    return (judged.groupBy("metric")
            .agg(F.count(F.lit(1)).alias("judged"), F.count_if("is_anomaly").alias("iqr_anomalies"),
                 F.count_if("sigma").alias("sigma_anomalies"),
                 F.count_if(F.col("is_anomaly") & F.col("sigma")).alias("both")))

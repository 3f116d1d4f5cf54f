"""Judge newly closed streamed buckets and record their alerts.

The stream carries the buckets that the rollup streams emit.  Each micro-batch
judges its buckets against the bucket tables themselves (history is kept in
tables, not in stream state): a bucket ``b`` is judged as a check at
``e = b + 15 min`` would judge it.  Alerts go to the alert log as one batch
folder named by the stream batch id, without what the log already has,
so a replayed batch adds none.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.config import BUCKET_SECONDS, ROLLING_SPAN_SECONDS, MonitorSettings, by_metric
from metricwatch.operators import alerts, rolling, seasonal

ALERT_COLUMNS = ("metric", "bucket", "value", "lower", "upper", "deviation_pct")


def judge_seasonal(new: DataFrame, history: DataFrame, settings: MonitorSettings) -> DataFrame:
    """Seasonal verdicts of the ``new`` long rows against the stored long series ``history``."""
    days = new.agg(F.min(F.to_date("bucket")).alias("lo"), F.max(F.to_date("bucket")).alias("hi")).collect()[0]
    if days["lo"] is None:
        return new.limit(0)
    bands = seasonal.replay_profiles(history, days["lo"], days["hi"], settings)
    today = new.withColumn("day", F.to_date("bucket"))
    return seasonal.score_against_band(today, bands, extra=["day"])


def judge_rolling(new: DataFrame, history: DataFrame, settings: MonitorSettings) -> DataFrame:
    """Rolling verdicts of the ``new`` rows: prior = up to n stored buckets starting in [e - 85,000 s, b)."""
    specs = settings.rolling
    n = by_metric({m: s.window_rows for m, s in specs.items()})
    k = by_metric({m: s.k for m, s in specs.items()})
    max_n = settings.max_window_rows()
    lo = new.agg(F.min("bucket").alias("lo")).collect()[0]["lo"]
    if lo is None:
        return new.limit(0)
    window_lo = lo - dt.timedelta(seconds=ROLLING_SPAN_SECONDS)
    series = (history.where(F.col("bucket") >= F.lit(window_lo.isoformat(sep=" ")).cast("timestamp_ntz"))
              .unionByName(new).dropDuplicates(["metric", "bucket"]))
    rows = rolling.replay_prior(series, ROLLING_SPAN_SECONDS, BUCKET_SECONDS, max_n)
    rows = rows.join(new.select("metric", "bucket"), ["metric", "bucket"], "left_semi")
    prior = F.filter(rolling.prior_rows(n), lambda x: x.isNotNull())
    judged = (rows.withColumn("_prior", prior)
              .where(F.col("value").isNotNull() & (F.size("_prior") > 0) & F.col("metric").isin(list(specs))))
    return rolling.score_prior(judged, "_prior", k)


def alert_batch_writer(detector: str, settings: MonitorSettings, history: Callable[[], DataFrame],
                       out_root: str, append: Callable[[DataFrame, str], DataFrame]):
    """``foreachBatch`` function: judge, keep anomalies, append alerts, write the batch's anomalies."""
    judge = judge_seasonal if detector == "seasonal" else judge_rolling

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("metric", "bucket", "value")
        verdicts = judge(new, history(), settings)
        anomalies = verdicts.where(F.col("is_anomaly"))
        # A check judging bucket b runs when it closes: that is when its alert goes out.
        sent_at = F.timestamp_add("SECOND", F.lit(BUCKET_SECONDS), F.col("bucket"))
        candidates = alerts.to_alert_records(anomalies, detector, settings, sent_at=sent_at)
        append(candidates, f"stream-{detector}-{batch_id}")
        path = os.path.join(out_root, f"batch={batch_id}")
        anomalies.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(path)

    return process

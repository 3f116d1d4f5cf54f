"""Replays equal the checks run at each bucket's end (brute force on a few buckets)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tables import dataset
from metricwatch.plans import product, replay

D = dt.datetime
COLS = ["metric", "bucket", "value", "lower", "upper", "center", "is_anomaly", "deviation_pct"]
SEASONAL_BUCKETS = [D(2025, 3, 13, 0, 0), D(2025, 3, 14, 9, 15), D(2025, 3, 15, 13, 30), D(2025, 3, 16, 23, 45)]
ROLLING_BUCKETS = [D(2025, 3, 4, 0, 0), D(2025, 3, 9, 5, 15), D(2025, 3, 10, 3, 30), D(2025, 3, 16, 17, 45)]


def _rows(df):
    return sorted(tuple(r[c] for c in COLS) for r in df.collect())


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01"])
def test_seasonal_backfill_equals_check_at_bucket_end(spark, data):
    folder = dataset(data)
    replayed = replay.seasonal_backfill(spark, folder).where(F.col("bucket").isin(SEASONAL_BUCKETS))
    expected = []
    for b in SEASONAL_BUCKETS:
        e = b + dt.timedelta(minutes=15)
        expected += _rows(product.seasonal_verdicts_today(spark, folder, e).where(F.col("bucket") == b))
    assert _rows(replayed) == sorted(expected)


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01"])
def test_rolling_backfill_equals_check_at_bucket_end(spark, data):
    folder = dataset(data)
    replayed = replay.rolling_backfill(spark, folder).where(F.col("bucket").isin(ROLLING_BUCKETS))
    expected = []
    for b in ROLLING_BUCKETS:
        e = b + dt.timedelta(minutes=15)
        v = product.rolling_verdicts_today(spark, folder, e)
        expected += _rows(v.where((F.col("bucket") == b) & F.col("lower").isNotNull()))
    assert _rows(replayed) == sorted(expected)


def test_tuning_picks_the_best_f1_of_the_grid(spark):
    folder = dataset("sf0.001")
    best = {r["metric"]: r for r in replay.tune_seasonal_k(spark, folder, k_values=(1.0, 3.0)).collect()}
    incidents = [r for r in replay.tables.incidents(spark, folder).collect() if r["metric"]]
    for k in (1.0, 3.0):
        settings = replay.tables.load_settings(spark, folder).with_seasonal_k(k)
        verdicts = replay._seasonal_replay(spark, folder, replay.SEASONAL_REPLAY_FROM, replay.SEASONAL_REPLAY_TO,
                                           settings).collect()
        for metric, row in best.items():
            tp = fp = fn = 0
            for v in verdicts:
                if v["metric"] != metric:
                    continue
                pos = any(i["metric"] == metric and i["started_at"] <= v["bucket"] < i["ended_at"] for i in incidents)
                tp += v["is_anomaly"] and pos
                fp += v["is_anomaly"] and not pos
                fn += (not v["is_anomaly"]) and pos
            f1 = 1.0 if 2 * tp + fp + fn == 0 else 2 * tp / (2 * tp + fp + fn)
            assert f1 <= row["f1"] + 1e-12
            if row["k"] == k:
                assert abs(f1 - row["f1"]) < 1e-12

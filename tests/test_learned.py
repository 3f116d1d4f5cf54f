"""The learned band: its formula by hand, what it may learn from, and how well it fits the event logs."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tables import dataset
from metricwatch.operators import learned
from metricwatch.plans import learned as jobs

START = dt.datetime(2025, 2, 1)
DAY = dt.timedelta(days=1)
QUARTER = dt.timedelta(minutes=15)
TODAY = (START + 16 * DAY).date()


def values_of(days=17, seed=1):
    """Made-up counts that grow by the day and peak at noon: one row of 96 for each day."""
    shape = 30 + 25 * np.sin(np.linspace(0, np.pi, 96))
    return np.random.default_rng(seed).poisson(shape * 1.02 ** np.arange(days)[:, None]).astype(float)


def learn(spark, counts, incidents=()):
    rows = [("views", START + d * DAY + s * QUARTER, float(v)) for d, row in enumerate(counts) for s, v in enumerate(row)
            if not np.isnan(v)]
    series = spark.createDataFrame(rows, "metric string, bucket timestamp_ntz, value double")
    known = spark.createDataFrame(list(incidents), "started_at timestamp_ntz, ended_at timestamp_ntz")
    seen = learned.observed(series, known, START, START + len(counts) * DAY)
    expected = learned.expectations(seen, TODAY - 7 * DAY, TODAY)
    found = learned.bands(seen, expected, TODAY, TODAY).orderBy("slot").collect()
    return [(r["expected"], r["lower"], r["upper"]) for r in found], series


def expectation(past):
    """The same by hand, from the nine days before, oldest first; NaN is a value that teaches nothing."""
    level = np.nansum(past, 1) / np.nansum(np.where(np.isnan(past), np.nan, np.nanmean(past, 0)), 1)
    known, weight = ~np.isnan(past), 0.8 ** np.arange(len(past))[::-1, None]
    shape = np.nan_to_num(past / level[:, None]) * weight
    near = [sum((5 - abs(o)) * np.roll((x * known).sum(0), o) for o in range(-4, 5)) for x in (shape, weight)]
    recent = known[-3:].sum(1)
    return (level[-3:] * recent).sum() / recent.sum() * near[0] / near[1]


def test_band_by_hand(spark):
    counts = values_of()
    found, _ = learn(spark, counts)
    expected = expectation(counts[7:16])
    assert [r[0] for r in found] == pytest.approx(expected, abs=0.006)
    misses = np.array([abs(counts[d] - expectation(counts[max(0, d - 9):d])) / np.sqrt(expectation(counts[max(0, d - 9):d]))
                       for d in range(9, 16)])
    for part in (slice(32, 80), [*range(32), *range(80, 96)]):
        half = np.quantile(misses[:, part], 0.97) * np.sqrt(expected[part])
        assert np.array(found)[part, 2] == pytest.approx(expected[part] + half, abs=0.006)
        assert np.array(found)[part, 1] == pytest.approx(expected[part] - half, abs=0.006)


def test_only_finished_incidents_and_earlier_days_count(spark):
    counts = values_of()
    plain, _ = learn(spark, counts)
    later = counts.copy()
    later[16] *= 10
    assert learn(spark, later)[0] == plain
    spoilt = counts.copy()
    spoilt[14, 40:44] = 5000
    hole = np.where(spoilt == 5000, np.nan, counts)
    started = START + 14 * DAY + 40 * QUARTER
    assert learn(spark, spoilt, [(started, started + 4 * QUARTER)])[0] == learn(spark, hole)[0]
    still_open = learn(spark, spoilt, [(started, START + 17 * DAY)])[0]
    assert still_open == learn(spark, spoilt)[0] != plain


def test_new_and_empty_series(spark):
    one_day = np.full((17, 96), np.nan)
    one_day[15, 50], one_day[16, 3] = 0, 7
    found, series = learn(spark, one_day)
    assert len(found) == 96 and set(found) == {(0.0, -3.0, 3.0)}
    nothing = spark.createDataFrame([], jobs.BANDS)
    verdict = learned.judge(series.where(F.col("value") == 7), nothing).collect()
    assert [(r["value"], r["lower"], r["is_anomaly"]) for r in verdict] == [(7.0, None, None)]
    assert learn(spark, [])[0] == []


def test_fit_and_stored_band(spark, root):
    data = dataset("sf0.01")
    rows = jobs.learned_band_backfill(spark, data, root=root).collect()
    assert len({(r["metric"], r["bucket"]) for r in rows}) == len(rows)
    assert all(r["lower"] < r["upper"] for r in rows)
    today = jobs.learned_check_today(spark, data, root=root).collect()
    assert today and set(today) <= set(rows)
    quality = jobs.learned_band_quality(spark, data, root=f"{root}-again").collect()
    assert len(quality) == 6
    for r in quality:
        own = [x for x in rows if x["metric"] == r["metric"]]
        assert min(r["normal_by_day"], r["normal_by_night"]) >= 0.9 and r["mean_width"] <= 8 * r["mean_error"]
        if r["metric"] != "ctr" and np.mean([x["value"] for x in own]) >= 20:
            assert r["mean_error"] <= 0.95 * r["median_error"]

"""Evaluation of the replays against labelled incidents, and the drill-down into slices, by brute force."""

import datetime as dt
import statistics

import numpy as np
import pytest

import tables
from tables import dataset
from metricwatch.plans import product, replay, slices
from metricwatch.sources import tables as sources

QUARTER = dt.timedelta(minutes=15)


@pytest.fixture(scope="module")
def replayed(spark):
    folder = dataset("sf0.001")
    incidents = [r for r in sources.incidents(spark, folder).collect() if r["metric"]]
    return folder, incidents, replay.seasonal_backfill(spark, folder).collect()


def within(row, incidents):
    return any(i["metric"] == row["metric"] and i["started_at"] <= row["bucket"] < i["ended_at"] for i in incidents)


def test_recall_and_false_alarms(spark, replayed):
    folder, incidents, rows = replayed
    recall = {r["incident_id"]: r for r in replay.incident_recall(spark, folder).collect()}
    assert set(recall) == {i["incident_id"] for i in incidents}
    for i in incidents:
        judged = [r for r in rows if within(r, [i])]
        flagged = [r["bucket"] for r in judged if r["is_anomaly"]]
        found = recall[i["incident_id"]]
        assert (found["judged"], found["anomalies"], found["first_anomaly"], found["detected"]) == (
            len(judged), len(flagged), min(flagged, default=None), bool(flagged))
    for r in replay.false_alarm_rate(spark, folder).collect():
        own = [x for x in rows if x["metric"] == r["metric"]]
        wrong = sum(x["is_anomaly"] and not within(x, incidents) for x in own)
        assert (r["judged"], r["false_alarms"], r["rate"]) == (len(own), wrong, wrong / len(own))


def test_detectors_compared_bucket_by_bucket(spark, replayed):
    folder, _, rows = replayed
    other = {(r["metric"], r["bucket"]): r["is_anomaly"] for r in replay.rolling_backfill(spark, folder).collect()}
    for r in replay.detector_comparison(spark, folder).collect():
        pairs = [(x["is_anomaly"], other[x["metric"], x["bucket"]]) for x in rows
                 if x["metric"] == r["metric"] and (x["metric"], x["bucket"]) in other]
        assert (r["judged_both"], r["both"], r["seasonal_only"], r["rolling_only"]) == (
            len(pairs), pairs.count((True, True)), pairs.count((True, False)), pairs.count((False, True)))


def test_lift_and_episodes(spark, replayed):
    folder, incidents, rows = replayed
    settings = sources.load_settings(spark, folder).without_offsets()
    plain = replay._seasonal_replay(spark, folder, replay.SEASONAL_REPLAY_FROM, replay.SEASONAL_REPLAY_TO, settings)
    plain = sorted(plain.collect(), key=lambda r: (r["metric"], r["bucket"]))
    lifts = {r["metric"]: r for r in replay.tune_band_lift(spark, folder).collect()}
    assert set(lifts) == {r["metric"] for r in rows}
    episodes = []
    for metric, found in lifts.items():
        own = [r for r in plain if r["metric"] == metric]
        lift = statistics.median(r["value"] - r["center"] for r in own if not within(r, incidents))
        assert found["lift"] == pytest.approx(lift)
        out = [r for r in own if not r["lower"] + lift + 1e-6 < r["value"] < r["upper"] + lift - 1e-6]
        assert (found["judged"], found["lifted_anomalies"]) == (len(own), len(out))
        assert found["preset_anomalies"] == sum(r["is_anomaly"] for r in rows if r["metric"] == metric)
        for r in out:
            if episodes and episodes[-1][0] == metric and episodes[-1][2] == r["bucket"]:
                episodes[-1][2:] = r["bucket"] + QUARTER, episodes[-1][3] + 1
            else:
                episodes.append([metric, r["bucket"], r["bucket"] + QUARTER, 1])
    expected = sorted((m, a, b, n, any(i["metric"] == m and i["started_at"] < b and i["ended_at"] > a for i in incidents))
                      for m, a, b, n in episodes)
    found = replay.incident_candidates(spark, folder).collect()
    assert sorted((r["metric"], r["started_at"], r["ended_at"], r["buckets"], r["labelled"]) for r in found) == expected


def test_every_bucket_of_a_slice_is_judged_by_those_before_it(spark, tmp_path):
    start, rng = dt.datetime(2025, 3, 4), np.random.default_rng(3)
    # Made-up points: two slices over 30 hours, with gaps and NULL values.
    points = [dict(slice=s, metric="views", bucket=start + i * QUARTER, reported_at=start + i * QUARTER,
                   value=None if rng.random() < 0.1 else float(rng.integers(50, 90)))
              for s in ("all", "ru") for i in range(120) if rng.random() < 0.8]
    folder = str(tmp_path / "data")
    tables.write(folder, "metric_points", points)
    tables.copy(dataset("sf0.001"), folder, "monitor_settings")
    found = {(r["slice"], r["bucket"]): r for r in
             replay.slice_rolling_backfill(spark, folder, {"views": 90, "likes": 5}, {"views": 1.0}).collect()}
    judged = 0
    for p in points:
        oldest = p["bucket"] + QUARTER - dt.timedelta(seconds=85_000)
        prior = [q["value"] for q in points if q["slice"] == p["slice"] and oldest <= q["bucket"] < p["bucket"]][-90:]
        prior = [v for v in prior if v is not None]
        if p["value"] is None or not prior:
            assert (p["slice"], p["bucket"]) not in found
            continue
        judged += 1
        q1, q3 = np.percentile(prior, [25, 75])
        row = found[p["slice"], p["bucket"]]
        assert (row["lower"], row["upper"]) == pytest.approx((2 * q1 - q3, 2 * q3 - q1), abs=0.0051)
        assert row["center"] == pytest.approx(np.mean(prior), abs=0.0051)
    assert judged == len(found)


def test_drilldown_equals_the_slice_points(spark, root, monkeypatch):
    data, at = dataset("sf0.001"), dt.datetime(2025, 3, 16, 17, 45)
    # Made-up alerts in place of the seasonal check's.
    alerts = spark.createDataFrame([("views", at, True), ("ctr", at, True), ("likes", at, False)],
                                   "metric string, bucket timestamp_ntz, is_anomaly boolean")
    monkeypatch.setattr(product, "seasonal_verdicts_today", lambda *_: alerts)
    points = {(r["metric"], r["slice"], r["bucket"]): r["value"] for r in slices.slice_points_build(spark, data, root).collect()}
    days = at, at - dt.timedelta(days=1)
    expected = {}
    for m, s in {(m, s) for m, s, b in points if m in ("views", "ctr") and b in days}:
        now, then = (points.get((m, s, b), None if m == "ctr" else 0.0) for b in days)
        expected[m, s] = (now, then, None if None in (now, then) else now - then)
    found = slices.alert_drilldown(spark, data).collect()
    assert {(r["metric"], r["slice"]): (r["value"], r["value_prev"], r["change"]) for r in found} == expected
    monkeypatch.setattr(product, "seasonal_verdicts_today", lambda *_: alerts.where("metric = 'likes'"))
    assert slices.alert_drilldown(spark, data).count() == 0

"""Chart series, alert messages and the comparisons of detectors, worked out again from the series and verdicts."""

import datetime as dt
from collections import defaultdict

import pytest

from tables import dataset
from metricwatch.config import DEFAULT_AS_OF
from metricwatch.plans import checks, product, replay
from metricwatch.sources import tables

DAY = dt.timedelta(days=1)
CUT = dt.datetime(2025, 3, 16, 6)  # twelve hours before the quarter-hour of the check


@pytest.fixture
def alerting(spark):
    """Made-up verdicts in place of a check's: only views are out of their band."""
    return spark.createDataFrame([("views", True), ("likes", False)], "metric string, is_anomaly boolean")


def seconds(bucket):
    return bucket.hour * 3600 + bucket.minute * 60


def test_seasonal_chart_looks_twelve_hours_ahead(spark, alerting):
    data = dataset("sf0.001")
    band = {r["slot"]: (r["lower"], r["upper"]) for r in product.seasonal_profile(spark, data).collect() if r["metric"] == "views"}
    series = product.seasonal_series(spark, data, DEFAULT_AS_OF)
    expected = []
    for r in series.where("metric = 'views'").collect():
        if r["bucket"] >= DEFAULT_AS_OF - DAY and seconds(r["bucket"]) in band:
            ahead = r["bucket"] < CUT
            expected.append((r["bucket"] + ahead * DAY, None if ahead else r["value"], *band[seconds(r["bucket"])], ahead))
    found = product.seasonal_chart_series(spark, data, series=series, latest=alerting).collect()
    assert [(r["bucket"], r["value"], r["lower"], r["upper"], r["is_forecast"]) for r in found] == sorted(expected)
    assert {r["metric"] for r in found} == {"views"} and {r["is_forecast"] for r in found} == {True, False}
    assert found[0]["title"] == tables.load_settings(spark, data).seasonal["views"].label


def test_rolling_chart_shows_yesterday_beside_today(spark, alerting):
    data = dataset("sf0.001")
    bands = sorted((r["bucket"], r["value"], r["lower"], r["upper"]) for r in product.rolling_bands(spark, data).collect()
                   if r["metric"] == "views")
    before = {r["bucket"]: r["value_prev"] for r in product.day_over_day_metrics(spark, data).collect() if r["metric"] == "views"}
    found = product.rolling_chart_series(spark, data, latest=alerting).collect()
    assert [(r["bucket"], r["value"], r["lower"], r["upper"]) for r in found] == bands
    assert {r["bucket"]: r["value_prev"] for r in found} == before
    assert {(r["metric"], r["is_forecast"]) for r in found} == {("views", False)}


def test_yesterday_beside_today(spark):
    data = dataset("sf0.001")
    left, inner = ({(r["metric"], r["bucket"]): r for r in product.day_over_day_metrics(spark, data, how=how).collect()}
                   for how in ("left", "inner"))
    views = {r["bucket"]: r["views"] for r in checks.feed_bucket_rollup(spark, data).collect()}
    assert set(inner) <= set(left) and all(left[k] == r for k, r in inner.items())
    assert all(left[k]["value_prev"] is None for k in set(left) - set(inner))
    # The first bucket may hold only a part of its events: the day begins inside it.
    ours = sorted(b for m, b in left if m == "views")[1:]
    assert ours and [left["views", b]["value_prev"] for b in ours] == [views.get(b - DAY) for b in ours]


def test_messages_tell_each_new_alert_once(spark, root, monkeypatch):
    data = dataset("sf0.001")
    verdict = "SELECT 'views' metric, timestamp_ntz'2025-03-16 17:45:00' bucket, 7D value, 9D lower, 30D upper, " \
              "64L deviation_pct, true is_anomaly"
    monkeypatch.setattr(product, "latest_seasonal", lambda *_: spark.sql(verdict))
    logged = [r["metric"] for r in tables.alert_log(spark, data).collect()
              if (r["detector"], r["slice"], r["bucket"]) == ("seasonal", "all", dt.datetime(2025, 3, 16, 17, 45))]
    found = checks.alert_messages(spark, data, root=root).collect()
    assert [r["metric"] for r in found] == ["views"] * ("views" not in logged)
    label = tables.load_settings(spark, data).seasonal["views"].label
    assert all(label.split()[0] in r["message"] and "64" in r["message"] for r in found)


def test_comparison_with_three_deviations_and_best_window(spark):
    data = dataset("sf0.001")
    rolled = replay.rolling_backfill(spark, data).collect()
    by_iqr = defaultdict(list)
    for r in rolled:
        by_iqr[r["metric"]].append(r["is_anomaly"])
    for r in replay.sigma_vs_iqr_comparison(spark, data).collect():
        assert (r["judged"], r["iqr_anomalies"]) == (len(by_iqr[r["metric"]]), sum(by_iqr[r["metric"]]))
        assert r["both"] <= min(r["iqr_anomalies"], r["sigma_anomalies"]) <= r["judged"]
    # With one choice of window and width, the tuned anomalies are those of a replay with the same settings.
    spec = tables.load_settings(spark, data).rolling["views"]
    incidents = [r for r in tables.incidents(spark, data).collect() if r["metric"] == "views"]
    tuned = {r["metric"]: r for r in replay.tune_rolling_window(spark, data, [spec.window_rows], [spec.k]).collect()}["views"]
    out = [r for r in rolled if r["metric"] == "views" and r["is_anomaly"]]
    inside = lambda r: any(i["started_at"] <= r["bucket"] < i["ended_at"] for i in incidents)
    hits, positives = sum(map(inside, out)), sum(inside(r) for r in rolled if r["metric"] == "views")
    f1 = 2 * hits / (len(out) + positives) if out or positives else 1.0
    assert tuned["anomalies"] == len(out) and tuned["f1"] == pytest.approx(f1)

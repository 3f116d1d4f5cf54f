"""Hand-computed cases for the bucketing, the two detectors and the text helpers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import tables
from tables import dataset
from metricwatch.functions.stats import r2
from metricwatch.functions.text import escape_markdown, shortest_decimal
from metricwatch.operators import rolling, seasonal
from metricwatch.plans import checks, product
from metricwatch.sources import tables as sources

D = dt.datetime


@pytest.fixture(scope="module")
def settings(spark):
    return sources.load_settings(spark, dataset("sf0.001"))


def test_quarter_hour_bucketing(spark, tmp_path):
    folder = str(tmp_path / "data")
    day = D(2024, 1, 30)
    # Made-up feed and message rows for the test.
    feed = [
        dict(time=day.replace(hour=10), user_id=1, post_id=1, action="view", ingested_at=day.replace(hour=10)),
        dict(time=day.replace(hour=10, minute=5), user_id=1, post_id=1, action="like",
             ingested_at=day.replace(hour=10, minute=5)),
        dict(time=day.replace(hour=10, minute=7), user_id=2, post_id=2, action="view",
             ingested_at=day.replace(hour=10, minute=7)),
        dict(time=day.replace(hour=10, minute=14, second=59), user_id=2, post_id=3, action="view",
             ingested_at=day.replace(hour=10, minute=15)),
        dict(time=day.replace(hour=10, minute=14, second=59), user_id=3, post_id=None, action="view",
             ingested_at=day.replace(hour=10, minute=15)),
        dict(time=day.replace(hour=10, minute=15), user_id=3, post_id=1, action="like",
             ingested_at=day.replace(hour=10, minute=15)),
        dict(time=day.replace(hour=10, minute=31), user_id=1, post_id=4, action="view",
             ingested_at=day.replace(hour=10, minute=31)),
        dict(time=day.replace(hour=10, minute=40), user_id=1, post_id=5, action="view",
             ingested_at=day.replace(hour=10, minute=40)),
        # Odd rows: no clock, and an action that differs only by case.
        dict(time=None, user_id=4, post_id=6, action="view", ingested_at=day.replace(hour=10)),
        dict(time=day.replace(hour=10, minute=1), user_id=5, post_id=7, action="VIEW",
             ingested_at=day.replace(hour=10, minute=1)),
    ]
    msgs = [dict(time=day.replace(hour=10, minute=m), user_id=u, receiver_id=9, ingested_at=day.replace(hour=11))
            for m, u in ((1, 1), (2, 1), (3, 2), (4, None))]
    tables.write(folder, "feed_actions", feed)
    tables.write(folder, "message_actions", msgs)
    as_of = day.replace(hour=10, minute=37)
    rows = {r["bucket"]: r for r in product.feed_metrics_today(spark, folder, as_of).collect()}
    assert set(rows) == {day.replace(hour=10), day.replace(hour=10, minute=15)}
    first = rows[day.replace(hour=10)]
    assert (first["feed_users"], first["views"], first["likes"], first["ctr"]) == (4, 3, 1, 33.33)
    second = rows[day.replace(hour=10, minute=15)]
    assert (second["feed_users"], second["views"], second["likes"], second["ctr"]) == (1, 0, 1, None)
    m = product.message_metrics_today(spark, folder, as_of).collect()
    assert [(r["msg_users"], r["messages"]) for r in m] == [(2, 3)]


def _series(spark, metric, values, start=D(2024, 1, 30)):
    rows = [(metric, start + dt.timedelta(minutes=15 * i), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, bucket timestamp_ntz, value double")


@pytest.mark.parametrize("x, anomaly, dev", [(120, False, 10), (127, True, 17), (91, True, 17), (200, True, 83)])
def test_rolling_band_and_verdict(spark, settings, x, anomaly, dev):
    series = _series(spark, "views", [100 + 2 * i for i in range(10)] + [x])
    last = rolling.rolling_verdicts(series, settings).orderBy("bucket").collect()[-1]
    assert (last["lower"], last["upper"], last["center"]) == (91.0, 127.0, 109.0)
    assert (last["is_anomaly"], last["deviation_pct"]) == (anomaly, dev)


def test_rolling_chart_band_includes_the_row(spark, settings):
    series = _series(spark, "views", [100 + 2 * i for i in range(10)] + [200])
    last = rolling.rolling_bands(series, settings).orderBy("bucket").collect()[-1]
    assert (last["lower"], last["upper"]) == (93.0, 129.0)


def test_three_sigma_band(spark, settings):
    series = _series(spark, "views", [100 + 2 * i for i in range(10)])
    last = rolling.rolling_sigma_band(series, settings).orderBy("bucket").collect()[-1]
    assert (last["lower"], last["upper"]) == (91.77, 126.23)


def test_rolling_edge_cases(spark, settings):
    flat = rolling.rolling_verdicts(_series(spark, "views", [5] * 11), settings).orderBy("bucket").collect()
    assert flat[0]["lower"] is None and flat[0]["is_anomaly"] is None
    assert (flat[-1]["is_anomaly"], flat[-1]["deviation_pct"]) == (True, 0)
    zeros = rolling.rolling_verdicts(_series(spark, "views", [0] * 10 + [1]), settings).orderBy("bucket").collect()
    assert (zeros[-1]["is_anomaly"], zeros[-1]["deviation_pct"]) == (True, None)
    gaps = rolling.rolling_verdicts(_series(spark, "ctr", [10, None, 12]), settings).orderBy("bucket").collect()
    assert gaps[1]["is_anomaly"] is None and gaps[2]["center"] == 10.0


def _seasonal_series(spark, metric, today):
    rows = []
    for d in range(9):
        day = D(2024, 1, 21) + dt.timedelta(days=d)
        for j in range(4):
            rows.append((metric, day + dt.timedelta(minutes=15 * j), float(100 + 10 * j + 10 * d)))
        rows.append((metric, day + dt.timedelta(hours=23, minutes=45), 10000.0))
    for minute, v in today:
        rows.append((metric, D(2024, 1, 30, 0, minute), float(v)))
    return spark.createDataFrame(rows, "metric string, bucket timestamp_ntz, value double")


@pytest.mark.parametrize("metric, minute, value, band, anomaly, dev", [
    ("feed_users", 0, 180, (-40.0, 400.0), False, 0),
    ("feed_users", 45, 200, (-25.0, 415.0), False, 3),
    ("feed_users", 45, 415, (-25.0, 415.0), True, 113),
    ("views", 45, 1000, (1317.0, 1413.0), True, 27),
])
def test_seasonal_band_and_verdict(spark, settings, metric, minute, value, band, anomaly, dev):
    as_of = D(2024, 1, 30, 1, 7)
    series = _seasonal_series(spark, metric, [(minute, value)])
    rows = seasonal.seasonal_verdicts(series, as_of, settings).where(
        F.col("bucket") == D(2024, 1, 30, 0, minute)).collect()
    assert len(rows) == 1
    assert (rows[0]["lower"], rows[0]["upper"]) == band
    assert (rows[0]["is_anomaly"], rows[0]["deviation_pct"]) == (anomaly, dev)


def test_text_helpers(spark):
    row = spark.range(1).select(
        escape_markdown(F.lit("2024-01-30 1.5_x!")).alias("e"),
        escape_markdown(F.lit("a\\b [c](d) ~`>#+=|{}*")).alias("all"),
        *[r2(F.lit(v)).alias(f"r{i}") for i, v in enumerate((0.125, 0.575, 1.015, 2.675))],
        *[shortest_decimal(F.lit(v)).alias(f"s{i}") for i, v in enumerate((20.97, 3.0, -0.5, 1e7))],
    ).collect()[0]
    assert row["e"] == "2024\\-01\\-30 1\\.5\\_x\\!"
    assert row["all"] == "a\\\\b \\[c\\]\\(d\\) \\~\\`\\>\\#\\+\\=\\|\\{\\}\\*"
    assert [row[f"r{i}"] for i in range(4)] == [0.12, 0.57, 1.01, 2.68]
    assert [row[f"s{i}"] for i in range(4)] == ["20.97", "3.0", "-0.5", "10000000.0"]


def test_check_rerun_adds_no_alert(spark, root):
    data = dataset("sf0.001")
    first = checks.alert_log_merge(spark, data, root=root).collect()
    checks.seasonal_check_run(spark, data, root=root)
    again = checks.alert_log_merge(spark, data, root=root).collect()
    assert sorted(first) == sorted(again)
    log = checks.current_alert_log(spark, data, root)
    keys = log.groupBy("detector", "slice", "metric", "bucket").count()
    assert log.count() == sources.alert_log(spark, data).count() + len(first)
    assert keys.where("count > 1").join(
        spark.createDataFrame([(r["metric"], r["bucket"]) for r in first] or [("-", D(2000, 1, 1))],
                              "metric string, bucket timestamp_ntz"), ["metric", "bucket"]).count() == 0
    assert all(len(r["alert_id"]) == 16 for r in first)


def test_settings_problems_stop_a_run(spark, tmp_path, root):
    folder = str(tmp_path / "data")
    for name in ("feed_actions", "message_actions", "alert_log"):
        tables.copy(dataset("sf0.001"), folder, name)
    good = [r.asDict() for r in sources.monitor_settings(spark, dataset("sf0.001")).collect()]
    broken = [r for r in good if not (r["metric"] == "likes" and r["detector"] == "rolling")]
    broken.append(dict(good[0], metric="signups"))  # a made-up metric name for the test
    tables.write(folder, "monitor_settings", broken)
    problems = {(r["metric"], r["detector"], r["problem"]) for r in checks.settings_validation(spark, folder).collect()}
    assert problems == {("likes", "rolling", "missing"), ("signups", "rolling", "unknown")}
    with pytest.raises(checks.SettingsError):
        checks.seasonal_check_run(spark, folder, root=root)


def test_approximate_rollups_stay_close_to_exact(spark):
    from metricwatch.operators import rollup
    feed = sources.feed_actions(spark, dataset("sf0.001"))
    msgs = sources.message_actions(spark, dataset("sf0.001"))
    for exact, approx, col in ((rollup.feed_rollup(feed), rollup.feed_rollup(feed, exact=False), "feed_users"),
                               (rollup.message_rollup(msgs), rollup.message_rollup(msgs, exact=False), "msg_users")):
        a = {r["bucket"]: r for r in approx.collect()}
        e = {r["bucket"]: r for r in exact.collect()}
        assert set(a) == set(e)
        for b, row in e.items():
            assert abs(a[b][col] - row[col]) <= max(1, 0.05 * row[col])
            assert [a[b][c] for c in row.asDict() if c not in (col, "bucket")] == \
                   [row[c] for c in row.asDict() if c not in (col, "bucket")]

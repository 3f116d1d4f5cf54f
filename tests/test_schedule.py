"""Scheduled runs on stored metrics against full checks over the events that each run could know."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import tables
from tables import dataset
from metricwatch.functions.timefns import ntz
from metricwatch.operators import rollup
from metricwatch.plans import checks, product, schedule
from metricwatch.sources import tables as sources

FIRST = dt.datetime(2025, 3, 14, 17, 22)
LAST = dt.datetime(2025, 3, 15, 1, 7)


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory):
    """A schedule over one evening, with an hour of late events in it, done in three parts."""
    root = str(tmp_path_factory.mktemp("schedule"))
    for last, at_once in [(FIRST, 1), (FIRST + dt.timedelta(hours=2), 5), (LAST, 40)]:
        schedule.monitor_schedule_run(spark, dataset("sf0.001"), FIRST, last, root=root, runs_at_once=at_once)
    return root


def as_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_runs_equal_full_checks_over_what_had_arrived(spark, day, tmp_path):
    found = schedule.monitor_schedule_run(spark, dataset("sf0.001"), FIRST, LAST, root=day)
    assert found.select("run_at").distinct().count() == 32
    for i in (0, 3, 9, 14, 20, 27, 31):
        at = FIRST + dt.timedelta(minutes=15 * i)
        folder = str(tmp_path / str(i))
        tables.copy(dataset("sf0.001"), folder, "monitor_settings")
        for name in ("feed_actions", "message_actions"):
            known = sources.read_table(spark, dataset("sf0.001"), name).where(F.col("ingested_at") <= ntz(at))
            known.write.parquet(os.path.join(folder, f"{name}.parquet"))
        settings = sources.load_settings(spark, folder)
        expected = as_rows(product.latest_seasonal(spark, folder, at, settings).select(*schedule.columns_of(schedule.VERDICTS)[1:-1]))
        assert as_rows(found.where(F.col("run_at") == ntz(at)).drop("run_at", "new_alert")) == expected, at


def test_parts_give_the_rows_of_one_start(spark, day, root):
    found = schedule.monitor_schedule_run(spark, dataset("sf0.001"), FIRST, LAST, root=day)
    at_once = schedule.monitor_schedule_run(spark, dataset("sf0.001"), FIRST, LAST, root=root)
    assert as_rows(found) == as_rows(at_once)
    appended = [as_rows(sources.alert_log(spark, dataset("sf0.001")).unionByName(checks.current_alert_log(
        spark, dataset("sf0.001"), r)).select("alert_id", "sent_at")) for r in (day, root)]
    assert appended[0] == appended[1]


def test_each_new_alert_is_marked_and_logged_once(spark, day):
    found = schedule.monitor_schedule_run(spark, dataset("sf0.001"), FIRST, LAST, root=day).where("is_anomaly")
    given = {(r["metric"], r["bucket"]) for r in sources.alert_log(spark, dataset("sf0.001"))
             .where("detector = 'seasonal' AND slice = 'all'").collect()}
    first = {}
    for row in sorted(found.collect(), key=lambda r: r["run_at"]):
        key = row["metric"], row["bucket"]
        assert row["new_alert"] == (key not in first and key not in given), row
        first.setdefault(key, row["run_at"])
    log = checks.current_alert_log(spark, dataset("sf0.001"), day).where("alert_id IS NOT NULL")
    sent = [(r["metric"], r["bucket"]) for r in log.where("detector = 'seasonal' AND slice = 'all'").collect()]
    assert set(first) <= set(sent) and all(sent.count(k) == 1 for k in set(first) - given)


def test_an_interrupted_start_leaves_nothing_behind(spark, day, root, monkeypatch):
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")
    last = FIRST + dt.timedelta(hours=1)
    schedule.monitor_schedule_run(spark, dataset("sf0.001"), FIRST, FIRST, root=root)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(checks, "append_alerts", stop)
        schedule.monitor_schedule_run(spark, dataset("sf0.001"), FIRST, last, root=root)
    again = schedule.monitor_schedule_run(spark, dataset("sf0.001"), FIRST, last, root=root)
    whole = schedule.monitor_schedule_run(spark, dataset("sf0.001"), FIRST, LAST, root=day)
    assert as_rows(again) == as_rows(whole.where(F.col("run_at") <= ntz(last)))


def test_without_events_there_are_no_verdicts(spark, root, tmp_path):
    folder = str(tmp_path / "none")
    tables.copy(dataset("sf0.001"), folder, "monitor_settings")
    for name in ("feed_actions", "message_actions", "alert_log"):
        tables.write(folder, name, [])
    assert schedule.monitor_schedule_run(spark, folder, FIRST, LAST, root=root).collect() == []


def test_events_are_counted_in_tasks_of_bounded_size(spark, root, monkeypatch):
    monkeypatch.setattr(rollup, "ROWS_A_TASK", 200)
    runs = schedule.Schedule(spark, dataset("sf0.001"), FIRST, 900, root)
    stored = runs._store_partials(-1, 0, "first")
    tasks = {os.path.basename(name)[:10] for name in stored.inputFiles()}
    assert len(tasks) > stored.count() // 400 > 2

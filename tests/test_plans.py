"""Physical plans: filters reach the scan, no Python in batch jobs, windows are partitioned."""

import pytest
from pyspark.sql import functions as F

from tables import dataset
from metricwatch.operators import rollup
from metricwatch.plans import product, quality, replay, slices
from metricwatch.sources import tables as sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_is_pushed_to_the_scan(spark):
    plan = _plan(product.feed_metrics_today(spark, dataset("sf0.001")))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan
    assert "ReadSchema: struct<user_id:bigint,post_id:bigint,action:string,time:timestamp_ntz>" in plan


@pytest.mark.parametrize("job", [product.seasonal_verdicts_today, product.rolling_verdicts_today,
                                 replay.seasonal_backfill, replay.rolling_backfill, slices.slice_seasonal_check])
def test_no_python_and_partitioned_windows(spark, job):
    plan = _plan(job(spark, dataset("sf0.001")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from oracle import diff
    from metricwatch.plans import audit_sql, checks, product_sql, quality
    folder = dataset("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert diff(quality.late_event_profile(spark, folder), folder, audit_sql.LATE_EVENT_PROFILE_SQL) == []
        assert diff(checks.alert_delivery_lag(spark, folder), folder, audit_sql.ALERT_DELIVERY_LAG_SQL) == []
        assert diff(product.feed_metrics_by_country(spark, folder), folder,
                    product_sql.FEED_METRICS_BY_COUNTRY_SQL) == []
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_log_stored_by_day_is_read_for_the_days_needed(spark, tmp_path, root):
    folder = str(tmp_path / "by-day")
    for name, ingest in (("feed_actions", quality.feed_ingest), ("message_actions", quality.message_ingest)):
        ingest(spark, dataset("sf0.001"), root).write.partitionBy("event_date").parquet(f"{folder}/{name}.parquet")
    for job in (product.feed_metrics_today, product.feed_metrics_history, product.message_metrics_today):
        found = job(spark, folder)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "event_date" in plan.partition("PartitionFilters: [")[2].partition("]")[0]
        days = {f.partition("event_date=")[2][:10] for f in found.inputFiles()}
        assert "" not in days and found.count() > 0


def test_slices_repeat_counts_not_events(spark):
    built = slices._of_slices(sources.feed_actions(spark, dataset("sf0.001")), {"views": F.col("action") == "view"})
    plan = built._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") == 1 and "Aggregate" in plan.partition("Generate")[2]


def test_slices_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(rollup, "ROWS_A_TASK", 500)
    events = sources.feed_actions(spark, dataset("sf0.001")).where("time IS NOT NULL")
    built = slices._of_slices(events, {"views": F.col("action") == "view"})
    plan = built._jdf.queryExecution().optimizedPlan().toString()
    assert f", {1 + events.count() // 500}" in plan.partition("RepartitionByExpression")[2].partition("\n")[0]


@pytest.mark.parametrize("roll_up, read", [(rollup.feed_rollup, sources.feed_actions),
                                           (rollup.message_rollup, sources.message_actions)])
def test_users_are_counted_in_tasks_of_bounded_size(spark, monkeypatch, roll_up, read):
    events = read(spark, dataset("sf0.001"))
    at_once = sorted(tuple(r) for r in roll_up(events).collect())
    monkeypatch.setattr(rollup, "ROWS_A_TASK", 200)
    dealt = roll_up(events)
    plan = dealt._jdf.queryExecution().optimizedPlan().toString()
    assert f", {1 + events.where('time IS NOT NULL').count() // 200}" in plan.partition("RepartitionByExpression")[2].partition("\n")[0]
    assert sorted(tuple(r) for r in dealt.collect()) == at_once

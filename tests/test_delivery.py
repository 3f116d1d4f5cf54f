"""Manual checks sent to a chosen chat, slice points as input of the slice checks, and catalog tables."""

from pyspark.sql import functions as F

from tables import dataset
from metricwatch.plans import checks, product, slices
from metricwatch.sources import schemas, tables


def verdicts(*metrics):
    """Made-up verdicts in place of the rolling check's."""
    def latest(spark, *_):
        rows = ", ".join(f"('{m}', timestamp_ntz'2025-03-16 17:45:00', 7D, 1D, 3D, 250L, true)" for m in metrics)
        return spark.sql(f"SELECT * FROM VALUES {rows} t(metric, bucket, value, lower, upper, deviation_pct, is_anomaly)")
    return latest


def test_messages_go_once_to_the_chosen_chat(spark, root, monkeypatch):
    data = dataset("sf0.001")
    monkeypatch.setattr(product, "latest_rolling", verdicts("views", "likes"))

    def send(**options):
        return {r["metric"]: r for r in checks.manual_check_delivery(spark, data, root=root, **options).collect()}

    before = tables.alert_log(spark, data).count()
    first = send()
    assert set(first) == {"views", "likes"} and first["views"]["destination"] == "oncall-product"
    assert "\n@duty\\_lead\n" in first["views"]["message"]
    assert send() == first
    assert checks.current_alert_log(spark, data, root).count() == before + 2
    own = send(destination=None, mention=None)
    assert own["likes"]["destination"] != "oncall-product" and "@" not in own["likes"]["message"]
    log = checks.current_alert_log(spark, data, root)
    assert log.count() == before + 4 == log.select("alert_id").distinct().count()


def test_alerts_in_the_input_log_for_that_chat_are_left_out(spark, root, monkeypatch):
    monkeypatch.setattr(product, "latest_rolling", verdicts("views", "likes"))
    logged = spark.sql("""SELECT 'rolling' detector, 'all' slice, timestamp_ntz'2025-03-16 17:45:00' bucket,
                          * FROM VALUES ('views', 'here'), ('likes', 'elsewhere') t(metric, destination)""")
    missing = [f for f in schemas.ALERT_LOG if f.name not in logged.columns]
    log = logged.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
    log = log.select(schemas.ALERT_LOG.names)
    monkeypatch.setattr(tables, "alert_log", lambda *_: log)
    found = checks.manual_check_delivery(spark, dataset("sf0.001"), destination="here", root=root)
    assert [r["metric"] for r in found.collect()] == ["likes"]


def test_slice_checks_read_the_built_points(spark, root):
    data = dataset("sf0.001")
    slices.slice_points_build(spark, data, root)
    found = slices.slice_rolling_check(spark, data, points_dir=f"{root}/slice_points")
    whole = {r["metric"]: r["value"] for r in found.where("slice = 'all'").collect()}
    assert whole == {r["metric"]: r["value"] for r in product.latest_rolling(spark, data).collect()}


def test_event_logs_from_a_catalog(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS monitor_test LOCATION '{tmp_path}/db'")
    try:
        for name in ("feed_actions", "message_actions"):
            path = tables.table_path(dataset("sf0.001"), name)
            spark.sql(f"CREATE TABLE monitor_test.{name} USING parquet LOCATION '{path}'")
        found = product.feed_metrics_today(spark, "catalog:monitor_test")
        assert sorted(found.collect()) == sorted(product.feed_metrics_today(spark, dataset("sf0.001")).collect())
        assert checks.feed_bucket_rollup(spark, "catalog:monitor_test").count() > 0
    finally:
        spark.sql("DROP DATABASE monitor_test CASCADE")

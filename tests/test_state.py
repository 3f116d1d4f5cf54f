"""What jobs keep between runs: restarts, reruns, late events, and tables stored as folders."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from metricwatch.functions.stats import array_mean
from metricwatch.functions.text import shortest_decimal
from metricwatch.plans import checks, incremental, quality, streams
from metricwatch.sources import schemas, store

START = dt.datetime(2025, 3, 3, 10, 0)


def feed_rows(minutes, delay=1):
    """Made-up views, one a minute, that arrive ``delay`` minutes later."""
    return [(u, 1, "view", START + dt.timedelta(minutes=m), START + dt.timedelta(minutes=m + delay))
            for u, m in enumerate(minutes)]


def write_feed(spark, folder, rows, files=1):
    frame = spark.createDataFrame(rows, "user_id long, post_id long, action string, time timestamp_ntz, "
                                        "ingested_at timestamp_ntz")
    missing = [f for f in schemas.BY_NAME["feed_actions"] if f.name not in frame.columns]
    frame = frame.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
    frame.repartition(files).write.mode("overwrite").parquet(f"{folder}/feed_actions.parquet")


def views(df):
    return {r["bucket"]: r["views"] for r in df.collect()}


def test_versions_are_read_in_number_order(spark, tmp_path):
    for number in (99_999, 100_000):
        spark.range(number, number + 1).write.parquet(f"{tmp_path}/version-{number}")
    assert store.latest_version(spark, str(tmp_path)).endswith("version-100000")
    assert store.write_version(spark.range(1), str(tmp_path)).endswith("version-100001")


def test_incremental_rollup_counts_once_after_a_stop_and_takes_later_rows(spark, tmp_path, root, monkeypatch):
    data = str(tmp_path / "data")
    write_feed(spark, data, feed_rows(range(40)))
    cuts = [START + dt.timedelta(minutes=15 * i) for i in range(1, 4)]
    wanted = views(checks.feed_bucket_rollup(spark, data, str(tmp_path / "whole")))

    real = incremental._merge

    def stopped(*args):
        real(*args)
        raise RuntimeError("stopped before the run's progress was recorded")

    monkeypatch.setattr(incremental, "_merge", stopped)
    with pytest.raises(RuntimeError):
        incremental.incremental_bucket_rollup(spark, data, cuts[:1], root)
    monkeypatch.setattr(incremental, "_merge", real)
    assert views(incremental.incremental_bucket_rollup(spark, data, cuts, root, runs_at_once=1)) == wanted

    write_feed(spark, data, feed_rows(range(40)) + feed_rows([3], delay=600))
    later = views(incremental.incremental_bucket_rollup(spark, data, cuts + [START + dt.timedelta(days=1)], root))
    assert later[START] == wanted[START] + 1 and sum(later.values()) == 41


def test_runs_done_together_leave_what_each_leaves_alone(spark, tmp_path):
    data = str(tmp_path / "data")
    # Made-up views of nine users, some of them days late, and one that arrives just at a cutoff.
    rows = [(m % 9, 1, "view", START + dt.timedelta(minutes=m % 50), START + dt.timedelta(minutes=m * 3)) for m in range(200)]
    write_feed(spark, data, rows)
    cuts = [START + dt.timedelta(minutes=15 * i) for i in range(1, 40)] + [START + dt.timedelta(days=2)]
    written = []
    for at_once in (1, 672):
        root = str(tmp_path / f"store-{at_once}")
        incremental.incremental_bucket_rollup(spark, data, cuts, root, at_once)
        base = root + "/incremental_feed"
        progress = incremental._read(spark, base, "progress", incremental.PROGRESS)
        buckets = incremental._read(spark, base, "buckets", incremental.BUCKETS)
        written.append((sorted(progress.select("sequence", "cutoff").collect()), sorted(buckets.drop("pass").collect())))
    assert len(written[0][0]) == len(cuts) and written[0] == written[1]


def test_sent_alerts_never_change(spark, tmp_path, root):
    data = str(tmp_path)
    spark.createDataFrame([], schemas.ALERT_LOG).write.parquet(f"{data}/alert_log.parquet")
    row = {f.name: None for f in schemas.ALERT_LOG} | {
        "alert_id": "0" * 16, "detector": "seasonal", "slice": "all", "metric": "views", "bucket": START, "value": 1.0}

    def run(*rows):
        found = checks.append_alerts(spark, data, spark.createDataFrame([*rows], schemas.ALERT_LOG), "seasonal-1", root)
        return sorted((r["metric"], r["value"]) for r in found.collect())

    assert run(row) == [("views", 1.0)]
    late = row | {"value": 1351.0}
    assert run(late) == [("views", 1.0)]
    assert run(late, late | {"metric": "likes"}) == [("likes", 1351.0), ("views", 1.0)]


def test_streams_read_folders_and_start_without_closed_buckets(spark, tmp_path, root):
    data = str(tmp_path / "data")
    write_feed(spark, data, feed_rows(range(30)), files=3)
    assert streams.stream_feed_metrics(spark, data, root).collect() == []
    assert streams.stream_feed_dedup(spark, data, root).count() == 30
    write_feed(spark, data, feed_rows(range(200)), files=3)
    assert views(streams.stream_feed_metrics(spark, data, root + "2"))[START] == 15


def test_a_load_writes_few_files_and_keeps_older_versions(spark, tmp_path, root):
    data = str(tmp_path / "data")
    write_feed(spark, data, feed_rows(range(0, 4000, 10)), files=8)
    first = quality.feed_ingest(spark, data, root)
    assert len(first.inputFiles()) <= 6
    write_feed(spark, data, feed_rows(range(5)))
    assert (quality.feed_ingest(spark, data, root).count(), first.count()) == (5, 400)


def test_extreme_values(spark):
    cases = {0.000012345678901234567: "0.000012345678901234568", -1.5e-300: "-0." + "0" * 299 + "15",
             1e300: "1" + "0" * 300 + ".0", 20.97: "20.97", 10000000.0: "10000000.0"}
    rows = spark.createDataFrame([(v,) for v in cases], "v double").select("v", shortest_decimal("v").alias("t"))
    assert {r["v"]: r["t"] for r in rows.collect()} == cases
    means = spark.createDataFrame([([1e30, 3e30],), ([0.1, 0.2, 0.3],)], "a array<double>").select(array_mean("a").alias("m"))
    assert [r["m"] for r in means.collect()] == [2e30, 0.6 / 3]

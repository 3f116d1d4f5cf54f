"""Streaming jobs: brute-force rules, batch equivalence, arrival order and restarts."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

import tables
from tables import dataset
from metricwatch.operators import rollup
from metricwatch.plans import incremental, slices, streams
from metricwatch.sources import tables as sources
from metricwatch.streaming import dedup

D = dt.datetime


def _dedup_by_rule(rows, window=dt.timedelta(hours=24)):
    kept, last = [], {}
    for r in sorted(rows, key=lambda r: r["ingested_at"]):
        if r["time"] is None:
            continue
        key = tuple(r.get(c) for c in ("user_id", "post_id", "action", "time", "country"))
        if key not in last or r["ingested_at"] > last[key] + window:
            last[key] = r["ingested_at"]
            kept.append(r)
    return kept


def test_stream_dedup_follows_the_rule(spark, tmp_path, root):
    folder = str(tmp_path / "landing")
    t0 = D(2025, 3, 5, 12)
    # Made-up events: copies 1 s, 23 h, 25 h and 49 h after the first, exact repeats, NULL columns.
    base = [dict(user_id=1, post_id=10, action="view", time=t0, country="Norland"),
            dict(user_id=2, post_id=None, action="like", time=t0, country=None),
            dict(user_id=None, post_id=11, action=None, time=t0, country="Ostrel"),
            dict(user_id=3, post_id=12, action="view", time=None, country="Norland")]
    rows = []
    for e in base:
        for hours in (0, 0, 1 / 3600, 23, 25, 26, 49):
            rows.append(dict(e, ingested_at=t0 + dt.timedelta(hours=hours)))
    rows.sort(key=lambda r: r["ingested_at"])
    for i in range(0, len(rows), 5):
        tables.write(folder, "feed_actions", rows[i:i + 5], file_name=f"feed_actions-{i:04d}.parquet")
    out = streams.stream_feed_dedup(spark, folder, root=root, max_files=1)
    def key(r):
        return (-1 if r["user_id"] is None else r["user_id"], -1 if r["post_id"] is None else r["post_id"],
                r["ingested_at"])
    got = sorted(key(r) for r in out.collect())
    want = sorted(key(r) for r in _dedup_by_rule(rows))
    assert got == want
    again = streams.stream_feed_dedup(spark, folder, root=root, max_files=1)
    assert again.count() == len(want)


def test_stream_metrics_equal_the_batch_rule(spark, root):
    folder = dataset("sf0.001")
    got = streams.stream_feed_metrics(spark, folder, root=root)
    feed = sources.feed_actions(spark, folder)
    newest = feed.agg(F.max("ingested_at")).collect()[0][0]
    counted = (feed.where(F.col("time").isNotNull())
               .withColumn("_b", rollup.bucket_start("time"))
               .where(F.col("ingested_at") < F.col("_b") + F.expr("INTERVAL 75 MINUTES")).drop("_b"))
    want = (rollup.feed_rollup(counted)
            .where(F.col("bucket") + F.expr("INTERVAL 75 MINUTES") <= F.lit(newest)))
    assert sorted(got.collect()) == sorted(want.collect())
    assert sorted(streams.stream_feed_metrics(spark, folder, root=root).collect()) == sorted(want.collect())


def test_stream_points_upsert_any_order(spark, tmp_path, root):
    src = dataset("sf0.001")
    rows = [r.asDict() for r in sources.metric_points(spark, src).collect()]
    random.Random(7).shuffle(rows)
    folder = str(tmp_path / "landing")
    for i in range(4):
        tables.write(folder, "metric_points", rows[i::4], file_name=f"metric_points-{i}.parquet")
    got = streams.stream_points_upsert(spark, folder, root=root, max_files=1)
    want = slices.metric_points_compact(spark, src, root=os.path.join(root, "batch"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_incremental_rollup_survives_a_restart(spark, root):
    folder = dataset("sf0.001")
    cuts = incremental.default_cutoffs(spark, folder)
    incremental.incremental_bucket_rollup(spark, folder, cutoffs=cuts[:500], root=root, runs_at_once=250)
    got = incremental.incremental_bucket_rollup(spark, folder, cutoffs=cuts, root=root, runs_at_once=300)
    want = rollup.feed_rollup(sources.feed_actions(spark, folder))
    assert sorted(got.collect()) == sorted(want.collect())
    assert incremental._progress(spark, root + "/incremental_feed").count() == len(cuts)


def _streamed_series(spark, folder, root):
    feed = streams.stream_feed_metrics(spark, folder, root=root)
    msgs = streams.stream_message_metrics(spark, folder, root=root)
    return (rollup.to_long(feed, ("feed_users", "views", "likes", "ctr"))
            .unionByName(rollup.to_long(msgs, ("msg_users", "messages"))))


def test_stream_alerts_equal_checks_at_each_bucket_end(spark, root):
    from metricwatch.operators import rolling, seasonal
    folder = dataset("sf0.001")
    settings = sources.load_settings(spark, folder)
    series = _streamed_series(spark, folder, root)
    s_alerts = {(r["metric"], r["bucket"]): r for r in streams.stream_seasonal_alerts(spark, folder, root=root).collect()}
    r_alerts = {(r["metric"], r["bucket"]): r for r in streams.stream_rolling_alerts(spark, folder, root=root).collect()}
    for b in (D(2025, 3, 12, 9, 0), D(2025, 3, 14, 9, 15), D(2025, 3, 15, 13, 30), D(2025, 3, 16, 17, 30)):
        e = b + dt.timedelta(minutes=15)
        window = series.where((F.col("bucket") >= e - dt.timedelta(days=10)) & (F.col("bucket") < e))
        for v in seasonal.seasonal_verdicts(window, e, settings).where(F.col("bucket") == b).collect():
            assert ((v["metric"], b) in s_alerts) == bool(v["is_anomaly"])
            if v["is_anomaly"]:
                assert s_alerts[(v["metric"], b)]["lower"] == v["lower"]
        recent = series.where((F.col("bucket") >= e - dt.timedelta(seconds=85000)) & (F.col("bucket") <= b))
        for v in rolling.rolling_verdicts(recent, settings).where(F.col("bucket") == b).collect():
            assert ((v["metric"], b) in r_alerts) == bool(v["is_anomaly"])
            if v["is_anomaly"]:
                assert r_alerts[(v["metric"], b)]["deviation_pct"] == v["deviation_pct"]


def test_approximate_users_stay_close(spark, root):
    from metricwatch.plans import product
    folder = dataset("sf0.001")
    exact = rollup.feed_rollup(sources.feed_actions(spark, folder)).select("bucket", F.col("feed_users").alias("x"))
    streamed = streams.stream_feed_metrics(spark, folder, root=root).select("bucket", F.col("feed_users").alias("x"))
    for approx, col, exact in ((product.approx_active_users(spark, folder), "feed_users_approx", exact),
                               (streams.stream_feed_metrics_approx(spark, folder, root=root), "feed_users",
                                streamed)):
        err = approx.join(exact, "bucket").select((F.abs(F.col(col) - F.col("x")) / F.col("x")).alias("e"))
        worst, share = err.agg(F.max("e"), F.avg((F.col("e") <= 0.05).cast("double"))).collect()[0]
        assert worst <= 0.15 and share >= 0.95


def test_streams_read_tables_of_the_catalog(spark, root, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS streamed LOCATION '{tmp_path / 'streamed'}'")
    for name in ("feed_actions", "metric_points"):
        sources.read_table(spark, dataset("sf0.001"), name).write.saveAsTable(f"streamed.{name}", format="parquet")
    for job in (streams.stream_feed_metrics, streams.stream_points_upsert):
        found = job(spark, "catalog:streamed", root=root)
        assert sorted(found.collect(), key=str) == sorted(job(spark, dataset("sf0.001"), root=root + "-files").collect(), key=str)
    spark.sql("DROP DATABASE streamed CASCADE")


def test_dedup_opens_only_the_days_within_the_window(spark, tmp_path):
    out = str(tmp_path / "clean")
    schema = sources.schemas.FEED_ACTIONS
    write = dedup.dedup_batch_writer(out, schema)
    for day in range(3, 9):
        row = dict(user_id=day, post_id=1, action="view", time=D(2025, 3, day), ingested_at=D(2025, 3, day, 12))
        write(spark.createDataFrame([tuple(row.get(f) for f in schema.fieldNames())], schema), day)
    files = dedup._kept_before(spark, out, 9, schema, D(2025, 3, 7, 12)).inputFiles()
    assert {f.partition("arrived=")[2][:10] for f in files} == {"2025-03-07", "2025-03-08"}


def test_events_without_late_copies_are_grouped_once(spark):
    events = sources.feed_actions(spark, dataset("sf0.001"))
    kept, held = dedup.kept_copies(events, events.limit(10), 86_400)
    plan = held[0]._jdf.queryExecution().analyzed().toString() + kept._jdf.queryExecution().analyzed().toString()
    for df in held:
        df.unpersist()
    assert len(held) == 1 and "Join" not in plan

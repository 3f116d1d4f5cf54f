"""Stored bands and alerts of slices against the same work done from all points."""

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import tables
from tables import dataset
from metricwatch.functions.stats import quantile_of_sorted
from metricwatch.plans import bands, checks, slices, streams
from metricwatch.sources import tables as sources
from metricwatch.streaming.slices import quantile_of_rows

NAMES = ("slice", "metric", "bucket", "value", "lower", "upper", "deviation_pct")


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_daily_bands_equal_profiles_from_all_points(spark, root):
    found = bands.slice_band_daily(spark, dataset("odd"), root=root)
    by_day = {}
    for day in (dt.date(2025, 3, d) for d in range(13, 18)):
        profile = slices.slice_seasonal_profile(spark, dataset("odd"), dt.datetime.combine(day, dt.time()))
        sizes = profile.groupBy("slice", "metric").agg(F.count("*"), F.avg((F.col("lower") + F.col("upper")) / 2),
                                                       F.avg(F.col("upper") - F.col("lower")))
        by_day[day] = {(r[0], r[1]): r[2:] for r in sizes.collect()}
    rows = found.collect()
    assert len(rows) == sum(map(len, by_day.values())) > 0
    for r in rows:
        slots, center, width = by_day[r["day"]][r["slice"], r["metric"]]
        before = by_day.get(r["day"] - dt.timedelta(days=1), {}).get((r["slice"], r["metric"]))
        assert r["slots"] == slots and math.isclose(r["mean_center"], center, abs_tol=1e-9)
        assert math.isclose(r["mean_width"], width, abs_tol=1e-9)
        assert (r["width_prev"] is None) == (before is None)
        assert before is None or math.isclose(r["width_prev"], before[2], abs_tol=1e-9)


def test_days_one_by_one_read_new_reports_only(spark, root, tmp_path):
    folder = str(tmp_path / "growing")
    os.makedirs(os.path.join(folder, "metric_points.parquet"))
    tables.copy(dataset("sf0.001"), folder, "monitor_settings")
    points = pq.read_table(os.path.join(dataset("sf0.001"), "metric_points.parquet")).sort_by("reported_at")
    cut = np.searchsorted(points["reported_at"].to_numpy(), np.datetime64("2025-03-14T03:00"))
    pq.write_table(points[:cut], os.path.join(folder, "metric_points.parquet", "a.parquet"))
    bands.slice_band_daily(spark, folder, dt.date(2025, 3, 13), dt.date(2025, 3, 14), root)
    pq.write_table(points[cut:], os.path.join(folder, "metric_points.parquet", "b.parquet"))
    names = ("day", "slice", "metric", "slots", "mean_center", "mean_width")
    for day in (15, 16, 16):
        found = bands.slice_band_daily(spark, folder, dt.date(2025, 3, day), dt.date(2025, 3, day), root)
    whole = bands.slice_band_daily(spark, folder, root=root + "-whole")
    assert rows_of(found, *names) == rows_of(whole.where("day = '2025-03-16'"), *names)
    check = bands.slice_check_from_rings(spark, folder, root=root)
    verdict = ("slice", "metric", "bucket", "value", "lower", "upper", "center", "is_anomaly", "deviation_pct")
    assert rows_of(check, *verdict) == rows_of(slices.slice_seasonal_check(spark, folder), *verdict)


def brute_force(spark, folder):
    """Each point judged at its first value, from all reports made until then."""
    settings = {r["metric"]: r for r in sources.monitor_settings(spark, folder).where("detector = 'seasonal'").collect()}
    given = {(r["slice"], r["metric"], r["bucket"]) for r in sources.alert_log(spark, folder)
             .where("detector = 'seasonal'").collect()}
    reports = defaultdict(lambda: defaultdict(set))
    for r in sources.metric_points(spark, folder).collect():
        value = None if r["value"] is None or math.isnan(r["value"]) else r["value"]
        reports[r["slice"], r["metric"]][r["reported_at"]].add((r["bucket"], value is not None, value or 0.0))
    two = lambda x: float(np.rint(x * 100) / 100)
    found = []
    for (name, metric), of_series in reports.items():
        current, judged, spec = {}, set(), settings.get(metric)
        for moment in sorted(of_series):
            for bucket, has, value in sorted(of_series[moment]):
                current[bucket] = value if has else None
            for bucket in sorted({b for b, _, _ in of_series[moment]}):
                if bucket in judged or current[bucket] is None:
                    continue
                judged.add(bucket)
                end, slots = bucket + dt.timedelta(minutes=15), defaultdict(list)
                for b, v in current.items():
                    if v is not None and end - dt.timedelta(days=10) <= b < end - dt.timedelta(days=1):
                        slots[b.time()].append(v)
                if bucket.time() not in slots or spec is None:
                    continue
                near = sorted(t for t in slots if t <= bucket.time())[-spec["smooth_slots"]:]
                quartiles = [np.quantile(slots[t], [0.25, 0.75]) for t in near]
                lower = two(sum(two(a - spec["k"] * (b - a)) for a, b in quartiles) / len(near))
                upper = two(sum(two(b + spec["k"] * (b - a)) for a, b in quartiles) / len(near))
                if not lower < current[bucket] < upper and (name, metric, bucket) not in given:
                    found.append((name, metric, bucket, current[bucket], lower, upper))
    return sorted(found)


def test_slice_alerts_judge_each_point_at_its_first_value(spark, tmp_path):
    whole, split = str(tmp_path / "whole"), str(tmp_path / "split")
    names = sorted({r["slice"] for r in sources.metric_points(spark, dataset("sf0.01")).select("slice").distinct().collect()})[:2]
    points = pq.read_table(os.path.join(dataset("sf0.01"), "metric_points.parquet")).to_pandas()
    points = points[points["slice"].isin(names)].sort_values("reported_at", kind="stable")
    for folder, parts in ((whole, 1), (split, 4)):
        for name in ("monitor_settings", "alert_log"):
            tables.copy(dataset("sf0.01"), folder, name)
        os.makedirs(os.path.join(folder, "metric_points.parquet"))
        cuts = [0, *(int(np.searchsorted(points["reported_at"], points["reported_at"].iloc[len(points) * i // parts]))
                     for i in range(1, parts)), len(points)]
        for i in range(parts):
            path = os.path.join(folder, "metric_points.parquet", f"{i}.parquet")
            pq.write_table(pq.read_table(os.path.join(dataset("sf0.01"), "metric_points.parquet")).schema.empty_table()
                           .from_pandas(points.iloc[cuts[i]:cuts[i + 1]], preserve_index=False), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # files are streamed in the order of their age
    expected = brute_force(spark, whole)
    assert len(expected) > 20
    for folder in (whole, split):
        for _ in range(2):
            found = streams.stream_slice_alerts(spark, folder, root=folder + "-store", max_files=1)
            got = rows_of(found, *NAMES)
            assert [g[:3] for g in got] == [e[:3] for e in expected]
            assert np.allclose([g[3:6] for g in got], [e[3:6] for e in expected], atol=0.0101)
        log = checks.current_alert_log(spark, folder, folder + "-store").where("detector = 'seasonal'")
        sent = log.groupBy("slice", "metric", "bucket").count()
        assert sent.join(found, ["slice", "metric", "bucket"], "left_semi").where("count != 1").count() == 0
        assert sent.join(found, ["slice", "metric", "bucket"], "left_semi").count() == len(got)


def test_quartiles_in_bulk_equal_those_of_columns(spark):
    random = np.random.default_rng(5)
    rows = [sorted((random.random(n) * 10 ** random.integers(0, 9)).round(random.integers(0, 9)).tolist())
            for n in random.integers(1, 10, 2000)]
    filled = np.array([row + [np.nan] * (9 - len(row)) for row in rows])
    columns = spark.createDataFrame([(i, row) for i, row in enumerate(rows)], "i int, v array<double>").select(
        "i", *[quantile_of_sorted("v", p).alias(f"q{i}") for i, p in enumerate((0.25, 0.75))]).orderBy("i").collect()
    for i, p in enumerate((0.25, 0.75)):
        assert quantile_of_rows(filled, p).tolist() == [row[f"q{i}"] for row in columns]

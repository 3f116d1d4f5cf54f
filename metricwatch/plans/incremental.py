"""Keep the feed bucket table current from newly ingested rows only.

A run with cutoff ``c`` takes the rows that arrived in ``[previous cutoff, c)`` and merges
them into the table: it writes the new row of each bucket that they touch, and a reader
takes, for each bucket, the row of the newest run that has one.  Views and likes are added
to the bucket's last row.  Users are counted once per bucket, so the users of earlier runs
are kept as partials, partitioned by bucket day, and looked up for the days touched.

When several runs are pending, after a stop or on a first load, their rows are read in one
pass.  Every run still has its own rows of the buckets that it touches, as if it had been
alone, and its own progress record.

A pass commits by writing the progress records of its runs last.  Every start resumes from
the newest committed cutoff.  What a pass wrote before it died carries an id that no
progress record has, so nobody reads it and nothing is counted twice.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.config import BUCKET_SECONDS
from metricwatch.functions.timefns import bucket_start, epoch_micros, ntz
from metricwatch.operators.rollup import FEED_COLUMNS, ctr_of
from metricwatch.sources import store, tables

SCHEDULE_START = dt.datetime(2025, 3, 3, 0, 15)
SCHEDULE_END = dt.datetime(2025, 3, 17, 0, 0)
RUNS_AT_ONCE = 672  # a week of quarter-hours

PARTIALS = "bucket timestamp_ntz, user_id bigint, sequence bigint, views bigint, likes bigint, day date, pass string"
PROGRESS = "pass string, sequence bigint, cutoff timestamp_ntz"
BUCKETS = "bucket timestamp_ntz, sequence bigint, feed_users bigint, views bigint, likes bigint, pass string"
COUNTS = ("feed_users", "views", "likes")


def default_cutoffs(spark: SparkSession, data_dir: str) -> list[dt.datetime]:
    """Every quarter hour of the span, then one final run just after the newest arrival."""
    n = int((SCHEDULE_END - SCHEDULE_START).total_seconds()) // BUCKET_SECONDS + 1
    cuts = [SCHEDULE_START + dt.timedelta(seconds=BUCKET_SECONDS * i) for i in range(n)]
    newest = tables.feed_actions(spark, data_dir).agg(F.max("ingested_at").alias("m")).collect()[0]["m"]
    if newest is not None and newest >= cuts[-1]:
        cuts.append(newest + dt.timedelta(microseconds=1))
    return cuts


def _read(spark: SparkSession, base: str, name: str, schema: str) -> DataFrame:
    path = os.path.join(base, name)
    store.make_folder(spark, path)
    return spark.read.schema(schema).parquet(path)


def _progress(spark: SparkSession, base: str) -> DataFrame:
    """The committed runs."""
    return _read(spark, base, "progress", PROGRESS)


def _even_stretches(cuts: Sequence[dt.datetime], longest: int) -> Iterator[list[dt.datetime]]:
    """Consecutive cutoffs that are equally far apart, at most ``longest`` at a time."""
    stretch: list[dt.datetime] = []
    for cut in cuts:
        uneven = len(stretch) > 1 and cut - stretch[-1] != stretch[1] - stretch[0]
        if stretch and (uneven or len(stretch) >= longest):
            yield stretch
            stretch = []
        stretch.append(cut)
    if stretch:
        yield stretch


def _merge(spark: SparkSession, feed: DataFrame, base: str, lo: dt.datetime | None, cuts: list[dt.datetime],
           first: int, name: str) -> None:
    """Write what the runs with the cutoffs ``cuts``, numbered from ``first``, make of their buckets."""
    arrived = feed.where(F.col("time").isNotNull() & (F.col("ingested_at") < ntz(cuts[-1])))
    if lo is not None:
        arrived = arrived.where(F.col("ingested_at") >= ntz(lo))
    run = F.lit(first)
    if len(cuts) > 1:
        step = int((cuts[1] - cuts[0]) / dt.timedelta(microseconds=1))
        after_first = epoch_micros("ingested_at") - epoch_micros(ntz(cuts[0]))
        run = first + F.when(after_first >= 0, F.floor(after_first / step) + 1).otherwise(0)
    is_view = (F.col("action") == "view") & F.col("post_id").isNotNull()
    is_like = (F.col("action") == "like") & F.col("post_id").isNotNull()
    parts = (arrived.groupBy(bucket_start("time", BUCKET_SECONDS).alias("bucket"), "user_id", run.cast("long").alias("sequence"))
             .agg(F.count_if(is_view).alias("views"), F.count_if(is_like).alias("likes"))
             .withColumn("day", F.to_date("bucket")).withColumn("pass", F.lit(name)))
    committed = _progress(spark, base).select("pass").distinct()
    earlier = _read(spark, base, "partials", PARTIALS).join(committed, "pass", "left_semi")
    store.write_partitioned(parts, os.path.join(base, "partials"), ["day", "pass"])
    mine = _read(spark, base, "partials", PARTIALS).where(F.col("pass") == name)
    days = [row["day"] for row in mine.select("day").distinct().collect()]
    if not days:
        return
    # A user counts in the first run that has an event of theirs in the bucket.
    pairs = ["bucket", "user_id"]
    met = earlier.where(F.col("day").isin(days)).select(*pairs).distinct()
    new_users = (mine.where("user_id IS NOT NULL").groupBy(*pairs).agg(F.min("sequence").alias("sequence"))
                 .join(met, pairs, "left_anti").groupBy("bucket", "sequence").agg(F.count("*").alias("feed_users")))
    steps = (mine.groupBy("bucket", "sequence").agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"))
             .join(new_users, ["bucket", "sequence"], "left").fillna(0, ["feed_users"]).select("bucket", "sequence", *COUNTS))
    before = _newest(spark, base).join(steps.select("bucket").distinct(), "bucket", "left_semi")
    so_far = Window.partitionBy("bucket").orderBy("sequence").rowsBetween(Window.unboundedPreceding, 0)
    rows = (steps.unionByName(before.select("bucket", "sequence", *COUNTS))
            .select("bucket", "sequence", *[F.sum(c).over(so_far).alias(c) for c in COUNTS])
            .where(F.col("sequence") >= first))
    rows.write.parquet(os.path.join(base, "buckets", f"pass={name}"))


def _newest(spark: SparkSession, base: str) -> DataFrame:
    """Each bucket's row from the newest committed run that touched it, with the run's number."""
    committed = _progress(spark, base).select("pass").distinct()
    rows = _read(spark, base, "buckets", BUCKETS).join(committed, "pass", "left_semi")
    newest = F.max(F.struct("sequence", *COUNTS)).alias("newest")
    return rows.groupBy("bucket").agg(newest).select("bucket", "newest.*")


def incremental_bucket_rollup(spark: SparkSession, data_dir: str, cutoffs: Sequence[dt.datetime] | None = None,
                              root: str | None = None, runs_at_once: int = RUNS_AT_ONCE) -> DataFrame:
    """Do the pending runs of the schedule and return the maintained feed bucket table."""
    base = os.path.join(root or store.dataset_root(spark, data_dir), "incremental_feed")
    feed = tables.feed_actions(spark, data_dir)
    last = _progress(spark, base).agg(F.max("cutoff").alias("cutoff"), F.max("sequence").alias("sequence")).first()
    lo, done = last["cutoff"], last["sequence"] or 0
    pending = [c for c in cutoffs or default_cutoffs(spark, data_dir) if lo is None or c > lo]
    for cuts in _even_stretches(pending, runs_at_once):
        name = uuid.uuid4().hex
        _merge(spark, feed, base, lo, cuts, done + 1, name)
        records = [(name, done + 1 + i, cut) for i, cut in enumerate(cuts)]
        spark.createDataFrame(records, PROGRESS).coalesce(1).write.mode("append").parquet(os.path.join(base, "progress"))
        lo, done = cuts[-1], done + len(cuts)
    return current_buckets(spark, base)


def current_buckets(spark: SparkSession, base: str) -> DataFrame:
    """The bucket table as the last committed run left it."""
    return _newest(spark, base).withColumn("ctr", ctr_of(F.col("likes"), F.col("views"))).select("bucket", *FEED_COLUMNS)

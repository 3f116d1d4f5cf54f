"""The scheduled seasonal check on stored metrics, run after run.

A check run at ``r`` judges the newest bucket of each metric by what had arrived by then.
Scanning ten days of events for it each quarter-hour would repeat nearly all of the last
run's work, so a schedule keeps two tables and reads only what arrived since:

* ``partials``: rows per bucket, user and run, partitioned by the bucket's day.  They tell
  which users of newly arrived events are new to their bucket;
* ``totals``: the metrics of the last ten days' buckets as the last run knew them.

New events, late ones included, become steps on top of these totals, one for each bucket
and run.  Adding them up gives the metrics as each run saw them, and the seasonal detector
judges all pending runs in one pass.  A live schedule has one pending run at a time; after
a stop, or for a replay, a day of runs is worked on together.

A run counts as finished once its verdicts are written, which happens last.  Whatever an
interrupted start left behind belongs to no finished run and is not read.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.config import BUCKET_SECONDS, DAY_SECONDS, FEED_METRICS, MESSAGE_METRICS, SEASONAL_SPAN_SECONDS
from metricwatch.functions.timefns import EPOCH, bucket_start, epoch_micros, ntz, plus_seconds
from metricwatch.operators import alerts, rollup, seasonal
from metricwatch.plans import checks, replay
from metricwatch.sources import store, tables

FIRST_RUN = dt.datetime(2025, 3, 12, 0, 22)
LAST_RUN = dt.datetime(2025, 3, 17, 0, 7)
RUNS_AT_ONCE = 96  # a day of quarter-hours

COUNTS = ("rows", "users", "first", "second")
TAIL_COUNTS = tuple(f"tail_{c}" for c in COUNTS)
PARTIALS = "log string, bucket timestamp_ntz, tail boolean, user_id bigint, run bigint, rows bigint, first bigint, " \
           "second bigint, day date, commit string"
TOTALS = "log string, bucket timestamp_ntz, run bigint, " + ", ".join(f"{c} bigint" for c in COUNTS + TAIL_COUNTS)
VERDICTS = "run_at timestamp_ntz, metric string, bucket timestamp_ntz, value double, lower double, upper double, " \
           "center double, is_anomaly boolean, deviation_pct bigint, new_alert boolean"


class Schedule:
    """Check runs every ``every`` seconds from ``first`` on; run i is at ``first + i * every``."""

    def __init__(self, spark: SparkSession, data_dir: str, first: dt.datetime, every: int, root: str | None):
        if every % BUCKET_SECONDS:
            raise ValueError("runs must be whole quarter-hours apart")
        self.spark, self.data_dir, self.first, self.every = spark, data_dir, first, every
        self.root = root or store.dataset_root(spark, data_dir)
        self.folder = os.path.join(self.root, "schedules", f"{first:%Y%m%dT%H%M%S}-{every}")
        # A run sees of its oldest bucket only what happened from this many seconds on.
        self.cut = int((first - EPOCH).total_seconds()) % BUCKET_SECONDS

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def at(self, run: int) -> dt.datetime:
        return self.first + dt.timedelta(seconds=self.every * run)

    def run_at(self, run: Column) -> Column:
        return plus_seconds(ntz(self.first), run * self.every)

    def commits(self) -> list[tuple[int, str]]:
        """Last run and name of each finished commit, oldest first."""
        names = [d.removeprefix("commit=") for d in store.list_dirs(self.spark, self.path("verdicts"))
                 if store.committed(self.spark, os.path.join(self.path("verdicts"), d))]
        return sorted((int(n.partition("-")[0]), n) for n in names)

    def verdicts(self) -> DataFrame:
        folders = [os.path.join(self.path("verdicts"), f"commit={name}") for _, name in self.commits()]
        if not folders:
            return self.spark.createDataFrame([], VERDICTS)
        return self.spark.read.schema(VERDICTS).parquet(*folders)

    # ------------------------------------------------------------ stored metrics

    def _arrived(self, after: int, last: int) -> DataFrame:
        """Events that the runs after ``after`` up to ``last`` are the first to know, as rows of one kind."""
        post = F.col("post_id").isNotNull()
        feed = tables.feed_actions(self.spark, self.data_dir).select(
            F.lit("feed").alias("log"), "time", "ingested_at", "user_id",
            ((F.col("action") == "view") & post).alias("is_first"), ((F.col("action") == "like") & post).alias("is_second"))
        messages = tables.message_actions(self.spark, self.data_dir).select(
            F.lit("messages").alias("log"), "time", "ingested_at", "user_id",
            F.col("user_id").isNotNull().alias("is_first"), F.lit(False).alias("is_second"))
        oldest = self.at(after + 1) - dt.timedelta(seconds=SEASONAL_SPAN_SECONDS)

        def new(events: DataFrame) -> DataFrame:
            known = events.where((F.col("time") >= ntz(oldest)) & (F.col("ingested_at") <= ntz(self.at(last))))
            return known if after < 0 else known.where(F.col("ingested_at") > ntz(self.at(after)))

        return new(feed).unionByName(new(messages))

    def _store_partials(self, after: int, last: int, commit: str) -> DataFrame:
        since_first = epoch_micros("ingested_at") - epoch_micros(ntz(self.first))
        run = F.greatest(F.lit(0), F.ceil(since_first / (self.every * 1_000_000))).cast("long")
        events = self._arrived(after, last).withColumn("bucket", bucket_start("time", BUCKET_SECONDS))
        events = events.select("log", "bucket", (F.col("time") >= plus_seconds("bucket", self.cut)).alias("tail"),
                               "user_id", run.alias("run"), "is_first", "is_second")
        parts = (rollup.dealt_out(events, "bucket", "user_id").groupBy("log", "bucket", "tail", "user_id", "run")
                 .agg(F.count("*").alias("rows"), F.count_if("is_first").alias("first"),
                      F.count_if("is_second").alias("second")))
        store.write_partitioned(parts.withColumn("day", F.to_date("bucket")).withColumn("commit", F.lit(commit)),
                                self.path("partials"), ["day", "commit"])
        return self._partials().where(F.col("commit") == commit)

    def _partials(self) -> DataFrame:
        store.make_folder(self.spark, self.path("partials"))
        return self.spark.read.schema(PARTIALS).parquet(self.path("partials"))

    def _steps(self, new: DataFrame, commits: list[str]) -> DataFrame:
        """What each run adds to the counts of each bucket; ``tail_`` counts only the part after the cut."""
        in_tail = lambda column: F.when(F.col("tail"), F.col(column))
        counts = new.groupBy("log", "bucket", "run").agg(
            *[F.sum(c).alias(c) for c in ("rows", "first", "second")],
            *[F.coalesce(F.sum(in_tail(c)), F.lit(0)).alias(f"tail_{c}") for c in ("rows", "first", "second")])
        # A user is new to a bucket in the first run that knows an event of theirs there.
        known = new.where("user_id IS NOT NULL")
        if commits:
            days = [r["day"] for r in new.select("day").distinct().collect()]
            before = self._partials().where(F.col("commit").isin(commits) & F.col("day").isin(days))
            known = known.unionByName(before.where("user_id IS NOT NULL"))
        known = rollup.dealt_out(known.select("log", "bucket", "user_id", "run", "tail"), "bucket", "user_id")
        first = known.groupBy("log", "bucket", "user_id").agg(F.min("run").alias("any"), F.min(in_tail("run")).alias("tail"))
        one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
        entries = F.array(F.struct(F.col("any").alias("run"), one.alias("users"), none.alias("tail_users")),
                          F.struct(F.col("tail").alias("run"), none.alias("users"), one.alias("tail_users")))
        users = first.select("log", "bucket", F.inline(entries)).groupBy("log", "bucket", "run").agg(
            F.sum("users").alias("users"), F.sum("tail_users").alias("tail_users"))
        # Users of earlier runs stand in the totals already.
        return counts.join(users, ["log", "bucket", "run"], "left").fillna(0, ["users", "tail_users"])

    def _known_by(self, steps: DataFrame, before: DataFrame | None, after: int, last: int) -> DataFrame:
        """Counts of every bucket as each state of knowledge had them, valid for runs ``run`` up to ``until``."""
        columns = ["log", "bucket", "run", *COUNTS, *TAIL_COUNTS]
        steps = steps.select(*columns)
        if before is not None:
            steps = steps.unionByName(before.select(*columns).withColumn("run", F.lit(after).cast("long")))
        of_bucket = Window.partitionBy("log", "bucket").orderBy("run")
        summed = [F.sum(c).over(of_bucket.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in COUNTS + TAIL_COUNTS]
        return steps.select("log", "bucket", "run", *summed,
                            (F.coalesce(F.lead("run").over(of_bucket), F.lit(last + 1)) - 1).alias("until"))

    # ------------------------------------------------------------ judging

    def _series(self, known: DataFrame, after: int) -> DataFrame:
        """run, metric, bucket, value: the closed buckets of the ten days before each run, as it knew them."""
        start = F.greatest(F.col("run"), F.lit(after + 1))
        each = (known.where(F.col("until") > after).withColumn("run", F.explode(F.sequence(start, F.col("until"))))
                .withColumn("run_at", self.run_at(F.col("run"))))
        oldest = plus_seconds("run_at", -SEASONAL_SPAN_SECONDS)
        seen = each.where((plus_seconds("bucket", BUCKET_SECONDS) <= F.col("run_at"))
                          & (plus_seconds("bucket", BUCKET_SECONDS) > oldest))
        partly = F.col("bucket") < oldest
        counts = [F.when(partly, F.col(f"tail_{c}")).otherwise(F.col(c)).alias(c) for c in COUNTS]
        seen = seen.select("log", "run_at", "bucket", *counts).where("rows > 0")
        feed = seen.where("log = 'feed'").select("run_at", "bucket", F.col("users").alias("feed_users"),
                                                 F.col("first").alias("views"), F.col("second").alias("likes"))
        messages = seen.where("log = 'messages'").select("run_at", "bucket", F.col("users").alias("msg_users"),
                                                         F.col("first").alias("messages"))
        feed = feed.withColumn("ctr", rollup.ctr_of(F.col("likes"), F.col("views")))
        return (rollup.to_long(feed, FEED_METRICS, ["run_at"])
                .unionByName(rollup.to_long(messages, MESSAGE_METRICS, ["run_at"])))

    def _judged(self, series: DataFrame, settings) -> DataFrame:
        """The latest verdict of each metric in each run."""
        today = F.col("bucket") >= plus_seconds("run_at", -DAY_SECONDS)
        quartiles = seasonal.slot_quartiles(series.where(~today), extra=["run_at"])
        band = seasonal.seasonal_band(quartiles, settings, extra=["run_at"])
        scored = seasonal.score_against_band(series.where(today), band, extra=["run_at"])
        return rollup.latest_per_series(scored, ["run_at"])

    def _with_new_alerts(self, judged: DataFrame) -> DataFrame:
        """Mark the first anomalous verdict of each bucket, unless the given alert log has it."""
        bucket = ["metric", "bucket"]
        anomalous = judged.where("is_anomaly").select(*bucket, "run_at")
        earlier = self.verdicts().where("is_anomaly").select(*bucket, "run_at")
        first = anomalous.unionByName(earlier).groupBy(*bucket).agg(F.min("run_at").alias("run_at"))
        log = tables.alert_log(self.spark, self.data_dir).where("detector = 'seasonal' AND slice = 'all'")
        new = first.join(log.select(*bucket).distinct(), bucket, "left_anti").withColumn("new_alert", F.lit(True))
        return judged.join(new, [*bucket, "run_at"], "left").withColumn(
            "new_alert", F.coalesce(F.col("new_alert") & F.col("is_anomaly"), F.lit(False)))

    def run(self, after: int, last: int, settings) -> None:
        """Do the runs after ``after`` up to ``last`` and commit them."""
        done = [name for _, name in self.commits()]
        commit = f"{last:08d}-{uuid.uuid4().hex[:12]}"
        before = None
        if done:
            before = self.spark.read.schema(TOTALS).parquet(os.path.join(self.path("totals"), f"commit={done[-1]}"))
        steps = self._steps(self._store_partials(after, last, commit), done)
        known = store.cut_lineage(self._known_by(steps, before, after, last))
        oldest = self.at(last) - dt.timedelta(seconds=SEASONAL_SPAN_SECONDS + BUCKET_SECONDS)
        totals = known.where((F.col("until") == last) & (F.col("bucket") >= ntz(oldest))).drop("until")
        totals.write.parquet(os.path.join(self.path("totals"), f"commit={commit}"))
        judged = store.cut_lineage(self._judged(self._series(known, after), settings))
        verdicts = store.cut_lineage(self._with_new_alerts(judged).select(*columns_of(VERDICTS)))
        candidates = alerts.to_alert_records(verdicts.where("new_alert"), "seasonal", settings, sent_at=F.col("run_at"))
        checks.append_alerts(self.spark, self.data_dir, candidates, f"schedule-{last:08d}", self.root)
        verdicts.coalesce(1).write.parquet(os.path.join(self.path("verdicts"), f"commit={commit}"))


def columns_of(ddl: str) -> list[str]:
    """Column names of a schema given as text."""
    return [column.split()[0] for column in ddl.split(", ")]


def monitor_schedule_run(spark: SparkSession, data_dir: str, first: dt.datetime = FIRST_RUN, last: dt.datetime = LAST_RUN,
                         every: int = BUCKET_SECONDS, root: str | None = None,
                         runs_at_once: int = RUNS_AT_ONCE) -> DataFrame:
    """Verdicts of all check runs from ``first`` to ``last``, each by what had arrived when it ran.

    Runs that are finished already are not repeated.  ``new_alert`` marks the run that is the first
    to find a bucket anomalous; these alerts go to the alert log.
    """
    settings = checks.require_valid_settings(spark, data_dir)
    schedule = Schedule(spark, data_dir, first, every, root)
    runs = int((last - first).total_seconds()) // every + 1
    done = max((run for run, _ in schedule.commits()), default=-1)
    while done < runs - 1:
        until = min(done + runs_at_once, runs - 1)
        schedule.run(done, until, settings)
        done = until
    return schedule.verdicts().where(F.col("run_at") <= ntz(last))


def late_verdict_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Buckets whose verdict late events changed: alerts they disproved, and anomalies missed for want of data."""
    bucket = ["metric", "bucket"]
    runs = monitor_schedule_run(spark, data_dir, root=root)
    then = runs.groupBy(*bucket).agg(F.max("is_anomaly").alias("alerted"), F.max_by("value", "run_at").alias("value_then"))
    start = dt.datetime.combine(FIRST_RUN.date(), dt.time())
    now = replay.seasonal_backfill(spark, data_dir, start.date(), LAST_RUN.date()).select(
        *bucket, F.col("is_anomaly").alias("anomalous"), F.col("value").alias("value_now"),
        F.col("lower").alias("lower_now"), F.col("upper").alias("upper_now"))
    both = then.join(now, bucket, "full").fillna(False, ["alerted", "anomalous"]).where("alerted != anomalous")
    change = F.when(F.col("alerted"), "withdrawn").otherwise("missed")
    return both.select(*bucket, change.alias("change"), "value_then", "value_now", "lower_now", "upper_now")

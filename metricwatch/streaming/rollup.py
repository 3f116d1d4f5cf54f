"""Streaming rollup of an event log into closed quarter-hour buckets.

A row counts when its ``time`` is known and it arrived before its bucket's end
plus the lateness allowance; a bucket is emitted once, when the newest arrival
seen so far passes that point, and never revised.  Arrival time, not event time,
drives closing, so a few rows with broken clocks (1970, 2100) cannot close or
hold open anyone else's buckets.

Each micro-batch (``foreachBatch``) does three things, all keyed by the batch
id so a replayed batch rewrites exactly what it wrote before:

1. aggregates its counted rows per (bucket, user) and appends these partials to
   a table partitioned by bucket day and batch;
2. records the newest arrival seen so far (the high-water mark);
3. emits the buckets whose closing point lies between the previous and the new
   high-water mark, from all their partials.  Exact distinct users come from
   the (bucket, user) partials; the approximate variant keeps a fixed-size HLL
   sketch per bucket and batch instead.

Partials of a bucket are only read while it closes (partition pruning by day),
and no per-bucket state lives in the stream itself.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from metricwatch.config import BUCKET_SECONDS
from metricwatch.functions.timefns import bucket_start, ntz, plus_seconds
from metricwatch.operators.rollup import ctr_of
from metricwatch.sources import store

FEED = "feed"
MESSAGE = "message"

BUCKET_SCHEMAS = {
    FEED: "bucket timestamp_ntz, feed_users bigint, views bigint, likes bigint, ctr double",
    MESSAGE: "bucket timestamp_ntz, msg_users bigint, messages bigint",
}


def _counted(batch: DataFrame, allowance_seconds: int) -> DataFrame:
    ev = batch.where(F.col("time").isNotNull()).withColumn("bucket", bucket_start("time", BUCKET_SECONDS))
    closes = plus_seconds("bucket", BUCKET_SECONDS + allowance_seconds)
    return ev.where(F.col("ingested_at") < closes)


def _partials(counted: DataFrame, kind: str, approx: bool) -> DataFrame:
    if kind == FEED:
        is_view = (F.col("action") == "view") & F.col("post_id").isNotNull()
        is_like = (F.col("action") == "like") & F.col("post_id").isNotNull()
        measures = [F.count_if(is_view).alias("views"), F.count_if(is_like).alias("likes")]
    else:
        measures = [F.count_if(F.col("user_id").isNotNull()).alias("messages")]
    if approx:
        return counted.groupBy("bucket").agg(F.hll_sketch_agg("user_id", 14).alias("users_sketch"), *measures)
    return counted.groupBy("bucket", "user_id").agg(*measures)


def _emit(partials: DataFrame, kind: str, approx: bool) -> DataFrame:
    if kind == FEED:
        sums = [F.sum("views").alias("views"), F.sum("likes").alias("likes")]
        users = "feed_users"
    else:
        sums = [F.sum("messages").alias("messages")]
        users = "msg_users"
    if approx:
        out = partials.groupBy("bucket").agg(
            F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).alias(users), *sums)
    else:
        per_user = partials.groupBy("bucket", "user_id").agg(*sums)
        names = ["views", "likes"] if kind == FEED else ["messages"]
        out = per_user.groupBy("bucket").agg(F.count("user_id").alias(users), *[F.sum(n).alias(n) for n in names])
    if kind == FEED:
        return out.withColumn("ctr", ctr_of(F.col("likes"), F.col("views"))).select(
            "bucket", "feed_users", "views", "likes", "ctr")
    return out.select("bucket", "msg_users", "messages")


def bucket_batch_writer(root: str, kind: str, approx: bool = False, allowance_seconds: int = 3600):
    """The ``foreachBatch`` function of a bucket rollup stream whose tables live under ``root``."""
    partial_path = os.path.join(root, "partials")
    progress_path = os.path.join(root, "progress")
    out_path = os.path.join(root, "buckets")
    delay = BUCKET_SECONDS + allowance_seconds

    def process(batch: DataFrame, batch_id: int) -> None:
        spark: SparkSession = batch.sparkSession
        counted = _counted(batch, allowance_seconds)
        parts = _partials(counted, kind, approx).withColumn("day", F.to_date("bucket")).withColumn(
            "batch", F.lit(int(batch_id)))
        store.write_partitioned(parts, partial_path, ["day", "batch"])
        newest = batch.agg(F.max("ingested_at").alias("m")).collect()[0]["m"]
        prev = None
        if store.exists(spark, progress_path):
            prev = (spark.read.parquet(progress_path).where(F.col("batch") < batch_id)
                    .agg(F.max("high_water").alias("m")).collect()[0]["m"])
        hwm = max([t for t in (prev, newest) if t is not None], default=None)
        (spark.createDataFrame([(hwm,)], "high_water timestamp_ntz").withColumn("batch", F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(progress_path))
        if hwm is None:
            return
        closing = plus_seconds("bucket", delay) <= ntz(hwm)
        if prev is not None:
            closing = closing & (plus_seconds("bucket", delay) > ntz(prev))
        lo_day = (prev - dt.timedelta(seconds=delay)).date() if prev is not None else None
        last_day = (hwm - dt.timedelta(seconds=delay)).date()
        all_parts = spark.read.schema(_with_partitions(parts)).parquet(partial_path).where(
            (F.col("batch") <= batch_id) & (F.col("day") <= F.lit(last_day)))
        if lo_day is not None:
            all_parts = all_parts.where(F.col("day") >= F.lit(lo_day))
        emitted = _emit(all_parts.where(closing), kind, approx).withColumn("batch", F.lit(int(batch_id)))
        (emitted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(out_path))

    return process


def _with_partitions(parts: DataFrame) -> StructType:
    """Schema of the stored partials: all columns may be null, as in any Parquet table."""
    return StructType([StructField(f.name, f.dataType, True) for f in parts.schema])


def _bucket_folder(spark: SparkSession, root: str) -> str:
    """The folder of emitted buckets; it is empty until the first bucket has closed."""
    path = os.path.join(root, "buckets")
    store.make_folder(spark, path)
    return path


def bucket_table(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The emitted buckets of a rollup stream (all committed batches)."""
    return spark.read.schema(BUCKET_SCHEMAS[kind]).parquet(_bucket_folder(spark, root))


def bucket_stream(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The emitted buckets as a stream, each once."""
    return spark.readStream.schema(BUCKET_SCHEMAS[kind]).parquet(_bucket_folder(spark, root))

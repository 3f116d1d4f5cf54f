"""What lies behind the labelled incidents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.config import DAY_SECONDS, FEED_METRICS, MESSAGE_METRICS
from metricwatch.functions.timefns import bucket_start, plus_seconds
from metricwatch.sources import tables

TOP = 10
HOUR = dt.timedelta(hours=1)


def _windows(incidents: DataFrame) -> DataFrame:
    """Each incident's window and the same one a day earlier, once for every hour that it touches."""
    moved = [F.struct(F.lit(is_now).alias("is_now"), plus_seconds("started_at", -shift).alias("lo"),
                      plus_seconds("ended_at", -shift).alias("hi"))
             for is_now, shift in ((True, 0), (False, DAY_SECONDS))]
    windows = incidents.where("started_at < ended_at").select("incident_id", "metric", F.inline(F.array(*moved)))
    hours = F.sequence(bucket_start("lo", 3600), F.col("hi"), F.lit(HOUR))
    return windows.withColumn("hour", F.explode(hours))


def _in_windows(events: DataFrame, windows: DataFrame, counted: dict[str, Column]) -> DataFrame:
    """Events that count for an incident's metric and lie in one of its windows."""
    matching = F.lit(False)
    for metric, counts in counted.items():
        matching = matching | ((F.col("metric") == metric) & counts)
    at_hour = events.where("time IS NOT NULL").withColumn("hour", bucket_start("time", 3600))
    joined = at_hour.join(windows.where(F.col("metric").isin(list(counted))), "hour")
    return joined.where((F.col("time") >= F.col("lo")) & (F.col("time") < F.col("hi")) & matching)


def incident_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts and posts whose activity moved most between each incident and the same time a day earlier.

    ``total_change`` is the change over all accounts or posts, so that a reader sees whether a few of
    them explain the incident.
    """
    windows = _windows(tables.incidents(spark, data_dir))
    post = F.col("post_id").isNotNull()
    view, like, every = (F.col("action") == "view") & post, (F.col("action") == "like") & post, F.lit(True)
    sender = F.col("user_id").isNotNull()
    feed = _in_windows(tables.feed_actions(spark, data_dir).select("time", "action", "user_id", "post_id"), windows,
                       dict(zip(FEED_METRICS, (every, view, like, like))))
    messages = _in_windows(tables.message_actions(spark, data_dir).select("time", "user_id"), windows,
                           dict.fromkeys(MESSAGE_METRICS, sender))
    kinds = F.array(F.struct(F.lit("account").alias("kind"), F.col("user_id").alias("id")),
                    F.struct(F.lit("post").alias("kind"), F.col("post_id").alias("id")))
    ids = (feed.select("incident_id", "is_now", F.inline(kinds))
           .unionByName(messages.select("incident_id", "is_now", F.lit("account").alias("kind"), F.col("user_id").alias("id"))))
    moved = (ids.where("id IS NOT NULL").groupBy("incident_id", "kind", "id")
             .agg(F.count_if("is_now").alias("events"), F.count_if(~F.col("is_now")).alias("events_prev"))
             .withColumn("change", F.col("events") - F.col("events_prev")))
    totals = moved.groupBy("incident_id", "kind").agg(F.sum("change").alias("total_change"))
    largest = Window.partitionBy("incident_id", "kind").orderBy(F.desc(F.abs("change")), "id")
    top = moved.where("change != 0").withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= TOP)
    return top.join(totals, ["incident_id", "kind"]).select(
        "incident_id", "kind", "rank", "id", "events", "events_prev", "change", "total_change")

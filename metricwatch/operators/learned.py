"""A band learned from the days before: close in busy hours, wide enough in quiet ones.

What a metric should be at some time of day comes from the last nine days.  Every day is first
brought to the same level, newer days and nearer quarter-hours count more, and the result is put at
the level of the last three days, so that growth does not leave the band behind.  The band's width
comes from how far such expectations were off in the week before, for day and night apart.
Buckets inside an incident teach nothing from the day on that starts after its end.

All sums are exact decimals or run over sorted values, so learning again gives the same bands.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.config import BUCKET_SECONDS, DAY_SECONDS
from metricwatch.functions.stats import deviation_pct, outside_band, r2
from metricwatch.functions.timefns import bucket_start, ntz, time_slot

HISTORY_DAYS = 9
LEVEL_DAYS = 3
CALIBRATION_DAYS = 7
LOOK_BACK_DAYS = HISTORY_DAYS + CALIBRATION_DAYS
FADE = 0.8            # what a day counts against the day after it
REACH = 4             # quarter-hours to either side that have a say
COVERED = 0.97        # share of the week's values that the band would have held
UNKNOWN_SPREAD = 3.0  # before there is a week to measure it: three deviations of a random count
LEAST_HALF_WIDTH = 0.5
DAYTIME = (8 * 3600, 20 * 3600)

_SLOTS = DAY_SECONDS // BUCKET_SECONDS
_EXACT = "decimal(28,10)"


def is_daytime(slot: Column) -> Column:
    return (slot >= DAYTIME[0]) & (slot < DAYTIME[1])


def _scale(expected: Column) -> Column:
    """Counts scatter with the root of their size."""
    return F.sqrt(F.greatest(expected, F.lit(1.0)))


def observed(series: DataFrame, incidents: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Values from ``lo`` to ``hi`` with day, slot and ``incident_end``, the end of the first incident they overlap."""
    # Long incidents are cut to the time asked for, so each gives a bounded number of buckets.
    spans = incidents.where("started_at < ended_at").select(
        "ended_at", F.greatest(bucket_start("started_at", BUCKET_SECONDS), ntz(lo)).alias("since"),
        F.least("ended_at", ntz(hi)).alias("until")).where("since < until")
    hit = (spans.select("ended_at", "until", F.explode(F.expr(
        f"sequence(since, until, interval {BUCKET_SECONDS} seconds)")).alias("bucket"))
        .where("bucket < until").groupBy("bucket").agg(F.min("ended_at").alias("incident_end")))
    inside = (F.col("bucket") >= ntz(lo)) & (F.col("bucket") < ntz(hi)) & F.col("value").isNotNull()
    return (series.where(inside).join(hit, "bucket", "left")
            .select("metric", "bucket", F.to_date("bucket").alias("day"), time_slot("bucket").alias("slot"), "value",
                    "incident_end"))


def _teaching(rows: DataFrame, days: int, first: dt.date, last: dt.date) -> DataFrame:
    """Every row once for each of the next ``days`` days (``for_day``) from ``first`` to ``last`` that learn from it."""
    each = rows.withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(days)))).withColumn(
        "for_day", F.date_add("day", F.col("age")))
    known = F.col("incident_end") <= F.col("for_day").cast("timestamp_ntz")
    return each.where(F.col("for_day").between(F.lit(first), F.lit(last)) & ~F.coalesce(known, F.lit(False)))


def _total(c: Column) -> Column:
    return F.sum(c.cast(_EXACT))


def expectations(values: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What each metric should be at every quarter-hour of the days ``first`` to ``last``: metric, day, slot, expected."""
    rows = _teaching(values, HISTORY_DAYS, first, last)
    of_slot, of_day = (Window.partitionBy("metric", "for_day", c) for c in ("slot", "day"))
    usual = F.avg(F.col("value").cast(_EXACT)).over(of_slot)
    # A day's level compares only the quarter-hours it has with their usual values.
    levelled = (rows.withColumn("usual", usual)
                .withColumn("level", F.coalesce(F.try_divide(_total(F.col("value")).over(of_day).cast("double"),
                                                             _total(F.col("usual")).over(of_day).cast("double")), F.lit(1.0)))
                .withColumn("weight", F.pow(F.lit(FADE), F.col("age") - 1))
                .withColumn("shape", F.coalesce(F.try_divide("value", "level"), F.lit(0.0))))
    recent = F.col("age") <= LEVEL_DAYS
    by_slot = levelled.groupBy("metric", "for_day", "slot").agg(
        _total(F.col("shape") * F.col("weight")).cast("double").alias("sum"),
        _total(F.col("weight")).cast("double").alias("weight"),
        _total(F.when(recent, F.col("level"))).alias("levels"), F.count_if(recent).alias("recent"))
    # At most one entry for each quarter-hour of a day.
    whole = by_slot.groupBy("metric", F.col("for_day").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("slot", "sum", "weight"))).alias("slots"),
        F.coalesce(F.try_divide(F.sum("levels").cast("double"), F.sum("recent")), F.lit(1.0)).alias("level"))

    def mean_near(slot: Column) -> Column:
        def nearness(entry: Column) -> Column:
            apart = F.abs(entry["slot"] - slot) / BUCKET_SECONDS
            return F.greatest(F.lit(0.0), REACH + 1 - F.least(apart, _SLOTS - apart))
        return F.coalesce(weighted_mean(nearness), weighted_mean(lambda entry: F.lit(1.0)))

    def weighted_mean(weigh) -> Column:
        add = lambda field: F.aggregate("slots", F.lit(0.0), lambda acc, entry: acc + weigh(entry) * entry[field])
        return F.try_divide(add("sum"), add("weight"))

    every_slot = F.sequence(F.lit(0), F.lit(DAY_SECONDS - BUCKET_SECONDS), F.lit(BUCKET_SECONDS))
    means = F.transform(every_slot, lambda slot: F.struct(slot.alias("slot"), mean_near(slot).alias("mean")))
    return whole.select("metric", "day", "level", F.inline(means)).select(
        "metric", "day", "slot", (F.col("level") * F.col("mean")).alias("expected"))


def bands(values: DataFrame, expected: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Bands of the days ``first`` to ``last``: metric, slot, expected, lower, upper, day.

    ``expected`` has to begin a week earlier: its misses of that week set the width.
    """
    misses = values.join(expected, ["metric", "day", "slot"]).withColumn(
        "miss", F.abs(F.col("value") - F.col("expected")) / _scale(F.col("expected")))
    spread = (_teaching(misses, CALIBRATION_DAYS, first, last)
              .groupBy("metric", F.col("for_day").alias("day"), is_daytime(F.col("slot")).alias("daytime"))
              .agg(F.percentile("miss", F.lit(COVERED)).alias("spread")))
    half = F.greatest(F.coalesce("spread", F.lit(UNKNOWN_SPREAD)) * _scale(F.col("expected")), F.lit(LEAST_HALF_WIDTH))
    return (expected.where(F.col("day").between(F.lit(first), F.lit(last)))
            .withColumn("daytime", is_daytime(F.col("slot"))).join(spread, ["metric", "day", "daytime"], "left")
            .select("metric", "slot", r2(F.col("expected")).alias("expected"), r2(F.col("expected") - half).alias("lower"),
                    r2(F.col("expected") + half).alias("upper"), "day"))


def judge(series: DataFrame, learned: DataFrame) -> DataFrame:
    """Verdict of every value; its band is NULL if the metric has no earlier values to learn from."""
    placed = series.where(F.col("value").isNotNull()).select(
        "metric", "bucket", "value", F.to_date("bucket").alias("day"), time_slot("bucket").alias("slot"))
    return placed.join(learned, ["metric", "day", "slot"], "left").select(
        "metric", "bucket", "value", "expected", "lower", "upper",
        outside_band("value", "lower", "upper").alias("is_anomaly"), deviation_pct("value", "expected").alias("deviation_pct"))

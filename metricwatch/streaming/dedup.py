"""Streaming removal of repeated and re-delivered events.

Rows equal in every column but ``ingested_at`` are copies of one event.  The
first copy is kept; a later copy is dropped when it arrives at most ``window``
after the kept copy, and kept (as a new event) when it arrives later.

Each micro-batch (``foreachBatch``, keyed by batch id so a replay rewrites the
same folder) resolves that rule with plain aggregates:

1. the batch and the kept copies of earlier batches, read from the days of the kept
   table that the window reaches back to, are grouped by event once.  Each event needs
   its first and last arrival and its last kept copy, so even one event copied a huge
   number of times folds map-side;
2. nearly always that settles the event: its first copy is kept, or none.  Only events
   whose copies arrive over more than one window are looked at again, link by link:
   the earliest arrival after the previous kept copy's window is kept, and so on.  The
   number of links is bounded by how many windows one batch spans.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.timefns import ntz, plus_seconds
from metricwatch.operators.joins import join_keys
from metricwatch.sources import store


def _kept_before(spark: SparkSession, out: str, batch_id: int, schema, earliest: dt.datetime) -> DataFrame | None:
    """Copies kept by earlier batches that arrived at ``earliest`` or later; older days are not opened."""
    days = [os.path.join(out, d) for d in store.list_dirs(spark, out)
            if d.startswith("arrived=") and d.removeprefix("arrived=") >= str(earliest.date())]
    dirs = [os.path.join(day, d) for day in days for d in store.list_dirs(spark, day)
            if d.startswith("batch=") and int(d.removeprefix("batch=")) < batch_id]
    if not dirs:
        return None
    return spark.read.schema(schema).parquet(*dirs).where(F.col("ingested_at") >= ntz(earliest))


def kept_copies(rows: DataFrame, previous: DataFrame | None, window_seconds: int):
    """The rows of ``rows`` that are kept, given earlier kept copies ``previous`` (same columns).

    Returns the kept rows and the persisted intermediates to release once they are written.
    """
    columns = rows.columns
    body = [c for c in columns if c != "ingested_at"]
    arrived, known = F.col("ingested_at"), F.col("_known")
    both = rows.withColumn("_known", F.lit(False))
    if previous is not None:
        both = both.unionByName(previous.select(*columns, F.lit(True).alias("_known")))
    open_at = lambda arrival, kept: kept.isNull() | (arrival > plus_seconds(kept, window_seconds))
    events = both.groupBy(*body).agg(F.max(F.when(known, arrived)).alias("_last"), F.min(F.when(~known, arrived)).alias("_first"),
                                     F.max(F.when(~known, arrived)).alias("_newest"))
    keeps_first = F.col("_first").isNotNull() & open_at(F.col("_first"), F.col("_last"))
    # These live only for this micro-batch (which Spark can replay): they are persisted
    # while it runs and released by the caller afterwards.
    events = events.select(*body, F.when(keeps_first, F.col("_first")).alias("_link"),
                           F.when(keeps_first, F.col("_first")).otherwise(F.col("_last")).alias("_last"), "_newest").persist()
    held = [events]
    kept = events.where("_link IS NOT NULL").select(*body, F.col("_link").alias("ingested_at"))
    later = events.where(open_at(F.col("_newest"), F.col("_last"))).select(*body, "_last")
    pending = rows
    while not later.isEmpty():
        pending = join_keys(pending, later, body, "inner", null_safe=body).where(open_at(arrived, F.col("_last"))).select(*columns).persist()
        link = pending.groupBy(*body).agg(F.min("ingested_at").alias("_last"), F.max("ingested_at").alias("_newest")).persist()
        held += [pending, link]
        kept = kept.unionByName(link.select(*body, F.col("_last").alias("ingested_at")))
        later = link.where(open_at(F.col("_newest"), F.col("_last"))).select(*body, "_last")
    return kept.select(*columns), held


def dedup_batch_writer(out: str, schema, window_seconds: int = 86_400):
    """The ``foreachBatch`` function writing each batch's kept rows below ``out``, by day of arrival and batch."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("time").isNotNull())
        earliest = rows.agg(F.min("ingested_at").alias("m")).collect()[0]["m"]
        previous = None
        if earliest is not None:
            previous = _kept_before(spark, out, batch_id, schema, earliest - dt.timedelta(seconds=window_seconds))
        kept, held = kept_copies(rows, previous, window_seconds)
        try:
            store.write_partitioned(kept.withColumn("arrived", F.to_date("ingested_at")).withColumn("batch", F.lit(batch_id)),
                                    out, ["arrived", "batch"])
        finally:
            for df in held:
                df.unpersist()

    return process

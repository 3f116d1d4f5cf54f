"""Roll raw event logs up into bucketed product metrics.

Both logs are aggregated in two stages: first per (bucket, user), then per
bucket.  The first stage is what makes the distinct-user count exact.  A log has
nearly as many (bucket, user) pairs as rows, so grouping them takes memory in
proportion to the rows of a task; the rows are therefore dealt out by bucket and
user to tasks of bounded size.  A busy account (a crawler can hold a tenth of all
rows) is spread over its buckets.  Several row subsets ("variants") share one
scan and one shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.config import BUCKET_SECONDS, FEED_METRICS, MESSAGE_METRICS
from metricwatch.functions.stats import r2
from metricwatch.functions.timefns import bucket_start, ntz, plus_seconds

FEED_COLUMNS = ("feed_users", "views", "likes", "ctr")
MESSAGE_COLUMNS = ("msg_users", "messages")
ROWS_A_TASK = 400_000


def in_time_range(events: DataFrame, lo: dt.datetime | None, hi: dt.datetime | None,
                  time_col: str = "time") -> DataFrame:
    """Rows with ``lo <= time <= hi`` (both ends inclusive); pushed down to the scan.

    Of a log that is stored by day, only the folders of these days are opened.
    """
    out = events.where(F.col(time_col).isNotNull())
    if "event_date" in events.columns and time_col == "time":
        if lo is not None:
            out = out.where(F.col("event_date") >= F.lit(lo.date()))
        if hi is not None:
            out = out.where(F.col("event_date") <= F.lit(hi.date()))
    if lo is not None:
        out = out.where(F.col(time_col) >= ntz(lo))
    if hi is not None:
        out = out.where(F.col(time_col) <= ntz(hi))
    return out


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` by ``keys`` in as many partitions as keep each near ``ROWS_A_TASK`` rows.

    Grouping by these keys, or by more than these, then needs no further shuffle, and the memory
    of a task doesn't grow with the table.  Rows that fit one task stay as they are.
    """
    partitions = 1 + rows.count() // ROWS_A_TASK
    return rows.repartition(partitions, *keys) if partitions > 1 else rows


def _per_user(events: DataFrame, keys: Sequence[str], counted: dict[str, Column]) -> DataFrame:
    """How many rows meet each of the ``counted`` conditions, per ``keys``, bucket and user."""
    marked = events.select(*keys, "bucket", "user_id", *[met.alias(name) for name, met in counted.items()])
    return (dealt_out(marked, "bucket", "user_id").groupBy(*keys, "bucket", "user_id")
            .agg(*[F.count_if(name).alias(name) for name in counted]))


def ctr_of(likes: Column, views: Column) -> Column:
    """Likes per hundred views, two places; NULL when there are no views."""
    return r2(F.try_divide(likes * 100, views.cast("double")))


def feed_rollup(events: DataFrame, bucket_seconds: int = BUCKET_SECONDS,
                keys: Sequence[str] = (), variants: dict[str, Column | None] | None = None,
                exact: bool = True) -> DataFrame:
    """Feed metrics per ``keys`` and bucket: ``feed_users, views, likes, ctr``.

    Rows with a NULL ``time`` are ignored; an empty bucket gives no row.  A view
    or like is a row whose ``action`` is exactly ``'view'``/``'like'`` with a
    non-null ``post_id``; repeated rows count each time.  ``variants`` maps a
    column suffix to a row predicate: each variant gets its own set of metric
    columns plus ``rows<suffix>`` (its row count) from the same two shuffles.
    With ``exact=False`` users are a HyperLogLog++ estimate (about 1% error) and
    the rollup is a single aggregation per bucket.
    """
    variants = variants or {"": None}
    keys = list(keys)
    ev = events.where(F.col("time").isNotNull()).withColumn("bucket", bucket_start("time", bucket_seconds))
    is_view = (F.col("action") == "view") & F.col("post_id").isNotNull()
    is_like = (F.col("action") == "like") & F.col("post_id").isNotNull()
    if not exact:
        approx = ev.groupBy(*keys, "bucket").agg(
            F.approx_count_distinct("user_id", 0.01).alias("feed_users"),
            F.count_if(is_view).alias("views"), F.count_if(is_like).alias("likes"))
        return approx.withColumn("ctr", ctr_of(F.col("likes"), F.col("views"))).select(
            *keys, "bucket", *FEED_COLUMNS)
    stage1 = {}
    for sfx, pred in variants.items():
        p = F.lit(True) if pred is None else pred
        stage1 |= {f"n{sfx}": p, f"v{sfx}": p & is_view, f"l{sfx}": p & is_like}
    per_user = _per_user(ev, keys, stage1)
    stage2 = []
    for sfx in variants:
        stage2 += [F.sum(f"n{sfx}").alias(f"rows{sfx}"),
                   F.count(F.when(F.col(f"n{sfx}") > 0, F.col("user_id"))).alias(f"feed_users{sfx}"),
                   F.sum(f"v{sfx}").alias(f"views{sfx}"),
                   F.sum(f"l{sfx}").alias(f"likes{sfx}")]
    wide = per_user.groupBy(*keys, "bucket").agg(*stage2)
    for sfx in variants:
        wide = wide.withColumn(f"ctr{sfx}", ctr_of(F.col(f"likes{sfx}"), F.col(f"views{sfx}")))
    if list(variants) == [""]:
        return wide.select(*keys, "bucket", *FEED_COLUMNS)
    return wide


def message_rollup(events: DataFrame, bucket_seconds: int = BUCKET_SECONDS,
                   keys: Sequence[str] = (), variants: dict[str, Column | None] | None = None,
                   exact: bool = True) -> DataFrame:
    """Messenger metrics per ``keys`` and bucket: ``msg_users, messages``.

    ``msg_users`` counts distinct non-null senders, ``messages`` rows with a
    non-null sender; a bucket whose senders are all NULL gives zeros.  With
    ``exact=False`` senders are a HyperLogLog++ estimate from one aggregation.
    """
    variants = variants or {"": None}
    keys = list(keys)
    ev = events.where(F.col("time").isNotNull()).withColumn("bucket", bucket_start("time", bucket_seconds))
    if not exact:
        return ev.groupBy(*keys, "bucket").agg(
            F.approx_count_distinct("user_id", 0.01).alias("msg_users"),
            F.count_if(F.col("user_id").isNotNull()).alias("messages"))
    stage1 = {f"n{sfx}": F.lit(True) if pred is None else pred for sfx, pred in variants.items()}
    per_user = _per_user(ev, keys, stage1)
    stage2 = []
    for sfx in variants:
        sender = F.col("user_id").isNotNull()
        stage2 += [F.sum(f"n{sfx}").alias(f"rows{sfx}"),
                   F.count(F.when(F.col(f"n{sfx}") > 0, F.col("user_id"))).alias(f"msg_users{sfx}"),
                   F.coalesce(F.sum(F.when(sender, F.col(f"n{sfx}"))), F.lit(0)).cast("long").alias(f"messages{sfx}")]
    wide = per_user.groupBy(*keys, "bucket").agg(*stage2)
    if list(variants) == [""]:
        return wide.select(*keys, "bucket", *MESSAGE_COLUMNS)
    return wide


def approx_feed_users(events: DataFrame, bucket_seconds: int = BUCKET_SECONDS, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct feed users per bucket: one shuffle of fixed-size sketches."""
    return (events.where(F.col("time").isNotNull())
            .groupBy(bucket_start("time", bucket_seconds).alias("bucket"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("feed_users_approx")))


def closed_only(wide: DataFrame, as_of: dt.datetime, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Drop buckets still filling at ``as_of``: keep those ending at or before it."""
    return wide.where(plus_seconds("bucket", bucket_seconds) <= ntz(as_of))


def to_long(wide: DataFrame, metrics: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot metric columns into ``(keys..., metric, bucket, value double)``."""
    cast = wide.select(*keys, "bucket", *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot([*keys, "bucket"], list(metrics), "metric", "value").select(*keys, "metric", "bucket", "value")


def product_series(feed: DataFrame, messages: DataFrame, lo: dt.datetime | None, hi: dt.datetime | None,
                   closed_at: dt.datetime | None = None, bucket_seconds: int = BUCKET_SECONDS,
                   keys: Sequence[str] = ()) -> DataFrame:
    """Long series of the six product metrics from events with time in ``[lo, hi]``.

    One row per metric and non-empty bucket (feed buckets give the four feed
    metrics, message buckets the two messenger ones); a NULL CTR stays a row with
    a NULL value.  With ``closed_at``, buckets ending after it are dropped.
    """
    f = feed_rollup(in_time_range(feed, lo, hi), bucket_seconds, keys)
    m = message_rollup(in_time_range(messages, lo, hi), bucket_seconds, keys)
    if closed_at is not None:
        f, m = closed_only(f, closed_at, bucket_seconds), closed_only(m, closed_at, bucket_seconds)
    return to_long(f, FEED_METRICS, keys).unionByName(to_long(m, MESSAGE_METRICS, keys))


def bucket_grid(spark, first_bucket: dt.datetime, last_bucket: dt.datetime,
                bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every bucket start from ``first_bucket`` to ``last_bucket`` inclusive (a small range)."""
    n = int((last_bucket - first_bucket).total_seconds()) // bucket_seconds + 1
    return (spark.range(max(n, 0))
            .select(plus_seconds(ntz(first_bucket), F.col("id") * bucket_seconds).alias("bucket")))


def gap_filled_product_series(feed: DataFrame, messages: DataFrame, lo: dt.datetime, hi: dt.datetime,
                              first_bucket: dt.datetime, last_bucket: dt.datetime,
                              bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Like ``product_series`` but with every bucket in ``[first_bucket, last_bucket]``.

    Empty buckets count zero users, views, likes, senders and messages; their CTR
    is NULL.  Buckets outside the grid are dropped.
    """
    spark = feed.sparkSession
    grid = bucket_grid(spark, first_bucket, last_bucket, bucket_seconds)
    f = feed_rollup(in_time_range(feed, lo, hi), bucket_seconds)
    m = message_rollup(in_time_range(messages, lo, hi), bucket_seconds)
    fw = (grid.join(f, "bucket", "left")
          .select("bucket", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("feed_users", "views", "likes")])
          .withColumn("ctr", ctr_of(F.col("likes"), F.col("views"))))
    mw = (grid.join(m, "bucket", "left")
          .select("bucket", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in MESSAGE_COLUMNS]))
    return to_long(fw, FEED_METRICS).unionByName(to_long(mw, MESSAGE_METRICS))


def time_ordered(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows ordered by series and bucket, for outputs read in time order (charts)."""
    return df.orderBy(*keys, "metric", "bucket")


def latest_per_series(scored: DataFrame, keys: Sequence[str] = (), order_col: str = "bucket") -> DataFrame:
    """Top-1 row by ``order_col`` per (keys, metric); Spark plans it as a window group limit."""
    from pyspark.sql import Window
    w = Window.partitionBy(*keys, "metric").orderBy(F.col(order_col).desc())
    return scored.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")

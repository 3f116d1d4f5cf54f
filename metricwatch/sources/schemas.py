"""Declared schemas of the monitor's input tables (never inferred)."""

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()

FEED_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", NTZ),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
    T.StructField("ingested_at", NTZ),
])

MESSAGE_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("time", NTZ),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("ingested_at", NTZ),
])

METRIC_POINTS = T.StructType([
    T.StructField("slice", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("bucket", NTZ),
    T.StructField("value", T.DoubleType()),
    T.StructField("reported_at", NTZ),
])

ALERT_LOG = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("detector", T.StringType()),
    T.StructField("slice", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("bucket", NTZ),
    T.StructField("value", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("deviation_pct", T.LongType()),
    T.StructField("sent_at", NTZ),
    T.StructField("destination", T.StringType()),
    T.StructField("message", T.StringType()),
])

MONITOR_SETTINGS = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("detector", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("window_rows", T.IntegerType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("smooth_slots", T.IntegerType()),
    T.StructField("pre_offset", T.DoubleType()),
    T.StructField("post_offset", T.DoubleType()),
    T.StructField("destination", T.StringType()),
    T.StructField("chart_url", T.StringType()),
    T.StructField("dashboard_url", T.StringType()),
])

INCIDENTS = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("started_at", NTZ),
    T.StructField("ended_at", NTZ),
    T.StructField("kind", T.StringType()),
    T.StructField("note", T.StringType()),
])

BY_NAME = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "metric_points": METRIC_POINTS,
    "alert_log": ALERT_LOG,
    "monitor_settings": MONITOR_SETTINGS,
    "incidents": INCIDENTS,
}

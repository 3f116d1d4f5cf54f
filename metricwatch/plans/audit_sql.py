"""Reference SQL (DuckDB dialect) for the alert-log, settings and raw-log quality jobs."""

ALERT_LOG_DEDUP_SQL = """
SELECT * FROM alert_log
QUALIFY row_number() OVER (PARTITION BY detector, slice, metric, bucket ORDER BY sent_at, alert_id) = 1"""

ALERT_RESEND_AUDIT_SQL = """
SELECT detector, slice, metric, bucket, count(*) AS sends, min(sent_at) AS first_sent_at,
       max(sent_at) AS last_sent_at, count(DISTINCT destination) AS destinations
  FROM alert_log GROUP BY ALL HAVING count(*) > 1"""

ALERT_VOLUME_BY_DESTINATION_SQL = """
SELECT destination, CAST(sent_at AS DATE) AS day, count(*) AS alerts,
       count(DISTINCT (detector, slice, metric, bucket)) AS distinct_alerts, count(DISTINCT slice) AS slices
  FROM alert_log GROUP BY ALL"""

ALERT_DELIVERY_LAG_SQL = """
WITH first AS (
  SELECT * FROM alert_log
  QUALIFY row_number() OVER (PARTITION BY detector, slice, metric, bucket ORDER BY sent_at, alert_id) = 1)
SELECT destination, CAST(sent_at AS DATE) AS day, count(*) AS alerts,
       avg(date_diff('second', bucket + INTERVAL 15 MINUTE, sent_at)) AS mean_lag_s,
       max(date_diff('second', bucket + INTERVAL 15 MINUTE, sent_at)) AS max_lag_s
  FROM first GROUP BY ALL"""

_PAIRS = """
SELECT m.metric, d.detector FROM
  (VALUES ('feed_users'), ('views'), ('likes'), ('ctr'), ('msg_users'), ('messages')) m(metric),
  (VALUES ('rolling'), ('seasonal')) d(detector)"""

SETTINGS_VALIDATION_SQL = f"""
WITH pairs AS ({_PAIRS})
SELECT p.metric, p.detector, 'missing' AS problem FROM pairs p
 WHERE NOT EXISTS (SELECT 1 FROM monitor_settings s WHERE s.metric = p.metric AND s.detector = p.detector)
UNION ALL
SELECT s.metric, s.detector, 'repeated' FROM monitor_settings s JOIN pairs p USING (metric, detector)
 GROUP BY s.metric, s.detector HAVING count(*) > 1
UNION ALL
SELECT metric, detector, CASE
    WHEN NOT coalesce(metric IN ('feed_users', 'views', 'likes', 'ctr', 'msg_users', 'messages')
                      AND detector IN ('rolling', 'seasonal'), FALSE) THEN 'unknown'
    WHEN detector = 'rolling' AND (window_rows IS NULL OR window_rows < 1 OR k IS NULL OR k <= 0) THEN 'bad_rolling'
    WHEN detector = 'seasonal' AND (smooth_slots IS NULL OR smooth_slots < 1 OR k IS NULL OR k <= 0
                                    OR pre_offset IS NULL OR post_offset IS NULL) THEN 'bad_seasonal'
  END AS problem
  FROM monitor_settings WHERE problem IS NOT NULL"""


_FEED_COLS = "user_id, post_id, action, time, gender, age, country, city, os, source, exp_group, ingested_at"
_FEED_BODY = "user_id, post_id, action, time, gender, age, country, city, os, source, exp_group"
_MSG_COLS = "user_id, receiver_id, time, source, exp_group, gender, age, country, city, os, ingested_at"
_MSG_BODY = "user_id, receiver_id, time, source, exp_group, gender, age, country, city, os"

DUPLICATE_EVENT_AUDIT_SQL = f"""
WITH f AS (SELECT CAST(time AS DATE) AS day, {_FEED_COLS}, count(*) AS n FROM feed_actions GROUP BY ALL),
fe AS (SELECT day, {_FEED_BODY}, count(*) AS copies, sum(n) AS n FROM f GROUP BY ALL),
m AS (SELECT CAST(time AS DATE) AS day, {_MSG_COLS}, count(*) AS n FROM message_actions GROUP BY ALL),
me AS (SELECT day, {_MSG_BODY}, count(*) AS copies, sum(n) AS n FROM m GROUP BY ALL)
SELECT 'feed' AS source, day, sum(n) AS rows, sum(n) - sum(copies) AS exact_repeats,
       sum(copies) - count(*) AS redelivered FROM fe GROUP BY day
UNION ALL
SELECT 'message', day, sum(n), sum(n) - sum(copies), sum(copies) - count(*) FROM me GROUP BY day"""


def _late(table: str, source: str) -> str:
    return f"""
SELECT '{source}' AS source, time_bucket(INTERVAL 1 HOUR, time) AS hour, count(*) AS rows,
       count(*) FILTER (WHERE ingested_at >= time_bucket(INTERVAL 15 MINUTE, time) + INTERVAL 75 MINUTE) AS late_rows,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(time)) / 1000000.0) AS BIGINT) AS max_lag_s
  FROM {table} WHERE time IS NOT NULL GROUP BY ALL"""


LATE_EVENT_PROFILE_SQL = _late("feed_actions", "feed") + "\nUNION ALL\n" + _late("message_actions", "message")

_TIME_RULES = """
    WHEN time > ingested_at THEN 'future_time'
    WHEN time < ingested_at - INTERVAL 7 DAY THEN 'stale_time'"""

_FEED_REASON = f"""CASE
    WHEN user_id IS NULL THEN 'null_user'
    WHEN time IS NULL THEN 'null_time'
    WHEN action IS NULL OR action NOT IN ('view', 'like') THEN 'bad_action'{_TIME_RULES}
  END"""

_MSG_REASON = f"""CASE
    WHEN user_id IS NULL OR receiver_id IS NULL THEN 'null_user'
    WHEN time IS NULL THEN 'null_time'{_TIME_RULES}
  END"""

FEED_REJECTS_SQL = f"""
SELECT user_id, action, time, ingested_at, reason
  FROM (SELECT *, {_FEED_REASON} AS reason FROM feed_actions) WHERE reason IS NOT NULL"""

MESSAGE_REJECTS_SQL = f"""
SELECT user_id, receiver_id, time, ingested_at, reason
  FROM (SELECT *, {_MSG_REASON} AS reason FROM message_actions) WHERE reason IS NOT NULL"""

FEED_INGEST_SQL = f"""
SELECT DISTINCT {_FEED_COLS}, CAST(time AS DATE) AS event_date
  FROM feed_actions WHERE {_FEED_REASON} IS NULL"""

MESSAGE_INGEST_SQL = f"""
SELECT DISTINCT {_MSG_COLS}, CAST(time AS DATE) AS event_date
  FROM message_actions WHERE {_MSG_REASON} IS NULL"""

_ESC = r"""regexp_replace({x}, '([_*\[\]()~`>#+\-=|{{}}.!\\])', '\\\1', 'g')"""

ESCAPED_ALERT_FIELDS_SQL = f"""
SELECT alert_id,
       {_ESC.format(x="slice")} AS slice_md,
       {_ESC.format(x="strftime(bucket, '%Y-%m-%d %H:%M:%S')")} AS bucket_md,
       {_ESC.format(x="CAST(value AS VARCHAR)")} AS value_md,
       {_ESC.format(x="CAST(deviation_pct AS VARCHAR)")} AS deviation_md
  FROM alert_log"""

INCIDENT_CONTRIBUTORS_SQL = """
WITH events AS (
    SELECT 'feed' AS log, time, user_id, post_id,
           action = 'view' AND post_id IS NOT NULL AS is_view, action = 'like' AND post_id IS NOT NULL AS is_like
    FROM feed_actions
    UNION ALL
    SELECT 'messages', time, user_id, NULL, false, false FROM message_actions WHERE user_id IS NOT NULL
), counted AS (
    SELECT i.incident_id, e.user_id, e.post_id, e.time >= i.started_at AND e.time < i.ended_at AS is_now,
           e.time >= i.started_at - INTERVAL 1 DAY AND e.time < i.ended_at - INTERVAL 1 DAY AS is_before
    FROM incidents i JOIN events e
      ON e.log = 'feed' AND (i.metric = 'feed_users' OR i.metric = 'views' AND e.is_view
                             OR i.metric IN ('likes', 'ctr') AND e.is_like)
      OR e.log = 'messages' AND i.metric IN ('messages', 'msg_users')
), moved AS (
    SELECT incident_id, kind, id, count(*) FILTER (is_now) AS events, count(*) FILTER (is_before) AS events_prev
    FROM (SELECT incident_id, 'account' AS kind, user_id AS id, is_now, is_before FROM counted
          UNION ALL
          SELECT incident_id, 'post', post_id, is_now, is_before FROM counted)
    WHERE id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, events - events_prev AS change,
           sum(events - events_prev) OVER (PARTITION BY incident_id, kind) AS total_change
    FROM moved
)
SELECT incident_id, kind,
       CAST(row_number() OVER (PARTITION BY incident_id, kind ORDER BY abs(change) DESC, id) AS INT) AS rank,
       id, events, events_prev, change, CAST(total_change AS BIGINT) AS total_change
FROM ranked
WHERE change <> 0
QUALIFY rank <= 10
"""

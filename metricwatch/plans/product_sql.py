"""Reference SQL (DuckDB dialect) stating what the product-metric jobs return.

Each constant is named for the job it describes and reads the input tables as
views of the same names.  The test suite runs them on DuckDB and compares their
rows with the Spark jobs at the default ``as_of``.
"""

AS_OF = "TIMESTAMP '2025-03-16 18:07:00'"


def _r2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


def _feed(where: str, width: str = "15 MINUTE", keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return f"""SELECT {k}time_bucket(INTERVAL {width}, time) AS bucket,
           count(DISTINCT user_id) AS feed_users,
           count(*) FILTER (WHERE action = 'view' AND post_id IS NOT NULL) AS views,
           count(*) FILTER (WHERE action = 'like' AND post_id IS NOT NULL) AS likes,
           {_r2("100.0 * likes / nullif(views, 0)")} AS ctr
      FROM feed_actions WHERE time IS NOT NULL AND {where} GROUP BY ALL"""


def _msg(where: str, width: str = "15 MINUTE", keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return f"""SELECT {k}time_bucket(INTERVAL {width}, time) AS bucket,
           count(DISTINCT user_id) AS msg_users,
           count(user_id) AS messages
      FROM message_actions WHERE time IS NOT NULL AND {where} GROUP BY ALL"""


def _long(feed: str, msg: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    parts = [f"SELECT {k}'{m}' AS metric, bucket, CAST({m} AS DOUBLE) AS value FROM ({feed})"
             for m in ("feed_users", "views", "likes", "ctr")]
    parts += [f"SELECT {k}'{m}' AS metric, bucket, CAST({m} AS DOUBLE) AS value FROM ({msg})"
              for m in ("msg_users", "messages")]
    return "\nUNION ALL\n".join(parts)


def _between(lo_seconds: int | None, hi_seconds: int = 0) -> str:
    lo = "TRUE" if lo_seconds is None else f"time >= {AS_OF} - INTERVAL {lo_seconds} SECOND"
    return f"{lo} AND time <= {AS_OF} - INTERVAL {hi_seconds} SECOND"


_CLOSED = f"bucket + INTERVAL 15 MINUTE <= {AS_OF}"
_UNPIVOT_W = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, bucket, CAST({m} AS DOUBLE) AS value FROM w"
    for m in ("feed_users", "views", "likes", "ctr", "msg_users", "messages"))

FEED_BUCKET_ROLLUP_SQL = _feed("TRUE")
MESSAGE_BUCKET_ROLLUP_SQL = _msg("TRUE")
FEED_METRICS_BY_COUNTRY_SQL = _feed("TRUE", keys="country")
MESSAGE_METRICS_BY_COUNTRY_SQL = _msg("TRUE", keys="country")
FEED_METRICS_TODAY_SQL = f"SELECT * FROM ({_feed(_between(86400))}) WHERE {_CLOSED}"
MESSAGE_METRICS_TODAY_SQL = f"SELECT * FROM ({_msg(_between(86400))}) WHERE {_CLOSED}"
FEED_METRICS_HISTORY_SQL = _feed(_between(864000, 86400))
METRICS_LONG_TODAY_SQL = _long(FEED_METRICS_TODAY_SQL, MESSAGE_METRICS_TODAY_SQL)
LATEST_CLOSED_VALUES_SQL = f"""
SELECT metric, arg_max(bucket, bucket) AS bucket, arg_max(value, bucket) AS value
  FROM ({METRICS_LONG_TODAY_SQL}) WHERE value IS NOT NULL GROUP BY metric"""

GAP_FILLED_METRICS_SQL = f"""
WITH grid AS (
  SELECT unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, {AS_OF} - INTERVAL 1 DAY),
                                time_bucket(INTERVAL 15 MINUTE, {AS_OF}) - INTERVAL 15 MINUTE,
                                INTERVAL 15 MINUTE)) AS bucket),
f AS ({_feed(_between(86400))}), m AS ({_msg(_between(86400))}),
w AS (
  SELECT g.bucket, coalesce(f.feed_users, 0) AS feed_users, coalesce(f.views, 0) AS views,
         coalesce(f.likes, 0) AS likes, f.ctr, coalesce(m.msg_users, 0) AS msg_users,
         coalesce(m.messages, 0) AS messages
    FROM grid g LEFT JOIN f USING (bucket) LEFT JOIN m USING (bucket))
{_UNPIVOT_W}"""

DAY_OVER_DAY_METRICS_SQL = f"""
WITH t AS (SELECT * FROM ({_long(_feed(_between(85000)), _msg(_between(85000)))}) WHERE {_CLOSED}),
y AS ({_long(_feed(_between(171400, 86400)), _msg(_between(171400, 86400)))})
SELECT t.metric, t.bucket, t.value, t.bucket - INTERVAL 1 DAY AS bucket_prev, y.value AS value_prev
  FROM t LEFT JOIN y ON y.metric = t.metric AND y.bucket = t.bucket - INTERVAL 1 DAY"""


def _slot(col: str = "bucket") -> str:
    return f"(hour({col}) * 3600 + minute({col}) * 60 + second({col}))"


def _seasonal_verdicts(width: str = "15 MINUTE", width_s: int = 900, offsets: bool = True,
                       series: str | None = None, keys: str = "") -> str:
    """Every scored today bucket under the seasonal detector (and its profile as CTE ``sm``)."""
    closed = f"bucket + INTERVAL {width_s} SECOND <= {AS_OF}"
    src = series or f"SELECT * FROM ({_long(_feed(_between(864000), width, keys), _msg(_between(864000), width, keys), keys)}) WHERE {closed}"
    pre = "s.pre_offset" if offsets else "0"
    post = "s.post_offset" if offsets else "0"
    kk = f"{keys}, " if keys else ""
    kjoin = " ".join(f"AND a.{k} IS NOT DISTINCT FROM b.{k}" for k in keys.split(", ") if k)
    tjoin = " ".join(f"AND t.{k} IS NOT DISTINCT FROM sm.{k}" for k in keys.split(", ") if k)
    smjoin = " ".join(f"AND sm0.{k} IS NOT DISTINCT FROM f.{k}" for k in keys.split(", ") if k)
    kka = "".join(f"a.{k}, " for k in keys.split(", ") if k)
    return f"""
WITH series AS ({src}),
hist AS (SELECT * FROM series WHERE bucket < {AS_OF} - INTERVAL 1 DAY AND value IS NOT NULL),
today AS (SELECT * FROM series WHERE bucket >= {AS_OF} - INTERVAL 1 DAY AND value IS NOT NULL),
q AS (SELECT {kk}metric, {_slot()} AS slot, count(value) AS n,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3
        FROM hist GROUP BY ALL),
f AS (SELECT q.*, {_r2("q1 - s.k * (q3 - q1)")} + {pre} AS lo, {_r2("q3 + s.k * (q3 - q1)")} + {pre} AS hi,
             s.smooth_slots AS m, {post} AS post,
             row_number() OVER (PARTITION BY {kk}q.metric ORDER BY slot) AS rn
        FROM q JOIN monitor_settings s ON s.metric = q.metric AND s.detector = 'seasonal'),
sm0 AS (SELECT {kka}a.metric, a.slot, CAST(sum(CAST(b.lo AS DECIMAL(38,10))) AS DOUBLE) / count(b.lo) AS mlo,
             CAST(sum(CAST(b.hi AS DECIMAL(38,10))) AS DOUBLE) / count(b.hi) AS mhi
         FROM f a JOIN f b ON a.metric = b.metric {kjoin} AND b.rn BETWEEN a.rn - a.m + 1 AND a.rn
        GROUP BY ALL),
sm AS (SELECT * FROM (
         SELECT f.*, {_r2("sm0.mlo")} + f.post AS lower, {_r2("sm0.mhi")} + f.post AS upper
           FROM f JOIN sm0 ON sm0.metric = f.metric AND sm0.slot = f.slot {smjoin})
        WHERE lower IS NOT NULL AND upper IS NOT NULL),
v AS (SELECT t.*, sm.lower, sm.upper, (sm.lower + sm.upper) / 2 AS center
        FROM today t JOIN sm ON sm.metric = t.metric {tjoin} AND sm.slot = {_slot("t.bucket")})
SELECT {kk}metric, bucket, value, lower, upper, center,
       NOT (lower < value AND value < upper) AS is_anomaly,
       CAST(round_even(abs(value - center) * 100 / nullif(center, 0), 0) AS BIGINT) AS deviation_pct
  FROM v"""


def _latest(sql: str, keys: str = "") -> str:
    kk = f"{keys}, " if keys else ""
    return f"""SELECT * FROM ({sql}) QUALIFY row_number() OVER (PARTITION BY {kk}metric ORDER BY bucket DESC) = 1"""


SEASONAL_VERDICTS_TODAY_SQL = _seasonal_verdicts()
SEASONAL_CHECK_RUN_SQL = _latest(SEASONAL_VERDICTS_TODAY_SQL)
HOURLY_SEASONAL_CHECK_SQL = _latest(_seasonal_verdicts("1 HOUR", 3600, offsets=False))
SEASONAL_CHECK_BY_COUNTRY_SQL = _latest(_seasonal_verdicts(offsets=False, keys="country"), "country")
SEASONAL_ANOMALIES_TODAY_SQL = f"""
SELECT v.metric, v.bucket, s.label, v.value, v.lower, v.upper, v.deviation_pct
  FROM ({SEASONAL_VERDICTS_TODAY_SQL}) v JOIN monitor_settings s ON s.metric = v.metric AND s.detector = 'seasonal'
 WHERE v.is_anomaly"""

_SV = SEASONAL_VERDICTS_TODAY_SQL
SLOT_QUARTILES_SQL = _SV[:_SV.index("f AS (")].rstrip().rstrip(",") + "\nSELECT metric, slot, n, q1, median, q3, q3 - q1 AS iqr FROM q"
SEASONAL_PROFILE_SQL = _SV[:_SV.index("v AS (")].rstrip().rstrip(",") + "\nSELECT metric, slot, q1, q3, lo, hi, lower, upper FROM sm"

OUTAGE_AWARE_SEASONAL_CHECK_SQL = _latest(_seasonal_verdicts(series=f"""
WITH grid AS (
  SELECT unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, {AS_OF} - INTERVAL 10 DAY),
                                time_bucket(INTERVAL 15 MINUTE, {AS_OF}) - INTERVAL 15 MINUTE,
                                INTERVAL 15 MINUTE)) AS bucket),
f AS ({_feed(_between(864000))}), m AS ({_msg(_between(864000))}),
w AS (
  SELECT g.bucket, coalesce(f.feed_users, 0) AS feed_users, coalesce(f.views, 0) AS views,
         coalesce(f.likes, 0) AS likes, f.ctr, coalesce(m.msg_users, 0) AS msg_users,
         coalesce(m.messages, 0) AS messages
    FROM grid g LEFT JOIN f USING (bucket) LEFT JOIN m USING (bucket))
{_UNPIVOT_W}"""))


def _rolling_verdicts(include_current: bool = False) -> str:
    """Every bucket of the rolling check's day with the band of its window (CTE-based)."""
    lo_off = "a.rn - a.n + 1" if include_current else "a.rn - a.n"
    hi_off = "a.rn" if include_current else "a.rn - 1"
    return f"""
WITH series AS (SELECT * FROM ({_long(_feed(_between(85000)), _msg(_between(85000)))}) WHERE {_CLOSED}),
r AS (SELECT x.*, s.window_rows AS n, s.k,
             row_number() OVER (PARTITION BY x.metric ORDER BY bucket) AS rn
        FROM series x JOIN monitor_settings s ON s.metric = x.metric AND s.detector = 'rolling'),
w AS (SELECT a.metric, a.bucket, a.value, a.k,
             quantile_cont(b.value, 0.25) AS q1, quantile_cont(b.value, 0.75) AS q3,
             CAST(sum(CAST(b.value AS DECIMAL(38,10))) AS DOUBLE) / count(b.value) AS mean, avg(b.value) AS avg_value,
             stddev_pop(b.value) AS sd, count(b.value) AS cnt
        FROM r a LEFT JOIN r b ON a.metric = b.metric AND b.rn BETWEEN {lo_off} AND {hi_off}
       GROUP BY a.metric, a.bucket, a.value, a.k)
SELECT * FROM w"""


ROLLING_BANDS_SQL = f"""
SELECT metric, bucket, value, q1, q3, q3 - q1 AS iqr,
       {_r2("q1 - k * (q3 - q1)")} AS lower, {_r2("q3 + k * (q3 - q1)")} AS upper
  FROM ({_rolling_verdicts(include_current=True)})"""

ROLLING_SIGMA_BAND_SQL = f"""
SELECT metric, bucket, value, avg_value AS mean, sd, {_r2("avg_value - 3 * sd")} AS lower,
       {_r2("avg_value + 3 * sd")} AS upper,
       NOT ({_r2("avg_value - 3 * sd")} < value AND value < {_r2("avg_value + 3 * sd")}) AS is_anomaly
  FROM ({_rolling_verdicts(include_current=True)})"""

ROLLING_VERDICTS_TODAY_SQL = f"""
WITH b AS (
  SELECT metric, bucket, value,
         CASE WHEN cnt > 0 AND value IS NOT NULL THEN {_r2("q1 - k * (q3 - q1)")} END AS lower,
         CASE WHEN cnt > 0 AND value IS NOT NULL THEN {_r2("q3 + k * (q3 - q1)")} END AS upper,
         CASE WHEN cnt > 0 AND value IS NOT NULL THEN {_r2("mean")} END AS center
    FROM ({_rolling_verdicts()}))
SELECT *, NOT (lower < value AND value < upper) AS is_anomaly,
       CAST(round_even(abs(value - center) * 100 / nullif(center, 0), 0) AS BIGINT) AS deviation_pct
  FROM b"""

ROLLING_CHECK_RUN_SQL = _latest(ROLLING_VERDICTS_TODAY_SQL)
ROLLING_ANOMALIES_TODAY_SQL = f"""
SELECT v.metric, v.bucket, s.label, v.value, v.lower, v.upper, v.deviation_pct
  FROM ({ROLLING_VERDICTS_TODAY_SQL}) v JOIN monitor_settings s ON s.metric = v.metric AND s.detector = 'rolling'
 WHERE v.is_anomaly"""

LIKE_FOR_LIKE_GROWTH_SQL = f"""
WITH s AS ({_long(_feed("true"), _msg("true"))}),
m AS (SELECT t.metric, CAST(t.bucket AS DATE) AS day, t.value, y.value AS prev
        FROM s t JOIN s y ON y.metric = t.metric AND y.bucket = t.bucket - INTERVAL 1 DAY
       WHERE t.value IS NOT NULL AND y.value IS NOT NULL)
SELECT metric, day, count(*) AS matched, avg(value) AS mean_value, avg(prev) AS mean_prev,
       100 * (avg(value) - avg(prev)) / nullif(avg(prev), 0) AS growth_pct
  FROM m GROUP BY ALL"""

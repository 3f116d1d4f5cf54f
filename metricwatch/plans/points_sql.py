"""Reference SQL (DuckDB dialect) for the jobs over pre-aggregated metric points."""

from metricwatch.plans.product_sql import AS_OF, _feed, _latest, _long, _msg, _r2, _seasonal_verdicts

METRIC_POINTS_COMPACT_SQL = """
WITH p AS (SELECT slice, metric, bucket, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, reported_at
             FROM metric_points)
SELECT * FROM p
QUALIFY row_number() OVER (PARTITION BY slice, metric, bucket ORDER BY reported_at DESC, value DESC NULLS LAST) = 1"""

METRIC_POINTS_GAPS_SQL = f"""
WITH c AS ({METRIC_POINTS_COMPACT_SQL}),
s AS (SELECT slice, metric, count(*) AS present, count(*) FILTER (WHERE value IS NULL) AS null_values
        FROM c WHERE bucket BETWEEN TIMESTAMP '2025-03-03 00:00:00' AND TIMESTAMP '2025-03-16 23:45:00'
       GROUP BY ALL),
r AS (SELECT slice, metric, count(*) AS reports FROM metric_points GROUP BY ALL)
SELECT r.slice, r.metric, coalesce(s.present, 0) AS present, 1344 - coalesce(s.present, 0) AS missing,
       coalesce(s.null_values, 0) AS null_values, r.reports
  FROM r LEFT JOIN s USING (slice, metric)"""

_SEASONAL_SERIES = f"""
SELECT slice, metric, bucket, value FROM ({METRIC_POINTS_COMPACT_SQL})
 WHERE bucket >= {AS_OF} - INTERVAL 10 DAY AND bucket + INTERVAL 15 MINUTE <= {AS_OF}"""

SLICE_SEASONAL_VERDICTS_TODAY_SQL = _seasonal_verdicts(offsets=False, series=_SEASONAL_SERIES, keys="slice")
SLICE_SEASONAL_CHECK_SQL = _latest(SLICE_SEASONAL_VERDICTS_TODAY_SQL, "slice")
_SV = SLICE_SEASONAL_VERDICTS_TODAY_SQL
SLICE_SEASONAL_PROFILE_SQL = (_SV[:_SV.index("v AS (")].rstrip().rstrip(",")
                              + "\nSELECT slice, metric, slot, q1, q3, lo, hi, lower, upper FROM sm")

TOP_ANOMALOUS_SLICES_SQL = f"""
SELECT slice, count(*) AS anomalies,
       CAST(row_number() OVER (ORDER BY count(*) DESC, slice) AS INTEGER) AS rank
  FROM ({SLICE_SEASONAL_VERDICTS_TODAY_SQL}) WHERE is_anomaly GROUP BY slice
QUALIFY rank <= 20"""

SLICE_ROLLING_VERDICTS_TODAY_SQL = f"""
WITH series AS (
  SELECT slice, metric, bucket, value FROM ({METRIC_POINTS_COMPACT_SQL})
   WHERE bucket >= {AS_OF} - INTERVAL 85000 SECOND AND bucket + INTERVAL 15 MINUTE <= {AS_OF}),
r AS (SELECT x.*, s.window_rows AS n, s.k,
             row_number() OVER (PARTITION BY x.slice, x.metric ORDER BY bucket) AS rn
        FROM series x JOIN monitor_settings s ON s.metric = x.metric AND s.detector = 'rolling'),
w AS (SELECT a.slice, a.metric, a.bucket, a.value, a.k,
             quantile_cont(b.value, 0.25) AS q1, quantile_cont(b.value, 0.75) AS q3,
             CAST(sum(CAST(b.value AS DECIMAL(38,10))) AS DOUBLE) / count(b.value) AS mean, count(b.value) AS cnt
        FROM r a LEFT JOIN r b ON a.slice = b.slice AND a.metric = b.metric AND b.rn BETWEEN a.rn - a.n AND a.rn - 1
       GROUP BY a.slice, a.metric, a.bucket, a.value, a.k),
b AS (SELECT slice, metric, bucket, value,
             CASE WHEN cnt > 0 AND value IS NOT NULL THEN {_r2("q1 - k * (q3 - q1)")} END AS lower,
             CASE WHEN cnt > 0 AND value IS NOT NULL THEN {_r2("q3 + k * (q3 - q1)")} END AS upper,
             CASE WHEN cnt > 0 AND value IS NOT NULL THEN {_r2("mean")} END AS center
        FROM w)
SELECT *, NOT (lower < value AND value < upper) AS is_anomaly,
       CAST(round_even(abs(value - center) * 100 / nullif(center, 0), 0) AS BIGINT) AS deviation_pct
  FROM b"""

SLICE_ROLLING_CHECK_SQL = _latest(SLICE_ROLLING_VERDICTS_TODAY_SQL, "slice")


def _sliced(rollup: str, log: str) -> str:
    """``rollup`` over ``log`` with every event once for each slice that it belongs to."""
    return rollup.replace(f"FROM {log}", f"""FROM (
        SELECT *, unnest(list_distinct(['all', c, o, c || '/' || o])) AS slice
          FROM (SELECT *, nullif(lower(trim(country)), '') AS c, nullif(lower(trim(os)), '') AS o FROM {log}))""")


SLICE_POINTS_BUILD_SQL = _long(_sliced(_feed("slice IS NOT NULL", keys="slice"), "feed_actions"),
                               _sliced(_msg("slice IS NOT NULL", keys="slice"), "message_actions"), "slice")

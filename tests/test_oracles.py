"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from tables import dataset
from oracle import diff
from metricwatch.plans import audit_sql, checks, incidents, points_sql, product, product_sql, quality, slices

PURE = {
    "feed_metrics_today": (product.feed_metrics_today, product_sql.FEED_METRICS_TODAY_SQL),
    "message_metrics_today": (product.message_metrics_today, product_sql.MESSAGE_METRICS_TODAY_SQL),
    "feed_metrics_history": (product.feed_metrics_history, product_sql.FEED_METRICS_HISTORY_SQL),
    "metrics_long_today": (product.metrics_long_today, product_sql.METRICS_LONG_TODAY_SQL),
    "latest_closed_values": (product.latest_closed_values, product_sql.LATEST_CLOSED_VALUES_SQL),
    "gap_filled_metrics": (product.gap_filled_metrics, product_sql.GAP_FILLED_METRICS_SQL),
    "day_over_day_metrics": (product.day_over_day_metrics, product_sql.DAY_OVER_DAY_METRICS_SQL),
    "feed_metrics_by_country": (product.feed_metrics_by_country, product_sql.FEED_METRICS_BY_COUNTRY_SQL),
    "message_metrics_by_country": (product.message_metrics_by_country, product_sql.MESSAGE_METRICS_BY_COUNTRY_SQL),
    "like_for_like_growth": (product.like_for_like_growth, product_sql.LIKE_FOR_LIKE_GROWTH_SQL),
    "slot_quartiles": (product.slot_quartiles, product_sql.SLOT_QUARTILES_SQL),
    "seasonal_profile": (product.seasonal_profile, product_sql.SEASONAL_PROFILE_SQL),
    "seasonal_verdicts_today": (product.seasonal_verdicts_today, product_sql.SEASONAL_VERDICTS_TODAY_SQL),
    "seasonal_anomalies_today": (product.seasonal_anomalies_today, product_sql.SEASONAL_ANOMALIES_TODAY_SQL),
    "hourly_seasonal_check": (product.hourly_seasonal_check, product_sql.HOURLY_SEASONAL_CHECK_SQL),
    "outage_aware_seasonal_check": (product.outage_aware_seasonal_check,
                                    product_sql.OUTAGE_AWARE_SEASONAL_CHECK_SQL),
    "seasonal_check_by_country": (product.seasonal_check_by_country, product_sql.SEASONAL_CHECK_BY_COUNTRY_SQL),
    "rolling_bands": (product.rolling_bands, product_sql.ROLLING_BANDS_SQL),
    "rolling_sigma_band": (product.rolling_sigma_band, product_sql.ROLLING_SIGMA_BAND_SQL),
    "rolling_verdicts_today": (product.rolling_verdicts_today, product_sql.ROLLING_VERDICTS_TODAY_SQL),
    "rolling_anomalies_today": (product.rolling_anomalies_today, product_sql.ROLLING_ANOMALIES_TODAY_SQL),
    "alert_resend_audit": (checks.alert_resend_audit, audit_sql.ALERT_RESEND_AUDIT_SQL),
    "alert_volume_by_destination": (checks.alert_volume_by_destination, audit_sql.ALERT_VOLUME_BY_DESTINATION_SQL),
    "escaped_alert_fields": (checks.escaped_alert_fields, audit_sql.ESCAPED_ALERT_FIELDS_SQL),
    "incident_contributors": (incidents.incident_contributors, audit_sql.INCIDENT_CONTRIBUTORS_SQL),
    "alert_delivery_lag": (checks.alert_delivery_lag, audit_sql.ALERT_DELIVERY_LAG_SQL),
    "settings_validation": (checks.settings_validation, audit_sql.SETTINGS_VALIDATION_SQL),
    "duplicate_event_audit": (quality.duplicate_event_audit, audit_sql.DUPLICATE_EVENT_AUDIT_SQL),
    "late_event_profile": (quality.late_event_profile, audit_sql.LATE_EVENT_PROFILE_SQL),
    "metric_points_gaps": (slices.metric_points_gaps, points_sql.METRIC_POINTS_GAPS_SQL),
    "slice_seasonal_profile": (slices.slice_seasonal_profile, points_sql.SLICE_SEASONAL_PROFILE_SQL),
    "slice_seasonal_verdicts_today": (slices.slice_seasonal_verdicts_today,
                                      points_sql.SLICE_SEASONAL_VERDICTS_TODAY_SQL),
    "slice_seasonal_check": (slices.slice_seasonal_check, points_sql.SLICE_SEASONAL_CHECK_SQL),
    "slice_rolling_verdicts_today": (slices.slice_rolling_verdicts_today,
                                     points_sql.SLICE_ROLLING_VERDICTS_TODAY_SQL),
    "slice_rolling_check": (slices.slice_rolling_check, points_sql.SLICE_ROLLING_CHECK_SQL),
    "top_anomalous_slices": (slices.top_anomalous_slices, points_sql.TOP_ANOMALOUS_SLICES_SQL),
}

STORED = {
    "seasonal_check_run": (checks.seasonal_check_run, product_sql.SEASONAL_CHECK_RUN_SQL),
    "rolling_check_run": (checks.rolling_check_run, product_sql.ROLLING_CHECK_RUN_SQL),
    "alert_log_dedup": (checks.alert_log_dedup, audit_sql.ALERT_LOG_DEDUP_SQL),
    "feed_bucket_rollup": (checks.feed_bucket_rollup, product_sql.FEED_BUCKET_ROLLUP_SQL),
    "message_bucket_rollup": (checks.message_bucket_rollup, product_sql.MESSAGE_BUCKET_ROLLUP_SQL),
    "feed_ingest": (quality.feed_ingest, audit_sql.FEED_INGEST_SQL),
    "feed_rejects": (quality.feed_rejects, audit_sql.FEED_REJECTS_SQL),
    "message_ingest": (quality.message_ingest, audit_sql.MESSAGE_INGEST_SQL),
    "message_rejects": (quality.message_rejects, audit_sql.MESSAGE_REJECTS_SQL),
    "slice_points_build": (slices.slice_points_build, points_sql.SLICE_POINTS_BUILD_SQL),
    "metric_points_compact": (slices.metric_points_compact, points_sql.METRIC_POINTS_COMPACT_SQL),
}

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("data", DATASETS)
@pytest.mark.parametrize("name", sorted(PURE))
def test_matches_reference_sql(spark, name, data):
    job, sql = PURE[name]
    assert diff(job(spark, dataset(data)), dataset(data), sql) == []


NEED_VALID_SETTINGS = {"seasonal_check_run", "rolling_check_run"}


@pytest.mark.parametrize("data", DATASETS)
@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_job_matches_reference_sql(spark, name, data, root):
    job, sql = STORED[name]
    if name in NEED_VALID_SETTINGS and checks.settings_validation(spark, dataset(data)).count() > 0:
        with pytest.raises(checks.SettingsError):
            job(spark, dataset(data), root=root)
        return
    assert diff(job(spark, dataset(data), root=root), dataset(data), sql) == []

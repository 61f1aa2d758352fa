"""Each job against SQL that states its result with plain predicate joins."""

import pytest

from compare import assert_same_bag, duck, rows_of
from meterline import jobs
from meterline.operators import attribution, egress, periods, storage as storage_operators, usage, workspaces
from meterline.plans import storage

CASES = {
    "workspace_names": workspaces.WORKSPACE_NAMES_SQL,
    "billing_grid": periods.BILLING_GRID_SQL,
    "attribute_by_key": attribution.ATTRIBUTE_BY_KEY_SQL,
    "attribute_list_calls": attribution.ATTRIBUTE_LIST_CALLS_SQL,
    "assign_periods": attribution.ASSIGN_PERIODS_SQL,
    "attribute_objects": attribution.ATTRIBUTE_OBJECTS_SQL,
    "api_call_counts": usage.API_CALL_COUNTS_SQL,
    "zero_fill_usage": usage.ZERO_FILL_USAGE_SQL,
    "transfer_by_ip": usage.TRANSFER_BY_IP_SQL,
    "cdn_excluded_transfer": usage.CDN_EXCLUDED_TRANSFER_SQL,
    "storage_by_workspace": storage.STORAGE_BY_WORKSPACE_SQL,
    "storage_samples": storage.STORAGE_SAMPLES_SQL,
    "parse_access_logs": jobs.PARSE_ACCESS_LOGS_SQL,
    "rejected_log_lines": jobs.REJECTED_LOG_LINES_SQL,
    "requests_in_range": jobs.REQUESTS_IN_RANGE_SQL,
    "scan_log_days": jobs.SCAN_LOG_DAYS_SQL,
    "read_access_points": jobs.READ_ACCESS_POINTS_SQL,
    "filter_workspace_stores": jobs.FILTER_WORKSPACE_STORES_SQL,
    "workspace_names_strict": jobs.WORKSPACE_NAMES_STRICT_SQL,
    "storage_targets": jobs.STORAGE_TARGETS_SQL,
    "colliding_workspace_names": jobs.COLLIDING_WORKSPACE_NAMES_SQL,
    "bytes_to_gib": jobs.BYTES_TO_GIB_SQL,
    "align_to_period": jobs.ALIGN_TO_PERIOD_SQL,
    "iso_timestamps": jobs.ISO_TIMESTAMPS_SQL,
    "event_ids": jobs.EVENT_IDS_SQL,
    "attributed_requests": jobs.ATTRIBUTED_REQUESTS_SQL,
    "api_call_counts_strict": jobs.API_CALL_COUNTS_STRICT_SQL,
    "weekly_api_call_counts": jobs.WEEKLY_API_CALL_COUNTS_SQL,
    "pending_periods": jobs.PENDING_PERIODS_SQL,
    "replay_conflicts": jobs.REPLAY_CONFLICTS_SQL,
    "repeated_log_records": jobs.REPEATED_LOG_RECORDS_SQL,
    "unattributed_requests": jobs.UNATTRIBUTED_REQUESTS_SQL,
    "late_delivery_share": jobs.LATE_DELIVERY_SHARE_SQL,
    "storage_growth": jobs.STORAGE_GROWTH_SQL,
    "storage_sample_series": jobs.STORAGE_SAMPLE_SERIES_SQL,
    "storage_samples_strict": jobs.STORAGE_SAMPLES_STRICT_SQL,
    "shared_prefix_overcount": jobs.SHARED_PREFIX_OVERCOUNT_SQL,
    "missed_late_requests": jobs.MISSED_LATE_REQUESTS_SQL,
    "classify_egress": jobs.CLASSIFY_EGRESS_SQL,
    "billable_transfers": jobs.BILLABLE_TRANSFERS_SQL,
    "transfer_by_sku": jobs.TRANSFER_BY_SKU_SQL,
    "usage_by_sku": jobs.USAGE_BY_SKU_SQL,
    "format_billing_events": jobs.FORMAT_BILLING_EVENTS_SQL,
    "access_billing_events": jobs.ACCESS_BILLING_EVENTS_SQL,
    "idempotent_replay": jobs.IDEMPOTENT_REPLAY_SQL,
    "monthly_usage_rollup": jobs.MONTHLY_USAGE_ROLLUP_SQL,
    "top_internet_egress_workspaces": jobs.TOP_INTERNET_EGRESS_WORKSPACES_SQL,
    "ledger_drift": jobs.LEDGER_DRIFT_SQL,
    "flatten_ip_ranges": egress.FLATTEN_IP_RANGES_SQL,
    "approx_distinct_clients": jobs.APPROX_DISTINCT_CLIENTS_SQL,
    "format_storage_samples": jobs.FORMAT_STORAGE_SAMPLES_SQL,
    "unclassifiable_addresses": jobs.UNCLASSIFIABLE_ADDRESSES_SQL,
    "billing_mode_differences": jobs.BILLING_MODE_DIFFERENCES_SQL,
    "register_log_table": jobs.REGISTER_LOG_TABLE_SQL,
    "ingest_new_log_files": jobs.INGEST_NEW_LOG_FILES_SQL,
    "read_object_inventory": jobs.READ_OBJECT_INVENTORY_SQL,
    "write_billing_events": jobs.WRITE_BILLING_EVENTS_SQL,
    "write_storage_samples": jobs.WRITE_STORAGE_SAMPLES_SQL,
    "late_log_holdback": jobs.LATE_LOG_HOLDBACK_SQL,
    "hourly_access_billing_events": jobs.HOURLY_ACCESS_BILLING_EVENTS_SQL,
    "access_billing_events_strict": jobs.ACCESS_BILLING_EVENTS_STRICT_SQL,
    "workspace_usage_report": jobs.WORKSPACE_USAGE_REPORT_SQL,
    "merge_billing_events": jobs.MERGE_BILLING_EVENTS_SQL,
    "restate_periods": jobs.RESTATE_PERIODS_SQL,
    "catch_up_backfill": jobs.CATCH_UP_BACKFILL_SQL,
    "metering_cycle": jobs.METERING_CYCLE_SQL,
    "strict_unattributed_requests": jobs.STRICT_UNATTRIBUTED_REQUESTS_SQL,
    "inventory_changes": storage_operators.INVENTORY_CHANGES_SQL,
    "usage_revisions": jobs.USAGE_REVISIONS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name, folder):
    df = getattr(jobs, name)(spark, str(data_dir / folder))
    cols, expected = duck(data_dir / folder, CASES[name])
    assert cols == df.columns
    assert_same_bag(rows_of(df), expected, f"{name}@{folder}")


# Exact distinct client addresses per workspace and day, to bound the estimates.
EXACT_CLIENTS_SQL = (
    attribution.ASSIGN_PERIODS_SQL.replace(
        "SELECT workspace, rule, requestid, request_ts, remoteip, bytessent, log_date, interval_start, interval_end "
        "FROM placed",
        "SELECT workspace, interval_start, count(DISTINCT remoteip) AS n FROM placed "
        "WHERE rule = 'key' AND remoteip <> '-' GROUP BY ALL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_clients_within_five_percent(spark, data_dir, folder):
    got = {(r.workspace, r.interval_start): r.approx_clients
           for r in jobs.approx_distinct_clients(spark, str(data_dir / folder)).collect()}
    _, exact = duck(data_dir / folder, EXACT_CLIENTS_SQL)
    assert len(got) == len(exact)
    for workspace, start, n in exact:
        estimate = got[(workspace, start)]
        assert abs(estimate - n) <= 0.05 * n, (workspace, start, estimate, n)

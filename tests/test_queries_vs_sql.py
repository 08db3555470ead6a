"""Every query with a DuckDB statement of its result returns the same rows."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tripflow.queries import conformance, deliveries, loading, profiles, reports, summaries

CASES = {
    "conform_trips": (conformance.conform_trips, conformance.CONFORM_TRIPS_SQL),
    "scan_month": (conformance.scan_month, conformance.SCAN_MONTH_SQL),
    "filter_window": (conformance.filter_one_window, conformance.FILTER_WINDOW_SQL),
    "assign_load_window": (conformance.assign_load_window, conformance.ASSIGN_LOAD_WINDOW_SQL),
    "route_rows": (conformance.route_year, conformance.ROUTE_ROWS_SQL),
    "route_rows_adjacent_files": (conformance.route_year_adjacent_files, conformance.ROUTE_ROWS_ADJACENT_FILES_SQL),
    "dedup_trips": (conformance.dedup_year, conformance.DEDUP_TRIPS_SQL),
    "stray_rows": (conformance.stray_rows, conformance.STRAY_ROWS_SQL),
    "count_loaded": (loading.count_loaded, loading.COUNT_LOADED_SQL),
    "unloaded_windows": (loading.unloaded_windows, loading.UNLOADED_WINDOWS_SQL),
    "quarantine_rejected_rows": (loading.quarantine_rejected_rows, loading.QUARANTINE_REJECTED_ROWS_SQL),
    "late_rows_ignored": (loading.late_rows_ignored, loading.LATE_ROWS_IGNORED_SQL),
    "window_coverage": (loading.window_coverage, loading.WINDOW_COVERAGE_SQL),
    "load_window": (loading.load_one_window, loading.LOAD_WINDOW_SQL),
    "load_window_skip": (loading.load_window_skip, loading.LOAD_WINDOW_SKIP_SQL),
    "extract_window": (loading.extract_window, loading.EXTRACT_WINDOW_SQL),
    "backfill_year": (loading.backfill_year, loading.BACKFILL_YEAR_SQL),
    "backfill_twice": (loading.backfill_twice, loading.BACKFILL_YEAR_SQL),
    "backfill_resume": (loading.backfill_resume, loading.BACKFILL_YEAR_SQL),
    "backfill_exact_fares": (loading.backfill_exact_fares, loading.BACKFILL_EXACT_FARES_SQL),
    "backfill_adjacent_files": (loading.backfill_adjacent_files, loading.BACKFILL_ADJACENT_FILES_SQL),
    "backfill_range": (loading.backfill_range, loading.BACKFILL_RANGE_SQL),
    "load_missing_month": (loading.load_missing_month, loading.LOAD_MISSING_MONTH_SQL),
    "repair_window": (loading.repair_one_window, loading.REPAIR_WINDOW_SQL),
    "append_fact": (loading.append_fact, loading.APPEND_FACT_SQL),
    "replay_runs_in_order": (loading.replay_runs_in_order, loading.REPLAY_RUNS_IN_ORDER_SQL),
    "duplicate_profile": (profiles.duplicate_profile, profiles.DUPLICATE_PROFILE_SQL),
    "null_nan_profile": (profiles.null_nan_profile, profiles.NULL_NAN_PROFILE_SQL),
    "near_duplicates_after_rounding": (profiles.near_duplicates_after_rounding, profiles.NEAR_DUPLICATES_AFTER_ROUNDING_SQL),
    "negative_values_profile": (profiles.negative_values_profile, profiles.NEGATIVE_VALUES_PROFILE_SQL),
    "delivery_profile": (profiles.delivery_profile, profiles.DELIVERY_PROFILE_SQL),
    "daily_vs_monthly_reconciliation": (profiles.daily_vs_monthly_reconciliation, profiles.DAILY_VS_MONTHLY_RECONCILIATION_SQL),
    "enrich_trips": (summaries.enrich_trips, summaries.ENRICH_TRIPS_SQL),
    "period_metrics_daily": (summaries.period_metrics_daily, summaries.PERIOD_METRICS_DAILY_SQL),
    "period_metrics_monthly": (summaries.period_metrics_monthly, summaries.PERIOD_METRICS_MONTHLY_SQL),
    "payment_type_counts_daily": (summaries.payment_type_counts_daily, summaries.PAYMENT_TYPE_COUNTS_DAILY_SQL),
    "payment_ranks_daily": (summaries.payment_ranks_daily, summaries.PAYMENT_RANKS_DAILY_SQL),
    "top_payment_type_daily": (summaries.top_payment_type_daily, summaries.TOP_PAYMENT_TYPE_DAILY_SQL),
    "top_payment_type_monthly": (summaries.top_payment_type_monthly, summaries.TOP_PAYMENT_TYPE_MONTHLY_SQL),
    "merge_late_trips": (deliveries.merge_late, deliveries.MERGE_LATE_SQL),
    "parallel_catch_up": (deliveries.parallel_catch_up, deliveries.PARALLEL_CATCH_UP_SQL),
    "zone_pair_travel_times": (reports.zone_pair_travel_times, reports.ZONE_PAIR_TRAVEL_TIMES_SQL),
    "zone_hourly_balance": (reports.zone_hourly_balance, reports.ZONE_HOURLY_BALANCE_SQL),
    "shareable_rides": (reports.shareable_rides, reports.SHAREABLE_RIDES_SQL),
    "file_month_drift": (reports.file_month_drift, reports.FILE_MONTH_DRIFT_SQL),
    "tied_payment_days": (summaries.tied_payment_days, summaries.TIED_PAYMENT_DAYS_SQL),
}

# The loading jobs write whole fact tables; run them on the smallest tables only.
ODD_CASES = [n for n in CASES if not n.startswith(("backfill_", "load_", "repair_", "append_"))]


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, name):
    fn, sql = CASES[name]
    tables = data_dir("sf0.001")
    assert_same_rows(fn(spark, tables), tables, sql)


@pytest.mark.parametrize("name", sorted(ODD_CASES))
def test_odd_tables(spark, name):
    fn, sql = CASES[name]
    tables = data_dir("odd")
    assert_same_rows(fn(spark, tables), tables, sql)

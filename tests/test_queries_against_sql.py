"""Each query compared with its DuckDB statement over the smallest tables and the odd copy."""

import os

import pytest

from ridewise import jobs
from ridewise.operators import dashboard, dashboard_summary, feed_statements, profile, reports
from ridewise.plans import report_suite

from .conftest import as_bag, duckdb_rows

VIEW_SQL = dashboard.filtered_bookings_sql(
    str(jobs.DASHBOARD_START), str(jobs.DASHBOARD_END), jobs.DASHBOARD_VEHICLES, jobs.DASHBOARD_STATUSES
)

CASES = {
    "total_bookings": (jobs.total_bookings, reports.TOTAL_BOOKINGS_SQL),
    "status_distribution": (jobs.status_distribution, reports.STATUS_DISTRIBUTION_SQL),
    "total_revenue": (jobs.total_revenue, reports.TOTAL_REVENUE_SQL),
    "revenue_by_month": (jobs.revenue_by_month, reports.REVENUE_BY_MONTH_SQL),
    "revenue_by_vehicle": (jobs.revenue_by_vehicle, reports.REVENUE_BY_VEHICLE_SQL),
    "top_pickup_locations": (jobs.top_pickup_locations, reports.TOP_PICKUP_LOCATIONS_SQL),
    "total_cancellations": (jobs.total_cancellations, reports.TOTAL_CANCELLATIONS_SQL),
    "avg_completed_value": (jobs.avg_completed_value, reports.AVG_COMPLETED_VALUE_SQL),
    "lost_revenue": (jobs.lost_revenue, reports.LOST_REVENUE_SQL),
    "customer_cancel_reasons": (jobs.customer_cancel_reasons, reports.CUSTOMER_CANCEL_REASONS_SQL),
    "driver_cancel_reasons": (jobs.driver_cancel_reasons, reports.DRIVER_CANCEL_REASONS_SQL),
    "total_incomplete": (jobs.total_incomplete, reports.TOTAL_INCOMPLETE_SQL),
    "incomplete_cost": (jobs.incomplete_cost, reports.INCOMPLETE_COST_SQL),
    "avg_incomplete_value": (jobs.avg_incomplete_value, reports.AVG_INCOMPLETE_VALUE_SQL),
    "correlation_matrix": (jobs.correlation_matrix, reports.CORRELATION_MATRIX_SQL),
    "correlation_by_vehicle": (jobs.correlation_by_vehicle, reports.CORRELATION_BY_VEHICLE_SQL),
    "distance_buckets": (jobs.distance_buckets, reports.DISTANCE_BUCKETS_SQL),
    "distance_buckets_dense": (jobs.distance_buckets_dense, reports.DISTANCE_BUCKETS_DENSE_SQL),
    "customer_booking_summary": (jobs.customer_booking_summary, reports.CUSTOMER_BOOKING_SUMMARY_SQL),
    "cancellation_rate_by_location": (jobs.cancellation_rate_by_location, reports.CANCELLATION_RATE_BY_LOCATION_SQL),
    "customer_repeat_rate": (jobs.customer_repeat_rate, reports.CUSTOMER_REPEAT_RATE_SQL),
    "filtered_bookings": (jobs.filtered_bookings, VIEW_SQL),
    "date_bounds": (jobs.date_bounds, dashboard.DATE_BOUNDS_SQL),
    "filter_options": (jobs.filter_options, dashboard.FILTER_OPTIONS_SQL),
    "overview_kpis": (jobs.overview_kpis, dashboard.overview_kpis_sql(VIEW_SQL)),
    "monthly_revenue_series": (jobs.monthly_revenue_series, dashboard.MONTHLY_REVENUE_SERIES_SQL),
    "status_counts": (jobs.status_counts, dashboard.status_counts_sql(dashboard.DEFAULT_VIEW_SQL)),
    "vehicle_revenue": (jobs.vehicle_revenue, dashboard.vehicle_revenue_sql(dashboard.DEFAULT_VIEW_SQL)),
    "sample_rows": (jobs.sample_rows, dashboard.sample_rows_sql(dashboard.DEFAULT_VIEW_SQL)),
    "validate_split": (jobs.validate_split, feed_statements.VALIDATE_SPLIT_SQL),
    "reject_reason_summary": (jobs.reject_reason_summary, feed_statements.REJECT_REASON_SUMMARY_SQL),
    "require_columns": (jobs.require_columns_jsonl, feed_statements.REQUIRE_COLUMNS_SQL),
    "clean_feed": (jobs.clean_feed_job, feed_statements.CLEAN_FEED_SQL),
    "standardize_ids": (jobs.standardize_ids, feed_statements.STANDARDIZE_IDS_SQL),
    "standardize_categories": (jobs.standardize_categories, feed_statements.STANDARDIZE_CATEGORIES_SQL),
    "parse_booking_datetime": (jobs.parse_booking_datetime, feed_statements.PARSE_BOOKING_DATETIME_SQL),
    "coerce_numerics": (jobs.coerce_numerics, feed_statements.COERCE_NUMERICS_SQL),
    "coerce_flags": (jobs.coerce_flags, feed_statements.COERCE_FLAGS_SQL),
    "dedup_keep_first": (jobs.dedup_keep_first, feed_statements.DEDUP_KEEP_FIRST_SQL),
    "dedup_composite_key": (jobs.dedup_composite_key, feed_statements.DEDUP_COMPOSITE_KEY_SQL),
    "dedup_against_seen": (jobs.dedup_against_seen, feed_statements.DEDUP_AGAINST_SEEN_SQL),
    "dim_locations": (jobs.dim_locations, feed_statements.DIM_SQL["locations"]),
    "dim_cancellation_reasons": (jobs.dim_cancellation_reasons, feed_statements.DIM_SQL["cancellation_reasons"]),
    "dim_customers": (jobs.dim_customers, feed_statements.DIM_CUSTOMERS_SQL),
    "fact_bookings": (jobs.fact_bookings, feed_statements.FACT_BOOKINGS_SQL),
    "load_cancellations": (jobs.load_cancellations, feed_statements.LOAD_CANCELLATIONS_SQL),
    "load_incomplete_rides": (jobs.load_incomplete_rides, feed_statements.LOAD_INCOMPLETE_RIDES_SQL),
    "stage_to_core": (jobs.stage_to_core, feed_statements.STAGE_TO_CORE_SQL),
    "merge_latest_bookings": (jobs.merge_latest_bookings, feed_statements.MERGE_LATEST_BOOKINGS_SQL),
    "net_lost_revenue": (jobs.net_lost_revenue, reports.NET_LOST_REVENUE_SQL),
    "unmet_demand": (jobs.unmet_demand, reports.UNMET_DEMAND_SQL),
    "report_figures": (jobs.report_figures, report_suite.REPORT_FIGURES_SQL),
    "profile_feed": (jobs.feed_profile, profile.PROFILE_FEED_SQL),
    "conform_to_table": (jobs.conform_to_table, feed_statements.CONFORM_TO_TABLE_SQL),
    "export_wide_bookings": (jobs.export_wide_bookings, feed_statements.EXPORT_WIDE_BOOKINGS_SQL),
    "replay_rejects": (jobs.replay_withdrawn_reason_rules, feed_statements.REPLAY_SQL),
    "booking_history": (jobs.booking_history, feed_statements.BOOKING_HISTORY_SQL),
    "merged_lookup_names": (jobs.merged_lookup_names, feed_statements.MERGED_LOOKUP_NAMES_SQL),
    "dashboard_summary": (jobs.summarised_dashboard, dashboard_summary.DASHBOARD_SUMMARY_SQL),
    "run_summary": (jobs.run_summary, feed_statements.RUN_SUMMARY_SQL),
    "quality_by_file": (jobs.quality_by_file, feed_statements.QUALITY_BY_FILE_SQL),
}
for _rule in feed_statements.RULE_SQL:
    CASES[f"rule_{_rule}"] = (getattr(jobs, f"rule_{_rule}"), feed_statements.RULE_SQL[_rule])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_statement(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    assert as_bag(tuple(r) for r in df.collect()) == as_bag(expected)

"""Every job that has reference SQL returns the same rows as DuckDB running
that SQL over the same tables (as multisets, with the same column names)."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck_over
from shopflow.plans import auditing, fulfilment, loading, reporting
from shopflow.streaming import changes as stream_changes
from shopflow.streaming import intake as stream_intake
from shopflow.streaming import requests as stream_requests

CASES = {
    "totals_query": (reporting.totals_query_job, reporting.TOTAL_ORDERS_SQL),
    "period_counts_query": (reporting.period_counts_query_job, reporting.ORDERS_PER_DAY_OF_MONTH_SQL),
    "report_by_product": (reporting.report_by_product_job, reporting.REPORT_BY_PRODUCT_SQL),
    "monthly_order_series": (reporting.monthly_order_series_job, reporting.ORDERS_PER_MONTH_SQL),
    "weekday_hour_orders": (reporting.weekday_hour_orders_job, reporting.ORDERS_PER_WEEKDAY_HOUR_SQL),
    "age_profile_by_product": (reporting.age_profile_by_product_job, reporting.AGE_SHARES_PER_PRODUCT_SQL),
    "fulfilment_lead_times": (reporting.fulfilment_lead_times_job, reporting.LEAD_TIMES_PER_PRODUCT_OUTCOME_SQL),
    "outcomes_by_dispatch_hour": (reporting.outcomes_by_dispatch_hour_job, reporting.OUTCOME_SHARES_PER_DISPATCH_HOUR_SQL),
    "outcome_weight_estimates": (reporting.outcome_weight_estimates_job, reporting.OUTCOME_WEIGHTS_PER_SEGMENT_SQL),
    "postcode_order_counts": (reporting.postcode_order_counts_job, reporting.ORDERS_PER_POSTCODE_SQL),
    "top_postcodes_per_product": (reporting.top_postcodes_per_product_job, reporting.TOP_FIVE_POSTCODES_PER_PRODUCT_SQL),
    "postcode_live_extract": (auditing.postcode_live_extract_job, auditing.LIVE_POSTCODES_SQL),
    "postcode_live_changes": (auditing.postcode_live_changes_job, auditing.POSTCODES_CHANGED_BETWEEN_EXPORTS_SQL),
    "postcode_feed_status_audit": (auditing.postcode_feed_status_audit_job, auditing.FEED_ROWS_PER_STATUS_SQL),
    "postcode_text_conflicts": (auditing.postcode_text_conflicts_job, auditing.POSTCODE_TEXTS_UNDER_SEVERAL_IDS_SQL),
    "retired_dimension_postcodes": (auditing.retired_dimension_postcodes_job, auditing.DIMENSION_IDS_NOT_LIVE_SQL),
    "orders_to_retired_postcodes": (auditing.orders_to_retired_postcodes_job, auditing.ORDERS_TO_NOT_LIVE_POSTCODES_SQL),
    "unknown_postcode_orders": (auditing.unknown_postcode_orders_job, auditing.ORDERS_TO_UNKNOWN_POSTCODES_SQL),
    "billing_mismatch_by_postcode": (auditing.billing_mismatch_by_postcode_job, auditing.BILLING_MISMATCH_PER_POSTCODE_SQL),
    "duplicate_order_numbers": (auditing.duplicate_order_numbers_job, auditing.REPEATED_ORDER_NUMBERS_SQL),
    "distinct_order_numbers": (auditing.distinct_order_numbers_job, auditing.ORDER_NUMBER_SOURCES_SQL),
    "order_number_format": (auditing.order_number_format_job, auditing.ORDER_NUMBER_VALUES_SQL),
    "max_order_number": (auditing.max_order_number_job, auditing.GREATEST_ORDER_NUMBER_SQL),
    "latest_order_date": (auditing.latest_order_date_job, auditing.NEWEST_ORDER_DATE_SQL),
    "order_number_gaps": (auditing.order_number_gaps_job, auditing.UNUSED_ORDER_NUMBER_RANGES_SQL),
    "change_feed_audit": (auditing.change_feed_audit_job, auditing.CHANGE_SETS_AUDIT_SQL),
    "late_arrivals": (auditing.late_arrivals_job, auditing.ORDERS_FIRST_LOADED_LATE_SQL),
    "new_orders_by_day": (auditing.new_orders_by_day_job, auditing.NEW_ORDERS_PER_ORDER_DAY_SQL),
    "request_validation": (auditing.request_validation_job, auditing.JUDGED_REQUESTS_SQL),
    "request_volume": (auditing.request_volume_job, auditing.REQUESTS_PER_DAY_ROUTE_SQL),
    "answer_logged_requests": (auditing.answer_logged_requests_job, auditing.ANSWERS_TO_LOGGED_REQUESTS_SQL),
    "stuck_in_transit": (auditing.stuck_in_transit_job, loading.STUCK_IN_TRANSIT_SQL),
    "settlement_delays": (auditing.settlement_delays_job, loading.SETTLEMENT_DELAYS_SQL),
    "daily_order_load": (loading.daily_order_load_job, loading.MERGED_ORDERS_SQL),
    "catch_up_replay": (loading.catch_up_replay_job, loading.MERGED_ORDERS_SQL),
    "resume_after_stop": (loading.resume_after_stop_job, loading.MERGED_ORDERS_SQL),
    "stream_change_upsert": (stream_changes.stream_change_upsert_job, loading.MERGED_ORDERS_SQL),
    "stream_new_orders_by_day": (stream_changes.stream_new_orders_by_day_job, auditing.NEW_ORDERS_PER_ORDER_DAY_SQL),
    "stream_intake_conform": (stream_intake.stream_intake_conform_job, loading.CONFORMED_INTAKE_SQL),
    "stream_request_counts": (stream_requests.stream_request_counts_job, auditing.REQUESTS_PER_HOUR_ROUTE_SQL),
    "open_orders_after_load": (loading.open_orders_after_load_job, loading.OPEN_ORDERS_AFTER_MERGE_SQL),
    "current_order_state": (loading.current_order_state_job, loading.CURRENT_ROW_PER_ORDER_SQL),
    "keyed_upsert": (loading.keyed_upsert_job, loading.ONE_BATCH_UPSERT_SQL),
    "conform_change_schema": (loading.conform_change_schema_job, loading.CHANGE_ROWS_AS_ORDERS_SQL),
    "table_overwrite": (loading.table_overwrite_job, loading.UNIQUE_CHANGE_ROWS_SQL),
    "table_bootstrap": (loading.table_bootstrap_job, loading.FIRST_BATCH_ROWS_SQL),
    "resume_point": (loading.resume_point_job, loading.NEXT_DAY_AND_ID_SQL),
    "missing_days": (loading.missing_days_job, loading.DAYS_TO_LOAD_SQL),
    "intake_conform": (loading.intake_conform_job, loading.CONFORMED_INTAKE_SQL),
    "intake_order_numbers": (loading.intake_order_numbers_job, loading.NUMBERED_INTAKE_SQL),
    "age_out_orders": (loading.age_out_orders_job, loading.AGED_INTAKE_SQL),
    "daily_state_counts": (loading.daily_state_counts_job, loading.TABLE_STATE_PER_BATCH_SQL),
    "milestone_times": (fulfilment.milestone_times_job, fulfilment.MILESTONES_FROM_STATUSES_SQL),
    "advance_open_orders": (fulfilment.advance_open_orders_job, fulfilment.ADVANCED_OPEN_ORDERS_SQL),
    "dispatch_all_pending": (fulfilment.dispatch_all_pending_job, fulfilment.ALL_DISPATCHED_SQL),
    "age_hour_segments": (fulfilment.age_hour_segments_job, fulfilment.AGE_AND_HOUR_FLAGS_SQL),
    "weighted_assign": (fulfilment.weighted_assign_job, fulfilment.OUTCOME_PER_DISPATCHED_ORDER_SQL),
    "order_count_cube": (reporting.order_count_cube_job, loading.ORDER_COUNTS_PER_COMBINATION_SQL),
    "order_version_history": (loading.order_version_history_job, loading.ORDER_VERSIONS_SQL),
    "district_delivery_report": (reporting.district_delivery_report_job, loading.DELIVERIES_PER_DISTRICT_SQL),
    "nearest_live_postcode": (auditing.nearest_live_postcode_job, auditing.NEAREST_LIVE_POSTCODES_SQL),
    "mistyped_order_numbers": (auditing.mistyped_order_numbers_job, auditing.ONE_CHARACTER_OFF_SQL),
    "stream_age_out": (stream_changes.stream_age_out_job, stream_changes.ABANDONED_ORDERS_SETTLED_SQL),
    "sample_per_group": (fulfilment.sample_per_group_job, fulfilment.FIVE_ORDERS_PER_DAY_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    df = job(spark, path)
    rel = duck_over(path).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert_same_rows(df.collect(), rel.fetchall(), df.columns)

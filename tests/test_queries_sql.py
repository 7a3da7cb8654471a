"""Every query that SQL can state is compared with DuckDB over the same stored tables."""

import pytest

from paylens.plans import customers, lost_orders, orders, payments, quality, repair, report, retries, revenue, settlement, states, steps
from tests.oracle import assert_matches_sql

CASES = [
    (report.decline_report_at, report.DECLINE_REPORT_SQL),
    (report.stage_row_counts_at, report.STAGE_ROW_COUNTS_SQL),
    (report.source_row_counts_at, report.SOURCE_ROW_COUNTS_SQL),
    (report.source_empty_check_at, report.SOURCE_EMPTY_CHECK_SQL),
    (report.decline_report_partitioned_at, report.DECLINE_REPORT_PARTITIONED_SQL),
    (report.decline_report_history_at, report.DECLINE_REPORT_HISTORY_SQL),
    (revenue.lost_revenue_by_state_method_at, revenue.LOST_REVENUE_BY_STATE_METHOD_SQL),
    (revenue.lost_revenue_rollup_at, revenue.LOST_REVENUE_ROLLUP_SQL),
    (revenue.decline_counts_pivot_at, revenue.DECLINE_COUNTS_PIVOT_SQL),
    (revenue.method_rank_within_state_at, revenue.METHOD_RANK_WITHIN_STATE_SQL),
    (revenue.lost_revenue_by_month_at, revenue.LOST_REVENUE_BY_MONTH_SQL),
    (revenue.lost_revenue_by_customer_at, revenue.LOST_REVENUE_BY_CUSTOMER_SQL),
    (revenue.lost_revenue_by_region_at, revenue.LOST_REVENUE_BY_REGION_SQL),
    (revenue.top_products_lost_revenue_at, revenue.TOP_PRODUCTS_LOST_REVENUE_SQL),
    (revenue.top_customers_by_declines_at, revenue.TOP_CUSTOMERS_BY_DECLINES_SQL),
    (revenue.repeat_decliners_at, revenue.REPEAT_DECLINERS_SQL),
    (orders.order_payment_summary_at, orders.ORDER_PAYMENT_SUMMARY_SQL),
    (orders.attempts_per_order_histogram_at, orders.ATTEMPTS_PER_ORDER_HISTOGRAM_SQL),
    (orders.heavy_retry_orders_at, orders.HEAVY_RETRY_ORDERS_SQL),
    (orders.unrecovered_declined_orders_at, orders.UNRECOVERED_DECLINED_ORDERS_SQL),
    (orders.recovered_declines_at, orders.RECOVERED_DECLINES_SQL),
    (orders.orders_without_payment_at, orders.ORDERS_WITHOUT_PAYMENT_SQL),
    (orders.orphan_payments_at, orders.ORPHAN_PAYMENTS_SQL),
    (payments.daily_payment_volume_at, payments.DAILY_PAYMENT_VOLUME_SQL),
    (payments.decline_rate_by_method_at, payments.DECLINE_RATE_BY_METHOD_SQL),
    (payments.fraud_score_by_outcome_at, payments.FRAUD_SCORE_BY_OUTCOME_SQL),
    (payments.distinct_payments_at, payments.DISTINCT_PAYMENTS_SQL),
    (quality.conflicting_order_versions_at, quality.CONFLICTING_ORDER_VERSIONS_SQL),
    (quality.null_field_profile_at, quality.NULL_FIELD_PROFILE_SQL),
    (quality.invalid_state_orders_at, quality.INVALID_STATE_ORDERS_SQL),
    (quality.amount_mismatch_at, quality.AMOUNT_MISMATCH_SQL),
    (quality.payments_before_order_at, quality.PAYMENTS_BEFORE_ORDER_SQL),
    (quality.processing_delay_stats_at, quality.PROCESSING_DELAY_STATS_SQL),
    (customers.customer_lifetime_summary_at, customers.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (customers.customer_cohorts_at, customers.CUSTOMER_COHORTS_SQL),
    (customers.customer_decline_streaks_at, customers.CUSTOMER_DECLINE_STREAKS_SQL),
    (states.fraud_share_by_state_at, states.FRAUD_SHARE_BY_STATE_SQL),
    (states.method_mix_by_state_at, states.METHOD_MIX_BY_STATE_SQL),
    (states.decline_rate_by_state_month_at, states.DECLINE_RATE_BY_STATE_MONTH_SQL),
    (steps.join_orders_payments_at, steps.JOIN_ORDERS_PAYMENTS_SQL),
    (steps.project_joined_columns_at, steps.PROJECT_JOINED_COLUMNS_SQL),
    (steps.extract_fraud_flag_at, steps.EXTRACT_FRAUD_FLAG_SQL),
    (steps.filter_legitimate_declines_at, steps.FILTER_LEGITIMATE_DECLINES_SQL),
    (steps.drop_flags_at, steps.DROP_FLAGS_SQL),
    (steps.filter_order_year_at, steps.FILTER_ORDER_YEAR_SQL),
    (steps.sort_report_at, steps.SORT_REPORT_SQL),
    (steps.order_year_at, steps.ORDER_YEAR_SQL),
    (steps.decline_truth_table_at, steps.DECLINE_TRUTH_TABLE_SQL),
    (retries.payment_velocity_at, retries.PAYMENT_VELOCITY_SQL),
    (retries.retry_method_switches_at, retries.RETRY_METHOD_SWITCHES_SQL),
    (retries.retry_timing_at, retries.RETRY_TIMING_SQL),
    (payments.decline_rate_vs_baseline_at, payments.DECLINE_RATE_VS_BASELINE_SQL),
    (settlement.order_settlement_at, settlement.ORDER_SETTLEMENT_SQL),
    (lost_orders.lost_orders_at, lost_orders.LOST_ORDERS_SQL),
    (settlement.lost_revenue_bridge_at, settlement.LOST_REVENUE_BRIDGE_SQL),
    (repair.orphan_payment_repair_at, repair.ORPHAN_PAYMENT_REPAIR_SQL),
    (customers.return_after_first_order_at, customers.RETURN_AFTER_FIRST_ORDER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__.removesuffix("_at") for q, _ in CASES])
@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_query_matches_sql(spark, request, folder_name, query, sql):
    folder = request.getfixturevalue(folder_name)
    assert_matches_sql(query(spark, folder), sql, folder)


def test_report_is_sorted(spark, small):
    rows = report.decline_report_at(spark, small).collect()
    assert rows
    keys = [((r.state is not None, r.state or ""), (r.payment_method is not None, r.payment_method or ""), r.created_at) for r in rows]
    assert keys == sorted(keys)

import pytest

from orderlens.operators import baskets as B, orders as O, payments as P, sequences as S
from orderlens.plans import analytics as A
from tests.oracle import assert_same_multiset

CASES = [
    (A.approved_value_pivot, P.APPROVED_VALUE_PIVOT_SQL),
    (A.attempts_per_order_histogram, P.ATTEMPTS_PER_ORDER_HISTOGRAM_SQL),
    (A.decline_rate_by_state_method, P.DECLINE_RATE_BY_STATE_METHOD_SQL),
    (A.revenue_cube_state_method, P.REVENUE_CUBE_STATE_METHOD_SQL),
    (A.declined_amount_by_method_month, P.DECLINED_AMOUNT_BY_METHOD_MONTH_SQL),
    (A.fraud_assessment_coverage, P.FRAUD_ASSESSMENT_COVERAGE_SQL),
    (A.fraud_rate_by_method, P.FRAUD_RATE_BY_METHOD_SQL),
    (A.fraud_rate_by_score_band, P.FRAUD_RATE_BY_SCORE_BAND_SQL),
    (A.duplicate_payments, P.DUPLICATE_PAYMENTS_SQL),
    (A.orphan_payments, P.ORPHAN_PAYMENTS_SQL),
    (A.unpaid_orders, P.UNPAID_ORDERS_SQL),
    (A.orders_with_declined_attempt, P.ORDERS_WITH_DECLINED_ATTEMPT_SQL),
    (A.payment_reconciliation, P.PAYMENT_RECONCILIATION_SQL),
    (A.daily_summary, P.DAILY_SUMMARY_SQL),
    (A.first_approval_latency, P.FIRST_APPROVAL_LATENCY_SQL),
    (A.cross_year_payments, P.CROSS_YEAR_PAYMENTS_SQL),
    (A.payment_time_anomalies, P.PAYMENT_TIME_ANOMALIES_SQL),
    (A.orders_dedup, O.ORDERS_DEDUP_SQL),
    (A.product_name_normalization, O.PRODUCT_NAME_NORMALIZATION_SQL),
    (A.conflicting_orders, O.CONFLICTING_ORDERS_SQL),
    (A.invalid_state_codes, O.INVALID_STATE_CODES_SQL),
    (A.price_quantity_anomalies, O.PRICE_QUANTITY_ANOMALIES_SQL),
    (A.order_value_by_state_year, O.ORDER_VALUE_BY_STATE_YEAR_SQL),
    (A.order_value_rollup, O.ORDER_VALUE_ROLLUP_SQL),
    (A.monthly_running_total, O.MONTHLY_RUNNING_TOTAL_SQL),
    (A.order_weekday_hour_counts, O.ORDER_WEEKDAY_HOUR_COUNTS_SQL),
    (A.top_products_by_revenue, O.TOP_PRODUCTS_BY_REVENUE_SQL),
    (A.top_customers_by_state, O.TOP_CUSTOMERS_BY_STATE_SQL),
    (A.customer_spend_summary, O.CUSTOMER_SPEND_SUMMARY_SQL),
    (A.cohort_retention, O.COHORT_RETENTION_SQL),
    (A.recovered_after_decline, S.RECOVERED_AFTER_DECLINE_SQL),
    (A.customer_order_sequence, S.CUSTOMER_ORDER_SEQUENCE_SQL),
    (A.method_after_decline, S.METHOD_AFTER_DECLINE_SQL),
    (A.payment_status_history, S.PAYMENT_STATUS_HISTORY_SQL),
    (A.retry_bursts, S.RETRY_BURSTS_SQL),
    (A.decline_rate_shifts, P.DECLINE_RATE_SHIFTS_SQL),
    (A.products_bought_together, B.PRODUCTS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_equivalent_sql(spark, odd_dir, query, sql):
    assert_same_multiset(query(spark, odd_dir), odd_dir, sql)

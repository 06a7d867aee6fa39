"""Analytics, data-quality and sequence queries over the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import baskets, lines, matching as M, orders as O, payments as P, sequences as S, sketches as K
from orderlens.sources import tables
from orderlens.sources.files import read_written_orders, write_orders_csv, write_parquet
from orderlens.storage import new_output_dir


def _o(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.orders(spark, data_dir)


def _p(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.payments(spark, data_dir)


# Payment metrics ---------------------------------------------------------


def approved_value_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved amount per order state, one column per payment method plus outros."""
    return P.approved_value_pivot(_p(spark, data_dir), _o(spark, data_dir))


def attempts_per_order_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many order ids had each number of payment attempts."""
    return P.attempts_per_order_histogram(_p(spark, data_dir))


def decline_rate_by_state_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of attempts declined per order state and payment method."""
    return P.decline_rate_by_state_method(_p(spark, data_dir), _o(spark, data_dir))


def revenue_cube_state_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved amounts per state and method with all subtotals and the grand total."""
    return P.revenue_cube_state_method(_p(spark, data_dir), _o(spark, data_dir))


def declined_amount_by_method_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and amount of declined, non-fraud attempts per method and month."""
    return P.declined_amount_by_method_month(_p(spark, data_dir))


def fraud_assessment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts lacking a fraud flag or score, per method and month."""
    return P.fraud_assessment_coverage(_p(spark, data_dir))


def fraud_rate_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud-flag rate and mean score per payment method."""
    return P.fraud_rate_by_method(_p(spark, data_dir))


def fraud_rate_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed fraud rate per tenth of the fraud score."""
    return P.fraud_rate_by_score_band(_p(spark, data_dir))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows delivered more than once, with their copy counts."""
    return P.duplicate_payments(_p(spark, data_dir))


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts whose order id matches no order, flagging near matches."""
    return P.orphan_payments(_p(spark, data_dir), _o(spark, data_dir))


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders without an approved attempt, with their attempts and declines."""
    return P.unpaid_orders(_o(spark, data_dir), _p(spark, data_dir))


def orders_with_declined_attempt(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Orders of a year with at least one declined, non-fraud attempt."""
    return P.orders_with_declined_attempt(_o(spark, data_dir), _p(spark, data_dir), year)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order total against approved amount paid, classified."""
    return P.payment_reconciliation(_o(spark, data_dir), _p(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: orders, attempts, approvals and approved amount."""
    return P.daily_summary(_o(spark, data_dir), _p(spark, data_dir))


def first_approval_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from order creation to its first approved payment."""
    return P.first_approval_latency(_o(spark, data_dir), _p(spark, data_dir))


def cross_year_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts processed in another calendar year than their order's creation."""
    return P.cross_year_payments(_p(spark, data_dir), _o(spark, data_dir))


def payment_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts processed before their order was created."""
    return P.payment_time_anomalies(_p(spark, data_dir), _o(spark, data_dir))


# Order quality and aggregates --------------------------------------------


def orders_dedup(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the clean orders table and the conflicting versions beside it; return the clean table."""
    clean, conflicts = O.dedup_orders(_o(spark, data_dir))
    path = output_path or new_output_dir(spark, "orders_dedup")
    write_parquet(clean, f"{path}/pedidos")
    write_parquet(conflicts, f"{path}/conflitos")
    return spark.read.parquet(f"{path}/pedidos")


def conflicting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids with differing versions and the fields that disagree."""
    return O.conflicting_orders(_o(spark, data_dir))


def invalid_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows with an invalid state code and its fix when there is one."""
    return O.invalid_state_codes(_o(spark, data_dir))


def price_quantity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows with a non-positive unit price or quantity."""
    return O.price_quantity_anomalies(_o(spark, data_dir))


def product_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw product name with its canonical spelling and row count."""
    return O.product_name_normalization(_o(spark, data_dir))


def order_value_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, units and order value per state and creation year."""
    return O.order_value_by_state_year(_o(spark, data_dir))


def order_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value rolled up by year, month and state."""
    return O.order_value_rollup(_o(spark, data_dir))


def monthly_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly order value per state with its year-to-date total."""
    return O.monthly_running_total(_o(spark, data_dir))


def order_weekday_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per weekday and hour of creation."""
    return O.order_weekday_hour_counts(_o(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k products with the highest order value per creation year."""
    return O.top_products_by_revenue(_o(spark, data_dir), k)


def top_customers_by_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k customers with the highest order value per state."""
    return O.top_customers_by_state(_o(spark, data_dir), k)


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, total value, first and last order time."""
    return O.customer_spend_summary(_o(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by first-order month, counted in each later active month."""
    return O.cohort_retention(_o(spark, data_dir))


# Sequences ----------------------------------------------------------------


def recovered_after_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders declined and later approved, with both times."""
    return S.recovered_after_decline(_p(spark, data_dir))


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's orders numbered in time, with days since the previous one."""
    return S.customer_order_sequence(_o(spark, data_dir))


def method_after_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The method tried next after a decline, and whether it was approved."""
    return S.method_after_decline(_p(spark, data_dir))


def payment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's payment state as validity periods of equal statuses."""
    return S.payment_status_history(_p(spark, data_dir))


def retry_bursts(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Orders with at least ``threshold`` attempts within one hour."""
    return S.retry_bursts(_p(spark, data_dir), threshold)


# Sketches -----------------------------------------------------------------


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per state and year."""
    return K.distinct_customers_approx(_o(spark, data_dir))


def fraud_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score quantiles per payment method."""
    return K.fraud_score_quantiles(_p(spark, data_dir))


def median_order_value_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of order value per state."""
    return K.median_order_value_by_state(_o(spark, data_dir))


def payments_audit_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """About ``fraction`` of the attempts, drawn independently per row."""
    return K.audit_sample(_p(spark, data_dir), fraction)


# Raw lines ----------------------------------------------------------------


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order CSV files whose header does not list the expected columns in order."""
    return lines.header_mismatches(tables.order_lines(spark, data_dir))


def json_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys in payment JSON lines that the fixed schema does not read."""
    return lines.unknown_json_keys(tables.payment_lines(spark, data_dir))


# Fuzzy matching -------------------------------------------------------------


def product_name_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product names grouped into catalogue products."""
    return M.cluster_product_names(_o(spark, data_dir))


def orphan_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely order for each payment whose id matches none."""
    return M.match_orphan_payments(_p(spark, data_dir), _o(spark, data_dir))


def payment_method_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payment-method spellings mapped to canonical methods."""
    return P.payment_method_normalization(_p(spark, data_dir))


def decline_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment method and day, the departure of the decline rate from the four weeks before."""
    return P.decline_rate_shifts(_p(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products ordered by the same customers, with their lift."""
    return baskets.products_bought_together(_o(spark, data_dir))


def orders_csv_export(
    spark: SparkSession, data_dir: str, output_path: str | None = None, header: bool = True, sep: str = ";"
) -> DataFrame:
    """Write the order table as gzip CSV files, and return the rows read back from them."""
    path = output_path or new_output_dir(spark, "orders_csv")
    write_orders_csv(_o(spark, data_dir), path, header, sep)
    return read_written_orders(spark, path, header, sep)

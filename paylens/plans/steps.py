"""Each step of the decline report on its own, as a table a user can inspect.

The report chains a join, a projection with the fraud flag lifted out of its
struct, the decline filter, the flag drop, the year filter and the sort.
These functions expose every step over the stored tables, to audit what each
one keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import DEFAULT_YEAR
from paylens.functions.predicates import is_legit_decline
from paylens.operators.pairs import attach_payments, created_in, legitimate_declines, without_flags
from paylens.operators.positions import with_positions
from paylens.operators.weighted import order_weights, payment_totals
from paylens.plans.report import decline_report
from paylens.sources.tables import read_orders, read_payments


def join_orders_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Matched pairs counted per order id: order rows x payment rows of that id."""
    o = order_weights(orders)
    p = payment_totals(payments)
    return o.join(p, "order_id").select(
        "order_id", (F.col("order_rows") * F.col("payment_rows")).cast("bigint").alias("pairs")
    )


def join_orders_payments_at(spark: SparkSession, folder: str) -> DataFrame:
    return join_orders_payments(read_orders(spark, folder), read_payments(spark, folder))


JOIN_ORDERS_PAYMENTS_SQL = """
SELECT o.order_id, count(*) AS pairs
FROM purchase_orders o JOIN payment_attempts p ON o.order_id = p.order_id
GROUP BY o.order_id
"""


def project_joined_columns_at(spark: SparkSession, folder: str) -> DataFrame:
    """The seven joined columns of every pair."""
    return attach_payments(read_orders(spark, folder), read_payments(spark, folder))


_JOINED = """
SELECT o.order_id, o.state, p.payment_method, p.amount, o.created_at, p.approved,
       p.fraud_check.is_fraud AS is_fraud
FROM purchase_orders o JOIN payment_attempts p ON o.order_id = p.order_id
"""

PROJECT_JOINED_COLUMNS_SQL = _JOINED


def extract_fraud_flag(payments: DataFrame) -> DataFrame:
    """Order id and the fraud flag lifted out of its struct; a null struct gives a null flag."""
    return payments.select("order_id", F.col("fraud_check.is_fraud").alias("is_fraud"))


def extract_fraud_flag_at(spark: SparkSession, folder: str) -> DataFrame:
    return extract_fraud_flag(read_payments(spark, folder))


EXTRACT_FRAUD_FLAG_SQL = "SELECT order_id, fraud_check.is_fraud AS is_fraud FROM payment_attempts"


def filter_legitimate_declines_at(spark: SparkSession, folder: str) -> DataFrame:
    """Joined pairs whose payment was declined and not flagged as fraud."""
    return project_joined_columns_at(spark, folder).transform(legitimate_declines)


FILTER_LEGITIMATE_DECLINES_SQL = f"SELECT * FROM ({_JOINED}) j WHERE approved = false AND is_fraud = false"


def drop_flags_at(spark: SparkSession, folder: str) -> DataFrame:
    """Joined pairs without the two flags."""
    return project_joined_columns_at(spark, folder).transform(without_flags)


DROP_FLAGS_SQL = f"SELECT order_id, state, payment_method, amount, created_at FROM ({_JOINED}) j"


def filter_order_year_at(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Joined pairs of orders created in ``year``."""
    return project_joined_columns_at(spark, folder).transform(created_in(year))


FILTER_ORDER_YEAR_SQL = f"SELECT * FROM ({_JOINED}) j WHERE year(created_at) = 2025"


def sort_report(orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The report with each row's position in the sorted output (1-based)."""
    return with_positions(decline_report(orders, payments, year))


def sort_report_at(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return sort_report(read_orders(spark, folder), read_payments(spark, folder), year)


SORT_REPORT_SQL = """
SELECT o.order_id, o.state, p.payment_method, p.amount, o.created_at,
       row_number() OVER (ORDER BY o.state NULLS FIRST, p.payment_method NULLS FIRST, o.created_at NULLS FIRST,
                                   o.order_id NULLS FIRST, p.amount NULLS FIRST, p.processed_at NULLS FIRST) AS position
FROM purchase_orders o JOIN payment_attempts p ON o.order_id = p.order_id
WHERE p.approved = false AND p.fraud_check.is_fraud = false AND year(o.created_at) = 2025
"""


def order_year_at(spark: SparkSession, folder: str) -> DataFrame:
    """Order id and the calendar year of its creation time (null when unknown)."""
    return read_orders(spark, folder).select("order_id", F.year("created_at").alias("year"))


ORDER_YEAR_SQL = "SELECT order_id, CAST(year(created_at) AS INTEGER) AS year FROM purchase_orders"


def decline_truth_table(payments: DataFrame) -> DataFrame:
    """Each (approved, is_fraud) pair that occurs, the decline predicate's value and its rows."""
    return payments.groupBy("approved", F.col("fraud_check.is_fraud").alias("is_fraud")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select("approved", "is_fraud", is_legit_decline("approved", "is_fraud").alias("legit_decline"), "rows")


def decline_truth_table_at(spark: SparkSession, folder: str) -> DataFrame:
    return decline_truth_table(read_payments(spark, folder))


DECLINE_TRUTH_TABLE_SQL = """
SELECT approved, fraud_check.is_fraud AS is_fraud,
       (approved = false AND fraud_check.is_fraud = false) AS legit_decline, count(*) AS rows
FROM payment_attempts GROUP BY 1, 2
"""

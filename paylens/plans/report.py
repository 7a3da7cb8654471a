"""The legitimate-decline report and its audit tables.

A *legitimate decline* is a payment attempt that was declined (``approved =
false``) and assessed as not fraud (``fraud_check.is_fraud = false``). The
report lists every (order row, payment row) pair of the same order id with a
legitimate decline, for orders created in a chosen calendar year, sorted by
state, payment method and creation time. It is the money a shop lost to
declines it could have accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import DEFAULT_YEAR
from paylens.functions.predicates import in_year, is_legit_decline
from paylens.operators.pairs import (
    attach_payments,
    created_in,
    in_report_order,
    legitimate_declines,
    without_flags,
)
from paylens.operators.weighted import order_weights, payment_totals
from paylens.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from paylens.session import scratch_path
from paylens.sinks import write_report
from paylens.sources.tables import read_orders, read_payments


def decline_report_rows(orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The report's pairs, unsorted, with the payment's ``processed_at`` kept for ordering ties."""
    return (
        attach_payments(orders, payments, ("processed_at",))
        .transform(legitimate_declines)
        .transform(without_flags)
        .transform(created_in(year))
    )


def decline_report(orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every order-payment pair with a legitimate decline, orders created in ``year``.

    Columns: order_id, state, created_at from the order; payment_method and
    amount from the payment, unchanged. Sorted by state, payment_method,
    created_at (nulls first); ties are ordered by order_id, amount and the
    payment's processing time, so that the many attempts of one hot order are
    spread over several range partitions instead of one sort task.
    """
    return decline_report_rows(orders, payments, year).transform(in_report_order).select(*REPORT_COLUMNS)


def decline_report_at(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return decline_report(read_orders(spark, folder), read_payments(spark, folder), year)


DECLINE_REPORT_SQL = """
SELECT o.order_id, o.state, p.payment_method, p.amount, o.created_at
FROM purchase_orders o
JOIN payment_attempts p ON o.order_id = p.order_id
WHERE p.approved = false AND p.fraud_check.is_fraud = false
  AND o.created_at >= TIMESTAMP '2025-01-01' AND o.created_at < TIMESTAMP '2026-01-01'
ORDER BY o.state NULLS FIRST, p.payment_method NULLS FIRST, o.created_at NULLS FIRST
"""


# ---------------------------------------------------------------- audit tables


def stage_row_counts(orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Row counts after each step of the report: join, decline filter, flag drop, year filter.

    One pass: both sides are reduced per order id first (a hot order id costs
    one row per task), then joined, and the pair counts are products of the
    per-id counts. The flag drop removes columns only, so its count equals the
    decline filter's.
    """
    o = order_weights(orders, (), in_year=F.count_if(in_year("created_at", year)))
    p = payment_totals(payments, (), declined=F.count_if(is_legit_decline()))
    totals = o.join(p, "order_id").agg(
        F.sum(F.col("order_rows") * F.col("payment_rows")).alias("joined"),
        F.sum(F.col("order_rows") * F.col("declined")).alias("declined"),
        F.sum(F.col("in_year") * F.col("declined")).alias("year_filtered"),
    )
    stages = F.array(
        F.struct(F.lit(1).alias("step_no"), F.lit("joined").alias("stage"), F.col("joined").alias("rows")),
        F.struct(F.lit(2).alias("step_no"), F.lit("declined").alias("stage"), F.col("declined").alias("rows")),
        F.struct(F.lit(3).alias("step_no"), F.lit("flags_dropped").alias("stage"), F.col("declined").alias("rows")),
        F.struct(F.lit(4).alias("step_no"), F.lit("year_filtered").alias("stage"), F.col("year_filtered").alias("rows")),
    )
    return totals.select(F.explode(stages).alias("s")).select(
        F.col("s.step_no").cast("int").alias("step_no"),
        F.col("s.stage").alias("stage"),
        F.coalesce(F.col("s.rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def stage_row_counts_at(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return stage_row_counts(read_orders(spark, folder), read_payments(spark, folder), year)


STAGE_ROW_COUNTS_SQL = """
WITH j AS (
  SELECT p.approved, p.fraud_check.is_fraud AS is_fraud, o.created_at
  FROM purchase_orders o JOIN payment_attempts p ON o.order_id = p.order_id
)
SELECT 1 AS step_no, 'joined' AS stage, count(*) AS rows FROM j
UNION ALL
SELECT 2, 'declined', count(*) FROM j WHERE approved = false AND is_fraud = false
UNION ALL
SELECT 3, 'flags_dropped', count(*) FROM j WHERE approved = false AND is_fraud = false
UNION ALL
SELECT 4, 'year_filtered', count(*) FROM j WHERE approved = false AND is_fraud = false
  AND year(created_at) = 2025
"""


def source_counts(**tables: DataFrame) -> DataFrame:
    """Records per named input table: one row (source, rows) per keyword argument.

    On Parquet, Spark answers a bare count from file metadata.
    """
    parts = [df.agg(F.lit(name).alias("source"), F.count(F.lit(1)).alias("rows")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_row_counts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Records read from each input: one row for ``orders``, one for ``payments``."""
    return source_counts(orders=orders, payments=payments)


def source_row_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return source_row_counts(read_orders(spark, folder), read_payments(spark, folder))


SOURCE_ROW_COUNTS_SQL = """
SELECT 'orders' AS source, count(*) AS rows FROM purchase_orders
UNION ALL
SELECT 'payments', count(*) FROM payment_attempts
"""


def empty_sources(**tables: DataFrame) -> DataFrame:
    """Whether each named input holds no rows at all: one row (source, is_empty) per keyword argument.

    ``limit(1)`` stops each scan at its first row; a row of nulls still counts.
    """
    parts = [
        df.limit(1).agg(F.lit(name).alias("source"), (F.count(F.lit(1)) == 0).alias("is_empty"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_empty_check(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Flag each input that holds no rows at all, so a job can warn before replacing output."""
    return empty_sources(orders=orders, payments=payments)


def source_empty_check_at(spark: SparkSession, folder: str) -> DataFrame:
    return source_empty_check(read_orders(spark, folder), read_payments(spark, folder))


SOURCE_EMPTY_CHECK_SQL = """
SELECT 'orders' AS source, NOT EXISTS (SELECT 1 FROM purchase_orders) AS is_empty
UNION ALL
SELECT 'payments', NOT EXISTS (SELECT 1 FROM payment_attempts)
"""


# ------------------------------------------------------------ written reports


def read_report(spark: SparkSession, path: str, partition_column: str | None = None) -> DataFrame:
    """Read a written report back with its declared column types."""
    fields = list(REPORT_SCHEMA.fields)
    if partition_column == "year":
        fields.append(T.StructField("year", T.IntegerType()))
    schema = T.StructType(fields)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def empty_state_as_null(orders: DataFrame) -> DataFrame:
    """For output partitioned by state: an empty state lands in the null folder, so it must sort as null."""
    return orders.withColumn("state", F.when(F.col("state") != "", F.col("state")))


def decline_report_partitioned(
    orders: DataFrame, payments: DataFrame, path: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Write the report partitioned by state at ``path`` and return it read back.

    One folder per stored state value (``SP``, ``sp`` and `` SP `` are
    different folders; null and the empty string share the null folder),
    replacing any earlier output including stale partitions. The rows of each
    file are sorted by payment method and creation time.
    """
    # Sorted on the whole report key: the range partitioner splits a large
    # state (and a hot order within it) over several tasks, each writing
    # sorted files into the state's folder.
    report = decline_report(empty_state_as_null(orders), payments, year)
    write_report(report, path, partition_by=["state"])
    return read_report(report.sparkSession, path)


def decline_report_partitioned_at(
    spark: SparkSession, folder: str, path: str | None = None, year: int = DEFAULT_YEAR
) -> DataFrame:
    path = path or scratch_path(spark, "decline_report_partitioned")
    return decline_report_partitioned(read_orders(spark, folder), read_payments(spark, folder), path, year)


DECLINE_REPORT_PARTITIONED_SQL = """
SELECT o.order_id, nullif(o.state, '') AS state, p.payment_method, p.amount, o.created_at
FROM purchase_orders o
JOIN payment_attempts p ON o.order_id = p.order_id
WHERE p.approved = false AND p.fraud_check.is_fraud = false
  AND year(o.created_at) = 2025
"""


def decline_report_all_years(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Legitimate-decline pairs of every year, with ``year`` of order creation, sorted by year then as the report."""
    rows = (
        attach_payments(orders.where(F.col("created_at").isNotNull()), payments, ("processed_at",))
        .transform(legitimate_declines)
        .transform(without_flags)
        .withColumn("year", F.year("created_at").cast("int"))
    )
    return rows.orderBy(F.col("year"), *[F.asc_nulls_first(c) for c in ("state", "payment_method", "created_at", "order_id", "amount", "processed_at")]).select(
        *REPORT_COLUMNS, "year"
    )


def decline_report_history(orders: DataFrame, payments: DataFrame, path: str) -> DataFrame:
    """Backfill the report for every year at once, written partitioned by year.

    For each year Y the rows under ``year=Y`` equal ``decline_report`` for Y.
    The output folder is replaced. Returns the written table read back.
    """
    rows = decline_report_all_years(orders, payments)
    write_report(rows, path, partition_by=["year"])
    return read_report(rows.sparkSession, path, partition_column="year")


def decline_report_history_at(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    path = path or scratch_path(spark, "decline_report_history")
    return decline_report_history(read_orders(spark, folder), read_payments(spark, folder), path)


DECLINE_REPORT_HISTORY_SQL = """
SELECT o.order_id, o.state, p.payment_method, p.amount, o.created_at,
       CAST(year(o.created_at) AS INTEGER) AS year
FROM purchase_orders o
JOIN payment_attempts p ON o.order_id = p.order_id
WHERE p.approved = false AND p.fraud_check.is_fraud = false AND o.created_at IS NOT NULL
"""

"""Order-level views of the payment attempts.

Per-order summaries, retry storms, recovery after a decline and orders or
payments without a partner. Payments are reduced per order id with map-side
combined aggregations before they meet the orders table, so a hot order id
costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import DEFAULT_YEAR
from paylens.functions.predicates import in_year, is_legit_decline, seconds_between
from paylens.operators.numbering import number_rows
from paylens.sources.tables import read_orders, read_payments


def _order_ids(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()


def _approval_code() -> F.Column:
    # Preference among payments at the same time: approved, declined, unknown.
    return F.when(F.col("approved"), F.lit(2)).when(~F.col("approved"), F.lit(1)).otherwise(F.lit(0))


# --------------------------------------------------------------- summaries


def order_payment_summary(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per distinct order id: its attempts by outcome, paid amount and latest outcome.

    ``last_approved`` is the approval of the attempts at the latest processing
    time when they all agree, else null.
    """
    timed = F.col("processed_at").isNotNull()
    code = _approval_code()
    per_order = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("approved")).alias("approved"),
        F.count_if(~F.col("approved")).alias("declined"),
        F.count_if(is_legit_decline()).alias("legit_declines"),
        F.count_if(F.col("fraud_check.is_fraud")).alias("fraud"),
        F.sum(F.when(F.col("approved"), F.col("amount"))).alias("paid_amount"),
        F.max("processed_at").alias("last_processed_at"),
        # Highest and lowest approval code among the rows at the latest time.
        F.max(F.when(timed, F.struct(F.col("processed_at"), code.alias("c")))).alias("hi"),
        F.max(F.when(timed, F.struct(F.col("processed_at"), (-code).alias("c")))).alias("lo"),
    )
    joined = _order_ids(orders).join(per_order, "order_id", "left")
    agree = F.col("hi.c") == -F.col("lo.c")
    return joined.select(
        "order_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("attempts", "approved", "declined", "legit_declines", "fraud")],
        "paid_amount",
        "last_processed_at",
        F.when(agree & (F.col("hi.c") == 2), F.lit(True))
        .when(agree & (F.col("hi.c") == 1), F.lit(False))
        .alias("last_approved"),
    )


def order_payment_summary_at(spark: SparkSession, folder: str) -> DataFrame:
    return order_payment_summary(read_orders(spark, folder), read_payments(spark, folder))


ORDER_PAYMENT_SUMMARY_SQL = """
WITH ids AS (SELECT DISTINCT order_id FROM purchase_orders WHERE order_id IS NOT NULL),
p AS (SELECT * FROM payment_attempts WHERE order_id IN (SELECT order_id FROM ids)),
last AS (SELECT order_id, max(processed_at) AS t FROM p GROUP BY order_id),
agree AS (
  SELECT p.order_id,
         CASE WHEN count(DISTINCT coalesce(CAST(p.approved AS VARCHAR), 'null')) = 1 THEN bool_and(p.approved) END AS last_approved
  FROM p JOIN last ON p.order_id = last.order_id AND p.processed_at = last.t
  GROUP BY p.order_id)
SELECT ids.order_id,
       count(p.order_id) AS attempts,
       count(*) FILTER (WHERE p.approved) AS approved,
       count(*) FILTER (WHERE NOT p.approved) AS declined,
       count(*) FILTER (WHERE p.approved = false AND p.fraud_check.is_fraud = false) AS legit_declines,
       count(*) FILTER (WHERE p.fraud_check.is_fraud) AS fraud,
       sum(p.amount) FILTER (WHERE p.approved) AS paid_amount,
       max(p.processed_at) AS last_processed_at,
       any_value(agree.last_approved) AS last_approved
FROM ids LEFT JOIN p ON ids.order_id = p.order_id
LEFT JOIN agree ON ids.order_id = agree.order_id
GROUP BY ids.order_id
"""


def latest_payment_per_order(payments: DataFrame) -> DataFrame:
    """Each order id's most recent attempt (ties: approved, then declined, then unknown).

    A max over a struct whose first fields are the ordering keys: a map-side
    combined aggregation, not a window, so a hot order id is reduced in every
    task before the shuffle.
    """
    latest = payments.where(F.col("order_id").isNotNull() & F.col("processed_at").isNotNull()).groupBy("order_id").agg(
        F.max(
            F.struct(
                F.col("processed_at"),
                _approval_code().alias("code"),
                F.col("payment_method"),
                F.col("amount"),
                F.col("approved"),
                F.col("fraud_check.is_fraud").alias("is_fraud"),
                F.col("fraud_check.score").alias("score"),
            )
        ).alias("r")
    )
    return latest.select(
        "order_id",
        "r.payment_method",
        "r.amount",
        "r.approved",
        "r.processed_at",
        "r.is_fraud",
        "r.score",
    )


def latest_payment_per_order_at(spark: SparkSession, folder: str) -> DataFrame:
    return latest_payment_per_order(read_payments(spark, folder))


def payment_attempt_numbers(payments: DataFrame, **numbering) -> DataFrame:
    """Number each order's attempts 1..n in processing order (unknown times last).

    Uses the skew-safe numbering operator: a hot order id is split into time
    ranges numbered in parallel.
    """
    rows = payments.where(F.col("order_id").isNotNull()).select(
        "order_id", "payment_method", "amount", "approved", "processed_at"
    )
    numbered = number_rows(rows, "order_id", "processed_at", number_col="attempt_no", count_col="attempts", **numbering)
    return numbered.select("order_id", "payment_method", "amount", "approved", "processed_at", "attempt_no", "attempts")


def payment_attempt_numbers_at(spark: SparkSession, folder: str) -> DataFrame:
    return payment_attempt_numbers(read_payments(spark, folder))


# ------------------------------------------------------------ retry storms


def attempts_per_order_histogram(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """How many distinct orders have 0, 1, 2, ... payment attempts."""
    per_order = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    counted = _order_ids(orders).join(per_order, "order_id", "left").select(
        F.coalesce(F.col("n"), F.lit(0)).alias("attempts")
    )
    return counted.groupBy("attempts").agg(F.count(F.lit(1)).alias("orders")).select(
        F.col("attempts").cast("bigint"), F.col("orders").cast("bigint")
    )


def attempts_per_order_histogram_at(spark: SparkSession, folder: str) -> DataFrame:
    return attempts_per_order_histogram(read_orders(spark, folder), read_payments(spark, folder))


ATTEMPTS_PER_ORDER_HISTOGRAM_SQL = """
WITH ids AS (SELECT DISTINCT order_id FROM purchase_orders WHERE order_id IS NOT NULL),
n AS (SELECT ids.order_id, count(p.order_id) AS attempts
      FROM ids LEFT JOIN payment_attempts p ON ids.order_id = p.order_id GROUP BY ids.order_id)
SELECT attempts, count(*) AS orders FROM n GROUP BY attempts
"""


def heavy_retry_orders(orders: DataFrame, payments: DataFrame, threshold: int = 20) -> DataFrame:
    """Order ids with at least ``threshold`` attempts: likely retry storms or card testing."""
    by_method = payments.where(F.col("order_id").isNotNull()).groupBy("order_id", "payment_method").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("approved")).alias("declined"),
        F.count_if(F.col("fraud_check.is_fraud")).alias("fraud"),
        F.min("processed_at").alias("first_at"),
        F.max("processed_at").alias("last_at"),
    )
    per_order = by_method.groupBy("order_id").agg(
        F.sum("n").alias("attempts"),
        F.sum("declined").alias("declined"),
        F.sum("fraud").alias("fraud"),
        F.count("payment_method").alias("methods"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ).where(F.col("attempts") >= threshold)
    known = _order_ids(orders).withColumn("known_order", F.lit(True))
    return per_order.join(known, "order_id", "left").select(
        "order_id",
        *[F.col(c).cast("bigint").alias(c) for c in ("attempts", "declined", "fraud", "methods")],
        "first_at",
        "last_at",
        F.coalesce(F.col("known_order"), F.lit(False)).alias("known_order"),
    )


def heavy_retry_orders_at(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_retry_orders(read_orders(spark, folder), read_payments(spark, folder))


HEAVY_RETRY_ORDERS_SQL = """
SELECT p.order_id, count(*) AS attempts,
       count(*) FILTER (WHERE NOT p.approved) AS declined,
       count(*) FILTER (WHERE p.fraud_check.is_fraud) AS fraud,
       count(DISTINCT p.payment_method) AS methods,
       min(p.processed_at) AS first_at, max(p.processed_at) AS last_at,
       p.order_id IN (SELECT order_id FROM purchase_orders WHERE order_id IS NOT NULL) AS known_order
FROM payment_attempts p WHERE p.order_id IS NOT NULL
GROUP BY p.order_id HAVING count(*) >= 20
"""


# ------------------------------------------------------- declines and recovery


def unrecovered_declined_orders(orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Orders created in ``year`` with a legitimate decline and no approved attempt, once per order."""
    candidates = orders.where(F.col("order_id").isNotNull() & in_year("created_at", year)).select("order_id").distinct()
    legit = is_legit_decline()
    per_order = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count_if(legit).alias("declines"),
        F.count_if(F.col("approved")).alias("approvals"),
        F.max(F.when(legit, F.col("amount"))).alias("max_declined_amount"),
        F.max(F.when(legit, F.col("processed_at"))).alias("last_declined_at"),
    )
    kept = per_order.where((F.col("declines") > 0) & (F.col("approvals") == 0))
    return candidates.join(kept, "order_id").select(
        "order_id", F.col("declines").cast("bigint"), "max_declined_amount", "last_declined_at"
    )


def unrecovered_declined_orders_at(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return unrecovered_declined_orders(read_orders(spark, folder), read_payments(spark, folder), year)


UNRECOVERED_DECLINED_ORDERS_SQL = """
WITH c AS (SELECT DISTINCT order_id FROM purchase_orders
           WHERE order_id IS NOT NULL AND year(created_at) = 2025),
g AS (SELECT order_id,
             count(*) FILTER (WHERE approved = false AND fraud_check.is_fraud = false) AS declines,
             count(*) FILTER (WHERE approved) AS approvals,
             max(amount) FILTER (WHERE approved = false AND fraud_check.is_fraud = false) AS max_declined_amount,
             max(processed_at) FILTER (WHERE approved = false AND fraud_check.is_fraud = false) AS last_declined_at
      FROM payment_attempts GROUP BY order_id)
SELECT g.order_id, g.declines, g.max_declined_amount, g.last_declined_at
FROM g JOIN c ON g.order_id = c.order_id WHERE g.declines > 0 AND g.approvals = 0
"""


def recovered_declines(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose first legitimate decline was followed by an approved attempt, with the delay."""
    # One row per order and time, so a hot order's attempts are reduced before they meet anything.
    times = payments.where(F.col("order_id").isNotNull() & F.col("processed_at").isNotNull()).groupBy("order_id", "processed_at").agg(
        F.bool_or("approved").alias("approved"), F.bool_or(is_legit_decline()).alias("declined")
    )
    first = times.where("declined").groupBy("order_id").agg(F.min("processed_at").alias("first_decline_at"))
    recovered = (
        times.where("approved").join(first, "order_id")
        .where(F.col("processed_at") > F.col("first_decline_at"))
        .groupBy("order_id", "first_decline_at")
        .agg(F.min("processed_at").alias("recovered_at"))
        .join(_order_ids(orders), "order_id", "left_semi")
    )
    return recovered.select(
        "order_id",
        "first_decline_at",
        "recovered_at",
        (seconds_between("recovered_at", "first_decline_at") / 60.0).alias("minutes_to_recover"),
    )


def recovered_declines_at(spark: SparkSession, folder: str) -> DataFrame:
    return recovered_declines(read_orders(spark, folder), read_payments(spark, folder))


RECOVERED_DECLINES_SQL = """
WITH k AS (SELECT * FROM payment_attempts
           WHERE processed_at IS NOT NULL
             AND order_id IN (SELECT order_id FROM purchase_orders WHERE order_id IS NOT NULL)),
f AS (SELECT order_id, min(processed_at) AS first_decline_at FROM k
      WHERE approved = false AND fraud_check.is_fraud = false GROUP BY order_id),
r AS (SELECT f.order_id, f.first_decline_at, min(k.processed_at) AS recovered_at
      FROM f JOIN k ON k.order_id = f.order_id AND k.approved AND k.processed_at > f.first_decline_at
      GROUP BY f.order_id, f.first_decline_at)
SELECT order_id, first_decline_at, recovered_at,
       (epoch_us(recovered_at) - epoch_us(first_decline_at)) / 60000000.0 AS minutes_to_recover
FROM r
"""


# ------------------------------------------------------------ without partner


def orders_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct order ids with no payment attempt of exactly that id, with their row count."""
    paid_ids = payments.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    per_order = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_rows")
    )
    return per_order.join(paid_ids, "order_id", "left_anti").select("order_id", F.col("order_rows").cast("bigint"))


def orders_without_payment_at(spark: SparkSession, folder: str) -> DataFrame:
    return orders_without_payment(read_orders(spark, folder), read_payments(spark, folder))


ORDERS_WITHOUT_PAYMENT_SQL = """
SELECT order_id, count(*) AS order_rows FROM purchase_orders o
WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payment_attempts p WHERE p.order_id = o.order_id)
GROUP BY order_id
"""


def orphan_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment rows whose order id is null or matches no order, with a hint when only case differs."""
    ids = _order_ids(orders)
    cols = ["order_id", "payment_method", "amount", "approved", "processed_at"]
    unmatched = payments.select(*cols).join(ids, "order_id", "left_anti")
    lowered = ids.select(F.lower("order_id").alias("lower_id")).distinct().withColumn("case_hit", F.lit(True))
    hinted = unmatched.join(lowered, F.lower(unmatched["order_id"]) == lowered["lower_id"], "left")
    return hinted.select(
        *cols,
        F.when(F.col("order_id").isNull(), F.lit("null_id"))
        .when(F.col("case_hit"), F.lit("case_mismatch"))
        .otherwise(F.lit("no_order"))
        .alias("reason"),
    )


def orphan_payments_at(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_payments(read_orders(spark, folder), read_payments(spark, folder))


ORPHAN_PAYMENTS_SQL = """
SELECT p.order_id, p.payment_method, p.amount, p.approved, p.processed_at,
       CASE WHEN p.order_id IS NULL THEN 'null_id'
            WHEN lower(p.order_id) IN (SELECT lower(order_id) FROM purchase_orders WHERE order_id IS NOT NULL)
              THEN 'case_mismatch'
            ELSE 'no_order' END AS reason
FROM payment_attempts p
WHERE p.order_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_id = p.order_id)
"""

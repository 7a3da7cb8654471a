"""What orders cost against what was paid for them, and how much declined revenue is really lost.

Amounts are added as decimals, so the sums do not depend on the order of the rows and
balances of cents come out exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import DEFAULT_YEAR
from paylens.functions.predicates import in_year, is_legit_decline
from paylens.plans.payments import distinct_payments
from paylens.plans.quality import order_current_version
from paylens.sources.tables import read_orders, read_payments

#: Amounts with up to eight decimals and twenty digits before the point are exact.
_MONEY = "decimal(28,8)"


def money(amount: Column) -> Column:
    """A double as an exact decimal; null if it is not a finite amount of money."""
    return amount.try_cast(_MONEY)


def order_settlement(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: amount due, approved charges and their sum, and whether the two agree.

    The order's current version sets what is due; each approved payment message counts once,
    whatever its fraud flag. ``balance`` and ``status`` are null where the amount due is unknown.
    """
    current = order_current_version(orders)
    due = F.round(money(F.col("unit_price") * F.col("quantity")), 2)
    charged = distinct_payments(payments.where(F.col("approved") & F.col("order_id").isNotNull())).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("charges"), F.sum(money(F.col("amount"))).alias("paid")
    )
    joined = current.select("order_id", due.alias("due")).join(charged, "order_id", "left").select(
        "order_id",
        "due",
        F.coalesce("charges", F.lit(0)).alias("charges"),
        F.round(F.coalesce("paid", F.lit(0)), 2).alias("paid"),
    )
    balance = F.col("paid") - F.col("due")
    return joined.select(
        "order_id",
        F.col("due").cast("double"),
        F.col("charges").cast("long"),
        F.col("paid").cast("double"),
        balance.cast("double").alias("balance"),
        F.when(balance == 0, "settled").when(balance < 0, "underpaid").when(balance > 0, "overpaid").alias("status"),
    )


def order_settlement_at(spark: SparkSession, folder: str) -> DataFrame:
    return order_settlement(read_orders(spark, folder), read_payments(spark, folder))


#: Common table expression ``current_orders``: the orders that ``order_current_version`` gives.
CURRENT_ORDERS = """
current_orders AS (
  SELECT * EXCLUDE (version) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC NULLS LAST,
             (product IS NOT NULL)::INT + (unit_price IS NOT NULL)::INT + (quantity IS NOT NULL)::INT
               + (created_at IS NOT NULL)::INT + (state IS NOT NULL)::INT + (customer_id IS NOT NULL)::INT DESC,
             product DESC NULLS LAST, unit_price DESC NULLS LAST, quantity DESC NULLS LAST,
             state DESC NULLS LAST, customer_id DESC NULLS LAST) AS version
    FROM purchase_orders WHERE order_id IS NOT NULL)
  WHERE version = 1)"""

ORDER_SETTLEMENT_SQL = f"""
WITH {CURRENT_ORDERS},
c AS (SELECT order_id, count(*) AS charges, sum(amount::DECIMAL(28, 8)) AS paid
      FROM (SELECT DISTINCT * FROM payment_attempts WHERE approved) GROUP BY order_id),
j AS (SELECT o.order_id, round((unit_price * quantity)::DECIMAL(28, 8), 2) AS due,
             coalesce(charges, 0) AS charges, round(coalesce(paid, 0), 2) AS paid
      FROM current_orders o LEFT JOIN c ON c.order_id = o.order_id)
SELECT order_id, due::DOUBLE AS due, charges, paid::DOUBLE AS paid, (paid - due)::DOUBLE AS balance,
       CASE WHEN paid = due THEN 'settled' WHEN paid < due THEN 'underpaid' WHEN paid > due THEN 'overpaid' END AS status
FROM j
"""


def lost_revenue_bridge(orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per state, from the amounts in the decline report down to what is really lost.

    The report's total; the same with every order and payment delivered once; with only the
    largest declined amount of each order; and without orders that were paid after all.

    Payments are reduced per order before they meet an order row, so the report's pairs are never made:
    an order row contributes the sum over its declines.
    """
    declined = payments.where(F.col("order_id").isNotNull()).select(
        "order_id", "payment_method", money(F.col("amount")).alias("amount"), "approved", "processed_at", "fraud_check"
    )
    legit = is_legit_decline()
    everything = declined.groupBy("order_id").agg(
        F.count_if(legit).alias("declines"),
        F.sum(F.when(legit, F.col("amount"))).alias("reported"),
        F.max(F.when(legit, F.col("amount"))).alias("largest"),
        F.max(F.coalesce("approved", F.lit(False))).alias("paid"),
    ).where("declines > 0")
    once = distinct_payments(payments.where(F.col("order_id").isNotNull() & legit)).groupBy("order_id").agg(
        F.sum(money(F.col("amount"))).alias("once")
    )
    per_order = everything.join(once, "order_id")
    report = orders.where(in_year("created_at", year)).select("order_id", "state").join(per_order, "order_id").groupBy("state").agg(
        F.sum("reported").alias("reported_amount")
    )
    lost = ~F.col("paid")
    current = order_current_version(orders).where(in_year("created_at", year)).select("order_id", "state").join(per_order, "order_id")
    steps = current.groupBy("state").agg(
        F.sum("once").alias("delivered_once_amount"),
        F.sum("largest").alias("per_order_amount"),
        F.sum(F.when(lost, F.col("largest"))).alias("lost_amount"),
        F.count_if(lost).alias("lost_orders"),
    )
    sums = ["reported_amount", "delivered_once_amount", "per_order_amount", "lost_amount"]
    both = report.unionByName(steps, allowMissingColumns=True).groupBy("state").agg(*[F.sum(c).alias(c) for c in (*sums, "lost_orders")])
    return both.select(
        "state", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in sums], F.coalesce("lost_orders", F.lit(0)).cast("long").alias("lost_orders")
    )


def lost_revenue_bridge_at(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return lost_revenue_bridge(read_orders(spark, folder), read_payments(spark, folder), year)


LOST_REVENUE_BRIDGE_SQL = f"""
WITH {CURRENT_ORDERS},
report AS (SELECT o.state, sum(p.amount::DECIMAL(28, 8)) AS amount
           FROM purchase_orders o JOIN payment_attempts p ON o.order_id = p.order_id
           WHERE p.approved = false AND p.fraud_check.is_fraud = false AND year(o.created_at) = 2025 GROUP BY o.state),
pairs AS (SELECT o.order_id, o.state, p.amount::DECIMAL(28, 8) AS amount
          FROM current_orders o JOIN (SELECT DISTINCT * FROM payment_attempts) p ON o.order_id = p.order_id
          WHERE p.approved = false AND p.fraud_check.is_fraud = false AND year(o.created_at) = 2025),
per_order AS (SELECT order_id, state, sum(amount) AS once, max(amount) AS largest,
                     order_id NOT IN (SELECT order_id FROM payment_attempts WHERE approved AND order_id IS NOT NULL) AS lost
              FROM pairs GROUP BY order_id, state),
steps AS (SELECT state, sum(once) AS once, sum(largest) AS largest, sum(largest) FILTER (WHERE lost) AS lost, count(*) FILTER (WHERE lost) AS n
          FROM per_order GROUP BY state)
SELECT coalesce(r.state, s.state) AS state, coalesce(r.amount, 0)::DOUBLE AS reported_amount,
       coalesce(s.once, 0)::DOUBLE AS delivered_once_amount, coalesce(s.largest, 0)::DOUBLE AS per_order_amount,
       coalesce(s.lost, 0)::DOUBLE AS lost_amount, coalesce(s.n, 0) AS lost_orders
FROM report r FULL JOIN steps s ON r.state IS NOT DISTINCT FROM s.state
"""

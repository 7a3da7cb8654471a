"""Payments without a known order, matched to the order that they most likely paid for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.predicates import wall_clock_micros
from paylens.operators.numbering import number_rows
from paylens.plans.payments import distinct_payments
from paylens.plans.quality import order_current_version
from paylens.plans.settlement import CURRENT_ORDERS, money
from paylens.session import saved
from paylens.sources.tables import read_orders, read_payments

DAY = 86_400_000_000  # microseconds
_PAYMENT = ["order_id", "payment_method", "amount", "approved", "processed_at"]
_NEVER = (1 << 63) - 1


def _cents(amount: Column) -> Column:
    return F.round(money(amount), 2)


def orphan_payment_repair(orders: DataFrame, payments: DataFrame, days: int = 3, **numbering) -> DataFrame:
    """Each payment whose order id is null or unknown, with the order it was probably meant for.

    First choice are orders whose id differs only in letter case, then orders worth exactly the
    amount that were created in the ``days`` before the payment. The newest of them is named,
    and ``candidates`` says how many there were. Re-delivered messages count once.

    Many orders can have the same price, so payments never meet all orders of their value. An order
    counts from its creation until ``days`` later, which makes a change of +1 and one of -1: a running
    sum over a value's changes gives the number of candidates. A second sum numbers the creation
    times, and the last one before a payment holds its newest candidate.
    """
    current = saved(
        order_current_version(orders).select(
            "order_id", wall_clock_micros("created_at").alias("t"), _cents(F.col("unit_price") * F.col("quantity")).alias("value")
        ),
        "current-orders",
    )
    orphans = distinct_payments(payments.join(current.select("order_id"), "order_id", "left_anti")).select(*_PAYMENT)
    newest_first = F.struct(F.coalesce(-F.col("t"), F.lit(_NEVER)).alias("age"), F.col("order_id").alias("id"))
    alike = current.groupBy(F.lower("order_id").alias("lower_id")).agg(
        F.count(F.lit(1)).alias("candidates"), F.min(newest_first)["id"].alias("matched_order_id")
    )
    named = saved(orphans.join(alike, F.lower("order_id") == F.col("lower_id"), "left").drop("lower_id"), "orphan-payments")
    by_id = named.where("candidates is not null").withColumn("matched_by", F.lit("id"))

    # Payments without a time or an amount share the null value, which no order has.
    asked = named.where("candidates is null").select(
        F.when(F.col("processed_at").isNotNull(), _cents(F.col("amount"))).alias("value"),
        (2 * wall_clock_micros("processed_at") + 1).alias("at"),
        F.struct(*_PAYMENT).alias("payment"),
    )
    created = current.where("t is not null").join(asked.select("value").distinct(), "value", "left_semi").groupBy("value", "t").agg(
        F.count(F.lit(1)).alias("n"), F.min("order_id").alias("matched_order_id")
    )
    begin, end = (
        F.struct(at.alias("at"), n.alias("change"), F.lit(new).cast("long").alias("new"), order.alias("matched_order_id"))
        for at, n, new, order in (
            (2 * F.col("t"), F.col("n"), 1, F.col("matched_order_id")),
            (2 * (F.col("t") + days * DAY + 1), -F.col("n"), 0, F.lit(None).cast("string")),
        )
    )
    events = saved(created.select("value", F.inline(F.array(begin, end))).unionByName(asked, allowMissingColumns=True), "order-values")
    summed = saved(
        number_rows(events, "value", "at", count_col=None, running_sums={"candidates": "change", "place": "new"}, **numbering),
        "order-values-summed",
    )
    times = summed.where("new = 1").select("value", "place", "matched_order_id")
    found = summed.where("payment is not null and candidates > 0").drop("matched_order_id").join(times, ["value", "place"])
    by_value = found.select("payment.*", "candidates", "matched_order_id", F.lit("value").alias("matched_by"))
    without = summed.where("payment is not null and coalesce(candidates, 0) = 0").select("payment.*", F.lit(0).alias("candidates"))
    matched = by_id.unionByName(by_value).unionByName(without, allowMissingColumns=True)
    return matched.select(*_PAYMENT, "matched_by", F.col("candidates").cast("long"), "matched_order_id")


def orphan_payment_repair_at(spark: SparkSession, folder: str, days: int = 3) -> DataFrame:
    return orphan_payment_repair(read_orders(spark, folder), read_payments(spark, folder), days)


ORPHAN_PAYMENT_REPAIR_SQL = f"""
WITH {CURRENT_ORDERS},
o AS (SELECT order_id, created_at, round((unit_price * quantity)::DECIMAL(28, 8), 2) AS value FROM current_orders),
p AS MATERIALIZED (
  SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM payment_attempts)
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM o)),
by_id AS (SELECT n, 'id' AS matched_by, o.order_id, created_at FROM p JOIN o ON lower(o.order_id) = lower(p.order_id)),
by_value AS (SELECT n, 'value' AS matched_by, o.order_id, created_at
             FROM p JOIN o ON value = round(amount::DECIMAL(28, 8), 2)
                          AND created_at BETWEEN processed_at - INTERVAL 3 DAY AND processed_at
             WHERE n NOT IN (SELECT n FROM by_id)),
m AS (SELECT n, matched_by, count(*) AS candidates, first(order_id ORDER BY created_at DESC NULLS LAST, order_id) AS matched_order_id
      FROM (FROM by_id UNION ALL FROM by_value) GROUP BY n, matched_by)
SELECT p.order_id, payment_method, amount, approved, processed_at, matched_by,
       coalesce(candidates, 0) AS candidates, matched_order_id
FROM p LEFT JOIN m ON m.n = p.n
"""

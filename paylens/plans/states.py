"""Per-state rates: fraud share of declines, method mix and monthly decline rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens import DEFAULT_YEAR
from paylens.functions.predicates import in_year, month_start
from paylens.operators.weighted import order_weights, pair_count, pair_sum, payment_totals
from paylens.sources.tables import read_orders, read_payments


def fraud_share_by_state(orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Among declined pairs of orders created in ``year``: how many were flagged as fraud, per state."""
    flag = F.col("fraud_check.is_fraud")
    p = payment_totals(
        payments.where(F.col("approved") == F.lit(False)),
        (),
        fraud=F.count_if(flag),
        legit=F.count_if(~flag),
        unknown=F.count_if(flag.isNull()),
    )
    o = order_weights(orders.where(in_year("created_at", year)), ["state"])
    g = o.join(p, "order_id").groupBy("state").agg(
        pair_count().alias("declined"), pair_sum("fraud").alias("fraud"), pair_sum("legit").alias("legit"), pair_sum("unknown").alias("unknown")
    )
    known = F.col("fraud") + F.col("legit")
    return g.select(
        "state",
        *[F.col(c).cast("bigint").alias(c) for c in ("declined", "fraud", "legit", "unknown")],
        F.when(known > 0, F.col("fraud") / known).alias("fraud_share"),
    )


def fraud_share_by_state_at(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return fraud_share_by_state(read_orders(spark, folder), read_payments(spark, folder), year)


FRAUD_SHARE_BY_STATE_SQL = """
SELECT o.state, count(*) AS declined,
       count(*) FILTER (WHERE p.fraud_check.is_fraud) AS fraud,
       count(*) FILTER (WHERE NOT p.fraud_check.is_fraud) AS legit,
       count(*) FILTER (WHERE p.fraud_check.is_fraud IS NULL) AS unknown,
       CASE WHEN count(p.fraud_check.is_fraud) > 0
            THEN (count(*) FILTER (WHERE p.fraud_check.is_fraud)) / count(p.fraud_check.is_fraud) END AS fraud_share
FROM purchase_orders o JOIN payment_attempts p ON o.order_id = p.order_id
WHERE p.approved = false AND year(o.created_at) = 2025
GROUP BY o.state
"""


def method_mix_by_state(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Share of each stored payment method among a state's pairs (shares of a state sum to 1)."""
    g = order_weights(orders, ["state"]).join(payment_totals(payments, ["payment_method"]), "order_id").groupBy(
        "state", "payment_method"
    ).agg(pair_count().alias("attempts"))
    # The window runs over the aggregated (state, method) table.
    return g.select(
        "state",
        "payment_method",
        F.col("attempts").cast("bigint"),
        (F.col("attempts") / F.sum("attempts").over(Window.partitionBy("state"))).alias("share"),
    )


def method_mix_by_state_at(spark: SparkSession, folder: str) -> DataFrame:
    return method_mix_by_state(read_orders(spark, folder), read_payments(spark, folder))


METHOD_MIX_BY_STATE_SQL = """
WITH g AS (SELECT o.state, p.payment_method, count(*) AS attempts
           FROM purchase_orders o JOIN payment_attempts p ON o.order_id = p.order_id
           GROUP BY o.state, p.payment_method)
SELECT state, payment_method, attempts, attempts / sum(attempts) OVER (PARTITION BY state) AS share FROM g
"""


def decline_rate_by_state_month(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order state and processing month: pairs, declines and the decline rate among decided attempts."""
    p = payment_totals(
        payments.where(F.col("processed_at").isNotNull()),
        [month_start("processed_at").alias("month")],
        declined=F.count_if(~F.col("approved")),
        decided=F.count("approved"),
    )
    g = order_weights(orders, ["state"]).join(p, "order_id").groupBy("state", "month").agg(
        pair_count().alias("attempts"), pair_sum("declined").alias("declined"), pair_sum("decided").alias("decided")
    )
    return g.select(
        "state",
        "month",
        F.col("attempts").cast("bigint"),
        F.col("declined").cast("bigint"),
        F.when(F.col("decided") > 0, F.col("declined") / F.col("decided")).alias("decline_rate"),
    )


def decline_rate_by_state_month_at(spark: SparkSession, folder: str) -> DataFrame:
    return decline_rate_by_state_month(read_orders(spark, folder), read_payments(spark, folder))


DECLINE_RATE_BY_STATE_MONTH_SQL = """
SELECT o.state, CAST(date_trunc('month', p.processed_at) AS DATE) AS month, count(*) AS attempts,
       count(*) FILTER (WHERE NOT p.approved) AS declined,
       CASE WHEN count(p.approved) > 0 THEN (count(*) FILTER (WHERE NOT p.approved)) / count(p.approved) END AS decline_rate
FROM purchase_orders o JOIN payment_attempts p ON o.order_id = p.order_id
WHERE p.processed_at IS NOT NULL
GROUP BY 1, 2
"""

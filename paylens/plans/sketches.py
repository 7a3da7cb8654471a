"""Bounded-memory estimates: distinct customers, amount quantiles, heavy order ids.

Each runs as one aggregation whose per-group state is a fixed-size sketch
(HyperLogLog++, the Greenwald-Khanna quantile summary, a frequent-items
sketch), merged across tasks, so memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import DEFAULT_YEAR
from paylens.functions.predicates import in_year, is_legit_decline
from paylens.sources.tables import read_orders, read_payments


def approx_distinct_declining_customers(
    orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR, rsd: float = 0.01
) -> DataFrame:
    """Per order state, the estimated number of distinct customers with a legitimate decline in ``year``.

    The set of states is exact (every state with pairs appears); the count is a
    HyperLogLog++ estimate with relative standard deviation ``rsd``.
    """
    declined_ids = payments.where(is_legit_decline() & F.col("order_id").isNotNull()).select("order_id").distinct()
    with_pairs = orders.where(in_year("created_at", year)).join(declined_ids, "order_id", "left_semi")
    return with_pairs.groupBy("state").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_distinct_declining_customers_at(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return approx_distinct_declining_customers(read_orders(spark, folder), read_payments(spark, folder), year)


def approx_declined_amount_quantiles(
    orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of legitimately declined amounts per method.

    Over the decline-report pairs with a known amount; ``pairs`` is exact. The
    quantile summary errs by at most ``pairs / accuracy`` ranks and is merged
    across tasks (map-side partial summaries).
    """
    o = orders.where(in_year("created_at", year)).select("order_id")
    p = payments.where(is_legit_decline() & F.col("amount").isNotNull()).select("order_id", "payment_method", "amount")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return o.join(p, "order_id").groupBy("payment_method").agg(F.count(F.lit(1)).alias("pairs"), q.alias("q")).select(
        "payment_method",
        F.col("pairs").cast("bigint"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_declined_amount_quantiles_at(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return approx_declined_amount_quantiles(read_orders(spark, folder), read_payments(spark, folder), year)


def approx_heavy_orders(
    payments: DataFrame, min_share: float = 0.01, max_items: int = 10_000
) -> DataFrame:
    """Order ids holding at least ``min_share`` of all payment attempts, found with a frequent-items sketch.

    The sketch keeps ``max_items`` counters; its estimates err by a small
    fraction of N (well under ``min_share / 4`` for the default), so ids are
    kept when their estimate reaches three quarters of the threshold: every id
    at the threshold is listed and no id under half of it is. At most
    ``2 / min_share`` ids can hold half the threshold each, so asking the
    sketch for that many candidates loses none.
    """
    top = max(1, int(1 / (min_share / 2)))
    sketch = payments.where(F.col("order_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(order_id, {top}, {max_items})").alias("top"),
    )
    items = sketch.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias("order_id"), F.col("t.count").cast("double").alias("approx_attempts"), "n"
    )
    return items.where(F.col("approx_attempts") >= F.lit(0.75 * min_share) * F.col("n")).select(
        "order_id", "approx_attempts", (F.col("approx_attempts") / F.col("n")).alias("share")
    )


def approx_heavy_orders_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_heavy_orders(read_payments(spark, folder))

"""Lost-revenue breakdowns of the legitimate-decline pairs.

All of these aggregate the same pairs as the decline report (order rows x
payment rows of the same id, repeats multiplying, legitimate declines only,
optionally restricted to orders created in one year). They are computed from
per-order partial aggregates (``paylens.operators.weighted``): each side is
reduced per order id before the join, so the join and the final grouping
shuffle a few rows per order instead of every payment row, and a hot order id
never reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens import DEFAULT_YEAR
from paylens.functions.predicates import in_year, is_legit_decline, month_start
from paylens.operators.weighted import order_weights, pair_count, pair_sum, payment_totals
from paylens.sources.tables import read_orders, read_payments, read_states


def _year_orders(orders: DataFrame, year: int | None) -> DataFrame:
    return orders if year is None else orders.where(in_year("created_at", year))


def legit_pairs_by(
    orders: DataFrame,
    payments: DataFrame,
    order_keys: list,
    payment_keys: list,
    year: int | None = DEFAULT_YEAR,
) -> DataFrame:
    """Per-order partial aggregates of the legitimate-decline pairs, joined.

    One row per (order_id, *order_keys, *payment_keys) with ``order_rows``,
    ``payment_rows`` and ``amount_sum`` (sum of the payments' amounts, null
    when all are null). Aggregate with :func:`pair_count` and
    ``pair_sum("amount_sum")``. ``exact_sum`` is the same sum in decimals, which
    does not depend on the order of adding: rank on that one.
    """
    o = order_weights(_year_orders(orders, year), order_keys)
    p = payment_totals(payments.where(is_legit_decline()), payment_keys, amount_sum=F.sum("amount"), exact_sum=F.sum(F.col("amount").try_cast("decimal(28,6)")))
    return o.join(p, "order_id")


# ---------------------------------------------------------- by state, method


def lost_revenue_by_state_method(orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Pairs, distinct orders and declined amount per (state, payment_method).

    Values as stored; null is its own group. Row count and amount total equal
    the decline report's.
    """
    pairs = legit_pairs_by(orders, payments, ["state"], ["payment_method"], year)
    # (order_id, state, payment_method) is unique after the per-order reduction,
    # so counting rows counts distinct orders.
    return pairs.groupBy("state", "payment_method").agg(
        pair_count().alias("pairs"),
        F.count(F.lit(1)).alias("orders"),
        pair_sum("amount_sum").alias("declined_amount"),
    )


def lost_revenue_by_state_method_at(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return lost_revenue_by_state_method(read_orders(spark, folder), read_payments(spark, folder), year)


_LEGIT_PAIRS_2025 = """
  FROM purchase_orders o JOIN payment_attempts p ON o.order_id = p.order_id
  WHERE p.approved = false AND p.fraud_check.is_fraud = false AND year(o.created_at) = 2025
"""

LOST_REVENUE_BY_STATE_METHOD_SQL = f"""
SELECT o.state, p.payment_method, count(*) AS pairs, count(DISTINCT o.order_id) AS orders,
       sum(p.amount) AS declined_amount
{_LEGIT_PAIRS_2025}
GROUP BY o.state, p.payment_method
"""


def lost_revenue_rollup(orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Subtotals by (state, method) [level 2], by state [level 1] and a grand total [level 0].

    ``level`` tells subtotal rows from null groups. The grand total is always
    present (0 pairs and a null amount when there are no pairs).
    """
    base = legit_pairs_by(orders, payments, ["state"], ["payment_method"], year).groupBy(
        "state", "payment_method"
    ).agg(pair_count().alias("pairs"), pair_sum("amount_sum").alias("declined_amount"))
    level2 = base.select(F.lit(2).alias("level"), "state", "payment_method", "pairs", "declined_amount")
    level1 = base.groupBy("state").agg(
        F.sum("pairs").alias("pairs"), F.sum("declined_amount").alias("declined_amount")
    ).select(F.lit(1).alias("level"), "state", F.lit(None).cast("string").alias("payment_method"), "pairs", "declined_amount")
    level0 = base.agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).alias("pairs"), F.sum("declined_amount").alias("declined_amount")
    ).select(
        F.lit(0).alias("level"),
        F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("payment_method"),
        "pairs",
        "declined_amount",
    )
    out = level2.unionByName(level1).unionByName(level0)
    return out.select(
        F.col("level").cast("int"), "state", "payment_method", F.col("pairs").cast("bigint"), "declined_amount"
    )


def lost_revenue_rollup_at(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return lost_revenue_rollup(read_orders(spark, folder), read_payments(spark, folder), year)


LOST_REVENUE_ROLLUP_SQL = f"""
WITH pairs AS (SELECT o.state, p.payment_method, p.amount {_LEGIT_PAIRS_2025})
SELECT 2 AS level, state, payment_method, count(*) AS pairs, sum(amount) AS declined_amount
FROM pairs GROUP BY state, payment_method
UNION ALL
SELECT 1, state, NULL, count(*), sum(amount) FROM pairs GROUP BY state
UNION ALL
SELECT 0, NULL, NULL, count(*), sum(amount) FROM pairs
"""


def decline_counts_pivot(orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Legitimate-decline pair counts: a row per state, a column per documented method.

    ``other`` counts any other spelling and null methods; counts are 0 when
    there are none.
    """
    pairs = legit_pairs_by(orders, payments, ["state"], ["payment_method"], year)
    weight = F.col("order_rows") * F.col("payment_rows")

    def count_of(method: str):
        return F.coalesce(F.sum(F.when(F.col("payment_method") == method, weight)), F.lit(0))

    documented = F.col("payment_method").isin("PIX", "CARTAO_CREDITO", "BOLETO")
    out = pairs.groupBy("state").agg(
        count_of("PIX").alias("pix"),
        count_of("CARTAO_CREDITO").alias("cartao_credito"),
        count_of("BOLETO").alias("boleto"),
        F.coalesce(F.sum(F.when(~documented | F.col("payment_method").isNull(), weight)), F.lit(0)).alias("other"),
    )
    return out.select(
        "state",
        *[F.col(c).cast("bigint").alias(c) for c in ("pix", "cartao_credito", "boleto", "other")],
        (F.col("pix") + F.col("cartao_credito") + F.col("boleto") + F.col("other")).cast("bigint").alias("total"),
    )


def decline_counts_pivot_at(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return decline_counts_pivot(read_orders(spark, folder), read_payments(spark, folder), year)


DECLINE_COUNTS_PIVOT_SQL = f"""
WITH pairs AS (SELECT o.state, p.payment_method {_LEGIT_PAIRS_2025})
SELECT state,
       count(*) FILTER (WHERE payment_method = 'PIX') AS pix,
       count(*) FILTER (WHERE payment_method = 'CARTAO_CREDITO') AS cartao_credito,
       count(*) FILTER (WHERE payment_method = 'BOLETO') AS boleto,
       count(*) FILTER (WHERE payment_method IS NULL OR payment_method NOT IN ('PIX', 'CARTAO_CREDITO', 'BOLETO')) AS other,
       count(*) AS total
FROM pairs GROUP BY state
"""


def method_rank_within_state(orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Dense rank of payment methods within each state by declined amount, with its share."""
    base = legit_pairs_by(orders, payments, ["state"], ["payment_method"], year).groupBy(
        "state", "payment_method"
    ).agg(
        pair_count().alias("pairs"),
        F.coalesce(pair_sum("amount_sum"), F.lit(0.0)).alias("declined_amount"),
        F.coalesce(pair_sum("exact_sum"), F.lit(0)).alias("exact"),
    )
    # The window runs over the aggregated (state, method) table: a few rows per state.
    by_state = Window.partitionBy("state")
    total = F.sum("declined_amount").over(by_state)
    return base.select(
        "state",
        "payment_method",
        F.col("pairs").cast("bigint"),
        "declined_amount",
        F.dense_rank().over(by_state.orderBy(F.desc("exact"))).cast("int").alias("rank"),
        F.when(total != 0, F.col("declined_amount") / total).alias("share_of_state"),
    )


def method_rank_within_state_at(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return method_rank_within_state(read_orders(spark, folder), read_payments(spark, folder), year)


METHOD_RANK_WITHIN_STATE_SQL = f"""
WITH pairs AS (SELECT o.state, p.payment_method, p.amount {_LEGIT_PAIRS_2025}),
g AS (SELECT state, payment_method, count(*) AS pairs, coalesce(sum(amount), 0) AS declined_amount
      FROM pairs GROUP BY state, payment_method)
SELECT state, payment_method, pairs, declined_amount,
       CAST(dense_rank() OVER (PARTITION BY state ORDER BY declined_amount DESC) AS INTEGER) AS rank,
       CASE WHEN sum(declined_amount) OVER (PARTITION BY state) <> 0
            THEN declined_amount / sum(declined_amount) OVER (PARTITION BY state) END AS share_of_state
FROM g
"""


# -------------------------------------------------------------- other keys


def lost_revenue_by_month(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Monthly trend over all years: pairs, distinct orders and amount per creation month."""
    dated = orders.where(F.col("created_at").isNotNull())
    pairs = legit_pairs_by(dated, payments, [month_start("created_at").alias("month")], [], None)
    return pairs.groupBy("month").agg(
        pair_count().alias("pairs"),
        F.count(F.lit(1)).alias("orders"),
        pair_sum("amount_sum").alias("declined_amount"),
    )


def lost_revenue_by_month_at(spark: SparkSession, folder: str) -> DataFrame:
    return lost_revenue_by_month(read_orders(spark, folder), read_payments(spark, folder))


LOST_REVENUE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, count(*) AS pairs,
       count(DISTINCT o.order_id) AS orders, sum(p.amount) AS declined_amount
FROM purchase_orders o JOIN payment_attempts p ON o.order_id = p.order_id
WHERE p.approved = false AND p.fraud_check.is_fraud = false AND o.created_at IS NOT NULL
GROUP BY 1
"""


def lost_revenue_by_customer(orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per customer of the order row: pairs, distinct orders, declined amount (null customer is a group)."""
    pairs = legit_pairs_by(orders, payments, ["customer_id"], [], year)
    # Two order versions with different customers are separate rows here, and
    # an order id counts once per customer.
    return pairs.groupBy("customer_id").agg(
        pair_count().alias("pairs"),
        F.count(F.lit(1)).alias("orders"),
        pair_sum("amount_sum").alias("total_amount"),
    )


def lost_revenue_by_customer_at(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return lost_revenue_by_customer(read_orders(spark, folder), read_payments(spark, folder), year)


LOST_REVENUE_BY_CUSTOMER_SQL = f"""
SELECT o.customer_id, count(*) AS pairs, count(DISTINCT o.order_id) AS orders, sum(p.amount) AS total_amount
{_LEGIT_PAIRS_2025}
GROUP BY o.customer_id
"""


def lost_revenue_by_region(
    orders: DataFrame, payments: DataFrame, states: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Declined amount by macro region and state name; unmatched or null states form one (null, null) row.

    The state lookup is joined after the pairs are reduced to one row per stored
    state value, so the lookup join handles a few hundred rows at most.
    """
    by_state = legit_pairs_by(orders, payments, ["state"], [], year).groupBy("state").agg(
        pair_count().alias("pairs"), pair_sum("amount_sum").alias("declined_amount")
    )
    lookup = states.select("state_code", "state_name", "macro_region")
    named = by_state.join(lookup, by_state["state"] == lookup["state_code"], "left")
    return named.groupBy("macro_region", "state_name").agg(
        F.sum("pairs").cast("bigint").alias("pairs"), F.sum("declined_amount").alias("declined_amount")
    )


def lost_revenue_by_region_at(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return lost_revenue_by_region(
        read_orders(spark, folder), read_payments(spark, folder), read_states(spark, folder), year
    )


LOST_REVENUE_BY_REGION_SQL = f"""
WITH pairs AS (SELECT o.state, p.amount {_LEGIT_PAIRS_2025})
SELECT s.macro_region, s.state_name, count(*) AS pairs, sum(pairs.amount) AS declined_amount
FROM pairs LEFT JOIN br_states s ON pairs.state = s.state_code
GROUP BY s.macro_region, s.state_name
"""


def top_products_lost_revenue(
    orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR, top: int = 10
) -> DataFrame:
    """The ``top`` products by declined amount (ties: product text ascending, null first)."""
    by_product = legit_pairs_by(orders, payments, ["product"], [], year).groupBy("product").agg(
        F.coalesce(pair_sum("amount_sum"), F.lit(0.0)).alias("declined_amount"),
        F.coalesce(pair_sum("exact_sum"), F.lit(0)).alias("exact"),
        pair_count().alias("pairs"),
    )
    # orderBy + limit plans a per-partition top-k merged in one small step.
    best = by_product.orderBy(F.desc("exact"), F.asc_nulls_first("product")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("exact"), F.asc_nulls_first("product")))
    return best.select(rank.cast("int").alias("rank"), "product", "declined_amount", F.col("pairs").cast("bigint"))


def top_products_lost_revenue_at(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return top_products_lost_revenue(read_orders(spark, folder), read_payments(spark, folder), year)


TOP_PRODUCTS_LOST_REVENUE_SQL = f"""
WITH g AS (SELECT o.product, coalesce(sum(p.amount), 0) AS declined_amount, count(*) AS pairs
           {_LEGIT_PAIRS_2025} GROUP BY o.product)
SELECT CAST(row_number() OVER (ORDER BY declined_amount DESC, product ASC NULLS FIRST) AS INTEGER) AS rank,
       product, declined_amount, pairs
FROM g ORDER BY declined_amount DESC, product ASC NULLS FIRST LIMIT 10
"""


def top_customers_by_declines(orders: DataFrame, payments: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` customers by legitimate-decline pairs over all years (ties: customer_id)."""
    pairs = legit_pairs_by(orders.where(F.col("customer_id").isNotNull()), payments, ["customer_id"], [], None)
    per_customer = pairs.groupBy("customer_id").agg(
        pair_count().alias("declines"), F.count(F.lit(1)).alias("orders")
    )
    best = per_customer.orderBy(F.desc("declines"), F.asc("customer_id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("declines"), F.asc("customer_id")))
    return best.select(
        rank.cast("int").alias("rank"), "customer_id", F.col("declines").cast("bigint"), F.col("orders").cast("bigint")
    )


def top_customers_by_declines_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_customers_by_declines(read_orders(spark, folder), read_payments(spark, folder))


TOP_CUSTOMERS_BY_DECLINES_SQL = """
WITH g AS (
  SELECT o.customer_id, count(*) AS declines, count(DISTINCT o.order_id) AS orders
  FROM purchase_orders o JOIN payment_attempts p ON o.order_id = p.order_id
  WHERE p.approved = false AND p.fraud_check.is_fraud = false AND o.customer_id IS NOT NULL
  GROUP BY o.customer_id)
SELECT CAST(row_number() OVER (ORDER BY declines DESC, customer_id) AS INTEGER) AS rank, customer_id, declines, orders
FROM g ORDER BY declines DESC, customer_id LIMIT 20
"""


def repeat_decliners(orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR, min_months: int = 2) -> DataFrame:
    """Customers with legitimate declines in at least ``min_months`` distinct creation months of ``year``."""
    known = orders.where(F.col("customer_id").isNotNull())
    pairs = legit_pairs_by(known, payments, ["customer_id", month_start("created_at").alias("month")], [], year)
    per_month = pairs.groupBy("customer_id", "month").agg(pair_count().alias("pairs"))
    per_customer = per_month.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("pairs").alias("pairs"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    return per_customer.where(F.col("months") >= min_months).select(
        "customer_id", F.col("months").cast("bigint"), F.col("pairs").cast("bigint"), "first_month", "last_month"
    )


def repeat_decliners_at(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return repeat_decliners(read_orders(spark, folder), read_payments(spark, folder), year)


REPEAT_DECLINERS_SQL = f"""
WITH pairs AS (SELECT o.customer_id, CAST(date_trunc('month', o.created_at) AS DATE) AS month {_LEGIT_PAIRS_2025}
               AND o.customer_id IS NOT NULL)
SELECT customer_id, count(DISTINCT month) AS months, count(*) AS pairs, min(month) AS first_month,
       max(month) AS last_month
FROM pairs GROUP BY customer_id HAVING count(DISTINCT month) >= 2
"""

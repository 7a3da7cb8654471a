"""Data-quality views of the order and payment tables.

Repeated and corrected order deliveries, null profiles, invalid states,
amounts that do not add up and clocks that disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.predicates import seconds_between
from paylens.functions.text import cleaned_state
from paylens.operators.quantiles import exact_quantiles
from paylens.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS
from paylens.sources.tables import read_orders, read_payments, read_states


def conflicting_order_versions(orders: DataFrame) -> DataFrame:
    """Every distinct version of each order id delivered with differing values.

    ``copies`` counts identical input rows of a version, ``versions`` the
    distinct versions of its id (at least 2). Ids whose rows are only exact
    repeats do not appear.
    """
    versions = orders.where(F.col("order_id").isNotNull()).groupBy(*ORDER_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies")
    )
    # One row per version: the per-id count is a small second aggregation.
    per_id = versions.groupBy("order_id").agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") >= 2)
    return versions.join(per_id, "order_id").select(*ORDER_COLUMNS, F.col("copies").cast("bigint"), F.col("versions").cast("bigint"))


def conflicting_order_versions_at(spark: SparkSession, folder: str) -> DataFrame:
    return conflicting_order_versions(read_orders(spark, folder))


CONFLICTING_ORDER_VERSIONS_SQL = """
WITH v AS (SELECT order_id, product, unit_price, quantity, created_at, state, customer_id, count(*) AS copies
           FROM purchase_orders WHERE order_id IS NOT NULL
           GROUP BY order_id, product, unit_price, quantity, created_at, state, customer_id),
n AS (SELECT order_id, count(*) AS versions FROM v GROUP BY order_id HAVING count(*) >= 2)
SELECT v.*, n.versions FROM v JOIN n ON v.order_id = n.order_id
"""


def order_current_version(orders: DataFrame) -> DataFrame:
    """One current row per order id, merging repeats and corrections.

    Exact repeats collapse to one row. Among differing versions the current one
    is the latest delivered correction, judged by creation time (a correction
    re-stamps the order), then by the version holding more known values, then
    by the largest values, so the choice is deterministic. ``versions`` counts
    the distinct versions seen and ``copies`` the input rows merged.

    A max over a struct led by the ordering keys: a map-side combined
    aggregation, so an order id delivered very often costs one row per task.
    """
    known = sum(F.col(c).isNotNull().cast("int") for c in ORDER_COLUMNS[1:])
    keyed = orders.where(F.col("order_id").isNotNull()).select(
        "order_id",
        F.struct(
            F.col("created_at").alias("k1"),
            known.alias("k2"),
            *[F.col(c) for c in ORDER_COLUMNS[1:]],
        ).alias("v"),
    )
    merged = keyed.groupBy("order_id").agg(
        F.max("v").alias("v"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.col("v")).alias("versions"),
    )
    return merged.select(
        "order_id", *[F.col(f"v.{c}").alias(c) for c in ORDER_COLUMNS[1:]], F.col("versions").cast("bigint"), F.col("copies").cast("bigint")
    )


def order_current_version_at(spark: SparkSession, folder: str) -> DataFrame:
    return order_current_version(read_orders(spark, folder))


def null_field_profile(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Null count and share per column of both tables, one aggregation pass per table.

    A null fraud assessment counts as null for both of its members. Empty or
    blank strings are not null.
    """

    def profile(df: DataFrame, table: str, columns: list[tuple[str, F.Column]]) -> DataFrame:
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(c.isNull()).alias(f"n{i}") for i, (_, c) in enumerate(columns)],
        )
        pairs = F.array(
            *[F.struct(F.lit(n).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, (n, _) in enumerate(columns)]
        )
        return agg.select(F.lit(table).alias("table_name"), "rows", F.explode(pairs).alias("p")).select(
            "table_name", "p.column_name", "rows", "p.nulls"
        )

    o = profile(orders, "purchase_orders", [(c, F.col(c)) for c in ORDER_COLUMNS])
    p = profile(
        payments,
        "payment_attempts",
        [(c, F.col(c)) for c in PAYMENT_COLUMNS]
        + [
            ("fraud_check.is_fraud", F.col("fraud_check").getField("is_fraud")),
            ("fraud_check.score", F.col("fraud_check").getField("score")),
        ],
    )
    out = o.unionByName(p)
    return out.select(
        "table_name",
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).otherwise(F.lit(0.0)).alias("null_share"),
    )


def null_field_profile_at(spark: SparkSession, folder: str) -> DataFrame:
    return null_field_profile(read_orders(spark, folder), read_payments(spark, folder))


def _null_rows(table: str, column: str, expr: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {expr} IS NULL) AS nulls, "
        f"CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {expr} IS NULL)) / count(*) ELSE 0.0 END AS null_share "
        f"FROM {table}"
    )


NULL_FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    [_null_rows("purchase_orders", c, c) for c in ORDER_COLUMNS]
    + [_null_rows("payment_attempts", c, c) for c in PAYMENT_COLUMNS]
    + [
        _null_rows("payment_attempts", "fraud_check.is_fraud", "fraud_check.is_fraud"),
        _null_rows("payment_attempts", "fraud_check.score", "fraud_check.score"),
    ]
)


def invalid_state_orders(orders: DataFrame, states: DataFrame) -> DataFrame:
    """Order rows whose state is missing or not a state code, with a cleaned code when recoverable.

    No broadcast hint: the lookup of state codes is small, and Spark broadcasts
    it from its measured size.
    """
    codes = states.select(F.col("state_code")).distinct()
    invalid = orders.select("order_id", "state").join(codes, F.col("state") == F.col("state_code"), "left_anti")
    fixes = states.select(F.col("state_code").alias("fixed")).distinct()
    hinted = invalid.join(fixes, cleaned_state("state") == F.col("fixed"), "left")
    return hinted.select(
        "order_id",
        "state",
        F.col("fixed").alias("cleaned"),
        F.when(F.col("state").isNull(), F.lit("null"))
        .when(F.col("fixed").isNotNull(), F.lit("fixable"))
        .otherwise(F.lit("unknown"))
        .alias("status"),
    )


def invalid_state_orders_at(spark: SparkSession, folder: str) -> DataFrame:
    return invalid_state_orders(read_orders(spark, folder), read_states(spark, folder))


INVALID_STATE_ORDERS_SQL = r"""
WITH o AS (SELECT order_id, state FROM purchase_orders
           WHERE state IS NULL OR state NOT IN (SELECT state_code FROM br_states)),
c AS (SELECT o.*, upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS cand FROM o)
SELECT order_id, state,
       CASE WHEN cand IN (SELECT state_code FROM br_states) THEN cand END AS cleaned,
       CASE WHEN state IS NULL THEN 'null'
            WHEN cand IN (SELECT state_code FROM br_states) THEN 'fixable'
            ELSE 'unknown' END AS status
FROM c
"""


# ------------------------------------------------------------------- pairs


def _pairs(orders: DataFrame, payments: DataFrame, order_cols, payment_cols) -> DataFrame:
    o = orders.where(F.col("order_id").isNotNull()).select("order_id", *order_cols)
    p = payments.where(F.col("order_id").isNotNull()).select("order_id", *payment_cols)
    return o.join(p, "order_id")


def amount_mismatch(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Pairs whose payment amount differs from unit price x quantity (rounded to cents) by more than half a cent.

    Every pair is a row of the result, so the rows are joined as they are and adaptive
    execution splits a hot order over tasks.
    """
    priced = orders.where(F.col("unit_price").isNotNull() & F.col("quantity").isNotNull())
    pairs = _pairs(priced, payments.where(F.col("amount").isNotNull()), ["unit_price", "quantity"], ["amount"])
    return (
        pairs.withColumn("expected", F.round(F.col("unit_price") * F.col("quantity"), 2))
        .withColumn("diff", F.col("amount") - F.col("expected"))
        .where(F.abs(F.col("diff")) > 0.005)
        .select("order_id", "unit_price", "quantity", "expected", "amount", "diff")
    )


def amount_mismatch_at(spark: SparkSession, folder: str) -> DataFrame:
    return amount_mismatch(read_orders(spark, folder), read_payments(spark, folder))


AMOUNT_MISMATCH_SQL = """
WITH j AS (SELECT o.order_id, o.unit_price, o.quantity,
                  round(CAST(o.unit_price * o.quantity AS DECIMAL(38, 12)), 2)::DOUBLE AS expected, p.amount
           FROM purchase_orders o JOIN payment_attempts p ON o.order_id = p.order_id
           WHERE o.unit_price IS NOT NULL AND o.quantity IS NOT NULL AND p.amount IS NOT NULL)
SELECT order_id, unit_price, quantity, expected, amount, amount - expected AS diff
FROM j WHERE abs(amount - expected) > 0.005
"""


def payments_before_order(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Pairs processed before their order was created, with the lead in seconds."""
    pairs = _pairs(orders, payments, ["created_at"], ["processed_at"])
    return pairs.where(F.col("processed_at") < F.col("created_at")).select(
        "order_id", "created_at", "processed_at", seconds_between("created_at", "processed_at").alias("lead_seconds")
    )


def payments_before_order_at(spark: SparkSession, folder: str) -> DataFrame:
    return payments_before_order(read_orders(spark, folder), read_payments(spark, folder))


PAYMENTS_BEFORE_ORDER_SQL = """
SELECT o.order_id, o.created_at, p.processed_at,
       (epoch_us(o.created_at) - epoch_us(p.processed_at)) / 1e6 AS lead_seconds
FROM purchase_orders o JOIN payment_attempts p ON o.order_id = p.order_id
WHERE p.processed_at < o.created_at
"""


def processing_delay_stats(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per payment method: delay from order creation to processing (seconds), exact p50 and p95.

    Every statistic comes from one range-partitioned sort of the delays (the
    exact-quantile operator): count, sum, and the values at the wanted ranks.
    """
    pairs = _pairs(
        orders.where(F.col("created_at").isNotNull()),
        payments.where(F.col("processed_at").isNotNull()),
        ["created_at"],
        ["payment_method", "processed_at"],
    ).select("payment_method", seconds_between("processed_at", "created_at").alias("delay"))
    qs = exact_quantiles(
        pairs, ["payment_method"], "delay", {"min_delay": 0.0, "max_delay": 1.0, "p50_delay": 0.5, "p95_delay": 0.95}
    )
    return qs.select(
        "payment_method",
        F.col("n").alias("pairs"),
        "min_delay",
        "max_delay",
        (F.col("sum") / F.col("n")).alias("avg_delay"),
        "p50_delay",
        "p95_delay",
    )


def processing_delay_stats_at(spark: SparkSession, folder: str) -> DataFrame:
    return processing_delay_stats(read_orders(spark, folder), read_payments(spark, folder))


PROCESSING_DELAY_STATS_SQL = """
WITH d AS (SELECT p.payment_method, (epoch_us(p.processed_at) - epoch_us(o.created_at)) / 1e6 AS delay
           FROM purchase_orders o JOIN payment_attempts p ON o.order_id = p.order_id
           WHERE o.created_at IS NOT NULL AND p.processed_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY payment_method ORDER BY delay) AS rn,
             count(*) OVER (PARTITION BY payment_method) AS n FROM d)
SELECT payment_method, count(*) AS pairs, min(delay) AS min_delay, max(delay) AS max_delay,
       avg(delay) AS avg_delay,
       max(delay) FILTER (WHERE rn = greatest(1, ceil(0.5 * n))) AS p50_delay,
       max(delay) FILTER (WHERE rn = greatest(1, ceil(0.95 * n))) AS p95_delay
FROM r GROUP BY payment_method
"""

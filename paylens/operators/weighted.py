"""Pair aggregates computed from per-order partial aggregates.

Many reports aggregate the order x payment pairs (every order row with every
payment row of the same id, repeats multiplying) by some grouping key. Joining
the raw rows first would shuffle every payment row, and one hot order that
owns a large share of all attempts would land in a single join task.

Instead both sides are first reduced per order id (map-side combined, so a
hot id costs one small row per task), then joined, and the pair measures are
recovered by multiplying: an order id with ``k`` order rows and ``n`` payment
rows of total amount ``s`` contributes ``k * n`` pairs and ``k * s`` amount.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_ROWS = "order_rows"
PAYMENT_ROWS = "payment_rows"


def order_weights(orders: DataFrame, keys: Sequence[str | Column] = (), **extra: Column) -> DataFrame:
    """Order rows per (order_id, *keys): column ``order_rows``.

    Null order ids never pair, so they are removed here.
    """
    return (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id", *keys)
        .agg(F.count(F.lit(1)).alias(ORDER_ROWS), *[v.alias(k) for k, v in extra.items()])
    )


def payment_totals(payments: DataFrame, keys: Sequence[str | Column] = (), **measures: Column) -> DataFrame:
    """Payment rows per (order_id, *keys): ``payment_rows`` plus ``measures``.

    Each measure must be additive (a sum or a count) so that it can be scaled
    by the number of order rows after the join.
    """
    return (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id", *keys)
        .agg(F.count(F.lit(1)).alias(PAYMENT_ROWS), *[v.alias(k) for k, v in measures.items()])
    )


def pair_sum(column: str) -> Column:
    """Sum over pairs of a per-order payment measure (nulls ignored)."""
    return F.sum(F.col(ORDER_ROWS) * F.col(column))


def pair_count() -> Column:
    """Number of pairs."""
    return F.sum(F.col(ORDER_ROWS) * F.col(PAYMENT_ROWS))

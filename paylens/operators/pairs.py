"""Order-payment pairing and the report's row operators.

The report is a chain of small lazy functions, each usable on its own with
``DataFrame.transform``::

    attach_payments(orders, payments)      # inner equi-join on order_id
      .transform(legitimate_declines)      # approved = false, is_fraud = false
      .transform(without_flags)            # drop the two flags
      .transform(created_in(year))         # calendar year of the order
      .transform(in_report_order)          # state, method, creation time

Catalyst moves both filters below the join and into the Parquet scans, and
prunes every column the report does not return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.predicates import in_year, is_legit_decline

JOINED_COLUMNS = [
    "order_id",
    "state",
    "payment_method",
    "amount",
    "created_at",
    "approved",
    "is_fraud",
]


def attach_payments(orders: DataFrame, payments: DataFrame, extra_payment_columns: tuple[str, ...] = ()) -> DataFrame:
    """Pair every order row with every payment row of exactly the same order_id.

    Inner join: repeated rows on either side multiply, null and unmatched ids
    drop out. The fraud flag is lifted out of its struct (a null struct gives a
    null flag). The order side's copy of the key is kept. ``extra_payment_columns``
    are carried after the seven joined columns.

    No broadcast hint: both inputs grow with the data, so Spark chooses between
    broadcast-hash and sort-merge from statistics, and adaptive execution splits
    a hot order id (one order can own a large share of the attempts) across
    tasks.
    """
    o = orders.select("order_id", "state", "created_at")
    p = payments.select(
        "order_id",
        "payment_method",
        "amount",
        "approved",
        F.col("fraud_check.is_fraud").alias("is_fraud"),
        *extra_payment_columns,
    )
    return o.join(p, "order_id", "inner").select(*JOINED_COLUMNS, *extra_payment_columns)


def legitimate_declines(joined: DataFrame) -> DataFrame:
    """Keep rows whose payment was declined and assessed as not fraud.

    Unknown is not false: a null approval or null fraud flag drops the row.
    """
    return joined.where(is_legit_decline("approved", "is_fraud"))


def without_flags(joined: DataFrame) -> DataFrame:
    """Drop the approval and fraud flags, keeping the order of the rest."""
    return joined.drop("approved", "is_fraud")


def created_in(year: int, column: str = "created_at") -> Callable[[DataFrame], DataFrame]:
    """Filter factory: rows whose ``column`` lies in calendar ``year``."""

    def _filter(df: DataFrame) -> DataFrame:
        return df.where(in_year(column, year))

    return _filter


def created_in_year(df: DataFrame, year: int, column: str = "created_at") -> DataFrame:
    return df.where(in_year(column, year))


REPORT_ORDER = ["state", "payment_method", "created_at"]


def in_report_order(
    df: DataFrame, tie_breakers: tuple[str, ...] = ("order_id", "amount", "processed_at")
) -> DataFrame:
    """Global ascending sort by state, payment method and creation time.

    Nulls first, strings by binary comparison. Extra tie-breaker columns that
    are present let the range partitioner split a large group of equal keys
    (one hot order) over several tasks.
    """
    keys = [F.asc_nulls_first(c) for c in REPORT_ORDER]
    keys += [F.asc_nulls_first(c) for c in tie_breakers if c in df.columns]
    # Every key is a value of the row, so a task that runs again after a lost
    # executor sends each row to the same place.
    return df.orderBy(*keys)

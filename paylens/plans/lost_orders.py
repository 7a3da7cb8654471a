"""The list of declined, unpaid orders, kept current as payment files arrive.

An order joins the list with the file that brings its first legitimate decline, unless an
approved payment came no later, and is cleared by the file with its first approved payment.
What is kept per order are the arrival times of those two files and the largest declined
amount. They only ever take a smaller time or a larger amount, so files taken in together,
one by one or once more give the same list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.predicates import is_legit_decline
from paylens.session import scratch_path
from paylens.sinks import latest_version, next_version, write_report
from paylens.sources.tables import read_table

STATE = "order_id string, declined_in timestamp_ntz, approved_in timestamp_ntz, declined_amount double, last_file timestamp_ntz"


def _stored(spark: SparkSession, store: str) -> DataFrame:
    path = latest_version(spark, store)
    return spark.read.schema(STATE).parquet(path) if path else spark.createDataFrame([], STATE)


def refresh_lost_orders(arrivals: DataFrame, store: str) -> None:
    """Take in the files of ``arrivals`` that came after those taken in before, and write a new version at ``store``.

    ``arrivals`` are payment messages with ``arrived_at``, equal for the messages of one
    file. A run that fails leaves the last list readable, and the next one makes up for it.
    """
    before = _stored(arrivals.sparkSession, store)
    last = before.agg(F.max("last_file")).first()[0]
    legit, known = is_legit_decline(), F.col("order_id").isNotNull()
    fresh = arrivals.where(known & (F.col("approved") | legit))
    if last is not None:
        fresh = fresh.where(F.col("arrived_at") > F.lit(last.isoformat()).cast("timestamp_ntz"))
    news = fresh.select(
        "order_id",
        F.when(legit, F.col("arrived_at")).alias("declined_in"),
        F.when(F.col("approved"), F.col("arrived_at")).alias("approved_in"),
        F.when(legit, F.col("amount")).alias("declined_amount"),
        F.col("arrived_at").alias("last_file"),
    )
    merged = before.unionByName(news).groupBy("order_id").agg(
        F.min("declined_in").alias("declined_in"),
        F.min("approved_in").alias("approved_in"),
        F.max("declined_amount").alias("declined_amount"),
        F.max("last_file").alias("last_file"),
    )
    write_report(merged, next_version(arrivals.sparkSession, store))


def lost_orders(spark: SparkSession, store: str) -> DataFrame:
    """``order_id, listed_at, cleared_at, declined_amount`` of every order that was declined and unpaid after some file."""
    unpaid = F.col("approved_in").isNull() | (F.col("declined_in") < F.col("approved_in"))
    return _stored(spark, store).where(F.col("declined_in").isNotNull() & unpaid).select(
        "order_id", F.col("declined_in").alias("listed_at"), F.col("approved_in").alias("cleared_at"), "declined_amount"
    )


def lost_orders_at(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    store = store or scratch_path(spark, "lost-orders")
    refresh_lost_orders(read_table(spark, folder, "payment_arrivals"), store)
    return lost_orders(spark, store)


LOST_ORDERS_SQL = """
WITH o AS (SELECT order_id,
                  min(arrived_at) FILTER (WHERE approved = false AND fraud_check.is_fraud = false) AS listed_at,
                  min(arrived_at) FILTER (WHERE approved) AS cleared_at,
                  max(amount) FILTER (WHERE approved = false AND fraud_check.is_fraud = false) AS declined_amount
           FROM payment_arrivals WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, listed_at, cleared_at, declined_amount FROM o
WHERE listed_at IS NOT NULL AND (cleared_at IS NULL OR listed_at < cleared_at)
"""

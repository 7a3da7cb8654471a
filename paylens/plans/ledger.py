"""The payment ledger: landing files turned into one row per payment, with its order's current state.

The job sets malformed lines aside, converts processing times to one wall clock and
counts re-delivered messages instead of repeating them. A rerun on the same files gives the
same ledger, in whatever order files and lines come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.plans.jobs import JobSettings, read_sources, sorted_out, valid_payments
from paylens.plans.quality import order_current_version
from paylens.schemas import ORDER_COLUMNS
from paylens.sinks import next_version, write_report

PAYMENT_KEY = ["order_id", "payment_method", "amount", "approved", "processed_at", "is_fraud", "score"]


def payment_ledger(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each distinct payment with its number of copies and its order's current state, creation time and customer.

    ``known_order`` tells whether an order has exactly that id; payments without one stay.
    """
    once = payments.withColumns({"is_fraud": F.col("fraud_check.is_fraud"), "score": F.col("fraud_check.score")}).groupBy(*PAYMENT_KEY).agg(
        F.count(F.lit(1)).alias("copies")
    )
    current = order_current_version(orders).select("order_id", "state", "created_at", "customer_id", F.lit(True).alias("known"))
    return once.join(current, "order_id", "left").select(
        *PAYMENT_KEY, "copies", F.coalesce("known", F.lit(False)).alias("known_order"), "state", "created_at", "customer_id"
    )


def run_payment_ledger_job(spark: SparkSession, settings: JobSettings, zone: str = "America/Sao_Paulo") -> None:
    """Write the ledger of the landing files to ``output_path`` and malformed lines to ``quarantine_path``.

    Processing times with an offset are converted to the wall clock of ``zone``; those without
    are taken to be on it already. The session's own zone does not matter.
    """
    if not settings.quarantine_path:
        raise ValueError("the ledger job needs settings.quarantine_path")
    order_lines, payment_lines = read_sources(spark, settings, zone)
    try:
        orders, order_bad, quarantine = sorted_out(order_lines, payment_lines, settings.csv_header)
        quarantine.write.mode("overwrite").parquet(settings.quarantine_path)
        good = orders.where((F.col("role") == "data") & ~order_bad).select(*ORDER_COLUMNS)
        path = next_version(spark, settings.output_path) if settings.versions else settings.output_path
        write_report(payment_ledger(good, valid_payments(payment_lines)), path)
    finally:
        order_lines.unpersist()
        payment_lines.unpersist()

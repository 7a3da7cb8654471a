"""The decline report and its per-state totals, kept current as payments stream in.

Each arriving payment is joined to the static orders table (re-evaluated per
micro-batch against the current orders) and filtered exactly as in the batch
report. Late payments are kept: there is no watermark, nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylens import DEFAULT_YEAR
from paylens.functions.predicates import in_year, is_legit_decline
from paylens.operators.weighted import order_weights, pair_count, pair_sum, payment_totals
from paylens.schemas import REPORT_COLUMNS


def decline_rows(payment_stream: DataFrame, orders: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Streaming legitimate-decline pairs for orders created in ``year`` (the report's five columns)."""
    declines = payment_stream.where(is_legit_decline() & F.col("order_id").isNotNull()).select(
        "order_id", "payment_method", "amount"
    )
    o = orders.where(in_year("created_at", year) & F.col("order_id").isNotNull()).select("order_id", "state", "created_at")
    return declines.join(o, "order_id").select(*REPORT_COLUMNS)


def start_decline_report_stream(
    payment_stream: DataFrame,
    orders: DataFrame,
    output_path: str,
    checkpoint_path: str,
    year: int = DEFAULT_YEAR,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append report rows of every micro-batch to a Parquet table at ``output_path``.

    Each micro-batch is handled as a batch job: its legitimate declines are
    cached, so Spark knows their size and picks the join with the
    (year-filtered) orders by it. The
    batch's rows replace the folder ``batch_id=<n>``, so a batch replayed after
    a restart from ``checkpoint_path`` rewrites the same rows: none lost, none
    written twice.
    """
    o = orders.where(in_year("created_at", year) & F.col("order_id").isNotNull()).select("order_id", "state", "created_at")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        declines = batch.where(is_legit_decline() & F.col("order_id").isNotNull()).select(
            "order_id", "payment_method", "amount"
        ).persist()
        try:
            declines.count()  # fills the cache
            rows = declines.join(o, "order_id").select(*REPORT_COLUMNS)
            rows.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")
        finally:
            declines.unpersist()

    writer = payment_stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)
    return writer.start()


def start_totals_by_state_stream(
    payment_stream: DataFrame,
    orders: DataFrame,
    output_path: str,
    checkpoint_path: str,
    year: int = DEFAULT_YEAR,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep legitimate-decline totals per order state, for :func:`read_totals_by_state`.

    Every micro-batch adds its own totals in the folder ``batch_id=<n>``; a batch
    replayed after a restart replaces its folder, so nothing is counted twice and
    earlier totals stay readable meanwhile. Payments are reduced per order before
    the join, so an order with very many attempts costs one row.
    """
    o = order_weights(orders.where(in_year("created_at", year)), ["state"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        declines = payment_totals(batch.where(is_legit_decline()), declined_amount=F.sum("amount"))
        totals = declines.join(o, "order_id").groupBy("state").agg(
            pair_count().alias("pairs"), pair_sum("declined_amount").alias("declined_amount")
        )
        totals.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    return (
        payment_stream.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
        .trigger(availableNow=available_now)
        .start()
    )


def read_totals_by_state(spark: SparkSession, output_path: str) -> DataFrame:
    """``state, pairs, declined_amount``, summed over all micro-batches written so far."""
    batches = spark.read.schema("state string, pairs bigint, declined_amount double").parquet(output_path)
    return batches.groupBy("state").agg(F.sum("pairs").alias("pairs"), F.sum("declined_amount").alias("declined_amount"))

"""Drop re-delivered payment messages from the payment stream.

Two messages are copies when all six columns are equal (both fraud members
and a null assessment included, nulls equal to nulls). The first copy passes,
later copies are dropped however late they come.

Without a bound on how late a copy can arrive, the deduplication state keeps
one key per distinct message; use the RocksDB state store provider so that
state lives on disk and scales with the cluster. When copies are known to
arrive within ``max_delay`` of the original's processing time, pass it: state
is then evicted behind a watermark -- but messages arriving later than that
are dropped as late data, so only use it when that bound truly holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paylens.schemas import PAYMENT_COLUMNS
from paylens.streaming.sources import wall_clock_instant


def distinct_payment_stream(payment_stream: DataFrame, max_delay: str | None = None) -> DataFrame:
    """The stream with every distinct payment row once (first copy kept)."""
    if max_delay is None:
        return payment_stream.dropDuplicates(PAYMENT_COLUMNS)
    timed = payment_stream.withColumn("__event_time", wall_clock_instant("processed_at")).withWatermark(
        "__event_time", max_delay
    )
    return timed.dropDuplicatesWithinWatermark(PAYMENT_COLUMNS).drop("__event_time")


def start_dedup_stream(
    payment_stream: DataFrame,
    output_path: str,
    checkpoint_path: str,
    *,
    max_delay: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each distinct payment row once to a Parquet table; state and progress live in the checkpoint."""
    return (
        distinct_payment_stream(payment_stream, max_delay)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=available_now)
        .start(output_path)
    )

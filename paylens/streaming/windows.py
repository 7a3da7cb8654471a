"""Hourly tumbling windows of payment attempts by processing time.

A watermark of ``max_delay`` behind the latest processing time seen closes
windows: a window is emitted once, when the watermark passes its end, and
rows that arrive after their window closed are dropped as late. This trades
completeness for bounded state and final (never updated) window rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylens.functions.predicates import is_legit_decline
from paylens.streaming.sources import instant_wall_clock, wall_clock_instant


def hourly_decline_windows(payment_stream: DataFrame, max_delay: str = "2 hours", size: str = "1 hour") -> DataFrame:
    """Per closed window: attempts, declines, legitimate declines and declined amount."""
    timed = payment_stream.where(F.col("processed_at").isNotNull()).withColumn(
        "event_time", wall_clock_instant("processed_at")
    )
    windows = timed.withWatermark("event_time", max_delay).groupBy(F.window("event_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("approved")).alias("declined"),
        F.count_if(is_legit_decline()).alias("legit_declines"),
        F.sum(F.when(~F.col("approved"), F.col("amount"))).alias("declined_amount"),
    )
    return windows.select(
        instant_wall_clock("w.start").alias("window_start"),
        instant_wall_clock("w.end").alias("window_end"),
        "attempts",
        "declined",
        "legit_declines",
        "declined_amount",
    )


def with_late_attempts(windows: DataFrame, payments: DataFrame) -> DataFrame:
    """Closed windows with ``late``: how many of ``payments`` came after their window had closed.

    ``payments`` are all messages that the stream has taken in, so this tells whether the delay
    that the windows wait for fits the way files really arrive.
    """
    hour = F.window(wall_clock_instant("processed_at"), "1 hour")
    total = payments.where(F.col("processed_at").isNotNull()).groupBy(instant_wall_clock(hour["start"]).alias("window_start")).agg(
        F.count(F.lit(1)).alias("all")
    )
    return windows.join(total, "window_start").select(*windows.columns, (F.col("all") - F.col("attempts")).alias("late"))


def start_hourly_windows_stream(
    payment_stream: DataFrame,
    output_path: str,
    checkpoint_path: str,
    *,
    max_delay: str = "2 hours",
    available_now: bool = True,
    state_partitions: int = 8,
) -> StreamingQuery:
    """Append each closed hourly window to a Parquet table.

    Attempts are summed up per hour before they are shuffled, so the state is one row per open
    window at any volume. It is kept in at most ``state_partitions`` partitions: every micro-batch
    writes a file for each, and every restart reads those files again. A stream goes on with
    the number that its checkpoint was begun with.
    """
    conf = payment_stream.sparkSession.conf
    partitions = conf.get("spark.sql.shuffle.partitions")
    writer = (
        hourly_decline_windows(payment_stream, max_delay)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=available_now)
    )
    # A stream takes its settings over when it starts and has no option of its own for this one.
    conf.set("spark.sql.shuffle.partitions", str(min(int(partitions), state_partitions)))
    try:
        return writer.start(output_path)
    finally:
        conf.set("spark.sql.shuffle.partitions", partitions)

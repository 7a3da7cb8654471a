"""Ingest landing payment JSON files as they arrive, exactly once.

The file source records in the checkpoint which files it has taken, so each
landing file is read once, also across restarts. Every micro-batch is parsed
like the batch job parses (``paylens.sources.landing``): valid lines become
typed payment rows, malformed lines go to a quarantine table. Both tables are
written per micro-batch into a folder named after the batch id, replacing that
folder; a batch replayed after a crash rewrites the same folder, so no row is
written twice.

Every micro-batch costs a second or more before it reads a line. Landing files are
small and many, so bound a batch by bytes rather than by files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylens.schemas import PAYMENT_COLUMNS, PAYMENTS_SCHEMA
from paylens.sources.landing import LINE_COLUMNS, PAYMENTS_KIND, number_file_lines, payment_line_records, text_rows


def landing_line_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Lines of landing files arriving in ``folder``, to be numbered in each micro-batch.

    A micro-batch takes all files that wait, or as many as one of the limits allows (Spark accepts only one).
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return text_rows(reader, folder)


def start_payment_ingest(
    spark: SparkSession,
    landing_folder: str,
    payments_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    *,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream landing files into a typed payments table and a quarantine table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records = payment_line_records(number_file_lines(batch)).persist()
        try:
            good = records.where((F.col("role") == "data") & F.col("problem").isNull()).select(
                "source_file", "line_no", *PAYMENT_COLUMNS
            )
            bad = records.where(F.col("problem").isNotNull()).select(
                *LINE_COLUMNS, F.lit(PAYMENTS_KIND).alias("kind"), F.col("problem").alias("reason")
            )
            good.write.mode("overwrite").parquet(f"{payments_path}/batch_id={batch_id}")
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        finally:
            records.unpersist()

    return (
        landing_line_stream(spark, landing_folder, max_files_per_trigger, max_bytes_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
        .trigger(availableNow=available_now)
        .start()
    )


INGESTED_SCHEMA = "source_file string, line_no bigint, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in PAYMENTS_SCHEMA.fields
)


def read_ingested_payments(spark: SparkSession, payments_path: str) -> DataFrame:
    """The typed payments table written by :func:`start_payment_ingest`."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(payments_path).select(
        "source_file", "line_no", *PAYMENT_COLUMNS
    )

"""Streaming readers and time helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.predicates import wall_clock_micros
from paylens.schemas import PAYMENTS_SCHEMA

def _epoch_ntz():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def read_payment_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Payment attempts arriving as Parquet files in ``folder``, with the declared schema.

    Files are taken oldest first; each file is read once.
    """
    reader = spark.readStream.schema(PAYMENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def wall_clock_instant(ntz: Column | str) -> Column:
    """A wall-clock TIMESTAMP_NTZ as the TIMESTAMP instant with the same UTC reading.

    Event-time watermarks need TIMESTAMP; this conversion does not depend on
    the session time zone.
    """
    c = F.col(ntz) if isinstance(ntz, str) else ntz
    return F.timestamp_micros(wall_clock_micros(c))


def instant_wall_clock(ts: Column | str) -> Column:
    """Inverse of :func:`wall_clock_instant`."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch_ntz())

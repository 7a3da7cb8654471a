"""Readers for the stored Parquet tables.

Each table lives in ``<folder>/<name>.parquet``. The readers only bind the
relation; column pruning and filter pushdown happen when a query selects and
filters, so nothing is read until an action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Bind ``<folder>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def read_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase orders: one row per delivered order record (repeats included)."""
    return read_table(spark, folder, "purchase_orders").select(*ORDER_COLUMNS)


def read_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment attempts: one row per received payment message."""
    return read_table(spark, folder, "payment_attempts").select(*PAYMENT_COLUMNS)


def read_states(spark: SparkSession, folder: str) -> DataFrame:
    """The 27 Brazilian state codes with their names and macro regions."""
    return read_table(spark, folder, "br_states").select(
        "state_code", "state_name", "macro_region"
    )

"""Parquet writers for reports.

``write_report`` replaces the target folder. With ``partition_by`` the table is
split into one folder per value (readers prune partitions by filtering on the
column); the write always overwrites statically, so stale partitions of an
earlier run are removed too, whatever the session's default mode is.

An overwrite deletes the old table before the new one is complete. Where readers must
always find a whole table, write each run's output to ``next_version`` of a folder and read
``latest_version``: a version counts from the moment Spark marks its write as finished, so a
write that fails half-way changes nothing for readers. Earlier versions stay until
the folder's owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Report columns under the field names of the source files.
SOURCE_NAMES = {
    "order_id": "id_pedido",
    "state": "uf",
    "payment_method": "forma_pagamento",
    "amount": "valor_pagamento",
    "created_at": "data_criacao",
}


def with_source_names(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(SOURCE_NAMES.get(c, c)) for c in df.columns])


def write_report(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    source_names: bool = False,
    sort_within: Sequence[str] = (),
    compression: str = "snappy",
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what is there.

    ``sort_within`` sorts the rows of every written file by the partition
    columns and then these columns.
    """
    out = df
    if sort_within:
        # A global sort range-partitions on the whole key, so a large partition
        # value is split over several tasks, each writing sorted files.
        out = out.orderBy(*[F.asc_nulls_first(c) for c in (*partition_by, *sort_within)])
    if source_names:
        out = with_source_names(out)
        partition_by = [SOURCE_NAMES.get(c, c) for c in partition_by]
    # Static overwrite replaces the whole folder, stale partitions included,
    # whatever the session's default is.
    writer = out.write.mode("overwrite").option("compression", compression).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _versions(spark: SparkSession, path: str, inside: str = "") -> list[str]:
    """Names of the version folders at ``path`` that hold ``inside``, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/version-*{inside}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    paths = (f.getPath() for f in found or [])
    return sorted((p.getParent() if inside else p).getName() for p in paths)


def next_version(spark: SparkSession, path: str) -> str:
    """A new folder name under ``path`` that sorts after all versions so far, finished or not."""
    last = max((int(name.split("-")[1]) for name in _versions(spark, path)), default=0)
    return f"{path}/version-{last + 1:010d}-{uuid.uuid4().hex}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest version under ``path`` that was written to the end; None before the first."""
    done = _versions(spark, path, "/_SUCCESS")
    return f"{path}/{done[-1]}" if done else None

"""Contiguous row positions of an already sorted DataFrame, without a global window.

``row_number() OVER (ORDER BY ...)`` moves every row into one task. Here each
row gets ``monotonically_increasing_id`` (consecutive within a partition, in
the partition's order); a table of one row per partition holds its row count
and first id; running sums over that small table give each partition's
offset. Both uses read the same sorted exchange, which Spark reuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_positions(sorted_df: DataFrame, column: str = "position") -> DataFrame:
    """Add ``column`` = 1, 2, ... following the DataFrame's row order."""
    tagged = sorted_df.withColumn("__pid", F.spark_partition_id()).withColumn("__id", F.monotonically_increasing_id())
    parts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__rows"), F.min("__id").alias("__first"))
    offsets = parts.select(
        F.col("__pid").alias("__p"),
        "__first",
        (F.sum("__rows").over(Window.orderBy("__pid")) - F.col("__rows")).alias("__before"),
    )
    joined = tagged.join(F.broadcast(offsets), tagged["__pid"] == offsets["__p"])
    # The offsets table has one row per partition: a bounded broadcast.
    return joined.withColumn(column, (F.col("__before") + F.col("__id") - F.col("__first") + 1).cast("bigint")).drop(
        "__pid", "__id", "__p", "__first", "__before"
    )

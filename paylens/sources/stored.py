"""Orders and payments stored so that they join on the order id without a shuffle.

Both tables are cut into the same buckets by order id, so repeated reports read matching
buckets side by side. An order with more rows than an average bucket would make its bucket
the slowest task of every report; such orders, and rows without an id, lie in tables of their own, which join
in the usual way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import DEFAULT_YEAR
from paylens.operators.numbering import large_keys
from paylens.operators.pairs import in_report_order
from paylens.plans.report import decline_report_rows
from paylens.schemas import REPORT_COLUMNS


def store_by_order(orders: DataFrame, payments: DataFrame, name: str, buckets: int) -> None:
    """Save both tables in the session's catalog under names that begin with ``name``.

    Choose ``buckets`` so that a bucket of payments fits a task; the names must be new.
    """
    large = {k for df in (orders, payments) for k in large_keys(df, "order_id", parts=buckets) if k is not None}
    apart = F.col("order_id").isNull() | F.col("order_id").isin(*large)
    for kind, table in (("orders", orders), ("payments", payments)):
        # Dealt like the buckets, so that each one is written by one task.
        dealt = table.where(~apart).repartition(buckets, "order_id")
        dealt.write.bucketBy(buckets, "order_id").sortBy("order_id").saveAsTable(f"{name}_{kind}")
        table.where(apart).write.saveAsTable(f"{name}_{kind}_apart")


def decline_report_stored(spark: SparkSession, name: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The legitimate-decline report over tables saved by :func:`store_by_order`."""
    pairs = [decline_report_rows(spark.table(f"{name}_orders{part}"), spark.table(f"{name}_payments{part}"), year) for part in ("", "_apart")]
    return pairs[0].unionByName(pairs[1]).transform(in_report_order).select(*REPORT_COLUMNS)

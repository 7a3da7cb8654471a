"""Connected components of a graph given as an edge table.

Alternates two steps until nothing changes: every node hands its larger
neighbours to the smallest node it knows, then its smaller ones. The edges end
up as stars around each component's smallest node, after a number of rounds
that grows with the logarithm of the graph. A node with very many edges is
never gathered into one row: its smallest neighbour is a map-side combined
minimum, joined back to the edges from a stored table, so adaptive execution can
split that node's edges over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import saved


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, root`` for every node with an edge; ``root`` is its component's smallest node.

    Null ends and edges from a node to itself are ignored; an empty table gives
    an empty result. Repeated edges change nothing.
    """
    e = saved(
        edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
        .distinct(),
        "component-edges",
    )
    before, now = None, _fingerprint(e)
    while now[0] and now != before:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = saved(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")), "component-minima")
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        e = saved(small.unionByName(least.withColumnRenamed("low", "v")).distinct(), "component-edges")
        before, now = now, _fingerprint(e)
    return e.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        e.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )

"""Exact per-group quantiles without gathering a group in one task.

Spark's exact ``percentile`` / ``percentile_disc`` keep every distinct value of
a group in one task's memory, so one large group (a payment method with a
third of all rows) does not fit. Here the q-quantile -- the smallest value v
of the group such that at least a fraction q of the group's values are <= v,
i.e. the value at rank ceil(q * n) -- is found by position instead:

1. range-partition the (group, value) pairs and sort within partitions; a
   large group is spread over many partitions, each holding one contiguous
   slice of the sorted order;
2. tag every row with ``monotonically_increasing_id`` (consecutive within a
   partition) and count rows per (group, partition): a table of at most
   partitions + groups rows;
3. running sums over that small table give, for every wanted rank, the
   partition and the id of the row holding it;
4. join those few ids back to the tagged rows.

Values that repeat a lot can be counted first. Each row then stands for several
equal values, so positions are running sums of the counts within a slice.

The tagged rows are checkpointed to the shared checkpoint folder, so the data
is shuffled and sorted once and steps 2 and 4 see the same ids. Ties hold
equal values, so which tied row sits at a position does not change the answer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.session import checkpoint_root, scratch_path


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    *,
    weight: str | None = None,
    partitions: int | None = None,
    count_col: str = "n",
    sum_col: str = "sum",
) -> DataFrame:
    """One row per group: ``count_col`` and ``sum_col`` of the non-null values, and one column per quantile.

    Null values are ignored; groups without non-null values do not appear. A
    quantile of 0 gives the minimum and 1 the maximum. ``weight`` names a column that
    says how many equal values a row stands for, at least one. The wanted positions,
    one row per group and quantile, are stored first, so Spark picks the join
    from their measured size.
    """
    if not groups:
        raise ValueError("exact_quantiles needs at least one group column")
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(groups)
    copies = (F.col(weight) if weight else F.lit(1)).cast("bigint").alias("__copies")
    vals = df.select(*groups, F.col(value).alias("__v"), copies).where(F.col("__v").isNotNull())
    order = [F.asc_nulls_first(g) for g in groups] + [F.asc("__v")]
    checkpoint_root(spark)
    # Checkpointed: both uses below see the same ids, the values are sorted
    # once, and a lost executor cannot re-deal ids to tied rows.
    tagged = (
        vals.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__id", F.monotonically_increasing_id())
    )
    if weight:
        in_slice = Window.partitionBy(*groups, "__pid")
        tagged = tagged.select(
            "*", F.min("__id").over(in_slice).alias("__slice"), F.sum("__copies").over(in_slice.orderBy("__id")).alias("__upto")
        )
    tagged = tagged.checkpoint(eager=True)
    # At most partitions + groups rows; materialised so that its size is known.
    slices = (
        tagged.groupBy(*groups, "__pid")
        .agg(F.sum("__copies").alias("__rows"), F.min("__id").alias("__first_id"), F.sum(F.col("__v") * F.col("__copies")).alias("__sum"))
        .checkpoint(eager=True)
    )
    by_group = Window.partitionBy(*groups)
    slices = slices.select(
        *groups,
        "__rows",
        "__first_id",
        "__sum",
        (F.sum("__rows").over(by_group.orderBy("__pid")) - F.col("__rows")).alias("__before"),
        F.sum("__rows").over(by_group).alias("__n"),
    )
    wanted = F.array(*[F.struct(F.lit(k).alias("name"), F.lit(float(q)).alias("q")) for k, q in quantiles.items()])
    targets = (
        slices.withColumn("__w", F.explode(wanted))
        .withColumn("__rank", F.greatest(F.lit(1), F.ceil(F.col("__w.q") * F.col("__n") - F.lit(1e-9))))
        .where((F.col("__rank") > F.col("__before")) & (F.col("__rank") <= F.col("__before") + F.col("__rows")))
        .select(
            F.col("__w.name").alias("__name"),
            "__first_id",
            (F.col("__rank") - F.col("__before")).alias("__place"),
        )
    )
    path = scratch_path(spark, "quantile-positions")
    targets.write.parquet(path)
    wanted_ids = spark.read.schema(targets.schema).parquet(path)
    if weight:
        behind = F.col("__upto") - F.col("__place")
        here = (F.col("__slice") == F.col("__first_id")) & (behind >= 0) & (behind < F.col("__copies"))
    else:
        here = F.col("__id") == F.col("__first_id") + F.col("__place") - 1
    picked = tagged.join(wanted_ids, here).select(*groups, "__name", "__v")
    values = picked.groupBy(*groups).agg(
        *[F.max(F.when(F.col("__name") == k, F.col("__v"))).alias(k) for k in quantiles]
    )
    counts = slices.groupBy(*groups).agg(F.sum("__rows").alias(count_col), F.sum("__sum").alias(sum_col))
    keys = [counts[g].eqNullSafe(values[g]) for g in groups]
    cond = keys[0]
    for k in keys[1:]:
        cond = cond & k
    joined = counts.join(values, cond, "left")
    return joined.select(
        *[counts[g] for g in groups],
        counts[count_col].cast("bigint").alias(count_col),
        counts[sum_col],
        *[values[k] for k in quantiles],
    )

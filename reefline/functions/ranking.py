"""Descending ranks without a single-partition window.

A plain ``row_number() over (order by id desc)`` moves every row into one task.
Here rows are cut into buckets of about equal size, whose bounds are quantiles of the
ids; each bucket is numbered in its own task, and a small per-bucket count table turns local numbers into global
ones. With grouping columns the same happens per group, so one very large
group is also spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def descending_rank(df: DataFrame, order_col: str, group_cols: Sequence[str] = (),
                    rank_col: str = "rank", buckets: int = 32) -> DataFrame:
    """Add ``rank_col``: 1 for the highest ``order_col`` of each group, rising as it falls.

    ``order_col`` must be a unique, non-null integer within each group.
    """
    groups = list(group_cols)
    bounds = df.agg(F.percentile_approx(order_col, [n / buckets for n in range(1, buckets)])).scalar()
    keyed = df.withColumn("_bounds", bounds).withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda bound: bound >= F.col(order_col)))).drop("_bounds")
    local = keyed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(F.col(order_col).desc())))
    counts = keyed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    joined = local.join(offsets, [*groups, "_bucket"]) if groups else local.join(F.broadcast(offsets), "_bucket")
    return joined.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_bucket", "_local", "_offset")

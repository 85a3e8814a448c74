"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, percents: Mapping[str, int], width: float) -> DataFrame:
    """Per group of ``keys``, and for each name in ``percents``, the smallest value that at least so many per cent of the
    group's values don't exceed. Nulls don't count; a group without values has no row.

    Equal values are counted first, then the values in each range of ``width``. That tells which range holds the
    quantile, and only its values are put in order, so no task gets a whole group.
    """
    ranges = F.floor(F.col(value) / width)
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", ranges)
    along = Window.partitionBy(*keys).orderBy("_range")
    sizes = counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_size")).select(
        *keys, "_range", "_size", F.sum("_size").over(along).alias("_upto"), F.sum("_size").over(Window.partitionBy(*keys)).alias("_all"))
    names = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.lit(percent).alias("percent")) for name, percent in percents.items())))
    rank = F.ceil(F.col("_q.percent") * F.col("_all") / F.lit(100).cast("decimal(3,0)"))
    wanted = sizes.withColumn("_q", names).withColumn("_rank", F.greatest(F.lit(1), rank)).where(
        (F.col("_rank") <= F.col("_upto")) & (F.col("_rank") > F.col("_upto") - F.col("_size"))).select(
        *keys, "_range", F.col("_q.name").alias("_name"), (F.col("_rank") - F.col("_upto") + F.col("_size")).alias("_rank"))
    inside = Window.partitionBy(*keys, "_range", "_name").orderBy(value)
    found = counts.join(wanted, [*keys, "_range"]).withColumn("_reached", F.sum("_n").over(inside)).where("_reached >= _rank")
    return found.groupBy(*keys).agg(*(F.min(F.when(F.col("_name") == name, F.col(value))).alias(name) for name in percents))

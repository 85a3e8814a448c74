"""As-of joins: the latest mark at or before each event of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def latest_mark(events: DataFrame, marks: DataFrame, keys: list[str], at: str,
                bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``events`` with ``mark``: the latest time ``mark`` of ``marks`` with the same keys, at or before the time ``at``.

    Times are compared inside buckets of time. What earlier buckets leave behind is one mark each, so a key with
    a large share of all events or marks is spread over many tasks. ``mark`` is null where there is none.
    """
    bucket = F.floor(F.unix_seconds("_at") / bucket_seconds)
    timed = events.withColumn("_at", F.col(at)).withColumn("_bucket", bucket)
    marked = marks.select(*keys, F.col("mark").alias("_at"), F.col("mark").alias("_mark")).distinct().withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy("_at", F.col("_mark").isNull())
    near = timed.withColumn("_event", F.lit(True)).unionByName(marked, allowMissingColumns=True).withColumn(
        "_near", F.last("_mark", ignorenulls=True).over(inside)).where("_event")

    latest = marked.groupBy(*keys, "_bucket").agg(F.max("_mark").alias("_mark"))
    buckets = timed.select(*keys, "_bucket").distinct().unionByName(latest, allowMissingColumns=True).groupBy(
        *keys, "_bucket").agg(F.max("_mark").alias("_mark"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    by = [*keys, "_bucket"]
    left_behind = buckets.withColumn("_before", F.last("_mark", ignorenulls=True).over(before)).where(
        F.col("_before").isNotNull()).select("_before", *(F.col(name).alias(f"_of_{name}") for name in by))
    same = [F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in by]
    return near.join(left_behind, same, "left").select(*events.columns, F.coalesce("_near", "_before").alias("mark"))

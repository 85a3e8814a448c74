"""Cold-chain excursions: unbroken runs of readings outside a delivery's limits.

Runs are found inside hours, so a session with a large share of all readings is spread over many
tasks. A run that reaches the edge of an hour is joined to what follows by a summary of each hour: how
its first and last readings were, and when the first one was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reefline.functions.skew import salted_join
from reefline.operators import rules

BUCKET_SECONDS = 3600
SERIES = ["monitoring_session_id", "alert_type"]


def judged_measures(telemetry: DataFrame, sessions: DataFrame, flat_stops: DataFrame) -> DataFrame:
    """One row per reading and measure with its time ``at`` and ``excess``, the distance to the limit it breaches.

    ``excess`` is null within the limits. Readings of unknown sessions and measures that are null or NaN have no row.
    """
    limits = rules.session_limits(sessions, flat_stops).withColumnRenamed("monitoring_session_id", "_sid")
    readings = salted_join(rules.stored_readings(telemetry), limits, F.col("monitoring_session_id"), "_sid",
                           how="inner", salt_from="telemetry_id")

    def measure(kind: str) -> Column:
        name = kind.lower()
        value = F.when(~F.isnan(name), F.col(name))
        over = F.when(value > F.col(f"max_{name}"), value - F.col(f"max_{name}"))
        if f"min_{name}" in rules.LIMIT_COLUMNS:
            over = over.when(value < F.col(f"min_{name}"), F.col(f"min_{name}") - value)
        return F.struct(F.lit(kind).alias("alert_type"), value.alias("measure"), over.alias("excess"))

    return readings.select(
        "telemetry_id", "monitoring_session_id", "delivery_order_id", F.coalesce("created_at", "inserted_at").alias("at"),
        F.inline(F.array(*map(measure, rules.RULE_TYPES)))).where(F.col("measure").isNotNull())


def excursions(measures: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Each longest run of readings of a session that all breach a limit of one measure, too high or too low.

    ``measures`` comes from ``judged_measures``; readings go by time, then id. ``recovered_at`` is the time of the
    next reading with that measure, null if there is none.
    """
    hour = [*SERIES, "_bucket"]
    order = Window.partitionBy(*hour).orderBy("at", "telemetry_id")
    bad = F.col("excess").isNotNull()
    rows = measures.withColumn("_bucket", F.floor(F.unix_seconds("at") / bucket_seconds)).select(
        *hour, "telemetry_id", "delivery_order_id", "at", "excess", F.count_if(~bad).over(order).alias("_run"),
        F.row_number().over(order).alias("_place"), F.lead("at").over(order).alias("_next"))
    place = F.struct("at", "telemetry_id")
    runs = rows.where(bad).groupBy(*hour, "_run").agg(
        F.min(place).alias("_first"), F.max("at").alias("ended_at"), F.max_by("_next", "_place").alias("recovered_at"),
        F.count(F.lit(1)).alias("readings"), F.max("excess").alias("worst_excess"), F.min("_place").alias("_place"),
        F.first("delivery_order_id").alias("delivery_order_id"))

    along = Window.partitionBy(*SERIES).orderBy("_bucket")
    hours = rows.groupBy(*hour).agg(F.min("at").alias("_start"), F.min_by(bad, place).alias("_bad_first"),
                                    F.max_by(bad, place).alias("_bad_last")).select(
        *hour, F.lag("_bad_last").over(along).alias("_bad_before"), F.lead("_bad_first").over(along).alias("_bad_after"),
        F.lead("_start").over(along).alias("_after"))
    goes_on = F.col("recovered_at").isNull() & F.coalesce("_bad_after", F.lit(False))
    runs = runs.join(hours, hour).withColumn("_joins", (F.col("_place") == 1) & F.coalesce("_bad_before", F.lit(False))).withColumn(
        "_goes_on", goes_on).withColumn("recovered_at", F.when(~F.col("_goes_on"), F.coalesce("recovered_at", "_after")))

    split = F.col("_joins") | F.col("_goes_on")
    pieces = Window.partitionBy(*SERIES).orderBy("_bucket", "_run")
    whole = runs.where(split).withColumn("_run", F.count_if(~F.col("_joins")).over(pieces)).groupBy(*SERIES, "_run").agg(
        F.min("_first").alias("_first"), F.max("ended_at").alias("ended_at"), F.max("recovered_at").alias("recovered_at"),
        F.sum("readings").alias("readings"), F.max("worst_excess").alias("worst_excess"),
        F.first("delivery_order_id").alias("delivery_order_id"))
    columns = ["monitoring_session_id", "delivery_order_id", "alert_type", F.col("_first.telemetry_id").alias("first_telemetry_id"),
               F.col("_first.at").alias("started_at"), "ended_at", "recovered_at", "readings", "worst_excess"]
    return runs.where(~split).select(*columns).unionByName(whole.select(*columns))

"""Stored readings condensed to one row per session and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("temperature", "humidity", "vibration", "latitude", "longitude")


def _finite(name: str) -> Column:
    """The measure as a double; NaN and infinity become null, and -0 becomes 0."""
    value = F.col(name).cast("double")
    return F.when(F.abs(value) < float("inf"), value + F.lit(0.0)).alias(name)


def reading_hour() -> Column:
    """The UTC hour in which a reading was taken, or arrived if it has no time of its own."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.coalesce("created_at", "inserted_at")) / 3600) * 3600)


def hourly_telemetry(telemetry: DataFrame) -> DataFrame:
    """Number, least, mean and greatest of the readings of each session and hour.

    A reading that repeats another's time and measures counts once; those without a time of their own all count.
    """
    readings = telemetry.select("monitoring_session_id", "created_at", reading_hour().alias("hour"), *map(_finite, MEASURES),
                                F.when(F.col("created_at").isNull(), F.col("id")).alias("_untimed")).distinct()
    return readings.groupBy("monitoring_session_id", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        *(summary(name).alias(f"{label}_{name}") for name in ("temperature", "humidity")
          for label, summary in (("min", F.min), ("avg", F.avg), ("max", F.max))),
        F.avg("vibration").alias("avg_vibration"), F.max("vibration").alias("max_vibration"))

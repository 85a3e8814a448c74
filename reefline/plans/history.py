"""Jobs over the stored history: positions, response times, hourly summaries and deletion of old records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.functions.text import utc_date
from reefline.operators import condense, dashboards, positions, purge, response, rules
from reefline.operators.liveness import instant
from reefline.sources.tables import Tables, table_path

BEFORE = "2026-03-08T00:00:00Z"


def delivery_position_check(spark: SparkSession, location: str) -> DataFrame:
    """For every stop, how near its trip's sensors came and when."""
    t = Tables(spark, location)
    return positions.position_check(rules.flatten_delivery_orders(t.delivery_orders), t.monitoring_sessions, t.telemetry_data)


def trip_distance(spark: SparkSession, location: str) -> DataFrame:
    """How far each trip's truck drove according to its sensors."""
    t = Tables(spark, location)
    return positions.trip_distance(t.trips, t.monitoring_sessions, t.telemetry_data)


def merchant_monthly_report(spark: SparkSession, location: str) -> DataFrame:
    """Trips, deliveries, cold-chain breaches and alerts per merchant and month."""
    t = Tables(spark, location)
    violations = rules.threshold_violations(t.telemetry_data, t.monitoring_sessions, rules.flatten_delivery_orders(t.delivery_orders))
    return dashboards.merchant_monthly_report(t.trips, t.delivery_orders, t.monitoring_sessions, violations, t.alerts)


def incident_response_times(spark: SparkSession, location: str) -> DataFrame:
    """How long incidents wait for acknowledgement and closure, per month and alert type."""
    t = Tables(spark, location)
    return response.incident_response_times(t.incidents, t.alerts)


def hourly_telemetry(spark: SparkSession, location: str) -> DataFrame:
    """Stored readings condensed to one row per session and hour."""
    return condense.hourly_telemetry(Tables(spark, location).telemetry_data)


def write_hourly_telemetry(spark: SparkSession, location: str, out: str, since=None) -> None:
    """Write the hourly table under ``out``, one folder per day.

    With ``since``, only the days of readings that arrived then or later are written anew. Late readings thus reach the
    hours in which they were taken, and the other days stay as they are.
    """
    telemetry = Tables(spark, location).telemetry_data
    day = utc_date(condense.reading_hour())
    if since is not None:
        days = telemetry.where(F.col("inserted_at") >= instant(since)).select(day.alias("day")).distinct()
        telemetry = telemetry.withColumn("day", day).join(days, "day", "left_semi").drop("day")
    condense.hourly_telemetry(telemetry).withColumn("day", utc_date(F.col("hour"))).write.partitionBy("day").mode(
        "overwrite").option("partitionOverwriteMode", "static" if since is None else "dynamic").parquet(out)


def _purge(spark: SparkSession, location: str, before) -> tuple[DataFrame, dict[str, DataFrame]]:
    t = Tables(spark, location)
    wanted = purge.old_record_rules(instant(before))
    names = {rule.table for rule in wanted} | {name for rule in wanted for name in (*rule.blocked_by, *rule.takes_along)}
    return purge.purge({name: t[name] for name in sorted(names)}, wanted)


def purge_old_records(spark: SparkSession, location: str, before=BEFORE) -> DataFrame:
    """Old records with whether they can be deleted, and how many readings a session takes along."""
    return _purge(spark, location, before)[0].withColumnRenamed("took_along", "readings_deleted")


def write_purged_records(spark: SparkSession, location: str, out: str, before=BEFORE) -> None:
    """Write the next version of the purged tables, and the records that references keep from deletion, under ``out``."""
    outcomes, tables = _purge(spark, location, before)
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(table_path(out, name))
    outcomes.where("outcome = 'blocked'").write.mode("overwrite").parquet(f"{out}/blocked")

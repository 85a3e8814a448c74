"""Threshold alerting as a stream over readings and releases that may arrive in any order.

A (stop, type) raises an alert on its first violation, and again on the first one after each
release. The stream remembers those first violations. A violation that arrives late may be an
earlier first one. A release that arrives late parts the violations before it from those after
it, so the violations since its time are read again, for the released keys only. The alerts are
thus the same for any order and any split into micro-batches. Each micro-batch also lists the
alerts that it raised or withdrew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.functions.text import utc_date
from reefline.operators import rules
from reefline.operators.rules import KEY
from reefline.sources.tables import Tables
from reefline.streaming.common import StateTable, batch_output, drain, earlier_batches, read_table_stream, run_folder

FIRSTS = ("delivery_order_id bigint, alert_type string, mark timestamp, inserted_at timestamp, telemetry_id bigint, "
          "description string")


def alert_events(telemetry: DataFrame, changes: DataFrame, t: Tables) -> DataFrame:
    """Violations, and releases as rows that have a ``mark`` alone beside their key."""
    flat = rules.flatten_delivery_orders(t.delivery_orders)
    limits = rules.session_limits(t.monitoring_sessions, flat)
    readings = rules.stored_readings(telemetry).join(limits, "monitoring_session_id")
    violations = rules.violations_of(readings.drop("trip_key")).select(
        *KEY, F.lit(None).cast("timestamp").alias("mark"), "inserted_at", "telemetry_id", "description")
    released = changes.where((F.col("entity") == "alert") & F.col("action").isin("acknowledge", "close")).join(
        t.alerts.select(F.col("id").alias("target_id"), *KEY), "target_id")
    return violations.unionByName(released.select(*KEY, F.col("at").alias("mark")), allowMissingColumns=True)


def alert_batch(spark: SparkSession, state: StateTable, location: str, out: str, events: DataFrame, batch_id: int) -> None:
    """Bring the first violations up to date with one micro-batch and list the alerts that changed."""
    events = events.persist()
    try:
        violations, marks = events.where("telemetry_id is not null"), events.where("telemetry_id is null").select(*KEY, "mark")
        batch_output(violations.drop("mark").withColumn("day", utc_date(F.col("inserted_at"))), f"{out}/violations", batch_id, "day")
        known = state.read(batch_id)
        touched = events.select(*KEY).distinct()
        old = known.join(touched, rules.null_safe_key(known, touched), "left_semi")
        parts = [violations.drop("mark"), old.where("telemetry_id is not null").drop("mark")]
        earliest = marks.agg(F.min("mark")).first()[0]
        seen = earlier_batches(spark, f"{out}/violations", batch_id) if earliest else None
        if seen is not None:
            since = marks.groupBy(*KEY).agg(F.min("mark").alias("since"))
            again = seen.where(F.col("day") >= utc_date(F.lit(earliest))).drop("day")
            parts.append(again.join(since, rules.null_safe_key(again, since) & (F.col("inserted_at") >= F.col("since")), "left_semi"))
        candidates = parts[0]
        for part in parts[1:]:
            candidates = candidates.unionByName(part)
        marks = marks.unionByName(old.where("mark is not null").select(*KEY, "mark")).distinct()
        # A release stays known before any violation has followed it.
        firsts = rules.first_since_release(candidates, marks).unionByName(marks, allowMissingColumns=True).groupBy(
            *KEY, "mark").agg(*(F.max(name).alias(name) for name in ("inserted_at", "telemetry_id", "description")))
        state.replace(known.join(touched, rules.null_safe_key(known, touched), "left_anti").unionByName(firsts), batch_id)
        before, now = raised_alerts(spark, location, out, batch_id), raised_alerts(spark, location, out)
        batch_output(now.exceptAll(before).withColumn("event", F.lit("raised")).unionByName(
            before.exceptAll(now).withColumn("event", F.lit("withdrawn"))), f"{out}/alerts", batch_id)
    finally:
        events.unpersist()


def start_threshold_alert_stream(spark: SparkSession, source_folder: str, location: str, out: str, checkpoint: str,
                                 max_files: int | None = None):
    """Start alerting over the files of readings and changes in ``source_folder``."""
    t, state = Tables(spark, location), StateTable(spark, f"{out}/firsts", FIRSTS)
    events = alert_events(read_table_stream(spark, source_folder, "telemetry_data", max_files),
                          read_table_stream(spark, source_folder, "record_changes", max_files), t)
    return (events.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, batch_id: alert_batch(spark, state, location, out, batch, batch_id)).start())


def raised_alerts(spark: SparkSession, location: str, out: str, before: int | None = None) -> DataFrame:
    """The alerts that the stream writing to ``out`` has raised so far, or had before micro-batch ``before``."""
    firsts = StateTable(spark, f"{out}/firsts", FIRSTS).read(before).where("telemetry_id is not null")
    return rules.raised_alerts(firsts, rules.open_alerts(Tables(spark, location).alerts))


def threshold_alert_stream(spark: SparkSession, location: str, max_files: int | None = None,
                           source_folder: str | None = None) -> DataFrame:
    """Run the alert stream over stored readings and changes to its end and return its alerts."""
    run = run_folder(spark, "threshold-alerts")
    drain(start_threshold_alert_stream(spark, source_folder or location, location, f"{run}/out", f"{run}/checkpoint",
                                       max_files))
    return raised_alerts(spark, location, f"{run}/out")

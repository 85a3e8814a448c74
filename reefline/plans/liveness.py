"""Liveness jobs: stale sweep, silence detection, outage ledger and health overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.operators import liveness as L
from reefline.plans.ingest import _auth, accepted_contacts
from reefline.sources.tables import Tables
from reefline.streaming.common import StateTable

EVENTS = "id bigint, device_id bigint, alert_id bigint, detected_at timestamp, resolved_at timestamp"


def stale_devices(spark: SparkSession, location: str, as_of=L.DEFAULT_AS_OF, seconds: object = 90) -> DataFrame:
    """Online devices not seen within the offline threshold."""
    return L.stale_devices(Tables(spark, location).devices, as_of, seconds).select("id", "imei", "last_seen_at")


def disconnection_sweep(spark: SparkSession, location: str, as_of=L.DEFAULT_AS_OF,
                        seconds: object = 90) -> DataFrame:
    """Stale devices with the DISCONNECTION alert and incident text each gets."""
    t = Tables(spark, location)
    swept, _ = L.disconnection_sweep(t.devices, t.alerts, as_of, seconds)
    return swept.select("device_id", "imei", "alert_type", "alert_status", "description")


def write_disconnection_sweep(spark: SparkSession, location: str, out: str, as_of=L.DEFAULT_AS_OF,
                              seconds: object = 90) -> DataFrame:
    """Write the next devices table plus the new alerts and incidents under ``out``."""
    t = Tables(spark, location)
    swept, nxt = L.disconnection_sweep(t.devices, t.alerts, as_of, seconds)
    swept.write.mode("overwrite").parquet(f"{out}/swept")
    swept = spark.read.parquet(f"{out}/swept")
    nxt.write.mode("overwrite").parquet(f"{out}/devices")
    swept.select(F.col("alert_id").alias("id"), F.lit(None).cast("long").alias("delivery_order_id"),
                 "alert_type", "alert_status", F.col("at").alias("created_at"), F.col("at").alias("updated_at")
                 ).write.mode("overwrite").parquet(f"{out}/alerts")
    swept.select(F.col("alert_id").alias("id"), "alert_id", "description",
                 F.lit(None).cast("timestamp").alias("created_at"),
                 F.lit(None).cast("timestamp").alias("acknowledged_at"),
                 F.lit(None).cast("timestamp").alias("closed_at"),
                 F.col("at").alias("inserted_at"), F.col("at").alias("updated_at")
                 ).write.mode("overwrite").parquet(f"{out}/incidents")
    return swept


def outage_history(spark: SparkSession, location: str, as_of=L.DEFAULT_AS_OF, seconds: float = 90) -> DataFrame:
    """Every silence longer than the threshold, from authenticated contacts."""
    return L.outage_history(accepted_contacts(Tables(spark, location)), as_of, seconds)


def silent_devices(spark: SparkSession, location: str, as_of=L.DEFAULT_AS_OF, minutes: float = 15) -> DataFrame:
    """Devices whose readings stopped."""
    t = Tables(spark, location)
    return L.silent_devices(t.devices, t.monitoring_sessions, t.telemetry_data, as_of, minutes)


def _opened_events(t: Tables, as_of) -> DataFrame:
    silent = L.silent_devices(t.devices, t.monitoring_sessions, t.telemetry_data, as_of)
    return L.open_disconnect_events(silent, as_of, alerts=t.alerts)


def open_disconnect_events(spark: SparkSession, location: str, as_of=L.DEFAULT_AS_OF) -> DataFrame:
    """A first run of the outage job: one record and OTHER alert per silent device."""
    return _opened_events(Tables(spark, location), as_of).select(
        "device_id", "detected_at", "alert_type", "alert_status")


def write_disconnect_events(spark: SparkSession, location: str, ledger: str, as_of=L.DEFAULT_AS_OF) -> None:
    """Bring the outage ledger under ``ledger`` up to date: close the records of devices that are online again, and open one,
    with an OTHER alert, for each silent device that has none open.

    Each run writes ``events/as_of=<time>`` anew from the runs before it, so running it again adds nothing.
    """
    t = Tables(spark, location)
    stamp = L.instant(as_of)
    run = spark.range(1).select(F.date_format(stamp, "yyyyMMddHHmmss").alias("run")).first().run
    past = StateTable(spark, f"{ledger}/events", EVENTS)
    known = past.read(int(run))
    silent = L.silent_devices(t.devices, t.monitoring_sessions, t.telemetry_data, as_of)
    resolved = L.resolve_disconnect_events(known, t.devices, as_of)
    given = t.alerts.select("id").unionByName(known.select(F.col("alert_id").alias("id")))
    opened = L.open_disconnect_events(silent, as_of, resolved, given)
    past.replace(resolved.unionByName(opened.select(*resolved.columns)), int(run))
    opened.select(F.col("alert_id").alias("id"), F.lit(None).cast("long").alias("delivery_order_id"), "alert_type", "alert_status",
                  F.col("detected_at").alias("created_at"), F.col("detected_at").alias("updated_at")).write.mode("overwrite").parquet(
        f"{ledger}/alerts/run={run}")


def resolve_disconnect_events(spark: SparkSession, location: str, as_of=L.DEFAULT_AS_OF) -> DataFrame:
    """Outage records written at ``as_of`` resolved for devices that are online."""
    t = Tables(spark, location)
    events = _opened_events(t, as_of).select("id", "device_id", "alert_id", "detected_at", "resolved_at")
    return L.resolve_disconnect_events(events, t.devices, as_of)


def device_health_overview(spark: SparkSession, location: str, as_of=L.DEFAULT_AS_OF, seconds: float = 90,
                           minutes: float = 15) -> DataFrame:
    """One health line per device: stale, silent, active sessions, contacts, rejects, outages."""
    t = Tables(spark, location)
    dev = t.devices
    stale = L.stale_devices(dev, as_of, seconds).select(F.col("id").alias("device_id"), F.lit(True).alias("stale"))
    silent = (L.silent_devices(dev, t.monitoring_sessions, t.telemetry_data, as_of, minutes)
              .select("device_id", F.lit(True).alias("silent")))
    active = t.monitoring_sessions.where(F.col("status") == "ACTIVE").groupBy(F.col("device_id").alias("_key")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    by_imei = dev.select(F.col("id").alias("device_id"), F.col("imei").alias("_key")).join(active, "_key")
    by_id = dev.select(F.col("id").alias("device_id"), F.col("id").cast("string").alias("_key")).join(active, "_key")
    sessions = by_imei.unionByName(by_id).groupBy("device_id").agg(F.sum("_n").alias("active_sessions"))
    auth = _auth(t)
    contacts = (auth.where("accepted").groupBy("device_id")
                .agg(F.count("seq").alias("contacts")))
    rejected = (auth.where(~F.col("accepted")).groupBy(F.col("imei").alias("_rimei"))
                .agg(F.count("seq").alias("rejected")))
    outages = (L.outage_history(auth.where("accepted").select("device_id", "received_at"), as_of, seconds)
               .groupBy("device_id").agg(F.count(F.lit(1)).alias("outages")))
    j = (dev.select(F.col("id").alias("device_id"), "imei", "online")
         .join(stale, "device_id", "left").join(silent, "device_id", "left")
         .join(sessions, "device_id", "left").join(contacts, "device_id", "left")
         .join(rejected, F.col("imei") == F.col("_rimei"), "left").join(outages, "device_id", "left"))
    return j.select(
        "device_id", "imei", "online",
        F.coalesce("stale", F.lit(False)).alias("stale"), F.coalesce("silent", F.lit(False)).alias("silent"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("active_sessions", "contacts", "rejected", "outages")])

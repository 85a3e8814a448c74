"""Device liveness: stale sweeps, silence detection and the outage ledger.

A device is alive while it keeps making authenticated contact. The sweep flips
online devices that went quiet for longer than a threshold; the outage history
replays all contacts and reports every gap longer than the threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reefline.functions.ids import OUTAGE_IDS, SWEEP_IDS, base_for_messages, counted_max, next_ids, table_max
from reefline.functions.text import iso_instant_millis

DEFAULT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
MICROS = 1_000_000


def offline_seconds(value: object) -> float:
    """Offline threshold: zero or non-numeric becomes 90, values below 1 become 1."""
    try:
        seconds = float(str(value))
    except (TypeError, ValueError):
        return 90.0
    if seconds != seconds or seconds == 0:
        return 90.0
    return max(seconds, 1.0)


def instant(value: dt.datetime | str | Column) -> Column:
    """A timestamp literal from an aware datetime or ISO text (UTC when no zone)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def minus_seconds(ts: Column, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(int(round(seconds * MICROS))))


def plus_seconds(ts: Column, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(round(seconds * MICROS))))


def stale_devices(devices: DataFrame, as_of=DEFAULT_AS_OF, seconds: object = 90) -> DataFrame:
    """Online devices never seen, or last seen strictly before ``as_of - seconds``."""
    cutoff = minus_seconds(instant(as_of), offline_seconds(seconds))
    return devices.where(F.col("online") & (F.col("last_seen_at").isNull() | (F.col("last_seen_at") < cutoff)))


def offline_message(imei: Column, last_seen: Column) -> Column:
    return F.concat(F.lit("Device "), imei, F.lit(" went offline (no telemetry since "),
                    F.coalesce(iso_instant_millis(last_seen), F.lit("never")), F.lit(")."))


def disconnection_sweep(devices: DataFrame, alerts: DataFrame | None = None, as_of=DEFAULT_AS_OF,
                        seconds: object = 90) -> tuple[DataFrame, DataFrame]:
    """Stale devices go offline and each gets a DISCONNECTION alert with an incident.

    Returns ``(swept, next_devices)``. ``swept`` has one row per swept device with
    its new alert id and incident text. No open-alert check is made; the offline
    flag stops repeats, so a second sweep at the same ``as_of`` raises nothing.
    """
    stale = stale_devices(devices, as_of, seconds)
    base = counted_max(alerts) if alerts is not None else F.lit(0).cast("long")
    swept = stale.select(
        F.col("id").alias("device_id"), "imei",
        next_ids(base, F.col("id"), *SWEEP_IDS).alias("alert_id"),
        F.lit("DISCONNECTION").alias("alert_type"), F.lit("OPEN").alias("alert_status"),
        offline_message(F.col("imei"), F.col("last_seen_at")).alias("description"),
        instant(as_of).alias("at"))
    ids = swept.select(F.col("device_id").alias("_swept"))
    nxt = devices.join(ids, devices.id == ids._swept, "left").select(
        *[F.when(F.col("_swept").isNotNull(), F.lit(False)).otherwise(F.col("online")).alias("online")
          if c == "online" else
          F.when(F.col("_swept").isNotNull(), instant(as_of)).otherwise(F.col("updated_at")).alias("updated_at")
          if c == "updated_at" else F.col(c) for c in devices.columns])
    return swept, nxt


def outage_history(contacts: DataFrame, as_of=DEFAULT_AS_OF, seconds: float = 90,
                   bucket_seconds: int = 3600) -> DataFrame:
    """Every silence strictly longer than ``seconds`` between consecutive contacts.

    ``contacts`` has ``device_id`` and ``received_at``. Consecutive pairs are
    found inside (device, time bucket) partitions, and across buckets from a
    small per-bucket summary, so a device sending a large share of all traffic
    is spread over many tasks instead of one. A device whose last contact is
    more than ``seconds`` before ``as_of`` gets a trailing row with a null
    ``recovered_at``.
    """
    limit = int(round(seconds * MICROS))
    c = (contacts.select("device_id", F.unix_micros("received_at").alias("t"))
         .where(F.col("device_id").isNotNull() & F.col("t").isNotNull()).distinct()
         .withColumn("b", F.floor(F.col("t") / F.lit(bucket_seconds * MICROS))))
    inner = (c.withColumn("nxt", F.lead("t").over(Window.partitionBy("device_id", "b").orderBy("t")))
             .where(F.col("nxt").isNotNull()).select("device_id", "t", "nxt"))
    bounds = c.groupBy("device_id", "b").agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    across = (bounds.withColumn("nxt", F.lead("lo").over(Window.partitionBy("device_id").orderBy("b")))
              .where(F.col("nxt").isNotNull()).select("device_id", F.col("hi").alias("t"), "nxt"))
    gaps = inner.unionByName(across).where(F.col("nxt") - F.col("t") > F.lit(limit))
    last = bounds.groupBy("device_id").agg(F.max("hi").alias("t"))
    trailing = (last.where(F.unix_micros(instant(as_of)) - F.col("t") > F.lit(limit))
                .select("device_id", "t", F.lit(None).cast("long").alias("nxt")))
    rows = gaps.unionByName(trailing)
    return rows.select(
        "device_id", F.timestamp_micros("t").alias("last_contact"),
        F.timestamp_micros(F.col("t") + F.lit(limit)).alias("offline_at"),
        F.timestamp_micros("nxt").alias("recovered_at"))


def session_devices(sessions: DataFrame, devices: DataFrame) -> DataFrame:
    """(session id, device id) pairs: a session belongs to the device whose IMEI, or id as
    decimal text, equals its ``device_id``. Two equi-joins, no OR condition."""
    s = sessions.select(F.col("id").alias("monitoring_session_id"), F.col("device_id").alias("_key"))
    by_imei = s.join(devices.select(F.col("id").alias("device_id"), F.col("imei").alias("_key")), "_key")
    by_id = s.join(devices.select(F.col("id").alias("device_id"), F.col("id").cast("string").alias("_key")), "_key")
    return by_imei.unionByName(by_id).select("monitoring_session_id", "device_id").distinct()


def silent_devices(devices: DataFrame, sessions: DataFrame, telemetry: DataFrame,
                   as_of=DEFAULT_AS_OF, minutes: float = 15) -> DataFrame:
    """Devices that are offline, have no timed reading, or whose newest reading is older
    than ``as_of - minutes``. Readings are reduced per session before any join."""
    per_session = telemetry.groupBy("monitoring_session_id").agg(F.max("created_at").alias("_last"))
    per_device = (session_devices(sessions, devices).join(per_session, "monitoring_session_id")
                  .groupBy("device_id").agg(F.max("_last").alias("last_reading_at")))
    j = devices.join(per_device, devices.id == per_device.device_id, "left")
    cutoff = minus_seconds(instant(as_of), minutes * 60)
    keep = ~F.col("online") | F.col("last_reading_at").isNull() | (F.col("last_reading_at") < cutoff)
    return j.where(keep).select(F.col("id").alias("device_id"), "imei", "online", "last_reading_at")


def open_disconnect_events(silent: DataFrame, as_of=DEFAULT_AS_OF, events: DataFrame | None = None,
                           alerts: DataFrame | None = None) -> DataFrame:
    """An outage record plus an OTHER alert for each silent device with no unresolved record.

    Returns one row per new record with its ``id``, ``alert_id`` and times.
    """
    candidates = silent.select("device_id")
    if events is not None:
        open_ev = events.where(F.col("resolved_at").isNull()).select("device_id")
        candidates = candidates.join(open_ev, "device_id", "left_anti")
        ev_base = table_max(events)
    else:
        ev_base = F.lit(0).cast("long")
    alert_base = counted_max(alerts) if alerts is not None else F.lit(0).cast("long")
    return candidates.select(
        next_ids(ev_base, F.col("device_id")).alias("id"), "device_id",
        next_ids(alert_base, F.col("device_id"), *OUTAGE_IDS).alias("alert_id"),
        instant(as_of).alias("detected_at"), F.lit(None).cast("timestamp").alias("resolved_at"),
        F.lit("OTHER").alias("alert_type"), F.lit("OPEN").alias("alert_status"))


def resolve_disconnect_events(events: DataFrame, devices: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unresolved records of devices that are online again get ``resolved_at = as_of``."""
    online = devices.where(F.col("online")).select(F.col("id").alias("_on"))
    j = events.join(online, events.device_id == online._on, "left")
    fix = F.col("resolved_at").isNull() & F.col("_on").isNotNull()
    return j.select(*[F.when(fix, instant(as_of)).otherwise(F.col("resolved_at")).alias("resolved_at")
                      if c == "resolved_at" else F.col(c) for c in events.columns])


def presence(contacts: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Stretches of contact without a gap of more than ``limit`` microseconds, per device and ``keys``.

    ``contacts`` has ``device_id``, ``start``, ``end`` (microseconds; equal for a single contact) and ``seq`` of the
    message at the end, and may itself hold stretches: merging them with new contacts gives the same as merging all
    contacts at once, in whatever order they come.
    """
    by = ("device_id", *keys)
    order = Window.partitionBy(*by).orderBy("start", "end", "seq")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("start") - reached > F.lit(limit)), 1).otherwise(0)
    numbered = contacts.withColumn("_begins", begins).withColumn("_stretch", F.sum("_begins").over(order))
    last = F.max(F.struct("end", (-F.col("seq")).alias("seq")))
    return numbered.groupBy(*by, "_stretch").agg(F.min("start").alias("start"), last.alias("_last")).select(
        *by, "start", F.col("_last.end").alias("end"), (-F.col("_last.seq")).alias("seq"))


def silences(stretches: DataFrame, seconds: float = 90, as_of: Column | None = None) -> DataFrame:
    """Each gap between a device's stretches of contact, and the silence after its last one.

    The last silence counts if ``as_of`` is more than ``seconds`` after it began, or always where no time is given.
    ``seq`` is that of the last message before the silence.
    """
    limit = int(round(seconds * MICROS))
    following = F.lead("start").over(Window.partitionBy("device_id").orderBy("start"))
    gaps = stretches.withColumn("_next", following)
    now = F.lit(None).cast("long") if as_of is None else F.unix_micros(as_of)
    return gaps.where(F.coalesce(F.coalesce("_next", now) - F.col("end") > F.lit(limit), F.lit(True))).select(
        "device_id", F.timestamp_micros("end").alias("last_contact"),
        F.timestamp_micros(F.col("end") + F.lit(limit)).alias("offline_at"),
        F.timestamp_micros("_next").alias("recovered_at"), "seq")


def silence_alerts(silent: DataFrame, devices: DataFrame, alerts: DataFrame) -> DataFrame:
    """One OPEN DISCONNECTION alert, with the text of its incident, for every silence.

    An alert's id comes from the last message before the silence, so it stays the same when the alerts are
    worked out again, and no other job gives it out.
    """
    known = silent.join(devices.select(F.col("id").alias("device_id"), "imei"), "device_id")
    return known.select(
        next_ids(base_for_messages(alerts, F.col("seq")), F.col("seq"), 4, 3).alias("alert_id"), "device_id", "imei",
        "offline_at", F.lit("DISCONNECTION").alias("alert_type"), F.lit("OPEN").alias("alert_status"),
        offline_message(F.col("imei"), F.col("last_contact")).alias("description"))

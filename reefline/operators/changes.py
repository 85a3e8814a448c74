"""Bulk record changes: fold a feed of change requests into the next table.

Each function takes the current table and a DataFrame of changes
(``seq``, ``at``, ``entity``, ``action``, ``target_id``, ``payload``) and returns
the next table plus the rejected changes with a reason. Changes to one key
apply in ``seq`` order; because no transition is guarded, every rule is a
per-key aggregate (last value wins, first start sticks, ...), so the fold runs
as one partial-plus-final aggregation and one join. Applying one batch equals
applying the same changes split in two, in order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefline.functions.jsonvals import field, json_string, lenient_number
from reefline.functions.text import non_empty

TRIP_ACTIONS = {"start": "IN_PROGRESS", "complete": "COMPLETED", "cancel": "CANCELLED", "plan": "PLANNED"}
SESSION_ACTIONS = {"pause": "PAUSED", "resume": "ACTIVE", "end": "ENDED"}
ALERT_ACTIONS = {"acknowledge": "ACKNOWLEDGED", "close": "CLOSED"}


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Copies of a change share ``seq`` and are identical; keep one."""
    return changes.dropDuplicates(["seq"])


def _mapped(action: Column, mapping: Mapping[str, str]) -> Column:
    out = None
    for k, v in mapping.items():
        out = F.when(action == k, F.lit(v)) if out is None else out.when(action == k, F.lit(v))
    return out


def split_known(events: DataFrame, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changes naming an existing row, rejected changes with reason ``unknown_id``)."""
    ids = table.select(F.col("id").alias("target_id"))
    valid = events.join(ids, "target_id", "left_semi")
    rejected = events.join(ids, "target_id", "left_anti").withColumn("reason", F.lit("unknown_id"))
    return valid, rejected


def last_value(value: Column, seq: str = "seq") -> Column:
    """Value of the highest-seq row where ``value`` is not null."""
    return F.max_by(value, F.when(value.isNotNull(), F.col(seq)))


def first_value(value: Column, seq: str = "seq") -> Column:
    """Value of the lowest-seq row where ``value`` is not null."""
    return F.min_by(value, F.when(value.isNotNull(), F.col(seq)))


def _fold(table: DataFrame, agg: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
    j = table.join(agg.withColumnRenamed("target_id", "_tid"), F.col("id") == F.col("_tid"), "left")
    cols = [updates[c].alias(c) if c in updates else F.col(c) for c in table.columns]
    return j.select(*cols)


def apply_trip_events(trips: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trip status requests: last status wins, first start and last completion stamp times."""
    ev = (distinct_changes(changes).where((F.col("entity") == "trip") & F.col("action").isin(*TRIP_ACTIONS))
          .withColumn("new_status", _mapped(F.col("action"), TRIP_ACTIONS)))
    valid, rejected = split_known(ev, trips)
    agg = valid.groupBy("target_id").agg(
        last_value(F.col("new_status")).alias("_status"),
        first_value(F.when(F.col("action") == "start", F.col("at"))).alias("_start"),
        last_value(F.when(F.col("action") == "complete", F.col("at"))).alias("_complete"),
        last_value(F.col("at")).alias("_at"))
    nxt = _fold(trips, agg, {
        "status": F.coalesce("_status", "status"),
        "started_at": F.coalesce("started_at", "_start"),
        "completed_at": F.coalesce("_complete", "completed_at"),
        "updated_at": F.coalesce("_at", "updated_at"),
    })
    return nxt, rejected


def mark_delivered(stops: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stops become DELIVERED; a planned arrival time survives, else the first delivery time."""
    ev = distinct_changes(changes).where((F.col("entity") == "delivery_order") & (F.col("action") == "deliver"))
    valid, rejected = split_known(ev, stops)
    agg = valid.groupBy("target_id").agg(first_value(F.col("at")).alias("_first"),
                                         last_value(F.col("at")).alias("_last"))
    hit = F.col("_tid").isNotNull()
    nxt = _fold(stops, agg, {
        "status": F.when(hit, F.lit("DELIVERED")).otherwise(F.col("status")),
        "arrival_at": F.when(hit, F.coalesce("arrival_at", "_first")).otherwise(F.col("arrival_at")),
        "updated_at": F.when(hit, F.col("_last")).otherwise(F.col("updated_at")),
    })
    return nxt, rejected


def apply_session_events(sessions: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pause, resume and end requests; each end overwrites ``end_time``, resume keeps it."""
    ev = (distinct_changes(changes)
          .where((F.col("entity") == "monitoring_session") & F.col("action").isin(*SESSION_ACTIONS))
          .withColumn("new_status", _mapped(F.col("action"), SESSION_ACTIONS)))
    valid, rejected = split_known(ev, sessions)
    agg = valid.groupBy("target_id").agg(
        last_value(F.col("new_status")).alias("_status"),
        last_value(F.when(F.col("action") == "end", F.col("at"))).alias("_end"))
    nxt = _fold(sessions, agg, {
        "status": F.coalesce("_status", "status"),
        "end_time": F.coalesce("_end", "end_time"),
    })
    return nxt, rejected


def apply_alert_events(alerts: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Acknowledge and close requests; ``released`` marks OPEN alerts that changed.

    Other actions are rejected with ``unknown_action``, unknown ids with
    ``unknown_id``. Releases re-arm alerting for the alert's (stop, type).
    """
    ev = distinct_changes(changes).where(F.col("entity") == "alert")
    bad_action = ev.where(~F.col("action").isin(*ALERT_ACTIONS)).withColumn("reason", F.lit("unknown_action"))
    good = ev.where(F.col("action").isin(*ALERT_ACTIONS)).withColumn("new_status", _mapped(F.col("action"), ALERT_ACTIONS))
    valid, unknown = split_known(good, alerts)
    agg = valid.groupBy("target_id").agg(last_value(F.col("new_status")).alias("_status"),
                                         last_value(F.col("at")).alias("_at"))
    j = alerts.join(agg.withColumnRenamed("target_id", "_tid"), F.col("id") == F.col("_tid"), "left")
    nxt = j.select(*[F.coalesce("_status", "alert_status").alias(c) if c == "alert_status"
                     else F.coalesce("_at", "updated_at").alias(c) if c == "updated_at" else F.col(c)
                     for c in alerts.columns],
                   ((F.col("alert_status") == "OPEN") & F.col("_tid").isNotNull()).alias("released"))
    rejected = bad_action.drop("new_status").unionByName(unknown.drop("new_status"))
    return nxt, rejected


def releases(alert_events_result: DataFrame) -> DataFrame:
    """(stop, type) keys re-armed by acknowledging or closing an OPEN alert."""
    return alert_events_result.where("released").select("delivery_order_id", "alert_type").distinct()


def apply_incident_events(incidents: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The last acknowledgement and the last closure each set their own time."""
    ev = (distinct_changes(changes)
          .where((F.col("entity") == "incident") & F.col("action").isin("acknowledge", "close")))
    valid, rejected = split_known(ev, incidents)
    agg = valid.groupBy("target_id").agg(
        last_value(F.when(F.col("action") == "acknowledge", F.col("at"))).alias("_ack"),
        last_value(F.when(F.col("action") == "close", F.col("at"))).alias("_close"),
        last_value(F.col("at")).alias("_at"))
    nxt = _fold(incidents, agg, {
        "acknowledged_at": F.coalesce("_ack", "acknowledged_at"),
        "closed_at": F.coalesce("_close", "closed_at"),
        "updated_at": F.coalesce("_at", "updated_at"),
    })
    return nxt, rejected


# Patchable fields per entity: (payload key, column, Spark type).
PATCH_FIELDS = {
    "trip": (("status", "status", "string"), ("vehicleId", "vehicle_id", "bigint"),
             ("deviceId", "device_id", "bigint"), ("driverId", "driver_id", "bigint"),
             ("originPointId", "origin_point_id", "bigint"), ("scheduledAt", "scheduled_at", "timestamp")),
    "vehicle": (("status", "status", "string"), ("odometerKm", "odometer_km", "decimal(12,2)"),
                ("plate", "plate", "string"), ("type", "type", "string")),
    "device": (("firmware", "firmware", "string"), ("online", "online", "boolean")),
}


def _payload_value(parsed: Column, key: str, kind: str) -> Column:
    value = field(parsed, key)
    if kind == "string":
        return json_string(value)
    if kind == "timestamp":
        return F.try_to_timestamp(json_string(value))
    return F.try_variant_get(value, "$", kind)


def apply_patches(table: DataFrame, changes: DataFrame, entity: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Partial updates: per field the value of the highest-seq patch that gives it wins.

    Null or absent fields never clear a value. ``updated_at`` takes the time of
    the target's last patch. Returns ``(next_table, patched_ids, rejected)``.
    """
    ev = distinct_changes(changes).where((F.col("entity") == entity) & (F.col("action") == "patch"))
    valid, rejected = split_known(ev, table)
    parsed = F.try_parse_json(F.col("payload"))
    fields = PATCH_FIELDS[entity]
    typed = valid.select("target_id", "seq", "at",
                         *[_payload_value(parsed, key, kind).alias(f"_{col}") for key, col, kind in fields])
    agg = typed.groupBy("target_id").agg(*[last_value(F.col(f"_{col}")).alias(f"_{col}") for _, col, _ in fields],
                                         last_value(F.col("at")).alias("_at"))
    updates = {col: F.coalesce(f"_{col}", col) for _, col, _ in fields}
    if "updated_at" in table.columns:
        updates["updated_at"] = F.coalesce("_at", "updated_at")
    nxt = _fold(table, agg, updates)
    return nxt, agg.select(F.col("target_id").alias("id")), rejected


def patch_delivery_orders(stops: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stop updates: status is the last given; limits and location are rebuilt from the
    last patch alone, so keys it omits are erased.

    Returns ``(next_stops, patched_rows, rejected)`` where ``patched_rows`` has
    the decoded limits and location of each patched stop.
    """
    ev = distinct_changes(changes).where((F.col("entity") == "delivery_order") & (F.col("action") == "patch"))
    valid, rejected = split_known(ev, stops)
    parsed = F.try_parse_json(F.col("payload"))
    limit_keys = ("minTemperature", "maxTemperature", "minHumidity", "maxHumidity", "maxVibration")
    rebuilt = F.struct(*[lenient_number(field(parsed, k)).alias(k) for k in limit_keys])
    place = F.struct(json_string(field(parsed, "address")).alias("address"),
                     lenient_number(field(parsed, "latitude")).alias("latitude"),
                     lenient_number(field(parsed, "longitude")).alias("longitude"))
    typed = valid.select("target_id", "seq", "at", json_string(field(parsed, "status")).alias("_st"),
                         rebuilt.alias("_lim"), place.alias("_loc"))
    agg = typed.groupBy("target_id").agg(
        last_value(F.col("_st")).alias("_status"),
        F.max_by(F.struct("_lim", "_loc"), F.col("seq")).alias("_last"),
        last_value(F.col("at")).alias("_at"))
    hit = F.col("_tid").isNotNull()
    nxt = _fold(stops, agg, {
        "status": F.coalesce("_status", "status"),
        "order_thresholds": F.when(hit, F.to_json(F.col("_last._lim"))).otherwise(F.col("order_thresholds")),
        "location": F.when(hit, F.to_json(F.col("_last._loc"))).otherwise(F.col("location")),
        "updated_at": F.coalesce("_at", "updated_at"),
    })
    j = stops.join(agg.withColumnRenamed("target_id", "_tid"), F.col("id") == F.col("_tid"))
    patched = j.select(
        "id", F.coalesce("_status", "status").alias("status"),
        F.col("_last._lim.minTemperature").alias("min_temperature"),
        F.col("_last._lim.maxTemperature").alias("max_temperature"),
        F.col("_last._lim.minHumidity").alias("min_humidity"),
        F.col("_last._lim.maxHumidity").alias("max_humidity"),
        F.col("_last._lim.maxVibration").alias("max_vibration"),
        F.col("_last._loc.address").alias("address"), F.col("_last._loc.latitude").alias("latitude"),
        F.col("_last._loc.longitude").alias("longitude"))
    return nxt, patched, rejected


def apply_device_assignments(vehicles: DataFrame, devices: DataFrame, changes: DataFrame
                             ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Assign and unassign requests: the last action per (vehicle, IMEI) decides the link,
    the last action per IMEI decides the device's plate.

    Assigning needs both the vehicle and a device with the IMEI. Unassigning
    clears the plate even when it names another vehicle, and earlier links to
    other vehicles remain. Returns ``(links, next_devices, rejected)``.
    """
    ev = (distinct_changes(changes).where((F.col("entity") == "vehicle") & F.col("action").isin("assign", "unassign"))
          .withColumn("imei", json_string(field(F.try_parse_json(F.col("payload")), "imei"))))
    veh = vehicles.select(F.col("id").alias("target_id"), F.col("plate").alias("_plate"))
    dev = devices.select(F.col("imei").alias("_dimei"))
    j = ev.join(veh, "target_id", "left").join(dev, F.col("imei") == F.col("_dimei"), "left")
    assign = F.col("action") == "assign"
    reason = (F.when(F.col("imei").isNull(), F.lit("missing_imei"))
              .when(assign & F.col("_plate").isNull(), F.lit("unknown_vehicle"))
              .when(assign & F.col("_dimei").isNull(), F.lit("unknown_device")))
    checked = j.withColumn("reason", reason)
    valid = checked.where(F.col("reason").isNull())
    rejected = checked.where(F.col("reason").isNotNull()).select(*changes.columns, "reason")
    per_pair = valid.groupBy("target_id", "imei").agg(F.max_by("action", "seq").alias("_last"))
    start = (vehicles.select(F.col("id").alias("target_id"), F.explode("device_imeis").alias("imei"))
             .where(F.col("imei").isNotNull()).distinct())
    kept = start.join(per_pair, ["target_id", "imei"], "left_anti")
    added = per_pair.where(F.col("_last") == "assign").select("target_id", "imei")
    links = kept.unionByName(added)
    per_imei = (valid.groupBy("imei").agg(F.max_by(F.struct("action", "_plate"), "seq").alias("_l"))
                .select(F.col("imei").alias("_pimei"),
                        F.when(F.col("_l.action") == "assign", F.col("_l._plate")).alias("_newplate")))
    nxt_devices = devices.join(per_imei, devices.imei == per_imei._pimei, "left").select(
        *[F.when(F.col("_pimei").isNotNull(), F.col("_newplate")).otherwise(F.col("vehicle_plate")).alias(c)
          if c == "vehicle_plate" else F.col(c) for c in devices.columns])
    plates = nxt_devices.select(F.col("imei"), F.col("vehicle_plate").alias("device_plate"))
    out = links.join(plates, "imei", "left").select(F.col("target_id").alias("vehicle_id"), "imei", "device_plate")
    return out, nxt_devices, rejected


def register_vehicles(rows: DataFrame, devices: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Vehicle registrations spread into capability and device link tables.

    A row needs plate, type and status. Devices listed by a vehicle get its
    plate; when several vehicles list one IMEI the highest vehicle id wins.
    Returns ``(links, accepted_vehicles, next_devices, rejected)``.
    """
    ok = (non_empty(F.col("plate")).isNotNull() & non_empty(F.col("type")).isNotNull()
          & non_empty(F.col("status")).isNotNull())
    accepted = rows.where(ok)
    rejected = rows.where(~ok).withColumn("reason", F.lit("missing_field"))
    caps = (accepted.select(F.col("id").alias("vehicle_id"), F.explode("capabilities").alias("value"))
            .where(F.col("value").isNotNull()).distinct()
            .select("vehicle_id", F.lit("capability").alias("kind"), "value",
                    F.lit(None).cast("boolean").alias("device_found")))
    imeis = (accepted.select(F.col("id").alias("vehicle_id"), "plate", F.explode("device_imeis").alias("value"))
             .where(F.col("value").isNotNull()).distinct())
    known = devices.select(F.col("imei").alias("value")).distinct().withColumn("device_found", F.lit(True))
    dev_links = (imeis.join(known, "value", "left")
                 .select("vehicle_id", F.lit("device").alias("kind"), "value",
                         F.coalesce("device_found", F.lit(False)).alias("device_found")))
    winner = (imeis.groupBy(F.col("value").alias("_wimei"))
              .agg(F.max_by("plate", "vehicle_id").alias("_wplate")))
    nxt_devices = devices.join(winner, devices.imei == winner._wimei, "left").select(
        *[F.coalesce("_wplate", "vehicle_plate").alias(c) if c == "vehicle_plate" else F.col(c)
          for c in devices.columns])
    return caps.unionByName(dev_links), accepted, nxt_devices, rejected


def purge_trips(trips: DataFrame, stops: DataFrame, alerts: DataFrame, keys: DataFrame
                ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete trips and their stops unless a stop has an alert (then the trip is blocked).

    Sessions and telemetry outlive trips and are untouched. Returns
    ``(outcomes, next_trips, next_stops)``.
    """
    wanted = keys.select(F.col("id").alias("trip_id")).distinct().join(
        trips.select(F.col("id").alias("trip_id")), "trip_id", "left_semi")
    alerted_stops = alerts.where(F.col("delivery_order_id").isNotNull()).select(
        F.col("delivery_order_id").alias("id")).distinct()
    stop_info = (stops.join(wanted, "trip_id", "left_semi")
                 .join(alerted_stops.withColumn("_alerted", F.lit(True)), "id", "left")
                 .groupBy("trip_id").agg(F.count(F.lit(1)).alias("_n"),
                                         F.max(F.coalesce("_alerted", F.lit(False))).alias("_blocked")))
    outcomes = wanted.join(stop_info, "trip_id", "left").select(
        "trip_id",
        F.when(F.coalesce("_blocked", F.lit(False)), F.lit("blocked")).otherwise(F.lit("deleted")).alias("outcome"),
        F.when(F.coalesce("_blocked", F.lit(False)), F.lit(0)).otherwise(F.coalesce("_n", F.lit(0)))
        .cast("long").alias("stops_deleted"))
    deleted = outcomes.where(F.col("outcome") == "deleted").select("trip_id")
    next_trips = trips.join(deleted.select(F.col("trip_id").alias("id")), "id", "left_anti")
    next_stops = stops.join(deleted, "trip_id", "left_anti")
    return outcomes, next_trips, next_stops


def _candidate_code(salt: str, attempt: Column) -> Column:
    return F.upper(F.substring(F.sha2(F.concat_ws(":", F.lit(salt), F.col("id").cast("string"),
                                                  attempt.cast("string")), 256), 1, 12))


def backfill_tracking_codes(trips: DataFrame, salt: str) -> DataFrame:
    """Trips with no tracking code get a 12-digit upper-case hex code from a salted hash.

    The same salt and input give the same codes. A code that collides
    (case-insensitively) with a stored code or another new code is drawn
    again with the next attempt number until every trip has one; the lowest id keeps a contested code.
    Each attempt is one distributed join; with 48-bit codes a second attempt is
    almost never needed.
    """
    stored = trips.where(F.col("tracking_code").isNotNull()).select(F.upper("tracking_code").alias("_code")).distinct()
    pending = trips.where(F.col("tracking_code").isNull()).select("id").withColumn("_attempt", F.lit(0))
    settled = None
    taken = stored
    while True:
        drawn = pending.withColumn("_code", _candidate_code(salt, F.col("_attempt")))
        clash_stored = drawn.join(taken, "_code", "left_semi").select("id")
        first_owner = drawn.groupBy("_code").agg(F.min("id").alias("_owner"))
        own = drawn.join(first_owner, "_code").where(F.col("id") == F.col("_owner"))
        ok = own.join(clash_stored, "id", "left_anti").select("id", "_code")
        settled = ok if settled is None else settled.unionByName(ok)
        pending = drawn.join(ok, "id", "left_anti").select("id", (F.col("_attempt") + 1).alias("_attempt"))
        if pending.isEmpty():
            break
        taken = taken.unionByName(ok.select("_code"))
    j = trips.join(settled.withColumnRenamed("id", "_sid"), F.col("id") == F.col("_sid"), "left")
    return j.select(*[F.coalesce("tracking_code", "_code").alias(c) if c == "tracking_code" else F.col(c)
                      for c in trips.columns],
                    F.col("_code").isNotNull().alias("filled"))

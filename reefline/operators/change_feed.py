"""A whole feed of record changes applied to every table it names, in one pass.

Changes are checked once, against the ids of all tables together, and folded to one row per
record they touch. Each table then takes its next version from that small result. As the last
value of each field wins, one run gives the same tables as the same feed in two parts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reefline import schemas
from reefline.functions.jsonvals import field, json_string, limits_of, location_of, parsed_object, variant_type
from reefline.operators.changes import (
    ALERT_ACTIONS, PATCH_FIELDS, SESSION_ACTIONS, TRIP_ACTIONS, _payload_value, distinct_changes, first_value, last_value)

TABLES = {"trip": "trips", "delivery_order": "delivery_orders", "monitoring_session": "monitoring_sessions", "alert": "alerts",
          "incident": "incidents", "vehicle": "vehicles", "device": "devices"}
STATUS_COLUMNS = {"trip": "status", "delivery_order": "status", "monitoring_session": "status", "alert": "alert_status",
                  "vehicle": "status"}
# The status that an action sets; null for actions that set none.
ACTIONS: dict[str, dict[str, str | None]] = {
    "trip": {**TRIP_ACTIONS, "patch": None},
    "delivery_order": {"deliver": "DELIVERED", "patch": None},
    "monitoring_session": SESSION_ACTIONS,
    "alert": ALERT_ACTIONS,
    "incident": {"acknowledge": None, "close": None},
    "vehicle": {"patch": None, "assign": None, "unassign": None},
    "device": {"patch": None},
}
PATCHED_STATUSES = {"trip": schemas.TRIP_STATUSES, "delivery_order": schemas.STOP_STATUSES, "vehicle": schemas.VEHICLE_STATUSES}
KEY = ["entity", "target_id"]


@dataclass
class FeedResult:
    """What a feed of changes leads to."""

    tables: dict[str, DataFrame]    # the next version of each table, by its name
    statuses: DataFrame             # one row per record whose status was set
    rejected: DataFrame             # changes that were not applied, with a reason


def _is(entity: str, *actions: str) -> Column:
    return (F.col("entity") == entity) & F.col("action").isin(*actions)


def checked_changes(tables: Mapping[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Each change with the ``reason`` why it can't be applied, else null, and the ``status`` it sets, if any.

    Reasons, the first that applies: ``unknown_entity``, ``unknown_action``, ``unknown_id``, ``bad_status``; for
    device assignments also ``missing_imei`` and ``unknown_device``.
    """
    records = None
    for entity, name in TABLES.items():
        status = F.col(STATUS_COLUMNS[entity]) if entity in STATUS_COLUMNS else F.lit(None).cast("string")
        ids = tables[name].select(F.lit(entity).alias("entity"), F.col("id").alias("target_id"), status.alias("stored_status"),
                                  F.lit(True).alias("_known"))
        records = ids if records is None else records.unionByName(ids)
    patch = F.col("action").isin("patch", "assign", "unassign")
    read = distinct_changes(changes).withColumn("_payload", F.when(patch, parsed_object(F.col("payload")))).join(records, KEY, "left")
    given = field(F.col("_payload"), "status")
    patched = F.when(given.isNotNull() & (variant_type(given) != "VOID"), F.coalesce(json_string(given), F.lit("")))
    allowed, action_status, listed = F.lit(True), F.lit(None).cast("string"), F.lit(False)
    for entity, actions in ACTIONS.items():
        listed = listed | _is(entity, *actions)
        for action, status in actions.items():
            if status:
                action_status = F.when(_is(entity, action), F.lit(status)).otherwise(action_status)
    for entity, statuses in PATCHED_STATUSES.items():
        set_here = _is(entity, "patch") & F.col("_patched").isNotNull()
        allowed = F.when(set_here, F.col("_patched").isin(*statuses)).otherwise(allowed)
        action_status = F.when(set_here, F.col("_patched")).otherwise(action_status)
    reason = (F.when(~F.col("entity").isin(*ACTIONS), F.lit("unknown_entity")).when(~listed, F.lit("unknown_action"))
              .when(F.col("_known").isNull(), F.lit("unknown_id")).when(~allowed, F.lit("bad_status")))
    checked = read.withColumn("_patched", patched).select(
        *changes.columns, "stored_status", action_status.alias("status"), reason.alias("reason"),
        json_string(field(F.col("_payload"), "imei")).alias("imei"))
    assigning = F.col("reason").isNull() & F.col("action").isin("assign", "unassign")
    imeis = tables["devices"].select("imei", F.lit(True).alias("_device"))
    assignments = checked.where(assigning).join(imeis, "imei", "left").withColumn("reason", F.when(
        F.col("imei").isNull(), F.lit("missing_imei")).when(
        (F.col("action") == "assign") & F.col("_device").isNull(), F.lit("unknown_device")))
    return checked.where(~assigning).unionByName(assignments.drop("_device"))


def set_statuses(valid: DataFrame) -> DataFrame:
    """Per record whose status was set: the one before and after, when it was set last, and how often."""
    return valid.where(F.col("status").isNotNull()).groupBy("entity", F.col("target_id").alias("id")).agg(
        F.max("stored_status").alias("stored_status"), F.max_by("status", "seq").alias("status"),
        F.max("seq").alias("status_seq"), F.max_by("at", "seq").alias("status_at"), F.count(F.lit(1)).alias("status_changes"))


def fold_changes(valid: DataFrame) -> DataFrame:
    """One row per touched record with the values that its changes leave."""
    at = F.col("at")
    payload = F.col("_payload")
    fields = [(entity, column, _payload_value(payload, key, kind)) for entity, fields in PATCH_FIELDS.items()
              for key, column, kind in fields if column != "status"]
    rows = valid.withColumn("_payload", F.when(F.col("action") == "patch", parsed_object(F.col("payload")))).select(
        *KEY, "seq", "at", "status",
        *(F.when(_is(entity, *actions), at).alias(name) for name, entity, actions in (
            ("_started", "trip", ["start"]), ("_completed", "trip", ["complete"]), ("_delivered", "delivery_order", ["deliver"]),
            ("_ended", "monitoring_session", ["end"]), ("_acknowledged", "incident", ["acknowledge"]), ("_closed", "incident", ["close"]))),
        *(F.when(F.col("entity") == entity, value).alias(f"_{column}") for entity, column, value in fields),
        F.when(_is("delivery_order", "patch"), F.struct(limits_of(payload).alias("limits"), location_of(payload).alias("location"))).alias("_stop"))
    return rows.groupBy(*KEY).agg(
        last_value(F.col("status")).alias("_status"), last_value(at).alias("_at"),
        *(first_value(F.col(name)).alias(name) for name in ("_started", "_delivered")),
        *(last_value(F.col(name)).alias(name) for name in ("_completed", "_ended", "_acknowledged", "_closed", "_stop")),
        *(last_value(F.col(f"_{column}")).alias(f"_{column}") for _, column, _ in fields))


def _latest(*names: str) -> Column:
    return F.coalesce(*names)


def _updates() -> dict[str, dict[str, Column]]:
    """For each entity, how the columns of its table follow from the stored ones and the folded changes."""
    touched = {"updated_at": _latest("_at", "updated_at")}
    patched = {entity: {column: _latest(f"_{column}", column) for _, column, _ in fields if column != "status"}
               for entity, fields in PATCH_FIELDS.items()}
    limits = F.struct(*(F.col(f"_stop.limits.{name}").alias(key) for name, key in schemas.LIMIT_KEYS.items()))
    has_stop = F.col("_stop").isNotNull()
    return {
        "trip": {"status": _latest("_status", "status"), "started_at": _latest("started_at", "_started"),
                 "completed_at": _latest("_completed", "completed_at"), **patched["trip"], **touched},
        "delivery_order": {"status": _latest("_status", "status"), "arrival_at": _latest("arrival_at", "_delivered"),
                           "order_thresholds": F.when(has_stop, F.to_json(limits)).otherwise(F.col("order_thresholds")),
                           "location": F.when(has_stop, F.to_json("_stop.location")).otherwise(F.col("location")), **touched},
        "monitoring_session": {"status": _latest("_status", "status"), "end_time": _latest("_ended", "end_time")},
        "alert": {"alert_status": _latest("_status", "alert_status"), **touched},
        "incident": {"acknowledged_at": _latest("_acknowledged", "acknowledged_at"), "closed_at": _latest("_closed", "closed_at"), **touched},
        "vehicle": {"status": _latest("_status", "status"), **patched["vehicle"], **touched},
        "device": {**patched["device"], **touched},
    }


def _assigned(vehicles: DataFrame, valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The linked IMEIs of vehicles that gained or lost one, and the plates of the devices concerned.

    An assignment gives a device the plate that its vehicle has at that point of the feed.
    """
    plate = F.when(F.col("action") == "patch", json_string(field(parsed_object(F.col("payload")), "plate")))
    so_far = Window.partitionBy("target_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    requests = valid.where(_is("vehicle", "patch", "assign", "unassign")).withColumn(
        "_plate", F.last(plate, ignorenulls=True).over(so_far)).where(F.col("action") != "patch").join(
        vehicles.select(F.col("id").alias("target_id"), F.col("plate").alias("_stored")), "target_id")
    last = F.struct("action", F.coalesce("_plate", "_stored").alias("plate"))
    plates = requests.groupBy("imei").agg(F.max_by(last, "seq").alias("_last")).select(
        "imei", F.when(F.col("_last.action") == "assign", F.col("_last.plate")).alias("_plate_now"), F.lit(True).alias("_moved"))
    pairs = requests.groupBy("target_id", "imei").agg(F.max_by("action", "seq").alias("_last"))
    stored = vehicles.select(F.col("id").alias("target_id"), F.explode("device_imeis").alias("imei")).join(
        pairs.select("target_id").distinct(), "target_id", "left_semi")
    links = stored.withColumn("_last", F.lit(None).cast("string")).unionByName(pairs).groupBy("target_id", "imei").agg(
        F.max("_last").alias("_last")).groupBy("target_id").agg(F.sort_array(F.collect_list(F.when(
            F.coalesce("_last", F.lit("assign")) == "assign", F.col("imei")))).alias("_imeis"))
    return links, plates


def apply_change_feed(tables: Mapping[str, DataFrame], changes: DataFrame,
                      materialize: Callable[[DataFrame], DataFrame] | None = None) -> FeedResult:
    """Apply ``changes`` to the seven tables that they may name, in the order of ``seq``.

    ``materialize`` (for example ``DataFrame.checkpoint``) is applied to the checked and to the folded changes, which every
    table reads.
    """
    keep = materialize or (lambda df: df)
    checked = keep(checked_changes(tables, changes))
    valid = checked.where(F.col("reason").isNull())
    folded, updates = keep(fold_changes(valid)), _updates()
    result = {}
    for entity, name in TABLES.items():
        table = tables[name]
        own = folded.where(F.col("entity") == entity).drop("entity")
        joined = table.join(own, table["id"] == own["target_id"], "left")
        result[name] = joined.select(*(updates[entity].get(column, F.col(column)).cast(table.schema[column].dataType).alias(column)
                                       for column in table.columns))
    links, plates = _assigned(tables["vehicles"], valid)
    vehicles, devices = result["vehicles"], result["devices"]
    result["vehicles"] = vehicles.join(links, vehicles["id"] == links["target_id"], "left").withColumn(
        "device_imeis", F.coalesce("_imeis", "device_imeis")).select(*vehicles.columns)
    result["devices"] = devices.join(plates, "imei", "left").withColumn(
        "vehicle_plate", F.when(F.col("_moved"), F.col("_plate_now")).otherwise(F.col("vehicle_plate"))).select(*devices.columns)
    return FeedResult(result, set_statuses(valid), checked.where(F.col("reason").isNotNull()).select(*changes.columns, "reason"))

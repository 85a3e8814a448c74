"""Validation of creation requests for the domain entities.

A request is ``(seq, entity, payload)`` with a camelCase JSON payload. Each is
checked for its required fields (empty strings count as missing), gets its
defaults, and has flat location and limit fields packed into the JSON columns
the tables store; a nested ``location`` or ``orderThresholds`` object wins over
flat fields. The result carries the record as JSON in the table's own layout,
or a reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefline.functions.jsonvals import field, lenient_number, variant_type
from reefline.functions.text import non_empty

# entity -> (columns as (column, payload key, type), required keys, defaults by column)
ENTITIES: dict[str, tuple[tuple[tuple[str, str, str], ...], tuple[str, ...], dict[str, object]]] = {
    "trip": ((("merchant_id", "merchantId", "bigint"), ("driver_id", "driverId", "bigint"),
              ("device_id", "deviceId", "bigint"), ("vehicle_id", "vehicleId", "bigint"),
              ("origin_point_id", "originPointId", "bigint"), ("status", "status", "string"),
              ("tracking_code", "trackingCode", "string"), ("scheduled_at", "scheduledAt", "timestamp")),
             ("merchantId", "driverId"), {"status": "PLANNED"}),
    "delivery_order": ((("trip_id", "tripId", "bigint"), ("client_email", "clientEmail", "string"),
                        ("sequence_order", "sequenceOrder", "bigint"), ("arrival_at", "arrivalAt", "timestamp"),
                        ("status", "status", "string")),
                       ("tripId", "clientEmail", "sequenceOrder"), {"status": "PENDING"}),
    "origin_point": ((("name", "name", "string"),), ("name",), {}),
    "device": ((("imei", "imei", "string"), ("firmware", "firmware", "string"), ("online", "online", "boolean"),
                ("vehicle_plate", "vehiclePlate", "string"), ("device_secret", "deviceSecret", "string")),
               ("imei", "firmware", "deviceSecret"), {"online": False}),
    "merchant": ((("name", "name", "string"), ("contact_email", "contactEmail", "string"),
                  ("fiscal_address", "fiscalAddress", "string"), ("ruc", "ruc", "string"),
                  ("is_active", "isActive", "boolean")),
                 ("name", "contactEmail", "fiscalAddress", "ruc"), {"is_active": True}),
    "profile": ((("first_name", "firstName", "string"), ("last_name", "lastName", "string"),
                 ("user_id", "userId", "bigint"), ("phone_number", "phoneNumber", "string"),
                 ("document_type", "documentType", "string"), ("document", "document", "string")),
                ("firstName", "lastName", "userId"), {}),
    "monitoring_session": ((("device_id", "deviceId", "string"), ("trip_id", "tripId", "string"),
                            ("status", "status", "string")), ("deviceId", "tripId"), {"status": "ACTIVE"}),
    "alert": ((("delivery_order_id", "deliveryOrderId", "bigint"), ("alert_type", "alertType", "string"),
               ("alert_status", "alertStatus", "string")), ("alertType",), {"alert_status": "OPEN"}),
    "incident": ((("alert_id", "alertId", "bigint"), ("description", "description", "string")), ("alertId",), {}),
    "notification": ((("alert_id", "alertId", "bigint"), ("notification_channel", "notificationChannel", "string"),
                      ("message", "message", "string")), ("alertId",), {}),
}

LIMIT_FIELDS = ("minTemperature", "maxTemperature", "minHumidity", "maxHumidity", "maxVibration")
LOCATION_FIELDS = ("address", "latitude", "longitude")


def _text(parsed: Column, key: str) -> Column:
    value = field(parsed, key)
    kind = variant_type(value)
    return F.when(kind.isin("VOID") | value.isNull(), F.lit(None)).otherwise(F.try_variant_get(value, "$", "string"))


def _typed(parsed: Column, key: str, kind: str) -> Column:
    text = non_empty(_text(parsed, key))
    if kind == "timestamp":
        return F.try_to_timestamp(text)
    if kind == "boolean":
        return F.try_variant_get(field(parsed, key), "$", "boolean")
    return text.try_cast(kind) if kind != "string" else text


def _packed(parsed: Column, nested_key: str, keys: tuple[str, ...]) -> Column:
    """JSON of a nested object when given, else of the flat fields (numbers stay numbers)."""
    nested = field(parsed, nested_key)
    is_obj = variant_type(nested).startswith("OBJECT")
    flat = F.struct(*[(_text(parsed, k) if k == "address" else lenient_number(field(parsed, k))).alias(k)
                      for k in keys])
    return F.when(is_obj, F.to_json(nested)).otherwise(F.to_json(flat, {"ignoreNullFields": "false"}))


def load_records(requests: DataFrame, entity: str, tracking_salt: str) -> DataFrame:
    """Validate one entity's creation requests: ``(seq, payload)`` -> accepted record JSON or reason."""
    columns, required, defaults = ENTITIES[entity]
    parsed = F.try_parse_json(F.col("payload"))
    missing = [F.when(non_empty(_text(parsed, key)).isNull(), F.lit(f"missing_{key}")) for key in required]
    reason = F.when(parsed.isNull() | ~variant_type(parsed).startswith("OBJECT"), F.lit("bad_json")) \
        .otherwise(F.coalesce(*missing) if missing else F.lit(None).cast("string"))
    values = []
    for col, key, kind in columns:
        value = _typed(parsed, key, kind)
        if col in defaults:
            value = F.coalesce(value, F.lit(defaults[col]))
        if entity == "trip" and col == "tracking_code":
            value = F.coalesce(value, F.upper(F.substring(
                F.sha2(F.concat_ws(":", F.lit(tracking_salt), F.col("seq").cast("string")), 256), 1, 12)))
        values.append(value.alias(col))
    if entity == "delivery_order":
        values.append(F.nullif(_packed(parsed, "orderThresholds", LIMIT_FIELDS), F.lit("{}")).alias("order_thresholds"))
        values.append(_packed(parsed, "location", LOCATION_FIELDS).alias("location"))
    if entity == "origin_point":
        values.append(_packed(parsed, "location", LOCATION_FIELDS).alias("location"))
    record = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    return requests.select("seq", F.lit(entity).alias("entity"), reason.isNull().alias("accepted"),
                           reason.alias("reason"), F.when(reason.isNull(), record).alias("record"))


def load_all_records(requests: DataFrame, tracking_salt: str) -> DataFrame:
    """Validate requests of every entity type (column ``entity``) in one job."""
    parts = [load_records(requests.where(F.col("entity") == name), name, tracking_salt) for name in ENTITIES]
    unknown = (requests.where(~F.col("entity").isin(*ENTITIES))
               .select("seq", "entity", F.lit(False).alias("accepted"), F.lit("unknown_entity").alias("reason"),
                       F.lit(None).cast("string").alias("record")))
    out = unknown
    for p in parts:
        out = out.unionByName(p)
    return out

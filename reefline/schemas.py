"""Declared schemas of the domain tables and the enum value lists.

Timestamps are UTC instants (``TimestampType``); the session time zone should be
UTC so that printed values match stored ones.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampType()
LONG = T.LongType()
STR = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "device_messages": _struct(
        ("seq", LONG), ("received_at", TS), ("source", STR), ("kind", STR),
        ("header_imei", STR), ("header_secret", STR), ("body", STR)),
    "devices": _struct(
        ("id", LONG), ("imei", STR), ("firmware", STR), ("online", T.BooleanType()),
        ("vehicle_plate", STR), ("device_secret", STR), ("last_seen_at", TS),
        ("created_at", TS), ("updated_at", TS)),
    "vehicles": _struct(
        ("id", LONG), ("plate", STR), ("type", STR), ("status", STR),
        ("odometer_km", T.DecimalType(12, 2)), ("capabilities", T.ArrayType(STR)),
        ("device_imeis", T.ArrayType(STR)), ("created_at", TS), ("updated_at", TS)),
    "origin_points": _struct(
        ("id", LONG), ("name", STR), ("location", STR), ("created_at", TS), ("updated_at", TS)),
    "users": _struct(("id", LONG), ("email", STR), ("created_at", TS), ("updated_at", TS)),
    "trips": _struct(
        ("id", LONG), ("merchant_id", LONG), ("driver_id", LONG), ("device_id", LONG),
        ("vehicle_id", LONG), ("origin_point_id", LONG), ("status", STR),
        ("tracking_code", STR), ("scheduled_at", TS), ("started_at", TS),
        ("completed_at", TS), ("created_at", TS), ("updated_at", TS)),
    "delivery_orders": _struct(
        ("id", LONG), ("trip_id", LONG), ("client_email", STR), ("sequence_order", LONG),
        ("arrival_at", TS), ("order_thresholds", STR), ("location", STR), ("status", STR),
        ("created_at", TS), ("updated_at", TS)),
    "monitoring_sessions": _struct(
        ("id", LONG), ("device_id", STR), ("trip_id", STR), ("start_time", TS),
        ("end_time", TS), ("created_at", TS), ("status", STR)),
    "telemetry_data": _struct(
        ("id", LONG), ("monitoring_session_id", LONG), ("temperature", T.FloatType()),
        ("humidity", T.FloatType()), ("vibration", T.FloatType()), ("latitude", T.FloatType()),
        ("longitude", T.FloatType()), ("created_at", TS), ("inserted_at", TS), ("updated_at", TS)),
    "alerts": _struct(
        ("id", LONG), ("delivery_order_id", LONG), ("alert_type", STR), ("alert_status", STR),
        ("created_at", TS), ("updated_at", TS)),
    "incidents": _struct(
        ("id", LONG), ("alert_id", LONG), ("description", STR), ("created_at", TS),
        ("acknowledged_at", TS), ("closed_at", TS), ("inserted_at", TS), ("updated_at", TS)),
    "record_changes": _struct(
        ("seq", LONG), ("at", TS), ("entity", STR), ("action", STR), ("target_id", LONG),
        ("payload", STR)),
}

DOMAIN_TABLES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

# Columns each table guarantees to be filled; the data-quality job checks them.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "device_messages": ("kind", "received_at", "seq", "source"),
    "devices": ("created_at", "firmware", "id", "imei", "online", "updated_at"),
    "vehicles": ("capabilities", "created_at", "device_imeis", "id", "odometer_km", "plate",
                 "status", "type", "updated_at"),
    "origin_points": ("created_at", "id", "location", "name", "updated_at"),
    "users": ("created_at", "email", "id", "updated_at"),
    "trips": ("created_at", "driver_id", "id", "merchant_id", "status", "updated_at"),
    "delivery_orders": ("client_email", "created_at", "id", "sequence_order", "status",
                        "trip_id", "updated_at"),
    "monitoring_sessions": ("created_at", "device_id", "id", "status", "trip_id"),
    "telemetry_data": ("id", "inserted_at", "monitoring_session_id", "updated_at"),
    "alerts": ("alert_status", "alert_type", "created_at", "id", "updated_at"),
    "incidents": ("alert_id", "id", "inserted_at", "updated_at"),
    "record_changes": ("action", "at", "entity", "seq", "target_id"),
}

# Enum values in declaration order (the order dashboards sort by).
ALERT_TYPES = ("TEMPERATURE", "HUMIDITY", "VIBRATION", "GEOFENCE", "DELAY", "DISCONNECTION", "OTHER")
ALERT_STATUSES = ("OPEN", "ACKNOWLEDGED", "CLOSED")
NOTIFICATION_CHANNELS = ("EMAIL", "SMS", "PUSH", "WEBHOOK")
VEHICLE_TYPES = ("TRUCK", "VAN", "MOTORCYCLE", "CAR", "OTHER")
VEHICLE_STATUSES = ("AVAILABLE", "IN_TRIP", "MAINTENANCE", "INACTIVE")
SESSION_STATUSES = ("ACTIVE", "PAUSED", "ENDED")
TRIP_STATUSES = ("PLANNED", "IN_PROGRESS", "COMPLETED", "CANCELLED")
STOP_STATUSES = ("PENDING", "DELIVERED", "FAILED")
DOCUMENT_TYPES = ("DNI", "PASSPORT", "RUC", "OTHER")

# Default cold-chain limits used when a stop sets none.
DEFAULT_LIMITS = {
    "min_temperature": 2.0,
    "max_temperature": 8.0,
    "min_humidity": 20.0,
    "max_humidity": 85.0,
    "max_vibration": 5.0,
}
LIMIT_KEYS = {
    "min_temperature": "minTemperature",
    "max_temperature": "maxTemperature",
    "min_humidity": "minHumidity",
    "max_humidity": "maxHumidity",
    "max_vibration": "maxVibration",
}

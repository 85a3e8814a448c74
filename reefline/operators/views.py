"""Listings, lookups and searches over single tables.

Listings that number rows use :func:`descending_rank`, which spreads the
numbering over many tasks instead of one global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefline.functions.jsonvals import decode_location
from reefline.functions.ranking import descending_rank

DEVICE_PUBLIC = ("id", "imei", "firmware", "online", "vehicle_plate", "last_seen_at", "created_at", "updated_at")


def lookup(table: DataFrame, keys: DataFrame, by: str, public: tuple[str, ...] | None = None) -> DataFrame:
    """Bulk fetch of rows whose ``by`` column equals one of the keys (column ``by`` of ``keys``).

    Only ``public`` columns are returned (all when omitted); keys with no row give nothing.
    """
    wanted = keys.select(by).where(F.col(by).isNotNull()).distinct()
    rows = table.join(wanted, by, "left_semi")
    return rows.select(*(public or table.columns))


def list_table(table: DataFrame, public: tuple[str, ...] | None = None, newest_first: bool = True) -> DataFrame:
    """A whole listing with a rank column: highest id first, or lowest first when not ``newest_first``."""
    cols = list(public or table.columns)
    if newest_first:
        return descending_rank(table.select(*cols), "id").select("id", "rank", *[c for c in cols if c != "id"])
    flipped = table.select(*cols).withColumn("_neg", -F.col("id"))
    return descending_rank(flipped, "_neg").drop("_neg").select("id", "rank", *[c for c in cols if c != "id"])


def list_devices(devices: DataFrame) -> DataFrame:
    """Every device with public columns (never the secret), ranked newest first."""
    return descending_rank(devices.select(*DEVICE_PUBLIC), "id").select(
        "id", "rank", "imei", "firmware", "online", "vehicle_plate", "last_seen_at")


def lookup_devices_by_imei(devices: DataFrame, imeis: DataFrame) -> DataFrame:
    """Devices whose IMEI equals a key exactly; unknown keys give nothing."""
    keys = imeis.select(F.col("imei")).where(F.col("imei").isNotNull()).distinct()
    return devices.join(keys, "imei", "left_semi").select(*DEVICE_PUBLIC)


def filter_devices(devices: DataFrame, online: object = "true") -> DataFrame:
    """Only boolean true or the exact string 'true' selects online devices."""
    wanted = online is True or online == "true"
    picked = devices.where(F.col("online") == F.lit(wanted))
    return descending_rank(picked.select("id", "imei", "online", "last_seen_at"), "id").select(
        "id", "rank", "imei", "online", "last_seen_at")


def search_trips(trips: DataFrame, merchant_id=None, driver_id=None, vehicle_id=None,
                 origin_point_id=None, status=None) -> DataFrame:
    """Trips equal to every given filter; null or empty filters are ignored."""
    out = trips
    for col, value in (("merchant_id", merchant_id), ("driver_id", driver_id), ("vehicle_id", vehicle_id),
                       ("origin_point_id", origin_point_id), ("status", status)):
        if value is None or value == "":
            continue
        out = out.where(F.col(col) == F.lit(value))
    cols = ("id", "merchant_id", "driver_id", "vehicle_id", "origin_point_id", "status", "tracking_code")
    return descending_rank(out.select(*cols), "id").select("id", "rank", *cols[1:])


def filter_alerts(alerts: DataFrame, alert_type: str | None = "TEMPERATURE",
                  alert_status: str | None = None) -> DataFrame:
    """Alerts of one type, or else one status; exact equality."""
    if alert_type:
        picked = alerts.where(F.col("alert_type") == F.lit(alert_type))
    elif alert_status:
        picked = alerts.where(F.col("alert_status") == F.lit(alert_status))
    else:
        picked = alerts
    cols = ("id", "delivery_order_id", "alert_type", "alert_status", "created_at")
    return descending_rank(picked.select(*cols), "id").select("id", "rank", *cols[1:])


def filter_vehicles(vehicles: DataFrame, status: str | None = "AVAILABLE", vehicle_type: str | None = None) -> DataFrame:
    """Vehicles with a status, or else a type; capabilities and IMEIs are not included."""
    if status:
        picked = vehicles.where(F.col("status") == F.lit(status))
    elif vehicle_type:
        picked = vehicles.where(F.col("type") == F.lit(vehicle_type))
    else:
        picked = vehicles
    cols = ("id", "plate", "type", "status", "odometer_km")
    return descending_rank(picked.select(*cols), "id").select("id", "rank", *cols[1:])


def filter_sessions(sessions: DataFrame, trip_id: str | None = None) -> DataFrame:
    """ACTIVE sessions, or every session whose trip text equals ``trip_id`` exactly."""
    picked = (sessions.where(F.col("status") == "ACTIVE") if trip_id is None
              else sessions.where(F.col("trip_id") == F.lit(trip_id)))
    cols = ("id", "device_id", "trip_id", "status", "start_time", "end_time")
    return descending_rank(picked.select(*cols), "id").select("id", "rank", *cols[1:])


def search_origin_points(origins: DataFrame, name: str | None = "norte") -> DataFrame:
    """Depots whose name contains the text case-insensitively ('%' and '_' stay wildcards)."""
    picked = origins if not name else origins.where(F.col("name").ilike(f"%{name}%"))
    loc = decode_location(F.col("location"))
    return picked.select("id", "name", loc["address"].alias("address"), loc["latitude"].alias("latitude"),
                         loc["longitude"].alias("longitude"))


def vehicle_inventory(vehicles: DataFrame) -> DataFrame:
    """Each vehicle with its distinct capabilities and IMEIs, sorted; empty arrays when none."""
    empty = F.array().cast("array<string>")
    return vehicles.select(
        "id", "plate", "type", "status", "odometer_km",
        F.array_sort(F.array_distinct(F.coalesce("capabilities", empty))).alias("capabilities"),
        F.array_sort(F.array_distinct(F.coalesce("device_imeis", empty))).alias("device_imeis"))


def match_identities(presented: DataFrame, users: DataFrame) -> DataFrame:
    """Presented emails (trimmed of spaces, tabs and line breaks) matched to users, ignoring case."""
    p = (presented.select(F.col("client_email")).where(F.col("client_email").isNotNull()).distinct()
         .withColumn("_k", F.lower(F.regexp_replace("client_email", r"^[ \t\r\n]+|[ \t\r\n]+$", ""))))
    u = users.select(F.col("id").alias("user_id"), "email", F.lower("email").alias("_k"))
    return p.join(u, "_k").select("client_email", "user_id", "email")


def latest_session_per_trip(sessions: DataFrame) -> DataFrame:
    """Highest-id session of each trip text, any status, and the trip's session count."""
    return (sessions.groupBy("trip_id")
            .agg(F.max_by(F.struct(F.col("id").alias("session_id"), "device_id", "status"), F.col("id")).alias("s"),
                 F.count(F.lit(1)).alias("sessions"))
            .select("trip_id", "s.session_id", "s.device_id", "s.status", "sessions"))


def session_telemetry(telemetry: DataFrame, session_ids: DataFrame) -> DataFrame:
    """Readings of the given sessions, ranked per session by arrival (highest id first)."""
    keys = session_ids.select(F.col("id").alias("monitoring_session_id")).distinct()
    rows = telemetry.join(keys, "monitoring_session_id", "left_semi").select(
        "monitoring_session_id", F.col("id").alias("telemetry_id"), "created_at", "inserted_at",
        *[F.col(m).cast("double").alias(m) for m in ("temperature", "humidity", "vibration")])
    ranked = descending_rank(rows, "telemetry_id", ["monitoring_session_id"])
    return ranked.select("monitoring_session_id", "telemetry_id", "rank", "created_at", "inserted_at",
                         "temperature", "humidity", "vibration")


def alert_trail(incidents: DataFrame, alert_ids: DataFrame, notifications: DataFrame | None = None) -> DataFrame:
    """Incidents (and, when given, notifications) of the given alerts, each kind ranked per
    alert newest first."""
    keys = alert_ids.select(F.col("id").alias("alert_id")).distinct()
    rows = incidents.join(keys, "alert_id", "left_semi").select(
        "alert_id", F.lit("incident").alias("kind"), F.col("id").alias("item_id"),
        F.col("description").alias("text"), F.col("inserted_at").alias("at"))
    if notifications is not None:
        rows = rows.unionByName(notifications.join(keys, "alert_id", "left_semi").select(
            "alert_id", F.lit("notification").alias("kind"), F.col("id").alias("item_id"),
            F.col("message").alias("text"), F.col("created_at").alias("at")))
    return descending_rank(rows, "item_id", ["alert_id", "kind"]).select(
        "alert_id", "kind", "item_id", "rank", "text", "at")

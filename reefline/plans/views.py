"""Dashboards, listings and lookups over a folder of domain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.operators import dashboards as D
from reefline.operators import rules
from reefline.operators import views as V
from reefline.operators.ingest import active_session_per_device as _active
from reefline.sources.tables import Tables


def latest_reading(spark: SparkSession, location: str, nulls_first: bool = True) -> DataFrame:
    """Newest reading of every session as the dashboards show it."""
    return D.latest_reading(Tables(spark, location).telemetry_data, nulls_first)


def trip_dashboard(spark: SparkSession, location: str, limit: int = 100) -> DataFrame:
    """The newest trip rows with origin, destination, vehicle, driver and first-stop alerts."""
    t = Tables(spark, location)
    return D.trip_dashboard(t.trips, t.origin_points, t.vehicles, t.users, t.delivery_orders, t.alerts, limit)


def trip_detail(spark: SparkSession, location: str, status: str = "IN_PROGRESS") -> DataFrame:
    """Dashboard rows for every trip in a status, whatever its age."""
    t = Tables(spark, location)
    keys = t.trips.where(F.col("status") == status).select("id")
    return D.trip_detail(t.trips, keys, t.origin_points, t.vehicles, t.users, t.delivery_orders, t.alerts)


def alert_dashboard(spark: SparkSession, location: str, trip_id: int | None = None, limit: int = 200) -> DataFrame:
    """The newest alert rows with trip, vehicle, severity and latest readings."""
    t = Tables(spark, location)
    return D.alert_dashboard(t.alerts, t.delivery_orders, t.trips, t.vehicles, t.monitoring_sessions,
                             t.telemetry_data, trip_id, limit)


def trips_summary(spark: SparkSession, location: str) -> DataFrame:
    """Trip counts per status."""
    return D.trips_summary(Tables(spark, location).trips)


def alerts_summary(spark: SparkSession, location: str) -> DataFrame:
    """Alert counts by status and by type."""
    return D.alerts_summary(Tables(spark, location).alerts)


def incidents_by_month(spark: SparkSession, location: str, months: int = 12) -> DataFrame:
    """Monthly incident counts of the newest months."""
    t = Tables(spark, location)
    return D.incidents_by_month(t.incidents, t.alerts, months)


def trip_cold_chain_report(spark: SparkSession, location: str) -> DataFrame:
    """Per-trip readings, breaches and open alerts."""
    t = Tables(spark, location)
    flat = rules.flatten_delivery_orders(t.delivery_orders)
    violations = rules.threshold_violations(t.telemetry_data, t.monitoring_sessions, flat)
    return D.trip_cold_chain_report(t.trips, t.delivery_orders, t.monitoring_sessions, t.telemetry_data,
                                    violations, t.alerts)


def public_tracking(spark: SparkSession, location: str) -> DataFrame:
    """Redacted trip views for every stored tracking code."""
    t = Tables(spark, location)
    codes = t.trips.where(F.col("tracking_code").isNotNull()).select(F.col("tracking_code").alias("code"))
    return D.public_tracking(t.trips, t.origin_points, t.delivery_orders, codes)


def alert_trail(spark: SparkSession, location: str) -> DataFrame:
    """Incidents of the OPEN alerts, newest first per alert."""
    t = Tables(spark, location)
    return V.alert_trail(t.incidents, t.alerts.where(F.col("alert_status") == "OPEN"))


def active_session_per_device(spark: SparkSession, location: str) -> DataFrame:
    """Current (highest-id ACTIVE) session per device text."""
    return _active(Tables(spark, location).monitoring_sessions)


def latest_session_per_trip(spark: SparkSession, location: str) -> DataFrame:
    """Latest session of every trip text."""
    return V.latest_session_per_trip(Tables(spark, location).monitoring_sessions)


def session_telemetry(spark: SparkSession, location: str) -> DataFrame:
    """Readings of the ACTIVE sessions, newest arrival first."""
    t = Tables(spark, location)
    return V.session_telemetry(t.telemetry_data, t.monitoring_sessions.where(F.col("status") == "ACTIVE"))


def lookup_devices_by_imei(spark: SparkSession, location: str) -> DataFrame:
    """Devices named by envelope IMEI headers."""
    t = Tables(spark, location)
    return V.lookup_devices_by_imei(t.devices, t.device_messages.select(F.col("header_imei").alias("imei")))


def search_trips(spark: SparkSession, location: str, merchant_id=3, driver_id=None, vehicle_id=None,
                 origin_point_id=None, status="IN_PROGRESS") -> DataFrame:
    """Trips matching optional equality filters, newest first."""
    return V.search_trips(Tables(spark, location).trips, merchant_id, driver_id, vehicle_id, origin_point_id, status)


def filter_alerts(spark: SparkSession, location: str, alert_type="TEMPERATURE", alert_status=None) -> DataFrame:
    """Alerts of one type or status, newest first."""
    return V.filter_alerts(Tables(spark, location).alerts, alert_type, alert_status)


def filter_devices(spark: SparkSession, location: str, online: object = "true") -> DataFrame:
    """Devices split by the online flag."""
    return V.filter_devices(Tables(spark, location).devices, online)


def filter_vehicles(spark: SparkSession, location: str, status="AVAILABLE", vehicle_type=None) -> DataFrame:
    """Vehicles with a status or type."""
    return V.filter_vehicles(Tables(spark, location).vehicles, status, vehicle_type)


def filter_sessions(spark: SparkSession, location: str, trip_id: str | None = None) -> DataFrame:
    """ACTIVE sessions, or all sessions of one trip text."""
    return V.filter_sessions(Tables(spark, location).monitoring_sessions, trip_id)


def search_origin_points(spark: SparkSession, location: str, name: str | None = "norte") -> DataFrame:
    """Depots whose name contains the text, with location flattened."""
    return V.search_origin_points(Tables(spark, location).origin_points, name)


def vehicle_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Vehicles with distinct capabilities and device IMEIs."""
    return V.vehicle_inventory(Tables(spark, location).vehicles)


def list_devices(spark: SparkSession, location: str) -> DataFrame:
    """All devices with public columns, newest first."""
    return V.list_devices(Tables(spark, location).devices)


def match_identities(spark: SparkSession, location: str) -> DataFrame:
    """Delivery contact emails matched to user accounts."""
    t = Tables(spark, location)
    return V.match_identities(t.delivery_orders, t.users)


def trip_documents(spark: SparkSession, location: str) -> DataFrame:
    """One nested document per trip: origin and ordered stops."""
    t = Tables(spark, location)
    return D.trip_documents(t.trips, t.origin_points, t.delivery_orders)

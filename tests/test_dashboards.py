"""Dashboards and views: ordering, limits, redaction and the surprising cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reefline.functions.ranking import descending_rank
from reefline.operators import dashboards as D
from reefline.operators import views as V

from .tables import at, table


def test_untimed_reading_is_newest(spark):
    tel = table(spark, "telemetry_data", [
        {"id": 1, "monitoring_session_id": 1, "created_at": at(5), "temperature": 4.0},
        {"id": 2, "monitoring_session_id": 1, "created_at": None, "temperature": 6.0},
        {"id": 3, "monitoring_session_id": 1, "created_at": at(1)}])
    assert D.latest_reading(tel).first().telemetry_id == 2
    assert D.latest_reading(tel, nulls_first=False).first().telemetry_id == 1


def _trip_tables(spark, n_trips=3):
    trips = table(spark, "trips", [{"id": i, "merchant_id": 1, "driver_id": 1, "status": "IN_PROGRESS",
                                    "created_at": at(i)} for i in range(1, n_trips + 1)])
    return dict(trips=trips, origins=table(spark, "origin_points", []), vehicles=table(spark, "vehicles", []),
                users=table(spark, "users", [{"id": 1, "email": ""}]))


def test_trip_without_first_stop_has_dash_and_no_alerts(spark):
    t = _trip_tables(spark, 1)
    stops = table(spark, "delivery_orders", [
        {"id": 1, "trip_id": 1, "sequence_order": 2, "status": "PENDING", "location": '{"address": "X"}'},
        {"id": 2, "trip_id": 1, "sequence_order": 3, "status": "PENDING"}])
    alerts = table(spark, "alerts", [{"id": 1, "delivery_order_id": 1, "alert_type": "TEMPERATURE", "alert_status": "OPEN"}])
    row = D.trip_dashboard(t["trips"], t["origins"], t["vehicles"], t["users"], stops, alerts).first()
    assert (row.destination, list(row.alerts), row.driver_name, row.cargo_type, row.distance) == ("—", [], "—", "General", 0.0)


def test_first_stops_with_two_locations_give_two_rows(spark):
    t = _trip_tables(spark, 1)
    stops = table(spark, "delivery_orders", [
        {"id": 1, "trip_id": 1, "sequence_order": 1, "status": "PENDING", "location": '{"address": "B", "latitude": 1}'},
        {"id": 2, "trip_id": 1, "sequence_order": 1, "status": "PENDING", "location": '{"latitude": 1, "address": "B"}'},
        {"id": 3, "trip_id": 1, "sequence_order": 1, "status": "PENDING", "location": '{"address": "A"}'}])
    alerts = table(spark, "alerts", [{"id": 1, "delivery_order_id": 2, "alert_type": "HUMIDITY", "alert_status": "OPEN"},
                                     {"id": 2, "delivery_order_id": 1, "alert_type": "DELAY", "alert_status": "OPEN"}])
    rows = D.trip_dashboard(t["trips"], t["origins"], t["vehicles"], t["users"], stops, alerts).collect()
    assert [(r.destination, list(r.alerts)) for r in rows] == [("A", []), ("B", ["DELAY", "HUMIDITY"])]


def test_trip_detail_returns_the_trip_asked_for(spark):
    t = _trip_tables(spark, 101)
    stops, alerts = table(spark, "delivery_orders", []), table(spark, "alerts", [])
    keys = spark.createDataFrame([(1,)], "id long")
    rows = D.trip_detail(t["trips"], keys, t["origins"], t["vehicles"], t["users"], stops, alerts).collect()
    assert [r.id for r in rows] == ["1"]
    top = D.trip_dashboard(t["trips"], t["origins"], t["vehicles"], t["users"], stops, alerts).collect()
    assert len(top) == 100 and top[0].id == "101"


def test_alert_repeats_per_session_of_its_trip(spark):
    stops = table(spark, "delivery_orders", [{"id": 1, "trip_id": 7, "sequence_order": 1, "status": "PENDING"}])
    trips = table(spark, "trips", [{"id": 7, "merchant_id": 1, "driver_id": 1, "status": "IN_PROGRESS", "device_id": 3}])
    sessions = table(spark, "monitoring_sessions", [{"id": 1, "trip_id": "7", "device_id": "x", "status": "ACTIVE"},
                                                    {"id": 2, "trip_id": "7", "device_id": "y", "status": "ENDED"}])
    tel = table(spark, "telemetry_data", [{"id": 1, "monitoring_session_id": 1, "temperature": 6.2, "created_at": at(1)}])
    alerts = table(spark, "alerts", [{"id": 9, "delivery_order_id": 1, "alert_type": "TEMPERATURE",
                                      "alert_status": "OPEN", "created_at": at(2)}])
    rows = D.alert_dashboard(alerts, stops, trips, table(spark, "vehicles", []), sessions, tel).collect()
    assert [(r.session_id, r.severity, r.device_id, r.resolved) for r in rows] == [(2, "HIGH", "3", False),
                                                                                   (1, "HIGH", "3", False)]
    assert abs(rows[1].value - 6.2) < 1e-6 and rows[0].value is None and rows[0].latitude == 0.0


def test_trips_summary_declaration_order(spark):
    trips = table(spark, "trips", [{"id": i, "status": s} for i, s in
                                   enumerate(["CANCELLED", "COMPLETED", "PLANNED", "IN_PROGRESS", "ODD"])])
    assert [r.status for r in D.trips_summary(trips).collect()] == ["PLANNED", "IN_PROGRESS", "COMPLETED",
                                                                    "CANCELLED", "ODD"]


def test_incident_months_numbered_before_the_limit(spark):
    alerts = table(spark, "alerts", [{"id": 1, "alert_type": "TEMPERATURE", "alert_status": "OPEN"}])
    incidents = table(spark, "incidents", [
        {"id": m, "alert_id": 1, "inserted_at": dt.datetime(2025 + (m - 1) // 12, (m - 1) % 12 + 1, 3,
                                                            tzinfo=dt.timezone.utc)} for m in range(1, 15)])
    rows = D.incidents_by_month(incidents, alerts).collect()
    assert [r.id for r in rows] == list(range(14, 2, -1))
    assert (rows[0].month, rows[0].year, rows[0].temperature_incidents) == ("Feb", 2026, 1)


def test_public_tracking_is_redacted(spark):
    trips = table(spark, "trips", [{"id": 1, "tracking_code": "abc123def456", "status": "PLANNED"}])
    stops = table(spark, "delivery_orders", [
        {"id": 2, "trip_id": 1, "sequence_order": 2, "status": "PENDING", "client_email": "x@example.test",
         "location": '{"address": "Two", "latitude": 1}'},
        {"id": 1, "trip_id": 1, "sequence_order": 1, "status": "PENDING", "location": '{"address": "One"}'}])
    codes = spark.createDataFrame([("ABC123DEF456",)], "code string")
    row = D.public_tracking(trips, table(spark, "origin_points", []), stops, codes).first()
    assert [s.address for s in row.stops] == ["One", "Two"]
    text = str(row.asDict(recursive=True))
    assert "example.test" not in text and "latitude" not in text and "'id'" not in text


def test_descending_rank_matches_row_number(spark):
    df = spark.range(1, 2001).select((F.col("id") * 7 % 2003).alias("id"), (F.col("id") % 3).alias("g"))
    ranked = {(r.g, r.id): r.rank for r in descending_rank(df, "id", ["g"], buckets=7).collect()}
    for g in range(3):
        ids = sorted((i for (gg, i) in ranked if gg == g), reverse=True)
        assert [ranked[(g, i)] for i in ids] == list(range(1, len(ids) + 1))


def test_vehicle_inventory_distinct_sorted(spark):
    veh = table(spark, "vehicles", [{"id": 1, "capabilities": ["b", "a", "b", "A "], "device_imeis": []}])
    row = V.vehicle_inventory(veh).first()
    assert (list(row.capabilities), list(row.device_imeis)) == (["A ", "a", "b"], [])


def test_lookup_and_listing(spark):
    devices = table(spark, "devices", [{"id": i, "imei": f"35{i}", "device_secret": "made-up"} for i in range(1, 6)])
    keys = spark.createDataFrame([("352",), ("354",), ("999",), (None,)], "imei string")
    got = V.lookup(devices, keys, "imei", ("id", "imei"))
    assert sorted(r.id for r in got.collect()) == [2, 4] and "device_secret" not in got.columns
    asc = {r.id: r.rank for r in V.list_table(devices, ("id", "imei"), newest_first=False).collect()}
    assert asc == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5}

"""Bulk record changes: last-wins folds, sticky times, links, purge and code backfill.

Change requests, IMEIs and salts below are made up for the tests.
"""

from __future__ import annotations


from reefline.operators import changes as C

from .tables import at, table


def change(seq, entity, action, target, payload=None, minutes=None):
    return {"seq": seq, "at": at(minutes if minutes is not None else seq), "entity": entity, "action": action,
            "target_id": target, "payload": payload}


def test_end_then_resume_keeps_end_time(spark):
    sessions = table(spark, "monitoring_sessions", [{"id": 1, "status": "ACTIVE"}])
    ch = table(spark, "record_changes", [change(1, "monitoring_session", "end", 1),
                                         change(2, "monitoring_session", "resume", 1),
                                         change(3, "monitoring_session", "end", 99)])
    nxt, rejected = C.apply_session_events(sessions, ch)
    row = nxt.first()
    assert (row.status, row.end_time) == ("ACTIVE", at(1).replace(tzinfo=None))
    assert [r.reason for r in rejected.collect()] == ["unknown_id"]


def test_trip_events_split_equals_one_batch(spark):
    trips = table(spark, "trips", [{"id": 1, "status": "PLANNED"}, {"id": 2, "status": "PLANNED"}])
    events = [change(1, "trip", "start", 1), change(2, "trip", "complete", 1), change(3, "trip", "start", 1),
              change(4, "trip", "complete", 1), change(5, "trip", "cancel", 2), change(6, "trip", "start", 2),
              change(7, "trip", "COMPLETE", 2)]
    one, _ = C.apply_trip_events(trips, table(spark, "record_changes", events))
    half, _ = C.apply_trip_events(trips, table(spark, "record_changes", events[:3]))
    two, _ = C.apply_trip_events(half, table(spark, "record_changes", events[3:]))
    cols = ["id", "status", "started_at", "completed_at", "updated_at"]
    assert sorted(one.select(cols).collect()) == sorted(two.select(cols).collect())
    first = {r.id: r for r in one.collect()}
    assert (first[1].status, first[1].started_at, first[1].completed_at) == (
        "COMPLETED", at(1).replace(tzinfo=None), at(4).replace(tzinfo=None))
    assert (first[2].status, first[2].completed_at) == ("IN_PROGRESS", None)


def test_stop_patch_erases_omitted_limits(spark):
    stops = table(spark, "delivery_orders", [{"id": 1, "trip_id": 1, "sequence_order": 1, "status": "PENDING",
                                              "order_thresholds": '{"maxTemperature": 5}',
                                              "location": '{"address": "Old"}'}])
    ch = table(spark, "record_changes", [change(1, "delivery_order", "patch", 1, '{"status": "FAILED"}')])
    nxt, patched, _ = C.patch_delivery_orders(stops, ch)
    row = patched.first()
    assert (row.status, row.max_temperature, row.address) == ("FAILED", None, None)


def test_patch_never_clears_and_last_given_wins(spark):
    devices = table(spark, "devices", [{"id": 1, "imei": "a", "firmware": "1.0", "online": True}])
    ch = table(spark, "record_changes", [
        change(1, "device", "patch", 1, '{"firmware": "2.0", "online": false}'),
        change(2, "device", "patch", 1, '{"firmware": null}'),
        change(3, "device", "PATCH", 1, '{"firmware": "9.9"}')])
    nxt, ids, _ = C.apply_patches(devices, ch, "device")
    row = nxt.first()
    assert (row.firmware, row.online, row.updated_at) == ("2.0", False, at(2).replace(tzinfo=None))


def test_assign_assign_unassign(spark):
    vehicles = table(spark, "vehicles", [{"id": 1, "plate": "A-1", "device_imeis": []},
                                         {"id": 2, "plate": "B-2", "device_imeis": []}])
    devices = table(spark, "devices", [{"id": 5, "imei": "350000000000005", "vehicle_plate": None}])
    p = '{"imei": "350000000000005"}'
    ch = table(spark, "record_changes", [change(1, "vehicle", "assign", 1, p), change(2, "vehicle", "assign", 2, p),
                                         change(3, "vehicle", "unassign", 1, p), change(4, "vehicle", "assign", 3, p)])
    links, nxt_devices, rejected = C.apply_device_assignments(vehicles, devices, ch)
    assert [(r.vehicle_id, r.device_plate) for r in links.collect()] == [(2, None)]
    assert nxt_devices.first().vehicle_plate is None
    assert [r.reason for r in rejected.collect()] == ["unknown_vehicle"]


def test_purge_blocks_trips_with_alerted_stops(spark):
    trips = table(spark, "trips", [{"id": 1, "status": "CANCELLED"}, {"id": 2, "status": "CANCELLED"}])
    stops = table(spark, "delivery_orders", [{"id": 10, "trip_id": 1}, {"id": 11, "trip_id": 1}, {"id": 20, "trip_id": 2}])
    alerts = table(spark, "alerts", [{"id": 1, "delivery_order_id": 20, "alert_type": "OTHER", "alert_status": "OPEN"}])
    out, next_trips, next_stops = C.purge_trips(trips, stops, alerts, trips.select("id"))
    assert sorted((r.trip_id, r.outcome, r.stops_deleted) for r in out.collect()) == [(1, "deleted", 2), (2, "blocked", 0)]
    assert [r.id for r in next_trips.collect()] == [2] and [r.id for r in next_stops.collect()] == [20]


def test_tracking_codes_unique_and_stable(spark):
    trips = table(spark, "trips", [{"id": i, "tracking_code": "abcdef123456" if i == 1 else None} for i in range(1, 300)])
    a = {r.id: (r.tracking_code, r.filled) for r in C.backfill_tracking_codes(trips, "made-up-salt").collect()}
    b = {r.id: (r.tracking_code, r.filled) for r in C.backfill_tracking_codes(trips, "made-up-salt").collect()}
    assert a == b and a[1] == ("abcdef123456", False)
    codes = [c.upper() for c, _ in a.values()]
    assert len(set(codes)) == len(codes)
    assert all(len(c) == 12 and all(ch in "0123456789ABCDEF" for ch in c) for c, f in a.values() if f)
    other = {r.id: r.tracking_code for r in C.backfill_tracking_codes(trips, "another-salt").collect()}
    assert other[2] != a[2][0]


def test_alert_events_release_and_reject(spark):
    alerts = table(spark, "alerts", [{"id": 1, "delivery_order_id": 7, "alert_type": "TEMPERATURE", "alert_status": "OPEN"},
                                     {"id": 2, "delivery_order_id": 8, "alert_type": "HUMIDITY", "alert_status": "CLOSED"}])
    ch = table(spark, "record_changes", [change(1, "alert", "acknowledge", 1), change(2, "alert", "CLOSE", 1),
                                         change(3, "alert", "close", 2), change(4, "alert", "close", 99),
                                         change(4, "alert", "close", 99)])
    nxt, rejected = C.apply_alert_events(alerts, ch)
    got = {r.id: (r.alert_status, r.released) for r in nxt.collect()}
    assert got == {1: ("ACKNOWLEDGED", True), 2: ("CLOSED", False)}
    assert sorted(r.reason for r in rejected.collect()) == ["unknown_action", "unknown_id"]
    assert [(r.delivery_order_id, r.alert_type) for r in C.releases(nxt).collect()] == [(7, "TEMPERATURE")]


def test_delivery_keeps_planned_arrival(spark):
    stops = table(spark, "delivery_orders", [{"id": 1, "status": "PENDING", "arrival_at": at(0)},
                                             {"id": 2, "status": "PENDING"}, {"id": 3, "status": "FAILED"}])
    ch = table(spark, "record_changes", [change(5, "delivery_order", "deliver", 1), change(6, "delivery_order", "deliver", 2),
                                         change(7, "delivery_order", "deliver", 2)])
    got = {r.id: (r.status, r.arrival_at, r.updated_at) for r in C.mark_delivered(stops, ch)[0].collect()}
    naive = lambda m: at(m).replace(tzinfo=None)
    assert got[1] == ("DELIVERED", naive(0), naive(5))
    assert got[2] == ("DELIVERED", naive(6), naive(7))
    assert got[3] == ("FAILED", None, None)


def test_register_vehicles_links_and_plates(spark):
    rows = table(spark, "vehicles", [
        {"id": 1, "plate": "A-1", "type": "TRUCK", "status": "AVAILABLE", "capabilities": ["GPS", "GPS", "gps"],
         "device_imeis": ["350000000000005", "359"]},
        {"id": 2, "plate": "B-2", "type": "VAN", "status": "AVAILABLE", "capabilities": [],
         "device_imeis": ["350000000000005"]},
        {"id": 3, "plate": "", "type": "VAN", "status": "AVAILABLE", "capabilities": ["X"], "device_imeis": []}])
    devices = table(spark, "devices", [{"id": 5, "imei": "350000000000005", "vehicle_plate": None}])
    links, accepted, nxt_devices, rejected = C.register_vehicles(rows, devices)
    assert sorted((r.vehicle_id, r.kind, r.value, r.device_found) for r in links.collect()) == [
        (1, "capability", "GPS", None), (1, "capability", "gps", None), (1, "device", "350000000000005", True),
        (1, "device", "359", False), (2, "device", "350000000000005", True)]
    assert nxt_devices.first().vehicle_plate == "B-2"
    assert [r.id for r in rejected.collect()] == [3]


def test_trip_patch_fields_typed_and_lifecycle_untouched(spark):
    trips = table(spark, "trips", [{"id": 1, "status": "PLANNED", "vehicle_id": 3}])
    ch = table(spark, "record_changes", [
        change(1, "trip", "patch", 1, '{"status": "IN_PROGRESS", "vehicleId": 249, "scheduledAt": "2026-03-02T02:09:50.264Z"}'),
        change(2, "trip", "patch", 1, '{"status": null, "scheduledAt": null}'),
        change(3, "trip", "patch", 77, '{"status": "PLANNED"}')])
    nxt, ids, rejected = C.apply_patches(trips, ch, "trip")
    row = nxt.first()
    assert (row.status, row.vehicle_id, row.started_at) == ("IN_PROGRESS", 249, None)
    assert str(row.scheduled_at) == "2026-03-02 02:09:50.264000"
    assert [r.reason for r in rejected.collect()] == ["unknown_id"]

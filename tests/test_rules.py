"""Limits, violations, suppression and the arm/disarm replay."""

from __future__ import annotations

import random


from reefline.operators import rules

from .tables import at, table


def _violations(spark, readings, stops=(), sessions=None):
    sessions = sessions or [{"id": 1, "device_id": "d", "trip_id": "1", "status": "ACTIVE"}]
    tel = table(spark, "telemetry_data", [
        {"id": i + 1, "monitoring_session_id": r.get("session", 1), "temperature": r.get("t"),
         "humidity": r.get("h"), "vibration": r.get("v"), "inserted_at": at(i)} for i, r in enumerate(readings)])
    flat = rules.flatten_delivery_orders(table(spark, "delivery_orders", list(stops)))
    out = rules.threshold_violations(tel, table(spark, "monitoring_sessions", sessions), flat)
    return sorted((r.telemetry_id, r.alert_type, r.description) for r in out.collect())


def test_default_limits_message(spark):
    got = _violations(spark, [{"t": 14.2, "h": 55.0, "v": 1.1}])
    assert got == [(1, "TEMPERATURE", "Temperature 14.2°C above max 8°C")]


def test_boundaries_and_nulls_never_fire(spark):
    assert _violations(spark, [{"t": 8.0, "h": 85.0, "v": 5.0}, {"t": 2.0, "h": 20.0}, {}]) == []


def test_stored_float_reads_as_its_decimal_text(spark):
    stop = {"id": 1, "trip_id": 1, "sequence_order": 1, "status": "PENDING", "order_thresholds": '{"maxTemperature": 8.1}'}
    assert _violations(spark, [{"t": 8.1}], stops=[stop]) == []


def test_zero_maximum_is_a_real_limit(spark):
    stop = {"id": 1, "trip_id": 1, "sequence_order": 1, "status": "PENDING", "order_thresholds": '{"maxTemperature": 0}'}
    assert _violations(spark, [{"t": 1.0}], stops=[stop]) == [(1, "TEMPERATURE", "Temperature 1°C above max 0°C")]


def test_effective_thresholds_pick_pending_then_first(spark):
    stops = [{"id": 10, "trip_id": 1, "sequence_order": 1, "status": "DELIVERED", "order_thresholds": '{"maxTemperature": 5}'},
             {"id": 11, "trip_id": 1, "sequence_order": 2, "status": "PENDING", "order_thresholds": '{"maxTemperature": 6}'},
             {"id": 20, "trip_id": 2, "sequence_order": 2, "status": "DELIVERED"},
             {"id": 21, "trip_id": 2, "sequence_order": 1, "status": "DELIVERED", "order_thresholds": "{}"}]
    keys = spark.createDataFrame([("1",), (" 2 ",), ("abc",)], "trip_key string")
    got = {r.trip_key: (r.delivery_order_id, r.max_temperature, r.min_temperature)
           for r in rules.effective_thresholds(keys, rules.flatten_delivery_orders(
               table(spark, "delivery_orders", stops))).collect()}
    assert got == {"1": (11, 6.0, 2.0), " 2 ": (21, 8.0, 2.0), "abc": (None, 8.0, 2.0)}


def test_trips_without_stops_share_the_null_key(spark):
    sessions = [{"id": 1, "device_id": "a", "trip_id": "100", "status": "ACTIVE"},
                {"id": 2, "device_id": "b", "trip_id": "200", "status": "ACTIVE"}]
    v = _violations(spark, [{"t": 20.0, "session": 1}, {"t": 21.0, "session": 2}], sessions=sessions)
    assert len(v) == 2
    tel = table(spark, "telemetry_data", [
        {"id": 1, "monitoring_session_id": 1, "temperature": 20.0, "inserted_at": at(0)},
        {"id": 2, "monitoring_session_id": 2, "temperature": 21.0, "inserted_at": at(1)}])
    viol = rules.threshold_violations(tel, table(spark, "monitoring_sessions", sessions),
                                      rules.flatten_delivery_orders(table(spark, "delivery_orders", [])))
    kept = rules.suppress_duplicate_alerts(viol, rules.open_alerts(table(spark, "alerts", [])))
    assert [(r.delivery_order_id, r.telemetry_id) for r in kept.collect()] == [(None, 1)]


def test_open_alert_mutes_its_key(spark):
    tel = table(spark, "telemetry_data", [{"id": 1, "monitoring_session_id": 1, "temperature": 20.0, "inserted_at": at(0)}])
    sessions = table(spark, "monitoring_sessions", [{"id": 1, "device_id": "a", "trip_id": "x", "status": "ACTIVE"}])
    alerts = table(spark, "alerts", [{"id": 5, "alert_type": "TEMPERATURE", "alert_status": "OPEN"}])
    viol = rules.threshold_violations(tel, sessions, rules.flatten_delivery_orders(table(spark, "delivery_orders", [])))
    assert rules.suppress_duplicate_alerts(viol, rules.open_alerts(alerts)).count() == 0


def _sequential_replay(events, initially_open):
    armed = {}
    emitted = []
    for ev in sorted(events, key=lambda e: (e["at"], 0 if e["kind"] == "release" else 1, e["id"])):
        key = (ev["stop"], ev["type"])
        state = armed.get(key, key not in initially_open)
        if ev["kind"] == "release":
            armed[key] = True
        elif state:
            emitted.append(ev["id"])
            armed[key] = False
        else:
            armed[key] = False
    return sorted(emitted)


def test_replay_matches_sequential_model(spark):
    rnd = random.Random(7)
    events, viol_rows, rel_rows = [], [], []
    for i in range(300):
        stop = rnd.choice([None, 1, 2])
        kind = "release" if rnd.random() < 0.2 else "violation"
        typ = rnd.choice(["TEMPERATURE", "HUMIDITY"])
        t = at(rnd.randint(0, 200))
        events.append({"id": i + 1, "stop": stop, "type": typ, "kind": kind, "at": t})
        if kind == "release":
            rel_rows.append((i + 1, t, stop, typ))
        else:
            viol_rows.append((i + 1, stop, typ, t, "x"))
    initially_open = {(None, "TEMPERATURE"), (2, "HUMIDITY")}
    viol = spark.createDataFrame(viol_rows, "telemetry_id long, delivery_order_id long, alert_type string, "
                                            "inserted_at timestamp, description string")
    rel = spark.createDataFrame(rel_rows, "seq long, at timestamp, delivery_order_id long, alert_type string")
    open_keys = spark.createDataFrame(list(initially_open), "delivery_order_id long, alert_type string")
    got = sorted(r.telemetry_id for r in rules.replay_threshold_alerts(viol, rel, open_keys).collect())
    assert got == _sequential_replay(events, initially_open)


def test_raised_alert_ids_are_above_existing_and_stable(spark):
    cand = spark.createDataFrame([(1, 7, "TEMPERATURE", "Temperature 9°C above max 8°C"),
                                  (1, 7, "HUMIDITY", ""), (3, None, "VIBRATION", "Vibration 6 above max 5")],
                                 "telemetry_id long, delivery_order_id long, alert_type string, description string")
    alerts = table(spark, "alerts", [{"id": 40, "alert_type": "OTHER", "alert_status": "OPEN"}])
    first = {(r.telemetry_id, r.alert_type): (r.alert_id, r.has_incident) for r in rules.raise_alerts(cand, alerts).collect()}
    again = {(r.telemetry_id, r.alert_type): (r.alert_id, r.has_incident) for r in rules.raise_alerts(cand, alerts).collect()}
    assert first == again
    assert all(v[0] > 40 for v in first.values())
    assert len({v[0] for v in first.values()}) == 3
    assert first[(1, "HUMIDITY")][1] is False

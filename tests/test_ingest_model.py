"""The set-based ingest equals a message-at-a-time model on random batches.

Every envelope, IMEI and secret here is made up for the test.
"""

from __future__ import annotations

import json
import random

import pytest

from reefline.operators import ingest, rules
from reefline.streaming import ingest_stream

from .helpers import same_rows
from .tables import at, table

DEFAULTS = {"min_temperature": 2.0, "max_temperature": 8.0, "min_humidity": 20.0, "max_humidity": 85.0,
            "max_vibration": 5.0}
DEVICES = [(1, "350000000000001", "s1"), (2, "350000000000002", "s2"), (3, "350000000000003", None)]


def make_case(rnd: random.Random, broker_share: float = 0):
    stops = []
    for trip in (7, 8):
        for k in range(rnd.randint(0, 3)):
            limits = {}
            if rnd.random() < 0.5:
                limits["maxTemperature"] = rnd.choice([5, 6.5, 0])
            if rnd.random() < 0.3:
                limits["minHumidity"] = rnd.choice([30, "40"])
            stops.append({"id": trip * 10 + k, "trip_id": trip, "sequence_order": rnd.choice([1, 2, 0]),
                          "status": rnd.choice(["PENDING", "DELIVERED"]), "order_thresholds": json.dumps(limits)})
    sessions = [{"id": 5, "device_id": DEVICES[1][1], "trip_id": rnd.choice(["7", "8", " 8 ", "abc"]),
                 "status": rnd.choice(["ACTIVE", "ENDED"])}]
    alerts = []
    if stops and rnd.random() < 0.5:
        alerts.append({"id": 3, "delivery_order_id": stops[0]["id"], "alert_type": "TEMPERATURE", "alert_status": "OPEN"})
    messages = []
    for seq in range(1, 50):
        dev = rnd.choice(DEVICES)
        body = {"imei": dev[1]} if rnd.random() < 0.7 else {}
        if rnd.random() < 0.4:
            body["tripId"] = rnd.choice([7, "8", "abc"])
        for m, lo, hi in (("temperature", 0, 12), ("humidity", 10, 95), ("vibration", 0, 7)):
            if rnd.random() < 0.85:
                body[m] = round(rnd.uniform(lo, hi), 1)
        if rnd.random() < 0.1:
            body["recordedAt"] = "not a time"
        text = json.dumps(body) if rnd.random() > 0.05 else "{broken"
        secret = dev[2] if rnd.random() > 0.1 else "wrong"
        kind = "heartbeat" if rnd.random() < 0.15 else "telemetry"
        messages.append({"seq": seq, "received_at": at(seq), "source": "http", "kind": kind,
                         "header_imei": dev[1] if rnd.random() < 0.5 else None, "header_secret": secret,
                         "body": text})
        if broker_share and rnd.random() < broker_share:
            messages[-1] |= {"source": "mqtt", "header_imei": None, "header_secret": None}
        if rnd.random() < 0.05:
            messages.append(dict(messages[-1]))
    return stops, sessions, alerts, messages


def model(stops, sessions, alerts, messages):
    """Handle envelopes one at a time, as a request-per-message backend would."""
    sessions = [dict(s) for s in sessions]
    open_keys = {(a["delivery_order_id"], a["alert_type"]) for a in alerts if a["alert_status"] == "OPEN"}
    secrets = {imei: (did, sec) for did, imei, sec in DEVICES}
    out, seen, next_session = {}, set(), 1000
    for m in sorted(messages, key=lambda x: x["seq"]):
        if m["seq"] in seen:
            continue
        seen.add(m["seq"])
        try:
            body = json.loads(m["body"])
        except ValueError:
            out[m["seq"]] = ("rejected", "bad_json", None, ())
            continue
        if m["source"] == "mqtt":
            imei = body.get("imei")
            active = [s for s in sessions if s["status"] == "ACTIVE"]
            named = sorted((s["id"] for s in active if s["device_id"] == imei), key=lambda n: (n > 1000, -n))
            numbered = sorted((s["id"] for s in active if imei in secrets and s["device_id"] == str(secrets[imei][0])), reverse=True)
            found = [*named, *numbered]
            out[m["seq"]] = ("rejected", "missing_imei", None, ()) if not imei else (
                "stored", None, found[0], ()) if found else ("rejected", "no_session", None, ())
            continue
        imei = body.get("imei") or m["header_imei"]
        if not imei:
            out[m["seq"]] = ("rejected", "missing_imei", None, ())
            continue
        secret = m["header_secret"] or body.get("deviceSecret")
        dev = secrets.get(imei)
        if not secret:
            reason = "missing_credential"
        elif dev is None or not dev[1]:
            reason = "unknown_device"
        elif secret != dev[1]:
            reason = "bad_secret"
        else:
            reason = None
        if reason:
            out[m["seq"]] = ("rejected", reason, None, ())
            continue
        if m["kind"] == "heartbeat":
            out[m["seq"]] = ("alive", None, None, ())
            continue
        active = [s for s in sessions if s["status"] == "ACTIVE" and s["device_id"] == imei]
        if active:
            session = max(active, key=lambda s: s["id"])
        elif body.get("tripId") not in (None, ""):
            next_session += 1
            session = {"id": next_session, "device_id": imei, "trip_id": str(body["tripId"]), "status": "ACTIVE"}
            sessions.append(session)
        else:
            out[m["seq"]] = ("rejected", "no_session", None, ())
            continue
        if "recordedAt" in body:
            out[m["seq"]] = ("rejected", "bad_time", None, ())
            continue
        key = session["trip_id"].strip()
        trip = int(key) if key.lstrip("+-").isdigit() else None
        cands = sorted((s for s in stops if s["trip_id"] == trip), key=lambda s: (s["sequence_order"], s["id"]))
        chosen = next((s for s in cands if s["status"] == "PENDING"), cands[0] if cands else None)
        limits = dict(DEFAULTS)
        if chosen:
            raw = json.loads(chosen["order_thresholds"])
            for name, k in (("max_temperature", "maxTemperature"), ("min_humidity", "minHumidity")):
                if raw.get(k) is not None:
                    limits[name] = float(raw[k])
        stop = chosen["id"] if chosen else None
        fired = []
        t, h, v = body.get("temperature"), body.get("humidity"), body.get("vibration")
        if t is not None and (t > limits["max_temperature"] or t < limits["min_temperature"]):
            fired.append("TEMPERATURE")
        if h is not None and (h > limits["max_humidity"] or h < limits["min_humidity"]):
            fired.append("HUMIDITY")
        if v is not None and v > limits["max_vibration"]:
            fired.append("VIBRATION")
        raised = []
        for kind in fired:
            if (stop, kind) not in open_keys:
                open_keys.add((stop, kind))
                raised.append(kind)
        out[m["seq"]] = ("stored", None, session["id"], tuple(raised))
    return out


def check(outcomes, want, sessions):
    got = {r.seq: r for r in outcomes.collect()}
    assert set(got) == set(want)
    existing = {s["id"] for s in sessions}
    new_ids_model, new_ids_spark = {}, {}
    for seq, (outcome, reason, session, types) in want.items():
        row = got[seq]
        assert (row.outcome, row.reason, tuple(row.alert_types)) == (outcome, reason, types), seq
        if session in existing:
            assert row.monitoring_session_id == session
        elif session is not None:
            new_ids_model.setdefault(session, set()).add(seq)
            new_ids_spark.setdefault(row.monitoring_session_id, set()).add(seq)
    assert sorted(map(sorted, new_ids_model.values())) == sorted(map(sorted, new_ids_spark.values()))


def registry(spark):
    return table(spark, "devices", [{"id": d, "imei": i, "device_secret": s, "online": False} for d, i, s in DEVICES])


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_ingest_equals_sequential_model(spark, seed):
    stops, sessions, alerts, messages = make_case(random.Random(seed))
    res = ingest.telemetry_ingest(
        table(spark, "device_messages", messages), registry(spark), table(spark, "monitoring_sessions", sessions),
        rules.flatten_delivery_orders(table(spark, "delivery_orders", stops)), table(spark, "alerts", alerts))
    check(res.outcomes, model(stops, sessions, alerts, messages), sessions)


@pytest.mark.parametrize("seed", [5, 6])
def test_shuffled_micro_batches_equal_sequential_model(spark, seed, tmp_path):
    rnd = random.Random(seed)
    stops, sessions, alerts, messages = make_case(rnd)
    fleet, out = str(tmp_path / "fleet"), str(tmp_path / "out")
    registry(spark).write.parquet(f"{fleet}/devices.parquet")
    for name, rows in (("monitoring_sessions", sessions), ("delivery_orders", stops), ("alerts", alerts), ("telemetry_data", [])):
        table(spark, name, rows).write.parquet(f"{fleet}/{name}.parquet")
    rnd.shuffle(messages)
    state = ingest_stream.IngestState(spark, fleet, out)
    for batch_id, start in enumerate(range(0, len(messages), 18)):
        for _ in range(1 + batch_id % 2):       # every second one is tried twice
            ingest_stream.ingest_batch(state, table(spark, "device_messages", messages[start:start + 18]), batch_id)
    result = ingest_stream.ingested(spark, fleet, out)
    check(result.outcomes, model(stops, sessions, alerts, messages), sessions)
    whole = ingest.telemetry_ingest(table(spark, "device_messages", messages), registry(spark), state.t.monitoring_sessions,
                                    rules.flatten_delivery_orders(state.t.delivery_orders), state.t.alerts, state.t.telemetry_data)
    for name in ("sessions", "alerts", "incidents", "readings"):
        left, right = getattr(result, name), getattr(whole, name)
        assert same_rows(left.toPandas(), right.toPandas(), right.columns) == ({}, {})

"""Stale sweep, outage history against a brute-force model, silence detection."""

from __future__ import annotations

import datetime as dt
import random

from reefline.operators import liveness as L

from .tables import T0, table

AS_OF = T0 + dt.timedelta(hours=1)


def test_stale_cutoff_is_strict(spark):
    devices = table(spark, "devices", [
        {"id": 1, "imei": "a", "online": True, "last_seen_at": AS_OF - dt.timedelta(seconds=90)},
        {"id": 2, "imei": "b", "online": True, "last_seen_at": AS_OF - dt.timedelta(seconds=91)},
        {"id": 3, "imei": "c", "online": True, "last_seen_at": None},
        {"id": 4, "imei": "d", "online": False, "last_seen_at": None}])
    assert sorted(r.id for r in L.stale_devices(devices, AS_OF).collect()) == [2, 3]
    assert L.offline_seconds("abc") == 90 and L.offline_seconds(0) == 90 and L.offline_seconds(0.2) == 1


def test_sweep_raises_once(spark):
    devices = table(spark, "devices", [
        {"id": 1, "imei": "350000000000001", "online": True, "last_seen_at": dt.datetime(2026, 3, 30, 8, 15, 2, 120000,
                                                                                     tzinfo=dt.timezone.utc)},
        {"id": 2, "imei": "350000000000002", "online": True, "last_seen_at": None}])
    swept, nxt = L.disconnection_sweep(devices, None)
    got = {r.device_id: r.description for r in swept.collect()}
    assert got[1] == "Device 350000000000001 went offline (no telemetry since 2026-03-30T08:15:02.120Z)."
    assert got[2] == "Device 350000000000002 went offline (no telemetry since never)."
    again, _ = L.disconnection_sweep(nxt, None)
    assert again.count() == 0


def _brute_outages(contacts, as_of, seconds):
    out = []
    by_dev = {}
    for d, t in contacts:
        by_dev.setdefault(d, set()).add(t)
    for d, ts in by_dev.items():
        ts = sorted(ts)
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > seconds:
                out.append((d, a, b))
        if (as_of - ts[-1]).total_seconds() > seconds:
            out.append((d, ts[-1], None))
    return sorted(out, key=lambda r: (r[0], r[1]))


def test_outage_history_matches_brute_force(spark):
    rnd = random.Random(3)
    contacts = []
    for _ in range(600):
        d = rnd.choice([1, 1, 1, 2, 3])          # device 1 sends most of the traffic
        contacts.append((d, T0 + dt.timedelta(seconds=rnd.randint(0, 20000))))
    contacts += contacts[:30]                      # repeated contacts
    as_of = T0 + dt.timedelta(seconds=20100)
    df = spark.createDataFrame(contacts, "device_id long, received_at timestamp")
    got = sorted(((r.device_id, r.last_contact, r.recovered_at) for r in
                  L.outage_history(df, as_of, seconds=90, bucket_seconds=600).collect()), key=lambda r: (r[0], r[1]))
    want = [(d, a.replace(tzinfo=None), b.replace(tzinfo=None) if b else None)
            for d, a, b in _brute_outages(contacts, as_of, 90)]
    assert got == want


def test_silent_devices_match_imei_or_id(spark):
    devices = table(spark, "devices", [{"id": 1, "imei": "A", "online": True}, {"id": 2, "imei": "B", "online": True},
                                       {"id": 3, "imei": "C", "online": False}])
    sessions = table(spark, "monitoring_sessions", [{"id": 10, "device_id": "A", "status": "ACTIVE"},
                                                    {"id": 11, "device_id": "2", "status": "ACTIVE"}])
    tel = table(spark, "telemetry_data", [
        {"id": 1, "monitoring_session_id": 10, "created_at": AS_OF - dt.timedelta(minutes=5)},
        {"id": 2, "monitoring_session_id": 11, "created_at": AS_OF - dt.timedelta(minutes=16)},
        {"id": 3, "monitoring_session_id": 11, "created_at": None}])
    got = sorted(r.device_id for r in L.silent_devices(devices, sessions, tel, AS_OF).collect())
    assert got == [2, 3]


def test_resolve_only_online_devices(spark):
    events = spark.createDataFrame([(1, 1, 5, AS_OF, None), (2, 2, 6, AS_OF, None)],
                                   "id long, device_id long, alert_id long, detected_at timestamp, resolved_at timestamp")
    devices = table(spark, "devices", [{"id": 1, "online": True}, {"id": 2, "online": False}])
    got = {r.device_id: r.resolved_at for r in L.resolve_disconnect_events(events, devices, AS_OF).collect()}
    assert got == {1: AS_OF.replace(tzinfo=None), 2: None}

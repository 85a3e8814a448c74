"""Envelope decoding, credentials, session attachment and the full ingest batch.

Device secrets and IMEIs below are made up for the tests.
"""

from __future__ import annotations


from reefline.functions.ids import FIRST_SEQ
from reefline.operators import ingest, rules

from .tables import at, table

SECRET = "made-up-secret"


def msg(seq, body, kind="telemetry", imei="350000000000001", secret=SECRET, minutes=None):
    return {"seq": seq, "received_at": at(minutes if minutes is not None else seq), "source": "http",
            "kind": kind, "header_imei": imei, "header_secret": secret, "body": body}


def test_first_message_with_a_trip_opens_the_session(spark):
    telemetry = spark.createDataFrame(
        [(1, "350000000000001", None), (2, "350000000000001", "7"), (3, "350000000000001", "9")],
        "seq long, imei string, trip_id string")
    sessions = table(spark, "monitoring_sessions", [{"id": 30, "device_id": "other", "trip_id": "1", "status": "ACTIVE"}])
    got = {r.seq: r for r in ingest.resolve_sessions(telemetry, sessions).collect()}
    assert (got[1].outcome, got[1].reason) == ("rejected", "no_session")
    assert (got[2].outcome, got[3].outcome) == ("opened", "joined")
    assert got[2].monitoring_session_id == got[3].monitoring_session_id > 30
    assert got[3].session_trip_id == "7"


def test_existing_active_session_wins(spark):
    telemetry = spark.createDataFrame([(1, "A", "5")], "seq long, imei string, trip_id string")
    sessions = table(spark, "monitoring_sessions", [
        {"id": 3, "device_id": "A", "trip_id": "1", "status": "ACTIVE"},
        {"id": 4, "device_id": "A", "trip_id": "2", "status": "ACTIVE"},
        {"id": 9, "device_id": "A", "trip_id": "3", "status": "ENDED"}])
    r = ingest.resolve_sessions(telemetry, sessions).first()
    assert (r.outcome, r.monitoring_session_id, r.session_trip_id) == ("existing", 4, "2")


def test_ingest_batch_end_to_end(spark):
    devices = table(spark, "devices", [{"id": 1, "imei": "350000000000001", "device_secret": SECRET, "online": False}])
    stops = table(spark, "delivery_orders", [{"id": 70, "trip_id": 7, "sequence_order": 1, "status": "PENDING",
                                              "order_thresholds": '{"maxTemperature": 6}'}])
    rows = [msg(1, '{"temperature": 20}'),                      # no session yet, no trip: rejected
            msg(2, '{"tripId": 7, "temperature": 9}'),          # opens, too warm: alert
            msg(3, '{"temperature": 12, "humidity": 95}'),      # joins: humidity alert, temperature muted
            msg(4, "{}", kind="heartbeat"),
            msg(5, '{"temperature": 3}', secret="wrong")]
    res = ingest.telemetry_ingest(table(spark, "device_messages", rows), devices,
                                  table(spark, "monitoring_sessions", []), rules.flatten_delivery_orders(stops),
                                  table(spark, "alerts", []))
    out = {r.seq: r for r in res.outcomes.collect()}
    assert (out[1].outcome, out[1].reason) == ("rejected", "no_session")
    assert (out[2].outcome, list(out[2].alert_types)) == ("stored", ["TEMPERATURE"])
    assert list(out[3].alert_types) == ["HUMIDITY"]
    assert out[4].outcome == "alive"
    assert (out[5].outcome, out[5].reason) == ("rejected", "bad_secret")
    assert res.sessions.count() == 1 and res.alerts.count() == 2 and res.readings.count() == 2
    dev = res.devices.first()
    assert dev.online is True and dev.last_seen_at == at(4).replace(tzinfo=None)


def test_rejected_message_still_marks_device_alive(spark):
    devices = table(spark, "devices", [{"id": 1, "imei": "350000000000001", "device_secret": SECRET, "online": False}])
    res = ingest.telemetry_ingest(table(spark, "device_messages", [msg(1, '{"temperature": 4}')]), devices,
                                  table(spark, "monitoring_sessions", []),
                                  rules.flatten_delivery_orders(table(spark, "delivery_orders", [])),
                                  table(spark, "alerts", []))
    assert res.outcomes.first().reason == "no_session"
    assert res.devices.first().online is True


def test_broker_matches_imei_then_numeric_id(spark):
    devices = table(spark, "devices", [{"id": 5, "imei": "350000000000005"}, {"id": 6, "imei": "350000000000006"}])
    sessions = table(spark, "monitoring_sessions", [
        {"id": 1, "device_id": "350000000000005", "trip_id": "1", "status": "ACTIVE"},
        {"id": 2, "device_id": "6", "trip_id": "2", "status": "ACTIVE"},
        {"id": 3, "device_id": "6", "trip_id": "3", "status": "PAUSED"}])
    rows = [{"seq": 1, "source": "mqtt", "kind": "telemetry", "received_at": at(1),
             "body": '{"imei": "350000000000005", "temperature": "4.5", "readings": {"temperature": 99}}'},
            {"seq": 2, "source": "mqtt", "kind": "telemetry", "received_at": at(2), "body": '{"imei": "350000000000006"}'},
            {"seq": 3, "source": "mqtt", "kind": "telemetry", "received_at": at(3), "body": '{"imei": "359"}'},
            {"seq": 4, "source": "mqtt", "kind": "telemetry", "received_at": at(4), "body": None}]
    out = {r.seq: r for r in ingest.broker_ingest(table(spark, "device_messages", rows), devices, sessions).collect()}
    assert (out[1].monitoring_session_id, out[1].temperature) == (1, 4.5)
    assert out[2].monitoring_session_id == 2
    assert (out[3].outcome, out[3].reason) == ("rejected", "no_session")
    assert out[4].reason == "bad_json"


def test_ids_rise_over_many_batches_without_overflow(spark):
    last, highest = 3 * FIRST_SEQ, 400
    for batch in range(15):
        alerts = spark.createDataFrame([(400,), (highest,)], "id long")
        found = rules.raise_alerts(spark.createDataFrame([(last + batch * 1000, 5, "TEMPERATURE", "text")],
                                                   "seq long, delivery_order_id long, alert_type string, description string"),
                             alerts, order_col="seq").first().alert_id
        assert found > highest
        highest = found

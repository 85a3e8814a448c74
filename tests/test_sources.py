"""Typed loading, schema checks, JSON export and creation-request validation.

Requests, IMEIs and the malformed payload below are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest

from reefline.operators.records import load_all_records
from reefline.sources import export
from reefline.sources.tables import check_schema, load_domain_tables



def test_domain_table_counts(spark, small):
    rows = {r.table_name: r for r in load_domain_tables(spark, small).collect()}
    assert len(rows) == 12
    assert rows["devices"].rows == rows["devices"].distinct_first
    assert rows["device_messages"].rows >= rows["device_messages"].distinct_first


def test_schema_drift_fails(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([("1", "x")], "id string, imei string").write.parquet(f"{folder}/devices.parquet")
    with pytest.raises(ValueError):
        check_schema(spark, folder, "devices")


def test_export_writes_camel_case_with_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, None, (2.5, "x"))], "trip_id long, started_at timestamp, origin struct<max_temp:double,street_name:string>")
    out = str(tmp_path / "docs")
    export.export_json(df, out)
    line = next(l for f in sorted(os.listdir(out)) if f.endswith(".json") for l in open(os.path.join(out, f)) if l.strip())
    doc = json.loads(line)
    assert doc == {"tripId": 1, "startedAt": None, "origin": {"maxTemp": 2.5, "streetName": "x"}}


def test_creation_requests(spark):
    rows = [
        (1, "trip", json.dumps({"merchantId": 1, "driverId": 2})),
        (2, "trip", json.dumps({"merchantId": 1, "driverId": ""})),
        (3, "delivery_order", json.dumps({"tripId": 1, "clientEmail": "c@example.test", "sequenceOrder": 0,
                                          "maxTemperature": "6", "address": "Flat 1",
                                          "location": {"address": "Nested", "latitude": -12}})),
        (4, "device", json.dumps({"imei": "350000000000001", "firmware": "1.0"})),
        (5, "alert", json.dumps({"alertType": "TEMPERATURE"})),
        (6, "vehicle_thing", "{}"),
        (7, "incident", "not json"),
    ]
    out = {r.seq: r for r in load_all_records(spark.createDataFrame(rows, "seq long, entity string, payload string"), "made-up salt").collect()}
    trip = json.loads(out[1].record)
    assert out[1].accepted and trip["status"] == "PLANNED" and len(trip["tracking_code"]) == 12
    assert (out[2].accepted, out[2].reason) == (False, "missing_driverId")
    stop = json.loads(out[3].record)
    assert stop["status"] == "PENDING" and stop["sequence_order"] == 0
    assert json.loads(stop["order_thresholds"])["maxTemperature"] == 6.0
    assert json.loads(stop["location"])["address"] == "Nested"
    assert (out[4].accepted, out[4].reason) == (False, "missing_deviceSecret")
    assert json.loads(out[5].record)["alert_status"] == "OPEN"
    assert out[6].reason == "unknown_entity" and out[7].reason == "bad_json"

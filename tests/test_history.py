"""Jobs over the stored history against plain computations on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from reefline.functions.quantiles import exact_quantiles
from reefline.operators import condense, positions, response, rules
from reefline.plans import history
from reefline.sources.tables import Tables

from .helpers import same_rows
from .tables import T0, at, table


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, point)) for point in (a, b)]
    return 6371 * math.acos(min(1, math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(lat2) * math.cos(lon1 - lon2)))


def test_nearest_fix_of_each_stop(spark):
    rng = random.Random(2)
    places = [None, '{"latitude": -12.1, "longitude": -77.0}', '{"latitude": "40.5", "longitude": 3}', '{"latitude": 95, "longitude": 3}']
    points = [None, (-12.1, -77.0), (40.5, 3.0), None]
    stops = [{"id": n, "trip_id": n % 3, "location": places[n % 4], "status": "PENDING"} for n in range(9)]
    sessions = [{"id": n, "trip_id": name} for n, name in enumerate(["0", " 1\t", "1", "01", "x"])]
    fixes = [{"id": n, "monitoring_session_id": rng.randrange(6), "latitude": rng.choice([None, float("nan"), -12.5, 10.0, 91.0]),
              "longitude": rng.choice([-77.5, 20.25, 181.0]), "created_at": rng.choice([None, at(n % 50)]), "inserted_at": at(n)}
             for n in range(300)]
    got = {row.delivery_order_id: row for row in positions.position_check(
        rules.flatten_delivery_orders(table(spark, "delivery_orders", stops)), table(spark, "monitoring_sessions", sessions),
        table(spark, "telemetry_data", fixes)).collect()}
    trips = {0: [0], 1: [1, 2], 2: []}
    for stop in stops:
        own = [((f["latitude"], f["longitude"]), f["created_at"] or f["inserted_at"]) for f in fixes
               if f["monitoring_session_id"] in trips[stop["trip_id"]] and f["latitude"] in (-12.5, 10.0) and f["longitude"] != 181]
        row, point = got[stop["id"]], points[stop["id"] % 4]
        assert row.fixes == len(own)
        if point and own:
            distance = min(km(point, fix) for fix, _ in own)
            assert abs(row.nearest_km - distance) < 1e-6
            assert row.nearest_at.replace(tzinfo=dt.timezone.utc) == min(t for fix, t in own if km(point, fix) < distance + 1e-6)
        else:
            assert row.nearest_km is None and row.nearest_at is None


def smallest(values, percent):
    values = sorted(values)
    return next((v for n, v in enumerate(values, 1) if 100 * n >= percent * len(values)), None)


def test_quantiles_are_exact(spark):
    rng = random.Random(3)
    groups = {"a": [rng.randrange(-50, 50) / 4 for _ in range(300)], "b": [7.0] * 20, "c": [1.0, 2.0], None: [3.0], "d": [None]}
    rows = spark.createDataFrame([(key, value) for key, values in groups.items() for value in values], "key string, value double")
    percents = {"median": 50, "p90": 90, "most": 100, "least": 0}
    got = {row.key: tuple(row)[1:] for row in exact_quantiles(rows, ["key"], "value", percents, width=2).collect()}
    want = {key: tuple(smallest(values, percent) for percent in percents.values()) for key, values in groups.items() if key and key != "d"}
    assert {key: found for key, found in got.items() if key} == want


def test_response_times(spark):
    rng = random.Random(4)
    alerts = [{"id": n, "alert_type": rng.choice(["DELAY", "OTHER"]), "alert_status": "OPEN"} for n in range(40)]
    incidents = [{"id": n, "alert_id": n % 45, "created_at": rng.choice([None, at(n)]), "inserted_at": T0 + dt.timedelta(days=n),
                  "acknowledged_at": rng.choice([None, at(rng.randrange(99))]), "closed_at": None} for n in range(90)]
    got = {(row.month, row.alert_type): row for row in response.incident_response_times(
        table(spark, "incidents", incidents), table(spark, "alerts", alerts)).collect()}
    groups = {}
    for incident in incidents:
        if incident["alert_id"] < 40:
            start = incident["created_at"] or incident["inserted_at"]
            groups.setdefault((start.date().replace(day=1), alerts[incident["alert_id"]]["alert_type"]), []).append(
                incident["acknowledged_at"] and (incident["acknowledged_at"] - start).total_seconds())
    assert set(got) == set(groups)
    for key, waits in groups.items():
        known = [wait for wait in waits if wait is not None]
        row = got[key]
        assert (row.incidents, row.unacknowledged, row.unclosed) == (len(waits), waits.count(None), len(waits))
        assert (row.median_ack_seconds, row.p90_ack_seconds, row.p90_close_seconds) == (smallest(known, 50), smallest(known, 90), None)


def test_hours_count_repeated_readings_once_and_take_late_ones(spark, tmp_path):
    def reading(n, taken, temperature, arrived=0, session=1):
        return {"id": n, "monitoring_session_id": session, "created_at": taken, "inserted_at": at(arrived), "temperature": temperature}
    readings = [reading(1, at(5), 4.0), reading(2, at(5), 4.0), reading(3, at(5), 5.0), reading(4, None, 4.0, 6), reading(5, None, 4.0, 6),
                reading(6, at(70), float("nan")), reading(7, at(6), 0.0), reading(8, at(6), -0.0)]
    rows = {row.hour.hour: row for row in condense.hourly_telemetry(table(spark, "telemetry_data", readings)).collect()}
    assert (rows[12].readings, rows[12].min_temperature, rows[12].max_temperature) == (5, 0.0, 5.0)
    assert rows[12].avg_temperature == 17 / 5 and (rows[13].readings, rows[13].avg_temperature) == (1, None)

    fleet, out = str(tmp_path / "fleet"), str(tmp_path / "hourly")
    table(spark, "telemetry_data", readings).write.parquet(f"{fleet}/telemetry_data.parquet")
    history.write_hourly_telemetry(spark, fleet, out)
    late = [reading(9, at(5), 50.0, 3000), reading(10, at(2900), 1.0, 2901)]
    table(spark, "telemetry_data", late).write.mode("append").parquet(f"{fleet}/telemetry_data.parquet")
    history.write_hourly_telemetry(spark, fleet, out, since=at(2800))
    written, whole = spark.read.parquet(out).drop("day"), history.hourly_telemetry(spark, fleet)
    assert same_rows(written.toPandas(), whole.toPandas(), whole.columns) == ({}, {})


def test_old_records_go_unless_something_names_them(spark, tmp_path):
    old, new = T0 - dt.timedelta(days=9), T0
    common = {"created_at": old, "updated_at": old}
    fleet, out = str(tmp_path / "fleet"), str(tmp_path / "out")
    rows = {
        "telemetry_data": [{"id": n, "monitoring_session_id": session, "inserted_at": when}
                           for n, (session, when) in enumerate([(1, new), (1, old), (2, new), (2, old), (3, new)])],
        "monitoring_sessions": [{"id": 1, "status": "ENDED", "end_time": old}, {"id": 2, "status": "ACTIVE", "end_time": old},
                                {"id": 3, "status": "ENDED", "end_time": None}, {"id": 4, "status": "ENDED", "end_time": old}],
        "delivery_orders": [{"id": n, "trip_id": 1, "status": status, **common} for n, status in enumerate(["FAILED", "FAILED", "PENDING"])],
        "devices": [{"id": n, "imei": str(n), "online": False, **common} for n in (1, 2)],
        "vehicles": [{"id": n, "plate": str(n), "status": status, **common} for n, status in ((1, "INACTIVE"), (2, "INACTIVE"), (3, "AVAILABLE"))],
        "origin_points": [{"id": 1, "name": "a", **common}, {"id": 2, "name": "b", "updated_at": new}],
        "trips": [{"id": 1, "device_id": 1, "vehicle_id": 2, "origin_point_id": 2}, {"id": 2}],
        "alerts": [{"id": 1, "delivery_order_id": 1}, {"id": 2}, {"id": 3, "delivery_order_id": 1}]}
    for name, values in rows.items():
        table(spark, name, values).write.parquet(f"{fleet}/{name}.parquet")
    got = {(row.entity, row.id): (row.outcome, row.readings_deleted) for row in history.purge_old_records(spark, fleet).collect()}
    assert got == {("telemetry_data", 1): ("deleted", 0), ("telemetry_data", 3): ("deleted", 0), ("monitoring_sessions", 1): ("deleted", 2),
                   ("monitoring_sessions", 4): ("deleted", 0), ("delivery_orders", 0): ("deleted", 0), ("delivery_orders", 1): ("blocked", 0),
                   ("devices", 1): ("blocked", 0), ("devices", 2): ("deleted", 0), ("vehicles", 1): ("deleted", 0),
                   ("vehicles", 2): ("blocked", 0), ("origin_points", 1): ("deleted", 0)}
    history.write_purged_records(spark, fleet, out)
    left = {name: sorted(row.id for row in Tables(spark, out)[name].select("id").collect())
            for name in rows if name not in ("trips", "alerts")}
    assert left == {"telemetry_data": [2, 4], "monitoring_sessions": [2, 3], "delivery_orders": [1, 2], "devices": [1],
                    "vehicles": [2, 3], "origin_points": [2]}
    assert spark.read.parquet(f"{out}/blocked").agg(F.count("id")).first()[0] == 3

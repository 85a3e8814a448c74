"""Driven distances, delay alerts and merchant reports against plain computations."""

from __future__ import annotations

import datetime as dt
import random

from reefline.functions.ranking import descending_rank
from reefline.operators import positions
from reefline.operators.dashboards import merchant_monthly_report

from .tables import T0, at, table
from .test_history import km


def test_distance_along_the_path(spark):
    rng = random.Random(5)
    fixes = [{"id": n, "monitoring_session_id": rng.randrange(4), "latitude": rng.choice([None, -12.5, 10.0, 10.25, 99.0]),
              "longitude": rng.choice([-77.5, 20.25]), "created_at": rng.choice([None, at(rng.randrange(500))]),
              "inserted_at": at(rng.randrange(500))} for n in range(400)]
    sessions = table(spark, "monitoring_sessions", [{"id": 0, "trip_id": "7"}, {"id": 1, "trip_id": "\t7 "}, {"id": 2, "trip_id": "8"},
                                                    {"id": 3, "trip_id": "07"}])
    trips = table(spark, "trips", [{"id": n} for n in (7, 8, 9)])
    got = {row.trip_id: row for row in positions.trip_distance(trips, sessions, table(spark, "telemetry_data", fixes)).collect()}
    for trip, own in ((7, (0, 1)), (8, (2,))):
        path = sorted(((f["created_at"] or f["inserted_at"], f["id"]), (f["latitude"], f["longitude"])) for f in fixes
                      if f["monitoring_session_id"] in own and f["latitude"] not in (None, 99.0))
        row = got[trip]
        assert row.fixes == len(path) and abs(row.distance_km - sum(km(a, b) for (_, a), (_, b) in zip(path, path[1:]))) < 1e-3
        assert (row.first_fix_at, row.last_fix_at) == tuple(place[0].replace(tzinfo=None) for place, _ in (path[0], path[-1]))
    assert tuple(got[9]) == (9, 0, None, None, None)


def test_merchant_report(spark):
    march, april = at(0), T0 + dt.timedelta(days=25)
    trips = table(spark, "trips", [
        {"id": 1, "merchant_id": 5, "status": "COMPLETED", "created_at": march, "scheduled_at": at(1), "started_at": at(2)},
        {"id": 2, "merchant_id": 5, "status": "CANCELLED", "created_at": march, "scheduled_at": at(1), "started_at": at(1)},
        {"id": 3, "merchant_id": 5, "status": "PLANNED", "created_at": april, "started_at": at(1)}])
    stops = table(spark, "delivery_orders", [{"id": n, "trip_id": trip, "status": status} for n, trip, status in (
        (10, 1, "DELIVERED"), (11, 1, "FAILED"), (12, 2, "PENDING"))])
    sessions = table(spark, "monitoring_sessions", [{"id": n, "trip_id": trip} for n, trip in ((1, "1"), (2, " 1 "), (3, "2"), (4, "x"))])
    violations = spark.createDataFrame([(1,), (1,), (2,), (4,)], "monitoring_session_id bigint")
    alerts = table(spark, "alerts", [{"id": n, "delivery_order_id": stop} for n, stop in enumerate((10, 10, 12, None, 77))])
    got = sorted(map(tuple, merchant_monthly_report(trips, stops, sessions, violations, alerts).collect()))
    assert got == [(5, dt.date(2026, 3, 1), 2, 1, 1, 1, 3, 1, 1, 1, 3), (5, dt.date(2026, 4, 1), 1, 0, 0, 0, 0, 0, 0, 0, 0)]


def test_ranks_of_unevenly_spread_ids(spark):
    ids = [*range(500), *range(10**17, 10**17 + 500)]
    rows = descending_rank(spark.createDataFrame([(n, n % 3) for n in ids], "id bigint, k int"), "id")
    assert {row.id: row["rank"] for row in rows.collect()} == {n: at + 1 for at, n in enumerate(sorted(ids, reverse=True))}
    rows = descending_rank(spark.createDataFrame([(n, n % 3) for n in ids], "id bigint, k int"), "id", ["k"])
    for k in range(3):
        own = sorted((n for n in ids if n % 3 == k), reverse=True)
        assert {row.id: row["rank"] for row in rows.where(f"k = {k}").collect()} == {n: at + 1 for at, n in enumerate(own)}

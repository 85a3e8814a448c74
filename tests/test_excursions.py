"""Excursions against a walk over each session's readings, for runs within and across hours."""

from __future__ import annotations

import datetime as dt
import json
import random

from reefline.operators import excursions, rules

from .tables import T0, table

LIMITS = {"TEMPERATURE": (2.0, 6.5), "HUMIDITY": (20.0, 85.0), "VIBRATION": (None, 5.0)}


def walk(readings: list[dict], stop: int | None) -> list[tuple]:
    found = []
    for kind, (low, high) in LIMITS.items():
        for session in {r["monitoring_session_id"] for r in readings}:
            own = [((r["created_at"] or r["inserted_at"], r["id"]), r[kind.lower()]) for r in readings
                   if r["monitoring_session_id"] == session and r[kind.lower()] is not None and r[kind.lower()] == r[kind.lower()]]
            run: list[tuple] = []
            for place, value in [*sorted(own, key=lambda row: row[0]), (None, None)]:
                excess = None if value is None else value - high if value > high else (
                    low - value if low is not None and value < low else None)
                if excess is not None:
                    run.append((place, excess))
                elif run:
                    found.append((session, stop, kind, run[0][0][1], run[0][0][0], run[-1][0][0], place and place[0],
                                  len(run), round(max(e for _, e in run), 6)))
                    run = []
    return sorted(found, key=str)


def test_runs_equal_a_walk(spark):
    rng = random.Random(7)
    readings = []
    for n in range(900):
        # Session 1 stays outside for long, so that its runs cross several hours, some of them without a break.
        at = T0 + dt.timedelta(seconds=rng.randrange(0, 90_000, 50))
        warm = rng.random() < (0.97 if n % 3 else 0.4)
        readings.append({"id": n, "monitoring_session_id": 1 if n % 3 else 2, "inserted_at": at + dt.timedelta(seconds=5),
                         "created_at": rng.choice([at, at, None]), "temperature": rng.choice([9.5, 0.5]) if warm else 4.0,
                         "humidity": rng.choice([None, float("nan"), 50.0, 90.0, 10.0]), "vibration": rng.choice([0.0, 5.0, 5.5])})
    sessions = table(spark, "monitoring_sessions", [{"id": n, "trip_id": "7", "device_id": "a", "status": "ENDED"} for n in (1, 2)])
    stops = table(spark, "delivery_orders", [{"id": 70, "trip_id": 7, "sequence_order": 1, "status": "PENDING",
                                              "order_thresholds": json.dumps({"maxTemperature": 6.5})}])
    stray = [{"id": 5000, "monitoring_session_id": 99, "inserted_at": T0, "temperature": 50.0}]
    measures = excursions.judged_measures(table(spark, "telemetry_data", readings + stray), sessions,
                                          rules.flatten_delivery_orders(stops))
    for bucket_seconds in (3600, 200):
        got = [tuple(x.replace(tzinfo=dt.timezone.utc) if isinstance(x, dt.datetime) else round(x, 6) if isinstance(x, float) else x
                     for x in row) for row in excursions.excursions(measures, bucket_seconds).collect()]
        assert sorted(got, key=str) == walk(readings, 70)
    assert excursions.excursions(measures.limit(0)).count() == 0

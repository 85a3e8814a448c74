"""Threshold alerts for events in any order, against a replay one event at a time."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from reefline.functions.asof import latest_mark
from reefline.operators import rules
from reefline.streaming import alert_stream
from reefline.streaming.common import StateTable

from .helpers import rows_of
from .tables import T0, table

VIOLATIONS = "telemetry_id bigint, delivery_order_id bigint, alert_type string, inserted_at timestamp, description string"
RELEASES = "delivery_order_id bigint, alert_type string, mark timestamp"
COLUMNS = ["telemetry_id", "delivery_order_id", "alert_type", "inserted_at"]


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def one_by_one(violations, releases, opened) -> list[tuple]:
    muted, raised = set(opened), []
    merged = [(r[2], 0, 0, r) for r in releases] + [(v[3], 1, v[0], v) for v in violations]
    for time, kind, _, event in sorted(merged, key=lambda e: e[:3]):
        if kind == 0:
            muted.discard(event[:2])
        elif event[1:3] not in muted:
            muted.add(event[1:3])
            raised.append((event[0], event[1], event[2], time))
    return sorted(raised)


def sample(seed: int, count: int):
    rng = random.Random(seed)
    keys = [(None, "HUMIDITY"), (None, "HUMIDITY"), (1, "HUMIDITY"), (1, "VIBRATION"), (None, "VIBRATION")]
    violations = [(n, *rng.choice(keys), at(rng.randrange(0, 40_000, 20)), "x") for n in range(count)]
    releases = [(*rng.choice(keys), at(rng.randrange(0, 40_000, 20))) for _ in range(count // 8)]
    return violations, releases, {(None, "HUMIDITY"), (1, "VIBRATION")}


def raised(df) -> list[tuple]:
    return sorted((r.telemetry_id, r.delivery_order_id, r.alert_type, r.inserted_at.replace(tzinfo=dt.timezone.utc))
                  for r in df.collect())


def test_replay_equals_one_event_at_a_time(spark):
    violations, releases, opened = sample(1, 400)
    got = rules.replay_threshold_alerts(
        spark.createDataFrame(violations, VIOLATIONS),
        spark.createDataFrame(releases, RELEASES).withColumnRenamed("mark", "at"),
        spark.createDataFrame(sorted(opened, key=str), "delivery_order_id bigint, alert_type string"))
    assert raised(got) == one_by_one(violations, releases, opened)


def test_latest_mark_keeps_columns_and_null_keys(spark):
    events = spark.createDataFrame([(None, at(5), "a"), (None, at(9000), "b"), (1, at(9000), "c")], "k bigint, t timestamp, v string")
    marks = spark.createDataFrame([(None, at(5)), (None, at(6)), (1, at(9001))], "k bigint, mark timestamp")
    got = latest_mark(events, marks, ["k"], "t").select("v", F.unix_seconds("mark").alias("s")).collect()
    assert {row.v: row.s and row.s - int(T0.timestamp()) for row in got} == {"a": 5, "b": 6, "c": None}


def test_micro_batches_in_any_order_equal_one_event_at_a_time(spark, tmp_path):
    violations, releases, opened = sample(2, 60)
    fleet, out = str(tmp_path / "fleet"), str(tmp_path / "out")
    table(spark, "alerts", [{"id": n, "delivery_order_id": stop, "alert_type": kind, "alert_status": "OPEN"}
                            for n, (stop, kind) in enumerate(opened)]).write.parquet(f"{fleet}/alerts.parquet")
    events = [(v[1], v[2], None, v[3], v[0], v[4]) for v in violations] + [(*r, None, None, None) for r in releases]
    random.Random(3).shuffle(events)
    state = StateTable(spark, f"{out}/firsts", alert_stream.FIRSTS)
    parts = [events[:40], events[40:55], events[55:]]
    for batch_id, part in enumerate(parts):
        for _ in range(1 + batch_id % 2):       # the second one is tried twice
            alert_stream.alert_batch(spark, state, fleet, out, spark.createDataFrame(part, alert_stream.FIRSTS), batch_id)
        known = [event for past in parts[:batch_id + 1] for event in past]
        want = one_by_one([(e[4], e[0], e[1], e[3], e[5]) for e in known if e[4] is not None],
                          [e[:3] for e in known if e[4] is None], opened)
        assert raised(alert_stream.raised_alerts(spark, fleet, out)) == want
    listed = spark.read.parquet(f"{out}/alerts").toPandas()
    counts = {kind: rows_of(listed[listed["event"] == kind], COLUMNS) for kind in ("raised", "withdrawn")}
    assert counts["raised"] - counts["withdrawn"] == rows_of(alert_stream.raised_alerts(spark, fleet, out).toPandas(), COLUMNS)
    assert counts["withdrawn"]

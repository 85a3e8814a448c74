"""The liveness stream equals the batch outage history for contacts in any order, and raises each alert once."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from reefline.plans import liveness as batch
from reefline.sources.tables import Tables
from reefline.streaming import liveness_stream as stream
from reefline.streaming.common import StateTable, drain

from .helpers import same_rows, write_file
from .tables import T0, table

SECRET = "made-up secret"


def envelope(seq: int, seconds: float, imei: str = "111") -> dict:
    return {"seq": seq, "received_at": T0 + dt.timedelta(seconds=seconds), "source": "http", "kind": "heartbeat",
            "header_imei": imei, "header_secret": SECRET, "body": "{}"}


def drop_file(spark, folder: str, number: int, rows: list[dict]) -> None:
    """One file of envelopes named so that the stream takes it as its next micro-batch."""
    write_file(table(spark, "device_messages", rows), folder, f"device_messages_{number:03d}")


@pytest.fixture
def fleet(spark, tmp_path):
    folder = str(tmp_path / "fleet")
    table(spark, "devices", [{"id": 1, "imei": "111", "device_secret": SECRET, "online": True},
                             {"id": 2, "imei": "222", "device_secret": SECRET, "online": True}]).write.parquet(
        f"{folder}/devices.parquet")
    table(spark, "alerts", [{"id": 50, "alert_type": "DISCONNECTION", "alert_status": "OPEN"}]).write.parquet(
        f"{folder}/alerts.parquet")
    return folder


def run(spark, fleet, source, tmp_path, name="run"):
    out = str(tmp_path / name / "out")
    drain(stream.start_device_liveness_stream(spark, source, fleet, out, str(tmp_path / name / "checkpoint"), max_files=1))
    return out


def spans(df) -> list[tuple]:
    def seconds(at):
        return None if at is None else (at.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()
    return sorted((row.device_id, seconds(row.last_contact), seconds(row.recovered_at)) for row in df.collect())


def test_a_late_contact_splits_shortens_and_ends_silences(spark, fleet, tmp_path):
    source = str(tmp_path / "source")
    drop_file(spark, source, 1, [envelope(1, 0), envelope(3, 200), envelope(4, 100_000)])
    assert spans(stream.watched_silences(spark, run(spark, fleet, source, tmp_path))) == [
        (1, 0, 200), (1, 200, 100_000), (1, 100_000, None)]
    drop_file(spark, source, 2, [envelope(2, 100)])                             # splits the first silence
    drop_file(spark, source, 3, [envelope(9, 250), envelope(8, 60_000)])        # shortens and splits the second
    drop_file(spark, source, 4, [envelope(6, 50), envelope(7, 100_050), envelope(2, 100)])
    out = run(spark, fleet, source, tmp_path)                                   # goes on from its checkpoint
    assert spans(stream.watched_silences(spark, out)) == [
        (1, 100, 200), (1, 250, 60_000), (1, 60_000, 100_000), (1, 100_050, None)]
    recent = T0 + dt.timedelta(seconds=100_140)
    assert len(spans(stream.watched_silences(spark, out, as_of=recent))) == 3
    assert len(spans(stream.watched_silences(spark, out, as_of=recent + dt.timedelta(microseconds=1)))) == 4


def test_alerts_keep_their_ids_when_silences_are_corrected(spark, fleet, tmp_path):
    source, alerts = str(tmp_path / "source"), str(tmp_path / "alerts")
    drop_file(spark, source, 1, [envelope(1 << 57, 0.123999), envelope(3 << 56, 500), envelope(5 << 56, 10, "222")])
    first = stream.write_disconnection_alerts(spark, fleet, run(spark, fleet, source, tmp_path), alerts)
    before = {(row.device_id, row.offline_at): row.alert_id for row in first.collect()}
    drop_file(spark, source, 2, [envelope((1 << 57) + 1, 300)])
    out = run(spark, fleet, source, tmp_path)
    for _ in range(2):
        after = {(row.device_id, row.offline_at): row for row in stream.write_disconnection_alerts(
            spark, fleet, out, alerts).collect()}
    assert len(before) == 3 and len(after) == 4
    assert {key: after[key].alert_id for key in before} == before
    ids = [row.alert_id for row in after.values()]
    assert len(set(ids)) == 4 and 50 not in ids
    assert after[1, (T0 + dt.timedelta(seconds=90.123999)).replace(tzinfo=None)].description == (
        "Device 111 went offline (no telemetry since 2026-03-10T12:00:00.123Z).")
    stored, incidents = spark.read.parquet(f"{alerts}/alerts"), spark.read.parquet(f"{alerts}/incidents")
    assert sorted(row.id for row in stored.collect()) == sorted(row.alert_id for row in incidents.collect()) == sorted(ids)


def test_shuffled_files_equal_outage_history(spark, small, tmp_path):
    source = str(tmp_path / "source")
    messages = Tables(spark, small).device_messages
    for number in random.Random(4).sample(range(5), 5):
        write_file(messages.where(F.pmod(F.xxhash64("seq", "body"), F.lit(5)) == number), source, f"device_messages_{number}")
    got = stream.watched_silences(spark, run(spark, small, source, tmp_path)).drop("seq")
    latest = messages.agg(F.max("received_at")).first()[0].replace(tzinfo=dt.timezone.utc)
    want = batch.outage_history(spark, small, as_of=latest + dt.timedelta(seconds=90, microseconds=1))
    assert same_rows(got.toPandas(), want.toPandas(), want.columns) == ({}, {})
    alerts = stream.disconnection_alerts(spark, small)
    assert alerts.count() == alerts.select("alert_id").distinct().count() == want.count()


def test_a_micro_batch_that_runs_again_reads_the_same_state(spark, tmp_path):
    state = StateTable(spark, str(tmp_path / "state"), "n bigint")
    for batch_id in range(4):
        for _ in range(2):
            known = state.read(batch_id, ["0", "1"])
            more = spark.createDataFrame([(batch_id,)], "n bigint")
            state.replace(known.where(f"n % 2 = {batch_id % 2}").unionByName(more), batch_id, "n % 2")
    assert sorted(row.n for row in state.read().collect()) == [0, 1, 2, 3]
    assert sorted(row.n for row in state.read(2).collect()) == [0, 1]
    assert sorted(row.n for row in state.read(parts=["1"]).collect()) == [1, 3]

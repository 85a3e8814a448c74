"""Device liveness as a stream that late contacts can correct.

A contact matters only if it is the first or last of a stretch without long gaps. The stream
therefore remembers stretches, per device and day of arrival. A late contact may close a
silence, shorten it or split it in two; its day is then worked out anew, from that day's
stretches and the new contacts alone. So the silences are the same for any order of arrival
and any split into micro-batches, and a micro-batch reads no day that it doesn't change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.operators import ingest, liveness
from reefline.operators.liveness import MICROS
from reefline.plans.alerting import write_alerts
from reefline.sources.messages import decode_device_messages
from reefline.sources.tables import Tables
from reefline.streaming.common import StateTable, drain, read_table_stream, run_folder

STRETCHES = "device_id bigint, start bigint, end bigint, seq bigint"
DAY = "date(timestamp_micros(start))"
HOUR = 3600 * MICROS


def authenticated_contacts(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Device, arrival time and ``seq`` of every authenticated HTTP envelope. Copies are kept: they change no gap."""
    decoded = decode_device_messages(messages.where(F.col("source") == "http"), deduplicate=False)
    return ingest.authenticate_messages(decoded, devices).where("accepted").select("device_id", "received_at", "seq")


def watch_batch(state: StateTable, devices: DataFrame, messages: DataFrame, batch_id: int, limit: int) -> None:
    """Merge one micro-batch of envelopes into the stretches of the days it touches."""
    at = F.unix_micros("received_at")
    contacts = authenticated_contacts(messages, devices).select(
        "device_id", at.alias("start"), at.alias("end"), "seq", F.floor(at / HOUR).alias("hour"))
    # Hour by hour first, so that no task sorts all contacts of a busy device.
    fresh = liveness.presence(contacts, limit, "hour").select("device_id", "start", "end", "seq").persist()
    try:
        days = [str(row.day) for row in fresh.select(F.expr(DAY).alias("day")).distinct().collect()]
        if days:
            known = fresh.unionByName(state.read(batch_id, days))
            state.replace(liveness.presence(known.withColumn("day", F.expr(DAY)), limit, "day"), batch_id, DAY)
    finally:
        fresh.unpersist()


def start_device_liveness_stream(spark: SparkSession, source_folder: str, location: str, out: str, checkpoint: str,
                                 seconds: float = 90, max_files: int | None = None):
    """Start watching envelope files for contacts; ``out`` holds what is known of each device."""
    state, devices = StateTable(spark, out, STRETCHES), Tables(spark, location).devices
    limit = int(round(seconds * MICROS))
    return (read_table_stream(spark, source_folder, "device_messages", max_files).writeStream
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, batch_id: watch_batch(state, devices, batch, batch_id, limit)).start())


def watched_silences(spark: SparkSession, out: str, seconds: float = 90, as_of=None) -> DataFrame:
    """The silences that a liveness stream has found so far in ``out``.

    A device is silent since its last contact if that is more than ``seconds`` before ``as_of``. Without a time,
    all devices count as silent by now, as after the end of a recorded stream.
    """
    return liveness.silences(StateTable(spark, out, STRETCHES).read(), seconds,
                             None if as_of is None else liveness.instant(as_of))


def _watched(spark: SparkSession, location: str, seconds: float, max_files: int | None, source_folder: str | None) -> DataFrame:
    run = run_folder(spark, "device-liveness")
    drain(start_device_liveness_stream(spark, source_folder or location, location, f"{run}/stretches", f"{run}/checkpoint",
                                       seconds, max_files))
    return watched_silences(spark, f"{run}/stretches", seconds)


def device_liveness_stream(spark: SparkSession, location: str, seconds: float = 90, max_files: int | None = None,
                           source_folder: str | None = None) -> DataFrame:
    """Watch the envelope table as a stream to its end and return one row per silence."""
    return _watched(spark, location, seconds, max_files, source_folder).drop("seq")


def disconnection_alerts(spark: SparkSession, location: str, seconds: float = 90, max_files: int | None = None,
                         source_folder: str | None = None) -> DataFrame:
    """One alert, with the text of its incident, for every silence that the contact stream shows."""
    t = Tables(spark, location)
    return liveness.silence_alerts(_watched(spark, location, seconds, max_files, source_folder), t.devices, t.alerts)


def write_disconnection_alerts(spark: SparkSession, location: str, watched: str, out: str, seconds: float = 90,
                               as_of=None) -> DataFrame:
    """Write the alerts and incidents of all silences found so far in ``watched`` under ``out``.

    They replace those of an earlier run, as late contacts may have ended or split a silence. Alerts that still
    hold keep their ids, so none is lost or repeated.
    """
    t = Tables(spark, location)
    raised = liveness.silence_alerts(watched_silences(spark, watched, seconds, as_of), t.devices, t.alerts)
    return write_alerts(raised, "offline_at", out)

"""Continuous telemetry and broker ingest.

Messages may arrive in any order, and a message that comes late can change what earlier ones
did: it may open the session they should have used, or raise the alert they raised. Telemetry
ingest therefore stores each message as decoded and checked, which never changes, and keeps two
small tables that can: the message that opened each device's session, and each device's first
violations. A micro-batch updates them from its own messages. Only where it brings a device an
earlier opener are that device's stored messages judged again. Sessions, alerts and outcomes
follow from the three tables, and are the same for any split of the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.functions.text import utc_date
from reefline.operators import ingest, rules
from reefline.operators.ingest import IngestResult
from reefline.sources.messages import decode_device_messages
from reefline.sources.tables import Tables
from reefline.streaming.common import StateTable, batch_output, drain, earlier_batches, read_table_stream, run_folder

# ``last_seq`` is the highest seq seen of a device; ``opened_by`` is null until a message names a trip.
OPENERS = "imei string, opened_by bigint, trip_id string, last_seq bigint"
FIRSTS = ("imei string, delivery_order_id bigint, alert_type string, seq bigint, description string, received_at timestamp")
SHARDS = 64     # folders of stored messages by device, so that those of a few devices are found quickly


class IngestState:
    """The folder of one telemetry ingest stream."""

    def __init__(self, spark: SparkSession, location: str, out: str):
        self.spark, self.t, self.messages = spark, Tables(spark, location), f"{out}/messages"
        self.openers = StateTable(spark, f"{out}/openers", OPENERS)
        self.firsts = StateTable(spark, f"{out}/firsts", FIRSTS)

    def violations(self, creds: DataFrame, openers: DataFrame) -> DataFrame:
        rows = ingest.judge_messages(creds, self.t.monitoring_sessions, openers=openers)
        return ingest.judged_violations(rows, rules.flatten_delivery_orders(self.t.delivery_orders))


def _sessionless(creds: DataFrame, sessions: DataFrame) -> DataFrame:
    """Accepted telemetry of devices that have no stored active session."""
    active = ingest.active_session_per_device(sessions).select(F.col("device_id").alias("imei"))
    accepted = creds.where(F.col("checked") & F.col("auth_reason").isNull() & (F.col("kind") == "telemetry"))
    return accepted.join(active, "imei", "left_anti")


def ingest_batch(state: IngestState, batch: DataFrame, batch_id: int) -> None:
    """Store one micro-batch of envelopes and bring sessions and first violations up to date."""
    decoded = decode_device_messages(batch.where(F.col("source") == "http"))
    creds = ingest.with_credentials(decoded, state.t.devices).persist()
    try:
        shard = F.pmod(F.xxhash64("imei"), F.lit(SHARDS))
        # Else each task would write a file of its own to every shard; Spark splits the shards of busy devices again.
        sharded = creds.withColumn("shard", shard).hint("rebalance", F.col("shard"))
        batch_output(sharded, state.messages, batch_id, "shard")
        old, new = state.openers.read(batch_id), _sessionless(creds, state.t.monitoring_sessions)
        found = new.groupBy("imei").agg(F.max("seq").alias("last_seq")).join(ingest.first_openers(new), "imei", "left")
        both = old.unionByName(found, allowMissingColumns=True)
        state.openers.replace(both.groupBy("imei").agg(
            F.min("opened_by").alias("opened_by"), F.min_by("trip_id", "opened_by").alias("trip_id"),
            F.max("last_seq").alias("last_seq")), batch_id)
        openers = state.openers.read()

        earlier = old.alias("old").join(openers.alias("new"), "imei").where(
            (F.col("new.opened_by") < F.col("old.last_seq")) & ~F.col("new.opened_by").eqNullSafe(F.col("old.opened_by"))
        ).select("imei").persist()
        shards = [row.shard for row in earlier.select(shard.alias("shard")).distinct().collect()]
        judged, firsts = creds, state.firsts.read(batch_id)
        if shards:
            stored = earlier_batches(state.spark, state.messages, batch_id).where(F.col("shard").isin(shards))
            judged = judged.unionByName(stored.drop("shard").join(earlier, "imei", "left_semi").select(*creds.columns))
            firsts = firsts.join(earlier, "imei", "left_anti")
        first = F.struct("seq", "delivery_order_id", "description", "received_at")
        violations = state.violations(judged, openers).unionByName(firsts)
        state.firsts.replace(violations.groupBy("imei", "alert_type").agg(F.min_by(first, "seq").alias("first")).select(
            "imei", "alert_type", "first.*"), batch_id)
        earlier.unpersist()
    finally:
        creds.unpersist()


def start_telemetry_ingest_stream(spark: SparkSession, source_folder: str, location: str, out: str,
                                  checkpoint: str, max_files: int | None = None):
    """Start ingesting envelope files dropped into ``source_folder``."""
    state = IngestState(spark, location, out)
    return (read_table_stream(spark, source_folder, "device_messages", max_files).writeStream
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, batch_id: ingest_batch(state, batch, batch_id)).start())


def ingested(spark: SparkSession, location: str, out: str) -> IngestResult:
    """What the stream writing to ``out`` has ingested so far, as the batch job would have returned it."""
    state = IngestState(spark, location, out)
    creds = spark.read.parquet(state.messages).drop("batch_id", "shard").dropDuplicates(["seq"])
    rows = ingest.judge_messages(creds, state.t.monitoring_sessions, openers=state.openers.read())
    kept = rules.suppress_duplicate_alerts(state.firsts.read().drop("imei"), rules.open_alerts(state.t.alerts), order_col="seq")
    return ingest.ingest_outputs(rows, kept, state.t.devices, state.t.alerts, state.t.telemetry_data)


def write_ingested(spark: SparkSession, location: str, stream_out: str, out: str) -> None:
    """Write the tables of a telemetry ingest stream under ``out``, in place of those written before.

    Ids come from the messages, so rows that still hold keep theirs.
    """
    result = ingested(spark, location, stream_out)
    for name in ("outcomes", "sessions", "alerts", "incidents", "devices"):
        getattr(result, name).write.mode("overwrite").parquet(f"{out}/{name}")
    result.readings.write.mode("overwrite").partitionBy("arrival_date").parquet(f"{out}/telemetry_data")
    result.outcomes.where("outcome = 'rejected'").select("seq", "reason", "imei", "received_at").write.mode(
        "overwrite").parquet(f"{out}/rejects")


def telemetry_ingest_stream(spark: SparkSession, location: str, max_files: int | None = None,
                            source_folder: str | None = None) -> DataFrame:
    """Ingest the envelope table as a stream to the end and return the outcomes."""
    run = run_folder(spark, "telemetry-ingest")
    drain(start_telemetry_ingest_stream(spark, source_folder or location, location, f"{run}/out",
                                        f"{run}/checkpoint", max_files))
    return ingested(spark, location, f"{run}/out").outcomes.drop("received_at", "opened_by")


def broker_batch(spark: SparkSession, location: str, out: str, batch: DataFrame, batch_id: int) -> None:
    """Place one micro-batch of broker messages; each seq is handled once.

    Copies of a message share their arrival time, so only earlier messages of the batch's own
    arrival days are looked up.
    """
    t = Tables(spark, location)
    fresh = batch.where(F.col("source") == "mqtt").dropDuplicates(["seq"])
    seen = earlier_batches(spark, f"{out}/messages", batch_id)
    if seen is not None:
        days = [row.day for row in fresh.select(utc_date(F.col("received_at")).alias("day")).distinct().collect()]
        fresh = fresh.join(seen.where(F.col("day").isin(days)).select("seq"), "seq", "left_anti")
    placed = ingest.broker_ingest(fresh, t.devices, t.monitoring_sessions)
    placed.persist()
    try:
        batch_output(placed.withColumn("day", utc_date(F.col("received_at"))), f"{out}/messages", batch_id, "day")
        stored = placed.where(F.col("outcome") == "stored").select(
            "seq", "monitoring_session_id", "temperature", "humidity", "vibration", "latitude", "longitude",
            F.lit(None).cast("timestamp").alias("created_at"), F.col("received_at").alias("inserted_at"),
            utc_date(F.col("received_at")).alias("arrival_date"))
        batch_output(stored, f"{out}/telemetry", batch_id, partition_by="arrival_date")
    finally:
        placed.unpersist()


def broker_ingest_stream(spark: SparkSession, location: str, max_files: int | None = None,
                         source_folder: str | None = None) -> DataFrame:
    """Run broker ingest over the envelope table as a stream and return one row per seq."""
    run = run_folder(spark, "broker-ingest")
    stream = read_table_stream(spark, source_folder or location, "device_messages", max_files)
    query = (stream.writeStream.option("checkpointLocation", f"{run}/checkpoint")
             .foreachBatch(lambda df, bid: broker_batch(spark, location, f"{run}/out", df, bid)).start())
    drain(query)
    return spark.read.parquet(f"{run}/out/messages").drop("batch_id", "day", "received_at")

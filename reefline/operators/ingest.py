"""Telemetry ingest as set-based batch steps.

A message-at-a-time backend authenticates each envelope, marks the device
alive, finds or opens a monitoring session, stores the reading and raises
alerts. Here each step is a join or an aggregate over a whole batch; the
sequential effects (a message opening a session that later messages reuse, an
alert muting later violations of its key) are expressed with per-key minimum
``seq`` aggregates instead of loops.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefline.functions.ids import base_for_messages, next_ids
from reefline.functions.skew import salted_join
from reefline.functions.text import non_empty, utc_date
from reefline.operators import rules
from reefline.sources.messages import MEASURES, decode_broker_messages, decode_device_messages

# Reject reasons in the order they are checked; the first that applies is reported.
REASON_ORDER = ("bad_json", "missing_imei", "missing_credential", "unknown_device", "bad_secret",
                "no_session", "bad_time")


def with_credentials(decoded: DataFrame, devices: DataFrame) -> DataFrame:
    """Attach the registry match and a credential verdict to every decoded row.

    ``auth_reason``, first that applies: ``missing_credential``,
    ``unknown_device`` (no such IMEI, or no stored secret), ``bad_secret``
    (case-sensitive mismatch). Rows the decoder rejected for ``bad_json`` or
    ``missing_imei`` get no verdict. ``device_id`` is the id of the device
    whose IMEI matches, whatever the verdict. The secret column is dropped.
    """
    reg = devices.select(F.col("id").alias("device_id"), F.col("imei").alias("_imei"),
                         F.col("device_secret").alias("_stored"))
    j = salted_join(decoded, reg, F.col("imei"), "_imei")
    checked = F.col("imei").isNotNull() & (F.col("reason").isNull() | ~F.col("reason").isin("bad_json", "missing_imei"))
    reason = (F.when(~checked, F.lit(None))
              .when(non_empty(F.col("secret")).isNull(), F.lit("missing_credential"))
              .when(F.col("_imei").isNull() | non_empty(F.col("_stored")).isNull(), F.lit("unknown_device"))
              .when(F.col("secret") != F.col("_stored"), F.lit("bad_secret")))
    return j.select(*[c for c in decoded.columns if c != "secret"], "device_id",
                    checked.alias("checked"), reason.alias("auth_reason"))


def authenticate_messages(decoded: DataFrame, devices: DataFrame) -> DataFrame:
    """Credential check of decoded envelopes that carry an IMEI and valid JSON.

    Returns the decoded columns (without the secret) plus ``device_id``,
    ``accepted`` and ``reason``; ``decode_reason`` keeps the decoder's reason.
    """
    rows = with_credentials(decoded, devices).where("checked")
    return rows.select(*[c for c in decoded.columns if c not in ("secret", "reason")], "device_id",
                       F.col("auth_reason").isNull().alias("accepted"), F.col("auth_reason").alias("reason"),
                       F.col("reason").alias("decode_reason"))


def touch_devices(devices: DataFrame, contacts: DataFrame) -> DataFrame:
    """Devices with accepted contact go online; ``last_seen_at`` takes the later time.

    ``contacts`` holds ``device_id`` and ``received_at`` of accepted messages.
    Contacts are reduced per device before the join.
    """
    latest = contacts.groupBy("device_id").agg(F.max("received_at").alias("_latest"))
    j = devices.join(latest, devices.id == latest.device_id, "left")
    touched = F.col("_latest").isNotNull()
    return j.select(
        *[F.when(touched, F.lit(True)).otherwise(F.col("online")).alias("online") if c == "online"
          else F.when(touched, F.greatest(F.col("last_seen_at"), F.col("_latest")))
          .otherwise(F.col("last_seen_at")).alias("last_seen_at") if c == "last_seen_at"
          else F.col(c) for c in devices.columns])


def active_session_per_device(sessions: DataFrame) -> DataFrame:
    """Highest-id ACTIVE session per ``device_id`` text, its trip and the ACTIVE count."""
    return (sessions.where(F.col("status") == F.lit("ACTIVE"))
            .groupBy("device_id")
            .agg(F.max_by(F.struct(F.col("id").alias("session_id"), F.col("trip_id")), F.col("id")).alias("s"),
                 F.count(F.lit(1)).alias("active_count"))
            .select("device_id", "s.session_id", "s.trip_id", "active_count"))


def first_openers(messages: DataFrame) -> DataFrame:
    """Per ``imei`` the message of lowest ``seq`` that names a trip: ``opened_by`` and ``trip_id``."""
    return messages.where(F.col("trip_id").isNotNull()).groupBy("imei").agg(
        F.min("seq").alias("opened_by"), F.min_by("trip_id", "seq").alias("trip_id"))


def attach_sessions(messages: DataFrame, sessions: DataFrame, eligible: Column,
                    openers: DataFrame | None = None) -> DataFrame:
    """Add session columns to every message; only ``eligible`` rows take part.

    With an ACTIVE session whose ``device_id`` equals the IMEI, the newest is
    used (``existing``) and the message's trip is ignored. Otherwise the
    device's first eligible message naming a trip opens a session
    (``opened``), later ones join it (``joined``) and earlier ones are
    ``rejected`` with ``no_session``. New session ids are
    ``seq + 1`` above the highest id not made this way: above every existing id,
    in seq order, and the same when a task is retried. Per-IMEI tables are small next to the
    messages, so the message rows are never shuffled for this step. ``openers`` (see ``first_openers``)
    can be given where ``messages`` are not all there are.
    """
    active = active_session_per_device(sessions).select(
        F.col("device_id").alias("_dev"), F.col("session_id").alias("_sid"), F.col("trip_id").alias("_strip"))
    j = salted_join(messages.withColumn("_eligible", eligible), active, F.col("imei"), "_dev")
    if openers is None:
        openers = first_openers(j.where(F.col("_eligible") & F.col("_sid").isNull()))
    openers = openers.select(F.col("imei").alias("_oimei"), "opened_by", F.col("trip_id").alias("_otrip"))
    k = salted_join(j, openers, F.col("imei"), "_oimei")
    base = base_for_messages(sessions, F.col("opened_by"))
    new_id = next_ids(base, F.col("opened_by"))
    outcome = (F.when(~F.col("_eligible"), F.lit(None))
               .when(F.col("_sid").isNotNull(), F.lit("existing"))
               .when(F.col("opened_by").isNull() | (F.col("seq") < F.col("opened_by")), F.lit("rejected"))
               .when(F.col("seq") == F.col("opened_by"), F.lit("opened"))
               .otherwise(F.lit("joined")))
    fresh = outcome.isin("opened", "joined")
    return k.select(
        *messages.columns, outcome.alias("session_outcome"),
        F.when(outcome == "existing", F.col("_sid")).when(fresh, new_id).alias("monitoring_session_id"),
        F.when(fresh, F.col("opened_by")).alias("opened_by"),
        F.when(outcome == "existing", F.col("_strip")).when(fresh, F.col("_otrip")).alias("session_trip_id"),
        F.when(outcome == "rejected", F.lit("no_session")).alias("session_reason"),
    )


def resolve_sessions(telemetry: DataFrame, sessions: DataFrame) -> DataFrame:
    """Session choice for accepted telemetry messages (``seq``, ``imei``, ``trip_id``)."""
    out = attach_sessions(telemetry, sessions, F.lit(True))
    return out.select("seq", "imei", F.col("session_outcome").alias("outcome"), "monitoring_session_id",
                      "opened_by", "session_trip_id", F.col("session_reason").alias("reason"))


def append_telemetry(batch: DataFrame, sessions: DataFrame) -> DataFrame:
    """Readings checked against existing sessions (any status); one row per input row."""
    known = sessions.select(F.col("id").alias("_sid")).distinct()
    j = batch.join(known, batch.monitoring_session_id == known._sid, "left")
    ok = F.col("_sid").isNotNull()
    return j.select(*batch.columns, ok.alias("accepted"),
                    F.when(~ok, F.lit("unknown_session")).alias("reason"),
                    utc_date(F.col("inserted_at")).alias("arrival_date"))


def broker_ingest(messages: DataFrame, devices: DataFrame, sessions: DataFrame,
                  opened: DataFrame | None = None) -> DataFrame:
    """Broker readings placed under the device's newest ACTIVE session, or a drop reason.

    The session is matched on the IMEI first, else on the device's numeric id
    as text. Measures are decoded from every readable body, whatever the
    outcome. No secret check, liveness change or rules; event time stays null.

    ``opened`` may list sessions that other messages of the same run open (``imei``, ``opened_by`` and
    ``session_id``). They come after a stored session of the IMEI and before one of the numeric id, for
    messages after the opening one; ``opened_by`` is then set.
    """
    decoded = decode_broker_messages(messages)
    active = active_session_per_device(sessions)
    by_imei = active.select(F.col("device_id").alias("_k1"), F.col("session_id").alias("_s1"))
    by_id = active.select(F.col("device_id").alias("_k2"), F.col("session_id").alias("_s2"))
    reg = devices.select(F.col("imei").alias("_dimei"), F.col("id").cast("string").alias("_did"))
    j = salted_join(decoded, by_imei, F.col("imei"), "_k1")
    j = salted_join(j, reg, F.col("imei"), "_dimei")
    j = salted_join(j, by_id, F.col("_did"), "_k2")
    fresh = F.lit(None).cast("long")
    if opened is not None:
        j = salted_join(j, opened.select(F.col("imei").alias("_oimei"), "opened_by", "session_id"), F.col("imei"), "_oimei")
        fresh = F.when(F.col("_s1").isNull() & (F.col("opened_by") < F.col("seq")), F.col("opened_by"))
    session = F.coalesce("_s1", F.when(fresh.isNotNull(), F.col("session_id")) if opened is not None else fresh, "_s2")
    reason = F.coalesce(F.col("reason"), F.when(session.isNull(), F.lit("no_session")))
    stored = reason.isNull()
    return j.select(
        "seq", F.when(stored, F.lit("stored")).otherwise(F.lit("rejected")).alias("outcome"),
        reason.alias("reason"), "imei", F.when(stored, session).alias("monitoring_session_id"),
        *MEASURES, "received_at", *([] if opened is None else [F.when(stored, fresh).alias("opened_by")]),
    )


def broker_readings(placed: DataFrame, telemetry: DataFrame | None = None) -> DataFrame:
    """Rows in the layout of the reading store for the messages that ``broker_ingest`` placed."""
    base = base_for_messages(telemetry, F.col("seq")) if telemetry is not None else F.lit(0).cast("long")
    return placed.where(F.col("outcome") == "stored").select(
        next_ids(base, F.col("seq")).alias("id"), "monitoring_session_id", *[F.col(m).cast("float").alias(m) for m in MEASURES],
        F.lit(None).cast("timestamp").alias("created_at"), F.col("received_at").alias("inserted_at"),
        F.col("received_at").alias("updated_at"), utc_date(F.col("received_at")).alias("arrival_date"))


@dataclass
class IngestResult:
    """Outputs of one ingest batch."""

    outcomes: DataFrame       # one row per seq
    readings: DataFrame       # stored readings, telemetry_data layout plus arrival_date
    sessions: DataFrame       # sessions opened by the batch
    alerts: DataFrame         # alerts raised by the batch
    incidents: DataFrame      # incidents of those alerts
    devices: DataFrame        # devices table after liveness updates


def judge_messages(creds: DataFrame, sessions: DataFrame, openers: DataFrame | None = None) -> DataFrame:
    """One row per message with its outcome, session, event time and measures, before any alerting.

    ``creds`` comes from ``with_credentials``, ``openers`` as for ``attach_sessions``.
    """
    accepted = F.col("checked") & F.col("auth_reason").isNull()
    attached = attach_sessions(creds, sessions, accepted & (F.col("kind") == "telemetry"), openers)
    decode_reason = F.col("reason")
    reason = (F.when(decode_reason.isin("bad_json", "missing_imei"), decode_reason)
              .when(F.col("auth_reason").isNotNull(), F.col("auth_reason"))
              .when((F.col("kind") == "telemetry") & F.col("session_reason").isNotNull(), F.col("session_reason"))
              .when(decode_reason == "bad_time", decode_reason))
    outcome = (F.when(reason.isNotNull(), F.lit("rejected"))
               .when(F.col("kind") == "heartbeat", F.lit("alive"))
               .otherwise(F.lit("stored")))
    stored = outcome == "stored"
    return attached.select(
        "seq", "kind", "received_at", outcome.alias("outcome"), reason.alias("reason"), "imei", "device_id",
        F.when(stored, F.col("monitoring_session_id")).alias("monitoring_session_id"),
        F.when(stored, F.coalesce(F.col("recorded_at"), F.col("received_at"))).alias("event_time"),
        *[F.when(stored, F.col(m)).alias(m) for m in MEASURES],
        F.when(stored, F.col("session_trip_id")).alias("trip_key"),
        (accepted.isNotNull() & accepted).alias("_contact"),
        (F.col("session_outcome") == "opened").alias("_opened"),
        "opened_by", "session_trip_id", F.col("monitoring_session_id").alias("_session"),
    )


def judged_violations(rows: DataFrame, flat_stops: DataFrame, defaults: dict[str, float] | None = None) -> DataFrame:
    """Violations of the stored messages among ``rows`` (see ``judge_messages``), in the order of ``seq``."""
    stored = rows.where(F.col("outcome") == "stored")
    limits = rules.effective_thresholds(stored.select("trip_key").where(F.col("trip_key").isNotNull()), flat_stops, defaults)
    limits = limits.withColumnRenamed("trip_key", "_trip_key")
    judged = salted_join(stored.select("seq", "imei", "trip_key", "temperature", "humidity", "vibration", "received_at"),
                         limits, F.col("trip_key"), "_trip_key").drop("trip_key", "_trip_key")
    return rules.violations_of(judged).select("seq", "imei", "delivery_order_id", "alert_type", "description", "received_at")


def ingest_outputs(rows: DataFrame, kept: DataFrame, devices: DataFrame, alerts: DataFrame,
                   telemetry: DataFrame | None = None) -> IngestResult:
    """The tables that an ingest writes, from its judged messages and the violations that raise an alert.

    Ids of new alerts lie above those of ``alerts`` and ids of readings above those of ``telemetry``.
    """
    raised = rules.raise_alerts(kept, alerts, order_col="seq") \
        .join(kept.select("seq", "alert_type", "received_at"), ["seq", "alert_type"])
    per_seq = (kept.groupBy("seq")
               .agg(F.array_sort(F.collect_list(F.struct(rules.type_slot(F.col("alert_type")).alias("o"),
                                                         F.col("alert_type").alias("t")))).alias("_a"))
               .select("seq", F.transform("_a", lambda x: x["t"]).alias("_types")))
    outcomes = rows.join(per_seq, "seq", "left").select(
        "seq", "kind", "outcome", "reason", "imei", "device_id", "monitoring_session_id", "event_time",
        "temperature", "humidity", "vibration",
        F.coalesce(F.col("_types"), F.array().cast("array<string>")).alias("alert_types"),
        "received_at", "opened_by")

    readings_base = base_for_messages(telemetry, F.col("seq")) if telemetry is not None else F.lit(0).cast("long")
    readings = rows.where(F.col("outcome") == "stored").select(
        next_ids(readings_base, F.col("seq")).alias("id"), "monitoring_session_id",
        *[F.col(m).cast("float").alias(m) for m in MEASURES],
        F.col("event_time").alias("created_at"), F.col("received_at").alias("inserted_at"),
        F.col("received_at").alias("updated_at"), utc_date(F.col("received_at")).alias("arrival_date"))
    opened = rows.where("_opened").select(
        F.col("_session").alias("id"), F.col("imei").alias("device_id"),
        F.col("session_trip_id").alias("trip_id"), F.col("received_at").alias("start_time"),
        F.lit(None).cast("timestamp").alias("end_time"), F.col("received_at").alias("created_at"),
        F.lit("ACTIVE").alias("status"))
    new_alerts = rules.alert_rows(raised, F.col("received_at"))
    new_incidents = rules.incident_rows(raised, F.col("received_at"))
    touched = touch_devices(devices, rows.where("_contact").select("device_id", "received_at"))
    return IngestResult(outcomes, readings, opened, new_alerts, new_incidents, touched)


def telemetry_ingest(messages: DataFrame, devices: DataFrame, sessions: DataFrame,
                     flat_stops: DataFrame, alerts: DataFrame, telemetry: DataFrame | None = None,
                     defaults: dict[str, float] | None = None,
                     materialize: Callable[[DataFrame], DataFrame] | None = None) -> IngestResult:
    """Full ingest of HTTP envelopes: decode, authenticate, mark alive, attach sessions,
    store readings and raise deduplicated alerts, with one outcome per ``seq``.

    Each envelope is decoded once and its row flows through every step; the
    other inputs (devices, per-IMEI sessions, per-trip limits, open-alert keys)
    are small and joined to it; joins on the IMEI and the trip are salted so one busy device
    does not land in a single task. Alerts raised by earlier messages of the batch
    mute later violations of the same (stop, type), exactly as if messages were
    handled one at a time in ``seq`` order.

    ``materialize`` (for example ``DataFrame.checkpoint``) is applied to the
    decoded rows once they carry credentials, to the per-message outcome rows
    and to the violations that raise alerts, as several outputs read them.
    """
    keep = materialize or (lambda df: df)
    creds = keep(with_credentials(decode_device_messages(messages), devices))
    rows = keep(judge_messages(creds, sessions))
    kept = keep(rules.suppress_duplicate_alerts(judged_violations(rows, flat_stops, defaults).drop("imei"),
                                                rules.open_alerts(alerts), order_col="seq"))
    return ingest_outputs(rows, kept, devices, alerts, telemetry)


def daily_ingest(messages: DataFrame, devices: DataFrame, sessions: DataFrame, flat_stops: DataFrame,
                 alerts: DataFrame, telemetry: DataFrame | None = None,
                 materialize: Callable[[DataFrame], DataFrame] | None = None) -> IngestResult:
    """Ingest of both channels in one run, as if their messages were handled together in ``seq`` order.

    HTTP messages are handled as in ``telemetry_ingest``, broker messages as in ``broker_ingest``, but
    a broker reading may also go to a session that an earlier HTTP message of the run opened.
    ``outcomes`` has the columns ``source`` and ``opened_by`` besides the usual ones; ``readings`` are those of both.
    """
    keep = materialize or (lambda df: df)
    creds = keep(with_credentials(decode_device_messages(messages.where(F.col("source") == "http")), devices))
    rows = keep(judge_messages(creds, sessions))
    kept = keep(rules.suppress_duplicate_alerts(judged_violations(rows, flat_stops).drop("imei"),
                                                rules.open_alerts(alerts), order_col="seq"))
    http = ingest_outputs(rows, kept, devices, alerts, telemetry)
    opened = rows.where("_opened").select("imei", "opened_by", F.col("_session").alias("session_id"))
    placed = keep(broker_ingest(messages.where(F.col("source") == "mqtt"), devices, sessions, opened))
    outcomes = http.outcomes.withColumn("source", F.lit("http")).unionByName(
        placed.drop("latitude", "longitude").withColumns({"source": F.lit("mqtt"), "alert_types": F.array().cast("array<string>")}),
        allowMissingColumns=True)
    return IngestResult(outcomes, http.readings.unionByName(broker_readings(placed, telemetry)), http.sessions, http.alerts, http.incidents, http.devices)


def ingest_reject_summary(outcomes: DataFrame, messages: DataFrame) -> DataFrame:
    """Daily counts per (source, outcome, reason), with extra envelope copies counted apart.

    ``outcomes`` has one row per seq with ``outcome`` and ``reason``;
    ``messages`` is the raw envelope table including copies.
    """
    copies = (messages.groupBy("seq")
              .agg(F.count(F.lit(1)).alias("_n"), F.first("received_at").alias("_at"),
                   F.first("source").alias("source")))
    j = outcomes.select("seq", "outcome", "reason").join(copies, "seq")
    return (j.groupBy(utc_date(F.col("_at")).alias("day"), "source", "outcome", "reason")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(F.col("_n") - 1).cast("long").alias("duplicates")))

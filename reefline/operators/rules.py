"""Cold-chain rules: stop limits, violations, open-alert keys and suppression.

The flow mirrors how a reading is judged on arrival: pick the limits of the
session's trip, compare the three measures, then keep a violation only when its
(stop, alert type) key has no OPEN alert yet. Keys with a null stop are one key
per type and can be very hot, so every per-key step here is an aggregate with a
map-side partial phase, never a window that pulls a whole key into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefline.functions.asof import latest_mark
from reefline.functions.ids import DELAY_IDS, base_for_messages, counted_max, next_ids
from reefline.functions.skew import salted_join
from reefline.functions.jsonvals import integer_text_key, limits_of, location_of, parsed_object
from reefline.functions.text import float_as_decimal_double, iso_instant_millis, non_empty, plain_number
from reefline.schemas import DEFAULT_LIMITS

LIMIT_COLUMNS = tuple(DEFAULT_LIMITS)
RULE_TYPES = ("TEMPERATURE", "HUMIDITY", "VIBRATION")
DEGREES = "°C"


def flatten_delivery_orders(stops: DataFrame) -> DataFrame:
    """Stops with the five limits and the location lifted out of their JSON text.

    Each JSON column is parsed once into a VARIANT in its own projection; the
    fields are then read from the parsed value.
    """
    others = [c for c in stops.columns if c not in ("order_thresholds", "location")]
    parsed = stops.select(*others, parsed_object(F.col("order_thresholds")).alias("_lim"),
                          parsed_object(F.col("location")).alias("_loc"))
    return parsed.select(*others, limits_of(F.col("_lim")).alias("_l"), location_of(F.col("_loc")).alias("_p")) \
        .select(*others, *[F.col(f"_l.{c}").alias(c) for c in LIMIT_COLUMNS],
                F.col("_p.address").alias("address"), F.col("_p.latitude").alias("latitude"),
                F.col("_p.longitude").alias("longitude"))


def chosen_stops(flat_stops: DataFrame) -> DataFrame:
    """Per trip, the stop whose limits apply: first PENDING by (sequence, id), else first.

    One partial-plus-final aggregate; no window, so a trip with many stops does
    not pin one task.
    """
    order_key = F.struct((F.col("status") != F.lit("PENDING")).alias("not_pending"),
                         F.col("sequence_order"), F.col("id"))
    payload = F.struct(F.col("id").alias("delivery_order_id"), *[F.col(c) for c in LIMIT_COLUMNS])
    return (flat_stops.groupBy("trip_id")
            .agg(F.min_by(payload, order_key).alias("s"))
            .select("trip_id", "s.*"))


def effective_thresholds(trip_keys: DataFrame, flat_stops: DataFrame,
                         defaults: dict[str, float] | None = None) -> DataFrame:
    """Limits in force for each trip reference text (``trip_key``).

    A key that is not an integer names no trip and gets the defaults with a
    null stop; each limit falls back to its default separately, and 0 is a
    real limit.
    """
    defaults = {**DEFAULT_LIMITS, **(defaults or {})}
    keys = (trip_keys.select("trip_key").distinct()
            .withColumn("trip_num", integer_text_key(F.col("trip_key"))))
    wanted = keys.select(F.col("trip_num").alias("trip_id")).where(F.col("trip_id").isNotNull()).distinct()
    chosen = chosen_stops(flat_stops.join(wanted, "trip_id", "left_semi"))
    joined = keys.join(chosen, keys.trip_num == chosen.trip_id, "left")
    return joined.select(
        "trip_key", "delivery_order_id",
        *[F.coalesce(F.col(c), F.lit(float(v))).alias(c) for c, v in defaults.items()],
    )


def session_limits(sessions: DataFrame, flat_stops: DataFrame,
                   defaults: dict[str, float] | None = None) -> DataFrame:
    """One row per session with the limits of its trip (sessions are small next to readings)."""
    keyed = sessions.select(F.col("id").alias("monitoring_session_id"), F.col("trip_id").alias("trip_key"))
    limits = effective_thresholds(keyed, flat_stops, defaults)
    return keyed.join(limits, "trip_key", "left")


def _violation(kind: str, value: Column, lo: Column | None, hi: Column) -> Column:
    """struct(alert_type, measure, limit_value, description) or null."""
    shown = plain_number(value)
    if kind == "TEMPERATURE":
        unit, label = DEGREES, "Temperature"
    elif kind == "HUMIDITY":
        unit, label = "%", "Humidity"
    else:
        unit, label = "", "Vibration"

    def row(limit: Column, word: str) -> Column:
        text = F.concat(F.lit(f"{label} "), shown, F.lit(f"{unit} {word} "), plain_number(limit), F.lit(unit))
        return F.struct(F.lit(kind).alias("alert_type"), value.alias("measure"),
                        limit.alias("limit_value"), text.alias("description"))

    fired = F.when(value.isNotNull() & hi.isNotNull() & (value > hi), row(hi, "above max"))
    if lo is not None:
        fired = fired.when(value.isNotNull() & lo.isNotNull() & (value < lo), row(lo, "below min"))
    return fired


def violations_of(readings: DataFrame) -> DataFrame:
    """Zero to three violation rows per reading, in the order temperature, humidity, vibration.

    ``readings`` carries double measures ``temperature``, ``humidity``,
    ``vibration`` and the five limit columns. All other columns are kept.
    """
    checks = F.array(
        _violation("TEMPERATURE", F.col("temperature"), F.col("min_temperature"), F.col("max_temperature")),
        _violation("HUMIDITY", F.col("humidity"), F.col("min_humidity"), F.col("max_humidity")),
        _violation("VIBRATION", F.col("vibration"), None, F.col("max_vibration")),
    )
    keep = [c for c in readings.columns if c not in LIMIT_COLUMNS]
    return (readings.select(*keep, F.explode(F.array_compact(checks)).alias("v"))
            .select(*keep, "v.*"))


def stored_readings(telemetry: DataFrame) -> DataFrame:
    """Stored readings with measures widened through their shortest decimal text."""
    return telemetry.select(
        F.col("id").alias("telemetry_id"), "monitoring_session_id", "inserted_at", "created_at",
        *[float_as_decimal_double(F.col(m)).alias(m) for m in ("temperature", "humidity", "vibration")],
    )


def threshold_violations(telemetry: DataFrame, sessions: DataFrame, flat_stops: DataFrame,
                         defaults: dict[str, float] | None = None) -> DataFrame:
    """Every breach of every stored reading against its trip's effective limits.

    The fact table is joined once, to a per-session limits table, with the
    session key salted because one device's sessions can hold a large share of
    all readings; a reading whose session is unknown has no limits and is not
    judged.
    """
    limits = session_limits(sessions, flat_stops, defaults).withColumnRenamed("monitoring_session_id", "_sid")
    readings = salted_join(stored_readings(telemetry), limits, F.col("monitoring_session_id"), "_sid",
                           how="inner", salt_from="telemetry_id").drop("_sid")
    out = violations_of(readings.drop("trip_key"))
    return out.select("telemetry_id", "monitoring_session_id", "delivery_order_id", "alert_type",
                      "measure", "limit_value", "description", "inserted_at")


def open_alerts(alerts: DataFrame) -> DataFrame:
    """Per (stop, type), the newest OPEN alert and how many are OPEN; a null stop is its own key."""
    return (alerts.where(F.col("alert_status") == F.lit("OPEN"))
            .groupBy("delivery_order_id", "alert_type")
            .agg(F.max("id").alias("alert_id"), F.count(F.lit(1)).alias("open_count")))


def null_safe_key(left: DataFrame, right: DataFrame) -> Column:
    return (left["delivery_order_id"].eqNullSafe(right["delivery_order_id"])
            & (left["alert_type"] == right["alert_type"]))


def suppress_duplicate_alerts(violations: DataFrame, open_keys: DataFrame,
                              order_col: str = "telemetry_id") -> DataFrame:
    """The first violation of each key that has no OPEN alert; later ones are muted.

    Aggregates to one row per key first (partial aggregation handles hot keys),
    then anti-joins the open keys with null-safe equality.
    """
    payload = F.struct(*[F.col(c) for c in violations.columns if c not in ("delivery_order_id", "alert_type")])
    firsts = (violations.groupBy("delivery_order_id", "alert_type")
              .agg(F.min_by(payload, F.col(order_col)).alias("f"))
              .select("delivery_order_id", "alert_type", "f.*"))
    keys = open_keys.select("delivery_order_id", "alert_type").distinct()
    return firsts.join(keys, null_safe_key(firsts, keys), "left_anti")


def type_slot(alert_type: Column) -> Column:
    return (F.when(alert_type == "TEMPERATURE", 0).when(alert_type == "HUMIDITY", 1)
            .when(alert_type == "VIBRATION", 2).otherwise(3))


def raise_alerts(candidates: DataFrame, alerts: DataFrame, order_col: str = "telemetry_id") -> DataFrame:
    """New OPEN alerts (and incident text) for surviving violations.

    Ids are ``4 * order + slot + 1`` above the highest id not made this way: above
    every existing id, rising with arrival, and the same on a task retry.
    """
    base = base_for_messages(alerts, F.col(order_col))
    desc = non_empty(F.col("description"))
    return candidates.select(
        F.col(order_col),
        next_ids(base, F.col(order_col), 4, type_slot(F.col("alert_type"))).alias("alert_id"),
        "delivery_order_id", "alert_type", F.lit("OPEN").alias("alert_status"),
        desc.isNotNull().alias("has_incident"), desc.alias("incident_description"),
        *[c for c in candidates.columns if c in ("inserted_at",)],
    )


def alert_rows(raised: DataFrame, at: Column) -> DataFrame:
    """Rows in the alerts table layout for raised alerts."""
    return raised.select(F.col("alert_id").alias("id"), "delivery_order_id", "alert_type",
                         "alert_status", at.alias("created_at"), at.alias("updated_at"))


def incident_rows(raised: DataFrame, at: Column) -> DataFrame:
    """One incident per raised alert that has a message; its id mirrors the alert id."""
    return (raised.where("has_incident")
            .select(F.col("alert_id").alias("id"), "alert_id",
                    F.col("incident_description").alias("description"),
                    F.lit(None).cast("timestamp").alias("created_at"),
                    F.lit(None).cast("timestamp").alias("acknowledged_at"),
                    F.lit(None).cast("timestamp").alias("closed_at"),
                    at.alias("inserted_at"), at.alias("updated_at")))


def late_stops(stops: DataFrame, trips: DataFrame, alerts: DataFrame, as_of: Column) -> DataFrame:
    """An OPEN DELAY alert for each stop still PENDING after its planned arrival that has none open.

    Stops of cancelled trips are not waited for.
    """
    cancelled = trips.where(F.col("status") == "CANCELLED").select(F.col("id").alias("trip_id"))
    known = alerts.where((F.col("alert_type") == "DELAY") & (F.col("alert_status") == "OPEN")).select("delivery_order_id")
    late = stops.where((F.col("status") == "PENDING") & (F.col("arrival_at") < as_of)).join(cancelled, "trip_id", "left_anti").select(
        F.col("id").alias("delivery_order_id"), "trip_id", F.col("arrival_at").alias("due_at")).join(known, "delivery_order_id", "left_anti")
    return late.select("*", next_ids(counted_max(alerts), F.col("delivery_order_id"), *DELAY_IDS).alias("alert_id"),
                       F.lit("DELAY").alias("alert_type"), F.lit("OPEN").alias("alert_status"),
                       F.concat(F.lit("Not delivered by "), iso_instant_millis(F.col("due_at")), F.lit(" as planned.")).alias("description"))


def first_violation_per_delivery(violations: DataFrame) -> DataFrame:
    """Per (stop, type): first breaching reading, its time and measure, count and last reading."""
    first = F.struct("telemetry_id", "inserted_at", "measure")
    return (violations.groupBy("delivery_order_id", "alert_type")
            .agg(F.min_by(first, F.col("telemetry_id")).alias("f"),
                 F.count(F.lit(1)).alias("violations"),
                 F.max("telemetry_id").alias("last_telemetry_id"))
            .select("delivery_order_id", "alert_type",
                    F.col("f.telemetry_id").alias("first_telemetry_id"),
                    F.col("f.inserted_at").alias("first_inserted_at"),
                    F.col("f.measure").alias("first_measure"),
                    "violations", "last_telemetry_id"))


def release_keys(alerts: DataFrame, changes: DataFrame) -> DataFrame:
    """Acknowledge and close requests of existing alerts, keyed by the alert's (stop, type).

    Returns ``seq``, ``at``, ``delivery_order_id`` and ``alert_type``; copies of
    a request (same ``seq``) count once.
    """
    ev = (changes.dropDuplicates(["seq"])
          .where((F.col("entity") == "alert") & F.col("action").isin("acknowledge", "close")))
    keyed = alerts.select(F.col("id").alias("target_id"), "delivery_order_id", "alert_type")
    return ev.join(keyed, "target_id").select("seq", "at", "delivery_order_id", "alert_type")


KEY = ["delivery_order_id", "alert_type"]


def first_since_release(violations: DataFrame, marks: DataFrame) -> DataFrame:
    """The first violation of each (stop, type) after each of its releases, and before its first one.

    ``marks`` has the keys and the times ``mark`` of releases; a violation at that very time comes after it. Returns
    the keys, ``mark`` (null before the first release), ``inserted_at``, ``telemetry_id`` and ``description``.
    """
    found = F.struct("inserted_at", "telemetry_id", "description")
    return latest_mark(violations, marks, KEY, "inserted_at").groupBy(*KEY, "mark").agg(
        F.min_by(found, F.struct("inserted_at", "telemetry_id")).alias("first")).select(*KEY, "mark", "first.*")


def raised_alerts(firsts: DataFrame, open_keys: DataFrame) -> DataFrame:
    """The violations that raise an alert: all firsts, but none before the first release of a key that has an OPEN alert."""
    muted = open_keys.select(*KEY).distinct()
    unreleased = firsts.where(F.col("mark").isNull())
    kept = unreleased.join(muted, null_safe_key(unreleased, muted), "left_anti")
    return firsts.where(F.col("mark").isNotNull()).unionByName(kept).select(
        "telemetry_id", *KEY, "inserted_at", "description")


def replay_threshold_alerts(violations: DataFrame, released: DataFrame, open_keys: DataFrame) -> DataFrame:
    """Batch replay of arm/disarm alerting per (stop, type).

    A key starts armed unless it has an OPEN alert; a violation emits when the
    key is armed and disarms it; a release re-arms it. Events are merged by time
    (``inserted_at`` against ``at``), a release first at equal times. So an alert
    is the first violation since the latest release.
    """
    return raised_alerts(first_since_release(violations, released.withColumnRenamed("at", "mark")), open_keys)

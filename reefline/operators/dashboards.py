"""Dashboards: trips, alerts, monthly incidents, summaries and the per-trip report.

Top-k dashboards limit the driving table first (the newest trips or alerts can
only yield the newest rows), join the dimensions to that small set, and order
and limit again after the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reefline.functions.enums import declared_position
from reefline.functions.jsonvals import decode_location
from reefline.functions.text import non_empty, utc_date
from reefline.schemas import ALERT_STATUSES, ALERT_TYPES, TRIP_STATUSES

DASH = "—"


def latest_reading(telemetry: DataFrame, nulls_first: bool = True) -> DataFrame:
    """Newest reading per session by event time; ties go to the highest id.

    With ``nulls_first`` an untimed reading ranks above every timed one. One
    partial-plus-final aggregate, so a very busy session is not pinned to a task.
    """
    ts = F.col("created_at")
    flag = ts.isNull() if nulls_first else ts.isNotNull()
    key = F.struct(flag.alias("f"), ts.alias("t"), F.col("id").alias("i"))
    payload = F.struct(F.col("id").alias("telemetry_id"), "created_at",
                       *[F.col(m).cast("double").alias(m) for m in ("temperature", "latitude", "longitude")])
    return (telemetry.groupBy("monitoring_session_id").agg(F.max_by(payload, key).alias("r"))
            .select("monitoring_session_id", "r.*"))


def _dash(c: Column) -> Column:
    return F.coalesce(non_empty(c), F.lit(DASH))


def trip_rows(trips: DataFrame, origins: DataFrame, vehicles: DataFrame, users: DataFrame,
              stops: DataFrame, alerts: DataFrame) -> DataFrame:
    """Dashboard rows of the given trips: one per trip and distinct decoded location of
    its stops numbered 1 (one row when there is none)."""
    first = (stops.where(F.col("sequence_order") == 1)
             .join(trips.select(F.col("id").alias("trip_id")), "trip_id", "left_semi")
             .select(F.col("id").alias("stop_id"), "trip_id", decode_location(F.col("location")).alias("loc")))
    typed = first.join(alerts.select(F.col("delivery_order_id").alias("stop_id"), "alert_type"), "stop_id", "left")
    dest = (typed.groupBy("trip_id", "loc")
            .agg(F.array_sort(F.collect_set("alert_type")).alias("alerts")))
    o = origins.select(F.col("id").alias("_oid"), F.col("name").alias("_origin"))
    v = vehicles.select(F.col("id").alias("_vid"), F.col("plate").alias("_plate"), F.col("type").alias("_vtype"),
                        F.col("odometer_km").alias("_km"))
    u = users.select(F.col("id").alias("_uid"), F.col("email").alias("_email"))
    j = (trips.join(dest, trips.id == dest.trip_id, "left")
         .join(o, F.col("origin_point_id") == F.col("_oid"), "left")
         .join(v, F.col("vehicle_id") == F.col("_vid"), "left")
         .join(u, F.col("driver_id") == F.col("_uid"), "left"))
    return j.select(
        F.col("id").cast("string").alias("id"), "status",
        F.coalesce("started_at", "created_at").alias("start_date"),
        F.coalesce("completed_at", "created_at").alias("end_date"),
        _dash(F.col("_origin")).alias("origin"), _dash(F.col("loc.address")).alias("destination"),
        _dash(F.col("_plate")).alias("vehicle_plate"), _dash(F.col("_email")).alias("driver_name"),
        F.coalesce(F.col("_vtype"), F.lit("General")).alias("cargo_type"),
        F.coalesce(F.col("_km").cast("double"), F.lit(0.0)).alias("distance"),
        F.coalesce(F.col("alerts"), F.array().cast("array<string>")).alias("alerts"),
        F.col("id").alias("_tid"), F.col("loc.address").alias("_addr"),
    )


def trip_dashboard(trips: DataFrame, origins: DataFrame, vehicles: DataFrame, users: DataFrame,
                   stops: DataFrame, alerts: DataFrame, limit: int = 100) -> DataFrame:
    """The newest ``limit`` trip rows (trip id descending, then address with nulls first)."""
    top = trips.orderBy(F.col("id").desc()).limit(limit)
    rows = trip_rows(top, origins, vehicles, users, stops, alerts)
    return (rows.orderBy(F.col("_tid").desc(), F.col("_addr").asc_nulls_first()).limit(limit)
            .drop("_tid", "_addr"))


def trip_detail(trips: DataFrame, keys: DataFrame, origins: DataFrame, vehicles: DataFrame,
                users: DataFrame, stops: DataFrame, alerts: DataFrame) -> DataFrame:
    """Dashboard rows of the requested trip ids (column ``id``), whatever their age."""
    wanted = trips.join(keys.select("id").distinct(), "id", "left_semi")
    return trip_rows(wanted, origins, vehicles, users, stops, alerts).drop("_tid", "_addr")


def alert_dashboard(alerts: DataFrame, stops: DataFrame, trips: DataFrame, vehicles: DataFrame,
                    sessions: DataFrame, telemetry: DataFrame, trip_id: int | None = None,
                    limit: int = 200) -> DataFrame:
    """Newest alert rows, one per session of the alert's trip, with its latest reading."""
    s = stops.select(F.col("id").alias("_stop"), F.col("trip_id").alias("_trip"), F.col("location").alias("_loc"))
    if trip_id is None:
        # Every alert gives at least one row, so the newest rows come from the newest alerts.
        a = alerts.orderBy(F.col("id").desc()).limit(limit).join(s, F.col("delivery_order_id") == F.col("_stop"), "left")
    else:
        s = s.where(F.col("_trip") == F.lit(trip_id))
        a = alerts.join(s, F.col("delivery_order_id") == F.col("_stop"), "inner").orderBy(F.col("id").desc()).limit(limit)
    a = a.withColumn("_address", decode_location(F.col("_loc"))["address"]).drop("_loc")
    t = trips.select(F.col("id").alias("_tid"), F.col("device_id").alias("_tdev"), F.col("vehicle_id").alias("_tveh"))
    v = vehicles.select(F.col("id").alias("_vid"), F.col("plate").alias("_plate"))
    sess = sessions.select(F.col("id").alias("session_id"), F.col("trip_id").alias("_strip"))
    j = (a.join(t, F.col("_trip") == F.col("_tid"), "left")
         .join(v, F.col("_tveh") == F.col("_vid"), "left")
         .join(sess, F.col("_tid").cast("string") == F.col("_strip"), "left"))
    # Reduce readings to one row per session with a map-side partial aggregate, then join the
    # few dashboard rows to it; readings themselves are never shuffled.
    latest = latest_reading(telemetry)
    latest = latest.select(F.col("monitoring_session_id").alias("_lsid"), F.col("temperature").alias("_value"),
                           F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    k = j.join(latest, F.col("session_id") == F.col("_lsid"), "left")
    severity = (F.when(F.col("alert_type") == "TEMPERATURE", "HIGH")
                .when(F.col("alert_type") == "DELAY", "MEDIUM").otherwise("LOW"))
    out = k.select(
        F.col("id").cast("string").alias("id"), "session_id",
        F.coalesce(F.col("_tid").cast("string"), F.lit("")).alias("trip_id"),
        F.coalesce(F.col("_tdev").cast("string"), F.lit("")).alias("device_id"),
        _dash(F.col("_plate")).alias("vehicle_plate"), F.col("alert_type").alias("type"),
        severity.alias("severity"), F.col("_value").alias("value"), F.col("created_at").alias("timestamp"),
        F.coalesce("_lat", F.lit(0.0)).alias("latitude"), F.coalesce("_lon", F.lit(0.0)).alias("longitude"),
        F.coalesce("_address", F.lit("")).alias("address"),
        (F.col("alert_status") == "CLOSED").alias("resolved"), F.col("id").alias("_aid"))
    return out.orderBy(F.col("_aid").desc(), F.col("session_id").desc_nulls_last()).limit(limit).drop("_aid")


def trips_summary(trips: DataFrame) -> DataFrame:
    """Trips per status, in declaration order; undeclared statuses after, alphabetically."""
    counted = trips.groupBy("status").agg(F.count(F.lit(1)).cast("int").alias("count"))
    out = counted.withColumn("position", declared_position(F.col("status"), TRIP_STATUSES))
    return out.orderBy(F.col("position").asc_nulls_last(), "status")


def alerts_summary(alerts: DataFrame) -> DataFrame:
    """Counts by status and by type from one scan (each row feeds both dimensions)."""
    pairs = alerts.select(F.explode(F.array(
        F.struct(F.lit("status").alias("dimension"), F.col("alert_status").alias("value")),
        F.struct(F.lit("type").alias("dimension"), F.col("alert_type").alias("value")))).alias("p")).select("p.*")
    counted = pairs.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("count"))
    position = (F.when(F.col("dimension") == "status", declared_position(F.col("value"), ALERT_STATUSES))
                .otherwise(declared_position(F.col("value"), ALERT_TYPES)))
    return counted.withColumn("position", position).orderBy(
        F.col("dimension").desc(), F.col("position").asc_nulls_last(), "value")


def incidents_by_month(incidents: DataFrame, alerts: DataFrame, months: int = 12) -> DataFrame:
    """Monthly incident counts; ids number months from the oldest, then the newest are kept.

    Incidents are reduced to one row per month before the (small) numbering window.
    """
    j = incidents.join(alerts.select(F.col("id").alias("alert_id"), "alert_type"), "alert_id")
    month = F.trunc(utc_date(F.coalesce("created_at", "inserted_at")), "month")
    monthly = j.groupBy(month.alias("m")).agg(
        F.count_if(F.col("alert_type") == "TEMPERATURE").cast("int").alias("temperature_incidents"),
        F.count_if(F.col("alert_type").isin("VIBRATION", "GEOFENCE")).cast("int").alias("movement_incidents"),
        F.count(F.lit(1)).cast("int").alias("total_incidents"))
    numbered = monthly.withColumn("id", F.row_number().over(Window.orderBy("m")).cast("long"))
    return (numbered.orderBy(F.col("m").desc()).limit(months)
            .select("id", F.date_format("m", "MMM").alias("month"), F.year("m").alias("year"),
                    "temperature_incidents", "movement_incidents", "total_incidents"))


def merchant_monthly_report(trips: DataFrame, stops: DataFrame, sessions: DataFrame, violations: DataFrame,
                            alerts: DataFrame) -> DataFrame:
    """Service figures per merchant and month of a trip's creation: trips, deliveries, breaches and alerts.

    Stops, alerts and breaches are reduced to one row per trip before they meet the trips, so none counts twice.
    """
    raised = alerts.groupBy(F.col("delivery_order_id").alias("id")).agg(F.count(F.lit(1)).alias("_alerts"))
    per_trip = stops.join(raised, "id", "left").groupBy(F.col("trip_id").alias("id")).agg(
        F.count(F.lit(1)).alias("stops"), F.count_if(F.col("status") == "DELIVERED").alias("delivered"),
        F.count_if(F.col("status") == "FAILED").alias("failed"), F.sum("_alerts").alias("alerts"))
    broken = violations.select(F.col("monitoring_session_id").alias("id")).distinct()
    breached = sessions.join(broken, "id", "left_semi").select(F.regexp_replace("trip_id", r"^\s+|\s+$", "").alias("_trip")).distinct()
    known = trips.select("id", "merchant_id", "status", F.trunc(utc_date(F.col("created_at")), "month").alias("month"),
                         (F.col("started_at") > F.col("scheduled_at")).alias("_late"), F.col("id").cast("string").alias("_text"))
    joined = known.join(per_trip, "id", "left").join(breached, F.col("_text") == F.col("_trip"), "left")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    return joined.groupBy("merchant_id", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("status") == "COMPLETED").alias("completed"),
        F.count_if(F.col("status") == "CANCELLED").alias("cancelled"), F.count_if("_late").alias("late_starts"),
        total("stops"), total("delivered"), total("failed"), F.count("_trip").alias("breached_trips"), total("alerts"))


def trip_cold_chain_report(trips: DataFrame, stops: DataFrame, sessions: DataFrame, telemetry: DataFrame,
                           violations: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per trip: stops, readings, breaches by type, first breach time and OPEN alerts.

    Readings and violations are first reduced per session, then mapped to trips
    through the session's trimmed trip text.
    """
    per_session_readings = telemetry.groupBy("monitoring_session_id").agg(F.count(F.lit(1)).alias("_r"))
    per_session_breaches = violations.groupBy("monitoring_session_id").agg(
        F.count_if(F.col("alert_type") == "TEMPERATURE").alias("_t"),
        F.count_if(F.col("alert_type") == "HUMIDITY").alias("_h"),
        F.count_if(F.col("alert_type") == "VIBRATION").alias("_v"),
        F.min("inserted_at").alias("_first"))
    sess = sessions.select(F.col("id").alias("monitoring_session_id"),
                           F.regexp_replace("trip_id", r"^\s+|\s+$", "").alias("_trip_text"))
    per_trip = (sess.join(per_session_readings, "monitoring_session_id", "left")
                .join(per_session_breaches, "monitoring_session_id", "left")
                .groupBy("_trip_text")
                .agg(F.sum("_r").alias("readings"), F.sum("_t").alias("temperature_breaches"),
                     F.sum("_h").alias("humidity_breaches"), F.sum("_v").alias("vibration_breaches"),
                     F.min("_first").alias("first_breach_at")))
    stop_counts = stops.groupBy("trip_id").agg(F.count(F.lit(1)).alias("stops"))
    open_per_trip = (alerts.where(F.col("alert_status") == "OPEN")
                     .join(stops.select(F.col("id").alias("delivery_order_id"), "trip_id"), "delivery_order_id")
                     .groupBy("trip_id").agg(F.count(F.lit(1)).alias("open_alerts")))
    j = (trips.select(F.col("id").alias("trip_id"), "status")
         .join(stop_counts, "trip_id", "left")
         .join(per_trip, F.col("trip_id").cast("string") == F.col("_trip_text"), "left")
         .join(open_per_trip, "trip_id", "left"))
    zero = F.lit(0).cast("long")
    return j.select(
        "trip_id", "status", F.coalesce("stops", zero).alias("stops"),
        F.coalesce("readings", zero).cast("long").alias("readings"),
        *[F.coalesce(c, zero).cast("long").alias(c)
          for c in ("temperature_breaches", "humidity_breaches", "vibration_breaches")],
        "first_breach_at", F.coalesce("open_alerts", zero).alias("open_alerts"))


def public_tracking(trips: DataFrame, origins: DataFrame, stops: DataFrame, codes: DataFrame) -> DataFrame:
    """Redacted view of trips looked up by upper-cased tracking code.

    Carries no ids, emails, limits or coordinates.
    """
    wanted = codes.select(F.upper("code").alias("code")).distinct()
    t = trips.withColumn("_upper", F.upper("tracking_code"))
    matched = t.join(wanted, t._upper == wanted.code)
    s = (stops.join(matched.select(F.col("id").alias("trip_id")), "trip_id", "left_semi")
         .select("trip_id", F.struct("sequence_order", "id", decode_location(F.col("location"))["address"].alias("address"),
                                     "status", "arrival_at").alias("s"))
         .groupBy("trip_id").agg(F.array_sort(F.collect_list("s")).alias("_stops")))
    o = origins.select(F.col("id").alias("_oid"), F.col("name").alias("origin_name"),
                       decode_location(F.col("location"))["address"].alias("origin_address"))
    j = (matched.join(s, matched.id == s.trip_id, "left")
         .join(o, F.col("origin_point_id") == F.col("_oid"), "left"))
    stop_view = F.transform(F.coalesce("_stops", F.array()), lambda x: F.struct(
        x["sequence_order"].alias("sequence_order"), x["address"].alias("address"),
        x["status"].alias("status"), x["arrival_at"].alias("arrival_at")))
    return j.select("code", "tracking_code", "status", "scheduled_at", "started_at", "completed_at", "created_at",
                    "origin_name", "origin_address", stop_view.alias("stops"))


def trip_documents(trips: DataFrame, origins: DataFrame, stops: DataFrame) -> DataFrame:
    """One nested row per trip: the origin struct (or null) and its stops in
    (sequence, id) order with limits and location flattened; empty when none."""
    from reefline.operators.rules import flatten_delivery_orders

    flat = flatten_delivery_orders(stops)
    stop_cols = [c for c in flat.columns if c != "trip_id"]
    nested = (flat.select("trip_id", F.struct("sequence_order", "id", *[c for c in stop_cols
                                                                       if c not in ("sequence_order", "id")]).alias("s"))
              .groupBy("trip_id").agg(F.array_sort(F.collect_list("s")).alias("_stops")))
    loc = decode_location(F.col("location"))
    o = origins.select(F.col("id").alias("_oid"), F.struct(
        "id", "name", loc["address"].alias("address"), loc["latitude"].alias("latitude"),
        loc["longitude"].alias("longitude")).alias("origin"))
    j = (trips.join(nested, trips.id == nested.trip_id, "left")
         .join(o, F.col("origin_point_id") == F.col("_oid"), "left"))
    return j.select(*trips.columns, "origin",
                    F.coalesce("_stops", F.array_sort(F.array())).alias("stops"))

"""How near a trip's sensors came to its delivery stops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reefline.functions.skew import salted_join

EARTH_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance over a sphere of the earth's mean radius between two points in degrees."""
    a1, a2 = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((a2 - a1) / 2), 2) + F.cos(a1) * F.cos(a2) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def on_earth(latitude: Column, longitude: Column) -> Column:
    """Whether both coordinates are given and in range."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def fixes_of(telemetry: DataFrame) -> DataFrame:
    """Readings with a valid position: ``id``, session, coordinates as doubles and the time ``at``."""
    return telemetry.select(
        "id", "monitoring_session_id", F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"),
        F.coalesce("created_at", "inserted_at").alias("at")).where(on_earth(F.col("latitude"), F.col("longitude")))


def trip_text() -> Column:
    """A session's trip reference without surrounding white space."""
    return F.regexp_replace("trip_id", r"^\s+|\s+$", "")


def position_check(flat_stops: DataFrame, sessions: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Per stop the number of its trip's position fixes, and the distance and time of the nearest one.

    The stops of a session's trip are few, so they are joined to the sessions first. Each fix then meets its
    trip's stops in one salted join, and only the nearest one so far leaves a task.
    """
    stops = flat_stops.select(F.col("id").alias("delivery_order_id"), "trip_id", "status", *(
        F.when(on_earth(F.col("latitude"), F.col("longitude")), F.col(name)).alias(f"_{name}") for name in ("latitude", "longitude")))
    visited = sessions.select(F.col("id").alias("_session"), trip_text().alias("_trip")).join(
        stops.select("delivery_order_id", F.col("trip_id").cast("string").alias("_trip"), "_latitude", "_longitude"), "_trip").drop("_trip")
    met = salted_join(fixes_of(telemetry), visited, F.col("monitoring_session_id"), "_session", how="inner", salt_from="id")
    km = great_circle_km(F.col("_latitude"), F.col("_longitude"), F.col("latitude"), F.col("longitude"))
    nearest = met.select("delivery_order_id", "at", km.alias("km")).groupBy("delivery_order_id").agg(
        F.count(F.lit(1)).alias("_fixes"), F.min(F.when(F.col("km").isNotNull(), F.struct("km", "at"))).alias("_nearest"))
    return stops.join(nearest, "delivery_order_id", "left").select(
        "delivery_order_id", "trip_id", "status", F.coalesce("_fixes", F.lit(0)).alias("fixes"),
        F.col("_nearest.km").alias("nearest_km"), F.col("_nearest.at").alias("nearest_at"))


def trip_distance(trips: DataFrame, sessions: DataFrame, telemetry: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """How far each trip drove: the length of the path through all position fixes of its sessions, by time and id.

    Steps are measured inside hours, and from the last fix of an hour to the first of the next, so a trip with a large
    share of all fixes is spread over many tasks.
    """
    named = trips.select(F.col("id").alias("_trip_id"), F.col("id").cast("string").alias("_trip"))
    driven = sessions.select(F.col("id").alias("_session"), trip_text().alias("_trip")).join(named, "_trip").drop("_trip")
    fixes = salted_join(fixes_of(telemetry), driven, F.col("monitoring_session_id"), "_session", how="inner", salt_from="id")
    point = F.struct("at", "id", "latitude", "longitude")
    placed = fixes.select(F.col("_trip_id").alias("trip_id"), F.floor(F.unix_seconds("at") / bucket_seconds).alias("_bucket"), point.alias("_to"))

    def length(start: str, end: str) -> Column:
        return great_circle_km(F.col(f"{start}.latitude"), F.col(f"{start}.longitude"), F.col(f"{end}.latitude"), F.col(f"{end}.longitude"))

    inside = Window.partitionBy("trip_id", "_bucket").orderBy("_to.at", "_to.id")
    hours = placed.withColumn("_from", F.lag("_to").over(inside)).groupBy("trip_id", "_bucket").agg(
        F.count(F.lit(1)).alias("_fixes"), F.sum(length("_from", "_to")).alias("_km"), F.min("_to").alias("_first"), F.max("_to").alias("_last"))
    along = Window.partitionBy("trip_id").orderBy("_bucket")
    found = hours.withColumn("_before", F.lag("_last").over(along)).groupBy("trip_id").agg(
        F.sum("_fixes").alias("fixes"), F.min("_first.at").alias("first_fix_at"), F.max("_last.at").alias("last_fix_at"),
        F.sum(F.coalesce("_km", F.lit(0.0)) + F.coalesce(length("_before", "_first"), F.lit(0.0))).alias("distance_km"))
    return trips.select(F.col("id").alias("trip_id")).join(found, "trip_id", "left").select(
        "trip_id", F.coalesce("fixes", F.lit(0)).alias("fixes"), "first_fix_at", "last_fix_at", "distance_km")

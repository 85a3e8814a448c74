"""Data-quality job: rows that break not-null, length, enum, unique and reference rules.

Reports only; nothing is quarantined. Every rule is a filter, a grouped count or
an anti-join, and all rules of one table are evaluated from a single scan
(each row emits its breaches through one ``explode``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefline.schemas import (ALERT_STATUSES, ALERT_TYPES, NOT_NULL, SESSION_STATUSES, STOP_STATUSES,
                              TRIP_STATUSES, VEHICLE_STATUSES, VEHICLE_TYPES)

# Maximum lengths in characters.
MAX_LENGTH = {
    "devices": {"imei": 32, "firmware": 50, "vehicle_plate": 32, "device_secret": 80},
    "vehicles": {"plate": 32},
    "trips": {"tracking_code": 24},
    "delivery_orders": {"client_email": 255},
    "origin_points": {"name": 150},
    "users": {"email": 255},
    "monitoring_sessions": {"device_id": 64, "trip_id": 64},
}

ENUMS = {
    "vehicles": {"type": VEHICLE_TYPES, "status": VEHICLE_STATUSES},
    "trips": {"status": TRIP_STATUSES},
    "delivery_orders": {"status": STOP_STATUSES},
    "monitoring_sessions": {"status": SESSION_STATUSES},
    "alerts": {"alert_type": ALERT_TYPES, "alert_status": ALERT_STATUSES},
}

UNIQUE = {"devices": ("imei",), "vehicles": ("plate",), "trips": ("tracking_code",), "users": ("email",)}

# (table, column) -> referenced table (by id).
REFERENCES = {
    ("trips", "driver_id"): "users",
    ("trips", "device_id"): "devices",
    ("trips", "vehicle_id"): "vehicles",
    ("trips", "origin_point_id"): "origin_points",
    ("delivery_orders", "trip_id"): "trips",
    ("alerts", "delivery_order_id"): "delivery_orders",
    ("incidents", "alert_id"): "alerts",
    ("telemetry_data", "monitoring_session_id"): "monitoring_sessions",
}


def _row_rules(name: str) -> list[Column]:
    checks: list[Column] = []

    def breach(rule: str, col: str, cond: Column) -> Column:
        return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("col")))

    for col in NOT_NULL.get(name, ()):
        checks.append(breach("not_null", col, F.col(col).isNull()))
    for col, n in MAX_LENGTH.get(name, {}).items():
        checks.append(breach("length", col, F.char_length(F.col(col)) > n))
    for col, values in ENUMS.get(name, {}).items():
        checks.append(breach("enum", col, F.col(col).isNotNull() & ~F.col(col).isin(*values)))
    return checks


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, rule, col, row_id) breach."""
    parts: list[DataFrame] = []
    for name, df in tables.items():
        checks = _row_rules(name)
        if checks:
            parts.append(df.select(F.col("id").alias("row_id"), F.explode(F.array_compact(F.array(*checks))).alias("b"))
                         .select(F.lit(name).alias("table_name"), "b.rule", "b.col", "row_id"))
        for col in UNIQUE.get(name, ()):
            dupes = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
                     .where(F.col("_n") > 1).select(col))
            parts.append(df.join(dupes, col, "left_semi").select(
                F.lit(name).alias("table_name"), F.lit("unique").alias("rule"), F.lit(col).alias("col"),
                F.col("id").alias("row_id")))
    for (name, col), target in REFERENCES.items():
        if name not in tables or target not in tables:
            continue
        ids = tables[target].select(F.col("id").alias(col))
        parts.append(tables[name].where(F.col(col).isNotNull()).join(ids, col, "left_anti").select(
            F.lit(name).alias("table_name"), F.lit("reference").alias("rule"), F.lit(col).alias("col"),
            F.col("id").alias("row_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()

"""Bulk deletion along declared references between tables.

A ``Rule`` names the tables whose rows block a deletion and those whose rows go along. Blocks are
judged on the tables as stored, so the order of the rules doesn't matter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Rows of ``table`` where ``expired`` holds are to be deleted.

    ``blocked_by`` and ``takes_along`` map a table to its column that holds ids of ``table``.
    """

    table: str
    expired: Column
    blocked_by: Mapping[str, str] = field(default_factory=dict)
    takes_along: Mapping[str, str] = field(default_factory=dict)


def purge(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """One row per expired row with its ``outcome`` (deleted or blocked) and how many rows it ``took_along``; and the
    next version of every table that the rules may shorten."""
    outcomes, gone = [], {}
    for rule in rules:
        keys = tables[rule.table].where(rule.expired).select("id").withColumn("blocked", F.lit(False))
        for other, column in rule.blocked_by.items():
            named = tables[other].select(F.col(column).alias("id")).where("id is not null").distinct().withColumn("_named", F.lit(True))
            keys = keys.join(named, "id", "left").select("id", (F.col("blocked") | F.col("_named").isNotNull()).alias("blocked"))
        deleted = keys.where(~F.col("blocked")).select("id")
        gone.setdefault(rule.table, []).append(("id", deleted) if rule.blocked_by else rule.expired)
        keys = keys.withColumn("took_along", F.lit(0).cast("long"))
        for other, column in rule.takes_along.items():
            gone.setdefault(other, []).append((column, deleted))
            # Counted before the join, as one row may take very many along.
            counts = tables[other].groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("_n"))
            keys = keys.join(counts, "id", "left").select("id", "blocked", (F.col("took_along") + F.when(
                ~F.col("blocked"), F.coalesce("_n", F.lit(0))).otherwise(0)).alias("took_along"))
        outcomes.append(keys.select(F.lit(rule.table).alias("entity"), "id", F.when(F.col("blocked"), "blocked").otherwise(
            "deleted").alias("outcome"), "took_along"))
    found = outcomes[0]
    for rows in outcomes[1:]:
        found = found.unionByName(rows)
    return found, {name: _without(tables[name], parts) for name, parts in gone.items()}


def _without(table: DataFrame, parts: list[Column | tuple[str, DataFrame]]) -> DataFrame:
    """``table`` without the rows that a condition, or a column of deleted ids, picks out."""
    for part in parts:
        if isinstance(part, tuple):
            column, deleted = part
            table = table.join(deleted.select(F.col("id").alias("_gone")), F.col(column) == F.col("_gone"), "left_anti")
        else:
            table = table.where(~F.coalesce(part, F.lit(False)))
    return table


def old_record_rules(before: Column) -> list[Rule]:
    """What counts as old: readings and ended sessions, failed stops, devices never seen, retired vehicles, unused depots."""
    created = F.col("created_at") < before
    return [
        Rule("telemetry_data", F.col("inserted_at") < before),
        Rule("monitoring_sessions", (F.col("status") == "ENDED") & (F.col("end_time") < before),
             takes_along={"telemetry_data": "monitoring_session_id"}),
        Rule("delivery_orders", (F.col("status") == "FAILED") & created, blocked_by={"alerts": "delivery_order_id"}),
        Rule("devices", F.col("last_seen_at").isNull() & created, blocked_by={"trips": "device_id"}),
        Rule("vehicles", (F.col("status") == "INACTIVE") & created, blocked_by={"trips": "vehicle_id"}),
        Rule("origin_points", F.col("updated_at") < before, blocked_by={"trips": "origin_point_id"}),
    ]

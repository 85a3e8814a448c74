"""How long incidents wait until somebody reacts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefline.functions.quantiles import exact_quantiles
from reefline.functions.text import utc_date

WAITS = {"ack": "acknowledged_at", "close": "closed_at"}
PERCENTS = {"median": 50, "p90": 90}


def incident_response_times(incidents: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per month and alert type: incidents, those still waiting, and exact quantiles of the waits in seconds."""
    start = F.coalesce("created_at", "inserted_at")

    def wait(name: str) -> Column:
        return ((F.unix_micros(WAITS[name]) - F.unix_micros(start)) / 1e6).alias("seconds")

    keys = ["month", "alert_type"]
    begun = incidents.join(alerts.select(F.col("id").alias("alert_id"), "alert_type"), "alert_id").select(
        F.trunc(utc_date(start), "month").alias("month"), "alert_type", *WAITS.values(),
        F.array(*(F.struct(F.lit(name).alias("wait"), wait(name)) for name in WAITS)).alias("waits"))
    counts = begun.groupBy(*keys).agg(F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("acknowledged_at").isNull()).alias(
        "unacknowledged"), F.count_if(F.col("closed_at").isNull()).alias("unclosed"))
    found = exact_quantiles(begun.select(*keys, F.inline("waits")), [*keys, "wait"], "seconds", PERCENTS, width=600)
    named = {f"{label}_{name}_seconds": F.max(F.when(F.col("wait") == name, F.col(label))) for name in WAITS for label in PERCENTS}
    waits = found.groupBy(*keys).agg(*(column.alias(name) for name, column in named.items()))
    return counts.join(waits, keys, "left").select(*counts.columns, *named)

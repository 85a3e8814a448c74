"""Small hand-built domain tables for unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reefline.schemas import TABLE_SCHEMAS

T0 = dt.datetime(2026, 3, 10, 12, 0, tzinfo=dt.timezone.utc)


def at(minutes: float = 0, seconds: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame with the table's declared schema; missing columns are null."""
    schema = TABLE_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)

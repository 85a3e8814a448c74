"""Typed scans of the domain tables stored as Parquet under one folder.

Every table is read with its declared schema, never an inferred one, so column
pruning and filter pushdown reach the Parquet scan and a drifting file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.schemas import DOMAIN_TABLES, TABLE_SCHEMAS
from reefline.session import RECOMMENDED_CONF


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one domain table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(location, name))


class Tables:
    """Lazy, cached-by-name access to the domain tables of one folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        # Needed also in sessions that were not made by ``build_session``.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", RECOMMENDED_CONF["spark.sql.variant.allowDuplicateKeys"])
        self.location = location
        self._frames: dict[str, DataFrame] = {}
        self.memo: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = load_table(self.spark, self.location, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self[name]


def check_schema(spark: SparkSession, location: str, name: str) -> None:
    """Fail when the stored file's columns do not match the declared schema.

    Only Parquet footers are read. Stored timestamps may be plain or UTC-adjusted;
    both load as instants.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(location, name)).schema}
    for f in TABLE_SCHEMAS[name]:
        got = stored.get(f.name)
        if got is None:
            raise ValueError(f"{name}: column {f.name} is missing")
        want = f.dataType.simpleString()
        have = got.simpleString()
        if have != want and not (want == "timestamp" and have == "timestamp_ntz"):
            raise ValueError(f"{name}: column {f.name} is {have}, declared {want}")


def load_domain_tables(spark: SparkSession, location: str,
                       tables: tuple[str, ...] = DOMAIN_TABLES) -> DataFrame:
    """Row count, distinct and null counts of each table's first column.

    Each table is scanned once, reading only its first column.
    """
    parts = []
    for name in tables:
        check_schema(spark, location, name)
        first = TABLE_SCHEMAS[name].fields[0].name
        df = load_table(spark, location, name).select(first)
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.col(first)).alias("distinct_first"),
            F.count_if(F.col(first).isNull()).alias("null_first"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

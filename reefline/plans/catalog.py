"""Table-level jobs: typed loading with counts, and document export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reefline.operators.dashboards import trip_documents
from reefline.session import checkpoint_root
from reefline.sources import export
from reefline.sources.tables import Tables
from reefline.sources.tables import load_domain_tables as _load


def load_domain_tables(spark: SparkSession, location: str) -> DataFrame:
    """Every domain table read with its declared schema, with row and key counts."""
    return _load(spark, location)


def export_json(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Export trip documents (origin and ordered stops nested) as camelCase JSON lines.

    Writes under ``out`` (default: a folder below the checkpoint root) and
    returns the written documents as a one-column text DataFrame.
    """
    t = Tables(spark, location)
    docs = trip_documents(t.trips, t.origin_points, t.delivery_orders)
    target = out or f"{checkpoint_root(spark)}/export-trips"
    export.export_json(docs, target)
    return spark.read.text(target).withColumnRenamed("value", "document")

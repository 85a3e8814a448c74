"""Export of any result as camelCase JSON documents, one per line, nulls kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def camel(name: str) -> str:
    """``started_at`` -> ``startedAt``."""
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def camel_type(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(camel(f.name), camel_type(f.dataType), f.nullable) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(camel_type(dt.elementType), dt.containsNull)
    if isinstance(dt, T.MapType):
        return T.MapType(dt.keyType, camel_type(dt.valueType), dt.valueContainsNull)
    return dt


def to_camel_case(df: DataFrame) -> DataFrame:
    """Rename every column and nested struct field to camelCase (a cast, no data movement)."""
    return df.select(*[df[f.name].cast(camel_type(f.dataType)).alias(camel(f.name)) for f in df.schema.fields])


def export_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as JSON lines with camelCase keys and explicit nulls, with no wrapper."""
    to_camel_case(df).write.mode(mode).option("ignoreNullFields", "false").json(path)

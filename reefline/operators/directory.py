"""Partial updates of the directory: origin points, merchants and profiles.

A patch names some fields of one record; the fields that it leaves out, or gives as null,
stay as they are. Of several patches the last one that gives a field decides it, so a batch of
any size is one aggregate per record and one join.

An origin point keeps its address and coordinates together in one JSON text. They are patched
one by one, and a patch may also replace the whole text; later patches then change the new one.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefline.functions.jsonvals import decode_location, field, json_string, lenient_number, parsed_object
from reefline.operators.changes import distinct_changes, last_value, split_known
from reefline.schemas import DOCUMENT_TYPES

#: Per record type: key in a patch, column and type.
FIELDS = {
    "origin_point": (("name", "name", "string"),),
    "merchant": (("name", "name", "string"), ("contactEmail", "contact_email", "string"),
                 ("fiscalAddress", "fiscal_address", "string"), ("ruc", "ruc", "string"), ("isActive", "is_active", "boolean")),
    "profile": (("firstName", "first_name", "string"), ("lastName", "last_name", "string"), ("birthDate", "birth_date", "date"),
                ("phoneNumber", "phone_number", "string"), ("documentType", "document_type", "string"),
                ("document", "document", "string"), ("userId", "user_id", "bigint")),
}
PLACE = {"address": json_string, "latitude": lenient_number, "longitude": lenient_number}


class Patched(NamedTuple):
    """The next table, the ids of its changed rows, and the refused patches with a ``reason``."""

    table: DataFrame
    ids: DataFrame
    rejected: DataFrame


def _read(patch: Column, key: str, kind: str) -> Column:
    value = field(patch, key)
    return json_string(value).try_cast(kind) if kind in ("string", "date") else F.try_variant_get(value, "$", kind)


def _given(patch: Column, key: str) -> Column:
    return F.coalesce(F.to_json(field(patch, key)) != "null", F.lit(False))


def _checked(patches: DataFrame, entity: str, users: DataFrame | None) -> DataFrame:
    """``patches`` with the typed fields and the reason to refuse each, if any."""
    patch, fields = F.col("_patch"), FIELDS[entity]
    read = patches.withColumn("_patch", parsed_object(F.col("payload"))).select(
        "*", *[_read(patch, key, kind).alias(f"_{column}") for key, column, kind in fields])
    wrong = F.lit(False)
    for key, column, _ in fields:
        wrong = wrong | (_given(patch, key) & F.col(f"_{column}").isNull())
    if entity == "profile":
        wrong = wrong | ~F.coalesce(F.col("_document_type").isin(*DOCUMENT_TYPES), F.lit(True))
    reason = F.when(patch.isNull(), "bad_payload").when(wrong, "bad_value")
    if entity == "profile" and users is not None:
        known = users.select(F.col("id").alias("_user_id"), F.lit(True).alias("_known")).distinct()
        read = read.join(known, "_user_id", "left")
        reason = reason.when(F.col("_user_id").isNotNull() & F.col("_known").isNull(), "unknown_user")
    return read.withColumn("reason", reason)


def _location(read: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The parts of the location that each patch sets, and the aggregates that keep the last of each.

    A whole new location sets all parts, also to null, so values are held in structs.
    """
    whole = field(F.col("_patch"), "location")
    text = F.coalesce(json_string(whole), F.when(_given(F.col("_patch"), "location"), F.to_json(whole)))
    read = read.withColumn("_whole", text).withColumn("_place", decode_location(F.col("_whole")))
    for key, reader in PLACE.items():
        read = read.withColumn(f"_{key}", F.when(F.col("_whole").isNotNull(), F.struct(F.col(f"_place.{key}").alias("value")))
                               .otherwise(F.when(reader(field(F.col("_patch"), key)).isNotNull(),
                                                 F.struct(reader(field(F.col("_patch"), key)).alias("value")))))
    touched = F.col("_address").isNotNull() | F.col("_latitude").isNotNull() | F.col("_longitude").isNotNull()
    return read, [*[last_value(F.col(f"_{key}")).alias(f"_{key}") for key in PLACE],
                  F.max_by("_whole", F.when(touched, F.col("seq"))).alias("_whole"), F.max(touched).alias("_moved")]


def _next_location() -> Column:
    stored = decode_location(F.col("location"))
    parts = [F.when(F.col(f"_{key}").isNotNull(), F.col(f"_{key}.value")).otherwise(stored[key]).alias(key) for key in PLACE]
    return F.when(F.col("_moved"), F.coalesce("_whole", F.to_json(F.struct(*parts)))).otherwise(F.col("location"))


def patch_directory(table: DataFrame, changes: DataFrame, entity: str, users: DataFrame | None = None) -> Patched:
    """Apply the patches of ``entity`` (a key of ``FIELDS``) among ``changes`` to ``table``.

    ``changes`` has ``seq``, ``at``, ``entity``, ``action``, ``target_id`` and ``payload`` (JSON). ``updated_at`` becomes
    the time of a record's last patch. A patch is refused as a whole if its record is unknown (``unknown_id``), it is not a
    JSON object (``bad_payload``), a value has the wrong type (``bad_value``), or it gives a profile to a user
    that is not in ``users`` (``unknown_user``). Coordinates that are no numbers are left out. Whether two merchants
    share a tax number, or two profiles a user, is not checked. Copies of a change count once.
    """
    own = distinct_changes(changes).where((F.col("entity") == entity) & (F.col("action") == "patch"))
    known, unknown = split_known(own, table)
    read = _checked(known, entity, users)
    valid, columns = read.where(F.col("reason").isNull()), [column for _, column, _ in FIELDS[entity]]
    kept = [last_value(F.col(f"_{column}")).alias(f"_{column}") for column in columns]
    if entity == "origin_point":
        valid, place = _location(valid)
        kept += place
    last = valid.groupBy(F.col("target_id").alias("_target")).agg(*kept, last_value(F.col("at")).alias("_updated_at"))
    updates = {column: F.coalesce(f"_{column}", column) for column in [*columns, "updated_at"]}
    if entity == "origin_point":
        updates["location"] = _next_location()
    joined = table.join(last, F.col("id") == F.col("_target"), "left")
    return Patched(joined.select(*[updates.get(column, F.col(column)).alias(column) for column in table.columns]),
                   last.select(F.col("_target").alias("id")),
                   unknown.select(*changes.columns, "reason").unionByName(
                       read.where(F.col("reason").isNotNull()).select(*changes.columns, "reason")))


def patched_records(found: Mapping[str, Patched]) -> DataFrame:
    """The changed rows of all tables: ``entity``, ``id``, ``updated_at`` and the columns of each, null where a
    table lacks them."""
    parts = [patched.table.join(patched.ids, "id", "left_semi").drop("created_at").select(F.lit(entity).alias("entity"), "*")
             for entity, patched in found.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part, allowMissingColumns=True)
    return result

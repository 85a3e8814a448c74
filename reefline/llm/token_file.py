"""Token ids of a corpus in compressed planes, in one order, readable in parts.

A token file is a folder of Parquet files, so that any store that Spark reaches can
hold it and a lost task writes its part again. Each row is one block of up to
``BLOCK_IDS`` ids in little-endian 32-bit form. The block is transposed into byte
planes: all lowest bytes, then all second bytes, and so on. High bytes of ids
hardly vary, so their planes shrink to almost nothing; each plane is a zstandard
frame of its own. The other columns are the chunk index: a reader finds blocks by
position or document from them without touching the planes.

Blocks do not end with documents. ``pieces`` lists what a block holds of each
document, and a reader joins the pieces of the few documents that cross blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reefline.llm.encoders import load_encoder
from reefline.llm.words import in_slices, utf8_texts

BLOCK_IDS = 1 << 16
_PIECES = "array<struct<row:bigint,id:bigint,skipped:bigint,length:bigint,whole:boolean>>"
SCHEMA = f"shard int, block int, first bigint, n_ids int, planes array<binary>, pieces {_PIECES}"
_PIECE = pa.struct([("row", pa.int64()), ("id", pa.int64()), ("skipped", pa.int64()), ("length", pa.int64()),
                    ("whole", pa.bool_())])
_ARROW = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int32()),
                    ("planes", pa.list_(pa.binary())), ("pieces", pa.list_(_PIECE))])


def pack_planes(ids: np.ndarray, level: int = 3) -> list[bytes]:
    """The four byte planes of little-endian 32-bit ``ids``, each compressed."""
    planes = np.ascontiguousarray(ids.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T)
    compress = zstandard.ZstdCompressor(level=level).compress
    return [compress(plane.tobytes()) for plane in planes]


def unpack_planes(planes: list[bytes]) -> np.ndarray:
    """The ids behind ``pack_planes``."""
    expand = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(expand(plane), np.uint8) for plane in planes])
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch], encode: Callable, end_id: int | None,
            block_ids: int) -> Iterator[pa.RecordBatch]:
    """Cut the ids of a partition's documents, in their order, into blocks."""
    shard = TaskContext.get().partitionId()
    end = np.array([] if end_id is None else [end_id], "<u4")
    held, pieces, size, row, block = [], [], 0, 0, 0

    def close() -> pa.RecordBatch:
        ids = np.concatenate(held)
        return pa.RecordBatch.from_pylist([{"shard": shard, "block": block, "first": block * block_ids, "n_ids": size,
                                            "planes": pack_planes(ids), "pieces": pieces}], schema=_ARROW)

    for batch in batches:
        for part in in_slices(batch, "text"):
            for doc, ids in zip(part.column("id").to_pylist(), encode(utf8_texts(part.column("text"))), strict=True):
                ids, done = np.concatenate([ids, end]), 0
                while done < len(ids) or not len(ids):
                    take = min(len(ids) - done, block_ids - size)
                    held.append(ids[done:done + take])
                    pieces.append({"row": row, "id": doc, "skipped": done, "length": take, "whole": take == len(ids)})
                    size, done = size + take, done + take
                    if size == block_ids:
                        yield close()
                        held, pieces, size, block = [], [], 0, block + 1
                    if not len(ids):
                        break
                row += 1
    if pieces:
        yield close()


def write_token_file(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                     end_id: int | None = None, block_ids: int = BLOCK_IDS) -> None:
    """Encode every text and write the ids to the new folder ``path`` in ascending order of ``id_col``.

    ``tokenizer`` is the path of a ``tokenizers`` file on every machine. ``end_id``
    closes each document. A null text is empty; null ids come first; rows that share
    an id are ordered by text, and repeated rows stay. Other columns are not read.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    in_order = rows.repartitionByRange(shards, "id").sortWithinPartitions("id", "text")
    blocks = in_order.mapInArrow(lambda batches: _blocks(batches, load_encoder(tokenizer), end_id, block_ids), SCHEMA)
    blocks.write.option("compression", "none").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Checksums of documents that lie within a block, and the ids of pieces of others."""
    for batch in batches:
        for rec in batch.to_pylist():
            raw = memoryview(unpack_planes(rec["planes"]).tobytes())
            at, out = 0, []
            for piece in rec["pieces"]:
                part = raw[4 * at:4 * (at + piece["length"])]
                out.append({"shard": rec["shard"], "row": piece["row"], "doc_id": piece["id"],
                            "first": rec["first"] + at, "n_tokens": piece["length"], "skipped": piece["skipped"],
                            "ids_crc32": zlib.crc32(part) if piece["whole"] else None,
                            "part": None if piece["whole"] else bytes(part)})
                at += piece["length"]
            yield pa.RecordBatch.from_pylist(out, schema=_PART)


_PART = pa.schema([("shard", pa.int32()), ("row", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int64()),
                   ("n_tokens", pa.int64()), ("skipped", pa.int64()), ("ids_crc32", pa.int64()), ("part", pa.binary())])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token file: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers)."""
    blocks = spark.read.schema(SCHEMA).parquet(path)
    parts = blocks.select("shard", "first", "planes", "pieces").mapInArrow(
        _documents, "shard int, row bigint, doc_id bigint, first bigint, n_tokens bigint, skipped bigint, "
                    "ids_crc32 bigint, part binary")
    pieces = F.array_sort(F.collect_list(F.when(F.col("part").isNotNull(), F.struct("skipped", "part"))))
    docs = parts.groupBy("shard", "row").agg(
        F.first("doc_id").alias("doc_id"), F.min("first").alias("first"), F.sum("n_tokens").alias("n_tokens"),
        F.max("ids_crc32").alias("ids_crc32"), pieces.alias("pieces"))
    whole = F.aggregate("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["part"]))
    # One row per shard: as many as the writing job had tasks.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids")).select(
        "shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    return docs.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens",
        F.coalesce("ids_crc32", F.crc32(whole)).alias("ids_crc32"))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The blocks in their order with their ids as an array: ``shard``, ``block``, ``first``, ``ids``."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [unpack_planes(planes).astype(np.int64) for planes in batch.column("planes").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("block"), batch.column("first"),
                 pa.array(ids, pa.list_(pa.int64()))], names=["shard", "block", "first", "ids"])

    return spark.read.schema(SCHEMA).parquet(path).mapInArrow(
        unpack, "shard int, block int, first bigint, ids array<bigint>")

"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits; each is the majority of that bit among the hashes of a
text's word shingles. Texts that share most shingles differ in few bits.

All distinct fingerprints are compared, so no pair within the radius is missed.
They are sorted by the numbers of bits in their four quarters and cut into tiles.
Two fingerprints differ in at least as many bits as those numbers do, so most pairs of
tiles are skipped unread; the rest are compared by exclusive-or and bit counts. A
comparison reports links that connect what belongs together rather than all pairs: a
group of a million near copies gives about a million links, not half a billion billion.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reefline.llm.components import connected_components
from reefline.llm.staging import staged
from reefline.llm.words import ASCII_LOWER, in_slices, utf8_texts

HASH_SEED = 42
TILE_ROWS = 1 << 15
BLOCK_ROWS = 512


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the lower-cased text's word shingles, repeats included, as a signed number.
    A text of fewer words is one shingle; a text without words gives zero."""
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[n:] for n in range(width))))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def _add_fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in in_slices(batch, "text", rows=4096):
            found = [fingerprint(text, shingle_words) for text in utf8_texts(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("carried"), pa.array(found, pa.int64())],
                                             names=["id", "carried", "fingerprint"])


def _quarters(prints: np.ndarray) -> np.ndarray:
    """The number of set bits in each 16-bit quarter."""
    return np.bitwise_count(prints.view("<u2").reshape(-1, 4)).astype(np.int16)


def _tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per partition: its fingerprints, sorted by their quarters' bit counts, and the counts' ranges."""
    held = [batch.column("fingerprint").to_numpy() for batch in batches]
    prints = np.concatenate(held) if held else np.zeros(0, np.int64)
    if len(prints):
        counts = _quarters(prints)
        order = np.lexsort(counts.T[::-1])
        yield pa.RecordBatch.from_pylist([{
            "tile": TaskContext.get().partitionId(), "low": counts.min(axis=0).tolist(),
            "high": counts.max(axis=0).tolist(), "prints": prints[order].tobytes()}],
            schema=pa.schema([("tile", pa.int32()), ("low", pa.list_(pa.int32())), ("high", pa.list_(pa.int32())),
                              ("prints", pa.binary())]))


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    above = parent[nodes]
    while (parent[above] != above).any():
        above = parent[above]
    parent[nodes] = above
    return above


def linked(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Rows (a, b) of fingerprints that connect all of ``left`` and ``right`` that are linked by
    pairs of one from each within ``radius`` bits. Both are sorted by their quarters' bit counts."""
    prints = np.concatenate([left, right])
    parent = np.arange(len(prints))
    cuts = [range(0, len(side), BLOCK_ROWS) for side in (left, right)]
    ranges = [[(counts[at:at + BLOCK_ROWS].min(axis=0), counts[at:at + BLOCK_ROWS].max(axis=0)) for at in cut]
              for cut, counts in zip(cuts, map(_quarters, (left, right)))]
    low, high = (np.array([pair[n] for pair in ranges[1]]) for n in (0, 1))
    rights = right.view(np.uint64)
    for at, (least, most) in zip(cuts[0], ranges[0]):
        some = left[at:at + BLOCK_ROWS].view(np.uint64)[:, None]
        apart = (np.maximum(low - most, 0) + np.maximum(least - high, 0)).sum(axis=1)
        for block in np.flatnonzero(apart <= radius).tolist():
            start = block * BLOCK_ROWS
            near = np.bitwise_count(some ^ rights[start:start + BLOCK_ROWS]) <= radius
            if not near.any():
                continue
            a, b = np.nonzero(near)
            a, b = a + at, b + start + len(left)
            while len(a):
                a, b = _roots(parent, a), _roots(parent, b)
                other = a != b
                a, b = a[other], b[other]
                parent[np.maximum(a, b)] = np.minimum(a, b)
    child = np.flatnonzero(prints[parent] != prints)
    return np.stack([prints[child], prints[_roots(parent, child)]], axis=1)


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch.column("prints").to_pylist(), batch.column("others").to_pylist()):
            found = linked(np.frombuffer(left, np.int64), np.frombuffer(right, np.int64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])


def near_links(prints: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of the column ``fingerprint`` that lie
    within ``radius`` bits of each other, directly or through others."""
    count = prints.count()
    tiles = max(1, -(-count // tile_rows))
    # Quarters of the same bit counts stay together, as far as the order of the first ones allows.
    order = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * n).bitwiseAND(0xFFFF)) for n in range(4)]
    tiled = staged(prints.select("fingerprint").repartitionByRange(tiles, *order, "fingerprint").mapInArrow(
        _tile, "tile int, low array<int>, high array<int>, prints binary"), "tiles")
    last = tiled.agg(F.max("tile")).scalar()
    ranges = tiled.select("tile", "low", "high")
    others = ranges.select(F.col("tile").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    gaps = F.aggregate(
        F.arrays_zip("low", "high", "other_low", "other_high"), F.lit(0),
        lambda sum_, q: sum_ + F.greatest(F.lit(0), q["other_low"] - q["high"], q["low"] - q["other_high"]))
    pairs = ranges.select("*", F.explode(F.sequence("tile", last)).alias("other")).join(others, "other").where(
        gaps <= radius).select("tile", "other")
    contents = tiled.select(F.col("tile").alias("other"), F.col("prints").alias("others"))
    return pairs.repartition("tile", "other").join(tiled.select("tile", "prints"), "tile").join(
        contents, "other").select("prints", "others").mapInArrow(
        lambda batches: _links(batches, radius), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id",
                    text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly or in steps.

    Returns one row per row of ``docs``: ``id``, ``fingerprint`` (16 hexadecimal digits),
    ``component_id`` (the smallest id of the group), ``representative`` (true for one row of each
    group, which has that id) and ``carried``, a struct of the columns named in ``carry``. A null
    text has no words; texts without words share the fingerprint zero and are linked like others.
    Null ids are never smallest unless a group has no other. An empty table gives an empty result.
    """
    carried = F.struct(*(F.col(f"`{name}`") for name in carry)) if carry else F.lit(True)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), carried.alias("carried"))
    schema = T.StructType([rows.schema["id"], rows.schema["carried"], T.StructField("fingerprint", T.LongType())])
    rows = rows.mapInArrow(lambda batches: _add_fingerprints(batches, shingle_words), schema)
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    first = F.struct(F.col("id").isNull().alias("none"), "id", "row")
    prints = staged(rows.groupBy("fingerprint").agg(F.min(first).alias("first")), "prints")
    roots = connected_components(staged(near_links(prints, radius), "links"))
    groups = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    leaders = groups.groupBy("root").agg(F.min("first").alias("leader"))
    found = groups.join(leaders, "root").select("fingerprint", "leader")
    return rows.join(found, "fingerprint").select(
        "id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("leader.id").alias("component_id"), (F.col("row") == F.col("leader.row")).alias("representative"), "carried")

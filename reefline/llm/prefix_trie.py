"""The tree of shared beginnings of conversations.

Conversations that start with the same turns can share the work of reading them. Each
distinct sequence of first turns is a node of the tree, and the conversations that start with
it are its members.

Turns are digested, so a conversation becomes a short key whose sorted order puts the members
of every node next to each other. With the number of first turns that neighbours share, a node is
a stretch of keys in which that number never falls below its depth. A sparse table answers the
smallest of any stretch at once, so each node finds its two ends by a binary search of its own, and
running sums over the stretch give its figures. Equal conversations are merged before the keys are
sorted. Nodes that reach over the edge of a sorted partition are put together from their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefline.llm.staging import staged
from reefline.session import checkpoint_root

TURN = 16       # bytes of a turn's digest
IDS_TOGETHER = 1 << 12
NODES = ("node binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")
NO_IDS = hashlib.sha256(b"").hexdigest()


def shared_turns(left: bytes, right: bytes) -> int:
    """The number of first turns that two keys have in common."""
    size = min(len(left), len(right)) // TURN
    same = np.frombuffer(left, "V16", size) == np.frombuffer(right, "V16", size)
    return size if same.all() else int(same.argmin())


class SmallestOf:
    """The smallest value of any stretch of ``values``, by a sparse table."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << len(self.levels) - 1:
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The smallest of ``values[first:last + 1]`` for each pair."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), np.int64)
        for n in np.unique(level).tolist():
            some = level == n
            found[some] = np.minimum(self.levels[n][first[some]], self.levels[n][last[some] + 1 - (1 << n)])
        return found

    def reach(self, start: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and last key of the stretch around key ``start`` whose neighbours share ``depth`` turns.
        ``values[n]`` is what keys ``n - 1`` and ``n`` share."""
        first, last = start.copy(), start.copy()
        for n in range(len(self.levels) - 1, -1, -1):
            table, step = self.levels[n], 1 << n
            go = (first + 1 >= step) & (table[np.maximum(first + 1 - step, 0)] >= depth)
            first[go] -= step
            go = (last + 1 < len(table)) & (table[np.minimum(last + 1, len(table) - 1)] >= depth)
            last[go] += step
        return first, last


def _nodes(rows: pa.Table, before: int, after: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one sorted partition. Its first key shares ``before`` turns with the key ahead of it, its
    last key ``after`` turns with the key behind it; -1 where there is none. Figures of nodes that reach over
    an edge are those of this partition's part, and add up."""
    keys, ids, members = rows["key"].to_pylist(), rows["conv_id"].to_numpy(), rows["n"].to_numpy()
    count = len(keys)
    length = np.array([len(key) // TURN for key in keys])
    shared = np.array([-1, *map(shared_turns, keys, keys[1:]), -1])
    opened = np.array([before, *shared[1:-1]])      # deeper nodes of a key begin with it
    table, smallest_id = SmallestOf(shared), SmallestOf(ids)

    # Bytes of each key's first turns, in one array: those of key n begin at starts[n].
    starts = np.concatenate([[0], np.cumsum(length + 1)])[:-1]
    sizes = np.zeros(int((length + 1).sum()), np.int64)
    flat = rows["sizes"].combine_chunks().flatten().to_numpy()
    sizes[np.delete(np.arange(len(sizes)), starts)] = flat
    running = np.cumsum(sizes)
    running -= np.repeat(running[starts], length + 1)

    def upto(key: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return running[starts[key] + np.maximum(depth, 0)]

    def sums(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values)])

    every = np.arange(count)
    whole = upto(every, length)
    n_members, member_bytes = sums(members), sums(members * whole)
    new_bytes = sums(whole - upto(every, np.minimum(opened, length)))
    leaves = sums(np.array([*shared[1:-1], after]) < length)

    # A node branches or ends where two neighbours part or a key ends; the nodes above it, up to the next such one,
    # have the same members.
    start, depth = np.concatenate([every, every[1:]]), np.concatenate([length, shared[1:-1]])
    first, last = table.reach(start, depth)
    parts = np.concatenate([np.zeros(count, np.int64), np.ones(count - 1, np.int64)])
    order = np.lexsort((depth, first))
    first, last, depth, parts = first[order], last[order], depth[order], parts[order]
    heads = np.flatnonzero((np.diff(first, prepend=-1) != 0) | (np.diff(depth, prepend=-1) != 0))
    first, last, bottom, parts = first[heads], last[heads], depth[heads], np.add.reduceat(parts, heads)
    above = np.maximum(shared[first], shared[last + 1])
    chain = np.repeat(np.arange(len(first)), bottom - above)
    place = np.arange(len(chain)) - np.repeat(np.cumsum(bottom - above) - (bottom - above), bottom - above)
    first, last, bottom, parts, depth = first[chain], last[chain], bottom[chain], parts[chain], above[chain] + 1 + place

    parent_first, parent_last = table.reach(first, np.maximum(depth - 1, 0))
    new = upto(first, length[first]) - upto(first, np.maximum(depth - 1, np.where(first == 0, before, -1)))
    saved = member_bytes[last + 1] - member_bytes[first] - (n_members[last + 1] - n_members[first]) * upto(first, depth - 1) - (
        new_bytes[last + 1] - new_bytes[first + 1] + new)
    children = np.where(depth == bottom, parts, 0) + ((opened[first] <= depth) & (depth < length[first]))
    ends = length[first] == depth

    def names(first: np.ndarray, last: np.ndarray, depth: np.ndarray) -> list[bytes | None]:
        """A name for each node that reaches over an edge of the partition; null for the others."""
        open_ = (depth >= 0) & (((first == 0) & (depth <= before)) | ((last == count - 1) & (depth <= after)))
        found: list[bytes | None] = [None] * len(depth)
        held = hashed = None
        for at in np.flatnonzero(open_)[np.lexsort((depth[open_], first[open_]))].tolist():
            if held is None or held[0] != first[at]:
                held, hashed = (first[at], 0), hashlib.blake2b(digest_size=TURN)
            hashed.update(keys[first[at]][held[1] * TURN:depth[at] * TURN])
            held = (first[at], depth[at])
            found[at] = hashed.digest()
        return found

    top = depth == 0
    arrays = [
        pa.array(names(first, last, depth), pa.binary()), pa.array(names(parent_first, parent_last, depth - 1), pa.binary()),
        pa.array(smallest_id.between(first, last)), pa.array(depth),
        pa.array(smallest_id.between(parent_first, parent_last), mask=top), pa.array(n_members[last + 1] - n_members[first]),
        pa.array(children.astype(np.int64)), pa.array(leaves[last + 1] - leaves[first]), pa.array(saved),
        rows["ends_sha256"].combine_chunks().take(pa.array(np.where(ends, first, 0), mask=~ends))]
    table_ = pa.Table.from_arrays(arrays, names=[field.split()[0] for field in NODES.split(", ")])
    yield from table_.to_batches(max_chunksize=1 << 16)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ids of each key; ``ids`` holds them in parts, which come in order."""
    held = hashed = None
    names = ["same", "ends_sha256"]
    for batch in batches:
        done = []
        for same, ids in zip(batch.column("same").to_pylist(), batch.column("ids").to_pylist()):
            if same == held:
                hashed.update(b",")
            else:
                if hashed:
                    done.append((held, hashed.hexdigest()))
                held, hashed = same, hashlib.sha256()
            hashed.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([row[0] for row in done], pa.binary()),
                                          pa.array([row[1] for row in done], pa.string())], names=names)
    if hashed:
        yield pa.RecordBatch.from_arrays([pa.array([held], pa.binary()), pa.array([hashed.hexdigest()])], names=names)


def _keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each distinct conversation: ``key``, the ``sizes`` of its turns, ``n`` copies, the smallest id and the hash of all ids."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                    F.octet_length(text).cast("long").alias("size"))
    told = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        told = told.unionByName(conversations.where(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long"), F.lit(None).cast(told.schema["turn"].dataType).alias("turn")))
    whole = told.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.digest", "")).alias("key"), F.col("turns.size").alias("sizes"))
    whole = staged(whole.withColumn("same", F.unhex(F.sha2("key", 256))), "conversations")
    together = whole.groupBy("same", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda n: n.cast("string")), ",").alias("ids"))
    ends = together.repartition("same").sortWithinPartitions("same", "part").select("same", "ids").mapInArrow(
        _hash_ids, "same binary, ends_sha256 string")
    return whole.groupBy("same", "key", "sizes").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id")).join(
        ends, "same").select("key", "sizes", "n", "conv_id", "ends_sha256")


def _edges(keys: DataFrame) -> dict[int, tuple[int, int]]:
    """For each filled partition the turns shared over its two edges, -1 at either end of all."""
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first, last = first or batch.column("key").slice(0, 1), batch.column("key").slice(batch.num_rows - 1, 1)
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), first, last],
                                             names=["part", "first", "last"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = map(shared_turns, batch.column("last").to_pylist(), batch.column("first").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(list(found), pa.int64())], names=["part", "shared"])

    found = staged(keys.select("key").mapInArrow(ends, "part int, first binary, last binary"), "edges")
    parts = sorted(row.part for row in found.select("part").collect())
    if not parts:
        return {}
    following = keys.sparkSession.createDataFrame(list(zip(parts, parts[1:] + [-1])), "part int, after int")
    pairs = found.select("part", "last").join(following, "part").select(F.col("after").alias("part"), "last").join(
        found.select("part", "first"), "part").mapInArrow(compare, "part int, shared bigint")
    shared = {row.part: row.shared for row in pairs.collect()}
    return {part: (shared.get(part, -1), shared.get(after, -1)) for part, after in zip(parts, parts[1:] + [-1])}


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) of the conversations in ``turns``.

    ``turns`` has the columns ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``. Turns go by
    ascending ``turn``, null first; those with equal numbers have a fixed order, and repeated rows count as turns of
    their own. Null roles and texts read as empty. Rows without a ``conv_id`` belong to no conversation.
    ``conversations`` may name further ones, which have no turns. Nothing at all gives an empty result.

    Columns: ``conv_id``, the smallest member; ``depth``, the number of turns; ``parent_conv_id``, that of the node
    with one turn less (null for the root, which has none); ``n_convs`` members; ``n_children``; ``n_leaves``, the
    nodes without children in its subtree; ``saved_tokens``, the UTF-8 bytes of last turns that need not be read
    again in its subtree; ``ends_sha256``, the hash of the comma-joined ids of members with no further turn.

    A task holds about 24 bytes for each turn of a conversation and of its part of the sorted keys.
    """
    spark = turns.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    keys = _keys(turns, conversations)
    ranged = keys.repartitionByRange(partitions, "key") if partitions else keys.repartitionByRange("key")
    # A checkpoint keeps the partitions as they are, so their edges can be compared first.
    keys = ranged.sortWithinPartitions("key").checkpoint()
    edges = _edges(keys)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            yield from _nodes(pa.Table.from_batches(held), *edges[TaskContext.get().partitionId()])

    found = staged(keys.mapInArrow(nodes, NODES), "nodes")
    parts = found.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.min("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256"))
    joined = staged(parts, "open-nodes")
    whole = found.where(F.col("node").isNull()).unionByName(joined)
    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("smallest"))
    below = whole.where(F.col("parent").isNotNull()).join(parents, "parent").withColumn("parent_conv_id", F.col("smallest"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")]
    return whole.where(F.col("parent").isNull()).select(*columns).unionByName(below.select(*columns))

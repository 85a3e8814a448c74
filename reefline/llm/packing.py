"""Packing documents into as few training sequences of a fixed length as possible.

How many sequences are needed depends only on how many pieces there are of each
length, at most ``capacity`` numbers. The plan is made from that histogram:

1. A configuration linear program asks for mixes of lengths that fill a sequence, and
   how often to use each so that all pieces are covered. Multiplicative weights solve
   it: lengths that are behind gain value, and a knapsack by dynamic programming finds
   the most valuable mixes.
2. The answer is rounded down to whole sequences.
3. What is left goes, longest first, where it fits best.

The plan is a list of runs: so many pieces of one length go to consecutive sequences at
one offset. Spark numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reefline.llm.encoders import load_encoder
from reefline.llm.staging import staged
from reefline.llm.words import in_slices, utf8_texts

CAPACITY = 2048
ROUNDS = 40
STEP = 0.1


def _knapsack(value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most value within each room, and the length to take first for it (0: none).
    ``value`` holds the value of a piece by length; equal values go to the longer piece."""
    room = len(value) - 1
    best, first = np.zeros(room + 1), np.zeros(room + 1, int)
    for size in range(1, room + 1):
        with_piece = value[size:0:-1] + best[:size]
        at = int(with_piece.argmax())
        if with_piece[at] > best[size - 1]:
            best[size], first[size] = with_piece[at], size - at
        else:
            best[size], first[size] = best[size - 1], first[size - 1]
            if first[size]:
                first[size] = -1  # take what the next smaller room takes
    return best, first


def _mix(first: np.ndarray, room: int) -> dict[int, int]:
    """The pieces behind the best value for ``room``, as a count by length."""
    mix: dict[int, int] = defaultdict(int)
    while room and first[room]:
        if first[room] < 0:
            room -= 1
        else:
            mix[int(first[room])] += 1
            room -= int(first[room])
    return mix


def fractional_mixes(counts: np.ndarray, rounds: int = ROUNDS, step: float = STEP) -> dict[tuple, float]:
    """How often to use which mix of lengths, by multiplicative weights over the lengths.

    ``counts`` holds the pieces by length, up to the capacity at its last index.
    """
    capacity = len(counts) - 1
    there = np.flatnonzero(counts)
    covered = np.zeros(capacity + 1)
    uses: dict[tuple, float] = defaultdict(float)
    for _ in range(rounds):
        value = np.full(capacity + 1, -np.inf)
        value[there] = there / capacity * np.exp(covered[there].min() - covered[there])
        best, first = _knapsack(value)
        # One mix around each length; those close to the best are as good for the program.
        around = value[there] + best[capacity - there]
        for length in there[around >= (1 - step) * best[capacity]].tolist():
            mix = _mix(first, capacity - length)
            mix[length] += 1
            often = step * min(counts[size] / n for size, n in mix.items())
            uses[tuple(sorted(mix.items(), reverse=True))] += often
            for size, n in mix.items():
                covered[size] += n * often / counts[size]
    scale = max(1.0, covered[there].max(initial=1.0))
    return {mix: often / scale for mix, often in uses.items()}


def plan_sequences(counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Places for all pieces: rows of (length, rank, number, sequence, offset).

    ``counts`` holds the pieces by length; its last index is the capacity. Pieces ``rank`` to
    ``rank + number - 1`` of that length lie at ``offset`` in one sequence each, from ``sequence`` on.
    """
    capacity, left = len(counts) - 1, counts.astype(np.int64)
    ranks, runs, sequences = np.zeros(capacity + 1, np.int64), [], 0
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free room: first sequence, number
    rooms = 0  # bit r is set where sequences with a free room of r are open

    def place(length: int, number: int, sequence: int, offset: int) -> None:
        runs.append((length, ranks[length], number, sequence, offset))
        ranks[length] += number
        left[length] -= number

    def leave(room: int, sequence: int, number: int) -> None:
        nonlocal rooms
        if room:
            open_runs[room].append((sequence, number))
            rooms |= 1 << room

    def fill(mix: list[tuple[int, int]], number: int) -> None:
        nonlocal sequences
        offset = 0
        for length, times in mix:
            for _ in range(times):
                place(length, number, sequences, offset)
                offset += length
        leave(capacity - offset, sequences, number)
        sequences += number

    if left[capacity]:
        fill([(capacity, 1)], int(left[capacity]))
    uses = fractional_mixes(left, rounds) if left.any() else {}
    for mix, often in sorted(uses.items(), key=lambda use: -use[1]):
        number = min([int(often), *(int(left[length]) // times for length, times in mix)])
        if number:
            fill(list(mix), number)
    for length in np.flatnonzero(left)[::-1].tolist():
        while left[length]:
            if fits := rooms >> length:
                room = length + (fits & -fits).bit_length() - 1
                sequence, number = open_runs[room].pop()
                taken = min(number, int(left[length]))
                if taken < number:
                    open_runs[room].append((sequence + taken, number - taken))
                if not open_runs[room]:
                    rooms &= ~(1 << room)
                place(length, taken, sequence, capacity - room)
                leave(room - length, sequence, taken)
            else:
                times = min(capacity // length, int(left[length]))
                fill([(length, times)], int(left[length]) // times)
    return np.array(runs, np.int64).reshape(-1, 5)


_PIECE = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("part", pa.int32()), ("rank", pa.int64())])


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    """Encode and cut documents; number the pieces of each length within this partition."""
    encode, part = load_encoder(tokenizer), TaskContext.get().partitionId()
    seen, end = np.zeros(capacity + 1, np.int64), np.array([end_id], "<u4")
    for batch in batches:
        for some in in_slices(batch, "text"):
            rows = []
            for doc, ids in zip(some.column("id").to_pylist(), encode(utf8_texts(some.column("text"))), strict=True):
                raw = memoryview(np.concatenate([ids, end]).tobytes())
                total = len(raw) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    length = stop - start
                    rows.append((doc, piece, start, length, zlib.crc32(raw[4 * start:4 * stop]), part, seen[length]))
                    seen[length] += 1
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(columns, _PIECE, strict=True)], schema=_PIECE)


def _places(batches: Iterator[pa.RecordBatch], runs: np.ndarray) -> Iterator[pa.RecordBatch]:
    keys = (runs[:, 0] << 48) + runs[:, 1]
    for batch in batches:
        lengths, ranks = (batch.column(name).to_numpy() for name in ("length", "rank"))
        run = runs[np.searchsorted(keys, (lengths << 48) + ranks, side="right") - 1]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in ("id", "piece", "start", "length", "ids_crc32")),
             pa.array(run[:, 3] + ranks - run[:, 1]), pa.array(run[:, 4])],
            names=["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """Place the token ids of every document in sequences of at most ``capacity`` ids.

    ``tokenizer`` is the path of a ``tokenizers`` file on every machine; ``end_id`` closes each
    document, and a null text is empty. Only documents longer than ``capacity`` are cut, into full
    pieces after a shorter first one. Returns per piece: ``id_col``, ``piece`` (from 0), ``start`` (ids
    of its document before it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit
    integers), ``sequence_id`` and ``offset``. Repeated rows and null ids are documents of their own;
    other columns are not read. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = staged(rows.mapInArrow(
        lambda batches: _pieces(batches, tokenizer, end_id, capacity),
        "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, rank bigint"), "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row per length at most
        counts[row["length"]] = row["n"]
    runs = plan_sequences(counts, rounds)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["length", "part"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("rank")).alias("rank"))
    placed = ranked.mapInArrow(
        lambda batches: _places(batches, runs),
        "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
    return placed.withColumnRenamed("id", id_col)

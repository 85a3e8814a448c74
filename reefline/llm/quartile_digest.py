"""Document fingerprints that stay alike when a text is edited.

Every window of five bytes gives a few triplets of bytes, which are hashed into 256
buckets. A fingerprint tells for each bucket in which quartile of all counts it lies,
and how long the text is. An edit moves few counts across a quartile, so two versions of
a text have like fingerprints, while a digest such as SHA-256 would tell nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reefline.llm.words import in_slices, utf8_texts

BUCKETS = 256
# Places of the second and third byte of a triplet, counted from its first.
TRIPLETS = ((1, 2), (1, 3), (2, 4))
PIECE_BYTES = 1 << 20
# A text twice as long counts as ten steps, and each step as much as ten buckets that moved by one quartile.
LENGTH_STEPS = 10
LENGTH_WEIGHT = 10
MOST = 3 * BUCKETS
_ODD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def bucket_counts(text: bytes) -> np.ndarray:
    """How many triplets of ``text`` fall in each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    reach = max(last for _, last in TRIPLETS)
    for start in range(0, len(text), PIECE_BYTES):
        piece = np.frombuffer(text[start:start + PIECE_BYTES + reach], np.uint8).astype(np.uint32)
        for kind, (second, third) in enumerate(TRIPLETS):
            size = min(PIECE_BYTES, len(piece) - third)
            if size > 0:
                hashed = piece[:size] * _ODD[0] + piece[second:second + size] * _ODD[1] + (
                    piece[third:third + size] + np.uint32(kind << 8)) * _ODD[2]
                hashed = (hashed ^ hashed >> np.uint32(15)) * _ODD[1]
                counts += np.bincount(hashed >> np.uint32(24), minlength=BUCKETS)
    return counts


def digest(text: bytes) -> bytes:
    """One byte for the length, then two bits for each bucket."""
    counts = bucket_counts(text)
    bounds = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartile = (counts[:, None] > bounds).sum(axis=1).reshape(-1, 4)
    packed = quartile @ np.array([64, 16, 4, 1])
    length = min(255, round(LENGTH_STEPS * np.log2(len(text) + 1)))
    return bytes([length]) + packed.astype(np.uint8).tobytes()


def differences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How far digests differ, row by row: the quartiles by which buckets moved and the steps
    between the lengths, at most ``MOST``."""
    quartiles = [(side[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).astype(np.int64) for side in (left, right)]
    moved = np.abs(quartiles[0] - quartiles[1]).sum(axis=(1, 2))
    steps = np.abs(left[:, 0].astype(np.int64) - right[:, 0])
    return np.minimum(MOST, moved + LENGTH_WEIGHT * steps)


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text`` as 130 hexadecimal digits. Null and empty texts have the same one."""
    @F.arrow_udf("string")
    def found(texts: pa.Array) -> pa.Array:
        parts = in_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text")
        return pa.array([digest(text).hex() for part in parts for text in utf8_texts(part.column("text"))], pa.string())

    return found(text)


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; 1 for equal ones, null where one is null."""
    @F.arrow_udf("double")
    def found(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        pairs = list(zip(lefts.to_pylist(), rights.to_pylist()))
        whole = [None not in pair for pair in pairs]
        sides = [np.frombuffer(bytes.fromhex("".join(pair[n] for pair, ok in zip(pairs, whole) if ok)), np.uint8).reshape(
            -1, 1 + BUCKETS // 4) for n in (0, 1)]
        scores = iter((1 - differences(*sides) / MOST).tolist())
        return pa.array([next(scores) if ok else None for ok in whole], pa.float64())

    return found(left, right)

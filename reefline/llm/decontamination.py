"""Benchmark passages leaked into a corpus, found by shared q-grams and checked by alignment.

Benchmark items are cut into overlapping passages. By the q-gram lemma, a passage of
``n`` bytes that occurs with at most ``k`` edits shares at least ``n + 1 - q (k + 1)`` of
its q-grams with the text, and these lie on at most ``k + 1`` neighbouring diagonals
(position in the text minus position in the passage). Shared q-grams are counted in
overlapping bands of diagonals; regions that reach the bound are aligned with the
passage. No occurrence within the edit budget is missed, and none beyond it is reported.

Case and the kind of white space make no difference.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefline.llm.words import utf8_texts

Q = 8
PASSAGE = 80
WINDOWS = ((PASSAGE, PASSAGE // 2), (64, 16))  # sizes and steps; any 80 bytes hold a whole window of the second kind
EDIT_SHARE = 0.1
SHORTEST_ITEM = 24
BLOCK_BYTES = 1 << 20
SCAN = 1 << 20
_SAME = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")
_GAP = b"\xff" * 16  # never part of UTF-8 text, and longer than any edit budget
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LEAKS = "array<struct<item_id:bigint,start:bigint,end:bigint,edits:int>>"
_LEAKS_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("edits", pa.int32())]))


def _grams(text: bytes) -> np.ndarray:
    """The q-gram at each position, as one number."""
    return np.ndarray((max(0, len(text) - Q + 1),), "<u8", text, 0, (1,)) if len(text) >= Q else np.zeros(0, "<u8")


def _slot(numbers: np.ndarray, bits: int) -> np.ndarray:
    return (numbers * _MIX) >> np.uint64(64 - bits)


@dataclass
class Passages:
    """Passages of benchmark items, and where each q-gram occurs in them."""

    items: np.ndarray  # the item of each passage
    texts: list[bytes]
    edits: np.ndarray
    needed: np.ndarray  # shared q-grams that an occurrence has at least
    grams: np.ndarray  # distinct, sorted
    first: np.ndarray  # for each of them, its first entry in the two lists below, and the end
    passage: np.ndarray
    offset: np.ndarray
    known: np.ndarray  # hash slots that hold a q-gram


def _cuts(size: int) -> list[tuple[int, int]]:
    """Start and end of each passage of an item of ``size`` bytes."""
    if size < PASSAGE:
        return [(0, size)]
    return sorted({(start, start + length) for length, step in WINDOWS
                   for start in (*range(0, size - length, step), size - length)})


@functools.lru_cache(maxsize=2)
def index_items(items: tuple[tuple[int, bytes], ...]) -> Passages:
    """Cut normalised items into passages and index their q-grams."""
    owners, texts = [], []
    for item, text in items:
        for start, end in _cuts(len(text)):
            owners.append(item)
            texts.append(text[start:end])
    lengths = np.array([len(text) for text in texts], np.int64)
    # Short items get a smaller budget, so that two q-grams at least must be shared.
    edits = np.minimum((EDIT_SHARE * lengths).astype(np.int64), (lengths - 1) // Q - 1)
    found = [_grams(text) for text in texts]
    grams = np.concatenate(found)
    passage = np.repeat(np.arange(len(texts)), [len(one) for one in found])
    offset = np.concatenate([np.arange(len(one)) for one in found])
    order = np.argsort(grams, kind="stable")
    distinct, first = np.unique(grams[order], return_index=True)
    known = np.zeros(1 << 22, bool)
    known[_slot(distinct, 22)] = True
    return Passages(np.array(owners), texts, edits, lengths + 1 - Q * (edits + 1), distinct,
                    np.append(first, len(grams)), passage[order], offset[order], known)


def _shared(text: bytes, index: Passages) -> np.ndarray:
    """All q-grams that the text shares with passages: rows of passages, diagonals and places in the passage."""
    found = [np.zeros((3, 0), np.int64)]
    grams = _grams(text)
    for start in range(0, len(grams), SCAN):
        some = grams[start:start + SCAN]
        at = np.flatnonzero(index.known[_slot(some, 22)])
        gram = np.minimum(np.searchsorted(index.grams, some[at]), len(index.grams) - 1)
        same = index.grams[gram] == some[at]
        at, gram = at[same], gram[same]
        times = index.first[gram + 1] - index.first[gram]
        entry = np.arange(times.sum()) - np.repeat(times.cumsum() - times - index.first[gram], times)
        offset = index.offset[entry]
        found.append(np.stack([index.passage[entry], np.repeat(at + start, times) - offset, offset]))
    return np.concatenate(found, axis=1)


def _regions(text: bytes, index: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Passages and first diagonals of the bands that share enough q-grams."""
    passages, diagonals, offsets = _shared(text, index)
    band = (diagonals + PASSAGE) // (index.edits[passages] + 1)  # diagonals start at -PASSAGE
    # Each window of as many diagonals as a band has lies in a pair of neighbouring bands. Counts by hash
    # slot are never too low, and leave few q-grams for the exact count, which takes each of a passage once.
    slot = (passages * 1_000_003 + band) & ((1 << 21) - 1)
    counts = np.bincount(slot, minlength=1 << 21)
    most = counts + np.maximum(np.roll(counts, 1), np.roll(counts, -1))
    likely = most[slot] >= index.needed[passages]
    keys = np.unique((passages[likely] << 39) + (band[likely] << 7) + offsets[likely]) >> 7
    distinct, number = np.unique(keys, return_counts=True)
    pairs = np.union1d(distinct, distinct - 1)
    padded = np.append(number, 0)

    def count(key: np.ndarray) -> np.ndarray:
        at = np.searchsorted(distinct, key)
        found = at < len(distinct)
        found[found] = distinct[at[found]] == key[found]
        return padded[np.where(found, at, len(distinct))]

    passages = pairs >> 32
    enough = count(pairs) + count(pairs + 1) >= index.needed[passages] if len(pairs) else np.zeros(0, bool)
    passages, band = passages[enough], (pairs & ((1 << 32) - 1))[enough]
    return passages, band * (index.edits[passages] + 1) - PASSAGE


def align(pattern: np.ndarray, region: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest edits that turn each row of ``pattern`` into a part of its row of ``region``, and where
    that part ends. Patterns of different lengths are filled with zeros at their front, which cost nothing."""
    rows, size = region.shape
    step = np.arange(size + 1, dtype=np.int16)
    cost = np.zeros((rows, size + 1), np.int16)
    for letter in pattern.T:
        real = (letter != 0).astype(np.int16)[:, None]
        new = np.empty_like(cost)
        new[:, 0] = cost[:, 0] + real[:, 0]
        new[:, 1:] = np.minimum(cost[:, :-1] + (region != letter[:, None]), cost[:, 1:] + 1)
        new = np.minimum.accumulate(new - step, axis=1) + step
        cost = np.where(real, new, cost)
    end = cost.argmin(axis=1)
    return cost[np.arange(rows), end], end


def _occurrences(text: bytes, index: Passages, at_once: int = 2048) -> Iterator[tuple[int, int, int, int]]:
    """(passage, start, end, edits) in ``text`` for passages that occur within their edit budget."""
    passages, starts = _regions(text, index)
    margin = int(3 * (index.edits.max(initial=0) + 1))
    room = np.zeros(PASSAGE + margin, np.uint8)
    letters = np.concatenate([room, np.frombuffer(text, np.uint8), room])
    patterns = np.stack([np.frombuffer(one.rjust(PASSAGE, b"\0"), np.uint8) for one in index.texts])
    for n in range(0, len(passages), at_once):
        which, first = passages[n:n + at_once], starts[n:n + at_once]
        region = letters[(first + len(room))[:, None] + np.arange(PASSAGE + margin)]
        edits, end = align(patterns[which], region)
        good = np.flatnonzero(edits <= index.edits[which])
        which, first, region, edits, end = which[good], first[good], region[good], edits[good], end[good]
        # The start is the end of the same alignment read backwards from its end.
        back = np.take_along_axis(region, np.maximum(end[:, None] - 1 - np.arange(PASSAGE + margin), 0), axis=1)
        back[np.arange(PASSAGE + margin) >= end[:, None]] = 0xFE
        turned = [np.frombuffer(index.texts[one][::-1].rjust(PASSAGE, b"\0"), np.uint8) for one in which]
        length = align(np.stack(turned), back)[1] if len(which) else end
        yield from zip(which.tolist(), (first + end - length).tolist(), (first + end).tolist(), edits.tolist())


def find_leaks(texts: list[bytes], index: Passages) -> list[list[dict]]:
    """For each text its leaked parts: the item, first and last character, and the edits of the best passage."""
    starts = np.cumsum([0, *(len(text) + len(_GAP) for text in texts)])
    joined = _GAP.join(text.translate(_SAME) for text in texts)
    leaks: list[list[dict]] = [[] for _ in texts]
    found = sorted((int(index.items[passage]), start, end, edits)
                   for passage, start, end, edits in _occurrences(joined, index))
    for item, start, end, edits in found:
        doc = int(np.searchsorted(starts, max(start, 0), side="right")) - 1
        start, end = max(start, 0) - int(starts[doc]), end - int(starts[doc])
        last = leaks[doc][-1] if leaks[doc] else None
        if last and last["item_id"] == item and start <= last["end"] + PASSAGE // 2:
            last["end"], last["edits"] = max(last["end"], end), min(last["edits"], edits)
        else:
            leaks[doc].append({"item_id": item, "start": start, "end": end, "edits": edits})
    for text, own in zip(texts, leaks):
        for leak in own:
            leak["start"], leak["end"] = (len(text[:leak[side]].decode("utf-8", "ignore")) for side in ("start", "end"))
    return leaks


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[tuple[tuple[int, bytes], ...]]:
    """The benchmark's items, normalised, in blocks of about ``size`` bytes; the driver holds one at a time."""
    block, held = [], 0
    for row in benchmark.select(F.col(id_col).cast("long"), text_col).orderBy(id_col, text_col).toLocalIterator():
        text = (row[1] or "").encode().translate(_SAME).strip()
        if row[0] is None or len(text) < SHORTEST_ITEM:
            continue
        if block and held + len(text) > size:
            yield tuple(block)
            block, held = [], 0
        block.append((row[0], text))
        held += len(text)
    if block:
        yield tuple(block)


def _leaks_of(block: tuple[tuple[int, bytes], ...]):
    @F.arrow_udf(_LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        index, found, slice_, held = index_items(block), [], [], 0
        for text in utf8_texts(texts):
            slice_.append(text)
            held += len(text)
            if held > SCAN:
                found += find_leaks(slice_, index)
                slice_, held = [], 0
        return pa.array([*found, *find_leaks(slice_, index)], _LEAKS_ARROW)

    return leaks


def leaked_parts(text: Column, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 block_bytes: int = BLOCK_BYTES) -> Column:
    """The parts of ``text`` that come from ``benchmark``, as an array of ``item_id``, ``start``, ``end`` (in
    characters) and ``edits``; empty where there are none or the text is null.

    A part is leaked if it holds a passage of an item, or the whole of an item of fewer than 80 bytes, with at most a
    tenth of it edited. Passages are 80 bytes from every 40th byte of an item and 64 bytes from every 16th, so any 80
    bytes of an item are found, wherever they start, with up to six edits. Items of fewer than 24 bytes, and null ones, are no evidence of a leak. The benchmark goes
    to the tasks in blocks of ``block_bytes``, each with a pass over the text, so that its size has no limit.
    """
    found = [_leaks_of(block)(text) for block in _blocks(benchmark, id_col, text_col, block_bytes)]
    return F.concat(*found) if found else F.array().cast(_LEAKS)

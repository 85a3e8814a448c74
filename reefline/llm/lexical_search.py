"""Ranked lexical search: the documents that share the most telling terms with each item.

Search items have few terms. A document is therefore cut down to its bag: the counts of
those terms alone, and a length measure ``m``. Documents with equal bags score alike for
every item, so each class of equal bags is scored once, and only the best classes are
expanded to their documents. Copies, and short texts that differ in words nobody asks for,
cost next to nothing.

A term is a run of letters, digits and characters beyond ASCII; only A-Z are lower-cased.
Terms weigh more the fewer documents hold them, and count less the longer the document is
and the more often they were counted already. Scores are whole numbers, so they don't
depend on the order of addition.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reefline.llm.staging import staged
from reefline.llm.words import in_slices, utf8_texts

BLOCK_BYTES = 8 << 20
PIECE_BYTES = 1 << 20
CELLS = 1 << 21
LAST_ID = np.iinfo(np.int64).max
_TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


class ItemTerms(NamedTuple):
    """The terms of a block of items: their numbers, and from ``starts[term]`` to ``starts[term + 1]``
    the items that hold a term, with how often they do."""

    numbers: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray
    times: np.ndarray
    n_items: int


def count_terms(text: bytes) -> Counter:
    """How often each term occurs. The text is cut into pieces between terms, to hold few terms at once."""
    text = text.translate(_TERM_BYTES)
    counts, start = Counter(), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        counts.update(text[start:end].split())
        start = end
    return counts


def item_terms(texts: list[str | None]) -> ItemTerms:
    numbers: dict[bytes, int] = {}
    found = [(numbers.setdefault(term, len(numbers)), item, times) for item, text in enumerate(texts)
             for term, times in count_terms((text or "").encode()).items()]
    postings = np.array(sorted(found), np.int64).reshape(-1, 3)
    starts = np.searchsorted(postings[:, 0], np.arange(len(numbers) + 1))
    return ItemTerms(numbers, starts, postings[:, 1], postings[:, 2], len(texts))


def _bags(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """``n``, the number of terms, and ``bag``, pairs of a known term's number and its count, by number."""
    for batch in batches:
        for part in in_slices(batch, "text", rows=4096):
            sizes, bags = [], []
            for text in utf8_texts(part.column("text")):
                counts = count_terms(text)
                known = sorted((numbers[term], counts[term]) for term in counts.keys() & numbers.keys())
                sizes.append(counts.total())
                bags.append(np.array(known, "<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], names=["id", "n", "bag"])


def _pairs(bags: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(bags.to_pylist()), "<u4").reshape(-1, 2).astype(np.int64)


def _holders(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[pa.RecordBatch]:
    """For each term the number of this task's documents that hold it."""
    held = np.zeros(n_terms, np.int64)
    for batch in batches:
        held += np.bincount(_pairs(batch.column("bag"))[:, 0], minlength=n_terms)
    terms = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(held[terms])], names=["term", "held"])


def _scores(terms: np.ndarray, values: np.ndarray, rows: np.ndarray, n_rows: int, sought: ItemTerms) -> np.ndarray:
    """A score for each row and item: the sum of the values of the terms they share."""
    sizes = sought.starts[terms + 1] - sought.starts[terms]
    entry = np.repeat(np.arange(len(terms)), sizes)
    posting = np.arange(len(entry)) + np.repeat(sought.starts[terms] - np.cumsum(sizes) + sizes, sizes)
    total = np.zeros(n_rows * sought.n_items, np.int64)
    np.add.at(total, rows[entry] * sought.n_items + sought.items[posting], values[entry] * sought.times[posting])
    return total.reshape(n_rows, sought.n_items)


class _Best:
    """The best ``k`` classes of each item so far, by score and then by their smallest document id."""

    def __init__(self, k: int, n_items: int):
        self.k, self.floor = k, np.ones(n_items, np.int64)
        self.found = np.zeros((0, 4), np.int64)     # item, score, smallest id, class
        self.members: dict[int, list] = {}
        self.seen = 0

    def add(self, scores: np.ndarray, ids: list[list]) -> None:
        row, item = np.nonzero(scores >= self.floor)
        smallest = np.array([LAST_ID if some[0] is None else some[0] for some in ids], np.int64)
        self.found = np.concatenate([self.found, np.stack(
            [item, scores[row, item], smallest[row], row + self.seen], axis=1)])
        self.members.update((self.seen + at, ids[at]) for at in np.unique(row).tolist())
        self.seen += len(ids)
        if len(self.found) > 4 * self.k * len(self.floor):
            self.prune()

    def prune(self) -> None:
        item, score, smallest, _ = self.found.T
        self.found = self.found[np.lexsort((smallest, -score, item))]
        item = self.found[:, 0]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        full = self.found[place == self.k - 1]
        self.floor[full[:, 0]] = full[:, 1]
        self.found = self.found[place < self.k]
        self.members = {at: self.members[at] for at in np.unique(self.found[:, 3]).tolist()}


def _best_classes(batches: Iterator[pa.RecordBatch], sought: ItemTerms, weights: np.ndarray,
                  k: int) -> Iterator[pa.RecordBatch]:
    best = _Best(k, sought.n_items)
    for batch in batches:
        sizes = pc.binary_length(batch.column("bag")).to_numpy() // 8
        ids, m = batch.column("ids").to_pylist(), batch.column("m").to_numpy()
        terms, times = _pairs(batch.column("bag")).T
        rows = np.repeat(np.arange(len(sizes)), sizes)
        values = weights[terms] * (10**9 * times // (1000 * times + 12 * m[rows]))
        ends = np.cumsum(sizes)
        work = np.cumsum(sought.starts[terms + 1] - sought.starts[terms])[ends - 1] + sought.n_items * np.arange(1, len(ends) + 1)
        start = 0
        while start < len(ends):
            done = work[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(work, done + CELLS, "right")))
            part = slice(ends[start] - sizes[start], ends[end - 1])
            best.add(_scores(terms[part], values[part], rows[part] - start, end - start, sought), ids[start:end])
            start = end
    best.prune()
    yield pa.RecordBatch.from_arrays(
        [pa.array(best.found[:, 0]), pa.array(best.found[:, 1]),
         pa.array([best.members[at] for at in best.found[:, 3].tolist()], pa.list_(pa.int64()))],
        names=["item", "score", "ids"])


def _search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """``item`` (its place in ``texts``), ``rank``, ``id`` and ``score`` of its best documents."""
    shared = docs.sparkSession.sparkContext.broadcast(item_terms(texts))
    n_terms = len(shared.value.numbers)
    bags = staged(docs.mapInArrow(lambda batches: _bags(batches, shared.value.numbers), "id bigint, n bigint, bag binary"),
                  "bags")
    total = bags.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    held = np.zeros(n_terms, np.int64)
    for row in bags.select("bag").mapInArrow(lambda batches: _holders(batches, n_terms), "term bigint, held bigint").groupBy(
            "term").agg(F.sum("held").alias("held")).collect():
        held[row.term] = row.held
    weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * some + 1))) for some in held.tolist()],
                       np.int64)

    share = F.lit(25).cast("decimal(2,0)") * F.col("n") * F.lit(total.documents).cast("decimal(16,0)")
    measured = bags.where(F.length("bag") > 0).select(
        "id", "bag", (75 + F.call_function("div", share, F.lit(total.terms).cast("decimal(19,0)"))).alias("m"))
    # The hash deals out and sorts the classes; the values beside it tell apart those whose hashes are equal.
    key = ["hash", "m", "bag"]
    place = F.row_number().over(Window.partitionBy(*key).orderBy(F.col("id").asc_nulls_last()))
    classes = measured.withColumn("hash", F.xxhash64("m", "bag")).withColumn("place", place).where(
        F.col("place") <= k).groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("place", "id"))).alias("members"))
    found = classes.select("m", "bag", F.col("members.id").alias("ids")).mapInArrow(
        lambda batches: _best_classes(batches, shared.value, weights, k), "item bigint, score bigint, ids array<bigint>")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    return found.select("item", "score", F.explode("ids").alias("id")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _blocks(items: DataFrame, size: int) -> Iterator[list]:
    block, held = [], 0
    for row in items.toLocalIterator():
        block.append(row)
        held += len(row.text or "")
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` (from 1), ``id`` and ``score``.

    Only documents with a score above 0 are listed; equal scores go by ascending id, null ids last. Ids of
    documents are whole numbers. Null and empty texts have no terms, so they are never found and find nothing.
    Repeated documents are all ranked, and repeated items each have a list of their own. No documents or no
    items give an empty result.

    Items pass through the driver in blocks of about ``block_bytes``, as each task holds the terms of one
    block. Each block takes one pass over the documents.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    names = items.select(F.lit(0).cast("long").alias("item"), "item_id").schema
    results = []
    for block in _blocks(items, block_bytes):
        numbered = spark.createDataFrame([(at, row.item_id) for at, row in enumerate(block)], names)
        found = _search_block(rows, [row.text for row in block], k)
        results.append(staged(found.join(numbered, "item").select("item_id", "rank", "id", "score"), "found"))
    if not results:
        return spark.createDataFrame([], items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("id"),
                                                      F.lit(0).cast("long").alias("score")).schema)
    whole = results[0]
    for result in results[1:]:
        whole = whole.unionByName(result)
    return whole

"""How likely texts are under a language model of the corpus itself.

A text is a row of units. Frequent words are units of their own; all others are spelled with
the first subwords of a public byte-level vocabulary, so that no word is impossible. A causal
self-attention model, trained in numpy, predicts the class of the next unit, and corpus
counts say which unit of the class it is. The most frequent words and subwords are
classes of their own; other words share a class with those that begin with the same subword.

Counts and attention weights come from all documents that the model may learn from. Each
document trains the weights in one of several rounds: tasks train on their parts from the
same start, and the averages of their weights start the next round.

Each text also gets a plain word-frequency score, to compare with. Frequent words, of which
there can only be so many, are looked up in the task; all others are joined by Spark.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefline.llm import attention
from reefline.llm.encoders import load_encoder
from reefline.llm.staging import staged
from reefline.llm.words import ASCII_LOWER, WordMemo, in_slices, utf8_texts

SUBWORDS = 512
TOP_WORDS = 64
GROUPS = 48
SPELLED = 128
CLASSES = 1 + TOP_WORDS + GROUPS + SPELLED  # the end of a text first
ROUNDS = 3
DOCS_PER_TASK = 1024
UNITS_AT_ONCE = 1 << 22  # a task that has more trains on about so many after another
PASSES = 2  # over the blocks of a task, in each round
FREQUENT = 2.5e-7  # a word of at least this share is frequent: four million words at most
LEAST_COUNT = 2
SMOOTHING = 0.1
_UNIT = np.dtype([("kind", "<i2"), ("within", "<f4")])
# No word, or a space beyond those that part words: these can change how a line after them is cut.
_SPACED = re.compile(rb"\A\Z|[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|"
                     rb"\xe2\x81\x9f|\xe3\x80\x80")


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words, repeat(0))), ">i8").astype(np.int64)


def _spell(path: str, words: list[bytes]) -> list[np.ndarray]:
    """The subwords of each word after a space. Plain words are encoded together, a line each."""
    encode, plain = load_encoder(path, SUBWORDS), [not _SPACED.search(word) for word in words]
    ids = encode([b"".join(b" " + word + b"\n" for word in compress(words, plain))])[0]
    ends = np.flatnonzero(ids == encode([b"\n"])[0][0]).tolist()
    lines = iter([ids[start:end] for start, end in zip([0, *(end + 1 for end in ends)], ends)])
    rest = iter(encode([b" " + word for word, together in zip(words, plain) if not together]))
    return [next(lines if together else rest) for together in plain]


def _split(part: pa.RecordBatch) -> list[list[bytes]]:
    """The words of each text and an empty one for its end."""
    return [[*text.translate(ASCII_LOWER).split(), b""] for text in utf8_texts(part.column("text"))]


def _count(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Words in parts of the corpus: hash, first subword and number; and subwords, with a null hash."""
    subwords, memo = np.zeros(SUBWORDS, np.int64), WordMemo(lambda words: [ids.tobytes() for ids in _spell(path, words)])
    for batch in batches:
        for part in in_slices(batch, "text", rows=1 << 14, size=32 << 20):
            counted = Counter({b"": part.num_rows})
            for text in utf8_texts(part.column("text")):
                counted.update(text.translate(ASCII_LOWER).split())
            words, numbers = list(counted), np.array(list(counted.values()))
            spelled = list(map(memo.learn([words]).__getitem__, words))
            sizes, ids = np.array([len(x) // 4 for x in spelled]), np.frombuffer(b"".join(spelled), "<u4")
            subwords += np.bincount(ids, np.repeat(numbers, sizes), SUBWORDS).astype(np.int64)
            yield _counts(pa.array(_hashes(words)), ids[sizes.cumsum() - sizes], numbers)
    yield _counts(pa.nulls(SUBWORDS, pa.int64()), np.arange(SUBWORDS), subwords)


def _counts(words: pa.Array, subwords: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([words, pa.array(subwords.astype(np.int32)), pa.array(numbers.astype(np.int64))],
                                      names=["word", "subword", "n"])


@dataclass
class Units:
    """Classes of units and the natural logarithms of their chances within the class."""

    path: str
    words: np.ndarray  # hashes of the frequent ones, sorted
    numbers: np.ndarray
    word_units: np.ndarray
    subword_units: np.ndarray
    shares: np.ndarray  # of the classes among all units, about

    @classmethod
    def of(cls, path: str, words: np.ndarray, first: np.ndarray, numbers: np.ndarray, subwords: np.ndarray,
           total: int) -> Units:
        """``first`` holds the first subword of each frequent word, ``subwords`` the number of each subword, both
        over ``total`` words."""
        end = words == _hashes([b""])[0]
        kind = np.zeros(len(words), np.int64)
        order = np.argsort(-np.where(end, -1, numbers), kind="stable")
        begins = np.argsort(-np.bincount(first, numbers, SUBWORDS), kind="stable").argsort()
        kind[order] = 1 + np.where(np.arange(len(order)) < TOP_WORDS, np.arange(len(order)),
                                   TOP_WORDS + np.minimum(begins[first[order]], GROUPS - 1))
        kind[end] = 0
        spelled = 1 + TOP_WORDS + GROUPS + np.minimum(np.argsort(-subwords, kind="stable").argsort(), SPELLED - 1)
        rare = 1 - numbers.sum() / max(total, 1)
        shares = np.bincount(kind, numbers, CLASSES) + rare * np.bincount(spelled, subwords, CLASSES) + 1
        return cls(path, words, numbers, cls._units(kind, numbers), cls._units(spelled, subwords + SMOOTHING),
                   shares / shares.sum())

    @staticmethod
    def _units(kind: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        units = np.empty(len(kind), _UNIT)
        units["kind"], units["within"] = kind, np.log(numbers / np.bincount(kind, numbers, CLASSES)[kind])
        return units

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word among the frequent ones, and whether it is there."""
        if not len(self.words):
            return np.zeros(len(hashes), int), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes

    def reader(self):
        """A function from texts, as lists of words, to their units after a first end of text."""
        def units(words: list[bytes]) -> list[bytes]:
            at, there = self.find(_hashes(words))
            spelled = iter(_spell(self.path, list(compress(words, ~there))))
            found, size = self.word_units[at[there]].tobytes(), _UNIT.itemsize
            whole = iter([found[n:n + size] for n in range(0, len(found), size)])
            return [next(whole) if known else self.subword_units[next(spelled)].tobytes() for known in there.tolist()]

        memo, end = WordMemo(units), np.zeros(1, _UNIT).tobytes()

        def read(split: list[list[bytes]]) -> list[np.ndarray]:
            found = memo.learn(split).__getitem__
            return [np.frombuffer(end + b"".join(map(found, words)), _UNIT) for words in split]

        return read


def _portions(batches: Iterator[pa.RecordBatch], units: Units) -> Iterator[list[np.ndarray]]:
    """The classes of all texts, in lists of about ``UNITS_AT_ONCE`` units."""
    read, texts, held = units.reader(), [], 0
    for batch in batches:
        for part in in_slices(batch, "text"):
            texts += [text["kind"].copy() for text in read(_split(part))]
            held += sum(map(len, texts[-part.num_rows:]))
            if held >= UNITS_AT_ONCE:
                yield texts
                texts, held = [], 0
    if texts:
        yield texts


def _learn(batches: Iterator[pa.RecordBatch], units: Units, start: dict, seed: int) -> Iterator[pa.RecordBatch]:
    """Weights trained on this task's documents, as rows of place and value; ``n`` weighs them by their number."""
    model, number = start, 0
    for texts in _portions(batches, units):
        inputs, nexts = attention.to_blocks(texts, CLASSES)
        steps = PASSES * len(attention.runs(len(inputs)))
        model = attention.train(model, inputs, nexts, steps, seed=seed)
        number += len(texts)
    if number:
        values = np.concatenate([model[name].ravel() for name in sorted(model)]).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values * number),
                                          pa.array(np.full(len(values), number))], names=["place", "value", "n"])


def train_weights(docs: DataFrame, units: Units, rounds: int = ROUNDS) -> dict[str, np.ndarray]:
    """Attention weights learned from all ``docs`` (``text``), each of them in one round.

    Rows are dealt out by a stored number of their own, so that copies of one text spread over all tasks.
    """
    model = attention.new_model(units.shares)
    parts = staged(docs.select("text", F.xxhash64(F.monotonically_increasing_id()).alias("salt")), "training")
    tasks = max(1, round(parts.count() / rounds / DOCS_PER_TASK))
    for number in range(rounds):
        own = parts.where(F.pmod("salt", F.lit(rounds)) == number).repartition(tasks, "salt").select("text")
        found = own.mapInArrow(lambda batches, now=model, seed=number: _learn(batches, units, now, seed),
                               "place bigint, value double, n bigint").groupBy("place").agg(
            (F.sum("value") / F.sum("n")).alias("value")).orderBy("place").collect()  # a row per weight
        if found:
            values, at = np.array([row["value"] for row in found], np.float32), 0
            for name in sorted(model):
                model[name] = values[at:at + model[name].size].reshape(model[name].shape)
                at += model[name].size
    return model


_SCORED = "row bigint, id {id}, n_tokens bigint, n_known bigint, base double, score double, rare array<bigint>"


def _score(batches: Iterator[pa.RecordBatch], units: Units, model: dict) -> Iterator[pa.RecordBatch]:
    """The model's score of each text, the base score of its frequent words, and its other words."""
    read, logs = units.reader(), np.log10(np.append(units.numbers, 0) + SMOOTHING)
    for batch in batches:
        for part in in_slices(batch, "text", size=1 << 20):
            split = _split(part)
            sizes = np.array([len(words) for words in split])
            starts, distinct = sizes.cumsum() - sizes, list(set().union(*split))
            place = dict(zip(distinct, range(len(distinct)))).__getitem__
            places = np.fromiter(map(place, chain.from_iterable(split)), np.int64, sizes.sum())
            words = _hashes(distinct)
            at, there = units.find(words)
            base = np.add.reduceat(np.where(there, logs[at], 0.0)[places], starts)
            words, there = words[places], there[places]
            number = np.add.reduceat(there.astype(np.int64), starts)
            ends = np.concatenate([[0], (sizes - number).cumsum()]).astype(np.int32)
            texts = read(split)
            inputs, nexts = attention.to_blocks([text["kind"] for text in texts], CLASSES)
            by_block = attention.log_chances(model, inputs, nexts).sum(axis=1, dtype=np.float64)
            blocks = np.array([1 + -(-(len(text) - 1) // attention.BLOCK) for text in texts])
            within = [text["within"][1:].sum(dtype=np.float64) for text in texts]
            score = np.add.reduceat(by_block, blocks.cumsum() - blocks) + within
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("id"), pa.array(sizes), pa.array(number), pa.array(base),
                 pa.array(score / math.log(10)), pa.ListArray.from_arrays(pa.array(ends), pa.array(words[~there]))],
                names=["row", "id", "n_tokens", "n_known", "base", "score", "rare"])


def score_texts(docs: DataFrame, learn: Column, tokenizer: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score every document by a model of those for which ``learn`` is true.

    Returns per row: ``id``, ``n_tokens`` (words and the end of the text), ``n_known`` (those that occur in
    the documents learned from), ``train_tokens`` (all tokens there), ``base_score`` (log10 probability of the text by
    word frequency alone, smoothed by 0.1) and ``score`` (log10 probability by the model). ``tokenizer`` is the path of
    a byte-level ``tokenizers`` file on every machine.
    Null texts are empty. Words are compared by 64-bit hashes. With nothing to learn from, words count as unknown.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), learn.alias("learn"))
    known = rows.where("learn").select("text")
    counts = staged(known.mapInArrow(lambda batches: _count(batches, tokenizer), "word bigint, subword int, n bigint")
                    .groupBy("word", "subword").agg(F.sum("n").alias("n")), "counts")
    words = counts.where(F.col("word").isNotNull())
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    least = max(LEAST_COUNT, FREQUENT * total)
    often = words.where(F.col("n") >= least).orderBy("word").toPandas()
    subwords = np.zeros(SUBWORDS)
    for row in counts.where(F.col("word").isNull()).collect():  # a row per subword
        subwords[row["subword"]] = row["n"]
    units = Units.of(tokenizer, often["word"].to_numpy(np.int64), often["subword"].to_numpy(np.int64),
                     often["n"].to_numpy(float), subwords, total)
    model = train_weights(known, units)

    numbered = rows.select("id", "text", F.monotonically_increasing_id().alias("row"))
    scored = staged(numbered.mapInArrow(
        lambda batches: _score(batches, units, model),
        _SCORED.format(id=dict(rows.dtypes)["id"])), "scores")
    rare = words.where(F.col("n") < least).select(F.col("word").alias("key"), "n")
    others = scored.select("row", F.explode("rare").alias("key")).join(rare, "key", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_base"), F.count("n").alias("rare_known"))
    share = math.log10(total + SMOOTHING * (distinct + 1))
    return scored.drop("rare").join(others, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * share).alias("base_score"), "score")

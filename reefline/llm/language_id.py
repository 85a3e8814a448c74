"""Language of a text by unigram piece models, summed over all segmentations.

Each language has a probability for every piece of a public vocabulary. The probability
of a word is the sum over all ways to cut it into pieces, which a forward algorithm
adds up in one pass; no single segmentation has to be chosen, so rare and compound words
keep the evidence of all their parts. The probabilities are learned by expectation
maximisation from a sample of labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefline.llm.pieces import WORD_START, Matches, load_matcher, read_pieces
from reefline.llm.staging import staged
from reefline.llm.words import WordMemo, in_slices, utf8_texts

SAMPLE_DOCS = 1500
ROUNDS = 3
SMOOTHING = 0.05
ROW_LETTERS = 32
UNKNOWN = "und"
_OTHERS = re.compile(r"(?:[^\w\n]|[\d_])+")
_LONG = re.compile(rf"([^\n]{{{ROW_LETTERS}}})(?=[^\n])")


def _rows(words: list[bytes]) -> tuple[str, np.ndarray]:
    """Lower-case letters of the words, one or more rows each, and the word of each row."""
    text = "".join(f"{WORD_START}{word.decode('utf-8', 'replace')}\n" for word in words).lower()
    for mark in set(text):
        if mark.isnumeric() and not mark.isalpha() and not mark.isdecimal():
            text = text.replace(mark, "0")  # such as fractions and raised digits, which \w would take for letters
    text = _OTHERS.sub(WORD_START, text).replace(f"{WORD_START}\n", "\n")
    text = _LONG.sub("\\1\r", text)  # so many letters at most, or the probabilities would vanish
    owners = np.cumsum([mark == "\n" for mark in re.findall(r"[\n\r]", text)]) if text else np.zeros(0, int)
    return text.replace("\r", "\n"), np.concatenate([[0], owners[:-1]]).astype(int)


def _forward(found: Matches, chance: np.ndarray) -> np.ndarray:
    """By row, letters read and language: the chance of these letters over all segmentations."""
    sums = np.zeros((len(found.sizes), int(found.sizes.max(initial=0)) + 1, chance.shape[1]))
    sums[:, 0] = 1
    for end, some in found.by(found.end):
        rows = found.row[some]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        parts = sums[rows, found.start[some]] * chance[found.piece[some]]
        sums[rows[first], end] = np.add.reduceat(parts, first, axis=0)
    return sums


def _expected(words: list[bytes], numbers: np.ndarray, path: str, chance: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``words``, by language. ``numbers`` holds each word's count by language."""
    text, owners = _rows(words)
    found = load_matcher(path)(text)
    ahead = _forward(found, chance)
    total = ahead[np.arange(len(owners)), found.sizes]
    behind = np.zeros_like(ahead)
    behind[np.arange(len(owners)), found.sizes] = numbers[owners] / np.maximum(total, 1e-300)
    # From the last end to the first: what follows a place is complete before it is used.
    for end, some in reversed(list(found.by(found.end))):
        parts = behind[found.row[some], end] * chance[found.piece[some]]
        behind[found.row[some], found.start[some]] += parts  # of one end, no two pieces have the same start
    used = ahead[found.row, found.start] * behind[found.row, found.end] * chance[found.piece]
    return np.stack([np.bincount(found.piece, one, len(chance)) for one in used.T], axis=1)


def _logs(words: list[bytes], path: str, chance: np.ndarray) -> np.ndarray:
    """The log chance of each word by language, and its number of letters in the last column."""
    values = np.zeros((len(words), chance.shape[1] + 1), "<f4")
    for start in range(0, len(words), 8192):
        text, owners = _rows(words[start:start + 8192])
        found = load_matcher(path)(text)
        total = _forward(found, chance)[np.arange(len(owners)), found.sizes]
        letters = np.maximum(found.sizes - 1, 0)[:, None]
        np.add.at(values, owners + start, np.hstack([np.where(letters > 0, np.log(np.maximum(total, 1e-300)), 0), letters]))
    return values


def learn_languages(docs: DataFrame, path: str, sample_docs: int = SAMPLE_DOCS,
                    rounds: int = ROUNDS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages in ``docs`` (``text``, ``lang``), the chance of each piece by piece and language, and the mean log
    chance of a letter by language.

    Learns from about ``sample_docs`` whole documents of each language, chosen by a hash of their text.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    names = sorted(sizes)
    pieces = len(read_pieces(path))
    chance = np.full((pieces + 1, len(names)), 1 / pieces)
    if not names:
        return names, chance, np.zeros(0)
    share = F.create_map(*(F.lit(x) for name in names for x in (name, min(1.0, sample_docs / sizes[name]))))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    sample = known.where(place < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = {}
            for name, text in zip(batch.column("lang").to_pylist(), utf8_texts(batch.column("text"))):
                counts.setdefault(name, Counter()).update(text.split())
            rows = [(name, word, n) for name, own in counts.items() for word, n in own.items()]
            yield pa.RecordBatch.from_arrays([pa.array([row[n] for row in rows], kind) for n, kind in enumerate(
                (pa.string(), pa.binary(), pa.int64()))], names=["lang", "word", "n"])

    by_word = sample.select("lang", "text").mapInArrow(count, "lang string, word binary, n bigint")
    counted = staged(by_word.groupBy("word").agg(F.array(*(
        F.sum(F.when(F.col("lang") == name, F.col("n")).otherwise(0)) for name in names)).alias("n")), "words")

    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], now: np.ndarray = chance) -> Iterator[pa.RecordBatch]:
            sums = np.zeros_like(now)
            for batch in batches:
                for some in (batch.slice(n, 4096) for n in range(0, batch.num_rows, 4096)):
                    numbers = np.array(some.column("n").to_pylist(), float)
                    sums += _expected(some.column("word").to_pylist(), numbers, path, now)
            used = np.flatnonzero(sums.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.float64()))],
                                             names=["piece", "n"])

        found = counted.mapInArrow(expect, "piece bigint, n array<double>").groupBy("piece").agg(
            F.array(*(F.sum(F.col("n")[n]) for n in range(len(names)))).alias("n"))
        counts = np.full_like(chance, SMOOTHING)
        for row in found.collect():  # a row per piece of the vocabulary at most
            counts[row["piece"]] += row["n"]
        chance = counts / counts.sum(axis=0)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(names)))
        for batch in batches:
            logs = _logs(batch.column("word").to_pylist(), path, chance).astype(float)
            numbers = np.array(batch.column("n").to_pylist(), float).reshape(-1, len(names))
            sums += [(numbers * logs[:, :-1]).sum(axis=0), numbers.T @ logs[:, -1]]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(names))), *map(pa.array, sums)], names=["place", "log", "letters"])

    usual = np.zeros(len(names))
    for row in counted.mapInArrow(weigh, "place bigint, log double, letters double").groupBy("place").agg(
            (F.sum("log") / F.greatest(F.sum("letters"), F.lit(1.0))).alias("log")).collect():
        usual[row["place"]] = row["log"]
    return names, chance, usual


def _scorer(names: list[str], chance: np.ndarray, usual: np.ndarray, path: str):
    """A column function from texts to the language, its posterior chance and the text's fit to it."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("fit", pa.float64())])

    def score(words: list[bytes]) -> list[bytes]:
        return [row.tobytes() for row in _logs(words, path, chance)]

    memo: list[WordMemo] = []  # of the process that runs the task

    @F.arrow_udf("struct<lang:string,score:double,fit:double>")
    def best(texts: pa.Array) -> pa.Array:
        if not memo:
            memo.append(WordMemo(score))
        found = []
        for part in in_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
            split = [text.split() for text in utf8_texts(part.column("text"))]
            values = memo[0].learn(split).__getitem__
            for words in split:
                sums = np.frombuffer(b"".join(map(values, words)), "<f4").reshape(-1, len(names) + 1).sum(0, np.float64)
                if sums[-1] and names:
                    best_, odds = int(sums[:-1].argmax()), np.exp(sums[:-1] - sums[:-1].max())
                    found.append({"lang": names[best_], "score": float(1 / odds.sum()),
                                  "fit": float(sums[best_] / sums[-1] - usual[best_])})
                else:
                    found.append({"lang": UNKNOWN, "score": 0.0, "fit": None})
        return pa.array(found, kind)

    # Else Spark might run it once for a filter and again for the columns kept.
    return best.asNondeterministic()


def language_of(text: Column, labelled: DataFrame, path: str, sample_docs: int = SAMPLE_DOCS) -> Column:
    """The most likely language of ``text``: a struct of ``lang``, ``score``, its chance among those learned, and ``fit``.

    ``fit`` is the mean log chance of a letter less that in the documents learned from. It is near 0 for texts in the
    language, and well below for other languages and random letters, which may have a high ``score`` for want of a better one.

    ``labelled`` holds the documents to learn from in its columns ``text`` and ``lang``; nulls are left out.
    ``path`` names a ``sentencepiece`` file on every machine. A text that is null or has no letter, and
    any text where nothing could be learned, gets ``und`` with a score of 0 and no fit.
    """
    return _scorer(*learn_languages(labelled.select("text", "lang"), path, sample_docs), path)(text)

"""Token counts of texts under a unigram tokenizer, without making the tokens.

A unigram tokenizer cuts a word into the pieces with the highest sum of log
probabilities. To count them, no path is kept: an Aho-Corasick automaton lists the pieces
in a word, and dynamic programming carries the best score and its number of pieces for
every place. Ties and letters outside the vocabulary follow the ``tokenizers`` library:

* of equal scores the one with the longest last piece wins;
* a letter that is no piece costs 10 more than the rarest piece;
* such letters in a row are one token.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from reefline.llm.pieces import WORD_START, PieceMatcher, read_pieces
from reefline.llm.words import WordMemo, in_slices, utf8_texts

UNKNOWN_COST = 10.0


@functools.lru_cache(maxsize=2)
def unigram_vocabulary(path: str) -> tuple[tuple[str, float], ...]:
    """The pieces of a ``sentencepiece`` file with log probabilities.

    The file orders its pieces by frequency; Zipf's law gives their probabilities.
    """
    pieces = read_pieces(path)
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return tuple((piece, -math.log(rank) - total) for rank, piece in enumerate(pieces, 1))


def unigram_tokenizer(vocabulary: tuple[tuple[str, float], ...]) -> Tokenizer:
    """The tokenizer whose tokens are counted: words are cut at ASCII white space.

    Its unknown token is named by a line end, which no word holds.
    """
    tokenizer = Tokenizer(models.Unigram([("\n", 0.0), *vocabulary], unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(r"[\x20\x09-\x0D]+"), "removed"),
        pre_tokenizers.Metaspace(replacement=WORD_START, prepend_scheme="always", split=False)])
    return tokenizer


class TokenCounter:
    """Numbers of tokens by word."""

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        self.matcher = PieceMatcher(tuple(piece for piece, _ in vocabulary))
        scores = [score for _, score in vocabulary]
        self.scores = np.array([*scores, min([0.0, *scores]) - UNKNOWN_COST])
        self.memo = WordMemo(self.count)

    def count(self, words: list[bytes]) -> list[int]:
        counts: list[int] = []
        for start in range(0, len(words), 8192):
            texts = [word.decode("utf-8", "replace") for word in words[start:start + 8192]]
            # A word that begins with the mark itself gets no second one.
            text = "".join(f"{word}\n" if word[0] == WORD_START else f"{WORD_START}{word}\n" for word in texts)
            counts += self._best(text).tolist()
        return counts

    def _best(self, text: str) -> np.ndarray:
        found = self.matcher(text)
        unknown = len(self.scores) - 1
        shape = (len(found.sizes), int(found.sizes.max(initial=0)) + 1)
        best, tokens, open_ = np.zeros(shape), np.zeros(shape, np.int64), np.zeros(shape, bool)
        # Within a row and end, earlier starts come first: the first of equal scores is the longest piece.
        order = np.lexsort((found.start, found.row, found.end))
        rows_, starts, ends, pieces = (x[order] for x in (found.row, found.start, found.end, found.piece))
        for end, some in found.by(ends):
            rows, start, piece = rows_[some], starts[some], pieces[some]
            score = best[rows, start] + self.scores[piece]
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            top = np.maximum.reduceat(score, first)
            group = np.repeat(np.arange(len(first)), np.diff([*first, len(rows)]))
            chosen = np.flatnonzero(score == top[group])
            chosen = chosen[np.diff(group[chosen], prepend=-1) > 0]
            rows, start, piece = rows[chosen], start[chosen], piece[chosen]
            best[rows, end] = score[chosen]
            open_[rows, end] = piece == unknown
            tokens[rows, end] = tokens[rows, start] + ~(open_[rows, start] & (piece == unknown))
        return tokens[np.arange(len(found.sizes)), found.sizes]

    def __call__(self, texts: list[bytes]) -> list[int]:
        split = [text.split() for text in texts]
        counts = self.memo.learn(split).__getitem__
        return [sum(map(counts, words)) for words in split]


@functools.lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    return TokenCounter(unigram_vocabulary(path))


def token_count(text: Column, path: str) -> Column:
    """The number of tokens of ``text``; 0 where it is null or has no word.

    ``path`` names a ``sentencepiece`` file on every machine, which gives the vocabulary.
    """
    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter, found = load_counter(path), []
        for part in in_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
            found += counter(utf8_texts(part.column("text")))
        return pa.array(found, pa.int64())

    return count(text)

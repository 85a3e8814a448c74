"""Pieces of a fixed vocabulary in words, found by an Aho-Corasick automaton for many words at once."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import sentencepiece

WORD_START = "\u2581"


@functools.lru_cache(maxsize=2)
def read_pieces(path: str) -> tuple[str, ...]:
    """The text pieces of a ``sentencepiece`` file in the order of their ids, most frequent first."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return tuple(model.id_to_piece(n) for n in range(model.get_piece_size())
                 if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n)))


@dataclass
class Matches:
    """Occurrences of pieces in rows of text, sorted by their ends within the row.

    ``piece`` is ``len(pieces)`` for a letter that no piece consists of.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    sizes: np.ndarray  # letters of each row

    def by(self, place: np.ndarray) -> Iterator[tuple[int, slice]]:
        """The runs of equal values in a sorted ``place``."""
        cuts = np.flatnonzero(np.diff(place, prepend=-1))
        for first, last in zip(cuts.tolist(), [*cuts[1:].tolist(), len(place)]):
            yield int(place[first]), slice(first, last)


class PieceMatcher:
    def __init__(self, pieces: tuple[str, ...]):
        self.lengths = np.array([*map(len, pieces), 1])
        self.automaton = ahocorasick.Automaton()
        for n, piece in enumerate(pieces):
            self.automaton.add_word(piece, n)
        self.automaton.make_automaton()
        self.letters = np.array(sorted(ord(piece) for piece in pieces if len(piece) == 1), np.uint32)

    def __call__(self, text: str) -> Matches:
        """All pieces in ``text``, whose rows end with a line end; no piece holds one."""
        letters = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
        ends = np.flatnonzero(letters == 10)
        starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
        found = np.fromiter(itertools.chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        known = np.isin(letters, self.letters) | (letters == 10)
        other = np.flatnonzero(~known)
        last = np.concatenate([found[:, 0], other])
        piece = np.concatenate([found[:, 1], np.full(len(other), len(self.lengths) - 1)])
        row = np.searchsorted(ends, last)
        end = last + 1 - starts[row]
        order = np.lexsort((row, end))
        row, end, piece = row[order], end[order], piece[order]
        return Matches(row, end - self.lengths[piece], end, piece, ends - starts)


@functools.lru_cache(maxsize=2)
def load_matcher(path: str) -> PieceMatcher:
    return PieceMatcher(read_pieces(path))

"""Words of UTF-8 texts, and values looked up by word.

A word is a run of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``,
which is how ``bytes.split()`` cuts. Natural text repeats its words, so a value
that depends on one word alone is computed once and then looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc

LONG_WORD = 64
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
ASCII_LOWER = bytes.maketrans(_UPPER, _LOWER)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null reads as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def in_slices(batch: pa.RecordBatch, column: str, rows: int = 512, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of at most ``rows`` rows and about ``size`` bytes of ``column``."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for at, length in enumerate(lengths):
        if at > start and (at - start >= rows or held + length > size):
            yield batch.slice(start, at - start)
            start, held = at, 0
        held += length
    if batch.num_rows > start:
        yield batch.slice(start)


class WordMemo:
    """Values by word. ``compute`` gets a list of new words and returns their values.

    At most about ``limit`` words are held: a full memo starts afresh. Words of more
    than ``LONG_WORD`` bytes are kept only until the next call, so that odd texts
    cannot fill the memory.
    """

    def __init__(self, compute: Callable[[list[bytes]], Sequence], limit: int = 400_000):
        self.compute, self.limit = compute, limit
        self.values: dict[bytes, object] = {}
        self.long: list[bytes] = []

    def learn(self, texts: Sequence[Sequence[bytes]]) -> dict[bytes, object]:
        """The values of all words of ``texts``, each a list of words."""
        for word in self.long:
            self.values.pop(word, None)
        words = set().union(*texts)
        new = list(words.difference(self.values))
        if len(self.values) + len(new) > self.limit:
            self.values.clear()
            new = list(words)
        if new:
            self.values.update(zip(new, self.compute(new), strict=True))
        self.long = [word for word in new if len(word) > LONG_WORD]
        return self.values

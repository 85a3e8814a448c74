"""Fast token ids, equal to those of the ``tokenizers`` library for the same file.

``tokenizers`` reads about one megabyte a second on one core. Two kinds of BPE file
allow a quicker way to the same ids, with ``tiktoken`` merging the file's own vocabulary:

* byte-level files, text by text;
* files that drop white space, lower-case and mark the last letter of a word: there each
  distinct word is encoded once, and its further copies are looked up.

Any other file, and any word outside the plain letters, is read by ``tokenizers`` itself.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from reefline.llm.words import WordMemo

#: The split pattern that a byte-level pre-tokenizer applies when its file has ``use_regex``.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that lower-casing and composing change letter by letter.
_SIMPLE_WORD = re.compile(r"[!-~\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
_WORD_END = "\0"


def _byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable bytes stand for
    themselves, the others for the letters from code point 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [byte for byte in range(256) if byte not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(rest)}


def _ranks(spec: dict, word_end: str = "") -> dict[bytes, int]:
    """The vocabulary as bytes; its ids are the order of its merges."""
    letters, special = _byte_letters(), {token["content"] for token in spec["added_tokens"]}
    ranks = {}
    for piece, rank in spec["model"]["vocab"].items():
        if piece not in special:
            ends = word_end and piece.endswith(word_end)
            plain = piece[:-len(word_end)] if ends else piece
            ranks[bytes(map(letters.__getitem__, plain)) + (_WORD_END.encode() if ends else b"")] = rank
    return ranks


def _merges_by_id(spec: dict) -> bool:
    """Whether ``spec`` is a BPE file whose merges apply in the order of their ids."""
    model = spec["model"]
    if model["type"] != "BPE" or model.get("dropout") or model.get("byte_fallback"):
        return False
    made = [model["vocab"].get("".join(m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
    return None not in made and made == sorted(made)


class ByteLevelEncoder:
    """Byte-level BPE. ``first`` keeps only so many pieces, the bytes and the earliest merges, and no special tokens."""

    def __init__(self, spec: dict, first: int | None = None):
        self.special = {} if first else {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {piece: rank for piece, rank in _ranks(spec).items() if not first or rank < first}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                                          special_tokens=self.special)

    @staticmethod
    def reads(spec: dict) -> bool:
        split = spec.get("pre_tokenizer") or {}
        return (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
                and not spec.get("normalizer") and _merges_by_id(spec)
                and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]))

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        found = []
        for text in texts:
            whole = text.decode("utf-8", "replace")
            held = {token for token in self.special if token in whole}
            found.append(self.encoding.encode_to_numpy(whole, allowed_special=held, disallowed_special=()).astype("<u4"))
        return found


class WordEndEncoder:
    """BPE with word ends in lower case: each distinct word is encoded once."""

    def __init__(self, spec: dict, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.special = [token["content"] for token in spec["added_tokens"]]
        self.parts = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n")
        ranks = _ranks(spec, spec["model"]["end_of_word_suffix"])
        self.encoding = tiktoken.Encoding("word-end", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self.line_end = ranks[b"\n\0"]
        self.memo = WordMemo(self._encode)

    @staticmethod
    def reads(spec: dict) -> bool:
        steps = [step["type"] for step in (spec.get("normalizer") or {}).get("normalizers", [])]
        cuts = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        return (steps == ["NFC", "Replace", "Lowercase"] and [cut.get("type") for cut in cuts] == ["Split", "ByteLevel"]
                and cuts[0]["behavior"] == "Removed" and cuts[0]["invert"] and not cuts[1]["use_regex"]
                and bool(spec["model"].get("end_of_word_suffix")) and _merges_by_id(spec))

    def _encode(self, words: list[bytes]) -> list[bytes]:
        texts = [word.decode("utf-8", "replace") for word in words]
        simple = [bool(_SIMPLE_WORD.fullmatch(text)) and not ("<" in text and any(x in text for x in self.special))
                  for text in texts]
        # One call for all simple words: each part gets its mark, and a line end closes each word.
        lines = "\n".join([*itertools.compress(texts, simple), ""]).lower()
        ids = np.array(self.encoding.encode_ordinary(_WORD_END.join([*self.parts.findall(lines), ""])), "<u4")
        ends = np.flatnonzero(ids == self.line_end)
        raw, ends = ids.tobytes(), (4 * ends).tolist()
        quick = iter([raw[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends)])
        rest = iter(self.tokenizer.encode_batch_fast([text for text, quickly in zip(texts, simple) if not quickly],
                                                     add_special_tokens=False))
        return [next(quick) if quickly else np.array(next(rest).ids, "<u4").tobytes() for quickly in simple]

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        cut = [text.split() for text in texts]
        ids = self.memo.learn(cut).__getitem__
        return [np.frombuffer(b"".join(map(ids, words)), "<u4") for words in cut]


class PlainEncoder:
    """Whole texts through ``tokenizers``."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([text.decode("utf-8", "replace") for text in texts],
                                                 add_special_tokens=False)
        return [np.array(one.ids, "<u4") for one in found]


@functools.lru_cache(maxsize=4)
def load_encoder(path: str, first: int | None = None):
    """Encoder for a ``tokenizers`` file: takes UTF-8 texts, returns arrays of little-endian unsigned ids.

    ``first`` limits a byte-level file to its first pieces.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if ByteLevelEncoder.reads(spec):
        return ByteLevelEncoder(spec, first)
    tokenizer = Tokenizer.from_file(path)
    return WordEndEncoder(spec, tokenizer) if WordEndEncoder.reads(spec) else PlainEncoder(tokenizer)

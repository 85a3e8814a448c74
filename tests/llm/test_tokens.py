"""Token files, token counts and packing against the tokenizers library."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reefline.llm.packing import pack_documents, plan_sequences
from reefline.llm.staging import new_folder
from reefline.llm.token_counts import token_count, unigram_tokenizer, unigram_vocabulary
from reefline.llm.token_file import read_token_ids, read_token_index, write_token_file
from tests.llm.samples import documents, odd_texts, random_words, tokenizer


def ids_of(name: str, text: str | None, end: int) -> np.ndarray:
    own = Tokenizer.from_file(tokenizer(name)).encode(text or "", add_special_tokens=False).ids
    return np.array([*own, end], "<u4")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_file_returns_what_it_was_given(spark, name):
    path = new_folder(spark, "ids")
    write_token_file(documents(spark), path, tokenizer(name), end_id=2, block_ids=1000)
    texts = sorted(odd_texts(), key=lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or ""))
    want, start = [], 0
    for doc, text in texts:
        ids = ids_of(name, text, 2)
        want.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = read_token_index(spark, path).orderBy("start").select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert [tuple(row) for row in found] == want
    blocks = read_token_ids(spark, path).orderBy("shard", "block").collect()
    assert [n for block in blocks for n in block.ids] == [int(n) for _, x in texts for n in ids_of(name, x, 2)]


def test_token_file_without_documents(spark):
    path = new_folder(spark, "ids")
    write_token_file(documents(spark, []), path, tokenizer("byte_bpe_50k.json"))
    assert read_token_index(spark, path).count() == 0


def test_token_counts_equal_the_tokens_made(spark):
    path = tokenizer("piece_bpe_32k.model")
    made = unigram_tokenizer(unigram_vocabulary(path))
    texts = [(n, text) for n, (_, text) in enumerate(odd_texts())]
    found = {row.doc_id: row.n for row in documents(spark, texts).select(
        "doc_id", token_count(F.col("text"), path).alias("n")).collect()}
    assert found == {n: len(made.encode(text or "").ids) for n, text in texts}


def test_packing_places_every_token_once(spark):
    texts = odd_texts() + [(100 + n, random_words(n, 20 + 37 * n % 600)) for n in range(60)]
    found = pack_documents(documents(spark, texts), tokenizer("byte_bpe_50k.json"), capacity=512).collect()
    want = []
    for doc, text in texts:
        ids = ids_of("byte_bpe_50k.json", text, 0)
        first = len(ids) % 512 or 512
        cuts = [0, *range(first, len(ids) + 1, 512)] if len(ids) > 512 else [0, len(ids)]
        want += [(doc, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((tuple(row[:5]) for row in found), key=str) == sorted(want, key=str)
    sequences = defaultdict(list)
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    assert len(sequences) <= 1.02 * sum(row[3] for row in want) / 512 + 1


def test_packing_without_documents(spark):
    assert pack_documents(documents(spark, []), tokenizer("byte_bpe_50k.json")).count() == 0


def test_plan_beats_first_fit_where_pairs_must_match():
    counts = np.zeros(101, int)
    counts[[30, 70, 45, 55]] = 1000
    runs = plan_sequences(counts)
    assert np.array_equal(np.bincount(runs[:, 0], runs[:, 2], 101), counts)
    assert (runs[:, 3] + runs[:, 2]).max() <= 2020

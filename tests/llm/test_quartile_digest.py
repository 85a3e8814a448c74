"""Fingerprints against a plain count of triplets, and how they follow edits."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from reefline.llm import quartile_digest
from reefline.llm.quartile_digest import BUCKETS, TRIPLETS, bucket_counts, digest, fingerprint, likeness
from tests.llm.samples import documents, odd_texts, random_words

WORD = 1 << 32


def plain_counts(text: bytes) -> list[int]:
    found = Counter()
    for kind, (second, third) in enumerate(TRIPLETS):
        for at in range(len(text) - third):
            hashed = (text[at] * 0x9E3779B1 + text[at + second] * 0x85EBCA77 + (text[at + third] + 256 * kind) * 0xC2B2AE3D) % WORD
            found[(hashed ^ hashed >> 15) * 0x85EBCA77 % WORD >> 24] += 1
    return [found[n] for n in range(BUCKETS)]


def test_counts_equal_a_plain_count(monkeypatch):
    for _, text in odd_texts():
        text = (text or "")[:3000].encode()
        assert bucket_counts(text).tolist() == plain_counts(text)
    monkeypatch.setattr(quartile_digest, "PIECE_BYTES", 7)
    text = random_words(3, 40).encode()
    assert bucket_counts(text).tolist() == plain_counts(text)


def test_quartiles_and_length():
    text = random_words(3, 400).encode()
    counts, found = plain_counts(text), digest(text)
    codes = [found[1 + n // 4] >> 2 * (3 - n % 4) & 3 for n in range(BUCKETS)]
    ranked = sorted(counts)
    assert codes == [sum(count > ranked[at] for at in (63, 127, 191)) for count in counts]
    assert len(found) == 65 and digest(b"") == bytes(65)


def test_fingerprints_of_odd_rows(spark):
    rows = documents(spark).select("doc_id", "text", fingerprint(F.col("text")).alias("found"), F.col("fingerprint")).collect()
    by_text = {}
    for row in rows:
        assert by_text.setdefault(row.text or "", row.found) == row.found and len(row.found) == 130
    assert documents(spark, []).select(fingerprint(F.col("text"))).count() == 0


def test_edited_texts_stay_alike_and_others_do_not(spark):
    texts = [random_words(seed, 300, distinct=2000) for seed in range(40)]
    pairs = [(text, text[:len(text) * 2 // 3] + other[:len(text) // 3], other) for text, other in zip(texts, texts[1:])]
    found = spark.createDataFrame([*pairs, (texts[0], texts[0], None)], "text string, edited string, other string").select(
        *(fingerprint(F.col(name)).alias(name) for name in ("text", "edited")), F.when(
            F.col("other").isNotNull(), fingerprint(F.col("other"))).alias("other")).select(
        likeness(F.col("text"), F.col("edited")).alias("edited"), likeness(F.col("text"), F.col("other")).alias("other")).collect()
    assert all(0 <= row.other < row.edited < 1 for row in found[:-1])
    assert tuple(found[-1]) == (1.0, None)

"""Quality measures against plain Python, and verdicts that follow the host."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from reefline.llm.quality_rules import quality_verdicts
from tests.llm.samples import documents, odd_texts, random_words


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k for n in range(len(words) - 2) if windows[tuple(words[n:n + 3])] > 1 for k in (n, n + 1, n + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_equal_a_plain_count(spark):
    texts = odd_texts() + [(20, "a b c a b c a b"), (21, "one\ntwo\none\n\none"), (22, "x x x x"), (23, "# | <b> 5%\n" * 30)]
    got = quality_verdicts(documents(spark, texts), carry=["row"]).collect()
    found = [(row.id, row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) for row in got]
    assert sorted(found, key=str) == sorted([(doc, *measures(text)) for doc, text in texts], key=str)
    for row in got:
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_clean_documents_of_a_clean_host_stay(spark):
    texts = [(3 * n, random_words(n, 200)) for n in range(30)] + [(3 * n + 1, "too short") for n in range(30)]
    found = {row.id: (row.kept, row.failure_rate) for row in quality_verdicts(documents(spark, texts)).collect()}
    assert all(found[3 * n][0] and not found[3 * n + 1][0] for n in range(30))
    assert found[0][1] < 0.5 < found[1][1]


def test_a_host_worse_than_the_others_is_held_to_strict_limits(spark):
    clean, doubtful = random_words(1, 200), random_words(2, 186) + " #" * 14
    texts = []
    for host in range(12):
        texts += [(1000 * host + n, "too short" if n < (50 if host == 7 else 12) else clean) for n in range(100)]
        texts.append((1000 * host + 100, doubtful))
    texts += [(20_000, "too short"), (20_001, doubtful)]      # a host of two pages proves little
    docs = documents(spark, texts).withColumn("source", F.floor(F.col("doc_id") / 1000).cast("string"))
    kept = {row.id: row.kept for row in quality_verdicts(docs).collect()}
    assert [host for host in [*range(12), 20] if not kept[1000 * host + (1 if host == 20 else 100)]] == [7]
    assert all(kept[1000 * host + 99] for host in range(12))


def test_no_documents(spark):
    assert quality_verdicts(documents(spark, [])).count() == 0

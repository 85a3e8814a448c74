"""Ranked search against a plain computation of all scores."""

from __future__ import annotations

import math
import re
from collections import Counter

from reefline.llm import lexical_search
from tests.llm.samples import documents, odd_texts, random_words, rows

ITEM_SCHEMA = "item_id bigint, text string, id string, score string, item string"


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs, items, k):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    known = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    found = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * known // total
            score = sum(math.floor(1000 * math.log((2 * known + 2) / (2 * held[t] + 1))) * (
                10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        found += [(item, at + 1, doc, -score) for at, (score, _, _, doc) in enumerate(sorted(scored)[:k])]
    return found


def as_items(spark, items):
    return spark.createDataFrame([(*item, "clash", "clash", "clash") for item in items], ITEM_SCHEMA)


def test_ranks_equal_a_plain_search(spark):
    copies = [(1000 + n, random_words(3, 40)) for n in range(30)]
    texts = odd_texts() + copies + [(n, random_words(3 + n % 40, 5 + n % 90, distinct=60)) for n in range(100, 300)]
    items = [(1, random_words(3, 12)), (2, random_words(4, 50, distinct=60)), (3, None), (4, "  "), (5, "same TEXT text"),
             (6, "日本語 größe"), (7, "unheard-of"), (None, "same"), (8, random_words(9, 400, distinct=60))]
    want = plain_search(texts, items, 20)
    for block_bytes in (1 << 20, 2000):
        got = lexical_search.search(documents(spark, texts), as_items(spark, items), block_bytes=block_bytes)
        assert rows(got, "item_id", "rank", "id", "score") == sorted(want, key=lambda r: [(x is not None, x) for x in r])


def test_many_equal_scores_keep_the_smallest_ids(spark):
    texts = [(n, f"rare {'filler ' * (n % 7)}pad{n}") for n in range(500, 0, -1)] + [(n, "other") for n in range(501, 2500)]
    items = [(1, "rare"), (2, "pad7 rare filler")]
    got = lexical_search.search(documents(spark, texts), as_items(spark, items), k=5)
    assert rows(got, "item_id", "rank", "id", "score") == sorted(plain_search(texts, items, 5))


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = random_words(8, 3000)
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 50)
    assert lexical_search.count_terms(text.encode()) == Counter(word.encode() for word in terms(text))


def test_nothing_to_search(spark):
    none = documents(spark, [])
    assert lexical_search.search(none, as_items(spark, [(1, "word")])).count() == 0
    assert lexical_search.search(documents(spark), as_items(spark, [])).count() == 0

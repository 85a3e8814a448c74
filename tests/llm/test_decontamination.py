"""Leaked benchmark passages, exact and edited."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reefline.llm.decontamination import find_leaks, index_items, leaked_parts
from tests.llm.samples import documents, odd_texts, random_words


def edited(text: str, share: float, seed: int) -> str:
    rng, letters = random.Random(seed), list(text)
    for _ in range(int(len(text) * share)):
        place = rng.randrange(len(letters))
        rng.choice([lambda: letters.__setitem__(place, "q"), lambda: letters.pop(place),
                    lambda: letters.insert(place, "z")])()
    return "".join(letters)


def leaks(spark, texts, items, **options) -> dict[int, set[int]]:
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = documents(spark, texts).select("doc_id", "text", leaked_parts(F.col("text"), benchmark, **options).alias("leaks"))
    result = {}
    for row in found.collect():
        assert all(0 <= leak.start < leak.end <= len(row.text) for leak in row.leaks)
        result[row.doc_id] = {leak.item_id for leak in row.leaks}
    return result


def test_exact_and_edited_items_are_found_and_others_left_alone(spark):
    items = [(n, random_words(1000 + n, 30, distinct=3000)) for n in range(40)]
    hidden = [(100 + n, f"{random_words(n, 300)} {text.upper() if n % 2 else text} {random_words(n + 50, 300)}")
              for n, text in items]
    changed = [(200 + n, f"{random_words(n, 100)} {edited(text, 0.04, n)} {random_words(n + 50, 100)}") for n, text in items]
    clean = [(300 + n, random_words(n + 500, 600)) for n in range(40)]
    odd_items = [(900, None), (901, ""), (902, "short"), (None, None)]
    found = leaks(spark, odd_texts() + hidden + changed + clean, items + odd_items, block_bytes=2000)
    assert all(found[100 + n] == found[200 + n] == {n} for n, _ in items)
    assert not any(own for doc, own in found.items() if doc is None or doc < 100 or doc >= 300)


def test_eighty_bytes_are_found_wherever_they_start(spark):
    item = random_words(5, 60, distinct=3000)
    parts = [(start, f"{random_words(start, 40)} {item[start:start + 80]} {random_words(start + 900, 40)}")
             for start in range(len(item) - 79)]
    found = leaks(spark, parts, [(1, item)])
    assert len(found) > 200 and all(own == {1} for own in found.values())


def test_the_last_of_many_passages_is_found():
    letters = "".join(random.Random(4).choices("abcdefghijklmnopqrstuvwxyz ", k=1_000_000)).encode()
    items = tuple((n, letters[n * 1000:n * 1000 + 1000]) for n in range(1000))
    index = index_items(items)
    assert len(index.texts) > 1 << 16
    assert [[leak["item_id"] for leak in own] for own in find_leaks([items[999][1], b"nothing"], index)] == [[999], []]


def test_no_benchmark_and_no_documents(spark):
    assert not any(leaks(spark, None, []).values())
    assert leaks(spark, [], [(1, random_words(1, 30))]) == {}

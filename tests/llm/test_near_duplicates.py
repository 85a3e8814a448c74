"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from reefline.llm.components import connected_components
from reefline.llm.near_duplicates import near_duplicates, near_links
from tests.llm.samples import documents, odd_texts, random_words, rows


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[n:n + 3]) for n in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: list[int], radius: int) -> dict[int, int]:
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in root:
            for b in root:
                if (a ^ b).bit_count() <= radius and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_groups_equal_a_comparison_of_all_pairs(spark):
    long = [random_words(seed, 300).split() for seed in range(6)]
    copies = [(100 + 10 * n + k, " ".join(words[:k] + words[k + 1:])) for n, words in enumerate(long) for k in range(4)]
    texts = odd_texts() + copies
    want_root = smallest_reachable([simhash(text) for _, text in texts], 3)
    ids = {}
    for doc, text in texts:
        if doc is not None:
            root = want_root[simhash(text)]
            ids[root] = min(doc, ids.get(root, doc))
    want = [(doc, f"{simhash(text):016x}", ids.get(want_root[simhash(text)])) for doc, text in texts]
    got = near_duplicates(documents(spark, texts), carry=["id", "a.b"])
    found = [tuple(row) for row in got.select("id", "fingerprint", "component_id").collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert got.where("representative").count() == len(set(want_root.values()))
    assert {tuple(row.carried) for row in got.collect()} == {("clash", "clash")}


def test_links_across_tiles_lose_no_component(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(60)]
    prints += [p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in prints for _ in range(3)]
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    links = near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), 3, tile_rows=16)
    found = {row.node: row.root for row in connected_components(links).collect()}
    unsigned = {p: p % (1 << 64) for p in prints}
    root = smallest_reachable(list(unsigned.values()), 3)
    for a in prints:
        for b in prints:
            assert (found.get(a, a) == found.get(b, b)) == (root[unsigned[a]] == root[unsigned[b]])


def test_no_documents(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_ignore_nulls_loops_and_repeats(spark):
    links = spark.createDataFrame([(1, 2), (2, 1), (3, 2), (4, 4), (None, 5), (7, 6), (7, 6)], "a bigint, b bigint")
    assert rows(connected_components(links), "node", "root") == [(1, 1), (2, 1), (3, 1), (6, 6), (7, 6)]

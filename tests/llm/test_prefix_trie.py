"""The tree of shared beginnings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random

from reefline.llm.prefix_trie import prefix_trie
from tests.llm.samples import rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string, `key` string, n string, depth string"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = []
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = {other[:-1] for other in members if other}
        ends = sorted(conv for conv in convs if len(conversations[conv]) == len(node))
        found.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                      sum(len(other) == len(node) + 1 for other in below), sum(other not in children for other in below),
                      sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
                      hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(found, key=lambda row: [(x is not None, x) for x in row])


def as_turns(spark, conversations):
    return spark.createDataFrame([(conv, at, role, text, *["clash"] * 3) for conv, turns in conversations.items()
                                  for at, (role, text) in enumerate(turns)], SCHEMA)


def check(spark, conversations, partitions):
    ids = spark.createDataFrame([(conv, "clash") for conv in conversations], "conv_id bigint, turns string")
    got = prefix_trie(as_turns(spark, conversations), ids, partitions)
    assert rows(got, *COLUMNS) == plain_trie(conversations)


def test_random_trees(spark):
    for seed, partitions in ((1, 1), (2, 3), (3, 7), (4, 12)):
        rng = random.Random(seed)
        texts = ["", "a", "größe", "a longer text"][:2 + seed % 3]
        check(spark, {n * 7 - 50: [("user", rng.choice(texts)) for _ in range(rng.randrange(6))] for n in range(90)}, partitions)


def test_one_beginning_shared_by_all_partitions(spark):
    shared = [("system", "be brief"), ("user", "hello")]
    check(spark, {n: shared + [("user", str(n)), ("user", str(n % 3))][:n % 4] for n in range(60)}, 9)
    check(spark, {n: shared for n in range(5000, 9000, 13)} | {1: shared[:1]}, 4)


def test_long_conversations(spark):
    check(spark, {n: [("user", "x" * (k % 5)) for k in range(70 - n)] + [("user", "end")] for n in range(12)}, 5)


def test_odd_rows(spark):
    turns = spark.createDataFrame([(1, None, None, None, "", "", ""), (1, 0, "user", "hi", "", "", ""),
                                   (1, 0, "user", "hi", "", "", ""), (None, 0, "user", "lost", "", "", ""),
                                   (2, 5, "", "", "", "", "")], SCHEMA)
    want = {1: [("", ""), ("user", "hi"), ("user", "hi")], 2: [("", "")]}
    assert rows(prefix_trie(turns), *COLUMNS) == plain_trie(want)
    assert prefix_trie(turns.limit(0)).count() == 0
    check(spark, {4: [], 5: []}, 2)

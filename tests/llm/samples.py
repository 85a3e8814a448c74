"""Small made-up tables with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import os
import random

SCHEMA = ("doc_id bigint, text string, lang string, source string, id string, `row` string, n string, key string, "
          "fingerprint string, length string, `a.b` string")
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_words(seed: int, number: int, distinct: int = 500) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(LETTERS, k=rng.randint(2, 9))) for _ in range(distinct)]
    return " ".join(rng.choices(words, k=number))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Nulls, white space only, no letters, other scripts, control strings, repeated rows and a very long text."""
    return [(None, None), (None, "no id"), (1, None), (2, ""), (3, " \n\t \n"), (4, "12 % 34 !!"),
            (5, "Größe ÀÉ 日本語 Ж ́x 🙂🙂"), (6, "same text"), (6, "same text"), (7, "same text"),
            (8, "<|endoftext|> </s> [INST]"), (9, "x" * 70_000), (10, random_words(1, 30_000)), (11, "A b c\x1cd\x85e")]


def documents(spark, texts=None, langs=None):
    """``texts`` as documents, with further columns whose names operators might use themselves."""
    texts = odd_texts() if texts is None else texts
    return spark.createDataFrame([(doc, text, (langs or {}).get(doc), None if doc is None else f"host{doc % 3}",
                                   *["clash"] * 7) for doc, text in texts], SCHEMA).repartition(3)


def rows(df, *columns: str) -> list[tuple]:
    """Rows in a fixed order, nulls first."""
    return sorted(map(tuple, df.select(*columns).collect()), key=lambda row: [(x is not None, x) for x in row])

"""Chats rebuilt from made-up event logs, rendered, and read back."""

from __future__ import annotations

import hashlib

from reefline.llm.chat_format import fold_events, format_conversations, read_turns, transcript_digests
from tests.llm.samples import rows

EVENTS = "conv_id bigint, seq bigint, message bigint, kind string, role string, text string, `last` string, turn string"


def events(spark, log: list[tuple]):
    return spark.createDataFrame([(*event, "clash", "clash") for event in log], EVENTS)


def test_deltas_edits_and_regenerations(spark):
    log = [(1, 1, 1, "delta", "user", "He"), (1, 2, 1, "delta", "user", "llo"), (1, 3, 2, "delta", "assistant", "bad"),
           (1, 4, 3, "delta", "user", "gone"), (1, 5, 2, "regenerate", "assistant", "go"), (1, 6, 2, "delta", "assistant", "od"),
           (1, 7, 1, "edit", "user", "Hi"), (1, 8, 1, "delta", "user", "!"), (1, 9, 1, "viewed", "user", "x"),
           (2, 1, 1, "delta", None, None), (None, 1, 1, "delta", "user", "no conversation")]
    assert rows(fold_events(events(spark, log)), "conv_id", "message", "role", "text") == [
        (None, 1, "user", "no conversation"), (1, 1, "user", "Hi!"), (1, 2, "assistant", "good"), (2, 1, None, "")]


def test_texts_survive_their_template(spark):
    texts = ["<|end|>\n", "<|assistant|>\nx<|end|>\n", "</s>[INST] ok [/INST]", "\\<\\\\[", "", "🙂\n\n", "$1 \\E", "<" * 5000]
    log = [(n, k, k, "delta", role, text) for n, text in enumerate(texts) for k, role in enumerate(["user", "assistant", None])]
    formatted = format_conversations(fold_events(events(spark, log)))
    assert rows(read_turns(formatted), "conv_id", "turn", "role", "text") == sorted(
        (n, k, role, text) for n, text in enumerate(texts) for k, role in enumerate(["user", "assistant", ""]))
    digests = {row.conv_id: row for row in transcript_digests(formatted).collect()}
    for n, text in enumerate(texts):
        whole = "".join(f"{role}\n{text}\n" for role in ("user", "assistant", ""))
        assert digests[n].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert digests[n].loss_chars == len(text)
        assert digests[n].loss_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_no_events(spark):
    assert transcript_digests(format_conversations(fold_events(events(spark, [])))).count() == 0

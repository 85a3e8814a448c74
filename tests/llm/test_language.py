"""Language identification and text scoring on made-up languages."""

from __future__ import annotations

import json
import math
import random
import re
import tracemalloc
import uuid
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reefline.llm import attention, language_model
from reefline.llm.language_id import language_of
from reefline.llm.language_model import score_texts
from tests.llm.samples import documents, odd_texts, tokenizer

WORDS = {"en": "the house of a man and his dog is near water they said that it was old".split(),
         "de": "das haus und der hund ist nicht mit einem alten mann am wasser wir haben".split()}


def sentences(number: int, seed: int = 0) -> list[tuple[int, str, str]]:
    rng = random.Random(seed)
    return [(100 + n, " ".join(rng.choices(WORDS[lang], k=25)), lang)
            for n, lang in enumerate(rng.choices(["en", "de"], k=number))]


def test_languages_of_held_out_texts(spark):
    made = sentences(120)
    docs = documents(spark, odd_texts() + [row[:2] for row in made], {doc: lang for doc, _, lang in made if doc % 3})
    found = language_of(F.col("text"), docs, tokenizer("piece_bpe_32k.model"))
    got = docs.select("doc_id", "text", found.alias("found")).collect()
    lang = {row.doc_id: row.found.lang for row in got}
    assert all(lang[doc] == name for doc, _, name in made)
    for row in got:
        assert 0 <= row.found.score <= 1
        assert (row.found.lang == "und") == (not any(map(str.isalpha, row.text or "")))


def test_other_languages_and_random_letters_do_not_fit(spark):
    rng = random.Random(4)
    made = sentences(120)
    noise = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60))
    other = "każdego dnia rano wstaję bardzo wcześnie i idę do pracy przez stary park gdzie ptaki śpiewają " * 3
    labels = {doc: {"en": "word", "de": "d`e"}[lang] for doc, _, lang in made}      # names that columns may have
    docs = documents(spark, [row[:2] for row in made] + [(1, noise), (2, other), (3, "½ ² Ⅷ 34")], labels)
    got = {row.doc_id: row.found for row in docs.select("doc_id", language_of(
        F.col("text"), docs, tokenizer("piece_bpe_32k.model")).alias("found")).collect()}
    assert all(got[doc].lang == lang and abs(got[doc].fit) < 1 for doc, lang in labels.items())
    assert got[1].fit < -2 and got[2].fit < -2 and tuple(got[3]) == ("und", 0.0, None)


def test_no_labels_give_no_language(spark):
    docs = documents(spark)
    got = docs.select(language_of(F.col("text"), docs, tokenizer("piece_bpe_32k.model")).alias("x")).distinct().collect()
    assert [tuple(row.x) for row in got] == [("und", 0.0, None)]


def test_scores_of_texts(spark):
    texts = odd_texts() + [row[:2] for row in sentences(400)]
    learned = lambda doc: doc is not None and doc % 10 != 0
    got = score_texts(documents(spark, texts), F.coalesce(F.col("doc_id") % 10 != 0, F.lit(False)),
                      tokenizer("byte_bpe_50k.json")).collect()
    words = [(doc, re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None])
             for doc, text in texts]
    counts = Counter(word for doc, own in words if learned(doc) for word in own)
    total = counts.total()
    base = [(doc, len(own), sum(word in counts for word in own), total,
             round(sum(math.log10((counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1))) for word in own), 4))
            for doc, own in words]
    found = [(row.id, row.n_tokens, row.n_known, row.train_tokens, round(row.base_score, 4)) for row in got]
    assert sorted(found, key=str) == sorted(base, key=str)
    assert all(-math.inf < row.score < 0 for row in got)


def test_scoring_without_anything_to_learn_from(spark):
    got = score_texts(documents(spark), F.lit(False), tokenizer("byte_bpe_50k.json")).collect()
    assert len(got) == len(odd_texts())
    assert all(row.n_known == row.train_tokens == 0 and -math.inf < row.score < 0 for row in got)


def trained_on(spark, monkeypatch, folder, texts: list[str]) -> list[list[str]]:
    """The texts that each task gets to train on, over all rounds."""
    def note(batches, *_):
        own = [text for batch in batches for text in batch.column("text").to_pylist()]
        (folder / uuid.uuid4().hex).write_text(json.dumps(own))
        return iter(())

    monkeypatch.setattr(language_model, "_learn", note)
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    language_model.train_weights(docs, SimpleNamespace(shares=np.full(4, 0.25)))
    return [json.loads(file.read_text()) for file in folder.iterdir()]


def test_every_document_trains_the_weights_once(spark, monkeypatch, tmp_path):
    texts = [text for _, text, _ in sentences(300)]
    found = trained_on(spark, monkeypatch, tmp_path, texts)
    assert sorted(text for own in found for text in own) == sorted(texts)


def test_copies_of_a_text_spread_over_the_training_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(language_model, "DOCS_PER_TASK", 50)
    found = trained_on(spark, monkeypatch, tmp_path, ["the same text"] * 1200)
    assert sum(map(len, found)) == 1200 and max(map(len, found)) < 120


def test_a_task_trains_on_bounded_portions(monkeypatch):
    monkeypatch.setattr(language_model, "UNITS_AT_ONCE", 1000)
    none = np.zeros(0, np.int64)
    units = language_model.Units.of(tokenizer("byte_bpe_50k.json"), none, none, none.astype(float),
                                    np.ones(language_model.SUBWORDS), 0)
    batch = pa.RecordBatch.from_arrays([pa.array(["a b c"] * 2000)], names=["text"])
    portions = list(language_model._portions(iter([batch]), units))
    assert sum(map(len, portions)) == 2000 and len(portions) > 2


def test_words_spelled_together_equal_those_spelled_alone():
    path, rng = tokenizer("byte_bpe_50k.json"), random.Random(5)
    letters = ["a", "b", "é", "1", "!", "'s", "日", "\xa0", "\x85", "\x1c", "\u2003", "\u3000", "\u200b", "\0"]
    words = [b""] + ["".join(rng.choices(letters, k=rng.randint(1, 6))).encode() for _ in range(3000)]
    alone = language_model.load_encoder(path, language_model.SUBWORDS)([b" " + word for word in words])
    assert [ids.tolist() for ids in language_model._spell(path, words)] == [ids.tolist() for ids in alone]
    assert language_model._spell(path, []) == []


def test_words_are_counted_before_they_are_shuffled():
    batch = pa.RecordBatch.from_arrays([pa.array(["The cat the", None] * 3000)], names=["text"])
    found = pa.Table.from_batches(language_model._count(iter([batch]), tokenizer("byte_bpe_50k.json"))).to_pylist()
    assert sorted(row["n"] for row in found if row["word"] is not None) == [3000, 6000, 6000]


@pytest.mark.parametrize("classes", [1, 2, 5, 241])
def test_chances_of_all_classes_add_up_to_one(classes):
    model = attention.new_model(np.full(classes, 1 / classes))
    model["out"] += np.random.default_rng(1).standard_normal(model["out"].shape).astype(np.float32)
    scores = [attention.log_chances(model, *attention.to_blocks([np.array([0, 0, last])], classes))[1, 1]
              for last in range(classes)]
    assert np.exp(scores).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("blocks", [1, 2, 128, 129, 130, 1000])
def test_attention_trains_on_every_block(blocks):
    starts = attention.runs(blocks)
    seen = {block for start in starts.tolist() for block in range(start + 1, start + attention.BATCH_BLOCKS + 1)}
    assert seen >= set(range(1, blocks)) and starts.min() == 0


def test_a_training_step_does_not_weigh_every_class_at_every_position():
    text = np.random.default_rng(1).integers(0, 241, attention.BATCH_BLOCKS * attention.BLOCK + 1)
    inputs, nexts = attention.to_blocks([text], 241)
    tracemalloc.start()
    attention.gradients(attention.new_model(np.full(241, 1 / 241)), inputs, nexts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3.5 * 4 * len(text) * 241


def test_attention_learns_an_order_and_sees_no_future():
    text = np.tile([0, 1, 2, 3], 200)
    inputs, nexts = attention.to_blocks([text], 4)
    model = attention.train(attention.new_model(np.full(4, 0.25)), inputs, nexts, steps=150)
    scores = attention.log_chances(model, inputs, nexts)
    assert scores.sum() / (len(text) - 1) > -0.2
    changed = text.copy()
    changed[400:] = 3
    other = attention.log_chances(model, *attention.to_blocks([changed], 4))
    assert np.allclose(scores.ravel()[:attention.BLOCK + 399], other.ravel()[:attention.BLOCK + 399], atol=1e-5)


@pytest.mark.parametrize("name", ["embed", "query", "key", "value", "near", "in", "out", "out_bias"])
def test_attention_gradients_equal_differences(name):
    rng = np.random.default_rng(3)
    inputs, nexts = attention.to_blocks([rng.integers(0, 5, 40), rng.integers(0, 5, 7)], 5)
    model = {key: value.astype(np.float64) for key, value in attention.new_model(np.full(5, 0.2)).items()}

    def loss() -> float:
        return -attention.log_chances(model, inputs, nexts).sum(dtype=np.float64) / (nexts >= 0).sum()

    gradient = attention.gradients(model, inputs, nexts)[name].ravel()
    place, flat = int(np.abs(gradient).argmax()), model[name].reshape(-1)
    flat[place] += 1e-2
    above = loss()
    flat[place] -= 2e-2
    assert (above - loss()) / 2e-2 == pytest.approx(gradient[place], rel=0.05)

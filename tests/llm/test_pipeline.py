"""The pipeline from documents to sequences, on made-up documents."""

from __future__ import annotations

import corpus_pipeline
from reefline.llm.staging import new_folder
from tests.llm.samples import documents, odd_texts, random_words


def write(spark, texts, items, unlabelled=()) -> str:
    folder = new_folder(spark, "tables")
    documents(spark, texts, {doc: "xx" for doc, _ in texts if doc and doc not in unlabelled}).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should(spark):
    clean = [(100 + n, random_words(n, 400)) for n in range(12)]
    copy, leaked = (200, clean[0][1]), (201, f"{random_words(77, 200)} {random_words(78, 30)} {random_words(79, 200)}")
    folder = write(spark, odd_texts() + clean + [copy, leaked], [(1, random_words(78, 30))])
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, folder)
        assert docs.columns == columns
        left.append({row.doc_id for row in docs.select("doc_id").collect()})
    kept = {doc for doc, _ in clean}
    assert not left[0] & {None, 1, 2, 3, 4, 6, 7}
    assert left[1] >= kept | {200, 201}
    assert left[2] >= kept | {201} and 200 not in left[2]
    assert left[3] >= kept and 201 not in left[3]
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == left[3]


def test_language_stage_rejects_what_no_label_covers(spark):
    clean = [(100 + n, random_words(1 + n % 3, 200)) for n in range(40)]
    other = [(1, "Каждый день утром я иду на работу через старый парк " * 9), (2, "½ 12 %"), (3, None)]
    folder = write(spark, clean + other, [], unlabelled=(1, 2, 3, 100))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert {(row.doc_id, row.lang) for row in kept.collect()} == {(doc, "xx") for doc, _ in clean}


def test_no_documents(spark):
    assert corpus_pipeline.run(spark, write(spark, [], [])).count() == 0

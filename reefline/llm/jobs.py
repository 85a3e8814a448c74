"""The corpus operators applied to the tables of a folder, with the parameters for production.

Each function takes ``(spark, folder)``, where ``folder`` holds ``documents.parquet``
and the other corpus tables. Tokenizer files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.llm import (
    decontamination, language_id, language_model, lexical_search, near_duplicates, packing, quality_rules, token_counts,
    token_file)
from reefline.llm.staging import new_folder


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents as a token file and return its index."""
    path = new_folder(spark, "token-file")
    token_file.write_token_file(spark.read.parquet(f"{folder}/documents.parquet"), path,
                                tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_file.read_token_index(spark, path)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in sequences of 2,048 ids."""
    return packing.pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                                  tokenizer_path("byte_bpe_50k.json"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    found = near_duplicates.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "fingerprint", "component_id", "representative")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each part of a document that comes from a benchmark item."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    parts = decontamination.leaked_parts(F.col("text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.select("doc_id", parts.alias("leaks")).select("doc_id", F.inline("leaks"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality metrics of every document and whether it is kept."""
    found = quality_rules.quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.drop("carried").withColumnRenamed("id", "doc_id")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the others are held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = docs.where(~held_out)
    found = language_id.language_of(F.col("text"), known, tokenizer_path("piece_bpe_32k.model"))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", token_counts.token_count(
        F.col("text"), tokenizer_path("piece_bpe_32k.model")).alias("n_tokens"))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of them; the others are held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0, F.lit(False))
    found = language_model.score_texts(docs.withColumn("numbered", F.struct("doc_id", held_out.alias("held_out"))),
                                       ~held_out, tokenizer_path("byte_bpe_50k.json"), id_col="numbered")
    return found.select("id.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share the most telling terms with each benchmark item."""
    found = lexical_search.search(spark.read.parquet(f"{folder}/documents.parquet"),
                                  spark.read.parquet(f"{folder}/benchmark.parquet"), k=20)
    return found.withColumnRenamed("id", "doc_id")

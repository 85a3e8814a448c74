"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the stage before it kept, and all but the last
return them with their own columns. ``run`` writes the result of each stage to the shared
folder, so that a lost executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.llm.decontamination import leaked_parts
from reefline.llm.jobs import tokenizer_path
from reefline.llm.language_id import language_of
from reefline.llm.near_duplicates import near_duplicates
from reefline.llm.packing import pack_documents
from reefline.llm.quality_rules import quality_verdicts
from reefline.llm.staging import staged

LEAST_LANGUAGE_SCORE = 0.5
# Letters may be about seven times less likely than in the labelled documents of the language.
LEAST_LANGUAGE_FIT = -2.0


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their host."""
    return quality_verdicts(docs, carry=docs.columns).where("kept").select("carried.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the documents' labels name; those without a label get theirs.

    Texts that are null, have no letters or consist of random ones go, and so do those in other languages.
    """
    found = language_of(F.col("text"), docs, tokenizer_path("piece_bpe_32k.model"))
    judged = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"), found.alias("found"))
    kept = judged.where((F.col("found.score") >= LEAST_LANGUAGE_SCORE) & (F.col("found.fit") >= LEAST_LANGUAGE_FIT))
    return kept.select(*(F.coalesce("doc.lang", "found.lang").alias(name) if name == "lang" else F.col(f"doc.`{name}`")
                         for name in docs.columns))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates(docs, carry=docs.columns).where("representative").select("carried.*")


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    leaks = leaked_parts(F.col("text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(F.size(leaks) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document in training sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_copy),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

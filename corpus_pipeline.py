"""Prepare a training corpus: from raw documents to an ordered mix.

Every stage is a function of (spark, docs, folder of the tables).  Its
result is written as Parquet and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm import decontamination, language_id, mixing, secret_scan, simhash
from salesloom.session import materialize


def _columns_of(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, also those with a dot in their names."""
    return [F.col(f"`{c}`") for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach; a missing label is filled in."""
    model = language_id.fit_language_model(docs)
    found = docs.withColumn("_language", language_id.detected_language(model, F.col("text")))
    kept = found.where(~F.col("_language.rejected"))
    return kept.withColumn("lang", F.coalesce("lang", "_language.lang")).select(_columns_of(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote a benchmark item; items of under five words stand in too many texts to tell."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), least=5)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mark."""
    clean = secret_scan.redact(secret_scan.find_secrets(docs, secret_scan.train_ratio(docs)))
    return clean.withColumn("n_chars", F.char_length("text").cast("bigint")).select(_columns_of(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and order the documents so that each source meets its share of the training words."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

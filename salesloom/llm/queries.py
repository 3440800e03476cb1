"""Corpus reports: each function reads the tables in a folder and applies one operator to all of its rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm import (byte_pairs, collocations, decontamination, main_text, mixing, quality_rules,
                           repeated_passages, secret_scan, simhash, toxicity, url_reputation)
from salesloom.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(folds: int, fold: int) -> F.Column:
    """Whether a document's id falls into the fold that models do not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document belong to passages of benchmark items, and to which."""
    docs = _table(spark, folder, "documents")
    hits = decontamination.benchmark_overlap(docs, _table(spark, folder, "benchmark"))
    counted = docs.select(F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash")).alias("doc"),
                          F.size(decontamination.plain_words("text")).cast("bigint").alias("n_words"))
    ids = F.array_sort(F.transform(F.coalesce("items", F.array()), lambda i: i.cast("string")))
    return counted.join(hits, F.col("doc").eqNullSafe(F.col("key")), "left").select(
        F.col("doc.id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.size(ids).cast("bigint").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that also start earlier in the corpus."""
    left = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the reputation of its host.

    A page counts as bad for its host if the quality rules, which vote on the
    text of all pages, find it bad; a page without words counts neither way.
    """
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    measured = materialize(quality_rules.measure_texts(_table(spark, folder, "pages").select("page_id", "url", text.alias("text")))
                           .select("page_id", "url", "measures"), "page-measures")
    good = quality_rules.good_probability(F.col("measures"), quality_rules.learn_rules(measured))
    judged = measured.withColumn("bad", F.when(F.col("measures.n_words") > 0, (good < 0.5).cast("int")))
    return url_reputation.judge_urls(judged, rules, keep=["page_id"], bad_col="bad")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labelled three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity_model(toxicity.labelled_texts(docs, labels.where(~_in_fold(4, 2))))
    scored = docs.select("doc_id", toxicity.toxicity(model, "text").alias("found"))
    return scored.select("doc_id", _in_fold(4, 2).alias("held_out"), "found.score",
                         (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.passages")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, in training order by when it first comes."""
    plan = mixing.plan_mix(_table(spark, folder, "documents"), keep=["doc_id"])
    rows = plan.select("doc.doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken",
                       F.array_min(F.transform("mix.passes", lambda p: p["position"])).alias("first_position"))
    return mixing.in_training_order(rows, "first_position")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    text = main_text.main_text("html")
    found = _table(spark, folder, "pages").select("page_id", "url", text.alias("text"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether it is good enough to keep."""
    measured = materialize(quality_rules.measure_texts(_table(spark, folder, "documents").select("doc_id", "text"))
                           .select("doc_id", "measures"), "text-measures")
    good = quality_rules.good_probability(F.col("measures"), quality_rules.learn_rules(measured))
    m = F.col("measures")
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    return measured.select(
        "doc_id", *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), (~failed & (good >= 0.5)).alias("kept"), good.alias("good_probability"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets: those in known formats, and all."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train_ratio(docs))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    spans = F.col("secret_spans")
    kinds = [kind for kind, *_ in secret_scan.FORMATS]
    counts = [F.size(F.array_remove(F.transform(spans, lambda s: s["kind"] == F.lit(kind)), False)).cast("bigint")
              .alias(f"n_{kind}") for kind in kinds]
    known = F.filter(spans, lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(spans).alias("spans"))


def document_tokens(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """How many tokens each document has, with digests of their ids and of the text decoded from them.

    ``rank_file`` is the vocabulary, by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks = byte_pairs.read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = _table(spark, folder, "documents").select("doc_id", byte_pairs.encode("text", ranks).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(byte_pairs.decode("ids", ranks), 256).alias("decoded_sha256"))


def collocations_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations.mine_collocations(_table(spark, folder, "documents").select("text", "lang"))

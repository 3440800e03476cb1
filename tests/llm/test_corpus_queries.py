"""Pages, quality votes, host reputation and the pipeline's stages on awkward input."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesloom.llm import main_text, quality_rules, queries, toxicity

STORY = "It is the story of a man who was in the house and that of the dog which he had with him for years."


@pytest.mark.parametrize("page, text", [
    (f"<html><head><title>T</title><body><article><p>{STORY}</p></article>", STORY),
    (f"<body><a name=top><article><p>{STORY}</p><p>More of it.</p></article>", f"{STORY}\nMore of it."),
    (f"<article><p>{STORY}</p><p><a href=/x>the whole report</a></p></article>", f"{STORY}\nthe whole report"),
    (f"<article><p class=notice>we moved</p><p>{STORY} <span class=ad>buy <span>now</span> it</span>End.</p>"
     "<p class='top advert'>buy</p></article>", f"{STORY} End."),
    ("<nav>menu</nav><div>Only this.</div>", "Only this."),
])
def test_pages_keep_their_text(page, text):
    assert main_text.extract(page) == text


def _texts(spark, nulls: int):
    rng = random.Random(3)
    good = [" ".join(rng.choices(STORY.split(), k=90)) + f" {i}" for i in range(120)]
    junk = ["#### $$$ 1234 &&& |||| %%%% <> " * 20 + str(i) for i in range(12)]  # made up for the test
    return spark.createDataFrame([(i, t) for i, t in enumerate(good + junk)] + [(1000 + i, None) for i in range(nulls)],
                                 "doc_id long, text string")


def test_texts_without_words_change_no_verdict(spark):
    verdicts = []
    for nulls in (0, 40):
        measured = quality_rules.measure_texts(_texts(spark, nulls))
        good = quality_rules.good_probability(F.col("measures"), quality_rules.learn_rules(measured))
        verdicts.append({r[0]: r[1] >= 0.5 for r in measured.where("text is not null").select("doc_id", good).collect()})
    assert verdicts[0] == verdicts[1] and 0 < sum(verdicts[0].values()) < len(verdicts[0])


def test_a_host_with_bad_pages_is_blocked(spark, tmp_path):
    pages = _texts(spark, 3).select(
        F.col("doc_id").alias("page_id"), F.concat(F.lit("<p>"), "text", F.lit("</p>")).alias("html"),
        F.when(F.col("text").startswith("#"), "http://junk.example.org/a").otherwise(
            F.format_string("http://s%d.example.net/en/x", F.col("doc_id") % 9)).alias("url"))
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = {(r["host"], r["verdict"]) for r in queries.page_url_verdicts(spark, str(tmp_path)).where("rule is null").collect()}
    assert verdicts == {("junk.example.org", "block")}


def test_few_labels_are_taken_when_there_are_many(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    assert toxicity.labelled_texts(docs, labels).count() == 4000
    assert 400 < toxicity.labelled_texts(docs, labels, max_rows=500).count() < 600


def test_every_stage_takes_odd_rows_and_names(spark, tmp_path):
    rng = random.Random(9)
    spark.createDataFrame([("i1", "house"), ("i2", STORY)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, " ".join(rng.choices(STORY.split(), k=60)), "en", f"s{i % 2}", 1, 2) for i in range(40)]
    rows += [(50, None, None, None, None, None), (51, "", "en", None, 0, 0), (52, f"x {STORY}", "en", "s0", 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, `n.chars` long")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
        left = stage(spark, docs, str(tmp_path))
        assert left.count() >= 30, name
        assert name == "source mix" or left.columns == docs.columns, name
        assert name != "benchmark leaks" or {r["doc_id"] for r in left.collect()} == {*range(40), 50, 51}


def test_mixed_documents_come_in_training_order(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(STORY.split(), k=30)), f"s{i % 3}") for i in range(300)] + [(300, None, "s0")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    mixed = [(r["taken"], r["first_position"]) for r in queries.source_mix(spark, str(tmp_path)).collect()]
    times = [at for _, at in mixed if at is not None]
    assert len(mixed) == 301 and len(times) >= 200 and times == sorted(times)
    assert all(at is None and taken == 0 for taken, at in mixed[len(times):])

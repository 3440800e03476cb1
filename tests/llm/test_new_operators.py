"""Tokens, spelling variants and collocations against brute force, on rows with nulls, ties and odd characters."""

from __future__ import annotations

import os
import random
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from salesloom.llm import byte_pairs, collocations, queries, spelling

ODD = [None, "", " ", "a" * 3000, "é́ñ漢字😀 it's  two\r\n\t\n x", "<|endoftext|>", "\x00\x1c½²", "aaaabaaab " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    words = ["reading", "readings", "raeding", "Reading", "writing", "writting", "über", "the", "a", "new", "york", "city,", "hall."]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(80)]
    rows = [(i // 2, t, rng.choice(["en", "de", None]), 1) for i, t in enumerate(texts)]  # ids repeat
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, `n.chars` long")


def test_tokens_equal_the_reference_encoder(docs):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoder = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = docs.select("text", byte_pairs.encode("text", ranks).alias("ids"))
    for text, packed, back in ids.select("*", byte_pairs.decode("ids", ranks)).collect():
        assert [i for i, in struct.iter_unpack("<I", packed)] == encoder.encode_ordinary(text or "")
        assert bytes(back).decode() == (text or "")
    assert docs.limit(0).select(byte_pairs.encode("text", ranks)).collect() == []


def test_spelling_variants_equal_brute_force(spark, docs):
    assert docs.where("text is null").select(F.size(spelling.letter_runs("text"))).first()[0] == 0
    words = docs.select(F.explode(spelling.letter_runs("text")).alias("word"))
    extra = [("abcdefgh",)] * 200 + [("abcdefg",)] * 20 + [("abcdeg",)] * 9 + [("xabcdefg",)] * 2 + [("abcdefgé",)] * 2 + [(None,)] * 3
    words = words.unionByName(spark.createDataFrame(extra, "word string"))
    counts = Counter(r[0] for r in words.collect() if r[0] and len(r[0]) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    around = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in around.items() if vs}
    form = {w: b if counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form.get(word) else word

    want = {(w, form.get(w), root(w), n, len(around[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert {tuple(r) for r in spelling.group_spellings(words).collect()} == want
    assert ("xabcdefg", "abcdefg", "abcdefgh", 2, 1, 20) in want
    assert spelling.group_spellings(words.limit(0)).count() == 0


@pytest.mark.parametrize("least", [3, 12])
def test_collocations_equal_brute_force(docs, least):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs.select("text", "lang").collect():
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 6):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(n)]))
    want = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        held = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and a >= found[p[i:j]]}
        rows = []
        for p, a in phrases.items():
            score, cut = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            if p not in held:
                rows.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        want += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:50], 1)]
    assert {tuple(r) for r in collocations.mine_collocations(docs, top=50, min_count=least).collect()} == set(want)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_misra_gries_keeps_every_frequent_item():
    rng = np.random.default_rng(1)
    items = (rng.pareto(0.7, 200_000) * 10).clip(0, 5e6).astype(np.uint32)
    counts = Counter(items.tolist())
    summary = collocations.MisraGries(len(items) // 100 + 1)
    for part in np.split(items, 50):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
    kept = dict(zip(summary.items.tolist(), summary.counts.tolist()))
    assert len(kept) <= summary.capacity and summary.lost < 100
    assert all(n - summary.lost <= kept.get(item, 0) <= n for item, n in counts.items())


def test_phrase_summaries_come_in_small_rows():
    text = " ".join(f"w{i % 5000}" for i in range(9000)).encode()
    rows = pd.concat(collocations._summaries(2, 2)(iter([pd.DataFrame({"lang": ["en"], "text": [text]})])))
    items = rows[rows["kind"] == 1]
    assert items["items"].map(len).max() <= 4 * 512
    assert rows["mass"].sum() == sum(np.frombuffer(c, "<u4").sum() for c in items["counts"]) == 9000 + 8999


def test_a_task_counts_each_phrase_in_one_row():
    texts = pd.DataFrame({"lang": ["en"], "text": [b"new york"]})  # each a batch of its own
    everything = np.full(1 << collocations.FILTER_BITS - 6, 2 ** 64 - 1, np.uint64)
    rows = pd.concat(collocations._exact_counts(everything, 2)(iter([texts] * 5)))
    assert sorted(rows.itertuples(index=False, name=None)) == [("en", "", 10), ("en", "new", 5), ("en", "new york", 5), ("en", "york", 5)]


def test_phrase_counts_do_not_multiply_with_the_files(spark):
    cores = spark.sparkContext.defaultParallelism
    texts = spark.range(40 * cores).repartition(8 * cores).select(F.lit("en").alias("lang"), F.lit(b"new york").alias("text"))
    everything = np.full(1 << collocations.FILTER_BITS - 6, 2 ** 64 - 1, np.uint64)
    rows = collocations._counts_by_task(texts, everything, 2).collect()
    assert len(rows) <= 4 * cores
    assert sum(r["n"] for r in rows if r["phrase"] == "new york") == 40 * cores


def test_frequent_phrases_stay_when_a_task_is_full(monkeypatch):
    monkeypatch.setattr(collocations, "_PHRASES_AT_ONCE", 8)
    texts = [pd.DataFrame({"lang": ["en"], "text": [f"york. york. rare{i}".encode()]}) for i in range(50)]
    everything = np.full(1 << collocations.FILTER_BITS - 6, 2 ** 64 - 1, np.uint64)
    rows = pd.concat(collocations._exact_counts(everything, 1)(iter(texts)))
    assert rows[rows["phrase"] == "york"]["n"].tolist() == [100]
    assert rows["phrase"].str.startswith("rare").sum() == 50 and rows[rows["phrase"] == ""]["n"].sum() == 150


def test_token_and_phrase_queries(docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark = docs.sparkSession
    rows = queries.document_tokens(spark, str(tmp_path)).collect()
    assert len(rows) == docs.count() and {len(r["ids_sha256"]) for r in rows} == {64}
    decoded = docs.select(F.sha2(F.coalesce("text", F.lit("")), 256).alias("d"))
    assert Counter(r["decoded_sha256"] for r in rows) == Counter(r["d"] for r in decoded.collect())
    assert queries.collocations_by_language(spark, str(tmp_path)).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]

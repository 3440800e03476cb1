"""Find toxic passages by maximum-scoring segments.

Each word scores its log-odds of standing in a toxic rather than a clean
text.  The estimates are smoothed by a Dirichlet prior: a word's prior comes
from the words that share its first letters, theirs from all words.  One
linear scan finds every segment of a text whose total no shorter or longer
neighbour beats.  How high the best segment of a clean text of the same length
would reach follows an extreme-value law, fitted to the training texts; what
lies beyond it is mapped to a probability.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5)  # letters that related words share
PRIOR_WORDS = 5.0  # occurrences that a prior counts for
EDGE = 50  # words added to each length, since short texts leave little room for a segment
SIGNIFICANT = 3.0  # evidence from which a single segment is reported as a toxic passage
DRIFT = 0.5  # taken from each word's score, so that clean text loses
RESULT = "score double, evidence double, passages array<struct<start:int,end:int,score:double>>"


@dataclass
class ToxicityModel:
    scores: dict[str, float] = field(default_factory=dict)  # of words, and of word beginnings marked by "~"
    rate: float = 1.0  # the extreme-value law of clean texts: P(best >= s) = 1 - exp(-scale * n * exp(-rate * s))
    scale: float = 1.0
    steps: np.ndarray = field(default_factory=lambda: np.array([0.0]))  # evidence from which a probability holds
    probabilities: np.ndarray = field(default_factory=lambda: np.array([0.0]))


def _units(word: str) -> list[str]:
    """A word's beginnings and the word, from general to special."""
    return [f"~{word[:n]}" for n in STEMS if len(word) >= n] + [word]


def _count_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        units: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = _WORD.findall(text.lower())
            counts[int(toxic)].update(words)
            if toxic:
                for unit in {u for word in set(words) for u in _units(word)}:
                    units[unit][2] += 1
        for label, words in counts.items():
            for word, n in words.items():
                for unit in _units(word):
                    units[unit][label] += n
        yield pd.DataFrame([(u, *n) for u, n in units.items()], columns=["unit", "clean", "toxic", "texts"])


def _word_score(model: ToxicityModel, word: str) -> float:
    for unit in reversed(_units(word)):
        score = model.scores.get(unit)
        if score is not None:
            return score
    return -DRIFT


def best_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a sequence, in linear time.

    Each has a positive total that no part of it exceeds, and none can be
    extended to another maximal one (Ruzzo and Tompa, 1999).
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    gains = np.flatnonzero(scores > 0)
    # start, end, sum before it, sum at its end, and the last segment before it that begins at a lower sum
    found: list[tuple[int, int, float, float, int]] = []
    for start, low, high in zip(gains.tolist(), sums[gains].tolist(), sums[gains + 1].tolist()):
        end, k = start + 1, len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= high:
                break
            start, low = found[k][0], found[k][2]
            earlier = found[k][4]
            del found[k:]
            k = earlier
        found.append((start, end, low, high, k))
    return [(s, e, high - low) for s, e, low, high, _ in found]


def _evidence(model: ToxicityModel, scores: list[float], n_words: int) -> float:
    """How unlikely the best segments of a clean text reach these scores (Karlin and Altschul, 1993).

    The negative logarithm of the probability that the best r segments of a
    clean text sum up as high, for the r with the strongest case.
    """
    offset = math.log(model.scale * (n_words + EDGE))
    best, total = -math.inf if scores else -offset, 0.0
    for r, score in enumerate(sorted(scores, reverse=True), 1):
        total += model.rate * score - offset
        best = max(best, total - (r - 1) * math.log(max(total, 1.0)) + math.lgamma(r + 1) + math.lgamma(r))
        if model.rate * score < offset:
            break
    return best


def _score_texts(model: ToxicityModel, texts: pd.Series) -> pd.DataFrame:
    known: dict[str, float] = {}
    rows = []
    for text in texts:
        words = _WORD.findall((text or "").lower())
        for word in words:
            if word not in known:
                known[word] = _word_score(model, word)
        scores = np.fromiter(map(known.__getitem__, words), float, len(words))
        scores[1:][[a == b for a, b in zip(words, words[1:])]] = -DRIFT  # a repeated word tells nothing new
        segments = best_segments(scores)
        evidence = _evidence(model, [x for _, _, x in segments], len(words))
        at = int(np.searchsorted(model.steps, evidence, "right")) - 1
        least = math.log(model.scale * (len(words) + EDGE)) + SIGNIFICANT
        passages = [{"start": s, "end": e, "score": x} for s, e, x in segments if model.rate * x > least]
        rows.append((float(model.probabilities[max(at, 0)]), evidence, passages))
    return pd.DataFrame(rows, columns=["score", "evidence", "passages"])


def toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """Struct of score (probability, 0 to 1), evidence and passages (word positions, end exclusive).

    A null or empty text has no passage and the probability of the least evidence.
    """
    @F.pandas_udf(RESULT)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield _score_texts(model, texts)

    return score.asNondeterministic()(text)


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """(text, toxic) of the documents that ``labels`` (doc_id, toxic) names.

    Of more than ``max_rows`` labels about as many are taken, chosen by their
    checksums.  They are then small enough to send to every task, so that no
    text is shuffled.
    """
    named = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    share = max_rows / max(named.count(), 1)
    if share < 1:
        named = named.where(F.crc32(F.concat(F.lit("label"), F.col("doc_id").cast("string"))) < int(share * 2 ** 32))
    return docs.join(F.broadcast(named), "doc_id").select("text", "toxic")


def fit_toxicity_model(labelled: DataFrame) -> ToxicityModel:
    """Learn from all rows of ``labelled`` (text, toxic 0 or 1); rows with a null in either are passed over.

    Kept are words whose beginning is more frequent in toxic texts, and words
    and beginnings that are so themselves, in several texts and by more than
    chance brings about among so many.
    """
    rows = labelled.select("text", "toxic").where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1))
    units = materialize(rows.mapInPandas(_count_units, "unit string, clean long, toxic long, texts long").groupBy("unit").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")), "word-counts")
    whole = units.where(~F.startswith("unit", F.lit("~"))).agg(F.sum("clean"), F.sum("toxic"), F.count(F.lit(1))).first()
    model = ToxicityModel()
    if not whole[0] or not whole[1]:
        return model
    base = whole[1] / whole[0]
    stem = F.when(F.startswith("unit", F.lit("~")), F.substring("unit", 1, STEMS[0] + 1)).otherwise(
        F.concat(F.lit("~"), F.substring("unit", 1, STEMS[0])))
    short = F.char_length("unit") < STEMS[0]
    frequent = (F.col("toxic") >= 3) & (F.col("toxic") > 3 * base * F.col("clean"))
    suspect = units.where(frequent & (F.char_length("unit") <= STEMS[0] + 1)).select(F.col("unit").alias("stem")).distinct()
    # Chernoff's bound: the probability of so many among toxic words is at most exp(-surprise).
    n, share = F.col("clean") + F.col("toxic"), base / (1 + base)
    surprise = F.col("toxic") * F.log(F.col("toxic") / (n * share)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share)))).otherwise(0)
    own = units.where(frequent & (F.col("texts") >= 3) & (surprise > math.log(whole[2])))
    kept = units.withColumn("stem", F.when(short, F.col("unit")).otherwise(stem)).join(suspect, "stem", "left_semi")
    counts = {r["unit"]: (r["clean"], r["toxic"]) for r in
              kept.select("unit", "clean", "toxic").union(own.select("unit", "clean", "toxic")).distinct().collect()}
    for unit in sorted(counts, key=lambda u: (not u.startswith("~"), len(u))):  # a prior before what it serves
        clean, toxic = counts[unit]
        above = [u for u in _units(unit.lstrip("~"))[:-1] if u != unit and u in counts and len(u) < len(unit) + 1]
        prior = math.exp(model.scores[above[-1]] + DRIFT) if above else 1.0
        share = prior * base / (1 + prior * base)
        odds = (toxic + PRIOR_WORDS * share) / (clean + PRIOR_WORDS * (1 - share))
        model.scores[unit] = math.log(odds / base) - DRIFT
    _calibrate(model, rows)
    return model


def _calibrate(model: ToxicityModel, rows: DataFrame) -> None:
    """Fit the extreme-value law to clean texts, then the share of toxic texts by evidence."""
    @F.pandas_udf("double")
    def highest(texts: pd.Series) -> pd.Series:
        """exp(-rate * best segment) * length, which in clean texts has the mean 1 / scale."""
        out = []
        for text in texts:
            words = _WORD.findall(text.lower())
            top = max((x for _, _, x in best_segments(np.array([_word_score(model, w) for w in words]))), default=0.0)
            out.append((len(words) + EDGE) * math.exp(-model.rate * top))
        return pd.Series(out, dtype=float)

    mean = rows.where("toxic = 0").agg(F.avg(highest("text"))).first()[0]
    model.scale = 1 / mean if mean else 1.0
    scored = rows.select("toxic", toxicity(model, "text").alias("t")).select("toxic", F.col("t.evidence").alias("evidence"))
    bins = scored.groupBy(F.floor(2 * F.col("evidence")).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).orderBy("bin").collect()
    pools: list[list[float]] = []  # first evidence, texts, toxic texts; pooled until the shares rise
    for r in bins:
        pools.append([r["bin"] / 2, r["n"], r["toxic"]])
        while len(pools) > 1 and pools[-2][2] / pools[-2][1] >= pools[-1][2] / pools[-1][1]:
            last = pools.pop()
            pools[-1][1] += last[1]
            pools[-1][2] += last[2]
    if pools:
        model.steps = np.array([p[0] for p in pools])
        model.probabilities = np.array([(p[2] + 0.01) / (p[1] + 0.1) for p in pools])

"""Text quality by weak supervision.

Simple rules vote that a text is good, bad, or abstain.  How reliable each
rule is follows from how the rules agree over all documents, by expectation
maximisation on the counts of vote patterns; no labels are needed.  A text is
kept if its probability of being good, given all votes, is high enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.words import split_words
from salesloom.operators.barrier import evaluate_once

SYMBOLS = "#*$%&|<>"


def _rules(m: Column) -> list[tuple[Column, float, float]]:
    """(value, votes good up to, votes bad from) of each rule; between the two it abstains."""
    words, letters = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_letters"], F.lit(1))
    return [
        (m["n_symbols"] / words, 0.05, 0.2),
        (m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)), 0.1, 0.6),
        (m["n_repeat_words"] / words, 0.2, 0.5),
        (F.abs(m["word_chars"] / words - 6), 2.0, 4.0),
        (1 - m["n_letters"] / F.greatest(m["word_chars"], F.lit(1)), 0.15, 0.3),
        (m["n_upper"] / letters, 0.2, 0.5),
        (1 - m["n_distinct"] / words, 0.75, 0.9),
    ]


N_RULES = 7


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the struct ``measures`` of each text, which replaces a column of that name.

    Repeated words are those inside windows of three words that occur at
    least twice; repeated lines equal an earlier line and hold a word.  All
    measures of a null or empty text are 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = evaluate_once(docs.withColumn("measures", split_words(text)), ["measures"])
    words = F.col("measures")
    windows = F.slice(F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))),
        F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    letters = F.regexp_replace(text, r"\P{L}+", "")
    first = F.struct(
        F.size(words).cast("bigint").alias("n_words"), F.size(F.array_distinct(words)).alias("n_distinct"),
        F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        F.size(lines).cast("bigint").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        F.char_length(letters).alias("n_letters"),
        F.char_length(F.regexp_replace(letters, r"\P{Lu}+", "")).alias("n_upper"),
        F.sort_array(windows).alias("windows"))
    docs = evaluate_once(docs.withColumn("measures", first), ["measures"])
    windows = F.col("measures.windows")

    def again(window: Column, i: Column) -> Column:
        """Whether the window before or after, in the order of their hashes, has the same words."""
        before = (i > 0) & (F.get(windows, F.greatest(i - 1, F.lit(0)))["h"] == window["h"])
        return before | F.coalesce(F.get(windows, i + 1)["h"] == window["h"], F.lit(False))

    repeated = F.transform(F.filter(windows, again), lambda w: w["i"])
    covered = F.aggregate(
        F.sort_array(repeated), F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda a, i: F.struct((i + 3).alias("end"), (a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n")), lambda a: a["n"])
    return evaluate_once(docs.withColumn("measures", F.col("measures").withField("n_repeat_words", covered)
                                         .dropFields("windows")), ["measures"])


def votes(measures: Column) -> Column:
    """Array of the votes of all rules: 1 good, -1 bad, 0 abstains, as all do on a text without words."""
    empty = measures["n_words"] == 0
    return F.array(*[F.when(empty, 0).when(value <= good, 1).when(value >= bad, -1).otherwise(0)
                     for value, good, bad in _rules(measures)])


def rule_weights(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 200,
                 prior_good: float = 0.8) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of a good text before any vote, and what each vote of each rule adds.

    ``patterns`` are distinct votes with their number of texts.  Rules count
    as independent given the text's quality.  The first guess is that most
    rules are right; an abstention tells as much as it is found to tell.
    """
    def majority(votes: tuple[int, ...]) -> float:
        return 0.95 if sum(votes) > 0 and -1 not in votes else 0.05 if votes.count(-1) > 1 else 0.5

    good = [majority(v) for v, _ in patterns]
    total = sum(n for _, n in patterns)
    for _ in range(rounds):
        weight = (sum(g * n for g, (_, n) in zip(good, patterns)) + prior_good) / (total + 1)
        odds = []
        for k in range(N_RULES):
            share = {}
            for vote in (-1, 0, 1):
                hits = [(g * n, (1 - g) * n) for g, (v, n) in zip(good, patterns) if v[k] == vote]
                share[vote] = (1 + sum(h[0] for h in hits), 1 + sum(h[1] for h in hits))
            sums = [sum(s[i] for s in share.values()) for i in (0, 1)]
            odds.append({v: math.log(a / sums[0]) - math.log(b / sums[1]) for v, (a, b) in share.items()})
        base = math.log(weight / (1 - weight))
        sums = [base + sum(odds[k][vote] for k, vote in enumerate(v)) for v, _ in patterns]
        new = [(1 + math.tanh(s / 2)) / 2 for s in sums]
        moved = max((abs(a - b) for a, b in zip(good, new)), default=0.0)
        good = new
        if moved < 1e-6:
            break
    return (base, odds) if patterns else (0.0, [{-1: 0.0, 0: 0.0, 1: 0.0}] * N_RULES)


def learn_rules(measured: DataFrame) -> tuple[float, list[dict[int, float]]]:
    """Weights from the votes on all rows of ``measured`` (a column ``measures``) with words; see ``rule_weights``."""
    # At most three votes to the power of the number of rules.
    patterns = measured.where(F.col("measures.n_words") > 0).groupBy(votes(F.col("measures")).alias("votes")).count().collect()
    return rule_weights([(tuple(r["votes"]), r["count"]) for r in patterns])


def good_probability(measures: Column, weights: tuple[float, list[dict[int, float]]]) -> Column:
    """Probability that a text is good, given the votes on its measures."""
    base, odds = weights
    cast = votes(measures)
    total = F.lit(base)
    for k, added in enumerate(odds):
        vote = cast[k]
        total = total + F.when(vote == 1, added[1]).when(vote == -1, added[-1]).otherwise(added[0])
    return 1 / (1 + F.exp(-total))

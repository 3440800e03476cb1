"""Group words with their spelling variants by PartEnum signatures.

A word is the set of its letters, the first, second, ... occurrence of a
letter being different elements.  One inserted, deleted or replaced letter
changes at most two elements.  The elements are dealt into four parts;
whichever two parts hold the changes, the other two are equal.  A word
therefore gives one signature for each choice of two parts, and near words
share at least one of them.  One half of the two words is equal as well, so
signatures are only compared between words with the same half.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.words import lower_ascii
from salesloom.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LETTERS = r"[A-Za-zÀ-ÿ]+"

_PARTS, _BITS = 4, 16
# The parts that two near words have in common, as masks over the parts' hashes.
_SHARED = [sum(((1 << _BITS) - 1) << _BITS * part for part in pair) for pair in combinations(range(_PARTS), _PARTS - 2)]


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def letter_runs(text: Column | str) -> Column:
    """Array of the runs of Latin letters in ``text``, A-Z in lower case; a null text has none."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTERS), F.lit(0))
    # Most runs are ASCII, where lower() is faster and means the same.
    return F.transform(found, lambda run: F.when(F.octet_length(run) == F.char_length(run), F.lower(run)).otherwise(
        lower_ascii(run)))


def _part_hashes(word: str, element: dict[tuple[str, int], int]) -> int:
    packed = 0
    for letter in Counter(word).items():
        if letter not in element:
            total = 0
            for nth in range(letter[1]):
                digest = xxhash.xxh3_64_intdigest(f"{letter[0]}{nth}".encode())
                total ^= (digest >> 8 & (1 << _BITS) - 1) << _BITS * (digest % _PARTS)
            element[letter] = total
        packed ^= element[letter]
    return _signed(packed)


def letter_parts(word: Column | str) -> Column:
    """The hashes of the four parts of a word's letters, side by side in one number."""
    @F.pandas_udf("bigint")
    def parts(words: Iterator[pd.Series]) -> Iterator[pd.Series]:
        element: dict[tuple[str, int], int] = {}
        for batch in words:
            yield pd.Series([_part_hashes(w, element) for w in batch], dtype="int64")

    return parts(word)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced letter.

    Each pair comes once from either side.  ``words`` must be distinct.
    """
    size = F.char_length("word")
    # The half that a word shares with an equally long or longer word, and with one that is a letter shorter.
    halves = F.array_distinct(F.array(F.floor(size / 2), F.floor((size - 1) / 2)))
    sides = F.explode(F.flatten(F.transform(halves, lambda h: F.array(
        F.struct(h.cast("int").alias("half"), F.lit(True).alias("head")),
        F.struct(h.cast("int").alias("half"), F.lit(False).alias("head"))))))
    sided = words.select("word", "n", letter_parts("word").alias("parts")).select("*", sides.alias("side")).select(
        "word", "n", "parts", "side.*")
    choice = F.posexplode(F.array(*[F.lit(_signed(m)) for m in _SHARED])).alias("choice", "mask")
    same = F.when(F.col("head"), F.expr("left(word, half)")).otherwise(F.expr("right(word, half)"))
    signed = sided.select("*", choice).select(
        F.xxhash64(F.col("parts").bitwiseAND(F.col("mask")), "choice", "half", "head", same).alias("signature"),
        "word", "n", "parts", "half", "head", "choice")
    a, b = signed.alias("a"), signed.alias("b")

    # A pair can share several signatures; only the first of them counts.
    changed = F.col("a.parts").bitwiseXOR(F.col("b.parts"))
    first = F.lit(len(_SHARED))
    for k in reversed(range(len(_SHARED))):
        first = F.when(changed.bitwiseAND(F.lit(_signed(_SHARED[k]))) == 0, F.lit(k)).otherwise(first)
    shorter = F.least(F.char_length("a.word"), F.char_length("b.word"))
    same_head = F.expr("left(a.word, a.half) = left(b.word, b.half)")
    pairs = a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.word") < F.col("b.word"))
                   & (F.col("a.choice") == first) & (F.col("a.half") == F.floor(shorter / 2))
                   & (F.col("a.head") == same_head)
                   & (F.levenshtein("a.word", "b.word", 1) == 1))

    def row(word: str, near: str) -> Column:
        return F.struct(F.col(f"{word}.word").alias("word"), F.col(f"{word}.n").alias("n"),
                        F.col(f"{near}.word").alias("near"), F.col(f"{near}.n").alias("near_n"))

    return pairs.select(F.inline(F.array(row("a", "b"), row("b", "a"))))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the end of the chain of forms.  Each round doubles the steps taken."""
    current = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = current.select(F.col("word").alias("at"), F.col("root").alias("next"))
        joined = current.join(onward, F.col("root") == F.col("at"), "left")
        stepped = materialize(joined.select("word", F.coalesce("next", "root").alias("root"),
                                            F.col("next").isNotNull().alias("moved")), "word-roots")
        current = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return current


def group_spellings(words: DataFrame, word_col: str = "word", min_length: int = 7, min_count: int = 2,
                    ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the words of ``words``, one row per occurrence.

    Only words of at least ``min_length`` characters that occur ``min_count``
    times count; nulls do not.  Two words are near if one inserted, deleted or
    replaced letter makes one the other.  A word's form is its most frequent
    near word (of equals the smallest), if that is at least ``ratio`` times as
    frequent; otherwise null.  ``root`` is where following the forms ends, the
    word itself if it has none.
    """
    word = F.col(f"`{word_col}`")
    counted = words.select(word.alias("word")).where(F.char_length("word") >= min_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    counted = materialize(counted, "word-counts")
    alone = counted.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("bigint").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    grouped = near_words(counted).unionByName(alone).groupBy("word").agg(
        F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
    has_form = -F.col("best.less") >= ratio * F.col("n")
    formed = materialize(grouped.select("word", "n", "n_near", F.when(has_form, F.col("best.near")).alias("form"),
                                        F.when(has_form, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

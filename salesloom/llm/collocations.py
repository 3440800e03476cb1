"""Phrases whose words stand together more often than their parts would by chance.

Frequent phrases are found in two passes.  The first hashes all phrases into
partitions and keeps a Misra-Gries summary of each: with more counters than
the partition's mass divided by the wanted count, every phrase that frequent
survives, together with some others.  The second pass counts the survivors
exactly.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Survivors are marked in a filter of 2 ** FILTER_BITS bits, whatever their number.  A full filter lets more rare
# phrases through to the exact count, and changes no result.
FILTER_BITS = 28
_WORDS_AT_ONCE = 1 << 20
# Spark hands rows to Python by number, not by size, so small rows bound what a task holds at once.
_ITEMS_A_ROW = 512
_PHRASES_AT_ONCE = 1 << 19
_PHRASES_A_FRAME = 1 << 14
_BREAKS = b".,;:!?\n\v\f\r"
# A-Z become lower case, and every character that ends a piece of text becomes a full stop.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _BREAKS, b"abcdefghijklmnopqrstuvwxyz" + b"." * len(_BREAKS))


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Words:
    """The words of some texts in a row: ``at`` numbers each one, with 0 between pieces, and ``lang`` its language."""

    def __init__(self, numbers: _Numbers, texts: list[np.ndarray], langs: list[str]):
        self.words, self.langs = list(numbers), sorted(set(langs))
        self.at = np.concatenate(texts)
        self.lang = np.repeat(np.searchsorted(self.langs, langs), [len(text) for text in texts])

    def hashes(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length of phrases, the places where they start and their hashes."""
        word = np.array([xxhash.xxh3_64_intdigest(w) for w in self.words], np.uint64)[self.at]
        word ^= np.array([xxhash.xxh3_64_intdigest(lang) for lang in self.langs], np.uint64)[self.lang]
        start = np.flatnonzero(self.at)
        found = _mix(word[start])
        for n in range(1, longest + 1):
            yield start, found
            goes_on = self.at[start + n] > 0  # the last word is followed by a break
            start, found = start[goes_on], found[goes_on]
            found = _mix(found + word[start + n])


def _read(batches: Iterator[pd.DataFrame], at_once: int = _WORDS_AT_ONCE) -> Iterator[_Words]:
    for batch in batches:
        numbers, texts, langs, size = _Numbers({b".": 0}), [], [], 0
        for lang, text in zip(batch["lang"], batch["text"]):
            words = (text + b".").translate(_PLAIN).replace(b".", b" . ").split()
            texts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            langs.append(lang)
            size += len(words)
            if size >= at_once:
                yield _Words(numbers, texts, langs)
                numbers, texts, langs, size = _Numbers({b".": 0}), [], [], 0
        if texts:
            yield _Words(numbers, texts, langs)


def _pack(numbers: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as differences, equal bytes of all of them side by side, which compresses well."""
    return np.diff(numbers, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.uint32)


def _summaries(partitions: int, longest: int):
    """Counts of the hashed phrases per partition, after a row that only has their mass."""
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in _read(batches):
            for _, found in words.hashes(longest):
                part = (found >> np.uint64(32)) % np.uint64(partitions)
                items, counts = np.unique(part << np.uint64(32) | found & np.uint64(0xFFFFFFFF), return_counts=True)
                parts, items = items >> np.uint64(32), items.astype(np.uint32)
                part, start = np.unique(parts, return_index=True)
                cuts = np.union1d(start, np.arange(0, len(items), _ITEMS_A_ROW))
                masses = np.add.reduceat(counts, start) if len(start) else []
                rows = zip(parts[cuts].tolist(), np.split(items, cuts[1:]), np.split(counts.astype("<u4"), cuts[1:]))
                yield pd.DataFrame([(int(p), 0, int(mass), None, None) for p, mass in zip(part, masses)]
                                   + [(p, 1, 0, _pack(i), c.tobytes()) for p, i, c in rows],
                                   columns=["part", "kind", "mass", "items", "counts"])
    return summarise


class MisraGries:
    """Counters for the most frequent items: any item with more than ``mass / capacity`` of the mass keeps one."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.items, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self._pending: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, items: np.ndarray, counts: np.ndarray) -> None:
        self._pending.append((items, counts))
        self._size += len(items)
        if self._size > max(self.capacity, 1 << 20):
            self.merge()

    def merge(self) -> None:
        items = np.concatenate([self.items, *[i for i, _ in self._pending]])
        counts = np.concatenate([self.counts, *[c for _, c in self._pending]]).astype(np.int64)
        order = np.argsort(items, kind="stable")
        self.items, start = np.unique(items[order], return_index=True)
        self.counts = np.add.reduceat(counts[order], start) if len(start) else counts
        if len(self.items) > self.capacity:
            least = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            self.lost += least
            kept = self.counts > least
            self.items, self.counts = self.items[kept], self.counts[kept] - least
        self._pending, self._size = [], 0


def _survivors(min_count: int):
    """Filter slots of the items that may occur ``min_count`` times, from sorted rows of :func:`_summaries`."""
    def slots(summary: MisraGries) -> pd.DataFrame:
        summary.merge()
        kept = summary.items[summary.counts + summary.lost >= min_count]
        return pd.DataFrame({"slot": np.unique(kept & np.uint32((1 << FILTER_BITS) - 1)).astype(np.int64)})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, mass, summary = None, 0, None
        for batch in batches:
            for part, kind, size, items, counts in batch.itertuples(index=False):
                if part != current:
                    if summary:
                        yield slots(summary)
                    current, mass, summary = part, 0, None
                if kind == 0:
                    mass += size
                    continue
                summary = summary or MisraGries(mass // min_count + 1)
                summary.add(_unpack(items), np.frombuffer(counts, "<u4"))
        if summary:
            yield slots(summary)
    return merge


def _counted(sums: Iterable[tuple[tuple[str, str], int]]) -> Iterator[pd.DataFrame]:
    for some in batched(sums, _PHRASES_A_FRAME):
        yield pd.DataFrame([(*phrase, n) for phrase, n in some], columns=["lang", "phrase", "n"])


def _exact_counts(marked: np.ndarray, longest: int):
    """Counts of all phrases that the filter lets through, and of all words as the phrase without words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = Counter()  # a phrase that many of a task's texts have leaves it in one row
        for words in _read(batches, _WORDS_AT_ONCE // 4):  # beside the sums there is less room
            langs = np.array(words.langs, object)
            per_lang = np.bincount(words.lang[words.at > 0], minlength=len(langs))
            sums.update({(lang, ""): n for lang, n in zip(words.langs, per_lang.tolist())})
            known = np.full(len(words.at) + 1, -1, np.int64)  # the number of the phrase that starts at a place
            for n, (start, found) in enumerate(words.hashes(longest), 1):
                slot = found & np.uint64((1 << FILTER_BITS) - 1)
                passes = marked[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1) == 1
                if n > 1:
                    passes &= (known[start] >= 0) & (known[start + 1] >= 0)  # both parts are frequent as well
                start = start[passes]
                key = (words.lang if n == 1 else known)[start] << 32 | words.at[start + n - 1]
                _, first, number, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
                known[:] = -1
                known[start] = number
                first = start[first]
                for some in range(0, len(first), _PHRASES_A_FRAME):
                    at = first[some:some + _PHRASES_A_FRAME]
                    phrases = words.at[at[:, None] + np.arange(n)].tolist()
                    for lang, phrase, times in zip(langs[words.lang[at]], phrases, counts[some:some + _PHRASES_A_FRAME].tolist()):
                        sums[lang, b" ".join([words.words[w] for w in phrase]).decode()] += times
                if len(sums) >= _PHRASES_AT_ONCE:  # the rarest leave, since frequent ones would soon be back
                    ranked = sums.most_common()
                    yield from _counted(ranked[_PHRASES_AT_ONCE // 2:])
                    sums = Counter(dict(ranked[:_PHRASES_AT_ONCE // 2]))
        yield from _counted(sums.items())
    return count


def _counts_by_task(texts: DataFrame, marked: np.ndarray, longest: int) -> DataFrame:
    """The exact counts of each task, still to be added up.

    A task returns nearly every frequent phrase.  One task for each core reads
    the texts, so that these rows do not multiply with the number of files.
    """
    together = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    return together.mapInPandas(_exact_counts(marked, longest), "lang string, phrase string, n long")


def frequent_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5, text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """(lang, phrase, n) for every phrase of up to ``longest`` words that occurs ``min_count`` times in a language.

    Phrases are counted wherever they stand, overlaps included, but not across
    punctuation or line ends.  The empty phrase has the number of all words.
    A null text is empty, a null language ``und``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"))
    # The number of partitions follows the cluster's setting for the size of the data; it bounds each summary.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    summaries = texts.mapInPandas(_summaries(partitions, longest), "part int, kind int, mass long, items binary, counts binary")
    merged = summaries.repartitionById(partitions, "part").sortWithinPartitions("part", "kind")
    filled = merged.mapInPandas(_survivors(min_count), "slot long").groupBy((F.col("slot") / 64).cast("int").alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("slot") % 64).cast("int"))).alias("bits")).toArrow()
    marked = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    marked[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return _counts_by_task(texts, marked, longest).groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def mine_collocations(docs: DataFrame, top: int = 2000, min_count: int = 100, longest: int = 5,
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs ``a`` times is cut after any of its words into parts
    that occur ``l`` and ``r`` times; among ``n`` words the cut scores
    ``1000 a n / (l r)``, rounded down.  The lowest score counts, then the
    shortest first part.  A phrase that only ever occurs within one longer
    phrase is left out.
    """
    counts = materialize(frequent_phrases(docs, min_count, longest, text_col, lang_col), "phrases")
    phrases = counts.where("phrase != ''").select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1).select(
        "*", cut).select("lang", "phrase", "a", "k", F.size("words").alias("size"),
                         F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("head"),
                         F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("tail"))
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    totals = counts.where("phrase = ''").select("lang", "n")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    parts = materialize(cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang").select(
        "*", F.call_function("div", exact["a"] * exact["n"] * 1000, exact["l"] * exact["r"]).alias("score")), "phrase-cuts")
    # If a longer phrase holds every occurrence, so does the one that is longer by one word.
    held = parts.where("k = 1 AND r = a AND size > 2").select("lang", F.col("tail").alias("phrase")).unionByName(
        parts.where("k = size - 1 AND l = a AND size > 2").select("lang", F.col("head").alias("phrase")))
    scored = parts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", "n")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("best.a"), "phrase")
    ranked = scored.join(held, ["lang", "phrase"], "left_anti").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint"), "phrase", *[f"best.{c}" for c in ("a", "l", "r", "n", "score")])

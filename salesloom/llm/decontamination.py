"""Find benchmark passages in documents with a prefix-filtered join.

A benchmark item is cut into windows of consecutive words.  A document that
contains a window contains its rarest word, so that word alone is joined on:
the necessary prefix of a full containment.  Where it meets a document, its
place in the window says where the window would start; windows that would
leave the document are dropped and the others compared word for word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.words import lower_ascii, split_words
from salesloom.session import materialize

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Windows, and words, that are broadcast at once; more are joined in blocks of this size.
BLOCK_ROWS = 100_000


def plain_words(text: Column | str) -> Column:
    """Words of letters and digits, A-Z in lower case; characters beyond ASCII belong to words."""
    return split_words(lower_ascii(text), NOT_IN_WORDS)


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", size: int = 10) -> DataFrame:
    """(words, items): each distinct window with the ids of its items.

    An item shorter than a window is one window; an item without words, or
    without an id, has none.
    """
    split = items.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("item"), plain_words(F.col(text_col)).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    return (split.select("item", "all", F.explode(starts).alias("at"))
            .select("item", F.slice("all", F.col("at"), F.lit(size)).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items")))


def _blocks(df: DataFrame, key: str) -> list[DataFrame]:
    n = math.ceil(df.count() / BLOCK_ROWS)
    return [df.where(F.pmod(F.xxhash64(key), F.lit(n)) == k) if n > 1 else df for k in range(n)]


def _word_counts(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How often each word of ``vocabulary`` occurs in all documents."""
    counts = vocabulary.select("word", F.lit(0).cast("bigint").alias("n"))
    for block in _blocks(vocabulary, "word"):
        words = docs.select(F.explode("words").alias("word"))
        counts = counts.unionByName(words.join(F.broadcast(block), "word").groupBy("word").agg(
            F.count(F.lit(1)).alias("n")))
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def find_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(key, start, length, items): every place where a window occurs; ``docs`` has key and words (an array)."""
    parts = windows.select("words", F.posexplode("words").alias("offset", "word"))
    counts = materialize(_word_counts(docs, materialize(parts.select("word").distinct(), "vocabulary")), "rarity")
    rarest = parts.join(counts, "word").groupBy("words").agg(
        F.min(F.struct("n", "word", "offset")).alias("rare")).select(
        F.col("words").alias("window"), F.col("rare.word").alias("word"), F.col("rare.offset").alias("offset"))
    anchored = materialize(rarest.where(F.col("window").isNotNull()).join(
        windows.withColumnRenamed("words", "window"), "window"), "anchored-windows")
    found = None
    for block in _blocks(anchored, "window"):
        # The words stay a reference to the document's array until a word is met.
        met = docs.select("key", "words", F.posexplode("words").alias("at", "word")).join(F.broadcast(block), "word")
        start, length = F.col("at") - F.col("offset"), F.size("window")
        fits = (start >= 0) & (start + length <= F.size("words"))
        same = F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window")
        places = met.where(fits & same).select("key", start.alias("start"), length.alias("length"), "items")
        found = places if found is None else found.unionByName(places)
    return found


def _covered(spans: str) -> Column:
    """Number of positions inside any of the (start, length) structs."""
    step = F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["start"] + s["length"]).alias("end"),
            (a["n"] + F.greatest(s["start"] + s["length"] - F.greatest(a["end"], s["start"]), F.lit(0)))
            .alias("n")))
    return step["n"]


def _text_key(id_col: str, text_col: str) -> Column:
    """Tells documents apart even where an id is missing or repeated; equal rows are judged alike."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text", size: int = 10) -> DataFrame:
    """(key, n_hit, items) for each document that contains a window of an item.

    ``n_hit`` counts the document's words inside any occurrence, ``items``
    lists the ids of the items.  ``key`` is a struct of the id and a hash of
    the text.  Null texts have no words.
    """
    windows = materialize(item_windows(items, item_id_col, item_text_col, size), "benchmark-windows")
    if windows.isEmpty():
        return docs.sparkSession.createDataFrame([], docs.select(_text_key(id_col, text_col).alias("key")).schema) \
            .select("key", F.lit(0).cast("bigint").alias("n_hit"),
                    F.array(F.lit(None).cast(items.schema[item_id_col].dataType)).alias("items"))
    keyed = docs.select(_text_key(id_col, text_col).alias("key"), plain_words(F.col(text_col)).alias("words"))
    return find_windows(keyed, windows).groupBy("key").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")).select(
        "key", _covered("spans").alias("n_hit"), "items")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      size: int = 10, least: int = 1) -> DataFrame:
    """The documents that contain no window of any item of at least ``least`` words."""
    items = items.where(F.size(plain_words(F.col("text"))) >= least)
    hit = benchmark_overlap(docs, items, id_col, text_col, size=size).select("key")
    return docs.join(hit, _text_key(id_col, text_col).eqNullSafe(hit["key"]), "left_anti")

"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints that differ in at most ``2 r`` bits share a value within
``r`` bits of both.  Every distinct fingerprint therefore emits its ball of
radius ``r``; fingerprints that meet in a value are linked.  A value is in as
many balls as a ball has values, so no group grows with the data.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.llm.components import connected_components
from salesloom.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEED = 42
_AT_ONCE = 1 << 18  # shingles whose bits are counted together


def _fingerprint(text: bytes | None, shingle: int) -> int:
    words = (text or b"").lower().split()  # of bytes, both know ASCII only
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle)] if len(words) >= shingle else [[b" ".join(words)]]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, _SEED) for s in map(b" ".join, zip(*parts))), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _AT_ONCE):
        octets = hashes[i:i + _AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """64-bit fingerprint (as a signed long) of the word shingles of ``text``.

    A-Z count as lower case and repeated shingles count each time.  A text
    shorter than a shingle is one shingle; one without words, or null, has
    the fingerprint 0.
    """
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _ball(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits set, as signed numbers."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_fingerprints(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all values of column ``fp`` at most ``max_distance`` bits apart.

    ``fp`` must be distinct.  Fingerprints that meet in a value are linked to
    the smallest of them, which is as near, and so keeps them connected.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: both sides emit balls of half that radius")
    masks = F.lit(",".join(map(str, _ball(max_distance // 2))))
    balls = fingerprints.select("fp", F.explode(F.split(masks, ",").cast("array<bigint>")).alias("mask")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"))
    met = balls.select("fp", F.min("fp").over(Window.partitionBy("variant")).alias("first"))
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("first"))) <= max_distance
    return met.where((F.col("fp") != F.col("first")) & near).select(
        F.col("first").alias("a"), F.col("fp").alias("b")).distinct()


def _linked_groups(printed: DataFrame, first: Column, max_distance: int) -> DataFrame:
    """(fp, root, first) for each value of ``fp``: its group and the aggregate ``first`` of its rows."""
    distinct = materialize(printed.groupBy("fp").agg(first.alias("first")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(distinct.select("fp"), max_distance))
    return distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), "first")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """(id, fp, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id among all documents that can be
    reached over links of at most ``max_distance`` bits; rows without an id
    have their group's, which is null if the whole group has none.
    """
    printed = materialize(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle).alias("fp")),
                          "fingerprints")
    rooted = _linked_groups(printed, F.min("id"), max_distance)
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(named, "root").select("fp", "component_id")
    return printed.join(groups, "fp").select("id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of each group of near duplicates, in the columns of ``docs``.

    It is the one with the smallest id, or without any id in the group, with
    the smallest hash of its text, which also decides between rows that share
    an id.  Of rows with the same id and text, one stays.
    """
    text_hash = F.xxhash64(F.col(text_col))
    printed = materialize(docs.select(F.col(id_col).alias("id"), text_hash.alias("hash"),
                                      simhash(F.col(text_col), shingle).alias("fp")), "fingerprints")
    smallest = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "hash"))
    first = _linked_groups(printed, smallest, max_distance).groupBy("root").agg(F.min("first").alias("kept")).select("kept")
    same = docs[id_col].eqNullSafe(F.col("kept.id")) & (F.xxhash64(docs[text_col]) == F.col("kept.hash"))
    return docs.join(first, same, "left_semi").dropDuplicates([id_col, text_col])

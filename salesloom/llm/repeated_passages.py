"""Remove passages that also stand earlier in the corpus, by recompression.

Recompression names runs of equal tokens and pairs of neighbouring tokens,
puts the pairs' names in their place, and repeats this for several rounds.
Names are hashes of what they stand for, so every task gives equal content
the same name.  A name depends on a known stretch of words only: wherever
that stretch occurs, the name occurs too.  Each window of words is
represented by the longest name that depends on words of the window alone.
Windows whose name occurs once in the corpus are unique; the others are
compared by hashes of all their words.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUNDS = 8
# The names that occur more than once are marked in a filter of 2 ** FILTER_BITS words of 64 bits, whatever
# their number.  A full filter lets unique windows through to the exact comparison, and changes no result.
FILTER_BITS = 22
_WORDS_AT_ONCE = 1 << 16


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _runs(names: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and spans of the runs of equal names; a run also depends on the names around it."""
    same = np.flatnonzero(names[1:] == names[:-1])
    if not len(same):
        return names[:0], span[:, :0]
    new = np.concatenate([[True], np.diff(same) > 1])
    first, last = same[new], same[np.concatenate([new[1:], [True]])] + 1
    inside = (first > 0) & (last < len(names) - 1)
    first, last = first[inside], last[inside]
    return (_mix(names[first] + _mix((last - first).astype(np.uint64))),
            np.stack([span[0, first], span[1, last], span[2, first - 1], span[3, last + 1]]))


def _names(tokens: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """All names given in any round and their spans: first word, end, and the same of the words they depend on."""
    n = len(tokens)
    at = np.arange(n, dtype=np.int32)
    names, span = tokens, np.stack([at, at + 1, at, at + 1])
    found = [(names, span)]
    for turn in range(1, ROUNDS + 1):
        found.append(_runs(names, span))
        left = (_mix(names + np.uint64(turn)) >> np.uint64(40)) & np.uint64(1) == 0
        pair = np.flatnonzero(left[:-1] & ~left[1:])
        if not len(pair):
            continue
        # A name that stays alone depends on its neighbour being on the same side.
        low, high = span[2].copy(), span[3].copy()
        np.minimum(span[2, 1:], span[2, :-1], out=low[1:], where=~left[1:])
        np.maximum(span[3, :-1], span[3, 1:], out=high[:-1], where=left[:-1])
        low[0], high[-1] = (low[0] if left[0] else -window), (n + window if left[-1] else high[-1])
        joined = np.stack([span[0, pair], span[1, pair + 1], np.minimum(span[2, pair], span[2, pair + 1]),
                           np.maximum(span[3, pair], span[3, pair + 1])])
        named = _mix(names[pair] * np.uint64(3) + _mix(names[pair + 1]))
        found.append((named, joined))
        span = np.stack([span[0], span[1], low, high])
        names = names.copy()
        names[pair], span[:, pair] = named, joined
        rest = np.ones(len(names), bool)
        rest[pair + 1] = False
        names, span = names[rest], span[:, rest]
    names, span = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found], axis=1)
    fits = span[3] - span[2] <= window
    return names[fits], span[:, fits]


def window_names(tokens: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``tokens``, the place of its name in the array of names, and that array.

    It is the longest name that depends on the window alone; of equally long
    ones the one with the larger hash, then the later one.
    """
    names, span = _names(tokens, window)
    size = len(tokens)
    rank = ((span[1] - span[0]).astype(np.int64) << 57) | ((names >> np.uint64(39)).astype(np.int64) << 32) \
        | np.arange(len(names))
    # Each name serves the windows from `first` to `last`: two blocks of a power of two cover them.
    first, last = np.maximum(span[3] - window, 0), np.minimum(span[2], size - 1)
    level = np.frexp((last - first + 1).astype(np.float32))[1] - 1
    best = None
    for k in range(int(window).bit_length() - 1, -1, -1):
        blocks = np.full(size, -1, np.int64)
        if best is not None:
            np.maximum(blocks, best, out=blocks)
            np.maximum(blocks[1 << k:], best[:size - (1 << k)], out=blocks[1 << k:])
        here = np.flatnonzero(level == k)
        np.maximum.at(blocks, first[here], rank[here])
        np.maximum.at(blocks, last[here] - (1 << k) + 1, rank[here])
        best = blocks
    return best[:size - window + 1] & 0xFFFFFFFF, names


def _window_hashes(tokens: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes (64 and 32 bits) of all words of the windows at ``starts``."""
    long, short = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    for k in range(window):
        word = tokens[starts + k]
        long = (long ^ word) * np.uint64(0x9E3779B97F4A7C15)
        long ^= long >> np.uint64(31)
        short = (short + word) * np.uint64(0xD6E8FEB86659FD93)
        short ^= short >> np.uint64(33)
    return long.view(np.int64), (short >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _chunks(batch: pd.DataFrame, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list]]:
    """(tokens, starts of whole windows, row of each word, ids) of groups of documents joined end to end."""
    known: dict[bytes, int] = {}
    parts, ids, total = [], [], 0

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
        lengths = np.array([len(p) for p in parts])
        row = np.repeat(np.arange(len(parts)), lengths)
        ends = np.cumsum(lengths)[row]
        at = np.arange(len(row))
        return np.concatenate(parts), at[at + window <= ends], row, ids

    for id_, text in zip(batch["id"], batch["text"]):
        words = text.split()  # of bytes: at ASCII white space only
        if len(words) < window:
            continue
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        parts.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
        ids.append(id_)
        total += len(words)
        if total >= _WORDS_AT_ONCE:
            yield joined()
            parts, ids, total = [], [], 0
    if parts:
        yield joined()


def _count_names(window: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            used = [names[np.unique(place[starts])] for tokens, starts, _, _ in _chunks(batch, window)
                    for place, names in [window_names(tokens, window)]]
            if used:
                names, n = np.unique(np.concatenate(used), return_counts=True)
                yield pd.DataFrame({"name": names.view(np.int64), "n": n})
    return count


def _shared_windows(window: int, marked: np.ndarray):
    """Rows for each window that may be repeated, and for each stretch of such windows (``until`` is its end)."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tokens, starts, row, ids in _chunks(batch, window):
                place, names = window_names(tokens, window)
                used = names[place[starts]]
                bits = marked[(used & np.uint64(len(marked) - 1)).astype(np.int64)] >> (used >> np.uint64(FILTER_BITS) & np.uint64(63))
                starts = starts[bits & np.uint64(1) == 1]
                if not len(starts):
                    continue
                origin = np.searchsorted(row, np.arange(len(ids)))
                long, short = _window_hashes(tokens, starts, window)
                new = np.concatenate([[True], (np.diff(starts) > 1) | (np.diff(row[starts]) > 0)])
                first, last = starts[new], starts[np.concatenate([new[1:], [True]])]
                at = np.concatenate([starts, first])
                owner = row[at]
                yield pd.DataFrame({
                    "hash": np.concatenate([long, long[new]]), "check": np.concatenate([short, short[new]]),
                    "until": np.concatenate([np.zeros(len(starts), np.int32), (last + 1 - origin[row[first]]).astype(np.int32)]),
                    "owner": pd.Series([None] * len(starts) + [ids[k] for k in row[first]], dtype=object),
                    "id": pd.Series(np.array(ids, object)[owner]), "at": (at - origin[owner]).astype(np.int32)})
    return find


def _kept_words(text: bytes | None, spans: np.ndarray | None, window: int) -> tuple[int, int, str]:
    words = (text or b"").split()
    if spans is None or not len(words):
        return len(words), 0, b" ".join(words).decode()
    change = np.zeros(len(words) + 1, np.int64)
    repeated = np.zeros(len(words), bool)
    for s in spans:
        if s["until"]:
            repeated[s["at"]:s["until"]] = True
    repeated[[s["at"] for s in spans if not s["until"]]] = False
    starts = np.flatnonzero(repeated)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + window, len(words)), -1)
    removed = np.cumsum(change[:-1]) > 0
    return len(words), int(removed.sum()), b" ".join(w for w, gone in zip(words, removed) if not gone).decode()


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 20) -> DataFrame:
    """(id, n_words, n_removed, kept) for every row of ``docs``.

    A word is removed if it lies in a window of consecutive words that also
    starts earlier: in a document with a smaller id, or before in its own.
    ``kept`` holds the other words, joined by single spaces.  A null text has
    no words.  Rows with the same id are copies of one document, so an id
    must tell different texts apart; rows without an id are kept whole.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    read = texts.where(F.col("id").isNotNull() & F.col("text").isNotNull())
    counts = read.mapInPandas(_count_names(window), "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))
    bit = F.shiftrightunsigned("name", FILTER_BITS).bitwiseAND(F.lit(63)).cast("int")
    filled = counts.where("n > 1").groupBy(F.col("name").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("slot")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("bits")).toArrow()
    marked = np.zeros(1 << FILTER_BITS, np.uint64)
    marked[filled["slot"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    shared = read.mapInPandas(_shared_windows(window, marked),
                              f"hash long, check int, until int, owner {id_type}, id {id_type}, at int")
    # The first place of each window is kept; a stretch belongs to its owner and passes as it is.
    first = shared.groupBy("hash", "check", "until", "owner").agg(F.min(F.struct("id", "at")).alias("first"))
    spans = first.groupBy(F.col("first.id").alias("of")).agg(
        F.collect_list(F.struct(F.col("first.at").alias("at"), "until")).alias("spans"))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def keep(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text, found in batches:
            yield pd.DataFrame([_kept_words(t, s, window) for t, s in zip(text, found)],
                               columns=["n_words", "n_removed", "kept"])

    joined = texts.join(spans, texts["id"] == spans["of"], "left")
    return joined.select("id", keep.asNondeterministic()("text", "spans").alias("k")).select("id", "k.*")

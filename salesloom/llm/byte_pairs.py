"""Byte-level BPE encoding and decoding by replaying the merges over many words at once.

Texts are split into words; each different word is encoded once.  An
inverted index leads from a merge to the places of all words where its two
tokens stand side by side.  Merges are applied in the order of their ranks;
each one changes its places and files the pairs with the new neighbours.
"""

from __future__ import annotations

import base64
import heapq
import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How the vocabulary's texts are split into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORDS_AT_ONCE = 1 << 17  # words that are merged together
_ROWS_OUT = 1000  # rows that are returned together
_KNOWN_WORDS = 1 << 18  # a task that has encoded more words forgets them after the batch


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` rank file with their ids, which are also the ranks of the merges."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes words by the merges of a vocabulary (token bytes to rank).

    Every token must be what its own bytes are merged to, as in any trained
    vocabulary.  A merge then never makes room for one of a lower rank, so
    all places of a merge can be changed together.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = [(ranks[token[:cut]] << 32 | ranks[token[cut:]], rank) for token, rank in ranks.items()
                  for cut in range(1, len(token)) if max(ranks.get(token[:cut], rank), ranks.get(token[cut:], rank)) < rank]
        self._pairs, self._ranks = np.array(sorted(merges) or [(-1, -1)]).T.copy()

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of two tokens, -1 if there is none."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._ranks[at], -1)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        token = self._byte[np.frombuffer(b"".join(words), np.uint8)]
        size = len(token)
        after, before = np.arange(1, size + 1, dtype=np.int32), np.arange(-1, size - 1, dtype=np.int32)
        after[ends[ends > 0] - 1] = -1  # words have no neighbours
        before[ends[ends < size]] = -1
        places: dict[int, list[np.ndarray]] = {}
        order: list[int] = []

        def file(at: np.ndarray) -> None:
            """Enter the pairs that begin at these places into the index."""
            at = at[(at >= 0) & (after[at] >= 0)]
            rank = self._merged(token[at], token[after[at]])
            by_rank = np.argsort(rank, kind="stable")
            at, rank = at[by_rank], rank[by_rank]
            cuts = np.flatnonzero(np.diff(rank, prepend=-1))
            for r, start, end in zip(rank[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(rank)]):
                if r not in places:
                    places[r] = []
                    heapq.heappush(order, r)
                places[r].append(at[start:end])

        for start in range(0, size, 1 << 18):
            file(np.arange(start, min(start + (1 << 18), size), dtype=np.int32))
        while order:
            rank = heapq.heappop(order)
            at = np.unique(np.concatenate(places.pop(rank)))
            at = at[(token[at] >= 0) & (after[at] >= 0)]
            at = at[self._merged(token[at], token[after[at]]) == rank]  # others were changed since
            if not len(at):
                continue
            # In a row of overlapping places, every second one is taken.
            chained = np.concatenate([[False], after[at[:-1]] == at[1:]])
            turn = np.arange(len(at))
            at = at[(turn - np.maximum.accumulate(np.where(chained, 0, turn))) % 2 == 0]
            gone = after[at]
            follower = after[gone]
            token[at], token[gone] = rank, -1
            after[at] = follower
            inside = follower >= 0
            before[follower[inside]] = at[inside]
            file(np.concatenate([before[at], at]))
        kept = np.flatnonzero(token >= 0)
        stops = np.searchsorted(kept, np.concatenate([[0], ends])) * 4
        packed = token[kept].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip(stops.tolist(), stops[1:].tolist())]


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def encode(text: Column | str, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids of a text, as a binary of little-endian unsigned 32-bit integers.

    Special tokens are read as ordinary text.  A null or empty text has no
    ids.  Letters are told from other characters by the Unicode version of
    the installed ``regex`` package.
    """
    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        replay, split, known, encoded = MergeReplay(ranks), regex.compile(pattern), _Numbers(), []
        for texts in batches:
            words = [np.fromiter(map(known.__getitem__, split.findall((text.as_py() or b"").decode("utf-8", "replace"))), np.int32)
                     for text in texts]
            new = islice(known, len(encoded), None)
            while group := [word.encode() for word in islice(new, _WORDS_AT_ONCE)]:
                encoded += replay.encode(group)
            for start in range(0, len(words), _ROWS_OUT):
                yield pa.array([b"".join(map(encoded.__getitem__, found.tolist())) for found in words[start:start + _ROWS_OUT]],
                               pa.binary())
            if len(known) > _KNOWN_WORDS:
                known, encoded = _Numbers(), []

    column = F.col(text) if isinstance(text, str) else text
    return ids.asNondeterministic()(column.cast("binary"))  # evaluated once, however often it is used


def decode(ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """The bytes that the ids of :func:`encode` stand for; null for null."""
    @F.arrow_udf("binary")
    def content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in ranks.items()}

        def text(packed: bytes | None) -> bytes | None:
            return None if packed is None else b"".join(map(tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))

        for batch in batches:
            for start in range(0, len(batch), _ROWS_OUT):
                yield pa.array([text(packed.as_py()) for packed in batch[start:start + _ROWS_OUT]], pa.binary())

    return content(F.col(ids) if isinstance(ids, str) else ids)

"""Null-safe join keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Join condition equating each (left, right) column pair, null matching null."""
    return reduce(lambda a, b: a & b, [left[l].eqNullSafe(right[r]) for l, r in pairs])

"""Splitting text into words with built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column | str) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def split_words(text: Column | str, between: str = r"[\x20\x09-\x0D]+") -> Column:
    """Array of the words of ``text``, the runs between matches of ``between``; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")

"""Result comparison for Spark DataFrames against reference rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    if ordered:
        assert actual == expected, _diff(actual, expected)
    else:
        ca, ce = Counter(actual), Counter(expected)
        assert ca == ce, _diff(actual, expected)


def _diff(actual, expected) -> str:
    ca, ce = Counter(actual), Counter(expected)
    extra = list((ca - ce).elements())[:5]
    missing = list((ce - ca).elements())[:5]
    return f"{len(actual)} vs {len(expected)} rows; extra={extra}; missing={missing}"

"""Value normalisation used by the batch cleaning step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A cast alone also takes type suffixes, as in 42d.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_unicode_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, NBSP...)."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+\z", "")


def integer_text_to_int(col: Column | str) -> Column:
    """Integer-valued numeric text (``42``, ``42.0``) to int; other text null."""
    text = _c(col).cast("string")
    num = F.when(text.rlike(_NUMBER), text).try_cast("double")
    ok = num.isNotNull() & ~F.isnan(num) & (num == F.round(num, 0))
    return F.when(ok, num.try_cast("int"))


def normalize_number_text(col: Column | str) -> Column:
    """JSON number text of an integral value as plain integer digits (``43.0`` -> ``43``)."""
    text = _c(col)
    return F.when(text.rlike(r"^-?[0-9]+\.0+$"), F.regexp_replace(text, r"\.0+$", "")).otherwise(text)


def shipping_cost_value(col: Column | str) -> Column:
    """Shipping text to a number: null becomes 0, empty text null, else its number."""
    text = _c(col)
    return (F.when(text.isNull(), F.lit(0.0))
            .when(text == "", F.lit(None).cast("double"))
            .otherwise(text.try_cast("double")))


def discount_percent(regular: Column | str, sale: Column | str) -> Column:
    """``((regular - sale) / regular) * 100``; null when regular is 0 or null."""
    r, s = _c(regular), _c(sale)
    return F.when(r.isNotNull() & (r != 0), ((r - s) / r) * F.lit(100.0))


def flag_to_int(col: Column | str) -> Column:
    """Boolean flag as 1/0, null kept."""
    return _c(col).cast("int")


def money_sum(col: Column | str) -> Column:
    """Sum of a money column, exact to the cent, returned as a double."""
    return F.sum(_c(col).cast("decimal(18,2)")).cast("double")

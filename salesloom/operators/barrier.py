"""Evaluate a row's expressions once, above any later filter.

Catalyst pushes a filter below the projection that defines its columns
by substituting their expressions, so a predicate on a parsed column
re-runs the whole parse (JSON, CSV, regex) once per reference.  Passing
the row through ``inline`` of a one-element array makes the columns the
output of a generator; predicates on them stay above it and the parse
runs once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, columns: list[str]) -> DataFrame:
    """The same rows and columns, with ``columns`` computed once before later filters.

    Only the named columns pass through the generator; the others stay
    plain columns, so a query that needs few columns still reads only those.
    """
    rest = [c for c in df.columns if c not in columns]
    once = F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in columns])))
    return df.select(*[F.col(f"`{c}`") for c in rest], once).select(*[F.col(f"`{c}`") for c in df.columns])

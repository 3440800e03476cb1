"""A key that names a sale by its content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesloom.schemas import SALES_COLUMNS, SOURCE_ROW_SCHEMA


def sale_key() -> Column:
    """SHA-256 digest (hex) of a source row's 38 sales columns.

    Rows that are equal in all of them, null equal to null, have the same key
    in every run; other rows have another one.  The columns are written as a
    JSON array of texts, which keeps null, empty text and the borders between
    values apart.
    """
    doubles = {f.name for f in SOURCE_ROW_SCHEMA.fields if f.dataType.typeName() == "double"}
    # Adding zero turns a negative zero into the positive one that it equals.
    return F.sha2(F.to_json(F.array(*[(F.col(c) + F.lit(0.0) if c in doubles else F.col(c)).cast("string")
                                      for c in SALES_COLUMNS])), 256)

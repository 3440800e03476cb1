"""Strict parsing of JSON text into declared fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# A number that is the value of a key, other than a coordinate.  A quote inside a string is escaped, so the
# pattern does not match there.
_NUMBER_VALUE = (r'(?<=[^\\]")(?<!"lat")(?<!"lon")(\s*+:\s*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)'
                 r'(?=\s*+[,}])')


def parse_json_object(text: Column, schema: StructType) -> Column:
    """The fields of a text that is one JSON object and nothing else; null for any other text.

    Numbers read as text keep the digits they are written with.
    """
    quoted = F.regexp_replace(text, _NUMBER_VALUE, '$1"$2"')
    listed = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), ArrayType(schema),
                         {"mode": "PERMISSIVE"})
    # As the element of an array, so that the test and the result share one parse.
    only = F.transform(F.array(listed), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))
    return F.get(only, F.lit(0))

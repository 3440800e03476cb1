"""Value-level behaviour of the parsers and cleaners on small, odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesloom.functions.cleaning import (discount_percent, integer_text_to_int, shipping_cost_value,
                                          strip_unicode_whitespace)
from salesloom.functions.dates import (format_french_sale_date, format_wire_sale_date, parse_epoch_millis,
                                       parse_french_sale_date, parse_iso_sale_date, parse_wire_sale_date,
                                       to_epoch_millis)
from salesloom.sources.sales import csv_field_count


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_french_dates(spark):
    cases = {
        "mai 16 2023 11:54AM": dt.datetime(2023, 5, 16, 11, 54),
        "août  6 2023  1:05PM": dt.datetime(2023, 8, 6, 13, 5),
        "déc 31 2023 12:00AM": dt.datetime(2023, 12, 31, 0, 0),
        "janv  1 2023 12:30PM": dt.datetime(2023, 1, 1, 12, 30),
        "févr 30 2023  1:05PM": None,
        "Mai 16 2023 11:54AM": None,
        "mai 16 2023 13:54PM": None,
        "garbage": None,
        None: None,
    }
    for text, expected in cases.items():
        assert _one(spark, parse_french_sale_date(F.col("v")), text) == expected, text


def test_other_encodings(spark):
    assert _one(spark, parse_iso_sale_date(F.col("v")), "2023-05-16 11:54:00") == dt.datetime(2023, 5, 16, 11, 54)
    assert _one(spark, parse_iso_sale_date(F.col("v")), "2023-05-16T11:54:00") is None
    assert _one(spark, parse_epoch_millis(F.col("v")), "1672739160000") == dt.datetime(2023, 1, 3, 9, 46)
    assert _one(spark, parse_epoch_millis(F.col("v")), "soon") is None
    assert _one(spark, parse_wire_sale_date(F.col("v")), "01/05/2024 17:03") == dt.datetime(2024, 1, 5, 17, 3)
    assert _one(spark, parse_wire_sale_date(F.col("v")), "13/05/2024 17:03") is None


def test_formatters_round_trip(spark):
    ts = dt.datetime(2023, 8, 6, 13, 5)
    assert _one(spark, format_french_sale_date(F.col("v")), ts, "v timestamp_ntz") == "août  6 2023  1:05PM"
    assert _one(spark, format_wire_sale_date(F.col("v")), ts, "v timestamp_ntz") == "08/06/2023 13:05"
    assert _one(spark, to_epoch_millis(F.col("v")), dt.datetime(2023, 1, 3, 9, 46), "v timestamp_ntz") == 1672739160000


def test_cleaners(spark):
    # Made-up names with odd white space for the test.
    assert _one(spark, strip_unicode_whitespace(F.col("v")), " \tAna Lee\n ") == "Ana Lee"
    assert _one(spark, integer_text_to_int(F.col("v")), "42.0") == 42
    assert _one(spark, integer_text_to_int(F.col("v")), "42.5") is None
    assert _one(spark, integer_text_to_int(F.col("v")), "unknown") is None
    assert _one(spark, shipping_cost_value(F.col("v")), None) == 0.0
    assert _one(spark, shipping_cost_value(F.col("v")), "") is None
    assert _one(spark, shipping_cost_value(F.col("v")), "4.99") == 4.99
    df = spark.createDataFrame([(10.0, 8.0), (0.0, 5.0), (None, 1.0), (5.0, 6.0)], "r double, s double")
    got = [r[0] for r in df.select(discount_percent("r", "s")).collect()]
    assert got[0] == ((10.0 - 8.0) / 10.0) * 100 and got[1] is None and got[2] is None and got[3] < 0


def test_csv_field_count(spark):
    lines = ['a,"b,c",,"x""y"', 'a,b', 'a,"broken', '"",""']
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    assert [r[0] for r in df.select(csv_field_count(F.col("v"))).collect()] == [4, 2, -1, 2]


def test_json_numbers_keep_their_digits_whatever_the_spacing(spark):
    from pyspark.sql import types as T

    from salesloom.functions.json_text import parse_json_object

    schema = T.StructType([T.StructField("price", T.StringType()), T.StructField("note", T.StringType())])
    texts = ['{"price":16.990}', '{"price" : 16.990 }', '{"price"\t:\n16.990,"note":"a\\" : 1.50,"}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_json_object(F.col("t"), schema).alias("o")).collect()
    assert [r["o"]["price"] for r in rows] == ["16.990"] * 3 and rows[2]["o"]["note"] == 'a" : 1.50,'

"""Parsers of the three batch sales sources into one typed row shape.

Each parser returns the 38 sales columns typed as
:data:`salesloom.schemas.SOURCE_ROW_SCHEMA` (age still text, shipping a
number, sale time a ``timestamp_ntz``) plus lineage columns:

* ``source``   -- ``staging``, ``csv`` or ``json``
* ``file_name`` and ``position`` -- where the row came from (null for staging)
* ``raw_sale_date`` -- the sale time as found in the source
* ``malformed`` -- the line or record could not be read as a sale
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.operators.barrier import evaluate_once
from salesloom.functions.cleaning import normalize_number_text, shipping_cost_value
from salesloom.functions.dates import (parse_epoch_millis, parse_french_sale_date,
                                       parse_iso_sale_date)
from salesloom.functions.json_text import parse_json_object
from salesloom.schemas import SALES_COLUMNS, SALES_TEXT_SCHEMA, SOURCE_ROW_SCHEMA, STAGING_SCHEMA

LINEAGE_COLUMNS = ["source", "file_name", "position", "raw", "raw_sale_date", "malformed"]

CSV_HEADER = ",".join(SALES_COLUMNS)

# A well-formed quoted CSV field: starts after a comma (or the line start),
# doubles inner quotes and ends before a comma (or the line end).
_QUOTED_FIELD = r'(?<=^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|$)'


def _typed_from_text(fields: dict[str, Column]) -> list[Column]:
    """Cast the text form of the 38 columns to the declared source-row types."""
    out = []
    for field in SOURCE_ROW_SCHEMA.fields:
        name = field.name
        text = fields[name]
        if name == "shippingCost":
            value = shipping_cost_value(text)
        elif name == "saleDate":
            continue
        elif field.dataType.typeName() == "string":
            value = text
        else:
            value = text.try_cast(field.dataType)
        out.append(value.alias(name))
    return out


def _order_columns(df: DataFrame) -> DataFrame:
    # Month filters and rule checks read these two; parse them once per row.
    return evaluate_once(df.select(*LINEAGE_COLUMNS, *SALES_COLUMNS), ["saleDate", "malformed"])


def parse_staging(staging: DataFrame) -> DataFrame:
    """Staging table rows: French sale-time text, shipping as text."""
    df = staging.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA.fields])
    return _order_columns(df.select(
        F.lit("staging").alias("source"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("position"),
        F.lit(None).cast("string").alias("raw"),
        F.col("saleDate").alias("raw_sale_date"),
        F.lit(False).alias("malformed"),
        *[shipping_cost_value("shippingCost").alias("shippingCost") if c == "shippingCost"
          else parse_french_sale_date("saleDate").alias("saleDate") if c == "saleDate"
          else F.col(c) for c in SALES_COLUMNS],
    ))


def csv_field_count(line: Column) -> Column:
    """Number of fields of a CSV line, or -1 when its quoting is broken."""
    unquoted = F.regexp_replace(line, _QUOTED_FIELD, "Q")
    return F.when(unquoted.contains('"'), F.lit(-1)).otherwise(F.size(F.split(unquoted, ",", -1)))


_CSV_DDL = ", ".join(f"`{c}` STRING" for c in SALES_COLUMNS)


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """CSV export lines: header lines dropped, lines without 38 fields malformed."""
    header = F.coalesce(F.col("line_no") == 1, F.lit(False)) | (F.col("line") == CSV_HEADER)
    data = lines.where(~header)
    ok = csv_field_count(F.col("line")) == len(SALES_COLUMNS)
    parsed = F.from_csv(F.col("line"), _CSV_DDL, {"escape": '"', "mode": "PERMISSIVE"})
    df = data.select("file_name", F.col("line_no").alias("position"), F.col("line").alias("raw"), ok.alias("_ok"),
                     parsed.alias("_r"))
    fields = {c: F.when(F.col("_ok"), F.col("_r")[c]) for c in SALES_COLUMNS}
    return _order_columns(df.select(
        F.lit("csv").alias("source"), "file_name", "position", "raw",
        fields["saleDate"].alias("raw_sale_date"),
        (~F.col("_ok")).alias("malformed"),
        *_typed_from_text(fields),
        parse_iso_sale_date(fields["saleDate"]).alias("saleDate"),
    ))


def parse_json_records(records: DataFrame) -> DataFrame:
    """JSON export records: epoch-millisecond sale times; invalid objects malformed."""
    df = records.select("file_name", F.col("record_no").alias("position"), F.col("record").alias("raw"),
                        parse_json_object(F.col("record"), SALES_TEXT_SCHEMA).alias("_r"))
    df = df.select("*", F.col("_r").isNotNull().alias("_ok"))
    fields = {c: F.when(F.col("_ok"), F.col("_r")[c]) for c in SALES_COLUMNS}
    fields["customerAge"] = normalize_number_text(fields["customerAge"])
    return _order_columns(df.select(
        F.lit("json").alias("source"), "file_name", "position", "raw",
        fields["saleDate"].alias("raw_sale_date"),
        (~F.col("_ok")).alias("malformed"),
        *_typed_from_text(fields),
        parse_epoch_millis(fields["saleDate"]).alias("saleDate"),
    ))


def read_csv_export_files(spark, path: str) -> DataFrame:
    """CSV export files on disk as (file_name, line_no, line) rows for :func:`parse_csv_lines`.

    Lines are read as text, so a malformed line is kept and flagged rather
    than breaking the read; line numbers are not known (null), so headers
    are recognised by their text.
    """
    text = spark.read.text(path)
    return text.select(F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1).alias("file_name"),
                       F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))


def read_json_array_files(spark, path: str) -> DataFrame:
    """JSON export files holding one top-level array of sale objects, typed like the records.

    ``multiLine`` reading parses each file whole, so such files are not split.
    """
    raw = spark.read.schema(SALES_TEXT_SCHEMA).option("multiLine", "true").json(path)
    fields = {c: F.col(c) for c in SALES_COLUMNS}
    fields["customerAge"] = normalize_number_text(fields["customerAge"])
    return _order_columns(raw.select(
        F.lit("json").alias("source"),
        F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1).alias("file_name"),
        F.lit(None).cast("bigint").alias("position"),
        F.lit(None).cast("string").alias("raw"),
        F.col("saleDate").alias("raw_sale_date"),
        F.lit(False).alias("malformed"),
        *_typed_from_text(fields),
        parse_epoch_millis(fields["saleDate"]).alias("saleDate"),
    ))

"""Sales exports as CSV and JSON files, and their typed readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesloom.functions.dates import (format_iso_sale_date, parse_epoch_millis,
                                       parse_french_sale_date, parse_iso_sale_date, to_epoch_millis)
from salesloom.schemas import SALES_COLUMNS, STAGING_SCHEMA

# Read-side marker for a quoted empty field, so "" and a missing value differ.
_EMPTY_MARK = "\u0001"

# A file with quoted line breaks, or a compressed one, is read by a single task, so files are kept small.
ROWS_PER_FILE = 100_000

EXPORT_SCHEMA = T.StructType([
    T.StructField(f.name, T.TimestampNTZType() if f.name == "saleDate" else f.dataType, True)
    for f in STAGING_SCHEMA.fields])


def _staged_sale_time(staging: DataFrame) -> DataFrame:
    return staging.withColumn("saleDate", parse_french_sale_date("saleDate"))


def write_sales_csv(staging: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header; null is an empty field, empty text is ``""``; ISO sale times."""
    out = _staged_sale_time(staging).withColumn("saleDate", format_iso_sale_date("saleDate"))
    out.select(*SALES_COLUMNS).write.mode(mode).option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        path, header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False, emptyValue='""', nullValue="")


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_sales_csv` output with the declared schema."""
    text = T.StructType([T.StructField(c, T.StringType(), True) for c in SALES_COLUMNS])
    df = spark.read.csv(path, schema=text, header=True, quote='"', escape='"', multiLine=True,
                        emptyValue=_EMPTY_MARK, ignoreLeadingWhiteSpace=False,
                        ignoreTrailingWhiteSpace=False)
    cols = []
    for f in EXPORT_SCHEMA.fields:
        c = F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
        if f.name == "saleDate":
            cols.append(parse_iso_sale_date(c).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def write_sales_json(staging: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Gzipped JSON Lines, every key present, nulls kept, sale times in epoch milliseconds."""
    out = _staged_sale_time(staging).withColumn("saleDate", to_epoch_millis("saleDate"))
    out.select(*SALES_COLUMNS).write.mode(mode).options(
        ignoreNullFields="false", maxRecordsPerFile=ROWS_PER_FILE).json(path, compression="gzip")


def read_sales_json(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_sales_json` output with the declared schema."""
    schema = T.StructType([T.StructField(f.name, T.LongType() if f.name == "saleDate" else f.dataType, True)
                           for f in STAGING_SCHEMA.fields])
    df = spark.read.schema(schema).json(path)
    return df.withColumn("saleDate", parse_epoch_millis("saleDate"))

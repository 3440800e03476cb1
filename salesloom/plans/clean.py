"""Monthly union and cleaning of the three batch sales sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.cleaning import (discount_percent, integer_text_to_int,
                                          strip_unicode_whitespace)
from salesloom.functions.dates import format_year_month, in_month
from salesloom.functions.sale_key import sale_key
from salesloom.schemas import SALES_COLUMNS
from salesloom.session import materialize
from salesloom.sources.sales import parse_csv_lines, parse_json_records, parse_staging
from salesloom.sources.tables import RawSources

SOURCE_NAMES = ["staging", "csv", "json"]


def parsed_sources(raw: RawSources) -> dict[str, DataFrame]:
    """Each source parsed to the typed source-row shape, all rows kept."""
    return {
        "staging": parse_staging(raw.staging),
        "csv": parse_csv_lines(raw.csv_lines),
        "json": parse_json_records(raw.json_records),
    }


def month_source_rows(raw: RawSources, year: int, month: int) -> DataFrame:
    """Readable rows of every source whose sale time falls in the month.

    The month filter runs on each source before the union; malformed lines
    and records have no sale time and drop out here.
    """
    parts = [df.where(~F.col("malformed") & in_month("saleDate", year, month))
             for df in parsed_sources(raw).values()]
    return reduce(DataFrame.unionByName, parts)


def clean_rows(rows: DataFrame, keyed: bool = False) -> DataFrame:
    """Deduplicate on all 38 columns, then normalise the values.

    Deduplication compares the raw age text, before any normalisation, so
    rows that only become equal after cleaning stay separate.  ``keyed`` adds
    the column ``saleKey``, the key of the source rows behind each sale.
    """
    deduped = rows.select(*SALES_COLUMNS).dropDuplicates()
    return clean_values(deduped.withColumn("saleKey", sale_key()) if keyed else deduped)


def clean_values(rows: DataFrame) -> DataFrame:
    """Normalise the values of source rows, and leave out those without a positive quantity."""
    cleaned = rows.withColumns({
        "customerReviewCount": F.coalesce("customerReviewCount", F.lit(0)),
        "customerAge": integer_text_to_int("customerAge"),
        "customerGender": F.lower("customerGender"),
        "customerName": strip_unicode_whitespace("customerName"),
    }).where(F.col("quantitySold") > 0)
    return cleaned.withColumns({
        "format": F.coalesce("format", F.lit("NoFormat")),
        "genre": F.coalesce("genre", F.lit("NoGenre")),
        "discount": discount_percent("regularPrice", "salePrice"),
    })


def clean_month_sales(raw: RawSources, year: int, month: int, persist: bool = True, keyed: bool = False) -> DataFrame:
    """Cleaned sales of one calendar month from all three sources, with their ``saleKey`` if ``keyed``.

    With ``persist`` the result is written once to the shared checkpoint
    folder, so every table built from it reads the same rows.
    """
    cleaned = clean_rows(month_source_rows(raw, year, month), keyed)
    return materialize(cleaned, "clean-month") if persist else cleaned


def count_by_source(raw: RawSources, year: int, month: int) -> DataFrame:
    """Rows each source supplies to a month before deduplication, and their total."""
    spark = raw.staging.sparkSession
    counts = month_source_rows(raw, year, month).groupBy("source").agg(
        F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame([(n,) for n in SOURCE_NAMES], "source string")
    per_source = names.join(counts, "source", "left").select(
        "source", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
    total = per_source.agg(F.sum("row_count").cast("bigint").alias("row_count")).select(
        F.lit("all").alias("source"), "row_count")
    return per_source.unionByName(total)


def cross_source_duplicates(raw: RawSources, year: int, month: int) -> DataFrame:
    """Distinct month rows that arrive through two or more sources."""
    rows = month_source_rows(raw, year, month)
    grouped = rows.groupBy(*SALES_COLUMNS).agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.size("sources") >= 2).select(
        "sku", "customuerEmail", "saleDate", "quantitySold", "sources",
        F.col("copies").cast("bigint").alias("copies"))


def quarantined_rows(raw: RawSources) -> DataFrame:
    """Every source row failing a validation rule, once per failed rule, with its sale month and raw text."""
    parts = []
    for df in parsed_sources(raw).values():
        age = F.col("customerAge")
        rules = F.when(F.col("malformed"), F.array(F.lit("malformed"))).otherwise(
            F.filter(F.array(
                F.when(F.col("saleDate").isNull(), F.lit("bad_sale_date")),
                F.when(F.col("quantitySold").isNull() | (F.col("quantitySold") <= 0),
                       F.lit("bad_quantity")),
                F.when(age.isNotNull() & integer_text_to_int(age).isNull(), F.lit("bad_age")),
                F.when(F.col("customuerEmail").isNull(), F.lit("missing_email")),
            ), lambda r: r.isNotNull()))
        parts.append(df.select(
            format_year_month("saleDate").alias("sale_month"), "source", "file_name", "position",
            F.when(~F.col("malformed"), F.col("sku")).alias("sku"),
            F.explode(rules).alias("reason"), "raw"))
    return reduce(DataFrame.unionByName, parts)


def quarantine_bad_sales(raw: RawSources) -> DataFrame:
    """Every source row failing a validation rule, once per failed rule."""
    return quarantined_rows(raw).drop("sale_month", "raw")


def sale_times(raw: RawSources) -> DataFrame:
    """The raw sale time and its parsed instant for every batch source row."""
    parts = [df.select("source", F.col("raw_sale_date").alias("raw"),
                       F.col("saleDate").alias("sale_time"))
             for df in parsed_sources(raw).values()]
    return reduce(DataFrame.unionByName, parts)


def all_source_months(raw: RawSources) -> DataFrame:
    """Readable rows of every source that fall in some month, repeats kept."""
    parts = [df.where(~F.col("malformed") & F.col("saleDate").isNotNull())
             for df in parsed_sources(raw).values()]
    return reduce(DataFrame.unionByName, parts)


def sale_times_with_messages(raw: RawSources, messages: DataFrame) -> DataFrame:
    """Sale times of the three batch sources and of the order messages."""
    from salesloom.streaming.orders import message_sale_times

    return sale_times(raw).unionByName(message_sale_times(messages))


_FILE_MONTH = r"_([0-9]{4}-[0-9]{2})_"


def export_lateness(raw: RawSources) -> DataFrame:
    """Rows of the CSV and JSON exports per file month and sale month.

    Export files are monthly; a row whose sale month precedes its file's
    month arrived late.  ``months_late`` is the gap in calendar months
    (null when the file name carries no month or the row has no sale time).
    """
    parts = [df for name, df in parsed_sources(raw).items() if name != "staging"]
    rows = reduce(DataFrame.unionByName, parts).where(~F.col("malformed"))
    file_month = F.nullif(F.regexp_extract("file_name", _FILE_MONTH, 1), F.lit(""))
    sale_month = format_year_month("saleDate")
    def index(m):
        return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int")

    grouped = rows.groupBy("source", file_month.alias("file_month"), sale_month.alias("sale_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    return grouped.withColumn("months_late", (index(F.col("file_month")) - index(F.col("sale_month"))).cast("int"))


def quarantine_summary(raw: RawSources) -> DataFrame:
    """Rows set aside per source and reason, with the source's row count."""
    bad = quarantine_bad_sales(raw).groupBy("source", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    totals = reduce(DataFrame.unionByName, [
        df.groupBy("source").agg(F.count(F.lit(1)).cast("bigint").alias("source_rows"))
        for df in parsed_sources(raw).values()])
    return bad.join(totals, "source").withColumn("share", F.col("rows") / F.col("source_rows"))


def trace_sale_lineage(raw: RawSources, year: int, month: int) -> DataFrame:
    """The source rows behind a month's sales: where each stands, its sale key, and whether it is loaded.

    ``copies`` counts the month's rows with the same key over all sources;
    they become one sale.  Rows without a positive quantity are not loaded.
    """
    rows = month_source_rows(raw, year, month).select(
        "source", "file_name", "position", "sku", "saleDate", sale_key().alias("sale_key"),
        F.coalesce(F.col("quantitySold") > 0, F.lit(False)).alias("loaded"))
    copies = rows.groupBy("sale_key").agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    return rows.join(copies, "sale_key").select("source", "file_name", "position", "sku", "saleDate", "sale_key", "copies", "loaded")

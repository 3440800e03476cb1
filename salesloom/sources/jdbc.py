"""The staging table read from a relational database through JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.dates import FRENCH_MONTHS, in_month
from salesloom.schemas import SALES_COLUMNS
from salesloom.sources.sales import parse_staging


def read_staging_month(spark: SparkSession, url: str, table: str, year: int, month: int,
                       properties: dict | None = None, num_partitions: int | None = None,
                       partition_column: str | None = None, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Parsed staging rows of one month, filtered in the database first.

    The sale time is French text, so the database gets a superset
    predicate it can run (the month token and the year as substrings,
    sent as LIKE); the exact month filter runs on the parsed instant.
    ``partition_column`` with ``bounds`` and ``num_partitions`` splits the
    read into parallel range queries.
    """
    opts = dict(properties or {})
    if partition_column and bounds and num_partitions:
        opts.update({"partitionColumn": partition_column, "lowerBound": str(bounds[0]),
                     "upperBound": str(bounds[1]), "numPartitions": str(num_partitions)})
    raw = spark.read.jdbc(url, table, properties=opts)
    cols = {c.upper(): c for c in raw.columns}
    raw = raw.select(*[F.col(c).alias(c if c.upper() not in cols else cols[c.upper()]) for c in raw.columns])
    sale = F.col(cols.get("SALEDATE", "saleDate"))
    token = FRENCH_MONTHS[month - 1]
    narrowed = raw.where(sale.contains(f"{token} ") & sale.contains(f" {year:04d} "))
    renamed = narrowed.select(*[F.col(c).alias(_canonical(c)) for c in narrowed.columns])
    parsed = parse_staging(renamed)
    return parsed.where(in_month("saleDate", year, month))


def _canonical(name: str) -> str:
    by_upper = {c.upper(): c for c in SALES_COLUMNS}
    return by_upper.get(name.upper(), name)

"""The fact laid out for lookups by sale month, sku, date and id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.dates import format_year_month
from salesloom.schemas import FACT_COLUMNS
from salesloom.sinks.tables import write_clustered
from salesloom.sources.tables import Warehouse


def fact_with_sale_month(wh: Warehouse) -> DataFrame:
    """Facts plus ``saleMonth`` of their date (the earliest instant of an id stored twice)."""
    dates = wh.dates.groupBy("dateID").agg(F.min("saleDate").alias("_sd"))
    return wh.fact.join(dates, "dateID", "left").select(*FACT_COLUMNS, format_year_month("_sd").alias("saleMonth"))


def write_clustered_fact(wh: Warehouse, path: str) -> DataFrame:
    """Write the fact partitioned by month and clustered by sku and dateID; read it back."""
    write_clustered(fact_with_sale_month(wh), path, ["saleMonth"], ["sku", "dateID", "id"],
                    bloom_columns=["id", "sku"])
    spark = wh.fact.sparkSession
    return spark.read.parquet(path).select(*FACT_COLUMNS, "saleMonth")

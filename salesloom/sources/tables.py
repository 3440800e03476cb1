"""Parquet tables stored one per name under a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Warehouse:
    """The stored snowflake: fact, four direct dimensions and the lookups.

    ``lookups`` holds all seven lookup dimensions in long form
    (dimension, id, value).
    """

    fact: DataFrame
    products: DataFrame
    customers: DataFrame
    dates: DataFrame
    lookups: DataFrame

    def lookup(self, dimension: str) -> DataFrame:
        """The (id, value) rows of one lookup dimension."""
        return self.lookups.where(self.lookups.dimension == dimension).select("id", "value")


def read_warehouse(spark: SparkSession, folder: str, prefix: str = "dw_") -> Warehouse:
    """Load the stored warehouse tables named ``<prefix>fact_sales`` etc."""
    return Warehouse(
        fact=read_table(spark, folder, f"{prefix}fact_sales"),
        products=read_table(spark, folder, f"{prefix}products"),
        customers=read_table(spark, folder, f"{prefix}customers"),
        dates=read_table(spark, folder, f"{prefix}dates"),
        lookups=read_table(spark, folder, f"{prefix}lookups"),
    )


@dataclass(frozen=True)
class RawSources:
    """The three batch sales sources as landed tables."""

    staging: DataFrame
    csv_lines: DataFrame
    json_records: DataFrame


def read_raw_sources(spark: SparkSession, folder: str) -> RawSources:
    """Load the staging table, CSV lines and JSON records under ``folder``."""
    return RawSources(
        staging=read_table(spark, folder, "staging_sales"),
        csv_lines=read_table(spark, folder, "csv_sales_lines"),
        json_records=read_table(spark, folder, "json_sales_records"),
    )

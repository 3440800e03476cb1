"""Typed warehouse and mart tables in the catalog, and the clustered fact layout.

New content of a stored table is written to a new folder first.  Then the
catalog is told where the table, or one of its partitions, now lies.  A load
that fails before that leaves the old rows readable, and the new rows may be
computed from the old ones.  Folders that are no longer in use stay in the
database's location, for readers that still hold them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    """``df`` with the columns and types of ``schema``, if there is one."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]) if schema else df


def _write_aside(df: DataFrame, table: str) -> str:
    """Write the next rows of ``table`` to a new folder of its database."""
    database, name = (part.strip("`") for part in table.split("."))
    path = f"{df.sparkSession.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def _columns(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def replace_tables(tables: dict[str, DataFrame]) -> None:
    """Give each unpartitioned table new rows; none changes before all are written.

    Missing tables are created.  A stored table keeps its columns: other ones
    raise an error, before anything is written.
    """
    for table, df in tables.items():
        catalog = df.sparkSession.catalog
        if catalog.tableExists(table) and _columns(df.sparkSession.table(table).schema) != _columns(df.schema):
            raise ValueError(f"{table} has other columns than its new rows")
    written = {table: _write_aside(df, table) for table, df in tables.items()}
    for table, path in written.items():
        spark = tables[table].sparkSession
        if not spark.catalog.tableExists(table):
            spark.catalog.createTable(table, source="parquet", schema=tables[table].schema)
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")


def prepare_partition(df: DataFrame, table: str, values: dict[str, str]) -> Callable[[], None]:
    """Write the next rows of one partition; calling the result puts them in place of the stored ones.

    ``df`` has the table's columns without those of the partition.
    """
    spark, path = df.sparkSession, _write_aside(df, table)
    partition = ", ".join(f"`{column}` = '{value}'" for column, value in values.items())

    def put() -> None:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({partition}) LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {table} PARTITION ({partition}) SET LOCATION '{path}'")

    return put


def write_table(df: DataFrame, table: str, schema: T.StructType | None = None,
                mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table conformed to ``schema`` (names and types).

    Errors surface to the caller; nothing is swallowed.
    """
    out = conform(df, schema)
    if mode == "overwrite" and not partition_by:
        replace_tables({table: out})
        return
    w = out.write.mode(mode).format("parquet").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(table)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table in ``path`` and return the stored rows."""
    df.write.partitionBy(*partition_by or []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def write_clustered(df: DataFrame, path: str, partition_by: list[str], cluster_by: list[str],
                    bloom_columns: list[str] | None = None, rows_per_file: int = 1_000_000,
                    mode: str = "errorifexists") -> None:
    """Lay a table out so filters on the partition and cluster columns skip data.

    Rows are range-partitioned on (partition columns, cluster columns) and
    sorted within each task, so each file covers narrow min/max ranges of
    the cluster columns (Parquet row-group statistics prune on them); the
    partition columns become folders; bloom filters cover point lookups on
    columns whose values are not clustered.
    """
    keys = [*partition_by, *cluster_by]
    ordered = df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in keys]) \
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in keys])
    w = ordered.write.mode(mode).option("maxRecordsPerFile", rows_per_file)
    for c in bloom_columns or []:
        w = w.option(f"parquet.bloom.filter.enabled#{c}", "true")
    w.partitionBy(*partition_by).parquet(path)

"""Loads: a month into the snowflake warehouse, the mart, and incremental months.

Tables live in catalog databases as Parquet tables with declared column
types.  Dimensions are written before the fact, and the fact is built by
joining to the dimensions as written.  Every step surfaces its errors, and a
load that fails leaves all products and facts as they were.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesloom.functions.crypto import decrypt_text, encrypt_text
from salesloom.functions.dates import format_year_month
from salesloom.operators.joins import null_safe_on
from salesloom.operators.keys import asc_nulls_first, with_dense_ids
from salesloom.plans import model
from salesloom.plans.clean import clean_month_sales, quarantined_rows
from salesloom.session import materialize
from salesloom.schemas import (CUSTOMER_COLUMNS, DIM_CUSTOMER_SCHEMA, DIM_DATE_SCHEMA,
                               DIM_PRODUCT_COLUMNS, DIM_PRODUCT_SCHEMA, FACT_SCHEMA,
                               LOOKUP_DIMENSIONS, MART_PRODUCT_COLUMNS)
from salesloom.sinks.tables import conform, ensure_database, prepare_partition, replace_tables, write_table
from salesloom.sources.tables import RawSources, Warehouse

WAREHOUSE_LOOKUP_TABLES = {d: f"dim_{d}" for d in LOOKUP_DIMENSIONS}

DATE_PARTS_SCHEMA = T.StructType(DIM_DATE_SCHEMA.fields + [
    T.StructField(c, T.IntegerType(), True) for c in ("year", "month", "day", "hour", "minute")])

# A fact carries the key of its source rows.  Monthly loads and streamed orders keep theirs in parts of their own.
FACT_PARTS = ["saleMonth", "origin"]
FACT_MONTH_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField(c, T.StringType(), True)
                                                       for c in ("saleKey", *FACT_PARTS)])
BATCH, ORDERS = "batch", "orders"


def _t(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def counts_of(spark: SparkSession, tables: dict[str, str], extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per table with its row count read back from storage."""
    parts = []
    for label, table in tables.items():
        cols = [F.lit(label).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count")]
        parts.append(spark.table(table).agg(*cols))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(*(extra or {}).values(), "table_name", "row_count") if extra else out


def lookup_table(lookups: DataFrame, dimension: str) -> DataFrame:
    """``<dimension>ID`` and ``<dimension>`` columns of one lookup dimension."""
    return lookups.where(F.col("dimension") == dimension).select(
        F.col("id").cast("bigint").alias(f"{dimension}ID"), F.col("value").alias(dimension))


def lookups_from_tables(spark: SparkSession, database: str,
                        dimensions: list[str] = LOOKUP_DIMENSIONS) -> DataFrame:
    """The written lookup tables back in long form (dimension, id, value)."""
    parts = [spark.table(_t(database, f"dim_{d}")).select(
        F.lit(d).alias("dimension"), F.col(f"{d}ID").alias("id"), F.col(d).alias("value"))
        for d in dimensions]
    return reduce(DataFrame.unionByName, parts)


def _schemas() -> dict[str, T.StructType]:
    lookups = {table: T.StructType([T.StructField(f"{dim}ID", T.LongType()), T.StructField(dim, T.StringType())])
               for dim, table in WAREHOUSE_LOOKUP_TABLES.items()}
    return {**lookups, "dim_customers": DIM_CUSTOMER_SCHEMA, "dim_date": DATE_PARTS_SCHEMA,
            "dim_products": DIM_PRODUCT_SCHEMA, "fact_sales": FACT_MONTH_SCHEMA}


WAREHOUSE_TABLES = _schemas()


def write(df: DataFrame, database: str, name: str, mode: str = "overwrite") -> None:
    """Write one of the eleven tables with its declared columns."""
    write_table(df, _t(database, name), WAREHOUSE_TABLES[name], mode,
                partition_by=FACT_PARTS if name == "fact_sales" else None)


def create_warehouse(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database and those of its eleven tables that do not exist yet, empty."""
    ensure_database(spark, database, location)
    for name, schema in WAREHOUSE_TABLES.items():
        if not spark.catalog.tableExists(_t(database, name)):
            write(spark.createDataFrame([], schema), database, name)


def adopt_warehouse(spark: SparkSession, wh: Warehouse, database: str, key: Column,
                    location: str | None = None) -> None:
    """Copy a stored warehouse with plain emails into the eleven tables that monthly loads extend."""
    ensure_database(spark, database, location)
    for dim, table in WAREHOUSE_LOOKUP_TABLES.items():
        write(lookup_table(wh.lookups, dim), database, table)
    write(wh.customers.withColumn("customuerEmail", encrypt_text("customuerEmail", key)), database, "dim_customers")
    write(model.with_date_parts(wh.dates), database, "dim_date")
    write(wh.products, database, "dim_products")
    dates = wh.dates.groupBy("dateID").agg(F.min("saleDate").alias("_sd"))
    write(wh.fact.join(dates, "dateID", "left").withColumns({
        "saleMonth": format_year_month("_sd"), "saleKey": F.lit(None), "origin": F.lit(BATCH)}), database, "fact_sales")


def _new_members(candidates: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Candidates equal (null-safely) to no stored member."""
    known = stored.select(*[F.col(c).alias(f"_s_{c}") for c in columns])
    return candidates.join(known, null_safe_on(candidates, known, [(c, f"_s_{c}") for c in columns]), "left_anti")


def _next_id(df: DataFrame, col: str) -> int:
    return (df.agg(F.max(col)).first()[0] or 0) + 1


def _with_month_products(stored: DataFrame, month: DataFrame) -> DataFrame:
    """Stored products, with the month's version of each sku in place of rows that differ from it."""
    version = F.struct(*DIM_PRODUCT_COLUMNS)
    old = stored.groupBy(F.col("sku").alias("_sku")).agg(F.min(version).alias("_low"), F.max(version).alias("_high"))
    same = version.eqNullSafe(F.col("_low")) & version.eqNullSafe(F.col("_high"))
    changed = materialize(month.join(old, month["sku"].eqNullSafe(old["_sku"]), "left").where(~same)
                          .select(*DIM_PRODUCT_COLUMNS), "changed-products")
    return _new_members(stored, changed, ["sku"]).select(*DIM_PRODUCT_COLUMNS).unionByName(changed)


def _prepare_facts(database: str, period: str, facts: DataFrame) -> Callable[[], None]:
    """Write ``facts``; calling the result makes them the only ones that monthly loads keep for ``period``."""
    schema = T.StructType([f for f in FACT_MONTH_SCHEMA.fields if f.name not in FACT_PARTS])
    return prepare_partition(conform(facts, schema), _t(database, "fact_sales"), {"saleMonth": period, "origin": BATCH})


def _add_lookups(spark: SparkSession, sales: DataFrame, database: str) -> DataFrame:
    """Append the lookup values that are not stored yet; returns all."""
    stored = lookups_from_tables(spark, database)
    fresh = _new_members(model.lookup_members(sales), stored, ["dimension", "value"])
    last = stored.groupBy(F.col("dimension").alias("_of")).agg(F.max("id").alias("_last"))
    order = Window.partitionBy("dimension").orderBy(F.col("value").asc_nulls_first())
    fresh = materialize(fresh.join(last, F.col("dimension") == F.col("_of"), "left").select(
        "dimension", (F.coalesce("_last", F.lit(0)) + F.row_number().over(order)).alias("id"), "value"), "new-lookups")
    for dim in [r["dimension"] for r in fresh.select("dimension").distinct().collect()]:  # seven at most
        write(lookup_table(fresh, dim), database, WAREHOUSE_LOOKUP_TABLES[dim], "append")
    return lookups_from_tables(spark, database)


def _add_customers(spark: SparkSession, sales: DataFrame, database: str, key: Column) -> DataFrame:
    """Append the customers that are not stored yet; returns those of ``sales``, with plain emails.

    Only stored customers that agree with one of ``sales`` in the other
    columns are decrypted, and one more to make sure that the key is right.
    """
    stored = spark.table(_t(database, "dim_customers"))
    stored.where("customuerEmail is not null").limit(1).select(decrypt_text("customuerEmail", key, strict=True)).collect()
    plain = [c for c in CUSTOMER_COLUMNS if c != "customuerEmail"]
    members = sales.select(*CUSTOMER_COLUMNS).distinct()
    alike = members.select(*[F.col(c).alias(f"_m_{c}") for c in plain]).distinct()
    known = materialize(stored.join(alike, null_safe_on(stored, alike, [(c, f"_m_{c}") for c in plain]), "left_semi")
                        .withColumn("customuerEmail", decrypt_text("customuerEmail", key, strict=True)), "known-customers")
    new = with_dense_ids(_new_members(members, known, CUSTOMER_COLUMNS), asc_nulls_first(CUSTOMER_COLUMNS), "customerID",
                         _next_id(stored, "customerID"))
    write(new.withColumn("customuerEmail", encrypt_text("customuerEmail", key)), database, "dim_customers", "append")
    return known.unionByName(new)


def _add_dates(spark: SparkSession, sales: DataFrame, database: str) -> DataFrame:
    """Append the sale instants that are not stored yet; returns all."""
    dates = spark.table(_t(database, "dim_date"))
    new = _new_members(sales.select("saleDate").where(F.col("saleDate").isNotNull()).distinct(), dates, ["saleDate"])
    new = with_dense_ids(new, [F.col("saleDate").asc()], "dateID", _next_id(dates, "dateID"))
    write(model.with_date_parts(new), database, "dim_date", "append")
    return spark.table(_t(database, "dim_date"))


def _products_of(sales: DataFrame, lookups: DataFrame) -> DataFrame:
    return model.build_dim_products(sales, lookups).select(*[F.col(f.name).cast(f.dataType) for f in DIM_PRODUCT_SCHEMA.fields])


def add_month(spark: SparkSession, sales: DataFrame, year: int, month: int, database: str, key: Column) -> None:
    """Add one month's cleaned ``sales`` (with their keys) to a warehouse, dimensions first.

    New lookup values, customers and instants are appended with ids after the
    stored maximum; stored ids never change.  A product sold again takes its
    new version.  The month's facts replace those that were loaded for the
    month before, so a repeated load changes nothing; facts of streamed orders
    stay.  Emails are encrypted as customers are written and compared in plain
    text; a wrong key fails the load.  Facts and products are exchanged last,
    once both are written; members that a failed load has added are found again
    by the next one.
    """
    period = f"{year:04d}-{month:02d}"
    if sales.isEmpty():
        _prepare_facts(database, period, spark.createDataFrame([], FACT_MONTH_SCHEMA))()
        return
    lookups = _add_lookups(spark, sales, database)
    customers = _add_customers(spark, sales, database, key)
    dates = _add_dates(spark, sales, database)
    replaced = F.col("saleMonth").eqNullSafe(F.lit(period)) & (F.col("origin") == BATCH)
    others = spark.table(_t(database, "fact_sales")).where(~replaced)
    put_facts = _prepare_facts(database, period,
                               model.build_fact_sales(sales, customers, dates, lookups, _next_id(others, "id")))
    write(_with_month_products(spark.table(_t(database, "dim_products")), _products_of(sales, lookups)), database, "dim_products")
    put_facts()


def add_orders(spark: SparkSession, sales: DataFrame, database: str, key: Column) -> None:
    """Append the cleaned orders ``sales`` (with their keys) that the warehouse does not hold yet.

    Dimensions come before facts, as in :func:`add_month`, but a stored
    product keeps its version.  An order whose key is stored among the orders
    of its month is skipped, so a batch can be given again after a failure at
    any point.
    """
    months = sales.select(format_year_month("saleDate").alias("saleMonth")).distinct()
    stored = spark.table(_t(database, "fact_sales")).where(F.col("origin") == ORDERS).join(months, "saleMonth", "left_semi")
    new = materialize(sales.join(stored.select("saleKey"), "saleKey", "left_anti"), "new-orders")
    if new.isEmpty():
        return
    lookups = _add_lookups(spark, new, database)
    customers = _add_customers(spark, new, database, key)
    dates = _add_dates(spark, new, database)
    products = spark.table(_t(database, "dim_products"))
    write(materialize(_new_members(_products_of(new, lookups), products, ["sku"]), "new-products"), database, "dim_products", "append")
    facts = model.build_fact_sales(new, customers, dates, lookups, _next_id(spark.table(_t(database, "fact_sales")), "id"))
    write(facts.withColumn("origin", F.lit(ORDERS)), database, "fact_sales", "append")


def warehouse_counts(spark: SparkSession, database: str) -> DataFrame:
    """One row per warehouse table with its row count."""
    return counts_of(spark, {name: _t(database, name) for name in WAREHOUSE_TABLES})


def load_warehouse_month(spark: SparkSession, raw: RawSources, year: int, month: int,
                         database: str, key: Column, location: str | None = None) -> DataFrame:
    """Clean one month and add it to the eleven-table warehouse, which is created when missing."""
    create_warehouse(spark, database, location)
    add_month(spark, clean_month_sales(raw, year, month, keyed=True), year, month, database, key)
    return warehouse_counts(spark, database)


def growth(spark: SparkSession, database: str, before: dict[str, int]) -> list[tuple[str, int, int]]:
    """(table, rows, rows added since ``before``) of the eleven tables."""
    return [(name, n, n - before.get(name, 0)) for name, n in warehouse_counts(spark, database).collect()]


def read_loaded_warehouse(spark: SparkSession, database: str) -> Warehouse:
    """A warehouse written by :func:`load_warehouse_month`, in the stored-warehouse shape."""
    return Warehouse(
        fact=spark.table(_t(database, "fact_sales")),
        products=spark.table(_t(database, "dim_products")),
        customers=spark.table(_t(database, "dim_customers")),
        dates=spark.table(_t(database, "dim_date")).select("dateID", "saleDate"),
        lookups=lookups_from_tables(spark, database),
    )


MART_TABLES = ["dim_department", "dim_products", "dim_customers", "dim_date", "dim_paymentMethod",
               "fact_sales"]


def load_data_mart(spark: SparkSession, wh: Warehouse, database: str,
                   location: str | None = None) -> DataFrame:
    """Publish the mart from a stored warehouse: six tables, nothing filtered.

    The tables change after all six are written, so a failure leaves the last mart whole.
    """
    ensure_database(spark, database, location)
    tables = {
        "dim_department": conform(lookup_table(wh.lookups, "department"), WAREHOUSE_TABLES["dim_department"]),
        "dim_paymentMethod": conform(lookup_table(wh.lookups, "paymentMethod"), WAREHOUSE_TABLES["dim_paymentMethod"]),
        "dim_products": conform(wh.products, T.StructType([DIM_PRODUCT_SCHEMA[c] for c in MART_PRODUCT_COLUMNS])),
        "dim_customers": conform(wh.customers, DIM_CUSTOMER_SCHEMA),
        "dim_date": conform(wh.dates, DIM_DATE_SCHEMA),
        "fact_sales": conform(wh.fact, FACT_SCHEMA),
    }
    replace_tables({_t(database, name): rows for name, rows in tables.items()})
    return counts_of(spark, {n: _t(database, n) for n in MART_TABLES})


def run_monthly_batch(spark: SparkSession, raw: RawSources, year: int, month: int,
                      warehouse_db: str, mart_db: str, key: Column,
                      warehouse_location: str | None = None, mart_location: str | None = None) -> DataFrame:
    """Load the warehouse for one month, then (only on success) publish the mart.

    The month's bad source rows are kept in the warehouse's ``quarantine_sales``.
    """
    quarantine_month(spark, raw, year, month, warehouse_db, warehouse_location)
    wh_counts = load_warehouse_month(spark, raw, year, month, warehouse_db, key, warehouse_location)
    wh_counts = wh_counts.select(F.lit("warehouse").alias("layer"), "table_name", "row_count")
    mart_counts = load_data_mart(spark, read_loaded_warehouse(spark, warehouse_db), mart_db, mart_location)
    mart_counts = mart_counts.select(F.lit("mart").alias("layer"), "table_name", "row_count")
    return wh_counts.unionByName(mart_counts)


# Names under which the stored warehouse knows the tables.
STORED_NAMES = {**{table: f"dw_lookups.{dim}" for dim, table in WAREHOUSE_LOOKUP_TABLES.items()},
                "dim_customers": "dw_customers", "dim_date": "dw_dates", "dim_products": "dw_products",
                "fact_sales": "dw_fact_sales"}


def load_incremental_month(spark: SparkSession, raw: RawSources, year: int, month: int,
                           database: str, key: Column) -> DataFrame:
    """Add one month to an existing warehouse and report how each table grew."""
    before = dict(map(tuple, warehouse_counts(spark, database).collect()))
    add_month(spark, clean_month_sales(raw, year, month, keyed=True), year, month, database, key)
    rows = [(STORED_NAMES[name], n, added) for name, n, added in growth(spark, database, before)]
    return spark.createDataFrame(rows, "table_name string, rows_after bigint, rows_added bigint")


def quarantine_month(spark: SparkSession, raw: RawSources, year: int, month: int, database: str,
                     location: str | None = None) -> DataFrame:
    """Keep the month's bad source rows, and those without a sale time, in the table ``quarantine_sales``.

    Rows of other months stay; the month's and the undated ones are replaced.
    """
    ensure_database(spark, database, location)
    table, period = _t(database, "quarantine_sales"), f"{year:04d}-{month:02d}"
    claimed = F.col("sale_month").isNull() | (F.col("sale_month") == period)
    rows = quarantined_rows(raw).where(claimed)
    if spark.catalog.tableExists(table):
        rows = rows.unionByName(spark.table(table).where(~claimed))
    write_table(rows, table)
    return spark.table(table)

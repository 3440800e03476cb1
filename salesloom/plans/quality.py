"""Data-quality assertions over the stored warehouse.

Each check returns rows of (check_name, table_name, expected, actual,
passed).  A failing check yields ``passed = false`` and never stops the
others; nothing is deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.schemas import PRODUCT_LOOKUPS
from salesloom.sources.tables import Warehouse

# Expected member counts of five lookup dimensions in the loaded warehouse.
EXPECTED_LOOKUP_SIZES = {"format": 13, "class": 65, "subclass": 173, "department": 12, "genre": 80}

PRODUCT_CRITICAL_COLUMNS = ["sku", "name", "typeID", "formatID", "classID", "subclassID",
                            "departmentID", "genreID"]


def _row(check: str, table: str, expected: Column | int, actual: Column, passed: Column) -> list[Column]:
    return [F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
            (expected if isinstance(expected, Column) else F.lit(expected)).cast("bigint").alias("expected"),
            actual.cast("bigint").alias("actual"), passed.alias("passed")]


def check_not_empty(wh: Warehouse) -> DataFrame:
    """The fact and the product dimension hold rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(
        *_row("not_empty", name, 0, F.col("n"), F.col("n") > 0))
        for name, df in (("fact_sales", wh.fact), ("dim_products", wh.products))]
    return reduce(DataFrame.unionByName, parts)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Number of distinct non-null values stored more than once."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("c"))
    return counts.agg(F.count_if(F.col("c") > 1).alias("n"))


def check_unique(wh: Warehouse) -> DataFrame:
    """No repeated sku in products and no repeated type in the type lookup."""
    sku = repeated_values(wh.products, "sku").select(
        *_row("unique_sku", "dim_products", 0, F.col("n"), F.col("n") == 0))
    typ = repeated_values(wh.lookup("type"), "value").select(
        *_row("unique_type", "dim_type", 0, F.col("n"), F.col("n") == 0))
    return sku.unionByName(typ)


def check_members_referenced(wh: Warehouse) -> DataFrame:
    """Every product row has at least one sale."""
    sold = wh.fact.select("sku").where(F.col("sku").isNotNull()).distinct()
    unsold = wh.products.join(sold, "sku", "left_anti")
    return unsold.agg(F.count(F.lit(1)).alias("n")).select(
        *_row("products_sold", "dim_products", 0, F.col("n"), F.col("n") == 0))


def check_not_null(wh: Warehouse) -> DataFrame:
    """No product lacks its sku, name or any of its six lookup ids."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in PRODUCT_CRITICAL_COLUMNS])
    return wh.products.agg(F.count_if(any_null).alias("n")).select(
        *_row("products_not_null", "dim_products", 0, F.col("n"), F.col("n") == 0))


def check_completeness(wh: Warehouse, expected: dict[str, int] = EXPECTED_LOOKUP_SIZES) -> DataFrame:
    """Exact size of five lookup dimensions, and no null id or value in them.

    One pass over the lookups computes both measures for every dimension.
    """
    spark = wh.lookups.sparkSession
    dims = spark.createDataFrame(list(expected.items()), "dimension string, expected bigint")
    stats = wh.lookups.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull() | F.col("value").isNull()).alias("nulls"))
    joined = dims.join(stats, "dimension", "left").select(
        "dimension", "expected", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("nulls", F.lit(0)).alias("nulls"))
    table = F.concat(F.lit("dim_"), F.col("dimension"))
    size = joined.select(F.lit("row_count").alias("check_name"), table.alias("table_name"),
                         F.col("expected").cast("bigint").alias("expected"),
                         F.col("rows").cast("bigint").alias("actual"),
                         (F.col("rows") == F.col("expected")).alias("passed"))
    nulls = joined.select(F.lit("null_members").alias("check_name"), table.alias("table_name"),
                          F.lit(0).cast("bigint").alias("expected"),
                          F.col("nulls").cast("bigint").alias("actual"),
                          (F.col("nulls") == 0).alias("passed"))
    return size.unionByName(nulls)


def quality_report(wh: Warehouse) -> DataFrame:
    """All sixteen assertions as one table."""
    return reduce(DataFrame.unionByName, [
        check_not_empty(wh), check_unique(wh), check_members_referenced(wh),
        check_not_null(wh), check_completeness(wh)])


def _pk_violations(df: DataFrame, column: str) -> DataFrame:
    stats = df.groupBy(column).agg(F.count(F.lit(1)).alias("c"))
    return stats.agg((F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("c"))), F.lit(0))
                      + F.count_if(F.col(column).isNotNull() & (F.col("c") > 1))).alias("violations"))


def orphan_keys(child: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Rows of ``child`` whose non-null key has no parent, for each key column, in one pass.

    ``parents`` maps a key column to a one-column frame of stored keys.  Keys
    are counted per value first, so a hot key reaches the anti join as one row.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("key")) for c in parents]))
    used = child.select(keys.alias("k")).select("k.*").where(F.col("key").isNotNull()).groupBy("column", "key").agg(
        F.count(F.lit(1)).alias("n"))
    stored = reduce(DataFrame.unionByName, [
        df.select(F.lit(c).alias("column"), F.col(df.columns[0]).cast("string").alias("key"))
        for c, df in parents.items()])
    orphans = used.join(stored, ["column", "key"], "left_anti")
    counts = orphans.agg(F.array(*[
        F.struct(F.lit("foreign").alias("kind"), F.lit(f"{table}.{c}").alias("column"),
                 F.coalesce(F.sum(F.when(F.col("column") == c, F.col("n"))), F.lit(0)).alias("violations"))
        for c in parents]).alias("v"))
    return counts.select(F.inline("v"))


def check_key_constraints(wh: Warehouse) -> DataFrame:
    """Duplicate or null primary keys and orphan foreign keys of the warehouse."""
    def tag(df: DataFrame, kind: str, column: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.lit(column).alias("column"),
                         F.col("violations").cast("bigint").alias("violations"))

    parts = [
        tag(_pk_violations(wh.products, "sku"), "primary", "dw_products.sku"),
        tag(_pk_violations(wh.customers, "customerID"), "primary", "dw_customers.customerID"),
        tag(_pk_violations(wh.dates, "dateID"), "primary", "dw_dates.dateID"),
        tag(_pk_violations(wh.fact, "id"), "primary", "dw_fact_sales.id"),
    ]
    dims = PRODUCT_LOOKUPS + ["paymentMethod"]
    for dim in dims:
        parts.append(tag(_pk_violations(wh.lookup(dim), "id"), "primary", f"dw_lookups.{dim}.id"))
    parts.append(orphan_keys(wh.fact, "dw_fact_sales", {
        "sku": wh.products.select("sku"), "customerID": wh.customers.select("customerID"),
        "dateID": wh.dates.select("dateID"), "paymentMethodID": wh.lookup("paymentMethod").select("id")}))
    parts.append(orphan_keys(wh.products, "dw_products", {
        f"{dim}ID": wh.lookup(dim).select("id") for dim in PRODUCT_LOOKUPS}))
    return reduce(DataFrame.unionByName, parts)

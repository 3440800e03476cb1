"""A year of sales into the warehouse in one pass over the sources.

Loading twelve months one after the other numbers a member in the month that
first has it, after those of the months before.  Ordering all members by
their first month and then by their values gives the same ids at once.

The wide product columns are only read where products and lookup values are
found, which repeated sales do not change.  Repeats are removed from the
narrow columns that facts need, by the sales' keys, in the same exchange that
brings the facts into time order and numbers them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesloom.functions.crypto import encrypt_text
from salesloom.functions.dates import format_year_month, month_bounds
from salesloom.functions.sale_key import sale_key
from salesloom.operators.keys import asc_nulls_first, with_dense_ids
from salesloom.plans import model, warehouse
from salesloom.plans.clean import all_source_months, clean_rows, clean_values
from salesloom.schemas import CUSTOMER_COLUMNS, LOOKUP_DIMENSIONS, SALES_COLUMNS
from salesloom.session import materialize
from salesloom.sources.tables import RawSources

_FIRST = "firstMonth"


def _year_rows(raw: RawSources, year: int) -> DataFrame:
    start, end = month_bounds(year, 1)[0], month_bounds(year, 12)[1]
    return all_source_months(raw).where((F.col("saleDate") >= start) & (F.col("saleDate") < end))


def clean_year_sales(raw: RawSources, year: int) -> DataFrame:
    """The cleaned sales of all months of a year, with their keys and the column ``saleMonth``."""
    sales = clean_rows(_year_rows(raw, year), keyed=True)
    return materialize(sales.withColumn("saleMonth", format_year_month("saleDate")), "clean-year")


def _fill_warehouse(rows: DataFrame, year: int, database: str, key: Column) -> DataFrame:
    """Write the eleven tables, dimensions first; returns (table_name, month, n), the rows that each month adds."""
    # The key's 32 bytes take half the room of its text.
    keyed = rows.select(*SALES_COLUMNS, F.unhex(sale_key()).alias("saleKey"))
    rows = materialize(clean_values(keyed), "year-rows")
    in_time = ["saleDate", "saleKey"]
    sales = with_dense_ids(model.fact_measures(rows), [F.col(c) for c in in_time], "id", once_per=in_time)

    first = F.min(F.month("saleDate")).alias(_FIRST)
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in LOOKUP_DIMENSIONS]))
    values = rows.select("saleDate", pairs.alias("p")).groupBy("p.dimension", "p.value").agg(first)
    order = Window.partitionBy("dimension").orderBy(_FIRST, F.col("value").asc_nulls_first())  # as few as the categories
    lookups = materialize(values.withColumn("id", F.row_number().over(order).cast("bigint")), "lookups")
    for dimension, table in warehouse.WAREHOUSE_LOOKUP_TABLES.items():
        warehouse.write(warehouse.lookup_table(lookups, dimension), database, table)

    members = sales.groupBy(*CUSTOMER_COLUMNS).agg(first)
    customers = with_dense_ids(members, [F.col(_FIRST), *asc_nulls_first(CUSTOMER_COLUMNS)], "customerID")
    warehouse.write(customers.withColumn("customuerEmail", encrypt_text("customuerEmail", key)), database, "dim_customers")

    dates = with_dense_ids(sales.select("saleDate").distinct(), [F.col("saleDate")], "dateID")
    warehouse.write(model.with_date_parts(dates), database, "dim_date")

    # A product has its version of the last month that sold it.
    last_first = -(F.year("saleDate") * 12 + F.month("saleDate"))
    warehouse.write(model.build_dim_products(rows, lookups, last_first), database, "dim_products")

    facts = model.build_fact_sales(sales, customers, dates, lookups, unique_keys=True)
    warehouse.write(facts.withColumns({"saleKey": F.lower(F.hex("saleKey")), "origin": F.lit(warehouse.BATCH)}), database, "fact_sales")

    added = {"dim_customers": customers.select(_FIRST), "dim_date": dates.select(F.month("saleDate")),
             "dim_products": sales.groupBy("sku").agg(first).select(_FIRST), "fact_sales": sales.select(F.month("saleDate")),
             **{table: lookups.where(F.col("dimension") == d).select(_FIRST)
                for d, table in warehouse.WAREHOUSE_LOOKUP_TABLES.items()}}
    period = F.format_string("%04d-%02d", F.lit(year), "month").alias("month")
    return reduce(DataFrame.unionByName, [
        new.toDF("month").groupBy("month").agg(F.count(F.lit(1)).alias("n")).select(F.lit(table).alias("table_name"), period, "n")
        for table, new in added.items()])


def load_warehouse_year(spark: SparkSession, raw: RawSources, year: int, database: str, key: Column,
                        location: str | None = None) -> DataFrame:
    """Load January to December of ``year``; one row per month and table with the rows it added and has then.

    An empty warehouse is filled in one pass, with the members and ids that
    twelve monthly loads give.  One that holds rows takes the months one by
    one.
    """
    warehouse.create_warehouse(spark, database, location)
    periods = [f"{year:04d}-{month:02d}" for month in range(1, 13)]
    before = dict(map(tuple, warehouse.warehouse_counts(spark, database).collect()))
    if any(before.values()):
        sales, rows = clean_year_sales(raw, year), []
        for month, period in enumerate(periods, 1):
            warehouse.add_month(spark, sales.where(F.col("saleMonth") == period).drop("saleMonth"), year, month, database, key)
            grown = warehouse.growth(spark, database, before)
            rows += [(period, name, added, n) for name, n, added in grown]
            before = {name: n for name, n, _ in grown}
        return spark.createDataFrame(rows, "month string, table_name string, rows_added bigint, rows_after bigint")
    added = materialize(_fill_warehouse(_year_rows(raw, year), year, database, key), "year-growth")
    grid = spark.createDataFrame([(p, t) for p in periods for t in warehouse.WAREHOUSE_TABLES], "month string, table_name string")
    so_far = Window.partitionBy("table_name").orderBy("month")  # twelve rows
    return grid.join(added, ["month", "table_name"], "left").select(
        "month", "table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_added"),
        F.coalesce(F.sum("n").over(so_far), F.lit(0)).cast("bigint").alias("rows_after"))

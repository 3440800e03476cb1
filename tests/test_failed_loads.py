"""Loads that fail part way, and tables that take new rows while they are read."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from salesloom.plans import clean, model, warehouse
from salesloom.session import scratch_path
from salesloom.sinks.tables import ensure_database, replace_tables, write_table
from salesloom.sources.tables import RawSources, read_raw_sources, read_warehouse


@pytest.fixture
def database(spark):
    name = f"test_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, name, scratch_path(spark, name))
    return name


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def _failing(df, column: str):
    return df.withColumn(column, F.when(F.rand() >= 0, F.raise_error(F.lit("broken on purpose"))).otherwise(F.col(column)))


def test_new_rows_may_come_from_the_stored_ones(spark, database):
    table = f"`{database}`.`numbers`"
    write_table(spark.range(3), table)
    before = spark.table(table)
    write_table(spark.table(table).unionByName(spark.range(3, 5)), table)
    assert _rows(spark.table(table)) == [(i,) for i in range(5)]
    assert before.count() == 3  # a reader keeps the rows it began with
    write_table(spark.range(9, 10), table, mode="append")
    assert spark.table(table).count() == 6
    with pytest.raises(ValueError, match="other columns"):
        write_table(spark.range(1).toDF("n"), table)
    with pytest.raises(Exception, match="broken on purpose"):
        replace_tables({table: spark.range(1), f"`{database}`.`others`": _failing(spark.range(1), "id")})
    assert spark.table(table).count() == 6 and not spark.catalog.tableExists(f"{database}.others")


def test_a_failed_month_leaves_products_and_facts(spark, sf0001, database, monkeypatch):
    key = F.lit(bytearray(b"0123456789abcdef"))  # made up for the test
    raw = read_raw_sources(spark, sf0001)
    few = RawSources(raw.staging.where("saleDate rlike '^(mars|mai) '"), raw.csv_lines.limit(0), raw.json_records.limit(0))
    months = {m: clean.clean_month_sales(few, 2023, m, keyed=True) for m in (3, 5)}
    assert all(sales.count() for sales in months.values())
    warehouse.create_warehouse(spark, database)
    warehouse.add_month(spark, months[3], 2023, 3, database, key)
    tables = {name: _rows(spark.table(f"{database}.{name}")) for name in ("dim_products", "fact_sales")}

    build_products, build_facts = model.build_dim_products, model.build_fact_sales
    monkeypatch.setattr(model, "build_dim_products", lambda *a, **k: _failing(build_products(*a, **k), "name"))
    with pytest.raises(Exception, match="broken on purpose"):
        warehouse.add_month(spark, months[5], 2023, 5, database, key)
    monkeypatch.setattr(model, "build_dim_products", build_products)
    monkeypatch.setattr(model, "build_fact_sales", lambda *a, **k: _failing(build_facts(*a, **k), "sku"))
    for month in (3, 5):  # the stored month as well
        with pytest.raises(Exception, match="broken on purpose"):
            warehouse.add_month(spark, months[month], 2023, month, database, key)
    assert tables == {name: _rows(spark.table(f"{database}.{name}")) for name in tables}

    monkeypatch.setattr(model, "build_fact_sales", build_facts)
    warehouse.add_month(spark, months[5], 2023, 5, database, key)
    assert spark.table(f"{database}.fact_sales").count() == months[3].count() + months[5].count()
    customers = spark.table(f"{database}.dim_customers")
    assert customers.select("customerID").distinct().count() == customers.count()


def test_a_failed_mart_leaves_the_last_one(spark, sf0001, database):
    wh = read_warehouse(spark, sf0001)
    counts = warehouse.load_data_mart(spark, wh, database).collect()
    broken = type(wh)(_failing(wh.fact, "sku"), wh.products.limit(1), wh.customers, wh.dates, wh.lookups)
    with pytest.raises(Exception, match="broken on purpose"):
        warehouse.load_data_mart(spark, broken, database)
    assert warehouse.counts_of(spark, {r.table_name: f"{database}.{r.table_name}" for r in counts}).collect() == counts

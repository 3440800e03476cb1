"""Yearly loads, streamed orders, published topics, sale keys and the merged customer history."""

from __future__ import annotations

import random
import uuid

import pytest
from pyspark.sql import functions as F

from salesloom import jobs
from salesloom.functions.crypto import decrypt_text
from salesloom.functions.sale_key import sale_key
from salesloom.operators import keys
from salesloom.plans import clean, warehouse, year_load
from salesloom.plans.catalogue import current_catalogue
from salesloom.schemas import SALES_COLUMNS, TOPIC_SCHEMA
from salesloom.session import materialize, scratch_path
from salesloom.sources.tables import RawSources, read_raw_sources, read_warehouse
from salesloom.streaming import order_facts, orders, sinks


@pytest.fixture(scope="module")
def key():
    return F.lit(bytearray(b"0123456789abcdef"))  # made up for the test


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def _database(spark) -> tuple[str, str]:
    return f"test_{uuid.uuid4().hex[:8]}", scratch_path(spark, "wh")


def test_a_year_in_one_pass_equals_monthly_loads(spark, sf0001, key):
    raw = read_raw_sources(spark, sf0001)
    few = RawSources(raw.staging.where("saleDate rlike '^(mars|mai) '"), raw.csv_lines.where("line_no < 60"), raw.json_records.limit(0))
    (at_once, place), (monthly, other) = _database(spark), _database(spark)
    report = {tuple(r)[:2]: tuple(r)[2:] for r in year_load.load_warehouse_year(spark, few, 2023, at_once, key, place).collect()}
    assert len(report) == 12 * 11
    warehouse.create_warehouse(spark, monthly, other)
    sales = year_load.clean_year_sales(few, 2023)
    months = sorted(r[0] for r in sales.select("saleMonth").distinct().collect())
    before = dict.fromkeys(warehouse.WAREHOUSE_TABLES, 0)
    for period in months[:4]:
        warehouse.add_month(spark, sales.where(F.col("saleMonth") == period), 2023, int(period[5:]), monthly, key)
        grown = warehouse.growth(spark, monthly, before)
        assert all(report[period, name] == (added, n) for name, n, added in grown), period
        before = {name: n for name, n, _ in grown}
    assert len(months) >= 3
    last = months[min(4, len(months)) - 1]

    def members(database: str, table: str) -> set[tuple]:
        rows = spark.table(f"{database}.{table}")
        return set(map(tuple, (rows.withColumn("customuerEmail", decrypt_text("customuerEmail", key))
                               if table == "dim_customers" else rows).collect()))

    for table in warehouse.WAREHOUSE_TABLES:
        if table not in ("fact_sales", "dim_products"):
            assert members(monthly, table) <= members(at_once, table), table
    columns = ["sku", "customerID", "dateID", "paymentMethodID", "saleKey", "totalPrice", "saleMonth"]
    stored = spark.table(f"{at_once}.fact_sales").where(F.col("saleMonth") <= last)
    assert _rows(stored.select(columns)) == _rows(spark.table(f"{monthly}.fact_sales").select(columns))
    if len(months) <= 4:
        assert members(monthly, "dim_products") == members(at_once, "dim_products")


def test_repeated_rows_are_removed_while_they_are_numbered(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(keys, "materialize", lambda df: staged.append(df) or materialize(df))
    rows = [(2, "b", 1.5), (1, "z", 0.5), (2, "a", 2.5), (2, "b", 1.5), (1, "z", 0.5), (3, None, 3.5), (3, None, 3.5)]
    df = spark.createDataFrame(rows, "day int, key string, price double").repartition(3)
    numbered = keys.with_dense_ids(df, [F.col("day"), F.col("key")], "id", once_per=["day", "key"])
    assert _rows(numbered.select("id", "day", "key", "price")) == [(1, 1, "z", 0.5), (2, 2, "a", 2.5), (3, 2, "b", 1.5), (4, 3, None, 3.5)]
    plan = staged[0]._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan and "hashpartitioning" not in plan


def test_yearly_load_moves_no_product_columns_with_its_sales(spark, sf0001, key, monkeypatch):
    numbered = []
    monkeypatch.setattr(year_load, "with_dense_ids", lambda df, *args, **kw: numbered.append(df.columns) or keys.with_dense_ids(df, *args, **kw))
    raw = read_raw_sources(spark, sf0001)
    few = RawSources(raw.staging.limit(0), raw.csv_lines.where("line_no < 20"), raw.json_records.limit(0))
    twice = RawSources(few.staging, few.csv_lines.unionByName(few.csv_lines), few.json_records)
    counts = []
    for source in (few, twice):
        database, place = _database(spark)
        counts.append(_rows(year_load.load_warehouse_year(spark, source, 2023, database, key, place)))
    assert counts[0] == counts[1]  # repeats change nothing
    sales = next(columns for columns in numbered if "quantitySold" in columns)
    assert not {"name", "shortDescription", "image", "url"} & set(sales)


def test_streamed_orders_are_added_once(spark, sf0001, key):
    database, place = _database(spark)
    wh = read_warehouse(spark, sf0001)
    warehouse.adopt_warehouse(spark, wh, database, key, place)
    typed = orders.orders_from_topic(spark.read.parquet(f"{sf0001}/order_messages.parquet"))
    writer = order_facts.WarehouseWriter(database, key)
    writer(typed, 0)
    counts = warehouse.warehouse_counts(spark, database).collect()
    facts = order_facts.streamed_facts(spark, database)
    wanted = order_facts.order_sales(typed)
    assert _rows(facts.select("sku", "saleDate", "quantitySold", "totalPrice")) == \
        _rows(wanted.select("sku", "saleDate", "quantitySold", "totalPrice"))
    assert facts.select("id").distinct().count() == wanted.count() and facts.where("customerID is null or dateID is null").count() == 0
    assert facts.agg(F.min("id")).first()[0] > wh.fact.agg(F.max("id")).first()[0]
    writer(typed, 0)  # as after a failure
    assert warehouse.warehouse_counts(spark, database).collect() == counts
    # A monthly load of the same month leaves them in place.
    warehouse.add_month(spark, wanted.limit(0), 2024, 1, database, key)
    assert warehouse.warehouse_counts(spark, database).collect() == counts


def test_published_batches_keep_their_message_ids(spark, odd):
    topic = sinks.TopicWriter(scratch_path(spark, "topic"), partitions=2)
    wh = read_warehouse(spark, odd)
    sales = orders.best_seller_sales(wh.fact, wh, current_catalogue(spark.read.parquet(f"{odd}/catalogue_pages.parquet")))
    messages = orders.encode_sales(sales, spark.read.parquet(f"{odd}/countries.parquet"))
    for batch in (0, 1, 1):  # the second one again, as after a failure
        topic(messages.repartition(batch + 2), batch)
    landed = spark.read.schema(TOPIC_SCHEMA).parquet(topic.path).select("topic", "partition", "offset", "key", "value")
    once = landed.distinct()
    assert landed.count() == 3 * messages.count() and once.count() == 2 * messages.count() > 0
    assert once.select("topic", "partition", "offset").distinct().count() == once.count()
    received = orders.orders_from_topic(once)
    assert _rows(received.select("name", "customerName", "totalPrice")) == \
        _rows(sales.unionByName(sales).select("name", "customerName", "totalPrice"))


def test_sale_keys_tell_rows_apart(spark, odd):
    raw = read_raw_sources(spark, odd)
    rows = clean.all_source_months(raw).select(*SALES_COLUMNS)
    keyed = rows.withColumn("saleKey", sale_key())
    assert keyed.select("saleKey").distinct().count() == rows.distinct().count() == keyed.distinct().count()
    first = rows.limit(1)
    variants = [first, first.withColumn("genre", F.lit("")), first.withColumn("genre", F.lit(None).cast("string")),
                first.withColumn("genre", F.lit('","')), first.withColumn("shippingCost", F.lit(-0.0)),
                first.withColumn("shippingCost", F.lit(0.0))]
    keys = [v.select(sale_key()).first()[0] for v in variants]
    assert len(set(keys[1:])) == 4 and keys[4] == keys[5]
    lineage = jobs.trace_sale_lineage(spark, odd, 2023, 7)
    sales = clean.clean_month_sales(raw, 2023, 7, keyed=True)
    assert _rows(lineage.where("loaded").select("sale_key").distinct()) == _rows(sales.select("saleKey"))
    copies = lineage.groupBy("sale_key").agg(F.count(F.lit(1)).alias("n"), F.max("copies").alias("m"), F.min("copies").alias("l"))
    assert copies.where("n != m or n != l").count() == 0

"""Month cleaning, reconciliation and dimensions against their reference SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from pyspark.sql import functions as F

from salesloom.functions.crypto import secret_key
from salesloom import jobs
from salesloom.functions.cleaning import integer_text_to_int
from salesloom.functions.crypto import decrypt_text
from salesloom.functions.json_text import parse_json_object
from salesloom.schemas import SALES_TEXT_SCHEMA
from salesloom.sources.sales import csv_field_count
from tests.conftest import data_root

SQL = Path(__file__).resolve().parents[1] / "salesloom" / "plans" / "sql"

BATCH = ["clean_month_sales", "count_by_source", "cross_source_duplicates", "build_lookup_dims",
         "build_dim_customers", "build_dim_date", "build_dim_products", "customer_history_scd2",
         "quarantine_bad_sales", "parse_sale_dates"]


def test_quarantine_summary_counts_the_quarantine(spark, sf001):
    detail = jobs.quarantine_bad_sales(spark, sf001)
    summary = {(r["source"], r["reason"]): r for r in jobs.quarantine_summary(spark, sf001).collect()}
    counts = {(r["source"], r["reason"]): r["n"] for r in
              detail.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {k: v["rows"] for k, v in summary.items()} == counts
    staging_rows = spark.read.parquet(f"{sf001}/staging_sales.parquet").count()
    assert all(v["source_rows"] == staging_rows for k, v in summary.items() if k[0] == "staging")


def test_export_lateness_matches_brute_force(spark, sf001):
    import re
    from salesloom.plans import clean as clean_plan
    from salesloom.sources.tables import read_raw_sources
    rows = clean_plan.parsed_sources(read_raw_sources(spark, sf001))
    expected = {}
    for name in ("csv", "json"):
        for r in rows[name].where("not malformed").select("file_name", "saleDate").collect():
            m = re.search(r"_([0-9]{4}-[0-9]{2})_", r["file_name"])
            key = (name, m.group(1) if m else None,
                   None if r["saleDate"] is None else r["saleDate"].strftime("%Y-%m"))
            expected[key] = expected.get(key, 0) + 1
    got = {(r["source"], r["file_month"], r["sale_month"]): r["rows"]
           for r in jobs.export_lateness(spark, sf001).collect()}
    assert got == expected


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_fact_joins_back_to_the_cleaned_month(spark, folder_name):
    from salesloom.plans import clean as clean_plan
    from salesloom.plans import model
    from salesloom.sources.tables import read_raw_sources
    folder = str(data_root() / folder_name)
    sales = clean_plan.clean_month_sales(read_raw_sources(spark, folder), 2023, 7)
    customers = model.build_dim_customers(sales)
    dates = model.build_dim_date(sales, parts=False)
    lookups = model.build_lookup_dims(sales)
    fact = model.build_fact_sales(sales, customers, dates, lookups, unique_keys=True)
    n = sales.count()
    ids = fact.agg(F.min("id"), F.max("id"), F.count_distinct("id"), F.count(F.lit(1))).first()
    assert tuple(ids) == (1, n, n, n)
    pm = lookups.where("dimension = 'paymentMethod'").select(F.col("id").alias("paymentMethodID"),
                                                              F.col("value").alias("paymentMethod"))
    back = fact.join(customers, "customerID", "left").join(dates, "dateID", "left").join(pm, "paymentMethodID", "left")
    cols = ["sku", "regularPrice", "salePrice", "shippingCost", "quantitySold", "totalPrice", "discount",
            "customerName", "customerAge", "customerGender", "customuerEmail", "customerCountry", "saleDate",
            "paymentMethod"]
    want = sales.withColumn("sku", F.col("sku").cast("string")).select(*cols)
    got = back.select(*cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_long_quoted_csv_field(spark):
    field = '"' + 'a, ""b"" ' * 12_000 + '"'
    row = spark.createDataFrame([(f"1,{field},2",)], "line string").select(csv_field_count(F.col("line")).alias("n")).first()
    assert row["n"] == 3


def test_json_is_read_strictly(spark):
    rows = spark.createDataFrame([(1, '{"sku":"5","salePrice":16.990,"totalPrice": 1e3}'), (2, '{"sku":"5"} trailing'),
                                  (3, '{"sku":"5"'), (4, '{"name":"a\\":12,"}')], "i int, t string")
    got = {r["i"]: r["o"] for r in rows.select("i", parse_json_object(F.col("t"), SALES_TEXT_SCHEMA).alias("o")).collect()}
    assert (got[1]["sku"], got[1]["salePrice"], got[1]["totalPrice"]) == ("5", "16.990", "1e3")
    assert got[2] is None and got[3] is None and got[4]["name"] == 'a":12,'


def test_age_with_type_suffix_is_no_number(spark):
    rows = spark.createDataFrame([("42",), ("42.0",), ("42d",), ("42f",), (None,)], "t string")
    assert [r[0] for r in rows.select(integer_text_to_int("t")).collect()] == [42, 42, None, None, None]


def test_key_stays_out_of_plans(spark, sf001):
    key = secret_key(spark, b"made-up test key")  # made up for the test
    sealed = jobs.encrypt_emails(spark, sf001, key)
    plan = sealed._jdf.queryExecution().toString()
    assert "made-up test key" not in plan and b"made-up test key".hex() not in plan.lower()
    plain = sealed.select(decrypt_text("customuerEmail", key).alias("e")).where("e is not null").count()
    assert plain == sealed.where("customuerEmail is not null").count() > 0

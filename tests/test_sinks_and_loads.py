"""Exports round-trip, encryption, clustered layout and the warehouse loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesloom import jobs
from salesloom.functions.crypto import decrypt_text, encrypt_text
from salesloom.functions.dates import parse_french_sale_date
from salesloom.plans import clean, model, warehouse
from salesloom.session import scratch_path
from salesloom.sources.tables import read_raw_sources, read_warehouse

def _key(raw: bytes):
    return F.lit(bytearray(raw))


# Made-up keys for the test.
KEY_BYTES = b"0123456789abcdef0123456789abcdef"
OTHER_BYTES = b"fedcba9876543210fedcba9876543210"


def _staging_with_instant(spark, folder):
    st = spark.read.parquet(f"{folder}/staging_sales.parquet")
    return st.withColumn("saleDate", parse_french_sale_date("saleDate"))


def test_csv_export_round_trip(spark, odd):
    back = jobs.export_sales_csv(spark, odd)
    want = _staging_with_instant(spark, odd)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_json_export_round_trip(spark, odd):
    back = jobs.export_sales_json(spark, odd)
    want = _staging_with_instant(spark, odd)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_encryption_is_randomised_and_authenticated(spark, sf001):
    # Made-up emails for the test.
    df = spark.createDataFrame([("a@x.test",), ("a@x.test",), (None,)], "e string")
    enc = df.select(encrypt_text("e", _key(KEY_BYTES)).alias("c")).collect()
    assert enc[0]["c"] != enc[1]["c"] and enc[2]["c"] is None and "\n" not in enc[0]["c"]
    out = spark.createDataFrame(enc, "c string").select(decrypt_text("c", _key(KEY_BYTES)).alias("p"),
                                                        decrypt_text("c", _key(OTHER_BYTES)).alias("q")).collect()
    assert [r["p"] for r in out] == ["a@x.test", "a@x.test", None] and all(r["q"] is None for r in out)
    table = jobs.encrypt_emails(spark, sf001, _key(KEY_BYTES))
    plain = spark.read.parquet(f"{sf001}/dw_customers.parquet")
    back = table.withColumn("customuerEmail", decrypt_text("customuerEmail", _key(KEY_BYTES)))
    assert back.exceptAll(plain).count() == 0 and plain.exceptAll(back).count() == 0


def test_clustered_fact_keeps_the_bag(spark, odd):
    out = jobs.write_clustered_tables(spark, odd)
    fact = spark.read.parquet(f"{odd}/dw_fact_sales.parquet")
    assert out.drop("saleMonth").exceptAll(fact).count() == 0
    assert fact.exceptAll(out.drop("saleMonth")).count() == 0


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_months_add_up_to_a_lasting_warehouse(spark, sf001):
    db, key = "test_wh_load", _key(KEY_BYTES)
    raw = read_raw_sources(spark, sf001)
    june, july = (clean.clean_month_sales(raw, 2023, m) for m in (6, 7))
    counts = dict(map(tuple, jobs.load_warehouse_month(spark, sf001, 2023, 6, db, key, scratch_path(spark, "wh")).collect()))
    assert len(counts) == 11 and counts["fact_sales"] == june.count()

    def dimensions() -> dict[str, list[tuple]]:
        return {t: _rows(spark.table(f"{db}.{t}")) for t in warehouse.WAREHOUSE_TABLES if t != "fact_sales"}

    first = dimensions()
    plain = spark.table(f"{db}.dim_customers").withColumn("customuerEmail", decrypt_text("customuerEmail", key))
    assert _rows(plain) == _rows(model.build_dim_customers(june))
    assert _rows(spark.table(f"{db}.dim_products")) == _rows(model.build_dim_products(june, model.build_lookup_dims(june)))

    counts = dict(map(tuple, jobs.load_warehouse_month(spark, sf001, 2023, 7, db, key).collect()))
    assert counts["fact_sales"] == june.count() + july.count()
    second = dimensions()
    assert all(set(first[t]) <= set(second[t]) for t in first if t != "dim_products")
    skus = [r["sku"] for r in spark.table(f"{db}.dim_products").select("sku").collect()]
    assert len(skus) == len(set(skus))
    fact = spark.table(f"{db}.fact_sales")
    assert fact.where(F.col("customerID").isNull() | F.col("dateID").isNull()).count() == 0
    assert tuple(fact.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first()) == (1, *[counts["fact_sales"]] * 2)

    again = dict(map(tuple, jobs.load_warehouse_month(spark, sf001, 2023, 7, db, key).collect()))
    assert again == counts and dimensions() == second
    mart = dict(map(tuple, warehouse.load_data_mart(spark, warehouse.read_loaded_warehouse(spark, db), "test_mart",
                                                    scratch_path(spark, "mart")).collect()))
    assert mart["fact_sales"] == counts["fact_sales"] and mart["dim_department"] == counts["dim_department"]
    with pytest.raises(Exception, match="AES|decrypt"):
        jobs.load_warehouse_month(spark, sf001, 2023, 7, db, _key(OTHER_BYTES))


def test_batch_publishes_the_loaded_warehouse(spark, sf0001):
    rows = jobs.run_monthly_batch(spark, sf0001, 2023, 7, "test_batch_wh", "test_batch_mart", _key(KEY_BYTES),
                                  scratch_path(spark, "wh"), scratch_path(spark, "mart")).collect()
    counts = {(r["layer"], r["table_name"]): r["row_count"] for r in rows}
    assert len(counts) == 17 and counts["warehouse", "fact_sales"] > 0
    assert all(n == counts["warehouse", table] for (layer, table), n in counts.items() if layer == "mart")


def test_quarantine_keeps_other_months(spark, odd):
    db, raw = "test_quarantine", read_raw_sources(spark, odd)
    june = jobs.quarantine_report_table(spark, odd, 2023, 6, db, scratch_path(spark, "quarantine"))
    n_june = june.where("sale_month = '2023-06'").count()
    for _ in range(2):
        july = jobs.quarantine_report_table(spark, odd, 2023, 7, db)
    want = clean.quarantined_rows(raw).where("sale_month is null or sale_month in ('2023-06', '2023-07')")
    assert _rows(july) == _rows(want) and july.where("sale_month = '2023-06'").count() == n_june
    assert july.where("reason = 'malformed' and raw is null").count() == 0


def test_mart_counts_equal_sources(spark, odd):
    counts = {r["table_name"]: r["row_count"] for r in jobs.load_data_mart(spark, odd).collect()}
    wh = read_warehouse(spark, odd)
    assert counts["fact_sales"] == wh.fact.count() and counts["dim_products"] == wh.products.count()
    assert counts["dim_department"] == wh.lookup("department").count()


def test_incremental_month_is_idempotent(spark, sf001):
    db, key = "test_incremental", _key(KEY_BYTES)
    first = {r["table_name"]: r["rows_added"] for r in
             jobs.load_incremental_month(spark, sf001, 2023, 7, db, key, scratch_path(spark, "inc")).collect()}
    assert first["dw_fact_sales"] > 0 and first["dw_dates"] > 0 and len(first) == 11
    tables = [t for t in warehouse.WAREHOUSE_TABLES if t != "fact_sales"]
    snapshot = {t: _rows(spark.table(f"{db}.{t}")) for t in tables}
    second = jobs.load_incremental_month(spark, sf001, 2023, 7, db, key).collect()
    assert all(r["rows_added"] == 0 for r in second), second
    assert {t: _rows(spark.table(f"{db}.{t}")) for t in tables} == snapshot


def test_incremental_month_on_dirty_stored_tables(spark, odd):
    db = "test_incremental_odd"
    before = read_warehouse(spark, odd)
    dates = before.dates.groupBy("dateID").agg(F.min("saleDate").alias("at"))
    others = before.fact.join(dates, "dateID", "left").where(
        F.coalesce(F.date_format("at", "yyyy-MM") != "2023-07", F.lit(True))).count()
    out = {r["table_name"]: r for r in jobs.load_incremental_month(
        spark, odd, 2023, 7, db, _key(KEY_BYTES), scratch_path(spark, "inc-odd")).collect()}
    sales = clean.clean_month_sales(read_raw_sources(spark, odd), 2023, 7)
    fact = spark.table(f"{db}.fact_sales")
    assert fact.where(F.col("saleMonth") == "2023-07").count() == sales.count()
    assert fact.where(~F.col("saleMonth").eqNullSafe(F.lit("2023-07"))).count() == others
    assert fact.where("saleMonth = '2023-07'").groupBy("id").count().where("count > 1").count() == 0
    month_skus = sales.select(F.col("sku").cast("string").alias("sku")).distinct()
    products = spark.table(f"{db}.dim_products").join(month_skus, "sku", "left_semi")
    latest = model.build_dim_products(sales, warehouse.lookups_from_tables(spark, db))
    # Every stored row of a sku sold this month is now that month's version
    # (identical repeated rows of an unchanged product may stay as they were).
    assert products.subtract(latest).count() == 0
    assert out["dw_fact_sales"]["rows_after"] == fact.count()

"""Key bitmaps and mergeable profiles against checks that read all rows."""

from __future__ import annotations

import random
import uuid

import pytest
from pyspark.sql import functions as F

from salesloom import jobs
from salesloom.plans import month_statistics, quality, warehouse
from salesloom.plans.key_bitmaps import check_fact_keys, key_bitmaps, periods_with_orphans
from salesloom.session import scratch_path
from salesloom.sources.tables import read_warehouse

FACTS = "id bigint, sku string, customerID bigint, dateID bigint, paymentMethodID bigint, totalPrice double, saleMonth string, origin string"


def _full_check(spark, database: str) -> dict[str, int]:
    """The same check over all facts and their parents."""
    wh = warehouse.read_loaded_warehouse(spark, database)
    rows = quality.check_key_constraints(wh).collect()
    return {r["column"].removeprefix("dw_"): r["violations"] for r in rows
            if r["column"].startswith("dw_fact_sales.") and not r["column"].endswith("sku")}


def _indexed_check(spark, database: str) -> dict[str, int]:
    return {r["column"]: r["violations"] for r in month_statistics.check_loaded_keys(spark, database).collect()}


@pytest.fixture(scope="module")
def database(spark):
    name = f"test_{uuid.uuid4().hex[:8]}"
    warehouse.create_warehouse(spark, name, scratch_path(spark, name))
    warehouse.write(spark.range(1, 40_000).select(F.col("id").alias("customerID"), *[
        F.lit(None).alias(c) for c in ("customerName", "customerAge", "customerGender", "customuerEmail", "customerCountry")]),
        name, "dim_customers")
    instants = spark.range(1, 101).select(F.col("id").alias("dateID"), F.lit(None).cast("timestamp_ntz").alias("saleDate"))
    warehouse.write(instants.withColumns({c: F.lit(None) for c in ("year", "month", "day", "hour", "minute")}), name, "dim_date")
    warehouse.write(spark.range(1, 4).select(F.col("id").alias("paymentMethodID"), F.lit("x").alias("paymentMethod")), name, "dim_paymentMethod")
    return name


def _month(spark, month: str | None, ids, rng: random.Random, strays: bool = False):
    rows = [(i, "s1", rng.choice([1, 32_768, 32_769, 39_999]), rng.randrange(1, 101), rng.choice([1, 2, 3, None]),
             rng.random(), month, "batch") for i in ids]
    if strays:
        rows += [(i, None, 40_000, 101, 9, None, month, "batch") for i in (70_000, 70_000, None)]
    facts = spark.createDataFrame(rows, FACTS)
    return facts.withColumns({f.name: F.lit(None) for f in warehouse.FACT_MONTH_SCHEMA.fields if f.name not in facts.columns})


def test_bitmaps_find_what_the_full_check_finds(spark, database):
    rng = random.Random(3)
    clean = {"fact_sales.id": 0, "fact_sales.customerID": 0, "fact_sales.dateID": 0, "fact_sales.paymentMethodID": 0}
    for month, ids in (("2023-01", range(1, 300)), ("2023-02", range(32_700, 32_900))):
        warehouse.write(_month(spark, month, ids, rng), database, "fact_sales", "append")
        month_statistics.refresh_month(spark, database, month)
        assert _indexed_check(spark, database) == _full_check(spark, database) == clean
    # Repeats within a month and across months, keys without parent, no id, no month.
    warehouse.write(_month(spark, "2023-03", [5, 6, 6, 7, 32_800, 50_000], rng, strays=True), database, "fact_sales", "append")
    warehouse.write(_month(spark, None, [7, 8], rng), database, "fact_sales", "append")
    for month in ("2023-03", "undated"):
        month_statistics.refresh_month(spark, database, month)
    found = _indexed_check(spark, database)
    assert found == _full_check(spark, database)
    assert found == {"fact_sales.id": 7, "fact_sales.customerID": 3, "fact_sales.dateID": 3, "fact_sales.paymentMethodID": 3}
    # The month is loaded again without them.
    warehouse._prepare_facts(database, "2023-03", _month(spark, "2023-03", [50_000], rng))()
    month_statistics.refresh_month(spark, database, "2023-03")
    assert _indexed_check(spark, database) == _full_check(spark, database) == {**clean, "fact_sales.id": 2}


def test_only_months_with_orphans_are_read_again(spark, sf0001):
    wh = read_warehouse(spark, sf0001)
    facts = wh.fact.join(wh.customers, "customerID", "left_semi").withColumn("period", F.when(F.col("id") % 2 == 0, "even").otherwise("odd"))
    lost = facts.where("period = 'even'").limit(1).withColumn("customerID", F.lit(10**9))
    parents = {"customerID": wh.customers.select("customerID")}
    assert periods_with_orphans(key_bitmaps(facts), parents) == []
    assert periods_with_orphans(key_bitmaps(facts.unionByName(lost)), parents) == ["even"]
    assert check_fact_keys(key_bitmaps(facts.limit(0)), facts.limit(0), wh).agg(F.sum("violations")).first()[0] == 0


def test_merged_profiles_describe_all_rows(spark, sf001):
    by_month = jobs.profile_sales_months(spark, sf001)
    rows = {r["column_name"]: r for r in by_month.where("period is null").collect()}
    fact = spark.read.parquet(f"{sf001}/dw_fact_sales.parquet").toPandas()
    assert set(rows) == set(fact.columns)
    for name, row in rows.items():
        assert row["row_count"] == len(fact) and row["non_null"] == fact[name].notna().sum()
        assert abs(row["distinct_estimate"] - fact[name].nunique()) <= 0.08 * fact[name].nunique() + 1, name
        if name == "sku":
            assert row["median"] is None
        else:
            values = fact[name].dropna()
            assert (row["minimum"], row["maximum"]) == (values.min(), values.max())
            assert (values < row["median"]).mean() <= 0.54 and (values <= row["median"]).mean() >= 0.46, name
    assert by_month.where("period is not null and column_name = 'id'").agg(F.sum("row_count")).first()[0] == len(fact)


def test_profiles_of_empty_and_odd_columns(spark):
    from salesloom.plans.profiles import column_profiles, describe_profiles, merge_profiles

    rows = spark.createDataFrame([("a", float("nan"), None), ("b", 2.0, None), (None, None, None)], "p string, `x.y` double, n int")
    out = {r["column_name"]: r for r in describe_profiles(merge_profiles(column_profiles(rows, "p"))).collect()}
    assert (out["x.y"]["non_null"], out["x.y"]["median"], out["n"]["median"], out["n"]["distinct_estimate"]) == (2, 2.0, None, 0)
    assert column_profiles(rows.limit(0), "p").count() == 0

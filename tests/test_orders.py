"""Order topic decoding, typing, publishing and enrichment."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from salesloom import jobs
from salesloom.schemas import ORDER_FIELDS
from salesloom.streaming import jobs as stream_jobs
from salesloom.streaming import orders
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_root, duck_views

SQL = Path(__file__).resolve().parents[1] / "salesloom" / "plans" / "sql"


def _flat(rows):
    out = []
    for r in rows:
        flat = []
        for v in r:
            if isinstance(v, dict):
                flat.extend([v.get("lat"), v.get("lon")])
            elif isinstance(v, tuple) and len(v) == 2:
                flat.extend(v)
            else:
                flat.append(v)
        out.append(tuple(flat))
    return out


def test_decode_matches_reference_sql(spark):
    for name in ("sf0.01", "odd"):
        folder = str(data_root() / name)
        actual = _flat(rows_of_spark(jobs.decode_order_messages(spark, folder)))
        expected = _flat(rows_of_duck(duck_views(folder), (SQL / "decode_order_messages.sql").read_text()))
        assert_same_rows(actual, expected)


def test_enrich_location_matches_reference_sql(spark):
    for name in ("sf0.01", "odd"):
        folder = str(data_root() / name)
        actual = _flat(rows_of_spark(jobs.enrich_order_location(spark, folder)))
        expected = _flat(rows_of_duck(duck_views(folder), (SQL / "enrich_order_location.sql").read_text()))
        assert_same_rows(actual, expected)


def test_type_keeps_rows_and_nulls_bad_values(spark, sf001):
    typed = jobs.type_order_messages(spark, sf001)
    decoded = jobs.decode_order_messages(spark, sf001)
    assert typed.count() == decoded.count()
    bad = decoded.where(F.col("customerReviewCount").isNotNull()
                        & F.col("customerReviewCount").try_cast("int").isNull()).select("offset", "partition")
    got = typed.join(bad, ["offset", "partition"]).select("customerReviewCount").collect()
    assert all(r[0] is None for r in got)
    missing = decoded.where(F.col("customerReviewCount").isNull()).select("offset", "partition")
    got = typed.join(missing, ["offset", "partition"]).select("customerReviewCount").collect()
    assert all(r[0] == 0 for r in got)
    assert dict(typed.dtypes)["saleDate"] == "timestamp_ntz"
    assert dict(typed.dtypes)["priceUpdateDate"] == "date"


def test_made_up_messages(spark):
    # Made-up message values for the test: valid, array location, cut short.
    good = ('{"sku":"5","new":true,"customerReviewCount":null,"location":{"lat":1.5,"lon":2},'
            '"saleDate":"01/05/2024 17:03","quantitySold":"2","extra":1}')
    rows = [(b"5", good.encode(), "t", 0, 1), (None, b'{"sku":7,"location":[0,0]}', "t", 0, 2),
            (None, b'{"sku":', "t", 0, 3)]
    msgs = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")
    out = {r["offset"]: r for r in orders.orders_from_topic(msgs).collect()}
    assert out[1]["sku"] == "5" and out[1]["new"] is True and out[1]["customerReviewCount"] == 0
    assert out[1]["location"]["lat"] == 1.5 and out[1]["quantitySold"] == 2
    assert out[2]["sku"] == "7" and out[2]["location"] is None
    assert out[3]["sku"] is None and out[3]["customerReviewCount"] == 0


def test_publish_round_trips_through_decode(spark, sf001):
    staging = spark.read.parquet(f"{sf001}/staging_sales.parquet")
    countries = spark.read.parquet(f"{sf001}/countries.parquet")
    msgs = orders.encode_order_messages(staging, countries)
    assert msgs.count() == staging.count()
    framed = msgs.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                         F.monotonically_increasing_id().alias("offset"), "key", "value")
    decoded = orders.decode_orders(framed)
    keys = framed.select(F.col("key").cast("string").alias("k")).where(F.col("k").isNull()).count()
    assert keys == 0
    text = [c for c in ORDER_FIELDS if c not in ("location", "saleDate", "pclass")]
    left = decoded.select(*[F.col(c) for c in text], F.col("pclass").alias("class"))
    right = staging.select(*[F.col(c).cast("string") if dict(staging.dtypes)[c] == "bigint"
                             else F.col(c) for c in text], "class")
    common = ["sku", "name", "customerName", "customuerEmail", "shortDescription", "class", "customerAge"]
    assert left.select(*common).exceptAll(right.select(*common)).count() == 0
    assert decoded.where(F.col("location").isNull()).count() == 0


def test_enrich_details_inner_join_on_sku_text(spark, sf001):
    out = jobs.enrich_order_details(spark, sf001)
    typed = jobs.type_order_messages(spark, sf001).where(F.col("sku").isNotNull())
    cat = jobs.extract_catalogue_products(spark, sf001).select(F.col("sku").cast("string").alias("sku"))
    assert out.count() == typed.join(cat, "sku").count()
    assert "location" not in out.columns and dict(out.dtypes)["sku"] == "bigint"


def test_parse_sale_dates_counts(spark, sf001):
    out = jobs.parse_sale_dates(spark, sf001)
    counts = {r["source"]: r["n"] for r in out.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    lines = spark.read.parquet(f"{sf001}/csv_sales_lines.parquet").where("line_no > 1").count()
    assert counts["staging"] == spark.read.parquet(f"{sf001}/staging_sales.parquet").count()
    assert counts["csv"] == lines
    assert counts["json"] == spark.read.parquet(f"{sf001}/json_sales_records.parquet").count()
    assert counts["stream"] == spark.read.parquet(f"{sf001}/order_messages.parquet").count()
    assert out.where(F.col("raw").isNotNull() & F.col("sale_time").isNull()
                     & (F.col("source") != "staging")).count() == 0


def test_filters_on_orders_parse_each_message_once(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/order_messages.parquet")
    late = stream_jobs.late_orders(orders.orders_from_topic(messages, ("timestamp",)))
    assert late._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1

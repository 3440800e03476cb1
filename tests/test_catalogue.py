"""Catalogue extraction, price history, synthetic sales and the top-rated model."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F

from salesloom import jobs
from salesloom.plans import catalogue
from salesloom.schemas import PRODUCT_COLUMNS


def _brute_listings(spark, folder):
    pages = spark.read.parquet(f"{folder}/catalogue_pages.parquet").toPandas()
    rows = []
    for p in pages.itertuples():
        if p.http_status != 200:
            continue
        try:
            body = json.loads(p.body)
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("products"), list):
            continue
        for pos, prod in enumerate(body["products"]):
            if isinstance(prod, dict) and prod.get("sku") is not None:
                rows.append((int(prod["sku"]), p.fetched_at, p.page_id, pos, prod.get("salePrice"),
                             prod.get("regularPrice"), prod.get("name")))
    return pd.DataFrame(rows, columns=["sku", "fetched_at", "page_id", "pos", "salePrice", "regularPrice", "name"])


def test_current_catalogue_matches_brute_force(spark, sf001):
    listings = _brute_listings(spark, sf001)
    best = listings.sort_values(["sku", "fetched_at", "page_id", "pos"], ascending=[True, False, False, True]) \
        .groupby("sku").head(1)
    got = jobs.extract_catalogue_products(spark, sf001).select("sku", "page_id", "name", "salePrice").toPandas()
    merged = best.merge(got, on="sku", suffixes=("", "_s"))
    assert len(got) == len(best) == len(merged)
    assert (merged["page_id"] == merged["page_id_s"]).all()
    assert (merged["name"].fillna("") == merged["name_s"].fillna("")).all()


def test_price_history_matches_brute_force(spark, sf001):
    listings = _brute_listings(spark, sf001).sort_values(["sku", "fetched_at", "page_id", "pos"])
    expected = 0
    for _, g in listings.groupby("sku"):
        prev = object()
        for v in g["salePrice"]:
            same = (prev is not object and ((v is None and prev is None) or v == prev))
            if not same:
                expected += 1
            prev = v
    assert jobs.catalogue_price_history(spark, sf001).count() == expected


def test_made_up_pages(spark):
    # Made-up catalogue pages for the test: an error page, a cut body, two fetches of one sku.
    p1 = json.dumps({"products": [{"sku": 1, "name": "a", "salePrice": 5.0, "shippingCost": ""},
                                  {"sku": 2, "name": None, "shippingCost": 1.5}]})
    p2 = json.dumps({"products": [{"sku": 1, "name": "b", "salePrice": 4.0}]})
    rows = [(1, "2023-01-01 00:00:00", 200, p1), (2, "2023-01-01 00:00:05", 500, '{"errorCode":"500"}'),
            (3, "2023-01-01 00:00:09", 200, p1[:20]), (4, "2024-01-01 00:00:00", 200, p2)]
    pages = spark.createDataFrame(rows, "page_id long, fetched_at string, http_status int, body string") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    cur = {r["sku"]: r for r in catalogue.current_catalogue(pages).collect()}
    assert cur[1]["name"] == "b" and cur[1]["page_id"] == 4 and cur[2]["shippingCost"] == 1.5
    hist = catalogue.catalogue_price_history(pages).orderBy("sku", "fetched_at").collect()
    assert [(r["sku"], r["salePrice"], r["previous_price"]) for r in hist] == [(1, 5.0, None), (1, 4.0, 5.0), (2, None, None)]


def test_expand_product_sales_bounds_and_reproducibility(spark, sf001):
    out = jobs.expand_product_sales(spark, sf001, seed=3)
    stats = out.groupBy("sku").count().agg(F.min("count"), F.max("count")).first()
    assert 59 <= stats[0] and stats[1] <= 510
    bad = out.where(~F.col("customerAge").between(18, 64) | ~F.col("quantitySold").between(1, 15)
                    | (F.col("saleDate") < F.lit("2023-01-01 01:30:00").cast("timestamp_ntz"))
                    | (F.col("saleDate") > F.lit("2024-01-01 04:50:00").cast("timestamp_ntz"))
                    | ~F.col("customerGender").isin("Female", "Male")
                    | (F.size(F.split("customuerEmail", "@")) != 2)).count()
    assert bad == 0
    again = catalogue.expand_product_sales(
        catalogue.current_catalogue(spark.read.parquet(f"{sf001}/catalogue_pages.parquet")).repartition(7), 3)
    assert out.exceptAll(again).count() == 0 and again.exceptAll(out).count() == 0
    other = jobs.expand_product_sales(spark, sf001, seed=4)
    assert out.exceptAll(other).count() > 0
    assert out.select(*PRODUCT_COLUMNS).distinct().count() == out.select("sku").distinct().count()


def test_top_rated_model_beats_majority_on_held_out(spark):
    from tests.conftest import data_root
    rated = spark.read.parquet(str(data_root() / "sf0.1" / "rated_products.parquet"))
    feats = catalogue.top_rated_features(rated.withColumn("name", F.lit(None).cast("string"))) \
        .where(F.col("customerTopRated").isNotNull()).withColumn("label", F.col("customerTopRated").cast("double"))
    train, test = feats.randomSplit([0.7, 0.3], seed=11)
    model = catalogue.top_rated_pipeline().fit(train)
    pred = model.transform(test)
    acc = pred.where(F.col("prediction") == F.col("label")).count() / max(pred.count(), 1)
    base = test.agg(F.avg("label")).first()[0]
    assert acc > max(base, 1 - base) + 0.15
    scored = jobs.predict_top_rated(spark, str(data_root() / "sf0.01"))
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_catalogue_queries_match_reference_sql(spark):
    from pathlib import Path
    from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
    from tests.conftest import data_root, duck_views
    sql = Path(__file__).resolve().parents[1] / "salesloom" / "plans" / "sql"
    for name in ("sf0.01", "odd"):
        folder = str(data_root() / name)
        for query in ("extract_catalogue_products", "catalogue_price_history"):
            actual = rows_of_spark(getattr(jobs, query)(spark, folder))
            expected = rows_of_duck(duck_views(folder), (sql / f"{query}.sql").read_text())
            assert_same_rows(actual, expected)

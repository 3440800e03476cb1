"""What jobs leave in storage, and the analyses that have no reference SQL."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import functions as F

from salesloom import jobs
from salesloom.plans import reports
from salesloom.plans.catalogue import current_catalogue
from salesloom.sources.catalogue import page_rejects
from salesloom.sources.tables import read_warehouse
from salesloom.streaming import jobs as streams
from salesloom.streaming.orders import orders_from_topic


def _rows(df):
    return sorted(map(str, df.collect()))


def test_report_and_lookups_are_stored(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stored-")
    report = jobs.quality_report(spark, sf0001, f"{root}/report")
    assert report.count() == 16 and _rows(report) == _rows(spark.read.parquet(f"{root}/report"))
    lookups = jobs.build_lookup_dims(spark, sf0001, path=f"{root}/lookups")
    for name in ("type", "format", "class", "subclass", "department", "genre", "paymentMethod"):
        stored = spark.read.parquet(f"{root}/lookups/dimension={name}")
        assert stored.count() > 0
        assert _rows(stored) == _rows(lookups.where(F.col("dimension") == name).select("id", "value"))


def test_messages_are_published(spark, sf0001):
    path = f"{tempfile.mkdtemp(prefix='topic-')}/orders"
    sent = jobs.publish_order_messages(spark, sf0001, path)
    stored = spark.read.parquet(path)
    assert stored.select("offset").distinct().count() == sent.count()
    assert sent.count() == spark.read.parquet(f"{sf0001}/staging_sales.parquet").count()


def test_bad_pages_are_set_aside(spark, sf0001):
    # Made-up page bodies for the test.
    good = '{"products": [{"sku": 5, "name": "lamp"}]}'
    rows = [(1, 200, good), (2, 500, good), (3, 200, good + " trailing"), (4, 200, "{}"), (5, 200, "<html>"),
            (6, 200, good + "," + good), (7, 200, '{"products": []}')]
    pages = spark.createDataFrame(rows, "page_id long, http_status int, body string").withColumn(
        "fetched_at", F.expr("TIMESTAMP_NTZ'2023-01-01 00:00:00'"))
    assert {r["page_id"]: r["reason"] for r in page_rejects(pages).collect()} == {
        2: "http_500", 3: "invalid_json", 4: "no_products", 5: "invalid_json", 6: "invalid_json"}
    assert [(r["sku"], r["page_id"]) for r in current_catalogue(pages).collect()] == [(5, 1)]
    path = f"{tempfile.mkdtemp(prefix='rejects-')}/pages"
    jobs.extract_catalogue_products(spark, sf0001, path)
    assert _rows(spark.read.parquet(path)) == _rows(page_rejects(spark.read.parquet(f"{sf0001}/catalogue_pages.parquet")))


def test_repaired_warehouse_has_nothing_to_merge(spark, odd):
    path = tempfile.mkdtemp(prefix="repaired-")
    assert jobs.merge_duplicate_members(spark, odd, path).count() > 0
    assert jobs.merge_duplicate_members(spark, path).count() == 0
    before, after = read_warehouse(spark, odd).fact, read_warehouse(spark, path).fact
    measures = [c for c in before.columns if c not in ("customerID", "dateID", "paymentMethodID")]
    assert _rows(before.select(measures)) == _rows(after.select(measures))


def test_forecast_is_the_trend_of_each_department(spark, sf001):
    history = {}
    for r in reports.revenue_by_department_month(read_warehouse(spark, sf001)).where("month is not null").collect():
        month = int(r["month"][:4]) * 12 + int(r["month"][5:])
        history.setdefault(r["department"], {})[month] = r["quantity"] or 0
    last = max(m for months in history.values() for m in months)
    got = {r["department"]: r["forecast_quantity"] for r in jobs.forecast_department_quantity(spark, sf001).collect()}
    assert set(got) == set(history) and None in got
    for department, months in history.items():
        x = np.arange(min(months), last + 1)
        y = np.array([months.get(m, 0) for m in x], float)
        expected = np.polyval(np.polyfit(x - last, y, 1), 1) if len(x) > 1 else y[-1]
        assert abs(got[department] - max(expected, 0)) < 1e-3


def test_segments_group_similar_customers(spark, sf001):
    found = jobs.segment_customers(spark, sf001).toPandas()
    assert found.customerID.is_unique and found.segment.nunique() == 4
    assert (found.groupby("segment").customerID.transform("size") == found.segment_size).all()
    value = np.log1p(found.monetary.astype(float))
    within = (value - value.groupby(found.segment).transform("mean")).var()
    assert within < 0.7 * value.var()


def test_closed_hours_equal_all_hours_without_late_orders(spark, sf0001):
    orders = orders_from_topic(spark.read.parquet(f"{sf0001}/order_messages.parquet"))
    hours = streams.hourly_revenue(orders)
    assert hours.count() > 1 and _rows(streams.hourly_revenue_watermarked(orders)) == _rows(hours)

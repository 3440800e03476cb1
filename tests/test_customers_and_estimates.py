"""Identity resolution, customer history and the bounded-memory estimates."""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import functions as F

from salesloom import jobs
from salesloom.sources.tables import read_warehouse


def _norm_ws(s):
    return None if s is None else re.sub(r"\s+", " ", s).strip().lower()


def test_identities_match_union_find(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/dw_customers.parquet").toPandas()
    parent = {i: i for i in rows.customerID}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for r in rows.itertuples():
        keys = []
        if r.customuerEmail is not None:
            keys.append(("e", r.customuerEmail.strip().lower()))
        if r.customerName is not None and r.customerCountry is not None and not pd.isna(r.customerAge):
            keys.append(("p", _norm_ws(r.customerName), r.customerCountry, int(r.customerAge)))
        for k in keys:
            if k in by_key:
                union(by_key[k], r.customerID)
            else:
                by_key[k] = r.customerID
    roots = {i: find(i) for i in parent}
    sizes = pd.Series(list(roots.values())).value_counts()
    got = {r["customerID"]: (r["entity_id"], r["entity_size"])
           for r in jobs.resolve_customer_identities(spark, sf001).collect()}
    assert len(got) == len(rows)
    for cid, root in roots.items():
        assert got[cid] == (root, sizes[root])


def test_history_over_all_months(spark, sf001):
    hist = jobs.customer_history_scd2(spark, sf001)
    assert hist.where(F.col("is_current")).groupBy("customuerEmail").count().where("count > 1").count() == 0
    assert hist.where(F.col("valid_to").isNotNull() & (F.col("valid_to") < F.col("valid_from"))).count() == 0


def test_approx_distinct_within_five_percent(spark, sf001):
    wh = read_warehouse(spark, sf001)
    from salesloom.plans.reports import fact_with_month
    exact = {r["month"]: r["n"] for r in fact_with_month(wh).groupBy("month").agg(
        F.count_distinct("customerID").alias("n")).collect()}
    est = {r["month"]: r["customers_estimate"] for r in jobs.approx_distinct_customers_by_month(spark, sf001).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    values = sorted(r[0] for r in spark.read.parquet(f"{sf001}/dw_fact_sales.parquet")
                    .where("totalPrice is not null").select("totalPrice").collect())
    n = len(values)
    for r in jobs.approx_total_price_quantiles(spark, sf001).collect():
        target = math.ceil(r["quantile"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = jobs.sample_sales_by_month(spark, sf001, 0.1, 5)
    wh = read_warehouse(spark, sf001)
    from salesloom.plans.approx import sample_sales_by_month
    b = sample_sales_by_month(wh._replace(fact=wh.fact.repartition(9)) if hasattr(wh, "_replace") else
                              type(wh)(wh.fact.repartition(9), wh.products, wh.customers, wh.dates, wh.lookups),
                              0.1, 5)
    assert sorted(r["id"] for r in a.collect()) == sorted(r["id"] for r in b.collect())
    from salesloom.plans.reports import fact_with_month
    sizes = {r["month"]: r["n"] for r in fact_with_month(wh).groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["month"]: r["n"] for r in a.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    for m, n in sizes.items():
        assert abs(got.get(m, 0) - 0.1 * n) <= 4 * math.sqrt(0.1 * 0.9 * n) + 1

"""Results do not depend on the session time zone or the partition count."""

from __future__ import annotations

from salesloom import jobs


def _bag(df):
    return sorted(map(repr, df.collect()))


def test_results_independent_of_session_zone(spark, odd):
    names = ["clean_month_sales", "parse_sale_dates", "type_order_messages", "publish_order_messages",
             "export_sales_json", "daily_running_revenue", "sales_by_hour_of_day"]
    base = {n: _bag(getattr(jobs, n)(spark, odd)) for n in names}
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        for n in names:
            assert _bag(getattr(jobs, n)(spark, odd)) == base[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_results_independent_of_partition_count(spark, sf001):
    names = ["build_dim_customers", "build_dim_date", "rfm_scores", "top_product_customer_revenue"]
    base = {n: _bag(getattr(jobs, n)(spark, sf001)) for n in names}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for n in names:
            assert _bag(getattr(jobs, n)(spark, sf001)) == base[n], n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")

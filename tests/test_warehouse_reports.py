"""Warehouse reports and checks against their reference SQL (DuckDB)."""

from __future__ import annotations

from pathlib import Path

import pytest

from salesloom import jobs

SQL = Path(__file__).resolve().parents[1] / "salesloom" / "plans" / "sql"

# Queries whose order is part of the result.
ORDERED = {"sales_by_total_desc", "sales_with_product_names", "quantity_by_product",
           "top_products_by_quantity", "max_total_sales", "preview_table", "discounted_sales",
           "top_product_customer_revenue"}

REPORTS = ["top_products_by_quantity", "quantity_by_product", "sales_count_by_product",
           "total_revenue", "count_sales_by_gender", "top_product_customer_revenue",
           "sales_by_total_desc", "sales_with_product_names", "max_total_sales", "unsold_products",
           "discounted_sales", "dates_in_month_of_year", "preview_table",
           "revenue_by_department_month", "revenue_by_payment_month", "revenue_by_country_month",
           "discount_band_summary", "top_genres_per_month", "department_month_growth",
           "daily_running_revenue", "sales_by_hour_of_day", "monthly_sales_summary",
           "age_gender_revenue", "customer_value_summary", "customer_retention_by_cohort",
           "rfm_scores", "profile_columns", "check_not_empty", "check_unique", "check_members_referenced",
           "check_not_null", "check_completeness", "check_key_constraints", "check_fact_keys", "quality_report",
           "flatten_warehouse_sales", "merge_duplicate_members"]


def test_wide_products_are_joined_last(spark, sf001):
    plan = jobs.flatten_warehouse_sales(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert "(sku#" in joins[0] and "customerID#" in joins[1]

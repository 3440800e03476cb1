"""Entry points: each job reads its tables from a folder and returns a DataFrame.

These are the functions a scheduler or a notebook calls, one per job, with
the folder that holds the parquet tables (``<name>.parquet``) and the
job's parameters.  They only wire sources to the plans; the plans hold the
logic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.plans import (approx, catalogue, clean, clustered, customers, flat_sales, forecast, key_bitmaps, model,
                             privacy, profiles, quality, repair, reports, warehouse, year_load)
from salesloom.schemas import TOPIC_SCHEMA
from salesloom.session import materialize, scratch_path
from salesloom.sinks import files
from salesloom.sinks.tables import write_and_read
from salesloom.sources.catalogue import page_rejects
from salesloom.sources.tables import read_raw_sources, read_table, read_warehouse
from salesloom.streaming import orders
from salesloom.streaming.jobs import publish_messages

# The stored warehouse holds January to June 2023; the next month to load.
DEFAULT_YEAR = 2023
DEFAULT_MONTH = 7


def _wh(spark: SparkSession, folder: str):
    return read_warehouse(spark, folder)


# ---------------------------------------------------------------- warehouse reports

def top_products_by_quantity(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k best sellers by quantity, ties by sku; the order stream's product list."""
    return reports.top_products_by_quantity(_wh(spark, folder), k)


def quantity_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Total quantity sold per known sku, largest first, then sku."""
    return reports.quantity_by_product(_wh(spark, folder))


def sales_count_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per sku, unknown and null skus included."""
    return reports.sales_count_by_product(_wh(spark, folder))


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of totalPrice over all facts, exact to the cent."""
    return reports.total_revenue(_wh(spark, folder))


def count_sales_by_gender(spark: SparkSession, folder: str, gender: str = "male") -> DataFrame:
    """Sales (not customers) made by customers of one gender."""
    return reports.count_sales_by_gender(_wh(spark, folder), gender)


def top_product_customer_revenue(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k largest revenues per (sku, product name, customer name)."""
    return reports.top_product_customer_revenue(_wh(spark, folder), k)


def sales_by_total_desc(spark: SparkSession, folder: str) -> DataFrame:
    """All facts by totalPrice descending (nulls last), then id."""
    return reports.sales_by_total_desc(_wh(spark, folder))


def sales_with_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact joined to its product rows, by salePrice descending."""
    return reports.sales_with_product_names(_wh(spark, folder))


def max_total_sales(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Up to n facts tied at the largest totalPrice, with product names."""
    return reports.max_total_sales(_wh(spark, folder), n)


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product rows whose sku has no fact."""
    return reports.unsold_products(_wh(spark, folder))


def discounted_sales(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The n smallest-id facts sold below their regular price."""
    return reports.discounted_sales(_wh(spark, folder), n)


def dates_in_month_of_year(spark: SparkSession, folder: str, month: int = 2) -> DataFrame:
    """Date members in one calendar month of any year."""
    return reports.dates_in_month_of_year(_wh(spark, folder), month)


def preview_table(spark: SparkSession, folder: str, n: int | None = 100) -> DataFrame:
    """The first n rows of a table in key order, or all rows when n is None."""
    return reports.preview_table(read_table(spark, folder, "dw_fact_sales"), "id", n)


def revenue_by_department_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, quantity and revenue per (month, department)."""
    return reports.revenue_by_department_month(_wh(spark, folder))


def revenue_by_payment_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and revenue per (month, payment method)."""
    return reports.revenue_by_payment_month(_wh(spark, folder))


def revenue_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and revenue per (month, customer country)."""
    return reports.revenue_by_country_month(_wh(spark, folder))


def discount_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, revenue and mean discount per discount band."""
    return reports.discount_band_summary(_wh(spark, folder))


def top_genres_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The k genres with the most revenue in each month."""
    return reports.top_genres_per_month(_wh(spark, folder))


def department_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month revenue growth per department."""
    return reports.department_month_growth(_wh(spark, folder))


def daily_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per sale day and the running total since the first day."""
    return reports.daily_running_revenue(_wh(spark, folder))


def sales_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and revenue by hour of the day of the sale time."""
    return reports.sales_by_hour_of_day(_wh(spark, folder))


def monthly_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, quantity, revenue, distinct customers and mean line per month."""
    return reports.monthly_sales_summary(_wh(spark, folder))


def age_gender_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and revenue per customer age band and gender."""
    return reports.age_gender_revenue(_wh(spark, folder))


def flatten_warehouse_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its product, customer, date and payment values in plain form."""
    return flat_sales.flatten_warehouse_sales(_wh(spark, folder))


# ---------------------------------------------------------------- customers

def customer_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored customer id with sales: count, revenue, products, first and last sale."""
    return customers.customer_value_summary(_wh(spark, folder))


def customer_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Active members per cohort (first-purchase month) and months since it."""
    return customers.customer_retention_by_cohort(_wh(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quintile scores 1-5 for recency, frequency and monetary value."""
    return customers.rfm_scores(_wh(spark, folder))


def segment_customers(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """K-means segments of customers on standardised log RFM values."""
    return customers.segment_customers(_wh(spark, folder), k)


def resolve_customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of customers linked by shared email or person key."""
    return customers.resolve_customer_identities(_wh(spark, folder))


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of customer attributes keyed by email."""
    raw = read_raw_sources(spark, folder)
    return customers.customer_history_scd2(clean.clean_rows(clean.all_source_months(raw)))


def update_customer_history(spark: SparkSession, folder: str, year: int, month: int, path: str,
                            stored: str | None = None) -> DataFrame:
    """Merge a month, early or late, into the customer history kept in ``stored`` and write the result into ``path``.

    A history has two tables: ``versions`` and the ``observations`` behind
    them.  Without ``stored`` the month begins a new one.
    """
    sales = clean.clean_month_sales(read_raw_sources(spark, folder), year, month)
    seen = customers.customer_observations(sales)
    if stored is None:
        versions = customers.customer_history_scd2(sales)
    else:
        observed = spark.read.parquet(f"{stored}/observations")
        versions = customers.merge_customer_history(spark.read.parquet(f"{stored}/versions"), observed, sales)
        seen = observed.unionByName(seen).distinct()
    seen.write.parquet(f"{path}/observations")
    return write_and_read(versions, f"{path}/versions")


# ---------------------------------------------------------------- estimates

def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer ids per month."""
    return approx.approx_distinct_customers_by_month(_wh(spark, folder))


def approx_total_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Greenwald-Khanna style quantile sketch of line totals (rank error 1/accuracy)."""
    return approx.approx_total_price_quantiles(_wh(spark, folder))


def sample_sales_by_month(spark: SparkSession, folder: str, fraction: float = 0.01,
                          seed: int = 42) -> DataFrame:
    """Each fact kept with probability ``fraction``, reproducibly, with its month."""
    return approx.sample_sales_by_month(_wh(spark, folder), fraction, seed)


# ---------------------------------------------------------------- quality

def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """The fact and the product dimension hold rows."""
    return quality.check_not_empty(_wh(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """No repeated sku in products and no repeated type in the type lookup."""
    return quality.check_unique(_wh(spark, folder))


def check_members_referenced(spark: SparkSession, folder: str) -> DataFrame:
    """Every product row has at least one sale."""
    return quality.check_members_referenced(_wh(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """No product lacks its sku, name or any of its six lookup ids."""
    return quality.check_not_null(_wh(spark, folder))


def check_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Exact size of five lookup dimensions, and no null id or value in them."""
    return quality.check_completeness(_wh(spark, folder))


def check_key_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate or null primary keys and orphan foreign keys of the warehouse."""
    return quality.check_key_constraints(_wh(spark, folder))


def quality_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """All sixteen assertions, written as one table to ``path`` and read back."""
    return write_and_read(quality.quality_report(_wh(spark, folder)), path or scratch_path(spark, "quality-report"))


# ---------------------------------------------------------------- batch cleaning and model

def clean_month_sales(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                      month: int = DEFAULT_MONTH) -> DataFrame:
    """Cleaned sales of one calendar month from all three sources."""
    return clean.clean_month_sales(read_raw_sources(spark, folder), year, month)


def count_by_source(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                    month: int = DEFAULT_MONTH) -> DataFrame:
    """Rows each source supplies to a month before deduplication, and their total."""
    return clean.count_by_source(read_raw_sources(spark, folder), year, month)


def cross_source_duplicates(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                            month: int = DEFAULT_MONTH) -> DataFrame:
    """Distinct month rows that arrive through two or more sources."""
    return clean.cross_source_duplicates(read_raw_sources(spark, folder), year, month)


def quarantine_bad_sales(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every source row failing a validation rule, once per failed rule, written into ``path`` and read back."""
    return write_and_read(clean.quarantine_bad_sales(read_raw_sources(spark, folder)), path or scratch_path(spark, "quarantine"))


def build_lookup_dims(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                      month: int = DEFAULT_MONTH, path: str | None = None) -> DataFrame:
    """Seven lookup dimensions with dense ids by value, nulls first.

    Each is a table of its own, ``dimension=<name>`` under ``path``; the
    result is all of them read back.
    """
    sales = clean.clean_month_sales(read_raw_sources(spark, folder), year, month)
    return write_and_read(model.build_lookup_dims(sales), path or scratch_path(spark, "lookups"), ["dimension"])


def build_dim_customers(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                        month: int = DEFAULT_MONTH) -> DataFrame:
    """One member per distinct five-column customer, numbered in column order."""
    sales = clean.clean_month_sales(read_raw_sources(spark, folder), year, month)
    return model.build_dim_customers(sales)


def build_dim_date(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                   month: int = DEFAULT_MONTH) -> DataFrame:
    """One member per distinct sale instant, numbered in time order."""
    sales = clean.clean_month_sales(read_raw_sources(spark, folder), year, month)
    return model.build_dim_date(sales)


def build_dim_products(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                       month: int = DEFAULT_MONTH) -> DataFrame:
    """Product dimension: latest version per sku, lookup ids, flags as 0/1."""
    sales = clean.clean_month_sales(read_raw_sources(spark, folder), year, month)
    return model.build_dim_products(sales, model.build_lookup_dims(sales))


def build_fact_sales(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                     month: int = DEFAULT_MONTH) -> DataFrame:
    """The month's sales fact: one row per cleaned sale with customer, date and payment keys."""
    sales = clean.clean_month_sales(read_raw_sources(spark, folder), year, month)
    lookups = model.build_lookup_dims(sales)
    return model.build_fact_sales(sales, model.build_dim_customers(sales),
                                  model.build_dim_date(sales, parts=False), lookups, unique_keys=True)


# ---------------------------------------------------------------- catalogue

def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalogue_pages")


def extract_catalogue_products(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """The latest listing per sku: latest fetch, then greatest page, then first position.

    Pages that give no listings are set aside in ``rejects_path`` with the reason.
    """
    page_rejects(_pages(spark, folder)).write.parquet(rejects_path or scratch_path(spark, "page-rejects"))
    return catalogue.current_catalogue(_pages(spark, folder))


def catalogue_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose salePrice differs from the sku's previous listing, and first listings."""
    return catalogue.catalogue_price_history(_pages(spark, folder))


def expand_product_sales(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """Synthetic sales: 59 to 510 per product with invented customers and sales."""
    return catalogue.expand_product_sales(catalogue.current_catalogue(_pages(spark, folder)), seed)


def predict_top_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Train on rated products and score the unrated ones, those of the current catalogue included."""
    return catalogue.predict_top_rated(read_table(spark, folder, "rated_products"),
                                       catalogue.current_catalogue(_pages(spark, folder)))


# ---------------------------------------------------------------- order topic (batch side)

def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_messages")


def decode_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-8 JSON values to the 39 declared fields as text, flattened."""
    return orders.decode_orders(_messages(spark, folder))


def type_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Order messages decoded and converted to their declared types; bad values become null."""
    return orders.orders_from_topic(_messages(spark, folder))


def publish_order_messages(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publish staging sales as keyed UTF-8 JSON messages to the topic folder ``path`` and read its messages back."""
    path = path or scratch_path(spark, "order-topic")
    publish_messages(orders.encode_order_messages(read_table(spark, folder, "staging_sales"),
                                                  read_table(spark, folder, "countries")), path=path)
    return spark.read.schema(TOPIC_SCHEMA).parquet(path).select("key", "value")


def enrich_order_location(spark: SparkSession, folder: str) -> DataFrame:
    """sku, country, raw sale time and location for every staging row."""
    return orders.enrich_order_location(read_table(spark, folder, "staging_sales"),
                                        read_table(spark, folder, "countries"))


def enrich_order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with the current catalogue's 29 product columns in place of their own."""
    return orders.enrich_order_details(orders.orders_from_topic(_messages(spark, folder)),
                                       catalogue.current_catalogue(_pages(spark, folder)))


def parse_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Sale times of the three batch sources and of the order messages."""
    return clean.sale_times_with_messages(read_raw_sources(spark, folder), _messages(spark, folder))


# ---------------------------------------------------------------- loads and exports

def load_warehouse_month(spark: SparkSession, folder: str, year: int, month: int, database: str,
                         key: Column, location: str | None = None) -> DataFrame:
    """Clean one month and add it to the eleven-table warehouse, dimensions first."""
    return warehouse.load_warehouse_month(spark, read_raw_sources(spark, folder), year, month, database, key, location)


def load_warehouse_year(spark: SparkSession, folder: str, year: int, database: str, key: Column,
                        location: str | None = None) -> DataFrame:
    """Load all months of a year into the warehouse and report how each month grew each table."""
    return year_load.load_warehouse_year(spark, read_raw_sources(spark, folder), year, database, key, location)


def trace_sale_lineage(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH,
                       path: str | None = None) -> DataFrame:
    """The source rows behind a month's sales, with a sale key that is the same in every run.

    Which fact has which key is written into ``path`` (id, saleKey); loaded
    warehouses have it in the fact table itself.
    """
    raw = read_raw_sources(spark, folder)
    sales = clean.clean_month_sales(raw, year, month, keyed=True)
    facts = model.build_fact_sales(sales, model.build_dim_customers(sales), model.build_dim_date(sales, parts=False),
                                   model.build_lookup_dims(sales), unique_keys=True)
    facts.select("id", "saleKey").write.parquet(path or scratch_path(spark, "sale-keys"))
    return clean.trace_sale_lineage(raw, year, month)


def merge_duplicate_members(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Merge dimension members stored under several ids; the repaired warehouse is written into ``path``."""
    return repair.merge_duplicate_members(_wh(spark, folder), path or scratch_path(spark, "repaired-warehouse"))


def load_data_mart(spark: SparkSession, folder: str, database: str | None = None,
                   location: str | None = None) -> DataFrame:
    """Publish the mart from a stored warehouse: six tables, nothing filtered."""
    if database is None:
        database, location = f"mart_{uuid.uuid4().hex[:12]}", scratch_path(spark, "mart")
    return warehouse.load_data_mart(spark, _wh(spark, folder), database, location)


def run_monthly_batch(spark: SparkSession, folder: str, year: int, month: int, warehouse_db: str, mart_db: str,
                      key: Column, warehouse_location: str | None = None, mart_location: str | None = None) -> DataFrame:
    """Load the warehouse for one month, then (only on success) publish the mart."""
    return warehouse.run_monthly_batch(spark, read_raw_sources(spark, folder), year, month, warehouse_db, mart_db,
                                       key, warehouse_location, mart_location)


def load_incremental_month(spark: SparkSession, folder: str, year: int, month: int, database: str, key: Column,
                           location: str | None = None) -> DataFrame:
    """Add a month to the warehouse in ``database``; a new database first takes over the one stored in ``folder``."""
    if not spark.catalog.databaseExists(database):
        warehouse.adopt_warehouse(spark, _wh(spark, folder), database, key, location)
    return warehouse.load_incremental_month(spark, read_raw_sources(spark, folder), year, month, database, key)


def quarantine_report_table(spark: SparkSession, folder: str, year: int, month: int, database: str,
                            location: str | None = None) -> DataFrame:
    """Keep a month's bad source rows in the warehouse's quarantine table, with their raw text."""
    return warehouse.quarantine_month(spark, read_raw_sources(spark, folder), year, month, database, location)


def export_sales_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Export staging sales as CSV files (null and empty text kept apart, ISO sale times) and read them back."""
    path = path or scratch_path(spark, "export-csv")
    files.write_sales_csv(read_table(spark, folder, "staging_sales"), path)
    return files.read_sales_csv(spark, path)


def export_sales_json(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Export staging sales as JSON Lines (every key, nulls kept, epoch-millisecond sale times) and read them back."""
    path = path or scratch_path(spark, "export-json")
    files.write_sales_json(read_table(spark, folder, "staging_sales"), path)
    return files.read_sales_json(spark, path)


def write_clustered_tables(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the fact partitioned by month and clustered by sku and dateID; read it back."""
    path = path or scratch_path(spark, "clustered-fact")
    return clustered.write_clustered_fact(_wh(spark, folder), path)


def check_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated fact ids and facts without their customer, date or payment method, from bitmaps of each month's keys."""
    wh = _wh(spark, folder)
    facts = clustered.fact_with_sale_month(wh).withColumn("period", F.coalesce("saleMonth", F.lit(key_bitmaps.UNDATED)))
    return key_bitmaps.check_fact_keys(materialize(key_bitmaps.key_bitmaps(facts), "key-bitmaps"), facts, wh)


def profile_sales_months(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distinct values and quantiles of each fact column, per sale month and (period null) for all months."""
    facts = clustered.fact_with_sale_month(_wh(spark, folder))
    facts = facts.withColumn("saleMonth", F.coalesce("saleMonth", F.lit(key_bitmaps.UNDATED)))
    months = materialize(profiles.column_profiles(facts, "saleMonth"), "profiles")
    whole = profiles.merge_profiles(months).withColumn("period", F.lit(None).cast("string"))
    return profiles.describe_profiles(months.unionByName(whole)).select(
        "period", "column_name", "data_type", "row_count", "non_null", "distinct_estimate", *profiles.QUANTILES)


def encrypt_emails(spark: SparkSession, folder: str, key: Column) -> DataFrame:
    """Every customer with the email replaced by its randomised ciphertext text."""
    return privacy.encrypt_emails(read_table(spark, folder, "dw_customers"), key)


def forecast_department_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares linear trend of monthly quantity per department, one month ahead."""
    return forecast.forecast_department_quantity(_wh(spark, folder))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: its type, non-null count and the row count, in one pass."""
    return reports.profile_columns(read_table(spark, folder, "staging_sales"))


def export_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the CSV and JSON exports per file month and sale month."""
    return clean.export_lateness(read_raw_sources(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows set aside per source and reason, with the source's row count."""
    return clean.quarantine_summary(read_raw_sources(spark, folder))

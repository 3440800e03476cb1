"""Reports over the stored warehouse (fact, dimensions and lookups).

Every aggregate runs as a partial (map-side) plus final aggregation, so a
hot sku or customer never gathers its rows in one task.  Where a join
would multiply fact rows by duplicated dimension rows, both sides are
aggregated to the join key first and the multiplicity is applied to the
aggregates, which keeps the shuffle at one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.cleaning import money_sum
from salesloom.functions.dates import format_year_month
from salesloom.operators.joins import null_safe_on
from salesloom.schemas import FACT_COLUMNS
from salesloom.sources.tables import Warehouse


def _last(col: str) -> Column:
    return F.col(col).asc_nulls_first()


# ---------------------------------------------------------------- helpers

def fact_with_month(wh: Warehouse, fact: DataFrame | None = None) -> DataFrame:
    """Facts with ``saleDate`` and ``month`` (yyyy-MM) of their dateID; null if unknown."""
    fact = wh.fact if fact is None else fact
    dates = wh.dates.select("dateID", "saleDate")
    joined = fact.join(dates, "dateID", "left")
    return joined.withColumn("month", format_year_month("saleDate"))


def current_product_attributes(wh: Warehouse) -> DataFrame:
    """One product row per sku: latest priceUpdateDate, then smallest departmentID, genreID.

    Nulls sort last in every key.  A min-aggregate over a struct, so a sku
    with many stored versions never needs a window.
    """
    big = F.lit(2 ** 62).cast("bigint")
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
                              F.col("priceUpdateDate"))
    key = F.struct(F.coalesce(-micros, big).alias("k1"),
                   F.coalesce("departmentID", big).alias("k2"),
                   F.coalesce("genreID", big).alias("k3"),
                   F.col("departmentID"), F.col("genreID"), F.col("name"))
    best = wh.products.groupBy("sku").agg(F.min(key).alias("_v"))
    return best.select("sku", "_v.departmentID", "_v.genreID", "_v.name")


def lookup_values(wh: Warehouse, dimension: str) -> DataFrame:
    """(id, value) of a lookup dimension, one row per id (the smaller value)."""
    return wh.lookup(dimension).groupBy("id").agg(F.min("value").alias("value"))


def _money(col: str = "totalPrice") -> Column:
    return money_sum(col)


# ---------------------------------------------------------------- product sales

def product_multiplicity(wh: Warehouse) -> DataFrame:
    """Stored product rows per sku (a sku stored twice counts every fact twice)."""
    return wh.products.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count(F.lit(1)).alias("_copies"))


def quantity_by_product(wh: Warehouse) -> DataFrame:
    """Total quantity sold per known sku, largest first, then sku."""
    per_sku = wh.fact.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.sum("quantitySold").alias("_q"))
    joined = per_sku.join(product_multiplicity(wh), "sku")
    return joined.select(
        "sku", (F.col("_q") * F.col("_copies")).cast("bigint").alias("quantitySold")
    ).orderBy(F.col("quantitySold").desc_nulls_last(), F.col("sku").asc())


def top_products_by_quantity(wh: Warehouse, k: int = 5) -> DataFrame:
    """The k best sellers by quantity, ties by sku; the order stream's product list."""
    return quantity_by_product(wh).limit(k)


def sales_count_by_product(wh: Warehouse) -> DataFrame:
    """Fact rows per sku, unknown and null skus included."""
    return wh.fact.groupBy("sku").agg(F.count(F.lit(1)).cast("bigint").alias("sales"))


def total_revenue(wh: Warehouse) -> DataFrame:
    """Sum of totalPrice over all facts, exact to the cent."""
    return wh.fact.agg(_money().alias("total"))


def count_sales_by_gender(wh: Warehouse, gender: str = "male") -> DataFrame:
    """Sales (not customers) made by customers of one gender."""
    cust = wh.customers.where(F.col("customerGender") == gender.lower()).groupBy(
        "customerID").agg(F.count(F.lit(1)).alias("_m"))
    per_customer = wh.fact.where(F.col("customerID").isNotNull()).groupBy("customerID").agg(
        F.count(F.lit(1)).alias("_n"))
    joined = per_customer.join(cust, "customerID")
    return joined.agg(F.coalesce(F.sum(F.col("_n") * F.col("_m")), F.lit(0)).cast("bigint")
                      .alias("sales"))


def top_product_customer_revenue(wh: Warehouse, k: int = 100) -> DataFrame:
    """The k largest revenues per (sku, product name, customer name)."""
    per_pair = wh.fact.groupBy("sku", "customerID").agg(
        F.sum(F.col("totalPrice").cast("decimal(18,2)")).alias("_t"))
    named = per_pair.join(wh.customers.select("customerID", "customerName"), "customerID")
    by_name = named.groupBy("sku", "customerName").agg(F.sum("_t").alias("_t"))
    with_product = by_name.join(wh.products.select("sku", "name"), "sku")
    grouped = with_product.groupBy("sku", "name", "customerName").agg(
        F.sum("_t").cast("double").alias("total"))
    return grouped.orderBy(F.col("total").desc_nulls_last(), _last("sku"), _last("name"),
                           _last("customerName")).limit(k)


def sales_by_total_desc(wh: Warehouse) -> DataFrame:
    """All facts by totalPrice descending (nulls last), then id."""
    return wh.fact.select(*FACT_COLUMNS).orderBy(F.col("totalPrice").desc_nulls_last(),
                                                 F.col("id").asc())


def sales_with_product_names(wh: Warehouse) -> DataFrame:
    """Each fact joined to its product rows, by salePrice descending.

    Row-level output cannot be pre-aggregated; Spark splits the partition of
    a sku that holds a large share of the facts.
    """
    facts = wh.fact.where(F.col("sku").isNotNull()).select("id", "sku", "quantitySold", "salePrice", "totalPrice")
    products = wh.products.where(F.col("sku").isNotNull()).select(F.col("sku").alias("_p_sku"), "name")
    joined = facts.join(products, F.col("sku") == F.col("_p_sku"))
    return joined.select("id", "name", "quantitySold", "salePrice", "totalPrice").orderBy(
        F.col("salePrice").desc_nulls_last(), F.col("id").asc(), F.col("name").asc_nulls_first())


def max_total_sales(wh: Warehouse, n: int = 5) -> DataFrame:
    """Up to n facts tied at the largest totalPrice, with product names."""
    top = wh.fact.agg(F.max("totalPrice").alias("_m"))
    # A global aggregate: exactly one row.
    tied = wh.fact.join(F.broadcast(top), F.col("totalPrice") == F.col("_m"))
    joined = tied.join(wh.products.select("sku", "name"), "sku")
    return joined.orderBy(F.col("id").asc(), F.col("name").asc_nulls_first()).limit(n).select(
        "name", "totalPrice")


def unsold_products(wh: Warehouse) -> DataFrame:
    """Product rows whose sku has no fact."""
    sold = wh.fact.select("sku").where(F.col("sku").isNotNull()).distinct()
    return wh.products.join(sold, "sku", "left_anti").select("sku", "name")


def discounted_sales(wh: Warehouse, n: int = 100) -> DataFrame:
    """The n smallest-id facts sold below their regular price."""
    return wh.fact.where(F.col("discount") > 0).select(*FACT_COLUMNS).orderBy("id").limit(n)


def dates_in_month_of_year(wh: Warehouse, month: int = 2) -> DataFrame:
    """Date members in one calendar month of any year."""
    return wh.dates.where(F.month("saleDate") == month).select("dateID", "saleDate")


def preview_table(df: DataFrame, key: str = "id", n: int | None = 100) -> DataFrame:
    """The first n rows of a table in key order, or all rows when n is None."""
    ordered = df.orderBy(F.col(key).asc_nulls_first())
    return ordered if n is None else ordered.limit(n)


# ---------------------------------------------------------------- time and mix

def revenue_by_department_month(wh: Warehouse) -> DataFrame:
    """Sales, quantity and revenue per (month, department).

    Facts are first reduced to one row per (month, sku), so the product
    join sees at most one row per product and month, however hot a sku is.
    """
    per_sku = fact_with_month(wh).groupBy("month", "sku").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("quantitySold").alias("_q"),
        F.sum(F.col("totalPrice").cast("decimal(18,2)")).alias("_r"))
    products = current_product_attributes(wh).select("sku", "departmentID")
    dept = lookup_values(wh, "department").select(
        F.col("id").alias("departmentID"), F.col("value").alias("department"))
    joined = per_sku.join(products, "sku", "left").join(dept, "departmentID", "left")
    return joined.groupBy("month", "department").agg(
        F.sum("_n").cast("bigint").alias("sales"),
        F.sum("_q").cast("bigint").alias("quantity"),
        F.sum("_r").cast("double").alias("revenue"))


def revenue_by_payment_month(wh: Warehouse) -> DataFrame:
    """Sales and revenue per (month, payment method)."""
    pm = lookup_values(wh, "paymentMethod").select(
        F.col("id").alias("paymentMethodID"), F.col("value").alias("paymentMethod"))
    joined = fact_with_month(wh).join(pm, "paymentMethodID", "left")
    return joined.groupBy("month", "paymentMethod").agg(
        F.count(F.lit(1)).cast("bigint").alias("sales"), _money().alias("revenue"))


def revenue_by_country_month(wh: Warehouse) -> DataFrame:
    """Sales and revenue per (month, customer country)."""
    per = fact_with_month(wh).groupBy("month", "customerID").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("totalPrice").cast("decimal(18,2)")).alias("_r"))
    cust = wh.customers.select("customerID", "customerCountry")
    joined = per.join(cust, "customerID", "left")
    return joined.groupBy("month", "customerCountry").agg(
        F.sum("_n").cast("bigint").alias("sales"), F.sum("_r").cast("double").alias("revenue"))


DISCOUNT_BANDS = [("increase", None, 0.0), ("none", 0.0, 0.0), ("upto10", 0.0, 10.0),
                  ("upto25", 10.0, 25.0), ("upto50", 25.0, 50.0), ("over50", 50.0, None)]


def discount_band(col: str = "discount") -> Column:
    d = F.col(col)
    return (F.when(d.isNull(), "unknown").when(d < 0, "increase").when(d == 0, "none")
            .when(d <= 10, "upto10").when(d <= 25, "upto25").when(d <= 50, "upto50")
            .otherwise("over50"))


def discount_band_summary(wh: Warehouse) -> DataFrame:
    """Sales, revenue and mean discount per discount band."""
    return wh.fact.withColumn("band", discount_band()).groupBy("band").agg(
        F.count(F.lit(1)).cast("bigint").alias("sales"), _money().alias("revenue"),
        F.avg("discount").alias("avg_discount"))


def top_genres_per_month(wh: Warehouse, k: int = 3) -> DataFrame:
    """The k genres with the most revenue in each month."""
    products = current_product_attributes(wh).select("sku", "genreID")
    genre = lookup_values(wh, "genre").select(F.col("id").alias("genreID"),
                                              F.col("value").alias("genre"))
    per_sku = fact_with_month(wh).where(F.col("month").isNotNull()).groupBy("month", "sku").agg(
        F.sum(F.col("totalPrice").cast("decimal(18,2)")).alias("_r"))
    joined = per_sku.join(products, "sku").join(genre, "genreID")
    revenue = joined.where(F.col("genre").isNotNull()).groupBy("month", "genre").agg(
        F.sum("_r").cast("double").alias("revenue"))
    # One row per (month, genre): each month's window is bounded by its genres.
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last(), F.col("genre").asc())
    ranked = revenue.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("month", F.col("rank").cast("int"), "genre", "revenue")


def _previous_month(month: Column) -> Column:
    return F.date_format(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), -1), "yyyy-MM")


def department_month_growth(wh: Warehouse) -> DataFrame:
    """Month-over-month revenue growth per department.

    The window of a department holds one row per calendar month.
    """
    rev = revenue_by_department_month(wh).where(F.col("month").isNotNull())
    months = Window.partitionBy("department").orderBy("month")
    follows = F.lag("month").over(months) == _previous_month(F.col("month"))
    with_previous = rev.select("month", "department", "revenue",
                               F.when(follows, F.lag("revenue").over(months)).alias("prev_revenue"))
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return with_previous.withColumn("growth", growth)


def daily_running_revenue(wh: Warehouse) -> DataFrame:
    """Revenue per sale day and the running total since the first day.

    The running sum runs over one row per calendar day, a set bounded by
    the calendar, after the facts are aggregated in parallel.
    """
    daily = fact_with_month(wh).where(F.col("saleDate").isNotNull()).groupBy(
        F.to_date("saleDate").alias("day")).agg(
        F.sum(F.col("totalPrice").cast("decimal(18,2)")).alias("_r"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", F.col("_r").cast("double").alias("revenue"),
                        F.coalesce(F.sum("_r").over(w), F.lit(0)).cast("double").alias("running_revenue"))


def sales_by_hour_of_day(wh: Warehouse) -> DataFrame:
    """Sales and revenue by hour of the day of the sale time."""
    facts = fact_with_month(wh).where(F.col("saleDate").isNotNull())
    return facts.groupBy(F.hour("saleDate").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sales"), _money().alias("revenue"))


def monthly_sales_summary(wh: Warehouse) -> DataFrame:
    """Sales, quantity, revenue, distinct customers and mean line per month."""
    facts = fact_with_month(wh)
    return facts.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("sales"),
        F.sum("quantitySold").cast("bigint").alias("quantity"),
        _money().alias("revenue"),
        F.count_distinct("customerID").cast("bigint").alias("customers"),
        (F.sum(F.col("totalPrice").cast("decimal(18,2)")) / F.count("totalPrice")).cast("double")
        .alias("avg_line"))


AGE_BANDS = [("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44), ("45-54", 45, 54),
             ("55-64", 55, 64)]


def age_band(col: str = "customerAge") -> Column:
    age = F.col(col)
    expr = F.when(age.isNull(), "unknown")
    for label, lo, hi in AGE_BANDS:
        expr = expr.when(age.between(lo, hi), label)
    return expr.otherwise("other")


def age_gender_revenue(wh: Warehouse) -> DataFrame:
    """Sales and revenue per customer age band and gender."""
    per = wh.fact.where(F.col("customerID").isNotNull()).groupBy("customerID").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("totalPrice").cast("decimal(18,2)")).alias("_r"))
    cust = wh.customers.select("customerID", age_band().alias("band"), "customerGender")
    joined = per.join(cust, "customerID")
    return joined.groupBy("band", "customerGender").agg(
        F.sum("_n").cast("bigint").alias("sales"), F.sum("_r").cast("double").alias("revenue"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: its type, non-null count and the row count, in one pass."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                 F.lit(f.dataType.simpleString()).alias("data_type"),
                                 F.col(f"_n{i}").cast("bigint").alias("non_null"))
                        for i, f in enumerate(df.schema.fields)])
    return counts.select(F.inline(entries), F.col("_rows").cast("bigint").alias("row_count"))

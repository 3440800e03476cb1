"""Snowflake dimensions and the sales fact built from a cleaned month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.cleaning import flag_to_int
from salesloom.functions.dates import format_year_month, parse_iso_timestamp
from salesloom.operators.joins import null_safe_on
from salesloom.operators.keys import asc_nulls_first, with_dense_ids, with_sequential_ids
from salesloom.schemas import (CUSTOMER_COLUMNS, DIM_PRODUCT_COLUMNS, FLAG_COLUMNS,
                               LOOKUP_DIMENSIONS, PRODUCT_COLUMNS, PRODUCT_LOOKUPS)

# Flags whose null means "no" in the product dimension; other null flags stay null.
FLAGS_NULL_AS_ZERO = ["customerTopRated", "freeShipping"]


def lookup_members(sales: DataFrame) -> DataFrame:
    """Distinct (dimension, value) pairs of the seven lookup columns, null included."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in LOOKUP_DIMENSIONS]))
    return sales.select(pairs.alias("p")).select("p.*").distinct()


def build_lookup_dims(sales: DataFrame) -> DataFrame:
    """Seven lookup dimensions in long form with dense ids by value, nulls first.

    Each dimension holds the distinct values of one categorical column, so
    numbering them per dimension in one task is bounded by the taxonomy,
    not by the number of sales.
    """
    order = Window.partitionBy("dimension").orderBy(F.col("value").asc_nulls_first())
    return lookup_members(sales).select(
        "dimension", F.row_number().over(order).cast("bigint").alias("id"), "value")


def build_dim_customers(sales: DataFrame) -> DataFrame:
    """One member per distinct five-column customer, numbered in column order."""
    members = sales.select(*CUSTOMER_COLUMNS).distinct()
    numbered = with_dense_ids(members, asc_nulls_first(CUSTOMER_COLUMNS), "customerID")
    return numbered.select("customerID", *CUSTOMER_COLUMNS)


def with_date_parts(dates: DataFrame) -> DataFrame:
    ts = F.col("saleDate")
    return dates.withColumns({
        "year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts),
        "hour": F.hour(ts), "minute": F.minute(ts)})


def build_dim_date(sales: DataFrame, parts: bool = True) -> DataFrame:
    """One member per distinct sale instant, numbered in time order."""
    members = sales.select("saleDate").where(F.col("saleDate").isNotNull()).distinct()
    numbered = with_dense_ids(members, [F.col("saleDate").asc()], "dateID").select(
        "dateID", "saleDate")
    return with_date_parts(numbered) if parts else numbered


def _product_version_key() -> Column:
    """Sort key whose minimum is the preferred version of a product.

    Latest priceUpdateDate, then latest activeUpdateDate (nulls last), then
    the smallest remaining product columns in column order, nulls first.
    """
    def newest_first(col: str) -> Column:
        micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
                                  parse_iso_timestamp(col))
        return F.coalesce(-micros, F.lit(2 ** 62).cast("bigint"))

    rest = [c for c in PRODUCT_COLUMNS if c not in ("sku", "priceUpdateDate", "activeUpdateDate")]
    return F.struct(newest_first("priceUpdateDate").alias("_k1"),
                    newest_first("activeUpdateDate").alias("_k2"),
                    *[F.col(c) for c in rest], F.col("priceUpdateDate"), F.col("activeUpdateDate"))


def latest_product_versions(sales: DataFrame, order: Column | None = None) -> DataFrame:
    """One row per sku with the attributes of its preferred version, among the rows that come first in ``order``.

    A min-aggregate over a struct key: partial aggregation keeps a hot sku
    from landing its rows in one task.
    """
    first = F.struct((F.lit(0) if order is None else order).alias("order"), _product_version_key().alias("version"))
    best = sales.groupBy("sku").agg(F.min(first)["version"].alias("_v"))
    cols = [c for c in PRODUCT_COLUMNS if c != "sku"]
    return best.select("sku", *[F.col(f"_v.{c}").alias(c) for c in cols])


def attach_lookup_ids(products: DataFrame, lookups: DataFrame,
                      dimensions: list[str] = PRODUCT_LOOKUPS) -> DataFrame:
    """Replace each lookup value column by ``<dimension>ID`` (null-safe, exact)."""
    out = products
    for dim in dimensions:
        # A value stored under two ids resolves to the smaller one, never to two rows.
        ids = lookups.where(F.col("dimension") == dim).groupBy(F.col("value").alias(f"_lv_{dim}")).agg(
            F.min("id").alias(f"{dim}ID"))
        out = out.join(ids, out[dim].eqNullSafe(ids[f"_lv_{dim}"]), "left").drop(f"_lv_{dim}", dim)
    return out


def build_dim_products(sales: DataFrame, lookups: DataFrame, order: Column | None = None) -> DataFrame:
    """Product dimension: latest version per sku (of its first rows in ``order``), lookup ids, flags as 0/1."""
    latest = latest_product_versions(sales, order)
    conformed = latest.withColumns({
        "sku": F.col("sku").cast("string"),
        "startDate": parse_iso_timestamp("startDate"),
        "activeUpdateDate": parse_iso_timestamp("activeUpdateDate"),
        "priceUpdateDate": parse_iso_timestamp("priceUpdateDate"),
        "customerReviewAverage": F.coalesce("customerReviewAverage", F.lit(0.0)),
        "shortDescription": F.coalesce("shortDescription", F.lit("NoShortDescription")),
        **{f: (F.coalesce(flag_to_int(f), F.lit(0)) if f in FLAGS_NULL_AS_ZERO else flag_to_int(f))
           for f in FLAG_COLUMNS},
    })
    return attach_lookup_ids(conformed, lookups).select(*DIM_PRODUCT_COLUMNS)


def fact_measures(sales: DataFrame) -> DataFrame:
    """The fact's measures and the natural keys of its dimensions."""
    return sales.select(
        F.col("sku").cast("string").alias("sku"), "regularPrice", "salePrice", "shippingCost",
        "quantitySold", "totalPrice", "discount", *CUSTOMER_COLUMNS, "saleDate", "paymentMethod",
        *[c for c in ("saleKey", "id") if c in sales.columns])


def resolve_fact_keys(measures: DataFrame, customers: DataFrame, dates: DataFrame,
                      payment_methods: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Swap natural keys for surrogate keys with null-safe left joins.

    ``payment_methods`` has columns (id, value).  The customer dimension
    grows with the data, so its join is left to the planner (AQE splits a
    hot customer), as are the others.  Unless ``unique_keys`` says the dimensions hold each natural
    key once (as freshly built ones do), each key resolves to its smallest
    id, so a member stored twice never multiplies facts.
    """
    if unique_keys:
        cust = customers.select("customerID", *[F.col(c).alias(f"_c_{c}") for c in CUSTOMER_COLUMNS])
    else:
        cust = customers.groupBy(*[F.col(c).alias(f"_c_{c}") for c in CUSTOMER_COLUMNS]).agg(
            F.min("customerID").alias("customerID"))
    same = null_safe_on(measures, cust, [(c, f"_c_{c}") for c in CUSTOMER_COLUMNS])
    out = measures.join(cust, same, "left").drop(*[f"_c_{c}" for c in CUSTOMER_COLUMNS])
    if unique_keys:
        dts = dates.select("dateID", F.col("saleDate").alias("_d_saleDate"))
    else:
        dts = dates.groupBy(F.col("saleDate").alias("_d_saleDate")).agg(
            F.min("dateID").alias("dateID"))
    out = out.join(dts, out["saleDate"].eqNullSafe(dts["_d_saleDate"]), "left").drop("_d_saleDate")
    pm = payment_methods.groupBy(F.col("value").alias("_p_value")).agg(
        F.min("id").alias("paymentMethodID"))
    out = out.join(pm, out["paymentMethod"].eqNullSafe(pm["_p_value"]), "left").drop("_p_value")
    return out


def build_fact_sales(sales: DataFrame, customers: DataFrame, dates: DataFrame,
                     lookups: DataFrame, first_id: Column | int = 1, unique_keys: bool = False) -> DataFrame:
    """One fact per cleaned sale with surrogate keys, and the sale's key if it has one.

    Sales that have an ``id`` keep it, others get ids from ``first_id``.
    ``unique_keys`` states that the dimensions hold each natural key once.
    """
    pm = lookups.where(F.col("dimension") == "paymentMethod").select("id", "value")
    keyed = resolve_fact_keys(fact_measures(sales), customers, dates, pm, unique_keys)
    keyed = keyed.withColumn("saleMonth", format_year_month("saleDate"))
    with_ids = keyed if "id" in sales.columns else with_sequential_ids(keyed, "id", first_id)
    return with_ids.select(
        "id", "sku", "regularPrice", "salePrice", "shippingCost", "quantitySold", "totalPrice",
        "discount", "customerID", "paymentMethodID", "dateID", *[c for c in ("saleKey",) if c in sales.columns], "saleMonth")


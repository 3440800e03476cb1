"""The snowflake joined back into one wide table of sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.schemas import CUSTOMER_COLUMNS, FLAG_COLUMNS, PRODUCT_LOOKUPS
from salesloom.sources.tables import Warehouse

FLAT_COLUMNS = [
    "id", "sku", "name", *PRODUCT_LOOKUPS, "url", "productTemplate", "shortDescription", "mpaaRating", "image",
    "condition", "startDate", "activeUpdateDate", "priceUpdateDate", *FLAG_COLUMNS, "customerReviewCount",
    "customerReviewAverage", *CUSTOMER_COLUMNS, "saleDate", "paymentMethod", "regularPrice", "salePrice",
    "shippingCost", "quantitySold", "totalPrice", "discount"]


def _newest_first(column: str) -> Column:
    """A number that is smaller for later times and largest for null."""
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(column))
    return F.coalesce(-micros, F.lit(2 ** 62))


def _latest_products(products: DataFrame) -> DataFrame:
    """One row per sku: the latest price, then the latest activity, then the smallest other values."""
    dates = ["priceUpdateDate", "activeUpdateDate"]
    rest = [c for c in products.columns if c not in ("sku", *dates)]
    order = F.struct(*[_newest_first(c).alias(f"_{c}") for c in dates], *rest, *dates)
    best = products.groupBy("sku").agg(F.min(order).alias("p"))
    return best.select("sku", *[f"p.{c}" for c in [*rest, *dates]])


def _lookup_values(wh: Warehouse, dimension: str) -> DataFrame:
    return wh.lookup(dimension).groupBy(F.col("id").alias(f"{dimension}ID")).agg(F.min("value").alias(dimension))


def flatten_warehouse_sales(wh: Warehouse) -> DataFrame:
    """Every fact once, with its product, customer, date and payment values; unknown keys give nulls.

    Each dimension is reduced to one row per key before its join, so no key
    that is stored twice can multiply facts.  The widest dimension comes last, so
    that no later join shuffles its texts again.
    """
    products = _latest_products(wh.products)
    for dimension in PRODUCT_LOOKUPS:
        products = products.join(_lookup_values(wh, dimension), f"{dimension}ID", "left")
    customers = wh.customers.groupBy("customerID").agg(F.min(F.struct(*CUSTOMER_COLUMNS)).alias("c")) \
        .select("customerID", "c.*")
    dates = wh.dates.groupBy("dateID").agg(F.min("saleDate").alias("saleDate"))
    return (wh.fact.join(_lookup_values(wh, "paymentMethod"), "paymentMethodID", "left").join(dates, "dateID", "left")
            .join(customers, "customerID", "left").join(products, "sku", "left").select(*FLAT_COLUMNS))

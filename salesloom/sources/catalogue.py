"""Landed catalogue pages: one JSON body per fetch of one page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesloom.functions.cleaning import shipping_cost_value
from salesloom.schemas import PRODUCT_COLUMNS, product_type

# Each product is read by key as text, then cast to its declared type, so
# one odd value nulls that value only.
_PAGE_SCHEMA = T.StructType([
    T.StructField("products", T.ArrayType(T.StructType(
        [T.StructField(c, T.StringType(), True) for c in PRODUCT_COLUMNS])), True),
])


def _parsed_pages(pages: DataFrame) -> DataFrame:
    # Read as the only element of an array, so that text after the object makes the body invalid.
    listed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), T.ArrayType(_PAGE_SCHEMA))
    body = F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))
    return pages.select("page_id", "fetched_at", "http_status", body.alias("_b"))


def page_rejects(pages: DataFrame) -> DataFrame:
    """Pages that give no listings, with the reason."""
    parsed = _parsed_pages(pages)
    reason = (F.when(F.col("http_status") != 200, F.format_string("http_%d", F.col("http_status")))
              .when(F.col("_b").isNull(), F.lit("invalid_json"))
              .when(F.col("_b.products").isNull(), F.lit("no_products")))
    return parsed.select("page_id", "fetched_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def catalogue_listings(pages: DataFrame) -> DataFrame:
    """Every product listing of every good page, with its page and array position."""
    parsed = _parsed_pages(pages).where(
        (F.col("http_status") == 200) & F.col("_b.products").isNotNull())
    items = parsed.select("page_id", "fetched_at",
                          F.posexplode("_b.products").alias("position", "p"))
    typed = []
    for c in PRODUCT_COLUMNS:
        text = F.col(f"p.{c}")
        if c == "shippingCost":
            value = F.when(text.isNotNull(), shipping_cost_value(text))
        elif isinstance(product_type(c), T.StringType):
            value = text
        else:
            value = text.try_cast(product_type(c))
        typed.append(value.alias(c))
    return items.select(*typed, "page_id", "fetched_at", F.col("position").cast("int"))

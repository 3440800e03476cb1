"""Order messages: decode, type, publish and enrich.

These are plain DataFrame transforms, so they apply to a streaming
DataFrame read from the topic as well as to a batch copy of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.dates import format_wire_sale_date, parse_french_sale_date, parse_wire_sale_date
from salesloom.functions.json_text import parse_json_object
from salesloom.operators.barrier import evaluate_once
from salesloom.plans.reports import top_products_by_quantity
from salesloom.schemas import (CUSTOMER_COLUMNS, FLAG_COLUMNS, MESSAGE_ID, ORDER_FIELDS,
                               ORDER_TEXT_SCHEMA, PRODUCT_COLUMNS, SALES_COLUMNS)
from salesloom.session import materialize
from salesloom.sources.tables import Warehouse

ORDER_DOUBLES = ["regularPrice", "salePrice", "customerReviewAverage", "shippingCost", "totalPrice"]
ORDER_INTS = ["customerReviewCount", "customerAge", "quantitySold"]


def decode_orders(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """UTF-8 JSON values to the 39 declared fields as text, flattened.

    Unknown keys are ignored, a missing field is null, a location that is
    not an object is null, and a value that is not JSON gives all nulls.
    ``keep`` names message columns (such as the broker timestamp) to carry.
    """
    value = parse_json_object(F.col("value").cast("string"), ORDER_TEXT_SCHEMA)
    return evaluate_once(messages.select(*MESSAGE_ID, *keep, value.alias("_o")), ["_o"]).select(
        *MESSAGE_ID, *[F.col(f"_o.{c}").alias(c) for c in ORDER_FIELDS], *keep)


def _flag(text: Column) -> Column:
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def type_orders(decoded: DataFrame) -> DataFrame:
    """Declared types for decoded orders; bad values become null, the row stays.

    A missing or null review count becomes 0.  startDate and
    activeUpdateDate stay text; priceUpdateDate becomes a date and saleDate
    a timestamp read on a 24-hour clock.
    """
    conversions = {c: _flag(F.col(c)) for c in FLAG_COLUMNS}
    conversions.update({c: F.col(c).try_cast("double") for c in ORDER_DOUBLES})
    conversions.update({c: F.col(c).try_cast("int") for c in ORDER_INTS})
    conversions["customerReviewCount"] = F.when(F.col("customerReviewCount").isNull(), F.lit(0)) \
        .otherwise(F.col("customerReviewCount").try_cast("int"))
    conversions["priceUpdateDate"] = F.col("priceUpdateDate").try_cast("date")
    conversions["saleDate"] = parse_wire_sale_date("saleDate")
    return evaluate_once(decoded.withColumns(conversions), ["saleDate"])


def orders_from_topic(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded and typed orders with their message identity (and ``keep`` columns)."""
    return type_orders(decode_orders(messages, keep))


def country_locations(countries: DataFrame) -> DataFrame:
    """(country, location) with (0, 0) for missing coordinates; a fixed small table."""
    loc = F.when(F.col("lat").isNull() | F.col("lon").isNull(),
                 F.struct(F.lit(0.0).alias("lat"), F.lit(0.0).alias("lon"))) \
        .otherwise(F.struct(F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon")))
    return countries.select(F.col("country").alias("_country"), loc.alias("_location"))


def attach_location(sales: DataFrame, countries: DataFrame, country_col: str = "customerCountry") -> DataFrame:
    """Add ``location`` {lat, lon} from the customer's country; a miss gives (0, 0)."""
    locs = country_locations(countries)
    joined = sales.join(locs, sales[country_col] == locs["_country"], "left")
    zero = F.struct(F.lit(0.0).alias("lat"), F.lit(0.0).alias("lon"))
    return joined.withColumn("location", F.coalesce(F.col("_location"), zero)).drop("_country", "_location")


def enrich_order_location(staging: DataFrame, countries: DataFrame) -> DataFrame:
    """sku, country, raw sale time and location for every staging row."""
    return attach_location(staging.select("sku", "customerCountry", "saleDate"), countries).select(
        "sku", "customerCountry", "saleDate", "location")


def encode_sales(sales: DataFrame, countries: DataFrame) -> DataFrame:
    """Keyed UTF-8 JSON order messages from sales with a ``saleDate`` timestamp.

    key is the sku's decimal text; value holds all 38 fields (``class`` as
    ``pclass``), nulls written out, the sale time on the wire's 24-hour
    pattern, and the customer country's location.
    """
    located = attach_location(sales, countries)
    own = {"pclass": F.col("class"), "saleDate": format_wire_sale_date("saleDate")}
    value = F.to_json(F.struct(*[own.get(name, F.col(name)).alias(name) for name in ORDER_FIELDS]), {"ignoreNullFields": "false"})
    return located.select(F.encode(F.col("sku").cast("string"), "UTF-8").alias("key"),
                          F.encode(value, "UTF-8").alias("value"))


def encode_order_messages(staging: DataFrame, countries: DataFrame) -> DataFrame:
    """:func:`encode_sales` for staging sales, whose sale times are text."""
    return encode_sales(staging.withColumn("saleDate", parse_french_sale_date("saleDate")), countries)


def best_seller_sales(facts: DataFrame, wh: Warehouse, catalogue: DataFrame, k: int = 5) -> DataFrame:
    """The sales among ``facts`` (a table or a stream) of the ``k`` best sellers that the catalogue lists.

    Each has the catalogue's product fields and price, and the customer,
    minute and payment method of its keys, null where a key is unknown.
    """
    best = top_products_by_quantity(wh, k).select(F.col("sku").alias("_best"))
    listed = materialize(catalogue.join(best, F.col("sku").cast("string") == F.col("_best")).drop("_best"), "best-sellers")
    customers = wh.customers.groupBy("customerID").agg(F.min(F.struct(*CUSTOMER_COLUMNS)).alias("c")).select("customerID", "c.*")
    dates = wh.dates.groupBy("dateID").agg(F.date_trunc("minute", F.min("saleDate")).cast("timestamp_ntz").alias("saleDate"))
    payments = wh.lookup("paymentMethod").groupBy(F.col("id").alias("paymentMethodID")).agg(F.min("value").alias("paymentMethod"))
    sold = facts.select(F.col("sku").alias("_sku"), "quantitySold", "customerID", "dateID", "paymentMethodID")
    return (sold.join(listed, F.col("_sku") == F.col("sku").cast("string")).join(customers, "customerID", "left")
            .join(dates, "dateID", "left").join(payments, "paymentMethodID", "left")
            .withColumn("totalPrice", F.col("quantitySold") * F.col("salePrice")).select(*SALES_COLUMNS))


def enrich_order_details(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Orders with the current catalogue's 29 product columns in place of their own.

    Inner join on the sku text; orders whose product is unknown drop out.
    Spark broadcasts the catalogue if it is small; otherwise it splits the
    partitions of hot products.
    """
    cat = catalogue.select(F.col("sku").cast("string").alias("_sku"),
                           *[F.col(c).alias(f"_p_{c}") for c in PRODUCT_COLUMNS])
    joined = orders.where(F.col("sku").isNotNull()).join(cat, F.col("sku") == F.col("_sku"))
    return joined.select(*MESSAGE_ID, *[F.col(f"_p_{c}").alias(c) for c in PRODUCT_COLUMNS],
                         *CUSTOMER_COLUMNS, "saleDate", "quantitySold", "paymentMethod", "totalPrice")


def message_sale_times(messages: DataFrame) -> DataFrame:
    """(source, raw, sale_time) of every message for the sale-time listing."""
    decoded = decode_orders(messages)
    return decoded.select(F.lit("stream").alias("source"), F.col("saleDate").alias("raw"),
                          parse_wire_sale_date("saleDate").alias("sale_time"))



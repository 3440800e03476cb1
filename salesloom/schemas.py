"""Declared column sets and schemas of the sales data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 product attributes of a catalogue listing, in source order.
PRODUCT_COLUMNS = [
    "sku", "name", "type", "startDate", "new", "active", "activeUpdateDate",
    "regularPrice", "salePrice", "priceUpdateDate", "digital", "preowned", "url",
    "productTemplate", "customerReviewCount", "customerReviewAverage",
    "customerTopRated", "format", "freeShipping", "shippingCost", "specialOrder",
    "shortDescription", "class", "subclass", "department", "mpaaRating", "image",
    "condition", "genre",
]

# The five customer columns; the misspelt email column is the source's name.
CUSTOMER_COLUMNS = [
    "customerName", "customerAge", "customerGender", "customuerEmail", "customerCountry",
]

SALE_COLUMNS = ["saleDate", "quantitySold", "paymentMethod", "totalPrice"]

# The 38 columns of a flat sale record, in source order.
SALES_COLUMNS = PRODUCT_COLUMNS + CUSTOMER_COLUMNS + SALE_COLUMNS

FLAG_COLUMNS = [
    "new", "active", "digital", "preowned", "customerTopRated", "freeShipping", "specialOrder",
]

LOOKUP_DIMENSIONS = ["type", "format", "class", "subclass", "department", "genre", "paymentMethod"]
PRODUCT_LOOKUPS = ["type", "format", "class", "subclass", "department", "genre"]

_PRODUCT_TYPES = {
    "sku": T.LongType(),
    "new": T.BooleanType(), "active": T.BooleanType(), "digital": T.BooleanType(),
    "preowned": T.BooleanType(), "customerTopRated": T.BooleanType(),
    "freeShipping": T.BooleanType(), "specialOrder": T.BooleanType(),
    "regularPrice": T.DoubleType(), "salePrice": T.DoubleType(),
    "customerReviewAverage": T.DoubleType(), "customerReviewCount": T.IntegerType(),
    "shippingCost": T.DoubleType(),
}


def product_type(column: str) -> T.DataType:
    """Declared type of a catalogue product attribute (text unless listed)."""
    return _PRODUCT_TYPES.get(column, T.StringType())


def _struct(columns, types) -> T.StructType:
    return T.StructType([T.StructField(c, types.get(c, T.StringType()), True) for c in columns])


# Catalogue listing: the 29 product attributes with their declared types.
CATALOGUE_PRODUCT_SCHEMA = _struct(PRODUCT_COLUMNS, _PRODUCT_TYPES)

# Staging table as stored: age, shipping and all dates are text.
STAGING_SCHEMA = _struct(
    SALES_COLUMNS,
    {**_PRODUCT_TYPES, "shippingCost": T.StringType(), "quantitySold": T.IntegerType(),
     "totalPrice": T.DoubleType()},
)

# A parsed source row before cleaning: typed, with age still text.
SOURCE_ROW_SCHEMA = _struct(
    SALES_COLUMNS,
    {**_PRODUCT_TYPES, "quantitySold": T.IntegerType(), "totalPrice": T.DoubleType(),
     "saleDate": T.TimestampNTZType()},
)

# A cleaned sale: age is an integer and the discount is added.
CLEAN_SALES_SCHEMA = T.StructType(
    [T.StructField(f.name, T.IntegerType() if f.name == "customerAge" else f.dataType, True)
     for f in SOURCE_ROW_SCHEMA.fields]
    + [T.StructField("discount", T.DoubleType(), True)]
)

# Every sales field as text, for parsing CSV and JSON payloads.
SALES_TEXT_SCHEMA = _struct(SALES_COLUMNS, {})

# Order messages carry `pclass` for `class` and a location before saleDate.
LOCATION_TYPE = T.StructType([
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
])
ORDER_FIELDS = (
    [("pclass" if c == "class" else c) for c in PRODUCT_COLUMNS]
    + CUSTOMER_COLUMNS + ["location"] + SALE_COLUMNS
)
ORDER_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, LOCATION_TYPE if c == "location" else T.StringType(), True)
     for c in ORDER_FIELDS]
)

# The topic as a broker delivers it.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampNTZType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

MESSAGE_ID = ["topic", "partition", "offset"]

FACT_COLUMNS = [
    "id", "sku", "regularPrice", "salePrice", "shippingCost", "quantitySold",
    "totalPrice", "discount", "customerID", "paymentMethodID", "dateID",
]

# Product dimension columns in warehouse order.
DIM_PRODUCT_COLUMNS = [
    "sku", "name", "url", "productTemplate", "shortDescription", "mpaaRating", "image",
    "condition", "startDate", "activeUpdateDate", "priceUpdateDate", "new", "active",
    "digital", "preowned", "customerTopRated", "freeShipping", "specialOrder",
    "customerReviewCount", "customerReviewAverage", "typeID", "formatID", "classID",
    "subclassID", "departmentID", "genreID",
]

DIM_PRODUCT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in DIM_PRODUCT_COLUMNS[:8]]
    + [T.StructField(c, T.TimestampNTZType(), True) for c in DIM_PRODUCT_COLUMNS[8:11]]
    + [T.StructField(c, T.IntegerType(), True) for c in DIM_PRODUCT_COLUMNS[11:19]]
    + [T.StructField("customerReviewAverage", T.DoubleType(), True)]
    + [T.StructField(c, T.LongType(), True) for c in DIM_PRODUCT_COLUMNS[20:]]
)

DIM_CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customerID", T.LongType(), True),
    T.StructField("customerName", T.StringType(), True),
    T.StructField("customerAge", T.IntegerType(), True),
    T.StructField("customerGender", T.StringType(), True),
    T.StructField("customuerEmail", T.StringType(), True),
    T.StructField("customerCountry", T.StringType(), True),
])

DIM_DATE_SCHEMA = T.StructType([
    T.StructField("dateID", T.LongType(), True),
    T.StructField("saleDate", T.TimestampNTZType(), True),
])

FACT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("sku", T.StringType(), True),
    T.StructField("regularPrice", T.DoubleType(), True),
    T.StructField("salePrice", T.DoubleType(), True),
    T.StructField("shippingCost", T.DoubleType(), True),
    T.StructField("quantitySold", T.IntegerType(), True),
    T.StructField("totalPrice", T.DoubleType(), True),
    T.StructField("discount", T.DoubleType(), True),
    T.StructField("customerID", T.LongType(), True),
    T.StructField("paymentMethodID", T.LongType(), True),
    T.StructField("dateID", T.LongType(), True),
])

LOOKUP_SCHEMA = T.StructType([
    T.StructField("dimension", T.StringType(), True),
    T.StructField("id", T.LongType(), True),
    T.StructField("value", T.StringType(), True),
])

# The 20 descriptive product columns published in the mart, each once.
MART_PRODUCT_COLUMNS = DIM_PRODUCT_COLUMNS[:20] + ["departmentID"]

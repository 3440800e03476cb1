"""Current catalogue, price history, synthetic sales and top-rated scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.schemas import PRODUCT_COLUMNS
from salesloom.session import materialize
from salesloom.sources.catalogue import catalogue_listings


def current_catalogue(pages: DataFrame) -> DataFrame:
    """The latest listing per sku: latest fetch, then greatest page, then first position.

    A max-aggregate over a struct key, partial per partition, so a sku
    listed on many fetches never gathers its listings in one task.
    """
    listings = catalogue_listings(pages).where(F.col("sku").isNotNull())
    key = F.struct(F.col("fetched_at"), F.col("page_id"), (-F.col("position")).alias("_p"),
                   *[F.col(c) for c in PRODUCT_COLUMNS if c != "sku"])
    best = listings.groupBy("sku").agg(F.max(key).alias("_v"))
    return best.select("sku", *[F.col(f"_v.{c}").alias(c) for c in PRODUCT_COLUMNS if c != "sku"],
                       F.col("_v.page_id").alias("page_id"), F.col("_v.fetched_at").alias("fetched_at"))


def catalogue_price_history(pages: DataFrame) -> DataFrame:
    """Listings whose salePrice differs from the sku's previous listing, and first listings.

    The window per sku holds one row per listing of that sku; listings are
    one per fetch, so its size follows the number of fetches, not sales.
    """
    listings = catalogue_listings(pages).where(F.col("sku").isNotNull())
    order = Window.partitionBy("sku").orderBy("fetched_at", "page_id", "position")
    prev = F.lag("salePrice").over(order)
    first = F.row_number().over(order) == 1
    marked = listings.select("sku", "fetched_at", "page_id", "salePrice", "regularPrice",
                             prev.alias("previous_price"), first.alias("_first"))
    changed = marked.where(F.col("_first") | ~F.col("salePrice").eqNullSafe(F.col("previous_price")))
    return changed.select("sku", "fetched_at", "page_id", "salePrice",
                          F.when(~F.col("_first"), F.col("previous_price")).alias("previous_price"),
                          "regularPrice")


# Values the sales generator draws from.
GENDERS = ["Female", "Male"]
PAYMENT_METHODS = ["Credit cards", "Debit cards", "Paypal", "Apple Pay", "Amazon Pay", "Google Pay"]
FIRST_NAMES = ["Ava", "Liam", "Noah", "Emma", "Mia", "Lucas", "Zoe", "Ethan", "Lina", "Omar",
               "Sara", "Yuki", "Ines", "Mateo", "Nora", "Arjun"]
LAST_NAMES = ["Stone", "Rivera", "Kim", "Novak", "Haddad", "Silva", "Berg", "Okafor", "Rossi",
              "Tanaka", "Dubois", "Lund", "Moreau", "Patel", "Weber", "Costa"]
COUNTRIES = ["France", "Germany", "Spain", "Italy", "Canada", "Brazil", "Japan", "India",
             "Kenya", "Norway", "Chile", "Egypt"]
SALES_PER_PRODUCT = (59, 510)
AGE_RANGE = (18, 64)
QUANTITY_RANGE = (1, 15)
SALE_WINDOW = ("2023-01-01 01:30:00", "2024-01-01 04:50:00")


def _draw(seed: int, field: str, *keys: Column) -> Column:
    """A uniform draw in [0, 1) from a hash of the seed, field name and row keys."""
    h = F.xxhash64(F.lit(seed), F.lit(field), *keys)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def _pick(values: list[str], u: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def _between(lo: int, hi: int, u: Column) -> Column:
    return (F.lit(lo) + F.floor(u * (hi - lo + 1))).cast("int")


def expand_product_sales(catalogue: DataFrame, seed: int = 1) -> DataFrame:
    """Synthetic sales: 59 to 510 per product with invented customers and sales.

    Every draw hashes (seed, field, sku, row number), so the result does
    not depend on partitioning and a product's rows can be split across
    tasks by the explode.
    """
    n = _between(*SALES_PER_PRODUCT, _draw(seed, "count", F.col("sku")))
    rows = catalogue.select(*PRODUCT_COLUMNS, F.explode(F.sequence(F.lit(1), n)).alias("_row"))
    k = [F.col("sku"), F.col("_row")]
    first = _pick(FIRST_NAMES, _draw(seed, "first", *k))
    last = _pick(LAST_NAMES, _draw(seed, "last", *k))
    start, end = SALE_WINDOW
    minutes = F.timestamp_diff("MINUTE", F.expr(f"TIMESTAMP_NTZ'{start}'"), F.expr(f"TIMESTAMP_NTZ'{end}'"))
    offset = F.floor(_draw(seed, "time", *k) * (minutes + 1)).cast("int")
    quantity = _between(*QUANTITY_RANGE, _draw(seed, "quantity", *k))
    return rows.select(
        *PRODUCT_COLUMNS,
        F.concat_ws(" ", first, last).alias("customerName"),
        _between(*AGE_RANGE, _draw(seed, "age", *k)).alias("customerAge"),
        _pick(GENDERS, _draw(seed, "gender", *k)).alias("customerGender"),
        F.lower(F.concat(first, F.lit("."), last, _between(1, 999, _draw(seed, "mail", *k)).cast("string"),
                         F.lit("@example.com"))).alias("customuerEmail"),
        _pick(COUNTRIES, _draw(seed, "country", *k)).alias("customerCountry"),
        F.timestamp_add("MINUTE", offset, F.expr(f"TIMESTAMP_NTZ'{start}'")).alias("saleDate"),
        quantity.alias("quantitySold"),
        _pick(PAYMENT_METHODS, _draw(seed, "payment", *k)).alias("paymentMethod"),
        (quantity * F.col("salePrice")).alias("totalPrice"),
    )


# ---------------------------------------------------------------- top-rated model

_NUMERIC_FEATURES = ["regularPrice", "salePrice"]
_FLAG_FEATURES = ["new", "digital", "freeShipping"]
_CATEGORY_FEATURES = ["type", "department", "genre", "condition"]


def top_rated_features(products: DataFrame) -> DataFrame:
    """The attributes that the model sees; a missing price or flag is 0, a missing category ``unknown``."""
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in _NUMERIC_FEATURES + _FLAG_FEATURES]
    cols += [F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in _CATEGORY_FEATURES]
    discount = F.when(F.col("regularPrice") > 0, 1 - F.col("salePrice") / F.col("regularPrice"))
    return products.select("sku", "name", "customerTopRated", *cols,
                           F.coalesce(discount, F.lit(0.0)).alias("discount_ratio"))


def top_rated_pipeline():
    """Logistic regression over numeric, flag and one-hot category features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in _CATEGORY_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in _CATEGORY_FEATURES],
                            outputCols=[f"{c}_vec" for c in _CATEGORY_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=_NUMERIC_FEATURES + _FLAG_FEATURES
                                + ["discount_ratio"]
                                + [f"{c}_vec" for c in _CATEGORY_FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def predict_top_rated(rated: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Learn from the rated products what makes one top-rated, and score the unrated ones of both tables.

    Returns sku, name (null where the table has none), the probability of
    being top-rated and the 0/1 prediction.
    """
    rated = rated.withColumn("name", F.lit(None).cast("string"))
    labelled = materialize(top_rated_features(rated.where(F.col("customerTopRated").isNotNull())), "rated-products")
    unrated = top_rated_features(rated).unionByName(top_rated_features(catalogue)) \
        .where(F.col("customerTopRated").isNull())
    model = top_rated_pipeline().fit(labelled.withColumn("label", F.col("customerTopRated").cast("double")))
    from pyspark.ml.functions import vector_to_array

    return model.transform(unrated).select(
        "sku", "name", F.get(vector_to_array("probability"), 1).alias("probability"),
        F.col("prediction").cast("int").alias("predicted_top_rated"))

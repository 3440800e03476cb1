"""Quality checks pass on clean tables and fail on deliberately broken ones."""

from __future__ import annotations

from salesloom.plans import quality
from salesloom.sources.tables import Warehouse

PRODUCT_DDL = ("sku string, name string, typeID long, formatID long, classID long, subclassID long, "
               "departmentID long, genreID long")
FACT_DDL = "id long, sku string, customerID long, paymentMethodID long, dateID long, totalPrice double"


def _wh(spark, products, fact, lookups):
    # Made-up warehouse rows for the test.
    return Warehouse(
        fact=spark.createDataFrame(fact, FACT_DDL),
        products=spark.createDataFrame(products, PRODUCT_DDL),
        customers=spark.createDataFrame([(1, "a")], "customerID long, customerName string"),
        dates=spark.createDataFrame([(1, None)], "dateID long, saleDate timestamp_ntz"),
        lookups=spark.createDataFrame(lookups, "dimension string, id long, value string"),
    )


def _lookups(extra=()):
    rows = [("type", 1, "Music"), ("paymentMethod", 1, "Card")]
    for dim, n in quality.EXPECTED_LOOKUP_SIZES.items():
        rows += [(dim, i, f"{dim}{i}") for i in range(1, n + 1)]
    return rows + list(extra)


def test_checks_pass_on_clean_tables(spark):
    wh = _wh(spark, [("1", "p", 1, 1, 1, 1, 1, 1)], [(1, "1", 1, 1, 1, 2.0)], _lookups())
    assert all(r["passed"] for r in quality.quality_report(wh).collect())
    assert all(r["violations"] == 0 for r in quality.check_key_constraints(wh).collect())


def test_checks_fail_on_broken_tables(spark):
    products = [("1", "p", 1, 1, 1, 1, 1, 1), ("1", None, 1, 1, 1, 1, 1, 1), ("2", "q", 1, None, 1, 1, 1, 1)]
    fact = [(1, "1", 1, 1, 1, 2.0), (1, "9", 7, None, 1, 3.0)]
    lookups = _lookups([("type", 2, "Music"), ("genre", None, "x")])
    wh = _wh(spark, products, fact, lookups)
    report = {(r["check_name"], r["table_name"]): r for r in quality.quality_report(wh).collect()}
    assert len(report) == 16
    assert report[("unique_sku", "dim_products")]["actual"] == 1
    assert report[("unique_type", "dim_type")]["actual"] == 1
    assert report[("products_sold", "dim_products")]["actual"] == 1
    assert report[("products_not_null", "dim_products")]["actual"] == 2
    assert report[("row_count", "dim_genre")]["passed"] is False
    assert report[("null_members", "dim_genre")]["actual"] == 1
    keys = {r["column"]: r["violations"] for r in quality.check_key_constraints(wh).collect()}
    assert keys["dw_products.sku"] == 1 and keys["dw_fact_sales.id"] == 1
    assert keys["dw_fact_sales.sku"] == 1 and keys["dw_fact_sales.customerID"] == 1
    assert keys["dw_lookups.genre.id"] == 1 and keys["dw_fact_sales.paymentMethodID"] == 0

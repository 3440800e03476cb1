"""Merge dimension members that the warehouse stores under several ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.operators.joins import null_safe_on
from salesloom.schemas import CUSTOMER_COLUMNS, PRODUCT_LOOKUPS
from salesloom.session import materialize
from salesloom.sources.tables import Warehouse

FACT_KEYS = {"customerID": "customer", "dateID": "date", "paymentMethodID": "paymentMethod"}
PRODUCT_KEYS = {f"{d}ID": d for d in PRODUCT_LOOKUPS}


def _repeated_members(members: DataFrame, key: str, values: list[str], dimension: Column) -> DataFrame:
    """Members whose values (nulls equal) are also stored under a smaller id."""
    first = members.groupBy(*[F.col(v).alias(f"_{v}") for v in values]).agg(F.min(key).alias("kept_id"))
    return members.join(first, null_safe_on(members, first, [(v, f"_{v}") for v in values])) \
        .where(F.col(key) > F.col("kept_id")) \
        .select(dimension.alias("dimension"), F.col(key).alias("old_id"), "kept_id").distinct()


def _uses(rows: DataFrame, keys: dict[str, str]) -> DataFrame:
    """How many rows point to each member."""
    used = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(k).alias("old_id")) for k, d in keys.items()]))
    return rows.select(used.alias("u")).groupBy("u.dimension", "u.old_id").agg(F.count(F.lit(1)).alias("n"))


def _repoint(rows: DataFrame, keys: dict[str, str], merges: DataFrame) -> DataFrame:
    """Replace the ids of merged members in the key columns; other ids stay."""
    out = rows
    for key, dimension in keys.items():
        merged = merges.where(F.col("dimension") == dimension).select(F.col("old_id").alias(key), "kept_id")
        out = out.join(merged, key, "left").withColumn(key, F.coalesce("kept_id", key)).drop("kept_id")
    return out.select(*rows.columns)


def merge_duplicate_members(wh: Warehouse, path: str) -> DataFrame:
    """Keep the smallest id of equal members and write the repaired warehouse tables into ``path``.

    Returns one row per removed member with the number of facts or products
    that moved to the kept one.  The stored tables are not changed.
    """
    merges = materialize(reduce(DataFrame.unionByName, [
        _repeated_members(wh.customers, "customerID", CUSTOMER_COLUMNS, F.lit("customer")),
        _repeated_members(wh.dates, "dateID", ["saleDate"], F.lit("date")),
        _repeated_members(wh.lookups, "id", ["dimension", "value"], F.col("dimension"))]), "merged-members")

    def without_merged(members: DataFrame, key: str, dimension: str) -> DataFrame:
        gone = merges.where(F.col("dimension") == dimension).select(F.col("old_id").alias(key))
        return members.join(gone, key, "left_anti").select(*members.columns)

    repaired = {
        "dw_customers": without_merged(wh.customers, "customerID", "customer"),
        "dw_dates": without_merged(wh.dates, "dateID", "date"),
        "dw_lookups": wh.lookups.join(merges.select("dimension", F.col("old_id").alias("id")), ["dimension", "id"],
                                      "left_anti").select(*wh.lookups.columns),
        "dw_products": _repoint(wh.products, PRODUCT_KEYS, merges),
        "dw_fact_sales": _repoint(wh.fact, FACT_KEYS, merges),
    }
    for name, table in repaired.items():
        table.write.parquet(f"{path}/{name}.parquet")
    uses = _uses(wh.fact, FACT_KEYS).unionByName(_uses(wh.products, PRODUCT_KEYS))
    return merges.join(uses, ["dimension", "old_id"], "left").select(
        "dimension", "old_id", "kept_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("moved"))

"""Column profiles that can be merged: a year's profile from those of its months.

A profile keeps counts, a sketch of the distinct values (HyperLogLog, standard
error about 2%) and, for numbers, a sketch of their order (KLL, rank error
below 2%).  Both have a fixed size and merge without the rows behind them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUANTILES = {"minimum": 0.0, "lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75, "maximum": 1.0}


def _number(field: T.StructField) -> Column:
    """The value as a double; null for not-a-number and for columns that hold no numbers."""
    if not isinstance(field.dataType, T.NumericType):
        return F.lit(None).cast("double")
    value = F.col(f"`{field.name}`").cast("double")
    return F.when(~F.isnan(value), value)


def column_profiles(rows: DataFrame, period: str) -> DataFrame:
    """One mergeable profile for each value of the column ``period`` and each other column, in one pass."""
    fields = [f for f in rows.schema.fields if f.name != period]
    columns = [F.col(f"`{f.name}`") for f in fields]
    measures = [m for i, (f, c) in enumerate(zip(fields, columns)) for m in (
        F.count(c).alias(f"_n{i}"), F.hll_sketch_agg(c.cast("string")).alias(f"_d{i}"),
        F.kll_sketch_agg_double(_number(f)).alias(f"_v{i}"))]
    measured = rows.groupBy(F.col(f"`{period}`").alias("period")).agg(F.count(F.lit(1)).alias("row_count"), *measures)
    entries = F.array(*[F.struct(
        F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
        F.col(f"_n{i}").alias("non_null"), F.col(f"_d{i}").alias("distinct_values"), F.col(f"_v{i}").alias("numbers"))
        for i, f in enumerate(fields)])
    return measured.select("period", "row_count", F.inline(entries))


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per column from those of several periods."""
    return profiles.groupBy("column_name", "data_type").agg(
        F.sum("row_count").alias("row_count"), F.sum("non_null").alias("non_null"),
        F.hll_union_agg("distinct_values").alias("distinct_values"), F.kll_merge_agg_double("numbers").alias("numbers"))


def describe_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles as plain figures: estimated distinct values, and quantiles of the numbers (null where there are none)."""
    some = F.kll_sketch_get_n_double("numbers") > 0
    figures = {name: F.when(some, F.kll_sketch_get_quantile_double("numbers", F.lit(rank))) for name, rank in QUANTILES.items()}
    return profiles.withColumn("distinct_estimate", F.hll_sketch_estimate("distinct_values")).withColumns(figures).drop(
        "distinct_values", "numbers")

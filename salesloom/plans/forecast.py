"""Next month's quantity per department from the monthly history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.plans.reports import revenue_by_department_month
from salesloom.sources.tables import Warehouse


def _month_index(col: str):
    return F.substring(col, 1, 4).cast("int") * 12 + F.substring(col, 6, 2).cast("int") - 1


def forecast_department_quantity(wh: Warehouse) -> DataFrame:
    """Least-squares linear trend of monthly quantity per department, one month ahead.

    Months with no sales of a department count as 0 between its first and
    last month.  The forecast is the trend's value at the month after the
    latest month in the warehouse, floored at 0; with a single month of
    history it is that month's quantity.  Aggregates only: one row per
    (department, month) feeds ``regr_slope`` and ``regr_intercept``.
    """
    monthly = revenue_by_department_month(wh).where(F.col("month").isNotNull()).select(
        "department", _month_index("month").alias("m"), F.coalesce("quantity", F.lit(0)).alias("q"))
    latest = monthly.agg(F.max("m")).first()[0]
    if latest is None:
        return wh.fact.sparkSession.createDataFrame(
            [], "department string, forecast_month string, forecast_quantity double, "
                "history_months bigint, last_quantity bigint, trend_per_month double")
    spans = monthly.groupBy("department").agg(F.min("m").alias("m0"))
    grid = spans.select("department", F.explode(F.sequence("m0", F.lit(latest))).alias("m"))
    known = monthly.select(F.col("department").alias("_d"), F.col("m").alias("_m"), "q")
    full = grid.join(known, F.col("department").eqNullSafe(F.col("_d")) & (F.col("m") == F.col("_m")), "left").select(
        "department", "m", F.coalesce("q", F.lit(0)).cast("double").alias("q"))
    target = latest + 1
    fit = full.groupBy("department").agg(
        F.regr_slope("q", "m").alias("slope"), F.regr_intercept("q", "m").alias("intercept"),
        F.count(F.lit(1)).alias("history_months"),
        F.max_by("q", "m").alias("last_quantity"))
    value = F.when(F.col("history_months") > 1, F.col("intercept") + F.col("slope") * F.lit(target)) \
        .otherwise(F.col("last_quantity"))
    month = F.format_string("%04d-%02d", F.lit(target // 12), F.lit(target % 12 + 1))
    return fit.select("department", month.alias("forecast_month"),
                      F.greatest(value, F.lit(0.0)).alias("forecast_quantity"),
                      F.col("history_months").cast("bigint"),
                      F.col("last_quantity").cast("bigint"),
                      F.coalesce("slope", F.lit(0.0)).alias("trend_per_month"))

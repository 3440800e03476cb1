"""Bounded-memory estimates and reproducible samples over the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.plans.reports import fact_with_month
from salesloom.schemas import FACT_COLUMNS
from salesloom.sources.tables import Warehouse

QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_customers_by_month(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer ids per month."""
    return fact_with_month(wh).groupBy("month").agg(
        F.approx_count_distinct("customerID", rsd).cast("double").alias("customers_estimate"))


def approx_total_price_quantiles(wh: Warehouse, quantiles: list[float] = QUANTILES,
                                 accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style quantile sketch of line totals (rank error 1/accuracy)."""
    sketch = wh.fact.agg(F.percentile_approx("totalPrice", list(quantiles), accuracy).alias("v"))
    return sketch.select(F.posexplode(F.array(*[F.lit(q) for q in quantiles])).alias("i", "quantile"),
                         "v").select("quantile", F.col("v")[F.col("i")].alias("value"))


def bernoulli_keep(key_cols: list[str], fraction: float, seed: int):
    """True for a row kept by a seeded hash draw on its key, independent of partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return u < F.lit(fraction)


def sample_sales_by_month(wh: Warehouse, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each fact kept with probability ``fraction``, reproducibly, with its month."""
    facts = wh.fact.where(bernoulli_keep(["id"], fraction, seed))
    return fact_with_month(wh, facts).select(*FACT_COLUMNS, "month")

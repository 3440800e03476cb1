"""Top sellers of a stream with a bounded-size frequency summary.

Each micro-batch is aggregated exactly per sku in parallel; the batch
counts are then merged into a Misra-Gries summary of at most ``capacity``
counters (the mergeable-summaries rule: add counters, keep the largest
``capacity`` and subtract the next largest from all).  A counter
underestimates its sku's quantity by at most the accumulated ``error``,
which is 0 while the stream has no more distinct skus than counters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from salesloom.streaming.sinks import read_attempts, write_attempt


def _one_attempt(batch: DataFrame) -> DataFrame:
    first = batch.agg(F.min("attempt")).first()[0]
    return batch.where(F.col("attempt") == first).drop("batch_id", "attempt")


@dataclass
class TopQuantitySketch:
    """``foreachBatch`` writer keeping the summary, one folder per batch."""

    path: str
    capacity: int = 10_000

    def _previous(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        try:
            log = read_attempts(spark, self.path)
        except AnalysisException:
            return None
        last = log.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        if last is None:
            return None
        return _one_attempt(log.where(F.col("batch_id") == last))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch.where(F.col("sku").isNotNull()).groupBy("sku").agg(
            F.coalesce(F.sum("quantitySold"), F.lit(0)).cast("bigint").alias("q"))
        prev = self._previous(spark, batch_id)
        error = 0
        if prev is not None:
            error = prev.agg(F.max("error")).first()[0] or 0
            counts = counts.unionByName(prev.select("sku", "q")).groupBy("sku").agg(
                F.sum("q").cast("bigint").alias("q"))
        top = counts.orderBy(F.col("q").desc(), F.col("sku")).limit(self.capacity + 1).cache()
        n = top.count()
        cut = 0
        if n > self.capacity:
            cut = top.agg(F.min("q")).first()[0]
        summary = top.where(F.col("q") > cut).select("sku", (F.col("q") - F.lit(cut)).alias("q"),
                                                     F.lit(error + cut).cast("bigint").alias("error"))
        write_attempt(summary, self.path, batch_id)
        top.unpersist()

    def top(self, spark: SparkSession, k: int = 5) -> DataFrame:
        """The k largest counters as (sku, quantity_estimate)."""
        log = read_attempts(spark, self.path)
        last = log.agg(F.max("batch_id")).first()[0]
        latest = _one_attempt(log.where(F.col("batch_id") == last))
        return latest.orderBy(F.col("q").desc(), F.col("sku")).limit(k).select(
            "sku", F.col("q").cast("double").alias("quantity_estimate"))

"""Sets of republished messages, merged batch by batch.

Messages with equal key and value are copies if their broker times are at
most a gap apart, directly or through other copies.  Each micro-batch is
merged with the sets that are still open; a set is closed, and leaves the
state, once the newest message is later than its last copy by the gap and the
allowed lateness.  A message that comes later still starts a set of its own,
which the reader joins with the closed one, so none is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesloom.streaming.sinks import read_attempts, write_attempt

SET_COLUMNS = ["key", "value", "first", "last", "copies"]


def _single(messages: DataFrame) -> DataFrame:
    """Every message as a set of its own; messages of one instant are counted together."""
    kept = F.struct("timestamp", "partition", "offset", "topic")
    return messages.groupBy("key", "value", "timestamp").agg(
        F.min(kept).alias("first"), F.count(F.lit(1)).alias("copies")).select(
        "key", "value", "first", F.col("timestamp").alias("last"), "copies")


def merge_sets(sets: DataFrame, gap_minutes: int) -> DataFrame:
    """Join sets of the same message that overlap or lie at most the gap apart."""
    order = Window.partitionBy("key", "value").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first.timestamp") > F.timestamp_add("MINUTE", F.lit(gap_minutes), reached), F.lit(True))
    numbered = sets.withColumn("_new", starts.cast("int")).withColumn("_set", F.sum("_new").over(order))
    return numbered.groupBy("key", "value", "_set").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("copies").alias("copies")).drop("_set")


@dataclass
class CopySets:
    """``foreachBatch`` writer of copy sets under ``path``; the open sets of one batch are the next one's state."""

    path: str
    gap_minutes: int = 10
    lateness_minutes: int = 60

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        sets = _single(batch)
        if batch_id:
            before = self._written(batch.sparkSession).where(F.col("batch_id") == batch_id - 1)
            sets = sets.unionByName(before.where("open").select(*SET_COLUMNS))
        merged = merge_sets(sets, self.gap_minutes)
        newest = merged.agg(F.max("last").alias("newest"))
        until = F.timestamp_add("MINUTE", F.lit(self.gap_minutes + self.lateness_minutes), F.col("last"))
        # One row: the newest time.
        write_attempt(merged.join(F.broadcast(newest)).withColumn("open", until >= F.col("newest")).drop("newest"),
                      self.path, batch_id)

    def _written(self, spark: SparkSession) -> DataFrame:
        """What each batch wrote, once: a batch run again after a failure has several attempts."""
        rows = read_attempts(spark, self.path)
        chosen = rows.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        return rows.join(F.broadcast(chosen), ["batch_id", "attempt"], "left_semi")

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per set: the kept message (earliest, then lowest partition and offset) and its number of copies."""
        rows = self._written(spark)
        last = rows.agg(F.max("batch_id")).first()[0]
        sets = merge_sets(rows.where(~F.col("open") | (F.col("batch_id") == last)).select(*SET_COLUMNS), self.gap_minutes)
        return sets.select("first.topic", "first.partition", "first.offset", "copies")

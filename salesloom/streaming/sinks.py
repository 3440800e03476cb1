"""Micro-batch writers for ``foreachBatch`` and readers of what they wrote.

Writers only ever add files: each call writes a new attempt folder under
its batch id, so a batch replayed after a failure adds an identical copy
and never deletes anything.  Readers resolve attempts:

* :class:`IndexWriter` is a document index; :meth:`IndexWriter.read`
  returns one document per (topic, partition, offset).
* :class:`UpsertLog` records the changed rows of each batch of an update
  stream; :meth:`UpsertLog.current` reads the latest row per key.
* :class:`SnapshotWriter` keeps the whole result of each batch of a
  complete stream; :meth:`SnapshotWriter.read` reads one attempt of the
  newest batch.
* :class:`TopicWriter` publishes messages to a topic folder that can be read
  as a stream again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.operators.keys import with_dense_ids
from salesloom.schemas import MESSAGE_ID, TOPIC_SCHEMA


def write_attempt(batch: DataFrame, path: str, batch_id: int) -> None:
    """Append one batch as a fresh attempt folder under ``batch_id``."""
    batch.write.mode("errorifexists").parquet(f"{path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def read_attempts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path)


def _latest_per_key(log: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    rest = [c for c in log.columns if c not in keys and c not in order and c != "attempt"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


@dataclass
class IndexWriter:
    """Parquet document index keyed by message identity."""

    path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_attempt(batch, self.path, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """One document per message id (the newest batch wins)."""
        return _latest_per_key(read_attempts(spark, self.path), MESSAGE_ID, ["batch_id"])

    def read_all(self, spark: SparkSession, keys: list[str] = MESSAGE_ID) -> DataFrame:
        """Every appended row once, for outputs keyed by ``keys``."""
        return _latest_per_key(read_attempts(spark, self.path), keys, ["batch_id"])


@dataclass
class UpsertLog:
    """Changed rows per batch of an update-mode stream, keyed by ``keys``."""

    path: str
    keys: list[str]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_attempt(batch, self.path, batch_id)

    def current(self, spark: SparkSession, order: str | None = None) -> DataFrame:
        """The latest row per key; ``order`` breaks ties inside a batch."""
        return _latest_per_key(read_attempts(spark, self.path), self.keys,
                               ["batch_id"] + ([order] if order else []))


@dataclass
class SnapshotWriter:
    """Whole result of a complete-mode stream, one folder per batch."""

    path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_attempt(batch, self.path, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        snaps = read_attempts(spark, self.path)
        last = snaps.agg(F.max("batch_id")).first()[0]
        newest = snaps.where(F.col("batch_id") == last)
        first_attempt = newest.agg(F.min("attempt")).first()[0]
        return newest.where(F.col("attempt") == first_attempt).drop("batch_id", "attempt")


@dataclass
class TopicWriter:
    """Publishes each micro-batch of keyed messages to a topic kept as a folder of message files.

    An offset follows from the batch and the message's place in it, so a
    batch that is written again gives the same message ids, and readers that
    go by them count each message once.
    """

    path: str
    topic: str = "orders"
    partitions: int = 4

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        by_key = F.pmod(F.xxhash64(F.coalesce("key", "value")), F.lit(self.partitions)).cast("int")
        placed = with_dense_ids(batch.select("key", "value", by_key.alias("partition")),
                                [F.col("partition"), F.col("key").asc_nulls_first(), F.col("value")], "offset", batch_id << 40)
        messages = placed.withColumns({"topic": F.lit(self.topic), "timestamp": F.localtimestamp(), "timestampType": F.lit(0)})
        messages.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_SCHEMA.fields]).write.mode("append").parquet(self.path)

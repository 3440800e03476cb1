"""Structured Streaming jobs over the order topic.

Every job takes a streaming DataFrame of topic messages (Kafka columns:
key, value, topic, partition, offset, timestamp, timestampType), a writer
for ``foreachBatch`` and a checkpoint folder, and returns the started
query.  ``available_now=True`` processes what is available and stops,
which is the bounded catch-up run; otherwise the query keeps running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from salesloom.functions.dates import wall_clock_instant, wall_clock_ntz
from salesloom.operators.keys import with_sequential_ids
from salesloom.schemas import MESSAGE_ID, TOPIC_SCHEMA
from salesloom.streaming.orders import orders_from_topic


def read_order_topic(spark: SparkSession, source: str = "parquet", path: str | None = None,
                     options: dict | None = None) -> DataFrame:
    """Subscribe to the order topic.

    ``source="kafka"`` reads the broker with the given options (for example
    ``kafka.bootstrap.servers`` and ``subscribe``) from the earliest offset
    unless told otherwise; any file format reads a folder of landed
    message files with the declared topic schema.
    """
    opts = dict(options or {})
    if source == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select("key", "value", "topic", "partition", "offset",
                          F.col("timestamp").cast("timestamp_ntz").alias("timestamp"), "timestampType")
    return spark.readStream.schema(TOPIC_SCHEMA).format(source).options(**opts).load(path)


def start(df: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append", available_now: bool = True,
          name: str | None = None) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` writer and a checkpoint."""
    w = df.writeStream.outputMode(output_mode).foreachBatch(writer).option(
        "checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded run to finish, surfacing its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- jobs

def index_orders(messages: DataFrame, writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Decode and type every message and append it to the document index."""
    return start(orders_from_topic(messages), writer, checkpoint, "append", available_now,
                 "index_orders")


def hourly_revenue(orders: DataFrame) -> DataFrame:
    """Orders, quantity and revenue per one-hour window of sale time (no watermark)."""
    rows = orders.where(F.col("saleDate").isNotNull())
    return rows.groupBy(F.window("saleDate", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantitySold").alias("quantity"),
        F.sum(F.col("totalPrice").cast("decimal(18,2)")).cast("double").alias("revenue"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "orders", "quantity", "revenue")


def hourly_revenue_watermarked(orders: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Hourly revenue that closes each hour once ``lateness`` has passed.

    Append mode emits an hour exactly once, when the watermark (latest
    sale time seen minus ``lateness``) passes its end; orders arriving
    after that are dropped, so state holds only the open hours.
    """
    rows = orders.where(F.col("saleDate").isNotNull()).withColumn(
        "_event_time", wall_clock_instant("saleDate")).withWatermark("_event_time", lateness)
    return rows.groupBy(F.window("_event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantitySold").alias("quantity"),
        F.sum(F.col("totalPrice").cast("decimal(18,2)")).cast("double").alias("revenue"),
    ).select(wall_clock_ntz("w.start").alias("window_start"), wall_clock_ntz("w.end").alias("window_end"),
             "orders", "quantity", "revenue")


def running_quantity_by_sku(orders: DataFrame) -> DataFrame:
    """Running order count and quantity per sku (update mode)."""
    return orders.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantitySold").alias("quantity"))


def country_counts(orders: DataFrame, countries: DataFrame) -> DataFrame:
    """Orders and revenue per customer country with the country's coordinates.

    The static country table is joined to each order before the
    aggregation (a stream-static broadcast join), so the grouping carries
    the coordinates along.
    """
    coords = countries.select(F.col("country").alias("_country"), F.col("lat"), F.col("lon"))
    joined = orders.join(coords, orders["customerCountry"] == coords["_country"], "left")
    return joined.groupBy("customerCountry", "lat", "lon").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("totalPrice").cast("decimal(18,2)")).cast("double").alias("revenue"))


def late_orders(orders: DataFrame, threshold_minutes: int = 60) -> DataFrame:
    """Orders whose broker time is more than ``threshold_minutes`` after the sale time."""
    lateness = F.timestamp_diff("MINUTE", F.col("saleDate"), F.col("timestamp"))
    late = F.col("timestamp") > F.timestamp_add("MINUTE", F.lit(threshold_minutes), F.col("saleDate"))
    return orders.where(F.col("saleDate").isNotNull() & late).select(
        *MESSAGE_ID, "saleDate", "timestamp", lateness.cast("bigint").alias("lateness_minutes"))


def customer_sessions(orders: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each customer's orders grouped into sessions, for complete mode.

    Orders at most ``gap_minutes`` of sale time apart share a session, however
    late they come.  Orders without an email or a sale time are left out.
    """
    rows = orders.where(F.col("saleDate").isNotNull() & F.col("customuerEmail").isNotNull())
    return rows.groupBy("customuerEmail", F.session_window("saleDate", f"{gap_minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("totalPrice").cast("decimal(18,2)")).cast("double").alias("revenue")).select(
        "customuerEmail", F.col("w.start").alias("session_start"), F.col("w.end").alias("session_end"),
        "orders", "revenue")


def publish_messages(messages: DataFrame, sink: str = "parquet", path: str | None = None,
                     options: dict | None = None) -> None:
    """Publish keyed messages (key, value) to the order topic or a folder of message files.

    ``sink="kafka"`` needs ``kafka.bootstrap.servers`` and ``topic`` in
    ``options``; the broker assigns partitions by key.  A file sink appends
    files with the topic's columns: the partition is a hash of the key (of
    the value when the key is null) and offsets are distinct, continuing
    after the folder's largest offset, so :func:`read_order_topic` can
    stream them.
    """
    opts = dict(options or {})
    if sink == "kafka":
        messages.select("key", "value").write.format("kafka").options(**opts).save()
        return
    topic = opts.get("topic", "orders")
    partitions = int(opts.get("partitions", "4"))
    keyed = messages.select("key", "value").withColumn(
        "partition", F.pmod(F.xxhash64(F.coalesce(F.col("key"), F.col("value"))), F.lit(partitions)).cast("int"))
    spark = messages.sparkSession
    try:
        start_at = spark.read.schema(TOPIC_SCHEMA).parquet(path).agg(F.max("offset")).first()[0]
    except AnalysisException:
        start_at = None
    numbered = with_sequential_ids(keyed, "offset", 0 if start_at is None else start_at + 1)
    out = numbered.select("key", "value", F.lit(topic).alias("topic"), "partition", "offset",
                          F.localtimestamp().cast("timestamp_ntz").alias("timestamp"),
                          F.lit(0).alias("timestampType"))
    out.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_SCHEMA.fields]).write.mode("append").parquet(path)

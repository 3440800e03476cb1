"""Key checks of the facts from bitmaps of their ids, one set per month.

Ids are dense numbers, so 32,768 of them fit into a bitmap of 4 KB.  A month's
bitmaps come from that month's facts alone.  Bitmaps of all months then tell
whether an id repeats or has no parent, without reading the other months.
Only the months that hold a key without parent are read again, to count its facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.plans.quality import orphan_keys
from salesloom.sources.tables import Warehouse

UNDATED = "undated"  # the period of facts without a known sale time
PRIMARY = "id"
FOREIGN = ["customerID", "dateID", "paymentMethodID"]  # skus are text: check_key_constraints covers them
_BYTES = 4096


def key_bitmaps(facts: DataFrame) -> DataFrame:
    """Bitmaps of the keys in ``facts``, which have a column ``period``.

    One row per period, key column and bucket of ids: ``ids`` marks those that
    occur, ``repeated`` those that occur more than once in the period.  Null
    keys have a row without bucket; ``facts`` counts the rows behind each.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("id"))
                               for c in [PRIMARY, *FOREIGN]]))
    counted = facts.select("period", keys.alias("k")).groupBy("period", "k.column", "k.id").agg(F.count(F.lit(1)).alias("n"))
    bit = F.bitmap_bit_position("id")
    return counted.groupBy("period", "column", F.bitmap_bucket_number("id").alias("bucket")).agg(
        F.bitmap_construct_agg(bit).alias("ids"),
        F.bitmap_construct_agg(F.when(F.col("n") > 1, bit)).alias("repeated"),
        F.sum("n").alias("facts"))


def _marked(rows: DataFrame, bitmap: str) -> DataFrame:
    """One row (bucket, byte, bit) for each marked id."""
    value = F.conv(F.hex(F.substring(bitmap, F.col("byte") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.select("bucket", bitmap, F.explode(F.sequence(F.lit(0), F.lit(_BYTES - 1))).alias("byte"))
            .select("bucket", "byte", value.alias("value")).where("value != 0")
            .select("bucket", "byte", "value", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("bit"))
            .where(F.getbit("value", F.col("bit")) == 1).drop("value"))


def repeated_ids(bitmaps: DataFrame) -> DataFrame:
    """One row: how many ids of facts occur more than once, plus the facts without id."""
    ids = bitmaps.where(F.col("column") == PRIMARY)
    buckets = ids.where("bucket is not null").groupBy("bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("repeated")).alias("n"),
        (F.sum(F.bitmap_count("ids")) > F.bitmap_count(F.bitmap_or_agg("ids"))).alias("shared"))
    # Ids of a bucket that stand in several months are compared one by one.
    shared = ids.join(buckets.where("shared").select("bucket"), "bucket")
    again = _marked(shared, "ids").withColumn("twice", F.lit(False)).unionByName(
        _marked(shared, "repeated").withColumn("twice", F.lit(True)))
    again = again.groupBy("bucket", "byte", "bit").agg((F.count_if(~F.col("twice")) > 1).alias("months"), F.bool_or("twice").alias("twice"))
    parts = [buckets.where("not shared").select("n"), again.where("months or twice").select(F.lit(1).alias("n")),
             ids.where("bucket is null").select(F.col("facts").alias("n"))]
    return reduce(DataFrame.unionByName, [p.select(F.col("n").cast("bigint")) for p in parts]).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))


def periods_with_orphans(bitmaps: DataFrame, parents: dict[str, DataFrame]) -> list[str]:
    """The months that may hold a key without parent: those with a key in a bucket where one is missing."""
    stored = reduce(DataFrame.unionByName, [
        df.select(F.lit(column).alias("column"), F.col(df.columns[0]).cast("bigint").alias("id")) for column, df in parents.items()])
    stored = stored.where("id is not null").groupBy("column", F.bitmap_bucket_number("id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids"))
    used = bitmaps.where(F.col("column").isin(list(parents)) & F.col("bucket").isNotNull())
    both = used.select("column", "bucket", "ids", F.lit(False).alias("parent")).unionByName(
        stored.withColumn("parent", F.lit(True)))
    known = F.coalesce(F.max(F.when(F.col("parent"), F.bitmap_count("ids"))), F.lit(0))
    lacking = both.groupBy("column", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("ids")).alias("all"), known.alias("known"))
    months = used.join(lacking.where(F.col("all") > F.col("known")), ["column", "bucket"], "left_semi").select("period").distinct()
    return [r["period"] for r in months.collect()]  # as few as the months


def check_fact_keys(bitmaps: DataFrame, facts: DataFrame, wh: Warehouse) -> DataFrame:
    """Repeated or missing fact ids, and facts whose customer, date or payment method is not stored.

    ``bitmaps`` are those of all ``facts``, which have a column ``period``.
    """
    parents = {"customerID": wh.customers.select("customerID"), "dateID": wh.dates.select("dateID"),
               "paymentMethodID": wh.lookup("paymentMethod").select("id")}
    suspects = facts.where(F.col("period").isin(periods_with_orphans(bitmaps, parents)))
    primary = repeated_ids(bitmaps).select(F.lit("primary").alias("kind"), F.lit(f"fact_sales.{PRIMARY}").alias("column"), "violations")
    return primary.unionByName(orphan_keys(suspects, "fact_sales", parents).withColumn("violations", F.col("violations").cast("bigint")))

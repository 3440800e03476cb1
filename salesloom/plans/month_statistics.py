"""Statistics kept beside a loaded warehouse: key bitmaps and column profiles of each month's facts.

After a month is loaded or replaced, :func:`refresh_month` reads that month
alone.  The key check and the profile of any span of months then come from the
stored statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.plans import key_bitmaps, profiles
from salesloom.plans.warehouse import read_loaded_warehouse
from salesloom.sinks.tables import prepare_partition, write_table

KEYS, PROFILES = "fact_key_bitmaps", "fact_profiles"


def _facts(spark: SparkSession, database: str) -> DataFrame:
    period = F.coalesce("saleMonth", F.lit(key_bitmaps.UNDATED))
    return spark.table(f"`{database}`.`fact_sales`").withColumn("period", period).drop("saleMonth", "origin", "saleKey")


def refresh_month(spark: SparkSession, database: str, period: str) -> None:
    """Measure the facts of ``period`` (like 2023-07, or ``undated``) again, those of streamed orders included."""
    facts = _facts(spark, database).where(F.col("period") == period)
    puts = []
    for name, rows in ((KEYS, key_bitmaps.key_bitmaps(facts)), (PROFILES, profiles.column_profiles(facts, "period"))):
        table = f"`{database}`.`{name}`"
        if not spark.catalog.tableExists(table):
            write_table(rows.limit(0), table, partition_by=["period"])
        puts.append(prepare_partition(rows.drop("period"), table, {"period": period}))
    for put in puts:
        put()


def check_loaded_keys(spark: SparkSession, database: str) -> DataFrame:
    """Violations of the fact's keys, from the statistics of all months."""
    return key_bitmaps.check_fact_keys(spark.table(f"`{database}`.`{KEYS}`"), _facts(spark, database),
                                       read_loaded_warehouse(spark, database))


def profile_months(spark: SparkSession, database: str, first: str, last: str) -> DataFrame:
    """The profile of the facts from month ``first`` to ``last`` (like 2023-07), both included."""
    stored = spark.table(f"`{database}`.`{PROFILES}`").where(F.col("period").between(first, last))
    return profiles.describe_profiles(profiles.merge_profiles(stored))

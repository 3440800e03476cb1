"""Orders of the topic as sales facts of the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.plans import warehouse
from salesloom.plans.clean import clean_rows
from salesloom.schemas import SALES_COLUMNS, SOURCE_ROW_SCHEMA


def order_sales(orders: DataFrame) -> DataFrame:
    """Typed orders as cleaned sales with their keys; equal orders count once.

    Orders without an sku or a sale time are left out.
    """
    rows = orders.where(F.col("sku").isNotNull() & F.col("saleDate").isNotNull()).withColumnRenamed("pclass", "class")
    types = {f.name: f.dataType for f in SOURCE_ROW_SCHEMA.fields if f.name != "sku"}  # an order's sku is text
    return clean_rows(rows.select(*[F.col(c).cast(types[c]) if c in types else F.col(c) for c in SALES_COLUMNS]), keyed=True)


@dataclass
class WarehouseWriter:
    """Adds each micro-batch of typed orders to a warehouse; a batch given again adds nothing."""

    database: str
    key: Column

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        warehouse.add_orders(batch.sparkSession, order_sales(batch), self.database, self.key)


def streamed_facts(spark: SparkSession, database: str) -> DataFrame:
    """The facts that came from orders, with their sale times."""
    facts = spark.table(f"`{database}`.`fact_sales`").where(F.col("origin") == warehouse.ORDERS)
    dates = spark.table(f"`{database}`.`dim_date`").groupBy("dateID").agg(F.min("saleDate").alias("saleDate"))
    return facts.join(dates, "dateID", "left").select("id", "sku", "saleDate", "quantitySold", "totalPrice", "discount",
                                                      "customerID", "dateID", "paymentMethodID")

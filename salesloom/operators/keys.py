"""Dense surrogate keys without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
These helpers number rows with range partitioning instead: each partition
is numbered locally and shifted by the running total of the counts of the
partitions before it, which is a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.session import materialize

_PID = "_kp_pid"
_POS = "_kp_pos"


def _numbered(staged: DataFrame, id_col: str, start: Column) -> DataFrame:
    counts = staged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_kp_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("_kp_n").over(before), F.lit(0)).alias("_kp_off"))
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    # One row per partition of `staged`: small by construction.
    return (staged.join(F.broadcast(offsets), _PID)
            .withColumn(id_col, (start + F.col("_kp_off") + local).cast("bigint"))
            .drop(_PID, _POS, "_kp_off"))


def with_sequential_ids(df: DataFrame, id_col: str, start: Column | int = 1) -> DataFrame:
    """Give each row a distinct id ``start, start+1, ...`` in any order."""
    staged = materialize(df.withColumn(_PID, F.spark_partition_id())
                         .withColumn(_POS, F.monotonically_increasing_id()))
    return _numbered(staged, id_col, start if isinstance(start, Column) else F.lit(start))


def with_dense_ids(df: DataFrame, order_by: list[Column], id_col: str,
                   start: Column | int = 1, once_per: list[str] | None = None) -> DataFrame:
    """Number distinct rows by ``order_by`` (sort expressions) from ``start``.

    The rows of ``df`` must be distinct on the ordering; ties get
    consecutive ids in arbitrary order.  If the ordering is by the plain
    columns ``once_per``, one row of those equal in them is kept, without
    moving the rows again.
    """
    ranged = df.repartitionByRange(*order_by)
    ordered = (ranged.dropDuplicates(once_per) if once_per else ranged).sortWithinPartitions(*order_by)
    staged = materialize(ordered.withColumn(_PID, F.spark_partition_id())
                         .withColumn(_POS, F.monotonically_increasing_id()))
    return _numbered(staged, id_col, start if isinstance(start, Column) else F.lit(start))


def asc_nulls_first(columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]

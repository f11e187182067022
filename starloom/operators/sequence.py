"""Surrogate keys: dense serial numbers and unique ids.

A serial key numbers rows 1, 2, 3... in a total order, the way a ``SERIAL``
column fills in insert order. A global ``row_number`` would pull every row
into one task. Instead the rows are range-partitioned and sorted once and kept
as a checkpoint; a row's number is its place in its partition plus the sizes
of the partitions before it, of which there are only as many as tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import work_dir


def with_sequence(df: DataFrame, order: Sequence[str], id_col: str, start: int | Column = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending ``order``.

    Rows that are equal in all ``order`` columns and differ elsewhere are
    ordered by their remaining values, so the numbering is deterministic;
    identical rows get consecutive ids. ``start`` may be a literal or a
    one-value column expression such as a stored maximum plus one.
    """
    work_dir(df.sparkSession)
    keys = [*order, *(c for c in df.columns if c not in order)]
    place = F.monotonically_increasing_id()  # partition number in the upper bits, place in the lower 33
    rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", place).checkpoint()
    rows = rows.withColumn("_part", F.shiftright("_place", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    first = start if isinstance(start, Column) else F.lit(start)
    number = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + first
    return rows.join(F.broadcast(parts), "_part").select(number.cast("long").alias(id_col), *df.columns)


def with_unique_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique, non-null id with gaps, like an ``IDENTITY`` column."""
    return df.select(F.monotonically_increasing_id().alias(id_col), *df.columns)

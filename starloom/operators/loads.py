"""Loads into typed tables: append or replace by position.

``load`` inserts a query result by column position, coercing it to the
target table's names and types (as ``INSERT INTO t SELECT ...`` does).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def coerce_to(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    """``df``'s columns, by position, renamed and cast to ``table``'s schema."""
    target = spark.table(table).schema
    if len(df.columns) != len(target.fields):
        raise ValueError(f"{table} has {len(target.fields)} columns, the rows have {len(df.columns)}")
    return df.select(*[
        F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields, strict=True)
    ])


def load(df: DataFrame, table: str, append: bool = True) -> None:
    """Append to (or truncate and replace) a catalog table by column position."""
    spark = df.sparkSession
    coerce_to(df, spark, table).write.insertInto(table, overwrite=not append)

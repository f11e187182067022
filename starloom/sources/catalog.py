"""Namespaces of typed tables in the Spark catalog, and SQL over views.

A namespace is a database whose tables are Parquet under a folder the
caller names. Resetting drops and recreates the tables from their declared
schemas; listing reports each table's columns and types.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.sources.schemas import TableSpec


def reset_namespace(
    spark: SparkSession, namespace: str, location: str, specs: Iterable[TableSpec]
) -> list[str]:
    """Create the namespace if needed, then drop and recreate its tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    names = []
    for spec in specs:
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{spec.name}`")
        spark.sql(f"CREATE TABLE `{namespace}`.`{spec.name}` ({spec.ddl()}) USING parquet")
        names.append(f"{namespace}.{spec.name}")
    return names


def drop_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"DROP DATABASE IF EXISTS `{namespace}` CASCADE")


LISTING_SCHEMA = T.StructType([
    T.StructField("namespace", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
])


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Every table of the namespace with its columns, from catalog metadata."""
    rows = []
    stored = [t for t in spark.catalog.listTables(namespace) if not t.isTemporary]
    for table in sorted(stored, key=lambda t: t.name):
        for i, col in enumerate(spark.catalog.listColumns(table.name, namespace)):
            rows.append((namespace, table.name, i, col.name, col.dataType))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def register_views(tables: Mapping[str, DataFrame]) -> list[str]:
    """Register each frame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)

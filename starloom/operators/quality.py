"""Data-quality checks and profiles.

Each check returns a small report DataFrame computed by aggregation on the
executors; only the report reaches the driver, and only when a caller
decides to fail a run on it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_summary(tables_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Row count, emptiness and width of each table; never raises.

    The counts of all tables run as one Spark job (a union of one-row
    aggregates).
    """
    rows = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            (F.col("row_count") == 0).alias("is_empty"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables_by_name.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def column_profile(tables_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Row, null, empty-text and distinct counts of every column of each table.

    Values are compared as text and counted before they are shuffled, so all
    columns of all tables are profiled in one job. Empty tables keep their rows
    in the report.
    """
    values, names = [], []
    for name, df in tables_by_name.items():
        names += [(name, c) for c in df.columns]
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns]
        values.append(df.select(F.lit(name).alias("table_name"), F.inline(F.array(*pairs))))
    key = ["table_name", "column_name"]
    counts = reduce(DataFrame.unionByName, values).groupBy(*key, "value").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy(*key).agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.sum(F.when(F.col("value") == "", F.col("n"))).alias("empty_count"),
        F.count("value").alias("distinct_count"),
    )
    spark = next(iter(tables_by_name.values())).sparkSession
    return spark.createDataFrame(names, "table_name string, column_name string").join(found, key, "left").na.fill(0)


OPERATIONS = {
    "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    ">": lambda a, b: a > b,
}


@dataclass(frozen=True)
class Check:
    """A named count check: ``query`` returns one integer compared to ``expected``."""

    name: str
    query: str | DataFrame
    operation: str
    expected: int


class CheckFailed(Exception):
    """Raised after a check report is written when any check failed."""

    def __init__(self, report: DataFrame, failed: Sequence[str]):
        super().__init__(f"data-quality checks failed: {', '.join(failed)}")
        self.report = report
        self.failed = list(failed)


def run_checks(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """One report row per check: name, actual, operation, expected, passed.

    An unknown operation is an error before any check runs. The first cell
    of each query is taken as the actual value.
    """
    for c in checks:
        if c.operation not in OPERATIONS:
            raise ValueError(f"check {c.name!r}: unknown comparison {c.operation!r}")
    rows = []
    for c in checks:
        df = spark.sql(c.query) if isinstance(c.query, str) else c.query
        first = df.select(F.col(df.columns[0]).cast("long").alias("actual"))
        actual = first.agg(F.first("actual").alias("actual"))
        op = OPERATIONS[c.operation]
        rows.append(actual.select(
            F.lit(c.name).alias("check_name"),
            "actual",
            F.lit(c.operation).alias("operation"),
            F.lit(c.expected).cast("long").alias("expected"),
            F.coalesce(op(F.col("actual"), F.lit(c.expected)), F.lit(False)).alias("passed"),
        ))
    return reduce(DataFrame.unionByName, rows)


def raise_on_failure(report: DataFrame) -> DataFrame:
    """Raise ``CheckFailed`` if any check of a (stored) report failed."""
    failed = [r["check_name"] for r in report.where(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise CheckFailed(report, failed)
    return report


def key_report(tables_by_name: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table: rows, null keys and distinct keys held by more than one row."""
    rows = []
    for name, (df, key) in tables_by_name.items():
        per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        rows.append(per_key.agg(
            F.sum("_n").alias("row_count"),
            F.sum(F.when(F.col("_k").isNull(), F.col("_n")).otherwise(0)).alias("null_keys"),
            F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
        ).select(
            F.lit(name).alias("table_name"),
            F.lit(key).alias("key_column"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
            F.coalesce(F.col("null_keys"), F.lit(0)).cast("long").alias("null_keys"),
            F.col("repeated_keys").cast("long").alias("repeated_keys"),
        ))
    return reduce(DataFrame.unionByName, rows)


def not_null_report(tables_by_name: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Null count of each required column; one aggregation pass per table."""
    rows = []
    for name, (df, cols) in tables_by_name.items():
        wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        pairs = F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"_n{i}").cast("long").alias("null_count"))
            for i, c in enumerate(cols)
        ])
        rows.append(wide.select(F.inline(pairs)))
    return reduce(DataFrame.unionByName, rows)


def violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """The rows breaking any rule, once per rule broken, with a ``reason`` column.

    ``rules`` maps a reason to a condition that is true for a violating row.
    """
    reasons = F.array(*[F.when(cond, F.lit(reason)) for reason, cond in rules.items()])
    return df.select("*", F.explode(F.array_compact(reasons)).alias("reason"))


def without_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows that break none of ``rules`` (nulls in a condition count as no breach)."""
    bad = reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in rules.values()])
    return df.where(~bad)

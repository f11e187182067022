"""Log files whose JSON lines changed shape over time, read without a declared schema.

Every line is read as one variant value, which keeps each field as it was
written. A report tells which kinds of value a field held and when; the events table
brings all shapes together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.schemas import EVENT_SCHEMA

#: Where newer lines keep what older ones had under these names.
MOVED = {"song": "$.track.title", "artist": "$.track.artist"}


def read_mixed_logs(spark: SparkSession, source: str) -> DataFrame:
    """(event, day): each line as a variant, with the day its folder ``day=...`` names."""
    lines = spark.read.option("singleVariantColumn", "event").json(source)
    return lines.select("event", F.col("day").cast("date").alias("day"))


def field_kinds(lines: DataFrame) -> DataFrame:
    """One row per top-level field and kind of value: in how many lines, and from which day to which."""
    lines.createOrReplaceTempView("mixed_log_lines")
    fields = lines.sparkSession.sql("SELECT day, key AS field, schema_of_variant(value) AS type FROM mixed_log_lines, LATERAL variant_explode(event)")
    kind = F.when(F.col("type") == "STRING", "string").when(F.col("type") == "BOOLEAN", "boolean").when(F.col("type") == "VOID", "null")
    kind = kind.when(F.col("type").startswith("OBJECT"), "object").when(F.col("type").startswith("ARRAY"), "array").otherwise("number")
    return fields.groupBy("field", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


def events_of(lines: DataFrame) -> DataFrame:
    """The 18 event fields of every line, whatever its shape. A line without a user id has an empty one."""

    def value(name: str, type_name: str) -> Column:
        found = F.variant_get("event", f"$.{name}", type_name)
        if name in MOVED:
            found = F.coalesce(found, F.variant_get("event", MOVED[name], type_name))
        return F.coalesce(found, F.lit("")) if name == "userId" else found

    return lines.select(*(value(f.name, f.dataType.simpleString()).alias(f.name) for f in EVENT_SCHEMA))


def run_mixed_logs(spark: SparkSession, source: str, dest: str) -> DataFrame:
    """Store the events of all log files under ``source`` and return the report on their fields."""
    lines = read_mixed_logs(spark, source)
    events_of(lines).write.mode("overwrite").parquet(f"{dest}/events")
    return field_kinds(lines)

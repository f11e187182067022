"""Readers for raw files: JSON trees, delimited files, Parquet and numbered text.

Song files and activity logs are JSON lines in folder trees; the daily event
files and the airport and city files are delimited text; the code-list file
is plain text read as numbered lines. Each reader records where a row came
from (``src_file``, ``src_line``) so that "first" and "last" mean arrival
order downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.schemas import conform


#: Names of JSON files, plain or compressed.
JSON_FILES = "*.{json,json.gz}"


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines under ``path`` (a file, folder or glob); inferred without a schema."""
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", JSON_FILES)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def number_rows(df: DataFrame) -> DataFrame:
    """Number the rows of each source file 1, 2, 3... in file order.

    ``df`` is a fresh file scan. Rows of one file split have consecutive ids, so
    a row's number is its distance from the split's first id plus the rows of
    the earlier splits of its file. Only the small table of splits is shuffled
    and ordered; the rows stay where they were read.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    splits = tagged.groupBy("src_file", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy("src_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "src_file", "_split", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_base")
    )
    line = (F.col("_base") + F.col("_seq")).cast("int")
    return tagged.join(offsets, ["src_file", "_split"]).select("src_file", line.alias("src_line"), *df.columns)


def numbered_lines(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Every line of every file under ``path`` as ``(src_file, src_line, value)``."""
    lines = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .text(path)
    )
    return number_rows(lines)


def read_json_tree(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All ``*.json`` files at any depth under ``root``, with file and line.

    Each line is parsed with the declared schema; a line that is not a JSON
    object gives a row of nulls with its position.
    """
    lines = numbered_lines(spark, root, "*.json")
    parsed = lines.select(
        "src_file", "src_line", F.from_json("value", schema).alias("r")
    )
    return parsed.select("src_file", "src_line", "r.*")


def read_json_paths(spark: SparkSession, root: str, json_paths: list[str], schema: T.StructType) -> DataFrame:
    """JSON lines at any depth as typed columns: the nth path fills the nth column.

    Each line is parsed once. A path that a line lacks gives null; a value that
    does not fit its column's type fails the read.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", JSON_FILES).text(root)
    parsed = lines.select(F.parse_json("value").alias("v"))
    return parsed.select(*[
        F.variant_get("v", path, f.dataType.simpleString()).alias(f.name)
        for path, f in zip(json_paths, schema.fields, strict=True)
    ])


def read_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited files with a header; every column is text.

    Quotes inside fields are escaped by doubling them.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .csv(path)
    )


def read_csv_numbered(spark: SparkSession, path: str, width: int, sep: str = ",") -> DataFrame:
    """Delimited files read by position: ``_c0`` ... plus file and data line number.

    The header line of each file is skipped; columns are named by position
    because the event files are read positionally.
    """
    schema = ", ".join(f"_c{i} string" for i in range(width))
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("recursiveFileLookup", True)
        .schema(schema)
        .csv(path)
    )
    return number_rows(raw)


def read_conformed(df: DataFrame, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Keep ``src_file`` and ``src_line`` when present and conform the rest."""
    keep = [c for c in ("src_file", "src_line") if c in df.columns]
    body = conform(df, schema, strict)
    if not keep:
        return body
    return conform(df, T.StructType([df.schema[c] for c in keep] + list(schema.fields)), strict)

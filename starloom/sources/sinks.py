"""Writers: Parquet datasets, partitioned datasets, quoted CSV and clustered
lookup tables.

Every writer replaces the dataset at its path, so a rerun of a job gives
the same contents, and returns the stored data read back lazily.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.session import new_run_dir


def counting(df: DataFrame, seen: Observation | None) -> DataFrame:
    """``df``, whose rows are counted in ``seen`` (as ``rows``) while it is written."""
    return df if seen is None else df.observe(seen, F.count(F.lit(1)).alias("rows"))


def write_parquet(df: DataFrame, path: str, seen: Observation | None = None) -> DataFrame:
    """Replace the Parquet dataset at ``path`` with ``df``."""
    counting(df, seen).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder of intermediate tables. Only for folders that the calling job made itself in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when that path does not exist.

    Anything else that keeps the table from being read is raised: a folder left
    by an interrupted write must not pass for an empty table.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], seen: Observation | None = None) -> DataFrame:
    """Replace a Parquet dataset partitioned into one folder per value tuple.

    Rows are rebalanced on the partition columns first, so each folder is
    written by few tasks (few files) while adaptive execution still splits a
    very large partition value. Read back with the written schema: partition
    columns keep their types and column order. For very many small folders, see
    ``write_many_folders``.
    """
    cols = list(partition_by)
    counting(df.hint("rebalance", *cols), seen).write.mode("overwrite").partitionBy(*cols).parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns)


def write_csv_quoted(
    df: DataFrame, path: str, single_file: bool = False, sep: str = ",", folders: Sequence[str] = ()
) -> DataFrame:
    """Write CSV with a header and every field quoted; quotes are doubled.

    Leading and trailing spaces are kept. With ``single_file`` the rows are first
    stored by parallel tasks as Parquet, which is far smaller than shuffled rows,
    so that the one writer task has little to read; without it each task writes
    its own part file. The columns in ``folders`` become one folder per value
    instead of fields. Files without a line break inside a field are read back
    in parallel.
    """
    spark, breaks = df.sparkSession, Observation()
    broken = F.concat_ws("", *(F.col(c).cast("string") for c in df.columns)).rlike("[\r\n]")
    out = df.observe(breaks, F.count_if(broken).alias("rows"))
    staged = new_run_dir(spark, "csv-rows") if single_file else None
    if staged:
        out = write_parquet(out, staged).coalesce(1)
    elif folders:
        out = out.hint("rebalance", *folders)
    (
        out.write.mode("overwrite")
        .partitionBy(*folders)
        .option("sep", sep)
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    if staged:
        discard(spark, staged)
    return read_csv_quoted(spark, path, df.columns, sep, line_breaks=bool(breaks.get.get("rows")))


def read_csv_quoted(spark, path: str, columns: Sequence[str] | None = None, sep: str = ",", line_breaks: bool = True) -> DataFrame:
    """Read CSV written by ``write_csv_quoted``: every column as text.

    Empty fields read back as empty text, not null. Where fields may hold
    ``line_breaks``, one task reads a whole file; else large files are split.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("nullValue", "\u0000")
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if columns is not None:
        schema = ", ".join(f"`{c}` string" for c in columns)
        reader = reader.schema(schema)
    return reader.csv(path)


def write_json_lines(df: DataFrame, path: str, most: int = 500_000) -> None:
    """Write compressed JSON lines, at most ``most`` in a file, since each compressed file is read by one task."""
    df.write.option("compression", "gzip").option("maxRecordsPerFile", most).json(path)


def write_text_files(df: DataFrame, path: str, file_col: str, order_col: str, line_col: str) -> None:
    """Write each file's lines in order as one plain-text file in a folder of its own."""
    # A file column that may be null would make the writer sort the lines anew.
    named = df.select(F.coalesce(file_col, F.lit("")).alias(file_col), order_col, line_col)
    ordered = named.repartition(file_col).sortWithinPartitions(file_col, order_col)
    ordered.select(file_col, line_col).write.mode("overwrite").partitionBy(file_col).text(path)


def write_clustered(
    df: DataFrame,
    path: str,
    partition_key: Sequence[str],
    cluster_key: Sequence[str],
) -> DataFrame:
    """Store rows together by partition key, sorted by clustering key.

    Rows are range-partitioned on the partition key and sorted by both keys
    within each task, so all rows of a partition key lie in one file, and a
    lookup reads only the file whose Parquet statistics cover the key. Bloom
    filters on the partition key spare it the row groups whose range covers
    the key but which do not hold it.
    """
    keys = [*partition_key, *cluster_key]
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    filters = {f"parquet.bloom.filter.enabled#{k}": "true" for k in partition_key}
    (
        df.repartitionByRange(n, *[F.col(k) for k in partition_key])
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .options(**filters, **{"parquet.bloom.filter.adaptive.enabled": "true"})
        .parquet(path)
    )
    return spark.read.parquet(path).select(*df.columns)

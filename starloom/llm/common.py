"""What the text operators share: table access, hold-out split, written steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import configure, new_run_dir

#: Rows per Arrow batch. Documents run from a few bytes to megabytes, so a
#: batch is kept far below Spark's default of 10,000 rows.
BATCH_ROWS = 500


def text_session(spark: SparkSession) -> SparkSession:
    """The library's session settings with Arrow batches sized for documents."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return text_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


class Step(NamedTuple):
    """Rows that were written to a folder of their own and are read from there."""

    rows: DataFrame
    path: str


def step(df: DataFrame, label: str, compression: str = "snappy") -> Step:
    """Write a step to the shared work folder once and read it back.

    Later steps read the files, so an expensive step runs once and a lost
    executor costs only the step that was running.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path, compression=compression)
    return Step(spark.read.schema(df.schema).parquet(path), path)


def written(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """The rows of a written step."""
    return step(df, label, compression).rows


def discard(*steps: Step) -> None:
    """Delete the files of written steps that nothing reads any more."""
    for rows, path in steps:
        folder = rows.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(rows.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


T = TypeVar("T")
HELD: dict[str, object] = {}


def held(key: str, make: Callable[[], T]) -> T:
    """An object that a Python worker keeps from task to task, with what it remembers.

    Only the one asked for last is kept, so that steps do not add up.
    """
    if key not in HELD:
        HELD.clear()
        HELD[key] = make()
    return HELD[key]


def forget(known: dict, added: Iterable, most: int) -> None:
    """Drop what was just added if ``known`` has grown past ``most`` entries.

    What came first stays: frequent words are met early, and most later ones
    never come again.
    """
    if len(known) > most:
        for key in added:
            known.pop(key, None)


def id_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``: a stable way to hold rows out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_per_class: int,
    max_chars: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
) -> list[tuple[str, int]]:
    """(text, label) pairs of at most ``max_per_class`` rows of each class.

    The rows with the smallest id hashes are taken, so the sample is the same
    in every run. Texts over ``max_chars`` characters are left out of the
    sample, which bounds what reaches the driver. Of several texts under one id
    the first in text order counts. Rows with a null text, id or
    label teach nothing and are skipped.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).where(
        F.col("_id").isNotNull() & F.col("_label").isin(0, 1)
    )
    picked = None
    for value in (0, 1):
        part = known.where(F.col("_label") == value).orderBy(F.xxhash64("_id"), "_id").limit(max_per_class)
        picked = part if picked is None else picked.union(part)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where(
        F.col("_text").isNotNull() & (F.length("_text") <= max_chars)
    )
    # One text for each id and label keeps the bound where ids repeat.
    rows = texts.join(F.broadcast(picked), "_id").groupBy("_id", "_label").agg(F.min("_text").alias("_text")).collect()
    return [(r["_text"], r["_label"]) for r in sorted(rows, key=lambda r: (r["_id"], r["_text"]))]

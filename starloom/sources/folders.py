"""Writer of Parquet datasets that are partitioned into very many small folders.

Hadoop's local file system starts a process for each file it makes, to set the
file's rights. With a folder for every artist and year, that takes most of the
time. On a local or mounted disk, tasks therefore write the files themselves, in
the layout of Spark's own writer, which writes to all other file systems.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that Spark writes as % and two hex digits in the names of partition folders.
ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def folder_name(columns: Sequence[str], values: Sequence[str | None]) -> str:
    """The folder of rows with these partition values, below the dataset's own."""
    escape = lambda text: ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", text)
    return "/".join(f"{escape(c)}={'__HIVE_DEFAULT_PARTITION__' if v is None else escape(v)}" for c, v in zip(columns, values))


def write_in_order(batches: Iterator[pa.RecordBatch], root: str, columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Write one file for each folder and yield how many there are.

    Rows come ordered by their partition values, which are the first columns. A file
    gets its name once it is whole, so a repeated task replaces what it wrote before.
    """
    task = TaskContext.get()
    part, written, now, writer = f"part-{task.partitionId():05d}.parquet", 0, None, None
    unfinished = f".{part}-{task.taskAttemptId()}"

    def finish() -> None:
        if writer:
            writer.close()
            os.replace(f"{folder}/{unfinished}", f"{folder}/{part}")

    for batch in batches:
        keys = list(zip(*(batch.column(k).to_pylist() for k in range(len(columns)))))
        rows = batch.select(range(len(columns), batch.num_columns))
        starts = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if keys[start] != now:
                finish()
                now, written = keys[start], written + 1
                folder = f"{root}/{folder_name(columns, now)}"
                os.makedirs(folder, exist_ok=True)
                writer = pq.ParquetWriter(f"{folder}/{unfinished}", rows.schema, store_schema=False)
            writer.write_batch(rows.slice(start, end - start))
    finish()
    yield pa.RecordBatch.from_pydict({"folders": pa.array([written], pa.int64())})


def write_many_folders(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the Parquet dataset at ``path`` by one with a folder per value tuple.

    Values are dealt out to a fixed number of tasks: writing very many small
    folders takes long, however few bytes they hold.
    """
    spark, cols = df.sparkSession, list(partition_by)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), spark.sparkContext.defaultParallelism)
    Path = spark._jvm.org.apache.hadoop.fs.Path
    files = Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getUri().getScheme() != "file":
        df.repartition(tasks, *cols).write.mode("overwrite").partitionBy(*cols).parquet(path)
        return
    # Spark removes the earlier dataset; the new one shows up once all its files are written.
    empty = spark.createDataFrame([], df.schema).write.mode("overwrite").partitionBy(*cols)
    empty.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    new = Path(path, f"_new-{uuid.uuid4().hex[:12]}")
    files.mkdirs(new)
    root = files.makeQualified(new).toUri().getPath()
    keys = [F.nullif(F.col(c).cast("string"), F.lit("")).alias(f"_key{k}") for k, c in enumerate(cols)]
    names = [f"_key{k}" for k in range(len(cols))]
    dealt = df.select(*keys, *(c for c in df.columns if c not in cols)).repartition(tasks, *names).sortWithinPartitions(*names)
    dealt.mapInArrow(lambda batches: write_in_order(batches, root, cols), "folders long").agg(F.sum("folders")).collect()
    for folder in files.listStatus(new):
        if not files.rename(folder.getPath(), Path(path, folder.getPath().getName())):
            raise OSError(f"cannot move {folder.getPath()} to {path}")
    files.delete(new, False)
    files.create(Path(path, "_SUCCESS")).close()

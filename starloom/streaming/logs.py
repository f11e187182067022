"""Activity logs read as a stream of files, with restartable, exactly-once sinks.

Each new log file is read once by Structured Streaming's file source, which
records in its checkpoint which files went into which micro-batch. Sinks are
``foreachBatch`` writers keyed by batch id: a batch replayed after a stop
overwrites its own output folder instead of adding to it, so every input
row counts once across stops and restarts.

Late rows are never dropped: the aggregations keep state without a watermark.
Hour counts keep one state row per hour; the distinct-listener
stream keeps the keys of the events it has seen, spread over the state
store's partitions (configure the RocksDB provider on a cluster).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions import from_epoch_ms
from starloom.session import configure
from starloom.sources.schemas import EVENT_SCHEMA, with_source
from starloom.sources.tables import EVENT_FIELDS

LOG_FILE_SCHEMA = with_source(EVENT_SCHEMA)
BATCH = "batch_id"


def log_file_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Log files (JSON lines) under the path or glob ``source`` as a stream."""
    configure(spark)
    reader = spark.readStream.schema(LOG_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(source)


def batch_writer(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def run_available(stream: DataFrame, sink, checkpoint: str, mode: str = "update") -> None:
    """Process every file available now, then stop (resumes from the checkpoint)."""
    query: StreamingQuery = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_per_key(updates: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """From per-batch update rows, the row of the latest batch for each key."""
    last = F.max(F.struct(F.col(BATCH), *[F.col(c) for c in cols])).alias("_last")
    return updates.groupBy(*key).agg(last).select(*key, *[F.col(f"_last.{c}").alias(c) for c in cols])


def plays(stream: DataFrame) -> DataFrame:
    return stream.where((F.col("page") == "NextSong") & F.col("ts").isNotNull())


# ------------------------------------------------------------ plays per hour


def plays_per_hour_updates(stream: DataFrame) -> DataFrame:
    """Running play counts per UTC hour; every batch emits the hours it changed.

    No row is ever too late; the state keeps one row per hour.
    """
    timed = plays(stream).withColumn("_event_time", from_epoch_ms("ts"))
    hours = F.window("_event_time", "1 hour")
    return timed.groupBy(hours.alias("w")).agg(F.count(F.lit(1)).alias("plays")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "plays"
    )


def run_plays_per_hour(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    stream = log_file_stream(spark, source, max_files_per_trigger)
    run_available(plays_per_hour_updates(stream), batch_writer(out), checkpoint)


def plays_per_hour_result(spark: SparkSession, out: str) -> DataFrame:
    updates = spark.read.parquet(out)
    return latest_per_key(updates, ["window_start"], ["window_end", "plays"]).select(
        "window_start", "window_end", "plays"
    )


# ------------------------------------------------------- daily listeners


def daily_listener_updates(stream: DataFrame) -> DataFrame:
    """Distinct plays per (day, user); a redelivered event counts once.

    Events are told apart by the SHA-256 of all their fields, so that the shuffle and
    the state hold 32 bytes for each event, not the event.
    """
    event = F.unhex(F.sha2(F.to_json(F.struct(*EVENT_FIELDS)), 256)).alias("_event")
    logged_in = plays(stream).where(F.col("userId") != "")
    seen = logged_in.select(F.to_date(from_epoch_ms("ts")).alias("play_date"), "userId", event).dropDuplicates(["_event"])
    return seen.groupBy("play_date", "userId").agg(F.count(F.lit(1)).alias("plays"))


def run_daily_listeners(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    stream = log_file_stream(spark, source, max_files_per_trigger)
    run_available(daily_listener_updates(stream), batch_writer(out), checkpoint)


def daily_listeners_result(spark: SparkSession, out: str) -> DataFrame:
    per_user = latest_per_key(spark.read.parquet(out), ["play_date", "userId"], ["plays"])
    return per_user.groupBy("play_date").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("plays").cast("long").alias("plays")
    )

"""Incremental star loading: new log files flow into the song-play fact.

Every micro-batch of new log rows is typed as hourly staging, matched
against the song records present at that moment, and appended to the fact
as the batch's own folder (so a replayed batch replaces, never duplicates,
its facts). Users, time and the row counts behind the shipped checks grow
the same way: a batch adds what it brings, compared with what earlier batches
have stored in the small tables, so its cost follows the new rows and not
the history. Songs and artists are those of the song records. A failed check
is recorded in the batch's report rather than stopping the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.quality import run_checks
from starloom.plans import checks, star
from starloom.sources.readers import read_conformed
from starloom.sources.schemas import SONG_SCHEMA
from starloom.sources.sinks import stored_table, write_parquet
from starloom.streaming.logs import BATCH, log_file_stream, run_available


def stored_before(spark: SparkSession, path: str, batch_id: int, like: DataFrame) -> DataFrame:
    """Rows that earlier batches have stored at ``path``; a batch may run again and must not see its own."""
    found = stored_table(spark, path)
    return like.limit(0) if found is None else found.where(F.col(BATCH) < batch_id).select(*like.columns)


def staged_songs(spark: SparkSession, songs_source: str) -> DataFrame:
    """The song records present now, as staged."""
    return star.build_staging_songs(read_conformed(spark.read.parquet(songs_source), SONG_SCHEMA))


def incremental_batch(spark: SparkSession, songs_source: str, dest: str):
    """The ``foreachBatch`` function of the incremental load."""

    def load(batch: DataFrame, batch_id: int) -> None:
        def add(df: DataFrame, name: str) -> DataFrame:
            return write_parquet(df, f"{dest}/{name}/{BATCH}={batch_id}")

        staged = add(star.build_staging_events_hourly(batch), "staging_events")
        facts = add(star.build_songplays_hourly(staged, staged_songs(spark, songs_source)), "songplays")
        users = star.build_users_hourly(staged)
        add(users.subtract(stored_before(spark, f"{dest}/users", batch_id, users)), "users")
        add(star.build_time_hourly(facts), "time")
        counts = add(checks.fact_counts(facts), "fact_counts")
        so_far = stored_before(spark, f"{dest}/fact_counts", batch_id, counts).union(counts)
        add(run_checks(spark, checks.shipped_checks(so_far)), "check_reports")

    return load


def run_incremental(
    spark: SparkSession, log_source: str, songs_source: str, dest: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Load every log file available now into the fact, then stop.

    The song and artist tables follow from the song records alone, so they are
    written once, after all batches.
    """
    stream = log_file_stream(spark, log_source, max_files_per_trigger)
    run_available(stream, incremental_batch(spark, songs_source, dest), checkpoint, mode="append")
    songs = staged_songs(spark, songs_source)
    write_parquet(star.build_songs_distinct(songs), f"{dest}/songs")
    write_parquet(star.build_artists_distinct(songs), f"{dest}/artists")


def incremental_table(spark: SparkSession, dest: str, name: str) -> DataFrame:
    """A star table as loaded so far."""
    return spark.read.parquet(f"{dest}/{name}").drop(BATCH)


def incremental_fact(spark: SparkSession, dest: str) -> DataFrame:
    """The fact loaded so far."""
    return incremental_table(spark, dest, "songplays")

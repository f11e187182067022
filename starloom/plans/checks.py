"""Quality checks of the music star schema.

* ``star_quality_checks``: the two count checks shipped with the hourly load
  (the fact is not empty; no play lacks a song id), reported and failing
  the run when a check fails.
* ``star_key_check`` and ``star_not_null_check``: primary-key and not-null
  rules of the keyed schema, counted over the warehouse tables, which
  enforce neither.
* ``constraint_violations``: log rows that cannot load into the hourly fact
  and user tables (not-null and length limits), quarantined before a load.
* ``song_file_counts``: records per song file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.quality import (
    Check,
    CheckFailed,
    key_report,
    not_null_report,
    raise_on_failure,
    run_checks,
    violations,
    without_violations,
)
from starloom.plans import music, star
from starloom.session import new_run_dir
from starloom.sources.sinks import write_parquet
from starloom.sources.tables import listen_log, song_records


def fact_counts(songplays: DataFrame) -> DataFrame:
    """What the shipped checks need to know of the fact, in one pass: rows, and rows without a song."""
    return songplays.agg(F.count(F.lit(1)).alias("plays"), F.count_if(F.col("songid").isNull()).alias("without_song"))


def shipped_checks(counts: DataFrame) -> list[Check]:
    """The two checks run after every hourly load, over one or more rows of ``fact_counts``."""
    total = lambda name: counts.agg(F.coalesce(F.sum(name), F.lit(0)))
    return [Check("fact_not_empty", total("plays"), ">", 0), Check("no_null_songid", total("without_song"), "=", 0)]


def check_and_report(spark: SparkSession, checks: list[Check], report_path: str) -> DataFrame:
    """Run checks, write the report, then raise ``CheckFailed`` if any failed."""
    report = write_parquet(run_checks(spark, checks), report_path)
    return raise_on_failure(report)


def star_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written report of the shipped checks over the hourly fact.

    The run raises when a check fails; the report written before the raise
    is what this query returns.
    """
    counts = write_parquet(fact_counts(music.songplays_hourly(spark, data_dir)), new_run_dir(spark, "fact_counts"))
    try:
        return check_and_report(spark, shipped_checks(counts), new_run_dir(spark, "check_report"))
    except CheckFailed as failed:
        return failed.report


def warehouse_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "songs": music.songs_distinct(spark, data_dir),
        "artists": music.artists_distinct(spark, data_dir),
        "users": music.users_warehouse(spark, data_dir),
        "time": music.time_warehouse(spark, data_dir),
        "songplays": music.songplays_warehouse(spark, data_dir),
    }


# Primary key of each table of the keyed star schema.
PRIMARY_KEYS = {
    "songs": "song_id",
    "artists": "artist_id",
    "users": "user_id",
    "time": "start_time",
    "songplays": "songplay_id",
}

# Columns the keyed star schema declares not null, primary keys included.
NOT_NULL = {
    "songplays": ["songplay_id", "start_time", "user_id"],
    "users": ["user_id"],
    "songs": ["song_id", "title", "duration"],
    "artists": ["artist_id", "name"],
    "time": ["start_time"],
}


def star_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = warehouse_tables(spark, data_dir)
    return key_report({name: (t[name], key) for name, key in PRIMARY_KEYS.items()})


def star_not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = warehouse_tables(spark, data_dir)
    return not_null_report({name: (t[name], cols) for name, cols in NOT_NULL.items()})


MAX_TEXT = 256


def load_rules(max_text: int = MAX_TEXT) -> dict[str, Column]:
    """Reasons a play cannot load into the hourly fact and user tables."""
    long_text = F.lit(False)
    for c in ["location", "userAgent", "level", "artist", "song"]:
        long_text = long_text | F.coalesce(F.length(c) > max_text, F.lit(False))
    return {
        "null_user": F.coalesce(F.col("userId"), F.lit("")) == "",
        "null_time": F.col("ts").isNull(),
        "long_text": long_text,
    }


def quarantine(spark: SparkSession, log: DataFrame, dest: str) -> tuple[DataFrame, DataFrame]:
    """Split plays into a written quarantine table and the rows that load.

    Returns (violations report, loadable plays).
    """
    plays = log.where(star.is_play())
    rules = load_rules()
    stored = write_parquet(violations(plays, rules), dest)
    report = stored.select("src_file", "src_line", "reason").distinct()
    return report, without_violations(plays, rules)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why plays cannot load; the others are loaded into the fact and user tables."""
    dest = new_run_dir(spark, "constrained_load")
    report, clean = quarantine(spark, listen_log(spark, data_dir), f"{dest}/quarantine")
    load_clean(clean, song_records(spark, data_dir), dest)
    return report


def load_clean(plays: DataFrame, songs_raw: DataFrame, dest: str) -> tuple[DataFrame, DataFrame]:
    """Load plays without violations; returns the stored fact and user tables."""
    staged = star.build_staging_events_hourly(plays)
    fact = write_parquet(star.build_songplays_hourly(staged, star.build_staging_songs(songs_raw)), f"{dest}/songplays")
    return fact, write_parquet(star.build_users_hourly(staged), f"{dest}/users")


def song_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per song file, flagging files with more than one record."""
    return song_records(spark, data_dir).groupBy("src_file").agg(
        F.count(F.lit(1)).alias("records")
    ).select("src_file", "records", (F.col("records") > 1).alias("multi"))


def artist_listeners_approx(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct listeners per artist, from a mergeable HLL sketch.

    The DataSketches HLL sketch keeps exact hash coupons while a group is
    small and switches to ``2**lg_config_k`` registers beyond that
    (relative standard error 1.04 / 2**(lg_config_k / 2), 0.8% at 14), so
    every estimate stays well within 5%. Sketches merge partially per task,
    so a hit artist costs no more than a count.
    """
    plays = listen_log(spark, data_dir).where(
        star.is_play() & F.col("artist").isNotNull() & (F.col("userId") != "")
    )
    return plays.groupBy("artist").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_config_k))
        .cast("double").alias("listeners_estimate")
    )

"""Staging from raw files: JSON, delimited and plain-text sources, and guarded loads.

``json_files_star_job``
    Song and log records as JSON files, staged into typed tables, from which the
    five warehouse star tables are filled.
``text_files_staging_job``
    Delimited and plain-text files staged as text columns.
``constrained_star_job``
    The hourly star tables loaded under their not-null and length limits.

The file jobs end with a report on what every staged column holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.quality import column_profile
from starloom.plans import star
from starloom.session import new_run_dir
from starloom.sources import tables
from starloom.sources.readers import numbered_lines, read_csv, read_json, read_json_paths
from starloom.sources.schemas import EVENT_SCHEMA, SONG_SCHEMA
from starloom.sources.sinks import write_csv_quoted, write_json_lines, write_parquet, write_text_files

#: Where each event field lies in a log line, in the order of the staging columns.
EVENT_PATHS = [f"$.{f.name}" for f in EVENT_SCHEMA.fields]


def stage_json(spark: SparkSession, song_root: str, log_root: str, dest: str) -> dict[str, DataFrame]:
    """Typed staging tables and the star tables filled from them, fact before time."""
    songs = read_json(spark, song_root, SONG_SCHEMA)
    events = read_json_paths(spark, log_root, EVENT_PATHS, EVENT_SCHEMA)
    done = {
        "staging_songs": write_parquet(star.build_staging_songs(songs), f"{dest}/staging_songs"),
        "staging_events": write_parquet(star.build_staging_events(events), f"{dest}/staging_events"),
    }
    songs, events = done["staging_songs"], done["staging_events"]
    done["songplays"] = write_parquet(star.build_songplays_warehouse(events, songs), f"{dest}/songplays")
    for name, built in {
        "users": star.build_users_warehouse(events),
        "songs": star.build_songs_distinct(songs),
        "artists": star.build_artists_distinct(songs),
        "time": star.build_time_warehouse(done["songplays"]),
    }.items():
        done[name] = write_parquet(built, f"{dest}/{name}")
    return done


def json_files_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, null and distinct counts of every column staged and loaded from JSON files."""
    dest = new_run_dir(spark, "json_star")
    songs, log = tables.song_records(spark, data_dir), tables.listen_log(spark, data_dir)
    write_json_lines(songs.select(*SONG_SCHEMA.names), f"{dest}/files/song_data")
    write_json_lines(log.select(*EVENT_SCHEMA.names), f"{dest}/files/log_data")
    loaded = stage_json(spark, f"{dest}/files/song_data", f"{dest}/files/log_data", dest)
    return column_profile(loaded).drop("empty_count")


# ------------------------------------------------------------------ text files


def stage_text_files(spark: SparkSession, root: str, dest: str) -> dict[str, DataFrame]:
    """Staging tables of text columns from the four kinds of source files under ``root``.

    An empty field is empty text in the event files and null in the others.
    """

    def each(df: DataFrame, change) -> DataFrame:
        return df.select(*[change(F.col(f"`{c}`")).alias(c) for c in df.columns])

    def missing(c):
        return F.nullif(c, F.lit(""))

    lines = numbered_lines(spark, f"{root}/label_files", "*.txt")
    name = F.url_decode(F.url_decode(F.regexp_extract("src_file", "/file_name=([^/]*)/", 1)))
    staged = {
        "event_csv": each(read_csv(spark, f"{root}/event_data"), lambda c: F.coalesce(c, F.lit(""))),
        "airport_codes": each(read_csv(spark, f"{root}/airports"), missing),
        "city_demographics": each(read_csv(spark, f"{root}/cities", sep=";"), missing),
        "label_file_lines": lines.select(name.alias("file_name"), F.col("src_line").alias("line_no"), F.col("value").alias("line")),
    }
    return {name: write_parquet(df, f"{dest}/{name}") for name, df in staged.items()}


def text_files_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, null, empty and distinct counts of every column staged from text files."""
    dest = new_run_dir(spark, "text_staging")
    root = f"{dest}/files"
    events = tables.event_csv(spark, data_dir)
    day = star.file_date().alias("day")
    write_csv_quoted(events.select(*tables.EVENT_CSV_FIELDS, day), f"{root}/event_data", folders=["day"])
    write_csv_quoted(tables.airport_codes(spark, data_dir), f"{root}/airports")
    write_csv_quoted(tables.city_demographics(spark, data_dir), f"{root}/cities", sep=";")
    write_text_files(tables.label_file_lines(spark, data_dir), f"{root}/label_files", "file_name", "line_no", "line")
    return column_profile(stage_text_files(spark, root, dest))


# --------------------------------------------------------------- guarded loads

#: Columns that each table of the hourly profile declares not null.
REQUIRED = {
    "songplays": ["playid", "start_time", "userid"], "users": ["userid"],
    "songs": ["song_id"], "artists": ["artist_id"], "time": ["start_time"],
}


def load_guarded(rows: DataFrame, name: str, dest: str, max_text: int = 256) -> tuple[DataFrame, DataFrame]:
    """Load the rows that keep a table's limits and set the others aside.

    Every row is checked once and stored with its reasons; the table and the
    quarantine are then written from there. Returns the table and one row of
    counts.
    """
    texts = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)]

    def broken(columns, rule):
        return F.array_compact(F.array(*[F.when(rule(c), F.lit(c)) for c in columns]).cast("array<string>"))

    checked = write_parquet(rows.select(
        F.struct(*rows.columns).alias("row"),
        broken(REQUIRED[name], lambda c: F.col(c).isNull()).alias("null_columns"),
        broken(texts, lambda c: F.length(c) > max_text).alias("long_columns"),
    ), f"{dest}/checked/{name}")
    nulls, longs = F.size("null_columns") > 0, F.size("long_columns") > 0
    loaded = write_parquet(checked.where(~(nulls | longs)).select("row.*"), f"{dest}/{name}")
    write_parquet(checked.where(nulls | longs).select("row.*", "null_columns", "long_columns"), f"{dest}/quarantine/{name}")
    return loaded, checked.agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("built_rows"),
        F.count_if(~(nulls | longs)).alias("loaded_rows"),
        F.count_if(nulls).alias("null_rows"), F.count_if(longs).alias("long_rows"),
    )


def run_constrained(spark: SparkSession, songs_raw: DataFrame, log_raw: DataFrame, dest: str) -> DataFrame:
    """Load the five hourly tables under their limits; time comes from the loaded facts."""
    events, songs = star.build_staging_events_hourly(log_raw), star.build_staging_songs(songs_raw)
    facts, report = load_guarded(star.build_songplays_hourly(events, songs), "songplays", dest)
    reports = [report]
    for name, built in {
        "users": star.build_users_hourly(events),
        "songs": star.build_songs_distinct(songs),
        "artists": star.build_artists_distinct(songs),
        "time": star.build_time_hourly(facts),
    }.items():
        reports.append(load_guarded(built, name, dest)[1])
    return reduce(DataFrame.unionByName, reports)


def constrained_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built, loaded and set-aside rows of each table loaded under its limits."""
    return run_constrained(
        spark, tables.song_records(spark, data_dir), tables.listen_log(spark, data_dir),
        new_run_dir(spark, "constrained_star"),
    )

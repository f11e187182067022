"""Readers for the raw input tables.

The raw inputs arrive as one Parquet dataset per source, named after the
source, in a data folder: ``song_records``, ``listen_log``, ``event_csv``,
``arrivals``, ``airport_codes``, ``city_demographics``,
``label_file_lines`` and ``port_label_fixes``. Readers return lazy
DataFrames, so later selections prune the scan to the columns used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.session import configure

SONG_FIELDS = [
    "num_songs", "artist_id", "artist_latitude", "artist_longitude",
    "artist_location", "artist_name", "song_id", "title", "duration", "year",
]

# The eighteen event fields of an activity-log line, in file order.
EVENT_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName",
    "length", "level", "location", "method", "page", "registration",
    "sessionId", "song", "status", "ts", "userAgent", "userId",
]

# The seventeen columns of a daily event CSV file, in file order.
EVENT_CSV_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName",
    "length", "level", "location", "method", "page", "registration",
    "sessionId", "song", "status", "ts", "userId",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of the data folder."""
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_records")


def listen_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_log")


def event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_csv")


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "arrivals")


def airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airport_codes")


def city_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_demographics")


def label_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_file_lines")


def port_label_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "port_label_fixes")

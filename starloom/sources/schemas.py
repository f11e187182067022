"""Declared schemas of the raw inputs and of the typed model tables.

Raw records are read with these schemas rather than inferred: an inferred
32-bit time would null every realistic epoch-millisecond value, and a field
typed by its first file can change type in the next. ``conform`` projects a
frame onto a declared schema by name and type.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SONG_SCHEMA = T.StructType([
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.IntegerType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])

SOURCE_FIELDS = [
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.IntegerType()),
]


def with_source(schema: T.StructType) -> T.StructType:
    """The schema with the source file and line number in front."""
    return T.StructType(SOURCE_FIELDS + list(schema.fields))


def conform(df: DataFrame, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Select the schema's columns by name, cast to its types.

    Lenient casts turn bad values into null; ``strict`` casts fail the query
    on them. Missing columns come back as nulls.
    """
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f.name)
            c = c.cast(f.dataType) if strict else c.try_cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


@dataclass(frozen=True)
class TableSpec:
    """A typed table: schema, primary key, required columns, text limits."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_len: dict = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


_SIMPLE_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "decimal(18,0)": T.DecimalType(18, 0),
}


def _schema(text: str) -> T.StructType:
    """A flat schema from ``name type, ...`` with the column types used here."""
    fields = []
    for part in text.replace("decimal(18,0)", "decimal(18;0)").split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name.replace(";", ",")]))
    return T.StructType(fields)


# The keyed star schema of the upsert profile.
UPSERT_SPECS = {
    "songplays": TableSpec(
        "songplays",
        _schema("songplay_id bigint, start_time timestamp, user_id int, level string, song_id string, "
                "artist_id string, session_id int, location string, user_agent string"),
        key=("songplay_id",), not_null=("songplay_id", "start_time", "user_id"),
    ),
    "users": TableSpec(
        "users",
        _schema("user_id int, first_name string, last_name string, gender string, level string"),
        key=("user_id",), not_null=("user_id",),
    ),
    "songs": TableSpec(
        "songs",
        _schema("song_id string, title string, artist_id string, year int, duration double"),
        key=("song_id",), not_null=("song_id", "title", "duration"),
    ),
    "artists": TableSpec(
        "artists",
        _schema("artist_id string, name string, location string, latitude double, longitude double"),
        key=("artist_id",), not_null=("artist_id", "name"),
    ),
    "time": TableSpec(
        "time",
        _schema("start_time timestamp, hour int, day int, week int, month int, year int, weekday int"),
        key=("start_time",), not_null=("start_time",),
    ),
}

# Staging and star tables of the warehouse profile (no constraints).
WAREHOUSE_SPECS = {
    "staging_events": TableSpec(
        "staging_events",
        _schema("artist string, auth string, firstName string, gender string, itemInSession int, "
                "lastName string, length decimal(18,0), level string, location string, method string, "
                "page string, registration string, sessionId int, song string, status int, "
                "ts timestamp, userAgent string, userId int"),
    ),
    "staging_songs": TableSpec(
        "staging_songs",
        _schema("num_songs int, artist_id string, artist_latitude decimal(18,0), "
                "artist_longitude decimal(18,0), artist_location string, artist_name string, "
                "song_id string, title string, duration decimal(18,0), year int"),
    ),
    "songplays": TableSpec("songplays", UPSERT_SPECS["songplays"].schema),
    "users": TableSpec("users", UPSERT_SPECS["users"].schema),
    "songs": TableSpec(
        "songs",
        _schema("song_id string, title string, artist_id string, year int, duration decimal(18,0)"),
    ),
    "artists": TableSpec(
        "artists",
        _schema("artist_id string, name string, location string, latitude decimal(18,0), "
                "longitude decimal(18,0)"),
    ),
    "time": TableSpec("time", UPSERT_SPECS["time"].schema),
}

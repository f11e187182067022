"""Star-schema builders for the music-streaming model.

Four load profiles build the same five tables (songs, artists, users, time,
songplays) from raw song records and activity-log rows, with deliberately
different rules:

``upsert``
    Keyed tables merged row by row in arrival order: one row per key, serial
    fact ids, songs matched on exact title, artist name and duration.
``warehouse``
    Typed staging tables, then set-based inserts: distinct rows, rounded
    numerics, plays inner-joined to every song record on name and title.
``lake``
    Parquet datasets: raw song rows with an id, whole-second times.
``hourly``
    One scheduled run: plays left-matched on rounded duration, MD5 play ids,
    a time row per fact row.

Arrival order is ascending (source file, line number). Plays are log rows
whose page is exactly ``NextSong``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import (
    calendar_parts,
    digits_to_int,
    from_epoch_ms,
    round_whole,
)
from starloom.operators.keyed import pick_by_order
from starloom.operators.sequence import with_sequence, with_unique_id

ARRIVAL = ["src_file", "src_line"]
SONG_COLS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLS = ["artist_id", "name", "location", "latitude", "longitude"]
USER_COLS = ["user_id", "first_name", "last_name", "gender", "level"]
FACT_COLS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
]


def is_play() -> Column:
    return F.col("page") == "NextSong"


def numeric_user() -> Column:
    """A logged-in user: ``userId`` made of decimal digits."""
    return F.col("userId").rlike(r"^[0-9]+\z")


# ---------------------------------------------------------------- upsert


def first_record_per_file(songs: DataFrame) -> DataFrame:
    """The first record (smallest line) of each song file."""
    fields = [c for c in songs.columns if c not in ARRIVAL]
    return pick_by_order(songs, ["src_file"], ["src_line"], ["src_line", *fields])


def build_songs_upsert(songs: DataFrame) -> DataFrame:
    """One row per song id: first record per file, then first per id."""
    first = first_record_per_file(songs).where(F.col("song_id").isNotNull())
    return pick_by_order(first, ["song_id"], ARRIVAL, SONG_COLS[1:]).select(*SONG_COLS)


def build_artists_upsert(songs: DataFrame) -> DataFrame:
    """One row per artist id: first record per file, then first per id."""
    first = (
        first_record_per_file(songs)
        .where(F.col("artist_id").isNotNull())
        .select(
            *ARRIVAL,
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.nanvl("artist_latitude", F.lit(None)).alias("latitude"),
            F.nanvl("artist_longitude", F.lit(None)).alias("longitude"),
        )
    )
    return pick_by_order(first, ["artist_id"], ARRIVAL, ARTIST_COLS[1:]).select(*ARTIST_COLS)


def build_users_upsert(log: DataFrame) -> DataFrame:
    """One row per user: names and gender of the first play, level of the last."""
    plays = log.where(is_play() & numeric_user()).select(
        *ARRIVAL,
        digits_to_int("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )
    first = F.min(F.struct(*ARRIVAL, "first_name", "last_name", "gender")).alias("f")
    last = F.max(F.struct(*ARRIVAL, "level")).alias("l")
    return plays.groupBy("user_id").agg(first, last).select(
        "user_id", "f.first_name", "f.last_name", "f.gender", "l.level"
    )


def time_rows(start_time: DataFrame, weekday_style: str, order: list[str]) -> DataFrame:
    """Calendar columns for a one-column frame of ``start_time`` values."""
    parts = calendar_parts("start_time", weekday_style)
    return start_time.select("start_time", *[parts[c].alias(c) for c in order])


def build_time_upsert(log: DataFrame) -> DataFrame:
    """One row per distinct millisecond start time of every play."""
    ts = log.where(is_play() & F.col("ts").isNotNull()).select("ts").distinct()
    st = ts.select(from_epoch_ms("ts").alias("start_time"))
    return time_rows(st, "monday0", ["hour", "day", "week", "month", "year", "weekday"])


def song_lookup_upsert(songs_upsert: DataFrame, artists_upsert: DataFrame) -> DataFrame:
    """(title, artist name, duration) to the smallest matching song id."""
    joined = songs_upsert.join(artists_upsert, "artist_id").select(
        "title", "name", "duration", "song_id", "artist_id"
    )
    return joined.groupBy("title", "name", "duration").agg(
        F.min(F.struct("song_id", "artist_id")).alias("m")
    ).select(
        F.col("title").alias("_title"),
        F.col("name").alias("_name"),
        F.col("duration").alias("_duration"),
        F.col("m.song_id").alias("song_id"),
        F.col("m.artist_id").alias("artist_id"),
    )


def build_songplays_upsert(
    log: DataFrame,
    songs_upsert: DataFrame,
    artists_upsert: DataFrame,
    start: int | Column = 1,
) -> DataFrame:
    """Exactly one fact row per play, numbered in arrival order from ``start``."""
    plays = log.where(is_play() & F.col("ts").isNotNull() & numeric_user()).select(
        *ARRIVAL, "ts", "userId", "level", "song", "artist", "length", "sessionId", "location", "userAgent"
    )
    plays = with_sequence(plays, ARRIVAL, "songplay_id", start=start)
    lookup = song_lookup_upsert(songs_upsert, artists_upsert)
    cond = [
        plays["song"] == lookup["_title"],
        plays["artist"] == lookup["_name"],
        plays["length"] == lookup["_duration"],
    ]
    return plays.join(lookup, cond, "left").select(
        "songplay_id",
        from_epoch_ms("ts").alias("start_time"),
        digits_to_int("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").cast("int").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    ).select(*FACT_COLS)


# ------------------------------------------------------------- warehouse


def build_staging_events(log: DataFrame) -> DataFrame:
    """Typed event staging: every log row, millisecond times, rounded lengths."""
    return log.select(
        "artist", "auth", "firstName", "gender",
        F.col("itemInSession").cast("int").alias("itemInSession"),
        "lastName",
        round_whole("length").alias("length"),
        "level", "location", "method", "page",
        F.col("registration").cast("string").alias("registration"),
        F.col("sessionId").cast("int").alias("sessionId"),
        "song",
        F.col("status").cast("int").alias("status"),
        from_epoch_ms("ts").alias("ts"),
        "userAgent",
        digits_to_int("userId").alias("userId"),
    )


def build_staging_songs(songs: DataFrame) -> DataFrame:
    """Typed song staging: every record, numerics rounded to whole numbers."""
    return songs.select(
        F.col("num_songs").cast("int").alias("num_songs"),
        "artist_id",
        round_whole("artist_latitude").alias("artist_latitude"),
        round_whole("artist_longitude").alias("artist_longitude"),
        "artist_location", "artist_name", "song_id", "title",
        round_whole("duration").alias("duration"),
        F.col("year").cast("int").alias("year"),
    )


def build_songplays_warehouse(staging_events: DataFrame, staging_songs: DataFrame) -> DataFrame:
    """Plays paired with every staged song of the same artist name and title."""
    plays = staging_events.where(is_play())
    songs = staging_songs.select(
        F.col("artist_name").alias("_artist"), F.col("title").alias("_title"),
        "song_id", "artist_id",
    )
    cond = [plays["artist"] == songs["_artist"], plays["song"] == songs["_title"]]
    pairs = plays.join(songs, cond, "inner").select(
        F.col("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )
    return with_unique_id(pairs, "songplay_id").select(*FACT_COLS)


def build_users_warehouse(staging_events: DataFrame) -> DataFrame:
    """Distinct user attributes at each user's latest event on any page.

    The log is reduced to the latest time of each distinct attribute row before
    those few rows are compared per user.
    """
    known = staging_events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    rows = known.groupBy(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
    ).agg(F.max("ts").alias("_at"))
    newest = rows.withColumn("_newest", F.max("_at").over(Window.partitionBy("user_id")))
    return newest.where(F.col("_at") == F.col("_newest")).select(*USER_COLS)


def build_songs_distinct(staging_songs: DataFrame) -> DataFrame:
    return staging_songs.select(*SONG_COLS).distinct()


def build_artists_distinct(staging_songs: DataFrame) -> DataFrame:
    return staging_songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def build_time_warehouse(songplays: DataFrame) -> DataFrame:
    """One row per distinct start time of the fact; Sunday is weekday 0."""
    st = songplays.where(F.col("start_time").isNotNull()).select("start_time").distinct()
    return time_rows(st, "sunday0", ["hour", "day", "week", "month", "year", "weekday"])


# ------------------------------------------------------------------ lake


def build_songs_lake(songs: DataFrame) -> DataFrame:
    return songs.where(F.col("song_id").isNotNull()).select(*SONG_COLS)


def build_artists_lake(songs: DataFrame) -> DataFrame:
    return songs.where(F.col("artist_id").isNotNull()).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def build_users_lake(log: DataFrame) -> DataFrame:
    return log.where(is_play() & F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "level",
    ).distinct()


def build_time_lake(log: DataFrame) -> DataFrame:
    """One row per whole second of every play; weekday as a short name."""
    plays = log.where(is_play() & F.col("ts").isNotNull())
    st = plays.select(from_epoch_ms("ts", truncate=True).alias("start_time")).distinct()
    return time_rows(st, "name", ["hour", "day", "week", "weekday", "year", "month"])


def build_songplays_lake(log: DataFrame, songs: DataFrame, details: Sequence[str] = ()) -> DataFrame:
    """Plays paired with every song record of the same artist name and title.

    ``details`` names further log columns to keep.
    """
    plays = log.where(is_play())
    recs = songs.select(
        F.col("artist_name").alias("_artist"), F.col("title").alias("_title"),
        "song_id", "artist_id",
    )
    cond = [plays["artist"] == recs["_artist"], plays["song"] == recs["_title"]]
    st = from_epoch_ms("ts", truncate=True)
    pairs = plays.join(recs, cond, "inner").select(
        st.alias("start_time"),
        F.col("userId").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").cast("long").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        F.year(st).alias("year"),
        F.month(st).alias("month"),
        *details,
    )
    return with_unique_id(pairs, "songplay_id")


# ---------------------------------------------------------------- hourly


def file_date(src_file: str = "src_file") -> Column:
    """The ``YYYY-MM-DD`` date named in a log file path."""
    text = F.regexp_extract(F.col(src_file), r"(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def build_staging_events_hourly(log: DataFrame) -> DataFrame:
    """Event staging of the hourly profile: lower-case names, epoch-ms times."""
    return log.select(
        "artist", "auth",
        F.col("firstName").alias("firstname"), "gender",
        F.col("itemInSession").cast("int").alias("iteminsession"),
        F.col("lastName").alias("lastname"),
        round_whole("length").alias("length"),
        "level", "location", "method", "page",
        round_whole("registration").alias("registration"),
        F.col("sessionId").cast("int").alias("sessionid"),
        "song",
        F.col("status").cast("int").alias("status"),
        F.col("ts").cast("long").alias("ts"),
        F.col("userAgent").alias("useragent"),
        digits_to_int("userId").alias("userid"),
    )


def build_staging_events_slice(log: DataFrame, run_date) -> DataFrame:
    """Hourly staging of only the log files named for ``run_date``.

    The plain text test is there for the scan, which can skip by it.
    """
    named = F.col("src_file").contains(str(run_date)) & (file_date() == F.lit(str(run_date)).cast("date"))
    return build_staging_events_hourly(log.where(named))


def build_songplays_hourly(staging_events: DataFrame, staging_songs: DataFrame) -> DataFrame:
    """All plays, left-matched on title, artist name and rounded duration."""
    plays = staging_events.where(F.col("page") == "NextSong")
    songs = staging_songs.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
        F.col("duration").alias("_duration"), "song_id", "artist_id",
    )
    cond = [
        plays["song"] == songs["_title"],
        plays["artist"] == songs["_artist"],
        plays["length"] == songs["_duration"],
    ]
    st = from_epoch_ms("ts", truncate=True)
    playid = F.md5(
        F.concat(F.col("sessionid").cast("string"), F.date_format(st, "yyyy-MM-dd HH:mm:ss"))
    )
    return plays.join(songs, cond, "left").select(
        playid.alias("playid"),
        st.alias("start_time"),
        "userid", "level",
        F.col("song_id").alias("songid"),
        F.col("artist_id").alias("artistid"),
        "sessionid", "location",
        F.col("useragent").alias("user_agent"),
    )


def build_users_hourly(staging_events: DataFrame) -> DataFrame:
    return staging_events.where(F.col("page") == "NextSong").select(
        "userid",
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        "gender", "level",
    ).distinct()


def build_time_hourly(songplays: DataFrame) -> DataFrame:
    """One row per fact row; month and weekday (Sunday 0) as digit text."""
    parts = calendar_parts("start_time", "sunday0")
    return songplays.select(
        "start_time",
        parts["hour"].alias("hour"),
        parts["day"].alias("day"),
        parts["week"].alias("week"),
        parts["month"].cast("string").alias("month"),
        parts["year"].alias("year"),
        parts["weekday"].cast("string").alias("weekday"),
    )

"""Ready-made music queries over a data folder.

Each function takes a session and the folder holding the raw tables and
returns a lazy DataFrame; nothing is collected. Star tables come from
``starloom.plans.star``; the analytic reports aggregate before they join,
so the large fact is reduced map-side and only small results meet the
dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import digits_to_int, from_epoch_ms
from starloom.plans import star
from starloom.session import new_run_dir
from starloom.sources.sinks import write_parquet
from starloom.sources.tables import listen_log, song_records

# ----------------------------------------------------- star tables by profile


def songs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_songs_upsert(song_records(spark, data_dir))


def artists_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_artists_upsert(song_records(spark, data_dir))


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_users_upsert(listen_log(spark, data_dir))


def time_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_time_upsert(listen_log(spark, data_dir))


def songplays_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    songs = song_records(spark, data_dir)
    return star.build_songplays_upsert(
        listen_log(spark, data_dir),
        star.build_songs_upsert(songs),
        star.build_artists_upsert(songs),
    )


def staging_events_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_staging_events(listen_log(spark, data_dir))


def staging_songs_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_staging_songs(song_records(spark, data_dir))


def songplays_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_songplays_warehouse(
        staging_events_typed(spark, data_dir), staging_songs_typed(spark, data_dir)
    )


def users_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_users_warehouse(staging_events_typed(spark, data_dir))


def songs_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_songs_distinct(staging_songs_typed(spark, data_dir))


def artists_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_artists_distinct(staging_songs_typed(spark, data_dir))


def time_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_time_warehouse(songplays_warehouse(spark, data_dir))


def songs_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_songs_lake(song_records(spark, data_dir))


def artists_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_artists_lake(song_records(spark, data_dir))


def users_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_users_lake(listen_log(spark, data_dir))


def time_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_time_lake(listen_log(spark, data_dir))


def songplays_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_songplays_lake(listen_log(spark, data_dir), song_records(spark, data_dir))


def staging_events_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_staging_events_hourly(listen_log(spark, data_dir))


def first_log_date(spark: SparkSession, data_dir: str):
    """The earliest day named by a log file: the default run date."""
    row = listen_log(spark, data_dir).select(F.min(star.file_date()).alias("d")).first()
    return row["d"]


def staging_events_slice(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """The staging table after one run date's load (default: the first day with a log file)."""
    run_date = run_date or first_log_date(spark, data_dir)
    return write_parquet(star.build_staging_events_slice(listen_log(spark, data_dir), run_date), new_run_dir(spark, "staging_events"))


def songplays_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_songplays_hourly(
        staging_events_hourly(spark, data_dir), staging_songs_typed(spark, data_dir)
    )


def users_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_users_hourly(staging_events_hourly(spark, data_dir))


def time_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_time_hourly(songplays_hourly(spark, data_dir))


# ------------------------------------------------------- reports on the stars


def upsert_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the upsert fact without song lookup and ids, for counting.

    The fact has exactly one row per qualifying play: the song lookup holds
    one row per (title, name, duration) and is left-joined, so it never
    changes which rows exist. Reports that only count rows skip it and the
    serial numbering.
    """
    log = listen_log(spark, data_dir)
    plays = log.where(star.is_play() & F.col("ts").isNotNull() & star.numeric_user())
    return plays.select(
        from_epoch_ms("ts").alias("start_time"),
        digits_to_int("userId").alias("user_id"),
        "level",
    )


def build_most_active_users(songplays: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` users with the most plays; ties broken by user id."""
    counts = songplays.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    return (
        counts.join(users, "user_id")
        .select("user_id", "first_name", "last_name", "plays")
        .orderBy(F.desc("plays"), F.asc("user_id"))
        .limit(k)
    )


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_most_active_users(upsert_fact_rows(spark, data_dir), users_upsert(spark, data_dir))


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays (not users) per subscription level."""
    return (
        upsert_fact_rows(spark, data_dir)
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("plays"))
        .orderBy(F.desc("plays"), F.asc_nulls_first("level"))
    )


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        upsert_fact_rows(spark, data_dir)
        .groupBy(F.to_date("start_time").alias("play_date"))
        .agg(F.count(F.lit(1)).alias("plays"))
        .orderBy(F.desc("plays"), F.asc("play_date"))
    )


def song_catalog(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """A quick look at the catalog: ``limit`` songs with their artists."""
    songs = song_records(spark, data_dir)
    return (
        star.build_songs_upsert(songs)
        .join(star.build_artists_upsert(songs), "artist_id")
        .select(
            "song_id", "title", "artist_id", "year", "duration",
            F.col("name").alias("artist_name"), "location",
        )
        .limit(limit)
    )


def build_users_by_location(songplays: DataFrame, users: DataFrame) -> DataFrame:
    # Distinct first, so that a busy user brings few rows to the join.
    known = songplays.select("location", "user_id").distinct().join(users.select("user_id"), "user_id", "left_semi")
    return (
        known.groupBy("location")
        .agg(F.count_distinct("user_id").alias("users"))
        .orderBy(F.desc("users"), F.asc_nulls_first("location"))
    )


def users_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_users_by_location(
        songplays_warehouse(spark, data_dir), users_warehouse(spark, data_dir)
    )


def build_top_artists(songplays: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays per (artist id, name); an id with two artist rows counts under each."""
    per_id = songplays.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.join(artists.select("artist_id", "name"), "artist_id")
        .groupBy("artist_id", "name")
        .agg(F.sum("n").alias("plays"))
        .orderBy(F.desc("plays"), F.asc("artist_id"), F.asc_nulls_first("name"))
    )


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_top_artists(songplays_warehouse(spark, data_dir), artists_distinct(spark, data_dir))


def most_played_artist(log: DataFrame) -> str | None:
    """Default artist for lookups: the most played name, then the smallest."""
    row = (
        log.where(star.is_play() & F.col("artist").isNotNull())
        .groupBy("artist").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("artist"))
        .select("artist").first()
    )
    return row["artist"] if row else None


def build_artist_listeners(
    songplays: DataFrame, users: DataFrame, artists: DataFrame, name: str
) -> DataFrame:
    """Distinct users (id and names) who played the artist called ``name``."""
    ids = artists.where(F.col("name") == F.lit(name)).select("artist_id")
    plays = songplays.select("artist_id", "user_id").join(ids, "artist_id").select("user_id").distinct()
    return (
        plays.join(users.select("user_id", "first_name", "last_name"), "user_id")
        .select("user_id", "first_name", "last_name")
        .distinct()
    )


def artist_listeners(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    name = name if name is not None else most_played_artist(listen_log(spark, data_dir))
    return build_artist_listeners(
        songplays_warehouse(spark, data_dir),
        users_warehouse(spark, data_dir),
        artists_distinct(spark, data_dir),
        name,
    )


# ------------------------------------------------------ reports on the raw log


def plays_of(log: DataFrame) -> DataFrame:
    return log.where(star.is_play())


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: events, plays and distinct logged-in users."""
    log = listen_log(spark, data_dir).where(F.col("ts").isNotNull())
    user = F.when(F.col("userId") != "", F.col("userId"))
    return log.groupBy(F.to_date(from_epoch_ms("ts")).alias("activity_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(star.is_play()).alias("plays"),
        F.count_distinct(user).alias("active_users"),
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session: owner, first and last time, events, plays, songs."""
    log = listen_log(spark, data_dir)
    play_pair = F.when(
        star.is_play() & F.col("song").isNotNull() & F.col("artist").isNotNull(),
        F.struct("song", "artist"),
    )
    out = log.groupBy(F.col("sessionId").cast("long").alias("sessionId")).agg(
        F.min("userId").alias("user_id"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(star.is_play()).alias("plays"),
        F.count_distinct(play_pair).alias("distinct_songs"),
    )
    return out.select(
        "sessionId", "user_id",
        from_epoch_ms("_first").alias("first_time"),
        from_epoch_ms("_last").alias("last_time"),
        ((F.col("_last") - F.col("_first")) / 1000.0).alias("duration_seconds"),
        "events", "plays", "distinct_songs",
    )


def unmatched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played (song, artist) pairs that no song record matches exactly."""
    plays = plays_of(listen_log(spark, data_dir)).where(
        F.col("song").isNotNull() & F.col("artist").isNotNull()
    )
    per_pair = plays.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"),
    )
    catalog = song_records(spark, data_dir).select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist")
    )
    return per_pair.join(catalog, ["song", "artist"], "left_anti").orderBy(
        F.desc("plays"), F.asc("song"), F.asc("artist")
    )


def plays_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct listeners per weekday (Monday 0) and UTC hour."""
    plays = plays_of(listen_log(spark, data_dir)).where(F.col("ts").isNotNull())
    t = from_epoch_ms("ts")
    return plays.groupBy(F.weekday(t).alias("weekday"), F.hour(t).alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"),
    )


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: rows, rows of an earlier day, and the largest lateness."""
    log = listen_log(spark, data_dir)
    day_start_ms = F.unix_millis(F.to_timestamp(star.file_date()))
    late_ms = F.when(F.col("ts") < day_start_ms, day_start_ms - F.col("ts"))
    return log.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(late_ms).alias("late_rows"),
        (F.max(late_ms) / 3600000.0).alias("max_late_hours"),
    ).select(
        "src_file", star.file_date().alias("file_date"), "rows", "late_rows", "max_late_hours"
    )


def events_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct event (all 18 fields, nulls equal), at first arrival.

    Events are dealt out before they are grouped: few repeat, so grouping them where they
    are read would only sort large parts of the log in memory. Fields of type double are
    left out there, since Spark compares them in another form when it groups.
    """
    from starloom.sources.tables import EVENT_FIELDS

    log = listen_log(spark, data_dir)
    log = log.repartition(*(c for c in EVENT_FIELDS if log.schema[c].dataType.typeName() not in ("double", "float")))
    first = log.groupBy(*EVENT_FIELDS).agg(F.min(F.struct(*star.ARRIVAL)).alias("a"))
    return first.select("a.src_file", "a.src_line", *EVENT_FIELDS)


def top_songs_daily(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most played (song, artist) pairs of each UTC day."""
    plays = plays_of(listen_log(spark, data_dir)).where(
        F.col("ts").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull()
    )
    counts = plays.groupBy(
        F.to_date(from_epoch_ms("ts")).alias("play_date"), "song", "artist"
    ).agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("play_date").orderBy(F.desc("plays"), F.asc("song"), F.asc("artist"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("play_date", "rank", "song", "artist", "plays")


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_user_level_history(listen_log(spark, data_dir))


def build_user_level_history(log: DataFrame) -> DataFrame:
    """Subscription periods: one row per run of events at the same level.

    Runs are found in two steps so that no user's whole history lands in one
    task: first within each (user, hour) bucket only the rows that start a
    bucket or change level are kept; then those few candidates per user are
    ordered to find the real changes.
    """
    log = log.where(
        (F.col("userId") != "") & F.col("ts").isNotNull()
    ).select(
        F.col("userId").try_cast("long").alias("user_id"), "level", "ts", *star.ARRIVAL
    )
    order = ["ts", *star.ARRIVAL]
    bucket = Window.partitionBy("user_id", F.floor(F.col("ts") / 3600000)).orderBy(*order)
    candidates = log.withColumn("_prev", F.lag("level").over(bucket)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("level"))
    )
    per_user = Window.partitionBy("user_id").orderBy(*order)
    starts = candidates.withColumn("_prev", F.lag("level").over(per_user)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("level"))
    )
    return starts.select(
        "user_id", "level",
        from_epoch_ms("ts").alias("valid_from"),
        from_epoch_ms(F.lead("ts").over(per_user)).alias("valid_to"),
    )

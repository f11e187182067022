"""Listening reports that follow users, catalog gaps and load profiles over time.

All of them reduce the log to few rows per user, song or day before any join
or ordering, so a user or song with a large part of all rows stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import from_epoch_ms, percent_half_up, round_whole
from starloom.plans import music, star
from starloom.sources.tables import listen_log, song_records

LEVEL_CHANGES = {"Submit Upgrade": "upgrade", "Submit Downgrade": "downgrade"}


def build_weekly_retention(log: DataFrame) -> DataFrame:
    """Share of each starting week's listeners who play songs in later weeks.

    Weeks start on Monday. Every listener of a cohort plays in its first week,
    so the cohort's size is the number active at ``weeks_later`` 0.
    """
    plays = log.where(star.is_play() & F.col("ts").isNotNull() & (F.col("userId") != ""))
    week = F.to_date(F.date_trunc("week", from_epoch_ms("ts")))
    weeks = plays.select("userId", week.alias("week")).distinct()
    joined = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("userId")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = joined.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("active_users"))
    first_week = F.when(F.col("weeks_later") == 0, F.col("active_users"))
    sized = active.withColumn("cohort_users", F.max(first_week).over(Window.partitionBy("cohort_week")))
    return sized.select(
        "cohort_week", "weeks_later", "cohort_users", "active_users",
        percent_half_up("active_users", "cohort_users").alias("percent_active"),
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_weekly_retention(listen_log(spark, data_dir))


def build_level_changes_daily(events: DataFrame) -> DataFrame:
    """Submitted upgrades and downgrades per day, by the level held before.

    ``events`` holds each event once. Rows are ordered within (user, hour)
    first. Only changes and the last row of each hour go on to be ordered per
    user, where they supply the level before a change that opens its hour.
    """
    kind = F.lit(None).cast("string")
    for page, name in LEVEL_CHANGES.items():
        kind = F.when(F.col("page") == page, name).otherwise(kind)
    order = ["ts", *star.ARRIVAL]
    rows = events.where(F.col("ts").isNotNull() & (F.col("userId") != "")).select(
        "userId", "level", *order, kind.alias("change")
    )
    in_hour = Window.partitionBy("userId", F.floor(F.col("ts") / 3600000)).orderBy(*order)
    marked = rows.select(
        "*",
        F.lag("level").over(in_hour).alias("_before"),
        (F.row_number().over(in_hour) == 1).alias("_opens"),
        F.lead(F.lit(True), 1, False).over(in_hour).alias("_followed"),
    ).where(F.col("change").isNotNull() | ~F.col("_followed"))
    per_user = Window.partitionBy("userId").orderBy(*order)
    before = F.when(F.col("_opens"), F.lag("level").over(per_user)).otherwise(F.col("_before"))
    changes = marked.withColumn("previous_level", before).where(F.col("change").isNotNull())
    return changes.groupBy(
        F.to_date(from_epoch_ms("ts")).alias("change_date"), "change", "previous_level"
    ).agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("userId").alias("users"))


def level_changes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_level_changes_daily(music.events_deduplicated(spark, data_dir))


def build_artist_catalog_gaps(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Artists of whose played songs more than half have no song record."""
    plays = log.where(star.is_play() & F.col("song").isNotNull() & F.col("artist").isNotNull())
    counts = plays.groupBy("artist", "song", "userId").agg(F.count(F.lit(1)).alias("n"))
    catalog = songs.select(
        F.col("artist_name").alias("artist"), F.col("title").alias("song"), F.lit(True).alias("_known")
    ).distinct()
    missing = F.col("_known").isNull()
    found = counts.join(catalog, ["artist", "song"], "left").groupBy("artist").agg(
        F.count_distinct("song").alias("played_songs"),
        F.count_distinct(F.when(missing, F.col("song"))).alias("missing_songs"),
        F.sum("n").alias("plays"),
        F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("missing_plays"),
        F.count_distinct(F.when(missing & (F.col("userId") != ""), F.col("userId"))).alias("listeners"),
    )
    return found.where(F.col("missing_songs") * 2 > F.col("played_songs")).orderBy(
        F.desc("missing_plays"), F.asc("artist")
    )


def artist_catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_artist_catalog_gaps(listen_log(spark, data_dir), song_records(spark, data_dir))


def build_star_fact_comparison(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows that each load profile makes of every day's plays.

    The facts themselves are not built: plays are counted per day, song, artist
    and length, and each count is multiplied by the song records that the
    profile's match rule finds.
    """
    keyed = F.coalesce(F.col("ts").isNotNull() & star.numeric_user(), F.lit(False))
    plays = log.where(star.is_play()).groupBy(
        F.to_date(from_epoch_ms("ts")).alias("play_date"), "song", "artist", "length"
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(keyed).alias("keyed"))

    named = songs.groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist")).agg(
        F.count(F.lit(1)).alias("by_name")
    )
    rounded = songs.groupBy(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), round_whole("duration").alias("_whole")
    ).agg(F.count(F.lit(1)).alias("by_length"), F.count("song_id").alias("by_length_known"))
    exact = star.song_lookup_upsert(star.build_songs_upsert(songs), star.build_artists_upsert(songs)).select(
        F.col("_title").alias("song"), F.col("_name").alias("artist"), F.col("_duration").alias("length"),
        F.lit(1).alias("by_key"),
    )
    matched = (
        plays.withColumn("_whole", round_whole("length"))
        .join(named, ["song", "artist"], "left")
        .join(rounded, ["song", "artist", "_whole"], "left")
        .join(exact, ["song", "artist", "length"], "left")
        .na.fill(0, ["by_name", "by_length", "by_length_known", "by_key"])
    )

    def total(rows, name):
        return F.sum(rows).cast("long").alias(name)

    n = F.col("n")
    return matched.groupBy("play_date").agg(
        total(n, "plays"),
        total(F.col("keyed"), "upsert_rows"),
        total(F.col("keyed") * F.col("by_key"), "upsert_matched"),
        total(n * F.col("by_name"), "warehouse_rows"),
        total(n * F.col("by_name"), "lake_rows"),
        total(n * F.greatest("by_length", F.lit(1)), "hourly_rows"),
        total(n * F.col("by_length_known"), "hourly_matched"),
    )


def star_fact_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_star_fact_comparison(listen_log(spark, data_dir), song_records(spark, data_dir))

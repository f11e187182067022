"""Songs to recommend, learned from what listeners play one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.sequence import with_sequence
from starloom.plans import star
from starloom.session import configure, new_run_dir
from starloom.sources.sinks import write_parquet
from starloom.sources.tables import listen_log

HOUR_MS = 3_600_000
#: Songs heard, of all its users, that one task scores.
SONGS_A_TASK = 20_000


def build_followers(plays: DataFrame, reach: int = 3, keep: int = 50) -> DataFrame:
    """For every song, the ``keep`` songs that most of its listeners play soon after it.

    Soon is among the next ``reach`` plays of the same session and clock hour. Each play
    thus gives at most ``reach`` pairs however long its session is. A listener counts once
    for a pair. ``share`` is the part of the song's listeners who played the other one soon after.
    """
    hour = Window.partitionBy("userId", "sessionId", F.floor(F.col("ts") / HOUR_MS)).orderBy("ts", *star.ARRIVAL)
    after = F.array(*(F.lead("track", k).over(hour) for k in range(1, reach + 1)))
    pairs = plays.select("userId", "track", after.alias("after")).select("userId", "track", F.explode("after").alias("next"))
    # Dealt out by pair once, for both telling listeners apart and counting them.
    listened = pairs.where("next IS NOT NULL AND next != track").repartition("track", "next").distinct()
    counts = listened.groupBy("track", "next").agg(F.count(F.lit(1)).alias("both"))
    listeners = plays.select("userId", "track").distinct().groupBy("track").agg(F.count(F.lit(1)).alias("listeners"))
    best = F.row_number().over(Window.partitionBy("track").orderBy(F.desc("both"), "next"))
    top = counts.withColumn("_rank", best).where(F.col("_rank") <= keep)
    return top.join(listeners, "track").select("track", "next", (F.col("both") / F.col("listeners")).alias("share"))


def number_songs(plays: DataFrame, scratch: str) -> tuple[DataFrame, DataFrame]:
    """The plays with their ``song`` (a struct) as a number ``track`` in the songs' order, and the songs by number."""
    numbers = with_sequence(plays.select("song").distinct(), ["song"], "track").withColumn("track", F.col("track").cast("int"))
    songs = write_parquet(numbers, f"{scratch}/songs")
    return write_parquet(plays.join(songs, "song").drop("song"), f"{scratch}/plays"), songs


def score_songs(heard: DataFrame, followers: DataFrame, together: int | None = None) -> DataFrame:
    """(userId, track, score) of the songs that follow those a user has ``heard``, without the latter.

    ``followers`` holds each song's followers and their shares as arrays. With ``together``, all that
    belongs to a user goes to one of that many tasks while still in arrays; without it, sums are
    dealt out by user and song.
    """
    rows = heard.join(followers, "track", "left")
    if together:
        rows = rows.repartition(together, "userId")
    # A song without a share is one that the user has heard.
    tracks = F.concat(F.array("track"), F.coalesce("next", F.array().cast("array<int>")))
    shares = F.concat(F.array(F.lit(None).cast("double")), F.coalesce("share", F.array().cast("array<double>")))
    each = rows.select("userId", F.inline(F.arrays_zip(tracks.alias("track"), shares.alias("share"))).alias("track", "share"))
    sums = each.groupBy("userId", "track").agg(F.round(F.sum("share"), 6).alias("score"), F.count_if(F.col("share").isNull()).alias("own"))
    return sums.where("own = 0").drop("own")


def build_song_recommendations(log: DataFrame, scratch: str, top: int = 10, busy: int = 10_000) -> DataFrame:
    """The ``top`` songs for each user among those that follow the user's songs and that the user has not played.

    The score adds up the shares of listeners who went on from each of the user's songs to
    the recommended one. Songs are told apart by title and artist; plays without a
    title, an artist, a time or a user are left out. A user none of whose songs leads
    on to a new one has no row. Users with more than ``busy`` songs are scored by many tasks each.
    """
    known = F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("ts").isNotNull() & (F.col("userId") != "")
    plays = log.where(star.is_play() & known).select("userId", "sessionId", "ts", *star.ARRIVAL, F.struct("song", "artist").alias("song"))
    # Written first, so that Spark can split the joins at a song that very many play.
    plays, songs = number_songs(plays, scratch)
    lists = build_followers(plays).groupBy("track").agg(F.collect_list(F.struct("next", "share")).alias("after"))
    followers = write_parquet(lists.select("track", "after.next", "after.share"), f"{scratch}/followers")
    seen = Observation()
    heard = write_parquet(plays.select("userId", "track").distinct(), f"{scratch}/heard", seen)
    many = write_parquet(heard.groupBy("userId").count().where(F.col("count") > busy).select("userId"), f"{scratch}/busy")
    tasks = 1 + (seen.get.get("rows") or 0) // SONGS_A_TASK
    scores = score_songs(heard.join(many, "userId", "left_anti"), followers, tasks).union(score_songs(heard.join(many, "userId", "left_semi"), followers))
    best = F.row_number().over(Window.partitionBy("userId").orderBy(F.desc("score"), "track"))
    ranked = scores.withColumn("rank", best).where(F.col("rank") <= top)
    return ranked.join(songs, "track").select(F.col("userId").alias("user_id"), "rank", "song.song", "song.artist", "score")


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten songs for each user that they have not played yet and are likely to enjoy."""
    configure(spark)
    return build_song_recommendations(listen_log(spark, data_dir), new_run_dir(spark, "recommendations"))

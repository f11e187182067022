"""Played songs that no record matches exactly, and the records they probably mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.similarity import join_alike, pieces
from starloom.plans.music import plays_of
from starloom.session import new_run_dir
from starloom.sources.sinks import write_parquet
from starloom.sources.tables import listen_log, song_records


def build_near_misses(log: DataFrame, songs: DataFrame, least: float = 0.5) -> DataFrame:
    """For each played (song, artist) without an exact record, the records spelled most alike.

    Tied records are all listed. A record is as alike as the less alike one of
    its title and artist name. ``plays`` tells how many plays it could be credited with.
    """
    names = plays_of(log).where("song IS NOT NULL AND artist IS NOT NULL").groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    records = songs.select("title", "artist_name").distinct()
    unknown = names.join(records.toDF("song", "artist"), ["song", "artist"], "left_anti")
    scratch = new_run_dir(log.sparkSession, "near-misses")
    # Nothing is more alike than the same pieces, and equal pieces need no search.
    same = [F.array_sort(pieces(F.col(c))).alias(k) for c, k in (("song", "_song"), ("artist", "_artist"))]
    spelled = write_parquet(unknown.select("*", *same), f"{scratch}/unknown")
    known = records.select("*", F.array_sort(pieces(F.col("title"))).alias("_song"), F.array_sort(pieces(F.col("artist_name"))).alias("_artist"))
    equal = spelled.where((F.size("_song") > 0) & (F.size("_artist") > 0)).join(known, ["_song", "_artist"])
    equal = write_parquet(equal.select("song", "artist", "title", "artist_name", F.lit(1.0).alias("likeness"), "plays"), f"{scratch}/equal")
    rest = write_parquet(spelled.drop("_song", "_artist").join(equal.select("song", "artist"), ["song", "artist"], "left_anti"), f"{scratch}/rest")
    # Artists first: there are fewer of them, and titles then need comparing only among songs of like artists.
    artists = join_alike(rest.select("artist"), records.select("artist_name"), "artist", "artist_name", least)
    named = write_parquet(rest.join(artists.withColumnRenamed("likeness", "_artist"), "artist"), f"{scratch}/like-artists")
    found = join_alike(named, records, "song", "title", least, equal=["artist_name"])
    found = found.withColumn("likeness", F.least("likeness", "_artist"))
    best = F.rank().over(Window.partitionBy("song", "artist").orderBy(F.desc("likeness")))
    return equal.union(found.withColumn("_rank", best).where("_rank = 1").select(*equal.columns))


def song_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_near_misses(listen_log(spark, data_dir), song_records(spark, data_dir))

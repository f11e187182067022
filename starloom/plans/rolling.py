"""Distinct listeners over any span of days, from small daily summaries.

Listeners are numbered once. A day's listeners are then a bitmap of their numbers, in
parts of fixed size, and those of a span are the bits set on any of its days. A
span is counted from the stored bitmaps alone, without the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import from_epoch_ms, percent_half_up
from starloom.operators.sequence import with_sequence
from starloom.plans.music import plays_of
from starloom.session import configure, new_run_dir
from starloom.sources.sinks import write_parquet
from starloom.sources.tables import listen_log

#: Spans in days that the report counts listeners over.
SPANS = (1, 7, 28)


def store_daily_listeners(log: DataFrame, dest: str) -> DataFrame:
    """(play_date, part, listeners) stored under ``dest``: who played on each UTC date, as bitmaps."""
    plays = plays_of(log).where("ts IS NOT NULL AND userId <> ''")
    daily = write_parquet(plays.select(F.to_date(from_epoch_ms("ts")).alias("play_date"), "userId").distinct(), f"{dest}/listener_days")
    users = write_parquet(with_sequence(daily.select("userId").distinct(), ["userId"], "number"), f"{dest}/listener_numbers")
    numbered = daily.join(users, "userId")
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("listeners")
    return write_parquet(numbered.groupBy("play_date", F.bitmap_bucket_number("number").alias("part")).agg(bits), f"{dest}/daily_listeners")


def count_bits(parts: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Bits set in any bitmap of a key and part, added up over the parts."""
    united = parts.groupBy(*keys, "part").agg(*(F.bitmap_or_agg(n).alias(n) for n in names))
    return united.groupBy(*keys).agg(*(F.coalesce(F.sum(F.bitmap_count(n)), F.lit(0)).alias(n) for n in names))


def listeners_between(daily: DataFrame, first: dt.date, last: dt.date) -> int:
    """Distinct listeners from ``first`` to ``last``, both included, by the stored bitmaps."""
    return count_bits(daily.where(F.col("play_date").between(first, last)), [], ["listeners"]).first()[0]


def build_rolling_listeners(daily: DataFrame) -> DataFrame:
    """For every date, the distinct listeners of the spans that end with it, from the stored bitmaps."""
    name = lambda days: f"listeners_{days}d"
    none = F.expr("CAST(NULL AS binary)")
    within: Column = F.explode(F.sequence(F.lit(0), F.lit(max(SPANS) - 1)))
    ahead = daily.withColumn("age", within).select(
        F.date_add("play_date", F.col("age")).alias("play_date"), "part",
        *(F.when(F.col("age") < days, F.col("listeners")).otherwise(none).alias(name(days)) for days in SPANS),
    )
    counts = count_bits(ahead, ["play_date"], [name(days) for days in SPANS])
    dates = daily.agg(F.min("play_date").alias("a"), F.max("play_date").alias("b")).where("a IS NOT NULL")
    dates = dates.select(F.explode(F.sequence("a", "b")).alias("play_date"))
    filled = dates.join(counts, "play_date", "left").na.fill(0)
    short, long = name(SPANS[0]), name(SPANS[-1])
    return filled.select("play_date", *map(name, SPANS), percent_half_up(F.col(short), F.col(long)).alias("percent_daily"))


def rolling_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners of the last 1, 7 and 28 days for every day."""
    configure(spark)
    return build_rolling_listeners(store_daily_listeners(listen_log(spark, data_dir), new_run_dir(spark, "rolling_listeners")))


# ------------------------------------------------------------------ charts

#: Songs that a day's summary keeps. Counts are off by at most 3.5 / 16384 (0.02%) of the plays summed up.
TRACKED = 10_000


def store_daily_charts(log: DataFrame, dest: str) -> DataFrame:
    """(play_date, summary, plays) stored under ``dest``: each day's frequent songs as a sketch that can be merged."""
    plays = plays_of(log).where("ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL")
    songs = plays.select(F.to_date(from_epoch_ms("ts")).alias("play_date"), F.to_json(F.array("song", "artist")).alias("item"))
    summary = F.expr(f"approx_top_k_accumulate(item, {TRACKED})").alias("summary")
    return write_parquet(songs.groupBy("play_date").agg(summary, F.count(F.lit(1)).alias("plays")), f"{dest}/daily_charts")


def build_rolling_charts(daily: DataFrame, days: int = 7, top: int = 10) -> DataFrame:
    """For every date, the most played songs of the ``days`` days that end with it, from the stored summaries."""
    last = daily.agg(F.max("play_date")).scalar()
    ahead = daily.select(F.explode(F.sequence("play_date", F.least(F.date_add("play_date", days - 1), last))).alias("chart_date"), "summary")
    united = ahead.groupBy("chart_date").agg(F.expr(f"approx_top_k_combine(summary, {TRACKED})").alias("summary"))
    ranked = united.select("chart_date", F.posexplode(F.expr(f"approx_top_k_estimate(summary, {top})")).alias("at", "song"))
    names = F.from_json("song.item", "array<string>")
    return ranked.select(
        "chart_date", (F.col("at") + 1).alias("rank"), names[0].alias("song"), names[1].alias("artist"), F.col("song.count").alias("plays_estimate")
    )


def rolling_charts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played songs of the last seven days for every day, estimated."""
    configure(spark)
    return build_rolling_charts(store_daily_charts(listen_log(spark, data_dir), new_run_dir(spark, "rolling_charts")))

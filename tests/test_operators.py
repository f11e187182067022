"""Keyed merges, dense sequences and scalar functions: properties and hand cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.functions import calendar_parts, from_epoch_ms, round_whole, weekday
from starloom.operators.sequence import with_sequence
from starloom.plans import star


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_dense_sequence_equals_a_global_row_number(spark):
    # Two files, repeated copies (one large group), lines spanning many blocks.
    data = [("f1", i, f"p{i}") for i in range(1, 40)]
    data += [("f1", 7, "p7")] * 4 + [("f2", 3, "c")] * 11 + [("f0", 2, "z")]
    df = spark.createDataFrame(data, "src_file string, src_line int, payload string")
    got = with_sequence(df, ["src_file", "src_line"], "id", start=100)
    w = Window.orderBy("src_file", "src_line", "payload")
    expected = df.select((F.row_number().over(w) + 99).alias("id"), *df.columns)
    assert rows(got, "id", "src_file", "src_line", "payload") == rows(
        expected, "id", "src_file", "src_line", "payload")


def test_time_conversions_and_calendar_parts(spark):
    r = spark.range(1).select(
        from_epoch_ms(F.lit(1541105830796)).alias("ms"),
        from_epoch_ms(F.lit(1541105830796), truncate=True).alias("s"),
    ).first()
    assert r.ms == dt.datetime(2018, 11, 1, 20, 57, 10, 796000)
    assert r.s == dt.datetime(2018, 11, 1, 20, 57, 10)
    day = F.lit("2018-12-31 12:00:00").cast("timestamp")
    p = calendar_parts(day)
    r = spark.range(1).select(p["week"].alias("w"), p["year"].alias("y")).first()
    assert (r.w, r.y) == (1, 2018)
    sunday = F.lit("2018-11-04 10:00:00").cast("timestamp")
    r = spark.range(1).select(
        weekday(sunday, "monday0").alias("a"), weekday(sunday, "sunday0").alias("b"),
        weekday(sunday, "name").alias("c"),
    ).first()
    assert (r.a, r.b, r.c) == (6, 0, "Sun")


def test_rounding_and_play_id(spark):
    r = spark.range(1).select(
        round_whole(F.lit(218.5)).alias("a"), round_whole(F.lit(-0.5)).alias("b"),
        round_whole(F.lit(120.4999)).alias("c"), round_whole(F.lit(None).cast("double")).alias("d"),
    ).first()
    assert (r.a, r.b, r.c, r.d) == (Decimal(219), Decimal(-1), Decimal(120), None)
    events = spark.createDataFrame(
        [("NextSong", 139, 1541105830796, "s", "a", Decimal(200))],
        "page string, sessionid int, ts bigint, song string, artist string, length decimal(18,0)",
    ).select("*", *[F.lit(None).cast("string").alias(c) for c in
                    ["userid", "level", "location", "useragent"]])
    songs = spark.createDataFrame([], "title string, artist_name string, duration decimal(18,0), "
                                      "song_id string, artist_id string")
    fact = star.build_songplays_hourly(events, songs).first()
    assert fact.playid == "7c122907c0ab33d1ffb8ba9511af6bd1"

"""Near misses between plays and song records, against comparing all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from starloom.operators.similarity import join_alike, likeness, pieces
from starloom.plans import matching
from tests.conftest import assert_same_bag


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_near_misses_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(matching.song_near_misses(spark, data_dir), data_dir, "song_near_misses")


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8])
def test_join_finds_the_pairs_that_comparing_all_finds(spark, least):
    rng = random.Random(4)
    words = ["Kalo", "KALO ", "Kallo", "the", "the  sun", "", " ", "ab", "Été", "sun of the"]
    text = lambda: " ".join(rng.choice(words) for _ in range(rng.randrange(1, 4)))
    rows = lambda: [(rng.randrange(2), text()) for _ in range(120)] + [(1, None), (None, "the")]
    left, right = spark.createDataFrame(rows(), "k int, a string"), spark.createDataFrame(rows(), "k int, b string")
    got = join_alike(left, right, "a", "b", least, equal=["k"])
    every = left.distinct().join(right.distinct(), "k").withColumn("likeness", likeness(F.col("a"), F.col("b")))
    assert sorted(map(tuple, got.select("k", "a", "b", "likeness").collect())) == sorted(map(tuple, every.where(F.col("likeness") >= least).collect()))


def test_likeness_ignores_case_and_spaces(spark):
    row = spark.range(1).select(likeness(F.lit("Kalo"), F.lit("KALO ")), likeness(F.lit("Kalo"), F.lit("Kallo")), likeness(F.lit(""), F.lit(" ")))
    assert tuple(row.first()) == (1.0, 0.5, 0.0)


def test_only_names_without_the_same_pieces_are_searched(spark, monkeypatch):
    searched = []
    monkeypatch.setattr(matching, "join_alike", lambda left, *rest, **named: searched.append(left.count()) or join_alike(left, *rest, **named))
    log = spark.createDataFrame([("NextSong", "KALO  sun ", "the ab"), ("NextSong", "Kalo sums", "The AB")], "page string, song string, artist string")
    songs = spark.createDataFrame([("Kalo sun", "The Ab"), ("kalo sun", "The ab")], "title string, artist_name string")
    found = matching.build_near_misses(log, songs).select("song", "title", "likeness").collect()
    assert sorted(map(tuple, found)) == [(s, t, n) for s, n in (("KALO  sun ", 1.0), ("Kalo sums", 6 / 11)) for t in ("Kalo sun", "kalo sun")]
    assert searched[0] == 1


def test_pieces_count_characters_beyond_the_basic_plane_once(spark):
    row = spark.range(1).select(pieces(F.lit("a\U0001F3B5\nb")).alias("p")).first()
    assert row.p == [" a\U0001F3B5", "a\U0001F3B5\n", "\U0001F3B5\nb", "\nb "]

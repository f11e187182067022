"""Plays and visitors present at once."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from starloom.plans import immigration, presence
from tests.conftest import assert_same_bag, norm_rows

DAY = 86_400_000


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_peaks_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(presence.peak_concurrent_plays(spark, data_dir), data_dir, "peak_concurrent_plays")


def peaks(spark, plays):
    rows = spark.createDataFrame([("NextSong", ts, length) for ts, length in plays], "page string, ts long, length double")
    found = presence.build_peak_concurrent_plays(rows).select("play_date", "peak_plays", F.unix_millis("peak_time"), "plays")
    return [tuple(r) for r in found.orderBy("play_date").collect()]


def test_songs_over_midnight_and_over_whole_days(spark):
    date = lambda n: dt.date(1970, 1, 1) + dt.timedelta(n)
    # One song lasts three days, one ends exactly at midnight, and one starts as another ends.
    plays = [(DAY - 10_000, 3 * 86_400.0), (DAY - 20_000, 20.0), (2 * DAY + 5_000, 10.0), (2 * DAY + 15_000, 10.0)]
    assert peaks(spark, plays) == [
        (date(0), 2, DAY - 10_000, 2), (date(1), 1, DAY, 1), (date(2), 2, 2 * DAY + 5_000, 3), (date(3), 1, 3 * DAY, 1),
    ]


def test_lengths_that_never_play(spark):
    odd_lengths = [None, 0.0, 0.49, -3.0, float("nan"), float("inf"), 1e300, 9e17]
    assert peaks(spark, [(0, n) for n in odd_lengths] + [(None, 5.0)]) == []
    assert peaks(spark, [(0, 0.5), (999, 0.5), (1000, 1.5)]) == [(dt.date(1970, 1, 1), 2, 999, 3)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_visitors_equal_a_count_for_every_day(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duckdb.connect()
    con.register("stays", immigration.arrivals_clean(spark, data_dir).select("state_or_terr", "arrival_date", "departure_date").toArrow())
    con.register("states", immigration.dim_state(spark, data_dir).toArrow())
    expected = con.execute("""
        WITH days AS (SELECT CAST(unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY)) AS DATE) AS d FROM stays)
        SELECT d, state_or_terr, (SELECT any_value(state_name) FROM states WHERE state_code = state_or_terr), count(*), count(*) - count(departure_date)
        FROM days JOIN stays ON arrival_date <= d AND coalesce(departure_date >= d, true) GROUP BY d, state_or_terr
    """).fetchall()
    assert norm_rows(presence.visitors_present_daily(spark, data_dir).collect()) == norm_rows(expected)

"""Reports over time: against SQL, against the real facts, and on small cases."""

import pytest
from pyspark.sql import functions as F

from starloom.plans import listening, music
from tests.conftest import assert_same_bag


@pytest.mark.parametrize("name", ["weekly_retention", "level_changes_daily", "artist_catalog_gaps"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(getattr(listening, name)(spark, data_dir), data_dir, name, ordered=name == "artist_catalog_gaps")


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_fact_comparison_counts_the_rows_of_the_real_facts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.play_date: r.asDict() for r in listening.star_fact_comparison(spark, data_dir).collect()}
    for profile, song_id in [("upsert", "song_id"), ("warehouse", None), ("lake", None), ("hourly", "songid")]:
        fact = getattr(music, f"songplays_{profile}")(spark, data_dir)
        matched = F.count(song_id or F.lit(1)).alias("matched")
        days = fact.groupBy(F.to_date("start_time").alias("day")).agg(F.count(F.lit(1)).alias("rows"), matched)
        expected = {r.day: (r.rows, r.matched) for r in days.collect()}
        for day, row in got.items():
            rows, with_song = expected.pop(day, (0, 0))
            assert row[f"{profile}_rows"] == rows, (profile, day)
            if song_id:
                assert row[f"{profile}_matched"] == with_song, (profile, day)
        assert not expected


def test_level_before_a_change_comes_from_the_latest_earlier_row(spark):
    hour = 3_600_000
    rows = [  # made-up events: user, time, page, level
        ("1", 0, "Home", "free"), ("1", 5 * hour, "Submit Upgrade", "free"), ("1", 5 * hour + 1, "Home", "paid"),
        ("1", 5 * hour + 2, "Submit Downgrade", "paid"), ("2", 7, "Submit Upgrade", "free"), ("", 8, "Submit Upgrade", "free"),
    ]
    events = spark.createDataFrame([(*r, "f", i) for i, r in enumerate(rows)],
                                   "userId string, ts long, page string, level string, src_file string, src_line int")
    got = {(r.change, r.previous_level, r.changes, r.users) for r in listening.build_level_changes_daily(events).collect()}
    assert got == {("upgrade", "free", 1, 1), ("downgrade", "paid", 1, 1), ("upgrade", None, 1, 1)}

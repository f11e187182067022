"""Features of users who cancel, and the erasure of what they did."""

import pytest
from pyspark.sql import functions as F

from starloom.plans import churn, music, star
from starloom.sources.tables import listen_log, song_records
from tests.conftest import assert_same_bag, norm_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_features_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(churn.churn_features(spark, data_dir), data_dir, "churn_features")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_erasure_counts_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(churn.cancelled_users_erasure_job(spark, data_dir), data_dir, "cancelled_users_erasure_job")


def files_hold(spark, folder, columns):
    """The rows of every file under a folder, found without the table's partitions."""
    return norm_rows(spark.read.option("recursiveFileLookup", "true").parquet(folder).select(*columns).collect())


def test_erasure_leaves_the_tables_of_the_remaining_events(spark, odd, tmp_path):
    log, songs, dest = listen_log(spark, odd), song_records(spark, odd), str(tmp_path / "listening")
    tables = churn.store_listening(log, songs, dest)
    first = {r.table_name: r for r in churn.erase_cancelled(tables, dest).collect()}
    assert first["events"].rows_after < first["events"].rows_before

    until = log.where("page = 'Cancellation Confirmation' AND userId <> ''").groupBy("userId").agg(F.max("ts").alias("until")).where("until IS NOT NULL")
    left = log.join(until, "userId", "left").where("until IS NULL OR ts > until").select(*log.columns)
    expected = {
        "events": left, "users": star.build_users_lake(left), "time": star.build_time_lake(left),
        "songplays": star.build_songplays_lake(left, songs).drop("songplay_id"),
    }
    for name, df in expected.items():
        assert files_hold(spark, f"{dest}/{name}", df.columns) == norm_rows(df.collect()), name

    again = churn.erase_cancelled(tables, dest).collect()
    assert [(r.rows_before, r.rows_after) for r in again] == [(first[r.table_name].rows_after,) * 2 for r in again]


def test_erasure_empties_parts_of_which_nothing_is_left(spark, odd, tmp_path):
    songs = song_records(spark, odd)
    log = listen_log(spark, odd)
    user = log.where("page = 'Cancellation Confirmation' AND ts IS NOT NULL").first()["userId"]
    end = log.where((F.col("userId") == user) & (F.col("page") == "Cancellation Confirmation")).agg(F.max("ts")).first()[0]
    only = log.where((F.col("userId") == user) & (F.col("ts").isNull() | (F.col("ts") <= end)))
    tables = churn.store_listening(only, songs, str(tmp_path))
    report = churn.erase_cancelled(tables, str(tmp_path)).collect()
    assert all(r.rows_after == 0 for r in report) and report[0].rows_before > 0
    assert files_hold(spark, f"{tmp_path}/events", ["userId"]) == []


def test_nothing_to_erase(spark, odd, tmp_path):
    log = listen_log(spark, odd).limit(0)
    tables = churn.store_listening(log, song_records(spark, odd), str(tmp_path))
    assert {tuple(r)[1:] for r in churn.erase_cancelled(tables, str(tmp_path)).collect()} == {(0, 0)}
    assert churn.build_churn_features(log, log, str(tmp_path / "scratch")).count() == 0


def test_events_are_dealt_out_before_they_are_grouped(spark, sf0001):
    plan = music.events_deduplicated(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning") == 1
    assert "Aggregate" not in plan[plan.index("hashpartitioning"):]

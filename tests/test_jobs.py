"""End-to-end jobs: reports against SQL, reruns, storage layout."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starloom.operators.quality import CheckFailed
from starloom.plans import jobs, music
from starloom.sources import tables
from tests.conftest import assert_same_bag

NAMES = ["upsert_star_job", "warehouse_star_job", "lake_star_job", "hourly_star_job",
         "history_tables_job", "immigration_model_job"]


@pytest.mark.parametrize("name", NAMES)
def test_job_report_matches_sql(spark, sf001, name):
    assert_same_bag(getattr(jobs, name)(spark, sf001), sf001, name)


def test_upsert_rerun_keeps_dimensions_and_appends_plays(spark, sf0001, tmp_path):
    songs, log = tables.song_records(spark, sf0001), tables.listen_log(spark, sf0001)
    dest = str(tmp_path / "star")
    first = {r.table_name: r.row_count for r in jobs.run_upsert(spark, songs, log, dest).collect()}
    users_before = sorted(map(tuple, jobs.stored_users(spark, dest).collect()))
    second = {r.table_name: r.row_count for r in jobs.run_upsert(spark, songs, log, dest).collect()}
    for t in ["songs", "artists", "users", "time"]:
        assert second[t] == first[t]
    assert second["songplays"] == 2 * first["songplays"]
    assert sorted(map(tuple, jobs.stored_users(spark, dest).collect())) == users_before
    ids = spark.read.parquet(f"{dest}/songplays").select("songplay_id")
    agg = ids.agg(F.min("songplay_id"), F.max("songplay_id"), F.count_distinct("songplay_id")).first()
    assert tuple(agg) == (1, 2 * first["songplays"], 2 * first["songplays"])


def test_upsert_matches_the_query_on_an_empty_destination(spark, sf0001, tmp_path):
    dest = str(tmp_path / "star")
    jobs.run_upsert(spark, tables.song_records(spark, sf0001), tables.listen_log(spark, sf0001), dest)
    stored = spark.read.parquet(f"{dest}/songplays")
    expected = music.songplays_upsert(spark, sf0001)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_hourly_runs_accumulate_and_raise_after_the_report(spark, sf0001, tmp_path):
    songs, log = tables.song_records(spark, sf0001), tables.listen_log(spark, sf0001)
    dest = str(tmp_path / "hourly")
    day = music.first_log_date(spark, sf0001)
    with pytest.raises(CheckFailed):
        jobs.run_hourly(spark, songs, log, dest, day)
    report = spark.read.parquet(f"{dest}/check_report")
    assert {r.check_name for r in report.collect()} == {"fact_not_empty", "no_null_songid"}
    n1 = spark.read.parquet(f"{dest}/songplays").count()
    from starloom.plans.star import file_date

    last_day = log.select(F.max(file_date())).first()[0]
    assert last_day > day
    jobs.run_hourly(spark, songs, log, dest, last_day, fail_on_check=False)
    n2 = spark.read.parquet(f"{dest}/songplays").count()
    assert n2 > n1
    assert spark.read.parquet(f"{dest}/time").count() == n2


def test_lake_partitions_read_back_with_their_values(spark, sf0001, tmp_path):
    dest = str(tmp_path / "lake")
    jobs.run_lake(spark, tables.song_records(spark, sf0001), tables.listen_log(spark, sf0001), dest)
    plays = spark.read.parquet(f"{dest}/songplays")
    assert plays.where(F.year("start_time") != F.col("year")).count() == 0
    assert (tmp_path / "lake" / "time").exists()
    assert any(p.name.startswith("year=") for p in (tmp_path / "lake" / "songs").iterdir())


def test_sql_over_views_counts_every_model_view(spark, sf001):
    from starloom.plans import views

    assert_same_bag(views.sql_over_views(spark, sf001), sf001, "sql_over_views")
    assert spark.sql("SELECT count(*) FROM port").first()[0] > 0


def test_table_lifecycle_lists_typed_tables(spark, sf0001):
    from starloom.plans import views

    rows = views.table_lifecycle(spark, sf0001).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    assert set(by_table) == {"staging_events", "staging_songs", "songplays", "users", "songs",
                             "artists", "time"}
    assert [r.column_name for r in sorted(by_table["songs"], key=lambda r: r.position)] == [
        "song_id", "title", "artist_id", "year", "duration"]
    assert by_table["songplays"][0].row_count == 0
    assert by_table["staging_events"][0].row_count == tables.listen_log(spark, sf0001).count()


def test_an_interrupted_write_is_not_taken_for_an_empty_table(spark, sf0001, tmp_path):
    songs, log = tables.song_records(spark, sf0001), tables.listen_log(spark, sf0001)
    dest = tmp_path / "star"
    jobs.run_upsert(spark, songs, log, str(dest))
    users = sorted(map(tuple, jobs.stored_users(spark, str(dest)).collect()))
    # A run that died while writing users leaves a version without a success mark.
    (dest / "users" / "version=2" / "_temporary").mkdir(parents=True)
    assert sorted(map(tuple, jobs.stored_users(spark, str(dest)).collect())) == users
    (dest / "broken" / "_temporary").mkdir(parents=True)
    with pytest.raises(AnalysisException):
        jobs.stored_table(spark, str(dest / "broken"))
    assert jobs.stored_table(spark, str(dest / "missing")) is None


def test_users_are_rewritten_only_where_the_log_has_some(spark, tmp_path):
    def log(*users):  # made-up plays: user id and level
        rows = [("f", k, "NextSong", str(u), "A", "B", "F", level) for k, (u, level) in enumerate(users)]
        return spark.createDataFrame(rows, "src_file string, src_line int, page string, userId string, firstName string, lastName string, gender string, level string")

    dest = str(tmp_path)
    jobs.merge_users(spark, log(*((u, "free") for u in range(200))), dest)
    before = jobs.stored_user_buckets(spark, dest)
    users = {r.user_id: r.level for r in jobs.merge_users(spark, log((7, "paid"), (900, "free")), dest).collect()}
    assert users == {**{u: "free" for u in range(200)}, 7: "paid", 900: "free"}
    changed = {b for b, at in jobs.stored_user_buckets(spark, dest).items() if before.get(b) != at}
    ids = spark.createDataFrame([(7,), (900,)], "user_id int")
    assert changed == {r[0] for r in ids.select(jobs.user_bucket()).collect()}

"""Files written, read back and staged: columns hold what the source tables hold."""

import pytest
from pyspark.sql import functions as F

from starloom.plans import checks, music, staging
from starloom.sources import tables
from starloom.sources.sinks import write_text_files
from tests.conftest import duck


def profile(rows):
    return {(r.table_name, r.column_name): tuple(r)[2:] for r in rows}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_columns_staged_from_json_equal_those_of_the_tables(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = profile(staging.json_files_star_job(spark, data_dir).collect())
    expected = {
        "staging_songs": music.staging_songs_typed(spark, data_dir),
        "staging_events": music.staging_events_typed(spark, data_dir),
        **checks.warehouse_tables(spark, data_dir),
    }
    assert len(got) == sum(len(df.columns) for df in expected.values())
    for name, df in expected.items():
        counts = df.agg(
            F.count(F.lit(1)), *[f(c) for c in df.columns for f in (F.count, F.count_distinct)]).first()
        for i, c in enumerate(df.columns):
            filled, distinct = counts[1 + 2 * i], counts[2 + 2 * i]
            assert got[name, c] == (counts[0], counts[0] - filled, distinct), (name, c)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_text_files_come_back_unchanged(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = profile(staging.text_files_staging_job(spark, data_dir).collect())
    con = duck(data_dir)
    for name, columns in {
        "event_csv": tables.EVENT_CSV_FIELDS, "airport_codes": None, "city_demographics": None, "label_file_lines": None,
    }.items():
        columns = columns or [r[0] for r in con.execute(f"DESCRIBE {name}").fetchall()]
        for c in columns:
            value = f"CAST({c} AS VARCHAR)" if name in ("event_csv", "label_file_lines") else f"nullif({c}, '')"
            if name == "event_csv":
                value = f"coalesce({value}, '')"
            want = con.execute(f"SELECT count(*), count(*) - count({value}), count(*) FILTER ({value} = ''), count(DISTINCT {value}) FROM {name}").fetchone()
            assert got.pop((name, c)) == want, (name, c)
    assert not got


def test_text_files_keep_the_order_of_lines(spark, tmp_path):
    lines = [("a b/c=1", n, f"line {n:04d}") for n in range(1, 2001)] + [("z", 1, "  "), ("z", 2, "")]
    df = spark.createDataFrame(lines, "file string, n int, line string").orderBy(F.rand(3))
    write_text_files(df, str(tmp_path / "t"), "file", "n", "line")
    texts = sorted(p.read_text() for p in (tmp_path / "t").rglob("*.txt"))
    assert texts == ["  \n\n", "".join(f"line {n:04d}\n" for n in range(1, 2001))]


def test_rows_that_break_a_limit_are_set_aside_whole(spark, sf0001, tmp_path):
    long = "x" * 257
    users = spark.createDataFrame(  # made-up users
        [(1, "Ann", "free"), (1, "Ann", "free"), (None, "Bo", "paid"), (None, long, "paid"), (2, long, None)],
        "userid int, first_name string, level string")
    loaded, report = staging.load_guarded(users, "users", str(tmp_path))
    assert [tuple(r) for r in loaded.collect()] == [(1, "Ann", "free")] * 2
    assert tuple(report.first()) == ("users", 5, 2, 2, 2)
    aside = spark.read.parquet(f"{tmp_path}/quarantine/users")
    assert {(r.userid, tuple(r.null_columns), tuple(r.long_columns)) for r in aside.collect()} == {
        (None, ("userid",), ()), (None, ("userid",), ("first_name",)), (2, (), ("first_name",))}
    rows = {r.table_name: r for r in staging.constrained_star_job(spark, sf0001).collect()}
    assert rows["songplays"].built_rows == music.songplays_hourly(spark, sf0001).count()
    assert rows["time"].built_rows == rows["time"].loaded_rows == rows["songplays"].loaded_rows

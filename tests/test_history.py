"""Listening-history lookup tables: oracles, last-write-wins and storage layout."""

import pytest
from pyspark.sql import functions as F

from starloom.plans import history
from starloom.session import configure
from starloom.sources.sinks import read_csv_quoted, write_csv_quoted
from tests.conftest import assert_same_bag

NAMES = [
    "history_extract", "user_library", "session_library", "user_history",
    "session_item", "song_listeners", "event_csv_type_check",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(getattr(history, name)(spark, data_dir), data_dir, name)


def test_session_playlist_keeps_item_order(spark, sf001):
    assert_same_bag(history.session_playlist(spark, sf001), sf001, "session_playlist", ordered=True)


def test_song_listeners_in_user_order(spark, sf001):
    assert_same_bag(history.song_listeners(spark, sf001), sf001, "song_listeners", ordered=True)


def test_last_write_wins_for_a_corrected_position(spark):
    rows = [
        ("event_data/2025-09-01-events-000.csv", 1, "A", "Ann", "F", "0", "L", "100.5", "free", "X", "7", "first", "3"),
        ("event_data/2025-09-02-events-000.csv", 1, "B", "Ann", "F", "0", "L", "200.25", "free", "X", "7", "second", "3"),
        ("event_data/2025-09-01-events-000.csv", 2, "", "Ann", "F", "1", "L", "", "free", "X", "7", "", "3"),
    ]
    cols = ["src_file", "src_line", "artist", "firstName", "gender", "itemInSession", "lastName",
            "length", "level", "location", "sessionId", "song", "userId"]
    extract = spark.createDataFrame(rows, cols).where("artist <> ''")
    lib = history.build_user_library(extract).collect()
    assert [(r.sessionId, r.itemInSession, r.artist, r.song, r.length) for r in lib] == [
        (7, 0, "B", "second", 200.25)
    ]


def test_quoted_csv_round_trip_keeps_commas_quotes_and_spaces(spark, tmp_path):
    # Made-up titles with the characters that break naive CSV handling.
    rows = [('say "hi", again', " lead", "trail ", ""), ("a,b", 'x""y', "plain", "z")]
    df = spark.createDataFrame(rows, ["a", "b", "c", "d"])
    back = write_csv_quoted(df, str(tmp_path / "out"), single_file=True)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("*.csv"))
    assert text.splitlines()[0] == '"a","b","c","d"'
    assert len(list((tmp_path / "out").glob("*.csv"))) == 1
    assert read_csv_quoted(spark, str(tmp_path / "out")).columns == ["a", "b", "c", "d"]


def test_large_quoted_csv_is_read_in_parts_unless_fields_hold_line_breaks(spark, tmp_path):
    # Made-up titles; one of them holds a line break.
    whole = spark.range(20_000).select(F.concat(F.lit('a "title", '), "id").alias("a"), F.lit("").alias("b"))
    broken = whole.union(spark.createDataFrame([("two\nlines", "x")], "a string, b string"))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        for name, df in {"whole": whole, "broken": broken, "empty": whole.limit(0)}.items():
            back = write_csv_quoted(df, str(tmp_path / name), single_file=True)
            assert len(list((tmp_path / name).glob("*.csv"))) == 1
            assert sorted(back.collect()) == sorted(df.collect())
            assert (back.rdd.getNumPartitions() > 1) == (name == "whole")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


@pytest.mark.parametrize("name", ["user_library", "session_library", "user_history"])
def test_each_partition_key_lies_in_one_file_sorted(spark, sf001, name):
    part, cluster = history.LAYOUT[name]
    stored = getattr(history, name)(spark, sf001)
    files = {}
    for path in stored.inputFiles():
        rows = [tuple(r) for r in spark.read.parquet(path).select(*part, *cluster).collect()]
        assert rows == sorted(rows, key=lambda r: [(v is not None, v) for v in r])
        for key in {r[: len(part)] for r in rows}:
            files.setdefault(key, []).append(path)
    assert files and all(len(paths) == 1 for paths in files.values())


def test_extract_is_one_quoted_csv_file(spark, sf0001):
    stored = history.history_extract(spark, sf0001)
    assert len(stored.inputFiles()) == 1
    assert spark.read.text(stored.inputFiles()[0]).first()[0].startswith('"artist","firstName"')


def test_lookups_over_an_empty_extract_are_empty(spark):
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in [*history.ARRIVAL, *history.EXTRACT_COLUMNS]))
    assert history.most_rewritten_position(empty) == (None, None)


def test_text_that_is_no_number_fails_the_load(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    configure(spark)
    row = ("f", "1", "A", "Ann", "F", "zero", "L", "1.5", "free", "X", "7", "s", "3")
    extract = spark.createDataFrame([row], [*history.ARRIVAL, *history.EXTRACT_COLUMNS])
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        history.build_user_library(extract).collect()


def test_lookup_skips_row_groups_without_the_key(spark, tmp_path):
    # Even ids only, so an odd one lies within the range of a row group but not in it.
    library = spark.range(0, 400_000, 2).selectExpr("int(id) AS sessionId", "0 AS itemInSession", "'a' AS artist", "'s' AS song", "1.5D AS length")
    stored = history.store_lookup(spark, library, "user_library", str(tmp_path / "user_library"))

    def rows_read(session):
        found = history.session_item(spark, "", session, 0, stored=str(tmp_path))
        n = found.count()
        plan = found._jdf.queryExecution().executedPlan()
        found._jdf.collectToPython()
        return n, plan.collectLeaves().head().metrics().apply("numOutputRows").value()

    assert len(stored.inputFiles()) > 1
    assert rows_read(50_001) == (0, 0)
    n, read = rows_read(50_000)
    assert n == 1 and 0 < read < 100_000

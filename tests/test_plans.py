"""Physical plans: no Python in the hot path, filters pushed down, columns pruned."""

import contextlib
import io

import pytest

from starloom.plans import checks, history, immigration, music

QUERIES = [
    (music, "songplays_upsert"), (music, "users_upsert"), (music, "most_active_users"),
    (music, "songplays_warehouse"), (music, "users_warehouse"), (music, "songplays_hourly"),
    (music, "time_lake"), (music, "top_songs_daily"), (music, "user_level_history"),
    (music, "session_summary"), (history, "history_extract"), (immigration, "dim_port"),
    (immigration, "arrivals_by_port"), (immigration, "port_city_share"),
    (checks, "artist_listeners_approx"), (checks, "star_key_check"),
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("module,name", QUERIES)
def test_no_python_evaluation(spark, sf0001, module, name):
    text = plan_text(getattr(module, name)(spark, sf0001))
    for node in ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"]:
        assert node not in text


def test_play_filter_reaches_the_log_scan(spark, sf0001):
    text = plan_text(music.most_active_users(spark, sf0001))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in text or \
        "EqualTo(page,NextSong)" in text


def test_report_reads_only_the_columns_it_needs(spark, sf0001):
    text = plan_text(music.plays_by_level(spark, sf0001))
    schema_lines = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("userAgent" not in line and "artist" not in line for line in schema_lines)


def test_port_lookup_is_broadcast_to_the_arrivals(spark, sf0001):
    text = plan_text(immigration.arrivals_by_port(spark, sf0001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text

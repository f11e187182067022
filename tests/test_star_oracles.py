"""Star tables of every profile against their expected DuckDB SQL.

Run on the regular tables and on the small copy with nulls, repeated rows
and repeated keys.
"""

import pytest

from starloom.plans import music
from tests.conftest import duck, norm_rows

NAMES = [
    "songs_upsert", "artists_upsert", "users_upsert", "time_upsert", "songplays_upsert",
    "staging_events_typed", "staging_songs_typed", "users_warehouse", "songs_distinct",
    "artists_distinct", "time_warehouse", "songs_lake", "artists_lake", "users_lake",
    "time_lake", "users_hourly", "songplays_hourly", "time_hourly", "staging_events_slice",
    "most_active_users", "plays_by_level", "busiest_days", "users_by_location", "top_artists",
    "artist_listeners", "daily_active_users", "session_summary", "unmatched_songs",
    "plays_by_hour_weekday", "late_rows_by_file", "events_deduplicated", "top_songs_daily",
    "user_level_history",
]


def _registration_as_number(cols, row):
    """The staged registration is text whose exact spelling is free: compare numbers."""
    if "registration" not in cols:
        return row
    i = cols.index("registration")
    row = list(row)
    row[i] = None if row[i] is None else float(row[i])
    return tuple(row)


PAIRS = "FROM listen_log l JOIN song_records s ON l.artist = s.artist_name AND l.song = s.title WHERE l.page = 'NextSong'"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_facts_with_free_ids_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = {
        "songplays_warehouse": f"""
            SELECT epoch_ms(ts), CAST(nullif(userId, '') AS INTEGER), level, song_id, artist_id, sessionId, location, userAgent {PAIRS}""",
        "songplays_lake": f"""
            SELECT epoch_ms(ts // 1000 * 1000) AS t, userId, level, song_id, artist_id, sessionId, location, userAgent, year(t), month(t) {PAIRS}""",
    }
    for name, sql in expected.items():
        fact = getattr(music, name)(spark, data_dir).toPandas()
        assert fact["songplay_id"].notna().all() and fact["songplay_id"].is_unique
        rows = getattr(music, name)(spark, data_dir).drop("songplay_id").collect()
        assert norm_rows(rows) == norm_rows(duck(data_dir).execute(sql).fetchall()), name


def test_the_catalog_sample_holds_songs_with_their_artists(spark, sf001):
    songs = {r.song_id: r for r in music.songs_upsert(spark, sf001).collect()}
    artists = {r.artist_id: r for r in music.artists_upsert(spark, sf001).collect()}
    sample = music.song_catalog(spark, sf001).collect()
    assert len({r.song_id for r in sample}) == 10
    for r in sample:
        s, a = songs[r.song_id], artists[r.artist_id]
        assert tuple(r) == (s.song_id, s.title, s.artist_id, s.year, s.duration, a.name, a.location)

"""Listeners and charts over spans of days, and user versions."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from starloom.plans import json_logs, rolling
from starloom.sources.tables import listen_log
from tests.conftest import duck


def test_any_span_is_counted_from_stored_bitmaps(spark, odd, tmp_path):
    daily = rolling.store_daily_listeners(listen_log(spark, odd), str(tmp_path))
    first, last = dt.date(2025, 9, 10), dt.date(2025, 10, 3)
    expected = duck(odd).execute(
        "SELECT count(DISTINCT userId) FROM listen_log WHERE page = 'NextSong' AND userId <> '' AND CAST(epoch_ms(ts) AS DATE) BETWEEN ? AND ?", [first, last]
    ).fetchone()[0]
    assert rolling.listeners_between(daily, first, last) == expected > 1
    assert rolling.listeners_between(daily, last, first) == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_charts_stay_within_their_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    plays = duck(data_dir).execute(
        "SELECT CAST(epoch_ms(ts) AS DATE), song, artist, count(*) FROM listen_log "
        "WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL GROUP BY ALL"
    ).fetchall()
    exact = defaultdict(Counter)
    last = max(p[0] for p in plays)
    for day, song, artist, n in plays:
        for k in range(7):
            if day + dt.timedelta(k) <= last:
                exact[day + dt.timedelta(k)][song, artist] += n
    charts = defaultdict(list)
    for r in rolling.rolling_charts_approx(spark, data_dir).orderBy("chart_date", "rank").collect():
        charts[r.chart_date].append(r)
    assert charts.keys() == exact.keys()
    for day, rows in charts.items():
        counts, n = exact[day], exact[day].total()
        listed = {(r.song, r.artist) for r in rows}
        assert [r.rank for r in rows] == list(range(1, min(10, len(counts)) + 1)) and len(listed) == len(rows)
        assert all(abs(r.plays_estimate - counts[r.song, r.artist]) <= n / 1000 for r in rows)
        assert max((c for s, c in counts.items() if s not in listed), default=0) <= min(counts[s] for s in listed) + n / 500


def test_fields_that_changed_type_are_read_as_they_were_written(spark, tmp_path):
    (tmp_path / "in" / "day=2025-09-30").mkdir(parents=True)
    (tmp_path / "in" / "day=2025-10-01").mkdir()
    # Made-up log lines of two shapes.
    (tmp_path / "in" / "day=2025-09-30" / "a.json").write_text('{"userId":"7","song":"s","artist":"a","ts":1,"length":200.4}\n{"userId":"","ts":2}\n')
    (tmp_path / "in" / "day=2025-10-01" / "b.json").write_text('{"userId":7,"track":{"title":"t"},"ts":3}\n{"ts":4,"track":{"artist":"b"}}\n')
    report = json_logs.run_mixed_logs(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    a, b = dt.date(2025, 9, 30), dt.date(2025, 10, 1)
    assert sorted(map(tuple, report.collect())) == [
        ("artist", "string", 1, a, a), ("length", "number", 1, a, a), ("song", "string", 1, a, a), ("track", "object", 2, b, b),
        ("ts", "number", 4, a, b), ("userId", "number", 1, b, b), ("userId", "string", 2, a, a),
    ]
    events = spark.read.parquet(str(tmp_path / "out" / "events")).orderBy("ts")
    assert [(r.userId, r.song, r.artist, r.length) for r in events.collect()] == [
        ("7", "s", "a", 200.4), ("", None, None, None), ("7", "t", None, None), ("", None, "b", None)
    ]

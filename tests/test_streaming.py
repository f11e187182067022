"""Streams over made-up log files: late rows, redelivery, stops and restarts."""

import json

from starloom.plans import star
from starloom.sources.readers import read_json
from starloom.sources.sinks import write_json_lines
from starloom.sources.tables import EVENT_FIELDS
from starloom.streaming import incremental, logs

HOUR = 3_600_000
T0 = 1_756_684_800_000  # 2025-09-01 00:00 UTC


def event(src_file, line, ts, user="7", song="s", artist="a", page="NextSong", session=1):
    # A made-up activity-log line.
    row = dict.fromkeys(EVENT_FIELDS)
    row.update(artist=artist, auth="Logged In", firstName="F", gender="F", itemInSession=line,
               lastName="L", length=200.25, level="free", location="X", method="PUT", page=page,
               registration=1.0, sessionId=session, song=song, status=200, ts=ts,
               userAgent="agent", userId=user)
    return {"src_file": src_file, "src_line": line, **row}


def land(folder, name, rows):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{name}.json").write_text("".join(json.dumps(r) + "\n" for r in rows))


def test_hour_counts_take_late_rows_and_survive_restarts(spark, tmp_path):
    src, out, ckpt = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(src / "d1", "day1", [event("d1", 1, T0 + 10), event("d1", 2, T0 + HOUR + 5)])
    logs.run_plays_per_hour(spark, f"{src}/*", out, ckpt)
    # The next day's file carries a late row of the first hour and a null time.
    land(src / "d2", "day2", [event("d2", 1, T0 + 20), event("d2", 2, T0 + 25 * HOUR),
                              event("d2", 3, None)])
    logs.run_plays_per_hour(spark, f"{src}/*", out, ckpt)
    logs.run_plays_per_hour(spark, f"{src}/*", out, ckpt)
    got = sorted((r.window_start.hour, r.window_start.day, r.plays)
                 for r in logs.plays_per_hour_result(spark, out).collect())
    assert got == [(0, 1, 2), (1, 1, 1), (1, 2, 1)]


def test_daily_listeners_ignore_redelivered_events(spark, tmp_path):
    src, out, ckpt = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ckpt")
    a = event("d1", 1, T0 + 10, user="7")
    b = event("d1", 2, T0 + 20, user="8")
    land(src / "d1", "day1", [a, b, event("d1", 3, T0 + 30, user="", song="z")])
    logs.run_daily_listeners(spark, f"{src}/*", out, ckpt)
    again = {**a, "src_file": "d2", "src_line": 1}
    land(src / "d2", "day2", [again, event("d2", 2, T0 + 40, user="7", song="t")])
    logs.run_daily_listeners(spark, f"{src}/*", out, ckpt)
    rows = logs.daily_listeners_result(spark, out).collect()
    assert [(r.listeners, r.plays) for r in rows] == [(2, 3)]


def test_events_are_told_apart_without_shuffling_their_fields(spark):
    rows = [event("d1", 1, T0), event("d2", 5, T0) | {"itemInSession": 1}, event("d1", 2, T0), event("d1", 1, T0) | {"location": None}]
    counts = logs.daily_listener_updates(spark.createDataFrame(rows, logs.LOG_FILE_SCHEMA))
    assert [r.plays for r in counts.collect()] == [3]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert exchanges and not any("userAgent" in line for line in exchanges)


def test_incremental_fact_loads_each_row_once(spark, tmp_path):
    src, dest, ckpt = tmp_path / "in", str(tmp_path / "star"), str(tmp_path / "ckpt")
    songs = spark.createDataFrame(
        [(1, "A1", None, None, "", "a", "S1", "s", 200.4, 2000)],
        "num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
        "artist_location string, artist_name string, song_id string, title string, "
        "duration double, year int",
    )
    songs.write.parquet(str(tmp_path / "songs"))
    land(src / "d1", "day1", [event("d1", 1, T0), event("d1", 2, T0, song="unknown")])
    incremental.run_incremental(spark, f"{src}/*", str(tmp_path / "songs"), dest, ckpt)
    incremental.run_incremental(spark, f"{src}/*", str(tmp_path / "songs"), dest, ckpt)
    land(src / "d2", "day2", [event("d2", 1, T0 + HOUR)])
    incremental.run_incremental(spark, f"{src}/*", str(tmp_path / "songs"), dest, ckpt)
    fact = incremental.incremental_fact(spark, dest).collect()
    assert sorted(r.songid or "-" for r in fact) == ["-", "S1", "S1"]
    assert spark.read.parquet(f"{dest}/time").count() == 3
    assert spark.read.parquet(f"{dest}/songs").count() == spark.read.parquet(f"{dest}/artists").count() == 1
    reports = spark.read.parquet(f"{dest}/check_reports").where("check_name = 'no_null_songid'")
    assert {r.passed for r in reports.collect()} == {False}


def test_a_play_that_arrives_days_late_still_counts(spark, tmp_path):
    src, out, ckpt = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(src / "d1", "day1", [event("d1", 1, T0 + 10 * 24 * HOUR)])
    logs.run_plays_per_hour(spark, f"{src}/*", out, ckpt)
    land(src / "d2", "day2", [event("d2", 1, T0 + 10), event("d2", 2, T0 + 10 * 24 * HOUR + 20)])
    logs.run_plays_per_hour(spark, f"{src}/*", out, ckpt)
    assert sorted(r.plays for r in logs.plays_per_hour_result(spark, out).collect()) == [1, 2]


def test_incremental_tables_equal_a_full_build(spark, tmp_path):
    schema = ("num_songs int, artist_id string, artist_latitude double, artist_longitude double, artist_location string, "
              "artist_name string, song_id string, title string, duration double, year int")
    spark.createDataFrame([(1, "A1", None, None, "", "a", "S1", "s", 200.4, 2000)], schema).write.parquet(str(tmp_path / "songs"))
    src, dest, load = tmp_path / "in", str(tmp_path / "star"), None
    rows = [[event(f"d{d}", k, T0 + 1000 * k, user=str(k % (d + 2)), song="s" if k % 2 else "t") for k in range(12)] for d in range(3)]
    for batch, part in enumerate(rows):
        land(src, f"day{batch}", part)
        log = spark.read.schema(logs.LOG_FILE_SCHEMA).json(f"{src}/day{batch}.json")
        load = load or incremental.incremental_batch(spark, str(tmp_path / "songs"), dest)
        load(log, batch)
        load(log, batch)  # a batch that is run again replaces what it stored
    staged = star.build_staging_events_hourly(spark.read.schema(logs.LOG_FILE_SCHEMA).json(str(src)))
    facts = star.build_songplays_hourly(staged, star.build_staging_songs(spark.read.parquet(str(tmp_path / "songs"))))
    full = {"songplays": facts, "users": star.build_users_hourly(staged), "time": star.build_time_hourly(facts)}
    for name, expected in full.items():
        stored = incremental.incremental_table(spark, dest, name).select(*expected.columns)
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, expected.collect())), name
    report = spark.read.parquet(f"{dest}/check_reports").where("batch_id = 2")
    assert {(r.check_name, r.actual) for r in report.collect()} == {("fact_not_empty", 36), ("no_null_songid", 18)}
    assert spark.read.parquet(f"{dest}/users").where("batch_id = 2").count() == 1  # only the user that is new


def test_json_lines_are_compressed_and_split(spark, tmp_path):
    write_json_lines(spark.range(10, numPartitions=1), str(tmp_path / "lines"), most=4)
    assert len(list((tmp_path / "lines").glob("*.json.gz"))) == 3
    assert sorted(r.id for r in read_json(spark, str(tmp_path)).collect()) == list(range(10))

"""Song recommendations against a count in plain Python and on listeners with two tastes."""

from collections import defaultdict

from starloom.plans import recommendations

COLUMNS = "userId string, sessionId long, ts long, src_file string, src_line int, page string, song string, artist string"


def log_of(spark, sessions):
    """Made-up plays: one session for each (user, songs), a song every four minutes."""
    rows = [
        (user, s, s * 86_400_000 + k * 240_000, "log", k, "NextSong", song, "band")
        for s, (user, songs) in enumerate(sessions) for k, song in enumerate(songs)
    ]
    return spark.createDataFrame(rows, COLUMNS)


def brute_force(sessions, reach=3):
    heard, pairs = defaultdict(set), defaultdict(set)
    for user, songs in sessions:
        for k, song in enumerate(songs):
            heard[user].add(song)
            for after in songs[k + 1:k + 1 + reach]:
                if after != song:
                    pairs[song, after].add(user)
    listeners = defaultdict(int)
    for songs in heard.values():
        for song in songs:
            listeners[song] += 1
    scores = defaultdict(float)
    for (song, after), users in pairs.items():
        for user in heard:
            if song in heard[user] and after not in heard[user]:
                scores[user, after] += len(users) / listeners[song]
    return {key: round(score, 5) for key, score in scores.items()}


def test_scores_equal_brute_force_and_keep_to_a_taste(spark, tmp_path):
    sessions = [(f"{taste}{u}", [f"{taste} {(u + k) % 9}" for k in range(6)]) for taste in ("jazz", "metal") for u in range(9)]
    sessions += [("jazz0", ["jazz 0", "jazz 0", "jazz 3"]), ("single", ["alone"])]
    rows = recommendations.build_song_recommendations(log_of(spark, sessions), str(tmp_path)).collect()
    assert {(r.user_id, r.song): round(r.score, 5) for r in rows} == brute_force(sessions)
    assert all(r.user_id.startswith(r.song.split()[0]) for r in rows)
    ranks = defaultdict(list)
    for r in rows:
        ranks[r.user_id].append((r["rank"], -r.score, r.song))
    assert all([x[0] for x in sorted(v)] == list(range(1, len(v) + 1)) and sorted(v) == sorted(v, key=lambda x: x[1:]) for v in ranks.values())


def test_unknown_songs_and_no_plays(spark, tmp_path):
    sessions = [("a", ["x", None, "y"]), ("b", ["x"]), ("", ["x", "z"])]
    rows = recommendations.build_song_recommendations(log_of(spark, sessions), str(tmp_path / "few")).collect()
    assert [(r.user_id, r.song) for r in rows] == [("b", "y")]
    assert recommendations.build_song_recommendations(log_of(spark, sessions).limit(0), str(tmp_path / "none")).count() == 0


def test_busy_users_are_scored_like_others_and_pairs_stay_in_arrays(spark, tmp_path):
    sessions = [(f"u{u}", [f"song {(u * 3 + k) % 17}" for k in range(4 + u)]) for u in range(8)]
    log = log_of(spark, sessions)
    found = {busy: recommendations.build_song_recommendations(log, str(tmp_path / str(busy)), top=99, busy=busy) for busy in (0, 7, 100)}
    for rows in found.values():
        assert {(r.user_id, r.song): round(r.score, 5) for r in rows.collect()} == brute_force(sessions)
    heard = spark.createDataFrame([("u", 1)], "userId string, track int")
    followers = spark.createDataFrame([(1, [2, 3], [0.5, 1.0])], "track int, next array<int>, share array<double>")
    plan = recommendations.score_songs(heard, followers, 3)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(userId" in plan and not any("hashpartitioning(userId" in x and ", track" in x for x in plan.splitlines())

"""A key holding a third of all rows: results equal a brute-force computation."""

import datetime as dt
import random

from starloom.plans import music, star
from starloom.sources.tables import EVENT_FIELDS

T0 = 1_756_684_800_000


def make_log(spark):
    # Made-up activity: user 1 holds a third of the rows and changes level often.
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        user = "1" if i % 3 == 0 else str(2 + i % 50)
        level = rnd.choice(["free", "paid"]) if user == "1" and i % 90 == 0 else ("free" if i < 1500 else "paid")
        rec = dict.fromkeys(EVENT_FIELDS)
        rec.update(page="NextSong", userId=user, level=level, firstName=f"F{i}", lastName="L",
                   gender="F", ts=T0 + rnd.randrange(0, 5 * 24 * 3600 * 1000), sessionId=i,
                   itemInSession=0, status=200, auth="Logged In", method="PUT")
        rows.append({"src_file": f"log/{i // 1000}.json", "src_line": i % 1000 + 1, **rec})
    schema = ("src_file string, src_line int, artist string, auth string, firstName string, "
              "gender string, itemInSession int, lastName string, length double, level string, "
              "location string, method string, page string, registration double, sessionId bigint, "
              "song string, status int, ts bigint, userAgent string, userId string")
    cols = ["src_file", "src_line", *EVENT_FIELDS]
    return rows, spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def test_user_dimension_with_a_hot_user(spark):
    rows, log = make_log(spark)
    got = {r.user_id: (r.first_name, r.level) for r in star.build_users_upsert(log).collect()}
    expected = {}
    for r in sorted(rows, key=lambda r: (r["src_file"], r["src_line"])):
        uid = int(r["userId"])
        first = expected.get(uid, (r["firstName"], None))[0]
        expected[uid] = (first, r["level"])
    assert got == expected


def test_level_history_with_a_hot_user(spark):
    rows, log = make_log(spark)
    got = sorted((r.user_id, r.level, r.valid_from) for r in music.build_user_level_history(log).collect())
    expected = []
    by_user = {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["src_file"], r["src_line"])):
        by_user.setdefault(int(r["userId"]), []).append(r)
    for uid, evs in by_user.items():
        prev = None
        for e in evs:
            if e["level"] != prev:
                expected.append((uid, e["level"], e["ts"]))
                prev = e["level"]
    got_ms = sorted((u, lv, int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)) for u, lv, t in got)
    assert got_ms == sorted(expected)

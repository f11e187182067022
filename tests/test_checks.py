"""Star-schema quality checks, quarantine and approximate reports."""

import pytest
from pyspark.sql import functions as F

from starloom.operators.quality import Check, CheckFailed, raise_on_failure, run_checks
from starloom.plans import checks, immigration
from starloom.sources import tables
from tests.conftest import assert_same_bag

NAMES = ["star_quality_checks", "star_key_check", "star_not_null_check",
         "constraint_violations", "song_file_counts"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_checks_match_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(getattr(checks, name)(spark, data_dir), data_dir, name)


def test_unknown_comparison_is_rejected_before_any_check_runs(spark):
    df = spark.range(3)
    with pytest.raises(ValueError, match="unknown comparison"):
        run_checks(spark, [Check("ok", df.agg(F.count("*")), ">", 0), Check("bad", df, "<", 1)])


def test_failed_check_raises_after_the_report(spark):
    df = spark.range(3)
    report = run_checks(spark, [Check("rows", df.agg(F.count("*")), "=", 2),
                                Check("some", df.agg(F.count("*")), "!=", 0)])
    with pytest.raises(CheckFailed) as err:
        raise_on_failure(report)
    assert err.value.failed == ["rows"]
    assert {r.check_name: r.passed for r in err.value.report.collect()} == {"rows": False, "some": True}


def test_quarantine_keeps_clean_rows_loadable(spark, odd):
    log = immigration.tables.listen_log(spark, odd)
    report, clean = checks.quarantine(spark, log, str(__import__("tempfile").mkdtemp()) + "/q")
    bad = report.select("src_file", "src_line").distinct()
    plays = log.where("page = 'NextSong'").select("src_file", "src_line").distinct()
    assert clean.select("src_file", "src_line").distinct().count() + bad.count() == plays.count()
    assert clean.where("ts IS NULL OR userId = ''").count() == 0


def test_listener_estimates_lie_within_five_percent(spark, sf001):
    est = checks.artist_listeners_approx(spark, sf001)
    exact = (
        immigration.tables.listen_log(spark, sf001)
        .where("page = 'NextSong' AND artist IS NOT NULL AND userId <> ''")
        .groupBy("artist").agg(F.count_distinct("userId").alias("exact"))
    )
    rows = est.join(exact, "artist", "full").collect()
    assert rows and all(r.exact is not None and r.listeners_estimate is not None for r in rows)
    assert all(abs(r.listeners_estimate - r.exact) <= 0.05 * r.exact for r in rows)


def test_stay_quantiles_are_within_rank_error(spark, sf001):
    q = {r.visa_type: r for r in immigration.stay_length_quantiles_approx(spark, sf001).collect()}
    stays = (
        immigration.arrivals_clean(spark, sf001)
        .select("visa_type", F.datediff("departure_date", "arrival_date").alias("s"))
        .where("s >= 0").groupBy("visa_type").agg(F.sort_array(F.collect_list("s")).alias("v"))
        .collect()
    )
    assert stays
    for r in stays:
        v, n = r.v, len(r.v)
        assert q[r.visa_type].stays == n
        for value, target in [(q[r.visa_type].median_days, 0.5 * n), (q[r.visa_type].p90_days, 0.9 * n)]:
            ranks = [i + 1 for i, x in enumerate(v) if x == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_plays_without_violations_are_loaded(spark, sf0001, tmp_path):
    log, songs = tables.listen_log(spark, sf0001), tables.song_records(spark, sf0001)
    _, clean = checks.quarantine(spark, log, str(tmp_path / "quarantine"))
    fact, users = checks.load_clean(clean, songs, str(tmp_path))
    assert 0 < clean.count() <= fact.count()
    assert fact.where("start_time is null or userid is null").count() == 0 and users.where("userid is null").count() == 0

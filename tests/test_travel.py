"""Arrival reports: against SQL and on small cases worked out by hand."""

import datetime as dt

import pytest

from starloom.plans import immigration, travel
from tests.conftest import assert_same_bag

CODES = "file_name string, line_no int, format string, code string, label string"


@pytest.mark.parametrize("name", ["arrivals_by_airline_month", "arrivals_monthly_job"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(getattr(travel, name)(spark, data_dir), data_dir, name)


def test_monthly_refresh_stores_the_fact_and_replaces_only_its_month(spark, sf0001, tmp_path):
    raw = immigration.tables.arrivals(spark, sf0001)
    clean = immigration.build_arrivals_clean(raw)
    dest = str(tmp_path / "fact")
    fact = travel.run_arrivals_monthly(spark, raw, dest)
    assert fact.exceptAll(clean).isEmpty() and clean.exceptAll(fact).isEmpty()
    year, month, n = clean.groupBy("year", "month").count().orderBy("year", "month").first()
    travel.refresh_month(spark, raw.limit(0), dest, year, month)
    left = spark.read.schema(clean.schema).parquet(dest)
    assert left.count() == clean.count() - n


def test_enriched_arrivals_keep_their_number(spark, sf001, odd):
    for data_dir in (sf001, odd):
        got = travel.arrivals_enriched(spark, data_dir)
        assert got.count() == immigration.arrivals_clean(spark, data_dir).count()


def test_enriched_arrival_takes_first_entries_and_port_facts(spark):
    codes = spark.createDataFrame([
        ("f", 1, "i94cntyl", "101", "ALPHA"), ("f", 2, "i94cntyl", "101", "LATER"), ("f", 3, "i94model", "1", "Air"),
        ("f", 4, "i94addrl", "VT", "VERMONT"), ("f", 5, "i94prtl", "ELM", "ELM, VT"), ("f", 6, "i94prtl", "OAK", "OAK, VT"),
    ], CODES)
    fixes = spark.createDataFrame([], "port_code string, label string")
    airports = spark.createDataFrame([("VT",), ("VT",), (None,)], "state_code string")
    cities = spark.createDataFrame([("ELM", 5), ("ELM", 6), ("ASH", 1)], "City string, `Foreign-born` int")
    day = dt.date(2025, 9, 1)
    arrivals = spark.createDataFrame(
        [(1, day, "B2", 101, 7, 1, "VT", "ELM"), (2, day, "B2", None, 101, 9, None, "OAK"), (3, day, "B2", 1, 1, None, "XX", "ZZZ")],
        "cicid int, arrival_date date, visa_type string, country_code1 int, country_code2 int, mode_of_arrival int, "
        "state_or_terr string, port_of_entry string")
    got = travel.build_arrivals_enriched(arrivals, codes, fixes, airports, cities).orderBy("cicid").collect()
    assert [tuple(r)[3:] for r in got] == [
        ("ALPHA", None, "Air", "VERMONT", "ELM", "VT", 11, 2),
        (None, "ALPHA", None, None, "OAK", "VT", None, 2),
        (None, None, None, None, None, None, None, None),
    ]


def test_colliding_port_names_use_revised_labels(spark):
    codes = spark.createDataFrame([
        ("f", 1, "i94addrl", "VT", "VERMONT"), ("f", 2, "i94addrl", "ME", "MAINE"), ("f", 3, "i94prtl", "A", "ELM, VT"),
        ("f", 4, "i94prtl", "B", "OAK, ME"), ("f", 5, "i94prtl", "C", "ASH, ME"), ("f", 6, "i94prtl", "D", "ASH, ME"),
    ], CODES)
    fixes = spark.createDataFrame([("B", "FIR, ME")], "port_code string, label string")
    revisions = spark.createDataFrame([("B", "ELM, ME (NEW) "), ("Z", "ASH, VT")], "port_code string, label string")
    arrivals = spark.createDataFrame([("A",), ("A",), ("C",), (None,)], "port_of_entry string")
    got = travel.build_port_state_collisions(arrivals, codes, fixes, revisions).collect()
    assert {tuple(r) for r in got} == {("ELM", "VT", 1, 2), ("ELM", "ME", 1, 0)}


def test_overstays_count_only_dated_arrivals(spark):
    codes = spark.createDataFrame([("f", 1, "i94cntyl", "101", "ALPHA")], CODES)
    d = dt.date
    arrivals = spark.createDataFrame([
        (101, d(2025, 9, 10), d(2025, 9, 10)), (101, d(2025, 9, 10), d(2025, 9, 13)), (101, d(2025, 9, 10), None),
        (101, None, d(2025, 9, 30)), (5, None, None),
    ], "country_code1 int, date_added date, departure_date date")
    got = {tuple(r) for r in travel.build_overstays_by_country(arrivals, codes).collect()}
    assert got == {(101, "ALPHA", 3, 1, 1, 3), (5, None, 0, 0, 0, None)}

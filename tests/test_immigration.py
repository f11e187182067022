"""Immigration model: code-list parsing, lookups, reports and profiles."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions import parse_mdy, from_sas_days, percent_half_up, to_int_toward_zero
from starloom.plans import immigration
from starloom.sources.codelists import parse_code_lists

NAMES = [
    "code_list_entries", "dim_country", "dim_state", "dim_port", "dim_airport", "dim_city",
    "port_label_anomalies", "arrivals_clean", "arrivals_null_profile", "model_table_summary",
    "foreign_born_by_city", "arrivals_by_port", "port_city_share", "arrivals_by_country_month",
    "stay_length_by_visa", "arrivals_by_state",
]


def test_code_list_parser_handles_comments_padding_and_escapes(spark):
    # A made-up label file exercising the syntax of the format.
    lines = [
        "/* header comment with a = sign */",
        "  value i94cntyl",
        "\t101 =  'ALPHA '",
        "   102 = 'INT''L' ;",
        "/* spans",
        "   103 = 'NOT AN ENTRY'",
        "*/",
        "  value $i94prtl",
        "\t'ELM'\t=\t'ELM, VT (RT. 9)   '",
        "   'OAK' = 'OAK, VT' /* trailing = comment */",
        ";",
        "   'ZZZ' = 'AFTER THE END'",
    ]
    df = spark.createDataFrame(
        [("f.sas", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no int, line string"
    )
    got = [(r.format, r.code, r.label) for r in parse_code_lists(df).orderBy("line_no").collect()]
    assert got == [
        ("i94cntyl", "101", "ALPHA"),
        ("i94cntyl", "102", "INT'L"),
        ("i94prtl", "ELM", "ELM, VT (RT. 9)"),
        ("i94prtl", "OAK", "OAK, VT"),
    ]


def test_code_list_parse_is_the_same_with_tiny_blocks(spark, sf001):
    lines = immigration.tables.label_file_lines(spark, sf001)
    whole = parse_code_lists(lines)
    tiny = parse_code_lists(lines, block_rows=7)
    assert whole.count() > 300
    assert whole.exceptAll(tiny).count() == 0 and tiny.exceptAll(whole).count() == 0


def test_port_split_and_state_filter(spark):
    codes = spark.createDataFrame(
        [
            ("f", 1, "i94prtl", "ELM", "ELM, VT (RT. 9)"),
            ("f", 2, "i94prtl", "EL2", "ELM, VT"),
            ("f", 3, "i94prtl", "NOC", "NO COMMA"),
            ("f", 4, "i94prtl", "MEX", "TIJUANA, MX"),
            ("f", 5, "i94prtl", "FIX", "BROKEN"),
            ("f", 6, "i94addrl", "VT", "VERMONT"),
            ("f", 7, "i94addrl", "99", "ALL OTHER"),
        ],
        "file_name string, line_no int, format string, code string, label string",
    )
    fixes = spark.createDataFrame([("FIX", "FIXED, VT")], "port_code string, label string")
    got = sorted(tuple(r) for r in immigration.build_dim_port(codes, fixes).collect())
    assert got == [
        ("EL2", "ELM", "VT", None),
        ("ELM", "ELM", "VT", "(RT. 9)"),
        ("FIX", "FIXED", "VT", None),
    ]


def test_scalar_decoders(spark):
    row = spark.range(1).select(
        from_sas_days(F.lit(20545.0)).alias("a"),
        parse_mdy(F.lit("10292016")).alias("b"),
        parse_mdy(F.lit("D/S")).alias("c"),
        parse_mdy(F.lit("02302016")).alias("d"),
        to_int_toward_zero(F.lit("12.7")).alias("e"),
        to_int_toward_zero(F.lit("n/a")).alias("f"),
        percent_half_up(F.lit(1),
                        F.lit(3)).alias("g"),
        percent_half_up(F.lit(3),
                        F.lit(4)).alias("h"),
        percent_half_up(F.lit(1),
                        F.lit(0)).alias("i"),
    ).first()
    assert row.a == dt.date(2016, 4, 1)
    assert row.b == dt.date(2016, 10, 29)
    assert row.c is None and row.d is None
    assert row.e == 12 and row.f is None
    assert row.g == Decimal("33.33") and row.h == Decimal("75.00") and row.i is None


def test_null_profile_of_an_empty_table_is_null(spark, sf001):
    raw = immigration.tables.arrivals(spark, sf001).limit(0)
    prof = immigration.build_null_profile(immigration.build_arrivals_clean(raw, keep_sparse=True))
    rows = prof.collect()
    assert len(rows) == 24 and all(r.null_percent is None for r in rows)


def test_comment_marks_in_comments_and_labels_hide_no_entries(spark):
    text = ["value i94model", "/* one /* two", "9 = 'hidden'", "*/ 1 = 'A /* b'", "2 = 'C' /* x */", "3 = 'it''s'  /* open", "4 = 'hidden' */", "5 = 'E' ;", "6 = 'after'"]
    lines = spark.createDataFrame([("f", n, line) for n, line in enumerate(text, 1)], "file_name string, line_no int, line string")
    for block_rows in (2, 100):
        got = parse_code_lists(lines, block_rows).orderBy("line_no").collect()
        assert [(r.format, r.code, r.label) for r in got] == [
            ("i94model", "1", "A /* b"), ("i94model", "2", "C"), ("i94model", "3", "it's"), ("i94model", "5", "E")]

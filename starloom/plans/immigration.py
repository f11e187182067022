"""Immigration model: an arrivals fact and five lookup tables, with reports.

Raw arrival records are renamed, their SAS day numbers and month-day-year
text decoded and their codes cast to integers (lenient: junk becomes null,
nothing is filtered). Country, state and port lookups come from the code
lists parsed by ``starloom.sources.codelists``; ports get corrected labels
and are split into name, state and extra text. Airports and city
demographics arrive as text columns and are typed here.

Reports aggregate the large fact first (partial aggregation absorbs the
busiest ports and countries) and only then join the small lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import (
    from_sas_days,
    parse_mdy,
    percent_half_up,
    split_part,
    strip_blanks,
    to_int_toward_zero,
)
from starloom.sources import tables
from starloom.sources.codelists import parse_code_lists

# Raw arrival column, cleaned name, conversion.
ARRIVAL_COLUMNS = [
    ("cicid", "cicid", "int"),
    ("i94yr", "year", "int"),
    ("i94mon", "month", "int"),
    ("i94cit", "country_code1", "int"),
    ("i94res", "country_code2", "int"),
    ("i94port", "port_of_entry", None),
    ("arrdate", "arrival_date", "sas_date"),
    ("i94mode", "mode_of_arrival", "int"),
    ("i94addr", "state_or_terr", None),
    ("depdate", "departure_date", "sas_date"),
    ("i94bir", "age", "int"),
    ("i94visa", "VISA", "int"),
    ("entdepa", "arrival_flag", None),
    ("entdepd", "departure_flag", None),
    ("matflag", "match_flag", None),
    ("biryear", "birth_year", "int"),
    ("dtaddto", "date_added", "mdy"),
    ("gender", "gender", None),
    ("airline", "incoming_airline", None),
    ("admnum", "admission_number", "double"),
    ("fltno", "flight_number", None),
    ("visatype", "visa_type", None),
]

# Sparse columns that are profiled, then dropped from the fact.
SPARSE_COLUMNS = [("occup", "occupation"), ("entdepu", "update_flag"), ("insnum", "ins_number")]

# Columns of the null profile, in report order.
PROFILE_COLUMNS = [
    "state_or_terr", "update_flag", "cicid", "year", "month", "country_code1",
    "country_code2", "arrival_date", "mode_of_arrival", "departure_date", "age",
    "VISA", "occupation", "arrival_flag", "departure_flag", "match_flag",
    "birth_year", "date_added", "gender", "ins_number", "incoming_airline",
    "admission_number", "flight_number", "visa_type",
]


def _convert(raw: str, kind: str | None):
    c = F.col(raw)
    if kind == "int":
        return to_int_toward_zero(c)
    if kind == "sas_date":
        return from_sas_days(c)
    if kind == "mdy":
        return parse_mdy(c)
    if kind == "double":
        return c.try_cast("double")
    return c.cast("string")


def build_arrivals_clean(raw: DataFrame, keep_sparse: bool = False) -> DataFrame:
    """The arrivals fact: 22 renamed and typed columns, no rows filtered."""
    cols = [_convert(r, k).alias(n) for r, n, k in ARRIVAL_COLUMNS]
    if keep_sparse:
        cols += [F.col(r).cast("string").alias(n) for r, n in SPARSE_COLUMNS]
    return raw.select(*cols)


def build_dim_country(codes: DataFrame) -> DataFrame:
    return codes.where(F.col("format") == "i94cntyl").select(
        to_int_toward_zero("code").alias("country_code"), F.col("label").alias("country")
    )


def build_dim_state(codes: DataFrame) -> DataFrame:
    return codes.where(F.col("format") == "i94addrl").select(
        F.col("code").alias("state_code"), F.col("label").alias("state_name")
    )


def corrected_port_labels(codes: DataFrame, fixes: DataFrame) -> DataFrame:
    """Port entries with a corrected label where the fix list names the code."""
    ports = codes.where(F.col("format") == "i94prtl").select(
        F.col("code").alias("port_code"), "label"
    )
    fix = fixes.select(F.col("port_code").alias("_fix_code"), F.col("label").alias("_fix"))
    return ports.join(fix, ports["port_code"] == fix["_fix_code"], "left").select(
        "port_code", F.coalesce("_fix", "label").alias("label")
    )


def build_dim_port(codes: DataFrame, fixes: DataFrame) -> DataFrame:
    """US ports: ``NAME, ST extra`` split at the first comma; known states only."""
    labels = corrected_port_labels(codes, fixes).where(F.instr("label", ",") > 0)
    rest = strip_blanks(F.expr("substring(label, instr(label, ',') + 1)"))
    split = labels.select(
        "port_code",
        strip_blanks(F.substring_index("label", ",", 1)).alias("port_name"),
        rest.alias("_rest"),
    )
    parts = split.select(
        "port_code", "port_name",
        split_part("_rest", " ", 0, 2).alias("state_code"),
        F.nullif(strip_blanks(F.coalesce(split_part("_rest", " ", 1, 2), F.lit(""))), F.lit(""))
        .alias("extra_info"),
    )
    states = build_dim_state(codes).where(F.col("state_code") != "99").select("state_code")
    return parts.join(states, "state_code", "left_semi").select(
        "port_code", "port_name", "state_code", "extra_info"
    )


def build_port_anomalies(codes: DataFrame) -> DataFrame:
    """Raw port labels that do not split into a name and a two-letter state."""
    ports = codes.where(F.col("format") == "i94prtl")
    parts = F.split("label", ",")
    second = strip_blanks(F.get(parts, 1))
    first_word = F.get(F.split(second, " "), 0)
    odd = (F.size(parts) != 2) | (F.length(first_word) > 2)
    return ports.where(odd).select(F.col("code").alias("port_code"), "label")


def build_dim_airport(raw: DataFrame, country: str = "US") -> DataFrame:
    """Airports of one country with the state part of the region code."""
    region = F.col("iso_region")
    state = F.when(F.instr(region, "-") > 0, F.regexp_extract(region, r"^[^-]*-([^-]*)", 1))
    return raw.where(F.col("iso_country") == country).select(
        "ident", "type", "name",
        to_int_toward_zero("elevation_ft").alias("elevation_ft"),
        "municipality", "gps_code", "iata_code", "local_code", "coordinates",
        state.alias("state_code"),
    )


def build_dim_city(raw: DataFrame) -> DataFrame:
    """City demographics: upper-cased names, typed measures, state code dropped."""
    return raw.select(
        F.upper("city").alias("City"),
        F.upper("state").alias("State"),
        to_int_toward_zero("foreign_born").alias("Foreign-born"),
        F.col("race").alias("Race"),
        to_int_toward_zero("count").alias("Count"),
        F.col("median_age").try_cast("double").alias("Median_Age"),
        to_int_toward_zero("male_population").alias("Male_Population"),
        to_int_toward_zero("female_population").alias("Female_Population"),
        to_int_toward_zero("total_population").alias("Total_Population"),
        to_int_toward_zero("number_of_veterans").alias("Number_of_Veterans"),
        F.col("average_household_size").try_cast("double").alias("Average_Household_Size"),
    )


def build_null_profile(clean_with_sparse: DataFrame) -> DataFrame:
    """Percent null of each profiled column, in one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(PROFILE_COLUMNS)
    ]
    wide = clean_with_sparse.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            percent_half_up(F.col(f"_n{i}"), F.col("_rows")).alias("null_percent"),
        )
        for i, c in enumerate(PROFILE_COLUMNS)
    ])
    return wide.select(F.inline(rows))


def build_foreign_born_by_city(cities: DataFrame) -> DataFrame:
    return (
        cities.groupBy("City")
        .agg(F.sum("Foreign-born").cast("long").alias("total_foreign_born"))
        .orderBy(F.desc_nulls_last("total_foreign_born"), F.asc("City"))
    )


def build_arrivals_by_port(arrivals: DataFrame, ports: DataFrame) -> DataFrame:
    per_code = arrivals.groupBy("port_of_entry").agg(F.count(F.lit(1)).alias("n"))
    joined = per_code.join(ports, per_code["port_of_entry"] == ports["port_code"])
    return (
        joined.groupBy("port_name")
        .agg(F.sum("n").cast("long").alias("num_im_thru_port"))
        .orderBy(F.desc("num_im_thru_port"), F.asc("port_name"))
    )


def build_port_city_share(arrivals: DataFrame, ports: DataFrame, cities: DataFrame) -> DataFrame:
    by_city = build_foreign_born_by_city(cities)
    by_port = build_arrivals_by_port(arrivals, ports)
    total = arrivals.agg(F.count(F.lit(1))).scalar()
    joined = by_city.join(by_port, by_city["City"] == by_port["port_name"])
    return joined.select(
        "City", "total_foreign_born", "num_im_thru_port",
        percent_half_up("num_im_thru_port", total).alias("percent_im"),
    ).orderBy(F.desc_nulls_last("total_foreign_born"), F.asc("City"))


# ------------------------------------------------------------ query entries


def code_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_code_lists(tables.label_file_lines(spark, data_dir))


def arrivals_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_arrivals_clean(tables.arrivals(spark, data_dir))


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_country(code_list_entries(spark, data_dir))


def dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_state(code_list_entries(spark, data_dir))


def dim_port(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_port(code_list_entries(spark, data_dir), tables.port_label_fixes(spark, data_dir))


def dim_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_airport(tables.airport_codes(spark, data_dir))


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_city(tables.city_demographics(spark, data_dir))


def port_label_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_port_anomalies(code_list_entries(spark, data_dir))


def arrivals_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_null_profile(build_arrivals_clean(tables.arrivals(spark, data_dir), keep_sparse=True))


def model_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six model tables by name, as lazy DataFrames."""
    codes = code_list_entries(spark, data_dir)
    return {
        "arrivals": arrivals_clean(spark, data_dir),
        "country": build_dim_country(codes),
        "port": build_dim_port(codes, tables.port_label_fixes(spark, data_dir)),
        "state": build_dim_state(codes),
        "airport": dim_airport(spark, data_dir),
        "city": dim_city(spark, data_dir),
    }


def model_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from starloom.operators.quality import table_summary

    return table_summary(model_tables(spark, data_dir))


def foreign_born_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_foreign_born_by_city(dim_city(spark, data_dir))


def arrivals_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_arrivals_by_port(arrivals_clean(spark, data_dir), dim_port(spark, data_dir))


def port_city_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_port_city_share(
        arrivals_clean(spark, data_dir), dim_port(spark, data_dir), dim_city(spark, data_dir)
    )


def arrivals_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per (year, month, citizenship country), with the country name."""
    counts = arrivals_clean(spark, data_dir).groupBy("year", "month", "country_code1").agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    countries = dim_country(spark, data_dir)
    return counts.join(
        countries, counts["country_code1"] == countries["country_code"], "left"
    ).select("year", "month", "country_code1", "country", "arrivals")


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = arrivals_clean(spark, data_dir)
    return clean.select("visa_type", F.datediff("departure_date", "arrival_date").alias("stay"))


def stay_length_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visa type: arrivals, recorded departures, negative stays, mean and longest stay."""
    ok = F.when(F.col("stay") >= 0, F.col("stay"))
    return _stays(spark, data_dir).groupBy("visa_type").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count("stay").alias("with_departure"),
        F.count_if(F.col("stay") < 0).alias("negative_stays"),
        F.avg(ok).alias("mean_stay_days"),
        F.max(ok).alias("max_stay_days"),
    )


def stay_length_quantiles_approx(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile stay per visa type.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partial-aggregated like a count; with ``accuracy`` 10000 the rank error
    is at most n / 10000.
    """
    stays = _stays(spark, data_dir).where(F.col("stay") >= 0)
    q = F.percentile_approx("stay", [0.5, 0.9], accuracy)
    return stays.groupBy("visa_type").agg(F.count(F.lit(1)).alias("stays"), q.alias("_q")).select(
        "visa_type", "stays",
        F.col("_q")[0].cast("int").alias("median_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def arrivals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per intended state, with its name and number of US airports."""
    counts = arrivals_clean(spark, data_dir).groupBy(
        F.col("state_or_terr").alias("state_code")
    ).agg(F.count(F.lit(1)).alias("arrivals"))
    states = dim_state(spark, data_dir).select(
        F.col("state_code").alias("_s"), "state_name"
    )
    airports = dim_airport(spark, data_dir).groupBy(F.col("state_code").alias("_a")).agg(
        F.count(F.lit(1)).alias("_airports")
    )
    return (
        counts.join(states, counts["state_code"] == states["_s"], "left")
        .join(airports, counts["state_code"] == airports["_a"], "left")
        .select(
            "state_code", "state_name", "arrivals",
            F.coalesce("_airports", F.lit(0)).cast("long").alias("us_airports"),
        )
    )

"""Arrival reports that join the whole immigration model, and its monthly refresh.

Arrivals are counted per code before small lookups are joined. Where a code list
holds a code twice, its first entry counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import percent_half_up, to_int_toward_zero
from starloom.plans import immigration
from starloom.session import new_run_dir
from starloom.sources import tables


def first_entries(codes: DataFrame) -> DataFrame:
    """Code-list entries with only the first entry of each code of a list."""
    first = F.min(F.struct("file_name", "line_no", "label")).alias("e")
    return codes.groupBy("format", "code").agg(first).select("e.file_name", "e.line_no", "format", "code", "e.label")


def numeric_codes(codes: DataFrame, name: str, code_col: str, label_col: str) -> DataFrame:
    """One list as (integer code, label), the first entry of each integer."""
    entries = codes.where(F.col("format") == name).withColumn("_code", to_int_toward_zero("code"))
    first = F.min(F.struct("file_name", "line_no", "label")).alias("e")
    return entries.groupBy(F.col("_code").alias(code_col)).agg(first).select(code_col, F.col("e.label").alias(label_col))


def arrivals_by_airline_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per month and airline, with the share that has a recorded departure."""
    clean = immigration.arrivals_clean(spark, data_dir)
    return clean.groupBy("year", "month", "incoming_airline").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count("departure_date").alias("with_departure")
    ).withColumn("percent_departed", percent_half_up("with_departure", "arrivals"))


def build_overstays_by_country(arrivals: DataFrame, codes: DataFrame) -> DataFrame:
    """Late and unrecorded departures among arrivals with an admitted-until date."""
    dated = F.col("date_added").isNotNull()
    over = F.datediff("departure_date", "date_added")
    late = F.when(over > 0, over)
    counts = arrivals.groupBy("country_code1").agg(
        F.count("date_added").alias("dated_arrivals"),
        F.count(late).alias("late_departures"),
        F.count_if(dated & F.col("departure_date").isNull()).alias("no_departure"),
        F.max(late).alias("longest_overstay_days"),
    )
    countries = numeric_codes(codes, "i94cntyl", "country_code1", "country")
    return counts.join(countries, "country_code1", "left").select(
        "country_code1", "country", "dated_arrivals", "late_departures", "no_departure", "longest_overstay_days"
    )


def overstays_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_overstays_by_country(
        immigration.arrivals_clean(spark, data_dir), immigration.code_list_entries(spark, data_dir)
    )


def build_port_state_collisions(
    arrivals: DataFrame, codes: DataFrame, fixes: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Port names that lie in several states, with the ports and arrivals of each state.

    A revised label replaces both the listed and the corrected one.
    """
    labels = revisions.select("port_code", "label").unionByName(
        fixes.select("port_code", "label").join(revisions, "port_code", "left_anti")
    )
    ports = immigration.build_dim_port(codes, labels).select("port_code", "port_name", "state_code").distinct()
    counts = arrivals.groupBy(F.col("port_of_entry").alias("port_code")).agg(F.count(F.lit(1)).alias("n"))
    per_state = ports.join(counts, "port_code", "left").groupBy("port_name", "state_code").agg(
        F.count(F.lit(1)).alias("ports"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("arrivals")
    )
    states = F.count(F.lit(1)).over(Window.partitionBy("port_name"))
    return per_state.withColumn("_states", states).where(F.col("_states") > 1).drop("_states")


def port_state_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_port_state_collisions(
        immigration.arrivals_clean(spark, data_dir), immigration.code_list_entries(spark, data_dir),
        tables.port_label_fixes(spark, data_dir), tables.read_table(spark, data_dir, "port_label_revisions"),
    )


def build_arrivals_enriched(
    arrivals: DataFrame, codes: DataFrame, fixes: DataFrame, airports: DataFrame, cities: DataFrame
) -> DataFrame:
    """Every arrival with its codes spelled out and facts about its port.

    City and airport facts are joined to the ports first, so the arrivals meet
    five lookups of at most one row per code and keep their number.
    """
    codes = first_entries(codes)
    born = immigration.build_foreign_born_by_city(cities).select(
        F.col("City").alias("port_name"), F.col("total_foreign_born").alias("port_city_foreign_born")
    )
    fields = airports.groupBy("state_code").agg(F.count(F.lit(1)).alias("_airports"))
    ports = (
        immigration.build_dim_port(codes, fixes)
        .join(born, "port_name", "left")
        .join(fields, "state_code", "left")
        .select(
            F.col("port_code").alias("port_of_entry"), "port_name", F.col("state_code").alias("port_state"),
            "port_city_foreign_born", F.coalesce("_airports", F.lit(0)).cast("long").alias("port_state_airports"),
        )
    )
    states = immigration.build_dim_state(codes).select(
        F.col("state_code").alias("state_or_terr"), F.col("state_name").alias("destination")
    )
    return (
        arrivals.join(numeric_codes(codes, "i94cntyl", "country_code1", "citizenship"), "country_code1", "left")
        .join(numeric_codes(codes, "i94cntyl", "country_code2", "residence"), "country_code2", "left")
        .join(numeric_codes(codes, "i94model", "mode_of_arrival", "mode"), "mode_of_arrival", "left")
        .join(states, "state_or_terr", "left")
        .join(ports, "port_of_entry", "left")
        .select(
            "cicid", "arrival_date", "visa_type", "citizenship", "residence", "mode", "destination",
            "port_name", "port_state", "port_city_foreign_born", "port_state_airports",
        )
    )


def arrivals_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_arrivals_enriched(
        immigration.arrivals_clean(spark, data_dir), immigration.code_list_entries(spark, data_dir),
        tables.port_label_fixes(spark, data_dir), immigration.dim_airport(spark, data_dir),
        immigration.dim_city(spark, data_dir),
    )


# ------------------------------------------------------- the fact, month by month


def month_folder(dest: str, year: int | None, month: int | None) -> str:
    """The folder of one month in a fact partitioned by year and month."""
    none = "__HIVE_DEFAULT_PARTITION__"
    return f"{dest}/year={none if year is None else year}/month={none if month is None else month}"


def refresh_month(spark: SparkSession, raw: DataFrame, dest: str, year: int | None, month: int | None) -> None:
    """Put one month of raw arrivals in place of what the fact at ``dest`` held for it.

    A run that is interrupted leaves its own month incomplete until it is run
    again; other months are never touched.
    """
    if year is not None and month is not None:
        # Whole numbers are cut from the raw ones; this wider range is for the scan to skip by.
        raw = raw.where(F.col("i94yr").between(year - 1, year + 1) & F.col("i94mon").between(month - 1, month + 1))
    clean = immigration.build_arrivals_clean(raw)
    rows = clean.where(F.col("year").eqNullSafe(F.lit(year)) & F.col("month").eqNullSafe(F.lit(month)))
    rows.drop("year", "month").write.mode("overwrite").parquet(month_folder(dest, year, month))


def run_arrivals_monthly(spark: SparkSession, raw: DataFrame, dest: str) -> DataFrame:
    """Refresh every month that occurs, oldest first, then the oldest again; returns the stored fact."""
    clean = immigration.build_arrivals_clean(raw)
    months = [tuple(r) for r in clean.select("year", "month").distinct().orderBy("year", "month").collect()]
    for year, month in months + months[:1]:
        refresh_month(spark, raw, dest, year, month)
    if not months:
        return clean
    return spark.read.schema(clean.schema).parquet(dest).select(*clean.columns)


def arrivals_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the stored fact holds for each month after all its monthly refreshes."""
    fact = run_arrivals_monthly(spark, tables.arrivals(spark, data_dir), new_run_dir(spark, "arrivals_monthly"))
    return fact.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count("departure_date").alias("with_departure"),
        F.min("arrival_date").alias("first_arrival"), F.max("arrival_date").alias("last_arrival"),
    )

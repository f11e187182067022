"""End-to-end load jobs.

``run_upsert``
    Merge song records, then log rows, into five keyed tables at a
    destination, continuing tables already stored there.
``run_warehouse``
    Reset a namespace, stage songs and events into typed staging tables,
    then fill the star tables by set-based inserts, fact before time.
``run_lake``
    Write the five star tables as (partitioned) Parquet datasets.
``run_hourly``
    One scheduled run for a date: restage that day's log files, append
    facts, reload dimensions, run the data-quality checks.
``run_history``
    Event CSV rows to a quoted extract file and three keyed lookup tables.
``run_immigration``
    Build, summarize and write the six immigration model tables.

Each returns a small report DataFrame. Stored tables are Parquet folders;
one writer per destination is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keyed import upsert_columns
from starloom.operators.loads import load
from starloom.operators.quality import CheckFailed, table_summary
from starloom.plans import checks, history, immigration, star
from starloom.session import configure, new_run_dir
from starloom.sources import tables
from starloom.sources.catalog import reset_namespace
from starloom.sources.folders import write_many_folders
from starloom.sources.readers import read_conformed
from starloom.sources.schemas import EVENT_SCHEMA, SONG_SCHEMA, UPSERT_SPECS, WAREHOUSE_SPECS
from starloom.sources.sinks import (
    counting,
    stored_table,
    write_clustered,
    write_csv_quoted,
    write_parquet,
    write_partitioned,
)


#: Parts of the stored users; a run writes only those that hold users of its log.
USER_BUCKETS = 32


def user_bucket(user_id: str = "user_id") -> Column:
    return F.pmod(F.xxhash64(F.col(user_id).cast("long")), F.lit(USER_BUCKETS)).cast("int")


def stored_user_buckets(spark: SparkSession, dest: str) -> dict[int, tuple[int, str]]:
    """The newest complete (version, folder) of each bucket of the stored users."""
    root = spark._jvm.org.apache.hadoop.fs.Path(f"{dest}/users")
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    listed = lambda pattern: [f.getPath() for f in files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(root, pattern)) or []]
    number = lambda path: int(path.getName().partition("=")[2])
    complete = {number(p.getParent()) for p in listed("version=*/_SUCCESS")}
    found: dict[int, tuple[int, str]] = {}
    for p in listed("version=*/bucket=*"):
        if (version := number(p.getParent())) in complete:
            found[number(p)] = max(found.get(number(p), (0, "")), (version, p.toString()))
    return found


def stored_users(spark: SparkSession, dest: str, buckets: set[int] | None = None) -> DataFrame:
    """The stored users, or those of some buckets; empty without any."""
    schema = UPSERT_SPECS["users"].schema
    folders = [folder for bucket, (_, folder) in stored_user_buckets(spark, dest).items() if buckets is None or bucket in buckets]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_users(spark: SparkSession, log_raw: DataFrame, dest: str) -> DataFrame:
    """Merge a log's users into the stored ones, writing only the buckets that change.

    They are written as a new version of those buckets, and earlier versions stay, so
    an interrupted run loses none.
    """
    fresh = write_parquet(star.build_users_upsert(log_raw).withColumn("bucket", user_bucket()), new_run_dir(spark, "new-users"))
    touched = {r["bucket"] for r in fresh.select("bucket").distinct().collect()}
    version = max((v for v, _ in stored_user_buckets(spark, dest).values()), default=0) + 1
    merged = upsert_columns(stored_users(spark, dest, touched), fresh.drop("bucket").withColumn("_order", F.lit(0)), ["user_id"], ["_order"], ["level"])
    merged.withColumn("bucket", user_bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{dest}/users/version={version}")
    return stored_users(spark, dest)


# ---------------------------------------------------------------- upsert


def run_upsert(spark: SparkSession, songs_raw: DataFrame, log_raw: DataFrame, dest: str) -> DataFrame:
    """Merge songs then log rows into the five keyed tables stored under ``dest``.

    Stored rows count as earlier than every new row: songs, artists and time
    keep stored keys (new keys are appended), users take the newest level, and
    fact ids continue after the stored maximum
    (new facts are appended).
    """
    configure(spark)
    songs_raw = read_conformed(songs_raw, SONG_SCHEMA)
    log_raw = read_conformed(log_raw, EVENT_SCHEMA)
    paths = {name: f"{dest}/{name}" for name in UPSERT_SPECS}
    stored = {}
    for name, spec in UPSERT_SPECS.items():
        if name == "users":
            continue
        df = stored_table(spark, paths[name])
        if df is None:
            spark.createDataFrame([], spec.schema).write.mode("overwrite").parquet(paths[name])
            df = spark.read.parquet(paths[name])
        stored[name] = df.select(*spec.schema.names)

    def append_new_keys(name: str, new: DataFrame, key: str) -> None:
        fresh = new.join(stored[name].select(key), key, "left_anti")
        fresh.select(*UPSERT_SPECS[name].schema.names).write.mode("append").parquet(paths[name])

    append_new_keys("songs", star.build_songs_upsert(songs_raw), "song_id")
    append_new_keys("artists", star.build_artists_upsert(songs_raw), "artist_id")
    songs = spark.read.parquet(paths["songs"])
    artists = spark.read.parquet(paths["artists"])

    users = merge_users(spark, log_raw, dest)
    append_new_keys("time", star.build_time_upsert(log_raw), "start_time")

    last_id = stored["songplays"].agg(F.max("songplay_id").alias("m")).first()["m"] or 0
    facts = star.build_songplays_upsert(log_raw, songs, artists, start=last_id + 1)
    facts.write.mode("append").parquet(paths["songplays"])
    loaded = {n: users if n == "users" else spark.read.parquet(paths[n]) for n in ["songs", "artists", "users", "time", "songplays"]}
    return table_summary(loaded).select("table_name", "row_count")


def upsert_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dest = new_run_dir(spark, "upsert_star")
    return run_upsert(spark, tables.song_records(spark, data_dir), tables.listen_log(spark, data_dir), dest)


# ------------------------------------------------------------- warehouse

WAREHOUSE_ORDER = [
    "staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time",
]


def run_warehouse(
    spark: SparkSession, songs_raw: DataFrame, log_raw: DataFrame, location: str, namespace: str
) -> DataFrame:
    """Reset the namespace, stage, then insert the star tables, fact before time."""
    configure(spark)
    reset_namespace(spark, namespace, location, [WAREHOUSE_SPECS[n] for n in WAREHOUSE_ORDER])
    t = {n: f"`{namespace}`.`{n}`" for n in WAREHOUSE_ORDER}
    load(star.build_staging_songs(read_conformed(songs_raw, SONG_SCHEMA)), t["staging_songs"], append=False)
    load(star.build_staging_events(read_conformed(log_raw, EVENT_SCHEMA)), t["staging_events"], append=False)
    events, songs = spark.table(t["staging_events"]), spark.table(t["staging_songs"])
    load(star.build_songplays_warehouse(events, songs), t["songplays"])
    load(star.build_users_warehouse(events), t["users"])
    load(star.build_songs_distinct(songs), t["songs"])
    load(star.build_artists_distinct(songs), t["artists"])
    load(star.build_time_warehouse(spark.table(t["songplays"])), t["time"])
    summary = table_summary({n: spark.table(t[n]) for n in WAREHOUSE_ORDER})
    return summary.select("table_name", "row_count")


def warehouse_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    location = new_run_dir(spark, "warehouse_star")
    namespace = f"starloom_warehouse_{uuid.uuid4().hex[:8]}"
    return run_warehouse(
        spark, tables.song_records(spark, data_dir), tables.listen_log(spark, data_dir),
        location, namespace,
    )


# ------------------------------------------------------------------ lake

LAKE_PARTITIONS = {
    "songs": ["year", "artist_id"],
    "artists": [],
    "users": [],
    "time": ["year", "month"],
    "songplays": ["year", "month"],
}


def run_lake(
    spark: SparkSession, songs_raw: DataFrame, log_raw: DataFrame, dest: str,
    partitions: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Write the five lake tables, replacing earlier output, and report the rows written.

    Songs are partitioned by (year, artist_id) by default, which makes one
    folder per artist and year; pass ``partitions`` to choose coarser keys.
    """
    configure(spark)
    parts = {**LAKE_PARTITIONS, **(partitions or {})}
    songs_raw = read_conformed(songs_raw, SONG_SCHEMA)
    log_raw = read_conformed(log_raw, EVENT_SCHEMA)
    built = {
        "songs": star.build_songs_lake(songs_raw),
        "artists": star.build_artists_lake(songs_raw),
        "users": star.build_users_lake(log_raw),
        "time": star.build_time_lake(log_raw),
        "songplays": star.build_songplays_lake(log_raw, songs_raw),
    }
    rows = []
    for name, df in built.items():
        path, seen = f"{dest}/{name}", Observation(name)
        if "artist_id" in parts[name]:
            write_many_folders(counting(df, seen), path, parts[name])
        elif parts[name]:
            write_partitioned(df, path, parts[name], seen)
        else:
            write_parquet(df, path, seen)
        rows.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def lake_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_lake(
        spark, tables.song_records(spark, data_dir), tables.listen_log(spark, data_dir),
        new_run_dir(spark, "lake_star"),
    )


# ---------------------------------------------------------------- hourly


def run_hourly(
    spark: SparkSession, songs_raw: DataFrame, log_raw: DataFrame, dest: str, run_date,
    fail_on_check: bool = True,
) -> DataFrame:
    """One scheduled run for ``run_date``; returns the written check report.

    Raises ``CheckFailed`` after writing the report when a check fails (the
    loaded tables stay). Runs for several dates accumulate facts; rerunning
    a date appends its facts again.
    """
    configure(spark)
    p = {n: f"{dest}/{n}" for n in
         ["staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time",
          "fact_counts", "check_report"]}
    events = write_parquet(star.build_staging_events_slice(log_raw, run_date), p["staging_events"])
    songs = write_parquet(star.build_staging_songs(songs_raw), p["staging_songs"])
    star.build_songplays_hourly(events, songs).write.mode("append").parquet(p["songplays"])
    write_parquet(star.build_users_hourly(events), p["users"])
    write_parquet(star.build_songs_distinct(songs), p["songs"])
    write_parquet(star.build_artists_distinct(songs), p["artists"])
    facts = spark.read.parquet(p["songplays"])
    write_parquet(star.build_time_hourly(facts), p["time"])
    counts = write_parquet(checks.fact_counts(facts), p["fact_counts"])
    try:
        return checks.check_and_report(spark, checks.shipped_checks(counts), p["check_report"])
    except CheckFailed:
        if fail_on_check:
            raise
        return spark.read.parquet(p["check_report"])


def hourly_star_job(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """The check report of one hourly run (default date: the first log day).

    The run raises when a check fails; the report written before the raise
    is returned.
    """
    from starloom.plans.music import first_log_date

    run_date = run_date or first_log_date(spark, data_dir)
    try:
        return run_hourly(
            spark, tables.song_records(spark, data_dir), tables.listen_log(spark, data_dir),
            new_run_dir(spark, "hourly_star"), run_date,
        )
    except CheckFailed as failed:
        return failed.report


# --------------------------------------------------------------- history


def run_history(spark: SparkSession, events_raw: DataFrame, dest: str) -> DataFrame:
    """Quoted extract file plus three keyed lookup tables; strict conversions."""
    configure(spark)
    extract = history.build_extract(events_raw, keep_arrival=True)
    stored = {"extract": write_csv_quoted(extract.drop("src_file", "src_line"), f"{dest}/extract", single_file=True)}
    builders = {
        "user_library": history.build_user_library,
        "session_library": history.build_session_library,
        "user_history": history.build_user_history,
    }
    for name, build in builders.items():
        pk, ck = history.LAYOUT[name]
        stored[name] = write_clustered(build(extract), f"{dest}/{name}", pk, ck)
    return table_summary(stored).select("table_name", "row_count")


def history_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_history(spark, tables.event_csv(spark, data_dir), new_run_dir(spark, "history"))


# ----------------------------------------------------------- immigration


def run_immigration(spark: SparkSession, data_dir: str, dest: str) -> DataFrame:
    """Build the six model tables, count each while writing it, report the counts."""
    configure(spark)
    rows = []
    for name, df in immigration.model_tables(spark, data_dir).items():
        seen = Observation(name)
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            f"{dest}/{name}"
        )
        n = int(seen.get["rows"])
        rows.append((name, n, n == 0, len(df.columns)))
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, is_empty boolean, column_count int"
    )


def immigration_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_immigration(spark, data_dir, new_run_dir(spark, "immigration"))

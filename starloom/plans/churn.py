"""Users who cancel: features that foresee it, and the erasure of what they did.

The stored tables of the erasure are split by user (times by month), so that only the
parts that hold something to erase are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import from_epoch_ms
from starloom.plans import music, star
from starloom.session import configure, new_run_dir
from starloom.sources.sinks import discard, write_parquet, write_partitioned
from starloom.sources.tables import listen_log, song_records

WEEK_MS = 7 * 24 * 3_600_000


def is_cancellation() -> Column:
    return F.col("page") == "Cancellation Confirmation"


# ---------------------------------------------------------------- features


def build_churn_features(log: DataFrame, events: DataFrame, scratch: str) -> DataFrame:
    """One row per user: what they did before their first cancellation, or before the last event of all.

    ``events`` are the log's rows without repeats. A user's rows are first summed up per day, session and
    artist, so counting distinct values meets few rows even for the busiest user. Cancellations
    are written under ``scratch`` first, which lets Spark split the join at such a user.
    """
    user = F.col("userId").try_cast("long").alias("user_id")
    timed = star.numeric_user() & F.col("ts").isNotNull()
    first = write_parquet(log.where(timed & is_cancellation()).groupBy(user).agg(F.min("ts").alias("cancelled_at")), f"{scratch}/cancellations")
    now = log.where(timed).agg(F.max("ts")).scalar()
    rows = events.where(timed).select(user, "page", "level", "artist", "sessionId", "ts", *star.ARRIVAL).join(first, "user_id", "left")
    rows = rows.withColumn("end", F.coalesce("cancelled_at", now)).withColumn("before", F.col("ts") < F.col("end"))

    before, play = F.col("before"), F.col("before") & star.is_play()
    parts = rows.groupBy(
        "user_id", "cancelled_at", "end",
        F.when(before, F.to_date(from_epoch_ms("ts"))).alias("day"), F.when(before, F.col("sessionId")).alias("session"), F.when(play, F.col("artist")).alias("artist"),
    ).agg(
        F.max(F.when(before, F.struct("ts", *star.ARRIVAL, "level"))).alias("latest"),
        F.count_if(play).alias("plays"),
        F.count_if(play & (F.col("ts") > F.col("end") - WEEK_MS)).alias("recent_plays"),
        F.count_if(before & (F.col("page") == "Thumbs Up")).alias("thumbs_up"),
        F.count_if(before & (F.col("page") == "Thumbs Down")).alias("thumbs_down"),
    )
    return parts.groupBy("user_id", "cancelled_at", "end").agg(
        F.max("latest").alias("latest"), F.count_distinct("day").alias("active_days"), F.count_distinct("session").alias("sessions"),
        F.sum("plays").alias("plays"), F.sum("recent_plays").alias("recent_plays"), F.count_distinct("artist").alias("artists"),
        F.sum("thumbs_up").alias("thumbs_up"), F.sum("thumbs_down").alias("thumbs_down"),
    ).select(
        "user_id", F.col("cancelled_at").isNotNull().alias("cancelled"), from_epoch_ms("end").alias("end_time"), F.col("latest.level").alias("level"),
        "active_days", "sessions", "plays", "recent_plays", "artists", "thumbs_up", "thumbs_down",
    )


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each user did before cancelling, or until now, to train models that foresee cancellations."""
    configure(spark)
    return build_churn_features(listen_log(spark, data_dir), music.events_deduplicated(spark, data_dir), new_run_dir(spark, "churn"))


# ---------------------------------------------------------------- erasure

#: Parts of the tables that are stored by user.
USER_PARTS = 16


def by_user(user_id: str) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(USER_PARTS)).cast("int")


def by_month(start_time: str) -> Column:
    return F.year(start_time) * 100 + F.month(start_time)


def store_listening(log: DataFrame, songs: DataFrame, dest: str) -> dict[str, DataFrame]:
    """Store events, users, times and plays under ``dest``, each split by a column ``part``.

    Stored plays keep the exact ``ts`` of their event.
    """
    tables = {
        "events": log.withColumn("part", by_user("userId")),
        "users": star.build_users_lake(log).withColumn("part", by_user("user_id")),
        "time": star.build_time_lake(log).withColumn("part", by_month("start_time")),
        "songplays": star.build_songplays_lake(log, songs, details=["ts"]).withColumn("part", by_user("user_id")),
    }
    return {name: write_partitioned(df, f"{dest}/{name}", ["part"]) for name, df in tables.items()}


def replace_parts(rows: DataFrame, path: str, parts: list[int], scratch: str) -> None:
    """Let ``rows`` take the place of all that some parts of a stored table hold.

    The rows are written to ``scratch`` first, as they may come from the same table. They are not dealt
    out by part: rows that come from a stored table lie together already.
    """
    staged = write_parquet(rows, scratch)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)
    kept = {r["part"] for r in staged.select("part").distinct().collect()}
    for part in set(parts) - kept:  # a part without rows is not among those just replaced
        staged.drop("part").limit(0).write.mode("overwrite").parquet(f"{path}/part={part}")


def erase_cancelled(tables: dict[str, DataFrame], dest: str) -> DataFrame:
    """Erase what users did up to their last cancellation from the tables stored under ``dest``.

    An event goes if its user has cancelled at or after its time, or if it has no time. Users,
    times and plays then hold what the remaining events give. Events are replaced last: after an
    interruption they still name what to erase, and a second run completes the first.
    Returns the rows of each table before and after.
    """
    spark = tables["events"].sparkSession
    scratch = new_run_dir(spark, "erasure")

    def stored(name: str) -> DataFrame:
        return spark.read.schema(tables[name].schema).parquet(f"{dest}/{name}")

    before = {name: stored(name).count() for name in tables}
    events = stored("events")
    cancelled = events.where(is_cancellation() & F.col("ts").isNotNull() & (F.col("userId") != ""))
    until = write_parquet(cancelled.groupBy(F.col("userId").alias("_user")).agg(F.max("ts").alias("_until")), f"{scratch}/until")
    parts = [r["part"] for r in until.select(by_user("_user").alias("part")).distinct().collect()]
    erased = F.col("_until").isNotNull() & (F.col("ts").isNull() | (F.col("ts") <= F.col("_until")))

    def marked(rows: DataFrame, user: str) -> DataFrame:
        return rows.join(until, F.col(user) == F.col("_user"), "left").withColumn("_erased", erased)

    def remaining(name: str, user: str) -> DataFrame:
        return marked(stored(name).where(F.col("part").isin(parts)), user).where("NOT _erased").select(*tables[name].columns)

    if parts:
        plays = marked(events.where(star.is_play() & F.col("ts").isNotNull()), "userId")
        seconds = plays.groupBy(from_epoch_ms("ts", truncate=True).alias("start_time")).agg(F.every("_erased").alias("_all"))
        lost = write_parquet(seconds.where("_all").select("start_time", by_month("start_time").alias("part")), f"{scratch}/lost")
        months = [r["part"] for r in lost.select("part").distinct().collect()]
        times = stored("time").where(F.col("part").isin(months)).join(lost.select("start_time"), "start_time", "left_anti")
        users = star.build_users_lake(remaining("events", "userId")).withColumn("part", by_user("user_id"))
        replace_parts(times.select(*tables["time"].columns).hint("rebalance", "part"), f"{dest}/time", months, f"{scratch}/time")
        replace_parts(users.hint("rebalance", "part"), f"{dest}/users", parts, f"{scratch}/users")
        replace_parts(remaining("songplays", "user_id"), f"{dest}/songplays", parts, f"{scratch}/songplays")
        replace_parts(remaining("events", "userId"), f"{dest}/events", parts, f"{scratch}/events")
    discard(spark, scratch)
    report = [(name, before[name], stored(name).count()) for name in tables]
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_after long")


def cancelled_users_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the listening tables and erase from all of them what users did up to their last cancellation."""
    configure(spark)
    dest = new_run_dir(spark, "listening")
    return erase_cancelled(store_listening(listen_log(spark, data_dir), song_records(spark, data_dir), dest), dest)

"""Listening-history lookup tables from the daily event CSV files.

Each table answers one fixed question by key, so each is keyed and stored
for that question: rows stay together by partition key and sorted by
clustering key. Within a table a later row with the same primary key
replaces an earlier one ("last write wins"), in arrival order: ascending
(source file, line number).

The extract keeps events that name an artist and eleven columns picked by
file position, as text; the lookup tables convert their keys strictly, so
numeric text that does not convert fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import digits_to_int
from starloom.operators.keyed import pick_by_order
from starloom.sources.sinks import write_clustered, write_csv_quoted
from starloom.sources.tables import EVENT_CSV_FIELDS, event_csv
from starloom.session import new_run_dir

ARRIVAL = ["src_file", "src_line"]

# File positions kept in the extract: artist, firstName, gender,
# itemInSession, lastName, length, level, location, sessionId, song, userId.
EXTRACT_POSITIONS = [0, 2, 3, 4, 5, 6, 7, 8, 12, 13, 16]
EXTRACT_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "sessionId", "song", "userId",
]


def build_extract(events: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Rows naming an artist, with the eleven kept columns picked by position."""
    fields = [c for c in events.columns if c not in ARRIVAL]
    picked = [F.col(fields[i]).cast("string").alias(EXTRACT_COLUMNS[n])
              for n, i in enumerate(EXTRACT_POSITIONS)]
    arrival = [F.col(c) for c in ARRIVAL] if keep_arrival else []
    return events.where(F.col(fields[0]) != "").select(*arrival, *picked)


def strict(c: str, type_name: str):
    """Text to a number; empty text is null, other text that is not a number
    fails the query (ANSI cast)."""
    return F.when(F.col(c) != "", F.col(c).cast(type_name))


def strict_int(c: str):
    return strict(c, "int")


def build_user_library(extract: DataFrame) -> DataFrame:
    """(sessionId, itemInSession) to artist, song and length; last write wins."""
    keyed = extract.select(
        *ARRIVAL,
        strict_int("sessionId").alias("sessionId"),
        strict_int("itemInSession").alias("itemInSession"),
        "artist", "song",
        strict("length", "double").alias("length"),
    )
    return pick_by_order(
        keyed, ["sessionId", "itemInSession"], ARRIVAL, ["artist", "song", "length"], last=True
    )


def build_session_library(extract: DataFrame) -> DataFrame:
    """(userId, sessionId, itemInSession) to artist, song and names; last wins."""
    keyed = extract.select(
        *ARRIVAL,
        strict_int("userId").alias("userId"),
        strict_int("sessionId").alias("sessionId"),
        strict_int("itemInSession").alias("itemInSession"),
        "artist", "song", "firstName", "lastName",
    )
    return pick_by_order(
        keyed, ["userId", "sessionId", "itemInSession"], ARRIVAL,
        ["artist", "song", "firstName", "lastName"], last=True,
    )


def build_user_history(extract: DataFrame) -> DataFrame:
    """(song, userId) to the listener's names; repeat listens collapse."""
    keyed = extract.select(
        *ARRIVAL, "song", strict_int("userId").alias("userId"), "firstName", "lastName"
    )
    return pick_by_order(keyed, ["song", "userId"], ARRIVAL, ["firstName", "lastName"], last=True)


# Storage layout of each lookup table: partition key, clustering key.
LAYOUT = {
    "user_library": (["sessionId"], ["itemInSession"]),
    "session_library": (["userId", "sessionId"], ["itemInSession"]),
    "user_history": (["song"], ["userId"]),
}


def store_lookup(spark: SparkSession, df: DataFrame, name: str, dest: str | None = None) -> DataFrame:
    """Write a lookup table by its layout and return the stored table."""
    dest = dest or new_run_dir(spark, name)
    pk, ck = LAYOUT[name]
    return write_clustered(df, dest, pk, ck)


def _extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_extract(event_csv(spark, data_dir), keep_arrival=True)


def history_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract as stored: one CSV file with a header and every field quoted."""
    extract = build_extract(event_csv(spark, data_dir))
    return write_csv_quoted(extract, new_run_dir(spark, "history_extract"), single_file=True)


def user_library(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_lookup(spark, build_user_library(_extract(spark, data_dir)), "user_library")


def session_library(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_lookup(spark, build_session_library(_extract(spark, data_dir)), "session_library")


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_lookup(spark, build_user_history(_extract(spark, data_dir)), "user_history")


# ------------------------------------------------------------- fixed lookups


def most_rewritten_position(extract: DataFrame) -> tuple[int | None, int | None]:
    """Default lookup key: the (session, item) written most often, then smallest."""
    row = (
        extract.groupBy(strict_int("sessionId").alias("s"), strict_int("itemInSession").alias("i"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "s", "i")
        .first()
    )
    return (row["s"], row["i"]) if row else (None, None)


def build_session_item(library: DataFrame, session: int, item: int) -> DataFrame:
    return library.where(
        (F.col("sessionId") == session) & (F.col("itemInSession") == item)
    ).select("artist", "song", "length")


def build_session_playlist(library: DataFrame, user: int, session: int) -> DataFrame:
    return library.where(
        (F.col("userId") == user) & (F.col("sessionId") == session)
    ).select("itemInSession", "artist", "song", "firstName", "lastName").orderBy("itemInSession")


def build_song_listeners(history: DataFrame, title: str) -> DataFrame:
    return history.where(F.col("song") == F.lit(title)).select(
        "userId", "firstName", "lastName"
    ).orderBy("userId")


def lookup_table(spark: SparkSession, data_dir: str, name: str, stored: str | None) -> DataFrame:
    """The lookup table stored in the folder ``stored``; without one, it is built and stored first."""
    if stored:
        return spark.read.parquet(f"{stored}/{name}")
    return {"user_library": user_library, "session_library": session_library, "user_history": user_history}[name](spark, data_dir)


def session_item(spark: SparkSession, data_dir: str, session: int | None = None,
                 item: int | None = None, stored: str | None = None) -> DataFrame:
    """Artist, song and length at one session position (default: the most rewritten)."""
    if session is None or item is None:
        session, item = most_rewritten_position(_extract(spark, data_dir))
    return build_session_item(lookup_table(spark, data_dir, "user_library", stored), session, item)


def session_playlist(spark: SparkSession, data_dir: str, user: int | None = None,
                     session: int | None = None, stored: str | None = None) -> DataFrame:
    """One user's session in item order (default: the largest session of any user)."""
    if user is None or session is None:
        row = (
            _extract(spark, data_dir).groupBy(strict_int("userId").alias("u"), strict_int("sessionId").alias("s"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "u", "s")
            .first()
        )
        user, session = (row["u"], row["s"]) if row else (None, None)
    return build_session_playlist(lookup_table(spark, data_dir, "session_library", stored), user, session)


def song_listeners(spark: SparkSession, data_dir: str, title: str | None = None, stored: str | None = None) -> DataFrame:
    """Listeners of one song title (default: the title with the most listeners)."""
    history = lookup_table(spark, data_dir, "user_history", stored)
    if title is None:
        row = history.groupBy("song").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "song").first()
        title = row["song"] if row else None
    return build_song_listeners(history, title)


# ---------------------------------------------------------------- type check

# Numeric columns of the event CSV files and the type each must convert to.
CSV_NUMERIC_TYPES = [
    ("itemInSession", "int"),
    ("length", "double"),
    ("registration", "double"),
    ("sessionId", "int"),
    ("status", "int"),
    ("ts", "bigint"),
    ("userId", "int"),
]

_DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _converts(c: str, target: str):
    col = F.col(c)
    if target == "double":
        return col.rlike(_DOUBLE_TEXT) & col.try_cast("double").isNotNull()
    if target == "int":
        return digits_to_int(c).isNotNull()
    return col.rlike(r"^[+-]?[0-9]+\z") & col.try_cast("bigint").isNotNull()


def build_type_check(events: DataFrame) -> DataFrame:
    """Per numeric column: non-empty values and values that would not convert.

    One aggregation pass over the rows, then the wide row is unpivoted.
    """
    aggs = []
    for c, t in CSV_NUMERIC_TYPES:
        non_empty = F.col(c).isNotNull() & (F.col(c) != "")
        aggs.append(F.count_if(non_empty).alias(f"{c}__n"))
        aggs.append(F.count_if(non_empty & ~_converts(c, t)).alias(f"{c}__bad"))
    wide = events.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.lit(t).alias("target_type"),
            F.col(f"{c}__n").alias("non_empty"), F.col(f"{c}__bad").alias("bad_values"),
        )
        for c, t in CSV_NUMERIC_TYPES
    ])
    return wide.select(F.inline(rows))


def event_csv_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_type_check(event_csv(spark, data_dir).select(*EVENT_CSV_FIELDS))

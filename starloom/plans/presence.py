"""How many plays or visitors are there at once, found from starts and ends alone.

Each interval adds one where it starts and takes one away where it ends. Sums of these
changes give the number present at any moment, so intervals are never compared with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import from_epoch_ms
from starloom.plans import immigration, music, travel
from starloom.plans.star import is_play

HOUR_MS = 3_600_000


def build_peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """For every UTC date with a song playing, the most songs at one moment, when that was first, and the songs played.

    Songs last their length in whole seconds (halves up) and have ended at their last
    moment. A song without a length, or with one too large for a time, never plays.

    Changes are summed up per hour and then within each hour, so a task holds at most one
    row for each millisecond of an hour. Only totals per hour and day are put in one order.
    """
    seconds = F.round(F.col("length").cast("double")).try_cast("long")
    plays = events.where(is_play()).select("ts", F.try_add("ts", F.try_multiply(seconds, F.lit(1000))).alias("end")).where("end > ts")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    ends = F.array(
        F.struct(F.col("ts").alias("at"), one.alias("starts"), none.alias("ends")),
        F.struct(F.col("end").alias("at"), none.alias("starts"), one.alias("ends")),
    )
    sums = [F.sum("starts").alias("starts"), F.sum("ends").alias("ends")]
    changes = plays.select(F.inline(ends)).groupBy("at").agg(*sums).withColumn("hour", F.floor(F.col("at") / HOUR_MS))
    net = F.col("starts") - F.col("ends")

    def present_before(order: str):
        return F.coalesce(F.sum(net).over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), none)

    hours = changes.groupBy("hour").agg(*sums).select("hour", present_before("hour").alias("before"))
    within = Window.partitionBy("hour").orderBy("at")
    moments = changes.join(hours, "hour").select(
        F.to_date(from_epoch_ms("at")).alias("play_date"), (F.col("before") + F.sum(net).over(within)).alias("level"), "at", none.alias("plays")
    )

    # A song belongs to the date of its last moment, which is just before its end.
    by_date = F.array(
        F.struct(F.to_date(from_epoch_ms("at")).alias("day"), F.col("starts"), none.alias("ends")),
        F.struct(F.to_date(from_epoch_ms(F.col("at") - 1)).alias("day"), none.alias("starts"), F.col("ends")),
    )
    days = changes.select(F.inline(by_date)).groupBy("day").agg(*sums).withColumn("before", present_before("day"))
    gap = F.coalesce(F.date_diff(F.lead("day").over(Window.orderBy("day")), "day"), F.lit(1))
    days = days.withColumn("gap", gap).withColumn("later", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
    first = F.col("later") == 0
    midnights = days.select(
        F.date_add("day", F.col("later")).alias("play_date"),
        F.when(first, F.col("before")).otherwise(F.col("before") + net).alias("level"),
        F.when(first, F.col("starts")).otherwise(none).alias("starts"),
    ).select("play_date", "level", F.unix_millis(F.col("play_date").cast("timestamp")).alias("at"), (F.col("level") + F.col("starts")).alias("plays"))

    peak = F.max(F.struct("level", (-F.col("at")).alias("sooner"))).alias("peak")
    found = moments.unionByName(midnights).groupBy("play_date").agg(peak, F.max("plays").alias("plays")).where("plays > 0")
    return found.select("play_date", F.col("peak.level").alias("peak_plays"), from_epoch_ms(-F.col("peak.sooner")).alias("peak_time"), "plays")


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most songs playing at once on each day, to plan streaming capacity."""
    return build_peak_concurrent_plays(music.events_deduplicated(spark, data_dir))


def build_visitors_present_daily(arrivals: DataFrame, codes: DataFrame) -> DataFrame:
    """Visitors present per date and state of stay, from the first to the last date of arrival.

    Both the day of arrival and that of departure count. Without a departure a visitor
    stays; one who left before arriving was never there.
    """
    state, one, none = F.col("state_or_terr").alias("state_code"), F.lit(1).cast("long"), F.lit(0).cast("long")
    stays = arrivals.where("arrival_date IS NOT NULL AND (departure_date IS NULL OR departure_date >= arrival_date)")
    ends = F.array(
        F.struct(F.col("arrival_date").alias("day"), one.alias("net"), F.when(F.col("departure_date").isNull(), one).otherwise(none).alias("staying")),
        F.struct(F.date_add("departure_date", 1).alias("day"), (-one).alias("net"), none.alias("staying")),
    )
    last = arrivals.agg(F.max("arrival_date")).scalar()
    changes = stays.select(state, F.inline(ends)).groupBy("state_code", "day").agg(F.sum("net").alias("net"), F.sum("staying").alias("staying"))
    in_state = Window.partitionBy("state_code").orderBy("day")
    levels = changes.where(F.col("day") <= last).select(
        "state_code", "day", F.sum("net").over(in_state).alias("visitors"), F.sum("staying").over(in_state).alias("no_departure"),
        F.coalesce(F.date_sub(F.lead("day").over(in_state), 1), last).alias("until"),
    )
    present = levels.where("visitors > 0").select(F.explode(F.sequence("day", "until")).alias("present_date"), "state_code", "visitors", "no_departure")
    states = immigration.build_dim_state(travel.first_entries(codes))
    return present.join(states, "state_code", "left").select("present_date", "state_code", "state_name", "visitors", "no_departure")


def visitors_present_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors present in the country on each day, per state of stay."""
    return build_visitors_present_daily(immigration.arrivals_clean(spark, data_dir), immigration.code_list_entries(spark, data_dir))

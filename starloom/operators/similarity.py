"""Joining rows whose texts are spelled alike, without comparing all pairs.

Two texts are as alike as the share of their distinct three-character pieces that
they have in common. Texts that reach a likeness must share one of the rarest
pieces of each (prefix filtering), so rows are joined on those alone. Pieces are ordered
by how many texts have them, which keeps frequent ones out of the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import new_run_dir
from starloom.sources.sinks import write_parquet

SIZE = 3


def plain(text: Column) -> Column:
    """Lower case, single spaces, and one space at each end."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), " +", " ")), F.lit(" "))


def pieces(text: Column) -> Column:
    """Distinct three-character pieces of a text in plain form."""
    # Each match takes up one character and looks ahead at the whole piece.
    return F.array_distinct(F.regexp_extract_all(plain(text), F.lit(f"(?s)(?=(.{{{SIZE}}}))."), F.lit(1)))


def likeness(a: Column, b: Column) -> Column:
    """Shared pieces of two texts over all their pieces, from 0 to 1."""
    x, y = pieces(a), pieces(b)
    return F.coalesce(F.size(F.array_intersect(x, y)) / F.nullif(F.size(F.array_union(x, y)), F.lit(0)), F.lit(0.0))


def piece_bits(piece: Column, half: int) -> Column:
    """One of 128 bits for each piece; those from ``half`` * 64 on, others give 0."""
    place = F.pmod(F.xxhash64(piece), F.lit(128)) - 64 * half
    return F.when(place.between(0, 63), F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))).otherwise(F.lit(0).cast("long"))


def piece_sets(texts: DataFrame, least: float) -> DataFrame:
    """(_text, _size, _low, _high, _rare) of each distinct text.

    Of the pieces ``_rare``, one is shared with every text alike. ``_low`` and ``_high`` mark
    all pieces in 128 bits: two texts differ in at least as many pieces as bits.
    """
    spark = texts.sparkSession
    each = texts.toDF("_text").where("_text IS NOT NULL").distinct().select("_text", F.explode(pieces(F.col("_text"))).alias("_piece"))
    # Written, so that Spark knows its size and can split the join at frequent pieces.
    often = write_parquet(each.groupBy("_piece").agg(F.count(F.lit(1)).alias("_n")), new_run_dir(spark, "piece-counts"))
    sets = each.join(often, "_piece").groupBy("_text").agg(
        F.sort_array(F.collect_list(F.struct("_n", "_piece"))).alias("_all"),
        F.bit_or(piece_bits(F.col("_piece"), 0)).alias("_low"), F.bit_or(piece_bits(F.col("_piece"), 1)).alias("_high"),
    ).withColumn("_size", F.size("_all"))
    n_rare = F.col("_size") - F.ceil(F.col("_size") * F.lit(least)) + 1
    rare = F.slice("_all._piece", F.lit(1), n_rare.cast("int")).alias("_rare")
    return write_parquet(sets.select("_text", "_size", "_low", "_high", rare), new_run_dir(spark, "piece-sets"))


def join_alike(left: DataFrame, right: DataFrame, text: str, other: str, least: float, equal: Sequence[str] = ()) -> DataFrame:
    """Pairs of distinct rows whose ``text`` (left) and ``other`` (right) are alike by ``least`` or more, which must be above 0.

    Both sides also agree in the columns ``equal``. Returns the columns of both, each
    once, and ``likeness``. Nulls and texts without a piece match nothing.
    """
    sets = piece_sets(left.select(text).union(right.select(other)), least)

    def keyed(rows: DataFrame, column: str, side: str) -> DataFrame:
        known = rows.distinct().join(sets, rows[column] == sets["_text"])
        marks = [F.col(c).alias(c + side) for c in ("_size", "_low", "_high")]
        return known.select(*rows.columns, *marks, F.explode("_rare").alias("_piece"))

    a, b = keyed(left, text, "_a"), keyed(right, other, "_b")
    # Most pairs that share a rare piece differ in too many others; the bits tell so within the join.
    differ = F.bit_count(a["_low_a"].bitwiseXOR(b["_low_b"])) + F.bit_count(a["_high_a"].bitwiseXOR(b["_high_b"]))
    may = differ <= (a["_size_a"] + b["_size_b"]) * F.lit((1 - least) / (1 + least)) + 0.001
    same = [a[c] == b[c] for c in ["_piece", *equal]]
    near = a.join(b, reduce(and_, [*same, may])).select(*[a[c] for c in left.columns], *[b[c] for c in right.columns if c not in equal])
    # Written, so that likeness is worked out for these pairs only, and once for each.
    near = write_parquet(near.distinct(), new_run_dir(left.sparkSession, "near-texts"))
    return near.withColumn("likeness", likeness(F.col(text), F.col(other))).where(F.col("likeness") >= least)

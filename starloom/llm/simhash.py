"""Near-duplicate texts by SimHash fingerprints and exact tiled comparison.

Fingerprints are laid out on a grid by the number of set bits in their upper
and lower half. Two fingerprints that differ in few bits have nearly equal
counts, so a grid cell meets only the cells within the radius; each meeting is
one Spark group, split further when a cell is large. Inside a group the
fingerprints form tiles of equal bit counts per quarter; tile pairs whose
counts differ by more than the radius are skipped, and the others are compared
in full by exclusive-or and bit counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import text_session, written
from starloom.llm.components import connected_components, forest

#: Fingerprints of one side of a comparison group.
SIDE_ROWS = 1 << 17
#: Fingerprint pairs compared at once.
PAIRS = 1 << 21


def fingerprint(text: str | None, words: int = 4) -> int:
    """64-bit SimHash over runs of ``words`` white-space words in lower case (A-Z only).

    Shorter texts are one run; a text without words, or null, gives 0.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    runs = max(1, len(parts) - words + 1)
    starts = np.concatenate([[0], ends[: runs - 1]]).tolist()
    stops = (ends[min(words, len(parts)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], 42) for i, j in zip(starts, stops)), np.uint64, runs)
    ones = np.zeros(64, np.int64)
    for i in range(0, runs, 1 << 16):
        part = hashes[i : i + (1 << 16)]
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fp) for every row; fp holds the 64 bits as a signed long."""

    @F.pandas_udf("long")
    def fp(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), fp(F.col(text_col)).alias("fp"))


def near_pairs(home: np.ndarray, guests: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links between home and guest fingerprints at most ``radius`` bits apart."""
    def tiles(fp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bits = np.bitwise_count(fp.view(np.uint16).reshape(-1, 4)).astype(np.int64)
        key, at = np.unique(bits @ 17 ** np.arange(4), return_inverse=True)
        return np.stack([key // 17**i % 17 for i in range(4)], 1), at, fp

    home_bits, home_at, home = tiles(home.view(np.uint64))
    guest_bits, guest_at, guests = tiles(guests.view(np.uint64))
    found = [(np.zeros(0, np.uint64),) * 2]
    for k, bits in enumerate(home_bits):
        close = np.abs(guest_bits - bits).sum(axis=1) <= radius
        if not close.any():
            continue
        mine, other = home[home_at == k], guests[close[guest_at]]
        for j in range(0, len(other), PAIRS):
            some = other[j : j + PAIRS]
            step = max(1, PAIRS // len(some))
            for i in range(0, len(mine), step):
                differ = np.bitwise_count(mine[i : i + step, None] ^ some[None, :])
                a, b = np.nonzero((differ <= radius) & (differ > 0))
                if len(a):
                    found.append(forest(mine[i + a], some[b]))
    return forest(*(np.concatenate(x).view(np.int64) for x in zip(*found)))


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all fingerprints of column fp at most ``radius`` bits apart.

    The driver sees only how many fingerprints each of the 33 x 33 cells has.
    """
    cells = lambda fp: F.bit_count(F.shiftrightunsigned(fp, 32)) * 33 + F.bit_count(fp.bitwiseAND(F.lit(0xFFFFFFFF)))
    count = {r["cell"]: r["n"] for r in distinct.groupBy(cells(F.col("fp")).alias("cell")).agg(F.count("*").alias("n")).collect()}
    around = [(x, y) for x in range(-radius, radius + 1) for y in range(-radius, radius + 1) if abs(x) + abs(y) <= radius]
    # Each pair of cells meets once, at the cell with the smaller number.
    guests_of = {
        cell: [other for x, y in around if 0 <= cell // 33 + x <= 32 and 0 <= cell % 33 + y <= 32 and (other := cell + 33 * x + y) >= cell and other in count]
        for cell in count
    }
    split = {cell: (-(-n // SIDE_ROWS), -(-sum(count[g] for g in guests_of[cell]) // SIDE_ROWS)) for cell, n in count.items()}
    # A cell's own rows meet every part of its guests, and each guest every part of the cell.
    routes = [(cell, cell, True, *split[cell]) for cell in count]
    routes += [(guest, cell, False, *split[cell]) for cell in count for guest in guests_of[cell]]
    spark = distinct.sparkSession
    routes = spark.createDataFrame(routes, "at int, cell int, home boolean, parts int, guest_parts int")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        fp, home = group["fp"].to_numpy(np.int64), group["home"].to_numpy(bool)
        a, b = near_pairs(fp[home], fp[~home], radius)
        return pd.DataFrame({"a": a, "b": b})

    part = lambda n: F.pmod(F.xxhash64("fp"), n).cast("int")
    every = lambda n: F.sequence(F.lit(0), n - 1)
    sent = (
        distinct.join(F.broadcast(routes), cells(F.col("fp")) == F.col("at"))
        .withColumn("i", F.explode(F.when(F.col("home"), F.array(part(F.col("parts")))).otherwise(every(F.col("parts")))))
        .withColumn("j", F.explode(F.when(F.col("home"), every(F.col("guest_parts"))).otherwise(F.array(part(F.col("guest_parts"))))))
        .select("cell", "i", "j", "home", "fp")
    )
    return sent.groupBy("cell", "i", "j").applyInPandas(compare, "a long, b long")


def components(rows: DataFrame, radius: int) -> DataFrame:
    """(fp, least, root) for every fingerprint of ``rows``: its smallest id, and what all of its component share."""
    distinct = rows.groupBy("fp").agg(F.min("id").alias("least"))
    roots = connected_components(near_links(distinct, radius))
    return distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))


def near_duplicates(
    docs: DataFrame, radius: int = 4, words: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: id, fingerprint (hexadecimal) and component id.

    Fingerprints at most ``radius`` bits apart are linked; a component is what
    links reach, and its id is the smallest row id in it. Null and empty texts
    have fingerprint 0 and are linked like any other. Rows with a null id keep
    their component; its id is null only if no row in it has one. Other columns
    of the input are not used.
    """
    text_session(docs.sparkSession)
    rows = written(fingerprints(docs, words, id_col, text_col), "fingerprints")
    classes = components(rows, radius)
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    found = classes.join(least, "root").select("fp", "component_id")
    return rows.join(found, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, radius: int = 4, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each component, with all columns as they are.

    It is the row with the smallest id; a row with a null id is kept only where
    no row of its component has one. Ids need not be unique: different texts
    under one id, or under none, are told apart by a hash of the text.
    """
    text_session(docs.sparkSession)
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    rows = written(fingerprints(docs.select(row.alias("id"), F.col(text_col).alias("text")), words, "id", "text"), "fingerprints")
    kept = components(rows, radius).groupBy("root").agg(F.min("least").alias("one")).select(F.col("one.id").alias("_id"), F.col("one.text").alias("_text"))
    same = docs[id_col].eqNullSafe(kept["_id"]) & (F.xxhash64(docs[text_col]) == kept["_text"])
    return docs.join(kept, same, "left_semi").dropDuplicates([id_col, text_col])

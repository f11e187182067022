"""Removal of long byte strings that occur more than once in a corpus.

Every start of a long enough string is a suffix to be sorted, yet sorting them
all at once would need the whole corpus in memory. As in blockwise suffix
sorting with a difference cover, a sparse sample of positions is ranked first
and decides long ties. The sample is chosen by content: each window of
``length`` bytes is represented by its smallest hashed 64-byte string. Equal
windows then hold their sample position at the same distance, so a suffix is
known by the bytes before its sample position and the rank of the suffix that
starts there.

Suffixes with the same sample string form a bucket. Buckets whose surroundings
are all alike are settled by counting; the others are sorted one block of
buckets at a time. A bucket too large for one task is settled by counting its
windows instead, which Spark adds up before shuffling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import text_session, written

#: Bytes of the sample strings.
GRAM = 64
#: Windows of one text that are sampled at once.
CHUNK = 1 << 19
#: Suffix buckets are sorted in blocks of about this many surroundings.
BLOCK_ROWS = 1 << 14
#: Buckets with more different surroundings than this are settled by counting.
LARGE_BUCKET = 1 << 15

SAMPLES = "t1 long, t2 long, at int, first int, last int, gram long, around long, n int"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """64-bit hashes of the 64-byte strings at every position, by doubling."""
    h = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    size = 1
    while size < GRAM:
        h = (h[:-size] ^ (h[:-size] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + h[size:]
        size *= 2
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(29)
    return h


def sample(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sample positions of all windows: (position, first start, last start, hash)."""
    h = gram_hashes(data)
    width = length - GRAM + 1
    least, at, size = h, np.arange(len(h), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        left = least[:-step] <= least[step:]
        least, at = np.where(left, least[:-step], least[step:]), np.where(left, at[:-step], at[step:])
        size += step
    first = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
    return at[first], first, np.append(first[1:], len(at)) - 1, h[at[first]].view(np.int64)


def text_samples(text: str, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(at, first, last, gram, around) of one text, ``around`` being a hash of all bytes of the position's windows."""
    data = text.encode("utf-8", "replace")
    view = np.frombuffer(data, np.uint8)
    for start in range(0, len(data) - length + 1, CHUNK):
        at, first, last, gram = sample(view[start : start + CHUNK + length - 1], length)
        at, first, last = at + start, first + start, last + start
        ends, offsets = (last + length).tolist(), (at - first).tolist()
        around = np.fromiter((xxhash.xxh64_intdigest(data[i:j], o) for i, j, o in zip(first.tolist(), ends, offsets)), np.uint64, len(at))
        yield at, first, last, gram, around.view(np.int64)


def samples(texts: DataFrame, length: int) -> DataFrame:
    """Sample positions of every text of at least ``length`` bytes."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for t1, t2, text in zip(batch["t1"].tolist(), batch["t2"].tolist(), batch["text"]):
                for at, first, last, gram, around in text_samples(text, length):
                    out.append((np.full(len(at), t1), np.full(len(at), t2), at, first, last, gram, around))
            if out:
                found = pd.DataFrame(dict(zip(("t1", "t2", "at", "first", "last", "gram", "around"), map(np.concatenate, zip(*out)))))
                yield found.assign(n=1)

    return texts.where(F.octet_length("text") >= length).mapInPandas(find, SAMPLES)


def neighbours(rows: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows, and the common prefix length of each with the one before it."""
    order = sorted(range(len(rows)), key=rows.__getitem__)
    common = np.zeros(len(rows), np.int64)
    for i in range(1, len(rows), 8192):
        block = [rows[k].ljust(width, b"\0") for k in order[i - 1 : i + 8192]]
        bytes_ = np.frombuffer(b"".join(block), np.uint8).reshape(-1, width)
        differ = bytes_[1:] != bytes_[:-1]
        common[i : i + 8192] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return np.array(order), common


def repeated_starts(before: list[bytes], after: list[bytes], length: int) -> np.ndarray:
    """Which windows occur in another row too: a row per sample position, a column per distance.

    ``before`` holds the bytes from the first window's start to the sample
    position, ``after`` those from there to the last window's end. Two windows
    at the same distance are equal if the bytes before are (ranks of the
    reversed strings) and the sample suffixes agree for the rest (their ranks).
    """
    n, width = len(before), length - GRAM + 1
    most = np.array([len(b) for b in before])
    least = length - np.array([len(a) for a in after])
    by_after, common_after = neighbours(after, length)
    by_before, common_before = neighbours([b[::-1] for b in before], width)
    found = np.zeros((n, width), bool)
    after_class, before_class = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for distance in range(width):
        valid = np.flatnonzero((least <= distance) & (distance <= most))
        if len(valid) < 2:
            continue
        after_class[by_after] = np.cumsum(common_after < length - distance)
        before_class[by_before] = np.cumsum(common_before < distance)
        both = after_class[valid] * (n + 1) + before_class[valid]
        order = np.argsort(both, kind="stable")
        same = both[order][1:] == both[order][:-1]
        found[valid[order[1:][same]], distance] = True
        found[valid[order[:-1][same]], distance] = True
    return found


def runs(found: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end) of the byte ranges that the marked windows cover."""
    edge = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, near = np.nonzero(edge == 1)
    far = np.nonzero(edge == -1)[1] - 1
    return row, at[row] - far, at[row] - near + length


def sort_buckets(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Ranges that other texts repeat, from surroundings that come ordered by bucket."""
    def settle(block: pd.DataFrame) -> pd.DataFrame:
        found = repeated_starts(block["before"].tolist(), block["after"].tolist(), length)
        row, start, end = runs(found, block["at"].to_numpy(), length)
        return pd.DataFrame({"t1": block["t1"].to_numpy()[row], "t2": block["t2"].to_numpy()[row], "start": start, "end": end})

    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK_ROWS:
            block = pd.concat(held, ignore_index=True)
            open_bucket = (block["gram"] == block["gram"].iloc[-1]).to_numpy()
            held = [block[open_bucket]]
            if not open_bucket.all():
                yield settle(block[~open_bucket])
    if held:
        yield settle(pd.concat(held, ignore_index=True))


def cut_surroundings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes around the wanted sample positions of each text."""
    for batch in batches:
        rows = []
        take = lambda name: batch.column(name).to_pylist()
        for t1, t2, text, places in zip(take("t1"), take("t2"), take("text"), take("wanted")):
            data = text.encode("utf-8", "replace")
            for p in places:
                rows.append((t1, t2, p["gram"], p["at"], data[p["first"] : p["at"]], data[p["at"] : p["last"] + length]))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
        columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 6, kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["t1", "t2", "gram", "at", "before", "after"])


def all_windows(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Every window of each sample position, as a 128-bit hash."""
    for batch in batches:
        for r in batch.itertuples():
            data = r.before + r.after
            digests = [xxhash.xxh3_128_digest(data[i : i + length]) for i in range(len(data) - length + 1)]
            yield pd.DataFrame({"window": digests}).assign(t1=r.t1, t2=r.t2, start=np.arange(len(digests)) + r.at - len(r.before))


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """(t1, t2, ranges): byte ranges of each text that are covered by windows found elsewhere too."""
    found = written(samples(texts.select("t1", "t2", "text"), length), "samples")
    # Grouped rows are written before a join with what they were grouped from: Spark
    # splits a join at a hot key only if no grouping by that key is part of the same step.
    again = written(found.groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1").select("gram"), "repeated-samples")
    shared = written(found.join(again, "gram"), "shared-samples")
    around = written(
        shared.groupBy("gram", "around").agg(F.sum("n").alias("n"), F.min(F.struct("t1", "t2", "at", "first", "last")).alias("one")),
        "surroundings",
    )
    copied = shared.join(around.where("n > 1").select("gram", "around"), ["gram", "around"]).select(
        "t1", "t2", F.col("first").alias("start"), (F.col("last") + length).alias("end")
    )
    buckets = around.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    large = buckets.where(F.col("kinds") > LARGE_BUCKET)

    def pieces(of: DataFrame) -> DataFrame:
        # Copies of a text give the same surroundings, so one of each is kept.
        places = around.join(of, "gram").select("gram", "one.*").groupBy("t1", "t2").agg(
            F.collect_list(F.struct("gram", "at", "first", "last")).alias("wanted")
        )
        cut = texts.join(written(places, "wanted-places"), ["t1", "t2"]).mapInArrow(
            lambda batches: cut_surroundings(batches, length), "t1 long, t2 long, gram long, at int, before binary, after binary"
        )
        return cut.distinct()

    ordered = pieces(buckets.where(F.col("kinds") <= LARGE_BUCKET)).repartition("gram").sortWithinPartitions("gram")
    ranges = copied.union(ordered.mapInPandas(lambda batches: sort_buckets(batches, length), "t1 long, t2 long, start int, end int"))
    if not large.isEmpty():
        windows = written(
            pieces(large).mapInPandas(lambda batches: all_windows(batches, length), "window binary, t1 long, t2 long, start int"), "windows"
        )
        twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
        ranges = ranges.union(windows.join(twice, "window").select("t1", "t2", "start", (F.col("start") + length).alias("end")))
    return written(ranges.distinct().groupBy("t1", "t2").agg(F.collect_list(F.struct("start", "end")).alias("ranges")), "repeated-ranges")


def without(data: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """(bytes outside the ranges, bytes inside, number of joined ranges)."""
    kept, at, spans, reached = [], 0, 0, -1
    for start, end in sorted(ranges):
        if start > reached:
            kept.append(data[at:start])
            spans += 1
        reached = at = max(at, end)
    kept = b"".join([*kept, data[at:]])
    return kept, len(data) - len(kept), spans


def remove_repeats(docs: DataFrame, length: int = 400, text_col: str = "text") -> DataFrame:
    """The input's other columns, then: kept_bytes, n_bytes, n_removed, n_spans.

    A byte goes if a string of ``length`` bytes that covers it starts anywhere
    else, in the same text or another; every occurrence goes, also the first.
    Null and empty texts keep zero bytes and lose none. Repeated rows repeat
    each other in full. The new columns replace input columns of the same name.
    """
    text_session(docs.sparkSession)
    others = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        *(F.col(f"`{c}`").alias(f"other_{k}") for k, c in enumerate(others)), text.alias("text"),
        F.xxhash64(text).alias("t1"), F.xxhash64(F.lit(1), text).alias("t2"),
    )

    @F.pandas_udf("kept_bytes binary, n_removed long, n_spans long")
    def strip(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = [
            without(t.encode("utf-8", "replace"), [] if r is None else [(x["start"], x["end"]) for x in r])
            for t, r in zip(texts, ranges)
        ]
        return pd.DataFrame(rows, columns=["kept_bytes", "n_removed", "n_spans"])

    new = ["kept_bytes", "n_bytes", "n_removed", "n_spans"]
    result = texts.join(repeated_ranges(texts, length), ["t1", "t2"], "left").withColumn("new", strip("text", "ranges"))
    return result.select(
        *(F.col(f"other_{k}").alias(c) for k, c in enumerate(others) if c not in new),
        "new.kept_bytes", F.octet_length("text").cast("long").alias("n_bytes"), "new.n_removed", "new.n_spans",
    )


def readable(data: Column) -> Column:
    """Bytes as text, without the pieces of characters that a cut has left."""

    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        return values.map(lambda b: bytes(b).decode("utf-8", "ignore"), na_action="ignore").astype(object)

    return decode(data)

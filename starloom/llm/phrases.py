"""Phrases whose words stand together more often than chance would have it.

Frequent phrases are mined as Toivonen does ("Sampling large databases for
association rules", 1996). A sample of the texts proposes phrases. One pass over
all texts then counts exactly those and their negative border: every phrase whose
first and last part without one word are both proposed. If a phrase of the border
turns out to be frequent, longer ones may have been missed, so it joins the
proposed ones and an expansion pass counts what it adds. That pass takes each phrase
it has added as proposed too, so it reaches all sizes and leaves nothing open.

The proposed phrases reach the tasks as a bitmap of hashes, whose size is bounded
whatever the corpus. A false hit in it only makes a pass count a phrase too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import text_session, written

#: Lower-cases A-Z; tabs part words, and all that parts pieces becomes a full stop.
PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz .........")
#: Bytes of text that a task counts at once.
CHUNK = 4 << 20
#: Bits of the bitmap for each proposed phrase, and the sizes it is kept between.
BITS_EACH, LEAST_BITS, MOST_BITS = 32, 1 << 15, 1 << 28
#: Share of the rows that is sampled.
SAMPLED = 1 / 8
#: Bits of one partial bitmap of Spark's bitmap functions.
PART_BITS = 1 << 15

COUNTS = "lang string, size int, phrase string, key long, proposed boolean, n long"


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of phrases from the hashes of their first and last parts."""
    h = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def holds(bits: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
    """Which hashes a bitmap holds; null stands for a bitmap with all bits set."""
    if bits is None:
        return np.ones(len(keys), bool)
    at = keys & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_chunk(lang: str, texts: list[bytes], most: int, proposed: np.ndarray | None, counted: np.ndarray | None = None) -> Iterator[tuple]:
    """(size, phrases, hashes, whether proposed, counts) of phrases to be counted, size by size.

    These are the phrases whose parts are all in ``proposed``. An expansion pass
    has the bitmap ``counted`` of the pass before: it leaves out what that one
    counted, and takes what it counts itself as proposed. Size 0 stands for all words.
    """
    expansion = counted is not None
    words = b".".join(texts).translate(PIECES).replace(b".", b" . ").split()
    coded = pa.array(words, pa.binary()).dictionary_encode()
    names = coded.dictionary.to_pylist()
    seed = xxhash.xxh32_intdigest(lang)
    phrase_of = coded.indices.to_numpy().astype(np.int64)  # number of the phrase that starts at each word
    key = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in names), np.uint64, len(names))
    n = np.bincount(phrase_of, minlength=len(names))
    real = np.array([w != b"." for w in names], bool)
    if not expansion:
        yield 0, [b""], np.zeros(1, np.uint64), np.ones(1, bool), n[real].sum(keepdims=True)
    new, inside = real & (not expansion), holds(proposed, key) & real
    before = holds(counted, key) & real if expansion else None
    first = np.zeros(len(names), np.int64)
    first[phrase_of[::-1]] = np.arange(len(words))[::-1]
    for size in range(1, most + 1):
        pick = np.flatnonzero(new)
        yield size, [b" ".join(words[i : i + size]) for i in first[pick].tolist()], key[pick], inside[pick], n[pick]
        if size == most:
            return
        usable = np.append(inside, False)[phrase_of]  # -1 takes the added last entry
        at = np.flatnonzero(usable[:-1] & usable[1:])
        if not len(at):
            return
        left, right = phrase_of[at], phrase_of[at + 1]
        number, pairs = pd.factorize(left * len(key) + right)
        a, b = pairs // len(key), pairs % len(key)
        phrase_of = np.full(len(words), -1)
        phrase_of[at] = number
        n, new = np.bincount(number, minlength=len(pairs)), np.ones(len(pairs), bool)
        first = np.zeros(len(pairs), np.int64)
        first[number[::-1]] = at[::-1]
        key = mixed(key[a], key[b])
        inside = holds(proposed, key)
        if expansion:
            new = ~(before[a] & before[b])
            inside, before = inside | new, holds(counted, key) & ~new


def phrase_counts(texts: DataFrame, most: int, proposed: np.ndarray | None, counted: np.ndarray | None = None) -> DataFrame:
    """Exact counts over (lang, text) rows of the phrases that ``count_chunk`` names."""
    context = texts.sparkSession.sparkContext
    bitmaps = context.broadcast((proposed, counted))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
        held: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = text.encode("utf-8", "replace")
                held.setdefault(lang, []).append(data)
                size += len(data)
                if size >= CHUNK:
                    yield from held.items()
                    held, size = {}, 0
        yield from held.items()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proposed, counted = bitmaps.value
        for lang, data in chunks(batches):
            for size, phrases, keys, inside, n in count_chunk(lang, data, most, proposed, counted):
                rows = len(phrases)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang]).take(pa.array(np.zeros(rows, np.int8))), pa.array(np.full(rows, size, np.int32)),
                        pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(keys.view(np.int64)), pa.array(inside), pa.array(n.astype(np.int64)),
                    ],
                    ["lang", "size", "phrase", "key", "proposed", "n"],
                )

    return texts.mapInArrow(count, COUNTS).groupBy("lang", "size", "phrase", "key", "proposed").agg(F.sum("n").alias("n"))


def bitmap(phrases: DataFrame, n_bits: int) -> np.ndarray:
    """Bitmap of the phrases' hashes, put together from Spark's partial bitmaps."""
    bit = F.col("key").bitwiseAND(F.lit(n_bits - 1)) + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(n_bits // 8, np.uint8)
    for part, bits in parts.collect():
        start = (part - 1) * PART_BITS // 8
        out[start : start + PART_BITS // 8] = np.frombuffer(bits, np.uint8)
    return out


def frequent_phrases(texts: DataFrame, most: int, support: int, sampled: float = SAMPLED) -> DataFrame:
    """(lang, size, phrase, n) of all phrases of 1 to ``most`` words that occur ``support`` times in their lang.

    ``texts`` has the columns lang and text, without nulls. Size 0 gives the
    number of all words of a lang. The sample decides only whether a second pass
    is needed, never what is found.
    """
    expected = support * sampled
    enough = max(2, int(0.8 * expected))  # a little low: each word too many adds all its pairs, each one missed only a few in the second pass
    likely = phrase_counts(texts.sample(sampled, 7), most, None).where((F.col("n") >= enough) & F.col("size").between(1, most - 1))
    likely = written(likely.select("key"), "likely-phrases")
    n_bits = min(max(1 << (BITS_EACH * likely.count()).bit_length(), LEAST_BITS), MOST_BITS)
    proposed = bitmap(likely, n_bits)
    found = written(phrase_counts(texts, most, proposed).where((F.col("n") >= support) | (F.col("size") == 0)), "frequent-phrases")
    missed = found.where(~F.col("proposed") & (F.col("size") < most))
    if not missed.isEmpty():
        more = phrase_counts(texts, most, proposed | bitmap(missed, n_bits), proposed).where(F.col("n") >= support)
        found = found.union(written(more, "more-frequent-phrases"))
    return found.select("lang", "size", "phrase", "n")


def part_of(words: Column, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(
    docs: DataFrame, most: int = 5, support: int = 100, absorbed: int = 100, top: int = 2000, sampled: float = SAMPLED,
    text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of every lang: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to ``most`` words that occurs ``a`` times, at least
    ``support``, is cut in two where its parts, occurring ``l`` and ``r`` times
    among the ``n`` words of the lang, are least surprising together; its score is
    1000 times a * n / (l * r), rounded down. It is left out if a longer phrase
    around it occurs ``absorbed`` percent as often. Ranks go by score, then count,
    then the phrase itself.

    Words are what spaces and tabs part; phrases do not reach over ``. , ; : ! ?``
    or line ends. Null texts are empty, a null lang is ``und``. Repeated rows count
    each time. Other columns are not used. An empty table gives no rows.
    """
    text_session(docs.sparkSession)
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = written(frequent_phrases(texts, most, support, sampled), "phrases")
    words = F.split("phrase", " ")
    several = found.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", part_of(words, 1, F.col("k")).alias("first"), part_of(words, F.col("k") + 1, F.col("size") - F.col("k")).alias("rest")
    )
    counts = lambda part, name: found.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    totals = found.where("size = 0").select("lang", "n")
    big = lambda name: F.col(name).cast("decimal(17,0)")
    scored = cuts.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"]).join(totals, "lang").select(
        "lang", "phrase", "a", "k", "l", "r", "n", (F.lit(1000).cast("decimal(4,0)") * big("a") * big("n")).alias("above"), (big("l") * big("r")).alias("below")
    ).withColumn("score", F.expr("above div below"))
    least = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # A phrase two words longer occurs no more often than one in between, so one word more is enough.
    longer = several.where("size > 2")
    around = longer.select("lang", part_of(words, 1, F.col("size") - 1).alias("phrase"), "a").union(
        longer.select("lang", part_of(words, 2, F.col("size") - 1).alias("phrase"), "a")
    ).groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = least.join(around, ["lang", "phrase"], "left").where(F.coalesce(F.col("around") * 100 < F.col("a") * absorbed, F.lit(True)))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    # Ranked in parts first, so that no task has to sort all phrases of a lang.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rank = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    best = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64))).withColumn("place", rank("lang", "part")).where(F.col("place") <= top)
    return best.withColumn("rank", rank("lang")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

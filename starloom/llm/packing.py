"""Best-fit packing of token sequences.

Texts become token ids with an end id; documents longer than a sequence are
cut so that only their first piece is short. Best-fit decreasing then places
the pieces: longest first, each into the open sequence with the least room
that still holds it.

Pieces of one length are interchangeable, so the plan only needs to know how
many there are of each length. The driver makes it from at most ``capacity``
counts: a segment tree over the remaining room finds the tightest open
sequence, and runs of equal placements are taken at once. Spark numbers the
pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path
from uuid import uuid4

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import held, text_session, written

#: Where byte-level BPE tokenizers of this kind cut a text before merging.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def added_tokens(rank_path: str) -> dict[str, int]:
    """Texts that are one id each, from the tokenizer's JSON file of the same name beside the rank file."""
    tokens = json.loads(Path(rank_path).with_suffix(".json").read_text("utf-8"))["added_tokens"]
    if odd := [t["content"] for t in tokens if t["single_word"] or t["lstrip"] or t["rstrip"]]:
        raise ValueError(f"added tokens that depend on the text around them are not supported: {odd}")
    return {t["content"]: t["id"] for t in tokens}


def encoder(rank_file: bytes, added: dict[str, int], pattern: str = PATTERN) -> tiktoken.Encoding:
    """A byte-level BPE encoder from lines of base64 bytes and rank, and the added tokens."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens=added)


class RoomTree:
    """Segment tree over remaining room: which amounts have open sequences."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.size)

    def set(self, room: int, is_open: bool) -> None:
        k = room + self.size
        while k and self.open[k] != is_open:
            self.open[k] = is_open
            k //= 2
            is_open = self.open[2 * k] or self.open[2 * k + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open room of at least ``length``."""
        k = length + self.size
        while not self.open[k]:
            while k & 1:
                k //= 2
            if not k:
                return None
            k += 1
        while k < self.size:
            k = 2 * k if self.open[2 * k] else 2 * k + 1
        return k - self.size


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as runs.

    A run is (length, first piece, first sequence, pieces in each sequence,
    offset): pieces are numbered from 0 within their length and fill
    consecutive sequences. The result is that of placing piece by piece.
    """
    tree = RoomTree(capacity)
    rooms: dict[int, list[tuple[int, int]]] = {}  # remaining room: (first sequence, number of them)
    runs, sequences = [], 0

    def leave(room: int, first: int, number: int) -> None:
        if room and number:
            rooms.setdefault(room, []).append((first, number))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            room = tree.tightest(length)
            if room is None:
                room, first, number = capacity, sequences, -(-(total - done) // (capacity // length))
                sequences += number
            else:
                first, number = rooms[room].pop()
                if not rooms[room]:
                    tree.set(room, False)
            each = room // length
            full, rest = min(number, (total - done) // each), 0
            runs.append((length, done, first, each, capacity - room))
            done += full * each
            leave(room - each * length, first, full)
            if full < number:
                rest = total - done
                leave(room - rest * length, first + full, 1 if rest else 0)
                leave(room, first + full + bool(rest), number - full - bool(rest))
                done = total
    return runs


def token_pieces(
    docs: DataFrame, rank_path: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of at most ``capacity`` ids: id, piece, start, length, ids_crc32, and the
    task and the number within task and length that later number them all."""
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    added = added_tokens(rank_path)
    end, key = np.array([end_id], "<u4").tobytes(), f"packing-{uuid4()}"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = held(key, lambda: encoder(ranks.value, added)).encode_to_numpy
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"].tolist(), batch["text"]):
                ids = encode(text or "", allowed_special="all").astype("<u4").tobytes() + end
                total = len(ids) // 4
                lengths = [total % capacity] * bool(total % capacity) + [capacity] * (total // capacity)
                for piece, (start, length) in enumerate(zip(accumulate(lengths, initial=0), lengths)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), task, seen[length]))
                    seen[length] += 1
            out = pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32", "task", "nth"])
            yield out.astype({"id": "Int64"})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(cut, "id long, piece int, start long, length long, ids_crc32 long, task int, nth long")


def pack(
    docs: DataFrame, rank_path: str, end_id: int, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id, offset.

    Pieces of a sequence follow each other without gaps from offset 0. Added
    tokens that a text spells out, such as an end mark, are one id. Null and
    empty texts hold the end id alone and are packed like any other; repeated
    rows are packed each time. Other columns of the input are not used.
    """
    spark = text_session(docs.sparkSession)
    pieces = written(token_pieces(docs, rank_path, end_id, capacity, id_col, text_col), "pieces")
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    first = per_task.select("task", "length", F.coalesce(before, F.lit(0)).alias("first"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs: dict[int, list] = {length: [] for length in counts}
    for run in best_fit(counts, capacity):
        runs[run[0]].append(run[1:])
    plan = spark.sparkContext.broadcast({length: np.array(r, np.int64) for length, r in runs.items()})

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(), number.to_numpy()
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for n in np.unique(length):
            at = length == n
            start, first, each, filled = plan.value[n][np.searchsorted(plan.value[n][:, 0], number[at], "right") - 1].T
            sequence[at] = first + (number[at] - start) // each
            offset[at] = filled + (number[at] - start) % each * n
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    numbered = pieces.join(first, ["task", "length"]).withColumn("place", place("length", F.col("first") + F.col("nth")))
    return numbered.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")

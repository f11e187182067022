"""Near-duplicate and nearest vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import text_session, written
from starloom.llm.components import connected_components, forest

#: Principal dimensions that the grid uses.
GRID_DIMENSIONS = 8
#: Vectors of a block of the grid order, and of the pieces that are compared in full.
BLOCK_ROWS = 2048
PIECE_ROWS = 128
#: Vectors from which the principal dimensions are taken.
SAMPLE_ROWS = 4096

BLOCK = "block long, label long, low array<int>, high array<int>, ids binary, copies binary, vectors binary"


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector, finite), F.lit(False))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows in double precision; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


# --- Links between near-duplicate vectors ---------------------------------------------------


def grid_blocks(batches: Iterator[pd.DataFrame], axes: np.ndarray) -> Iterator[pd.DataFrame]:
    """Blocks of consecutive vectors of one label, with the range of grid cells they cover."""
    number = TaskContext.get().partitionId() << 32
    held: list[pd.DataFrame] = []

    def blocks(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        nonlocal number
        for label, mine in rows.groupby("label", sort=False):
            for i in range(0, len(mine), BLOCK_ROWS):
                part = mine.iloc[i : i + BLOCK_ROWS]
                cells = np.array(part["cell"].tolist(), np.int32)
                yield pd.DataFrame([{
                    "block": number, "label": label, "low": cells.min(axis=0), "high": cells.max(axis=0),
                    "ids": part["id"].to_numpy(np.int64).tobytes(), "copies": part["copies"].to_numpy(np.int64).tobytes(),
                    "vectors": matrix(part["vector"], len(axes)).tobytes(),
                }])
                number += 1

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= 2 * BLOCK_ROWS:
            rows = pd.concat(held, ignore_index=True)
            full = len(rows) // BLOCK_ROWS * BLOCK_ROWS
            yield from blocks(rows[:full])
            held = [rows[full:]]
    if held:
        yield from blocks(pd.concat(held, ignore_index=True))


@dataclass
class Interval:
    """A stretch of the grid order: normalised vectors, their cells, and where they stand."""

    vectors: np.ndarray
    cells: np.ndarray
    start: int = 0

    def __post_init__(self) -> None:
        self.low, self.high = self.cells.min(axis=0), self.cells.max(axis=0)

    def __len__(self) -> int:
        return len(self.vectors)

    def halves(self) -> list[Interval]:
        if len(self) <= PIECE_ROWS:
            return [self]
        at = len(self) // 2
        return [Interval(self.vectors[:at], self.cells[:at], self.start), Interval(self.vectors[at:], self.cells[at:], self.start + at)]


def interval_join(a: Interval, b: Interval, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (in a, in b) of pairs with a cosine of at least ``least``.

    Intervals more than one cell apart in any dimension hold no such pair.
    """
    if ((a.low > b.high + 1) | (b.low > a.high + 1)).any():
        return
    if len(a) <= PIECE_ROWS and len(b) <= PIECE_ROWS:
        i, j = np.nonzero(a.vectors @ b.vectors.T >= least)
        if len(i):
            yield i + a.start, j + b.start
        return
    for x in a.halves():
        for y in b.halves():
            yield from interval_join(x, y, least)


def vector_links(vectors: DataFrame, cosine: float, width: int) -> DataFrame:
    """Links of distinct vectors (id, label, copies, vector).

    Rows with a null b say how many vectors a is linked with, copies counted;
    the others are links that join each group.
    """
    spark = vectors.sparkSession
    some = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    rows = matrix(some, width)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    _, found = np.linalg.eigh(np.cov(rows.T) if len(rows) > 1 else np.eye(width))
    axes = found.reshape(width, -1)[:, ::-1][:, :GRID_DIMENSIONS]
    reach = (2 - 2 * cosine) ** 0.5 + 1e-6  # distance of unit vectors at this cosine

    def cells(unit: np.ndarray) -> np.ndarray:
        return np.floor(unit @ axes / reach).astype(np.int32)

    def unit(rows: np.ndarray) -> np.ndarray:
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    @F.pandas_udf("array<int>")
    def cell(v: pd.Series) -> pd.Series:
        return pd.Series(list(cells(unit(matrix(v, width)))))

    # Grid order: by cell on the leading dimensions. The id splits cells that hold very many vectors.
    ordered = vectors.withColumn("cell", cell("vector")).repartitionByRange("label", "cell", "id").sortWithinPartitions("label", "cell", "id")
    blocks = written(ordered.mapInPandas(lambda batches: grid_blocks(batches, axes), BLOCK), "grid-blocks")

    # Blocks meet where they share a cell of the first dimension or have adjacent ones there.
    outline = blocks.select("block", "label", "low", "high")
    a = outline.select(F.col("block").alias("a"), "label", F.col("low").alias("a_low"), F.col("high").alias("a_high"), F.explode(F.sequence(F.col("low")[0] - 1, F.col("high")[0] + 1)).alias("first"))
    b = outline.select(F.col("block").alias("b"), "label", F.col("low").alias("b_low"), F.col("high").alias("b_high"), F.explode(F.sequence(F.col("low")[0], F.col("high")[0])).alias("first"))
    apart = lambda low, high: F.exists(F.zip_with(low, high, lambda x, y: x > y + 1), lambda x: x)
    near = ~apart(F.col("a_low"), F.col("b_high")) & ~apart(F.col("b_low"), F.col("a_high"))
    pairs = a.join(b, ["label", "first"]).where((F.col("a") <= F.col("b")) & near).select("a", "b").distinct()

    side = lambda name: blocks.select(F.col("block").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("ids", "copies", "vectors")))
    meetings = pairs.join(side("a"), "a").join(side("b"), "b")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                ids = [np.frombuffer(x, np.int64) for x in (r.a_ids, r.b_ids)]
                copies = [np.frombuffer(x, np.int64) for x in (r.a_copies, r.b_copies)]
                u, v = (unit(np.frombuffer(x, float).reshape(-1, width)) for x in (r.a_vectors, r.b_vectors))
                count_a, count_b = np.zeros(len(u), np.int64), np.zeros(len(v), np.int64)
                joined = [(np.zeros(0, np.int64),) * 2]
                for i, j in interval_join(Interval(u, cells(u)), Interval(v, cells(v)), cosine):
                    if r.a == r.b:
                        i, j = i[i != j], j[i != j]
                    np.add.at(count_a, i, copies[1][j])
                    if r.a != r.b:
                        np.add.at(count_b, j, copies[0][i])
                    joined.append(forest(ids[0][i], ids[1][j]))
                for of, count in zip(ids, (count_a, count_b)):
                    yield pd.DataFrame({"a": of[count > 0], "b": None, "n": count[count > 0]})
                x, y = forest(*map(np.concatenate, zip(*joined)))
                yield pd.DataFrame({"a": x, "b": y, "n": None})

    return written(meetings.mapInPandas(compare, "a long, b long, n long"), "vector-links")


def near_duplicate_vectors(
    table: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per input row: id, n_links, component_id, kept.

    Vectors of one label are linked at a cosine of at least ``cosine``. Copies
    of a vector are compared once and counted each. Rows with a null id or
    label, and vectors that are null, zero or hold a null or non-finite
    component, link with nothing; a row without an id has no component and is
    not kept. Rows that share an id count as one vertex. Shorter vectors count
    as ending in zeros. Other columns are not used.
    """
    text_session(table.sparkSession)
    vector = F.col(vector_col)
    able = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable(vector) & F.exists(vector, lambda x: x != 0)
    rows = table.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"), F.coalesce(able, F.lit(False)).alias("able")
    ).withColumns({"t1": F.xxhash64("label", "vector"), "t2": F.xxhash64(F.lit(1), "label", "vector")})
    copies = written(
        rows.where("able").groupBy("t1", "t2").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")),
        "distinct-vectors",
    )
    width = copies.agg(F.max(F.size("vector"))).first()[0] or 1
    links = vector_links(copies.select("id", "label", "copies", "vector"), cosine, width)
    roots = connected_components(links.where("b is not null").select("a", "b"))
    counted = links.where("b is null").groupBy("a").agg(F.sum("n").alias("n"))
    known = (
        copies.select("t1", "t2", "id", "copies")
        .join(counted, F.col("id") == F.col("a"), "left").join(roots, F.col("id") == F.col("node"), "left")
        .select("t1", "t2", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    )
    found = rows.where("able").select("id", "t1", "t2").join(known, ["t1", "t2"]).select("id", "n_links", "component_id")
    alone = rows.where("not able").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return found.union(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")
    )


# --- Exact search for the largest inner products --------------------------------------------


class KdTree:
    """Median splits with tight bounding boxes over the rows of a matrix."""

    def __init__(self, rows: np.ndarray, leaf_rows: int = 256):
        self.low, self.high, self.children, self.leaves = [], [], [], []
        self.rows = rows
        waiting = [np.arange(len(rows))]
        while waiting:  # breadth first: the children of a node follow each other
            part = waiting.pop(0)
            low, high = rows[part].min(axis=0), rows[part].max(axis=0)
            self.low.append(low)
            self.high.append(high)
            if len(part) <= leaf_rows or (low == high).all():
                self.children.append(None)
                self.leaves.append(part)
                continue
            by = rows[part, (high - low).argmax()]
            order = np.argpartition(by, len(part) // 2)
            self.children.append(len(self.low) + len(waiting))
            self.leaves.append(None)
            waiting += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that each box allows, for each query."""
        return np.maximum(queries, 0) @ np.array(self.high).T + np.minimum(queries, 0) @ np.array(self.low).T


def search(
    tree: KdTree, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, known: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """(query id, row id, score) of the k best rows of a shard for each query.

    Boxes are opened best bound first. A query ends when the next bound is
    below its kth score so far, which starts at the score that k rows
    elsewhere are known to reach.
    """
    bounds = tree.bounds(queries)
    for q, (query, own, least) in enumerate(zip(queries, query_ids, known)):
        best_scores, best_ids = np.zeros(0), np.zeros(0, np.int64)
        heap = [(-bounds[q, 0], 0)]
        while heap and -heap[0][0] >= least:
            _, node = heapq.heappop(heap)
            if (child := tree.children[node]) is not None:
                for c in (child, child + 1):
                    if bounds[q, c] >= least:
                        heapq.heappush(heap, (-bounds[q, c], c))
                continue
            part = tree.leaves[node]
            scores = tree.rows[part] @ query
            good = (scores >= least) & (ids[part] != own)
            if good.any():
                scores, found = np.append(best_scores, scores[good]), np.append(best_ids, ids[part[good]])
                order = np.lexsort((found, -scores))[:k]
                best_scores, best_ids = scores[order], found[order]
                if len(order) == k:
                    least = max(least, best_scores[-1])
        for i, s in zip(best_ids.tolist(), best_scores.tolist()):
            yield int(own), i, int(s)


def top_products(
    table: DataFrame, is_query: Column, k: int = 5, scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding",
    shard_rows: int = 8192,
) -> DataFrame:
    """(query_id, rank, id, score): each query's k rows with the largest inner product.

    Components count as floor(scale * x), so scores are exact integers as long
    as they stay below 2**53. Every row is a candidate for every query but
    itself; equal scores go to the smaller id. Rows with a null id and vectors
    that are null or hold a null or non-finite component take no part. Shorter
    vectors count as ending in zeros. Each shard of candidates goes to one task,
    which builds its tree once; all queries then pass by, some at a time.
    """
    text_session(table.sparkSession)
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = written(
        table.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), is_query.alias("asks")),
        "whole-vectors",
    )
    n, asking, width = rows.agg(F.count("*"), F.sum(F.col("asks").cast("long")), F.max(F.size("vector"))).first()
    shards, width = max(1, -(-n // shard_rows)), width or 1
    some = rows.orderBy(F.xxhash64("id"), "id").limit(1024).toPandas()
    sample_ids, sample = some["id"].to_numpy(np.int64), matrix(some["vector"], width)

    own_shard, every_shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    candidates = rows.select("id", "vector", own_shard.alias("shard"), F.lit(False).alias("asks"))
    queries = rows.where("asks").select("id", "vector", every_shard.alias("shard"), F.lit(True).alias("asks"))
    sent = candidates.union(queries).repartition(shards, "shard").sortWithinPartitions("shard", "asks")

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held, tree, ids = None, [], None, None
        for batch in batches:
            for now, part in batch.groupby("shard", sort=False):
                if now != shard:
                    shard, held, tree = now, [], None
                asks = part["asks"].to_numpy(bool)
                if not asks.all():
                    held.append(part[~asks])
                if not asks.any() or not held:
                    continue
                if tree is None:
                    mine = pd.concat(held, ignore_index=True)
                    tree, ids = KdTree(matrix(mine["vector"], width)), mine["id"].to_numpy(np.int64)
                q, query_ids = matrix(part["vector"][asks], width), part["id"].to_numpy(np.int64)[asks]
                known = np.full(len(q), -np.inf)
                if len(sample) > k:
                    others = np.where(query_ids[:, None] == sample_ids, -np.inf, q @ sample.T)
                    known = np.partition(others, -k, axis=1)[:, -k]
                yield pd.DataFrame(search(tree, ids, q, query_ids, k, known), columns=["query_id", "id", "score"])

    found = sent.mapInPandas(answer, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")

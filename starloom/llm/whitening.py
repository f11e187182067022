"""Vectors projected on their principal components and scaled to unit variance.

Centred vectors are put into the row blocks of an MLlib ``BlockMatrix``. Its
transpose times itself gives the scatter matrix, whose few eigenvectors are found
on the driver, and a second block product projects all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starloom.llm.common import text_session, written
from starloom.llm.vectors import usable

#: Numbers in a block of rows (4 MB), and blocks that one task multiplies for the scatter matrix.
BLOCK_NUMBERS = 1 << 19
TASK_BLOCKS = 16
#: Components with less than this share of the largest variance are rounding errors.
LEAST_SHARE = 1e-12

MATRIX = StructType([StructField("matrix", MatrixUDT())])
MATRIX_TYPE = pa.struct([
    ("type", pa.int8()), ("numRows", pa.int32()), ("numCols", pa.int32()), ("colPtrs", pa.list_(pa.int32())),
    ("rowIndices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64())), ("isTransposed", pa.bool_()),
])


def centred_blocks(vectors: DataFrame, n: int, sums: np.ndarray) -> DataFrame:
    """Blocks of rows (x - S / n): block, rows, ids, deviations, values.

    ``vectors`` has the columns id and x (array<long>). Blocks are numbered by
    task and place, so numbers may be left out.
    """
    width = len(sums)
    size = max(1, BLOCK_NUMBERS // width)
    id_type = vectors.schema["id"].dataType.simpleString()

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, place = [], 0

        def block(rows: pd.DataFrame) -> pd.DataFrame:
            apart = n * np.array(rows["x"].tolist(), np.int64).reshape(-1, width) - sums  # exact
            squares = (apart.astype(object) ** 2).sum(axis=1)
            return pd.DataFrame([{
                "task": TaskContext.get().partitionId(), "place": place, "rows": len(rows), "ids": rows["id"].tolist(),
                "deviations": [Decimal(int(s)) for s in squares], "values": (apart / n).ravel(),
            }])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= size:
                rows = pd.concat(held, ignore_index=True)
                while len(rows) >= size:
                    yield block(rows[:size])
                    rows, place = rows[size:], place + 1
                held = [rows]
        if sum(map(len, held)):
            yield block(pd.concat(held, ignore_index=True))

    schema = f"task int, place int, rows int, ids array<{id_type}>, deviations array<decimal(38,0)>, values array<double>"
    blocks = written(vectors.mapInPandas(build, schema), "centred-blocks")
    places = blocks.agg(F.max("place") + 1).first()[0]
    return blocks.withColumn("block", F.col("task") * F.lit(places) + F.col("place"))


def block_matrix(blocks: DataFrame, n_blocks: int, size: int, width: int, across: int = 1, by_row: bool = True) -> BlockMatrix:
    """Row blocks (block, rows, values) as a distributed matrix with ``across`` of them side by side."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            none = pa.nulls(len(b), pa.list_(pa.int32()))
            fill = lambda value, kind: pa.array(np.full(len(b), value), kind)
            parts = [fill(1, pa.int8()), b["rows"], fill(width, pa.int32()), none, none, b["values"], fill(by_row, pa.bool_())]
            matrix = pa.StructArray.from_arrays(parts, fields=list(MATRIX_TYPE))
            yield pa.RecordBatch.from_arrays([b["i"], b["j"], matrix], ["i", "j", "matrix"])

    schema = StructType([*blocks.select(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j")).schema, *MATRIX])
    number = F.col("block").cast("long")
    placed = blocks.select(F.floor(number / across).alias("i"), (number % across).alias("j"), "rows", "values").mapInArrow(build, schema)
    made = callMLlibFunc("createBlockMatrix", placed.select(F.struct("i", "j"), "matrix"), size, width, -(-n_blocks // across) * size, across * width)
    return BlockMatrix(made, size, width)


def scatter(matrix: BlockMatrix, n_blocks: int) -> np.ndarray:
    """The transpose of a tall matrix times the matrix, added up over many tasks."""
    java = matrix.transpose()._java_matrix_wrapper  # the Python method has no argument for the number of splits
    product = java.call("multiply", matrix._java_matrix_wrapper._java_model, -(-n_blocks // TASK_BLOCKS))
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, most: int = 8, scale: int = 1024, offset: int = 100_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened components of every vector, one row each: id, component, n, deviation, whitened, explained, identity_error.

    Entries c become the integers x = floor(scale * c) + offset, so that n vectors
    x and their sums S are exact. ``deviation`` is the sum over dimensions of
    (n * x - S)^2 as decimal(38,0). ``whitened`` is x - S / n on the component's unit
    eigenvector, divided by its standard deviation; ``explained`` is the component's share of the
    variance. ``identity_error`` tells how far the covariance of all whitened
    rows is from the identity.

    Vectors that are null, empty, or hold null or non-finite entries take no part,
    nor do those of another length than most have (the longest, if tied). Up to
    ``most`` components are given; those without any variance are left out, so equal
    vectors alone give no rows. Repeated rows count and are given each time.
    """
    spark = text_session(vectors.sparkSession)
    whole = lambda c: F.floor(F.lit(float(scale)) * c.cast("double")).cast("long") + offset
    good = usable(F.col(vector_col)) & (F.size(vector_col) > 0)  # inside the column, since filters may be evaluated in any order
    fit = vectors.select(F.col(id_col).alias("id"), F.when(good, F.transform(vector_col, whole)).alias("x")).where("x IS NOT NULL")
    lengths = fit.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kinds = [vectors.schema[id_col].dataType.simpleString(), "int", "long", "decimal(38,0)", "double", "double", "double"]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds))
    if lengths is None:
        return spark.createDataFrame([], schema)
    width, n = lengths
    fit = fit.where(F.size("x") == width)
    by_place = fit.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("s")).collect()
    sums = np.array([s for _, s in sorted(by_place)], np.int64)

    blocks = centred_blocks(fit, n, sums)
    n_blocks, size = blocks.agg(F.max("block") + 1, F.max("rows")).first()
    values, axes = np.linalg.eigh(scatter(block_matrix(blocks, n_blocks, size, width), n_blocks) / n)
    values, axes = values[::-1], axes[:, ::-1]
    kept = int((values[:most] > max(values[0], 0) * LEAST_SHARE).sum())
    if not kept:
        return spark.createDataFrame([], schema)
    explained = values[:kept] / values.sum()
    projected, error = project(spark, blocks, axes[:, :kept] / np.sqrt(values[:kept]), n, n_blocks, size)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                yield pd.DataFrame(dict(zip(names, (
                    np.repeat(np.asarray(b.ids), kept), np.tile(np.arange(1, kept + 1), b.rows), n, np.repeat(np.asarray(b.deviations), kept),
                    np.reshape(b.values, (kept, b.rows)).T.ravel(), np.tile(explained, b.rows), error,
                ))))

    named = blocks.select("block", "rows", "ids", "deviations").join(projected, "block")
    return named.select("rows", "ids", "deviations", "values").mapInPandas(rows, schema)


def project(spark: SparkSession, blocks: DataFrame, whitening: np.ndarray, n: int, n_blocks: int, size: int) -> tuple[DataFrame, float]:
    """(block, values by column) of all rows times the whitening matrix, and how far their covariance is from the identity.

    MLlib deals the blocks of a product out to tasks as a grid, which would leave a
    tall matrix to few of them. The row blocks are therefore laid out as a square,
    and each of its columns meets a copy of the whitening matrix on the diagonal.
    """
    width, kept = whitening.shape
    across = int(np.ceil(np.sqrt(n_blocks)))
    one = Matrices.dense(width, kept, whitening.ravel(order="F").tolist())
    diagonal = BlockMatrix(spark.sparkContext.parallelize([((k, k), one) for k in range(across)], 1), width, kept)
    product = block_matrix(blocks, n_blocks, size, width, across).multiply(diagonal)
    found = callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b["block"], b["matrix"].field("numRows"), b["matrix"].field("values")], ["block", "rows", "values"])

    place = F.col("index._1") * across + F.col("index._2")
    found = found.toDF("index", "matrix").select(place.cast("long").alias("block"), "matrix")
    projected = written(found.mapInArrow(values, "block long, rows int, values array<double>"), "whitened-blocks")
    tall = block_matrix(projected, n_blocks, size, kept, by_row=False)
    error = float(np.abs(scatter(tall, n_blocks) / n - np.eye(kept)).max())
    return projected.select("block", "values"), error

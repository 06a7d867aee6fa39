"""Whiten embeddings: centre them, and scale them so that all their directions vary alike.

The rows are centred on exact sums, numbered and cut into the blocks of a Spark ``BlockMatrix``. The
transposed matrix times itself gives the scatter, which is as small as the number of dimensions. Its
eigenvectors, found locally, make the whitening matrix, and multiplying the rows by it projects them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import read_table

#: Rows to a block: 2 MB for 64 dimensions.
BLOCK_ROWS = 4096
#: Blocks that one task multiplies with each other's transpose, about.
BLOCKS_PER_TASK = 16
COMPONENTS = 32
#: Columns that travel with each row through the product: vec_id and its deviation, in halves, and whether vec_id is null.
CARRIED = 5
HALF = 1 << 32
SCHEMA = """vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double,
    identity_error double"""


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and x (array<bigint>) of each row whose vector has only finite entries.

    An entry c gives floor(64 * c) + 1,000,000. Vectors that are null, empty or not as long as most
    are left out. Repeated rows stay.
    """
    ok = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = embeddings.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & ~ok & (F.size("embedding") > 0))
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    x = F.transform("embedding", lambda c: F.floor(F.lit(64.0) * c.cast("double")) + 1_000_000)
    return rows.where(F.size("embedding") == (length["length"] if length else 0)).select("vec_id", x.alias("x"))


def _multiply(a: BlockMatrix, b: BlockMatrix, parts: int) -> BlockMatrix:
    """``a.multiply(b)`` with the products behind each block of the result made in ``parts`` tasks.

    Spark's Python method leaves this argument of the matrix out, and so puts all in one task.
    """
    product = a._java_matrix_wrapper.call("multiply", b._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, a.rowsPerBlock, b.colsPerBlock)


def _block_matrix(rows: DataFrame, n: int, sums: list[int]) -> tuple[BlockMatrix, int]:
    """The centred rows with their carried columns, and the number of blocks.

    A task's rows fill blocks of their own, so nothing is shuffled; the last block is filled up with
    zeros, which add nothing to the scatter. ``rows`` must keep its partitions.
    """
    counts = {r["part"]: r["count"] for r in rows.groupBy(F.spark_partition_id().alias("part")).count().collect()}
    first, n_blocks = {}, 0
    for part in sorted(counts):
        first[part], n_blocks = n_blocks, n_blocks + -(-counts[part] // BLOCK_ROWS)
    total, width = np.array(sums, np.int64), len(sums) + CARRIED

    def centre(batch: pd.DataFrame) -> np.ndarray:
        off = n * np.stack(batch["x"].to_numpy()).astype(np.int64) - total
        squares = [sum(v * v for v in row) for row in off.tolist()]
        keys = [0 if missing else int(k) for k, missing in zip(batch["vec_id"], batch["no_id"], strict=True)]
        carried = [(k // HALF, k % HALF, q // HALF, q % HALF) for k, q in zip(keys, squares, strict=True)]
        return np.column_stack([off / n, np.array(carried, float), 1.0 + batch["no_id"]])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, waiting = first.get(TaskContext.get().partitionId(), 0), np.zeros((0, width))
        for batch in batches:
            waiting = np.concatenate([waiting, centre(batch)])
            while len(waiting) >= BLOCK_ROWS:
                yield pd.DataFrame({"block": [block], "cells": [waiting[:BLOCK_ROWS].tobytes(order="F")]})
                block, waiting = block + 1, waiting[BLOCK_ROWS:]
        if len(waiting):
            full = np.concatenate([waiting, np.zeros((BLOCK_ROWS - len(waiting), width))])
            yield pd.DataFrame({"block": [block], "cells": [full.tobytes(order="F")]})

    keyed = rows.select(F.coalesce("vec_id", F.lit(0)).alias("vec_id"), F.col("vec_id").isNull().alias("no_id"), "x")
    blocks = keyed.mapInPandas(cut, "block int, cells binary").rdd.map(
        lambda r: ((r["block"], 0), DenseMatrix(BLOCK_ROWS, width, np.frombuffer(r["cells"])))
    )
    matrix = BlockMatrix(blocks, BLOCK_ROWS, width, n_blocks * BLOCK_ROWS, width)
    # Each product reads the blocks more than once, and bringing them from Python is slow.
    return matrix.persist(StorageLevel.MEMORY_AND_DISK), n_blocks


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of each vector: one row per vector and component.

    ``embeddings`` has vec_id and embedding; see ``whole_vectors`` for the rows that count. Columns:
    vec_id, component (from 1, by falling eigenvalue), n (vectors), deviation (the vector's squared
    distance from the mean, times n squared), whitened, explained (the component's share of the
    variance) and identity_error (how far the covariance of all ``whitened`` is from the identity, at
    most). Directions without variance give no component, so equal vectors give no rows.
    """
    spark = embeddings.sparkSession
    rows = whole_vectors(embeddings).checkpoint()
    n = rows.count()
    by_place = rows.select(F.posexplode("x").alias("place", "v")).groupBy("place").agg(F.sum("v").alias("sum"))
    sums = [r["sum"] for r in by_place.orderBy("place").collect()]
    nothing = spark.createDataFrame([], SCHEMA)
    if not n:
        return nothing
    matrix, n_blocks = _block_matrix(rows, n, sums)
    scatter = _multiply(matrix.transpose(), matrix, -(-n_blocks // BLOCKS_PER_TASK)).toLocalMatrix().toArray()
    covariance = scatter[: len(sums), : len(sums)] / n
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = int((values[:components] > max(values[0], 0) * len(sums) * np.finfo(float).eps).sum())
    if not kept:
        return nothing
    explained = (values[:kept] / np.trace(covariance)).tolist()

    width = kept + CARRIED
    whitening = np.zeros((len(sums) + CARRIED, width))
    whitening[: len(sums), :kept] = vectors[:, :kept] / np.sqrt(values[:kept])
    whitening[len(sums) :, kept:] = np.eye(CARRIED)
    factor = DenseMatrix(*whitening.shape, whitening.ravel(order="F"))
    factors = BlockMatrix(spark.sparkContext.parallelize([((0, 0), factor)], 1), *whitening.shape)
    projected = matrix.multiply(factors).blocks.map(lambda b: b[1].toArray())

    squares = projected.map(lambda y: y[:, :kept].T @ y[:, :kept]).treeReduce(np.add)
    error = float(np.abs(squares / n - np.eye(kept)).max())

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cells in batch["cells"]:
                y = np.frombuffer(cells).reshape(-1, width)
                y = y[y[:, -1] > 0]
                high, low, high_square, low_square, flag = y[:, kept:].astype(np.int64).T
                vec_id = pd.Series(high * HALF + low, dtype="Int64").mask(flag == 2)
                yield pd.DataFrame(
                    {
                        "vec_id": vec_id.repeat(kept).array,
                        "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(y)),
                        "n": n,
                        "deviation": np.repeat(high_square * HALF + low_square, kept),
                        "whitened": y[:, :kept].ravel(),
                        "explained": np.tile(explained, len(y)),
                        "identity_error": error,
                    }
                )

    cells = spark.createDataFrame(projected.map(lambda y: (bytearray(y.tobytes()),)), "cells binary")
    return cells.mapInPandas(spread, SCHEMA)


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened coordinates of all embeddings."""
    return whiten(read_table(spark, data_dir, "embeddings"))

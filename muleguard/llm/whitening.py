"""Whitened embeddings: uncorrelated components of variance one, the widest first.

The vectors are centred and cut into the blocks of a distributed ``BlockMatrix``.
Its transpose times itself gives the scatter of all dimensions, a small square
matrix whose eigenvectors are found on the driver; a second product of block
matrices projects every row. Only sums and matrices of the size of one vector, or
its square, leave the executors.

Vectors are put on a grid of 64 steps per unit first, as whole numbers. Sums and
deviations are then exact, whatever the order in which rows are added.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muleguard.llm.tables import read_table, stored
from muleguard.sources.tables import number_in_stored_order

GRID = 64
OFFSET = 1_000_000
COMPONENTS = 16
ROWS_PER_BLOCK = 1024
#: Blocks of rows whose products one task adds up.
BLOCKS_PER_TASK = 16
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, "
          "explained double, identity_error double")


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x): each vector on the grid, as longs. Rows whose vector is null or
    empty, or holds a null, NaN or infinite entry, are left out."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    return (embeddings.where((F.size(value) > 0) & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(value, lambda c: F.floor(c * GRID).cast("long") + OFFSET).alias("x")))


def of_usual_length(vectors: DataFrame) -> DataFrame:
    """The vectors of the commonest length, the shorter of two equally common ones."""
    lengths = vectors.groupBy(F.size("x").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    return vectors.where(F.size("x") == (usual["length"] if usual else 0))


def _times(left: BlockMatrix, right: BlockMatrix, parts: int) -> BlockMatrix:
    """The product, its sums over the shared dimension spread over ``parts`` tasks.
    ``BlockMatrix.multiply`` has this argument in Scala only; without it, all blocks
    behind one block of the result meet in one task."""
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _covariance(rows: BlockMatrix, n: int) -> np.ndarray:
    parts = max(1, -(-n // (ROWS_PER_BLOCK * BLOCKS_PER_TASK)))
    return _times(rows.transpose(), rows, parts).toLocalMatrix().toArray() / n


def _blocks(numbered: DataFrame, moved: Column, n: int, width: int) -> BlockMatrix:
    """Rows (row, x) as a block matrix of their centred values ``moved`` / n."""
    centred = F.transform(moved, lambda c: c / F.lit(float(n)))
    rows = numbered.select("row", array_to_vector(centred).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(rows, "vector"))
    return matrix.toBlockMatrix(ROWS_PER_BLOCK, width)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector of ``vectors`` (vec_id long, x array<long>) and component.

    Mean and covariance are those of the distinct vectors, so copies of one vector
    do not pull the axes towards it; every row is projected. Columns: ``component``
    from 1, by falling variance; ``n``, the distinct vectors; ``deviation``, the
    squared distance of n * x from the sum of the distinct vectors, null beyond the
    range of a long; ``whitened``, the value on that component; ``explained``, the
    component's share of the variance; ``identity_error``, how far the covariance of
    the whitened distinct vectors is from the identity at most.

    Directions without variance have no component, so a table whose vectors are all
    equal, or an empty one, gives no rows. Vectors of an unusual length are left out.
    """
    spark = vectors.sparkSession
    rows = stored(of_usual_length(vectors), "vectors")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    sums = distinct.select(F.posexplode("x").alias("dimension", "value")).groupBy("dimension").agg(
        F.sum("value").alias("total"), F.count("value").alias("n")).orderBy("dimension").collect()
    if not sums:
        return spark.createDataFrame([], RESULT)
    n, width = sums[0]["n"], len(sums)
    totals = F.array(*[F.lit(r["total"]) for r in sums])
    moved = F.zip_with("x", totals, lambda x, total: x * F.lit(n) - total)

    fitted = _blocks(number_in_stored_order(distinct, "row"), moved, n, width)
    values, axes = np.linalg.eigh(_covariance(fitted, n))
    widest = np.argsort(-values, kind="stable")[:components]
    widest = widest[values[widest] > values.max() * width * np.finfo(float).eps * 16]
    if not len(widest):
        return spark.createDataFrame([], RESULT)
    k, explained = len(widest), values[widest] / values.sum()
    axes = axes[:, widest] / np.sqrt(values[widest])
    scale = BlockMatrix(spark.sparkContext.parallelize(
        [((0, 0), Matrices.dense(width, k, axes.ravel(order="F").tolist()))], 1), width, k)
    error = float(np.abs(_covariance(_times(fitted, scale, 1), n) - np.eye(k)).max())

    numbered = number_in_stored_order(rows, "row")
    projected = _times(_blocks(numbered, moved, n, width), scale, 1).toIndexedRowMatrix().rows
    values_of = spark.createDataFrame(projected.map(lambda r: (r.index, r.vector.toArray().tolist())),
                                      "row long, whitened array<double>")
    wide = F.transform(moved, lambda c: c.cast("decimal(19,0)") * c.cast("decimal(19,0)"))
    deviation = F.aggregate(wide, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)"))
    return (numbered.select("row", "vec_id", deviation.try_cast("long").alias("deviation"))
            .join(values_of, "row")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.element_at(F.array(*[F.lit(float(e)) for e in explained]), F.col("place") + 1)
                    .alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable row of the table ``embeddings`` on its first 16 whitened components."""
    return whiten(grid_vectors(read_table(spark, base_dir, "embeddings")))

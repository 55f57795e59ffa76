"""Whitened embeddings, computed with distributed block matrices."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import stored

#: Entries are rounded down to steps of 1/SCALE, so that their sums are exact in any order.
SCALE = 1024
#: Rows of a block, unless the matrix would have more than MOST_BLOCKS.
BLOCK_ROWS = 1024
MOST_BLOCKS = 50_000
#: Tasks that share the sum over all rows.
SUM_SPLITS = 256


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """The rows with a finite vector of the most common length, in whole steps, with a stable ``_row``."""
    entries = F.col(vector_col).cast("array<double>")
    whole = F.transform(entries, lambda c: F.floor(c * SCALE).cast("long"))
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = stored(
        vectors.where(entries.isNotNull() & (F.size(entries) > 0) & finite)
        .select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("vec_id"), whole.alias("x")),
        "usable-vectors",
    )
    common = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return rows.where(F.size("x") == (common["d"] if common else 0))


def _numbered(rows: DataFrame) -> DataFrame:
    """The rows with ``index``, which counts from 0 without gaps. One number per partition passes through the driver."""
    part = F.shiftright("_row", 33)
    sizes = sorted(rows.groupBy(part.alias("part")).agg(F.max("_row").alias("last")).collect())
    starts, at = [], 0
    for r in sizes:
        starts.append((r["part"], at))
        at += r["last"] - (r["part"] << 33) + 1
    starts = rows.sparkSession.createDataFrame(starts, "part long, first long")
    return rows.withColumn("part", part).join(F.broadcast(starts), "part").withColumn(
        "index", F.col("first") + F.col("_row") - F.shiftleft("part", 33))


def _scatter(rows: BlockMatrix) -> np.ndarray:
    """The transposed matrix times the matrix.

    The Python method has no argument for the splits of the inner dimension. Without
    them, one task would take all rows, because the product is a single block.
    """
    splits = min(SUM_SPLITS, -(-rows.numRows() // rows.rowsPerBlock))
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project vectors on their principal components, scaled to unit variance.

    Returns a row per vector: ``vec_id``, ``n`` (vectors in all), ``deviation`` (the
    exact sum over dimensions of ``(n * x - sum(x)) ** 2``, with entries x in steps of
    1/1024, as a decimal), ``whitened`` (an array with a value per component, by
    falling variance), ``explained`` (each component's share of the total variance)
    and ``identity_error`` (the largest difference between the covariance of
    ``whitened`` and the identity).

    The centred rows are indexed into a distributed matrix of row blocks. Its
    transpose times itself gives the scatter matrix, whose eigenvectors are found on
    the driver. The matrix times the whitening matrix gives the projection.

    Vectors that are null or empty or hold null or non-finite entries are left out,
    and so are those of another length than most. Repeated rows count each.
    Components without variance are left out, so that equal vectors, a single
    vector and an empty table give an empty result.
    """
    spark = vectors.sparkSession
    nothing = spark.createDataFrame(
        [], f"vec_id {vectors.schema[id_col].dataType.simpleString()}, n long, deviation decimal(38,0), "
        "whitened array<double>, explained array<double>, identity_error double")
    rows = _usable(vectors, id_col, vector_col)
    totals = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s"), F.count("col").alias("n")).orderBy("pos").collect()
    if not totals:
        return nothing
    n, sums, d = totals[0]["n"], F.lit([r["s"] for r in totals]), len(totals)

    off = F.zip_with("x", sums, lambda x, s: x * n - s)  # exact, and n times the distance from the mean
    exact = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda a, c: (a + c.cast("decimal(19,0)") * c.cast("decimal(19,0)")).cast("decimal(38,0)"))
    numbered = _numbered(rows)
    centred = numbered.select("index", array_to_vector(F.transform(off, lambda c: c.cast("double") / n)).alias("vector"))
    last = numbered.agg(F.max("index")).first()[0]
    block = max(BLOCK_ROWS, -(-(last + 1) // MOST_BLOCKS))
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), last + 1, d).toBlockMatrix(block, d)

    variance, axes = np.linalg.eigh(_scatter(blocks) / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    k = min(components, int((variance > 1e-12 * max(variance[0], 1e-300)).sum()))
    if not k:
        return nothing
    whitening = axes[:, :k] / np.sqrt(variance[:k])
    whitening = spark.sparkContext.parallelize([((0, 0), Matrices.dense(d, k, whitening.ravel(order="F").tolist()))], 1)
    projected = blocks.multiply(BlockMatrix(whitening, d, k)).toIndexedRowMatrix().rows
    projected = stored(
        spark.createDataFrame(projected.map(lambda r: (r.index, r.vector.toArray().tolist())), "index long, whitened array<double>"),
        "whitened-vectors",
    )
    z = [F.col("whitened")[i] for i in range(k)]
    # Rows that are missing in the matrix come back as zeros, which add nothing to the sums.
    moments = np.array(projected.agg(*[F.sum(v) for v in z], *[F.sum(a * b) for a in z for b in z]).first()) / n
    mean, square = moments[:k], moments[k:].reshape(k, k)
    error = float(np.abs(square - np.outer(mean, mean) - np.eye(k)).max())
    return numbered.select("index", "vec_id", F.lit(n).cast("long").alias("n"), exact.alias("deviation")).join(projected, "index").select(
        "vec_id", "n", "deviation", "whitened", F.lit((variance[:k] / variance.sum()).tolist()).alias("explained"),
        F.lit(error).alias("identity_error"))

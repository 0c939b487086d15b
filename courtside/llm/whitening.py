"""Whiten embeddings: project them on their principal components, each with variance one."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import cut_lineage

OFFSET = 1_000_000
BLOCK_ROWS = 1024
LONGEST = 2**62


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``index``, counted from 0 without gaps."""
    placed = cut_lineage(rows.withColumn("id", F.monotonically_increasing_id()))
    placed = placed.withColumns({"part": F.shiftright("id", 33), "place": F.col("id").bitwiseAND((1 << 33) - 1)})
    parts = sorted(placed.groupBy("part").count().collect())
    starts = np.cumsum([0, *(n for _, n in parts)]).tolist()
    first = rows.sparkSession.createDataFrame([(p, k) for (p, _), k in zip(parts, starts)], "part long, first long")
    return placed.join(F.broadcast(first), "part").withColumn("index", F.col("first") + F.col("place"))


def block_matrix(rows: DataFrame) -> BlockMatrix:
    """The rows of ``rows(index, values)`` as a matrix dealt out in blocks."""
    vectors = rows.select("index", array_to_vector("values").alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector")).toBlockMatrix(BLOCK_ROWS, BLOCK_ROWS)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """Its transpose times the matrix itself; as many tasks share the sum over the rows as there are 64 blocks."""
    flipped, splits = matrix.transpose(), 1 + matrix.numRows() // (64 * BLOCK_ROWS)
    product = flipped._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, int(splits))
    return BlockMatrix(product, BLOCK_ROWS, BLOCK_ROWS).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) for ``vectors(vec_id, x)``.

    ``x`` is an array of integers, of one length in all rows.  ``whitened`` is
    the row on the first ``components`` principal components, each scaled to
    variance one over all rows (divisor n); ``explained`` their shares of the
    total variance.  ``deviation`` is the squared distance of n * x from the sum of all rows, exact,
    and null if it exceeds a long.  ``identity_error`` is the greatest entry by
    which the covariance of the result differs from the identity.

    Components without variance are left out, so one row, or equal rows only,
    give empty arrays.  Null vectors take no part, repeated rows count each, null
    ids keep their rows and extra columns are ignored.  No rows give no rows.
    """
    rows = numbered(vectors.select("vec_id", "x").where("x is not null"))
    size = rows.agg(F.count("*"), F.max(F.size("x"))).first()
    n, width = size[0], size[1] or 0
    each = [F.col("x")[k] for k in range(width)]
    sums, spread = [], 0
    if n:
        found = rows.agg(*(f(x) for x in each for f in (F.sum, F.min, F.max))).first()
        sums = list(found[::3])
        spread = max(max(n * high - s, s - n * low) for s, low, high in zip(*(found[k::3] for k in range(3))))
    # whole numbers as long as they fit, decimals beyond
    kind = "long" if width * spread**2 < LONGEST else "decimal(38,0)"
    total = F.array(*(F.lit(s).cast(kind) for s in sums)) if sums else F.expr("array(0L)")
    apart = F.zip_with("x", total, lambda x, s: x.cast(kind) * F.lit(n).cast(kind) - s)
    square = F.aggregate("apart", F.lit(0).cast(kind), lambda t, x: (t + x * x).cast(kind))
    centred = rows.withColumn("apart", apart).select(
        "vec_id",
        "index",
        square.try_cast("long").alias("deviation"),
        F.transform("apart", lambda x: x.cast("double") / max(n, 1)).alias("values"),
    )
    centred = cut_lineage(centred)
    spark = vectors.sparkSession
    if not spread:
        whitened, shares, error = centred.select("index", F.expr("array()").cast("array<double>").alias("w")), [], 0.0
    else:
        matrix = block_matrix(centred)
        values, axes = np.linalg.eigh(scatter(matrix) / n)
        # rounding leaves a trace of variance where there is none
        kept = [k for k in np.argsort(-values)[:components] if values[k] > values.max() * 1e-12]
        projection = axes[:, kept] / np.sqrt(values[kept])
        local = Matrices.dense(*projection.shape, projection.ravel("F"))
        right = BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), BLOCK_ROWS, BLOCK_ROWS)
        product = matrix.multiply(right)
        error = float(abs(scatter(product) / n - np.eye(len(kept))).max())
        shares = (values[kept] / values.sum()).tolist()
        found = callMLlibFunc("getIndexedRows", product.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
        whitened = found.select("index", vector_to_array("vector").alias("w"))
    return centred.join(whitened, "index").select(
        "vec_id",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.col("w").alias("whitened"),
        F.array(*map(F.lit, shares)).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def quantised(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x) with every entry c as floor(64 c) + OFFSET; rows with null or non-finite ones go."""
    values = embeddings.select("vec_id", F.transform("embedding", lambda c: c.cast("double")).alias("v"))
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return values.where(finite).select("vec_id", F.transform("v", lambda c: F.floor(c * 64) + OFFSET).alias("x"))


def whitening_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the first 32 principal components, one row for each."""
    found = whiten(quantised(spark.read.parquet(f"{source_dir}/embeddings.parquet")))
    pairs = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "pair")
    return found.select("vec_id", "n", "deviation", "identity_error", pairs).select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        "n",
        "deviation",
        "pair.whitened",
        "pair.explained",
        "identity_error",
    )

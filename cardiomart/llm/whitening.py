"""Whitening of embeddings by shifted Cholesky QR over distributed Gram matrices.

The centred vectors are the rows of a tall matrix X = QR. Each pass sums the
Gram matrix of the rows as orthogonalised so far, takes its Cholesky factor and
solves the rows against it; a small shift keeps the first factor defined
however uneven the directions are, and later passes mend what it left. The
product of the factors is R, whose singular vectors and values are the
principal components and their spreads. Only matrices of the size of one Gram
matrix reach the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiomart.llm.threshold_search import padded
from cardiomart.sources.store import shared_root

#: The most passes over the vectors; three are enough unless directions are nearly dependent.
PASSES = 6
ROUNDING = np.finfo(np.float64).eps / 2


class Centre:
    """Centred rows of whole-number vectors: the mean is split into a whole part and a rest, so nothing is rounded twice."""

    def __init__(self, n: int, sums: list[int]):
        self.whole = np.array([s // n for s in sums], np.int64)
        self.rest = np.array([s % n / n for s in sums])

    def __call__(self, vectors: pa.Array | pd.Series) -> np.ndarray:
        flat = vectors.flatten().to_numpy() if isinstance(vectors, pa.Array) else np.concatenate(vectors.to_list())
        return (flat.reshape(len(vectors), -1) - self.whole) - self.rest


def gram(vectors: DataFrame, rows) -> np.ndarray:
    """The sum of outer products of ``rows(column)`` over the whole table; tasks sum their own rows first."""
    def outer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            made = rows(batch.column(0))
            total = total + made.T @ made
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["i", "row"])

    sums = (vectors.mapInArrow(outer, "i int, row array<double>")
            .groupBy("i").agg(vector_to_array(Summarizer.sum(array_to_vector("row"))).alias("row")))
    return np.array([r["row"] for r in sorted(sums.collect())])


def cholesky(matrix: np.ndarray, shift: float) -> np.ndarray:
    """The upper factor of ``matrix`` with ``shift`` on its diagonal, or the next tenfold shift that makes it definite."""
    while True:
        try:
            return np.linalg.cholesky(matrix + shift * np.eye(len(matrix))).T
        except np.linalg.LinAlgError:
            shift *= 10


def triangular_factor(vectors: DataFrame, centre: Centre, n: int) -> np.ndarray:
    """R of the QR decomposition of the centred vectors."""
    factors: list[np.ndarray] = []

    def orthogonalised(column: pa.Array) -> np.ndarray:
        rows = centre(column).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows.T

    product = None
    while len(factors) < PASSES:
        now = gram(vectors, orthogonalised)
        dims = len(now)
        if factors and np.abs(now - np.eye(dims)).max() < 1e-12:
            break
        size = np.trace(now)
        if not size:
            return now
        # The first shift outweighs the rounding of sums over n rows, later ones that of the factor alone.
        factor = cholesky(now, (11 * (n * dims if not factors else 0) + dims * (dims + 1)) * ROUNDING * size / (1 if not factors else dims))
        product = factor if product is None else factor @ product
        factors.append(factor)
    return product


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Every row of ``vectors`` on the leading principal components, scaled to unit variance.

    ``vector_col`` is an array of whole numbers, such as embeddings on a grid; a
    table's copies of a vector count once in means and covariances. One row per
    row and component: ``id_col``; ``component``, from 1 by falling variance;
    ``n``, the distinct vectors; ``deviation``, the exact sum of squares of n times
    the vector minus the sum of all, null beyond a long; ``whitened``;
    ``explained``, the component's share of the variance; ``identity_error``, how far
    the covariance of ``whitened`` is from the identity.

    Rows without a vector are left out. Missing components at the end of a
    vector count as 0. Directions without variance are no components, so a
    table of equal vectors, or an empty one, gives no rows.
    """
    spark = vectors.sparkSession
    rows = padded(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where("vector is not null"), "vector")
    path = f"{shared_root(spark)}/whitening-{uuid.uuid4().hex}"
    rows.select("vector").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    sums = {r["pos"]: r for r in distinct.select(F.posexplode("vector")).groupBy("pos").agg(
        F.count("*").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect()}
    n, totals = (sums[0]["n"] if sums else 0), [int(sums[i]["total"]) for i in range(len(sums))]

    kept, scale, share, error = 0, None, [], 0.0
    if n:
        centre = Centre(n, totals)
        _, spreads, directions = np.linalg.svd(triangular_factor(distinct, centre, n))
        kept = min(components, int((spreads > spreads[0] * len(totals) * 1e-14).sum()))
    if kept:
        directions = directions[:kept] * np.where(directions[:kept].sum(axis=1, keepdims=True) < 0, -1, 1)
        scale = (directions * (np.sqrt(n) / spreads[:kept, None])).T
        share = (spreads[:kept]**2 / (spreads**2).sum()).tolist()
        error = float(np.abs(gram(distinct, lambda column: centre(column) @ scale) / n - np.eye(kept)).max())

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        return pd.Series(list(centre(column) @ scale))

    number = "decimal(38,0)"
    off = F.zip_with("vector", F.array(*[F.lit(str(t)).cast(number) for t in totals]), lambda x, total: F.lit(n).cast(number) * x.cast(number) - total)
    deviation = F.aggregate(off, F.lit(0).cast(number), lambda sum_, x: F.try_add(sum_, F.try_multiply(x, x).cast(number)).cast(number))
    whitened = project("vector") if kept else F.array().cast("array<double>")
    placed = rows.select("id", deviation.try_cast("long").alias("deviation"), whitened.alias("whitened"))
    return (placed.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.array(*map(F.lit, share)).cast("array<double>"), "at").alias("explained"), F.lit(error).alias("identity_error")))

"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

The centred vectors are bidiagonalised step by step.  Each step is one pass
over the rows, which multiplies them by a direction and the result by their
transpose; the driver only sees sums as long as a vector.  The singular
values and vectors of the small bidiagonal matrix then give the deviations
and directions of the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.batches import map_batches
from .ordering import written

COMPONENTS = 32
#: Parts of the largest deviation: a direction below the first is constant but for rounding, a product below the second is zero.
LEAST_DEVIATION = 1e-10
ZERO = 1e-13
CONVERGED = 1e-15


def matrix(vectors: pa.Array) -> np.ndarray:
    """The rows of a batch of lists of equal length."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1)


def column_sums(rows: DataFrame, function: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of what ``function`` makes of each batch of vectors, an array of fixed length."""
    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = function(matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    parts = map_batches(rows.select("vector"), partial_sum, f"part array<{kind}>")
    sums = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    return np.array([r.total for r in sorted(sums, key=lambda r: r.pos)])


def orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The part of a vector at right angles to an orthonormal basis; the second round removes what rounding left."""
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def principal_directions(rows: DataFrame, n: int, sums: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, float]:
    """(singular values of the centred rows, their directions as columns, sum of all squared singular values).

    With the centred rows as matrix A, step k finds unit vectors v and u so
    that A v is a mix of the last two u, and A'u one of the last two v.  The
    vectors u are as long as the table; they are held as A w with a short w,
    which lets a single pass give a new u, its products with all earlier ones
    for reorthogonalisation, and A'u.  The steps end when the wanted
    directions are exact and what is left of A cannot hold a stronger one.
    """
    size = len(sums)
    random = np.random.default_rng(0)
    v = random.standard_normal(size)
    v /= np.linalg.norm(v)
    right, left, back = np.zeros((size, 0)), np.zeros((size, 0)), np.zeros((size, 0))
    small, beta = np.zeros((size, size)), 0.0
    for k in range(size):
        w = v - (beta * left[:, -1] if k else 0)

        def products(x: np.ndarray) -> np.ndarray:
            centred = (n * x - sums) / n
            u = centred @ w
            return np.concatenate([[(centred ** 2).sum(), u @ u], (centred @ left).T @ u, u @ centred])

        got = column_sums(rows, products)
        total, squared, overlap, z = got[0], got[1], got[2:2 + k], got[2 + k:]
        right = np.column_stack([right, v])
        w, z = w - left @ overlap, z - back @ overlap
        alpha = max(0.0, squared - overlap @ overlap) ** 0.5
        if alpha <= ZERO * total ** 0.5:
            alpha, w, z = 0.0, np.zeros(size), np.zeros(size)
        else:
            w, z = w / alpha, z / alpha
        left, back = np.column_stack([left, w]), np.column_stack([back, z])
        small[k, k] = alpha
        rest = orthogonal(z - alpha * v, right)
        beta = float(np.linalg.norm(rest))
        ends, values, turned = np.linalg.svd(small[:k + 1, :k + 1])
        if k + 1 == size or (k + 1 >= wanted and total - (small ** 2).sum() < values[wanted - 1] ** 2
                             and (beta * np.abs(ends[k, :wanted])).max() <= CONVERGED * values[0]):
            break
        if beta <= ZERO * total ** 0.5:
            beta, rest = 0.0, orthogonal(random.standard_normal(size), right)
        v = rest / np.linalg.norm(rest)
        small[k, k + 1] = beta
    return values, right @ turned.T, total


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The vectors of a table in whitened components, one row for each vector and component.

    Returns ``key, component, n, deviation, whitened, explained,
    identity_error``: the number of vectors, n² times the squared distance of
    the vector from the mean (exact for whole numbers; null if too large for
    a long), the value of the component, the share of the variance that the
    component explains, and how far the covariance of all whitened values is
    from the identity matrix.

    Vectors that are null or hold null or non-finite entries are left out, as
    are those whose length is not the most common one.  Repeated rows count
    each.  Components without variance are left out, so equal vectors or an
    empty table give an empty result.  Other columns are ignored.
    """
    whole = vectors.schema[column].dataType.elementType.typeName() in ("long", "integer", "short", "byte")
    kind = "bigint" if whole else "double"
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = written(vectors.select(F.col(key), F.col(column).cast(f"array<{kind}>").alias("vector")).where(finite), "vectors")
    key_kind = rows.schema[key].dataType.simpleString()
    common = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    n, size = (common["count"], common["size"]) if common else (0, 0)
    rows = rows.where(F.size("vector") == size)
    sums = column_sums(rows, lambda x: x.sum(axis=0), kind) if n else np.zeros(0)
    values, directions, total = principal_directions(rows, n, sums, min(components, size)) if n else (sums, sums, 0.0)
    kept = int((values[:components] > LEAST_DEVIATION * max(values, default=0)).sum())
    scaled = directions[:, :kept] / values[:kept] * n ** 0.5 if kept else np.zeros((size, 0))

    def moments(x: np.ndarray) -> np.ndarray:
        white = (n * x - sums) / n @ scaled
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            distance = n * matrix(batch.column("vector")) - sums
            deviation = (distance ** 2).sum(axis=1)
            too_large = (distance.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63 if whole else np.zeros(len(distance), bool)
            white = distance / n @ scaled
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1) * kept, pa.int32()), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(deviation, mask=too_large), lists], [key, "deviation", "white"])

    error = 0.0
    if kept:
        got = column_sums(rows, moments) / n
        error = float(np.abs(got[kept:].reshape(kept, kept) - np.outer(got[:kept], got[:kept]) - np.eye(kept)).max())
    white = map_batches(rows.where(F.lit(kept > 0)), project, f"{key} {key_kind}, deviation {kind}, white array<double>")
    shares = F.lit([float(v * v / total) for v in values[:kept]] or [0.0])
    return white.select(key, "deviation", F.posexplode("white").alias("at", "whitened")).select(
        key, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))

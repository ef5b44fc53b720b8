import numpy as np
import pytest

from dockline.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<{}>, label int, component string, n int"


def rows_of(vectors):
    return [(i, None if v is None else list(v), 1, "x", 2) for i, v in enumerate(vectors)]


def check(spark, vectors, kind, components=32):
    """Compare with a dense decomposition; returns the number of components."""
    frame = whiten(spark.createDataFrame(rows_of(vectors), SCHEMA.format(kind)), components=components)
    kept = [i for i, v in enumerate(vectors) if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and len(v) == 6]
    x = np.array([vectors[i] for i in kept])
    n = len(x)
    centred = (n * x - x.sum(axis=0)) / n
    values = np.linalg.svd(centred, compute_uv=False)
    got = sorted(frame.collect(), key=lambda r: (r.vec_id, r.component))
    k = len(got) // n
    assert [r.vec_id for r in got[::k]] == kept and [r.component for r in got[:k]] == list(range(1, k + 1)) and {r.n for r in got} == {n}
    assert np.allclose([r.explained for r in got[:k]], (values ** 2 / (values ** 2).sum())[:k], rtol=1e-9)
    assert max(r.identity_error for r in got) < 1e-9
    assert np.allclose([r.deviation for r in got[::k]], ((n * x - x.sum(axis=0)) ** 2).sum(axis=1), rtol=0 if kind == "bigint" else 1e-9)
    white = np.array([r.whitened for r in got]).reshape(n, k)
    covariance = centred.T @ centred / n
    directions = centred.T @ white / n / np.array([r.explained for r in got[:k]]) ** .5 / np.trace(covariance) ** .5
    assert np.allclose(directions.T @ directions, np.eye(k), atol=1e-9)
    assert np.allclose(covariance @ directions, directions * [r.explained * np.trace(covariance) for r in got[:k]], atol=1e-9 * np.trace(covariance))
    return k


def test_whole_numbers_far_from_zero(spark):
    random = np.random.default_rng(1)
    vectors = (random.standard_normal((300, 6)) * [9, 7, 5, 4, 3, 2] * 20).astype(int) + 1_000_000
    vectors = [v.tolist() for v in vectors]
    assert check(spark, [*vectors, vectors[0], vectors[0], None, [None] * 6, [1, 2], []], "bigint") == 6


def test_fractions_with_constant_and_equal_directions(spark):
    random = np.random.default_rng(2)
    vectors = random.standard_normal((200, 6))
    vectors[:, 4], vectors[:, 5] = 3.5, vectors[:, 0] * 2
    assert check(spark, [*vectors.tolist(), [float("nan")] * 6, [float("inf")] * 6], "double") == 4
    corners = [[s * (i == j) * 1.0 for j in range(6)] for i in range(6) for s in (1, -1)]
    assert check(spark, corners, "double") == 6
    assert check(spark, vectors.tolist(), "double", components=2) == 2


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_nothing_varies(spark, vectors):
    assert whiten(spark.createDataFrame(rows_of(vectors), SCHEMA.format("double"))).count() == 0

"""Whitening against one NumPy computation over all vectors, which are random numbers."""

import numpy as np
import pytest

from quotelens.llm import whitening

SCHEMA = "id int, vector array<float>, n string"


def made_up_rows() -> list:
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(40, 6)).astype(np.float32).tolist()
    odd = [None, [], [1.0, None] + [0.0] * 4, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    return [(i, v, "clash") for i, v in enumerate(vectors + vectors[:1] * 30 + odd + vectors[5:9])]


@pytest.mark.parametrize("count_copies", [False, True])
def test_against_numpy(spark, tmp_path, count_copies):
    rows = made_up_rows()
    usable = {i: np.floor(np.array(v, float) * 256).astype(int) for i, v, _ in rows
              if v and all(c is not None and np.isfinite(c) for c in v)}
    x = np.array(list(usable.values()))
    x = x if count_copies else np.unique(x, axis=0)
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), "vector", str(tmp_path), count_copies=count_copies).collect()
    assert sorted(r.id for r in found) == sorted(usable)
    for r in found:
        own = usable[r.id]
        assert (r.n, r.deviation) == (n, int(((n * own - sums) ** 2).sum()))
        assert np.allclose(np.abs(r.whitened), np.abs((own - sums / n) @ axes[:, :4] / np.sqrt(values[:4])))
        assert np.allclose(r.explained, values[:4] / values.sum()) and r.identity_error < 1e-9


def test_components_without_variance_are_null(spark, tmp_path):
    rows = [(1, [1.0, 2.0, 0.0], ""), (2, [2.0, 2.0, 0.0], ""), (3, [1.0, 2.0, 0.0], "")]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), "vector", str(tmp_path / "a")).collect()
    assert all(abs(abs(r.whitened[0]) - 1) < 1e-9 and r.whitened[1:] == [None, None] for r in found)
    same = whitening.whiten(spark.createDataFrame(rows[:1], SCHEMA), "vector", str(tmp_path / "b")).collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(1, 0, [None] * 3)]


def test_empty_tables_and_mixed_lengths(spark, tmp_path):
    empty = whitening.whiten(spark.createDataFrame([], SCHEMA), "vector", str(tmp_path / "a"))
    assert empty.collect() == [] and empty.columns == ["id", "vector", *whitening.RESULTS]
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whitening.whiten(spark.createDataFrame([(1, [1.0], ""), (2, [1.0, 2.0], "")], SCHEMA), "vector", str(tmp_path / "b"))


def test_deviations_beyond_a_long_are_null():
    x = np.array([[2**40], [1]])
    assert whitening._squared_deviation(x, 2, [2**40 + 1]) == [None, None]
    assert whitening._squared_deviation(np.array([[2**30], [1]]), 2, [2**30 + 1]) == [(2**30 - 1) ** 2] * 2

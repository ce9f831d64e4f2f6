"""Whitened vectors against plain numpy on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tallyloom.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, vector array<long>, component string"


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_components_match_numpy(spark, weigh_copies):
    draw = np.random.default_rng(3)
    plain = (draw.normal(size=(60, 5)) @ draw.normal(size=(5, 5)) * 40).astype(int)
    copied = np.concatenate([plain, np.repeat(plain[:1], 200, axis=0)])         # one vector is most of the rows
    rows = [(i, [int(c) for c in v], "x") for i, v in enumerate(copied)] + [(None, None, "x"), (900, None, None)]
    got = whitened_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), 3, weigh_copies)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    found = {(r["vec_id"], r["component"]): r for r in got.collect()}
    assert len(found) == got.count() == 3 * len(copied)

    fit = copied if weigh_copies else np.unique(plain, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    for component in (1, 2, 3):
        want = (copied - fit.mean(axis=0)) @ axes[:, -component] / np.sqrt(values[-component])
        have = np.array([found[i, component]["whitened"] for i in range(len(copied))])
        assert np.allclose(have * np.sign(have[1] * want[1]), want)
        assert found[0, component]["explained"] == pytest.approx(values[-component] / values.sum())
    deviation = ((len(fit) * copied - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert [found[i, 1]["deviation"] for i in range(len(copied))] == deviation.tolist()
    assert {r["n"] for r in found.values()} == {len(fit)} and found[0, 1]["identity_error"] < 1e-9


def test_vectors_without_spread_and_of_odd_lengths(spark):
    def result(*vectors):
        rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA)
        return sorted((r["vec_id"], r["component"], r["whitened"], r["explained"]) for r in whitened_vectors(rows).collect())

    assert result([3, 4], [3, 4]) == [(0, 1, None, None), (0, 2, None, None), (1, 1, None, None), (1, 2, None, None)]
    uneven = result([2], [0, 0], [])                    # filled up with zeros: two of them are equal
    assert [abs(w) for _, c, w, _ in uneven if c == 1] == pytest.approx([1, 1, 1])
    assert all(w is None for _, c, w, _ in uneven if c == 2)
    assert result([]) == [] and result(None) == []
    assert whitened_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_squares_beyond_a_long_are_null(spark):
    rows = spark.createDataFrame([(0, [1 << 40], "x"), (1, [0], "x")], SCHEMA)
    assert [r["deviation"] for r in whitened_vectors(rows).collect()] == [None, None]

"""Spectral clusters against an exact decomposition, and on shapes that k-means can't tell apart."""

import numpy as np
import pytest
from tessera.operators.spectral import _product, leading_vectors, normalized, spectral_groups


def test_eigenvalues_equal_an_exact_decomposition(spark):
    rng = np.random.default_rng(5)
    group = np.arange(90) % 3
    weight = np.where(group[:, None] == group, rng.uniform(0.5, 1, (90, 90)), rng.uniform(0, 0.03, (90, 90)))
    weight = np.triu(weight, 1) + np.triu(weight, 1).T
    edges = spark.createDataFrame([(i, j, float(weight[i, j])) for i in range(90) for j in range(i)],
                                  "src long, dst long, weight double")
    vectors, values = leading_vectors(normalized(edges), 3)
    degree = weight.sum(axis=1)
    scaled = weight / np.sqrt(degree[:, None] * degree)
    assert np.allclose(values, np.linalg.eigvalsh(scaled)[::-1][:3], atol=1e-8)
    x = np.array([r.x for r in vectors.orderBy("node").collect()])
    assert np.allclose(x.T @ x, np.eye(3), atol=1e-8) and np.allclose(scaled @ x, x * values, atol=1e-5)
    assert len({(r.node % 3, r.cluster) for r in spectral_groups(edges, 3).collect()}) == 3


def test_neighbours_send_plain_sums(spark, capsys):
    edges = normalized(spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0)], "src long, dst long, weight double"))
    state = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0]), (3, [5.0, 6.0])], "node long, x array<double>")
    found = _product(edges, state, 2)
    found.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "SortAggregate" not in plan
    got = {r.node: (r.x, r["product"]) for r in found.collect()}
    root = 2 ** 0.5
    assert got[1] == ([1.0, 2.0], pytest.approx([3 / root, 4 / root]))
    assert got[2] == ([3.0, 4.0], pytest.approx([6 / root, 8 / root]))

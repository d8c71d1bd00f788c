"""Ward clusters against merging one pair at a time."""

import numpy as np

from tessera.operators.ward import cut, ward


def one_at_a_time(ids, points):
    """Heights of all merges, and the clusters as sets of ids before each of them."""
    groups = {i: [i] for i in range(len(points))}
    heights, states = [], []
    while len(groups) > 1:
        states.append({frozenset(ids[x] for x in g) for g in groups.values()})
        best = None
        for a in groups:
            for b in groups:
                if a < b:
                    n, m = len(groups[a]), len(groups[b])
                    gap = points[groups[a]].mean(axis=0) - points[groups[b]].mean(axis=0)
                    best = min(best or (np.inf,), (np.sqrt(2 * n * m / (n + m)) * np.linalg.norm(gap), a, b))
        heights.append(best[0])
        groups[best[1]] += groups.pop(best[2])
    return heights, states


def test_tree_equals_merging_one_pair_at_a_time(spark):
    rng = np.random.default_rng(4)
    points = np.vstack([rng.normal(m, 0.5, (20, 3)) for m in (0, 1, 4)])
    ids = (rng.permutation(60) + 5).tolist()
    data = spark.createDataFrame([(i, p.tolist()) for i, p in zip(ids, points)], "id long, v array<double>")
    rows, merges = ward(data)
    heights, states = one_at_a_time(ids, points)
    assert np.allclose(merges.height, heights) and merges.rows.iloc[-1] == 60
    summary = {r.id: r.summary for r in rows.collect()}
    for k in (2, 3, 7, 40):
        clusters = cut(merges, k)
        found = {}
        for i in ids:
            found.setdefault(clusters[summary[i]], set()).add(i)
        assert {frozenset(g) for g in found.values()} == states[60 - k]


def test_many_rows_are_summarized_and_none_is_left_out(spark):
    rng = np.random.default_rng(6)
    points = np.vstack([rng.normal(m, 0.3, (300, 2)) for m in (0, 5, 11)])
    data = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, v array<double>")
    rows, merges = ward(data.union(data.limit(50)), most=40)
    assert merges.rows.iloc[-1] == 950 and len(merges) == 39
    clusters = cut(merges, 3)
    found = {(r.id // 300, clusters[r.summary]) for r in rows.collect()}
    assert len(found) == 3 and rows.count() == 950
    assert len(ward(data.where("id < 0"))[1]) == 0 and len(ward(data.where("id = 0"))[1]) == 0

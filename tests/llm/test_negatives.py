"""Hard negatives against brute force, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def expected(rows, every, positives, wanted, share):
    ids = np.array([r[0] for r in rows])
    vectors, labels = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    found = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and share * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found |= {(ids[a], ids[p], n, ids[i], scores[p], scores[i]) for n, i in enumerate(fits[:wanted], 1)}
    return found


def made_up(seed, n, size=12, labels=3, scale=6):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(labels, size))
    own = rng.integers(0, labels, n)
    vectors = np.floor(scale * (centres[own] + rng.normal(size=(n, size))))
    vectors[n // 2:n // 2 + 9] = vectors[0]
    return [(i, v.tolist(), int(label), "x") for i, (v, label) in enumerate(zip(vectors, own))]


@pytest.mark.parametrize("share", [80, 20])
def test_equal_to_brute_force_over_many_blocks(spark, monkeypatch, share):
    monkeypatch.setattr(negatives, "ROWS", 90)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    rows = made_up(1, 500) + [(900, [1.0] * 12, 8, ""), (910, [0.0] * 12, 0, ""), (920, [-3.0] * 12, 9, "")]
    odd = [(None, [1.0] * 12, 1, ""), (1000, None, 1, ""), (1010, [1.0] * 12, None, ""), (1020, [1.0, 2.0], 1, ""),
           (1030, [None] + [1.0] * 11, 1, ""), (1040, [float("nan")] * 12, 1, ""), (1050, [float("inf")] * 12, 1, ""),
           rows[0], rows[20], rows[20], (1060, [], 1, "")]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, 4, 3, share).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(rows, 10, 4, 3, share)
    assert negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_threshold_join_misses_no_pair():
    rng = np.random.default_rng(2)
    for size in (1, 5, 8, 30):
        rows, anchors = rng.integers(-9, 9, (80, size)).astype(float), rng.integers(-9, 9, (15, size)).astype(float)
        for least in (-np.inf, -20.0, 0.0, 15.0, 60.0, 1e6):
            a, r = negatives.threshold_join(anchors, rows, np.full(15, least))
            assert len(a) == len(set(zip(a, r)))
            assert {*zip(*np.nonzero(anchors @ rows.T >= least))} <= {*zip(a, r)}
            if least == 60:
                assert len(a) < 15 * 80

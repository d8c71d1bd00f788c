import numpy as np

from helpers import duck
from tessera.plans import segments as SG


def _wss(X, lab):
    return sum(((X[lab == c] - X[lab == c].mean(0)) ** 2).sum() for c in np.unique(lab))


def _lloyd(X, k, seed):
    rng = np.random.default_rng(seed)
    C = X[rng.choice(len(X), k, replace=False)]
    for _ in range(100):
        lab = ((X[:, None] - C[None]) ** 2).sum(-1).argmin(1)
        C = np.array([X[lab == c].mean(0) if (lab == c).any() else C[c] for c in range(k)])
    return _wss(X, lab)


def test_offer_clusters_quality(spark, sf01):
    got = SG.offer_response_clusters(spark, sf01).toPandas()
    pairs = duck(sf01, "SELECT DISTINCT o.o_custkey AS c, p.p_brand AS b FROM lineitem l JOIN orders o ON "
                       "o.o_orderkey = l.l_orderkey JOIN part p ON p.p_partkey = l.l_partkey "
                       "WHERE o.o_custkey IS NOT NULL AND p.p_brand IS NOT NULL")
    brands = sorted(pairs.b.unique())
    custs = sorted(pairs.c.unique())
    X = np.zeros((len(custs), len(brands)))
    ci = {c: i for i, c in enumerate(custs)}
    bi = {b: i for i, b in enumerate(brands)}
    for c, b in zip(pairs.c, pairs.b):
        X[ci[c], bi[b]] = 1.0
    lab = got.set_index("c_custkey").loc[custs].cluster.to_numpy()
    assert len(set(lab)) == 5
    best = min(_lloyd(X, 5, s) for s in range(10))
    assert _wss(X, lab) <= 1.05 * best


def test_region_clusters(spark, sf01):
    got = SG.rental_region_clusters(spark, sf01).toPandas()
    assert len(got) > 0 and got.cluster.nunique() == min(4, len(got))
    assert got.silhouette_mean.between(-1, 1).all()

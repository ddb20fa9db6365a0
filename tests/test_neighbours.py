"""Correlations between neighbouring cells against all pairs in NumPy."""

import numpy as np

from tessera.operators.neighbours import neighbour_correlation


def test_correlation_over_all_pairs_of_neighbours(spark):
    rng = np.random.default_rng(4)
    stains = [("s1", 0), ("s1", 1), ("s2", 0)]
    cells, values, wanted = [], [], {}
    for image, n in (("a", 80), ("alone", 1), ("far", 2)):
        at = np.array([[0.0, 0.0], [90.0, 0.0]]) if image == "far" else rng.integers(0, 200, (n, 2)).astype(float)
        v = rng.uniform(60000, 60100, (n, 3))
        v[:, 1] += at[:, 0]
        v[:, 2] = 7
        cells += [(image, k, *map(float, at[k])) for k in range(n)]
        values += [(image, k, *stains[s], float(v[k, s])) for k in range(n) for s in range(3)]
        i, j = np.nonzero((((at[:, None] - at) ** 2).sum(axis=2) <= 30 ** 2) & ~np.eye(n, dtype=bool))
        for p in range(3):
            for q in range(p, 3):
                r = np.corrcoef(v[i, p], v[j, q])[0, 1] if len(i) and q < 2 else None
                wanted[image, *stains[p], *stains[q]] = len(i), r
    got = neighbour_correlation(spark.createDataFrame(cells, "image_id string, nucleus long, y double, x double"),
                                spark.createDataFrame(values, "image_id string, nucleus long, source_id string, c int, value double"), 30.0).collect()
    assert len(got) == len(wanted) == 18 and wanted["a", "s1", 0, "s1", 1][0] > 100
    for *key, n, r in got:
        count, expected = wanted[tuple(key)]
        assert n == count and (r is None) == (expected is None) and (r is None or abs(r - expected) < 1e-6)

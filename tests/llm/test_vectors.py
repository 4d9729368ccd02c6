"""Near-duplicate vectors against the cosines of all pairs; the vectors are made up."""

from __future__ import annotations

import numpy as np

from logsieve.llm import near_vectors


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(120, 32))
    near = base[:6].repeat(25, 0) + rng.normal(size=(150, 32)) * 0.08
    rows = [(i * 3, x.tolist()) for i, x in enumerate(np.concatenate((base, near, near[:40], near[:5] * 2)))]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    df = spark.createDataFrame(rows + [(5_000 + i, x) for i, x in enumerate(odd)] + [(None, rows[0][1])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(df).collect()}
    assert len(got) == df.count()
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.95
    reach = np.arange(len(x))
    for _ in range(len(x)):
        reach = np.where(linked, reach, len(x)).min(1)
    for i, (key, _) in enumerate(rows):
        assert (got[key].n_links, got[key].component_id) == (linked[i].sum() - 1, rows[reach[i]][0])
        assert got[key].kept == (got[key].component_id == key)
    assert all((r.n_links, r.kept) == (0, True) for k, r in got.items() if k is None or k >= 5_000)

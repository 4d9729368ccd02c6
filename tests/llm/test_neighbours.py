"""Nearest neighbours and hard negatives against the inner products of all pairs; the vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from logsieve.llm import graph
from logsieve.llm.hard_negatives import mine_hard_negatives
from logsieve.llm.neighbours import nearest_neighbours

ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]


def test_graph_finds_most_of_the_nearest_rows():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 24)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    layers = graph.build(x)
    assert [len(layer) for layer in layers] == graph.layer_sizes(3000) == [12, 188, 3000]
    queries = rng.normal(size=(200, 24)).astype(np.float32)
    found, best = graph.search(x, layers, queries, 64)[:, :10], np.argsort(-(queries @ x.T), 1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found.tolist(), best.tolist())]) >= 0.95


def _exact(rows: dict, query: int, k: int) -> list:
    """Keys of the k highest inner products, ties to the smaller key."""
    scores = [(-float(np.dot(rows[query], x)), i) for i, x in rows.items() if i != query and len(x) == len(rows[query])]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_neighbours_of_copies_lengths_and_odd_rows(spark):
    rng = np.random.default_rng(6)
    # Whole components, so that ties are exact; a third of the rows are copies of one vector.
    x = [v.tolist() for v in rng.integers(-9, 10, (400, 16)).astype(float)]
    rows = dict(enumerate(x + [x[7]] * 200 + [[3.0, 4.0], [1.0, 0.0], [0.0, -2.0]]))
    table = [(i, v, "b") for i, v in rows.items()] + [(900 + i, v, "b") for i, v in enumerate(ODD)] + [(None, x[0], "b"), (3, x[3], "b")]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, block string")
    got: dict = {}
    for r in nearest_neighbours(df, df.filter("vec_id % 20 = 0 or vec_id > 599 or vec_id is null"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    asked = [i for i in rows if i % 20 == 0 or i > 599]
    assert sorted(got) == asked
    right = [len(set(got[i]) & set(_exact(rows, i, 5))) / len(_exact(rows, i, 5)) for i in asked]
    assert np.mean(right) >= 0.98 and got[400] == _exact(rows, 400, 5)
    assert nearest_neighbours(df.limit(0), df, 5).count() == nearest_neighbours(df, df.limit(0), 5).count() == 0


@pytest.mark.parametrize("least, most", [(30, 90), (0, 100)])
def test_hard_negatives_equal_a_full_search(spark, least, most):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 16))
    x = np.concatenate((x, x[:1].repeat(150, 0), x[5:6] * 2))
    labels = rng.integers(0, 3, len(x))
    table = [(i, v.tolist(), int(y), 1) for i, (v, y) in enumerate(zip(x, labels))]
    odd = [(900 + i, v, 1, 1) for i, v in enumerate([*ODD[:1], *ODD[3:]])] + [(950, x[0].tolist(), None, 1), (None, x[0].tolist(), 1, 1)]
    df = spark.createDataFrame(table + odd + table[:3], "vec_id long, embedding array<double>, label int, block int")
    whole = np.floor(x * 256).astype(int)
    want = set()
    for a in range(0, len(x), 50):
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and least * scores[p] <= 100 * scores[i] <= most * scores[p]]
            want |= {(a, int(p), r + 1, int(i), int(scores[p]), int(scores[i])) for r, i in enumerate(fits[:10])}
    got = mine_hard_negatives(df, df.filter("vec_id % 50 = 0"), least_share=least, most_share=most).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert mine_hard_negatives(df.limit(0), df.limit(0)).count() == 0

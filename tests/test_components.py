"""Connected components and hot-key lookups against plain Python."""

from __future__ import annotations

import random

from logsieve.operators import components


def _expected(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is None or b is None or a == b:
            continue
        x, y = root(a), root(b)
        parent[max(x, y)] = min(x, y)
    return {x: root(x) for x in parent}


def _check(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    got = [(r.id, r.component) for r in components.connected_components(df).collect()]
    assert len(got) == len(dict(got))
    assert dict(got) == _expected(links)


def test_chain_of_hundreds_is_one_component(spark):
    ids = list(range(300))
    _check(spark, list(zip(ids, ids[1:])))


def test_shuffled_graph_with_stars_repeats_self_links_and_nulls(spark):
    rng = random.Random(5)
    star = [(1_000, 2_000 + i) for i in range(1_500)]
    loose = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    _check(spark, star + loose + loose[:20] + [(7_000, 7_000), (None, 3), (4, None)])


def test_no_links(spark):
    _check(spark, [])


def test_lookup_keeps_every_row_of_hot_and_rare_keys(spark):
    rows = spark.createDataFrame([(1, i) for i in range(3_000)] + [(i, i) for i in range(2, 50)] + [(None, 0)], "k long, x long")
    table = spark.createDataFrame([(i, f"v{i}") for i in range(40)], "k long, v string")
    got = components.lookup(rows, table, "k").collect()
    assert len(got) == rows.count()
    assert all(r.v == (f"v{r.k}" if r.k is not None and r.k < 40 else None) for r in got)

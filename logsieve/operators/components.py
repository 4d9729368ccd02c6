"""Connected components of a link table, and joins that tolerate hot keys.

``connected_components`` alternates two rewrites of the links until nothing
changes: every vertex hands its larger neighbours to its smallest one, then
its smaller neighbours and itself.  Stars collapse in one or two passes and a
chain in a number of passes that grows with the logarithm of its length;
there is no pass limit.  Each pass ends in a reliable checkpoint, so a lost
executor costs at most one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Links that one task handles; small link tables then take few tasks and files.
LINKS_PER_TASK = 50_000

# A key is hot when it holds at least this share of all rows, so there are at
# most 1 / HOT_SHARE hot keys whatever the size of the data.
HOT_SHARE = 0.002
HOT_LEAST = 1000


def lookup(rows: DataFrame, table: DataFrame, key: str, counts: DataFrame | None = None) -> DataFrame:
    """Left join of ``rows`` with ``table`` (one row per key) that never gathers a hot key in one task.

    Rows of hot keys meet a broadcast of their few table rows; all others are
    joined by shuffle.  ``rows`` may be read more than once, so pass a stored
    table.  ``counts`` (key, _rows) saves counting the rows of each key again.
    """
    if counts is None:
        counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    total, most = counts.agg(F.sum("_rows"), F.max("_rows")).first()
    least = max(HOT_LEAST, HOT_SHARE * (total or 0))
    if (most or 0) < least:
        return rows.join(table, key, "left")
    hot = F.broadcast(counts.filter(F.col("_rows") >= least).select(key))
    few = F.broadcast(table.join(hot, key, "left_semi"))
    inside = rows.join(hot, key, "left_semi").join(few, key, "left")
    outside = rows.join(hot, key, "left_anti").join(table, key, "left")
    return inside.unionByName(outside)


def _with_smallest(pairs: DataFrame, tasks: int) -> DataFrame:
    """(u, v, m): each pair with the smallest v of its u."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("_rows")).coalesce(tasks).checkpoint()
    return lookup(pairs, smallest.select("u", "m"), "u", smallest.select("u", "_rows"))


def _to_smallest_of_larger(links: DataFrame, tasks: int) -> DataFrame:
    """Every larger neighbour of a vertex is linked to the smallest of its neighbours and itself."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))).coalesce(tasks)
    out = _with_smallest(both, tasks).filter("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
    return out.coalesce(tasks).distinct().coalesce(tasks).checkpoint()


def _to_smallest_of_smaller(links: DataFrame, tasks: int) -> DataFrame:
    """Every smaller neighbour of a vertex, and the vertex, is linked to the smallest of them."""
    known = _with_smallest(links, tasks)
    ends = F.explode(F.array("u", "v")).alias("u")
    out = known.select(ends, F.col("m").alias("v")).filter("u <> v")
    return out.coalesce(tasks).distinct().coalesce(tasks).checkpoint()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every vertex on a link: component is the smallest id reachable.

    Links in either direction, repeated links and links of a vertex with
    itself are fine; such a self-link alone gives no row.  Rows with a null
    end are ignored.
    """
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).alias("_a"), F.col(b).alias("_b"))
    links = links.filter("_a <> _b").select("u", "v").distinct().checkpoint()
    before, now = None, _state(links)
    tasks = 1 + now[0] // LINKS_PER_TASK
    links = links.coalesce(tasks)
    while now != before:
        links = _to_smallest_of_smaller(_to_smallest_of_larger(links, tasks), tasks)
        before, now = now, _state(links)
    roots = links.select(F.col("v").alias("id")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component"))
    )

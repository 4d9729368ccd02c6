"""Near-duplicate vectors by lattice hashing.

Vectors are scaled to length one.  Each of TABLES random projections to eight
dimensions is decoded to the nearest point of the E8 lattice, the vector's
cell.  A vector is stored in its own cell and also asks in the PROBES cells
that lie nearest next to it.  Whatever meets in a cell is compared by cosine
in double precision.

Two vectors of cosine 0.95 meet in a table with a probability of about a half,
so 12 tables miss fewer than one in a hundred of them, and hardly any closer
pair.  Equal vectors are one class and are never compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from logsieve.llm.text import mix
from logsieve.operators.components import connected_components, lookup

TABLES = 12
PROBES = 4
SCALE = 1.0  # of the projections; a larger one makes cells finer
BLOCK = 512  # vectors of one cell that are compared with as many others at a time
PAIRS = 200_000  # linked pairs that are counted at a time
SEED = 11


def nearest_points(x: np.ndarray) -> np.ndarray:
    """Nearest point of the E8 lattice to each row of eight numbers.

    E8 is the vectors of whole numbers with an even sum, and the same moved by
    one half in every direction.
    """

    def even(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        off = x - near
        odd = np.flatnonzero(near.sum(1) % 2)
        worst = np.abs(off[odd]).argmax(1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1.0, -1.0)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


@lru_cache(maxsize=1)
def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of the lattice, which lead to the neighbouring cells."""
    pairs = [(i, a, j, b) for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, a, j, b) in zip(whole, pairs):
        row[i], row[j] = a, b
    half = np.array([s for s in product((0.5, -0.5), repeat=8) if np.sign(s).prod() > 0])
    return np.concatenate((whole, half))


def cells(unit: np.ndarray) -> np.ndarray:
    """For each vector and table, 64-bit names of its own cell and of those it asks in besides.

    Vectors and projections are rounded to whole multiples of a power of two.
    All sums are then exact, so a vector has the same cells in any batch.
    """
    rng = np.random.default_rng(SEED)
    out = np.empty((len(unit), TABLES, 1 + PROBES), np.uint64)
    steps = _neighbours()
    weights = mix(np.arange(1, 9, dtype=np.uint64))
    unit = np.rint(unit * 2.0**20)
    for t in range(TABLES):
        x = unit @ np.rint(rng.normal(0, SCALE, (unit.shape[1], 8)) * 2.0**12) * 2.0**-32
        own = nearest_points(x)
        farther = (steps**2).sum(1) / 2 - (x - own) @ steps.T
        nearest = np.argpartition(farther, PROBES, 1)[:, :PROBES]
        points = np.concatenate((own[:, None], own[:, None] + steps[nearest]), 1)
        out[:, t] = mix(((2 * points).astype(np.int64).astype(np.uint64) * weights).sum(2) + np.uint64(t))
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(float)
    rows /= np.abs(rows).max(1, keepdims=True)  # keeps squares finite
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def _number(df: DataFrame, vector: str) -> type:
    """The precision in which vectors are stored and moved; they are compared in double precision."""
    return np.float32 if df.schema[vector].dataType.elementType == FloatType() else np.float64


def _valid(df: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, value): the bytes of each vector, or null for one that is linked with nothing."""
    schema = df.select(key).schema.add("value", "binary")
    number = _number(df, vector)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = []
            for x in batch.column(vector):
                own = np.array(x.as_py() or [], number) + number(0)  # -0.0 becomes 0.0
                values.append(own.tobytes() if len(own) and np.isfinite(own).all() and own.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(values, pa.binary())], names=schema.names)

    return df.select(key, vector).mapInArrow(run, schema)


def _with_cells(classes: DataFrame, number: type) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.frombuffer(x, number) for x in batch.column("value").to_pylist()]
            names: list = [None] * len(values)
            sizes = np.array([len(x) for x in values])
            for size in np.unique(sizes):  # vectors of different lengths never meet
                at = np.flatnonzero(sizes == size)
                own = cells(_unit(np.stack([values[i] for i in at]))) + np.uint64(size)
                for i, x in zip(at.tolist(), own.reshape(len(at), -1).view(np.int64)):
                    names[i] = x
            columns = [batch.column(c) for c in ("id", "copies", "value")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.list_(pa.int64()))], names=["id", "copies", "value", "cells"])

    return classes.select("id", "copies", "value").mapInArrow(run, "id long, copies long, value binary, cells array<long>")


def first_meetings(ids: np.ndarray, names: np.ndarray, i: np.ndarray, j: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which pairs count here; i asks where j is stored, in ``table``.

    A pair may meet in several tables and from both sides.  It counts in the
    first table, and there only where the smaller id asks, unless only the
    larger one does.
    """
    here = np.arange(len(i))
    meet = lambda a, b, t: (names[a, t] == names[b, t, :1]).any(1)
    for t in range(TABLES):
        a, b = i[here], j[here]
        open_ = table[here] <= t
        open_[~open_] = ~(meet(a[~open_], b[~open_], t) | meet(b[~open_], a[~open_], t))
        here = here[open_]
    a, b, t = i[here], j[here], table[here]
    return here[(ids[a] < ids[b]) | ~(names[b, t] == names[a, t, 0][:, None]).any(1)]


def _compared(rows: pa.Table, cosine: float, number: type) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, the copies newly linked with each, and the smallest id it reaches; for rows of whole parts, stored ones first."""
    parts, asking, ids, copies, table = (rows.column(c).to_numpy() for c in ("part", "asking", "id", "copies", "table"))
    values = [np.frombuffer(x, number) for x in rows.column("value").to_pylist()]
    cuts = np.flatnonzero((np.diff(parts) != 0) | (np.diff(asking.astype(np.int8)) != 0)) + 1
    bounds = [0, *cuts.tolist(), len(parts)]
    sizes = np.array([len(x) for x in values])
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        place = np.zeros(len(parts), np.int64)
        place[at] = np.arange(len(at))
        unit = _unit(np.stack([values[k] for k in at]))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        waiting = 0
        for start, middle, end in zip(bounds[:-2], bounds[1:-1], bounds[2:]):
            if asking[start] or parts[start] != parts[middle] or sizes[start] != size:
                continue
            a, b, c = place[start], place[start] + middle - start, place[start] + end - start
            i, j = np.nonzero(unit[b:c] @ unit[a:b].T >= cosine)
            if len(i):
                found.append((i + b, j + a))
                waiting += len(i)
            if waiting > PAIRS:
                yield _counted(found, unit, ids[at], copies[at], table[at])
                found, waiting = [], 0
        if found:
            yield _counted(found, unit, ids[at], copies[at], table[at])


def _counted(found: list, unit: np.ndarray, ids: np.ndarray, copies: np.ndarray, table: np.ndarray) -> tuple:
    i, j = (np.concatenate(x) for x in zip(*found))
    other = ids[i] != ids[j]
    i, j = i[other], j[other]
    # One place for each vector, however many parts it is in.
    used = np.unique(np.concatenate((i, j)))
    own, first = np.unique(ids[used], return_index=True)
    copies = copies[used[first]]
    table, i, j = table[i], np.searchsorted(own, ids[i]), np.searchsorted(own, ids[j])
    counted = first_meetings(own, cells(unit[used[first]]), i, j, table)
    i, j = i[counted], j[counted]
    n = np.bincount(i, copies[j], len(own)) + np.bincount(j, copies[i], len(own))
    reach, before = own.copy(), None
    while before is None or (reach != before).any():
        before = reach.copy()
        np.minimum.at(reach, i, before[j])
        np.minimum.at(reach, j, before[i])
    return own, n.astype(np.int64), reach


def _compare(parts: DataFrame, cosine: float, number: type) -> DataFrame:
    """(a, b, n): n copies are newly linked with a, and b is in one component with it."""
    width = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = parts.select("part", "table", "asking", "id", "copies", "value")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            for own, n, reach in _compared(rows, cosine, number):
                some = (n > 0) | (reach != own)
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (own, reach, n)], names=["a", "b", "n"])

        waiting: list[pa.Table] = []  # rows of the last part so far
        for batch in batches:
            names = batch.column("part").to_numpy()
            rows = pa.Table.from_batches([batch])
            last = int(np.searchsorted(names, names[-1])) if len(names) else 0
            if last or (waiting and len(names) and waiting[-1].column("part")[-1].as_py() != names[0]):
                yield from results(pa.concat_tables([*waiting, rows.slice(0, last)]).combine_chunks())
                waiting = []
            if len(names):
                waiting.append(rows.slice(last))
        if waiting:
            yield from results(pa.concat_tables(waiting).combine_chunks())

    return parts.repartition(width, "part").sortWithinPartitions("part", "asking").mapInArrow(run, "a long, b long, n long")


def near_duplicate_vectors(df: DataFrame, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Link vectors of cosine ``cosine`` or more.

    Returns one row per row of ``df``: the key, n_links (other vectors linked
    directly), component_id (smallest key reachable by links, its own
    included) and kept (whether that is its own key).  Keys are whole numbers.
    A vector that is null, empty, zero or has null or non-finite components is
    linked with nothing, and so is a row with a null key, whose component is
    null and which is kept.  Vectors of different lengths are not linked.
    """
    rows = _valid(df, key, vector).withColumn("value", F.when(F.col(key).isNotNull(), F.col("value"))).checkpoint()
    classes = rows.filter(F.col("value").isNotNull()).groupBy("value")
    number = _number(df, vector)
    classes = _with_cells(classes.agg(F.min(key).alias("id"), F.count(F.lit(1)).alias("copies")), number).checkpoint()

    seats = classes.select("id", F.posexplode("cells").alias("at", "cell"))
    own = F.col("at") % (1 + PROBES) == 0
    seats = seats.select("id", "cell", F.floor(F.col("at") / (1 + PROBES)).cast("int").alias("table"), own.alias("own"))
    # Cells with one vector stored and another that asks.
    busy = seats.groupBy("cell").agg(F.count(F.lit(1)).alias("_asking"), F.count_if("own").alias("_stored"))
    busy = busy.filter("_asking > 1 and _stored > 0").select(
        "cell", F.ceil(F.col("_asking") / BLOCK).alias("_rows"), F.ceil(F.col("_stored") / BLOCK).alias("_columns")
    )
    met = seats.join(busy, "cell").checkpoint()
    block = lambda n: F.pmod(F.xxhash64("id", "table"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asking = met.select("*", block("_rows").alias("i"), every("_columns").alias("j"), F.lit(True).alias("asking"))
    stored = met.filter("own").select("*", every("_rows").alias("i"), block("_columns").alias("j"), F.lit(False).alias("asking"))
    parts = asking.unionByName(stored).select("id", "table", "asking", F.xxhash64("cell", "i", "j").alias("part"))

    found = _compare(parts.join(classes.drop("cells"), "id"), cosine, number).checkpoint()
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    groups = connected_components(found)
    linked = classes.select("id", "copies", "value").join(counts, "id", "left").join(groups, "id", "left")
    linked = linked.filter("copies > 1 or component is not null").select(
        "value", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    out = lookup(rows, linked.checkpoint(), "value")
    component = F.coalesce("component", key)
    return out.select(
        key,
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col(key), F.lit(True)).alias("kept"),
    )

"""Approximate nearest neighbours by inner product.

Equal vectors form one class.  Classes are dealt by hash into shards of
bounded size, and each shard gets a small-world graph of its own
(:mod:`logsieve.llm.graph`), stored as flat arrays.  Every query is searched
in every shard, in blocks; what the shards find is scored in double precision
on the original vectors and merged.

The graph needs vectors of one geometric length.  A further component, which
is zero in queries, brings each one up to the longest of its shard and leaves
inner products as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.graph import build, layer_sizes, search
from logsieve.llm.vectors import ask_every_shard, best_first, by_length, dealt, is_finite, packed

SHARD_ROWS = 8192  # vectors of one graph
QUERY_ROWS = 1024  # queries that are searched at a time
SEARCH_WIDTH = 128  # vectors that a search keeps in each shard

_INDEX = "shard int, size int, scale double, ids binary, counts binary, vectors binary, layers array<binary>"


def _one_per_key(df: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, value) of the rows that take part; a key that stands at several vectors has the least of them."""
    usable = df.filter(F.col(key).isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0))
    return usable.groupBy(F.col(key).cast("long").alias("id")).agg(F.min(vector).alias("value"))


def index_vectors(df: DataFrame, nearest: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Graphs over all usable vectors, one row for each shard and length of vectors.

    A class of equal vectors carries its smallest keys, one more than
    ``nearest``: no query can return more of them.
    """
    rows = _one_per_key(df, key, vector)
    first = F.row_number().over(Window.partitionBy("value").orderBy("id"))
    rows = rows.withColumn("_place", first).filter(F.col("_place") <= nearest + 1)
    classes = rows.groupBy("value").agg(F.array_sort(F.collect_list("id")).alias("ids")).checkpoint()
    classes = dealt(classes, "value", SHARD_ROWS, "shard")

    def run(rows: pa.Table) -> pa.Table:
        out = []
        ids = rows.column("ids").combine_chunks()
        counts, ends = ids.value_lengths().to_numpy(), np.cumsum(ids.value_lengths().to_numpy())
        flat = ids.flatten().to_numpy()
        for at, x in by_length(rows.column("value")):
            at_random = np.random.default_rng(0).permutation(np.argsort(flat[ends[at] - counts[at]]))
            at, x = at[at_random], x[at_random]
            scale = np.abs(x).max()  # keeps squares finite
            scaled = x / scale
            squares = (scaled**2).sum(1)
            even = np.sqrt(squares.max() - squares)
            layers = build(np.column_stack((scaled, even)).astype(np.float32))
            own = np.concatenate([flat[ends[i] - counts[i] : ends[i]] for i in at])
            row = {"shard": rows.column("shard")[0].as_py(), "size": x.shape[1], "scale": float(scale), "ids": own.tobytes()}
            row |= {"counts": counts[at].astype(np.int32).tobytes(), "vectors": x.tobytes(), "layers": [y.tobytes() for y in layers]}
            out.append(row)
        return pa.Table.from_pylist(out, schema=_arrow_schema())

    return classes.groupBy("shard").applyInArrow(run, _INDEX)


def _arrow_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "double": pa.float64(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary())}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split(" ") for x in _INDEX.split(", "))])


class _Graph:
    """A row of the index, ready to be searched."""

    def __init__(self, row: dict):
        self.size = row["size"]
        self.counts = np.frombuffer(row["counts"], np.int32)
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.vectors = np.frombuffer(row["vectors"]).reshape(-1, self.size)
        scaled = self.vectors / row["scale"]
        squares = (scaled**2).sum(1)
        self.even = np.column_stack((scaled, np.sqrt(squares.max() - squares))).astype(np.float32)
        self.layers = [np.frombuffer(x, np.int32).reshape(n, -1) for n, x in zip(layer_sizes(len(self.vectors)), row["layers"])]

    def nearest(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of up to k rows for each query, leaving out its own id."""
        scaled = queries / np.abs(queries).max(1, keepdims=True)
        scaled = np.column_stack((scaled, np.zeros(len(queries)))).astype(np.float32)
        found = search(self.even, self.layers, scaled, max(SEARCH_WIDTH, 2 * k))
        for query, key, classes in zip(queries, own, found):
            classes = classes[classes >= 0]
            scores = (self.vectors[classes] * query).sum(1)
            counts = self.counts[classes]
            places = np.repeat(self.starts[classes] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            ids, scores = self.ids[places], np.repeat(scores, counts)
            ids, scores = ids[ids != key], scores[ids != key]
            best = np.lexsort((ids, -scores))[:k]
            yield ids[best], scores[best]


def nearest_neighbours(
    df: DataFrame, queries: DataFrame, nearest: int = 20, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``nearest`` rows of ``df`` found with the largest inner product with each query.

    Returns query_id, rank (from 1), the key and score, nearest first and ties
    by the smaller key.  A query doesn't find the row that has its own key.
    Keys are whole numbers.  Vectors that are null, empty, zero or hold null
    or non-finite components take no part, neither do rows with a null key;
    vectors of different lengths never meet.  Other columns are ignored.
    Repeated rows count once; a key that stands at several vectors has the
    least of them.
    """
    shards = index_vectors(df, nearest, key, vector).checkpoint()
    asked = dealt(_one_per_key(queries, key, vector).checkpoint(), "id", QUERY_ROWS, "block")

    def answer(graph: _Graph, block: dict) -> pa.RecordBatch:
        own = np.frombuffer(block["id"], np.int64)
        ids, scores = zip(*graph.nearest(np.frombuffer(block["vectors"]).reshape(len(own), -1), own, nearest))
        return pa.RecordBatch.from_arrays([pa.array(own), best_first(ids, scores)], names=["query_id", "found"])

    blocks = packed(asked, "block", ["id"], "value").drop("block")
    found = ask_every_shard(shards, blocks, _Graph, answer, "query_id long, found array<struct<less: double, id: bigint>>")
    best = F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, nearest)
    ranked = found.groupBy("query_id").agg(best.alias("found")).select("query_id", F.posexplode("found").alias("at", "one"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("one.id").alias(key), (-F.col("one.less")).alias("score"))

"""Vectors in blocks of bounded size, for searches that compare a set of queries with all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite; never null."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def dealt(df: DataFrame, key: str, rows: int, name: str) -> DataFrame:
    """Deal rows into blocks of about ``rows`` by a hash of the key."""
    return df.withColumn(name, F.pmod(F.xxhash64(key), F.lit(max(1, ceil(df.count() / rows)))).cast("int"))


def by_length(vectors: pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(places, matrix in double precision) for each length of the vectors."""
    column = vectors.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    out = []
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        out.append((at, flat[starts[at][:, None] + np.arange(length)]))
    return out


def packed(df: DataFrame, block: str, numbers: list[str], vector: str) -> DataFrame:
    """One row for each block and length of vectors: block, size, and the vectors and whole numbers as bytes."""
    names = [*numbers, "vectors"]

    def run(rows: pa.Table) -> pa.Table:
        out = []
        for at, x in by_length(rows.column(vector)):
            columns = {name: rows.column(name).to_numpy()[at].astype(np.int64).tobytes() for name in numbers}
            out.append({block: rows.column(block)[0].as_py(), "size": x.shape[1], **columns, "vectors": x.tobytes()})
        kinds = [(block, pa.int32()), ("size", pa.int32()), *((name, pa.binary()) for name in names)]
        return pa.Table.from_pylist(out, schema=pa.schema(kinds))

    schema = f"{block} int, size int, " + ", ".join(f"{name} binary" for name in names)
    return df.select(block, *numbers, vector).groupBy(block).applyInArrow(run, schema)


def ask_every_shard(
    shards: DataFrame, blocks: DataFrame, opened: Callable[[dict], Any], answer: Callable[[Any, dict], pa.RecordBatch], schema: str
) -> DataFrame:
    """Let each block of queries be answered by each shard that holds vectors of its length.

    Both tables have a column ``size``, shards also ``shard``.  A task opens a
    shard once and then takes one block after the other.
    """
    last = shards.agg(F.max("shard")).first()[0] or 0
    blocks = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last)))).withColumn("asking", F.lit(True))
    both = shards.withColumn("asking", F.lit(False)).unionByName(blocks, allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = None, {}  # what is open of the shard, by the length of vectors
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["shard"] != shard:
                    shard, held = row["shard"], {}
                if not row["asking"]:
                    held[row["size"]] = opened(row)
                elif row["size"] in held:
                    yield answer(held[row["size"]], row)

    return both.repartition(1 + last, "shard").sortWithinPartitions("shard", "asking").mapInArrow(run, schema)


def best_first(ids: list[np.ndarray], scores: list[np.ndarray]) -> pa.ListArray:
    """A list of (negated score, id) for each query, which sorts by falling score and then by id."""
    ends = np.cumsum([0, *map(len, ids)])
    columns = [pa.array(-np.concatenate([*scores, []])), pa.array(np.concatenate([*ids, np.empty(0, np.int64)]).astype(np.int64))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["less", "id"]))

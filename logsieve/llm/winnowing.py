"""Document fingerprints by winnowing.

Every run of GRAM code points is hashed with a rolling hash, and from each
window of WINDOW consecutive hashes the smallest is kept, the rightmost one
among equals.  Two texts that share a passage of GRAM + WINDOW - 1 code
points therefore share a kept hash, wherever the passage stands.  A
fingerprint lists the kept hashes with their positions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.text import SpanHasher, mix, slices, text_codes

GRAM = 8
WINDOW = 16


def winnow(codes: np.ndarray, offsets: np.ndarray, gram: int = GRAM, window: int = WINDOW):
    """Kept hashes of all texts, their positions in the text, and the n + 1 offsets between texts.

    A text shorter than a gram is hashed whole; one with fewer hashes than a
    window is a single window; an empty text keeps nothing.
    """
    lengths = np.diff(offsets)
    grams = np.where(lengths > 0, np.maximum(lengths - gram + 1, 1), 0)
    bounds = np.concatenate(([0], np.cumsum(grams)))
    text = np.repeat(np.arange(len(lengths)), grams)
    at = np.arange(bounds[-1]) - bounds[text]
    starts = offsets[text] + at
    hashes = SpanHasher(mix(codes.astype(np.uint64) + np.uint64(1)))(starts, np.minimum(starts + gram, offsets[text + 1]))
    # 32 bits of hash, then what prefers the rightmost: smallest value, latest position.
    order = ((hashes >> np.uint64(32)) << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - at.astype(np.uint64))
    # Smallest of each window by doubling: after k steps a cell covers 2 ** k
    # places, cut at the end of its text.
    last = bounds[text + 1] - 1
    here = np.arange(bounds[-1])
    low, reach = order.copy(), 1
    while reach < window:
        step = min(reach, window - reach)
        low = np.minimum(low, low[np.minimum(here + step, last)])
        reach += step
    # Windows that start where a whole one fits, or the only one of a short text.
    whole = (here + window - 1 <= last) | (at == 0)
    kept, owner = low[whole], text[whole]
    fresh = np.ones(len(kept), bool)
    fresh[1:] = (kept[1:] != kept[:-1]) | (owner[1:] != owner[:-1])
    kept, owner = kept[fresh], owner[fresh]
    positions = (np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF))).astype(np.uint32)
    return (kept >> np.uint64(32)).astype(np.uint32), positions, np.searchsorted(owner, np.arange(len(lengths) + 1))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct kept hashes of both that both have; 1 for two empty fingerprints."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    every = len(a) + len(b) - both
    return both / every if every else 1.0


def _rendered(hashes: np.ndarray, positions: np.ndarray) -> str:
    """Eight hexadecimal digits of hash and eight of position for each kept hash."""
    return np.stack((hashes, positions), 1).astype(">u4").tobytes().hex()


def fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_chars, fingerprint) of every whole text; null and empty texts have an empty fingerprint."""
    schema = df.select(key).schema.add("n_chars", "long").add("fingerprint", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            codes, offsets = text_codes(batch.column(text))
            hashes, positions, bounds = winnow(codes, offsets)
            prints = [_rendered(hashes[a:b], positions[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(np.diff(offsets)), pa.array(prints, pa.string())], names=schema.names
            )

    return df.select(key, text).mapInArrow(run, schema)


def _with_borders(df: DataFrame, key: str, text: str, blocks: int) -> DataFrame:
    """Rows in blocks of neighbouring keys, where each block also has the first row of the next one.

    Block bounds are quantiles of the key.  They are values fixed before any
    row moves, so every reading of the table deals the rows alike.  ``_block``
    rises as keys fall; rows that a block borrows are marked ``_borrowed``,
    and the last block borrows the first row of all.
    """
    rows = df.select(key, text, F.coalesce(key, F.lit(-(1 << 63))).alias("_order"))
    cuts = rows.approxQuantile("_order", [i / blocks for i in range(1, blocks)], 0.2 / blocks)
    splits = [-math.inf, *(sorted(set(cuts)) or [0.0]), math.inf]  # an empty table has no quantiles
    dealt = Bucketizer(splits=splits, inputCol="_order", outputCol="_bucket").transform(rows)
    dealt = dealt.select(*rows.columns, (-F.col("_bucket")).cast("int").alias("_block"), F.lit(False).alias("_borrowed"))
    # One row for each block, so this table is small whatever the data.
    firsts = sorted(dealt.groupBy("_block").agg(F.max("_order").alias("first")).collect(), key=lambda r: r["_block"])
    loans = [(first["first"], firsts[i - 1]["_block"]) for i, first in enumerate(firsts)]
    loans = df.sparkSession.createDataFrame(loans, "_order long, _block int")
    borrowed = rows.join(F.broadcast(loans), "_order").select(*rows.columns, "_block", F.lit(True).alias("_borrowed"))
    return dealt.unionByName(borrowed)


def edited_fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints hold up when the last third of a text is replaced by the start of the next text.

    The next text is that of the next smaller key, and that of the largest
    after the smallest.  Keys are whole numbers; a null key counts as the
    smallest, and rows with equal keys follow each other in any order.  Returns the key,
    n_chars, edited_sha256 (of the edited text), fingerprint,
    edited_fingerprint, near_edited and near_next (``likeness`` to the edited
    and to the next text).  Null texts are empty; a table of one row is its
    own next.  The texts are shuffled once.
    """
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = _with_borders(df, key, text, blocks=4 * width)
    order = ["_block", "_borrowed", F.col("_order").desc()]
    dealt = dealt.repartition(width, "_block").sortWithinPartitions(*order)
    schema = df.select(key).schema
    for name in ("n_chars long", "edited_sha256 string", "fingerprint string", "edited_fingerprint string"):
        schema = schema.add(*name.split())
    schema = schema.add("near_edited", "double").add("near_next", "double")

    def compared(rows: pa.RecordBatch, following: pa.Array) -> pa.RecordBatch:
        """``following``: the text after that of each row."""
        codes, offsets = text_codes(rows.column(text))
        next_codes, next_offsets = text_codes(following)
        edited, ends = [], [0]
        for i in range(rows.num_rows):
            n = offsets[i + 1] - offsets[i]
            replaced = n // 3
            edited.append(codes[offsets[i] : offsets[i + 1] - replaced])
            edited.append(next_codes[next_offsets[i] : min(next_offsets[i] + replaced, next_offsets[i + 1])])
            ends.append(ends[-1] + len(edited[-2]) + len(edited[-1]))
        edited, ends = np.concatenate(edited), np.array(ends)
        own, new, after = winnow(codes, offsets), winnow(edited, ends), winnow(next_codes, next_offsets)
        columns: list[list] = [[] for _ in range(5)]
        for i in range(rows.num_rows):
            (h, p), (eh, ep), (nh, _) = ((x[0][x[2][i] : x[2][i + 1]], x[1][x[2][i] : x[2][i + 1]]) for x in (own, new, after))
            changed = edited[ends[i] : ends[i + 1]].tobytes().decode("utf-32-le").encode("utf-8")
            values = hashlib.sha256(changed).hexdigest(), _rendered(h, p), _rendered(eh, ep), likeness(h, eh), likeness(h, nh)
            for column, value in zip(columns, values):
                column.append(value)
        return pa.RecordBatch.from_arrays([rows.column(key), pa.array(np.diff(offsets)), *map(pa.array, columns)], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last row so far, until the one after it is known
        for batch in slices(batches, text):
            rows = pa.Table.from_batches([waiting, batch] if waiting else [batch]).combine_chunks().to_batches()[0]
            waiting = rows.slice(rows.num_rows - 1)
            rows, following = rows.slice(0, rows.num_rows - 1), rows.column(text).slice(1)
            own = pc.invert(rows.column("_borrowed"))
            if rows.num_rows and own.true_count:
                yield compared(rows.filter(own), following.filter(own))

    return dealt.mapInArrow(run, schema)

"""Near-duplicate texts by a MinHash forest.

Each text is its set of word shingles.  Texts with equal sets are one class;
what follows compares classes.

* A signature of ORDERS * DEPTH minimum hashes is read in ORDERS orders, each
  starting DEPTH hashes further on.  Classes that share the first DEPTH hashes
  of an order are neighbours there and lie in one region.
* The depth adapts to each region: one with more than REGION classes is
  divided by the next DEPTH hashes, so that those with the longest common
  prefix meet first.  Within a part, links are confirmed on the full sets.
* Divided regions that still hold several components are then completed:
  every class outside the region's largest component is compared with the
  whole region, block by block.

A pair at the threshold of 0.8 shares no region with a probability of about
(1 - 0.8 ** 4) ** 20, or 3 in 100,000; other links are not lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.text import SpanHasher, mix, slices, text_bytes
from logsieve.operators.components import connected_components, lookup

ORDERS = 20
DEPTH = 4
HASHES = ORDERS * DEPTH
REGION = 256

# Pairs whose signatures agree less than this far below the threshold are not
# compared in full; at 80 hashes that is four standard deviations.
MARGIN = 0.18

# Ids that are broadcast rather than joined by shuffle: 32 MB.
FEW_IDS = 4_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_SYMBOLS = mix(_LOWER + np.uint64(1))
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are separated by ASCII white space, and A to Z count as lower case.
    A text with fewer words than a shingle has its whole sequence as the only
    one; without words, or null, it has none.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        return [np.zeros(0, np.uint64)] * len(column)
    word = ~_SPACE[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    starts = word & (edges[:-1] | np.concatenate(([True], ~word[:-1])))
    ends = word & (edges[1:] | np.concatenate((~word[1:], [True])))
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = SpanHasher(_SYMBOLS[data])(starts, ends)
    bounds = np.searchsorted(starts, offsets)
    joined = hashes
    for k in range(1, words):
        joined = mix(joined[:-1] * np.uint64(3) + hashes[k:]) if len(joined) > 1 else joined[:0]
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(joined[a : b - words + 1]))
        elif b > a:
            whole = hashes[a : a + 1]
            for k in range(a + 1, b):
                whole = mix(whole * np.uint64(3) + hashes[k : k + 1])
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _sketches(df: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """(key, n_shingles, set_id, signature): set_id is equal for equal sets, and null for an empty one."""
    schema = df.select(key).schema.add("n_shingles", "long").add("set_id", "binary").add("signature", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            sets = shingles(batch.column(text), words)
            sizes = np.array([len(x) for x in sets])
            full = np.flatnonzero(sizes)
            ids: list = [None] * len(sets)
            signatures: list = [None] * len(sets)
            if len(full):
                values = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[full]
                least = np.stack([np.minimum.reduceat(values * f, starts) >> np.uint64(32) for f in _FACTORS], 1).astype(">u4")
                again = mix(values)
                sums = np.stack((np.add.reduceat(again, starts), np.bitwise_xor.reduceat(again, starts)), 1)
                for i, own, signature in zip(full.tolist(), sums, least):
                    ids[i], signatures[i] = own.tobytes(), signature.tobytes()
            columns = [batch.column(key), pa.array(sizes), pa.array(ids, pa.binary()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.select(key, text).mapInArrow(run, schema)


def _small_side(ids: DataFrame) -> DataFrame:
    """Stored ids, marked for broadcasting if their number allows it; else the join shuffles."""
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids


def _full_sets(df: DataFrame, ids: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """(id, shingles) of the texts named by ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            sets = [x.tobytes() for x in shingles(batch.column(text), words)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])

    wanted = df.select(F.col(key).alias("id"), text).join(_small_side(ids), "id", "left_semi")
    return wanted.mapInArrow(run, "id long, shingles binary").dropDuplicates(["id"])


def links_among(
    ids: np.ndarray, labels: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray, asking: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Links that join classes with different labels; ``asking`` marks those compared with all others.

    Two classes are linked when 100 * intersection >= percent * union.  Once
    linked, directly or not, they carry one label and are not compared again,
    so fewer links than classes are returned.  ``labels`` is changed.
    """
    sizes = np.array([len(x) for x in sets])
    least = (percent / 100 - MARGIN) * signatures.shape[1]
    order = np.flatnonzero(asking)
    if len(order) > 4:
        # Those most like the rest first: they are linked with many at once.
        middle = np.sort(signatures, 0)[len(ids) // 2]
        order = order[np.argsort(-(signatures[order] == middle).sum(1), kind="stable")]
    found = []
    for i in order:
        size = sizes[i]
        others = np.flatnonzero((labels != labels[i]) & (100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)))
        if len(others):
            others = others[(signatures[others] == signatures[i]).sum(1) >= least]
        if not len(others):
            continue
        own = sets[i]
        values = np.concatenate([sets[j] for j in others])
        both = own[np.minimum(np.searchsorted(own, values), size - 1)] == values
        shared = np.add.reduceat(both, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        linked = others[100 * shared >= percent * (size + sizes[others] - shared)]
        for label, j in dict(zip(labels[linked].tolist(), linked.tolist())).items():
            found.append((int(ids[i]), int(ids[j])))
            labels[labels == label] = labels[i]
    return found


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links within each part; ``members`` has part, id, label, asking, signature and shingles."""
    members = members.select("part", "id", "label", "asking", "signature", "shingles")
    width = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: pa.Table) -> list[tuple[int, int]]:
            if rows.num_rows < 2:
                return []
            signatures = np.frombuffer(b"".join(rows.column("signature").to_pylist()), ">u4").reshape(rows.num_rows, -1)
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("shingles")]
            ids, labels, asking = (rows.column(c).to_numpy() for c in ("id", "label", "asking"))
            return links_among(ids, labels.copy(), sets, signatures, asking.astype(bool), percent)

        waiting: list[pa.Table] = []  # rows of the last part so far
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            parts = rows.column("part").to_numpy()
            cuts = np.flatnonzero(np.diff(parts)) + 1
            bounds = [0, *cuts.tolist(), len(parts)]
            found = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                if waiting and (b > a) and waiting[-1].column("part")[0].as_py() != parts[a]:
                    found += linked(pa.concat_tables(waiting).combine_chunks())
                    waiting = []
                if b > a:
                    waiting.append(rows.slice(a, b - a))
            yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})
        if waiting:
            found = linked(pa.concat_tables(waiting).combine_chunks())
            yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    return members.repartition(width, "part").sortWithinPartitions("part").mapInArrow(run, "a long, b long")


def _prefix(order, start: int) -> F.Column:
    """DEPTH hashes of the signature, ``start`` hashes after the beginning of an order."""
    place = ((order * DEPTH + start) % HASHES) * 4 + 1
    return F.col("signature").substr(place.cast("int"), F.lit(4 * DEPTH))


def _shared(rows: DataFrame, part: str) -> DataFrame:
    """Parts with several classes and their number; of parts with the same classes, only one."""
    parts = rows.groupBy(part).agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("_least"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("_all")
    )
    return parts.filter("n > 1").groupBy("n", "_least", "_all").agg(F.min(part).alias(part)).select(part, "n")


def near_duplicate_groups(
    df: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text", region: int = REGION
) -> DataFrame:
    """Group texts whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per row of ``df``: the key, n_shingles (size of the set),
    component_id (smallest key reachable by links, its own included) and kept
    (whether that is its own key, so one text of each group is kept).  Keys
    are whole numbers.  Null texts and texts without words have an empty set
    and are linked with nothing.  A row with a null key is linked with
    nothing, has a null component and is kept; rows that repeat a key are
    taken for the same document.
    """
    sketches = _sketches(df, key, text, words).checkpoint()
    classes = (
        sketches.filter(F.col("set_id").isNotNull() & F.col(key).isNotNull())
        .groupBy("set_id")
        .agg(F.min(key).alias("id"), F.count(F.lit(1)).alias("copies"), F.first("signature").alias("signature"))
        .checkpoint()
    )
    links = _class_links(df, classes.select("id", "signature"), words, percent, key, text, region)
    groups = connected_components(links)
    # Only classes with copies or links can have another smallest key than their own.
    moved = classes.join(groups, "id", "left").filter(F.col("component").isNotNull() | (F.col("copies") > 1))
    moved = moved.select("set_id", F.coalesce("component", "id").alias("component")).checkpoint()
    rows = sketches.select(key, "n_shingles", "set_id").withColumn("set_id", F.when(F.col(key).isNotNull(), F.col("set_id")))
    out = lookup(rows, moved, "set_id")
    component = F.coalesce("component", key)
    return out.select(key, "n_shingles", component.alias("component_id"), F.coalesce(component == F.col(key), F.lit(True)).alias("kept"))


def keep_one_of_each_group(df: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` without those that near-duplicate grouping does not keep.

    Of rows that have the same key and the same text, one stays.
    """
    groups = near_duplicate_groups(df, words, percent, key, text).select(key, "kept").checkpoint()
    gone = groups.filter("not kept").select(key).distinct()
    repeated = groups.filter(f"kept and {key} is not null").groupBy(key).count().filter("count > 1").select(key).checkpoint()
    if repeated.isEmpty():
        return df.join(_small_side(gone.checkpoint()), key, "left_anti").select(df.columns)
    once = df.join(_small_side(gone.unionByName(repeated).distinct().checkpoint()), key, "left_anti").select(df.columns)
    again = df.join(_small_side(repeated), key, "left_semi").select(df.columns)
    return once.unionByName(again.dropDuplicates([key, text]))


def _class_links(df: DataFrame, classes: DataFrame, words: int, percent: int, key: str, text: str, region: int) -> DataFrame:
    orders = classes.select("id", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("order"))
    near = orders.select("id", "order", F.xxhash64("order", _prefix(F.col("order"), 0)).alias("region"))
    regions = _shared(near, "region").checkpoint()
    members = near.join(regions, "region").checkpoint()

    # Longest common prefixes first: large regions are divided by the next
    # hashes, and what is still large, being nearly equal sets, at random.
    large = members.filter(F.col("n") > region).drop("n").join(classes, "id")
    deeper = large.select("id", "region", F.xxhash64("region", _prefix(F.col("order"), DEPTH)).alias("deep")).checkpoint()
    sizes = _shared(deeper, "deep")
    salt = F.pmod(F.xxhash64("id", "deep"), F.ceil(F.col("n") / region))
    parts = members.filter(F.col("n") <= region).select("id", F.col("region").alias("part"))
    parts = parts.unionByName(deeper.join(sizes, "deep").select("id", F.xxhash64("deep", salt).alias("part")))

    sets = _full_sets(df, members.select("id").distinct().checkpoint(), key, text, words)
    sets = sets.join(classes, "id").checkpoint()
    first = parts.withColumn("label", F.col("id")).withColumn("asking", F.lit(True)).join(sets, "id")
    links = _links(first, percent).checkpoint()
    if deeper.limit(1).count() == 0:
        return links

    # Complete the large regions that hold several components.
    found = connected_components(links)
    labelled = deeper.select("id", "region").join(found, "id", "left")
    labelled = labelled.select("id", "region", F.coalesce("component", "id").alias("label")).checkpoint()
    counts = labelled.groupBy("region", "label").agg(F.count(F.lit(1)).alias("_n"))
    open_regions = counts.groupBy("region").agg(
        F.max(F.struct("_n", "label")).alias("_most"), F.sum("_n").alias("n"), F.count(F.lit(1)).alias("_labels")
    )
    open_regions = open_regions.filter("_labels > 1").select(
        "region",
        F.col("_most.label").alias("main"),
        F.ceil(F.col("n") / region).alias("rows_in"),
        F.ceil((F.col("n") - F.col("_most._n")) / region).alias("asked_in"),
    )
    rest = labelled.join(_small_side(open_regions.checkpoint()), "region")
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    answering = rest.select("*", block("rows_in").alias("j"), every("asked_in").alias("i"), F.lit(False).alias("asking"))
    asking = rest.filter("label <> main").select("*", every("rows_in").alias("j"), block("asked_in").alias("i"), F.lit(True).alias("asking"))
    pairs = answering.unionByName(asking).select("id", "label", "asking", F.xxhash64("region", "i", "j").alias("part"))
    return links.unionByName(_links(pairs.join(sets, "id"), percent)).checkpoint()

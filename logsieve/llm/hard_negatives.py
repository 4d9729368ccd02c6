"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Anchors are clustered.  In every shard of the rows, the members of a cluster
share one list: the candidates by falling upper bound of their inner product
with any member, which follows from the angles that the members and the
candidate make with the middle of the cluster.  Each member walks the list
until the bound proves that nothing behind can change its result, so results
are exact.

Components are scaled and rounded down to whole numbers, which makes every
inner product exact and ties real ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.vectors import ask_every_shard, best_first, by_length, dealt, is_finite, packed

SHARD_ROWS = 8192  # candidates that share their lists
CLUSTER_ROWS = 64  # anchors of one cluster, on average
BLOCK_ROWS = 256  # members that walk together at most, on average
SAMPLE = 4096  # anchors from which the middles of clusters are learnt, those of the least hash
ROUNDS = 8
FIRST_STEP = 512  # candidates that a walk begins with; each further step doubles it
WIDEST = 2.0**26  # beyond it a sum of products may not fit 64 bits

_FOUND = "anchor_id long, found array<struct<less: double, id: bigint>>"


def _directions(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt((x**2).sum(1, keepdims=True)), 1e-300)


def _middles(x: np.ndarray) -> np.ndarray:
    """Middles of clusters of about CLUSTER_ROWS directions."""
    x = _directions(x)
    middles = x[: max(1, len(x) // CLUSTER_ROWS)]
    for _ in range(ROUNDS):
        own = (x @ middles.T).argmax(1)
        sums = np.zeros_like(middles)
        np.add.at(sums, own, x)
        middles = np.where(sums.any(1)[:, None], _directions(sums), middles)
    return middles


def _clustered(anchors: DataFrame) -> DataFrame:
    """Anchors with their block: a cluster, or a part of a large one."""
    sample = anchors.orderBy(F.xxhash64("id"), "id").select("value").limit(SAMPLE).toArrow()
    middles = {x.shape[1]: _middles(x) for _, x in by_length(sample.column("value")) if x.size}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = np.zeros(batch.num_rows, np.int32)
            for at, x in by_length(pa.chunked_array([batch.column("value")])):
                if x.shape[1] in middles:
                    cluster[at] = (_directions(x) @ middles[x.shape[1]].T).argmax(1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster)], names=["id", "cluster"])

    clusters = anchors.select("id", "value").mapInArrow(run, "id long, cluster int").checkpoint()
    parts = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"))
    # At most SAMPLE / CLUSTER_ROWS clusters.
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    placed = clusters.join(F.broadcast(parts), "cluster").select("id", F.hash("cluster", part).alias("block"))
    return anchors.join(placed, "id")


class _Rows:
    """Rows of one length, as a shard or as the members of a block."""

    def __init__(self, row: dict):
        self.ids, self.labels = (np.frombuffer(row[name], np.int64) for name in ("id", "label"))
        self.vectors = np.frombuffer(row["vectors"]).reshape(len(self.ids), -1)
        self.lengths = np.sqrt((self.vectors**2).sum(1))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2.0**53:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return a @ b.T


def _walked(shard: _Rows, members: _Rows, done: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(member, candidates, scores) for all members, as far as each had to walk.

    ``done(members, candidates, scores, rest)`` says which members are
    certain of their result when no candidate behind scores above ``rest``.
    """
    middle = _directions(_directions(members.vectors).sum(0)[None])[0]
    angle = lambda x: np.arccos(np.clip(_directions(x.vectors) @ middle, -1, 1))
    nearest = np.maximum(0, angle(shard) - angle(members).max() - 1e-6)
    bound = shard.lengths * np.cos(nearest)
    order = np.argsort(-bound, kind="stable")
    slack = 1e-6 * shard.lengths.max() * members.lengths
    walking, at, step = np.arange(len(members.ids)), 0, FIRST_STEP
    scores = np.empty((len(members.ids), 0))
    while len(walking):
        end = min(len(order), at + step)
        scores = np.concatenate((scores, _products(members.vectors[walking], shard.vectors[order[at:end]])), 1)
        if end == len(order):
            finished = np.ones(len(walking), bool)
        else:
            finished = done(walking, order[:end], scores, members.lengths[walking] * bound[order[end]] + slack[walking])
        for i in np.flatnonzero(finished):
            yield walking[i], order[:end], scores[i]
        walking, scores, at, step = walking[~finished], scores[~finished], end, 2 * step


def _positives(shard: _Rows, block: dict, most: int) -> pa.RecordBatch:
    members = _Rows(block)

    def done(own: np.ndarray, at: np.ndarray, scores: np.ndarray, rest: np.ndarray) -> np.ndarray:
        same = members.labels[own][:, None] == shard.labels[at]
        same &= members.ids[own][:, None] != shard.ids[at]
        return (same & (scores > rest[:, None])).sum(1) >= most

    anchors, ids, found = [], [], []
    for i, at, scores in _walked(shard, members, done):
        good = (shard.labels[at] == members.labels[i]) & (shard.ids[at] != members.ids[i])
        at, scores = shard.ids[at[good]], scores[good]
        best = np.lexsort((at, -scores))[:most]
        anchors.append(members.ids[i])
        ids.append(at[best])
        found.append(scores[best])
    return pa.RecordBatch.from_arrays([pa.array(anchors, pa.int64()), best_first(ids, found)], names=["anchor_id", "found"])


def _negatives(shard: _Rows, block: dict, most: int, least_share: int, most_share: int) -> pa.RecordBatch:
    """Each row answers one anchor and one score of a positive; members are repeated for each of these."""
    members = _Rows(block)
    wanted = np.frombuffer(block["positive_score"], np.int64)

    def fitting(own: np.ndarray, at: np.ndarray, scores: np.ndarray) -> np.ndarray:
        limit = wanted[own][:, None]
        other = members.labels[own][:, None] != shard.labels[at]
        return other & (least_share * limit <= 100 * scores) & (100 * scores <= most_share * limit)

    def done(own: np.ndarray, at: np.ndarray, scores: np.ndarray, rest: np.ndarray) -> np.ndarray:
        enough = (fitting(own, at, scores) & (scores > rest[:, None])).sum(1) >= most
        return enough | (100 * rest < least_share * wanted[own])

    anchors, limits, ids, found = [], [], [], []
    for i, at, scores in _walked(shard, members, done):
        good = fitting(np.array([i]), at, scores[None])[0]
        at, scores = shard.ids[at[good]], scores[good]
        best = np.lexsort((at, -scores))[:most]
        anchors.append(members.ids[i])
        limits.append(wanted[i])
        ids.append(at[best])
        found.append(scores[best])
    columns = [pa.array(anchors, pa.int64()), best_first(ids, found), pa.array(limits, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["anchor_id", "found", "positive_score"])


def _merged(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The first ``most`` of what all shards found, one row each, with their place from 1."""
    best = F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, most)
    one = found.groupBy(*keys).agg(best.alias("found")).select(*keys, F.posexplode("found").alias("at", "one"))
    return one.select(*keys, (F.col("at") + 1).alias("rank"), F.col("one.id").alias("id"), (-F.col("one.less")).cast("long").alias("score"))


def mine_hard_negatives(
    df: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    least_share: int = 30,
    most_share: int = 90,
    levels: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the highest rows of another label that score within a share of the positive.

    The score of a row is the inner product with the anchor, both rounded
    down to whole numbers after multiplying by ``levels``.  The positives are
    the first rows of the anchor's label, the negatives those of other labels
    whose score is ``least_share`` to ``most_share`` percent of the
    positive's; ties go to the smaller key.  An anchor is not its own positive.

    Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.  An anchor without positives, and a
    positive without negatives, give no row.  Keys and labels are whole
    numbers.  Rows with a null key, label or vector, or with a component that
    is null, not finite or beyond 2**26 after scaling, take no part; vectors
    of different lengths never meet.  Repeated rows count once; of a key that
    stands at several rows the least (vector, label) counts.  Other columns
    are ignored.
    """

    def rows(df: DataFrame) -> DataFrame:
        whole = F.transform(vector, lambda x: F.floor(x.cast("double") * levels).cast("double"))
        there = F.col(key).isNotNull() & F.col(label).isNotNull() & is_finite(vector)
        fits = F.forall(vector, lambda x: F.abs(x.cast("double") * levels) <= WIDEST)
        one = df.filter(there & fits).groupBy(F.col(key).cast("long").alias("id"))
        one = one.agg(F.min(F.struct(F.col(vector).alias(vector), F.col(label).cast("long").alias("label"))).alias("one")).select("id", "one.*")
        return one.select("id", "label", whole.alias("value"))

    shards = packed(dealt(rows(df).checkpoint(), "id", SHARD_ROWS, "shard"), "shard", ["id", "label"], "value").checkpoint()
    asking = _clustered(rows(anchors).checkpoint()).checkpoint()

    blocks = packed(asking, "block", ["id", "label"], "value").drop("block")
    found = ask_every_shard(shards, blocks, _Rows, lambda shard, block: _positives(shard, block, positives), _FOUND)
    near = _merged(found, ["anchor_id"], positives).checkpoint()

    # Positives of equal score have the same negatives.
    wanted = near.select(F.col("anchor_id").alias("id"), F.col("score").alias("positive_score")).distinct()
    blocks = packed(asking.join(wanted, "id"), "block", ["id", "label", "positive_score"], "value").drop("block")
    answer = lambda shard, block: _negatives(shard, block, negatives, least_share, most_share)
    found = ask_every_shard(shards, blocks, _Rows, answer, _FOUND + ", positive_score long")
    hard = _merged(found, ["anchor_id", "positive_score"], negatives)
    hard = hard.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    near = near.select("anchor_id", F.col("score").alias("positive_score"), F.col("id").alias("positive_id"))
    columns = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    return near.join(hard, ["anchor_id", "positive_score"]).select(*columns)

"""A hierarchical navigable small-world graph over the rows of a matrix.

Row 0 is where every search begins.  Layer l holds the first rows, one in
THINNING**l of all, so a search strides through the sparse upper layers and
ends in the lowest, which holds every row.  Each layer is one flat array: for
every row the numbers of the rows it is linked with, -1 where there are fewer.

Rows must have equal lengths (in the geometric sense); likeness is the inner
product.  Many searches advance in step, so that the work is done by array
operations over all of them.
"""

from __future__ import annotations

import numpy as np

THINNING = 16
LINKS = 16  # of a row in the upper layers; twice as many in the lowest
BUILD_WIDTH = 64  # rows that a search keeps while the graph is built
BATCH = 512  # rows that are added at a time
STEP = 4  # rows whose links a search follows at a time


def _ranked(x: np.ndarray, own: np.ndarray, candidates: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's candidates without repeats, most alike first, and their likeness; -1 and -inf fill up."""
    missing = max(0, most - candidates.shape[1])
    candidates = np.sort(np.pad(candidates, ((0, 0), (missing, 0)), constant_values=-1), 1)
    likeness = (x[candidates] @ own[:, :, None])[:, :, 0]
    likeness[candidates < 0] = -np.inf
    likeness[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -np.inf
    order = np.argsort(-likeness, 1, kind="stable")[:, :most]
    likeness = np.take_along_axis(likeness, order, 1)
    return np.where(likeness > -np.inf, np.take_along_axis(candidates, order, 1), -1), likeness


def _spread(x: np.ndarray, candidates: np.ndarray, likeness: np.ndarray, links: int) -> np.ndarray:
    """Choose links in different directions.

    A candidate that is more like one chosen before than like the row itself
    waits; what room is left goes to the most alike of those that wait.
    """
    there = candidates >= 0
    vectors = x[candidates]
    between = vectors @ vectors.transpose(0, 2, 1)
    chosen = np.zeros(candidates.shape, bool)
    for c in range(candidates.shape[1]):
        covered = (chosen & (between[:, c] > likeness[:, c, None])).any(1)
        chosen[:, c] = there[:, c] & ~covered & (chosen.sum(1) < links)
    order = np.argsort(np.where(chosen, 0, np.where(there, 1, 2)), 1, kind="stable")[:, :links]
    return np.take_along_axis(candidates, order, 1)


def _walk(x: np.ndarray, near: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` rows found most like each query, best first, -1 where there are fewer."""
    here = np.arange(len(queries))
    seen = np.zeros((len(queries), len(near) + 1), bool)
    seen[:, -1] = True  # stands for missing links
    near = np.concatenate((near, np.full((1, near.shape[1]), -1, near.dtype)))
    found = np.full((len(queries), width), -1, near.dtype)
    likeness = np.full((len(queries), width), -np.inf, x.dtype)
    waiting = np.zeros((len(queries), width), bool)
    found[:, 0], likeness[:, 0], waiting[:, 0] = starts, (queries * x[starts]).sum(1), True
    seen[here, starts] = True
    while len(here):
        first = np.argsort(~waiting[here], 1, kind="stable")[:, :STEP]
        follow = np.where(waiting[here[:, None], first], found[here[:, None], first], -1)
        waiting[here[:, None], first] = False
        links = np.sort(near[follow].reshape(len(here), -1), 1)
        new = ~seen[here[:, None], links]
        new[:, 1:] &= links[:, 1:] != links[:, :-1]
        seen[here[:, None], links] = True
        alike = (x[links] @ queries[here][:, :, None])[:, :, 0]
        alike[~new] = -np.inf
        alike = np.concatenate((likeness[here], alike), 1)
        best = np.argsort(-alike, 1, kind="stable")[:, :width]
        found[here] = np.take_along_axis(np.concatenate((found[here], links), 1), best, 1)
        likeness[here] = np.take_along_axis(alike, best, 1)
        waiting[here] = np.take_along_axis(np.concatenate((waiting[here], new), 1), best, 1)
        here = here[waiting[here].any(1)]
    return np.where(likeness > -np.inf, found, -1)


def _link(x: np.ndarray, near: np.ndarray, first: int, last: int, found: np.ndarray) -> None:
    """Link the rows from first to last with the best found and with each other, in both directions."""
    links = near.shape[1]
    own = x[first:last]
    among = own @ own.T
    np.fill_diagonal(among, -np.inf)
    beside = np.argpartition(-among, min(links, last - first - 1), 1)[:, :links] + first
    beside[beside == np.arange(first, last)[:, None]] = -1
    near[first:last] = _spread(x, *_ranked(x, own, np.concatenate((found, beside), 1), BUILD_WIDTH), links)

    source = np.repeat(np.arange(first, last), links)
    target = near[first:last].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((-(x[source] * x[target]).sum(1), target))
    source, target = source[order], target[order]
    rows, begins = np.unique(target, return_index=True)
    place = np.arange(len(target)) - np.repeat(begins, np.diff([*begins, len(target)]))
    back = np.full((len(rows), links), -1, near.dtype)
    some = place < links  # a row that very many new ones turn to hears of the most alike
    back[np.searchsorted(rows, target[some]), place[some]] = source[some]
    for cut in range(0, len(rows), BATCH):
        at = rows[cut : cut + BATCH]
        both = np.concatenate((near[at], back[cut : cut + BATCH]), 1)
        near[at] = _spread(x, *_ranked(x, x[at], both, both.shape[1]), links)


def layer_sizes(rows: int) -> list[int]:
    """How many rows each layer holds, the sparsest first."""
    sizes = [rows]
    while sizes[-1] > THINNING:
        sizes.append(-(-sizes[-1] // THINNING))
    return sizes[::-1]


def build(x: np.ndarray) -> list[np.ndarray]:
    """The layers of the graph over the rows of x, the sparsest first.

    Rows should come in random order, since the upper layers hold the first.
    """
    layers: list[np.ndarray] = []
    for size in layer_sizes(len(x)):
        near = np.full((size, 2 * LINKS if size == len(x) else LINKS), -1, np.int32)
        first = 0
        while first < size:
            last = min(size, first + min(BATCH, max(first, LINKS)))
            found = np.empty((last - first, 0), np.int32)
            if first:
                starts = _descend(x, layers, x[first:last])
                starts[starts >= first] = 0  # not yet in this layer
                found = _walk(x, near[:first], x[first:last], starts, BUILD_WIDTH)
            _link(x, near, first, last, found)
            first = last
        layers.append(near)
    return layers


def _descend(x: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    starts = np.zeros(len(queries), np.int32)
    for near in layers:
        starts = _walk(x, near, queries, starts, STEP)[:, 0]
    return starts


def search(x: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """Numbers of the ``width`` rows found with the largest inner product with each query, best first."""
    out = [np.empty((0, width), np.int32)]
    for cut in range(0, len(queries), BATCH):
        own = queries[cut : cut + BATCH]
        out.append(_walk(x, layers[-1], own, _descend(x, layers[:-1], own), width))
    return np.concatenate(out)

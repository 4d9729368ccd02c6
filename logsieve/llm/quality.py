"""Text quality by attention over passages.

A text is cut into passages.  Each passage is described by shares of kinds of
signs, word lengths and repetition, and encoded by a small layer; gated
attention weighs the encoded passages, and the weighted mean is scored.  Only
whole texts have labels: the attention learns which passages give a text away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logsieve.llm.text import SpanHasher, mix, slices, text_codes

PASSAGE = 400  # code points
HIDDEN = 16

# Signs whose shares are told apart.
SIGNS = (".", ",", "!", "?", "|", "#", "%", "&", "*", "$", "@", "/", "<", "{", "\n", " ")


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of every code point: each of SIGNS, digit, capital, other letter, letter beyond ASCII, rest."""
    table = np.full(0x110000, len(SIGNS) + 4, np.uint8)
    for code in range(0x40000):
        sign = chr(code)
        if sign.isdigit():
            table[code] = len(SIGNS)
        elif sign.isupper():
            table[code] = len(SIGNS) + 1
        elif sign.isalpha():
            table[code] = len(SIGNS) + (2 if code < 128 else 3)
    for i, sign in enumerate(SIGNS):
        table[ord(sign)] = i
    return table


WIDTH = len(SIGNS) + 5 + 5


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the n + 1 offsets between texts; every text has at least one passage."""
    codes, offsets = text_codes(column)
    lengths = np.diff(offsets)
    counts = np.maximum(-(-lengths // PASSAGE), 1)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    text = np.repeat(np.arange(len(lengths)), counts)
    starts = offsets[text] + (np.arange(bounds[-1]) - bounds[text]) * PASSAGE
    ends = np.minimum(starts + PASSAGE, offsets[text + 1])
    size = np.maximum(ends - starts, 1)
    passage = np.repeat(np.arange(len(starts)), ends - starts)
    kinds, n_kinds = _kinds()[codes], len(SIGNS) + 5
    shares = np.bincount(passage * n_kinds + kinds, minlength=len(starts) * n_kinds).reshape(-1, n_kinds) / size[:, None]
    space = (kinds == SIGNS.index(" ")) | (kinds == SIGNS.index("\n"))
    edge = np.ones(len(codes) + 1, bool)
    edge[1:-1] = space[1:] != space[:-1]
    edge[starts] = True
    edge = np.flatnonzero(edge)
    begin, end = edge[:-1], edge[1:]
    word = ~space[begin] if len(codes) else np.zeros(0, bool)
    begin, end = begin[word], end[word]
    owner = passage[begin]
    hashes = SpanHasher(mix(codes.astype(np.uint64) + np.uint64(1)))(begin, end)
    words = np.bincount(owner, minlength=len(starts))
    some = np.maximum(words, 1)
    letters = np.bincount(owner, end - begin, len(starts))
    squares = np.bincount(owner, (end - begin) ** 2, len(starts))
    again = np.bincount(owner[1:], (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]), len(starts))
    distinct = np.unique(mix(hashes + owner.astype(np.uint64)) >> np.uint64(1) if len(owner) else hashes, return_index=True)[1]
    fresh = np.bincount(owner[distinct], minlength=len(starts))
    mean = letters / some
    more = (mean / 10, np.sqrt(np.maximum(squares / some - mean**2, 0)) / 5, again / some, fresh / some, np.log1p(size) / 6)
    return np.column_stack((np.sqrt(shares), *more)).astype(np.float32), bounds


@dataclass(frozen=True)
class Attention:
    """Feature scaling and the weights of the encoder, the two gates, the attention and the score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]


def _forward(w: dict[str, np.ndarray], x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    starts, text = bounds[:-1], np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    h = np.tanh(x @ w["encode"] + w["encode_0"])
    t, g = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
    e = (t * g) @ w["attend"]
    a = np.exp(e - np.maximum.reduceat(e, starts)[text])
    a /= np.add.reduceat(a, starts)[text]
    z = np.add.reduceat(a[:, None] * h, starts)
    return {"text": text, "h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["score_0"], -30, 30)))}


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, bounds: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    f = _forward(w, x, bounds)
    text, h, t, g, a = (f[k] for k in ("text", "h", "t", "g", "a"))
    d = (f["p"] - y) / len(y)
    dz = d[:, None] * w["score"]
    da = (dz[text] * h).sum(1)
    de = a * (da - np.add.reduceat(a * da, bounds[:-1])[text])
    dt, dg = de[:, None] * w["attend"] * g * (1 - t**2), de[:, None] * w["attend"] * t * g * (1 - g)
    dh = (a[:, None] * dz[text] + dt @ w["look"].T + dg @ w["gate"].T) * (1 - h**2)
    return {
        "encode": x.T @ dh, "encode_0": dh.sum(0), "look": h.T @ dt, "gate": h.T @ dg,
        "attend": (t * g).T @ de, "score": f["z"].T @ d, "score_0": d.sum(keepdims=True),
    }


def fit_attention(x: np.ndarray, bounds: np.ndarray, y: np.ndarray, steps: int = 1500, texts: int = 256, seed: int = 0) -> Attention:
    """Fit by Adam on random groups of texts; labels of one kind only give a constant score."""
    mean, scale = x.mean(0), x.std(0) + 1e-3
    x = (x - mean) / scale
    rng = np.random.default_rng(seed)
    shapes = {"encode": (x.shape[1], HIDDEN), "look": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "score": (HIDDEN,)}
    w = {k: rng.normal(0, shape[0] ** -0.5, shape) for k, shape in shapes.items()} | {"encode_0": np.zeros(HIDDEN), "score_0": np.zeros(1)}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        some = rng.integers(0, len(y), min(texts, len(y)))
        rows = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in some])
        own = np.concatenate(([0], np.cumsum(bounds[some + 1] - bounds[some])))
        rate = 0.01 * (1 - step / (steps + 1))
        for k, g in _gradients(w, x[rows], own, y[some]).items():
            g = g + 1e-4 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g**2
            w[k] = w[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return Attention(mean, scale, w)


def learn_quality(sample: DataFrame) -> Attention:
    """Fit the model on a bounded sample of (text, label), where label 1 is good; an empty one scores all alike."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x, bounds = passages(batch.column("text"))
            rows = [x[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], names=["label", "features"])

    rows = sample.mapInArrow(describe, "label int, features binary").toPandas()
    if not len(rows):
        return fit_attention(np.zeros((1, WIDTH)), np.array([0, 1]), np.array([0.5]), steps=1)
    texts = [np.frombuffer(x, np.float32).reshape(-1, WIDTH) for x in rows.features]
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in texts])))
    return fit_attention(np.concatenate(texts).astype(float), bounds, (rows.label == 1).to_numpy(float))


def score_quality(df: DataFrame, model: Attention, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) for every row: the probability, 0 to 1, that the whole text is good.

    Null and empty texts are one empty passage and are scored like any other;
    repeated rows stay.
    """
    schema = df.select(key).schema.add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            x, bounds = passages(batch.column(text))
            scores = _forward(model.weights, (x - model.mean) / model.scale, bounds)["p"]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(scores)], names=schema.names)

    return df.select(key, text).mapInArrow(run, schema)

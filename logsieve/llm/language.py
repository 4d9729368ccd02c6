"""Language identification by mixtures.

A text is taken for a mixture of languages.  Hashed character trigrams have a
likelihood under each language; expectation-maximisation finds the shares of
the languages that explain a text's trigrams best.  Of the likeliest one, two,
three ... languages, the set with the best likelihood after a penalty for each
language is kept, so short or plain texts are not split between languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from logsieve.llm.text import mix, slices, text_codes

BITS = 14  # trigrams are counted in 2 ** BITS cells
SMOOTHING = 0.5
PASSES = 8  # of expectation-maximisation
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case form, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x40000):  # no later plane holds letters
        sign = chr(code)
        if sign.isalpha():
            table[code] = ord(sign.lower()[0])
    return table


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each text and cell with a count: text, cell, count; and the number of letters of each text.

    Signs other than letters count as one kind of space, and trigrams without
    two letters are left out.
    """
    codes, offsets = text_codes(column)
    codes = _letters()[codes].astype(np.uint64)
    letter = codes > 0
    letters = np.diff(np.concatenate(([0], np.cumsum(letter)))[offsets])
    padded = np.concatenate(([0], codes, [0])).astype(np.uint64)
    inside = np.concatenate(([False], letter, [False]))
    text = np.repeat(np.arange(len(column)), np.diff(offsets))
    if not len(text):
        none = np.zeros(0, np.int64)
        return none, none, none, letters
    # The neighbour beyond the end of a text counts as a space.
    first, last = np.zeros(len(text), bool), np.zeros(len(text), bool)
    filled = offsets[:-1][np.diff(offsets) > 0]
    first[filled] = True
    last[np.concatenate((filled[1:], [len(text)])) - 1] = True
    before, after = np.where(first, 0, padded[:-2]), np.where(last, 0, padded[2:])
    used = letter & ((before > 0) | (after > 0))
    grams = before[used] | (codes[used] << np.uint64(21)) | (after[used] << np.uint64(42))
    cells = mix(grams) >> np.uint64(64 - BITS)
    both, counts = np.unique((text[used].astype(np.uint64) << np.uint64(BITS)) | cells, return_counts=True)
    return (both >> np.uint64(BITS)).astype(np.int64), (both & np.uint64((1 << BITS) - 1)).astype(np.int64), counts, letters


@dataclass(frozen=True)
class Languages:
    """Names, and for each the logarithm of the likelihood of every cell."""

    names: tuple[str, ...]
    likelihoods: np.ndarray


def learn_languages(df: DataFrame, language: str = "lang", text: str = "text") -> Languages:
    """Trigram likelihoods from all texts with a language; the model grows only with the number of languages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, text):
            names = batch.column(language).dictionary_encode()
            owner, cell, counts, _ = trigrams(batch.column(text))
            at = names.indices.to_numpy()[owner]
            for i, name in enumerate(names.dictionary.to_pylist()):
                own = at == i
                totals.setdefault(name, np.zeros(1 << BITS, np.int64))
                totals[name] += np.bincount(cell[own], counts[own], 1 << BITS).astype(np.int64)
        for name, counts in totals.items():
            cells = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(cells), pa.string()), pa.array(cells), pa.array(counts[cells])], names=["name", "cell", "n"]
            )

    known = df.select(language, text).filter(F.col(language).isNotNull() & F.col(text).isNotNull())
    cells = known.mapInArrow(count, "name string, cell long, n long").groupBy("name", "cell").agg(F.sum("n").alias("n"))
    found = cells.toPandas()
    names = tuple(sorted(found.name.unique()))
    counts = np.full((len(names), 1 << BITS), SMOOTHING)
    counts[found.name.map({x: i for i, x in enumerate(names)}).to_numpy(int), found.cell.to_numpy(int)] += found.n.to_numpy(float)
    return Languages(names, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))


def mixtures(column: pa.Array, model: Languages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Share of each language in each text (zero outside its chosen set), its number of letters, and the evidence.

    The evidence is the logarithm of how much likelier the chosen languages
    make the text than trigrams drawn evenly from all cells would.
    """
    owner, cell, counts, letters = trigrams(column)
    n, kinds = len(column), len(model.names)
    shares = np.full((n, kinds), 1 / max(kinds, 1))
    filled, starts = np.unique(owner, return_index=True)
    if not kinds or not len(filled):
        return np.zeros((n, kinds)), letters, np.zeros(n)
    logs = model.likelihoods[:, cell]
    likely = np.exp(logs - logs.max(0)).T
    total = np.add.reduceat(counts, starts)
    for _ in range(PASSES):
        parts = likely * shares[owner]
        parts *= (counts / parts.sum(1))[:, None]
        shares[filled] = np.add.reduceat(parts, starts) / total[:, None]
    rank = np.argsort(np.argsort(-shares, 1, kind="stable"), 1)
    best, chosen = np.full(len(filled), -np.inf), np.zeros((n, kinds))
    for size in range(1, kinds + 1):
        some = np.where(rank < size, shares, 0.0) + 1e-12 * (rank < size)
        some /= some.sum(1, keepdims=True)
        fit = np.add.reduceat(counts * np.log((likely * some[owner]).sum(1) + 1e-30), starts) - size * np.log(total + 1)
        better = fit > best
        best = np.maximum(best, fit)
        chosen[filled[better]] = some[filled[better]]
    evidence = np.zeros(n)
    likelihood = np.log((likely * chosen[owner]).sum(1) + 1e-30) + logs.max(0)
    evidence[filled] = np.add.reduceat(counts * (likelihood + BITS * np.log(2)), starts)
    return chosen, letters, evidence


def identify_languages(
    df: DataFrame, model: Languages, carried: tuple[str, ...] = ("doc_id",), text: str = "text", prefix: str = ""
) -> DataFrame:
    """The ``carried`` columns, lang_pred, score, languages and evidence of every row; ``prefix`` goes before the new names.

    ``languages`` lists the chosen languages, largest share first; lang_pred
    is the first of them and score its share.  ``evidence`` is clearly above 0
    for a text in learnt languages, the more so the longer it is, and below 0
    for one that none of them explains.  A null text or one without
    letters is ``und`` with score 0 and no languages.  A text whose letters
    all stand alone tells no language apart and gets the model's first one
    with score 0; a model without languages calls everything ``und``.
    Repeated rows stay.
    """
    carried = list(carried)
    schema = df.select(carried).schema.add(f"{prefix}lang_pred", "string").add(f"{prefix}score", "double")
    schema = schema.add(f"{prefix}languages", ArrayType(StringType())).add(f"{prefix}evidence", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            shares, letters, evidence = mixtures(batch.column("_text"), model)
            names, scores, sets = [], [], []
            for own, count in zip(shares, letters):
                order = [i for i in np.argsort(-own, kind="stable").tolist() if own[i] > 0]
                sets.append([model.names[i] for i in order])
                scores.append(float(own[order[0]]) if order else 0.0)
                names.append(sets[-1][0] if order else model.names[0] if count and model.names else UNKNOWN)
            columns = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(sets, pa.list_(pa.string())), pa.array(evidence)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), *columns], names=schema.names)

    return df.select(*carried, F.col(text).alias("_text")).mapInArrow(run, schema)

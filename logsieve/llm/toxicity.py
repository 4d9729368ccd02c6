"""Toxicity by a weighted lexicon.

Texts are folded first: lower case, without accents and invisible signs;
look-alike letters of other alphabets, full-width letters and digits standing
for letters become the letters they imitate, and everything else becomes a
space.  A lexicon of word beginnings and short words is then matched with one
Aho-Corasick automaton; matches inside an exception phrase do not count.  The
summed weights, alone and relative to the length of the text, give the score.

``learn_lexicon`` takes the entries and their weights from labelled texts:
word beginnings that toxic texts hold far more often than others.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.text import slices

# Letters of other alphabets, each followed by the Latin letter it imitates.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "ı": "i",
}
# Digits and signs that stand for letters in words that hold a letter.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

# Harmless phrases that hold an insulting word.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "scum line")

SHORTEST, LONGEST = 4, 9  # letters of a learnt word beginning; shorter words are learnt whole
LEAST_TEXTS = 6  # toxic texts that must hold it
LEAST_WEIGHT = 2.5  # natural logarithm of how much more often toxic texts hold it
MOST_ENTRIES = 5_000


class _Folding(dict):
    """Translation table: look-alikes as above, other letters and stand-ins as they are, the rest to a space.

    Accents and invisible signs vanish, so they can't part a word.
    """

    def __missing__(self, code: int) -> int | None:
        sign = chr(code)
        if unicodedata.category(sign) in ("Mn", "Mc", "Me", "Cf"):
            self[code] = None
        else:
            self[code] = code if sign.isalpha() or sign in STAND_INS else 32
        return self[code]


_FOLDING = _Folding({ord(a): ord(b) for a, b in LOOK_ALIKES.items()})
_WITH_STAND_INS = re.compile(r"(?<![^ ])[^ 013457@$]*+[013457@$][^ ]*")
_STAND_INS = str.maketrans(STAND_INS)
# Thai to Khmer, kana and ideographs: written without spaces between words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U000323af]{2,}")


def _letters_for_signs(word: re.Match) -> str:
    spelt = word[0].translate(_STAND_INS)
    return spelt if any(a == b for a, b in zip(word[0], spelt)) else " "


def _pairs(run: re.Match) -> str:
    return " " + " ".join(map("".join, zip(run[0], run[0][1:]))) + " "


def fold(text: str | None) -> str:
    """Words as they are meant to be read; writing without spaces becomes overlapping pairs of letters."""
    text = text or ""
    plain = text.isascii()
    folded = (text if plain else unicodedata.normalize("NFKD", text)).lower().translate(_FOLDING)
    folded = _WITH_STAND_INS.sub(_letters_for_signs, folded)
    return folded if plain else _UNSPACED.sub(_pairs, folded)


def entries_of(word: str) -> list[str]:
    """What the lexicon may learn from a word: its beginnings, or a short word as a whole."""
    if len(word) < SHORTEST:
        return [f"{word} "]
    return [word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)]


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with weights, exception phrases, and the three numbers of the score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    curve: tuple[float, float, float]

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            machine.add_word(f" {entry}", (len(entry), weight))
        for phrase in self.exceptions:
            machine.add_word(f" {phrase}", (len(phrase), None))
        machine.make_automaton()
        return machine


def matched_weight(machine: ahocorasick.Automaton, folded: str) -> float:
    """Summed weights in one folded text; of several entries that begin one word, the heaviest counts."""
    words: dict[int, float] = {}
    excepted: list[tuple[int, int]] = []
    for end, (length, weight) in machine.iter(f" {folded} "):
        start = end - length
        if weight is None:
            excepted.append((start, end))
        else:
            words[start] = max(weight, words.get(start, 0.0))
    return sum(w for at, w in words.items() if not any(a <= at <= b for a, b in excepted))


def _inputs(weight: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What the score is a logistic function of: a constant, the weight, and the weight for the length."""
    return np.stack((np.ones(len(weight)), np.log1p(weight), np.log1p(1000 * weight / (length + 100))), 1)


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method with a small penalty, so that perfect separation is fine."""
    b = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(b)), x.T @ (y - p) - ridge * b)
    return b


def learn_lexicon(sample: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """A lexicon from a bounded sample of (text, label), where label 1 is toxic.

    It keeps the MOST_ENTRIES entries that most toxic texts hold.  A sample
    without toxic or without clean texts gives an empty lexicon.
    """
    sample = sample.checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16 << 20):
            seen = (Counter(), Counter())
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                seen[label == 1].update({entry for word in set(fold(text).split()) for entry in entries_of(word)})
            entries = list(seen[0].keys() | seen[1].keys())
            counts = [pa.array([c[e] for e in entries], pa.int64()) for c in seen]
            yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), *counts], names=["entry", "clean", "toxic"])

    totals = {r["label"]: r["count"] for r in sample.groupBy((F.col("label") == 1).alias("label")).count().collect()}
    toxic, clean = totals.get(True, 0), totals.get(False, 0)
    if not toxic or not clean:
        return Lexicon({}, exceptions, (-5.0, 1.0, 1.0))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    entries = sample.mapInArrow(count, "entry string, clean long, toxic long")
    entries = entries.groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    best = entries.filter(F.col("toxic") >= LEAST_TEXTS).withColumn("weight", weight).filter(F.col("weight") >= LEAST_WEIGHT)
    rows = best.orderBy(F.desc("toxic"), "entry").limit(MOST_ENTRIES).collect()
    lexicon = Lexicon({r["entry"]: r["weight"] for r in rows}, exceptions, (0.0, 0.0, 0.0))
    known = _weighed(sample, lexicon, ["label"]).toPandas()
    curve = _fit(_inputs(known._weight.to_numpy(), known._length.to_numpy()), (known.label == 1).to_numpy(float))
    return Lexicon(lexicon.weights, exceptions, tuple(curve.tolist()))


def _weighed(df: DataFrame, lexicon: Lexicon, carried: list[str], text: str = "text") -> DataFrame:
    schema = df.select(carried).schema.add("_weight", "double").add("_length", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = lexicon.automaton()
        for batch in batches:
            texts = [fold(x) for x in batch.column("_text").to_pylist()]
            weights = [matched_weight(machine, x) if lexicon.weights else 0.0 for x in texts]
            columns = [*(batch.column(c) for c in carried), pa.array(weights, pa.float64()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.select(*carried, F.col(text).alias("_text")).mapInArrow(run, schema)


def score_toxicity(df: DataFrame, lexicon: Lexicon, carried: tuple[str, ...] = ("doc_id",), text: str = "text", score: str = "score") -> DataFrame:
    """The ``carried`` columns and the score of every row: 0 to 1, higher for more toxic; 0.5 parts the two.

    Whole texts are matched.  Null and empty texts hold no entry and get the
    lowest score; repeated rows stay.
    """
    a, b, c = lexicon.curve
    weight, length = F.col("_weight"), F.col("_length")
    z = F.lit(a) + b * F.log1p(weight) + c * F.log1p(1000 * weight / (length + 100))
    return _weighed(df, lexicon, list(carried), text).select(*carried, (1 / (1 + F.exp(-z))).alias(score))

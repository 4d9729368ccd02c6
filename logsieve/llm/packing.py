"""Cost-balanced packing of documents into training sequences.

The time a sequence takes to train on is estimated as a part linear in its
tokens and a part quadratic in the length of each document in it (attention
stays within documents).  Documents go, longest first, to the sequence of
lowest cost that has room for them; one that fits nowhere is cut.  Sequences
are opened for exactly the tokens at hand, so all of them fill up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from logsieve.llm.byte_pairs import ENCODED_BYTES, LibraryEncoder, encode_texts, read_file, read_ranks
from logsieve.llm.text import slices

# Cost of a token in a linear layer, relative to one attended pair of tokens.
LINEAR_COST = 1024.0

PIECE_SCHEMA = "start long, length long, token_bytes binary, doc_tokens long, sequence_id long, offset long"


@dataclass
class Piece:
    """Some consecutive ids of one document."""

    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        rest = Piece(self.doc_id, self.start + length, self.ids[length:], self.doc_tokens)
        return Piece(self.doc_id, self.start, self.ids[:length], self.doc_tokens), rest


def assign(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences of ``capacity`` ids, and the pieces, fewer ids than one sequence, that remain."""
    full, rest = [], []
    for piece in pieces:
        while len(piece.ids) >= capacity:
            whole, piece = piece.cut(capacity)
            full.append([whole])
        if len(piece.ids):
            rest.append(piece)
    sequences: list[list[Piece]] = [[] for _ in range(sum(len(p.ids) for p in rest) // capacity)]
    room = np.full(len(sequences), capacity)
    cost = np.zeros(len(sequences))
    rest.sort(key=lambda p: -len(p.ids))
    for i, piece in enumerate(rest):
        while len(piece.ids):
            if not room.any():
                return full + sequences, [piece, *rest[i + 1 :]]
            fits = room >= len(piece.ids)
            at = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            part, piece = piece.cut(min(len(piece.ids), int(room[at])))
            sequences[at].append(part)
            room[at] -= len(part.ids)
            cost[at] += len(part.ids) * (LINEAR_COST + len(part.ids))
    return full + sequences, []


def last_sequences(pieces: list[Piece]) -> list[list[Piece]]:
    """Sequences whose lengths are powers of two, largest first, so that none needs padding."""
    left = sum(len(p.ids) for p in pieces)
    out: list[list[Piece]] = []
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        out.append([])
        while room:
            piece = pieces.pop()
            part, rest = piece.cut(min(room, len(piece.ids)))
            out[-1].append(part)
            room -= len(part.ids)
            if len(rest.ids):
                pieces.append(rest)
    return out


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> LibraryEncoder:
    return LibraryEncoder(read_ranks(content))


def pack_texts(
    df: DataFrame, ranks_path: str, end_id: int, capacity: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack all texts into sequences of ``capacity`` tokens; one row per piece of a text.

    A document is the ids of its whole text followed by ``end_id``; a null or
    empty text is that id alone.  Returns the key, start (ids of the document
    before the piece), length, token_bytes (the ids as little-endian unsigned
    32-bit numbers), doc_tokens, sequence_id, and offset (place in the
    sequence).  Every id lies in exactly one piece, and rows with the same or
    a null key stay separate documents.  Sequences are full, but for the last
    ones of each task, whose lengths are powers of two.

    Each task packs its own documents, so nothing is shuffled.  Sequence ids
    start with the number of the task, so a task that runs again after a loss
    gives the same ones.
    """
    content = read_file(df, ranks_path)
    schema = df.select(key).schema
    for field in df.sparkSession.createDataFrame([], PIECE_SCHEMA).schema:
        schema = schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, key_type = _encoder(content), None
        next_id = TaskContext.get().partitionId() << 36

        def rows(sequences: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            out = [
                (p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, next_id + i, offset)
                for i, sequence in enumerate(sequences)
                for p, offset in zip(sequence, np.cumsum([0, *(len(p.ids) for p in sequence)]).tolist())
            ]
            next_id += len(sequences)
            if out:
                kinds = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=schema.names)

        pending: list[Piece] = []
        for batch in slices(batches, text, ENCODED_BYTES):
            key_type = batch.schema.field(key).type
            ids, offsets = encode_texts(batch.column(text), encoder)
            for doc_id, a, b in zip(batch.column(key).to_pylist(), offsets[:-1], offsets[1:]):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                pending.append(Piece(doc_id, 0, own, len(own)))
            sequences, pending = assign(pending, capacity)
            yield from rows(sequences)
        yield from rows(last_sequences(pending))

    return df.select(key, text).mapInArrow(run, schema)

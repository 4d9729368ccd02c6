"""Byte-pair encoding of whole texts, and back.

Texts are cut before every space that starts a word, which is always a
boundary between pre-tokens, and each distinct piece of a batch is encoded
once.  Two encoders share that frame:

* ``RankEncoder`` resolves a pre-token that is itself in the vocabulary
  through a minimal perfect hash; a miss is merged pair by pair with a heap
  over a linked list of its parts.
* ``LibraryEncoder`` hands the pieces to the tiktoken library; packing uses it.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from logsieve.llm.text import SpanHasher, mix, slices, text_bytes

# How the rank files split a text before merging: contractions, then letters,
# digits or other signs with the space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes of text encoded together: the more, the more pieces are repeats.
ENCODED_BYTES = 8 << 20

# Encoded pieces that a task remembers between batches: some 60 bytes each.
KEPT_PIECES = 2_000_000


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines of a rank file."""
    pairs = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class PerfectHash:
    """A minimal perfect hash of n byte strings onto 0 .. n - 1.

    Level by level, keys that land alone in a bit array are settled and the
    others go on to the next level; a key's value is the rank of its bit.
    """

    def __init__(self, keys: np.ndarray, spread: float = 2.0):
        """``keys``: distinct 64-bit hashes."""
        if len(np.unique(keys)) != len(keys):
            raise ValueError("two keys have the same 64-bit hash")
        self.levels: list[np.ndarray] = []
        rest = keys
        while len(rest):
            size = max(8, int(spread * len(rest)))
            at = self._slots(rest, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append(alone)
            rest = rest[~alone[at]]
        self.ranks = [np.cumsum(x) - 1 for x in self.levels]
        self.before = np.concatenate(([0], np.cumsum([x.sum() for x in self.levels]))).astype(np.int64)

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x632BE59BD9B4E019 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The value of every key; any value, or -1, for a key that was not given."""
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (alone, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = self._slots(keys[open_], level, len(alone))
            hit = alone[at]
            out[open_[hit]] = self.before[level] + ranks[at[hit]]
            open_ = open_[~hit]
        return out


def _hashes(pieces: pa.Array) -> np.ndarray:
    data, offsets = text_bytes_of_binary(pieces)
    return SpanHasher(mix(data.astype(np.uint64) + np.uint64(1)))(offsets[:-1], offsets[1:])


def text_bytes_of_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a large_binary array without nulls."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: always merge the adjacent pair of lowest rank, leftmost first.

    The parts form a linked list, each known by its first byte; a heap holds
    rank * n + start of every adjacent pair, and entries of pairs that have
    changed since are skipped.  The time grows as n log n, so a pre-token of
    any length is fine.
    """
    n, rank_of, push, pop = len(piece), ranks.get, heapq.heappush, heapq.heappop
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pair = [rank_of(piece[i : i + 2], -1) for i in range(n - 1)]
    heap = [rank * n + i for i, rank in enumerate(pair) if rank >= 0]
    pair.append(-1)
    heapq.heapify(heap)
    while heap:
        rank, i = divmod(pop(heap), n)
        if pair[i] != rank:
            continue
        middle = after[i]
        after[i] = stop = after[middle]
        pair[middle] = pair[i] = -1
        if stop < n:
            before[stop] = i
            pair[i] = rank = rank_of(piece[i : after[stop]], -1)
            if rank >= 0:
                push(heap, rank * n + i)
        left = before[i]
        if left >= 0:
            pair[left] = rank = rank_of(piece[left:stop], -1)
            if rank >= 0:
                push(heap, rank * n + left)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class Remembered:
    """Ids of byte strings that were encoded before, in a few flat arrays."""

    def __init__(self):
        self.hashes = np.zeros(0, np.uint64)
        self.pieces = pa.array([], pa.large_binary())
        self.ids = np.zeros(0, np.uint32)
        self.starts = self.sizes = np.zeros(0, np.int64)

    def ids_of(self, pieces: pa.Array, encode) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and the number of ids of each; ``encode`` does it for new ones."""
        hashes = _hashes(pieces)
        at, kept = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), bool)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            kept = pc.equal(self.pieces.take(pa.array(at)), pieces).to_numpy(zero_copy_only=False)
        new = pieces.filter(pa.array(~kept))
        new_ids, new_sizes = encode(new)
        at = at[kept]
        sizes = np.empty(len(pieces), np.int64)
        sizes[kept], sizes[~kept] = self.sizes[at], new_sizes
        starts = np.cumsum(sizes) - sizes
        ids = np.empty(sizes.sum(), np.uint32)
        ids[_ragged(starts[kept], sizes[kept])] = self.ids[_ragged(self.starts[at], self.sizes[at])]
        ids[_ragged(starts[~kept], new_sizes)] = new_ids
        if len(new):
            self._add(hashes[~kept], new, new_ids, new_sizes)
        return ids, sizes

    def _add(self, hashes: np.ndarray, pieces: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        if len(self.hashes) + len(hashes) > KEPT_PIECES:
            self.__init__()
        starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(sizes) - sizes))
        joined = np.concatenate((self.hashes, hashes))
        order = np.argsort(joined)
        self.hashes, self.starts = joined[order], starts[order]
        self.sizes = np.concatenate((self.sizes, sizes))[order]
        self.pieces = pa.concat_arrays([self.pieces, pieces]).take(pa.array(order))
        self.ids = np.concatenate((self.ids, ids))


class RankEncoder:
    """Pre-tokens to ids: the perfect hash first, merging for the rest."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        tokens = pa.array(ranks, pa.large_binary())
        hashes = _hashes(tokens)
        self.place = PerfectHash(hashes)
        order = np.argsort(self.place(hashes))
        self.tokens = tokens.take(pa.array(order))
        self.ids = np.fromiter(ranks.values(), np.uint32, len(ranks))[order]
        self.merged, self.split_before = Remembered(), Remembered()

    def pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and the number of ids of each."""
        return self.split_before.ids_of(pieces, self._split)

    def _split(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = [self.split(x) for x in pieces.cast(pa.large_string()).to_pylist()]
        until = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
        tokens = pa.array([t for x in split for t in x], pa.large_string()).cast(pa.large_binary())
        coded = tokens.dictionary_encode()
        flat, sizes = self._pretokens(coded.dictionary)
        codes = coded.indices.to_numpy()
        counts = sizes[codes]
        ends = np.concatenate(([0], np.cumsum(counts)))[until]
        return flat[_ragged((np.cumsum(sizes) - sizes)[codes], counts)], np.diff(ends, prepend=0)

    def _pretokens(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        at = self.place(_hashes(tokens))
        whole = pc.equal(self.tokens.take(pa.array(np.maximum(at, 0))), tokens).to_numpy(zero_copy_only=False) & (at >= 0)
        merged, merged_sizes = self.merged.ids_of(tokens.filter(pa.array(~whole)), self._merge)
        sizes = np.ones(len(tokens), np.int64)
        sizes[~whole] = merged_sizes
        starts = np.cumsum(sizes) - sizes
        ids = np.empty(sizes.sum(), np.uint32)
        ids[starts[whole]] = self.ids[at[whole]]
        ids[_ragged(starts[~whole], merged_sizes)] = merged
        return ids, sizes

    def _merge(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = [merge_pairs(x, self.ranks) for x in tokens.to_pylist()]
        return np.array([i for x in lists for i in x], np.uint32), np.fromiter(map(len, lists), np.int64, len(lists))


class LibraryEncoder:
    """Pieces to ids by the tiktoken library."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(x) for x in ranks]

    def pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and the number of ids of each.

        Pieces that start with a space and a word are encoded as one text,
        since a pre-token starts at each; the few others one by one.
        """
        data, offsets = text_bytes_of_binary(pieces)
        cut = np.isin(offsets[:-1], _word_starts(data, offsets))
        ids: list[np.ndarray] = []
        counts = np.zeros(len(pieces), np.int64)
        together = pieces.filter(pa.array(cut))
        joined, ends = text_bytes_of_binary(together) if len(together) else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
        flat = self._encode(joined.tobytes())
        at = np.searchsorted(np.cumsum(self.sizes[flat]), ends[1:], "right")
        counts[cut] = np.diff(at, prepend=0)
        alone = [self._encode(data[offsets[i] : offsets[i + 1]].tobytes()) for i in np.flatnonzero(~cut)]
        counts[~cut] = [len(x) for x in alone]
        ids = np.concatenate([flat, *alone])
        starts = np.empty(len(pieces), np.int64)
        starts[cut] = np.concatenate(([0], at))[:-1][: cut.sum()]
        starts[~cut] = len(flat) + np.cumsum(counts[~cut]) - counts[~cut]
        return ids[_ragged(starts, counts)], counts

    def _encode(self, text: bytes) -> np.ndarray:
        return np.asarray(self.encoding.encode_to_numpy(text.decode("utf-8"), disallowed_special=()), np.uint32)


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices starts[0], starts[0] + 1, ... (counts[0] of them), then those of starts[1], and so on."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


# Bytes that are white space, or may begin a white space sign of several bytes.
_NOT_A_WORD = np.zeros(256, bool)
_NOT_A_WORD[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = True


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions of spaces that are followed, in the same text, by something that is no white space."""
    if len(data) < 2:
        return np.zeros(0, np.int64)
    cuts = np.flatnonzero((data[:-1] == 32) & ~_NOT_A_WORD[data[1:]])
    last = offsets[np.searchsorted(offsets, cuts, "right")] - 1
    return cuts[cuts != last]


def encode_texts(column: pa.Array, encoder) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another and the n + 1 offsets between them; a null is an empty text."""
    data, offsets = text_bytes(column)
    bounds = np.sort(np.concatenate((offsets, _word_starts(data, offsets))))
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
    )
    coded = pieces.dictionary_encode()
    flat, sizes = encoder.pieces(coded.dictionary)
    codes = coded.indices.to_numpy()
    counts = sizes[codes]
    ids = flat[_ragged((np.cumsum(sizes) - sizes)[codes], counts)]
    before = np.concatenate(([0], np.cumsum(counts)))
    return ids, before[np.searchsorted(bounds, offsets, "left")]


@lru_cache(maxsize=4)
def _encoder_of(kind: type, content: bytes):
    return kind(read_ranks(content))


def read_file(df: DataFrame, path: str) -> bytes:
    """The content of one small file by Spark's own readers, so any store will do."""
    spark = df.sparkSession
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encode_and_decode(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Adds n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded bytes) in place of the text column.  A null
    or empty text has no ids and the hashes of nothing.  Other columns are
    kept, except that those named like an added one are replaced.  Rows are
    never dropped, merged or reordered within a task, so repeated rows stay.
    """
    content = read_file(df, ranks_path)
    kept = [c for c in df.columns if c not in (text, "n_tokens", "ids_sha256", "decoded_sha256")]
    schema = df.select(kept).schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder_of(RankEncoder, content)
        decimal = {i: str(i) for i in encoder.ranks.values()}
        token = {i: x for x, i in encoder.ranks.items()}
        for batch in slices(batches, text, ENCODED_BYTES):
            ids, offsets = encode_texts(batch.column(text), encoder)
            coded, decoded = [], []
            for a, b in zip(offsets[:-1], offsets[1:]):
                own = ids[a:b].tolist()
                coded.append(hashlib.sha256(",".join(map(decimal.__getitem__, own)).encode()).hexdigest())
                decoded.append(hashlib.sha256(b"".join(map(token.__getitem__, own))).hexdigest())
            columns = [batch.column(c) for c in kept]
            columns += [pa.array(np.diff(offsets)), pa.array(coded, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "n_tokens", "ids_sha256", "decoded_sha256"])

    return df.select(*kept, text).mapInArrow(run, schema)

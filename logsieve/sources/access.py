"""Access to log files from inside tasks.

Spark's own file readers skip names that begin with ``_`` or ``.``, unpack by
extension and end lines at carriage returns.  A log store holds such names
and lines, so its files are opened here by their exact keys, with the
endpoint and keys of the read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs

from logsieve.sources.store import StoreOptions

PIECE = 4 << 20  # bytes read at a time


def filesystem(options: StoreOptions) -> pafs.FileSystem:
    """The store at the read's endpoint, in which an object's path is ``bucket/key``.

    A ``file://`` endpoint is a folder that all executors see; any other one
    is an S3-compatible service.
    """
    scheme, _, place = options.endpoint.partition("://")
    if scheme == "file":
        return pafs.SubTreeFileSystem(place, pafs.LocalFileSystem())
    if scheme not in ("http", "https"):
        raise ValueError(f"store endpoint {options.endpoint!r} must begin with file://, http:// or https://")
    return pafs.S3FileSystem(
        access_key=options.accesskey, secret_key=options.secretkey, endpoint_override=place.rstrip("/"), scheme=scheme
    )


def lines_between(file, start: int, end: int | None = None) -> Iterator[tuple[np.ndarray, pa.BinaryArray]]:
    """(first byte, line) of the lines that begin from ``start`` on and before ``end``, in batches.

    Only a line feed ends a line; one that is missing at the end of the file
    is no matter.  Parts that divide a file return each of its lines once.
    """
    at = start
    if start:
        at -= 1  # the line that holds this byte belongs to the part before
        file.seek(at)
    skip, rest = bool(start), b""
    while end is None or at < end:
        piece = file.read(PIECE)
        data = rest + piece
        if not data:
            return
        lines = pc.split_pattern(pa.array([data], pa.large_binary()), "\n").values
        begins = at + np.concatenate(([0], np.cumsum(pc.binary_length(lines).to_numpy() + 1)[:-1])).astype(np.int64)
        whole = len(lines) - (bool(piece) or data.endswith(b"\n"))
        rest = data[int(begins[-1]) - at :] if piece else b""
        at = int(begins[-1]) if piece else at + len(data)
        begins, lines = begins[skip:whole], lines[skip:whole]
        skip = skip and not whole
        inside = len(begins) if end is None else int(np.searchsorted(begins, end))
        if inside:
            yield begins[:inside], lines[:inside].cast(pa.binary())


def as_text(column: pa.ChunkedArray) -> pa.Array:
    """A Parquet column's values as text: dates as yyyy-mm-dd, numbers in decimals, null as null."""
    kind = column.type
    if pa.types.is_floating(kind) or pa.types.is_nested(kind):
        return pa.array([None if x is None else str(x) for x in column.to_pylist()], pa.string())
    return column.cast(pa.string()).combine_chunks()

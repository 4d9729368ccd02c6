"""Logs kept as real files: plain text, Parquet and archives.

``open_log_files`` and ``open_log_archives`` return a store handle like that
of :mod:`logsieve.sources.store`, so every read and ingestion works on files
as it does on tables.  A manifest says which objects there are and which
loader decodes each: bucket, key and tag.

Text files are read in splits, Parquet files by row group, and archives whole,
as a stream.  The position of a line is that of its first byte, so lines of
one file can be read by many tasks and still be put in order.
"""

from __future__ import annotations

import tarfile
import zipfile
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import cached_property
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.columns import TAG_HEADER
from logsieve.operators.positions import rank_by_sort
from logsieve.sources.access import as_text, filesystem, lines_between
from logsieve.sources.store import LogStore, StoreOptions

SPLIT = 64 << 20  # bytes of a text file that one task reads at a time
ARCHIVE_FILES = 1 << 20  # files that one archive may hold

# Turns an open archive into its files, each a name and a stream, in order.
Opener = Callable[[IO[bytes]], Iterator[tuple[str, IO[bytes]]]]


def _tar_files(archive: IO[bytes]) -> Iterator[tuple[str, IO[bytes]]]:
    with tarfile.open(fileobj=archive, mode="r|*") as files:
        for member in files:
            if member.isfile():
                yield member.name, files.extractfile(member)


def _zip_files(archive: IO[bytes]) -> Iterator[tuple[str, IO[bytes]]]:
    with zipfile.ZipFile(archive) as files:
        for member in files.infolist():
            if not member.is_dir():
                with files.open(member) as stream:
                    yield member.filename, stream


_OPENERS: dict[str, Opener] = {".tar": _tar_files, ".tar.gz": _tar_files, ".tgz": _tar_files, ".tar.bz2": _tar_files, ".zip": _zip_files}


def register_archive(suffix: str, opener: Opener) -> None:
    """Add a kind of archive, told by the end of its key.

    ``opener`` receives the object opened for reading and yields the name and
    a readable stream of each file in it.  A stream is read to its end before
    the next file is asked for, so nothing needs to be held in memory.
    """
    _OPENERS[suffix] = opener


def unregister_archive(suffix: str) -> None:
    _OPENERS.pop(suffix, None)


def _numbered(manifest: DataFrame) -> DataFrame:
    """The manifest with a dense object_id in the order of bucket and key."""
    rows = manifest.select(F.lit(0).alias("_all"), "bucket", "key", "tag")
    return rank_by_sort(rows, "_all", ["bucket", "key", "tag"], "object_id").drop("_all")


def _in_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Deal a small table of work over all tasks; a fixed number keeps them from being merged."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


class LogFiles(LogStore):
    """Store handle over files: its tables are read from them."""

    def __init__(self, spark: SparkSession, manifest: DataFrame, loaders: DataFrame, options: StoreOptions):
        if options is None:
            raise ValueError("log files can't be read without store options: endpoint, access key and secret key")
        super().__init__(spark, options.endpoint, options)
        self._manifest, self._loaders = manifest, loaders

    def table(self, name: str) -> DataFrame:
        raise ValueError(f"a store of files has no table {name!r}")

    @property
    def loaders(self) -> DataFrame:
        return self._loaders

    @cached_property
    def objects(self) -> DataFrame:
        """The listing: each file's size and time, asked for once."""
        options = self.options

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store = filesystem(options)
            for batch in batches:
                paths = [f"{bucket}/{key}" for bucket, key in zip(*(batch.column(c).to_pylist() for c in ("bucket", "key")))]
                found = store.get_file_info(paths)
                missing = next((p for p, info in zip(paths, found) if not info.is_file), None)
                if missing is not None:
                    raise FileNotFoundError(f"no object {missing!r} in the store")
                columns = [pa.array([x.size for x in found], pa.int64()), pa.array([_utc(x.mtime_ns) for x in found], pa.timestamp("us"))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "size_bytes", "modified_at"])

        rows = _in_tasks(_numbered(self._manifest), "object_id")
        schema = "bucket string, key string, tag string, object_id long, size_bytes long, modified_at timestamp_ntz"
        seen = rows.select("bucket", "key", "tag", "object_id").mapInArrow(look, schema).checkpoint()
        return seen.select("object_id", "bucket", "key", "size_bytes", F.lit(None).cast("string").alias("etag"), "modified_at", _meta())

    @property
    def lines(self) -> DataFrame:
        return self.lines_of(self.objects)

    def lines_of(self, objects: DataFrame) -> DataFrame:
        """object_id, line_no (the line's first byte) and line, of the given text files alone."""
        options = self.options

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store = filesystem(options)
            for batch in batches:
                for row in batch.to_pylist():
                    with store.open_input_file(f"{row['bucket']}/{row['key']}") as file:
                        for begins, lines in lines_between(file, row["start"], min(row["start"] + SPLIT, row["size_bytes"])):
                            ids = pa.array(np.full(len(begins), row["object_id"]), pa.int64())
                            yield pa.RecordBatch.from_arrays([ids, pa.array(begins), lines], names=["object_id", "line_no", "line"])

        files = self.objects.join(objects.select("object_id"), "object_id", "left_semi").filter("size_bytes > 0")
        splits = files.select("object_id", "bucket", "key", "size_bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size_bytes") - 1, F.lit(SPLIT))).alias("start"))
        lines = _in_tasks(splits, "object_id", "start").mapInArrow(read, "object_id long, line_no long, line binary")
        return lines.withColumn("line", F.col("line").cast("string"))

    @property
    def rows(self) -> DataFrame:
        return self.rows_of(self.objects)

    def _row_groups(self, objects: DataFrame) -> DataFrame:
        """Footers of the given Parquet files: column names and types, and where each row group begins."""
        options = self.options

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store = filesystem(options)
            for batch in batches:
                out = []
                for row in batch.to_pylist():
                    with store.open_input_file(f"{row['bucket']}/{row['key']}") as file:
                        footer = pq.ParquetFile(file)
                        counts = [footer.metadata.row_group(i).num_rows for i in range(footer.metadata.num_row_groups)]
                        types = ["DATE" if pa.types.is_date(f.type) else footer.schema.column(i).physical_type for i, f in enumerate(footer.schema_arrow)]
                        groups = [{"number": i, "first": sum(counts[:i])} for i in range(len(counts))]
                        out.append({**row, "column_names": footer.schema_arrow.names, "column_types": types, "groups": groups})
                yield pa.RecordBatch.from_pylist(out, schema=kinds)

        group = pa.struct([("number", pa.int32()), ("first", pa.int64())])
        lists = [("column_names", pa.list_(pa.string())), ("column_types", pa.list_(pa.string())), ("groups", pa.list_(group))]
        kinds = pa.schema([("object_id", pa.int64()), ("bucket", pa.string()), ("key", pa.string()), *lists])
        files = self.objects.join(objects.select("object_id"), "object_id", "left_semi").select("object_id", "bucket", "key")
        schema = "object_id long, bucket string, key string, column_names array<string>, column_types array<string>, groups array<struct<number: int, first: long>>"
        return _in_tasks(files, "object_id").mapInArrow(read, schema)

    def rows_of(self, objects: DataFrame) -> DataFrame:
        """object_id, row_index and the values as text, of the given Parquet files alone."""
        options = self.options

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store = filesystem(options)
            for batch in batches:
                for row in batch.to_pylist():
                    with store.open_input_file(f"{row['bucket']}/{row['key']}") as file:
                        first = row["first"]
                        for part in pq.ParquetFile(file).iter_batches(row_groups=[row["number"]]):
                            yield _values(row["object_id"], first, part)
                            first += part.num_rows

        groups = self._row_groups(objects).select("object_id", "bucket", "key", F.inline("groups"))
        return _in_tasks(groups, "object_id", "number").mapInArrow(read, "object_id long, row_index long, vals array<string>")

    @property
    def footers(self) -> DataFrame:
        parquet = self.loaders.filter("read_type = 'parquet'").select(F.col("loader").alias("tag"))
        files = self.objects.withColumn("tag", F.get("meta", F.lit(0))["value"]).join(F.broadcast(parquet), "tag", "left_semi")
        return self._row_groups(files).select("object_id", "column_names", "column_types")


def _values(object_id: int, first: int, part: pa.RecordBatch) -> pa.RecordBatch:
    n, width = part.num_rows, part.num_columns
    text = pa.concat_arrays([as_text(pa.chunked_array([c])) for c in part.columns]) if width else pa.array([], pa.string())
    by_row = text.take(pa.array(np.arange(n * width).reshape(width, n).T.ravel()))
    values = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), by_row)
    places = [pa.array(np.full(n, object_id), pa.int64()), pa.array(first + np.arange(n), pa.int64())]
    return pa.RecordBatch.from_arrays([*places, values], names=["object_id", "row_index", "vals"])


def _meta() -> F.Column:
    """User metadata that carries the tag."""
    entry = F.struct(F.lit(TAG_HEADER).alias("name"), F.col("tag").alias("value"))
    return F.when(F.col("tag").isNotNull(), F.array(entry)).alias("meta")


def _utc(nanoseconds: int) -> datetime:
    return datetime.fromtimestamp(nanoseconds / 1e9, UTC).replace(tzinfo=None)


class LogArchives(LogStore):
    """Store handle over the files inside archives; each counts as an object of its own.

    An archive is opened once, by one task, and its lines are stored in
    ``folder``.  Its files get its tag, and its key and their name as a key.
    """

    def __init__(self, spark: SparkSession, manifest: DataFrame, loaders: DataFrame, options: StoreOptions, folder: str):
        if options is None:
            raise ValueError("archives can't be read without store options: endpoint, access key and secret key")
        super().__init__(spark, folder, options)
        self._loaders = loaders
        archives = _numbered(manifest).withColumnRenamed("object_id", "archive_id").checkpoint()
        openers = dict(_OPENERS)

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store = filesystem(options)
            for batch in batches:
                for row in batch.to_pylist():
                    suffix = max((s for s in openers if row["key"].endswith(s)), key=len, default=None)
                    if suffix is None:
                        raise ValueError(f"no kind of archive is registered for {row['bucket']}/{row['key']}")
                    with store.open_input_file(f"{row['bucket']}/{row['key']}") as archive:
                        for number, (name, stream) in enumerate(openers[suffix](archive)):
                            if number == ARCHIVE_FILES:
                                raise ValueError(f"{row['bucket']}/{row['key']} holds more than {ARCHIVE_FILES} files")
                            own = row["archive_id"] * ARCHIVE_FILES + number
                            yield _unpacked(own, np.array([-1]), pa.array([name.encode()]))  # announces the file
                            for begins, lines in lines_between(stream, 0):
                                yield _unpacked(own, begins, lines)

        work = _in_tasks(archives, "archive_id")
        work.select("archive_id", "bucket", "key").mapInArrow(unpack, "object_id long, line_no long, line binary").write.mode("overwrite").parquet(f"{folder}/unpacked")
        unpacked = spark.read.parquet(f"{folder}/unpacked").withColumn("line", F.col("line").cast("string"))
        self._lines = unpacked.filter("line_no >= 0")
        files = unpacked.filter("line_no < 0").select("object_id", F.floor(F.col("object_id") / ARCHIVE_FILES).alias("archive_id"), F.col("line").alias("file"))
        unknown = (F.lit(None).cast(kind).alias(name) for name, kind in (("size_bytes", "long"), ("etag", "string"), ("modified_at", "timestamp_ntz")))
        objects = files.join(archives, "archive_id").select("object_id", "bucket", F.concat_ws("/", "key", "file").alias("key"), *unknown, _meta(), "file")
        self._objects = objects.checkpoint()  # one row for each file; else every use would read all lines again

    def table(self, name: str) -> DataFrame:
        raise ValueError(f"a store of archives has no table {name!r}")

    loaders = property(lambda self: self._loaders)
    objects = property(lambda self: self._objects)
    lines = property(lambda self: self._lines)

    @property
    def rows(self) -> DataFrame:
        """Archives hold text files only."""
        return self.spark.createDataFrame([], "object_id long, row_index long, vals array<string>")


def _unpacked(own: int, begins: np.ndarray, lines: pa.Array) -> pa.RecordBatch:
    ids = pa.array(np.full(len(begins), own), pa.int64())
    return pa.RecordBatch.from_arrays([ids, pa.array(begins, pa.int64()), lines.cast(pa.binary())], names=["object_id", "line_no", "line"])


def open_log_files(spark: SparkSession, manifest: DataFrame, loaders: DataFrame, options: StoreOptions) -> LogFiles:
    """A store over the text and Parquet files that the manifest (bucket, key, tag) names."""
    return LogFiles(spark, manifest, loaders, options)


def open_log_archives(spark: SparkSession, manifest: DataFrame, loaders: DataFrame, options: StoreOptions, folder: str) -> LogArchives:
    """A store over the text files inside the archives that the manifest (bucket, key, tag) names."""
    return LogArchives(spark, manifest, loaders, options, folder)

"""Ingestion jobs: from the whole store to one six-column log table.

Every job here decodes objects through
:func:`logsieve.operators.records.decode_records`; they differ in which
objects they select and in what happens to malformed records:

* ``union_sources``            -- every well-formed record (UNION ALL of all formats)
* ``ingest_store_logs``        -- truncate each object at its first malformed record
* ``ingest_store_logs_strict`` -- fail before writing if anything is wrong
* ``ingest_with_quarantine``   -- keep good records, set bad ones aside with a reason
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.operators.catalog import excluded_objects
from logsieve.operators.positions import BLOCK
from logsieve.operators.records import (
    LOG_COLUMNS,
    decode_records,
    known_objects,
    registry_of,
    tagged_objects,
    truncate_records,
)
from logsieve.sources.store import LogStore

UNION_COLUMNS = ("object_id", "loader", "row_index", *LOG_COLUMNS)
LOG_TABLE_COLUMNS = ("object_id", "row_index", *LOG_COLUMNS)


class IngestError(RuntimeError):
    """Raised when a fail-fast ingestion finds an unknown loader or a malformed record."""


def union_sources(store: LogStore) -> DataFrame:
    """Every well-formed record of every object tagged with a registered loader."""
    registry = registry_of(store)
    recs = decode_records(store, known_objects(store, registry), registry, policy="drop")
    return recs.select(*UNION_COLUMNS)


def conform_schema(store: LogStore) -> DataFrame:
    """Every record of every known loader, typed, with its malformed flag."""
    registry = registry_of(store)
    recs = decode_records(store, known_objects(store, registry), registry, policy="keep")
    return recs.select("object_id", "row_index", *LOG_COLUMNS, "malformed")


def truncate_on_malformed(store: LogStore) -> DataFrame:
    """Per object: records, records kept before the first malformed one, and where it is."""
    registry = registry_of(store)
    recs = decode_records(store, known_objects(store, registry), registry, policy="keep")
    per = recs.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(F.when(F.col("malformed"), F.col("seq"))).alias("_first_seq"),
        F.min_by(F.col("row_index"), F.when(F.col("malformed"), F.col("seq"))).alias("first_bad_row"),
    )
    return per.select(
        "object_id",
        "records",
        F.coalesce(F.col("_first_seq"), F.col("records")).cast("bigint").alias("kept"),
        F.col("first_bad_row").cast("bigint"),
    )


def unknown_loader_objects(store: LogStore) -> DataFrame:
    """Validation report: tagged objects whose tag names no registered loader."""
    registry = registry_of(store)
    return (
        tagged_objects(store)
        .filter(~F.col("loader").isin(registry.names))
        .select("object_id", "bucket", "key", F.col("loader").alias("tag"), F.lit("unknown_loader").alias("status"))
    )


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_store_logs(store: LogStore, out: str | None = None) -> DataFrame:
    """Whole ingestion under the truncate policy.

    With ``out`` set, writes (replacing earlier runs) the log table, the
    report of untagged objects, the report of unknown loaders and, per
    object, how many records truncation dropped; the log table is then
    returned as read back from storage.  The content is decoded once: every
    record with its malformed flag is written to ``out/records``, and both
    the log and the truncation report are read from that table.
    """
    registry = registry_of(store)
    objects = known_objects(store, registry)
    if out is None:
        return decode_records(store, objects, registry, policy="truncate").select(*LOG_TABLE_COLUMNS)
    _write(excluded_objects(store), f"{out}/excluded_objects")
    _write(unknown_loader_objects(store), f"{out}/unknown_loaders")
    recs = decode_records(store, objects, registry, policy="keep")
    recs = _write(recs.select(*LOG_TABLE_COLUMNS, "seq", BLOCK, "malformed"), f"{out}/records")
    per = recs.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(F.when(F.col("malformed"), F.col("seq"))).alias("_first_bad"),
    )
    dropped = per.select(
        "object_id",
        "records",
        (F.col("records") - F.coalesce(F.col("_first_bad"), F.col("records"))).alias("dropped"),
    )
    _write(dropped, f"{out}/truncation")
    log = truncate_records(recs, recs.select("object_id", BLOCK).distinct())
    return _write(log.select(*LOG_TABLE_COLUMNS), f"{out}/log")


def ingest_log_files(store: LogStore, out: str) -> DataFrame:
    """Whole ingestion of a store of files, whose rows name their file by bucket and key.

    Everything that :func:`ingest_store_logs` writes goes to ``out``, and the
    log by file to ``out/files``.
    """
    log = ingest_store_logs(store, out)
    files = store.objects.select("object_id", "bucket", "key")
    return _write(log.join(files, "object_id").select("bucket", "key", "row_index", *LOG_COLUMNS), f"{out}/files")


def ingest_store_logs_strict(store: LogStore, out: str | None = None) -> DataFrame:
    """Fail-fast ingestion: any unknown loader or malformed record stops the job before writing."""
    registry = registry_of(store)
    unknown = unknown_loader_objects(store).select("object_id", "key", "tag").limit(1).collect()
    if unknown:
        u = unknown[0]
        raise IngestError(f"object {u['object_id']} ({u['key']}) names unknown loader {u['tag']!r}")
    recs = decode_records(store, known_objects(store, registry), registry, policy="keep")
    bad = recs.filter(F.col("malformed")).select("object_id", "row_index", "reason").limit(1).collect()
    if bad:
        b = bad[0]
        raise IngestError(f"object {b['object_id']} record {b['row_index']} is malformed ({b['reason']})")
    log = recs.select(*LOG_TABLE_COLUMNS)
    return log if out is None else _write(log, f"{out}/log")


def ingest_with_quarantine(store: LogStore, out: str | None = None) -> DataFrame:
    """Keep every valid record; set malformed ones aside with the raw record and reason."""
    registry = registry_of(store)
    recs = decode_records(store, known_objects(store, registry), registry, policy="keep")
    good = recs.filter(~F.col("malformed")).select(*UNION_COLUMNS)
    if out is None:
        return good
    quarantine = recs.filter(F.col("malformed")).select("object_id", "loader", "row_index", "raw", "reason")
    _write(quarantine, f"{out}/quarantine")
    _write(excluded_objects(store), f"{out}/excluded_objects")
    _write(unknown_loader_objects(store), f"{out}/unknown_loaders")
    return _write(good, f"{out}/log")


def quarantine(store: LogStore) -> DataFrame:
    """Malformed records of known-loader objects with raw text and reason."""
    registry = registry_of(store)
    recs = decode_records(store, known_objects(store, registry), registry, policy="keep")
    return recs.filter(F.col("malformed")).select("object_id", "loader", "row_index", "raw", "reason")


def ingest_distinct_content(store: LogStore, out: str | None = None) -> DataFrame:
    """Decode each distinct content (etag) once: the smallest object_id among equal etags."""
    registry = registry_of(store)
    cands = known_objects(store, registry)
    per_etag = cands.groupBy("etag").agg(F.min("object_id").alias("_keep"), F.count(F.lit(1)).alias("copies"))
    kept = cands.join(per_etag, "etag").filter(F.col("object_id") == F.col("_keep"))
    log = decode_records(store, kept, registry, policy="truncate").select(*LOG_TABLE_COLUMNS)
    log = log.join(kept.select("object_id", "copies"), "object_id")
    if out is None:
        return log
    skipped = cands.join(per_etag, "etag").filter(F.col("object_id") != F.col("_keep")).select(
        "object_id", "bucket", "key", "etag", F.col("_keep").alias("kept_object_id")
    )
    _write(skipped, f"{out}/skipped_copies")
    return _write(log, f"{out}/log")


def ingest_new_objects_since(store: LogStore, mark, state: str | None = None) -> DataFrame:
    """Batch incremental ingestion of objects modified strictly after ``mark``.

    With ``state`` set, the new rows are appended to ``state/log`` one run at a
    time: each run writes its rows to a folder named after its mark, and the
    high-water mark is stored only after the rows are complete, so a restart
    after a failed run rewrites the same folder instead of duplicating rows.
    """
    registry = registry_of(store)
    sel = known_objects(store, registry).filter(F.col("modified_at") > F.lit(mark))
    rows = decode_records(store, sel, registry, policy="truncate").select(*LOG_TABLE_COLUMNS)
    if state is None:
        return rows
    spark = store.spark
    new_mark = store.objects.agg(F.max("modified_at")).first()[0]
    run = f"{state}/log/run_from={str(mark).replace(' ', 'T').replace(':', '-')}"
    rows.write.mode("overwrite").parquet(run)
    spark.createDataFrame([(new_mark,)], "mark timestamp_ntz").write.mode("overwrite").parquet(f"{state}/mark")
    return spark.read.parquet(run)


def read_mark(spark, state: str):
    """The stored high-water mark of an incremental ingestion, or None before the first run."""
    try:
        return spark.read.parquet(f"{state}/mark").first()[0]
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None

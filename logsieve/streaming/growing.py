"""Logs that are still being written: each new line is decoded once, when it arrives.

Lines may arrive in any order, so which line is an object's header is only
known in the end.  Every batch therefore decodes all its lines and notes the
first one of each object that has a header; the log leaves out the first of
these.  Both go to folders that bear the batch's number, so a batch that is
run again replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions.columns import strip_one_cr
from logsieve.operators.positions import BLOCK, join_blocks, with_block
from logsieve.operators.records import (
    LOG_COLUMNS,
    builtin_text_loaders,
    decode_lines,
    is_small,
    known_objects,
    lines_in_place,
    registry_of,
)
from logsieve.sources.store import LogStore
from logsieve.streaming.catalog import table_stream
from logsieve.streaming.state import stored_batches

_TYPES = "Date date, Time string, Action string, Role string, ActionID int, Description string"


def take_lines(store: LogStore, lines: DataFrame, batch_id: int, folder: str) -> None:
    """Decode one batch of new lines (object_id, line_no, line)."""
    registry = registry_of(store)
    objects = known_objects(store, registry).filter(F.col("loader").isin(builtin_text_loaders(registry))).select("object_id", "loader")
    lines = lines.select("object_id", "line_no", strip_one_cr("line").alias("line")).filter("line <> ''")
    header = F.col("loader").isin(registry.header_loaders())
    if is_small(objects):
        headed, lines = lines_in_place(lines, objects.filter(header)), lines_in_place(lines, objects)
    else:
        lines = with_block(lines, "line_no")
        blocks = lines.select("object_id", BLOCK).distinct().join(objects, "object_id")  # a large object is spread by its blocks
        lines = join_blocks(lines, blocks, "object_id")
        headed = lines.filter(header)
    first = headed.groupBy("object_id").agg(F.min("line_no").alias("line_no"))
    first.write.mode("overwrite").parquet(f"{folder}/first_lines/batch={batch_id}")
    valid = decode_lines(lines, registry).filter(~F.col("malformed"))
    valid.select("object_id", "loader", "line_no", *LOG_COLUMNS).write.mode("overwrite").parquet(f"{folder}/records/batch={batch_id}")


def growing_log(store: LogStore, folder: str) -> DataFrame:
    """Valid records of all lines taken so far, each named by its object and line number."""
    records = stored_batches(store.spark, f"{folder}/records", f"object_id long, loader string, line_no long, {_TYPES}")
    first = stored_batches(store.spark, f"{folder}/first_lines", "object_id long, line_no long")
    headers = first.groupBy("object_id").agg(F.min("line_no").alias("line_no"))
    return records.join(headers, ["object_id", "line_no"], "left_anti").select("object_id", "loader", "line_no", *LOG_COLUMNS)


def ingest_growing_logs(store: LogStore, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in the lines that are new since the last run and return the log.

    Lines count by the tag that their object has when they arrive.
    """
    query = (
        table_stream(store.spark, f"{store.base}/object_lines.parquet", files_per_batch, store.options)
        .writeStream.foreachBatch(lambda batch, batch_id: take_lines(store, batch, batch_id, folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return growing_log(store, folder)

"""Streaming hourly counts.

``object_event_windows`` is a stateful Structured Streaming aggregation:
redeliveries are dropped by event_seq and counts per one-hour tumbling window
of event_time and bucket are kept in the query's checkpointed state.  There is
no watermark, so an event counts however late it arrives; the price is a state
that holds the number of every event, eight bytes each, besides one row per
(hour, bucket).

``action_count_windows`` counts log records per hour and action as objects
appear in the listing.  Each micro-batch decodes the objects it brings
(records need whole objects, so decoding is a batch job inside the batch)
and writes its partial counts per (hour, action, role) to a folder named
after the batch id; the result sums the partials.  A batch run again after
a failure replaces its own folder, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.columns import action_upper, event_ts, tag_of_meta
from logsieve.operators.positions import BLOCK
from logsieve.operators.records import decode_records, registry_of, truncate_records
from logsieve.sources.store import LogStore
from logsieve.streaming.catalog import table_stream
from logsieve.streaming.state import stored_batches


def object_event_windows(
    spark: SparkSession,
    notifications_path: str,
    state_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Hourly creations, removals and bytes created per bucket, by event time."""
    events = table_stream(spark, notifications_path, files_per_batch).dropDuplicates(["event_seq"])
    created = F.col("event_name").startswith("s3:ObjectCreated:")
    counts = events.groupBy(F.window("event_time", "1 hour").alias("w"), "bucket").agg(
        F.count_if(created).alias("created"),
        F.count_if(F.col("event_name").startswith("s3:ObjectRemoved:")).alias("removed"),
        F.coalesce(F.sum(F.when(created, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes_created"),
    )
    out = f"{state_dir.rstrip('/')}/object_event_windows"

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("w.start").alias("window_start"), "bucket", "created", "removed", "bytes_created"
        ).write.mode("overwrite").parquet(f"{out}/snapshot")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint/object_event_windows")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/snapshot")


def action_count_windows(store: LogStore, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Hourly records and distinct roles per upper-cased action, as objects appear.

    An object counts once, however often the listing names it.
    """
    spark = store.spark
    registry = registry_of(store)
    partials = f"{state_dir.rstrip('/')}/action_count_windows/partials"
    counted = f"{state_dir.rstrip('/')}/action_count_windows/counted"

    def count_batch(objects: DataFrame, batch_id: int) -> None:
        sel = objects.select("object_id", tag_of_meta("meta").alias("loader")).filter(
            F.col("loader").isin(registry.names)
        )
        before = stored_batches(spark, counted, "object_id long", batch_id)
        sel = sel.dropDuplicates(["object_id"]).join(before, "object_id", "left_anti").persist(StorageLevel.DISK_ONLY)
        sel.select("object_id").write.mode("overwrite").parquet(f"{counted}/batch={batch_id}")
        hour = F.date_trunc("hour", event_ts("Date", "Time")).alias("window_start")
        recs = decode_records(store, sel, registry, policy="keep")
        recs = recs.select("object_id", BLOCK, "seq", "malformed", hour, action_upper("Action").alias("Action"), "Role")
        recs = recs.persist(StorageLevel.DISK_ONLY)  # truncation looks at all records before it returns any
        recs.count()  # decodes them; the readers below start together and would each do so
        kept = truncate_records(recs, recs.select("object_id", BLOCK).distinct()).filter("window_start is not null")
        part = kept.groupBy("window_start", "Action", "Role").agg(F.count(F.lit(1)).alias("records"))
        part.write.mode("overwrite").parquet(f"{partials}/batch={batch_id}")
        recs.unpersist()
        sel.unpersist()

    query = (
        table_stream(spark, f"{store.base}/store_objects.parquet", files_per_batch, store.options)
        .writeStream.foreachBatch(count_batch)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint/action_count_windows")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        all_parts = spark.read.parquet(partials)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        schema = "window_start timestamp_ntz, Action string, records bigint, distinct_roles bigint"
        return spark.createDataFrame([], schema)
    per_role = all_parts.groupBy("window_start", "Action", "Role").agg(F.sum("records").alias("records"))
    return per_role.groupBy("window_start", "Action").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.count("Role").cast("bigint").alias("distinct_roles"),
    )

"""What the store held at a past moment, from its change notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.operators.positions import sorted_in_parts
from logsieve.plans.notifications import dedupe_notifications

OBJECT_VERSION_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT event_seq, event_time, event_name, bucket, key, size_bytes, etag, tag FROM store_notifications),
s AS (
  SELECT *, starts_with(event_name, 's3:ObjectCreated:') AS created,
         lead(event_time) OVER w AS valid_to, lead(event_name) OVER w AS ended_by
  FROM e WINDOW w AS (PARTITION BY bucket, key ORDER BY event_time, event_seq)
)
SELECT event_seq, bucket, key, row_number() OVER (PARTITION BY bucket, key ORDER BY event_time, event_seq) AS version,
       size_bytes, etag, tag, event_time AS valid_from, valid_to, ended_by
FROM s WHERE created
"""


def object_version_history(events: DataFrame) -> DataFrame:
    """One row per version of each object: its content and tag, and the time for which they held.

    Each creation of a key starts a version, and the next event of the key,
    whatever it is, ends it.  Redelivered events count once.

    The events are sorted over many tasks, so one key may hold most of them:
    windows see only what one task has of a key, and a small table of these
    parts tells each what came before and what comes after it.
    """
    columns = ("event_seq", "event_time", "event_name", "bucket", "key", "size_bytes", "etag", "tag")
    events = sorted_in_parts(dedupe_notifications(events).select(*columns), ["bucket", "key", "event_time", "event_seq"])
    created = F.col("event_name").startswith("s3:ObjectCreated:")
    event = F.struct("event_time", "event_name")
    part = ["_pid", "bucket", "key"]

    parts = events.groupBy(*part).agg(F.min_by(event, "_mid").alias("_first"), F.count_if(created).alias("_created"))
    in_order = Window.partitionBy("bucket", "key").orderBy("_pid")
    before = F.sum("_created").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(*part, F.lead("_first").over(in_order).alias("_after"), F.coalesce(before, F.lit(0)).alias("_before"))

    inside = Window.partitionBy(*part).orderBy("_mid")
    events = events.withColumn("_next", F.lead(event).over(inside)).withColumn("_count", F.count_if(created).over(inside))
    following = F.coalesce("_next", "_after")
    return (
        events.filter(created)
        .join(parts, part)
        .select(
            "event_seq",
            "bucket",
            "key",
            (F.col("_before") + F.col("_count")).alias("version"),
            "size_bytes",
            "etag",
            "tag",
            F.col("event_time").alias("valid_from"),
            following["event_time"].alias("valid_to"),
            following["event_name"].alias("ended_by"),
        )
    )

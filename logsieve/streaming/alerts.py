"""Alerts on uploads that stay without a loader tag, since reads skip such objects.

An untagged upload is settled when another event of its key follows within an
hour.  Whether one does can be told from two values per key and hour: the
last event of the upload's own hour, and the first one of the hour after it.
These values merge by maximum and minimum, so redelivered and late events need
no care, and a key with very many events is never gathered.

Every batch adds its own rows to three tables, in folders that bear its
number, so a batch that is run again replaces what it wrote:

* ``hours``   -- last and first event per key and hour
* ``uploads`` -- untagged uploads that nothing had settled when they arrived
* ``settled`` -- the uploads that later events settled, which withdraws their alerts
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.sources.store import StoreOptions
from logsieve.streaming.catalog import table_stream
from logsieve.streaming.state import stored_batches

UPLOAD = ("event_seq", "event_time", "bucket", "key", "etag")
_KEY = ["bucket", "key", "hour"]

UNTAGGED_UPLOADS_SQL = """
WITH e AS (SELECT DISTINCT event_seq, event_time, event_name, bucket, key, etag, tag FROM store_notifications),
s AS (SELECT *, lead(event_time) OVER (PARTITION BY bucket, key ORDER BY event_time, event_seq) AS next FROM e)
SELECT event_seq, event_time, bucket, key, etag
FROM s
WHERE starts_with(event_name, 's3:ObjectCreated:') AND tag IS NULL
  AND (next IS NULL OR epoch_us(next) - epoch_us(event_time) > CAST(3600000000 AS BIGINT))
"""


def _hours(events: DataFrame) -> DataFrame:
    """Last and first event of each key in each hour."""
    hour = F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour")
    return events.groupBy("bucket", "key", hour).agg(
        F.max(F.struct("event_time", "event_seq")).alias("last"), F.min("event_time").alias("first")
    )


def _unsettled(uploads: DataFrame, hours: DataFrame) -> DataFrame:
    """The uploads that no event in ``hours`` settles."""
    hours = hours.groupBy(*_KEY).agg(F.max("last").alias("last"), F.min("first").alias("first"))
    own = hours.select(*_KEY, "last")
    after = hours.select("bucket", "key", (F.col("hour") - F.expr("interval 1 hour")).alias("hour"), F.col("first").alias("next"))
    rows = uploads.withColumn("hour", F.date_trunc("hour", "event_time").cast("timestamp_ntz"))
    rows = rows.join(own, _KEY, "left").join(after, _KEY, "left")
    followed = F.col("last") > F.struct("event_time", "event_seq")
    followed_later = F.col("next") <= F.col("event_time") + F.expr("interval 1 hour")
    return rows.filter(~F.coalesce(followed, F.lit(False)) & ~F.coalesce(followed_later, F.lit(False))).select(*UPLOAD)


def _untagged(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_name").startswith("s3:ObjectCreated:") & F.col("tag").isNull()).select(*UPLOAD).distinct()


_UPLOADS = "event_seq long, event_time timestamp_ntz, bucket string, key string, etag string"
_HOURS = "bucket string, key string, hour timestamp_ntz, last struct<event_time: timestamp_ntz, event_seq: long>, first timestamp_ntz"


def watch_batch(events: DataFrame, batch_id: int, folder: str) -> None:
    """Take in one batch of notifications."""
    spark = events.sparkSession
    events = events.withColumn("event_time", F.col("event_time").cast("timestamp_ntz"))
    _hours(events).write.mode("overwrite").parquet(f"{folder}/hours/batch={batch_id}")
    new_hours = spark.read.parquet(f"{folder}/hours/batch={batch_id}")
    known = stored_batches(spark, f"{folder}/hours", _HOURS, batch_id).join(_untagged(events).select("bucket", "key").distinct(), ["bucket", "key"], "left_semi")
    _unsettled(_untagged(events), known.unionByName(new_hours)).write.mode("overwrite").parquet(f"{folder}/uploads/batch={batch_id}")
    waiting = _open_uploads(spark, folder, batch_id)
    settled = waiting.join(_unsettled(waiting, new_hours).select("event_seq"), "event_seq", "left_anti")
    settled.select("event_seq").write.mode("overwrite").parquet(f"{folder}/settled/batch={batch_id}")


def _open_uploads(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    settled = stored_batches(spark, f"{folder}/settled", "event_seq long", before)
    return stored_batches(spark, f"{folder}/uploads", _UPLOADS, before).dropDuplicates(["event_seq"]).join(settled, "event_seq", "left_anti").select(*UPLOAD)


def untagged_upload_alerts(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Uploads without a tag that nothing has settled: event_seq, event_time, bucket, key, etag.

    With ``now`` only those whose hour is over by then, which is what to alert
    on while events keep coming.
    """
    rows = _open_uploads(spark, folder)
    return rows if now is None else rows.filter(F.col("event_time") + F.expr("interval 1 hour") < F.lit(now))


def watch_untagged_uploads(
    spark: SparkSession, notifications_path: str, folder: str, files_per_batch: int | None = None, options: StoreOptions | None = None
) -> DataFrame:
    """Consume the notifications available now and return the alerts that stand.

    Progress is kept under ``folder``; a later run goes on with what is new.
    """
    query = (
        table_stream(spark, notifications_path, files_per_batch, options)
        .writeStream.foreachBatch(lambda batch, batch_id: watch_batch(batch, batch_id, folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return untagged_upload_alerts(spark, folder)

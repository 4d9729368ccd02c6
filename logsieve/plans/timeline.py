"""The log by time rather than by object: one merged log, and the sessions of its users."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.columns import action_upper, event_ts
from logsieve.operators.positions import number_in_order, sorted_in_parts
from logsieve.operators.records import LOG_COLUMNS, decode_records, known_objects, registry_of
from logsieve.plans.ingest import union_sources
from logsieve.sources.store import LogStore

SESSION_GAP = 30 * 60  # seconds without a record that end a session
EMAIL = 3  # its place in a comma log's line, counted from 0


def merge_logs_by_time(store: LogStore, out: str) -> DataFrame:
    """All valid records in one order, numbered from 0: by time, then object and place in it.

    Records without a time come last.  The log is written to ``out``, each
    file with one unbroken range of positions.
    """
    log = union_sources(store).withColumn("ts", event_ts()).withColumn("_timeless", F.col("ts").isNull())
    log = number_in_order(sorted_in_parts(log, ["_timeless", "ts", "object_id", "row_index"]), "position")
    log = log.select("position", "ts", "object_id", "loader", "row_index", *LOG_COLUMNS)
    log.write.mode("overwrite").parquet(out)
    return store.spark.read.parquet(out)


def user_sessions(store: LogStore, loader: str = "comma_log") -> DataFrame:
    """Sessions of the users whom the comma logs name by e-mail address, whatever its case."""
    registry = registry_of(store)
    spec = registry.specs[loader]
    recs = decode_records(store, known_objects(store, registry).filter(F.col("loader") == loader), registry, policy="drop")
    user = F.lower(F.get(F.split("raw", re.escape(spec.separator), spec.fixed_fields + 1), F.lit(EMAIL)))
    recs = recs.select(user.alias("user"), event_ts().alias("ts"), action_upper("Action").alias("action"), "object_id")
    return sessions(recs.filter("user <> '' and ts is not null"))


def sessions(records: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessions in records (user, ts, action, object_id): a longer pause than ``gap`` seconds ends one.

    Records less than a gap apart always share a session, so a user's records
    are first summed up in slots one gap long.  Sessions are then found among
    slots, of which even the busiest user has few.
    """
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts"))
    sums = records.groupBy("user", F.floor(seconds / gap).alias("slot"), "action", "object_id")
    sums = sums.agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")).checkpoint()

    slots = sums.groupBy("user", "slot").agg(F.min("first").alias("_from"), F.max("last").alias("_to"))
    in_order = Window.partitionBy("user").orderBy("slot")
    idle = F.timestamp_diff("SECOND", F.lag("_to").over(in_order), F.col("_from"))
    slots = slots.withColumn("_start", F.when(idle.isNull() | (idle > gap), F.col("_from")))
    slots = slots.select("user", "slot", F.last("_start", ignorenulls=True).over(in_order).alias("session_start"))
    return sums.join(slots, ["user", "slot"]).groupBy("user", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("n").alias("records"),
        F.count_distinct("action").alias("actions"),
        F.count_distinct("object_id").alias("objects"),
    )

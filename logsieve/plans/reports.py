"""Reports over the decoded log.

All reports start from the decoded records of known-loader objects and are
plain Spark aggregations: partial (map-side) aggregation first, so a hot
key -- one role, action or description holding a third of the rows -- is
combined inside each task before anything is shuffled.  Windows only ever
run over already-aggregated tables (days, roles, blocks), never over raw
records of one group.

Reports on whole records, which hardly ever repeat, would gain nothing from
a partial aggregation.  They deal the records out by their values instead, to
as many tasks as the size of the log asks for (``spread``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.columns import action_upper, event_ts, hour_of_time
from logsieve.operators.catalog import resolve_read_type
from logsieve.operators.positions import BLOCK
from logsieve.operators.records import LOG_COLUMNS, decode_records, decode_values, known_objects, registry_of
from logsieve.plans.ingest import ingest_store_logs, union_sources
from logsieve.sources.store import LogStore

# Records that a task compares whole; with their values they take about 100 MB.
RECORDS_PER_TASK = 250_000

# Slices in which the records of one action id are counted.
ID_SLICES = 256

STANDARD_ACTIONS = ("GET", "UPLOAD", "UPDATE", "REQUEST", "DELETE", "LOGIN")


def valid_records(store: LogStore) -> DataFrame:
    """Well-formed records with their internal position columns (seq, block)."""
    registry = registry_of(store)
    return decode_records(store, known_objects(store, registry), registry, policy="drop")


def valid_values(store: LogStore) -> DataFrame:
    """Well-formed records without their positions, for reports on what they say."""
    registry = registry_of(store)
    return decode_values(store, known_objects(store, registry), registry)


def tasks_for(store: LogStore) -> int:
    """How many tasks the store's records need for each to hold RECORDS_PER_TASK or fewer on average."""
    records = store.lines.count() + store.rows.count()
    return max(store.spark.sparkContext.defaultParallelism, -(-records // RECORDS_PER_TASK))


def spread(store: LogStore, records: DataFrame, *columns: str) -> DataFrame:
    """Records with equal columns brought together, in tasks that don't grow with the log."""
    return records.repartition(tasks_for(store), *columns)


def daily_role_action_counts(store: LogStore) -> DataFrame:
    """Actions per day and role across all formats, action case ignored (truncate policy)."""
    log = ingest_store_logs(store)
    return log.groupBy("Date", "Role", action_upper("Action").alias("Action")).agg(
        F.count(F.lit(1)).alias("actions")
    )


def hourly_action_volume(store: LogStore) -> DataFrame:
    """Records per day, hour of day and upper-cased action."""
    u = union_sources(store)
    return u.groupBy("Date", hour_of_time("Time").alias("hour"), action_upper("Action").alias("Action")).agg(
        F.count(F.lit(1)).alias("records")
    )


def top_actions_per_role(store: LogStore, k: int = 3) -> DataFrame:
    """The k most frequent upper-cased actions per role, ties by action."""
    u = union_sources(store).filter(F.col("Role").isNotNull() & F.col("Action").isNotNull())
    counts = u.groupBy("Role", action_upper("Action").alias("Action")).agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("Role").orderBy(F.col("records").desc(), F.col("Action"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("Role", "rank", "Action", "records")


def role_action_matrix(store: LogStore) -> DataFrame:
    """One row per role with a count column per standard action, others and total."""
    u = union_sources(store).withColumn("_a", action_upper("Action"))
    aggs = [F.count_if(F.col("_a") == a).alias(f"{a.lower()}_n") for a in STANDARD_ACTIONS]
    other = F.count_if(~F.coalesce(F.col("_a").isin(*STANDARD_ACTIONS), F.lit(False))).alias("other_n")
    return u.groupBy("Role").agg(*aggs, other, F.count(F.lit(1)).alias("total_n"))


def malformed_records_report(store: LogStore) -> DataFrame:
    """Malformed records per loader and reason, with the objects they touch."""
    registry = registry_of(store)
    recs = decode_records(store, known_objects(store, registry), registry, policy="keep")
    return (
        recs.filter(F.col("malformed"))
        .groupBy("loader", "reason")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("object_id").alias("objects"),
            F.min("object_id").alias("first_object_id"),
        )
    )


def duplicate_log_records(store: LogStore) -> DataFrame:
    """Value tuples of the six columns that occur at least twice (nulls equal)."""
    u = spread(store, valid_values(store), *LOG_COLUMNS)
    return (
        u.groupBy(*LOG_COLUMNS)
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("object_id").alias("objects"))
        .filter(F.col("occurrences") >= 2)
    )


def dedupe_log_records(store: LogStore) -> DataFrame:
    """One row per distinct six-column tuple with the smallest object holding it."""
    u = spread(store, valid_values(store), *LOG_COLUMNS)
    return u.groupBy(*LOG_COLUMNS).agg(F.min("object_id").alias("first_object_id"))


def object_time_ranges(store: LogStore) -> DataFrame:
    """Per object: records, first and last timestamp, and records late by over an hour.

    "Late" compares each record with the running maximum of the object's
    earlier records.  The running maximum is computed per block: the
    maximum of all earlier blocks (a window over the small per-block table)
    combined with the running maximum inside the block, so no task holds
    more than one block of a large object.
    """
    recs = valid_records(store).withColumn("ts", event_ts("Date", "Time"))
    blocks = recs.groupBy("object_id", BLOCK).agg(F.max("ts").alias("_bmax"))
    before = Window.partitionBy("object_id").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_prev_blocks", F.max("_bmax").over(before)).drop("_bmax")
    in_block = Window.partitionBy("object_id", BLOCK).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    recs = recs.withColumn("_prev_in_block", F.max("ts").over(in_block)).join(blocks, ["object_id", BLOCK])
    earlier = F.greatest(F.col("_prev_blocks"), F.col("_prev_in_block"))
    late = F.col("ts").isNotNull() & (F.col("ts") < earlier - F.expr("INTERVAL 1 HOUR"))
    return recs.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(late).alias("late_records"),
    )


def action_id_collisions(store: LogStore) -> DataFrame:
    """Action ids carried by two or more distinct record tuples.

    Each record counts once by its values and once by its object.  Equal
    values, and equal objects, of an id fall in the same one of ID_SLICES
    slices, so a frequent id is counted in many tasks and its sums are added.
    """
    u = valid_values(store).filter(F.col("ActionID").isNotNull())
    values = F.struct(*[c for c in LOG_COLUMNS if c != "ActionID"])
    seen = u.withColumn("_by_values", F.explode(F.array(F.lit(True), F.lit(False)))).select(
        "ActionID",
        F.when(F.col("_by_values"), values).alias("_values"),
        F.when(~F.col("_by_values"), F.col("object_id")).alias("_object"),
    )
    seen = seen.withColumn("_slice", F.pmod(F.xxhash64("_values", "_object"), F.lit(ID_SLICES)))
    distinct = spread(store, seen, "ActionID", "_slice").groupBy("ActionID", "_slice", "_values", "_object").agg(F.count(F.lit(1)).alias("_n"))
    by_values = F.col("_values").isNotNull()
    slices = distinct.groupBy("ActionID", "_slice").agg(
        F.sum(F.when(by_values, F.col("_n")).otherwise(0)).alias("records"),
        F.count_if(by_values).alias("distinct_records"),
        F.count("_object").alias("objects"),
    )
    sums = [F.sum(c).alias(c) for c in ("records", "distinct_records", "objects")]
    return spread(store, slices, "ActionID").groupBy("ActionID").agg(*sums).filter(F.col("distinct_records") >= 2)


def daily_volume_anomalies(store: LogStore, days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Days whose count exceeds the trailing week's mean by more than ``sigmas`` deviations.

    The calendar is built from the smallest to the largest date so that days
    without records count as 0; the window runs over that small daily table.
    """
    u = union_sources(store).filter(F.col("Date").isNotNull())
    daily = u.groupBy("Date").agg(F.count(F.lit(1)).alias("records"))
    span = daily.agg(F.min("Date").alias("lo"), F.max("Date").alias("hi"))
    cal = span.select(F.explode(F.sequence("lo", "hi")).alias("Date"))
    filled = cal.join(daily, "Date", "left").select("Date", F.coalesce("records", F.lit(0)).alias("records"))
    w = Window.orderBy("Date").rowsBetween(-days, -1)
    idx = Window.orderBy("Date")
    stats = filled.select(
        "Date",
        "records",
        F.avg("records").over(w).alias("trailing_mean"),
        F.stddev_pop("records").over(w).alias("trailing_std"),
        (F.row_number().over(idx) - 1).alias("_earlier"),
    )
    return stats.filter(F.col("_earlier") >= days).select(
        "Date",
        F.col("records").cast("bigint").alias("records"),
        "trailing_mean",
        "trailing_std",
        (F.col("records") > F.col("trailing_mean") + sigmas * F.col("trailing_std")).alias("anomalous"),
    )


def records_by_loader_per_day(store: LogStore) -> DataFrame:
    """Records and objects per day and loader, with the loader's share of the day."""
    u = union_sources(store)
    per = u.groupBy("Date", "loader").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("object_id").alias("objects")
    )
    day = Window.partitionBy("Date")
    return per.withColumn("share", F.col("records") / F.sum("records").over(day))


def description_term_search(store: LogStore, term: str) -> DataFrame:
    """Records whose description contains the term, ignoring case."""
    u = union_sources(store)
    hit = F.lower(F.col("Description")).contains(term.lower())
    return u.filter(hit).select("object_id", "row_index", "Date", "Role", "Description")


def monthly_role_share(store: LogStore) -> DataFrame:
    """Each role's records per month and its share of the month."""
    u = union_sources(store).filter(F.col("Date").isNotNull())
    per = u.groupBy(F.trunc("Date", "month").alias("month"), "Role").agg(F.count(F.lit(1)).alias("records"))
    month = Window.partitionBy("month")
    return per.withColumn("share", F.col("records") / F.sum("records").over(month))


def object_size_check(store: LogStore) -> DataFrame:
    """Listed size versus UTF-8 bytes of the content (each line plus its newline)."""
    text = resolve_read_type(store).filter(F.col("read_type") == "text").select("object_id", "key")
    sizes = store.objects.select("object_id", "size_bytes")
    content = store.lines.groupBy("object_id").agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("_bytes")
    )
    return (
        text.join(sizes, "object_id")
        .join(content, "object_id", "left")
        .select(
            "object_id",
            "key",
            "size_bytes",
            F.coalesce("_bytes", F.lit(0)).cast("bigint").alias("content_bytes"),
        )
        .withColumn("matches", F.col("size_bytes") == F.col("content_bytes"))
    )


def upload_lag_report(store: LogStore, late_after_seconds: int = 86400) -> DataFrame:
    """Objects listed long after the last activity they record."""
    ranges = object_time_ranges(store).filter(F.col("last_ts").isNotNull())
    objs = store.objects.select("object_id", "bucket", "key", "modified_at")
    lag = F.floor(F.timestamp_diff("MICROSECOND", F.col("last_ts"), F.col("modified_at")) / F.lit(1_000_000))
    return ranges.join(objs, "object_id").select(
        "object_id",
        "bucket",
        "key",
        "last_ts",
        "modified_at",
        lag.cast("bigint").alias("lag_seconds"),
        (lag > late_after_seconds).alias("late_upload"),
    )

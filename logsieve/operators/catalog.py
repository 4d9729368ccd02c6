"""Catalog jobs: one row per listed object, enriched with its tag and status.

All of these work on the object listing (one row per object), never on
record content, so they stay cheap even for a store of billions of lines.
The loader registry and the tagging rules are fixed, small tables; they are
broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.columns import bucket_of, key_of, tag_of_meta
from logsieve.operators.prefixes import match_prefixes
from logsieve.sources.store import LogStore


# SQL statements of the catalog jobs over the store tables registered as
# views under their own names.  They state each job's result independently
# of the DataFrame code and are used to check it.

OBJECT_TAGS_SQL = """
WITH t AS (
  SELECT object_id, bucket, key,
         list_filter(meta, lambda e: e.name = 'X-Amz-Meta-User.datasourceclass')[1].value AS tag
  FROM store_objects
)
SELECT object_id, bucket, key, tag,
       coalesce(tag IN (SELECT loader FROM loaders), false) AS known
FROM t
"""

SKIP_UNTAGGED_SQL = """
SELECT object_id, bucket, key, tag
FROM (SELECT object_id, bucket, key,
             list_filter(meta, lambda e: e.name = 'X-Amz-Meta-User.datasourceclass')[1].value AS tag
      FROM store_objects)
WHERE tag IS NOT NULL
"""

EXCLUDED_OBJECTS_SQL = """
SELECT object_id, bucket, key, size_bytes
FROM store_objects
WHERE coalesce(len(list_filter(meta, lambda e: e.name = 'X-Amz-Meta-User.datasourceclass')), 0) = 0
"""

LIST_APP_PREFIX_SQL = """
SELECT object_id, bucket, key, size_bytes
FROM store_objects
WHERE bucket = 'weblogs' AND starts_with(key, 'app')
"""

HIDDEN_AND_EMPTY_OBJECTS_SQL = """
WITH t AS (
  SELECT object_id, bucket, key,
         len(list_filter(string_split(key, '/'), lambda s: starts_with(s, '_') OR starts_with(s, '.'))) > 0 AS hidden,
         size_bytes = 0 AS empty,
         list_filter(meta, lambda e: e.name = 'X-Amz-Meta-User.datasourceclass')[1].value AS tag
  FROM store_objects
)
SELECT * FROM t WHERE hidden OR empty
"""

RESOLVE_READ_TYPE_SQL = """
WITH t AS (
  SELECT object_id, key,
         list_filter(meta, lambda e: e.name = 'X-Amz-Meta-User.datasourceclass')[1].value AS tag
  FROM store_objects
)
SELECT t.object_id, t.key, t.tag,
       coalesce(l.read_type, CASE WHEN ends_with(t.key, '.parquet') THEN 'parquet' ELSE 'text' END) AS read_type,
       CASE WHEN l.read_type IS NOT NULL THEN 'loader' ELSE 'extension' END AS source
FROM t LEFT JOIN loaders l ON l.loader = t.tag
"""

DUPLICATE_OBJECTS_BY_ETAG_SQL = """
SELECT object_id, bucket, key, etag,
       count(*) OVER (PARTITION BY etag) AS copies,
       min(object_id) OVER (PARTITION BY etag) AS first_object_id
FROM store_objects
QUALIFY copies >= 2
"""

TAG_OBJECTS_SQL = """
WITH m AS (
  SELECT o.object_id, r.loader, r.rule_id,
         row_number() OVER (PARTITION BY o.object_id ORDER BY r.priority, r.rule_id) AS rn
  FROM store_objects o JOIN tag_rules r ON r.enabled AND regexp_matches(o.key, r.pattern)
)
SELECT o.object_id, o.bucket, o.key, m.loader, m.rule_id
FROM store_objects o LEFT JOIN m ON m.object_id = o.object_id AND m.rn = 1
"""

def object_tags(store: LogStore) -> DataFrame:
    """object_id, bucket, key, tag, known: the loader tag from user metadata."""
    names = F.broadcast(store.loaders.select(F.col("loader").alias("_known_name")).distinct())
    tagged = store.objects.select("object_id", "bucket", "key", tag_of_meta("meta").alias("tag"))
    return (
        tagged.join(names, tagged["tag"] == names["_known_name"], "left")
        .select("object_id", "bucket", "key", "tag", F.col("_known_name").isNotNull().alias("known"))
    )


def catalog(store: LogStore) -> DataFrame:
    """Listing enriched with tag, known flag, the tag's read type and key details."""
    reg = F.broadcast(store.loaders.select(F.col("loader").alias("_reg"), F.col("read_type").alias("_rt")))
    base = store.objects.select(
        "object_id", "bucket", "key", "size_bytes", "etag", "modified_at", tag_of_meta("meta").alias("tag")
    )
    return base.join(reg, base["tag"] == reg["_reg"], "left").select(
        "object_id",
        "bucket",
        "key",
        "size_bytes",
        "etag",
        "modified_at",
        "tag",
        F.col("_reg").isNotNull().alias("known"),
        F.col("_rt").alias("loader_read_type"),
    )


def list_objects(store: LogStore, path: str) -> DataFrame:
    """Objects of the path's bucket whose key starts with the rest of the path, byte for byte."""
    bucket, _, prefix = path.partition("/")
    objs = store.objects
    return objs.filter((F.col("bucket") == bucket) & F.col("key").startswith(prefix)).select(
        "object_id", "bucket", "key", "size_bytes"
    )


def skip_untagged(store: LogStore) -> DataFrame:
    """Objects a read may decode: every listed object whose tag is present."""
    return object_tags(store).filter(F.col("tag").isNotNull()).select("object_id", "bucket", "key", "tag")


def excluded_objects(store: LogStore) -> DataFrame:
    """Objects skipped by reads because they carry no loader tag."""
    return (
        store.objects.filter(tag_of_meta("meta").isNull()).select("object_id", "bucket", "key", "size_bytes")
    )


def resolve_read_type(store: LogStore) -> DataFrame:
    """text or parquet per object: the tag's loader decides, else the '.parquet' suffix."""
    cat = catalog(store)
    by_ext = F.when(F.col("key").endswith(".parquet"), F.lit("parquet")).otherwise(F.lit("text"))
    return cat.select(
        "object_id",
        "key",
        "tag",
        F.coalesce(F.col("loader_read_type"), by_ext).alias("read_type"),
        F.when(F.col("loader_read_type").isNotNull(), F.lit("loader")).otherwise(F.lit("extension")).alias("source"),
    )


def hidden_and_empty_objects(store: LogStore) -> DataFrame:
    """Objects plain file listings miss: a hidden path segment or zero bytes."""
    hidden = F.exists(F.split(F.col("key"), "/"), lambda seg: seg.startswith("_") | seg.startswith("."))
    return (
        store.objects.select(
            "object_id",
            "bucket",
            "key",
            hidden.alias("hidden"),
            (F.col("size_bytes") == 0).alias("empty"),
            tag_of_meta("meta").alias("tag"),
        )
        .filter(F.col("hidden") | F.col("empty"))
    )


def tag_coverage_by_prefix(store: LogStore) -> DataFrame:
    """Objects and bytes per bucket and top-level folder, by tag status."""
    cat = catalog(store).withColumn("folder", F.substring_index("key", "/", 1))
    tagged = F.col("tag").isNotNull()
    return (
        cat.groupBy("bucket", "folder")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.sum("size_bytes").cast("bigint").alias("bytes"),
            F.count_if(tagged & F.col("known")).alias("tagged_known"),
            F.count_if(tagged & ~F.col("known")).alias("tagged_unknown"),
            F.count_if(~tagged).alias("untagged"),
        )
        .withColumn("known_share", F.col("tagged_known") / F.col("objects"))
    )


def duplicate_objects_by_etag(store: LogStore) -> DataFrame:
    """Listed objects whose etag is shared with another object, with the group size.

    Aggregates per etag first (map-side combined) and joins the small
    per-etag table back, instead of a window that would gather a hot etag in
    one task.
    """
    objs = store.objects.select("object_id", "bucket", "key", "etag")
    groups = (
        objs.groupBy("etag")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("object_id").alias("first_object_id"))
        .filter(F.col("copies") >= 2)
    )
    return objs.join(groups, "etag").select("object_id", "bucket", "key", "etag", "copies", "first_object_id")


def parquet_schema_groups(store: LogStore) -> DataFrame:
    """Parquet objects grouped by physical schema (names and types, by position)."""
    tags = store.objects.select("object_id", tag_of_meta("meta").alias("tag"))
    counts = store.rows.groupBy("object_id").agg(F.count(F.lit(1)).alias("_records"))
    foot = store.footers.join(tags, "object_id", "left").join(counts, "object_id", "left")
    return foot.groupBy("column_names", "column_types").agg(
        F.count(F.lit(1)).alias("objects"),
        F.coalesce(F.sum("_records"), F.lit(0)).cast("bigint").alias("records"),
        F.count_if(F.col("tag").isNotNull()).alias("tagged_objects"),
        F.min("object_id").alias("min_object_id"),
    )


SCHEMA_DRIFT_OVER_TIME_SQL = """
SELECT CAST(modified_at AS DATE) AS day, column_names, column_types, count(*) AS objects, min(object_id) AS first_object_id,
       CAST(modified_at AS DATE) = min(CAST(modified_at AS DATE)) OVER (PARTITION BY column_names, column_types) AS new_schema
FROM parquet_footers JOIN store_objects USING (object_id)
GROUP BY CAST(modified_at AS DATE), column_names, column_types
"""


def schema_drift_over_time(store: LogStore) -> DataFrame:
    """Physical Parquet schemas of each day's objects, and whether a schema was never seen before that day."""
    days = store.objects.select("object_id", F.to_date("modified_at").alias("day"))
    schemas = store.footers.join(days, "object_id").groupBy("day", "column_names", "column_types")
    daily = schemas.agg(F.count(F.lit(1)).alias("objects"), F.min("object_id").alias("first_object_id"))
    first = F.min("day").over(Window.partitionBy("column_names", "column_types"))
    return daily.withColumn("new_schema", F.col("day").eqNullSafe(first))


# --------------------------------------------------------------------------- #
# Bulk tagging from the rule table
# --------------------------------------------------------------------------- #


def _rule_matches(store: LogStore) -> DataFrame:
    """(object, rule) pairs where an enabled rule's Java regex is found in the key.

    The rule table is fixed and small, so it is broadcast; each object row is
    tested against every rule once, in parallel over the listing.
    """
    rules = F.broadcast(
        store.tag_rules.filter(F.col("enabled")).select(
            F.col("rule_id"), F.col("pattern"), F.col("loader").alias("rule_loader"), F.col("priority")
        )
    )
    objs = store.objects.select("object_id", "bucket", "key")
    return objs.join(rules, F.expr("key rlike pattern"), "inner")


def tag_objects(store: LogStore) -> DataFrame:
    """object_id, bucket, key, loader, rule_id chosen by the smallest priority, then rule_id."""
    best = (
        _rule_matches(store)
        .groupBy("object_id")
        .agg(F.min(F.struct("priority", "rule_id", "rule_loader")).alias("_b"))
        .select("object_id", F.col("_b.rule_loader").alias("loader"), F.col("_b.rule_id").alias("rule_id"))
    )
    objs = store.objects.select("object_id", "bucket", "key")
    return objs.join(best, "object_id", "left").select("object_id", "bucket", "key", "loader", "rule_id")


def write_manifest(manifest: DataFrame, path: str) -> DataFrame:
    """Write (bucket, key, loader) as a Parquet manifest, refusing duplicate keys."""
    dupes = manifest.groupBy("bucket", "key").count().filter(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise ValueError(f"manifest holds {dupes[0]['bucket']}/{dupes[0]['key']} more than once")
    manifest.select("bucket", "key", "loader").write.mode("overwrite").parquet(path)
    return manifest.sparkSession.read.parquet(path)


def tag_drift(store: LogStore) -> DataFrame:
    """Objects whose stored tag differs from the tag the rules would assign."""
    names = [r["loader"] for r in store.loaders.select("loader").collect()]
    stored = object_tags(store).select("object_id", "key", F.col("tag").alias("stored_tag"))
    ruled = tag_objects(store).select("object_id", F.col("loader").alias("rule_loader"), "rule_id")
    return (
        stored.join(ruled, "object_id")
        .filter(~F.col("stored_tag").eqNullSafe(F.col("rule_loader")))
        .select(
            "object_id",
            "key",
            "stored_tag",
            "rule_loader",
            "rule_id",
            F.coalesce(F.col("stored_tag").isin(names), F.lit(False)).alias("stored_known"),
            F.coalesce(F.col("rule_loader").isin(names), F.lit(False)).alias("rule_known"),
        )
    )


def ambiguous_tag_rules(store: LogStore) -> DataFrame:
    """Objects whose best-priority matching rules name different loaders."""
    m = _rule_matches(store)
    top = m.groupBy("object_id").agg(F.min("priority").alias("_p"))
    tied = m.join(top, (m["object_id"] == top["object_id"]) & (m["priority"] == top["_p"])).drop(top["object_id"])
    return (
        tied.groupBy("object_id", "key", "priority")
        .agg(
            F.array_sort(F.collect_set("rule_loader")).alias("loaders"),
            F.array_sort(F.collect_list("rule_id")).alias("rule_ids"),
        )
        .filter(F.size("loaders") >= 2)
        .select("object_id", "key", F.col("priority").cast("int").alias("priority"), "loaders", "rule_ids")
    )


# --------------------------------------------------------------------------- #
# Read requests: entries and validation
# --------------------------------------------------------------------------- #


def request_entries(store: LogStore) -> DataFrame:
    """Entries of explicit-list requests: request_id, entry_index, bucket, key.

    A request is a list read only when read_mode is exactly 'specific'.
    Entries are split on ',', trimmed of spaces and keep their repeats.
    """
    reqs = store.read_requests.filter(F.col("read_mode") == "specific")
    exploded = reqs.select("request_id", F.posexplode(F.split("path", ",")).alias("entry_index", "_e"))
    entry = F.trim(F.col("_e"))
    return exploded.select(
        "request_id",
        F.col("entry_index").cast("int").alias("entry_index"),
        bucket_of(entry).alias("bucket"),
        key_of(entry).alias("key"),
    )


def prefix_requests(store: LogStore) -> DataFrame:
    """Prefix-read requests: request_id, bucket, prefix (anything but exactly 'specific')."""
    reqs = store.read_requests.filter(~F.coalesce(F.col("read_mode") == "specific", F.lit(False)))
    return reqs.select("request_id", bucket_of(F.col("path")).alias("bucket"), key_of(F.col("path")).alias("prefix"))


def _status(present: F.Column, absent: str) -> F.Column:
    """Status of an entry or object; needs the columns bucket_exists, tag and known."""
    return (
        F.when(F.col("bucket_exists").isNull(), F.lit("missing_bucket"))
        .when(~present, F.lit(absent))
        .when(F.col("tag").isNull(), F.lit("untagged"))
        .when(~F.col("known"), F.lit("unknown_loader"))
        .otherwise(F.lit("ok"))
    )


def list_entry_status(store: LogStore) -> DataFrame:
    """Entries of list reads with their object, if there is one, and status."""
    cat = catalog(store).select("object_id", "bucket", "key", "tag", "known")
    buckets = F.broadcast(store.buckets.select("bucket", F.lit(True).alias("bucket_exists")))
    entries = request_entries(store).join(cat, ["bucket", "key"], "left").join(buckets, "bucket", "left")
    return entries.withColumn("status", _status(F.col("object_id").isNotNull(), "missing_object")).drop("bucket_exists")


def validate_objects(store: LogStore) -> DataFrame:
    """Status of each listed entry and each prefix-selected object of every request.

    A prefix that selects nothing gives one row, with the prefix as its key.
    """
    columns = ("request_id", "entry_index", "bucket", "key", "status")
    listed = list_entry_status(store).select(*columns)

    buckets = F.broadcast(store.buckets.select("bucket", F.lit(True).alias("bucket_exists")))
    requests = prefix_requests(store).join(buckets, "bucket", "left")
    objects = catalog(store).select("object_id", "bucket", "key", "tag", "known")
    prefixed = match_prefixes(objects, requests, unmatched=True).select(
        "request_id",
        F.lit(None).cast("int").alias("entry_index"),
        "bucket",
        F.coalesce("key", "prefix").alias("key"),
        _status(F.col("object_id").isNotNull(), "no_match").alias("status"),
    )
    return listed.unionByName(prefixed)

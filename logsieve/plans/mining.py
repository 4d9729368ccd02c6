"""Content mining over the store: copies, format sniffing, loader suggestions
and message templates.

* ``duplicate_object_groups`` links objects that share an etag or an
  identical prepared line and finds their connected components.  A shared value links every object holding it
  to the smallest such object (a star), never all pairs, so a line found in
  a third of all objects adds one edge per object, not a quadratic number.
* ``sniff_object_format`` decodes every text object with every registered
  text loader in one pass and reports the share of valid records per loader.
* ``suggest_loader_for_untagged`` learns, from objects whose tag names a
  registered loader, which loader goes with each content profile (key
  extension, Parquet footer, best-decoding loader) and applies it to the
  untagged objects.
* ``log_template_mining`` masks the variable parts of descriptions (numbers,
  hex ids, addresses, quoted text) with built-in regular expressions and
  counts records per resulting template.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.functions.columns import tag_of_meta
from logsieve.operators import components
from logsieve.operators.catalog import object_tags, resolve_read_type
from logsieve.operators.fit import text_fit
from logsieve.operators.records import decode_values, known_objects, positioned_lines, registry_of
from logsieve.sources.store import LogStore

# Header line of comma_log objects; it says nothing about shared content.
COMMA_LOG_HEADER = "no,date,role,email,time,actionid,level,action,description"

# Shares of valid records below this leave an object without a best loader.
SNIFF_MIN_SHARE = 0.9


# --------------------------------------------------------------------------- #
# Copies by shared content
# --------------------------------------------------------------------------- #


def _star_edges(pairs: DataFrame, value: str) -> DataFrame:
    """Edges (src, dst) linking each object holding a value to the smallest holder.

    Values are told apart by their SHA-256, so that long ones take no more
    memory than short ones; those that only one object holds are dropped early.
    """
    holders = pairs.select("object_id", F.unhex(F.sha2(value, 256)).alias("_value"))
    smallest = holders.groupBy("_value").agg(F.min("object_id").alias("_root"), F.max("object_id").alias("_last"))
    return (
        holders.join(smallest.filter(F.col("_root") < F.col("_last")), "_value")
        .filter(F.col("object_id") != F.col("_root"))
        .select(F.col("object_id").alias("src"), F.col("_root").alias("dst"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(object_id, group_id) for every vertex on an edge: the smallest id reachable from it."""
    groups = components.connected_components(edges, "src", "dst")
    return groups.select(F.col("id").alias("object_id"), F.col("component").alias("group_id"))


def duplicate_object_groups(store: LogStore) -> DataFrame:
    """Objects linked transitively by equal etag or a shared non-header line."""
    registry = registry_of(store)
    text = resolve_read_type(store).filter(F.col("read_type") == "text").select("object_id", F.lit("").alias("loader"))
    lines, _ = positioned_lines(store, text, registry, bounded=False)
    shared = lines.filter(F.col("line") != COMMA_LOG_HEADER).select("object_id", "line")
    edges = _star_edges(store.objects.select("object_id", "etag"), "etag").unionByName(_star_edges(shared, "line"))
    groups = connected_components(edges)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").filter(F.col("group_size") >= 2).select("object_id", "group_id", "group_size")


# --------------------------------------------------------------------------- #
# Which loader decodes an object
# --------------------------------------------------------------------------- #


def loader_shares(store: LogStore) -> DataFrame:
    """(object_id, loader, records, valid, valid_share) for every text object and text loader."""
    text = resolve_read_type(store).filter(F.col("read_type") == "text")
    counts = text_fit(store, text).filter("records > 0")
    return counts.withColumn("valid_share", F.col("valid") / F.col("records"))


def _top_label(df: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """Per group: the highest score and, among labels sharing it, the smallest label."""
    best = df.groupBy(group).agg(F.max(score).alias("_best"))
    tied = df.join(best, group).filter(F.col(score) == F.col("_best"))
    return tied.groupBy(group, "_best").agg(F.min(label).alias("_label"))


def sniff_object_format(store: LogStore) -> DataFrame:
    """Per text object: the loader that decodes it best, and whether its tag agrees."""
    chosen = _top_label(loader_shares(store), "object_id", "loader", "valid_share")
    tags = object_tags(store).select("object_id", "tag")
    out = chosen.join(tags, "object_id", "left").select(
        "object_id",
        "tag",
        F.when(F.col("_best") >= SNIFF_MIN_SHARE, F.col("_label")).alias("best_loader"),
        F.col("_best").cast("double").alias("best_share"),
    )
    return out.withColumn("tag_agrees", F.coalesce(F.col("best_loader") == F.col("tag"), F.lit(False)))


def _profiles(store: LogStore) -> DataFrame:
    """object_id, ext, tag, content for every object.

    content is 'parquet' for an object with a Parquet footer, else the text
    loader that decodes most of its records (smallest name among ties), else
    'none' for an object without content.
    """
    base = F.element_at(F.split(F.col("key"), "/"), -1)
    ext = F.when(F.instr(base, ".") > 0, F.lower(F.element_at(F.split(base, r"\."), -1))).otherwise(F.lit(""))
    objs = store.objects.select("object_id", ext.alias("ext"), tag_of_meta("meta").alias("tag"))
    footers = store.footers.select("object_id", F.lit(True).alias("has_footer"))
    best = _top_label(loader_shares(store), "object_id", "loader", "valid_share").select(
        "object_id", F.col("_label").alias("best_text")
    )
    content = F.when(F.col("has_footer"), F.lit("parquet")).otherwise(F.coalesce("best_text", F.lit("none")))
    return (
        objs.join(footers, "object_id", "left")
        .join(best, "object_id", "left")
        .withColumn("has_footer", F.coalesce("has_footer", F.lit(False)))
        .withColumn("content", content)
    )


def _most_frequent_tag(train: DataFrame, feature: str) -> DataFrame:
    """Per feature value: the most frequent tag (smallest name among ties) and its share."""
    counts = train.groupBy(feature, "tag").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(feature).agg(F.sum("n").alias("_total"))
    top = _top_label(counts, feature, "tag", "n").join(totals, feature)
    return top.select(feature, F.col("_label").alias("tag"), (F.col("_best") / F.col("_total")).alias("share"))


def suggest_loader_for_untagged(store: LogStore) -> DataFrame:
    """Suggested loader and confidence for every untagged object.

    Training: objects whose tag names a registered loader give counts of
    tag per content profile (best-decoding loader, or Parquet footer) and
    per key extension.  An untagged object takes the most frequent tag of
    its content profile, with that tag's share as confidence; objects
    without content fall back to their extension, with confidence at most
    one half.
    """
    registry = registry_of(store)
    prof = _profiles(store)
    train = prof.filter(F.col("tag").isin(registry.names))
    by_content = _most_frequent_tag(train, "content").select(
        "content", F.col("tag").alias("c_tag"), F.col("share").alias("c_conf")
    )
    by_ext = _most_frequent_tag(train, "ext").select("ext", F.col("tag").alias("e_tag"), F.col("share").alias("e_conf"))
    overall = train.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "tag").first()
    fallback = F.lit(overall["tag"] if overall else None).cast("string")
    untagged = prof.filter(F.col("tag").isNull())
    has_content = F.col("content") != "none"
    text_best = F.when(F.col("content") == "parquet", F.lit(None)).otherwise(F.col("content"))
    joined = untagged.join(by_content, "content", "left").join(by_ext, "ext", "left")
    return joined.select(
        "object_id",
        F.when(has_content, F.coalesce("c_tag", text_best, "e_tag", fallback))
        .otherwise(F.coalesce("e_tag", fallback))
        .alias("suggested_loader"),
        F.when(has_content, F.coalesce("c_conf", F.lit(0.5)))
        .otherwise(F.least(F.coalesce("e_conf", F.lit(0.0)), F.lit(0.5)))
        .cast("double")
        .alias("confidence"),
    )


def write_suggestions(store: LogStore, suggestions: DataFrame, path: str) -> DataFrame:
    """Write suggestions as a manifest proposal (bucket, key, loader, confidence), never as tags."""
    proposal = suggestions.join(store.objects.select("object_id", "bucket", "key"), "object_id").select(
        "bucket", "key", F.col("suggested_loader").alias("loader"), "confidence"
    )
    proposal.write.mode("overwrite").parquet(path)
    return store.spark.read.parquet(path)


# --------------------------------------------------------------------------- #
# Message templates
# --------------------------------------------------------------------------- #

# Variable parts of a description, masked in this order.  Each pattern comes with
# signs of which one is in all that it matches; the search for them is far cheaper.
TEMPLATE_MASKS = (
    ("@", r"[\w.+-]+@[\w-]+(\.[\w-]+)+", "<EMAIL>"),
    (".", r"\b\d{1,3}(\.\d{1,3}){3}\b", "<IP>"),
    ("-", r"\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b", "<UUID>"),
    ("", r"\b(?=[0-9a-fA-F])(?:0[xX][0-9a-fA-F]+|[0-9a-fA-F]*[0-9][0-9a-fA-F]*[a-fA-F][0-9a-fA-F]*)\b", "<HEX>"),
    ("\"'", r"\"[^\"]*\"|'[^']*'", "<STR>"),
    ("", r"(?=[+\-0-9])[+-]?\b\d+([.,:/-]\d+)*\b", "<NUM>"),
    ("\t\n\x0b\f\r", r"\s", " "),
)


def with_template(log: DataFrame) -> DataFrame:
    """Add the template of each Description.

    Every mask is a column of its own, as it refers to the text more than once.
    """
    log = log.withColumn("template", F.col("Description"))
    text = F.col("template")
    for signs, pattern, token in TEMPLATE_MASKS:
        masked = F.regexp_replace(text, pattern, token)
        if signs:
            masked = F.when(reduce(Column.__or__, [text.contains(sign) for sign in signs]), masked).otherwise(text)
        log = log.withColumn("template", masked)
    spaced = F.when(text.contains("  "), F.regexp_replace(text, " {2,}", " ")).otherwise(text)
    return log.withColumn("template", spaced).withColumn("template", F.trim(text))


def log_template_mining(store: LogStore) -> DataFrame:
    """Records per message template of the valid log's descriptions."""
    registry = registry_of(store)
    log = decode_values(store, known_objects(store, registry), registry).filter(F.col("Description").isNotNull())
    return with_template(log.select("loader", "Description")).groupBy("template").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("Description").alias("approx_distinct_descriptions"),
        F.min("Description").alias("example"),
        F.array_sort(F.collect_set("loader")).alias("loaders"),
    )

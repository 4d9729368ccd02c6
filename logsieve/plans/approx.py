"""Bounded-memory approximate summaries of the log.

These use mergeable sketches (HyperLogLog, quantile summaries) that are built
per task and merged, so memory per task does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.plans.ingest import union_sources
from logsieve.sources.store import LogStore

# HyperLogLog precision: 2**16 registers gives about 0.4% relative error.
HLL_LG_K = 16
# Quantile summary accuracy: rank error at most 1/10000 of the records.
QUANTILE_ACCURACY = 10_000
# Descriptions a task tracks at a time; counts err by less than 0.01% of the records.
TRACKED_ITEMS = 50_000


def approx_distinct_action_ids_per_day(store: LogStore) -> DataFrame:
    """Exact records and HyperLogLog-estimated distinct action ids per day."""
    u = union_sources(store).filter(F.col("Date").isNotNull() & F.col("ActionID").isNotNull())
    per = u.groupBy("Date").agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_agg(F.col("ActionID").cast("bigint"), HLL_LG_K).alias("_sketch"),
    )
    return per.select("Date", "records", F.round(F.hll_sketch_estimate("_sketch")).cast("double").alias("approx_ids"))


def approx_top_descriptions(store: LogStore, k: int = 20) -> DataFrame:
    """The k most frequent descriptions, from one pass with a frequent-items sketch.

    Each task tracks at most TRACKED_ITEMS descriptions and the sketches are
    merged, so neither memory nor shuffle grows with the number of distinct
    descriptions.  Counts are exact until that many occur.
    """
    u = union_sources(store).filter(F.col("Description").isNotNull())
    top = u.agg(F.expr(f"approx_top_k(Description, {int(k)}, {TRACKED_ITEMS})").alias("_top"))
    return top.select(F.inline("_top")).select(F.col("item").alias("Description"), F.col("count").alias("approx_count"))


def approx_description_length_quantiles(store: LogStore) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile description length per loader."""
    u = union_sources(store).filter(F.col("Description").isNotNull())
    q = F.percentile_approx(F.char_length("Description"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = u.groupBy("loader").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
    return per.select(
        "loader",
        "records",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )

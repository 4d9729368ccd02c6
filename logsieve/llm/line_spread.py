"""Removal of lines that stand on many sites.

A menu, a notice or a slogan that many sites carry is boilerplate, however
seldom each site repeats it; a line that one site repeats a thousand times may
be its own.  The sites of each line are counted with HyperLogLog sketches that
merge in the aggregation, so memory per line is bounded; lines whose estimate
lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.operators.components import lookup

LEAST_SITES = 10
NEAR = 0.25  # estimates within this share of the threshold are counted exactly
SPACE = " \t\r\x0b\x0c\u00a0\u3000"  # around a line, such as the carriage return of some line ends
LEAST_LEFT = 0.2  # share that must remain of a text that other rows copy


def _lines(df: DataFrame, key: str, text: str, site: str) -> DataFrame:
    """(key, whole, at, line, chars, total, site) for every line that is not blank, without its surrounding space."""
    line = F.trim(F.col("_line"), F.lit(SPACE))
    parts = df.select(
        F.col(key).alias("key"),
        F.xxhash64(text).alias("whole"),
        F.length(text).alias("total"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.posexplode(F.split(text, "\n")).alias("at", "_line"),
    )
    return parts.filter(line.rlike(r"\P{IsWhite_Space}")).select(
        "key", "whole", "total", "site", "at", F.xxhash64(line).alias("line"), F.length("_line").alias("chars")
    )


def widespread_lines(lines: DataFrame, sites: int = LEAST_SITES) -> tuple[DataFrame, DataFrame]:
    """(line, first): lines on ``sites`` sites or more with the smallest key that holds them; and (line, _rows)."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("estimate"), F.min("key").alias("first"), F.count(F.lit(1)).alias("_rows")
    )
    # A line has no more sites than rows.
    spread = spread.filter(F.col("_rows") >= sites).checkpoint()
    near = spread.filter(F.abs(F.col("estimate") - sites) <= NEAR * sites).select("line", "_rows")
    exact = lookup(lines.select("line", "site"), near.select("line", F.lit(True).alias("_near")), "line", spread.select("line", "_rows"))
    exact = exact.filter("_near").groupBy("line", "site").agg(F.lit(1).alias("_one")).groupBy("line").agg(F.count("_one").alias("exact"))
    counted = spread.join(exact, "line", "left").filter(F.coalesce("exact", "estimate") >= sites)
    return counted.select("line", "first").checkpoint(), spread.select("line", "_rows")


def remove_widespread_lines(
    df: DataFrame, sites: int = LEAST_SITES, key: str = "doc_id", text: str = "text", site: str = "source"
) -> DataFrame:
    """The same rows and columns, with widespread lines removed from the text, and removed_lines (long).

    The text with the smallest key keeps such a line, so nothing vanishes from
    the corpus.  A text that would lose almost everything and equals that of another
    key stays as it is, for near-duplicate removal to decide on.  Null texts
    stay null and empty ones empty; a null site counts as one site; rows with
    a null key are left alone.  An existing removed_lines column is replaced.
    """
    lines = _lines(df.filter(F.col(key).isNotNull()), key, text, site).checkpoint()
    widespread, rows = widespread_lines(lines, sites)
    found = lookup(lines, widespread, "line", rows).filter("first is not null and first <> key")
    drops = found.dropDuplicates(["key", "whole", "at"]).groupBy("key", "whole").agg(
        F.collect_list("at").alias("_drops"), F.sum("chars").alias("_chars"), F.first("total").alias("_total")
    )
    drops = drops.checkpoint()
    copies = df.filter(F.col(key).isNotNull() & F.col(text).isNotNull()).groupBy(F.xxhash64(text).alias("whole"))
    copies = copies.agg(F.count(F.lit(1)).alias("_rows"), (F.min(key) < F.max(key)).alias("_copied")).filter("_copied").checkpoint()
    drops = lookup(drops, copies.select("whole", "_copied"), "whole", copies.select("whole", "_rows"))
    drops = drops.filter(F.col("_copied").isNull() | (F.col("_total") - F.col("_chars") >= LEAST_LEFT * F.col("_total")))
    drops = drops.select(F.col("key").alias("_key"), F.col("whole").alias("_whole"), "_drops")
    dropped = drops["_drops"]  # by table, since the rows may have columns of these names
    joined = df.join(drops, (df[key] == drops["_key"]) & (F.xxhash64(df[text]) == drops["_whole"]), "left")
    kept = F.array_join(F.filter(F.split(df[text], "\n"), lambda _, at: ~F.array_contains(dropped, at)), "\n")
    columns = [df[c] if c != text else F.when(dropped.isNull(), df[text]).otherwise(kept).alias(text) for c in df.columns if c != "removed_lines"]
    return joined.select(*columns, F.coalesce(F.size(dropped), F.lit(0)).cast("long").alias("removed_lines"))

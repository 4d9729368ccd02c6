"""Skew-safe record positions.

A record's row_index is its zero-based rank among the records of its object.
A plain ``row_number()`` window partitioned by object would put every line of
an object in one task; a single live object can hold a tenth of all lines, so
that does not scale.  Instead the order column is cut into fixed-size blocks:

1. count records per (object, block)           -- map-side combined, tiny shuffle
2. running sum of block counts per object      -- window over the small count table
3. join records to their block offset          -- one balanced hash shuffle
4. rank inside the block, add the offset        -- window over at most 2**bits rows

A block is small, so a large object is spread evenly over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 16
BLOCK = "_blk"
OFFSET = "_off"
FIRST = "_first"


def with_block(df: DataFrame, order: str, bits: int = BLOCK_BITS) -> DataFrame:
    """Tag each row with the block its integral order value falls in."""
    return df.withColumn(BLOCK, F.shiftright(F.col(order), bits))


def block_offsets(blocked: DataFrame, group: str, order: str) -> DataFrame:
    """(group, block, offset, first): rows of the group in earlier blocks, and its smallest order value."""
    counts = blocked.groupBy(group, BLOCK).agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_least"))
    before = Window.partitionBy(group).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint")
    return counts.select(group, BLOCK, offset.alias(OFFSET), F.min("_least").over(Window.partitionBy(group)).alias(FIRST))


def join_blocks(rows: DataFrame, blocks: DataFrame, group: str, how: str = "inner") -> DataFrame:
    """Join rows with a table of their blocks.

    The hint makes Spark hash the small table inside each task.  Without it,
    rows of unknown size, such as those read from files, could be taken for
    the smaller side and be gathered in the driver to be broadcast.
    """
    return rows.join(blocks.hint("shuffle_hash"), [group, BLOCK], how)


def rank_in_blocks(joined: DataFrame, group: str, order: str, out: str) -> DataFrame:
    """Zero-based rank within the group given rows joined to their block offsets."""
    in_block = Window.partitionBy(group, BLOCK).orderBy(order)
    return joined.withColumn(out, (F.col(OFFSET) + F.row_number().over(in_block) - 1).cast("bigint"))


def positions_within(df: DataFrame, group: str, order: str, out: str = "pos", bits: int = BLOCK_BITS) -> DataFrame:
    """Zero-based rank of each row within ``group`` ordered by the integral ``order``.

    ``order`` must be unique within a group.  The block column stays on the
    result so that later per-object joins can reuse its partitioning.
    """
    blocked = with_block(df, order, bits)
    offsets = block_offsets(blocked, group, order)
    return rank_in_blocks(join_blocks(blocked, offsets, group), group, order, out).drop(OFFSET, FIRST)


def sorted_in_parts(df: DataFrame, order: list[str]) -> DataFrame:
    """Rows in global order, with their partition ``_pid`` and a number ``_mid`` that rises inside it.

    The rows are range-partitioned, so one large group is spread over many
    tasks.  They are stored, since sorting them a second time could draw the
    partition bounds elsewhere.
    """
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return (
        df.repartitionByRange(int(parts), *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )


def number_in_order(rows: DataFrame, out: str) -> DataFrame:
    """Number the rows of :func:`sorted_in_parts` from 0 without gaps, where they are."""
    parts = rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))  # one row for each partition
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("_pid", F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))  # the upper bits hold the partition
    return rows.join(F.broadcast(parts), "_pid").withColumn(out, F.col("_before") + inside).drop("_pid", "_mid", "_before")


def rank_by_sort(df: DataFrame, group: str, order: list[str], out: str) -> DataFrame:
    """Zero-based rank within ``group`` for any orderable columns, skew-safe.

    Numbers are consecutive inside a sorted partition; a small table of
    per-(partition, group) counts gives every partition its offset.
    """
    sorted_df = sorted_in_parts(df, [group, *order])
    stats = sorted_df.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_o", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = sorted_df.join(stats, ["_pid", group])
    return ranked.withColumn(out, (F.col("_o") + F.col("_mid") - F.col("_m0")).cast("bigint")).drop(
        "_pid", "_mid", "_n", "_m0", "_o"
    )

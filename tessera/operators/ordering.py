"""Global orderings with row positions, without funnelling rows through one task.

A position over a total order is computed the way a distributed
``zipWithIndex`` works: range-partition and sort, count the rows of each
partition, turn the counts into offsets, and add each row's index within its
partition. The offsets table has one row per partition, so broadcasting it is
bounded by the partition count, never by the data. The sorted, tagged rows
are checkpointed so that counts and rows come from the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position of each row in ``order``, which must be a total order.

    ``partitions`` fixes the number of range partitions; by default adaptive
    execution sizes them (merging neighbours keeps the order). Partition ids
    are read after any merging, in the same job that writes the checkpoint.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # Range bounds come from a sample whose input order can vary between runs,
    # so the tagged rows are written once to the shared checkpoint folder and
    # both the offsets and the rows are read from that single copy.
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset")
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _LOCAL_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_pid", "_mid", "_offset")
    )


def count_desc_order(count_col: str, key: Column) -> list[Column]:
    """Order by count descending, ties by the key's text descending (bytewise)."""
    return [F.col(count_col).desc(), key.cast("string").desc()]


def rank_by_count(df: DataFrame, count_col: str, key_col: str) -> DataFrame:
    """Every row with ``pos`` when ordered by count descending, then key text descending."""
    return with_position(df, count_desc_order(count_col, F.col(key_col)))


def top_k(df: DataFrame, count_col: str, key_col: str, k: int = 100) -> DataFrame:
    """The first ``k`` rows by count descending then key text descending, with ``pos``.

    ``limit`` after ``orderBy`` runs as a per-partition top-k merged once,
    so only k rows per task ever move.
    """
    order = count_desc_order(count_col, F.col(key_col))
    head = df.orderBy(*order).limit(k)
    return head.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def sort_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Rows ordered by ``key_col`` ascending (numeric for numbers), with ``pos``."""
    return with_position(df, [F.col(key_col).asc()])

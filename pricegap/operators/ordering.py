"""Compute running totals, ranks and exact medians without sorting a whole table or group in one task.

All use a two-level prefix sum. Rows are partitioned into ordered blocks, a small table of block totals
provides each block's offset, and a window computes the cumulative sum within each block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log,
    spark_partition_id,
)

from pricegap.operators.skew import JoinKeys, key_list, skew_join
from pricegap.session import checkpoint

# Blocks per natural-log unit when bucketing positive values: each block spans about 0.4%.
_BLOCKS_PER_LOG = 256


def running_total_by(
    df: DataFrame,
    keys: JoinKeys,
    block: Column,
    order_by: Sequence[Column | str],
    amount: Column | str,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``amount`` per key, and the key's ``grand_total``.

    Keys must not be null, and ``block`` must be non-decreasing when rows are sorted by ``order_by``.
    """
    key_columns = key_list(keys)
    bucketed = df.withColumns({"_block": block, "_amount": coalesce(amount, lit(0))})
    offset_window = Window.partitionBy(*key_columns).orderBy("_block")
    total_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*key_columns, "_block")
        .agg(F.sum("_amount").alias("_sum"))
        .select(
            *key_columns,
            "_block",
            (F.sum("_sum").over(offset_window) - col("_sum")).alias("_offset"),
            F.sum("_sum").over(total_window).alias("grand_total"),
        )
    )
    if not key_columns:
        # Small enough to broadcast: one offset per block, and only as many blocks as shuffle partitions.
        offsets = broadcast(offsets)
    row_window = (
        Window.partitionBy(*key_columns, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        skew_join(bucketed, offsets, [*key_columns, "_block"])
        .withColumn("running_total", col("_offset") + F.sum("_amount").over(row_window))
        .drop("_block", "_amount", "_offset")
    )


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column | str
) -> DataFrame:
    """Apply :func:`running_total_by` to the whole table. ``order_by`` must have no ties.

    The blocks are Spark's range partitions. Their bounds come from a sample, so they are checkpointed:
    otherwise the two levels, or a retried task, could see different blocks.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    return running_total_by(partitioned, [], col("_range"), order_by, amount).drop(
        "_range"
    )


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a global 1-based row number as ``position``. ``order_by`` must have no ties."""
    return (
        running_total(df, order_by, lit(1))
        .withColumnRenamed("running_total", "position")
        .drop("grand_total")
    )


def with_rank(df: DataFrame, keys: JoinKeys) -> DataFrame:
    """Add ``position``, the global rank by non-null ``keys``. As with SQL ``RANK``, ties leave gaps."""
    key_columns = key_list(keys)
    cumulative_counts = running_total(
        df.groupBy(*key_columns).count(), key_columns, "count"
    )
    position = col("running_total") - col("count") + 1
    return skew_join(
        df,
        cumulative_counts.select(*key_columns, position.alias("position")),
        key_columns,
    )


def exact_median(
    df: DataFrame, keys: JoinKeys, column: str, output_column: str
) -> DataFrame:
    """Compute the median of a positive ``column`` per key, averaging the middle two values for even counts."""
    key_columns = key_list(keys)
    counts = df.groupBy(*key_columns, column).count()
    cumulative = running_total_by(
        counts, key_columns, floor(log(column) * _BLOCKS_PER_LOG), [column], "count"
    )
    midpoint = col("grand_total") / 2
    median_rows = cumulative.filter(
        midpoint.between(col("running_total") - col("count"), col("running_total"))
    )
    return median_rows.groupBy(*key_columns).agg(avg(column).alias(output_column))

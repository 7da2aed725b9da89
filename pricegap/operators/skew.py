"""Skew-resistant joins and per-key ranking, for data in which one key holds a large share of all rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from pricegap.session import get_shuffle_partitions

JoinKeys = str | Sequence[str]

GRIDS_PER_TASK = 16

_ID_LANES = 1 << 16


def key_list(keys: JoinKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def top_n_per_key(
    df: DataFrame, keys: JoinKeys, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, numbered from 1 in ``position``.

    Spark plans this rank filter as a window group limit that also runs before the shuffle, so each input task
    emits at most ``n`` rows per key, regardless of skew.
    """
    position = row_number().over(Window.partitionBy(*key_list(keys)).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def first_per_key(df: DataFrame, keys: JoinKeys, *order_by: Column | str) -> DataFrame:
    """Deduplicate to the first row per key, pruning rows before the shuffle as in :func:`top_n_per_key`."""
    rank = row_number().over(Window.partitionBy(*key_list(keys)).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows overall, numbered from 1 in ``position``. The limit is applied before numbering."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("position", row_number().over(Window.orderBy(*order_by)))
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: JoinKeys,
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join whose skewed partitions adaptive query execution (AQE) can split.

    Spark does not split a skewed partition if the join shares its partitioning with an upstream or downstream
    aggregate or window on the same keys. Also joining on a hash of the keys leaves the result unchanged but gives
    the join its own shuffles, which can always be split. A side that Spark measures as small is still
    broadcast. For non-inner joins only ``left`` can be split, so reduce ``right`` to its keys first.
    """
    key_cols = key_list(keys)
    right_key_cols = [f"_right_{key}" for key in key_cols]
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[key] != right_types[key] for key in key_cols):
        raise TypeError(f"the keys {key_cols} must have the same types on both sides")
    predicates = [
        f"{key} = {right_key}" for key, right_key in zip(key_cols, right_key_cols)
    ]
    predicates.append(
        f"hash({', '.join(key_cols)}) = hash({', '.join(right_key_cols)})"
    )
    condition = expr(" AND ".join(predicates))
    if where is not None:
        condition &= where
    return left.join(
        right.withColumnsRenamed(dict(zip(key_cols, right_key_cols))), condition, how
    ).drop(*right_key_cols)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: JoinKeys,
    salt_by: str,
    tile_rows: int = 256,
) -> DataFrame:
    """Perform a salted inner equi-join for many-to-many keys whose output is much larger than their input.

    AQE detects skew by input size, so it misses these keys. Each key's ``right`` rows are salted by a hash of
    ``salt_by`` into tiles of about ``tile_rows`` rows, and each ``left`` row is replicated to every tile of
    its key. This preserves all pairs while distributing a large key's tiles across tasks.
    """
    key_cols = key_list(keys)
    tile_counts = (
        right.groupBy(*key_cols)
        .agg(ceil(F.count("*") / tile_rows).alias("_tiles"))
        .filter("_tiles > 1")
    )
    num_tiles = coalesce("_tiles", lit(1))
    salted = skew_join(right, tile_counts, key_cols, "left").withColumn(
        "_tile", pmod(xxhash64(salt_by), num_tiles)
    )
    replicated = skew_join(left, tile_counts, key_cols, "left").withColumn(
        "_tile", explode(sequence(lit(0), num_tiles - 1))
    )
    replicated = replicated.drop("_tiles").repartition(
        get_shuffle_partitions(left), *key_cols, "_tile"
    )
    return replicated.join(salted.drop("_tiles"), [*key_cols, "_tile"]).drop("_tile")


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: JoinKeys,
    how: str = "inner",
    tile_rows: int = 128,
) -> DataFrame:
    """Perform an inner or left salted join, like :func:`tiled_join`, when either or both sides may be skewed.

    Both sides of a skewed key are salted into tiles, and each left-right tile pair is a grid cell assigned to a task.
    Other keys use a single cell. The grid dimensions are broadcast, so each side is shuffled only to its cells.
    """
    key_cols = key_list(keys)
    num_partitions = get_shuffle_partitions(left)
    has_key = reduce(and_, map(isnotnull, key_cols))
    # Spark would infer these null filters only for the join. Applying them here lets counting reuse each side's shuffles.
    left = left.filter(has_key) if how == "inner" else left
    right = right.filter(has_key)
    grids = broadcast(plan_skewed_key_grids(left, right, key_cols, tile_rows))

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # Rows with a null key never match, so they can go to any tile.
        tile = pmod(
            xxhash64(*df.columns),
            coalesce(f"{side}s", when(has_key, 1).otherwise(num_partitions)),
        )
        other_tile = explode(sequence(lit(0), greatest(f"{other_side}s", lit(1)) - 1))
        salted = (
            df.join(grids, key_cols, "left")
            .select("*", tile.alias(side), other_tile.alias(other_side))
            .drop(f"{side}s")
        )
        return salted.repartition(num_partitions, *salted_keys)

    salted_keys = [*key_cols, "_left", "_right"]
    joined = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), salted_keys, how
    )
    if how == "left":
        # Duplicate rows hash to one tile, so others can be empty. Drop the spurious unmatched rows from empty tiles.
        joined = joined.filter(isnotnull("_lefts") | (coalesce("_rights", lit(0)) == 0))
    return joined.drop("_left", "_right", "_lefts", "_rights")


def plan_skewed_key_grids(
    left: DataFrame, right: DataFrame, keys: JoinKeys, tile_rows: int
) -> DataFrame:
    """Return the skewed join keys to split, with their tile counts in ``_lefts`` and ``_rights``.

    Only the ``GRIDS_PER_TASK`` most expensive keys per shuffle partition are kept, so the result does not grow with
    the data. Each remaining key costs less than any of those, so it is only a small part of one task's workload.
    Tile counts are capped at what is needed to keep all tasks busy, which bounds replication of the other side.
    """
    key_cols = key_list(keys)
    num_partitions = get_shuffle_partitions(left)
    tagged_keys = left.select(*key_cols, lit("left").alias("_side")).union(
        right.select(*key_cols, lit("right"))
    )
    counts = {side: count_if(col("_side") == side) for side in ("left", "right")}
    tile_counts = (
        least(ceil(count / tile_rows), lit(4 * num_partitions)).alias(f"_{side}s")
        for side, count in counts.items()
    )
    join_cost = (counts["left"] + 1.0) * (counts["right"] + 1.0)
    grids = (
        tagged_keys.groupBy(*key_cols)
        .agg(*tile_counts, join_cost.alias("_work"))
        .filter("_lefts > 1 OR _rights > 1")
    )
    task_grids = grids.withColumn("_task", pmod(F.hash(*key_cols), lit(num_partitions)))
    return top_n_per_key(
        task_grids, "_task", GRIDS_PER_TASK, desc("_work"), *key_cols
    ).select(*key_cols, "_lefts", "_rights")


def with_surrogate_ids(
    df: DataFrame, id_col: str, unique_keys: JoinKeys, existing_df: DataFrame
) -> DataFrame:
    """Add unique surrogate IDs greater than every ``id_col`` value in ``existing_df``.

    Rows are hashed into buckets with interleaved ID sequences and numbered within each. The IDs have small gaps,
    need no global sort, and are deterministic across task retries.
    """
    key_cols = key_list(unique_keys)
    max_id = existing_df.agg(coalesce(F.max(id_col), lit(0))).scalar()
    index_in_bucket = (
        row_number().over(Window.partitionBy("_lane").orderBy(*key_cols)).cast("bigint")
        - 1
    )
    return (
        df.withColumn("_lane", pmod(xxhash64(*key_cols), lit(_ID_LANES)))
        .withColumn(id_col, index_in_bucket * _ID_LANES + col("_lane") + 1)
        .withColumn(id_col, col(id_col) + max_id)
        .drop("_lane")
    )

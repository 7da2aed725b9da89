"""Approximate aggregations using fixed-size sketches, for metrics whose exact computation would shuffle every value.

Distinct counts use theta sketches. They are exact for small sets, and their estimate depends only on the
set of values, not on duplicates, row order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    floor,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from pricegap.functions.records import make_struct
from pricegap.functions.text import brand_key
from pricegap.functions.times import to_day

# A sketch keeps 2**14 hashes: at most 128 KiB, for a standard error of 0.8%.
SKETCH_BITS = 14

QUANTILES = (5, 25, 50, 75, 95)
_PERCENTILE_ACCURACY = 2000

# Number of scan tasks per intermediate merge. Without this stage, a single task would receive every sketch.
_TASKS_PER_MERGE = 512

# A frequent-items sketch overcounts by at most 3.5 / _COUNTERS of its rows. Emitting only its top _LEADERS items
# can drop products with less than 1 / _LEADERS of those rows.
_COUNTERS, _LEADERS = 8192, 2048
_OVERCOUNT_BOUND = 3.5 / _COUNTERS
_UNDERCOUNT_BOUND = 1 / _LEADERS + _OVERCOUNT_BOUND


def column_cardinality(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count, grouped by ``group_col``."""

    def summarize_column(name: str) -> Column:
        value = col(f"`{name}`")
        # Hash first to handle all types uniformly and to count empty strings, which sketches otherwise ignore.
        sketch = theta_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        return make_struct(column_name=name, filled=count(value), sketch=sketch)

    return (
        _with_merge_group(df)
        .groupBy(group_col, "_merge_group")
        .agg(array(*map(summarize_column, columns)).alias("summaries"))
        .select(group_col, inline("summaries"))
        .groupBy(group_col, "column_name")
        .agg(
            F.sum("filled").alias("non_null_count"),
            _merged_estimate("sketch").alias("approx_distinct"),
        )
    )


def price_ratio_quantiles(
    observations: DataFrame, percentiles: Sequence[int] = QUANTILES
) -> DataFrame:
    """Estimate quantiles of the retail-to-resale price ratio per brand, with a rank error of at most 0.05%."""
    price = col("offer_price")
    resale_price = col("cn_lowest")
    quantiles = percentile_approx(
        "ratio", [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        observations.filter((price > 0) & (resale_price > 0))
        .select("seq", brand_key(), (price / resale_price).alias("ratio"))
        .distinct()
        .groupBy("brand_key")
        .agg(count("*").alias("row_count"), quantiles.alias("ratios"))
        .select(
            "brand_key",
            "row_count",
            explode(map_from_arrays(lit(list(percentiles)), "ratios")),
        )
        .select(
            "brand_key",
            col("key").alias("quantile_pct"),
            "row_count",
            col("value").alias("price_ratio"),
        )
    )


def daily_pick_sketches(pick_log: DataFrame) -> DataFrame:
    """Count sized picks and build a sketch of their distinct product-size pairs, per brand and day."""
    return (
        pick_log.filter(col("size_kr").isNotNull())
        .groupBy(brand_key(), to_day("snapshot_at").alias("snap_date"))
        .agg(
            count("*").alias("pick_count"),
            theta_sketch_agg(xxhash64("spu_id", "size_kr"), SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )


def rolling_pick_counts(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute rolling pick counts and approximate distinct product-size counts for each brand and day with picks."""
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("brand_key", date_add("snap_date", "age").alias("snap_date"))
        .agg(
            F.min("age").alias("age"),
            F.sum("pick_count").alias("pick_count"),
            _merged_estimate("sketch").alias("approx_reach"),
        )
        .filter(col("age") == 0)
        .drop("age")
    )


def hot_products(observations: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every product with at least ``min_share`` of all rows. False positives are within 0.14 percentage points.

    Count error is at most 0.1% of all rows. Each task emits one sketch, regardless of product cardinality.
    """
    if min_share <= _UNDERCOUNT_BOUND:
        raise ValueError(f"a share of {min_share} is within the sketch's own error")
    total_rows = observations.groupBy().count().scalar()
    return (
        _with_merge_group(observations.select("spu_id"))
        .groupBy("_merge_group")
        .agg(expr(f"approx_top_k(spu_id, {_LEADERS}, {_COUNTERS})").alias("leaders"))
        .select(inline("leaders"))
        .groupBy(col("item").alias("spu_id"))
        .agg(F.sum("count").alias("approx_rows"))
        .filter(col("approx_rows") >= total_rows * (min_share - _UNDERCOUNT_BOUND))
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_merge_group", floor(spark_partition_id() / _TASKS_PER_MERGE))


def _merged_estimate(sketch_col: str) -> Column:
    return theta_sketch_estimate(theta_union_agg(sketch_col, SKETCH_BITS))

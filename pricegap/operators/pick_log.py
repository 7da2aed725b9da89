"""Summarize the picks saved by previous runs."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
)

from pricegap.functions.money import (
    cn_margin,
    margin_permille,
    permille_to_percent,
    rounded_mean,
)
from pricegap.functions.text import fold
from pricegap.functions.times import to_day

# Picks saved within this interval of the latest pick belong to the same run.
RUN_SPAN = timedelta(minutes=10)


def recent_picks(pick_log: DataFrame, lookback: timedelta = RUN_SPAN) -> DataFrame:
    """Return the picks saved within ``lookback`` of the latest pick."""
    return pick_log.filter(
        col("snapshot_at")
        >= pick_log.agg(F.max("snapshot_at") - lit(lookback)).scalar()
    )


def brand_summary(picks: DataFrame) -> DataFrame:
    """Compute pick count, mean margin percentage and mean prices per brand, ignoring case and trailing spaces."""
    price = col("offer_price")
    resale_price = col("cn_lowest")
    return (
        picks.groupBy(fold("brand").alias("folded"))
        .agg(
            F.min("brand").alias("brand"),
            count("*").alias("pick_count"),
            permille_to_percent(
                rounded_mean(margin_permille(price, resale_price))
            ).alias("avg_cn_margin_pct"),
            rounded_mean(price).cast("bigint").alias("avg_offer_price"),
            rounded_mean(resale_price).cast("bigint").alias("avg_cn_lowest"),
        )
        .drop("folded")
    )


def daily_pick_counts(pick_log: DataFrame) -> DataFrame:
    """Count picks and runs per date, ranked newest first in ``position``. The global window has one row per date."""
    return (
        pick_log.groupBy(to_day("snapshot_at").alias("snap_date"))
        .agg(
            count("*").alias("pick_count"),
            count_distinct("snapshot_at").alias("run_count"),
        )
        .withColumn("position", row_number().over(Window.orderBy(desc("snap_date"))))
        .select("snap_date", "position", "pick_count", "run_count")
    )


def streaks(pick_log: DataFrame) -> DataFrame:
    """Find each streak of consecutive run days on which a product and size was picked."""
    day = to_day("snapshot_at").alias("day")
    # Both the global and the per-key window partitions hold at most one row per calendar day.
    run_days = (
        pick_log.select(day)
        .distinct()
        .withColumn("age", row_number().over(Window.orderBy(desc("day"))))
    )
    daily_picks = (
        pick_log.filter(col("size_kr").isNotNull())
        .groupBy("spu_id", "size_kr", day)
        .agg(F.min(cn_margin()).alias("cn_margin"))
    )
    # Gaps and islands: the number of later run days without the pick is constant within a streak.
    pick_row_number = row_number().over(
        Window.partitionBy("spu_id", "size_kr").orderBy("age")
    )
    return (
        daily_picks.join(broadcast(run_days), "day")
        .withColumn("missed_since", col("age") - pick_row_number)
        .groupBy("spu_id", "size_kr", "missed_since")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            count("*").alias("run_days"),
            F.min("cn_margin").alias("best_cn_margin"),
        )
        .withColumn("still_open", col("missed_since") == 0)
        .drop("missed_since")
    )

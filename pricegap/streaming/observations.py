"""Streaming jobs over the monitor's observations: pick alerts and per-brand metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window

from pricegap.functions.money import cn_margin, is_profitable
from pricegap.functions.text import brand_key
from pricegap.functions.times import to_day
from pricegap.sources import tables
from pricegap.sources.tables import (
    BRAND_STEPS,
    COUNTED_OBSERVATIONS,
    OBSERVATIONS,
    VARIANTS,
)
from pricegap.sources.warehouse import Warehouse
from pricegap.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    read_source_stream,
    format_batch_name,
    run_stream,
    with_event_time,
)
from pricegap.streaming.upserts import KeyedTable

PICK_ALERTS = KeyedTable(tables.PICK_ALERTS, ("sku_id", "alert_date"))

WINDOW_LENGTH = "2 hours"
WINDOW_STEP = "30 minutes"


def aggregate_daily_picks(
    observations: DataFrame, lateness: timedelta | None = None
) -> DataFrame:
    """Return the first and last profitable observation times and the best margin per variant and day.

    Min and max are unaffected by duplicates, so redelivered rows need no deduplication.
    """
    return (
        with_event_time(
            observations.filter(is_profitable()), "observed_at", "seen", lateness
        )
        .groupBy("sku_id", window("seen", "1 day"))
        .agg(
            F.min("observed_at").alias("first_seen_at"),
            F.max("observed_at").alias("last_seen_at"),
            F.min(cn_margin()).alias("best_cn_margin"),
        )
        .withColumn("alert_date", to_day("first_seen_at"))
        .drop("window")
    )


def stream_pick_alerts(
    warehouse: Warehouse, pace: StreamConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert daily picks, enriched with each variant's catalog sales, and return the current alerts."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales = warehouse.read(VARIANTS).select("sku_id", "total_sales")
        PICK_ALERTS.upsert(warehouse, batch_df.join(sales, "sku_id", "left"), batch_id)

    daily_picks = aggregate_daily_picks(
        read_source_stream(warehouse, OBSERVATIONS, pace), pace.lateness
    )
    run_stream(daily_picks, warehouse, PICK_ALERTS.table, write_batch, pace, "update")
    return PICK_ALERTS.read(warehouse)


def stream_brand_windows(
    warehouse: Warehouse, pace: StreamConfig = AVAILABLE_NOW
) -> DataFrame:
    """Count each observation exactly once, even if late or duplicated, and return :func:`aggregate_brand_windows`.

    Deduplicating without a watermark means retaining every ``seq`` indefinitely. That is too much for a state
    store, so processed rows go to a narrow table, from which each batch reads only its own ``seq`` range.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_seq, max_seq = (
            batch_df.agg(agg_func("seq")).scalar() for agg_func in (F.min, F.max)
        )
        processed_df = warehouse.read(COUNTED_OBSERVATIONS, missing_ok=True).filter(
            col("seq").between(min_seq, max_seq)
        )
        new_df = batch_df.distinct().join(processed_df.select("seq"), "seq", "anti")
        new_df = warehouse.append(
            COUNTED_OBSERVATIONS, new_df, format_batch_name(batch_id)
        )
        warehouse.append(
            BRAND_STEPS, _aggregate_window_steps(new_df), format_batch_name(batch_id)
        )

    margin = when((col("offer_price") > 0) & (col("cn_lowest") > 0), cn_margin()).alias(
        "cn_margin"
    )
    observations = read_source_stream(warehouse, OBSERVATIONS, pace).select(
        "seq", "observed_at", brand_key(), "in_stock", margin
    )
    run_stream(observations, warehouse, BRAND_STEPS, write_batch, pace)
    return aggregate_brand_windows(warehouse)


def aggregate_brand_windows(warehouse: Warehouse) -> DataFrame:
    """Roll up the stored per-step sums into sliding-window volume, stock and average margin per brand."""
    return (
        warehouse.read(BRAND_STEPS, missing_ok=True)
        .groupBy(
            window("step_start", WINDOW_LENGTH, WINDOW_STEP)["start"].alias(
                "window_start"
            ),
            "brand_key",
        )
        .agg(
            F.sum("observation_count").alias("observation_count"),
            F.sum("in_stock_count").alias("in_stock_count"),
            (F.sum("margin_sum").cast("double") / F.sum("margin_count")).alias(
                "avg_cn_margin"
            ),
        )
    )


def _aggregate_window_steps(observations: DataFrame) -> DataFrame:
    return observations.groupBy(
        window("observed_at", WINDOW_STEP)["start"].alias("step_start"), "brand_key"
    ).agg(
        count("*").alias("observation_count"),
        count_if("in_stock").alias("in_stock_count"),
        F.sum("cn_margin").alias("margin_sum"),
        count("cn_margin").alias("margin_count"),
    )

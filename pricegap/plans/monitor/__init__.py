"""Queries on changes in price and stock."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from pricegap.functions.changes import (
    PREVIOUS_FIELDS,
    STATE_FIELDS,
    format_change_message,
    is_change,
)
from pricegap.jobs import monitor as jobs
from pricegap.jobs.offers import OFFER_VIEW
from pricegap.operators import monitor, picks
from pricegap.operators.monitor import CYCLE_KEY_COLUMNS, KEY_COLUMNS
from pricegap.sources.tables import OBSERVATIONS, PRICE_HISTORY, PRODUCTS, VARIANTS
from pricegap.sources.warehouse import Source, Warehouse, read


def market_intersection(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monitored variants: those that have a size and are listed in both markets."""
    products_df, variants_df = (
        read(spark, source, table) for table in (PRODUCTS, VARIANTS)
    )
    item_cols = ("sku_id", "spu_id", "style_id", "brand", "item_name", "size_kr")
    return picks.market_intersection(
        products_df, variants_df, OFFER_VIEW.of(spark, source)
    ).select(
        *item_cols, "cn_lowest", "est_payout", "goods_no", "offer_price", "in_stock"
    )


def latest_price_state(
    spark: SparkSession, source: Source, products: Sequence[int | str] = ()
) -> DataFrame:
    """Return the next cycle's baseline state per product and size, optionally filtered to the IDs in ``products``.

    If a monitor is running, this reads its saved states and the latest history batches instead of the full history.
    """
    states_df = jobs.STATE_VIEW.of(spark, source).filter(isnotnull("size_kr"))
    if products:
        states_df = states_df.filter(col("spu_id").isin(*map(int, products)))
    return states_df.select(
        *KEY_COLUMNS, "seq", "snapshot_at", "goods_no", *STATE_FIELDS
    )


def monitor_cycle(spark: SparkSession, source: Source) -> DataFrame:
    """Run one monitor cycle, send its alerts and return the appended initial states and changes."""
    warehouse = Warehouse.scratch(spark, source)
    appended_df = jobs.run_cycle(warehouse, datetime.now()).appended
    jobs.send_pending_alerts(warehouse)
    return appended_df.select(
        *KEY_COLUMNS, "kind", "sku_id", "goods_no", *STATE_FIELDS, *PREVIOUS_FIELDS
    )


def monitor_first_cycle(spark: SparkSession, source: Source) -> DataFrame:
    """Initialize the monitor from both markets' current data, without alerts, and return the saved initial states."""
    appended_df = jobs.run_cycle(
        Warehouse.scratch(spark, source), datetime.now(), quiet=True
    ).appended
    metric_cols = (
        "cn_lowest",
        "est_payout",
        "avg_30_day",
        "total_sales",
        "offer_price",
    )
    return appended_df.select(
        *KEY_COLUMNS,
        "style_id",
        "brand",
        "item_name",
        "goods_no",
        *metric_cols,
        "in_stock"
    )


def monitor_seed(spark: SparkSession, source: Source) -> DataFrame:
    """Seed and return an initial state for each observed product and size that has no history."""
    initial_states_df = jobs.seed_history(Warehouse.scratch(spark, source))
    price_cols = ("cn_lowest", "est_payout", "offer_price")
    return initial_states_df.select(
        *KEY_COLUMNS, "style_id", "goods_no", *price_cols, "in_stock", "snapshot_at"
    )


def change_detect(spark: SparkSession, source: Source) -> DataFrame:
    """Return the observations that differ from the price history as of their timestamp."""
    return monitor.differences_from_history(
        read(spark, source, OBSERVATIONS), read(spark, source, PRICE_HISTORY)
    )


def change_replay(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild and return the price history by replaying all observations."""
    history_df = jobs.replay_history(
        Warehouse.scratch(spark, source)
    ).withColumnRenamed("snapshot_at", "observed_at")
    return history_df.select(
        *CYCLE_KEY_COLUMNS, "seq", "kind", *STATE_FIELDS, *PREVIOUS_FIELDS
    )


def change_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return an alert message for every change in the observations."""
    changes_df = monitor.replay_cycles(
        read(spark, source, OBSERVATIONS), keep=is_change()
    )
    return changes_df.select(
        *CYCLE_KEY_COLUMNS, format_change_message().alias("message")
    )


def change_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the checked and changed records in each observed cycle."""
    return monitor.cycle_summary(
        monitor.replay_cycles(read(spark, source, OBSERVATIONS)), "observed_at"
    )


def monitor_key_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find product and size keys whose colour variants conflict and so cannot share a single state."""
    return monitor.key_conflicts(read(spark, source, OBSERVATIONS))


def monitor_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps where a product and size was not observed for more than four monitor intervals."""
    return monitor.find_observation_gaps(
        read(spark, source, OBSERVATIONS), 4 * jobs.INTERVAL
    )

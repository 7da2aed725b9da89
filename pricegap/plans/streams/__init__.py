"""Queries that run a stream over all available input files and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricegap.functions.changes import PREVIOUS_FIELDS, STATE_FIELDS
from pricegap.operators.monitor import KEY_COLUMNS
from pricegap.sources.warehouse import Source, Warehouse
from pricegap.streaming import changes, exports, observations, retail


def monitor_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Return the initial states (seeds) and changes detected in the observations, processed in arrival order."""
    history = changes.stream_changes(Warehouse.scratch(spark, source))
    observed_at = col("snapshot_at").alias("observed_at")
    return history.select(
        "seq", *KEY_COLUMNS, observed_at, "kind", *STATE_FIELDS, *PREVIOUS_FIELDS
    )


def monitor_stream_state(spark: SparkSession, source: Source) -> DataFrame:
    """Run the change stream and read the final state of each product and size from its state store."""
    warehouse = Warehouse.scratch(spark, source)
    changes.stream_changes(warehouse)
    return changes.read_state_store(warehouse)


def pick_alert_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Return the variants observed at a profitable price on each day."""
    return observations.stream_pick_alerts(Warehouse.scratch(spark, source))


def observation_window_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate observations, stock and price gap per brand over two-hour windows that slide every 30 minutes."""
    return observations.stream_brand_windows(Warehouse.scratch(spark, source))


def offer_upsert_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current offer for each style, with its latest lookup time and lookup count."""
    offers = retail.stream_offers(Warehouse.scratch(spark, source))
    checked_at = col("updated_at").alias("checked_at")
    return offers.select(
        "style_key",
        "goods_no",
        "price",
        "in_stock",
        "found_at",
        checked_at,
        "lookup_count",
    )


def lookup_stock_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Join matched searches to the listing visits that followed them."""
    return retail.stream_stocked_listings(Warehouse.scratch(spark, source))


def export_ingest_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest the exports into a cleaned table and return the number of rows read and kept per export."""
    return exports.stream_exports(Warehouse.scratch(spark, source))

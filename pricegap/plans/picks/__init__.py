"""Queries on current picks, saved picks and the dashboard feed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from pricegap.functions.money import margin_columns, pick_reason
from pricegap.jobs import layout
from pricegap.jobs import picks as jobs
from pricegap.jobs.offers import OFFER_VIEW
from pricegap.operators import feed, offers, pick_log, picks, sketches
from pricegap.operators.timeline import latest_day
from pricegap.session import checkpoint
from pricegap.sources.tables import FEED, OFFER_LOG, PICK_LOG, PRODUCTS, VARIANTS
from pricegap.sources.warehouse import Source, Warehouse, read

# Default publication timestamps for feed_publication.
PUBLICATION_TIMES = ("2025-03-27 09:45:00", "2025-04-02 13:05:00")

_MARGIN_COLUMNS = ("margin", "margin_pct", "cn_margin", "cn_margin_pct")
_PICK_ITEM_COLUMNS = ("sku_id", "spu_id", "style_id", "brand", "item_name", "size_kr")
_PICK_COLUMNS = (
    *_PICK_ITEM_COLUMNS,
    "est_payout",
    "cn_lowest",
    "avg_30_day",
    "total_sales",
    "offer_price",
    "goods_no",
    *_MARGIN_COLUMNS,
)


def current_picks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the currently profitable variants with their margins and pick reason, without writing anything."""
    return _find_current_picks(spark, source).select(
        *_PICK_COLUMNS, pick_reason().alias("pick_reason")
    )


def bucketed_picks(
    spark: SparkSession, source: Source, shard_rows: int = layout.SHARD_ROWS
) -> DataFrame:
    """Write a bucketed copy of the catalog and compute :func:`current_picks` from it without shuffling variants."""
    warehouse = Warehouse.scratch(spark, source)
    layout.bucket_catalog(warehouse, shard_rows=shard_rows)
    joined_df = layout.join_catalog_with_offers(warehouse, OFFER_VIEW.of(spark, source))
    return picks.filter_profitable(joined_df).select(
        *_PICK_COLUMNS, pick_reason().alias("pick_reason")
    )


def pick_run(spark: SparkSession, source: Source) -> DataFrame:
    """Save the current picks to the pick log and return the saved rows."""
    return jobs.run_picks(
        Warehouse.scratch(spark, source), datetime.now()
    ).picks.select(*_PICK_COLUMNS)


def pick_dry_run(spark: SparkSession, source: Source) -> DataFrame:
    """Count the picks at each fee level from 30% down to 0%."""
    return picks.count_at_fee_levels(
        *_read_catalog(spark, source), OFFER_VIEW.of(spark, source)
    )


def picks_over_offer_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return every logged offer, regardless of age, that qualifies as a pick at current resale prices."""
    picks_df = picks.find_historical_picks(
        *_read_catalog(spark, source), read(spark, source, OFFER_LOG)
    )
    price_cols = ("offer_price", "cn_lowest", "cn_margin")
    return picks_df.select(
        "sku_id",
        "offer_seq",
        "spu_id",
        "style_id",
        "size_kr",
        "goods_no",
        *price_cols,
        "updated_at"
    )


def picks_size_in_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current picks with the retailer's stock status for each pick's size."""
    picks_df = picks.with_size_status(_find_current_picks(spark, source))
    return picks_df.select(
        "sku_id",
        "spu_id",
        "size_kr",
        "goods_no",
        "offer_price",
        "cn_margin",
        "size_status",
    )


def pick_warnings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current picks with warnings to review before buying."""
    offer_log_df = read(spark, source, OFFER_LOG)
    current_offers_df = checkpoint(offers.current_offers(offer_log_df))
    picks_df = picks.with_warnings(
        picks.find_picks(*_read_catalog(spark, source), current_offers_df),
        current_offers_df,
        offer_log_df,
    )
    warnings = array_join("warnings", ",").alias("warnings")
    return picks_df.select(
        "sku_id", "spu_id", "size_kr", "goods_no", "cn_margin", warnings
    )


def top_picks_per_brand(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten picked products per brand."""
    top_products_df = picks.best_products_per_brand(_find_current_picks(spark, source))
    price_cols = ("offer_price", "cn_lowest", "cn_margin")
    return top_products_df.select(
        "brand_key",
        "position",
        "spu_id",
        "sku_id",
        "size_kr",
        *price_cols,
        "picked_variants"
    )


def purchase_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Select the picks to buy on a budget of 10% of the total cost of all picks."""
    return picks.plan_purchases(_find_current_picks(spark, source))


def stale_offers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stale offers that should be refreshed before buying, with their pick counts."""
    return picks.with_pick_counts(
        offers.stale_offers(read(spark, source, OFFER_LOG)),
        _find_current_picks(spark, source),
    )


def brand_coverage_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Report each brand's product drop-off at every stage from catalog to pick."""
    return picks.coverage_funnel(
        *_read_catalog(spark, source), read(spark, source, OFFER_LOG)
    )


def pick_margins(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the margins and reason for every saved pick from its saved prices."""
    saved_picks_df = read(spark, source, PICK_LOG).withColumns(margin_columns())
    return saved_picks_df.select(
        "pick_id", *_MARGIN_COLUMNS, pick_reason().alias("pick_reason")
    )


def pick_brand_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the latest run's picks by brand."""
    return pick_log.brand_summary(pick_log.recent_picks(read(spark, source, PICK_LOG)))


def pick_history(spark: SparkSession, source: Source) -> DataFrame:
    """Count the saved picks and runs per day."""
    return pick_log.daily_pick_counts(read(spark, source, PICK_LOG))


def pick_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Count the consecutive run days on which each product and size was picked."""
    return pick_log.streaks(read(spark, source, PICK_LOG))


def approx_weekly_pick_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Store a sketch per brand and day, and use them to estimate distinct pick counts for each trailing week."""
    return sketches.rolling_pick_counts(
        jobs.store_pick_sketches(Warehouse.scratch(spark, source))
    )


def dashboard_feed_export(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the dashboard's JSON feed and read it back."""
    warehouse = Warehouse.scratch(spark, source)
    jobs.publish_feed(warehouse)
    return warehouse.read(FEED)


def feed_publication(
    spark: SparkSession, source: Source, times: Sequence[str] = PUBLICATION_TIMES
) -> DataFrame:
    """Publish the feed for each timestamp in ``times``, in order, and return the resulting feed status."""
    warehouse = Warehouse.scratch(spark, source)
    for timestamp in times:
        jobs.publish_feed(warehouse, published_at=datetime.fromisoformat(timestamp))
    return jobs.get_feed_status(warehouse)


def feed_search(
    spark: SparkSession,
    source: Source,
    searches: dict[str, feed.SearchFilter] | None = None,
) -> DataFrame:
    """Return the feed rows matching each named search. The defaults filter by date, by brand and text, and by text."""
    searches = searches or {
        "latest": feed.SearchFilter(
            snap_date=latest_day(read(spark, source, PICK_LOG), "snapshot_at").cast(
                "string"
            )
        ),
        "brand_text": feed.SearchFilter(brand="Zorvane", text="RUNNER"),
        "text": feed.SearchFilter(text="0-0"),
    }
    output_cols = (
        "snap_date",
        "spu_id",
        "style_id",
        "brand",
        "size_kr",
        "display_name",
        "offer_price",
        "cn_lowest",
    )
    return feed.search_feed(_build_feed(spark, source), searches).select(
        "search_name", *output_cols, "match_count"
    )


def feed_sorted(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feed rows with their display position on the dashboard, for pagination."""
    ranked_df = feed.with_display_position(_build_feed(spark, source))
    return ranked_df.select(
        "position",
        *feed.DISPLAY_ORDER,
        "snap_date",
        "spu_id",
        "offer_name",
        "offer_price",
        "cn_lowest"
    )


def brand_facets(spark: SparkSession, source: Source) -> DataFrame:
    """Return the options for the dashboard's brand filter."""
    return feed.brand_facets(read(spark, source, PICK_LOG))


def _read_catalog(spark: SparkSession, source: Source) -> tuple[DataFrame, DataFrame]:
    return read(spark, source, PRODUCTS), read(spark, source, VARIANTS)


def _find_current_picks(spark: SparkSession, source: Source) -> DataFrame:
    return picks.find_picks(*_read_catalog(spark, source), OFFER_VIEW.of(spark, source))


def _build_feed(spark: SparkSession, source: Source) -> DataFrame:
    return feed.build_feed(
        read(spark, source, PICK_LOG), jobs.NAME_VIEW.of(spark, source)
    )

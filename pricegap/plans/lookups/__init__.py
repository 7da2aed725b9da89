"""Queries on retail lookups: the worklist, parsed pages and resulting offers."""

from pyspark.sql import DataFrame, SparkSession

from pricegap.functions.sizes import entry_count, sizes_as_json
from pricegap.functions.text import style_key
from pricegap.functions.times import is_on_day
from pricegap.jobs import offers as jobs
from pricegap.operators import discovery, lookups, offers, worklist
from pricegap.sources.tables import (
    LISTING_COLUMNS,
    OFFER_LOG,
    OFFERS,
    OPTION_PAYLOADS,
    PRODUCTS,
    SEARCH_PAGES,
    VARIANTS,
)
from pricegap.sources.warehouse import Source, Warehouse, read


def lookup_worklist(
    spark: SparkSession, source: Source, price_floor: int = 0
) -> DataFrame:
    """Return the styles still pending lookup on the offer log's latest day."""
    products_df, variants_df, offer_log_df = (
        read(spark, source, table) for table in (PRODUCTS, VARIANTS, OFFER_LOG)
    )
    return worklist.build_worklist(
        products_df,
        variants_df,
        offer_log_df,
        jobs.get_last_run_date(offer_log_df),
        price_floor,
    )


def worklist_batch(
    spark: SparkSession, source: Source, size: int = 100, price_floor: int = 50_000
) -> DataFrame:
    """Return the next batch of styles for the page fetcher, excluding any with a variant below ``price_floor``."""
    return worklist.next_batch(lookup_worklist(spark, source, price_floor), size)


def search_cards_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the product cards from all stored search pages."""
    return lookups.parse_search_cards(read(spark, source, SEARCH_PAGES))


def listing_match(spark: SparkSession, source: Source) -> DataFrame:
    """Return the listing that matches each search page's style, if there is one."""
    return lookups.listing_matches(read(spark, source, SEARCH_PAGES)).drop("fetched_at")


def size_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stock per size for each fetch of a listing."""
    return lookups.size_stock(read(spark, source, OPTION_PAYLOADS))


def stock_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize stock as one row per fetch of a listing."""
    return lookups.stock_summary(read(spark, source, OPTION_PAYLOADS))


def offer_records(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each stored search page into an offer record or a not-found marker."""
    outcomes_df = lookups.lookup_outcomes(read(spark, source, SEARCH_PAGES))
    records_df = lookups.offer_records(
        outcomes_df, read(spark, source, OPTION_PAYLOADS)
    )
    return records_df.select("lookup_id", "style_id", *_offer_record_columns())


def match_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize lookup outcomes per day."""
    outcomes_df = lookups.lookup_outcomes(read(spark, source, SEARCH_PAGES))
    return lookups.daily_outcomes(outcomes_df, read(spark, source, OPTION_PAYLOADS))


def offer_lookup_run(spark: SparkSession, source: Source) -> DataFrame:
    """Run the pending lookups for the offer log's latest day and return the appended records."""
    appended_df = jobs.run_lookups(Warehouse.scratch(spark, source)).appended
    return appended_df.select(style_key(), "lookup_id", *_offer_record_columns())


def offer_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Build the offers table from the log's completed days, upsert the latest day and return the table."""
    warehouse = Warehouse.scratch(spark, source)
    offer_log_df = warehouse.read(OFFER_LOG)
    is_latest_day = is_on_day("updated_at", jobs.get_last_run_date(offer_log_df))
    jobs.upsert_offers(warehouse, offer_log_df.filter(~is_latest_day))
    jobs.upsert_offers(warehouse, offer_log_df.filter(is_latest_day))
    return warehouse.read(OFFERS).select(
        "style_key", "found", *LISTING_COLUMNS, "in_stock", "updated_at"
    )


def sizes_to_json(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize each logged stock list to JSON, for data stores without an array type."""
    return read(spark, source, OFFER_LOG).select(
        "seq", "goods_no", sizes_as_json("sizes").alias("sizes_json")
    )


def stockout_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stockout periods for each listing and size."""
    return offers.stockout_periods(read(spark, source, OFFER_LOG))


def retail_price_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return all retail price changes, including those of listings whose sizes are not monitored."""
    return offers.price_changes(read(spark, source, OFFER_LOG))


def _offer_record_columns() -> list:
    return [
        "found",
        *LISTING_COLUMNS,
        entry_count("sizes").alias("size_count"),
        "in_stock",
        "updated_at",
    ]


def listing_discovery(spark: SparkSession, source: Source) -> DataFrame:
    """Find listings whose title contains a catalog style on any stored page, including searches for other styles."""
    return discovery.discover_listings(
        read(spark, source, PRODUCTS), read(spark, source, SEARCH_PAGES)
    )

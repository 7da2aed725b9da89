"""Build, search and sort the dashboard's feed of picks."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    substring,
    when,
    xxhash64,
)

from pricegap.functions.text import fold, coalesce_empty
from pricegap.functions.times import to_day
from pricegap.operators.ordering import with_position, with_rank
from pricegap.operators.skew import grid_join
from pricegap.sources.tables import FEED

MARKET_SEARCH_URL = "https://market.example/search?keyword="
LISTING_URL = "https://shop.example/products/"
DISPLAY_NAME_LENGTH = 50
DISPLAY_ORDER = ("brand", "style_id", "size_kr")

_PICK_COLUMNS = list(
    FEED.without("offer_name", "snap_date", "market_link", "offer_link").columns
)


@dataclass(frozen=True)
class SearchFilter:
    """Optional dashboard filters: exact date, exact brand and search text."""

    snap_date: Column | str | None = None
    brand: str | None = None
    text: str | None = None

    def matches(self) -> Column:
        """Build the predicate. Text is a case-insensitive substring match on ``style_id`` or ``item_name``."""
        condition = lit(True)
        if self.snap_date is not None:
            condition &= col("snap_date") == self.snap_date
        if self.brand is not None:
            condition &= col("brand") == self.brand
        if self.text:
            text = lower(lit(self.text))
            condition &= lower("style_id").contains(text) | lower("item_name").contains(
                text
            )
        return condition


def listing_names(offer_log: DataFrame) -> DataFrame:
    """Return the distinct ``goods_no`` and ``product_name`` pairs from log rows or previous results."""
    return (
        offer_log.select("goods_no", "product_name")
        .filter(isnotnull("goods_no"))
        .distinct()
    )


def build_feed(
    pick_log: DataFrame,
    names: DataFrame,
    market_url: str = MARKET_SEARCH_URL,
    listing_url: str = LISTING_URL,
) -> DataFrame:
    """Join each day's distinct picks to their :func:`listing_names`, fill nulls and add links.

    Both sides are deduplicated before the join, so reruns and repeated lookups cause no fan-out.
    """
    picks = pick_log.select(
        *_PICK_COLUMNS, to_day("snapshot_at").alias("snap_date")
    ).distinct()
    return (
        grid_join(
            picks,
            names.withColumnRenamed("product_name", "offer_name"),
            "goods_no",
            "left",
        )
        .fillna("")
        .fillna(0)
        .fillna(False)
        .withColumns(
            {
                "snap_date": col("snap_date").cast("string"),
                "market_link": concat(lit(market_url), "style_id"),
                "offer_link": concat(lit(listing_url), "goods_no"),
            }
        )
        .select(*FEED.columns)
    )


def search_feed(feed: DataFrame, searches: Mapping[str, SearchFilter]) -> DataFrame:
    """Return the rows matching each named search, with a ``display_name`` and the search's ``match_count``."""
    search_names = array(
        *(when(search.matches(), name) for name, search in searches.items())
    )
    matches = (
        feed.withColumn("search_name", search_names)
        .withColumn("search_name", explode("search_name"))
        .filter(col("search_name").isNotNull())
    )
    # One row per search, so small enough to broadcast.
    match_counts = matches.groupBy("search_name").agg(count("*").alias("match_count"))
    name = when(col("offer_name") != "", col("offer_name")).otherwise(col("item_name"))
    return matches.join(broadcast(match_counts), "search_name").withColumn(
        "display_name", substring(name, 1, DISPLAY_NAME_LENGTH)
    )


def sort_for_display(feed: DataFrame) -> DataFrame:
    """Sort the feed for writing. The trailing sort keys let Spark split tied rows across range partitions."""
    return feed.orderBy(*map(fold, DISPLAY_ORDER), "snap_date", xxhash64(*feed.columns))


def with_display_position(feed: DataFrame) -> DataFrame:
    """Add each row's rank in display order as ``position``; ties share a rank."""
    sort_keys = {f"_sort_{name}": fold(name) for name in DISPLAY_ORDER}
    return with_rank(feed.withColumns(sort_keys), list(sort_keys)).drop(*sort_keys)


def brand_facets(pick_log: DataFrame) -> DataFrame:
    """Return the feed's distinct brand spellings, numbered in lexicographic order."""
    brands = pick_log.select(coalesce_empty("brand").alias("brand")).distinct()
    return with_position(brands, "brand").withColumn(
        "position", col("position").cast("int")
    )

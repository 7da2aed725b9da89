"""Transform stored search pages and listing visits into offer records.

Pages and responses are parsed map-side, so only the few extracted fields are shuffled. The parsers are
wrapped in generator expressions to keep predicate pushdown from duplicating them in downstream filters.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    inline,
    inline_outer,
    isnull,
    lit,
    posexplode,
    transform,
    when,
)

from pricegap.functions import cards
from pricegap.functions.payloads import allow_duplicate_json_keys, parse_stock_by_size
from pricegap.functions.sizes import (
    any_available,
    entry_count,
    filter_sizes_by_availability,
)
from pricegap.functions.text import fold, coalesce_empty, style_key
from pricegap.functions.times import is_on_day, start_of_day
from pricegap.operators.skew import first_per_key
from pricegap.operators.timeline import join_next_within
from pricegap.sources.tables import LISTING_COLUMNS

# A visit is attributed to a search if it follows within this interval.
MAX_VISIT_DELAY = timedelta(minutes=10)

FOUND = "found"
NOT_FOUND = "not_found"
ERROR = "error"

_SEARCH_COLUMNS = ("lookup_id", "style_id", "fetched_at")


def filter_searches_by_day(pages: DataFrame, day: date) -> DataFrame:
    return pages.filter(is_on_day("fetched_at", day))


def filter_visits_by_search_day(payloads: DataFrame, day: date) -> DataFrame:
    """Return the visits attributable to a search on ``day``, including those just after midnight."""
    cutoff = start_of_day(day + timedelta(days=1)) + lit(MAX_VISIT_DELAY)
    return payloads.filter(col("fetched_at").between(start_of_day(day), cutoff))


def parse_search_cards(pages: DataFrame) -> DataFrame:
    """Parse pages into one row per card, with its ``position`` and its fields as strings."""
    return (
        pages.select(
            "lookup_id", "style_id", posexplode(cards.extract_card_elements("html"))
        )
        .withColumn("position", col("pos") + 1)
        .select(
            "lookup_id",
            "position",
            "style_id",
            inline(array(cards.parse_card_fields(col("col")))),
        )
    )


def listing_matches(
    pages: DataFrame, max_cards: int = cards.MAX_CARDS_TO_CHECK
) -> DataFrame:
    """Return the first listing matching the searched style, if any, in each page's top ``max_cards`` cards."""
    matches = inline(cards.find_matching_cards("html", col("style_id"), max_cards))
    return _with_listing(pages.select(*_SEARCH_COLUMNS, matches))


def lookup_outcomes(pages: DataFrame) -> DataFrame:
    """Classify each page's ``outcome``, populating the listing columns when it is ``found``.

    A failed fetch or an unparseable number is an ``error``. Errors are not recorded, so they are retried.
    """
    html = col("html")
    matches = when(
        ~cards.is_no_results_page(html),
        cards.find_matching_cards(html, col("style_id")),
    )
    search_results = pages.select(
        *_SEARCH_COLUMNS, html.isNull().alias("failed"), inline_outer(matches)
    )
    has_parse_error = exists(array(*cards.CARD_NUMERIC_FIELDS), isnull)
    outcome = (
        when(col("failed"), ERROR)
        .when(col("position").isNull(), NOT_FOUND)
        .when(has_parse_error, ERROR)
        .otherwise(FOUND)
    )
    return (
        _with_listing(search_results)
        .withColumn("outcome", outcome)
        .withColumns(
            {name: when(col("outcome") == FOUND, col(name)) for name in LISTING_COLUMNS}
        )
        .drop("failed", "position")
    )


def _with_listing(matched_cards: DataFrame) -> DataFrame:
    element = col("element")
    fields = when(element.isNotNull(), array(cards.parse_card_fields(element)))
    return matched_cards.select(
        "*", inline_outer(transform(fields, cards.listing_of))
    ).drop("element")


def parse_visit_stock(payloads: DataFrame) -> DataFrame:
    """Parse each visit's stock per size into a ``sizes`` array, or null if the responses are invalid."""
    sizes = explode(array(parse_stock_by_size("options_json", "inventory_json")))
    return allow_duplicate_json_keys(payloads).select(
        "visit_id", "goods_no", "fetched_at", sizes.alias("sizes")
    )


def size_stock(payloads: DataFrame) -> DataFrame:
    """Explode stock into one row per visit and size, numbered in listing order."""
    return (
        parse_visit_stock(payloads)
        .select("visit_id", "goods_no", posexplode("sizes"))
        .select("visit_id", (col("pos") + 1).alias("position"), "goods_no", "col.*")
    )


def stock_summary(payloads: DataFrame, max_sizes: int = 5) -> DataFrame:
    """Summarize each visit with an in-stock flag, its first available sizes and size counts by availability."""
    available_sizes = filter_sizes_by_availability("sizes", True)
    return parse_visit_stock(payloads).select(
        "visit_id",
        "goods_no",
        any_available("sizes").alias("in_stock"),
        coalesce_empty(array_join(F.slice(available_sizes, 1, max_sizes), ",")).alias(
            "first_sizes"
        ),
        entry_count(available_sizes).alias("available_count"),
        entry_count(filter_sizes_by_availability("sizes", False)).alias(
            "sold_out_count"
        ),
        entry_count(filter_sizes_by_availability("sizes", None)).alias("unknown_count"),
    )


def with_stock(outcomes: DataFrame, payloads: DataFrame) -> DataFrame:
    """Add ``sizes`` and ``in_stock`` from the first visit to the listing after each search."""
    joined = join_next_within(
        outcomes,
        parse_visit_stock(payloads),
        "goods_no",
        "fetched_at",
        "visit_id",
        MAX_VISIT_DELAY,
    )
    return joined.withColumn("in_stock", any_available("sizes"))


def offer_records(outcomes: DataFrame, payloads: DataFrame) -> DataFrame:
    """Convert outcomes to offer-log records: full offers and not-found markers. Errors are dropped."""
    return with_stock(outcomes.filter(col("outcome") != ERROR), payloads).select(
        "lookup_id",
        "style_id",
        (col("outcome") == FOUND).alias("found"),
        *LISTING_COLUMNS,
        "sizes",
        "in_stock",
        col("fetched_at").alias("updated_at"),
    )


def first_successful_outcomes(outcomes: DataFrame, styles: DataFrame) -> DataFrame:
    """Return the earliest non-error outcome for each ``style_key`` in ``styles``, whose keys must be distinct."""
    successful = outcomes.filter(col("outcome") != ERROR).select("*", style_key())
    return first_per_key(successful, "style_key", "fetched_at", "lookup_id").join(
        styles.select("style_key"), "style_key"
    )


def daily_outcomes(outcomes: DataFrame, payloads: DataFrame) -> DataFrame:
    """Count lookups, distinct styles and outcomes per search date."""
    outcome = col("outcome")
    return (
        with_stock(outcomes, payloads)
        .groupBy(col("fetched_at").cast("date").alias("fetch_date"))
        .agg(
            count("*").alias("searched"),
            count_distinct(fold("style_id")).alias("styles"),
            count_if(outcome == FOUND).alias("found_count"),
            count_if("in_stock").alias("in_stock_count"),
            count_if(outcome == NOT_FOUND).alias("marker_count"),
            count_if(outcome == ERROR).alias("error_count"),
        )
    )

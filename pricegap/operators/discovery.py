"""Match catalog styles to listings across all fetched search pages, regardless of the style searched for."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    count,
    inline,
    isnotnull,
    posexplode,
    some,
    struct,
    upper,
    when,
)

from pricegap.functions import cards
from pricegap.functions.binding import let
from pricegap.functions.records import make_struct
from pricegap.functions.text import fold, fold_known
from pricegap.operators.containment import containment_join
from pricegap.operators.skew import skew_join
from pricegap.session import checkpoint


def catalog_styles(products: DataFrame) -> DataFrame:
    """Return distinct ``style_key`` values in manufacturer code format: ASCII letters and digits, with optional hyphens."""
    keys = products.select(fold_known("style_id").alias("style_key")).distinct()
    return keys.filter(col("style_key").rlike(r"\A-*+[A-Z0-9][A-Z0-9-]*+\z"))


def discover_listings(products: DataFrame, pages: DataFrame) -> DataFrame:
    """Match each catalog style to every listing whose title contains it on any search result card.

    ``card_count`` is the number of matching cards, and ``own_search`` is true if any came from a search for that style.
    Name, price and timestamp come from the latest card, with ties broken by ``lookup_id``, then by topmost page position.

    Each page is parsed once, and each distinct title is searched once.
    """
    card_counts = checkpoint(_count_listing_cards(pages))
    title = col("product_name")
    style = col("style_key")
    # Matching compares both lowercase and uppercase forms, and letters such as U+00DF map to ASCII in only one of them.
    normalized_titles = array_distinct(
        array(
            cards.normalize_for_matching(title),
            cards.normalize_for_matching(upper(title)),
        )
    )
    titles = (
        card_counts.select(title)
        .distinct()
        .withColumn("searched", array_join(normalized_titles, " "))
    )
    codes = catalog_styles(products).withColumn(
        "code", cards.normalize_for_matching(style)
    )
    matches = containment_join(titles, "searched", codes, "code", "[a-z0-9]").filter(
        cards.title_contains_style(title, style)
    )
    return (
        skew_join(card_counts, matches.select(title, style), "product_name")
        .groupBy(style, "goods_no")
        .agg(
            F.sum("card_count").alias("card_count"),
            some(style.eqNullSafe(col("own_style"))).alias("own_search"),
            F.max(struct("recency", title, "price")).alias("latest"),
        )
        .select("*", "latest.product_name", "latest.price", "latest.recency.seen_at")
        .drop("latest")
    )


def _count_listing_cards(pages: DataFrame) -> DataFrame:
    """Count cards by listing, title and ``own_style`` (the searched style if the title contains it, otherwise null)."""
    title = col("product_name")
    query_style = fold("style_id")
    listing = let(cards.parse_card_fields(col("element")), cards.listing_of)
    recency = make_struct(
        seen_at=col("fetched_at"), lookup_id=col("lookup_id"), height=-col("place")
    )
    return (
        pages.select(
            "*",
            posexplode(cards.extract_card_elements("html")).alias("place", "element"),
        )
        .select("style_id", recency.alias("recency"), inline(array(listing)))
        .filter(isnotnull("goods_no"))
        .groupBy(
            "goods_no",
            title,
            when(cards.title_contains_style(title, query_style), query_style).alias(
                "own_style"
            ),
        )
        .agg(
            count("*").alias("card_count"),
            F.max(struct("recency", "price")).alias("latest"),
        )
        .select("goods_no", title, "own_style", "card_count", "latest.*")
    )

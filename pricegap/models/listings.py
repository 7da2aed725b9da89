"""Rank a search page's cards to cross-check the substring matching rule.

The rule misses titles that have a space in the style code or appear after the fifth card, and it accepts
accessories whose code only starts with the style code. The model combines the rule with a full code match,
the product's name and brand, and the card's position. It is trained on pages containing a listing that the
offer log has already matched to the searched style.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    col,
    concat,
    isnotnull,
    lit,
    lower,
    max_by,
    regexp_replace,
    rlike,
    some,
    split,
    struct,
    try_divide,
    when,
)

from pricegap.functions.cards import (
    MAX_CARDS_TO_CHECK,
    LISTING_URL_PATTERN,
    clean_listing_title,
    title_contains_style,
)
from pricegap.functions.records import coalesce_false, coalesce_zero
from pricegap.functions.text import first_match, fold, style_key, words
from pricegap.models.regression import LinearScore, fit_logistic
from pricegap.operators.lookups import parse_search_cards
from pricegap.operators.skew import first_per_key, skew_join
from pricegap.session import checkpoint

FEATURES = (
    "has_code",
    "rule_only",
    "repeats_code",
    "name_overlap",
    "same_brand",
    "is_leading",
)
ACCEPT_THRESHOLD = 0.5


def extract_card_features(pages: DataFrame, products: DataFrame) -> DataFrame:
    """Compute features for every card. Each window partition is one page, which already fit in a single value."""
    styles = first_per_key(
        products.select("*", style_key()), "style_key", "spu_id"
    ).select(
        "style_key",
        words("item_name").alias("name"),
        fold("brand").alias("product_brand"),
    )
    cards = parse_search_cards(pages).select(
        "lookup_id",
        "position",
        "style_id",
        style_key(),
        "brand",
        clean_listing_title(col("alt")).alias("product_name"),
        first_match("href", LISTING_URL_PATTERN).alias("goods_no"),
    )
    title = col("product_name")
    style_id = col("style_id")
    shared_word_count = array_size(array_intersect("name", words(title)))
    preceding_window = (
        Window.partitionBy("lookup_id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        skew_join(cards, styles, "style_key", "left")
        .withColumns(
            {
                "has_code": _contains_style_code(title, style_id),
                "rule_matches": title_contains_style(title, style_id),
                "name_overlap": coalesce_zero(
                    F.round(try_divide(shared_word_count, array_size("name")), 1)
                ),
                "same_brand": coalesce_false(fold("brand") == col("product_brand")),
                "is_leading": col("position") <= MAX_CARDS_TO_CHECK,
            }
        )
        .drop("name", "brand", "product_brand")
        .withColumns(
            {
                "rule_only": col("rule_matches") & ~col("has_code"),
                "repeats_code": col("has_code")
                & coalesce_false(some("has_code").over(preceding_window)),
            }
        )
    )


def fit_ranker(cards: DataFrame, offer_log: DataFrame) -> LinearScore:
    """Fit a model that identifies the logged listing from card features, using only pages that contain it."""
    logged_listings = (
        offer_log.filter("found")
        .select(style_key(), "goods_no", lit(True).alias("is_logged"))
        .distinct()
    )
    examples = (
        skew_join(
            cards.filter(isnotnull("goods_no")),
            logged_listings,
            ["style_key", "goods_no"],
            "left",
        )
        .fillna(False, "is_logged")
        .withColumn(
            "is_answered", some("is_logged").over(Window.partitionBy("lookup_id"))
        )
        .filter("is_answered")
    )
    return fit_logistic(examples, FEATURES, "is_logged")


def select_best_cards(cards: DataFrame, ranker: LinearScore) -> DataFrame:
    """Return each page's top-ranked card, its ``score``, and a ``verdict`` comparing it with the rule's match.

    The verdict is ``agreed``, ``replaced`` by another card, ``recovered`` if the rule found no match,
    ``rejected`` if only the rule found one, or ``unmatched``.
    """
    position = col("position")
    rule_position = col("rule_position")
    is_accepted = col("score") > ACCEPT_THRESHOLD
    verdict = (
        when(is_accepted & (position == rule_position), "agreed")
        .when(is_accepted & rule_position.isNotNull(), "replaced")
        .when(is_accepted, "recovered")
        .when(rule_position.isNotNull(), "rejected")
        .otherwise("unmatched")
    )
    best_card = max_by(
        struct(position, "goods_no", "product_name", "score"),
        struct("score", -position),
    )
    return (
        cards.withColumn("score", ranker.probability())
        .groupBy("lookup_id", "style_id")
        .agg(
            best_card.alias("best"),
            F.min(when(col("rule_matches") & col("is_leading"), position)).alias(
                "rule_position"
            ),
        )
        .select("lookup_id", "style_id", "best.*", rule_position)
        .withColumn("verdict", verdict)
    )


def rank_listings(
    pages: DataFrame, products: DataFrame, offer_log: DataFrame
) -> DataFrame:
    """Fit the ranker and apply it to every page that has cards. Pages are parsed once."""
    cards = checkpoint(extract_card_features(pages, products))
    return select_best_cards(cards, fit_ranker(cards, offer_log))


def _contains_style_code(title: Column, style_id: Column) -> Column:
    """Check whether the title contains the style code on word boundaries, ignoring separators within the code."""
    separator = r"[^\p{L}\p{N}]"
    code = regexp_replace(lower(style_id), separator, "")
    text = lower(title)
    code_pattern = array_join(split(code, ""), f"{separator}*")
    pattern = concat(
        lit(rf"(?:\A|{separator})"), code_pattern, lit(rf"(?:\z|{separator})")
    )
    # The pattern differs per row and is compiled each time, so short-circuit with a substring check first.
    return (
        (code != "")
        & regexp_replace(text, separator, "").contains(code)
        & rlike(text, pattern)
    )

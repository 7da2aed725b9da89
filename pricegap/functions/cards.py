"""Parse product cards from a retail search page and match them to the searched style."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, lower, replace, transform, upper, when

from pricegap.functions.binding import let
from pricegap.functions.markup import (
    attribute,
    decode_characters,
    extract_first_image,
    extract_links_by_class,
)
from pricegap.functions.records import make_struct
from pricegap.functions.text import first_match, coalesce_empty, strip, to_integer

# The retailer's search result markup: the card's CSS class, its attributes keyed by our field names, the
# free-returns badge in titles, the listing URL pattern, and the two spellings of "no results".
CARD_CLASS = "gtm-select-item"
CARD_ATTRIBUTES = {
    "href": "href",
    "price": "data-price",
    "original_price": "data-original-price",
    "discount_rate": "data-discount-rate",
    "brand": "data-item-brand",
    "item_id": "data-item-id",
}
TITLE_BADGE = "[무료반품] "
LISTING_URL_PATTERN = r"/products/([0-9]+)"
NO_RESULTS_MESSAGES = ("검색 결과가 없습니다", "검색결과가 없습니다")

CARD_NUMERIC_FIELDS = ("price", "original_price", "discount_rate")

# Cards further down a page are suggestions rather than search results.
MAX_CARDS_TO_CHECK = 5


def extract_card_elements(html: Column | str) -> Column:
    """Extract the raw HTML of every card, in page order."""
    return extract_links_by_class(html, CARD_CLASS)


def parse_card_fields(element: Column) -> Column:
    """Parse a card's ``alt`` text and attributes into a struct of decoded, untrimmed strings."""
    raw_fields = {
        "alt": _extract_raw_alt(element),
        **{name: attribute(element, attr) for name, attr in CARD_ATTRIBUTES.items()},
    }
    decoded = transform(array(*raw_fields.values()), decode_characters)
    return let(
        decoded,
        lambda values: make_struct(
            **{name: values[index] for index, name in enumerate(raw_fields)}
        ),
    )


def clean_listing_title(alt: Column) -> Column:
    return strip(replace(coalesce_empty(alt), lit(TITLE_BADGE)))


def normalize_for_matching(text: Column) -> Column:
    """Lowercase a title or style and remove hyphens and underscores."""
    return lower(replace(replace(text, lit("-")), lit("_")))


def title_contains_style(title: Column, style_id: Column) -> Column:
    """Check whether the title contains the style, ignoring case, hyphens and underscores but not spaces."""
    return normalize_for_matching(title).contains(
        normalize_for_matching(style_id)
    ) | upper(title).contains(upper(style_id))


def listing_of(card: Column) -> Column:
    """Convert card fields to a listing struct. Missing numbers default to 0; unparseable numbers become null."""
    numeric_fields = {
        name: when(coalesce_empty(card[name]) == "", 0).otherwise(
            to_integer(card[name])
        )
        for name in CARD_NUMERIC_FIELDS
    }
    return make_struct(
        product_name=clean_listing_title(card["alt"]),
        offer_link=coalesce_empty(card["href"]),
        goods_no=first_match(card["href"], LISTING_URL_PATTERN),
        brand=card["brand"],
        **numeric_fields,
    )


def find_matching_cards(
    html: Column | str, style_id: Column, max_cards: int = MAX_CARDS_TO_CHECK
) -> Column:
    """Find the first of the top ``max_cards`` cards whose title contains the style.

    Returns an array of at most one ``(position, element)`` struct.
    """
    elements = F.slice(extract_card_elements(html), 1, max_cards)
    indexed_cards = transform(
        elements,
        lambda element, index: make_struct(position=index + 1, element=element),
    )

    def matches_style(card: Column) -> Column:
        alt = let(_extract_raw_alt(card["element"]), decode_characters)
        return let(
            clean_listing_title(alt),
            lambda title: title_contains_style(title, style_id),
        )

    return F.slice(F.filter(indexed_cards, matches_style), 1, 1)


def is_no_results_page(html: Column) -> Column:
    spaced_message, unspaced_message = NO_RESULTS_MESSAGES
    return html.contains(spaced_message) | html.contains(unspaced_message)


def _extract_raw_alt(element: Column) -> Column:
    return attribute(extract_first_image(element), "alt")

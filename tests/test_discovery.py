"""Test listing discovery, and check the containment join against a nested-loop join."""

import random
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pricegap.operators.containment import containment_join
from pricegap.operators.discovery import discover_listings
from pricegap.sources.tables import PRODUCTS, SEARCH_PAGES
from tests.samples import card, make_search_page
from tests.support import at, make_df, values


def run_containment_join(texts, patterns, **options) -> list:
    join_args = (
        make_df("text string", zip(texts)),
        "text",
        make_df("code string", zip(patterns)),
        "code",
    )
    return values(containment_join(*join_args, **options))


@pytest.mark.parametrize("gram_length", [1, 3, 8])
def test_containment_join_matches_nested_loop_join(gram_length):
    rng = random.Random(gram_length)
    texts = [
        "".join(rng.choices("ab.\n\U0001f45f", [5, 5, 1, 1, 1], k=rng.randrange(30)))
        for _ in range(200)
    ]
    patterns = {
        text[rng.randrange(9) :][: rng.randint(1, 12)] + rng.choice(["", "a"])
        for text in texts
    }
    expected = sorted(
        (text, code) for text in texts for code in patterns if code and code in text
    )
    assert (
        run_containment_join([*texts, None], [*patterns, None], gram_length=gram_length)
        == expected
    )


def test_common_pattern_prefix_adds_no_false_positive_candidates():
    codes = [f"samemaker{i:04d}" for i in range(500)]
    with mock.patch.object(F, "contains", return_value=lit(True)):
        assert run_containment_join([f"{code} runner" for code in codes], codes) == [
            (f"{code} runner", code) for code in codes
        ]


def test_discovers_listings_on_search_pages_for_other_styles():
    styles = ["ab-12 ", "AB-12", "AB12", "CD-3", "MASS-1", "None", "-", "E F", None]
    products_df = make_df(
        PRODUCTS,
        [{"spu_id": spu_id, "style_id": style} for spu_id, style in enumerate(styles)],
    )
    filler_cards = [card("none of E F - at all", "/products/9")] * 6
    pages = [
        make_search_page(
            1, "Ab-12", "2026-05-24 09:00", card("ab_12 and AB-12", "/products/1", "10")
        ),
        make_search_page(
            2,
            "ZZ-9",
            "2026-05-24 09:00",
            *filler_cards,
            card("AB123", "/products/1", "1,0"),
            card("AB12", "/products/1"),
        ),
        make_search_page(
            3,
            "CD-3",
            "2026-05-24 08:00",
            card("CD 3", "/products/2"),
            card("CD-3", "/event"),
            card("AB12 / CD-3"),
        ),
        make_search_page(
            4, "ZZ-9", "2026-05-24 07:00", card("[무료반품] Maß-1", "/products/3", None)
        ),
    ]
    nine_am = at("2026-05-24 09:00")
    eight_am = at("2026-05-24 08:00")
    assert values(discover_listings(products_df, make_df(SEARCH_PAGES, pages))) == [
        ("AB-12", "1", 3, True, "AB123", None, nine_am),
        ("AB-12", "9001", 1, False, "AB12 / CD-3", 84_999, eight_am),
        ("AB12", "1", 3, False, "AB123", None, nine_am),
        ("AB12", "9001", 1, False, "AB12 / CD-3", 84_999, eight_am),
        ("CD-3", "9001", 1, True, "AB12 / CD-3", 84_999, eight_am),
        ("MASS-1", "3", 1, False, "Maß-1", 0, at("2026-05-24 07:00")),
    ]

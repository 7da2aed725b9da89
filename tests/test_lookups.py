"""Tests for search page and listing visit parsing, using synthetic pages and malformed responses."""

import json
import random
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from pricegap.functions.cards import CARD_ATTRIBUTES, CARD_CLASS
from pricegap.operators import crawls, lookups
from pricegap.sources.tables import CATALOG_PAGES, OPTION_PAYLOADS, SEARCH_PAGES
from tests.samples import card, options, make_search_page, make_response, make_visit
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    make_df,
    write_input_file,
    values,
)

STYLE, TIME = "AB1234-100", "2026-05-24 07:10"


class ReferenceCardParser(HTMLParser):
    """Reference implementation that extracts product cards with the standard library HTML parser."""

    def __init__(self):
        super().__init__()
        self.cards, self.awaits_image = [], False

    def handle_starttag(self, tag, attributes):
        attr_map = {name: value or "" for name, value in reversed(attributes)}
        if tag == "a":
            self.awaits_image = CARD_CLASS in attr_map.get("class", "").split()
            if self.awaits_image:
                self.cards.append([None, *map(attr_map.get, CARD_ATTRIBUTES.values())])
        elif tag == "img" and self.awaits_image:
            self.cards[-1][0], self.awaits_image = attr_map.get("alt"), False

    def handle_endtag(self, tag):
        self.awaits_image &= tag != "a"


def assert_cards_match_html_parser(pages: list[dict]) -> None:
    expected = []
    for row in pages:
        parser = ReferenceCardParser()
        parser.feed(row["html"] or "")
        expected += [
            (row["lookup_id"], position, row["style_id"], *fields)
            for position, fields in enumerate(parser.cards, 1)
        ]
    assert expected
    assert_same_rows(
        lookups.parse_search_cards(make_df(SEARCH_PAGES, pages)).collect(), expected
    )


def test_stored_pages_match_html_parser():
    assert_cards_match_html_parser(
        pq.read_table(SEARCH_PAGES.path(data_dir("sf0.01"))).to_pylist()
    )


def test_unusual_markup_matches_html_parser():
    rng = random.Random(2)
    classes = [
        CARD_CLASS,
        f"x\n{CARD_CLASS}\ty",
        f"{CARD_CLASS}-brand",
        f"x{CARD_CLASS}",
        CARD_CLASS.upper(),
        "",
    ]
    texts = [
        "",
        "7",
        " a > b ",
        "</a>",
        "<img alt=x>",
        "&amp;lt;",
        "&#39;&#x1F45F;&#151;&#0;&#xFEFF;",
        "&eacute;&lpar;",
        "a&b; &;",
    ]
    texts += [
        "x data-price=1",
        "/products/1/",
        "<!-- a -->",
        "<script>",
        "&amp &#39x",
        f"<a class={CARD_CLASS}>",
    ]

    def make_attr(name: str, value: str) -> str:
        unquoted = [""] if value and not set(value) & set(" \t\n<>=") else []
        quote = rng.choice(['"', "'", *unquoted])
        assignment = (
            f"{rng.choice(['=', ' = '])}{quote}{value}{quote}"
            if rng.random() < 0.95
            else ""
        )
        return rng.choice([" ", "\n  "]) + rng.choice([name, name.upper()]) + assignment

    def make_image() -> str:
        names = rng.sample(["alt", "src", "data-alt"], rng.randint(0, 3))
        return (
            "<img"
            + "".join(make_attr(name, rng.choice(texts)) for name in names)
            + rng.choice([">", " />"])
        )

    def make_link() -> str:
        names = rng.choices(
            [*CARD_ATTRIBUTES.values(), "data-price-was", "title"], k=rng.randint(0, 6)
        )
        attributes = [make_attr("class", rng.choice(classes))] + [
            make_attr(name, rng.choice(texts)) for name in names
        ]
        rng.shuffle(attributes)
        inner_html = "".join(
            rng.choice(
                [make_image(), f"<div><abbr>{make_image()}</abbr></div>", "1 < 2"]
            )
            for _ in range(rng.randint(0, 2))
        )
        markup = (
            f"<{rng.choice('aA')}{''.join(attributes)}>{inner_html}</a>{make_image()}"
        )
        return rng.choice(
            [markup] * 8
            + [
                f"<!-- {card('hidden')} -->",
                f"<script>show('{card('hidden')}')</script>",
            ]
        )

    assert_cards_match_html_parser(
        [
            make_search_page(lookup_id, STYLE, TIME, *(make_link() for _ in range(6)))
            for lookup_id in range(400)
        ]
    )


def test_decodes_all_named_html_entities():
    titles = [f"A&{name} B" for name in html5]
    links = [f'<a class="{CARD_CLASS}"><img alt="{title}"></a>' for title in titles]
    cards = lookups.parse_search_cards(
        make_df(SEARCH_PAGES, [make_search_page(1, STYLE, TIME, *links)])
    )
    assert values(cards, "position", "alt") == list(enumerate(map(unescape, titles), 1))


@pytest.fixture
def plain_session(spark):
    """Return a session with Spark's default JSON settings."""
    session = spark.newSession()
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    return session


def make_malformed_bodies(body: str) -> list[str]:
    """Return variations of a JSON body with duplicate keys, leading or trailing text, or invalid syntax."""
    with_duplicate_keys = [
        body.replace('"data":', '"data": 5, "data":'),
        body.replace('"260"', '"260", "name": "999"'),
    ]
    suffixes = ["", " \n", ",1]junk", ",0]", "]", "}", ",", " 1", "{}", "//", '"']
    return [
        *with_duplicate_keys,
        *(body + suffix for suffix in suffixes),
        f"0,{body}",
        f"[{body}",
        body.replace('"', "'"),
        "",
    ]


def loaded(body: str) -> dict | None:
    try:
        return json.loads(body)
    except ValueError:
        return None


def test_option_payload_parsing_matches_json_loads(plain_session, source):
    bodies = make_malformed_bodies(options("260"))
    stock = make_response([{"productVariantId": 1, "outOfStock": False}]).replace(
        '"out', '"outOfStock": true, "out'
    )
    write_input_file(
        source,
        OPTION_PAYLOADS,
        [
            (visit_id, "9001", at(TIME), [body], [stock])
            for visit_id, body in enumerate(bodies)
        ],
    )
    expected = [
        (visit_id, document["data"]["optionItems"][0]["optionValues"][0]["name"], True)
        for visit_id, document in enumerate(map(loaded, bodies))
        if document
    ]
    sizes = lookups.size_stock(OPTION_PAYLOADS.read(plain_session, str(source)))
    assert (
        len(expected) == 4
        and values(sizes, "visit_id", "size", "available") == expected
    )


def test_catalog_page_parsing_matches_json_loads(plain_session, source):
    bodies = make_malformed_bodies(
        json.dumps({"data": {"total": 1, "merchantSpuDtoList": [{"name": "260"}]}})
    )
    write_input_file(
        source,
        CATALOG_PAGES,
        [(crawl_id, "Acme", 1, at(TIME), body) for crawl_id, body in enumerate(bodies)],
    )
    items = values(
        crawls.flatten_pages(CATALOG_PAGES.read(plain_session, str(source))),
        "crawl_id",
        "item",
    )
    documents = enumerate(map(loaded, bodies))
    expected = [
        (crawl_id, *document["data"]["merchantSpuDtoList"])
        for crawl_id, document in documents
        if document
    ]
    assert [(crawl_id, json.loads(item)) for crawl_id, item in items] == expected


def test_parses_large_page_without_truncation():
    long_card = card("x" * 200_000).replace("<img", "<b>bold</b>" * 50_000 + "<img")
    cards = lookups.parse_search_cards(
        make_df(
            SEARCH_PAGES,
            [make_search_page(1, STYLE, TIME, long_card, *[card("short")] * 5000)],
        )
    )
    assert values(cards.selectExpr("count(*)", "max(length(alt))")) == [(5001, 200_000)]


def test_classifies_lookup_outcomes():
    pages = [
        make_search_page(
            1,
            STYLE,
            TIME,
            card("Socks"),
            card("[무료반품] Runner ab1234_100", "/products/9002?x=1"),
            card(STYLE),
        ),
        make_search_page(2, STYLE, TIME, *[card("Socks")] * 5, card(STYLE)),
        make_search_page(3, STYLE, TIME, card("Runner AB1234 100")),
        make_search_page(4, STYLE, TIME, card(STYLE + "7", price=None)),
        make_search_page(5, STYLE, TIME, card(STYLE, price="84,999"), card(STYLE)),
        make_search_page(6, STYLE, TIME, card(STYLE, "/products/sale")),
        make_search_page(
            7, STYLE, TIME, "<p>검색결과가 없습니다</p>", card(STYLE, price="84,999")
        ),
        {**make_search_page(8, STYLE, TIME), "html": None},
    ]
    outcomes = lookups.lookup_outcomes(make_df(SEARCH_PAGES, pages))
    assert values(
        outcomes, "lookup_id", "outcome", "product_name", "goods_no", "price"
    ) == [
        (1, "found", "Runner ab1234_100", "9002", 84999),
        (2, "not_found", None, None, None),
        (3, "not_found", None, None, None),
        (4, "found", STYLE + "7", "9001", 0),
        (5, "error", None, None, None),
        (6, "found", STYLE, None, 84999),
        (7, "not_found", None, None, None),
        (8, "error", None, None, None),
    ]


def test_parses_stock_per_size():
    entries = [
        {"productVariantId": 1, "outOfStock": False},
        {"productVariantId": 2, "outOfStock": False},
        {"productVariantId": 2, "outOfStock": True},
        {"productVariantId": 3},
        {"productVariantId": 5, "outOfStock": None},
        {"productVariantId": "6", "outOfStock": False},
    ]
    option_body = options("260")
    in_stock_body = make_response(entries[:1])
    visits = {
        1: ([options("260", "265", "270", "", "275", "280")], [make_response(entries)]),
        2: (
            [None, option_body[:-5], option_body + "}", "", option_body],
            ["<html>busy</html>", in_stock_body],
        ),
        3: ([option_body], [make_response(entries, "FAIL"), in_stock_body]),
        4: ([option_body], [make_response({"list": entries})]),
        5: ([option_body], None),
        6: ([option_body], [make_response([{"outOfStock": False}])]),
        7: (
            [make_response({"optionItems": [{"optionValues": [{"name": "260"}]}]})],
            [in_stock_body],
        ),
        8: ([make_response(None, "FAIL"), option_body], [in_stock_body]),
        9: (["[]", option_body], [in_stock_body]),
        10: (None, None),
    }
    payloads = make_df(
        OPTION_PAYLOADS,
        [(visit_id, "9001", at(TIME), *bodies) for visit_id, bodies in visits.items()],
    )
    assert values(
        lookups.size_stock(payloads), "visit_id", "position", "size", "available"
    ) == [
        (1, 1, "260", True),
        (1, 2, "265", False),
        (1, 3, "270", False),
        (1, 4, "275", True),
        (1, 5, "280", None),
        (2, 1, "260", True),
        (3, 1, "260", None),
        (4, 1, "260", None),
        (5, 1, "260", None),
    ]
    summaries = values(lookups.stock_summary(payloads).drop("goods_no"))
    assert (summaries[0], summaries[-1]) == (
        (1, True, "260,275", 2, 2, 1),
        (10, False, "", 0, 0, 0),
    )


def test_parses_large_stock_list_without_truncation():
    stock = {str(size): size > 4990 for size in range(5000)}
    summary = lookups.stock_summary(
        make_df(OPTION_PAYLOADS, [make_visit(1, "9001", TIME, stock)])
    )
    assert values(summary) == [
        (1, "9001", True, "4991,4992,4993,4994,4995", 9, 4991, 0)
    ]


def test_offer_record_joins_first_visit_within_ten_minutes():
    times = ["2026-05-24 23:50", "2026-05-24 23:49:59", "2026-05-25 00:00:01"]
    pages = [
        make_search_page(lookup_id, STYLE, time, card(STYLE))
        for lookup_id, time in enumerate(times)
    ]
    visits = [
        make_visit(8, "9001", "2026-05-25 00:00", {"260": False}),
        make_visit(7, "9001", "2026-05-25 00:00", {"265": True}),
        make_visit(6, "9001", "2026-05-25 00:05", {"270": False}),
        make_visit(5, "9002", "2026-05-24 23:55", {"275": True}),
    ]
    records = lookups.offer_records(
        lookups.lookup_outcomes(make_df(SEARCH_PAGES, pages)),
        make_df(OPTION_PAYLOADS, visits),
    )
    assert values(records, "lookup_id", "in_stock", "sizes.size") == [
        (0, True, ["265"]),
        (1, False, None),
        (2, False, ["270"]),
    ]


def test_flattens_crawls_up_to_total_reported_by_first_page():
    def make_body(total, *items):
        return json.dumps({"data": {"total": total, "merchantSpuDtoList": items}})

    bodies = [
        (1, 1, make_body(61, {"spuId": 1}, "text")),
        (1, 1, make_body(61, {"spuId": 1}, "text")),
        (1, 2, make_body(61, {"spuId": 9})[:-1]),
        (1, 3, '{"data": {"merchantSpuDtoList": {"spuId": 9}}}'),
        (1, 4, make_body(500, {"spuId": "2"}, None)),
        (1, 5, make_body(500, {"spuId": 9})),
        (2, 1, make_body("40", {"spuId": 3})),
        (2, 2, make_body(40, {"spuId": 9})),
        (3, 1, "[]"),
        (3, 2, make_body(40, {"spuId": 9})),
        (4, 2, make_body(40, {"spuId": 9})),
    ]
    pages = make_df(
        CATALOG_PAGES,
        [
            (crawl_id, "Acme", page_no, at(TIME), body)
            for crawl_id, page_no, body in bodies
        ],
    )
    assert values(crawls.flatten_pages(pages).drop("brand")) == [
        (1, 1, 1, 1, '{"spuId":1}'),
        (1, 2, 1, None, '"text"'),
        (1, 3, 4, None, '{"spuId":"2"}'),
        (1, 4, 4, None, "null"),
        (2, 1, 1, 3, '{"spuId":3}'),
    ]
    assert crawls.flatten_pages(pages, max_pages=3).count() == 3

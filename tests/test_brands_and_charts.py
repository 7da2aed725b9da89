"""Tests for cross-market brand matching and size charts."""

from pricegap.functions.text import fold_accents
from pricegap.jobs.catalog import build_size_charts
from pricegap.operators.brands import brand_agreement, brand_directory
from pricegap.operators.offers import current_offers
from pricegap.sources.tables import OFFER_LOG, PRODUCTS, SIZE_CHARTS, VARIANTS
from tests.samples import make_offer
from tests.support import make_df, write_input_file, physical_plan, values

COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"


def make_products_df(*brands):
    return make_df(
        PRODUCTS,
        [
            {"spu_id": spu_id, "style_id": f"S-{spu_id}", "brand": brand}
            for spu_id, brand in enumerate(brands)
        ],
    )


def test_fold_accents_strips_accents_from_latin_letters_only():
    expected = {
        f"é{COMBINING_ACUTE}e{COMBINING_ACUTE}ệǰß  ": "EEEJSS",
        " a\N{NO-BREAK SPACE}-ø\t": " A\N{NO-BREAK SPACE}-Ø\t",
        f"йи{COMBINING_ACUTE} 한\u1112\u1161 が": f"ЙИ{COMBINING_ACUTE} 한\u1112\u1161 が",
    }
    assert (
        dict(
            values(
                make_df("text string", zip(expected)).select(
                    "text", fold_accents("text")
                )
            )
        )
        == expected
    )


def test_brand_directory_deduplicates_brands():
    products_df = make_products_df(
        "Évrillon", "Évrillon", "evrillon", "Fenwyra", " Fenwyra", "  ", None
    )
    listings = [
        ("EVRILLON ", "1"),
        (f"E{COMBINING_ACUTE}vrillon", "1"),
        ("evrillon", "2"),
        ("drosken", ""),
        ("drosken", None),
    ]
    offer_rows = [
        make_offer(seq, "S", "2026-05-24", brand=brand, goods_no=goods_no)
        for seq, (brand, goods_no) in enumerate(listings)
    ]
    offer_rows.append(make_offer(9, "S", "2026-05-24", brand="Gone", found=False))
    assert values(brand_directory(products_df, make_df(OFFER_LOG, offer_rows))) == [
        (" Fenwyra", 1, 1, 1, 0),
        ("EVRILLON ", 3, 4, 3, 2),
        ("Fenwyra", 4, 1, 1, 0),
        ("drosken", 2, 1, 0, 0),
    ]


def test_brand_agreement_ignores_case_and_accents():
    products_df = make_products_df(
        "Évrillon",
        "evrillon",
        "Évrillon",
        "Évrillon",
        "Øsker",
        "fenwyra",
        "Zorvane",
        None,
    )
    retail_brands = [
        "EVRILLON ",
        f"E{COMBINING_ACUTE}vrillon",
        "OSKER",
        " ",
        "osker",
        "Drosken",
        "Zorvane",
        "Zorvane",
    ]
    offer_log_df = make_df(
        OFFER_LOG,
        [
            make_offer(spu_id, f"S-{spu_id}", "2026-05-24", brand=brand)
            for spu_id, brand in enumerate(retail_brands)
        ],
    )
    agreement_df = brand_agreement(products_df, current_offers(offer_log_df))
    assert sorted(values(agreement_df), key=lambda row: row[1]) == [
        ("Drosken", 1, 0, 0, 0, 1),
        ("evrillon", 2, 4, 2, 1, 0),
        ("fenwyra", 3, 1, 0, 1, 0),
        ("Øsker", 4, 1, 1, 0, 1),
        ("Zorvane", 5, 1, 1, 0, 0),
    ]
    assert "NestedLoop" not in physical_plan(agreement_df)


def test_size_lookup_falls_back_from_brand_chart_to_global_chart(warehouse, source):
    product_attrs = {
        1: ("Acme", "Shoes"),
        2: ("ACME ", "shoes "),
        3: ("Bolt", "Shoes"),
        4: (None, "Shoes"),
        5: ("Acme", ""),
    }
    write_input_file(
        source,
        PRODUCTS,
        [
            {"spu_id": spu_id, "brand": brand, "primary_cat": category}
            for spu_id, (brand, category) in product_attrs.items()
        ],
    )
    rows_with_both_sizes = [
        (1, "EU 42 KR 90"),
        (2, "eu\t42 kr 265"),
        (4, "EU 42 KR 270"),
        (4, "EU 42 KR 270"),
        (5, "EU 42 KR 1"),
    ]
    eu_only_spec_rows = [
        (2, "EU 42", " "),
        (3, "EU 42.", None),
        (4, "EU 42", ""),
        (1, "EU 42.0", None),
        (1, "EU 42", "999"),
    ]
    rows = [*eu_only_spec_rows, (5, "EU 42"), (1, "EU42"), *rows_with_both_sizes]
    columns = ("sku_id", "spu_id", "size_spec", "size_kr")
    write_input_file(
        source,
        VARIANTS,
        [dict(zip(columns, (sku_id, *row))) for sku_id, row in enumerate(rows)],
    )
    assert values(build_size_charts(warehouse)) == [
        (0, 2, "42", "265", "brand", 1, 2),
        (1, 3, "42", "270", "all", 2, 4),
        (2, 4, "42", "270", "all", 2, 4),
        (3, 1, "42.0", None, "none", 0, 0),
    ]
    assert values(warehouse.read(SIZE_CHARTS)) == [
        ("all", None, "42", "270", 2, 4),
        ("brand", "ACME", "42", "265", 1, 2),
    ]

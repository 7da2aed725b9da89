"""Tests for the named queries, using small synthetic datasets and hand-computed expected results."""

from datetime import date

import pytest

from pricegap.plans import named_queries
from pricegap.sources.tables import (
    EXPORT_ROWS,
    OBSERVATIONS,
    OFFER_LOG,
    OPTION_PAYLOADS,
    PICK_LOG,
    PRICE_HISTORY,
    PRODUCTS,
    SEARCH_PAGES,
    VARIANT_SNAPSHOTS,
    VARIANTS,
)
from tests.samples import (
    card,
    make_export,
    make_export_row,
    make_not_found_marker,
    make_observation,
    make_offer,
    make_search_page,
    make_snapshot,
    make_visit,
)
from tests.support import at, export_name, write_input_file, values

DAY, STAMP = "2026-05-24", "20260524"


@pytest.fixture
def run(spark, source):
    """Return a helper that writes the input tables, runs a named query, and returns its sorted rows."""

    def run_query(query_name: str, tables: dict, *columns: str, **query_params) -> list:
        for table, rows in tables.items():
            write_input_file(source, table, rows)
        return values(
            named_queries()[query_name](spark, str(source), **query_params), *columns
        )

    return run_query


def make_product(
    spu_id: int, style_id: str | None, brand: str | None = "Acme", **overrides
) -> dict:
    return {
        "spu_id": spu_id,
        "style_id": style_id,
        "brand": brand,
        "primary_cat": "Shoes",
        **overrides,
    }


def make_variant(
    sku_id: int, spu_id: int, cn_lowest: int | None = 100_000, **overrides
) -> dict:
    return {
        "sku_id": sku_id,
        "spu_id": spu_id,
        "cn_lowest": cn_lowest,
        "size_kr": "265",
        **overrides,
    }


def pick(spu_id: int, brand: str | None, snapshot_at: str = DAY, **overrides) -> dict:
    return {
        "spu_id": spu_id,
        "brand": brand,
        "snapshot_at": at(snapshot_at),
        **overrides,
    }


def test_constraint_check_ignores_filtered_out_rows(run):
    export_rows = [
        make_export_row(STAMP, 1, style_id="가" * 50, brand=""),
        make_export_row(STAMP, 2, style_id="x" * 51, brand=None),
        make_export_row(STAMP, 3, sku_id=None),
        make_export_row(STAMP, 4, sku_id=None),
        make_export_row(STAMP, 5, spu_id=None, total_sales="7"),
        make_export_row("20260525", 1, avg_30_day=None),
    ]
    results = run(
        "constraint_check",
        {EXPORT_ROWS: export_rows},
        "rule",
        "column_name",
        "violations",
        "blocks_load",
    )
    assert len(results) == 30
    assert [row for row in results if row[2] or row[3]] == [
        ("max_length", "style_id", 1, False),
        ("not_null", "brand", 1, False),
        ("not_null", "sku_id", 2, True),
        ("unique", "sku_id", 1, True),
    ]


def test_orphan_check_skips_null_keys_and_avoids_join_fanout(run):
    tables = {
        PRODUCTS: [make_product(1, "A")],
        VARIANTS: [make_variant(11, 1), make_variant(12, 2), make_variant(13, 2)],
        VARIANT_SNAPSHOTS: [
            make_snapshot(11, 1, 5),
            make_snapshot(14, 1, 5),
            make_snapshot(15, 1, 5),
        ],
        PICK_LOG: [
            pick(1, "", goods_no=goods_no) for goods_no in ("9001", "9001 ", None)
        ],
        OFFER_LOG: [make_offer(seq, "A", DAY) for seq in range(3)],
        PRICE_HISTORY: [],
        OBSERVATIONS: [make_observation(1, DAY)] * 2,
    }
    assert run("orphan_check", tables) == [
        ("observations.sku_id", 2, 0, 0),
        ("pick_log.goods_no", 2, 1, 1),
        ("pick_log.spu_id", 3, 0, 0),
        ("price_history.spu_id", 0, 0, 0),
        ("variant_snapshots.sku_id", 3, 2, 2),
        ("variants.spu_id", 3, 2, 1),
    ]


def test_load_totals_without_and_with_snapshots(run):
    tables = {
        PRODUCTS: [make_product(1, "A")],
        VARIANTS: [make_variant(11, 1), make_variant(12, 9)],
        VARIANT_SNAPSHOTS: [],
    }
    assert run("load_totals", tables) == [(1, None, 0, 1, 2, 0)]
    snapshots = [
        make_snapshot(sku_id, day, 5) for day in range(1, 7) for sku_id in range(day)
    ]
    expected = [(7 - day, date(2026, 5, day), day, 1, 2, 6) for day in (6, 5, 4, 3, 2)]
    assert run("load_totals", {VARIANT_SNAPSHOTS: snapshots}) == expected


def test_column_profile_compares_values_exactly(run):
    export_rows = [
        make_export_row(STAMP, 1, brand=brand)
        for brand in ("a", "a", "A", "a ", "", "None", None)
    ]
    profile = {
        row[0]: row[1:] for row in run("column_profile", {EXPORT_ROWS: export_rows})
    }
    assert profile["brand"] == (7, "string", 7, 1, 6, 5)
    assert profile["spu_image"] == (9, "string", 7, 7, 0, 0)
    assert profile["listing_status"] == (12, "int", 7, 0, 7, None)


def test_value_distribution_breaks_ties_by_code_point(run):
    export_rows = [
        make_export_row(STAMP, 1, brand=brand, primary_cat="Underwear")
        for brand in ("b", "b", "a", "Z", None)
    ]
    export_rows += [
        make_export_row(STAMP, 1, brand="a", total_sales="7"),
        make_export_row(STAMP, 1, brand="a", avg_30_day=None),
    ]
    assert run(
        "value_distribution",
        {EXPORT_ROWS: export_rows},
        "dimension",
        "position",
        "label",
        "row_count",
    ) == [
        ("brand", 1, "b", 2),
        ("brand", 2, "Z", 1),
        ("brand", 3, "a", 1),
        ("primary_cat", 1, "Underwear", 5),
    ]


def test_top_sales_labels_limits_to_thirty_rows_despite_ties(run):
    labels = (
        [None] * 4
        + ["<5"] * 3
        + ["　1,500+ "] * 2
        + [f"{sales}+" for sales in range(10, 50)]
    )
    top_labels = run(
        "top_sales_labels",
        {
            EXPORT_ROWS: [
                make_export_row(STAMP, 1, total_sales=label) for label in labels
            ]
        },
    )
    assert (
        top_labels[-3:]
        == [("37+", 30, 1, True), ("<5", 1, 3, False), ("　1,500+ ", 2, 2, True)]
        and len(top_labels) == 30
    )


def test_export_preview_orders_by_row_number(run):
    export_rows = [make_export_row(STAMP, row_no) for row_no in (90, 7, 40, 12)] + [
        {"file_name": "notes", "row_no": 500}
    ]
    assert run("export_preview", {EXPORT_ROWS: export_rows}, "row_no", "position") == [
        (7, 1),
        (12, 2),
        (40, 3),
        (500, 1),
    ]


def test_unsized_samples_requires_matching_product_and_missing_size(run):
    variants = [
        make_variant(1, 1, size_kr=""),
        make_variant(2, 1, size_kr=None, size_apparel="M"),
        make_variant(3, 9, size_kr=None),
    ]
    variants += [
        make_variant(sku_id, 1, size_kr=None, size_spec="EU 44")
        for sku_id in range(10, 3, -1)
    ]
    samples = run(
        "unsized_samples", {PRODUCTS: [make_product(1, "A")], VARIANTS: variants}
    )
    assert samples == [(sku_id, 1, None, "Shoes", "EU 44") for sku_id in range(4, 9)]


def test_unparsed_spec_patterns(run):
    specs = ["EU 44", "EU 38", "Navy/42mm", "KR 265", "SIZE M", None]
    variants = [
        make_variant(sku_id, 1, size_spec=spec) for sku_id, spec in enumerate(specs)
    ]
    tables = {
        PRODUCTS: [make_product(1, "A"), make_product(2, "B", primary_cat="Bags")],
        VARIANTS: [*variants, make_variant(9, 2, size_spec="EU 1")],
    }
    assert run("unread_spec_shapes", tables) == [
        ("EU 9", 2, "EU 38"),
        ("w/9mm", 1, "Navy/42mm"),
    ]


def test_variants_as_of_returns_point_in_time_prices(run):
    loads = [(21, 100, export_name("20260520")), (24, 200, export_name("20260521"))]
    tables = {
        VARIANT_SNAPSHOTS: [
            {**make_snapshot(1, day, price), "file_name": file_name}
            for day, price, file_name in loads
        ],
        VARIANTS: [make_variant(1, 1, 300, file_name=export_name(STAMP))],
    }
    assert run("variants_as_of", tables, day=date(2026, 5, 19)) == []
    prices = [
        run("variants_as_of", {}, "cn_lowest", day=date(2026, 5, day))
        for day in (20, 21, 23, 24)
    ]
    assert prices == [[100], [200], [200], [300]]


def test_product_snapshot_history_after_catchup_and_rerun(run):
    export_rows = [
        make_export_row("20260520", 1, spu_id=7),
        *make_export(STAMP),
        make_export_row("20260525", 1),
        make_export_row("20260525", 2),
    ]
    export_rows += [
        make_export_row("20260526", 1, item_name="Renamed"),
        make_export_row("20260526", 2, spu_id=8, sku_id=81, item_name="New"),
    ]
    tables = {
        PRODUCTS: [
            make_product(9, "A", item_name="Stored", file_name=export_name("20260522"))
        ],
        EXPORT_ROWS: export_rows,
    }
    assert run(
        "product_snapshot_history", tables, "load_date", "spu_id", "item_name"
    ) == [
        (date(2026, 5, 24), 9, "Stored"),
        *(
            (date(2026, 5, 26), *product)
            for product in [
                (1, "Runner"),
                (2, "Tee"),
                (3, "Court"),
                (5, "Cap"),
                (8, "New"),
            ]
        ),
    ]


def test_worklist_batch_applies_min_price_and_hundred_row_limit(run):
    prices_by_spu = {
        0: [49_999],
        1: [None],
        2: [0, 90_000],
        3: [50_000, None],
        **dict.fromkeys(range(4, 120), [60_000]),
    }
    tables = {
        PRODUCTS: [make_product(spu_id, f"s-{spu_id:03}") for spu_id in prices_by_spu]
        + [make_product(200, "S-003", None)],
        VARIANTS: [
            make_variant(0, spu_id, price, total_sales=31)
            for spu_id in prices_by_spu
            for price in prices_by_spu[spu_id]
        ]
        + [make_variant(0, 200, total_sales=31)],
        OFFER_LOG: [make_not_found_marker(1, "S-004 ", DAY)],
    }
    batch = run(
        "worklist_batch", tables, "position", "style_key", "brand", "min_cn_lowest"
    )
    assert batch[:3] == [
        (1, "S-003", None, 100_000),
        (2, "S-003", "Acme", 50_000),
        (3, "S-005", "Acme", 60_000),
    ]
    assert batch[-1] == (100, "S-102", "Acme", 60_000)


def test_match_summary_groups_by_search_date(run):
    pages = [
        make_search_page(1, "A-1", f"{DAY} 23:50", card("A-1")),
        make_search_page(2, "a-1", f"{DAY} 23:49:59", card("A-1")),
        make_search_page(3, "B-2", DAY, card("other")),
        make_search_page(4, "B-2", DAY, card("B-2", price="1,000")),
        {**make_search_page(5, "B-2", "2026-05-25"), "html": None},
    ]
    tables = {
        SEARCH_PAGES: pages,
        OPTION_PAYLOADS: [make_visit(1, "9001", "2026-05-25", {"265": True})],
    }
    assert run("match_summary", tables) == [
        (date(2026, 5, 24), 4, 2, 2, 1, 1, 1),
        (date(2026, 5, 25), 1, 1, 0, 0, 0, 1),
    ]


def test_retail_price_changes_compares_offers_chronologically_per_listing(run):
    offer_log = [
        make_offer(9, "A", "2026-05-20", 80_000),
        make_offer(2, "B", "2026-05-21", 80_000),
        make_offer(3, "A", "2026-05-22", 0),
        make_not_found_marker(4, "A", "2026-05-22"),
        make_offer(6, "A", "2026-05-23", 90_000),
        make_offer(5, "B", "2026-05-23", 60_000),
        make_offer(7, "C", "2026-05-24", 1, goods_no="9002"),
    ]
    changes = run(
        "retail_price_changes",
        {OFFER_LOG: offer_log},
        "seq",
        "prev_price",
        "price",
        "change_pct",
    )
    assert changes == [(5, 80_000, 60_000, -25.0), (6, 60_000, 90_000, 50.0)]


def test_pick_dry_run_excludes_prices_equal_to_threshold(run):
    tables = {
        PRODUCTS: [make_product(1, "A"), make_product(2, "B")],
        VARIANTS: [
            make_variant(11, 1),
            make_variant(12, 1, 100_001),
            make_variant(13, 1, size_kr=" "),
            make_variant(21, 2),
        ],
        OFFER_LOG: [make_offer(1, "a", DAY, 85_000), make_offer(2, "B", DAY, 70_000)],
    }
    assert run("pick_dry_run", tables) == [
        (70, 0, 0, 0),
        *((threshold, 1, 1, -30_000) for threshold in (75, 80)),
        (85, 2, 2, -45_001),
        *((threshold, 3, 2, -60_001) for threshold in (90, 95, 100)),
    ]


def test_pick_warnings_flags_each_warning_condition(run):
    stock = {"sizes": [{"size": "265", "available": True}]}
    tables = {
        PRODUCTS: [
            make_product(spu_id, style_id) for spu_id, style_id in enumerate("ABCD", 1)
        ],
        VARIANTS: [
            make_variant(11, 1, 200_000, avg_30_day=100_001),
            make_variant(12, 1, 200_000, avg_30_day=100_000, size_kr="270"),
            *(make_variant(spu_id * 10, spu_id) for spu_id in (2, 3, 4)),
        ],
        OFFER_LOG: [
            make_offer(1, "A", "2026-05-21", 85_000, goods_no="1", **stock),
            make_offer(2, "B", "2026-05-20", goods_no="2", **stock),
            make_offer(3, "C", DAY, goods_no="3", **stock),
            make_not_found_marker(4, "C", DAY),
            *(
                make_offer(seq, style_id, DAY, goods_no="4", **stock)
                for seq, style_id in [(5, "D"), (6, "E")]
            ),
        ],
    }
    assert run("pick_warnings", tables, "sku_id", "warnings") == [
        (11, ""),
        (12, "size_not_in_stock,loses_at_average_price"),
        (20, "stale_offer"),
        (30, "stale_offer"),
        (40, "shared_listing"),
    ]


def test_pick_brand_summary_uses_inclusive_ten_minute_lookback(run):
    picks = [
        pick(1, "acme", f"{DAY} 07:10", offer_price=799, cn_lowest=1000),
        pick(2, "ACME ", f"{DAY} 07:00", offer_price=800, cn_lowest=1000),
        pick(3, "acme", f"{DAY} 06:59:59", offer_price=1, cn_lowest=1000),
        pick(4, None, f"{DAY} 07:05", offer_price=None, cn_lowest=0),
    ]
    assert run("pick_brand_summary", {PICK_LOG: picks}) == [
        (None, 1, None, None, 0),
        ("ACME ", 2, -20.1, 800, 1000),
    ]


def test_top_picks_per_brand_deduplicates_by_product(run):
    tables = {
        PRODUCTS: [
            make_product(spu_id, "A", ["acme ", "Acme"][spu_id % 2])
            for spu_id in range(1, 13)
        ]
        + [make_product(20, "A", None)],
        VARIANTS: [make_variant(spu_id, spu_id) for spu_id in [*range(1, 13), 20]]
        + [make_variant(sku_id, 12, 200_000) for sku_id in (31, 30)],
        OFFER_LOG: [make_offer(1, "A", DAY)],
    }
    assert run(
        "top_picks_per_brand",
        tables,
        "brand_key",
        "position",
        "sku_id",
        "cn_margin",
        "picked_variants",
    ) == [
        ("", 1, 20, -20_000, 1),
        ("ACME", 1, 30, -120_000, 3),
        *(("ACME", sku_id + 1, sku_id, -20_000, 1) for sku_id in range(1, 10)),
    ]


def test_brand_coverage_funnel_drops_one_product_per_stage(run):
    offer_log = [
        make_not_found_marker(1, "B", DAY),
        make_offer(2, "C", DAY),
        make_offer(3, "C", DAY, in_stock=False),
        make_offer(4, "D", DAY, 85_000),
        make_offer(5, "e ", DAY),
        make_not_found_marker(6, "E", "2026-05-25"),
    ]
    tables = {
        PRODUCTS: [
            *(
                make_product(spu_id, style_id)
                for spu_id, style_id in enumerate("ABCDE")
            ),
            make_product(9, None, None),
        ],
        VARIANTS: [make_variant(sku_id, sku_id // 2) for sku_id in range(10)],
        OFFER_LOG: offer_log,
    }
    assert run("brand_coverage_funnel", tables) == [
        (False, "", 1, 0, 0, 0, 0),
        (False, "ACME", 5, 4, 3, 2, 1),
        (True, "", 6, 4, 3, 2, 1),
    ]


def test_feed_search_matches_style_id_and_item_name(run):
    picks = [
        pick(1, "Zorvane", item_name="Trail runner " + "가" * 60),
        pick(2, "zorvane", item_name="Runner", style_id="A0-01"),
        pick(3, "Zorvane", "2026-05-25", item_name="Court", goods_no="9001"),
        pick(4, None, item_name="10-0"),
    ]
    tables = {
        PICK_LOG: picks,
        OFFER_LOG: [make_offer(1, "A", DAY, product_name="Runner 0-0")],
    }
    assert run(
        "feed_search", tables, "search_name", "spu_id", "display_name", "match_count"
    ) == [
        ("brand_text", 1, "Trail runner " + "가" * 37, 1),
        ("latest", 3, "Runner 0-0", 1),
        ("text", 2, "Runner", 2),
        ("text", 4, "10-0", 2),
    ]


def test_feed_sort_order_and_brand_facets(run):
    brand_size_pairs = [
        ("b", "95"),
        ("B ", "95"),
        ("b", "100"),
        (None, None),
        ("é", "1"),
        ("", "1"),
    ]
    picks = [
        pick(spu_id, brand, size_kr=size)
        for spu_id, (brand, size) in enumerate(brand_size_pairs)
    ]
    positions = run(
        "feed_sorted", {PICK_LOG: picks, OFFER_LOG: []}, "position", "spu_id"
    )
    assert positions == [(1, 3), (2, 5), (3, 2), (4, 0), (4, 1), (6, 4)]
    assert run("brand_facets", {}) == [("", 1), ("B ", 2), ("b", 3), ("é", 4)]


def test_change_detect_uses_state_as_of_observation_time(run):
    def make_history_row(seq: int, time: str, price: int) -> dict:
        return {
            **pick(1, None, f"{DAY} {time}"),
            "seq": seq,
            "size_kr": "265",
            "offer_price": price,
            "in_stock": True,
        }

    observations = [
        ("06:59", 0, 1, True),
        ("07:00", 0, 2, True),
        ("07:30", 5, 2, None),
        ("08:00", None, 2, True),
    ]
    tables = {
        PRICE_HISTORY: [
            make_history_row(1, "07:00", 1),
            make_history_row(2, "07:00", 2),
            make_history_row(0, "08:00", 3),
        ],
        OBSERVATIONS: [
            make_observation(1, f"{DAY} {time}", *state)
            for time, *state in observations
        ]
        + [make_observation(2, f"{DAY} 07:00", 9, 9, sku_id=12)],
    }
    assert [row[2:] for row in run("change_detect", tables)] == [
        (at(f"{DAY} 07:30"), 2, True, False, True),
        (at(f"{DAY} 08:00"), 0, False, True, False),
    ]


def test_monitor_key_conflicts_counts_distinct_states_per_cycle(run):
    observations = [
        *(
            make_observation(1, f"{DAY} 07:00", price, sku_id=sku_id)
            for sku_id, price in [(11, None), (12, 0)]
        ),
        *(
            make_observation(2, f"{DAY} 07:30", in_stock=in_stock, goods_no="9002")
            for in_stock in (True, False, None, None)
        ),
        *(
            make_observation(3, f"{DAY} {time}", price, size_kr="270")
            for time, price in [("07:00", 1), ("07:30", 2)]
        ),
    ]
    assert run("monitor_key_conflicts", {OBSERVATIONS: observations}) == [
        (1, "265", 2, 1, 3, 2, 2)
    ]


def test_size_premium_uses_exact_medians(run):
    prices = [
        (1, "250", 100),
        (1, "265", 300),
        (1, "280", 0),
        (2, "250", 100),
        (2, "265", 100),
        (2, "265", 400),
    ]
    tables = {
        PRODUCTS: [
            make_product(1, "A"),
            make_product(2, "B", "acme "),
            make_product(3, "C", primary_cat="Bags"),
        ],
        VARIANTS: [
            make_variant(0, spu_id, price, size_kr=size)
            for spu_id, size, price in [*prices, (3, "250", 9)]
        ],
    }
    assert run("size_premium", tables) == [
        ("ACME", "250", 2, 2, 0.75),
        ("ACME", "265", 3, 2, 1.5),
    ]

"""Tests for cleaning, validating and loading exports."""

from datetime import date

import pytest

from pricegap.functions.exports import LOAD_RULES
from pricegap.jobs import catalog as jobs
from pricegap.operators import catalog, exports, integrity, profiling
from pricegap.sources.tables import (
    EXPORT_ROWS,
    PRODUCT_SNAPSHOTS,
    PRODUCTS,
    QUARANTINED_ROWS,
    SIZE_COLUMNS,
    VARIANT_SNAPSHOTS,
    VARIANTS,
)
from pricegap.sources.warehouse import Warehouse
from tests.samples import VALID_SKU_IDS, make_export, make_export_row
from tests.support import (
    Stopped,
    export_name,
    make_df,
    write_input_file,
    stop_before_writing,
    values,
)

CATALOG_TABLES = (PRODUCTS, VARIANTS, PRODUCT_SNAPSHOTS, VARIANT_SNAPSHOTS)


def collect_tables(warehouse) -> list:
    return [values(warehouse.read(table), *table.columns) for table in CATALOG_TABLES]


def test_each_cleaning_rule_drops_one_row():
    funnel_df = profiling.cleaning_funnel(make_df(EXPORT_ROWS, make_export()))
    assert values(funnel_df, "step", "rows_before", "rows_after") == [
        (1, 11, 10),
        (2, 10, 9),
        (3, 9, 8),
        (4, 8, 7),
    ]


def test_load_archives_previous_rows_under_new_load_date(warehouse, source):
    write_input_file(source, EXPORT_ROWS, make_export("20260524"))
    assert jobs.load_catalog(warehouse) == jobs.LoadReport(
        export_name("20260524"), None, 4, 7, 0
    )
    assert values(warehouse.read(PRODUCTS), "spu_id", "item_name") == [
        (1, "Runner"),
        (2, "Tee"),
        (3, "Court"),
        (5, "Cap"),
    ]

    write_input_file(
        source,
        EXPORT_ROWS,
        [
            make_export_row("20260525", 1),
            make_export_row("20260525", 2, sku_id=99),
            make_export_row("20261340", 1),
        ],
    )
    assert jobs.load_catalog(warehouse) == jobs.LoadReport(
        export_name("20260525"), None, 1, 2, 1
    )
    expected_snapshots = [
        (sku_id, date(2026, 5, 25), export_name("20260524")) for sku_id in VALID_SKU_IDS
    ]
    assert (
        values(warehouse.read(VARIANT_SNAPSHOTS), "sku_id", "load_date", "file_name")
        == expected_snapshots
    )

    tables_before = collect_tables(warehouse)
    jobs.load_catalog(warehouse)
    assert collect_tables(warehouse)[:3] == tables_before[:3]
    expected_snapshots.append((99, date(2026, 5, 25), export_name("20260525")))
    assert (
        values(warehouse.read(VARIANT_SNAPSHOTS), "sku_id", "load_date", "file_name")
        == expected_snapshots
    )


def test_load_reports_dropped_and_archived_row_counts(warehouse, source):
    write_input_file(source, PRODUCTS, [{"spu_id": 8}, {"spu_id": 9}])
    write_input_file(
        source, VARIANTS, [{"sku_id": sku_id, "spu_id": 9} for sku_id in (1, 2, 3, 4)]
    )
    write_input_file(
        source, VARIANT_SNAPSHOTS, [{"sku_id": 1, "load_date": date(2026, 5, 24)}]
    )
    write_input_file(
        source,
        EXPORT_ROWS,
        [
            *make_export(),
            make_export_row("20260524", 12, total_sales="<5", size_spec="A/S"),
        ],
    )
    report = jobs.load_catalog(warehouse)
    assert (report.cleaning, report.archived) == (
        jobs.CleaningReport(12, 1, 2, 1, 1),
        jobs.ArchiveReport(2, 3),
    )


@pytest.mark.parametrize(
    "flaw",
    [{"sku_id": 11}, {"sku_id": None}, {"spu_id": None}, {"listing_status": None}],
)
def test_rejected_load_leaves_tables_unchanged(warehouse, source, flaw):
    write_input_file(source, EXPORT_ROWS, make_export("20260524"))
    jobs.load_catalog(warehouse)
    tables_before = collect_tables(warehouse)
    write_input_file(
        source,
        EXPORT_ROWS,
        [
            make_export_row("20260525", 1),
            make_export_row("20260525", 2, **{"sku_id": 99, **flaw}),
        ],
    )
    report = jobs.load_catalog(warehouse)
    assert report.failed and "20260525" in report.refusal
    assert collect_tables(warehouse) == tables_before


@pytest.mark.parametrize(
    "table", [VARIANT_SNAPSHOTS, VARIANTS], ids=lambda table: table.name
)
def test_interrupted_load_leaves_catalog_intact_and_can_be_retried(
    spark, warehouse, source, table
):
    write_input_file(source, EXPORT_ROWS, make_export("20260524"))
    jobs.load_catalog(warehouse)
    tables_before = collect_tables(warehouse)
    write_input_file(source, EXPORT_ROWS, [make_export_row("20260525", 1, spu_id=9)])
    reference_warehouse = Warehouse.scratch(spark, warehouse)
    jobs.load_catalog(reference_warehouse)
    expected = collect_tables(reference_warehouse)

    with stop_before_writing(table), pytest.raises(Stopped):
        jobs.load_catalog(warehouse)
    assert collect_tables(warehouse)[:2] == tables_before[:2]
    jobs.load_catalog(warehouse)
    assert collect_tables(warehouse) == expected


def test_backfill_matches_daily_loads(spark, warehouse, source):
    daily_exports = [
        make_export("20260521"),
        [make_export_row("20260522", 1), make_export_row("20260522", 2)],
        [make_export_row("20260523", 1, total_sales="7")],
        [make_export_row("20260525", 1, cn_lowest="KRW5")],
        make_export("20260526"),
    ]
    for rows in daily_exports:
        write_input_file(source, EXPORT_ROWS, rows)
        jobs.load_catalog(warehouse)
    backfill_warehouse = Warehouse.scratch(spark, str(source))
    with stop_before_writing(VARIANTS), pytest.raises(Stopped):
        jobs.backfill_catalog(backfill_warehouse)
    report = jobs.backfill_catalog(backfill_warehouse)
    assert (len(report.loaded), list(report.refused)) == (4, [export_name("20260522")])
    assert collect_tables(backfill_warehouse) == collect_tables(warehouse)


def test_catch_up_matches_sequential_loads_of_pending_exports(spark, warehouse, source):
    write_input_file(
        source, EXPORT_ROWS, make_export("20260520") + make_export("20260521")
    )
    jobs.load_catalog(warehouse)
    reference_warehouse = Warehouse.scratch(spark, warehouse)
    for rows in (
        [],
        [make_export_row("20260522", 1, spu_id=None)],
        [make_export_row("20260523", 1, spu_id=9)],
        make_export("20260525"),
    ):
        write_input_file(source, EXPORT_ROWS, rows)
        jobs.load_catalog(reference_warehouse)
    expected = collect_tables(reference_warehouse)
    with stop_before_writing(VARIANTS), pytest.raises(Stopped):
        jobs.catch_up_catalog(warehouse)
    report = jobs.catch_up_catalog(warehouse)
    assert (len(report.loaded), list(report.refused)) == (3, [export_name("20260522")])
    assert collect_tables(warehouse) == expected


def test_enrich_sizes_adds_size_columns_to_legacy_schema(warehouse, source):
    cleaned_df = exports.clean_export(make_df(EXPORT_ROWS, make_export()))
    warehouse.replace(
        {
            PRODUCTS.without("created_at"): exports.deduplicate_products(cleaned_df),
            VARIANTS.without(*SIZE_COLUMNS, "created_at"): cleaned_df,
        }
    )
    assert jobs.enrich_sizes(warehouse) == jobs.SizeReport(
        kr_set=3, apparel_set=2, apparel_cleared=1
    )
    first_run_rows = values(warehouse.read(VARIANTS))
    assert values(catalog.size_coverage(warehouse.read(VARIANTS))) == [(7, 3, 1, 3)]
    jobs.enrich_sizes(warehouse)
    assert values(warehouse.read(VARIANTS)) == first_run_rows


def test_existing_sizes_are_preserved_unless_extracted_or_cleared():
    products_df = make_df(
        "spu_id bigint, primary_cat string",
        [(1, "women's apparel "), (2, "UNDERWEAR"), (3, "Shoes")],
    )
    variants_df = make_df(
        "sku_id bigint, spu_id bigint, size_spec string, size_kr string, size_apparel string",
        [
            (1, 1, "SIZE L", "250", "M"),
            (2, 1, None, "", "a "),
            (3, 2, "KR 95", None, "M"),
            (4, 3, "SIZE L", None, "M"),
            (5, 9, "SIZE L KR 260", "250", None),
        ],
    )
    assert values(
        catalog.enrich_sizes(variants_df, products_df), "sku_id", *SIZE_COLUMNS
    ) == [
        (1, "250", "L"),
        (2, "", None),
        (3, "95", None),
        (4, None, "M"),
        (5, "260", None),
    ]
    assert values(
        catalog.variants_in_categories(
            variants_df, products_df, catalog.APPAREL_CATEGORIES
        ),
        "sku_id",
    ) == [1, 2]


def test_merge_preserves_newer_rows_and_quarantines_null_ids(warehouse, source):
    file_name_by_sku = {
        1: export_name("20260526"),
        2: export_name("20260525"),
        3: None,
        4: "manual",
    }
    write_input_file(
        source,
        VARIANTS,
        [
            {
                "sku_id": sku_id,
                "spu_id": 1,
                "size_kr": "250",
                "cn_lowest": 1,
                "file_name": file_name,
            }
            for sku_id, file_name in file_name_by_sku.items()
        ],
    )
    write_input_file(
        source,
        EXPORT_ROWS,
        [
            make_export_row("20260525", sku_id, sku_id=sku_id, cn_lowest="-")
            for sku_id in (1, 2, 3)
        ],
    )
    write_input_file(
        source,
        EXPORT_ROWS,
        [
            make_export_row("20260524", row_no, sku_id=5, cn_lowest=str(row_no))
            for row_no in (7, 8)
        ],
    )
    write_input_file(
        source,
        EXPORT_ROWS,
        [
            make_export_row("20260524", 1, sku_id=2),
            make_export_row("20260524", 2, spu_id=None),
            make_export_row("20261340", 1, sku_id=6),
        ],
    )
    assert jobs.merge_exports(warehouse) == jobs.MergeReport(
        inserted=1, updated=2, kept=2, quarantined=1
    )
    first_run_rows = values(warehouse.read(VARIANTS), "sku_id", "size_kr", "cn_lowest")
    assert first_run_rows == [
        (1, "250", 1),
        (2, "250", None),
        (3, "250", None),
        (4, "250", 1),
        (5, None, 7),
    ]
    jobs.merge_exports(warehouse)
    assert (
        values(warehouse.read(VARIANTS), "sku_id", "size_kr", "cn_lowest")
        == first_run_rows
    )
    assert values(warehouse.read(QUARANTINED_ROWS), "row_no") == [2]


def test_reconciliation_enforces_absolute_and_relative_tolerances():
    cases = {
        "a": (100, 99),
        "b": (100, 98),
        "c": (2000, 2010),
        "d": (2000, 1989),
        "e": (0, 5),
        "f": (5, 0),
    }
    raw_rows = [
        make_export_row("", 0, file_name=name, total_sales=None) for name in cases
    ]
    raw_rows += [
        make_export_row("", 1, file_name=name, size_spec="A/S")
        for name, (expected_count, _) in cases.items()
        for _ in range(expected_count)
    ]
    variant_rows = [
        {"file_name": name}
        for name, (_, loaded_count) in cases.items()
        for _ in range(loaded_count)
    ]
    input_dfs = (
        make_df(EXPORT_ROWS, raw_rows),
        make_df(PRODUCTS, [{"file_name": "f"}]),
        make_df(VARIANTS, variant_rows),
    )
    expected_actions = ["accept", "reload", "accept", "reload", "unchecked", "load"]
    assert values(
        integrity.reconcile(*input_dfs), "file_name", "action", "products_loaded"
    ) == [(name, action, 0) for name, action in zip(cases, expected_actions)]
    assert set(
        values(integrity.reconcile(*input_dfs, LOAD_RULES), "expected_rows")
    ) == {0}


def test_daily_differences_include_exports_with_no_valid_rows():
    raw_rows = [
        make_export_row("20260521", 1),
        make_export_row("20260522", 1, avg_30_day=None),
        make_export_row("20260524", 1),
        make_export_row("20260525", 1, cn_lowest=" 100000"),
        make_export_row("20260526", 1, cn_lowest="-"),
        make_export_row("20260526", 2),
    ]
    differences_df = exports.daily_differences(make_df(EXPORT_ROWS, raw_rows))
    actual_df = differences_df.selectExpr(
        "day(load_date)", "day(prev_date)", "kind", "cn_lowest", "prev_cn_lowest"
    )
    assert values(actual_df) == [
        (22, 21, "removed", None, 100_000),
        (24, 22, "added", 100_000, None),
        (26, 25, "changed", None, 100_000),
    ]

"""Tests for the lookup job and the daily pipeline, through the library API and the CLI."""

from datetime import date
from unittest import mock

import pytest

from pricegap.cli import main
from pricegap.jobs import daily
from pricegap.jobs.catalog import ArchiveReport, CleaningReport, SizeReport
from pricegap.jobs.monitor import watch
from pricegap.jobs.offers import run_lookups
from pricegap.jobs.picks import run_picks
from pricegap.operators import lookups
from pricegap.plans.daily import morning_report
from pricegap.plans.picks import current_picks
from pricegap.sources.tables import (
    EXPORT_ROWS,
    FEED,
    OBSERVATIONS,
    OFFER_LOG,
    OFFERS,
    OPTION_PAYLOADS,
    PICK_LOG,
    PRICE_HISTORY,
    PRODUCTS,
    SEARCH_PAGES,
    VARIANT_SNAPSHOTS,
    VARIANTS,
)
from pricegap.sources.warehouse import Warehouse
from tests.samples import (
    card,
    make_export,
    make_export_workbook,
    make_export_row,
    make_not_found_marker,
    make_observation,
    make_offer,
    make_search_page,
    make_visit,
)
from tests.support import (
    at,
    export_name,
    make_df,
    write_input_file,
    scans_run,
    stop_before_writing,
    values,
)

STYLE_ID = "AB1234-100"


@pytest.fixture
def fetched(source):
    write_input_file(
        source,
        SEARCH_PAGES,
        [
            make_search_page(
                1, STYLE_ID.lower(), "2026-05-24 07:10", card(f"Runner {STYLE_ID}")
            )
        ],
    )
    write_input_file(
        source,
        OPTION_PAYLOADS,
        [make_visit(1, "9001", "2026-05-24 07:11", {"265": True})],
    )


def collect_tables(warehouse) -> list:
    return [
        values(warehouse.read(table))
        for table in (PRODUCTS, VARIANTS, VARIANT_SNAPSHOTS, OFFER_LOG, PICK_LOG, FEED)
    ]


def test_lookups_resume_and_retry_errors(warehouse, source):
    styles = {1: "A-1", 2: "B-2", 3: "C-3", 4: "D-4", 5: "E 5"}
    write_input_file(
        source,
        PRODUCTS,
        [
            {"spu_id": spu_id, "style_id": style_id, "primary_cat": "shoes "}
            for spu_id, style_id in styles.items()
        ],
    )
    write_input_file(
        source,
        VARIANTS,
        [
            {"sku_id": spu_id, "spu_id": spu_id, "total_sales": 40, "cn_lowest": spu_id}
            for spu_id in styles
        ],
    )
    write_input_file(
        source,
        OFFER_LOG,
        [
            make_not_found_marker(50, "d-4", "2026-05-24 07:00"),
            make_not_found_marker(60, "A-1", "2026-05-23 23:59"),
        ],
    )
    write_input_file(
        source,
        OPTION_PAYLOADS,
        [make_visit(1, "9001", "2026-05-25 00:05", {"265": True})],
    )
    pages = [
        make_search_page(1, "A-1", "2026-05-24 23:55", card("A-1")),
        make_search_page(2, "B-2", "2026-05-24 08:00"),
        make_search_page(3, "B-2", "2026-05-24 09:00", card("B-2")),
        make_search_page(4, "C-3", "2026-05-24 08:00", card("C-3", price="1,000")),
        make_search_page(5, "C-3", "2026-05-25 08:00", card("C-3")),
        make_search_page(6, "D-4", "2026-05-24 08:00", card("D-4")),
    ]
    write_input_file(source, SEARCH_PAGES, pages)

    def run_and_summarize(**kwargs):
        report = run_lookups(warehouse, **kwargs)
        return report.styles_due, values(
            report.appended, "lookup_id", "found", "in_stock"
        )

    with mock.patch.object(
        lookups, "lookup_outcomes", wraps=lookups.lookup_outcomes
    ) as outcomes_spy:
        assert run_and_summarize(limit=1, price_floor=2) == (1, [(2, False, False)])
    assert values(outcomes_spy.call_args.args[0], "lookup_id") == [2, 3]
    assert run_and_summarize() == (2, [(1, True, True)])
    assert run_and_summarize() == (1, [])
    write_input_file(
        source,
        SEARCH_PAGES,
        [make_search_page(7, "C-3", "2026-05-24 10:00", card("C-3"))],
    )
    assert run_and_summarize() == (1, [(7, True, False)])
    assert [
        row[1] for row in values(warehouse.read(OFFER_LOG), "seq", "lookup_id")
    ] == [None, None, 2, 1, 7]


def test_ingest_before_any_fetch_leaves_all_styles_due(warehouse, source):
    write_input_file(source, EXPORT_ROWS, make_export())
    report = daily.run_ingest(warehouse)
    assert (report.styles_due, report.found_count, report.marker_count) == (1, 0, 0)
    assert warehouse.read(OFFER_LOG).isEmpty()


def test_morning_report_for_new_skipped_and_rejected_loads(spark, warehouse, source):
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
    assert values(morning_report(spark, warehouse))[0][1:] == (
        "load",
        12,
        1,
        2,
        1,
        1,
        3,
        2,
        7,
        3,
        2,
        1,
        3,
    )
    daily.refresh_catalog(warehouse)
    assert values(morning_report(spark, warehouse))[0][1:] == (
        "accept",
        12,
        1,
        2,
        1,
        1,
        0,
        0,
        7,
        3,
        2,
        1,
        3,
    )
    write_input_file(
        source,
        EXPORT_ROWS,
        [make_export_row("20260525", 1), make_export_row("20260525", 2)],
    )
    assert values(morning_report(spark, warehouse))[0][1:] == (
        "refused",
        2,
        0,
        0,
        0,
        0,
        *[None] * 7,
    )


def test_daily_run_scans_export_at_most_three_times_and_never_scans_feed(
    spark, warehouse, source, fetched
):
    write_input_file(source, EXPORT_ROWS, make_export())
    for action, expected_scans in (("load", 3), ("accept", 2)):
        with scans_run(spark) as scan_paths:
            report = daily.run_day(warehouse)
        assert (report.ingest.action, report.feed.feed_rows) == (action, 2)
        assert scan_paths.count(EXPORT_ROWS.path(source)) == expected_scans
        assert not any(path.endswith(f"/{FEED.name}") for path in scan_paths)


def test_price_change_in_redownloaded_export_is_detected_only_with_verify_content(
    warehouse, source
):
    write_input_file(source, EXPORT_ROWS, make_export())
    daily.refresh_catalog(warehouse)
    verify_settings = daily.Settings(verify_content=True)
    assert daily.refresh_catalog(warehouse, verify_settings).action == "accept"
    warehouse.replace(
        {
            EXPORT_ROWS: make_df(
                EXPORT_ROWS,
                [make_export_row("20260524", 1, cn_lowest="KRW1"), *make_export()[1:]],
            )
        }
    )
    assert [
        daily.refresh_catalog(warehouse, settings).action
        for settings in (daily.DEFAULT_SETTINGS, verify_settings)
    ] == ["accept", "reload"]
    assert values(warehouse.read(VARIANTS).filter("sku_id = 11"), "cn_lowest") == [1]


def test_first_daily_run_succeeds_and_rerun_is_idempotent(warehouse, source, fetched):
    write_input_file(source, EXPORT_ROWS, make_export())
    report = daily.run_day(warehouse)
    step_reports = (
        CleaningReport(11, 1, 1, 1, 1),
        ArchiveReport(0, 0),
        SizeReport(3, 2, 1),
    )
    assert report.ingest == daily.IngestReport(
        export_name("20260524"),
        date(2026, 5, 24),
        "load",
        4,
        7,
        3,
        1,
        1,
        1,
        1,
        0,
        3,
        *step_reports,
    )
    assert set(report.stages.values()) == {"succeeded"}
    assert values(warehouse.read(FEED), "size_kr", "offer_name", "snap_date") == [
        (size, f"Runner {STYLE_ID}", "2026-05-24") for size in ("265", "270")
    ]
    tables_before = collect_tables(warehouse)
    assert daily.run_day(warehouse).ingest.action == "accept"
    assert collect_tables(warehouse) == tables_before


@pytest.mark.parametrize(
    "table, stages",
    [
        (VARIANTS, ["failed", "skipped", "skipped"]),
        (OFFER_LOG, ["failed", "skipped", "skipped"]),
        (PICK_LOG, ["succeeded", "failed", "succeeded"]),
        (FEED, ["succeeded", "succeeded", "failed"]),
    ],
)
def test_retried_daily_run_matches_uninterrupted_run(
    spark, warehouse, source, fetched, table, stages
):
    write_input_file(source, EXPORT_ROWS, make_export())
    write_input_file(source, VARIANTS, [{"sku_id": 99, "spu_id": 9}])
    reference_warehouse = Warehouse.scratch(spark, str(source))
    daily.run_day(reference_warehouse)
    with stop_before_writing(table):
        assert list(daily.run_day(warehouse).stages.values()) == stages
    assert not daily.run_day(warehouse).failed
    assert collect_tables(warehouse) == collect_tables(reference_warehouse)


def test_new_offer_is_applied_despite_lower_seq_than_appended_rows(
    spark, warehouse, source, fetched
):
    write_input_file(source, EXPORT_ROWS, make_export())
    assert daily.run_day(warehouse).pick.pick_count == 2
    next(watch(warehouse))
    warehouse.compact(OFFER_LOG)
    write_input_file(
        source, OFFER_LOG, [make_offer(0, STYLE_ID, "2026-05-25", in_stock=False)]
    )
    assert (
        run_picks(warehouse, at("2026-05-25")).pick_count
        == current_picks(spark, warehouse).count()
        == 0
    )
    assert next(watch(warehouse, quiet_start=False)).stock_changes == 2


def run_cli(warehouse, *args: str) -> int:
    return main([*args, "--source", warehouse.source, "--target", warehouse.target])


def test_cli_fails_and_writes_nothing_for_rejected_export(
    warehouse, source, fetched, tmp_path
):
    write_input_file(
        source,
        EXPORT_ROWS,
        [make_export_row("20260524", 1), make_export_row("20260524", 2)],
    )
    assert [run_cli(warehouse, command) for command in ("load", "ingest", "daily")] == [
        1,
        1,
        1,
    ]
    assert not (tmp_path / "target").exists()


def test_cli_end_to_end_from_workbook_to_feed(
    spark, warehouse, fetched, tmp_path, capsys
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / export_name("20260524")).write_bytes(make_export_workbook(make_export()))
    (tmp_path / "seller.args").write_text(
        f"--inbox={inbox}\n--brands=acme\n--listing-url=https://store.example/\n"
    )
    assert run_cli(warehouse, "daily", f"@{tmp_path / 'seller.args'}") == 0
    assert set(values(warehouse.read(FEED), "offer_link")) == {
        "https://store.example/9001"
    }
    assert values(warehouse.read(PRODUCTS), "spu_id") == [1, 5]

    run_cli(warehouse, "fresh", str(inbox), "--recency", "1hour")
    assert capsys.readouterr().out.endswith(f"{inbox / export_name('20260524')}\n")
    run_cli(warehouse, "locate", "feed")
    assert values(spark.read.json(capsys.readouterr().out.strip()), "size_kr") == [
        "265",
        "270",
    ]
    run_cli(
        warehouse, "query", "picks_size_in_stock", "--output", str(tmp_path / "result")
    )
    assert values(spark.read.parquet(str(tmp_path / "result")), "size_status") == [
        "available",
        "not_offered",
    ]


def test_printed_summary_includes_every_brand(warehouse, source, capsys):
    write_input_file(
        source,
        PRODUCTS,
        [
            {"spu_id": spu_id, "style_id": STYLE_ID, "brand": f"Maker{spu_id}"}
            for spu_id in range(60)
        ],
    )
    write_input_file(
        source,
        VARIANTS,
        [
            {"sku_id": spu_id, "spu_id": spu_id, "size_kr": "265", "cn_lowest": 10**6}
            for spu_id in range(60)
        ],
    )
    write_input_file(source, OFFER_LOG, [make_offer(1, STYLE_ID, "2026-05-24")])
    run_cli(warehouse, "pick")
    assert capsys.readouterr().out.count("Maker") == 60


def test_cli_runs_individual_pipeline_steps(warehouse, source, fetched):
    write_input_file(source, EXPORT_ROWS, make_export())
    write_input_file(
        source, OBSERVATIONS, [make_observation(1, "2026-05-24", size_kr="300")]
    )
    commands = [
        "backfill",
        "catch-up",
        "merge",
        "sizes",
        "archive 2026-05-25",
        "worklist --limit 5",
        "lookup --day 2026-05-24 --limit 5",
        "merge-offers",
        "compact",
        "pick --dry-run",
        "pick --ratio 0.5",
        "reach",
        "dashboard",
        "search --brand Acme --text RUN",
        "monitor --cycles 1",
        "seed",
        "replay",
        "stream changes",
        "query variants_as_of day=2026-05-24",
        "superseded",
    ]
    assert {run_cli(warehouse, *command.split()) for command in commands} == {0}
    row_counts = [
        warehouse.read(table).count()
        for table in (VARIANT_SNAPSHOTS, OFFERS, PICK_LOG, FEED, PRICE_HISTORY)
    ]
    assert row_counts == [14, 1, 1, 1, 3]

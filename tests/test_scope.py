"""Tests for incremental monitor cycles, which compare only products with new data."""

import random
from unittest import mock

import pytest

from pricegap.jobs import scope
from pricegap.jobs.layout import bucket_catalog
from pricegap.jobs.logs import compact_logs
from pricegap.jobs.monitor import run_cycle
from pricegap.sources.tables import (
    OFFER_LOG,
    PRICE_HISTORY,
    PRODUCTS,
    SAVED_STATES,
    VARIANTS,
    WATCHED_OFFERS,
    WATCHED_PRODUCTS,
)
from tests.samples import make_not_found_marker, make_offer
from tests.support import (
    Stopped,
    after_next_write,
    assert_same_rows,
    at,
    make_df,
    write_input_file,
    physical_plan,
    settings,
    corrupt_files,
    run_sql_statement,
    stop_before_writing,
    values,
)

NOW = at("2026-06-01")


@pytest.fixture
def watched(warehouse, source):
    """Load ten products in three sizes and run an initial cycle. Products 8 and 9 share styles with 0 and 1."""
    write_input_file(
        source,
        PRODUCTS,
        [{"spu_id": spu, "style_id": f"S-{spu % 8}"} for spu in range(10)],
    )
    write_input_file(
        source,
        VARIANTS,
        [
            {"sku_id": sku, "spu_id": sku % 10, "size_kr": str(sku % 3)}
            for sku in range(40)
        ],
    )
    write_input_file(
        source,
        OFFER_LOG,
        [make_offer(style, f"S-{style}", "2026-05-20", 10) for style in range(8)],
    )
    assert get_cycle_counts(warehouse) == (30, 30, 0)
    return warehouse


def get_cycle_counts(warehouse, quiet: bool = False) -> tuple[int, int, int]:
    report = run_cycle(warehouse, NOW, quiet)
    return report.checked, report.compared, report.changed


def test_cycle_without_new_data_does_not_read_catalog_or_views(watched, source):
    assert get_cycle_counts(watched) == (30, 0, 0)
    for directory in (
        source,
        *map(watched.location, (PRICE_HISTORY, SAVED_STATES, WATCHED_OFFERS)),
    ):
        corrupt_files(directory)
    assert get_cycle_counts(watched) == (30, 0, 0)


def test_cycle_counts_all_products_but_compares_only_found_styles(watched, source):
    same_price = make_offer(12, "S-3", "2026-05-21", 10)
    delisted = make_offer(13, "S-4", "2026-05-21", goods_no=None)
    write_input_file(
        source,
        OFFER_LOG,
        [
            make_offer(10, "s-0 ", "2026-05-21"),
            make_not_found_marker(11, "S-2", "2026-05-21"),
            same_price,
            delisted,
        ],
    )
    assert get_cycle_counts(watched, quiet=True) == (27, 9, 0)
    assert get_cycle_counts(watched) == (27, 9, 6)
    write_input_file(source, OFFER_LOG, [make_offer(14, "S-4", "2026-05-22", 10)])
    assert get_cycle_counts(watched) == (30, 3, 0)


def test_affected_products_are_broadcast_only_below_threshold(spark, watched, source):
    write_input_file(source, OFFER_LOG, [make_offer(10, "S-2", "2026-05-21")])
    cycle_scope = scope.Scope.of_next_cycle(watched)
    variants = watched.read(VARIANTS)
    assert "BroadcastHashJoin" in physical_plan(cycle_scope.of_products(variants))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in physical_plan(cycle_scope.of_products(variants))
        assert get_cycle_counts(watched) == (30, 3, 3)


@pytest.mark.parametrize(
    "unwritten, afterwards",
    [(PRICE_HISTORY, (30, 30, 3)), (WATCHED_PRODUCTS, (30, 3, 0))],
)
def test_changes_are_saved_exactly_once_after_history_or_checkpoint_write_failure(
    watched, source, unwritten, afterwards
):
    write_input_file(source, OFFER_LOG, [make_offer(10, "S-2", "2026-05-21")])
    with stop_before_writing(unwritten), pytest.raises(Stopped):
        run_cycle(watched, NOW)
    assert get_cycle_counts(watched) == afterwards
    assert values(watched.read(PRICE_HISTORY).filter("kind = 'change'"), "spu_id") == [
        2,
        2,
        2,
    ]


def test_lookup_arriving_mid_cycle_is_processed_in_next_cycle(watched, source):
    with after_next_write(
        lambda: write_input_file(
            source, OFFER_LOG, [make_offer(10, "S-2", "2026-05-21")]
        )
    ):
        assert get_cycle_counts(watched) == (30, 0, 0)
    assert get_cycle_counts(watched) == (30, 3, 3)
    with mock.patch.object(scope, "FULL_EVERY", 2):
        assert get_cycle_counts(watched) == (30, 30, 0)
    assert len(watched.batches(WATCHED_PRODUCTS)) == 1


def test_incremental_cycles_match_full_cycle_rows_and_counts(watched, tmp_path):
    rng = random.Random(5)
    seqs = iter(range(100, 200))

    def make_random_lookup() -> dict:
        style = f"s-{rng.randrange(9)}"
        day = f"2026-05-{rng.randint(19, 28)}"
        goods_no = rng.choice(["1", "2", ""])
        return make_offer(next(seqs), style, day, rng.randrange(3), goods_no=goods_no)

    external_row = {
        "seq": 1,
        "spu_id": 5,
        "size_kr": "1",
        "snapshot_at": at("2026-07-01"),
        "offer_price": 999,
    }
    events = [
        (
            lambda: watched.append(
                PRICE_HISTORY, make_df(PRICE_HISTORY, [external_row])
            ),
            True,
        ),
        (
            lambda: watched.replace(
                {VARIANTS: watched.read(VARIANTS).filter("sku_id < 25").fillna(7)}
            ),
            False,
        ),
        (lambda: compact_logs(watched), True),
        (lambda: bucket_catalog(watched, 2, shard_rows=2), True),
    ]
    columns = (
        "spu_id",
        "size_kr",
        "kind",
        "sku_id",
        "cn_lowest",
        "offer_price",
        "prev_offer_price",
    )
    for step, (event, is_incremental) in enumerate(events):
        watched.append(
            OFFER_LOG, make_df(OFFER_LOG, [make_random_lookup() for _ in range(3)])
        )
        event()
        snapshot_dir = tmp_path / f"before{step}"
        for table in (PRODUCTS, VARIANTS, OFFER_LOG, PRICE_HISTORY):
            write_input_file(snapshot_dir, table, watched.read(table).toArrow())
        report = run_cycle(watched, NOW)
        assert_same_rows(
            values(report.appended, *columns),
            run_sql_statement(snapshot_dir, "monitor_cycle", columns),
        )
        assert report.checked == len(
            set(
                run_sql_statement(
                    snapshot_dir, "market_intersection", ["spu_id", "size_kr"]
                )
            )
        )
        assert (report.compared < report.checked) == is_incremental

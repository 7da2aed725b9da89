"""Tests for change detection in monitor cycles and history replay."""

import random
from dataclasses import replace
from datetime import timedelta
from unittest import mock

from pricegap.jobs import monitor as jobs
from pricegap.jobs.logs import compact_logs
from pricegap.jobs.picks import run_picks
from pricegap.plans.monitor import monitor_cycle
from pricegap.sources.tables import (
    ALERTS,
    OBSERVATIONS,
    OFFER_LOG,
    PRICE_HISTORY,
    PRODUCTS,
    VARIANTS,
)
from pricegap.sources.warehouse import Warehouse
from tests.samples import make_not_found_marker, make_observation, make_offer
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    write_input_file,
    corrupt_files,
    run_sql_statement,
    stop_before_writing,
    values,
)


def write_input_catalog(source) -> None:
    write_input_file(
        source, PRODUCTS, [{"spu_id": 1, "style_id": "AB-1", "brand": "Acme"}]
    )
    colour_variants = [
        {"sku_id": 12, "cn_lowest": 5},
        {"sku_id": 11, "cn_lowest": None},
    ]
    write_input_file(
        source,
        VARIANTS,
        [
            {"spu_id": 1, "size_kr": "265", "avg_30_day": 7, **variant}
            for variant in colour_variants
        ],
    )


def test_replay_saves_seeds_and_changes_in_event_time_order(warehouse, source):
    rows = [
        make_observation(9, "2026-05-24 23:00"),
        make_observation(2, "2026-05-24 23:30"),
        make_observation(3, "2026-05-25 00:00", offer_price=90_000),
        make_observation(3, "2026-05-25 00:00", offer_price=90_000),
        make_observation(4, "2026-05-25 00:00", offer_price=1, sku_id=12),
        make_observation(5, "2026-05-28 08:00", None, 90_000, False),
        make_observation(6, "2026-05-28 08:30", 0, 90_000, False),
        make_observation(7, "2026-05-28 09:00", 0, 90_000, None, brand=None),
    ]
    write_input_file(source, OBSERVATIONS, rows)
    assert values(jobs.replay_history(warehouse), "seq", "kind", "message") == [
        (3, "change", "Acme AB1234-100 (265) | retail 84,999→90,000"),
        (5, "change", "Acme AB1234-100 (265) | market 100,000→0 | stock Y→N"),
        (7, "change", " AB1234-100 (265) | stock N→N"),
        (9, "seed", None),
    ]


def test_cycles_reload_tables_and_alert_once_per_change(warehouse, source):
    write_input_catalog(source)
    write_input_file(source, OFFER_LOG, [make_offer(1, "ab-1", "2026-05-24", 84_999)])
    messages = []
    cycles = jobs.watch(
        warehouse,
        timedelta(0),
        notify=lambda alerts: messages.extend(values(alerts, "message")),
    )

    first, second = next(cycles), next(cycles)
    write_input_file(source, OFFER_LOG, [make_offer(2, "ab-1", "2026-05-25", 90_000)])
    third, fourth = next(cycles), next(cycles)
    counts = [
        (report.checked, report.seeded, report.changed)
        for report in (first, second, third, fourth)
    ]
    assert counts == [(1, 1, 0), (1, 0, 0), (1, 0, 1), (1, 0, 0)]
    history = warehouse.read(PRICE_HISTORY)
    assert (
        messages
        == values(jobs.alerts(history), "message")
        == ["Acme AB-1 (265) | retail 84,999→90,000"]
    )
    assert values(history, "offer_price", "sku_id", "cn_lowest", "avg_30_day") == [
        (84_999, 11, 0, 0),
        (90_000, 11, 0, 0),
    ]


def test_watch_continues_after_failed_cycle(warehouse, source):
    write_input_catalog(source)
    cycles = jobs.watch(warehouse, timedelta(0), cycles=2)
    assert next(cycles) is None
    write_input_file(source, OFFER_LOG, [make_offer(1, "AB-1", "2026-05-24")])
    assert [report.seeded for report in cycles] == [1]


def test_clock_skew_does_not_duplicate_alerts(warehouse, source):
    write_input_catalog(source)
    write_input_file(source, OFFER_LOG, [make_offer(1, "AB-1", "2026-05-24")])
    write_input_file(
        source,
        PRICE_HISTORY,
        [
            {
                "seq": 10**12,
                "spu_id": 1,
                "size_kr": "265",
                "snapshot_at": at("2026-06-01"),
            }
        ],
    )
    assert [jobs.run_cycle(warehouse, at("2026-05-24")).changed for _ in range(2)] == [
        1,
        0,
    ]


def test_seeding_adds_only_keys_without_history(warehouse, source):
    write_input_file(
        source,
        PRICE_HISTORY,
        [{"seq": 7, "spu_id": 1, "size_kr": "265", "snapshot_at": at("2026-06-01")}],
    )
    new_size_rows = [
        make_observation(2, "2026-05-25", 5, size_kr="270"),
        make_observation(3, "2026-05-24", None, size_kr="270"),
    ]
    write_input_file(
        source, OBSERVATIONS, [make_observation(1, "2026-05-24"), *new_size_rows]
    )
    assert [jobs.seed_history(warehouse).count() for _ in range(2)] == [1, 0]
    assert values(warehouse.read(PRICE_HISTORY), "size_kr", "cn_lowest", "message") == [
        ("265", None, None),
        ("270", 0, None),
    ]


def test_delivers_all_alerts_after_notifier_failure_and_restart(
    warehouse, source, caplog
):
    write_input_file(
        source, PRODUCTS, [{"spu_id": 1, "style_id": "AB-1", "brand": "Acme"}]
    )
    write_input_file(
        source,
        VARIANTS,
        [{"sku_id": size, "spu_id": 1, "size_kr": str(size)} for size in range(1500)],
    )
    write_input_file(source, OFFER_LOG, [make_offer(1, "AB-1", "2026-05-24", 10)])
    failures = [OSError("made-up outage")]

    def notify(alerts):
        if failures:
            raise failures.pop()
        jobs.log_alerts(alerts)

    cycles = jobs.watch(warehouse, timedelta(0), notify=notify)
    assert next(cycles).seeded == 1500
    write_input_file(source, OFFER_LOG, [make_offer(2, "AB-1", "2026-05-25", 20)])
    assert next(cycles) is None
    assert [next(cycles).changed for _ in range(2)] == [0, 0]
    assert caplog.text.count("retail 10→20") == warehouse.read(ALERTS).count() == 1500

    write_input_file(source, OFFER_LOG, [make_offer(3, "AB-1", "2026-05-26", 30)])
    with stop_before_writing(ALERTS):
        assert next(cycles) is None
    assert next(jobs.watch(warehouse, quiet_start=False)).changed == 0
    assert values(warehouse.read(ALERTS)) == values(
        jobs.alerts(warehouse.read(PRICE_HISTORY))
    )
    assert warehouse.read(ALERTS).count() == 3000


def test_quiet_start_seeds_from_market_data_and_defers_changes_to_next_cycle(
    warehouse, source
):
    write_input_catalog(source)
    write_input_file(source, VARIANTS, [{"sku_id": 13, "spu_id": 1, "size_kr": "270"}])
    write_input_file(source, OFFER_LOG, [make_offer(1, "AB-1", "2026-05-24")])
    write_input_file(
        source,
        PRICE_HISTORY,
        [{"seq": 7, "spu_id": 1, "size_kr": "265", "snapshot_at": at("2026-05-01")}],
    )
    cycles = jobs.watch(warehouse, timedelta(0))
    first = next(cycles)
    assert (
        first.checked,
        first.changed,
        values(first.appended, "size_kr", "kind"),
    ) == (2, 0, [("270", "seed")])
    assert not warehouse.exists(ALERTS)
    assert values(next(cycles).appended, "size_kr", "kind") == [("265", "change")]


def test_monitor_cycle_plan_delivers_alerts(spark, warehouse, source):
    write_input_catalog(source)
    write_input_file(source, OFFER_LOG, [make_offer(1, "AB-1", "2026-05-24")])
    write_input_file(
        source,
        PRICE_HISTORY,
        [{"seq": 7, "spu_id": 1, "size_kr": "265", "snapshot_at": at("2026-05-01")}],
    )
    with mock.patch.object(Warehouse, "scratch", return_value=warehouse):
        assert values(monitor_cycle(spark, str(source)), "kind") == ["change"]
    assert values(warehouse.read(ALERTS), "message") == [
        "Acme AB-1 (265) | retail 0→80,000 | stock N→Y"
    ]


def test_cycle_does_not_reread_processed_log_batches(warehouse, source):
    write_input_catalog(source)
    cycles = jobs.watch(
        warehouse,
        timedelta(0),
        clock=iter(at(f"2026-06-0{day}") for day in range(1, 9)).__next__,
    )
    for seq in (1, 2):
        write_input_file(
            source, OFFER_LOG, [make_offer(seq, "AB-1", f"2026-05-2{seq}", seq)]
        )
        next(cycles)
    compact_logs(warehouse)
    assert next(cycles).changed == 0
    for directory in (
        OFFER_LOG.path(source),
        warehouse.location(PRICE_HISTORY),
        warehouse.location(ALERTS),
    ):
        corrupt_files(directory)
    warehouse.append(
        OFFER_LOG, make_df(OFFER_LOG, [make_offer(3, "AB-1", "2026-05-23", 3)])
    )
    assert values(next(cycles).appended, "prev_offer_price", "offer_price") == [(2, 3)]
    assert warehouse.read_days(ALERTS, at("2026-06-04").date()).count() == 1
    assert values(
        run_picks(warehouse, at("2026-06-05")).picks, "sku_id", "offer_price"
    ) == [(12, 3)]


def test_cycles_match_full_recompute_with_late_data_restarts_and_compaction(
    spark, warehouse, source, tmp_path
):
    rng = random.Random(3)
    seqs = iter(random.Random(4).sample(range(10**7), 500))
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

    def make_random_date() -> str:
        return f"2026-05-{rng.randint(10, 28)}"

    def make_random_lookups() -> list[dict]:
        """Generate lookups whose timestamps and sequence numbers both arrive out of order."""
        offers = [
            make_offer(
                next(seqs),
                f"s-{rng.randrange(8)}",
                make_random_date(),
                rng.randrange(99),
            )
            for _ in range(6)
        ]
        return [*offers, make_not_found_marker(next(seqs), "S-1", make_random_date())]

    def make_late_state() -> dict:
        key = {"spu_id": rng.randrange(10), "size_kr": rng.choice(["0", "1", None])}
        return {
            "seq": next(seqs),
            **key,
            "snapshot_at": at(make_random_date()),
            "offer_price": 1000,
        }

    events = [
        lambda: write_input_file(source, OFFER_LOG, make_random_lookups()),
        lambda: write_input_file(
            source, PRICE_HISTORY, [make_late_state() for _ in range(8)]
        ),
        lambda: compact_logs(warehouse),
        lambda: warehouse.append(
            PRICE_HISTORY, make_df(PRICE_HISTORY, [make_late_state() for _ in range(8)])
        ),
        lambda: warehouse.replace(
            {OFFER_LOG: make_df(OFFER_LOG, make_random_lookups())}
        ),
    ]
    view_overrides = {
        name: replace(getattr(jobs, name), fold_every=2)
        for name in ("OFFER_VIEW", "STATE_VIEW")
    }
    columns = (
        "spu_id",
        "size_kr",
        "kind",
        "sku_id",
        "offer_price",
        "prev_offer_price",
        "prev_in_stock",
    )
    for step, event in enumerate(events):
        warehouse.append(OFFER_LOG, make_df(OFFER_LOG, make_random_lookups()))
        event()
        for table in (PRODUCTS, VARIANTS, OFFER_LOG, PRICE_HISTORY):
            write_input_file(
                tmp_path / f"before{step}",
                table,
                warehouse.read(table, missing_ok=True).toArrow(),
            )
        restarted_warehouse = Warehouse(spark, warehouse.target, warehouse.source)
        with mock.patch.multiple(jobs, **view_overrides):
            appended_rows = values(
                jobs.run_cycle(restarted_warehouse, at(f"2026-05-1{step}")).appended,
                *columns,
            )
        assert appended_rows
        assert_same_rows(
            appended_rows,
            run_sql_statement(tmp_path / f"before{step}", "monitor_cycle", columns),
        )
    ids = values(warehouse.read(PRICE_HISTORY), "seq")
    assert len(set(ids)) == len(ids)


def test_overwriting_history_does_not_resend_alerts(warehouse):
    change = {"seq": 1, "spu_id": 1, "snapshot_at": at("2026-05-01"), "kind": "change"}
    warehouse.append(PRICE_HISTORY, make_df(PRICE_HISTORY, [change]))
    assert [jobs.send_pending_alerts(warehouse) for _ in range(2)] == [1, 0]
    warehouse.replace(
        {PRICE_HISTORY: make_df(PRICE_HISTORY, [change, {**change, "seq": 2}])}
    )
    assert jobs.send_pending_alerts(warehouse) == 1
    assert values(warehouse.read(ALERTS), "seq") == [1, 2]

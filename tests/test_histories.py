"""Test time-series and history operators against hand-computed boundary cases."""

from datetime import date, timedelta

from pricegap.operators import catalog, monitor, offers, pick_log, prices
from pricegap.sources.tables import (
    OBSERVATIONS,
    OFFER_LOG,
    PICK_LOG,
    PRODUCTS,
    VARIANT_SNAPSHOTS,
    VARIANTS,
)
from tests.samples import (
    make_not_found_marker,
    make_observation,
    make_offer,
    make_snapshot,
)
from tests.support import at, make_df, values


def may_date(day: int) -> date:
    return date(2026, 5, day)


def make_snapshots_df(prices_by_day: dict[int, int | None]):
    return make_df(
        VARIANT_SNAPSHOTS,
        [make_snapshot(1, day, price) for day, price in prices_by_day.items()],
    )


def test_daily_bars_compute_time_weighted_average_within_each_day():
    rows = [
        make_observation(5, "2026-05-24 08:00", 100),
        make_observation(1, "2026-05-24 08:30", 0),
        make_observation(2, "2026-05-24 09:00", 999),
        make_observation(3, "2026-05-24 09:00", 200),
        make_observation(4, "2026-05-24 12:00", 50),
        make_observation(6, "2026-05-25 00:00", 70),
    ]
    assert values(prices.daily_bars(make_df(OBSERVATIONS, rows + rows))) == [
        (11, may_date(24), 100, 200, 50, 50, 3, 175.0),
        (11, may_date(25), 70, 70, 70, 70, 1, 70.0),
    ]


def test_price_versions_distinguish_null_from_zero_and_span_missing_days():
    versions_df = prices.price_versions(
        make_snapshots_df({1: None, 2: None, 3: 0, 4: 5, 9: 5, 10: 0})
    )
    assert values(
        versions_df,
        "version_no",
        "valid_from",
        "valid_to",
        "cn_lowest",
        "snapshot_count",
    ) == [
        (1, may_date(1), may_date(3), None, 2),
        (2, may_date(3), may_date(4), 0, 1),
        (3, may_date(4), may_date(10), 5, 2),
        (4, may_date(10), None, 0, 1),
    ]


def test_price_spikes_require_three_prices_in_trailing_week():
    spikes_df = prices.price_spikes(
        make_snapshots_df(
            {1: 100, 2: 120, 3: 900, 4: 0, 7: 60, 8: 220, 10: 219, 14: 900}
        )
    )
    assert values(spikes_df.drop("sku_id")) == [
        (may_date(7), 60, 3, 120.0, 0.5),
        (may_date(8), 220, 4, 110.0, 2.0),
        (may_date(14), 900, 3, 219.0, 900 / 219),
    ]


def test_backtest_uses_only_offers_before_snapshot_date():
    offer_log = [
        make_offer(1, "a", "2026-05-01 00:00", 80),
        make_not_found_marker(2, "A", "2026-05-01 09:00"),
        make_offer(3, "A", "2026-05-08 23:59", 10, in_stock=False),
    ]
    snapshots_df = make_snapshots_df(
        {1: 100, 2: 100, 3: 100, 8: 500, 9: 90, 10: 0, 12: 200}
    )
    result_df = prices.backtest(
        snapshots_df,
        make_df(PRODUCTS, [{"spu_id": 1, "style_id": "A "}]),
        make_df(OFFER_LOG, offer_log),
    )
    assert values(result_df) == [
        (may_date(2), 1, 1, 0, -3.5),
        (may_date(3), 1, 1, 1, 90.0),
        (may_date(8), 1, 0, 0, 0.0),
    ]


def test_catalog_as_of_reads_first_snapshot_after_date():
    current_df = make_df(VARIANTS, [{"sku_id": 1, "cn_lowest": 30}])
    snapshots_df = make_snapshots_df({10: 10, 20: 20})
    prices_as_of = [
        values(
            catalog.catalog_as_of(current_df, snapshots_df, may_date(day)), "cn_lowest"
        )
        for day in (9, 10, 19, 20)
    ]
    assert prices_as_of == [[10], [20], [20], [30]]


def test_streak_ends_only_when_a_run_omits_the_pick():
    picks = [(1, "265"), (1, "265"), (5, "265"), (6, None), (7, "265")]
    rows = [
        {"spu_id": 1, "size_kr": size, "snapshot_at": at(f"{may_date(day)} 07:00")}
        for day, size in picks
    ]
    assert values(pick_log.streaks(make_df(PICK_LOG, rows))) == [
        (1, "265", may_date(1), may_date(5), 2, None, False),
        (1, "265", may_date(7), may_date(7), 1, None, True),
    ]


def test_offers_become_stale_by_age_or_later_not_found_marker():
    offer_log = [
        make_offer(1, "old", "2026-05-20 23:59"),
        make_offer(2, "fresh", "2026-05-21 00:00"),
        make_not_found_marker(3, "found again", "2026-05-24 07:00"),
        make_offer(4, "found again", "2026-05-24 07:00"),
        make_offer(5, "missed", "2026-05-24 07:00"),
        make_not_found_marker(6, "missed", "2026-05-24 07:00"),
        make_not_found_marker(7, "never found", "2026-05-01"),
    ]
    stale_df = offers.stale_offers(make_df(OFFER_LOG, offer_log))
    assert values(stale_df, "style_key", "age_days", "misses_since") == [
        ("MISSED", 0, 1),
        ("OLD", 4, 0),
    ]


def test_observation_gaps_end_at_next_observation_or_stay_open():
    rows = [
        make_observation(seq, f"2026-05-{time}")
        for seq, time in enumerate(["24 22:00", "25 00:00", "25 02:01"])
    ]
    rows += [
        make_observation(7, "2026-05-25 00:00", size_kr="270"),
        make_observation(8, "2026-05-25 00:01", size_kr="275"),
    ]
    assert values(
        monitor.find_observation_gaps(make_df(OBSERVATIONS, rows), timedelta(hours=2))
    ) == [
        (1, "265", at("2026-05-25 00:00"), at("2026-05-25 02:01")),
        (1, "270", at("2026-05-25 00:00"), None),
    ]

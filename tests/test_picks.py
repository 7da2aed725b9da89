"""Tests for offers, picks and the dashboard feed."""

import json
import random
from itertools import combinations
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from pricegap.jobs import catalog
from pricegap.jobs.offers import upsert_offers
from pricegap.jobs.picks import FeedReport, get_feed_status, publish_feed, run_picks
from pricegap.operators import offers, picks
from pricegap.plans.picks import current_picks, purchase_plan
from pricegap.sources.tables import (
    EXPORT_ROWS,
    FEED_DATES,
    OFFER_LOG,
    OFFERS,
    PICK_LOG,
    PRODUCTS,
    VARIANTS,
)
from tests.samples import make_export, make_not_found_marker, make_offer
from tests.support import (
    Stopped,
    at,
    data_dir,
    make_df,
    write_input_file,
    stop_before_writing,
    values,
)

OFFER_LOG_ROWS = [
    make_offer(1, "ab1234-100", "2026-05-24 07:10", 84_999),
    make_offer(
        2,
        "EF-3",
        "2026-05-24 07:10",
        85_000,
        goods_no="9003",
        sizes=[{"size": "260", "available": True}],
    ),
    make_offer(3, "AB1234-100 ", "2026-05-25 07:10", 90_000),
    make_not_found_marker(4, "EF-3", "2026-05-25 07:10"),
    make_not_found_marker(5, "CD-2", "2026-05-25 07:10"),
]


@pytest.fixture
def stocked(warehouse, source):
    write_input_file(source, EXPORT_ROWS, make_export())
    write_input_file(source, OFFER_LOG, OFFER_LOG_ROWS)
    catalog.ExportLoader(warehouse, catalog.get_latest_export(warehouse)).finish(
        with_sizes=True
    )
    return warehouse


def test_picks_include_all_logged_offers_strictly_below_threshold(stocked):
    picks_df = picks.find_picks(
        stocked.read(PRODUCTS),
        stocked.read(VARIANTS),
        offers.with_style_key(stocked.read(OFFER_LOG)),
    )
    assert values(
        picks_df,
        "size_kr",
        "offer_price",
        "margin",
        "margin_pct",
        "cn_margin",
        "cn_margin_pct",
    ) == [
        ("265", 84_999, -5001, -5.6, -15_001, -15.0),
        ("270", 84_999, 84_999, None, -115_001, -57.5),
        ("270", 90_000, 90_000, None, -110_000, -55.0),
    ]


def test_retry_is_idempotent_and_new_run_appends(stocked):
    dry_run_report = run_picks(stocked, at("2026-05-25 08:00"), dry_run=True)
    assert (
        dry_run_report.pick_count,
        dry_run_report.summary,
        stocked.read(PICK_LOG, missing_ok=True).count(),
    ) == (1, None, 0)
    for time in ("08:00", "08:00", "09:00"):
        report = run_picks(stocked, at(f"2026-05-25 {time}"))
    saved_rows = values(stocked.read(PICK_LOG), "pick_id", "snapshot_at", "pick_reason")
    reason = "offer(90000) < cn_lowest(200000) * 0.85 = 170000 (15% fee)"
    assert [row[1:] for row in saved_rows] == [
        (at("2026-05-25 08:00"), reason),
        (at("2026-05-25 09:00"), reason),
    ]
    assert saved_rows[0][0] < saved_rows[1][0]
    assert values(report.summary, "brand", "pick_count", "avg_cn_margin_pct") == [
        ("Acme", 1, -55.0)
    ]


def test_offer_upsert_is_independent_of_batching(warehouse):
    tied_offer = make_offer(6, "AB1234-100", "2026-05-25 07:10", None)
    for batch in (
        [OFFER_LOG_ROWS[3], tied_offer],
        OFFER_LOG_ROWS[2:],
        OFFER_LOG_ROWS[:2],
        OFFER_LOG_ROWS[:2],
    ):
        upsert_offers(warehouse, make_df(OFFER_LOG, batch))
    with stop_before_writing(OFFERS), pytest.raises(Stopped):
        upsert_offers(
            warehouse, make_df(OFFER_LOG, [make_offer(7, "EF-3", "2026-05-26")])
        )
    latest_ts = at("2026-05-25 07:10")
    assert values(
        warehouse.read(OFFERS),
        "style_key",
        "found",
        "price",
        "sizes.size",
        "in_stock",
        "updated_at",
    ) == [
        ("AB1234-100", True, None, None, True, latest_ts),
        ("CD-2", False, None, None, False, latest_ts),
        ("EF-3", True, 85_000, ["260"], True, latest_ts),
    ]


def test_stockout_periods_match_reference_implementation():
    rng = random.Random(1)
    log = []
    for seq in range(1500):
        sizes = [
            {
                "size": rng.choice(["260", "265", None]),
                "available": rng.choice([True, False, False, None]),
            }
            for _ in range(3)
        ]
        time = f"2026-05-{rng.randint(10, 16)} 07:0{rng.randrange(2)}:{rng.randrange(20):02}"
        log.append(
            make_offer(
                seq,
                "A",
                time,
                goods_no=rng.choice(["hot", None, str(rng.randrange(40))]),
                sizes=sizes,
            )
        )

    periods, open_periods = [], {}
    for row in sorted(
        (row for row in log if row["goods_no"]),
        key=lambda row: (row["updated_at"], row["seq"]),
    ):
        for size in ("260", "265"):
            key = (row["goods_no"], size)
            flags = {
                entry["available"] for entry in row["sizes"] if entry["size"] == size
            }
            if True in flags:
                open_periods.pop(key, [None] * 6)[4] = row["updated_at"]
            elif False in flags:
                if key not in open_periods:
                    periods.append(
                        open_periods.setdefault(
                            key, [*key, row["seq"], row["updated_at"], None, 0]
                        )
                    )
                open_periods[key][5] += 1
    assert values(offers.stockout_periods(make_df(OFFER_LOG, log))) == sorted(
        map(tuple, periods)
    )


def test_publish_feed_writes_sorted_json_and_replaces_previous_feed(warehouse, source):
    def make_pick(pick_id, brand, size_kr, day="2026-05-24"):
        item = {
            "spu_id": 1,
            "style_id": "A",
            "brand": brand,
            "size_kr": size_kr,
            "goods_no": "9001",
        }
        return {"pick_id": pick_id, "snapshot_at": at(day), **item}

    def read_feed_lines(report: FeedReport) -> list[str]:
        files = sorted(Path(urlsplit(report.location).path).glob("*/part-*.json"))
        lines = [
            line
            for file in files
            for line in file.read_text(encoding="utf-8").splitlines()
        ]
        assert len(lines) == report.feed_rows
        return lines

    write_input_file(
        source,
        OFFER_LOG,
        [make_offer(seq, "A", "2026-05-24", product_name="러닝화") for seq in (1, 2)],
    )
    write_input_file(
        source,
        PICK_LOG,
        [
            make_pick(1, "Bolt", "95"),
            make_pick(2, "bolt ", "100"),
            make_pick(3, "acme", "9"),
            make_pick(4, "acme", "9"),
        ],
    )
    assert len(read_feed_lines(publish_feed(warehouse))) == 3
    write_input_file(source, PICK_LOG, [make_pick(5, None, None, "2026-05-25")])
    feed_lines = read_feed_lines(
        publish_feed(warehouse, published_at=at("2026-05-25 19:30"))
    )
    assert values(get_feed_status(warehouse)) == [
        ("2026-05-25 19:30:00", 4, 2, 5, at("2026-05-25").date())
    ]
    order = [(row["brand"], row["size_kr"]) for row in map(json.loads, feed_lines)]
    assert order == [("", ""), ("acme", "9"), ("bolt ", "100"), ("Bolt", "95")]
    assert all("러닝화" in line for line in feed_lines)
    assert values(warehouse.read(FEED_DATES), "position", "pick_count") == [
        (1, 1),
        (2, 4),
    ]


@pytest.mark.parametrize("seed", range(3))
def test_purchase_plan_approximates_brute_force_optimum(seed):
    rng = random.Random(seed)
    prices = [rng.choice([100, 100, 300, 1000]) for _ in range(12)]
    rows = [
        (sku_id, 1, price, price * rng.choice([2, 2, 3, 5]))
        for sku_id, price in enumerate(prices)
    ]
    budget = sum(prices) // 3

    def compute_profit(purchases) -> float:
        return sum(0.85 * row[3] - row[2] for row in purchases)

    subsets = (subset for size in range(13) for subset in combinations(rows, size))
    optimal_profit = max(
        compute_profit(subset)
        for subset in subsets
        if sum(row[2] for row in subset) <= budget
    )
    plan = picks.plan_purchases(
        make_df(
            "sku_id bigint, spu_id bigint, offer_price bigint, cn_lowest bigint", rows
        ),
        budget,
    ).collect()
    assert sum(row.offer_price for row in plan) <= budget
    assert sum(row.profit for row in plan) == pytest.approx(compute_profit(plan))
    assert compute_profit(plan) >= optimal_profit - max(
        compute_profit([row]) for row in rows
    )


def test_purchase_plan_selects_picks_by_descending_return(spark):
    candidates = sorted(
        current_picks(spark, data_dir("sf0.1")).collect(),
        key=lambda row: (-row.cn_lowest / row.offer_price, row.sku_id),
    )
    remaining_budget = sum(row.offer_price for row in candidates) // 10
    expected = []
    for row in candidates:
        if (remaining_budget := remaining_budget - row.offer_price) >= 0:
            expected.append(row.sku_id)
    assert values(purchase_plan(spark, data_dir("sf0.1")), "sku_id") == sorted(expected)

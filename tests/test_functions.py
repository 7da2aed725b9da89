"""Test column expressions on edge-case inputs."""

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from pricegap.functions import exports, money, sizes, text, times
from pricegap.sources.tables import SIZES_TYPE
from tests.support import at, make_df

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"


def evaluate_expression(expression, inputs, data_type="string") -> list:
    df = make_df(f"value {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(expression(col("value"))).collect()]


@pytest.mark.parametrize(
    "expression, cases",
    [
        (text.strip, {f"\t{NBSP} a b{WIDE_SPACE}\n": "a b", " ": "", None: None}),
        (text.fold, {" é a  ": " É A", "a\t": "A\t", None: None}),
        (text.fold_known, {"None ": None, " ": None, "ab": "AB", None: None}),
        (
            text.words,
            {"Crème-crème 2, 블랙!": ["crème", "2", "블랙"], "...": [], None: []},
        ),
        (
            exports.parse_price,
            {
                "KRW85,000": 85000,
                f"{NBSP}KRW 85,000\n": 85000,
                "KRW-5": -5,
                "+7": 7,
                "9,223,372,036,854,775,807": 2**63 - 1,
                "9223372036854775808": None,
                "85000.0": None,
                "₩85,000": None,
                "８５": None,
                "8 5": None,
                "KR,W5": None,
                "-": None,
                "": None,
                None: None,
            },
        ),
        (exports.parse_sales, {"1,500+": 1500, " 30+ ": 30, ",+": None, "<5": None}),
        (
            exports.export_date,
            {
                "Export item search results20240229.xlsx": date(2024, 2, 29),
                "Export item search results20250229.xlsx": None,
                "Export item search results00000101.xlsx": None,
                "Export item search results20250402.xlsx\n": None,
                "Export item search results20250402 (1).xlsx": None,
                "~$Export item search results20250402.xlsx": None,
                "export item search results20250402.xlsx": None,
            },
        ),
        (
            exports.folder_of,
            {"a/b/c.xlsx": "a/b", "c.xlsx": "", "/c": "", "a\nb/c": "a\nb"},
        ),
        (
            sizes.kr_size,
            {
                "EU 42 KR 265": "265",
                f"kr{WIDE_SPACE}\t270.5": "270",
                "KR265": None,
                "KR x SKR 05": "05",
                None: None,
            },
        ),
        (
            sizes.apparel_size,
            {
                "Navy/SIZE XL": "XL",
                f"SIZE{NBSP}2Xl": "2X",
                "Size M": None,
                "SIZE A/M": "A",
            },
        ),
    ],
)
def test_text_expressions(expression, cases):
    assert dict(zip(cases, evaluate_expression(expression, cases))) == cases


def round_half_away_from_zero(value: Fraction) -> int:
    return int(abs(value) + Fraction(1, 2)) * (1 if value >= 0 else -1)


def test_margin_permille_matches_exact_rational_arithmetic():
    rng = random.Random(1)
    pairs = [(price, 200_000) for price in range(100, 170_000, 100)]
    pairs += [
        (
            rng.randint(-(10**exponent), 10**exponent),
            rng.randint(1, 10**exponent) * rng.choice([1, -1]),
        )
        for exponent in range(1, 19)
    ]
    pairs += [(price, 200_000) for price in (200_000, 200_100, 200_300)] + [
        (10**15, 1),
        (0, 10**15),
    ]
    pairs += [(2**63 - 1, 1), (-(2**63), 2**63 - 1)]
    permille = money.margin_permille(col("price"), col("base"))
    actual = [
        row[0]
        for row in make_df("price bigint, base bigint", pairs)
        .select(permille)
        .collect()
    ]
    assert actual == [
        round_half_away_from_zero(Fraction(1000 * (price - base), base))
        for price, base in pairs
    ]


def test_margins_and_reason_with_null_or_zero_prices():
    df = make_df(
        "offer_price bigint, est_payout bigint, cn_lowest bigint",
        [(84999, 90000, 100010), (5, 0, None), (None, 1, 1)],
    )
    assert [
        tuple(row)
        for row in df.select(
            *money.margin_columns().values(), money.pick_reason()
        ).collect()
    ] == [
        (
            -5001,
            -5.6,
            -15011,
            -15.0,
            "offer(84999) < cn_lowest(100010) * 0.85 = 85009 (15% fee)",
        ),
        (5, None, None, None, None),
        (None, None, None, None, None),
    ]
    assert (
        df.select(money.pick_reason(Decimal("0.9")))
        .first()[0]
        .endswith("* 0.9 = 90009 (10% fee)")
    )


def test_sizes_serialize_to_json_losslessly():
    size_lists = [
        [
            {"size": '2"7\\0\t보통', "available": None},
            None,
            {"size": None, "available": False},
        ],
        [],
        None,
    ]
    serialized = evaluate_expression(sizes.sizes_as_json, size_lists, SIZES_TYPE)
    assert serialized == [
        json.dumps(size_lists[0], ensure_ascii=False, separators=(",", ":")),
        None,
        None,
    ]


def test_size_status_uses_best_matching_entry():
    def make_sizes(*entries):
        return [{"size": size, "available": available} for size, available in entries]

    size_lists = [
        make_sizes(("265", False), ("265mm", True)),
        make_sizes(("265", False), ("265 (US 8)", None)),
        make_sizes(("265", False), ("2650", True), (None, True)),
        make_sizes(("EU 265", True)) + [None],
        None,
    ]
    statuses = evaluate_expression(
        lambda value: sizes.size_status(value, lit("265")), size_lists, SIZES_TYPE
    )
    assert statuses == [
        "available",
        "unknown",
        "sold_out",
        "not_offered",
        "not_offered",
    ]


def test_wall_clock_arithmetic_ignores_daylight_saving():
    before_dst = times.timestamp_ntz_literal(at("2025-03-09 01:55"))
    in_dst_gap = times.timestamp_ntz_literal(at("2025-03-09 02:05:00.5"))
    slot_diff = times.time_slot(in_dst_gap, timedelta(minutes=10)) - times.time_slot(
        before_dst, timedelta(minutes=10)
    )
    row = (
        make_df("one int", [(1,)])
        .select(in_dst_gap, times.seconds_between(before_dst, in_dst_gap), slot_diff)
        .first()
    )
    assert tuple(row) == (at("2025-03-09 02:05:00.5"), 600.5, 1)

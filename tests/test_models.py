"""Tests for model accuracy on held-out data and for data leakage."""

import math
import random
import statistics
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from pricegap.models import (
    availability,
    categories,
    forecast,
    listings,
    missing_prices,
    price_index,
    segments,
)
from pricegap.plans import insights
from pricegap.sources.tables import (
    OFFER_LOG,
    PRODUCTS,
    SEARCH_PAGES,
    VARIANT_SNAPSHOTS,
    VARIANTS,
)
from tests.samples import (
    card,
    make_not_found_marker,
    make_offer,
    make_search_page,
    make_snapshot,
)
from tests.support import (
    area_under_roc,
    assert_same_rows,
    data_dir,
    make_df,
    query_tables,
    values,
)


@pytest.fixture
def stored(spark):
    return lambda table, scale="sf0.01": table.read(spark, data_dir(scale))


def test_forecast_outperforms_last_price_baseline(spark):
    rows = [
        row
        for row in insights.resale_price_forecast(spark, data_dir("sf0.1")).collect()
        if row.actual_price
    ]

    def compute_log_rmse(column: str) -> float:
        return math.sqrt(
            statistics.fmean(
                math.log(row[column] / row.actual_price) ** 2 for row in rows
            )
        )

    assert len(rows) > 1000 and compute_log_rmse(
        "predicted_price"
    ) < 0.9 * compute_log_rmse("last_price")


def test_forecast_does_not_leak_target_date_prices(stored):
    snapshots = stored(VARIANT_SNAPSHOTS)
    is_target = col("load_date") == snapshots.agg(F.max("load_date")).first()[0]
    masked_df = snapshots.withColumns(
        {name: when(~is_target, col(name)) for name in ("cn_lowest", "avg_30_day")}
    )
    assert_same_rows(
        *(
            values(forecast.forecast_prices(df), "sku_id", "predicted_price")
            for df in (snapshots, masked_df)
        )
    )


def test_forecast_falls_back_to_last_price_without_training_data():
    rows = [
        make_snapshot(1, 1, 100),
        make_snapshot(1, 2, 0),
        make_snapshot(1, 3, 120),
        make_snapshot(2, 2, 50),
        make_snapshot(3, 3, 70),
    ]
    assert values(forecast.forecast_prices(make_df(VARIANT_SNAPSHOTS, rows))) == [
        (1, 100, 120, 100.0),
        (2, 50, None, 50.0),
    ]


def test_price_estimates_have_low_median_relative_error(spark):
    rows = insights.missing_price_estimate(spark, data_dir("sf0.1")).collect()
    assert all(0 < row.estimated_price < math.inf for row in rows)
    assert (
        statistics.median(
            abs(row.estimated_price / row.known_price - 1)
            for row in rows
            if row.known_price
        )
        < 0.05
    )


def test_price_estimate_does_not_leak_own_price():
    other_variants = [
        (2, 1, 110_000, None),
        (3, 1, 90_000, 100_000),
        (4, 2, None, None),
        (5, 3, -5, 0),
    ]
    schema = "sku_id bigint, spu_id bigint, cn_lowest bigint, avg_30_day bigint"

    def get_estimates(own_price: int | None, avg_price: int | None) -> dict:
        variants = make_df(schema, [(1, 1, own_price, avg_price), *other_variants])
        estimates_df = missing_prices.estimate_prices(
            variants, make_df(PRODUCTS, [{"spu_id": 1}])
        )
        return dict(values(estimates_df, "sku_id", "estimated_price"))

    for avg_price in (None, 95_000):
        results = [
            get_estimates(own_price, avg_price)
            for own_price in (None, 97_001, 9_000_000)
        ]
        assert len({result[1] for result in results}) == 1
        assert len({result[2] for result in results}) == 3
        assert all(
            0 < estimate < math.inf
            for result in results
            for estimate in result.values()
        )


def test_sellout_risk_model_meets_holdout_auc_threshold(spark):
    rows = insights.sellout_risk_model(spark, data_dir("sf0.1")).collect()
    labels_sql = """
        SELECT seq, NOT lead(in_stock) OVER (PARTITION BY upper(rtrim(style_id, ' ')) ORDER BY updated_at, seq)
        FROM offer_log WHERE found
        QUALIFY in_stock AND updated_at >= (SELECT max(updated_at)::DATE - 3 FROM offer_log)"""
    assert_same_rows(
        [row[:2] for row in rows], query_tables(data_dir("sf0.1"), labels_sql)
    )
    assert area_under_roc(row[1:] for row in rows) >= 0.6


def test_lookup_hit_model_meets_holdout_auc_threshold(spark):
    rows = insights.lookup_hit_model(spark, data_dir("sf0.1")).collect()
    labels_sql = """
        SELECT spu_id, first(found ORDER BY updated_at, seq)
        FROM products p LEFT JOIN offer_log o ON upper(rtrim(p.style_id, ' ')) = upper(rtrim(o.style_id, ' '))
        GROUP BY spu_id HAVING coalesce(min(updated_at) >= (SELECT max(updated_at)::DATE - 6 FROM offer_log), true)"""
    assert_same_rows(
        [row[:2] for row in rows], query_tables(data_dir("sf0.1"), labels_sql)
    )
    assert area_under_roc(row[1:] for row in rows) >= 0.65


def test_availability_models_do_not_train_on_data_after_cutoff(stored):
    log = stored(OFFER_LOG)
    is_last_day = (
        col("updated_at").cast("date")
        == log.agg(F.max("updated_at").cast("date")).first()[0]
    )
    modified_log = log.withColumn("found", col("found") & ~is_last_day)
    risks = [
        dict(values(availability.predict_sellout_risk(df), "seq", "risk"))
        for df in (log, modified_log)
    ]
    assert risks[1] and risks[1] == pytest.approx(
        {seq: risks[0][seq] for seq in risks[1]}
    )
    probabilities = [
        dict(
            values(
                availability.predict_lookup_hit_probability(stored(PRODUCTS), df),
                "spu_id",
                "hit_chance",
            )
        )
        for df in (log, modified_log)
    ]
    assert probabilities[0] == pytest.approx(probabilities[1])


def test_availability_models_handle_single_class_or_empty_training_data():
    log = make_df(
        OFFER_LOG,
        [
            make_not_found_marker(1, "A", "2026-05-01"),
            make_offer(2, "B", "2026-05-24", None),
        ],
    )
    products = make_df(
        PRODUCTS,
        [
            {"spu_id": 1, "style_id": "a"},
            {"spu_id": 2, "style_id": "B", "brand": "New"},
            {"spu_id": 3},
        ],
    )
    assert values(availability.predict_sellout_risk(log)) == [(2, None, 0.5)]
    predictions = values(availability.predict_lookup_hit_probability(products, log))
    assert [row[:2] for row in predictions] == [(2, True), (3, None)] and all(
        0 < row[2] < 0.5 for row in predictions
    )


def test_category_model_meets_accuracy_threshold(spark):
    rows = insights.category_model(spark, data_dir("sf0.1")).collect()
    labeled_rows = [row for row in rows if row.known_category]
    assert {row.predicted_category for row in rows} <= {
        row.known_category for row in labeled_rows
    }
    assert (
        statistics.fmean(
            row.predicted_category == row.known_category for row in labeled_rows
        )
        >= 0.9
    )


def test_category_prediction_does_not_leak_own_label():
    def predict(*rows):
        products = [
            {"spu_id": spu_id, "item_name": name, "primary_cat": label}
            for spu_id, (name, label) in enumerate(rows)
        ]
        return [
            row[2]
            for row in values(
                categories.predict_categories(make_df(PRODUCTS, products))
            )
        ]

    other_products = [
        ("Trail Runner", "Shoes"),
        ("Road Runner", "shoes "),
        ("Boot", "Shoes"),
        ("Tote", "Bags"),
        (None, "None"),
    ]
    assert {
        predict(("RUNNER", own_label), *other_products)[0]
        for own_label in ("Bags", "Hats", None)
    } == {"SHOES"}
    assert predict(*other_products)[-1] == "SHOES"
    assert predict(("Tote", "Bags"), ("Boot", "")) == [None, "BAGS"]


def test_products_are_joined_only_to_candidate_categories(spark):
    # A cross join of products and categories would produce over three billion rows.
    column_exprs = (
        "string(id DIV 2) AS primary_cat",
        "string(id DIV 2) AS item_name",
        "string(id) AS brand",
    )
    predictions = categories.predict_categories(
        spark.range(80_000).selectExpr("id AS spu_id", *column_exprs)
    )
    assert predictions.filter("predicted_category = known_category").count() == 80_000


def test_category_prediction_falls_back_to_leave_one_out_majority_class():
    labels = ["A", "A", "B", "B", "C", "C", None]
    products = [
        {"spu_id": spu_id, "brand": f"Own {spu_id}", "primary_cat": label}
        for spu_id, label in enumerate(labels)
    ]
    assert [
        row[2]
        for row in values(categories.predict_categories(make_df(PRODUCTS, products)))
    ] == list("BBAAAAA")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segmentation_converges_with_low_within_cluster_variance(spark, scale):
    rows = insights.product_segments(spark, data_dir(scale)).collect()
    points = np.array([[row[name] for name in segments.FEATURES] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.segment for row in rows])
    centroids = np.array(
        [points[labels == segment_id].mean(axis=0) for segment_id in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(rows)), labels].sum() <= 0.4 * (points**2).sum()
    )


@pytest.mark.parametrize(
    "prices, expected",
    [
        ([70, 70, 70], [0, 0, 0]),
        ([900, 70, 70, 0, None], [1, 0, 0]),
        ([10, 100, 1000], [0, 1, 2]),
    ],
)
def test_products_with_identical_features_share_a_segment(prices, expected):
    variants = [
        {"sku_id": spu, "spu_id": spu, "cn_lowest": price, "total_sales": -spu}
        for spu, price in enumerate(prices)
    ]
    assert values(
        segments.segment_products(make_df(VARIANTS, variants)), "spu_id", "segment"
    ) == list(enumerate(expected))


def test_price_index_matches_dense_least_squares():
    rng = random.Random(3)
    points = [
        (sku, day, rng.randint(1, 500) * (sku + 1))
        for sku in range(60)
        for day in rng.sample(range(1, 9), rng.randint(1, 5))
    ]
    design_matrix = np.array(
        [
            [sku == level for level in range(60)]
            + [day == level for level in range(2, 9)]
            for sku, day, _ in points
        ],
        float,
    )
    day_effects = [
        0,
        *np.linalg.lstsq(
            design_matrix, np.log([price for *_, price in points]), rcond=None
        )[0][60:],
    ]
    expected = [
        (
            "ACME",
            date(2026, 5, day),
            sum(point[1] == day for point in points),
            100 * math.exp(effect),
        )
        for day, effect in enumerate(day_effects, 1)
    ]

    # The last two dates share a variant only with each other, and the unbranded product has a single observation.
    edge_cases = [
        make_snapshot(70, 20, 5),
        make_snapshot(70, 21, 6),
        make_snapshot(1, 20, 0),
        make_snapshot(71, 3, 9, spu_id=2),
        make_snapshot(72, 3, 9, spu_id=3),
    ]
    expected += [
        ("ACME", date(2026, 5, 20), 1, None),
        ("ACME", date(2026, 5, 21), 1, None),
        ("", date(2026, 5, 3), 1, 100.0),
    ]
    snapshots = make_df(
        VARIANT_SNAPSHOTS, [make_snapshot(*point) for point in points] + edge_cases
    )
    products = make_df(PRODUCTS, [{"spu_id": 1, "brand": "Acme "}, {"spu_id": 2}])
    assert_same_rows(
        price_index.brand_price_index(snapshots, products).collect(), expected
    )


def test_ranker_outperforms_rule_baseline_on_held_out_styles(stored):
    log = stored(OFFER_LOG, "sf0.1")
    cards = listings.extract_card_features(
        stored(SEARCH_PAGES, "sf0.1"), stored(PRODUCTS, "sf0.1")
    )
    is_holdout = xxhash64("style_key") > 0
    ranker = listings.fit_ranker(cards.filter(~is_holdout), log)

    labels_df = log.selectExpr("upper(rtrim(style_id)) AS style_key", "goods_no")
    positives = set(
        values(
            cards.filter(is_holdout).join(labels_df, ["style_key", "goods_no"], "semi"),
            "lookup_id",
            "position",
        )
    )
    matched_ids = {lookup_id for lookup_id, _ in positives}
    best_cards = [
        row
        for row in listings.select_best_cards(
            cards.filter(is_holdout), ranker
        ).collect()
        if row.lookup_id in matched_ids
    ]
    model_accuracy = statistics.fmean(
        row.score > 0.5 and (row.lookup_id, row.position) in positives
        for row in best_cards
    )
    rule_accuracy = statistics.fmean(
        (row.lookup_id, row.rule_position) in positives for row in best_cards
    )
    assert (
        len(best_cards) > 500
        and model_accuracy >= 0.95
        and model_accuracy > rule_accuracy
    )

    cases = {
        "agreed": ["Socks", "Trail Runner AB1234-100"],
        "recovered": ["Socks", "Trail Runner AB1234 100"],
        "replaced": ["Spare insole AB1234-1007", "Trail Runner ab1234100"],
        "rejected": ["Spare insole AB1234-1007"],
        "unmatched": ["Socks", ""],
    }
    pages = [
        make_search_page(lookup_id, "AB1234-100", "2026-05-24", *map(card, titles))
        for lookup_id, titles in enumerate(cases.values())
    ]
    products = make_df(
        PRODUCTS,
        [{"spu_id": 1, "style_id": "ab1234-100", "item_name": "Acme Trail Runner"}],
    )
    features_df = listings.extract_card_features(make_df(SEARCH_PAGES, pages), products)
    assert values(
        listings.select_best_cards(features_df, ranker), "lookup_id", "verdict"
    ) == list(enumerate(cases))

"""Tests that compare sketch-based estimates with exact results."""

import bisect
from datetime import date

from pricegap.jobs.picks import store_pick_sketches
from pricegap.operators import sketches
from pricegap.plans import exports, insights, picks
from pricegap.sources.tables import PICK_LOG
from tests.support import at, data_dir, make_df, write_input_file, query_tables, values

BRAND_KEY_SQL = "coalesce(upper(rtrim(brand, ' ')), '')"


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_column_cardinality_is_close_to_exact_counts(spark):
    estimates = exports.approx_column_cardinality(spark, data_dir("sf0.1")).collect()
    columns = {row.column_name for row in estimates}
    count_queries = map(
        "SELECT file_name, '{0}', count({0}), count(DISTINCT {0}) FROM export_rows GROUP BY 1".format,
        columns,
    )
    exact = {
        row[:2]: row[2:]
        for row in query_tables(data_dir("sf0.1"), " UNION ALL ".join(count_queries))
    }
    assert len(columns) == 21 and len(estimates) == len(exact)
    for file_name, column, non_null_count, estimate in estimates:
        assert non_null_count == exact[file_name, column][0] and is_close(
            estimate, exact[file_name, column][1]
        )


def test_cardinality_counts_empty_strings_and_ignores_duplicates(spark):
    edge_cases_df = make_df(
        "file string, text string, nothing int",
        [("f", text, None) for text in ("", " ", "a", "A", "a", None)],
    )
    assert values(
        sketches.column_cardinality(edge_cases_df, "file", ["text", "nothing"])
    ) == [
        ("f", "nothing", 0, 0),
        ("f", "text", 5, 4),
    ]
    unique_df, duplicated_df = (
        spark.range(0, 200_000 * copies, 1, copies).selectExpr(
            "1 AS file", "id % 200000 AS id"
        )
        for copies in (1, 3)
    )
    estimates = [
        sketches.column_cardinality(df, "file", ["id"]).first().approx_distinct
        for df in (unique_df, duplicated_df)
    ]
    assert estimates[0] == estimates[1] and is_close(estimates[0], 200_000)


def test_approx_quantiles_are_within_rank_error(spark):
    priced_sql = (
        "SELECT DISTINCT * FROM observations WHERE offer_price > 0 AND cn_lowest > 0"
    )
    sql = f"SELECT {BRAND_KEY_SQL}, list_sort(list(offer_price / cn_lowest)) FROM ({priced_sql}) GROUP BY 1"
    ratios = dict(query_tables(data_dir("sf0.1"), sql))
    rows = values(insights.approx_price_gap_quantiles(spark, data_dir("sf0.1")))
    assert [row[:2] for row in rows] == [
        (brand, percentile)
        for brand in sorted(ratios)
        for percentile in sketches.QUANTILES
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for brand, percentile, count, ratio in rows:
        min_rank = bisect.bisect_left(ratios[brand], ratio) + 1
        max_rank = bisect.bisect_right(ratios[brand], ratio)
        tolerance = 0.001 * count + 1
        assert count == len(ratios[brand]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_approx_weekly_pick_reach_is_close_to_exact_counts(spark):
    sql = f"""
        WITH sized AS (
            SELECT {BRAND_KEY_SQL} AS brand_key, snapshot_at::DATE AS day, * FROM pick_log WHERE size_kr IS NOT NULL
        )
        SELECT brand_key, ends.day, count(*), count(DISTINCT (spu_id, size_kr))
        FROM (SELECT DISTINCT brand_key, day FROM sized) ends JOIN sized USING (brand_key)
        WHERE ends.day - sized.day BETWEEN 0 AND 6
        GROUP BY ALL ORDER BY ALL"""
    exact = query_tables(data_dir("sf0.1"), sql)
    estimates = values(picks.approx_weekly_pick_reach(spark, data_dir("sf0.1")))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert all(
        is_close(approx_row[3], exact_row[3])
        for approx_row, exact_row in zip(estimates, exact)
    )


def test_daily_sketches_update_incrementally(warehouse, source):
    def make_pick(spu_id: int, day: int) -> dict:
        return {
            "spu_id": spu_id,
            "size_kr": "265",
            "snapshot_at": at(f"2026-05-{day} 07:00"),
        }

    write_input_file(
        source,
        PICK_LOG,
        [make_pick(1, 20), make_pick(2, 26), {**make_pick(9, 26), "size_kr": None}],
    )
    store_pick_sketches(warehouse)
    write_input_file(source, PICK_LOG, [make_pick(1, 26), make_pick(3, 27)])
    reach_df = sketches.rolling_pick_counts(
        store_pick_sketches(warehouse, since=date(2026, 5, 26))
    )
    assert [row[2:] for row in values(reach_df)] == [(1, 1), (3, 2), (3, 3)]


def test_reach_stays_accurate_when_cardinality_exceeds_sketch_size(spark):
    pick_log_df = spark.range(300_000).selectExpr(
        "id % 100000 AS spu_id",
        "'265' AS size_kr",
        "'a' AS brand",
        "make_timestamp_ntz(2026, 5, 1 + id % 3, 7, 0, 0) AS snapshot_at",
    )
    last_row = values(
        sketches.rolling_pick_counts(sketches.daily_pick_sketches(pick_log_df))
    )[-1]
    assert last_row[:3] == ("A", date(2026, 5, 3), 300_000) and is_close(
        last_row[3], 100_000
    )


def test_hot_products_finds_heavy_hitters_in_long_tailed_data(spark):
    # Row shares: product -1 has a third, -2 exactly 1%, -3 just under 0.8%, and all others one row each.
    spu_id_expr = "IF(id % 1000 < 333, -1, IF(id % 1000 < 343, -2, IF(id % 1000 < 351 AND id > 999, -3, id)))"
    hot_counts = dict(
        values(
            sketches.hot_products(
                spark.range(0, 1_000_000, 1, 13).selectExpr(f"{spu_id_expr} AS spu_id")
            )
        )
    )
    assert set(hot_counts) == {-1, -2}
    assert (
        abs(hot_counts[-1] - 333_000) <= 2000 and abs(hot_counts[-2] - 10_000) <= 2000
    )

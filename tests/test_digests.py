"""Test table diffs based on digest trees against a row-by-row comparison."""

import random
from dataclasses import replace

import pytest

from pricegap.jobs.catalog import load_catalog
from pricegap.jobs.verification import check_content
from pricegap.operators.digests import ComparisonSpec
from pricegap.sources.tables import EXPORT_ROWS, PRODUCTS, VARIANTS
from tests.samples import make_export, make_export_row
from tests.support import export_name, make_df, write_input_file, values

ROW_SCHEMA = "file string, id bigint, a string, b string"
CONTENT_COMPARISON = ComparisonSpec("file", "id", ("a", "b"))


def table(count: int) -> dict:
    return {("xy"[i % 3 // 2], i): (str(i), None) for i in range(count)}


def make_content_df(content: dict):
    return make_df(ROW_SCHEMA, [key + value for key, value in content.items()])


@pytest.mark.parametrize(
    "shape",
    [
        {},
        {"depth": 1, "level_bits": 1},
        {"broadcast_nodes": 70},
        {"broadcast_nodes": 0},
    ],
    ids=str,
)
def test_differences_match_full_comparison_for_any_tree_shape(shape):
    rng, expected = random.Random(1), table(1000)
    stored = {key: value for key, value in table(1030).items() if rng.random() < 0.97}
    for key in rng.sample(sorted(stored), 60):
        stored[key] = rng.choice(
            [stored[key][::-1], (stored[key][0], ""), ("None", "null")]
        )

    def diff_row(key: tuple) -> tuple:
        if key in expected and key in stored:
            return (
                *key,
                "changed",
                [
                    name
                    for name, left, right in zip("ab", expected[key], stored[key])
                    if left != right
                ],
            )
        return *key, "missing" if key in expected else "surplus", []

    expected_diffs = [
        diff_row(key)
        for key in sorted({*expected, *stored})
        if expected.get(key) != stored.get(key)
    ]
    assert (
        values(
            replace(CONTENT_COMPARISON, **shape).differences(
                make_content_df(expected), make_content_df(stored)
            )
        )
        == expected_diffs
    )


def test_joins_only_rows_in_mismatched_buckets():
    expected = table(20_000)
    swapped = {**expected, ("x", 0): expected["x", 1], ("x", 1): expected["x", 0]}
    assert [
        values(df, "id")
        for df in CONTENT_COMPARISON.suspects(
            make_content_df(expected), make_content_df(swapped)
        )
    ] == [[0, 1], [0, 1]]
    assert all(
        df.isEmpty()
        for df in CONTENT_COMPARISON.suspects(
            make_content_df(expected), make_content_df(expected).repartition(7)
        )
    )


def test_parent_node_aggregates_child_counts_and_digests():
    tree = (
        replace(CONTENT_COMPARISON, depth=2, level_bits=2)
        .tree(make_content_df(table(500)))
        .filter("file = 'x'")
        .collect()
    )
    assert [node.row_count for node in tree if node.level == 0] == [334]
    for parent in (node for node in tree if node.level < 2):
        children = [
            node
            for node in tree
            if (node.level - 1, node.node // 4) == (parent.level, parent.node)
        ]
        assert sum(child.row_count for child in children) == parent.row_count
        assert (
            children[0].high ^ children[1].high ^ children[2].high ^ children[3].high
            == parent.high
        )


def test_check_content_compares_catalog_with_redownloaded_export(warehouse, source):
    write_input_file(
        source, EXPORT_ROWS, [*make_export(), make_export_row("20260501", 1)]
    )
    load_catalog(warehouse)
    assert values(check_content(warehouse).verdicts) == [
        (export_name("20260524"), 0, 0, "accept")
    ]

    # Swap two variants' prices, change a null to an empty string, replace one id, and duplicate another.
    redownloaded = make_export()
    redownloaded[0]["cn_lowest"], redownloaded[1]["cn_lowest"] = (
        redownloaded[1]["cn_lowest"],
        redownloaded[0]["cn_lowest"],
    )
    redownloaded[9]["primary_cat"], redownloaded[10]["sku_id"] = "", 34
    warehouse.replace(
        {
            EXPORT_ROWS: make_df(
                EXPORT_ROWS, [make_export_row("20260524", 12, sku_id=21), *redownloaded]
            )
        }
    )
    original_locations = [warehouse.location(table) for table in (PRODUCTS, VARIANTS)]
    report = check_content(warehouse)
    assert values(report.differences.drop("file_name")) == [
        ("product", 5, "changed", ["primary_cat"]),
        ("variant", 11, "changed", ["cn_lowest"]),
        ("variant", 12, "changed", ["cn_lowest"]),
        ("variant", 33, "surplus", []),
        ("variant", 34, "missing", []),
    ]
    assert values(report.verdicts) == [(export_name("20260524"), 1, 4, "reload")]
    assert original_locations == [
        warehouse.location(table) for table in (PRODUCTS, VARIANTS)
    ]

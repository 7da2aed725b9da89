"""Discovered dependencies against trying every candidate in plain Python."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest import mock

import pytest
from pyspark import TaskContext

from pricegap.operators import dependencies
from tests.support import make_df, settings, values

ROW_SCHEMA = "file string, id bigint, product bigint, name string, size string, price bigint, noise string, same string"
COLUMNS = [column.split()[0] for column in ROW_SCHEMA.split(", ")[1:]]


def make_rows(file: str | None, count: int) -> list[dict]:
    """A product nearly fixes its name, and with the size its price. One product has a third of the lines."""
    draw, rows = random.Random(file), []
    for number in range(count):
        product = number % 3 and draw.randrange(12)
        size = draw.choice(["", " ", None, "null", "="])
        name = (
            f"name {product}"
            if draw.random() < 0.96
            else draw.choice([None, f"typo {number}"])
        )
        price = (product + len(size or "ab")) % 5 if draw.random() < 0.97 else None
        rows.append(
            dict(
                zip(
                    ["file", *COLUMNS],
                    (
                        file,
                        number,
                        product,
                        name,
                        size,
                        price,
                        draw.choice("xyz"),
                        None,
                    ),
                )
            )
        )
    return rows + rows[: count // 10]


def brute_force_dependencies(rows: list[dict], percent: int) -> list[tuple]:
    found = {}
    for file in {row["file"] for row in rows} - {None}:
        own = [row for row in rows if row["file"] == file]
        for determinant in [
            *combinations(sorted(COLUMNS), 1),
            *combinations(sorted(COLUMNS), 2),
        ]:
            for dependent in set(COLUMNS) - set(determinant):
                groups = defaultdict(Counter)
                for row in own:
                    groups[tuple(map(row.get, determinant))][row[dependent]] += 1
                excess = [
                    group.total() - max(group.values()) for group in groups.values()
                ]
                is_minimal = not any(
                    (file, name, dependent) in found for name in determinant
                )
                if is_minimal and 100 * sum(excess) <= percent * len(own):
                    figures = len(own), len(groups), sum(map(bool, excess)), sum(excess)
                    found[file, ",".join(determinant), dependent] = figures
    return sorted(key + figures for key, figures in found.items())


@pytest.mark.parametrize(
    "percent, task_rows", [(0, 1000), (5, 1000), (5, 1), (30, 85), (100, 25)]
)
def test_dependencies_equal_brute_force_whichever_classes_are_hot(percent, task_rows):
    rows = (
        make_rows("large", 400)
        + make_rows("small", 19)
        + make_rows("single", 1)
        + make_rows(None, 5)
    )
    found = dependencies.find_approximate_dependencies(
        make_df(ROW_SCHEMA, rows), "file", COLUMNS, percent, task_rows
    )
    assert values(found) == brute_force_dependencies(rows, percent)


@pytest.mark.parametrize("count, expected", [(20, [(20, 1, 1, 1)]), (19, [])])
def test_exactly_the_allowed_share_may_disagree(count, expected):
    rows = [
        {"file": "f", "product": 1, "name": "Runner" if number else "Runner v2"}
        for number in range(count)
    ]
    found = dependencies.find_approximate_dependencies(
        make_df(ROW_SCHEMA, rows), "file", ["product", "name"]
    )
    assert [row[3:] for row in values(found.filter("dependent = 'name'"))] == expected


def test_a_hot_class_is_not_sent_to_one_task():
    refine = dependencies._refine_group

    def bounded(rows):
        if len(rows) > 400:
            raise ValueError("a task got a hot class")
        return refine(rows)

    with mock.patch.object(dependencies, "_refine_group", bounded):
        found = dependencies.find_approximate_dependencies(
            make_df(ROW_SCHEMA, make_rows("f", 3000)), "file", COLUMNS, task_rows=100
        )
    assert {("product", "name"), ("product,size", "price")} <= set(
        values(found, "determinant", "dependent")
    )


@pytest.mark.parametrize("count", [500, 2000])
def test_a_task_gets_no_more_of_a_larger_table(spark, count):
    rows = make_rows("f", count)
    refine = dependencies._refine_group
    held = Counter()

    def bounded(group):
        held[task := TaskContext.get().taskAttemptId()] += len(group)
        if held[task] > 1000:
            raise ValueError("a task got too many rows")
        return refine(group)

    limits = {
        "_BLOCK_BITS": 6,
        "_CODED_CELLS_PER_TASK": 2000,
        "_REFINED_CELLS_PER_TASK": 300,
    }
    with (
        settings(spark, {"spark.sql.shuffle.partitions": "2"}),
        mock.patch.multiple(dependencies, _refine_group=bounded, **limits),
    ):
        found = values(
            dependencies.find_approximate_dependencies(
                make_df(ROW_SCHEMA, rows), "file", COLUMNS, 100, task_rows=130
            )
        )
    assert found == brute_force_dependencies(rows, 100)


def test_hot_pairs_find_their_commonest_dependent_in_any_kind_of_class():
    # A product and size go with a name that is hot, rare, or different in every line.
    rows = []
    for number in range(360):
        product, size = number % 3, number // 3 % 3
        name = (
            "hot"
            if product == size
            else f"own {number}" if (product, size) == (0, 1) else f"{product} {size}"
        )
        own = {
            "file": "f",
            "product": product,
            "size": str(size),
            "name": "hot" if number < 9 else name,
        }
        rows.append(dict.fromkeys(COLUMNS) | own)
    found = values(
        dependencies.find_approximate_dependencies(
            make_df(ROW_SCHEMA, rows), "file", COLUMNS, 15, task_rows=50
        )
    )
    assert ("f", "product,size", "name", 360, 9, 6, 44) in found
    assert found == brute_force_dependencies(rows, 15)


def test_rows_travel_neither_with_their_values_nor_to_classes_within_their_block():
    # Each product has four lines in a row, so only the sizes and the empty columns span blocks.
    item = [
        {"product": number // 4, "name": f"name {number // 4}", "size": str(number % 4)}
        for number in range(256)
    ]
    rows = [dict.fromkeys(COLUMNS) | {"file": "f", **own} for own in item]
    code = dependencies._code
    refine = dependencies._refine_group

    def without_values(block, classes):
        if "name 1" in repr(block.to_pylist() + classes.to_pylist()):
            raise ValueError("values were shuffled to a block")
        return code(block, classes)

    def spanning_only(group):
        if "group" in group.column_names and sorted(COLUMNS)[
            group["place"][0].as_py()
        ] in ("name", "product"):
            raise ValueError("rows were shuffled to a class that lies in one block")
        return refine(group)

    with mock.patch.multiple(
        dependencies, _code=without_values, _refine_group=spanning_only, _BLOCK_BITS=4
    ):
        found = values(
            dependencies.find_approximate_dependencies(
                make_df(ROW_SCHEMA, rows).coalesce(1), "file", COLUMNS
            )
        )
    assert found == brute_force_dependencies(rows, 5)


@pytest.mark.parametrize("in_order", [True, False])
def test_blocks_may_mix_files_and_cut_through_nulls_and_repeated_rows(in_order):
    rows = (
        make_rows("a", 150)
        + make_rows("b", 150)
        + make_rows("", 3)
        + make_rows(None, 5)
        + [dict.fromkeys(["file", *COLUMNS])]
    )
    rows += [dict.fromkeys(COLUMNS) | {"file": "blank"}] * 40
    random.Random(1).shuffle(rows)
    if in_order:
        rows.sort(key=lambda row: row["product"] or 0)
    with mock.patch.object(dependencies, "_BLOCK_BITS", 5):
        found = values(
            dependencies.find_approximate_dependencies(
                make_df(ROW_SCHEMA, rows).coalesce(2), "file", COLUMNS, 40, 60
            )
        )
    assert found == brute_force_dependencies(rows, 40)


def test_no_rows_give_no_dependencies():
    assert (
        values(
            dependencies.find_approximate_dependencies(
                make_df(ROW_SCHEMA, []), "file", COLUMNS
            )
        )
        == []
    )

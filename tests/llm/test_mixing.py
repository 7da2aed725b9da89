"""Tests for source targets, min-cost flow allocation of shared documents, and document selection."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from functools import reduce
from itertools import cycle, product

import pytest

from pricegap.llm.flow import (
    STEPS_PER_EPOCH,
    find_closest_subset_sum,
    solve_min_cost_flow,
)
from pricegap.llm.frames import repeat_rows
from pricegap.llm.mixing import round_robin_weights, plan_mix
from pricegap.llm.queries import read_table, source_mix
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import data_dir, make_df, values


def reference_targets(sizes: dict, weights: dict) -> dict:
    """Allocate the total size by weight, capping each source at 3x its size and redistributing the excess."""
    targets, excess = dict.fromkeys(sizes, 0), Fraction(sum(sizes.values()))
    while excess:
        uncapped = {
            name: weights[name] for name in sizes if targets[name] < 3 * sizes[name]
        }
        proposed = {
            name: targets[name]
            + excess * uncapped.get(name, 0) / sum(uncapped.values())
            for name in sizes
        }
        targets = {name: min(proposed[name], 3 * sizes[name]) for name in sizes}
        excess = sum(proposed.values()) - sum(targets.values())
    return targets


def subset_sums(sizes: list[int]) -> set[int]:
    return reduce(
        lambda sums, size: sums | {total + size for total in sums}, sizes, {0}
    )


def test_excess_over_cap_is_redistributed():
    rows = [
        (0, "w " * size, name)
        for name, size in {"a": 10, "b": 40, "c": 70, "d": 71, "e": 9}.items()
    ]
    mix = plan_mix(
        documents(rows), {"a": 5, "b": 2, "c": 1, "d": 1}, budget=0.5, max_epochs=1
    )
    assert dict(values(mix.sources, "source", "target")) == {
        "a": 10,
        "b": 40,
        "c": 25,
        "d": 25,
        "e": 0,
    }


def test_closest_subset_sum_matches_brute_force():
    rng = random.Random(1)
    for _ in range(500):
        sizes, target = [
            rng.randint(1, 10 ** rng.randint(1, 3)) for _ in range(8)
        ], rng.randrange(1500)
        actual = sum(sizes[i] for i in find_closest_subset_sum(sizes, target))
        assert abs(actual - target) == min(
            abs(total - target) for total in subset_sums(sizes)
        )
    assert find_closest_subset_sum([2, 3, 5, 5], 5) == [0, 1]
    assert find_closest_subset_sum(
        [10**12, 3 * 10**9, 10**9, 2 * 10**9], 5 * 10**9
    ) == [1, 3]


@pytest.mark.parametrize("seed", range(25))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("c", "a")], 3
    )
    sizes = dict.fromkeys(patterns, STEPS_PER_EPOCH)
    quotas = {name: rng.randint(0, 13) for name in "abc"}

    def score_allocation(allocation) -> tuple:
        allocated = Counter()
        for pattern, amount in allocation:
            allocated[pattern] += amount
        is_feasible = all(
            amount <= sizes[pattern] for pattern, amount in allocated.items()
        )
        return (
            is_feasible,
            allocated.total(),
            -sum(amount**2 for amount in allocated.values()),
        )

    def enumerate_allocations(name: str) -> list:
        source_patterns = [pattern for pattern in patterns if name in pattern]
        splits = product(range(STEPS_PER_EPOCH + 1), repeat=len(source_patterns))
        return [
            list(zip(source_patterns, split))
            for split in splits
            if sum(split) <= quotas[name]
        ]

    flows = solve_min_cost_flow(sizes, quotas, max_epochs=1)
    assert all(
        sum(flow.get(name, 0) for flow in flows.values()) <= quota
        for name, quota in quotas.items()
    )
    actual = score_allocation(
        (pattern, sum(flow.values())) for pattern, flow in flows.items()
    )
    assert actual == max(
        score_allocation(a + b + c)
        for a, b, c in product(*map(enumerate_allocations, "abc"))
    )


def test_sources_meet_targets_with_edge_case_rows():
    rng = random.Random(1)
    names = ["hot"] * 8 + ["a", "Z", "é", "\U0001f45f", "￮", None]
    rows = [
        (i, generate_text(i, rng.randint(1, 30)), rng.choice(names)) for i in range(600)
    ]
    rows += (
        [(*row, "a") for row in make_edge_case_rows(60)]
        + [(7000, generate_text("repeated", 10), "Z")] * 300
        + [(7001, None, "empty")]
    )
    docs = with_conflicting_columns(documents(rows))
    mix = plan_mix(docs, round_robin_weights(5, 2, 1))

    sizes = {
        name: 0 for name in ("Z", "a", "empty", "hot", "é", "￮", "\U0001f45f", None)
    }
    for _, text, name in rows:
        sizes[name] += len(split_words(text))
    targets = reference_targets(sizes, dict(zip(sizes, [5, 2, 1] * 3)))
    assert {row[0]: row[1:3] for row in mix.sources.collect()} == {
        n: (sizes[n], float(targets[n])) for n in sizes
    }
    choices = mix.choices.collect()
    assert len(choices) == len(rows) and all(
        row.taken <= 3 * row.size for row in choices
    )
    for name, target in targets.items():
        source_rows = [row for row in choices if row.pattern == [name] and row.size]
        assert abs(sum(row.taken for row in source_rows) - target) <= 5
        assert len({len(row.taken_for) for row in source_rows}) <= 2

    mixed_df = mix.documents()
    assert mixed_df.columns == docs.columns
    assert Counter(values(mixed_df, "doc_id")) == Counter(
        row.doc_id for row in choices for _ in row.taken_for
    )
    repartitioned_mix = plan_mix(docs.repartition(3), round_robin_weights(5, 2, 1))
    assert values(repartitioned_mix.choices, "doc_id", "taken") == values(
        mix.choices, "doc_id", "taken"
    )


def test_shared_documents_are_assigned_to_minimize_repetition():
    memberships = (
        [["code"]] * 10 + [["web", "code", "web"]] * 40 + [["web"]] * 50 + [[], None]
    )
    rows = [(i, generate_text(i, 10), names) for i, names in enumerate(memberships)]
    mix = plan_mix(
        make_df("doc_id bigint, text string, source array<string>", rows),
        {"code": 1, "web": 1},
        100 / 102,
    )
    assert [row[1] for row in values(mix.choices, "doc_id", "taken_for")] == [
        ["code"]
    ] * 50 + [["web"]] * 50 + [[]] * 2


def test_long_document_is_never_split():
    mix = plan_mix(
        documents([(1, generate_text("long", 60_000), "a"), (2, "short text", "b")]),
        {"a": 1, "b": 1},
    )
    assert values(mix.choices, "doc_id", "taken") == [(1, 60_000), (2, 6)]


def test_repeat_rows_handles_counts_below_and_above_task_limit():
    counts = [1, 4, 5, 8, 23]
    repeated_df = repeat_rows(
        make_df("key bigint, count bigint", enumerate(counts)), "key", per_task=4
    )
    assert values(repeated_df, "key", "copy") == [
        (key, copy) for key, count in enumerate(counts) for copy in range(count)
    ]


def test_source_mix_is_as_close_to_targets_as_whole_documents_allow(spark):
    report = {
        row.doc_id: row for row in source_mix(spark, data_dir("sf0.001")).collect()
    }
    sizes_by_source = defaultdict(dict)
    for row in read_table(spark, data_dir("sf0.001")).orderBy("source").collect():
        sizes_by_source[row.source][row.doc_id] = len(split_words(row.text))
    totals = {name: sum(sizes.values()) for name, sizes in sizes_by_source.items()}
    for name, target in reference_targets(
        totals, dict(zip(totals, cycle([5, 2, 1])))
    ).items():
        sizes = sizes_by_source[name]
        assert all(
            report[doc_id][1:4] == (size, totals[name], float(target))
            for doc_id, size in sizes.items()
        )
        min_error = min(
            abs(total - target % totals[name])
            for total in subset_sums(list(sizes.values()))
        )
        assert abs(sum(report[doc_id].taken for doc_id in sizes) - target) <= min(
            min_error + 1, 0.05 * target
        )


def test_plan_mix_scales_to_high_cardinality_sources(spark):
    docs = spark.range(330_000).selectExpr(
        "id AS doc_id", "'one two' AS text", "string(100000 + id DIV 3) AS source"
    )
    mix = plan_mix(docs, round_robin_weights(2, 1))
    assert values(mix.sources.groupBy("target", "routed").count()) == [
        (4.0, 4, 55_000),
        (8.0, 8, 55_000),
    ]
    assert values(mix.choices.groupBy("taken").count()) == [
        (0, 55_000),
        (2, 220_000),
        (4, 55_000),
    ]

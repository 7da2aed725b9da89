"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from pricegap.llm import near_dedup
from pricegap.llm.arrays import to_text_buffer
from pricegap.llm.components import connected_components
from pricegap.llm.near_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, physical_plan, settings, values


def get_shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(
        (doc for doc in shingle_sets if doc[0] is not None and doc[1]), 2
    ):
        overlap = len(left & right)
        if labels[left_id] != labels[right_id] and 100 * overlap >= 75 * (
            len(left) + len(right) - overlap
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def make_numbered_text(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_similarity_threshold_short_texts_and_edge_cases():
    rows = [
        *[(1, make_numbered_text(0, 104)), (2, make_numbered_text(0, 79))],
        *[(3, make_numbered_text(0, 104, "v")), (4, make_numbered_text(0, 78, "v"))],
        *[
            (5, "Two  WORDS"),
            (6, "two\nwords"),
            (7, "two words more"),
            (8, "É"),
            (9, "é"),
            (10, ""),
        ],
        (9900, replace_words(generate_text("long", 60_000), 5, 30_000)),
        (9901, replace_words(generate_text("second text", 50), 0)),
        *make_edge_case_rows(),
    ]
    result = find_near_duplicates(with_conflicting_columns(documents(rows))).collect()
    assert_same_rows(result, brute_force_near_duplicates(rows))
    assert {row.doc_id: row.component_id for row in result if not row.kept} == {
        2: 1,
        6: 5,
        9900: 9005,
        9901: 9007,
    }


@pytest.mark.parametrize("tile_shingles", [4000, 1 << 19])
def test_skewed_buckets_match_brute_force(tile_shingles):
    rng = random.Random(1)
    base_text = generate_text("base", 120)
    texts = [
        replace_words(
            base_text, *rng.sample(range(120), rng.choice([2, 3, 3, 4])), tag=i
        )
        for i in range(200)
    ]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(i, rng.randint(4, 40))}"
        for i in range(120)
    ]
    texts += [make_numbered_text(start, start + 100) for start in range(0, 500, 12)]
    texts += [generate_text("copied", 30)] * 180
    rows = list(enumerate(rng.sample(texts, len(texts))))
    expected = brute_force_near_duplicates(rows)
    assert 100 < sum(row[3] for row in expected) < 300
    assert_same_rows(
        find_near_duplicates(documents(rows), tile_shingles=tile_shingles).collect(),
        expected,
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_with_one_shuffle(spark):
    docs = with_conflicting_columns(
        documents(
            [
                (2, generate_text(1, 80)),
                (1, replace_words(generate_text(1, 80), 79)),
                *make_edge_case_rows(100),
            ]
        )
    )
    deduped_df = drop_near_duplicates(docs)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert physical_plan(deduped_df).split("Scan")[0].count("Exchange") == 1
    assert deduped_df.schema == docs.schema
    assert values(deduped_df, "doc_id") == [
        None,
        None,
        -7,
        1,
        9001,
        9002,
        9003,
        9004,
        9005,
        9006,
        9007,
        9007,
    ]


def test_connected_components_labels_long_chain_and_hub_with_min_id():
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, spoke) for spoke in range(1000, 1300)),
        (5000, 5000),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 1300), 2000]
    ]
    assert (
        values(connected_components(make_df("one bigint, other bigint", edges)))
        == expected
    )


def test_minhash_and_band_collision_rates_follow_jaccard_similarity():
    minhash = MinHashConfig()
    texts = [
        make_numbered_text(0, count, f"p{pair}w")
        for pair in range(500)
        for count in (104, 79)
    ]
    signatures = minhash.signatures(
        *minhash.shingle_sets(to_text_buffer(pa.array(texts)))
    )
    matches = signatures[::2] == signatures[1::2]
    assert matches.mean() == pytest.approx(0.75, abs=0.01)
    assert matches.reshape(-1, 4).all(axis=1).mean() == pytest.approx(
        0.75**4, abs=0.015
    )
    assert np.all(matches.sum(axis=1) >= minhash.least_agreement)


def run_with_comparison_counts(rows: list[tuple], **options) -> tuple[list, list[int]]:
    """Return the result and the number of texts compared with representatives and within candidate groups."""
    with mock.patch.object(
        near_dedup, "_confirmed_links", wraps=near_dedup._confirmed_links
    ) as confirm_spy:
        result = find_near_duplicates(documents(rows), **options).collect()
    return result, [call.args[0].count() for call in confirm_spy.call_args_list]


def test_templated_pages_match_brute_force_with_few_text_fetches():
    rng = random.Random(1)
    parts = [generate_text(slot, 10) for slot in range(16)]
    rows = [
        (i, " ".join(f"{part} v{rng.randrange(3)}" for part in parts))
        for i in range(600)
    ]
    result, (_, fetch_count) = run_with_comparison_counts(rows, tile_shingles=20_000)
    assert_same_rows(result, brute_force_near_duplicates(rows))
    assert 50 < sum(not row.kept for row in result) < 400 and fetch_count < 15 * len(
        rows
    )


def test_long_representative_is_not_replicated_for_single_candidate():
    text = generate_text("long", 200_000)
    result, comparison_counts = run_with_comparison_counts(
        [(1, text), (2, replace_words(text, 5))]
    )
    assert [row.component_id for row in result] == [1, 1] and comparison_counts == [
        2,
        0,
    ]


def test_bitmap_prefilter_keeps_pairs_at_threshold_for_any_length():
    pairs = [
        (
            make_numbered_text(0, 4 * size + 4, f"s{size}w"),
            make_numbered_text(0, 3 * size + 4, f"s{size}w"),
        )
        for size in range(1, 200)
    ]
    texts = to_text_buffer(pa.array([text for pair in pairs for text in pair]))
    ids = np.arange(texts.rows)
    sizes = np.diff(MinHashConfig().shingle_sets(texts)[1])
    members = {"group": ids // 2, "doc_id": ids, "component": ids, "n_shingles": sizes}
    (candidates,) = near_dedup._prefilter_candidates(
        pa.table(members | near_dedup._compute_bitmaps(texts, MinHashConfig())),
        percent=75,
    )
    assert sorted(candidates["doc_id"]) == list(ids) and len(
        set(candidates["group"])
    ) == len(pairs)

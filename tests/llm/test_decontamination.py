"""Tests for benchmark leak detection against a brute-force comparison of every window with every item."""

import math
import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from pricegap.llm.decontamination import drop_contaminated, find_leaks
from pricegap.llm.queries import benchmark_contamination
from pricegap.llm.simhash import HammingIndex
from pricegap.session import get_shared_dir
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df, scans_run, values

ITEM_SCHEMA = "item_id bigint, text string"


def get_shingles(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def brute_force_similarities(
    rows: list[tuple], items: list[tuple]
) -> dict[tuple, float]:
    """Return the maximum similarity for each (document, item) pair that meets the threshold."""
    shingles_by_item = {item_id: get_shingles(text) for item_id, text in items}
    item_frequency = Counter(
        shingle for shingles in shingles_by_item.values() for shingle in set(shingles)
    )
    weights = {
        shingle: math.ceil(2**24 / count) for shingle, count in item_frequency.items()
    }
    similarities = {}
    for doc_id, text in rows:
        doc_shingles = get_shingles(text)
        for item_id, shingles in shingles_by_item.items():
            if not (item_shingles := set(shingles)).isdisjoint(doc_shingles):
                overlaps = (
                    item_shingles.intersection(
                        doc_shingles[start : start + len(shingles)]
                    )
                    for start in range(len(doc_shingles))
                )
                max_weight = max(sum(map(weights.get, overlap)) for overlap in overlaps)
                similarities[doc_id, item_id] = max_weight / sum(
                    map(weights.get, item_shingles)
                )
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.75
    }


@pytest.mark.parametrize("radius", [0, 3, 11, 17])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), radius + rng.randint(0, 1)))
        for _ in range(1000)
    )
    queries = [
        fingerprint ^ mask for fingerprint, mask in zip(fingerprints * 5, flip_masks)
    ]
    distances = (
        (i, j, (query ^ fingerprint).bit_count())
        for i, query in enumerate(queries)
        for j, fingerprint in enumerate(fingerprints)
    )
    actual = HammingIndex(np.array(fingerprints, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )
    assert sorted(zip(*actual)) == [pair for pair in distances if pair[2] <= radius]


@pytest.mark.parametrize("block_shingles", [200, 2_000_000])
def test_finds_obfuscated_leaks_and_handles_edge_cases(block_shingles):
    first_text = generate_text("first", 40)
    second_text = generate_text("second", 14)
    items = [
        (1, first_text),
        (1, first_text),
        (2, second_text),
        (None, generate_text("twice", 20)),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    items.append((6, "Who wrote this book?"))
    rows = [
        (1, f"{generate_text(1, 7)} {first_text} {generate_text(2, 9)} {first_text}"),
        (2, first_text.upper().replace(" ", ", —\n")),
        (3, f"{replace_words(first_text, 20)} {second_text}"),
        (4, replace_words(first_text, 10, 20, 30)),
        (5, generate_text("second", 7)),
        (6, second_text.removeprefix(generate_text("second", 7))),
        (None, f"{generate_text(3, 50_000)} {second_text}"),
        (7, " ".join([second_text] * 1000)),
        (8, "I wonder who wrote this book, and why."),
        (9, "who wrote this other book"),
        *make_edge_case_rows(),
    ]
    result = find_leaks(
        with_conflicting_columns(documents(rows)),
        make_df(ITEM_SCHEMA, items),
        block_shingles=block_shingles,
    ).collect()
    leaks = [
        (row.doc_id, leak.item_id, leak.first_word, leak.similarity)
        for row in result
        for leak in row.leaks
    ]
    assert len(result) == len(rows)
    assert sorted(leaks, key=lambda leak: leak[0] or 0) == [
        (None, 2, 50_000, 1.0),
        (1, 1, 7, 1.0),
        (2, 1, 0, 1.0),
        (3, 2, 40, 1.0),
        (3, 1, 0, 31 / 36),
        (7, 2, 0, 1.0),
        (8, 6, 2, 1.0),
        (9004, 5, 0, 1.0),
        *[(9006, None, 0, 1.0)] * 3,
    ]


def test_finds_edited_leaks_with_high_recall_and_no_false_positives():
    rng = random.Random(1)
    items = [
        (
            item_id,
            f"{generate_text('template', 8)} {generate_text(item_id, rng.randint(15, 50))}",
        )
        for item_id in range(30)
    ]
    leaked_texts = (
        replace_words(rng.choice(items)[1], *rng.sample(range(60), rng.randint(0, 4)))
        for _ in range(500)
    )
    rows = [
        (doc_id, f"{generate_text(-doc_id - 1, 20)} {text} {generate_text('end', 9)}")
        for doc_id, text in enumerate(leaked_texts)
    ]
    expected = brute_force_similarities(rows, items)
    result = find_leaks(documents(rows), make_df(ITEM_SCHEMA, items)).collect()
    actual = {
        (row.doc_id, leak.item_id): leak.similarity
        for row in result
        for leak in row.leaks
    }
    assert 250 < len(expected) < 450
    assert actual.keys() <= expected.keys()
    assert len(actual.items() & expected.items()) >= 0.98 * len(expected)


def test_long_shared_prompt_preserves_precision_and_recall():
    rng = random.Random(1)
    prompt = generate_text("prompt", 300)
    questions = [generate_text(item_id, rng.randint(20, 24)) for item_id in range(500)]
    # Replacing one word leaves a question's similarity just above the threshold.
    rows = [
        (
            i,
            (
                f"{prompt} {replace_words(questions[i], 10)}"
                if i % 2
                else replace_words(questions[i], 0)
            ),
        )
        for i in range(300)
    ]
    items = [
        (item_id, f"{prompt} {question}") for item_id, question in enumerate(questions)
    ]
    leaks_by_doc = dict(
        values(
            find_leaks(documents([*rows, (-1, prompt)]), make_df(ITEM_SCHEMA, items)),
            "doc_id",
            "leaks",
        )
    )
    item_frequency = Counter(
        shingle for _, text in items for shingle in set(get_shingles(text))
    )

    def compute_similarity(doc_id: int) -> float:
        item_shingles, doc_shingles = (
            set(get_shingles(records[doc_id][1])) for records in (items, rows)
        )
        return sum(
            1 / item_frequency[shingle] for shingle in item_shingles & doc_shingles
        ) / sum(1 / item_frequency[shingle] for shingle in item_shingles)

    expected = {
        doc_id: compute_similarity(doc_id)
        for doc_id in range(300)
        if compute_similarity(doc_id) >= 0.75
    }
    actual = {
        doc_id: leak.similarity
        for doc_id in leaks_by_doc
        for leak in leaks_by_doc[doc_id]
        if leak.item_id == doc_id
    }
    assert (
        sum(map(len, leaks_by_doc.values())) == len(actual)
        and len(expected) > 150
        and max(expected.values()) < 0.85
    )
    assert actual.keys() <= expected.keys()
    assert sum(
        actual[doc_id] == pytest.approx(expected[doc_id], rel=1e-4) for doc_id in actual
    ) >= 0.95 * len(expected)


def test_multiple_blocks_find_same_leaks_in_three_scans(spark, tmp_path):
    items = [
        (item_id, f"{generate_text('template', 8)} {generate_text(item_id, 50)}")
        for item_id in range(40)
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(-doc_id, 20)} {replace_words(items[doc_id % 40][1], doc_id // 2)}",
        )
        for doc_id in range(120)
    ]
    documents(rows + [(999, generate_text("template", 8))]).write.parquet(
        path := str(tmp_path / "documents")
    )

    def collect_leaks(**kwargs) -> list:
        leaks_df = find_leaks(
            spark.read.parquet(path), make_df(ITEM_SCHEMA, items), **kwargs
        )
        return values(leaks_df, "doc_id", "leaks.item_id", "leaks.similarity")

    with scans_run(spark) as scans:
        multi_block_leaks = collect_leaks(block_shingles=500)
    assert (
        multi_block_leaks == collect_leaks()
        and sum(len(row[1]) for row in multi_block_leaks) == 120
    )
    assert scans.count(path) == 3


def test_multi_block_benchmark_does_not_materialize_corpus(spark):
    def list_parquet_files() -> set[Path]:
        return set(Path(urlparse(get_shared_dir(spark)).path).rglob("*.parquet"))

    items = [(item_id, generate_text(item_id, 30)) for item_id in range(3)]
    rows = [
        (1, " ".join(text for _, text in items)),
        (2, items[0][1]),
        (3, items[0][1]),
        (4, generate_text("clean", 50)),
    ]
    files_before = list_parquet_files()
    result = find_leaks(
        documents(rows), make_df(ITEM_SCHEMA, items), block_shingles=100
    ).collect()
    assert {row.doc_id: [leak.item_id for leak in row.leaks] for row in result} == {
        1: [0, 1, 2],
        2: [0],
        3: [0],
        4: [],
    }
    written_columns = {
        name
        for file in list_parquet_files() - files_before
        for name in pq.read_schema(file).names
    }
    assert "leaks" in written_columns and "text" not in written_columns


def test_drop_contaminated_preserves_clean_rows():
    docs = with_conflicting_columns(documents(make_edge_case_rows(100)))
    clean_df = drop_contaminated(
        docs, make_df(ITEM_SCHEMA, [(1, generate_text("twice", 20))])
    )
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id", "leaks") == values(
        docs.filter("doc_id IS DISTINCT FROM 9006"), "doc_id", "leaks"
    )
    assert drop_contaminated(docs, make_df(ITEM_SCHEMA, [])).count() == docs.count()


def test_contamination_report_matches_brute_force(spark):
    input_dir = data_dir("sf0.01")
    rows, items = (
        [
            tuple(row.values())[:2]
            for row in pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()
        ]
        for name in ("documents", "benchmark")
    )
    expected = sorted(
        Counter(doc_id for doc_id, _ in brute_force_similarities(rows, items)).items()
    )
    assert expected
    assert (
        values(
            benchmark_contamination(spark, input_dir).filter("contaminated"),
            "doc_id",
            "n_items",
        )
        == expected
    )

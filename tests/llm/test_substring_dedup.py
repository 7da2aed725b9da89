"""Tests for substring deduplication against a brute-force sliding-window scan."""

import hashlib
import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from pricegap.llm.queries import substring_dedup
from pricegap.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, values


def reference_dedup(rows: list[tuple], width: int) -> list[tuple]:
    """Return the document ID, removed spans and remaining bytes for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        )
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id, text] = ([(run[0], run[-1] + 1) for run in runs], kept_bytes)
    return [(row[0], *results[row]) for row in rows]


def assert_matches_reference(
    rows: list[tuple], width: int, **size_options: int
) -> None:
    result = remove_repeated_substrings(
        with_conflicting_columns(documents(rows)), width, **size_options
    )
    actual = [
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result.collect()
    ]
    assert_same_rows(actual, reference_dedup(rows, width))


def test_removes_repeated_substrings():
    rows = [
        (2, "xxabcdeyy"),
        (1, "abcde"),
        (3, "aaaaaa"),
        (4, "ab"),
        (5, "cd"),
        (6, "éabcé"),
        (7, "ïabcé"),
    ]
    assert values(
        remove_repeated_substrings(documents(rows), 4), "doc_id", "kept_bytes"
    ) == [
        (1, b"abcde"),
        (2, b"xxyy"),
        (3, b"a"),
        (4, b"ab"),
        (5, b"cd"),
        (6, "éabcé".encode()),
        (7, "ï".encode()),
    ]


def test_edge_cases_and_min_length_boundary():
    passage = generate_text("passage", 80).encode("ascii", "ignore").decode()
    rows = [
        (1, passage),
        (2, f"<{passage[:99]}>"),
        (3, f"[{passage[50:150]}]"),
        (9900, generate_text("long", 30_000)),
    ]
    assert_matches_reference(
        rows + make_edge_case_rows() + [(None, passage), (4, "ab" * 70_000)], 100
    )


@pytest.mark.parametrize("width", [3, 20, 100])
def test_splitting_groups_and_segments_does_not_change_result(width):
    rng = random.Random(width)
    parts = [generate_text(i, rng.randint(1, 30)) for i in range(12)] + [
        "z" * 150,
        "ab " * 60,
    ]
    rows = [
        (i, " ".join([generate_text(i, 5), parts[0], *rng.choices(parts, k=4)]))
        for i in range(200)
    ]
    rows += [(i, generate_text("copied", 60)) for i in range(200, 300)]
    assert_matches_reference(
        rng.sample(rows, len(rows)) + make_edge_case_rows(100)[:-3],
        width,
        segment_bytes=128,
        group_bytes=1500,
    )


def test_deduplicates_across_texts_with_same_doc_id():
    shared = generate_text("shared", 40)
    result = remove_repeated_substrings(
        documents([(1, f"a{shared}"), (1, f"b{shared}")])
    )
    assert sorted(map(len, values(result, "kept_bytes"))) == [
        1,
        len(shared.encode()) + 1,
    ]


def test_report_matches_reference_on_sample_data(spark):
    table = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, reference_dedup(rows, 100)
        )
    ]
    assert_same_rows(substring_dedup(spark, data_dir("sf0.01")).collect(), expected)

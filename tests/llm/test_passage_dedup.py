"""Tests for passage deduplication against a brute-force window scan, and for its count-min sketch prefilter."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import explode

from pricegap.llm.count_min import CountMinSketch, SketchStrip
from pricegap.llm.frames import document_key, text_bytes
from pricegap.llm.passage_dedup import remove_repeated_passages, find_candidate_windows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import values


def get_word_windows(text: str | None, window: int) -> list[tuple]:
    words = split_words(text)
    return [
        tuple(words[start : start + window]) for start in range(len(words) - window + 1)
    ]


def assert_equals_brute_force(docs, window: int, **sizes) -> None:
    result = (
        remove_repeated_passages(docs, window, **sizes)
        .withColumn("order", document_key())
        .collect()
    )
    assert len(result) == docs.count()
    seen, covered = set(), {}
    for doc_key, text in sorted({row.order: row.text for row in result}.items()):
        covered[doc_key] = set()
        for start, words in enumerate(get_word_windows(text, window)):
            if words in seen:
                covered[doc_key].update(range(start, start + window))
            seen.add(words)
    for row in result:
        words = split_words(row.text)
        assert row.n_words == len(words)
        assert [pos for span in row.removed_spans for pos in range(*span)] == sorted(
            covered[row.order]
        )
        assert all(
            prev.stop < curr.start
            for prev, curr in zip(row.removed_spans, row.removed_spans[1:])
        )
        assert split_words(row.kept_text) == [
            word for pos, word in enumerate(words) if pos not in covered[row.order]
        ]
        assert row.removed_spans or row.kept_text == row.text


@pytest.mark.parametrize(
    "window, sizes",
    [(1, {}), (5, {}), (7, {"partition_bytes": 200, "strip_windows": 20})],
)
def test_small_vocabulary_texts_match_brute_force(window, sizes):
    rng = random.Random(window)
    tokens = ["a ", "b\n", "ab ", "A\t", "é ", " "]
    rows = [
        (doc_id, "".join(rng.choices(tokens, k=rng.randrange(60))))
        for doc_id in rng.sample(range(999), 120)
    ]
    assert_equals_brute_force(documents(rows), window, **sizes)


def test_handles_edge_cases_conflicting_columns_and_frequent_passage():
    shared = generate_text("shared", 55)
    rows = [
        (i, f"{generate_text(i, 30)} {shared if i % 3 == 0 else ''} end")
        for i in range(90)
    ]
    rows += [
        (9100, generate_text("long", 60_000)),
        (9101, "the " * 50_000),
        (1, generate_text("no id", 40)),
    ]
    docs = with_conflicting_columns(documents(rows + make_edge_case_rows()))
    assert_equals_brute_force(docs, 20)
    assert set(remove_repeated_passages(docs.limit(0)).columns) == {
        *docs.columns,
        "kept_text",
    }


def test_preserves_whitespace_in_remaining_text():
    docs = documents(
        [
            (1, "one two three"),
            (2, " Title\n\none  two\tthree\nThe  end\n"),
            (3, "onetwo three x"),
        ]
    )
    assert values(remove_repeated_passages(docs, 3), "doc_id", "kept_text") == [
        (1, "one two three"),
        (2, " Title\n\nThe  end\n"),
        (3, "onetwo three x"),
    ]


def test_sketch_strip_never_underestimates():
    keys = np.random.default_rng(1).zipf(1.3, 20_000).astype(np.uint32)
    strip = SketchStrip(depth=3, width=512)
    for batch in np.array_split(keys, 7):
        strip.add(batch)
    distinct_keys, counts = np.unique(keys, return_counts=True)
    assert (strip.estimate(distinct_keys) >= np.minimum(counts, 255)).all()
    assert (strip.estimate(distinct_keys) > counts).any()


@pytest.mark.parametrize(
    "width, least_false, most_false", [(1, 1.0, 1.0), (16_000, 0.001, 0.02)]
)
def test_prefilter_has_no_false_negatives_and_bounded_false_positives(
    width, least_false, most_false
):
    rows = [
        (i, f"{generate_text(i, 100)} {generate_text(i % 150, 25)}") for i in range(200)
    ]
    counts = Counter(words for _, text in rows for words in get_word_windows(text, 20))
    repeated = {
        (doc_id, pos)
        for doc_id, text in rows
        for pos, words in enumerate(get_word_windows(text, 20))
        if counts[words] > 1
    }
    texts_df = documents(rows).select(
        document_key().alias("key"), text_bytes().alias("data")
    )
    candidates_df = find_candidate_windows(
        texts_df, 20, CountMinSketch(strips=5, depth=3, width=width), partitions=9
    )
    candidates = set(values(candidates_df.select("doc", explode("start"))))
    assert candidates >= repeated
    assert (
        least_false
        <= len(candidates - repeated) / (counts.total() - len(repeated))
        <= most_false
    )

"""Tests for the repetition rules against brute-force n-gram counts."""

import random
from collections import Counter
from itertools import count, groupby

from pricegap.llm.repetition import apply_repetition_rules
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, values

METRIC_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words repeat_chars n_repeat_spans longest_repeat".split()


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)

    def find_repeat_starts(width: int) -> list[int]:
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        counts = Counter(windows)
        return [start for start, window in enumerate(windows) if counts[window] > 1]

    covered_5gram, covered_8gram = (
        {start + i for start in find_repeat_starts(width) for i in range(width)}
        for width in (5, 8)
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(covered_8gram),
        sum(len(words[i]) for i in covered_5gram),
        sum(
            is_covered
            for is_covered, _ in groupby(range(len(words)), covered_5gram.__contains__)
        ),
        (
            next(width for width in count(5) if not find_repeat_starts(width + 1))
            if covered_5gram
            else 0
        ),
    )


def test_metrics_match_reference_on_repetitive_texts_and_edge_cases():
    rng = random.Random(1)
    parts = [
        "a ",
        "a ",
        "é# ",
        "a\n",
        " \n",
        "b|\r\n",
        generate_text(1, 4) + " ",
        generate_text(2, 9) + "\n",
    ]
    rows = [
        (i, "".join(rng.choices(parts, k=rng.randint(0, 50)))) for i in range(300)
    ] + make_edge_case_rows(200_000)
    result = apply_repetition_rules(with_conflicting_columns(documents(rows))).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(
        result.collect(), [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    )


def test_threshold_boundaries():
    def make_text(repeat_words: int, total_words: int, padding: str = "") -> str:
        passage = [f"r{i:04}{padding}" for i in range(repeat_words)]
        return " ".join(
            passage
            + [f"u{i:04}" for i in range(total_words - 2 * repeat_words)]
            + passage
        )

    texts = [
        make_text(0, 19),
        make_text(0, 20),
        make_text(15, 100),
        make_text(15, 99),
        make_text(6, 80),
        make_text(6, 80, "x"),
        make_text(4, 20),
    ]
    texts += [make_text(100, 1999), make_text(101, 1999)]
    results = values(
        apply_repetition_rules(documents(enumerate([*texts, None]))),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert [doc_id for doc_id, failed, _ in results if failed] == [0, 3, 9]
    assert [doc_id for doc_id, _, kept in results if kept] == [1, 4, 6, 7]


def test_rejects_document_of_single_repeated_word():
    result = apply_repetition_rules(documents([(1, "spam " * 300_000)]))
    assert values(result, "n_repeat_words", "longest_repeat", "kept") == [
        (300_000, 299_999, False)
    ]

"""Tests for the license scan against brute-force matching at every word. All notices in the texts are synthetic."""

import math
import random
import re

import pytest

from pricegap.llm.licenses import scan_licenses
from pricegap.llm.notices import NOTICES, Notice
from pricegap.llm.queries import license_scan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, scans_run, values


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def brute_force_matches(rows: list[tuple], max_shift: int = 4) -> list[tuple]:
    tokenized_docs = [split_words(text) for _, text in rows]
    matches = []
    vocabularies = [set(notice.words()) for notice in NOTICES]
    for notice_index, notice in enumerate(NOTICES):
        notice_words, phrases = notice.words(), notice.key_phrases()
        idf = {
            word: math.log1p(
                len(NOTICES) / sum(word in vocabulary for vocabulary in vocabularies)
            )
            for word in notice_words
        }
        anchor_offset, anchor = max(
            phrases, key=lambda phrase: max(map(idf.get, phrase[1]))
        )
        for (doc_id, _), words in zip(rows, tokenized_docs):

            def find_phrase_near(expected_pos: int, phrase: list[str]) -> list[int]:
                starts = sorted(
                    range(
                        max(expected_pos - max_shift, 0), expected_pos + max_shift + 1
                    ),
                    key=lambda pos: abs(pos - expected_pos),
                )
                return [
                    pos for pos in starts if words[pos : pos + len(phrase)] == phrase
                ]

            for start in (
                pos - anchor_offset
                for pos, word in enumerate(words)
                if word == anchor[0] and pos in find_phrase_near(pos, anchor)
            ):
                phrase_positions = [
                    find_phrase_near(start + offset, phrase)
                    for offset, phrase in phrases
                ]
                if all(phrase_positions):
                    matched_weight = sum(
                        idf[word]
                        for offset, word in enumerate(notice_words)
                        if find_phrase_near(start + offset, [word])
                    )
                    matches.append(
                        (
                            doc_id,
                            phrase_positions[0][0],
                            notice_index,
                            notice.label,
                            matched_weight / sum(map(idf.get, notice_words)),
                        )
                    )
    return matches


@pytest.mark.parametrize("rare_words", [1, 2, 9])
def test_scan_matches_brute_force_on_near_misses_and_edge_cases(rare_words):
    rng = random.Random(1)

    def make_noisy_notice() -> str:
        padded = re.sub(
            "}",
            lambda _: " x" * rng.choice([0, 0, 2, 4, 5]),
            rng.choice(NOTICES).wording,
        )
        words = [word for word in split_words(padded) if rng.random() < 0.93]
        separator = rng.choice([" ", "-", ",\n"])
        return separator.join(
            rng.choice([word] * 9 + [word.upper(), word + "é"]) for word in words
        )

    rows = [
        (
            doc_id,
            f"{make_noisy_notice()} {generate_text(doc_id, rng.randint(0, 3))} {make_noisy_notice()}",
        )
        for doc_id in range(500)
    ]
    rows += [
        *make_edge_case_rows(),
        *[(None, f"{generate_text('long', 50_000)} CC BY-NC")] * 2,
    ]
    result = scan_licenses(
        with_conflicting_columns(documents(rows)), rare_words=rare_words
    ).collect()
    expected = brute_force_matches(rows)
    assert len(expected) > 150
    assert_same_rows(
        [(row.doc_id, *match) for row in result for match in row.licenses], expected
    )
    assert_same_rows(
        [(row.doc_id, row.n_words) for row in result],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )


def test_allows_overlapping_matches_and_requires_key_phrase():
    docs = documents([(1, "la la la")])
    assert values(
        scan_licenses(docs, [Notice("song", "{la la}")]), "licenses.first_word"
    ) == [[0, 1]]
    with pytest.raises(ValueError):
        scan_licenses(docs, [Notice("vague", "la la")])


def test_license_report_matches_expected_values(spark, tmp_path):
    texts = [
        "CC BY-NC-SA; also under the MIT_license, and cc by nc.",
        "under the MİT license, Apache License Version 20",
        "All rights reserved",
        None,
    ]
    documents(enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    assert values(license_scan(spark, str(tmp_path))) == [
        (0, 13, 3, 0, 10, "cc-by-nc,mit", "cc-by-nc,cc-by-nc-sa,mit", 1.0),
        (1, 8, 0, None, None, "", "", 0.0),
        (2, 3, 0, None, None, "", "all-rights-reserved", 1.0),
        (3, 0, 0, None, None, "", "", 0.0),
    ]


def test_labels_titles_headers_and_spdx_tags_and_scores_by_coverage():
    expected = {
        "GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991. GNU General Public License, version 2": "lgpl-2",
        "GNU Free Documentation License\nVersion 1.3, 3 November 2008": "gfdl",
        "MOZILLA PUBLIC LICENSE\nVersion 1.1\n1. Definitions.": "mpl-1.1",
        "Licensed under the Apache License 2.0": "apache-2",
        "Licensed under the Apache License 2.0; you may not use this file except in compliance with it": "apache-2",
        "Released under the terms of the MIT license": "mit",
        "// SPDX-License-Identifier: LGPL-2.1": "lgpl-2.1",
    }
    matches_by_text = dict(
        values(scan_licenses(documents(enumerate(expected))), "text", "licenses")
    )
    assert {
        text: {match.label for match in matches_by_text[text]}
        for text in matches_by_text
    } == {t: {expected[t]} for t in expected}
    short_notice_score, long_notice_score = (
        matches_by_text[text][0].score
        for text, label in expected.items()
        if label == "apache-2"
    )
    assert 0 < short_notice_score < 0.5 < long_notice_score < 1


def test_scans_corpus_once(spark):
    with scans_run(spark) as scans:
        assert license_scan(spark, data_dir("sf0.001")).filter("n_base > 0").collect()
    assert len(scans) == 1

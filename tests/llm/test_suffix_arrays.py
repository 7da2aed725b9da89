"""Tests for suffix array construction against Python's built-in sort."""

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricegap.llm.suffix_arrays import (
    capped_lcp_array,
    lcp_array,
    prefix_doubling_sort,
    two_stage_sort,
)

TEXT_STRATEGY = st.lists(st.sampled_from(b"\0\0ab\xff"), max_size=60).map(bytes)
DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, max_examples=300)


@DETERMINISTIC_SETTINGS
@given(TEXT_STRATEGY)
def test_two_stage_sort_builds_suffix_array(text):
    assert two_stage_sort(text, 64).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@DETERMINISTIC_SETTINGS
@given(TEXT_STRATEGY, st.integers(1, 6))
def test_depth_limited_sort_and_capped_lcp_match_reference(text, depth):
    suffix_array = two_stage_sort(text, depth)
    suffix_array = suffix_array[suffix_array + depth <= len(text)]
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(
        text[start : start + depth] for start in range(len(text) - depth + 1)
    )
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert capped_lcp_array(text, suffix_array, depth).tolist() == expected


@DETERMINISTIC_SETTINGS
@given(TEXT_STRATEGY)
def test_prefix_doubling_sort_and_lcp_match_reference(text):
    symbols = [*text, -1]
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    suffix_array = prefix_doubling_sort(np.array(symbols))
    assert [symbols[start:] for start in suffix_array] == suffixes
    expected = [len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)]
    assert lcp_array(np.array(symbols), suffix_array).tolist() == expected


def test_long_runs_are_fully_sorted():
    assert two_stage_sort(b"b" * 200_000 + b"a", 100).tolist() == list(
        range(200_000, -1, -1)
    )
    symbols = np.array([1] * 200_000 + [0])
    assert lcp_array(symbols, prefix_doubling_sort(symbols)).tolist() == [
        0,
        *range(200_000),
    ]

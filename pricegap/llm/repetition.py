"""Quality rules based on repetition within a document."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from pricegap.llm.arrays import (
    WHITESPACE,
    TextBuffer,
    EncodedWords,
    to_text_buffer,
    byte_isin,
    parent_indices,
    split_words,
    segment_sums,
)
from pricegap.llm.frames import Columns, measure_texts, text_bytes, expand_struct
from pricegap.llm.suffix_arrays import lcp_array, prefix_doubling_sort

# Characters that are common in markup and rare in prose.
SYMBOLS = b"#*$%&|<>"

# In UTF-8 every byte outside 0x80 to 0xBF starts a code point.
_CODE_POINT_STARTS = bytes([*range(0x80), *range(0xC0, 0x100)])
_WORD_BYTES = bytes(range(256)).translate(None, WHITESPACE)

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    "n_repeat_words bigint, repeat_chars bigint, n_repeat_spans bigint, longest_repeat bigint"
)


def apply_repetition_rules(
    docs_df: DataFrame,
    min_repeat: int = 5,
    base_window: int = 8,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_covered: float = 0.15,
    max_longest_repeat: int = 100,
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag marking documents suitable for training. Requires no shuffle.

    Words are split on ASCII whitespace and compared exactly. A *repeat* is a sequence of at least ``min_repeat``
    words that occurs more than once in the same text; occurrences may overlap. Added columns:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (see ``SYMBOLS``) and ``n_dup_lines``
      (non-blank lines that duplicate an earlier line).
    - ``repeat_chars`` and ``n_repeat_spans``: character and span counts for the union of all repeats, including first
      occurrences. ``covered`` is ``repeat_chars`` as a fraction of ``word_chars``; ``longest_repeat`` is in words.
    - ``n_repeat_words``: the number of words covered by repeated sequences of ``base_window`` words.
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them in such sequences.
    - ``kept``: passes the base rules and exceeds neither ``max_covered`` nor ``max_longest_repeat``. The default limit
      of 15% for duplicate 5-grams follows Rae et al. (2021).

    Rows are evaluated independently, so ids may be null or duplicated. A task holds a whole text in memory, plus arrays
    of up to twenty times its size. A null or empty text gets zero for every metric and fails the minimum word count.
    """
    compute_metrics = partial(
        _compute_repetition_metrics, min_repeat=min_repeat, base_window=base_window
    )
    metrics_df = expand_struct(
        docs_df, measure_texts(text_bytes(), compute_metrics, _METRICS_SCHEMA)
    )
    num_words = col("n_words")
    base_failed = (num_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * num_words
    )
    coverage = col("repeat_chars") / greatest("word_chars", lit(1))
    passes_rules = (
        ~base_failed
        & (coverage <= max_covered)
        & (col("longest_repeat") <= max_longest_repeat)
    )
    return metrics_df.withColumns(
        {"covered": coverage, "base_failed": base_failed, "kept": passes_rules}
    )


def _compute_repetition_metrics(
    texts: TextBuffer, min_repeat: int, base_window: int
) -> Columns:
    words = split_words(texts)
    text_indices = parent_indices(words.bounds)
    char_counts = _count_bytes(words, _CODE_POINT_STARTS)

    repeat_lengths = _repeat_lengths(words)
    is_covered = _repeat_coverage_mask(repeat_lengths, min_repeat)
    is_span_start = is_covered.copy()
    is_span_start[1:] &= ~is_covered[:-1] | (text_indices[1:] != text_indices[:-1])
    longest_repeat = np.zeros(texts.rows, np.int64)
    np.maximum.at(longest_repeat, text_indices[is_covered], repeat_lengths[is_covered])
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": segment_sums(char_counts, words.bounds),
        "n_symbols": segment_sums(_count_bytes(words, SYMBOLS), words.bounds),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": segment_sums(
            _repeat_coverage_mask(repeat_lengths, base_window), words.bounds
        ),
        "repeat_chars": segment_sums(char_counts * is_covered, words.bounds),
        "n_repeat_spans": segment_sums(is_span_start, words.bounds),
        "longest_repeat": longest_repeat,
    }


def _repeat_coverage_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the words covered by a repeat of at least ``min_length`` words."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            positions + repeat_lengths * (repeat_lengths >= min_length)
        )
        > positions
    )


def _repeat_lengths(words: EncodedWords) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that also occurs elsewhere in the same text.

    This is the depth of the innermost longest-common-prefix (LCP) interval containing the word's suffix, which equals
    the larger LCP with its two neighbours in the suffix array. One suffix array covers the whole batch because each
    text has a disjoint alphabet and a unique end sentinel.
    """
    alphabet_size = len(words.vocabulary) + 1
    text_indices = parent_indices(words.bounds)
    word_positions = np.arange(len(text_indices)) + text_indices
    symbols = (
        parent_indices(words.bounds + np.arange(len(words.bounds))) * alphabet_size
    )
    symbols[word_positions] += words.ids + 1
    suffix_array = prefix_doubling_sort(symbols)
    lcp = lcp_array(symbols, suffix_array)
    max_lcp = np.empty_like(lcp)
    max_lcp[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    return max_lcp[word_positions]


def _count_bytes(words: EncodedWords, target_bytes: bytes) -> np.ndarray:
    """Count the bytes in each word that appear in ``target_bytes``."""
    vocabulary = to_text_buffer(words.vocabulary)
    return segment_sums(byte_isin(vocabulary.data, target_bytes), vocabulary.bounds)[
        words.ids
    ]


def _count_duplicate_lines(texts: TextBuffer) -> np.ndarray:
    lines = split_words(texts, b"\n")
    vocab_size = max(len(lines.vocabulary), 1)
    keys = np.sort(
        (parent_indices(lines.bounds) * vocab_size + lines.ids)[
            _count_bytes(lines, _WORD_BYTES) > 0
        ]
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // vocab_size, minlength=texts.rows
    )

"""Suffix array and longest common prefix (LCP) array construction for a single block of text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from pricegap.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    run_starts,
)

# Approximate number of symbols per batch when comparing suffixes.
_COMPARISON_BATCH_SIZE = 1 << 19


def two_stage_sort(data: bytes, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Implements the two-stage sort of Itoh and Tanaka (SPIRE 1999). Only *S-type* suffixes, those smaller than their
    successors, are sorted by comparison. The remaining (L-type) suffixes are larger than their successors, so an
    in-order scan of the first-byte buckets reaches the successor first and can induce the position of the suffix.
    """
    text = np.frombuffer(data, np.uint8)
    suffix_array = np.empty(len(text), np.int64)
    if not len(text):
        return suffix_array
    run_offsets = run_starts(text)
    run_lengths = np.diff(run_offsets, append=len(text))
    is_s_type = np.repeat(
        np.append(text[run_offsets[:-1]] < text[run_offsets[1:]], False), run_lengths
    )
    run_start = np.repeat(run_offsets, run_lengths)

    s_suffixes = _sort_directly(data, np.flatnonzero(is_s_type), depth)
    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    suffix_array[concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes

    heads = bucket_offsets[:-1].copy()
    suffix_array[heads[text[-1]]] = len(text) - 1
    heads[text[-1]] += 1
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # Earlier buckets already induced the ends of this byte's runs; add the rest by distance from the run end.
        run_ends = suffix_array[bucket_offsets[byte] : heads[byte]]
        remaining_lengths = run_ends - run_start[run_ends]
        distances = concat_ranges(np.ones_like(run_ends), remaining_lengths)
        run_suffixes = np.repeat(run_ends, remaining_lengths) - distances
        suffix_array[heads[byte] : heads[byte] + len(run_suffixes)] = run_suffixes[
            np.argsort(distances, kind="stable")
        ]

        predecessors = suffix_array[bucket_offsets[byte] : bucket_offsets[byte + 1]] - 1
        predecessors = predecessors[(predecessors >= 0) & (text[predecessors] > byte)]
        counts = np.bincount(text[predecessors], minlength=256)
        suffix_array[concat_ranges(heads, counts)] = predecessors[
            np.argsort(text[predecessors], kind="stable")
        ]
        heads += counts
    return suffix_array


def _prefix_view(data: bytes, depth: int) -> np.ndarray:
    """Return a view whose row ``i`` holds the ``depth`` bytes starting at position ``i``, zero-padded at the end."""
    return sliding_window_view(np.frombuffer(data + bytes(depth), np.uint8), depth)


def _sort_directly(data: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    # Reverse before the stable sort so that a zero-padded suffix precedes a longer one that continues with zero bytes.
    starts = starts[::-1]
    keys = pa.py_buffer(np.ascontiguousarray(_prefix_view(data, depth)[starts]))
    return starts[
        pc.array_sort_indices(
            pa.Array.from_buffers(pa.binary(depth), len(starts), [None, keys])
        ).to_numpy()
    ]


def capped_lcp_array(data: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's LCP length with the previous one, capped at ``depth``. No suffix may be shorter than that."""
    prefixes = _prefix_view(data, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int64)
    batch_size = max(_COMPARISON_BATCH_SIZE // depth, 1)
    for start in range(1, len(suffix_array), batch_size):
        rows = prefixes[suffix_array[start - 1 : start + batch_size]]
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, depth] = True
        lcp[start : start + batch_size] = mismatches.argmax(axis=1)
    return lcp


def prefix_doubling_sort(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array of integer symbols by prefix doubling on tied suffixes. The last symbol must be unique."""
    suffix_array = np.argsort(symbols)
    keys = symbols[suffix_array]
    active_slots = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    prefix_length = 1
    while len(active_slots):
        is_run_start = run_start_mask(keys)
        rank[suffix_array[active_slots]] = np.maximum.accumulate(
            np.where(is_run_start, active_slots, 0)
        )
        active_slots = active_slots[~(is_run_start & np.append(is_run_start[1:], True))]
        tied_suffixes = suffix_array[active_slots]
        keys = rank[tied_suffixes] * len(symbols) + rank[tied_suffixes + prefix_length]
        key_order = np.argsort(keys)
        suffix_array[active_slots], keys = tied_suffixes[key_order], keys[key_order]
        prefix_length *= 2
    return suffix_array


def lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with the previous one in ``suffix_array``. The last symbol must be unique.

    Only adjacent suffixes preceded by different symbols are compared. Any other LCP is one less than that of the pair
    one text position earlier (Kärkkäinen, Manzini and Puglisi, CPM 2009), which avoids rescanning long repeats.
    """
    current, previous = suffix_array[1:], suffix_array[:-1]
    needs_comparison = (symbols[current] == symbols[previous]) & (
        symbols[current - 1] != symbols[previous - 1]
    )
    current, previous = current[needs_comparison], previous[needs_comparison]
    match_ends = np.arange(len(symbols))
    prefix_length = 1
    while len(current):
        offsets = prefix_length + np.arange(
            min(prefix_length, max(_COMPARISON_BATCH_SIZE // len(current), 1))
        )
        left, right = (
            symbols.take(starts[:, None] + offsets, mode="clip")
            for starts in (current, previous)
        )
        mismatches = left != right
        done = mismatches.any(axis=1)
        match_ends[current[done]] += prefix_length + mismatches[done].argmax(axis=1)
        current, previous, prefix_length = (
            current[~done],
            previous[~done],
            prefix_length + len(offsets),
        )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array

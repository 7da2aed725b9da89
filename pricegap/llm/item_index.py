"""Searching texts for the items of one block of a benchmark, inside a task."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricegap.llm.arrays import (
    TextBuffer,
    EncodedWords,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    shingle_hashes,
    split_words,
)
from pricegap.llm.simhash import HammingIndex, compute_fingerprints

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WINDOW_BATCH_SIZE = 1 << 11


def split_normalized_words(texts: TextBuffer) -> EncodedWords:
    """The words of texts in which only ASCII characters other than letters and digits separate them."""
    return split_words(texts, _SEPARATORS)


class ItemBlock:
    """Items with an ``item_id``, the ``width`` of their ``shingles``, and those shingles' ``weights``.

    The index is built by the process that first searches, so only the items travel.
    """

    def __init__(self, items: pa.Table, threshold: float, radius: int):
        self._items = items
        self._threshold = threshold
        self._radius = radius

    def leaks(self, texts: TextBuffer) -> dict[str, list]:
        """Per text, each item that it holds: id, first word, distance and similarity of the best window."""
        words = split_normalized_words(texts)
        found = [[] for _ in range(texts.rows)]
        for index in self._indexes:
            for (row, _), leak in index.best_windows(words).items():
                found[row].append(leak)
        return {"leaks": found}

    @cached_property
    def _indexes(self) -> list["_ItemIndex"]:
        by_width = (
            self._items.filter(pc.field("width") == width)
            for width in self._items["width"].unique()
        )
        return [_ItemIndex(items, self._threshold, self._radius) for items in by_width]


class _SizeClass(NamedTuple):
    """The items with one number of shingles."""

    size: int
    items: np.ndarray
    least_weight: int
    index: HammingIndex


class _ItemIndex:
    """Items whose shingles are equally wide, ready to be searched for."""

    def __init__(self, items: pa.Table, threshold: float, radius: int):
        self._width = items["width"][0].as_py()
        self._threshold = threshold
        self._item_ids = items["item_id"].to_pylist()
        shingles, weights = (
            pc.list_flatten(items[name]).to_numpy() for name in ("shingles", "weights")
        )
        shingles, bounds = shingles.view(np.uint64), lengths_to_offsets(
            pc.list_value_length(items["shingles"]).to_numpy()
        )

        self._known, first, numbers = np.unique(
            shingles, return_index=True, return_inverse=True
        )
        self._weights = weights[first]
        # Fingerprints measure an angle, in which votes count squared. With the roots of the weights as votes, that
        # angle follows from the similarity alone, however uneven the weights are.
        self._votes = np.sqrt(self._weights).round()
        self._maybe_known = np.zeros(8 << len(self._known).bit_length(), bool)
        self._maybe_known[self._low_bits(self._known)] = True
        self._holdings = np.unique(parent_indices(bounds) * len(self._known) + numbers)
        holder, held = np.divmod(self._holdings, len(self._known))
        self._item_weights = np.bincount(holder, self._weights[held])

        prints = [
            compute_fingerprints(shingles[a:b], self._votes[numbers[a:b]], [0], [b - a])
            for a, b in pairwise(bounds)
        ]
        prints, sizes = np.concatenate(prints), np.diff(bounds)
        by_size = {size: np.flatnonzero(sizes == size) for size in np.unique(sizes)}
        self._classes = [
            _SizeClass(
                size,
                members,
                self._item_weights[members].min(),
                HammingIndex(prints[members], radius),
            )
            for size, members in by_size.items()
        ]

    def best_windows(self, words: EncodedWords) -> dict[tuple[int, int], tuple]:
        """The leaks by text and item.

        A shingle that no item has adds nothing to a similarity, so it gets no vote in a fingerprint either. Then
        only the windows that start on a known shingle need a look, since sliding on to one loses nothing.
        """
        shingles, bounds = shingle_hashes(words, self._width)
        positions = np.flatnonzero(self._maybe_known[self._low_bits(shingles)])
        numbers, is_known = _find(self._known, shingles[positions])
        positions = positions[is_known]
        numbers = numbers[is_known]
        rows = np.searchsorted(bounds, positions, "right") - 1
        longest = self._classes[-1].size
        spaced = positions + rows * longest

        best = {}
        for at in range(0, len(positions), _WINDOW_BATCH_SIZE):
            stretch = slice(at, at + _WINDOW_BATCH_SIZE + longest)
            for start, item, distance, similarity in self._matches(
                spaced[stretch], numbers[stretch]
            ):
                row = rows[at + start]
                if (row, item) not in best or similarity > best[row, item][-1]:
                    best[row, item] = (
                        self._item_ids[item],
                        positions[at + start] - bounds[row],
                        distance,
                        similarity,
                    )
        return best

    def _matches(
        self, positions: np.ndarray, numbers: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """The verified windows over a stretch of known shingles: start, item, distance and similarity."""
        hashes = self._known[numbers]
        votes = self._votes[numbers]
        weight_before = lengths_to_offsets(self._weights[numbers])
        for size, items, least_weight, index in self._classes:
            stops = np.searchsorted(positions, positions[:_WINDOW_BATCH_SIZE] + size)
            at_most = (
                weight_before[stops] - weight_before[: len(stops)]
            ) / least_weight
            starts = np.flatnonzero(at_most >= self._threshold)
            if len(starts):
                window, found, distance = index.search(
                    compute_fingerprints(hashes, votes, starts, stops[starts])
                )
                starts, found = starts[window], items[found]
                similarity = self._similarity(numbers, starts, stops[starts], found)
                passed = similarity >= self._threshold
                yield from zip(
                    *(
                        column[passed].tolist()
                        for column in (starts, found, distance, similarity)
                    )
                )

    def _similarity(
        self,
        numbers: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """For pairs of a window and an item, the weighted share of the item's distinct shingles in the window."""
        kinds = len(self._known)
        listed = (
            np.repeat(np.arange(len(items)), stops - starts) * kinds
            + numbers[concat_ranges(starts, stops - starts)]
        )
        pair, number = np.divmod(np.unique(listed), kinds)
        _, shared = _find(self._holdings, items[pair] * kinds + number)
        return (
            np.bincount(pair[shared], self._weights[number[shared]], len(items))
            / self._item_weights[items]
        )

    def _low_bits(self, shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.int64) & len(self._maybe_known) - 1


def _find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted array, and whether it is there at all."""
    places = np.searchsorted(ordered, values)
    return places, ordered.take(places, mode="clip") == values

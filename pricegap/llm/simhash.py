"""64-bit SimHash fingerprints (Charikar 2002) and exact radius search by Hamming distance."""

from itertools import combinations, pairwise

import numpy as np

from pricegap.llm.arrays import concat_ranges


def compute_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each feature range, setting each bit by a weighted majority vote of the feature hashes."""
    signs = 2 * np.unpackbits(hashes.view(np.uint8)).view(np.int8).reshape(-1, 64) - 1
    prefix_sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(signs * weights.astype(np.int32)[:, None], axis=0, out=prefix_sums[1:])
    return np.packbits(prefix_sums[stops] - prefix_sums[starts] > 0).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet 2012).

    Fingerprints are split into blocks. Two fingerprints that differ in at most ``radius`` bits differ in at most
    ``radius // num_blocks`` bits of some block, so indexing each block under every value within that distance
    guarantees no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._prints, self._radius = fingerprints, radius
        num_blocks = max(radius // 3 + 1, 4)
        self._blocks = list(
            pairwise(64 * block // num_blocks for block in range(num_blocks + 1))
        )
        keys = np.hstack(
            [
                key[:, None] ^ _bit_flip_masks(stop - start, radius // num_blocks)
                for key, (start, stop) in zip(
                    self._block_keys(fingerprints), self._blocks
                )
            ]
        )
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._rows = (order // keys.shape[1]).astype(np.int32)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, matching fingerprint indices and distances for all pairs within the radius."""
        keys = np.concatenate(self._block_keys(queries))
        starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - starts
        query_ids = np.repeat(
            np.tile(np.arange(len(queries)), len(self._blocks)), counts
        )
        row_ids = self._rows[concat_ranges(starts, counts)]
        in_radius = (
            np.bitwise_count(queries[query_ids] ^ self._prints[row_ids]) <= self._radius
        )
        query_ids, row_ids = np.divmod(
            np.unique(query_ids[in_radius] * len(self._prints) + row_ids[in_radius]),
            len(self._prints),
        )
        return (
            query_ids,
            row_ids,
            np.bitwise_count(queries[query_ids] ^ self._prints[row_ids]),
        )

    def _block_keys(self, fingerprints: np.ndarray) -> list[np.ndarray]:
        """Return lookup keys for each block, with its value in the low 16 bits and its index in the high bits."""
        return [
            (
                fingerprints >> start & (1 << stop - start) - 1 | block_index << 16
            ).astype(np.int32)
            for block_index, (start, stop) in enumerate(self._blocks)
        ]


def _bit_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return all masks of ``width`` bits with at most ``max_flips`` bits set."""
    bit_combinations = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int32
    )

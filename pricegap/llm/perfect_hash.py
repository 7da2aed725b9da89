"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, ESA 2009).

Maps ``n`` distinct 64-bit keys to slots 0 to ``n - 1`` without collisions. Keys are hashed into small buckets, and
each bucket stores a *pilot*: a seed that maps its keys to free slots or, for a single-key bucket, the bitwise
complement of its slot.
"""

import numpy as np

from pricegap.llm.arrays import mix64

_KEYS_PER_BUCKET = 2


def bucket_count(num_keys: int) -> int:
    return num_keys // _KEYS_PER_BUCKET + 1


def bucket_indices(keys: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the bucket index of each key in a table of ``num_keys`` keys."""
    return (keys % np.uint64(bucket_count(num_keys))).astype(np.int64)


def slot_indices(keys: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the slot index of each key, given its pilot. Keys that are not in the table map to arbitrary slots."""
    hashed_slots = mix64(keys ^ mix64(pilots.astype(np.uint64))) % np.uint64(num_keys)
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket, largest first. The seed search is vectorized across buckets of the same size."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("a perfect hash needs distinct keys")
    buckets = bucket_indices(keys, len(keys))
    bucket_order = np.argsort(buckets)
    keys = keys[bucket_order]
    buckets = buckets[bucket_order]
    sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(bucket_count(len(keys)), np.int32)
    is_free = np.ones(len(keys), bool)
    for size in range(sizes.max(initial=0), 1, -1):
        pending_buckets = buckets[sizes == size][::size]
        pending_keys = keys[sizes == size].reshape(-1, size)
        while len(pending_buckets):
            slots = slot_indices(pending_keys, pilots[pending_buckets, None], len(keys))
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collision_free = (is_free[slots] & (slot_counts[inverse] == 1)).all(axis=1)
            is_free[slots[collision_free]] = False
            pending_buckets = pending_buckets[~collision_free]
            pending_keys = pending_keys[~collision_free]
            pilots[pending_buckets] += 1
    pilots[buckets[sizes == 1]] = ~np.flatnonzero(is_free)
    return pilots

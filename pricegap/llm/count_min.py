"""A distributed count-min sketch that scales with the data and is never fully loaded into one process.

The sketch is sharded into *strips*. The upper 32 bits of a 64-bit hash select the strip, and the lower 32 bits, the
*key*, select one counter in each of the strip's rows. A data partition updates few counters, so its local sketch is
stored sparsely, as keys grouped by strip. Each strip merges the local sketches and returns to every partition its keys
with an estimated count of at least two. Counters can only overestimate, so there are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from pricegap.llm.arrays import (
    to_text_buffer,
    lengths_to_offsets,
    mix64,
    run_starts,
    segment_sums,
)
from pricegap.llm.frames import Columns, iter_blocks, map_partitions

# One row per partition and strip. ``data`` holds packed 32-bit keys, listed once per occurrence and capped at two.
SPARSE_SKETCH_SCHEMA = "partition bigint, strip bigint, data binary"

_HALF_BITS = np.uint64(32)
_KEY_BYTES = 4


class SketchStrip:
    """One shard of the sketch: ``depth`` rows of ``width`` counters that saturate at 255."""

    def __init__(self, depth: int, width: int):
        self._counters = np.zeros((depth, width), np.uint8)

    def add(self, keys: np.ndarray) -> None:
        for counters, buckets in self._rows(keys):
            buckets, counts = np.unique(buckets, return_counts=True)
            counters[buckets] = np.minimum(counters[buckets] + counts, 255)

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated count of each key. Hash collisions may inflate it."""
        return np.minimum.reduce(
            [counters[buckets] for counters, buckets in self._rows(keys)]
        )

    def _rows(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row, counters in enumerate(self._counters, start=1):
            yield counters, _scale_to_range(
                mix64(keys | np.uint64(row) << _HALF_BITS), len(counters)
            ).astype(np.uint32)


@dataclass(frozen=True)
class CountMinSketch:
    """The dimensions of a sharded sketch, with methods to build, merge and query it."""

    strips: int
    depth: int
    width: int

    def sketch(self, partition: int, hashes: np.ndarray) -> Columns:
        """Build the sparse sketch of one partition's hashes."""
        addresses = np.sort(self._addresses(hashes))
        addresses = np.delete(
            addresses, 2 + np.flatnonzero(addresses[2:] == addresses[:-2])
        )
        strip_ids = (addresses >> _HALF_BITS).astype(np.int64)
        starts = run_starts(strip_ids)
        keys = _pack_keys(
            addresses.astype(np.uint32), np.append(starts, len(addresses))
        )
        return {
            "partition": np.full(len(starts), partition),
            "strip": strip_ids[starts],
            "data": keys,
        }

    def merge(self, sketches: DataFrame) -> DataFrame:
        """Merge sparse sketches and filter each to the keys with an estimated total count above one.

        A strip's rows are shuffled once and streamed twice, first to update the counters and then to query them. A task
        therefore holds only one strip's counters in memory, no matter how many partitions share a hot key.
        """
        two_pass = sketches.repartition("strip").withColumn(
            "look_up", explode(lit([False, True]))
        )
        return map_partitions(
            two_pass.sortWithinPartitions("strip", "look_up"),
            self._merge_strips,
            SPARSE_SKETCH_SCHEMA,
        )

    def is_repeated(self, hashes: np.ndarray, merged: pa.Table) -> np.ndarray:
        """Return a mask of a partition's probable duplicate hashes, given that partition's rows from :meth:`merge`."""
        keys, offsets = _unpack_keys(merged["data"])
        strip_ids = np.repeat(
            merged["strip"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        mask = pc.is_in(
            self._addresses(hashes), pa.array(strip_ids << _HALF_BITS | keys)
        )
        return mask.to_numpy(zero_copy_only=False)

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        return _scale_to_range(hashes, self.strips) << _HALF_BITS | hashes.astype(
            np.uint32
        )

    def _merge_strips(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        strip_id, strip = None, None
        for block in iter_blocks(batches):
            strip_ids = block["strip"].to_numpy()
            is_lookup = block["look_up"].to_numpy(zero_copy_only=False)
            starts = run_starts(strip_ids, is_lookup).tolist()
            for start, stop in zip(starts, [*starts[1:], len(block)]):
                if strip_ids[start] != strip_id:
                    strip_id = strip_ids[start]
                    strip = SketchStrip(self.depth, self.width)
                rows = block[start:stop]
                keys, offsets = _unpack_keys(rows["data"])
                if is_lookup[start]:
                    repeated = strip.estimate(keys) > 1
                    data = _pack_keys(
                        keys[repeated],
                        lengths_to_offsets(segment_sums(repeated, offsets)),
                    )
                    yield {
                        "partition": rows["partition"],
                        "strip": rows["strip"],
                        "data": data,
                    }
                else:
                    strip.add(keys)


def _scale_to_range(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map the upper 32 bits of each hash uniformly to ``[0, size)``."""
    return (hashes >> _HALF_BITS) * np.uint64(size) >> _HALF_BITS


def _pack_keys(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * _KEY_BYTES), pa.py_buffer(keys)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _unpack_keys(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    packed = to_text_buffer(column)
    return np.frombuffer(packed.data, np.uint32), packed.bounds // _KEY_BYTES

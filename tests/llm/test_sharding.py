"""Tests for the external shuffle and sharding."""

import struct
from collections import Counter
from functools import reduce
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from pricegap.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, values


def reference_shuffle(count: int, seed: int) -> list[int]:
    permutation = []
    for i in range(count):
        digest = xxhash.xxh64_digest(
            struct.pack("<i", i), xxhash.xxh64_intdigest(struct.pack("<q", seed), 42)
        )
        j = int.from_bytes(digest, signed=True) % (i + 1)
        permutation.append(i)
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def test_fisher_yates_expression_matches_reference():
    cases = [
        (count, seed) for count in (1, 2, 3, 4, 5, 8, 9, 100) for seed in range(40)
    ] + [(20_000, 1)]
    permutations_df = make_df("count int, seed bigint", cases).select(
        "*", fisher_yates(col("count"), col("seed"))
    )
    assert values(permutations_df) == [
        (*case, reference_shuffle(*case)) for case in cases
    ]


def test_permutations_are_uniformly_distributed(spark):
    frequencies = Counter(
        map(tuple, values(spark.range(12_000).select(fisher_yates(lit(4), col("id")))))
    )
    assert len(frequencies) == 24 and all(
        400 < count < 600 for count in frequencies.values()
    )


def test_written_shards_contain_every_row_once_in_slot_order(tmp_path):
    rows = (
        [(i, generate_text(i, 5)) for i in range(400)]
        + make_edge_case_rows()
        + [(5000, "hot")] * 200
    )
    docs = with_conflicting_columns(documents(rows))
    written_df = write_shards(docs, str(tmp_path / "shards"), 7, bucket_bytes=20_000)
    assert values(written_df, "doc_id", "text", "row") == values(
        docs, "doc_id", "text", "row"
    )
    for shard in range(7):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) and len(slots) - len(rows) // 7 in (
            0,
            1,
        )
    hot_key_counts = Counter(values(written_df.filter("doc_id = 5000"), "shard"))
    assert len(hot_key_counts) == 7 and max(hot_key_counts.values()) < 50


def test_order_is_random_and_depends_only_on_rows_and_seed():
    docs = documents((i, "equal text") for i in range(2000))

    def get_shuffled_ids(df, seed):
        return [
            row[2]
            for row in values(
                shuffle_into_shards(df, 16, seed, 30_000), "shard", "slot", "doc_id"
            )
        ]

    seed1_ids = get_shuffled_ids(docs, 1)
    seed2_ids = get_shuffled_ids(docs, 2)
    assert get_shuffled_ids(docs.repartition(5), 1) == seed1_ids
    assert (
        np.abs(np.corrcoef([seed1_ids, seed2_ids, sorted(seed1_ids)]) - np.eye(3)).max()
        < 0.1
    )


def test_fewer_rows_than_shards():
    assignments = values(
        shuffle_into_shards(documents([(1, None), (2, "")]), 16), "shard", "slot"
    )
    assert [slot for _, slot in assignments] == [0, 0] and len(set(assignments)) == 2
    with pytest.raises(ValueError):
        shuffle_into_shards(documents([]), 0)


def test_sharding_matches_reference_external_shuffle(spark):
    def spark_xxhash64(*parts: bytes) -> int:
        unsigned_hash = reduce(
            lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42
        )
        return int.from_bytes(unsigned_hash.to_bytes(8), signed=True)

    pack_int = struct.Struct("<i").pack
    pack_long = struct.Struct("<q").pack
    ids = range(100, 600)
    seed = 7
    bucket_count = 13
    shard_count = 6
    buckets = [[] for _ in range(bucket_count)]
    for row_hash, row in sorted(
        (spark_xxhash64(b"high %d" % seed, pack_int(False), pack_long(row)), row)
        for row in ids
    ):
        buckets[
            spark_xxhash64(pack_long(row_hash), pack_long(0)) % bucket_count
        ].append(row)
    shuffled_ids = [
        rows[index]
        for bucket_id, rows in enumerate(buckets)
        for index in reference_shuffle(
            len(rows), spark_xxhash64(pack_int(seed), pack_long(bucket_id))
        )
    ]
    shard_groups = groupby(
        enumerate(shuffled_ids), lambda item: item[0] * shard_count // len(shuffled_ids)
    )
    expected = [
        (row, shard, slot)
        for shard, rows in shard_groups
        for slot, (_, row) in enumerate(rows)
    ]
    # Each row's estimated size is 256 bytes of overhead plus its three-digit ID.
    sharded_df = shuffle_into_shards(
        spark.range(ids.start, ids.stop), shard_count, seed, bucket_bytes=259 * 40
    )
    assert values(sharded_df) == sorted(expected)

"""A tokenized corpus stored as raw token id files, with constant-time document lookup.

Directory layout::

    tokens/NNNNNN.bin  raw little-endian token ids; documents are sorted by id across the files in name order
    index/NNNNNN.mph   one index partition: its key count, the pilots of a minimal perfect hash, and
                       the key fingerprint and document location for each slot
    catalog/           a Parquet table of the documents, for browsing and joins
    manifest.json      the id dtype, end token id and index partition count; written last as the commit marker

Documents are keyed by ``doc_id`` and ``copy``, a zero-based row number within each id. One hash of the key selects
the index partition and another is its fingerprint. Reading a document takes four small reads regardless of store
size. The false positive probability for a missing key is one in 2 ** 64 per key in its partition.
"""

import json
import math
import os
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    floor,
    shiftleft,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from pricegap.llm import perfect_hash
from pricegap.llm.arrays import to_text_buffer
from pricegap.llm.encoding import Encoder
from pricegap.llm.frames import (
    Columns,
    iter_blocks,
    map_groups,
    map_partitions,
    materialize_and_cleanup,
    text_bytes,
)
from pricegap.operators.skew import skew_join
from pricegap.sources.files import create_file, require_empty_dir, open_file

_COUNT, _PILOT = np.dtype("<i8"), np.dtype("<i4")
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("shard", "<i4"),
        ("n_tokens", "<u4"),
    ]
)
_LOCATION_FIELDS = _INDEX_ENTRY_DTYPE.names[1:]

# The seed used by Spark's xxhash64. Readers outside Spark must use the same one.
_SPARK_HASH_SEED = 42
_ENCODE_BATCH_SIZE = 4 << 20
_TOKENS_PER_READ = 1 << 19


@dataclass(frozen=True)
class TokenStore:
    """A handle to a token store. It holds no open file or session, so it can be passed to tasks and data loaders."""

    folder: str
    id_type: str
    end_id: int
    index_parts: int

    @classmethod
    def open(cls, folder: str) -> Self:
        with open_file(f"{folder}/manifest.json") as file:
            return cls(folder, **json.loads(file.read()))

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return all document keys, with the same columns as :meth:`locate`."""
        return spark.read.parquet(f"{self.folder}/catalog")

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, including the end token, or None if not found. Does not require Spark."""
        key = (f"{copy}" if doc_id is None else f"{doc_id}:{copy}").encode()
        key_hash = xxhash.xxh64_intdigest(key, _SPARK_HASH_SEED)
        fingerprint = np.array([xxhash.xxh64_intdigest(key, key_hash)], np.uint64)
        with open_file(self._index_file((key_hash >> 1) % self.index_parts)) as file:

            def fetch(offset: int, dtype: np.dtype, indices: np.ndarray) -> np.ndarray:
                return np.frombuffer(
                    file.read_at(dtype.itemsize, offset + dtype.itemsize * indices[0]),
                    dtype,
                )

            _, entries = _lookup_fingerprints(fetch, fingerprint)
        return next(
            (
                self._ids(entry["shard"], entry["offset"], entry["n_tokens"])
                for entry in entries
            ),
            None,
        )

    def locate(self, keys: DataFrame) -> DataFrame:
        """Look up (``doc_id``, ``copy``) keys in the index, dropping those that are not found.

        Each match gets its ``shard``, its ``offset`` within the shard, its global ``start`` offset, and ``n_tokens``.
        """
        schema = "doc_id bigint, copy bigint, start bigint, offset bigint, shard int, n_tokens bigint"
        distinct_keys = (
            self._hashed(keys.select("doc_id", "copy")).repartition("group").distinct()
        )
        return map_groups(distinct_keys, self._locate_in_part, schema)

    def read(self, keys: DataFrame) -> DataFrame:
        """Return ``start``, ``n_tokens`` and ``ids`` (little-endian uint32) for each key found in the store."""
        read_group = shiftleft(col("shard").cast("bigint"), 32) + floor(
            col("offset") / _TOKENS_PER_READ
        )
        schema = "doc_id bigint, copy bigint, start bigint, n_tokens bigint, ids binary"
        return map_groups(
            self.locate(keys).withColumn("group", read_group),
            self._read_stretch,
            schema,
        )

    def _token_file(self, shard: int) -> str:
        return f"{self.folder}/tokens/{shard:06d}.bin"

    def _index_file(self, partition_id: int) -> str:
        return f"{self.folder}/index/{partition_id:06d}.mph"

    def _hashed(self, keys: DataFrame) -> DataFrame:
        key = concat_ws(":", "doc_id", "copy")
        partition_id = shiftrightunsigned(xxhash64(key), 1) % self.index_parts
        return keys.withColumns(
            {"group": partition_id, "fingerprint": xxhash64(key, key)}
        )

    def _ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        with open_file(self._token_file(shard)) as file:
            return np.frombuffer(
                file.read_at(itemsize * int(count), itemsize * int(offset)),
                self.id_type,
                count,
            )

    def _locate_in_part(self, keys: pa.Table) -> Iterator[Columns]:
        with open_file(self._index_file(keys["group"][0].as_py())) as file:
            content = file.read()

        def fetch(offset: int, dtype: np.dtype, indices: np.ndarray) -> np.ndarray:
            return np.frombuffer(
                content, dtype, (len(content) - offset) // dtype.itemsize, offset
            )[indices]

        matched_indices, entries = _lookup_fingerprints(
            fetch, keys["fingerprint"].to_numpy().view(np.uint64)
        )
        key_columns = {
            name: keys[name].take(matched_indices).combine_chunks()
            for name in ("doc_id", "copy")
        }
        yield key_columns | {
            name: entries[name].astype(np.int64) for name in _LOCATION_FIELDS
        }

    def _read_stretch(self, locations: pa.Table) -> Iterator[Columns]:
        """Fetch nearby documents from one shard with a single range read."""
        starts = locations["offset"].to_numpy()
        stops = starts + locations["n_tokens"].to_numpy()
        base_offset = starts.min()
        ids = self._ids(
            locations["shard"][0].as_py(), base_offset, stops.max() - base_offset
        ).astype("<u4")
        metadata = {
            name: locations[name].combine_chunks()
            for name in ("doc_id", "copy", "start", "n_tokens")
        }
        yield metadata | {
            "ids": [
                ids[start:stop].tobytes()
                for start, stop in zip(starts - base_offset, stops - base_offset)
            ]
        }

    def _write_shard(
        self, batches: Iterator[pa.RecordBatch], tokenizer: Broadcast
    ) -> Iterator[Columns]:
        blocks = iter_blocks(batches, _ENCODE_BATCH_SIZE)
        if (first_block := next(blocks, None)) is None:
            return
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer.value:
            tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
        shard = TaskContext.get().partitionId()
        num_records = 0
        num_tokens = 0
        with create_file(self._token_file(shard)) as file:
            for block in chain([first_block], blocks):
                ids, bounds = tokenizer.value["encoder"].encode(
                    to_text_buffer(block["data"])
                )
                file.write(np.insert(ids.astype(self.id_type), bounds[1:], self.end_id))
                row_indices = np.arange(len(block))
                yield {
                    "doc_id": block["doc_id"],
                    "shard": np.full(len(block), shard),
                    "record": num_records + row_indices,
                    "offset": num_tokens + bounds[:-1] + row_indices,
                    "n_tokens": np.diff(bounds) + 1,
                }
                num_records, num_tokens = num_records + len(block), num_tokens + len(
                    ids
                ) + len(block)

    def _write_index_part(self, locations: pa.Table) -> Iterator[Columns]:
        partition_id = locations["group"][0].as_py()
        locations = locations.filter(locations["fingerprint"].is_valid())
        keys = locations["fingerprint"].to_numpy().view(np.uint64)
        pilots = perfect_hash.find_pilots(keys)
        slots = perfect_hash.slot_indices(
            keys, pilots[perfect_hash.bucket_indices(keys, len(keys))], len(keys)
        )
        entries = np.zeros(len(keys), _INDEX_ENTRY_DTYPE)
        for name in _INDEX_ENTRY_DTYPE.names:
            entries[name][slots] = locations[name].to_numpy()
        with create_file(self._index_file(partition_id)) as file:
            file.write(
                np.array(len(keys), _COUNT).tobytes()
                + pilots.astype(_PILOT).tobytes()
                + entries.tobytes()
            )
        yield {"keys": [len(keys)]}


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    keys_per_part: int = 1 << 16,
) -> TokenStore:
    """Tokenize each document in full, append ``end_id``, and write a token store to a new ``folder``.

    ``tokenizer_file`` is a ``tokenizers`` library definition and only needs to be readable on the driver. Writes one
    token file per range partition of ``doc_id``, and one index partition per ``keys_per_part`` documents.

    Null or empty text is stored as just the end token. Null ids sort last. Rows with the same id, including exact
    duplicates, are all stored, ordered by text hash. Columns other than ``doc_id`` and ``text`` are ignored.
    Even a very long text is encoded by a single task, which allocates arrays of up to twenty times its size.
    """
    folder = require_empty_dir(docs.sparkSession, folder)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    store = TokenStore(
        folder,
        "<u2" if max(Encoder(definition).highest_id, end_id) < 1 << 16 else "<u4",
        end_id,
        1,
    )

    # Duplicate rows are interchangeable, so the source partition id can break ties and spread them across partitions.
    tiebreakers = [
        xxhash64("text").alias("version"),
        spark_partition_id().alias("origin"),
    ]
    sort_keys = [col("doc_id").asc_nulls_last(), "version", "origin"]
    texts = docs.select(
        col("doc_id").cast("bigint"), *tiebreakers, text_bytes().alias("data")
    )
    tokenizer = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    records = map_partitions(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        partial(store._write_shard, tokenizer=tokenizer),
        "doc_id bigint, shard int, record bigint, offset bigint, n_tokens bigint",
    )
    catalog = materialize_and_cleanup(
        _build_catalog(materialize_and_cleanup(records)), f"{folder}/catalog"
    )
    tokenizer.unpersist()

    store = replace(
        store, index_parts=max(math.ceil(catalog.count() / keys_per_part), 1)
    )
    all_partitions = docs.sparkSession.range(store.index_parts).toDF("group")
    locations = store._hashed(catalog).unionByName(
        all_partitions, allowMissingColumns=True
    )
    map_groups(locations, store._write_index_part, "keys bigint").write.format(
        "noop"
    ).mode("append").save()
    with create_file(f"{folder}/manifest.json") as file:
        file.write(
            json.dumps(
                {
                    name: value
                    for name, value in asdict(store).items()
                    if name != "folder"
                }
            ).encode()
        )
    return store


def _build_catalog(records: DataFrame) -> DataFrame:
    """Convert shard-local offsets to global offsets and assign a ``copy`` number within each ``doc_id``."""

    def exclusive_cumsum(column: Column) -> Column:
        return F.sum(column).over(Window.orderBy("shard")) - column

    # One row per output partition.
    shards = records.groupBy("shard").agg(
        F.count("*").alias("records"), F.sum("n_tokens").alias("tokens")
    )
    shards = shards.select(
        "shard",
        *(exclusive_cumsum(col(name)).alias(name) for name in ("records", "tokens")),
    )
    locations = records.join(
        broadcast(materialize_and_cleanup(shards)), "shard"
    ).selectExpr(
        "*",
        "struct(doc_id) AS id",
        "records + record AS number",
        "tokens + offset AS start",
    )
    first_row_numbers = locations.groupBy("id").agg(F.min("number").alias("first"))
    return skew_join(locations, first_row_numbers, "id").selectExpr(
        "doc_id", "number - first AS copy", *_LOCATION_FIELDS
    )


def _lookup_fingerprints(
    fetch: Callable[[int, np.dtype, np.ndarray], np.ndarray], fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the fingerprints found in an index partition, and their entries.

    ``fetch(offset, dtype, indices)`` reads the given elements of the array starting at byte ``offset`` of the partition.
    """
    num_keys = int(fetch(0, _COUNT, np.zeros(1, np.int64))[0])
    if not num_keys:
        return np.zeros(0, np.int64), np.zeros(0, _INDEX_ENTRY_DTYPE)
    pilots = fetch(
        _COUNT.itemsize, _PILOT, perfect_hash.bucket_indices(fingerprints, num_keys)
    )
    entries_offset = _COUNT.itemsize + _PILOT.itemsize * perfect_hash.bucket_count(
        num_keys
    )
    entries = fetch(
        entries_offset,
        _INDEX_ENTRY_DTYPE,
        perfect_hash.slot_indices(fingerprints, pilots, num_keys),
    )
    matched_indices = np.flatnonzero(entries["fingerprint"] == fingerprints)
    return matched_indices, entries[matched_indices]

"""Cluster near-duplicate documents using MinHash with LSH banding (Broder 1997).

Documents that share a bucket are candidates. They are compared by signature and then by full shingle set, and the
verified edges are merged into connected components by alternating large-star and small-star steps. A bucket can hold
a large fraction of the corpus, so its pairs are never materialized:

1. Documents with identical shingle sets are linked immediately, and only the first moves on to the next step.
2. Each document is compared with its *leader*, the lowest ID that is the minimum of several of its buckets, and with
   some of that leader's other followers. This connects most clusters at the cost of shuffling each text once.
3. Only buckets that still span multiple components can contain a missed edge. A document is pruned if too few of its
   shingles occur outside its component to reach the threshold, which eliminates buckets caused only by boilerplate.
4. The remaining documents are compared exhaustively in tiles, using bitmaps of a few bits per shingle that give an
   exact bound on similarity (Sandes, Teodoro and Melo 2020). Documents that the bound cannot rule out form
   *verification groups*. Texts are fetched once per group, however many buckets produce it, and only edges that merge
   components are returned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pricegap.llm.arrays import (
    TextBuffer,
    to_text_buffer,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    run_starts,
    shingle_hashes,
    split_words,
    segment_sums,
)
from pricegap.llm.components import connected_components
from pricegap.llm.frames import (
    Columns,
    document_key,
    map_blocks,
    map_groups,
    measure_texts,
    deduplicate_by_key,
    temp_column_name,
    repeat_rows,
    row_digest,
    materialize_and_cleanup,
    text_bytes,
    expand_struct,
)
from pricegap.operators.skew import first_per_key, skew_join

# A band is four MinHash values truncated to 16 bits each, so it packs into one 64-bit element of the signature.
_ROWS_PER_BAND = 4
# Added to each document's shingle count when sizing tiles, so that tiles of tiny documents are also bounded.
_DOCUMENT_OVERHEAD = 100
_FOLLOWER_TILES_PER_TILE = 16
# A leader must be the minimum ID in this many of a follower's buckets. A shared passage rarely collides that often.
_LEADER_BUCKETS = 3
_BUNDLE_BYTES = 1 << 19
_WORD_BATCH_SIZE = 1 << 16
_PAIRWISE_CANDIDATE_LIMIT = 8


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair exactly at the threshold shares no bucket with probability ``(1 - (percent / 100) ** 4) ** bands``, or one
    in four million with the defaults. This false negative rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    seed: int = 0

    @property
    def least_agreement(self) -> int:
        """Minimum matching MinHash values for a candidate pair: six standard deviations below the mean at the threshold."""
        n_hashes = self.bands * _ROWS_PER_BAND
        threshold = self.percent / 100
        return math.floor(
            n_hashes * threshold - 6 * math.sqrt(n_hashes * threshold * (1 - threshold))
        )

    def shingle_sets(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, along with the per-text offsets."""
        shingles, bounds = shingle_hashes(
            split_words(TextBuffer(texts.data.lower(), texts.bounds)),
            self.shingle_words,
        )
        for start, stop in pairwise(bounds.tolist()):
            shingles[start:stop].sort()
        distinct = run_start_mask(shingles)
        distinct[bounds[bounds < len(shingles)]] = True
        return shingles[distinct], lengths_to_offsets(distinct)[bounds]

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute one MinHash signature per set using universal multiply-add-shift hashing (Dietzfelbinger 1996)."""
        hash_params = np.random.default_rng(self.seed).integers(
            0, 1 << 64, (self.bands * _ROWS_PER_BAND, 2), np.uint64
        )
        non_empty = np.flatnonzero(np.diff(bounds))
        keys = shingles >> np.uint64(32)
        hashed = np.empty_like(shingles)
        minima = np.zeros((len(bounds) - 1, len(hash_params)), np.uint64)
        for column, (factor, addend) in enumerate(hash_params):
            np.multiply(keys, factor, out=hashed)
            hashed += addend
            minima[non_empty, column] = np.minimum.reduceat(hashed, bounds[non_empty])
        return (minima >> np.uint64(32)).astype(np.uint16)


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    tile_shingles: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row. Other columns are ignored.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Each document is represented by its set of
    distinct shingles; a text shorter than one shingle counts as a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``minhash.percent``. ``component_id`` is the lowest ID in the connected component, and
    that document is ``kept``. ``tile_shingles`` limits the size of a comparison task and does not affect the result.

    Texts are never truncated, and a task holds arrays up to 20 times the size of the longest text it compares. A null
    or wordless text has an empty set and no edges. Rows with the same ID are treated as one document that has the edges
    of all their texts. A row with a null ID has no edges or component and is always kept.
    """
    return _assign_components(docs, minhash, tile_shingles).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    tile_shingles: int = 1 << 19,
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, unchanged and deduplicated by ID and text."""
    key_col = temp_column_name()
    dropped_keys = (
        _assign_components(docs, minhash, tile_shingles)
        .filter("NOT kept")
        .select(col("key").alias(key_col))
    )
    return (
        deduplicate_by_key(
            docs.withColumn(key_col, document_key()), key_col, row_digest(docs)
        )
        .join(dropped_keys, key_col, "anti")
        .drop(key_col)
    )


def _assign_components(
    docs: DataFrame, minhash: MinHashConfig, tile_shingles: int
) -> DataFrame:
    docs = docs.select(
        col("doc_id").cast("bigint"),
        document_key().alias("key"),
        text_bytes().alias("data"),
    )
    schema = "n_shingles bigint, digest binary, signature array<bigint>"
    sketch = measure_texts(
        col("data"), partial(_compute_signatures, minhash=minhash), schema
    )
    sketches = materialize_and_cleanup(expand_struct(docs, sketch).drop("data"))
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = materialize_and_cleanup(first_per_key(eligible, "digest", "key"))
    exact_matches = skew_join(
        eligible,
        representatives.select("digest", col("doc_id").alias("original")),
        "digest",
    )

    candidates = materialize_and_cleanup(
        deduplicate_by_key(docs, "key", "doc_id").join(
            materialize_and_cleanup(_find_shared_buckets(representatives)), "key"
        )
    )
    edges = materialize_and_cleanup(
        _confirmed_links(_build_follower_tiles(candidates, tile_shingles), minhash)
    )
    parents = connected_components(
        edges.union(exact_matches.select("doc_id", "original"))
    )

    unresolved = _find_unresolved_candidates(
        materialize_and_cleanup(
            _filter_cross_component_candidates(candidates, parents)
        ),
        minhash,
    )
    merged = connected_components(
        _confirmed_links(
            _build_verification_groups(unresolved, minhash, tile_shingles), minhash
        )
    )

    return _relabel(
        _relabel(sketches, "doc_id", parents), "component", merged
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "component <=> doc_id AS kept",
        "key",
    )


def _relabel(rows: DataFrame, node: str, parents: DataFrame) -> DataFrame:
    """Set ``component`` to the parent of each row's ``node``, falling back to the node itself."""
    joined = skew_join(rows, parents.withColumnRenamed("node", node), node, "left")
    return joined.withColumn("component", coalesce("parent", node)).drop("parent")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the shared ``buckets`` and the ``leader``, if any, of each document that shares at least one bucket."""
    bucket_keys = transform("signature", lambda band, index: xxhash64(index, band))
    members = sketches.select("key", "n_shingles", explode(bucket_keys).alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("key.doc").alias("head"), count("*").alias("count")
    )
    shared = skew_join(
        members, bucket_stats.filter("count > 1").drop("count").hint("merge"), "bucket"
    )
    doc_buckets = shared.groupBy("key").agg(
        F.min("n_shingles").alias("n_shingles"),
        collect_list("bucket").alias("buckets"),
        sort_array(collect_list("head")).alias("heads"),
    )
    leader_candidates = F.filter(
        "heads", lambda head, index: head == get("heads", index + _LEADER_BUCKETS - 1)
    )
    return doc_buckets.withColumn(
        "leader", nullif(array_min(leader_candidates), col("key.doc"))
    ).drop("heads")


def _total_weight() -> Column:
    return F.sum(col("n_shingles") + _DOCUMENT_OVERHEAD)


def _build_follower_tiles(candidates: DataFrame, tile_shingles: int) -> DataFrame:
    """Hash each leader's followers into tiles, no more tiles than followers, and replicate the leader to each tile."""
    n_tiles = least(
        ceil(_total_weight() * _FOLLOWER_TILES_PER_TILE / tile_shingles), count("*")
    ).alias("tiles")
    memberships = candidates.select(
        "doc_id", "data", explode(array("leader", "doc_id")).alias("leader")
    )
    assignments = skew_join(
        memberships, candidates.groupBy("leader").agg(n_tiles), "leader"
    )
    is_leader = col("doc_id") == col("leader")
    assignments = repeat_rows(
        assignments.withColumn("count", when(is_leader, col("tiles")).otherwise(1)),
        "leader",
    )
    tile = when(is_leader, col("copy")).otherwise(pmod(xxhash64("doc_id"), "tiles"))
    return assignments.select(
        xxhash64("leader", tile).alias("group"),
        col("doc_id").alias("component"),
        "data",
    )


def _filter_cross_component_candidates(
    candidates: DataFrame, parents: DataFrame
) -> DataFrame:
    """Return candidates that share ``buckets`` with another ``component``, with each bucket's ``smallest`` set size."""
    members = _relabel(candidates, "doc_id", parents).withColumn(
        "bucket", explode("buckets")
    )
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(_has_multiple_components(), F.min("n_shingles").alias("smallest"))
        .filter("mixed")
    )
    doc_buckets = (
        skew_join(members, mixed_buckets, "bucket")
        .groupBy("doc_id")
        .agg(
            F.min("component").alias("component"),
            collect_set(struct("bucket", "smallest")).alias("buckets"),
        )
    )
    return candidates.select("doc_id", "n_shingles", "data").join(doc_buckets, "doc_id")


def _has_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("mixed")


def _find_unresolved_candidates(
    candidates: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return documents that could still match another component, with the ``buckets`` where a match is possible.

    The intersection of such a pair is at most the number of the document's shingles found in any other component. The
    union is at least the document's set size, and at least the sum of both set sizes minus the intersection.
    """
    schema = "doc_id bigint, component bigint, shingle bigint"
    shingles = map_blocks(
        candidates.drop("buckets"), partial(_explode_shingles, minhash=minhash), schema
    )
    shared_shingles = (
        shingles.groupBy("shingle").agg(_has_multiple_components()).filter("mixed")
    )
    counts = (
        skew_join(shingles, shared_shingles.hint("merge"), "shingle", "semi")
        .groupBy("doc_id")
        .count()
    )
    max_overlap = col("count")
    size = col("n_shingles")
    percent = minhash.percent
    feasible_buckets = F.filter(
        "buckets",
        lambda bucket: 100 * max_overlap
        >= percent * (size + bucket["smallest"] - max_overlap),
    )
    feasible_docs = candidates.join(counts, "doc_id").filter(
        100 * max_overlap >= percent * size
    )
    return feasible_docs.withColumn("buckets", feasible_buckets["bucket"]).filter(
        F.size("buckets") > 0
    )


def _build_verification_groups(
    unresolved: DataFrame, minhash: MinHashConfig, tile_shingles: int
) -> DataFrame:
    """Return the texts in each verification ``group``. A group spans at most two tiles, which bounds its size."""
    bitmap = measure_texts(
        col("data"), partial(_compute_bitmaps, minhash=minhash), "bitmap binary"
    )
    unresolved = materialize_and_cleanup(expand_struct(unresolved, bitmap))
    prefilter = partial(_prefilter_candidates, percent=minhash.percent)
    assignments = map_groups(
        _build_bucket_tiles(unresolved, tile_shingles),
        prefilter,
        "group bigint, doc_id bigint",
        _BUNDLE_BYTES,
    )
    return skew_join(assignments.distinct(), unresolved, "doc_id").select(
        "group", "component", "data"
    )


def _build_bucket_tiles(unresolved: DataFrame, tile_shingles: int) -> DataFrame:
    """Build comparison groups that cover every pair in a bucket, except pairs within its largest component.

    The largest component and the remaining documents are tiled separately, and each tile of the latter is paired with
    every other tile. A few near misses in the bucket of a huge component therefore cost only one pass over it.
    """
    members = unresolved.select(
        "doc_id",
        "component",
        "n_shingles",
        "bitmap",
        explode("buckets").alias("bucket"),
    )
    layouts = (
        members.groupBy("bucket", "component")
        .agg(
            F.sum(
                least(col("n_shingles") + _DOCUMENT_OVERHEAD, lit(tile_shingles))
            ).alias("weight")
        )
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "component"))["component"].alias("largest"),
            ceil(F.max("weight") / tile_shingles).alias("largest_tiles"),
            ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias(
                "rest_tiles"
            ),
        )
    )
    rest_tiles = col("rest_tiles")
    largest_tiles = col("largest_tiles")
    doc_hash = xxhash64("doc_id")
    in_largest = col("component") == col("largest")
    other_tile = col("other")
    tile = when(in_largest, rest_tiles + pmod(doc_hash, largest_tiles)).otherwise(
        pmod(doc_hash, rest_tiles)
    )
    other_tiles = sequence(
        lit(0), when(in_largest, rest_tiles).otherwise(rest_tiles + largest_tiles) - 1
    )
    replicated = skew_join(
        members, layouts.filter(rest_tiles > 0), "bucket"
    ).withColumn("other", explode(other_tiles))
    group = xxhash64(
        "bucket", least(tile, other_tile), greatest(tile, other_tile)
    ).alias("group")
    return replicated.filter(tile != other_tile).select(
        group, "doc_id", "component", "n_shingles", "bitmap"
    )


def _confirmed_links(seats: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return enough verified edges to connect all matching components within each ``group`` of documents."""
    return map_groups(
        seats,
        partial(_find_spanning_edges, minhash=minhash),
        "node bigint, parent bigint",
        _BUNDLE_BYTES,
    )


def _compute_signatures(texts: TextBuffer, minhash: MinHashConfig) -> Columns:
    shingles, bounds = minhash.shingle_sets(texts)
    bands = minhash.signatures(shingles, bounds).view(np.int64)
    return {
        "n_shingles": np.diff(bounds),
        "digest": [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(bounds.tolist())
        ],
        "signature": list(bands),
    }


def _explode_shingles(docs: pa.RecordBatch, minhash: MinHashConfig) -> Columns:
    shingles, bounds = minhash.shingle_sets(to_text_buffer(docs["data"]))
    labels = {
        name: np.repeat(docs[name].to_numpy(), np.diff(bounds))
        for name in ("doc_id", "component")
    }
    return {**labels, "shingle": shingles.view(np.int64)}


def _compute_bitmaps(texts: TextBuffer, minhash: MinHashConfig) -> Columns:
    """Compute an XOR bitmap for each text. Its length is a power of two, and each shingle flips one bit."""
    shingles, bounds = minhash.shingle_sets(texts)

    def build_bitmap(start: int, stop: int) -> bytes:
        n_bits = max(2 << (stop - start).bit_length(), 64)
        return np.packbits(
            np.bincount(
                shingles[start:stop].view(np.int64) & n_bits - 1, minlength=n_bits
            )
            & 1
        ).tobytes()

    return {"bitmap": [build_bitmap(*span) for span in pairwise(bounds.tolist())]}


def _prefilter_candidates(seated: pa.Table, percent: int) -> Iterator[Columns]:
    """Yield the verification groups within each comparison group, each identified by a hash of its members.

    A document with few candidates forms one pair with each, identical to the pairs other buckets produce. A document
    with many merges them all into one group, so output grows with the number of documents rather than pairs.
    """
    ids, components, sizes = (
        seated[name].to_numpy() for name in ("doc_id", "component", "n_shingles")
    )
    bitmaps = to_text_buffer(seated["bitmap"])
    verification_groups = set()
    words = np.frombuffer(bitmaps.data, np.uint64)
    bounds = bitmaps.bounds // 8
    for start, stop in pairwise([*run_starts(seated["group"].to_numpy()), len(ids)]):
        # XOR-folding a bitmap gives the equivalent half-length bitmap, so fold them all to the shortest length.
        min_length = np.diff(bounds[start : stop + 1]).min()
        chunks = words[bounds[start] : bounds[stop]].reshape(-1, min_length)
        folded = np.bitwise_xor.reduceat(
            chunks, (bounds[start:stop] - bounds[start]) // min_length
        ).T.copy()
        labels, members = np.arange(stop - start), ids[start:stop]
        for row, candidates in _find_candidate_pairs(
            folded, sizes[start:stop], components[start:stop], percent
        ):
            if len(candidates) <= _PAIRWISE_CANDIDATE_LIMIT:
                verification_groups.update(
                    np.sort(members[[row, candidate]]).tobytes()
                    for candidate in candidates
                )
            else:
                labels[np.isin(labels, labels[candidates])] = labels[row]
        merged_labels = np.flatnonzero(np.bincount(labels) > 1)
        verification_groups.update(
            np.unique(members[labels == label]).tobytes() for label in merged_labels
        )
    group_ids = np.array(
        [xxhash.xxh3_64_intdigest(group) for group in verification_groups], np.uint64
    ).view(np.int64)
    group_sizes = [len(group) // 8 for group in verification_groups]
    yield {
        "group": np.repeat(group_ids, group_sizes),
        "doc_id": np.frombuffer(b"".join(verification_groups), np.int64),
    }


def _find_candidate_pairs(
    bitmaps: np.ndarray, sizes: np.ndarray, components: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each document's index with the indices of later documents in other components that could match it.

    ``bitmaps`` has one column per document. The Hamming distance between two bitmaps is at most the size of their sets'
    symmetric difference, which the similarity threshold bounds for any matching pair.
    """
    tolerance = (sizes * (100 - percent) // (100 + percent)).astype(np.int32)
    batch_size = max(_WORD_BATCH_SIZE // bitmaps.size, 1)
    for start in range(0, len(sizes), batch_size):
        rows = slice(start, start + batch_size)
        distances = np.bitwise_count(
            bitmaps[:, rows, None] ^ bitmaps[:, None, start:]
        ).sum(0, np.int32)
        # Add 1 to compensate for rounding both tolerances down.
        is_candidate = distances - tolerance[start:] <= tolerance[rows, None] + 1
        is_candidate &= components[rows, None] != components[start:]
        for row in np.flatnonzero(is_candidate.any(1)):
            yield start + row, start + row + np.flatnonzero(is_candidate[row, row:])


def _find_spanning_edges(seated: pa.Table, minhash: MinHashConfig) -> Iterator[Columns]:
    """Compare the documents in each group and yield edges that merge components, skipping already connected pairs."""
    shingles, bounds = minhash.shingle_sets(to_text_buffer(seated["data"]))
    signatures = minhash.signatures(shingles, bounds)
    sizes = np.diff(bounds)
    shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
    last_seen_row = np.full(len(shingle_ids), -1)

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = candidates[
            np.count_nonzero(signatures[candidates] == signatures[row], axis=1)
            >= minhash.least_agreement
        ]
        last_seen_row[shingle_ids[bounds[row] : bounds[row + 1]]] = row
        overlap = segment_sums(
            last_seen_row[
                shingle_ids[concat_ranges(bounds[candidates], sizes[candidates])]
            ]
            == row,
            lengths_to_offsets(sizes[candidates]),
        )
        return candidates[
            100 * overlap
            >= minhash.percent * (sizes[row] + sizes[candidates] - overlap)
        ]

    components = seated["component"].to_numpy()
    labels = components.copy()
    for start, stop in pairwise([*run_starts(seated["group"].to_numpy()), len(labels)]):
        group_labels = labels[start:stop]
        values, counts = np.unique(group_labels, return_counts=True)
        unvisited = np.ones(len(group_labels), bool)
        for row in np.flatnonzero(group_labels != values[counts.argmax()]):
            unvisited[row] = False
            candidates = start + np.flatnonzero(
                unvisited & (group_labels != group_labels[row])
            )
            matched_labels = np.append(
                labels[find_matches(start + row, candidates)], group_labels[row]
            )
            group_labels[np.isin(group_labels, matched_labels)] = matched_labels.min()
    changed = labels != components
    yield {"node": components[changed], "parent": labels[changed]}

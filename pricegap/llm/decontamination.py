"""Detect benchmark items in training documents to prevent evaluation data leakage.

For each item length, a sliding window of that length is fingerprinted with SimHash. A multi-index over the item
fingerprints returns all candidates within a Hamming radius. Each candidate is then verified by exact weighted
containment: the weighted fraction of the item's shingles that occur in the window.

The benchmark is split into blocks of bounded size, and most benchmarks fit in one. The first block is sent to every
task, so the corpus is scanned without a shuffle. For all remaining blocks, one join on the items' most selective
shingles finds the few candidate texts, and only those are shuffled to their blocks.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftright,
    sort_array,
    struct,
    upper,
    when,
    xxhash64,
)

from pricegap.functions.records import make_struct
from pricegap.llm.arrays import (
    TextBuffer,
    to_text_buffer,
    parent_indices,
    shingle_hashes,
)
from pricegap.llm.frames import (
    Columns,
    iter_blocks,
    map_blocks,
    map_groups,
    measure_texts,
    deduplicate_by_key,
    temp_column_name,
    row_digest,
    materialize_and_cleanup,
    expand_struct,
)
from pricegap.llm.item_index import ItemBlock, split_normalized_words
from pricegap.operators.ordering import running_total
from pricegap.operators.skew import skew_join

_LEAKS_SCHEMA = (
    "array<struct<item_id:bigint,first_word:bigint,distance:int,similarity:double>>"
)
_DIGEST_SCHEMA = "digest struct<high:bigint,low:bigint>"
# Approximate per-item memory overhead of the Hamming index, measured in shingles.
_ITEM_SIZE = 100
# Weight of a shingle that is unique to one item.
_FULL_WEIGHT = 1 << 24
# Each block's candidate texts are hashed into buckets (lanes) of about this many bytes.
_LANE_BYTES = 1 << 25
# Maximum size, in 64-bit words, of the Bloom filter that drops most corpus shingles before the join.
_BLOOM_FILTER_WORDS = 1 << 22


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    radius: int = 17,
    block_shingles: int = 2_000_000,
) -> DataFrame:
    """Add ``leaks``: the best-matching window for each ``benchmark`` item (``item_id``, ``text``) found in a text.

    Words are case-folded runs of letters, marks and digits, so matching ignores case, punctuation and whitespace. Items
    shorter than a shingle must match in full. A shingle's weight is divided by the number of items containing it, so a
    prompt shared by many items has negligible weight. Each leak has the ``item_id``, the window's zero-based
    ``first_word``, the Hamming ``distance`` between fingerprints and a ``similarity`` of at least ``threshold``. Leaks
    are sorted by descending similarity, and ties between windows resolve to the earliest.

    Exact matches have distance 0 and are always found. The default ``radius`` gives about 98% recall for windows
    exactly at the default threshold. A block holds ``block_shingles`` shingles plus at most one item.

    Rows are evaluated independently, so IDs may be null or duplicated. A task loads each text whole, with arrays of up
    to 20 times its size. Null or empty texts and items with no words never match. Duplicate items count once.
    """
    items = materialize_and_cleanup(
        _build_weighted_items(benchmark, shingle_words, block_shingles)
    )
    build_index = partial(ItemBlock, threshold=threshold, radius=radius)
    leaks = measure_texts(
        _normalize_text(),
        build_index(items.filter("block = 0").toArrow()).leaks,
        f"leaks {_LEAKS_SCHEMA}",
    )["leaks"]
    join_key = temp_column_name()
    extra_leaks_col = temp_column_name()
    remaining_items = items.filter("block > 0")
    if not remaining_items.isEmpty():
        digest = row_digest(docs.select("text"))
        texts = docs.select(
            digest.alias("digest"), _normalize_text().cast("binary").alias("data")
        )
        matches = _search_candidate_blocks(
            texts,
            materialize_and_cleanup(
                _find_candidate_blocks(texts, remaining_items, threshold)
            ),
            remaining_items,
            build_index,
        )
        docs = skew_join(
            docs.withColumn(join_key, digest),
            materialize_and_cleanup(matches).toDF(join_key, extra_leaks_col),
            join_key,
            "left",
        )
        leaks = concat(leaks, coalesce(extra_leaks_col, array()))
    return expand_struct(
        docs, make_struct(leaks=array_sort(leaks, _compare_similarity_desc))
    ).drop(join_key, extra_leaks_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows in which :func:`find_leaks` finds no leaks, without adding columns."""
    with_leaks = find_leaks(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    return with_leaks.filter(F.size("leaks") == 0).select("row.*")


def _compare_similarity_desc(left: Column, right: Column) -> Column:
    left_key, right_key = (
        make_struct(rank=-leak["similarity"], leak=leak) for leak in (left, right)
    )
    return when(left_key < right_key, -1).when(left_key > right_key, 1).otherwise(0)


def _normalize_text() -> Column:
    """Replace non-ASCII word separators with spaces and uppercase the text, so the German sharp s matches SS."""
    return regexp_replace(upper("text"), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")


def _build_weighted_items(
    benchmark: DataFrame, shingle_words: int, block_shingles: int
) -> DataFrame:
    """Return one row per ``item`` with its ``block`` and the weighted shingles that :class:`ItemBlock` needs."""

    def compute_shingles(texts: TextBuffer) -> Columns:
        words = split_normalized_words(texts)
        widths = np.minimum(np.diff(words.bounds), shingle_words)
        shingle_lists = [None] * texts.rows
        for width in np.unique(widths[widths > 0]):
            shingles, offsets = shingle_hashes(words, width)
            for row in np.flatnonzero(widths == width):
                shingle_lists[row] = shingles[offsets[row] : offsets[row + 1]].view(
                    np.int64
                )
        return {"width": widths, "shingles": shingle_lists}

    shingled = measure_texts(
        _normalize_text(), compute_shingles, "width bigint, shingles array<bigint>"
    )
    items = expand_struct(
        benchmark.select(col("item_id").cast("bigint"), "text"), shingled
    )
    items = materialize_and_cleanup(items.filter("width > 0").drop("text").distinct())
    size = F.size("shingles") + _ITEM_SIZE
    with_offsets = running_total(items, ["item_id", "shingles"], size).withColumn(
        "item", col("running_total") - size
    )
    exploded = with_offsets.select(
        "item", "item_id", "width", posexplode("shingles").alias("position", "shingles")
    )
    item_counts = (
        items.select(explode(array_distinct("shingles")).alias("shingles"))
        .groupBy("shingles")
        .count()
    )
    weights = item_counts.select(
        "shingles", ceil(_FULL_WEIGHT / col("count")).cast("int").alias("weights")
    )
    return (
        skew_join(exploded, weights, "shingles")
        .groupBy(
            floor(col("item") / block_shingles).alias("block"),
            "item",
            "item_id",
            "width",
        )
        .agg(
            sort_array(collect_list(struct("position", "shingles", "weights"))).alias(
                "listed"
            )
        )
        .select(
            "block", "item", "item_id", "width", "listed.shingles", "listed.weights"
        )
    )


def _find_candidate_blocks(
    texts: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Return the (``digest``, ``block``) pairs for which an item in the block could match the text.

    Uses prefix filtering: an item's prefix is its highest-weighted shingles, up to twice the weight that a match may be
    missing. A text missing more than the allowed weight within the prefix alone cannot reach the threshold.
    """
    by_weight_desc = Window.partitionBy("item").orderBy(desc("weights"), "shingles")
    max_missing_weight = F.sum("weights").over(Window.partitionBy("item")) * (
        1 - threshold
    )
    weight = col("weights")
    prefixes = materialize_and_cleanup(
        items.select(
            "block",
            "item",
            "width",
            inline(array_distinct(arrays_zip("shingles", "weights"))),
        )
        .withColumns(
            {
                "spare": ceil(max_missing_weight),
                "before": F.sum(weight).over(by_weight_desc) - weight,
            }
        )
        .filter("before <= 2 * spare")
        .withColumn(
            "needed", F.sum(weight).over(Window.partitionBy("item")) - col("spare")
        )
    )
    shingle_count, widths = prefixes.agg(count("*"), collect_set("width")).first()
    bloom_filter = np.zeros(min(shingle_count, _BLOOM_FILTER_WORDS), np.int64)
    word_index = pmod(shiftright("shingles", 6), lit(len(bloom_filter)))
    indices, bits = (
        prefixes.groupBy(word_index)
        .agg(expr("bit_or(shiftleft(1L, shingles & 63))"))
        .toArrow()
        .columns
    )
    bloom_filter[indices.to_numpy()] = bits.to_numpy()

    hits = map_blocks(
        texts,
        partial(_prefilter_shingles, sieve=bloom_filter, widths=widths),
        f"{_DIGEST_SCHEMA}, shingles bigint",
    )
    matches = skew_join(hits, prefixes, "shingles").groupBy(
        "digest", "block", "item", "needed"
    )
    return (
        matches.agg(F.sum(weight).alias("held"))
        .filter("held >= needed")
        .select("digest", "block")
        .distinct()
    )


def _prefilter_shingles(
    texts: pa.RecordBatch, sieve: np.ndarray, widths: list[int]
) -> Columns:
    """Return the shingles that pass the Bloom filter ``sieve``, each with its text's digest."""
    words = split_normalized_words(to_text_buffer(texts["data"]))
    hashes_by_width = [shingle_hashes(words, width) for width in widths]
    shingles = np.concatenate([shingles for shingles, _ in hashes_by_width]).view(
        np.int64
    )
    hits = np.flatnonzero(sieve[(shingles >> 6) % len(sieve)] >> (shingles & 63) & 1)
    row_indices = np.concatenate(
        [parent_indices(offsets) for _, offsets in hashes_by_width]
    )[hits]
    return {"digest": texts["digest"].take(row_indices), "shingles": shingles[hits]}


def _search_candidate_blocks(
    texts: DataFrame,
    candidates: DataFrame,
    items: DataFrame,
    build_index: Callable[[pa.Table], ItemBlock],
) -> DataFrame:
    """Search each distinct text against its candidate blocks and aggregate the ``leaks`` by ``digest``."""
    candidate_texts = deduplicate_by_key(
        skew_join(texts, candidates.select("digest").distinct(), "digest", "semi"),
        "digest",
        lit(0),
    )
    block_texts = materialize_and_cleanup(
        skew_join(candidate_texts, candidates, "digest")
    )
    bucket_counts = block_texts.groupBy("block").agg(
        ceil(F.sum(length("data")) / _LANE_BYTES).alias("lanes")
    )
    bucketed_texts = skew_join(block_texts, bucket_counts, "block").withColumn(
        "lane", pmod("digest.low", "lanes")
    )
    replicated_items = skew_join(items, bucket_counts, "block").withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    combined = bucketed_texts.unionByName(
        replicated_items, allowMissingColumns=True
    ).withColumn("group", xxhash64("block", "lane"))

    def search_bucket(bucket: pa.Table) -> Iterator[Columns]:
        is_item = pc.field("data").is_null()
        index = build_index(bucket.filter(is_item))
        for batch in iter_blocks(bucket.filter(~is_item).to_batches()):
            yield {
                "digest": batch["digest"],
                **index.leaks(to_text_buffer(batch["data"])),
            }

    matches = map_groups(
        combined, search_bucket, f"{_DIGEST_SCHEMA}, leaks {_LEAKS_SCHEMA}"
    ).filter(F.size("leaks") > 0)
    return matches.groupBy("digest").agg(flatten(collect_list("leaks")).alias("leaks"))

"""Remove exact duplicate passages, using a count-min sketch as a prefilter.

Most word windows in a corpus are unique, and grouping them all would shuffle many times the corpus size. Instead,
texts are hashed into partitions of bounded size and processed in two passes:

1. Each partition builds a sketch of its windows, and the sketches are merged. This shuffles four bytes per window.
2. Only *candidates*, the windows that the merged sketch estimates as repeated, are grouped by content. The first
   occurrence in each group is kept and the rest are removed. A false positive ends up alone in its group.
"""

import math
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    arrow_udf,
    coalesce,
    collect_list,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricegap.functions.binding import let
from pricegap.functions.records import make_struct
from pricegap.llm.arrays import (
    WHITESPACE,
    EncodedWords,
    to_text_buffer,
    byte_isin,
    concat_ranges,
    run_starts,
    shingle_hashes,
    split_words,
)
from pricegap.llm.count_min import SPARSE_SKETCH_SCHEMA, CountMinSketch
from pricegap.llm.frames import (
    document_key,
    deduplicate_by_key,
    temp_column_name,
    materialize_and_cleanup,
    text_bytes,
    expand_struct,
)
from pricegap.operators.skew import skew_join

# One row per document: the start offsets of its candidate windows and the high and low halves of their digests.
_CANDIDATES_SCHEMA = "doc bigint, version bigint, start array<int>, high array<bigint>, low array<bigint>"

# Sketch sizing parameters, which never affect results. They give a false positive rate of about 1% on unique windows.
_BYTES_PER_WORD = 6
_DEPTH = 3
_COUNTERS_PER_WINDOW = 4


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    partition_bytes: int = 1 << 21,
    strip_windows: int = 1 << 21,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` consecutive words that also occurs earlier.

    Text is split into words on ASCII whitespace, and words must match exactly. Occurrences are ordered by ``doc_id``,
    then by start offset within the document. Windows may overlap, never span documents, and are all evaluated against
    the original input. Candidates are grouped by the 128-bit BLAKE2 digest of their words. Added columns:

    - ``n_words``: the word count of the input text.
    - ``removed_spans``: the maximal removed spans in order, as ``start`` and ``stop`` word offsets.
    - ``kept_text``: the text without those words and their trailing whitespace, otherwise unchanged.

    ``partition_bytes`` and ``strip_windows`` control task size and do not affect the result. A very long text is held
    entirely by one task, with arrays up to 40 times its size. A null text has no words and stays null, and null IDs
    sort last. Different texts with the same ID are ordered by hash. Rows with the same ID and text are treated as one
    document and all get the same result.
    """
    texts = docs.select(document_key().alias("key"), text_bytes().alias("data"))
    total_bytes = texts.agg(F.sum(length("data"))).first()[0] or 1
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    estimated_windows = total_bytes / _BYTES_PER_WORD
    n_strips = max(math.ceil(estimated_windows / strip_windows), parallelism)
    sketch = CountMinSketch(
        n_strips, _DEPTH, math.ceil(_COUNTERS_PER_WINDOW * estimated_windows / n_strips)
    )
    candidates = find_candidate_windows(
        _deduplicate_texts(texts),
        window,
        sketch,
        max(math.ceil(total_bytes / partition_bytes), parallelism),
    )

    key_col = temp_column_name()
    spans_col = temp_column_name()
    spans = materialize_and_cleanup(
        _find_duplicate_spans(materialize_and_cleanup(candidates), window).toDF(
            key_col, spans_col
        )
    )
    docs_with_spans = skew_join(
        docs.withColumn(key_col, document_key()), spans, key_col, "left"
    )
    removed_spans = coalesce(spans_col, array())
    cleaned = arrow_udf(_remove_spans, "n_words bigint, kept binary")(
        text_bytes(), removed_spans
    )
    kept_text = when(isnotnull("text"), cleaned["kept"].cast("string"))
    result = make_struct(
        n_words=cleaned["n_words"], removed_spans=removed_spans, kept_text=kept_text
    )
    return expand_struct(docs_with_spans, result).drop(key_col, spans_col)


def find_candidate_windows(
    texts: DataFrame, window: int, sketch: CountMinSketch, partitions: int
) -> DataFrame:
    """Run both passes and return each document's repeated windows, plus a few false positives.

    ``texts`` must have ``key`` and ``data`` columns. Partitioning is deterministic by key, so a retried task sketches
    the same windows. Both passes share one shuffle.
    """
    partition = pmod(xxhash64("key"), lit(partitions)).alias("partition")
    partitioned = texts.select(partition, "key.*", "data").groupBy("partition")
    sketch_schema, candidate_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (SPARSE_SKETCH_SCHEMA, _CANDIDATES_SCHEMA)
    )

    def build_sketch(rows: pa.Table) -> pa.Table:
        _, hashes = _hash_windows(split_words(to_text_buffer(rows["data"])), window)
        return pa.table(
            sketch.sketch(rows["partition"][0].as_py(), hashes), schema=sketch_schema
        )

    def select_candidates(rows: pa.Table, merged_sketch: pa.Table) -> pa.Table:
        words = split_words(to_text_buffer(rows["data"]))
        starts, hashes = _hash_windows(words, window)
        starts = starts[sketch.is_repeated(hashes, merged_sketch)]
        doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
        list_offsets = run_starts(doc_indices)
        group_by_doc = partial(
            pa.ListArray.from_arrays, np.append(list_offsets, len(starts))
        )
        list_columns = map(
            group_by_doc,
            [
                (starts - words.bounds[doc_indices]).astype(np.int32),
                *_compute_window_digests(words, starts, window),
            ],
        )
        return pa.table(
            [
                *rows.select(["doc", "version"])
                .take(doc_indices[list_offsets])
                .columns,
                *list_columns,
            ],
            schema=candidate_schema,
        )

    merged_sketch = sketch.merge(
        partitioned.applyInArrow(build_sketch, SPARSE_SKETCH_SCHEMA)
    )
    return partitioned.cogroup(merged_sketch.groupBy("partition")).applyInArrow(
        select_candidates, _CANDIDATES_SCHEMA
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Return one row per key, shuffling only the texts that have duplicate keys."""
    duplicate_keys = materialize_and_cleanup(
        texts.groupBy("key").count().where("count > 1").select("key")
    )
    unique_rows, duplicate_rows = (
        skew_join(texts, duplicate_keys, "key", how) for how in ("anti", "semi")
    )
    return unique_rows.union(deduplicate_by_key(duplicate_rows, "key", lit(0)))


def _hash_windows(words: EncodedWords, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's start offset in the flattened word array and its 64-bit hash."""
    hashes, bounds = shingle_hashes(words, window)
    counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
    return (
        concat_ranges(words.bounds[:-1], counts),
        hashes[concat_ranges(bounds[:-1], counts)],
    )


def _compute_window_digests(
    words: EncodedWords, starts: np.ndarray, window: int
) -> np.ndarray:
    """Hash the windows at ``starts``, with a space after each word, and return the two 64-bit halves of each digest."""
    empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
    data, offsets = to_text_buffer(
        pc.binary_join_element_wise(words.vocabulary, empty, space).take(words.ids)
    )
    digests = bytearray()
    for start, stop in zip(offsets[starts].data, offsets[starts + window].data):
        digests += blake2b(data[start:stop], digest_size=16).digest()
    return np.frombuffer(digests, "<i8").reshape(-1, 2).T


def _find_duplicate_spans(candidates: DataFrame, window: int) -> DataFrame:
    """Return, per document ``key``, the ``spans`` covered by candidate windows that are not first occurrences.

    The minimum is partially aggregated before the shuffle, so even a passage in a third of all texts causes no skew.
    """
    first_occurrences = (
        candidates.select("doc", "version", inline(arrays_zip("start", "high", "low")))
        .groupBy("high", "low")
        .agg(F.min(struct("doc", "version", "start")).alias("first"))
        .groupBy("first.doc", "first.version")
        .agg(collect_list("first.start").alias("firsts"))
    )
    duplicate_starts = array_except("start", coalesce("firsts", array()))
    return (
        candidates.join(first_occurrences, ["doc", "version"], "left")
        .where(isnull("firsts") | (size("firsts") < size("start")))
        .select(
            struct("doc", "version").alias("key"),
            let(duplicate_starts, partial(_merge_windows, window=window)).alias(
                "spans"
            ),
        )
    )


def _merge_windows(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into maximal word spans. ``starts`` must be in ascending order."""

    def find_boundary_starts(direction: int) -> Column:
        return F.filter(
            starts,
            lambda start, index: ~(
                F.abs(get(starts, index + direction) - start) <= window
            ).eqNullSafe(True),
        )

    first_starts = find_boundary_starts(-1)
    last_starts = find_boundary_starts(1)
    return zip_with(
        first_starts,
        last_starts,
        lambda first, last: make_struct(start=first, stop=last + window),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's original word count and the text with the given word spans removed."""
    word_counts, kept_texts = [], []
    for text, removed_spans in zip(texts, spans.to_pylist()):
        text = text.as_py()
        is_space = byte_isin(b" " + text, WHITESPACE)
        offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
        slice_bounds = [
            0,
            *(
                offsets[span[field]]
                for span in removed_spans
                for field in ("start", "stop")
            ),
            len(text),
        ]
        word_counts.append(len(offsets) - 1)
        kept_texts.append(
            b"".join(
                text[start:stop]
                for start, stop in zip(slice_bounds[::2], slice_bounds[1::2])
            )
        )
    return pa.StructArray.from_arrays(
        [pa.array(word_counts, pa.int64()), pa.array(kept_texts, pa.binary())],
        ["n_words", "kept"],
    )

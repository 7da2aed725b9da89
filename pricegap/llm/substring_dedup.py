"""Exact substring deduplication across a corpus using suffix arrays.

A *window* is a substring of the minimum match length. A suffix array of the whole corpus does not fit on one machine,
so identical windows are co-located first:

1. Each window is keyed by its *anchor* (minimizer), its substring with the lowest hash. Identical windows have the
   same anchor, and adjacent windows usually share one, so there are far fewer anchors than bytes.
2. A window with a unique anchor cannot be a duplicate. The rest are routed to the group of the first *segment* (a
   bounded slice of a document) containing their anchor, so a copied passage is shuffled intact to its original's group.
3. A suffix array over each group's chunks identifies the windows that have an earlier occurrence.

A group too large for one task is salted into subgroups, with the first segment's chunks replicated to each. Windows
that a subgroup cannot resolve are retried with the whole window as the anchor. The first segment then contains the
first occurrence itself, which resolves them. Hashes are only used for routing; equality is always checked on bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from pricegap.functions.binding import let
from pricegap.functions.records import make_struct
from pricegap.llm.arrays import (
    to_text_buffer,
    run_start_mask,
    mix64,
    parent_indices,
    run_starts,
)
from pricegap.llm.frames import (
    Columns,
    document_key,
    map_blocks,
    map_groups,
    temp_column_name,
    repeat_rows,
    materialize_and_cleanup,
    text_bytes,
    expand_struct,
)
from pricegap.llm.suffix_arrays import capped_lcp_array, two_stage_sort
from pricegap.operators.skew import skew_join

# A segment is identified by its document id, a hash of the document text, and its offset in that text.
_SEGMENT_KEY = ("doc", "version", "offset")
_ANCHOR_SCHEMA = (
    "anchor bigint, doc bigint, version bigint, offset int, start int, stop int"
)
_MATCH_RESULT_SCHEMA = "doc bigint, version bigint, offset int, stop int, data binary"
_BUNDLE_BYTES = 1 << 17


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    segment_bytes: int = 1 << 16,
    group_bytes: int = 1 << 19,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same document. Occurrences may
    overlap, never cross document boundaries, and are all matched against the original input. Adds two columns:

    - ``removed_spans``: the sorted, merged spans that were removed, as ``start`` and ``stop`` byte offsets.
    - ``kept_bytes``: the remaining text. This is binary because a span boundary can split a multi-byte character.

    ``segment_bytes`` and ``group_bytes`` control the size of each suffix sort and do not affect the result; long texts
    are split into overlapping segments. Null text is treated as empty, and null ids sort last. Different texts with the
    same id are ordered by hash. Rows with the same id and text are treated as one document and get the same result.
    """
    texts = docs.select(document_key().alias("key"), text_bytes().alias("data")).select(
        "key.*", "data"
    )
    repeated_ranges = _find_repeated_ranges(
        _split_into_segments(texts, min_bytes, segment_bytes), min_bytes, group_bytes
    )

    join_key = temp_column_name()
    spans_col = temp_column_name()
    spans = materialize_and_cleanup(
        _merge_spans(repeated_ranges).select(
            struct("doc", "version").alias(join_key), col("spans").alias(spans_col)
        )
    )
    docs_with_spans = skew_join(
        docs.withColumn(join_key, document_key()), spans, join_key, "left"
    )
    removed_spans = coalesce(spans_col, array())
    result = make_struct(
        removed_spans=removed_spans,
        kept_bytes=_remove_spans(text_bytes(), removed_spans),
    )
    return expand_struct(docs_with_spans, result).drop(join_key, spans_col)


def _split_into_segments(texts: DataFrame, width: int, stride: int) -> DataFrame:
    """Split texts into segments of up to ``stride`` windows, overlapping so that each window is in exactly one."""
    offsets = sequence(lit(0), F.length("data") - width, lit(stride))
    exploded = texts.filter(F.length("data") >= width).select(
        "*", explode(offsets).alias("offset")
    )
    return exploded.select(
        *_SEGMENT_KEY,
        substring("data", col("offset") + 1, stride + width - 1).alias("data"),
    )


def _find_repeated_ranges(
    segments: DataFrame, width: int, group_bytes: int
) -> DataFrame:
    """Return byte ranges (``offset`` to ``stop``) that cover all windows with an earlier occurrence."""
    range_dfs = []
    for iteration in count():
        anchor_bytes = width if iteration else max(width * 2 // 5, 1)
        anchors = map_blocks(
            segments,
            partial(
                _compute_anchors, width=width, anchor_bytes=anchor_bytes, seed=iteration
            ),
            _ANCHOR_SCHEMA,
        )
        chunks = _extract_routed_chunks(
            segments,
            materialize_and_cleanup(_build_routes(anchors, width)),
            group_bytes,
        )
        match_results = materialize_and_cleanup(
            map_groups(
                chunks,
                partial(_detect_duplicate_windows, width=width),
                _MATCH_RESULT_SCHEMA,
                _BUNDLE_BYTES,
            )
        )
        range_dfs.append(match_results.filter("data IS NULL").drop("data"))
        segments = match_results.filter("data IS NOT NULL").drop("stop")
        if segments.isEmpty():
            return reduce(DataFrame.union, range_dfs)


def _build_routes(anchors: DataFrame, width: int) -> DataFrame:
    """Return the byte ``ranges`` to route from each segment to the ``first`` segment of each repeated anchor."""
    anchor_stats = anchors.groupBy("anchor").agg(
        F.min(struct(*_SEGMENT_KEY)).alias("first"), F.count("*").alias("count")
    )
    repeated_anchors = skew_join(
        anchors, anchor_stats.filter("count > 1").drop("count").hint("merge"), "anchor"
    )
    # Window ranges are disjoint, so dropping shared endpoints merges adjacent ranges.
    starts = collect_set("start")
    stops = collect_set("stop")
    ranges = zip_with(
        sort_array(array_except(starts, stops)),
        sort_array(array_except(stops, starts)),
        lambda start, stop: make_struct(start=start, length=stop - start + width - 1),
    )
    return repeated_anchors.groupBy(*_SEGMENT_KEY, "first").agg(ranges.alias("ranges"))


def _extract_routed_chunks(
    segments: DataFrame, routes: DataFrame, group_bytes: int
) -> DataFrame:
    """Extract routed chunks by ``group``. A chunk is ``partial`` if its group may be missing an earlier occurrence."""
    route_bytes = aggregate(
        "ranges.length", lit(0).cast("bigint"), lambda total, length: total + length
    )
    oversized_groups = (
        routes.groupBy("first")
        .agg(ceil(F.sum(route_bytes) / group_bytes).alias("parts"))
        .filter("parts > 1")
    )
    routes = skew_join(routes, oversized_groups, "first", "left").fillna({"parts": 1})
    is_first = struct(*_SEGMENT_KEY) == col("first")
    num_parts = col("parts")
    salt = when(is_first, col("copy")).otherwise(
        pmod(xxhash64(*_SEGMENT_KEY), num_parts)
    )
    routes = repeat_rows(
        routes.withColumn("count", when(is_first, num_parts).otherwise(1)), "first"
    ).select(
        *_SEGMENT_KEY,
        "ranges",
        xxhash64("first", salt).alias("group"),
        ((num_parts > 1) & ~is_first).alias("partial"),
    )
    chunks = skew_join(segments, routes.hint("merge"), _SEGMENT_KEY).select(
        "*", inline("ranges")
    )
    slice_exprs = (
        "offset + start AS offset",
        "substring(data, start + 1, length) AS data",
    )
    return (
        chunks.selectExpr("group", "partial", "doc", "version", *slice_exprs)
        .repartition("group")
        .distinct()
    )


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ranges into a sorted array of spans per document."""
    window_spec = Window.partitionBy("doc", "version").orderBy("offset", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        col("offset") > coalesce(prev_max_stop, lit(-1)), col("offset")
    )
    labeled_ranges = ranges.withColumn("opens", new_span_start).withColumn(
        "start", F.max("opens").over(window_spec)
    )
    spans = labeled_ranges.groupBy("doc", "version", "start").agg(
        F.max("stop").alias("stop")
    )
    return spans.groupBy("doc", "version").agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def concat_gaps(text: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], F.length(text))
        # array_join only accepts strings, and casting between binary and string preserves the bytes.
        gaps = zip_with(
            starts,
            stops,
            lambda start, stop: substring(text, start + 1, stop - start).cast("string"),
        )
        return array_join(gaps, "").cast("binary")

    return let(data, concat_gaps)


def _compute_anchors(
    segments: pa.RecordBatch, width: int, anchor_bytes: int, seed: int
) -> Columns:
    """Return runs of windows that share an ``anchor``, as segment-relative ``[start, stop)`` ranges."""
    data, bounds = to_text_buffer(segments["data"])
    hashes = _substring_hashes(data, anchor_bytes, seed)
    position_mask = np.uint64((1 << len(data).bit_length()) - 1)
    packed_hashes = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(packed_hashes, width - anchor_bytes + 1)

    is_run_start = run_start_mask(minimizers)
    is_run_start[bounds[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(bounds, starts, "right") - 1
    limits = bounds[1:] - width + 1
    in_bounds = starts < limits[rows]
    starts, rows = starts[in_bounds], rows[in_bounds]
    anchors = hashes[(minimizers[starts] & position_mask).view(np.int64)]

    # Periodic text produces the same anchor many times in a row. Two rows are enough to mark it as repeated.
    is_new_anchor = run_start_mask(rows, anchors)
    keep_mask = is_new_anchor | np.roll(is_new_anchor, 1)
    starts, rows, anchors = starts[keep_mask], rows[keep_mask], anchors[keep_mask]
    stops = np.minimum(np.append(starts[1:], len(data)), limits[rows])
    return {
        "anchor": anchors.view(np.int64),
        **{name: segments[name].take(rows) for name in _SEGMENT_KEY},
        "start": starts - bounds[rows],
        "stop": stops - bounds[rows],
    }


def _substring_hashes(data: bytes, length: int, seed: int) -> np.ndarray:
    """Hash the ``length``-byte substring at every position by combining pairs of shorter substring hashes."""
    multipliers = iter(
        mix64(np.arange(1, 65, dtype=np.uint64) + np.uint64(64 * seed)) | np.uint64(1)
    )
    current_length = 8 if length >= 8 else 1
    hashes = np.ndarray(
        len(data) - current_length + 1, f"<u{current_length}", data, strides=1
    ).astype(np.uint64)
    hashes *= next(multipliers)
    while current_length < length:
        step = min(current_length, length - current_length)
        left = hashes[:-step]
        hashes = (left ^ (left >> np.uint64(29))) + hashes[step:]
        hashes *= next(multipliers)
        current_length += step
    return hashes


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        values = np.minimum(values[:-step], values[step:])
        current_length = current_length + step
    return values


def _detect_duplicate_windows(pieces: pa.Table, width: int) -> Iterator[Columns]:
    """Yield the ranges of duplicate windows, then the ranges of unresolved windows along with their bytes."""
    data, bounds = to_text_buffer(pieces["data"])
    doc_ids, versions, offsets = (pieces[name].to_numpy() for name in _SEGMENT_KEY)
    chunk_indices = parent_indices(bounds)
    positions = np.arange(len(data))
    is_window = positions + width <= bounds[1:][chunk_indices]
    doc_order = np.lexsort((versions, doc_ids))
    doc_rank = np.empty(len(doc_ids), np.int64)
    doc_rank[doc_order] = np.cumsum(
        run_start_mask(doc_ids[doc_order], versions[doc_order])
    )
    corpus_positions = ((doc_rank << 32) + offsets - bounds[:-1])[
        chunk_indices
    ] + positions

    suffix_array = two_stage_sort(data, width)
    suffix_array = suffix_array[is_window[suffix_array]]
    class_starts = np.flatnonzero(capped_lcp_array(data, suffix_array, width) < width)
    suffix_positions = corpus_positions[suffix_array]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffix_array] = suffix_positions > np.repeat(
        np.minimum.reduceat(suffix_positions, class_starts),
        np.diff(class_starts, append=len(suffix_array)),
    )
    is_unresolved = (
        is_window & ~is_duplicate & pieces["partial"].to_numpy()[chunk_indices]
    )

    for mask in (is_duplicate, is_unresolved):
        run_bounds = np.append(run_starts(mask, chunk_indices), len(data))
        is_selected = mask[run_bounds[:-1]]
        starts, stops = (
            run_bounds[:-1][is_selected],
            run_bounds[1:][is_selected] + width - 1,
        )
        rows = chunk_indices[starts]
        shift = offsets[rows] - bounds[rows]
        yield {
            "doc": doc_ids[rows],
            "version": versions[rows],
            "offset": starts + shift,
            "stop": stops + shift,
            "data": [
                data[start:stop] if mask is is_unresolved else None
                for start, stop in zip(starts, stops)
            ],
        }

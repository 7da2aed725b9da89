"""Mix sources to target weights when a document may belong to several sources.

Token counts are aggregated by *pattern*, the set of sources a document belongs to. A minimum-cost flow over those
totals allocates each pattern's tokens to its sources while minimizing repetition. Each pattern's documents are then
concatenated in a seeded order, repeated once per epoch, and its sources get consecutive ranges of that token sequence.

No per-source or per-pattern data is collected to the driver. Sources that share no documents, even transitively, have
independent flows, so a task holds the totals of only one connected component of sources at a time.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrays_zip,
    arrow_udf,
    asc_nulls_last,
    bround,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from pricegap.functions.records import coalesce_zero
from pricegap.llm.components import connected_components
from pricegap.llm.flow import find_closest_subset_sum, solve_min_cost_flow
from pricegap.llm.frames import (
    Columns,
    map_groups,
    deduplicate_by_key,
    repeat_rows,
    row_digest,
    materialize_and_cleanup,
    word_count,
)
from pricegap.operators.ordering import running_total_by, with_position
from pricegap.operators.skew import skew_join, top_n_per_key

# Each pattern's running total is computed in 2 ** 12 blocks so that no task sorts an entire source.
_BLOCK_BITS = 12
# Maximum number of documents before and after the last epoch's cutoff that may be swapped to match the allocation.
_EXCHANGED_BEFORE, _EXCHANGED_AFTER = 16, 512
_BUNDLE_BYTES = 1 << 18


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    ``sources`` has one row per ``source`` with its ``source_size``, its ``target`` and the tokens ``routed`` to it,
    which fall short only if overlapping sources request more than their documents can supply. ``choices`` has one row
    per input row: ``doc_id``, ``pattern``, ``size``, each copy's source (``taken_for``), and the tokens ``taken``.
    """

    sources: DataFrame
    choices: DataFrame
    _records: DataFrame

    def documents(self) -> DataFrame:
        """Return the input rows unchanged, each repeated as many times as it was sampled."""
        copy_counts = (
            self.choices.groupBy("digest")
            .agg(F.sum(F.size("taken_for")).alias("count"))
            .filter("count > 0")
        )
        distinct = deduplicate_by_key(self._records, "digest", "digest")
        return repeat_rows(
            distinct.join(materialize_and_cleanup(copy_counts), "digest"), "digest"
        ).select("row.*")


def round_robin_weights(*weights: float) -> Column:
    """Return an expression that assigns ``weights`` to sources in round-robin order."""
    return lit(list(weights))[(col("position") - 1) % len(weights)]


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Sample whole documents so that each ``source`` approximates its share of ``budget`` times the corpus size.

    ``source`` is a name or an array of names. ``weights`` maps names to weights, or is an expression over ``source``,
    ``source_size`` and ``position`` (1-based, in code point order, nulls last). Sources without a weight get no tokens.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. No
    document is sampled more than ``max_epochs`` times, and copy counts within a pattern differ by at most one.

    Texts are never truncated, so a very long one could push a source far past its target. To limit this, the last
    epoch uses the subset of documents near its cutoff whose total size best matches the remaining allocation. Within a
    pattern, each copy is assigned to the source whose token range contains its midpoint.

    ``size`` is a row's token count and defaults to its word count. The result depends on the rows and ``seed``, but not
    on partitioning. A null source or an empty array is treated as the null source. A null or empty text has size 0 and
    is never sampled. IDs do not affect sampling, so there are no ties, and duplicate rows count as separate documents.
    """
    digest = row_digest(docs, seed).alias("digest")
    tokens = greatest((word_count() if size is None else size).cast("bigint"), lit(0))
    doc_sizes = docs.select(
        digest, "doc_id", _source_pattern(docs).alias("pattern"), tokens.alias("size")
    )
    doc_counts = materialize_and_cleanup(doc_sizes.groupBy(doc_sizes.columns).count())
    weight = col("size") * col("count")
    patterns = materialize_and_cleanup(
        doc_counts.groupBy("pattern").agg(
            F.sum(weight).alias("length"), F.max("size").alias("longest")
        )
    )
    token_budget = budget * patterns.agg(coalesce_zero(F.sum("length"))).first()[0]
    sources = _with_targets(
        _join_source_weights(patterns, weights), token_budget, max_epochs
    )
    flows = materialize_and_cleanup(_compute_flows(patterns, sources, max_epochs))

    doc_offsets = running_total_by(
        doc_counts,
        "pattern",
        shiftright("digest.high", 64 - _BLOCK_BITS),
        ["digest"],
        weight,
    )
    start = col("running_total") - (col("copy") + 1) * col("size")
    doc_offsets = repeat_rows(materialize_and_cleanup(doc_offsets), "digest").select(
        *doc_sizes.columns, start.alias("start")
    )
    doc_offsets = skew_join(doc_offsets, flows, "pattern")
    assignments = skew_join(
        doc_offsets,
        materialize_and_cleanup(_adjust_boundary_documents(doc_offsets)),
        ["pattern", "start", "size"],
        "left",
    )
    assignments = assignments.withColumn("taken_for", _assign_sources(max_epochs))
    sampled_tokens = (F.size("taken_for") * col("size")).alias("taken")
    choices = assignments.select(
        "doc_id", "pattern", "size", "taken_for", sampled_tokens, "digest"
    )

    allocations = flows.select(inline(arrays_zip("pattern", "gifts")))
    routed = allocations.groupBy(array("pattern").alias("name")).agg(
        F.sum("gifts").alias("routed")
    )
    report = materialize_and_cleanup(
        sources.join(routed, "name").select("source", "source_size", "target", "routed")
    )
    return MixPlan(report, choices, docs.select(digest, struct("*").alias("row")))


def _source_pattern(docs: DataFrame) -> Column:
    if not isinstance(docs.select("source").schema[0].dataType, ArrayType):
        return array(col("source").cast("string"))
    names = array_sort(array_distinct(col("source").cast("array<string>")))
    return when(F.size("source") > 0, names).otherwise(array(lit(None).cast("string")))


def _explode_sources(patterns: DataFrame) -> DataFrame:
    """Return one row per pattern and ``source``. ``name`` wraps the source in an array as a null-safe join key."""
    return patterns.withColumn("source", explode("pattern")).withColumn(
        "name", array("source")
    )


def _join_source_weights(
    patterns: DataFrame, weights: Mapping[str | None, float] | Column
) -> DataFrame:
    sizes = (
        _explode_sources(patterns)
        .groupBy("source", "name")
        .agg(F.sum("length").alias("source_size"))
    )
    sources = with_position(sizes, asc_nulls_last("source"))
    if isinstance(weights, Column):
        return materialize_and_cleanup(
            sources.withColumn("weight", weights.cast("double"))
        )
    weight_lookup = [([name], float(weight)) for name, weight in weights.items()]
    weight_lookup = patterns.sparkSession.createDataFrame(
        weight_lookup, "name array<string>, weight double"
    )
    return materialize_and_cleanup(sources.join(weight_lookup, "name", "left"))


def _with_targets(
    sources: DataFrame, token_budget: float, max_epochs: int
) -> DataFrame:
    """Allocate ``token_budget`` by weight. Each pass caps sources over their limit and redistributes the remainder."""
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * max_epochs
    is_capped, prev_n_capped = lit(False), -1
    while True:
        aggregates = (
            count_if(is_capped),
            coalesce_zero(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, capped_tokens, uncapped_weight = sources.agg(*aggregates).first()
        share = (
            weight * (token_budget - capped_tokens) / uncapped_weight
            if uncapped_weight
            else lit(0.0)
        )
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", when(is_capped, cap).otherwise(share))
        is_capped = is_capped | (share > cap)
        prev_n_capped = n_capped


def _compute_flows(
    patterns: DataFrame, sources: DataFrame, max_epochs: int
) -> DataFrame:
    """Compute each pattern's per-source token allocations (``gifts``) and their cumulative end offsets (``stops``).

    The total allocation is also expressed as a number of full ``epochs`` plus a remainder of ``rest`` tokens.
    """
    quota = struct("position", bround("target").cast("bigint").alias("tokens"))
    quotas = sources.select("name", quota.alias("quota"))
    demands = skew_join(_explode_sources(patterns), quotas, "name").groupBy(
        patterns.columns
    )
    demands = materialize_and_cleanup(
        demands.agg(sort_array(collect_list("quota")).alias("quotas"))
    )
    demands = demands.withColumn("node", col("quotas")[0]["position"])
    parents = connected_components(demands.select("node", explode("quotas.position")))
    grouped = skew_join(demands, parents, "node", "left").withColumn(
        "group", coalesce("parent", "node")
    )
    schema = "pattern array<string>, length bigint, longest bigint, gifts array<bigint>, stops array<bigint>"
    flows = map_groups(
        grouped, partial(_solve_flows, max_epochs=max_epochs), schema, _BUNDLE_BYTES
    )
    allocated = element_at("stops", -1)
    length = greatest("length", lit(1))
    return flows.withColumns(
        {"epochs": call_function("div", allocated, length), "rest": allocated % length}
    )


def _solve_flows(patterns: pa.Table, max_epochs: int) -> Iterator[Columns]:
    demands = [
        dict(quota.values() for quota in quotas)
        for quotas in patterns["quotas"].to_pylist()
    ]
    sizes = dict(sorted(zip(map(tuple, demands), patterns["length"].to_pylist())))
    flows = solve_min_cost_flow(
        sizes,
        {source: quota for quotas in demands for source, quota in quotas.items()},
        max_epochs,
    )
    allocations = [list(flows[tuple(quotas)].values()) for quotas in demands]
    passthrough = {
        name: patterns[name].combine_chunks()
        for name in ("pattern", "length", "longest")
    }
    yield {
        **passthrough,
        "gifts": allocations,
        "stops": [list(accumulate(amounts)) for amounts in allocations],
    }


def _midpoint(start: Column) -> Column:
    return start + shiftright("size", 1)


def _adjust_boundary_documents(doc_offsets: DataFrame) -> DataFrame:
    """Return the documents near each pattern's last-epoch cutoff, with their adjusted start offsets (``fitted``).

    ``fitted`` is -1 for documents excluded from that epoch. Only a token range a few times the size of the pattern's
    longest document is ranked, regardless of the pattern's total length.
    """
    overshoot = _midpoint(col("start")) - col("rest")
    boundary_docs = doc_offsets.filter("size > 0 AND rest > 0").filter(
        F.abs(overshoot) <= _EXCHANGED_BEFORE * col("longest")
    )
    flagged = boundary_docs.withColumn("early", overshoot < 0)
    nearest = top_n_per_key(
        flagged, ["pattern", "early"], _EXCHANGED_AFTER, F.abs(overshoot), "start"
    )
    nearest = nearest.filter(
        ~col("early") | (col("position") <= _EXCHANGED_BEFORE)
    ).groupBy("pattern", "rest")
    pools = nearest.agg(sort_array(collect_list(struct("start", "size"))).alias("pool"))
    pools = pools.select("pattern", "rest", "pool.start", "pool.size")
    fitted_starts = arrow_udf(_fit_last_epoch, "array<bigint>")(
        col("start")[0], "rest", "size"
    )
    return pools.withColumn("fitted", fitted_starts).select(
        "pattern", inline(arrays_zip("start", "size", "fitted"))
    )


def _fit_last_epoch(firsts: pa.Array, rests: pa.Array, pools: pa.Array) -> pa.Array:
    fitted_starts = []
    for start, cutoff, sizes in zip(firsts.to_pylist(), rests.to_pylist(), pools):
        sizes = sizes.as_py()
        fitted_starts.append([-1] * len(sizes))
        for index in find_closest_subset_sum(sizes, cutoff - start):
            fitted_starts[-1][index], start = start, start + sizes[index]
    return pa.array(fitted_starts, pa.list_(pa.int64()))


def _assign_sources(max_epochs: int) -> Column:
    midpoint = _midpoint(col("start"))
    fitted = col("fitted")
    epochs = col("epochs")
    length = col("length")
    last_epoch_offset = when(fitted >= 0, _midpoint(fitted)).when(
        fitted.isNull() & (midpoint < col("rest")), midpoint
    )
    offsets = [
        when(epochs > epoch, midpoint + epoch * length) for epoch in range(max_epochs)
    ]
    offsets = F.filter(
        array(*offsets, last_epoch_offset + epochs * length),
        lambda offset: offset.isNotNull() & (col("size") > 0),
    )

    def get_source(offset: Column) -> Column:
        clamped = least(offset, element_at("stops", -1) - 1)
        return col("pattern")[F.size(F.filter("stops", lambda stop: stop <= clamped))]

    return transform(offsets, get_source)

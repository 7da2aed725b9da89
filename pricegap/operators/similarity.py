"""An exact self-join of word sets on Jaccard similarity.

It extends prefix filtering to several words (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", SIGMOD
2012). With each set's words ordered rarest first, two sets that must share ``overlap`` words share their
first ``depth`` common ones within the leading ``size - overlap + depth`` words of each. Every such choice
of ``depth`` words is a signature, and only sets with a common signature are compared.

Product names draw on few brands, types and colours, so single words would bring most names together.
Signatures are therefore as deep as a budget allows. For short names nearly every candidate then qualifies.
"""

from fractions import Fraction
from math import ceil, comb, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pricegap.functions.records import make_struct
from pricegap.operators.skew import skew_join, tiled_join
from pricegap.session import checkpoint

# The budget trades signatures against candidates. It never affects which pairs are found.
_SIGNATURE_BUDGET = 64

# A longer set does not travel with each of its many signatures, but is fetched once per candidate pair.
_MAX_INLINE_WORDS = 32


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """All pairs ``(set_a, set_b, similarity)`` that reach the threshold, once each.

    ``sets`` has a unique ``set_id`` and a non-empty list of distinct ``words``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ordered = checkpoint(_sort_words_by_frequency(sets))
    larger, smaller = _generate_pair_signatures(ordered, threshold)
    size_a = col("size_a")
    size_b = col("size_b")
    shared = col("shared")
    either = size_a + size_b - shared
    qualifies = shared * threshold.denominator >= either * threshold.numerator
    count_shared = array_size(array_intersect("words_a", "words_b"))

    # Short sets are compared as they meet. The generator keeps that from being repeated in the filter.
    pairs = (
        tiled_join(larger, smaller, "signature", "set_b")
        .filter(
            (size_b < size_a) | ((size_b == size_a) & (col("set_b") < col("set_a")))
        )
        .select(
            "set_a",
            "set_b",
            size_a,
            size_b,
            explode(array(count_shared)).alias("shared"),
        )
        .filter(shared.isNull() | qualifies)
        .distinct()
    )
    long_sets = ordered.filter(
        array_size("words") >= ceil(_MAX_INLINE_WORDS * threshold)
    )
    for side in "ab":
        pairs = skew_join(
            pairs, long_sets.toDF(f"set_{side}", f"words_{side}"), f"set_{side}", "left"
        )
    compared = pairs.withColumn("shared", coalesce(shared, count_shared))
    return compared.filter(qualifies).select(
        "set_a", "set_b", (shared / either).alias("similarity")
    )


def _generate_pair_signatures(
    ordered: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Each set's signatures as the larger of a pair, side ``a``, and as the smaller, side ``b``."""
    size = array_size("words")

    def rows(side: str, signatures: Column) -> DataFrame:
        carried = when(size <= _MAX_INLINE_WORDS, col("words"))
        names = (f"set_{side}", f"size_{side}", f"words_{side}", "signature")
        signed = ordered.select("set_id", size, carried, signatures).toDF(*names)
        return signed.withColumn("signature", explode(array_distinct("signature")))

    # The smaller set of a pair decides the depth, so the larger signs once per depth that its partners have.
    smallest_partner = _ceil_multiply(size, threshold)
    partner_sizes = F.filter(
        sequence(smallest_partner, size),
        lambda other: (other == smallest_partner)
        | (
            _signature_length(other, threshold)
            != _signature_length(other - 1, threshold)
        ),
    )
    as_larger = flatten(
        transform(partner_sizes, lambda other: _signature_hashes(other, threshold))
    )
    return rows("a", as_larger), rows("b", _signature_hashes(size, threshold))


def _sort_words_by_frequency(sets: DataFrame) -> DataFrame:
    uses = sets.select("set_id", explode("words").alias("word"))
    counted = skew_join(uses, uses.groupBy("word").count(), "word")
    return counted.groupBy("set_id").agg(
        sort_array(collect_list(struct("count", "word")))["word"].alias("words")
    )


def _ceil_multiply(count: Column, factor: Fraction) -> Column:
    scaled = count.cast("bigint") * factor.numerator + factor.denominator - 1
    return call_function("div", scaled, lit(factor.denominator)).cast("int")


def _signature_length(smaller_size: Column, threshold: Fraction) -> Column:
    """Words per signature for pairs whose smaller set has this size."""

    def deepest(size: int) -> int:
        overlap = ceil(2 * size * threshold / (1 + threshold))
        most_skipped = floor(size / threshold) - size
        signatures = {
            depth: comb(most_skipped + depth, depth) for depth in range(1, overlap + 1)
        }
        return max(
            (
                depth
                for depth, count in signatures.items()
                if count <= _SIGNATURE_BUDGET
            ),
            default=1,
        )

    depths = ", ".join(str(deepest(size)) for size in range(_SIGNATURE_BUDGET))
    return coalesce(get(expr(f"array({depths})"), smaller_size), lit(1))


def _signature_hashes(smaller_size: Column, threshold: Fraction) -> Column:
    """Hashes of every way to take the first shared ``words`` while skipping no more than may be unshared."""
    size = array_size("words")
    depth = _signature_length(smaller_size, threshold)
    spare = size - _ceil_multiply(size + smaller_size, threshold / (1 + threshold))

    def branch(partial: Column, word: Column) -> Column:
        to_take = partial["to_take"]
        to_skip = partial["to_skip"]
        code = partial["code"]
        take = make_struct(
            to_take=to_take - 1, to_skip=to_skip, code=xxhash64(code, word)
        )
        skip = make_struct(to_take=to_take, to_skip=to_skip - 1, code=code)
        return (
            when(to_take == 0, array(partial))
            .when(to_skip == 0, array(take))
            .otherwise(array(take, skip))
        )

    leading = F.slice("words", lit(1), depth + spare)
    choices = aggregate(
        leading,
        array(make_struct(to_take=depth, to_skip=spare, code=lit(0).cast("bigint"))),
        lambda partials, word: flatten(
            transform(partials, lambda partial: branch(partial, word))
        ),
    )
    return when(depth == 1, transform(leading, lambda word: xxhash64(word))).otherwise(
        choices["code"]
    )

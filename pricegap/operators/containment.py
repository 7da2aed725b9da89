"""Multi-pattern substring matching using only equi-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    contains,
    count,
    explode,
    format_string,
    least,
    lit,
    regexp_extract_all,
)

from pricegap.functions.records import coalesce_zero
from pricegap.operators.skew import first_per_key, skew_join


def containment_join(
    texts: DataFrame,
    text: str,
    patterns: DataFrame,
    pattern: str,
    alphabet: str = ".",
    gram_length: int = 8,
) -> DataFrame:
    """Join the rows where the ``text`` column contains the non-empty ``pattern`` column.

    A matching text must contain all of the pattern's n-grams (substrings of ``gram_length`` characters, or the whole
    pattern if it is shorter). Each pattern therefore uses its rarest n-gram as the join key, and candidates are verified
    with a substring check. This avoids widely shared n-grams, such as a manufacturer prefix, which match many texts.

    ``alphabet`` is a regex character class that must cover every character in the patterns; n-grams with other
    characters are skipped. The rows of ``patterns`` must be distinct. ``texts`` is scanned twice.
    """

    def extract_ngrams(column: str, length: Column) -> Column:
        return regexp_extract_all(
            column, format_string("(?s)(?=(%s{%d}))", lit(alphabet), length), 1
        )

    effective_length = least(F.length(pattern), lit(gram_length))
    patterns = patterns.filter(F.length(pattern) > 0)
    lengths = [
        length for length, in patterns.select(effective_length).distinct().collect()
    ] or [gram_length]
    text_ngrams = concat(*(extract_ngrams(text, lit(length)) for length in lengths))
    postings = texts.withColumn("_gram", explode(array_distinct(text_ngrams)))
    frequencies = postings.groupBy("_gram").agg(count("*").alias("_texts"))

    pattern_ngrams = patterns.withColumn(
        "_gram", explode(extract_ngrams(pattern, effective_length))
    )
    rarest = first_per_key(
        skew_join(pattern_ngrams, frequencies, "_gram", "left"),
        patterns.columns,
        coalesce_zero("_texts"),
        "_gram",
    )
    matches = skew_join(
        postings, rarest.filter("_texts > 0"), "_gram", where=contains(text, pattern)
    )
    return matches.drop("_gram", "_texts")

"""Column functions for trimming, normalizing and parsing free text."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    col,
    collate,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    translate,
    upper,
    when,
)

# The characters with Unicode's White_Space property.
WHITESPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Placeholders that earlier loads stored for missing values, in normalized form.
PLACEHOLDERS = ("", "NONE")


def strip(text: Column | str) -> Column:
    """Trim all Unicode whitespace from both ends of ``text``. Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def fold(text: Column | str) -> Column:
    """Normalize a style, brand or category for comparison: uppercase it and trim trailing spaces."""
    return upper(rtrim(text))


def fold_known(text: Column | str) -> Column:
    """Normalize with :func:`fold`, and replace missing-value placeholders with null."""
    normalized = fold(text)
    return when(~normalized.isin(*PLACEHOLDERS), normalized)


def fold_accents(text: Column | str) -> Column:
    """Normalize with :func:`fold`, and strip precomposed and combining accents from Latin letters only."""
    accented, unaccented = _build_accent_map()
    return regexp_replace(
        translate(fold(text), accented, unaccented), r"(?<=\p{IsLatin})\p{M}+", ""
    )


def collate_as_name(text: Column | str) -> Column:
    """Apply a Unicode collation that ignores case, accents and trailing spaces. The value is unchanged.

    This is looser than :func:`fold_accents`: it also matches letters such as o with stroke (U+00F8) and
    full-width forms to their base letters.
    """
    return collate(text, "UNICODE_CI_AI_RTRIM")


def style_key(style_id: Column | str = "style_id") -> Column:
    """Return the join key between a product and its retail offers."""
    return fold(style_id).alias("style_key")


def brand_key(brand: Column | str = "brand") -> Column:
    """Return the grouping key for brand reports. A null brand becomes an empty string."""
    return coalesce(fold(brand), lit("")).alias("brand_key")


def has_text(text: Column | str) -> Column:
    """Return a predicate that is false for null, empty and all-space values."""
    return isnotnull(text) & (rtrim(text) != "")


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def first_match(text: Column | str, pattern: str) -> Column:
    """Extract group 1 of the first match of ``pattern``, or null if there is no match."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def to_integer(text: Column | str) -> Column:
    """Parse ASCII digits, with an optional sign and surrounding whitespace, as a bigint. Anything else is null."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: nearly all values are digits only, and testing for that costs half as much as extracting them.
    extracted = first_match(text, r"(?U)\A\s*+([+-]?[0-9]++)\s*+\z")
    return (
        when(text.rlike(r"\A[0-9]++\z"), text).otherwise(extracted).try_cast("bigint")
    )


def words(text: Column | str) -> Column:
    """Split ``text`` into distinct lowercase alphanumeric tokens, in order of appearance."""
    return array_distinct(
        regexp_extract_all(lower(coalesce_empty(text)), lit(r"[\p{L}\p{N}]+"), 0)
    )


@cache
def _build_accent_map() -> tuple[str, str]:
    """Return the characters that decompose into a Latin letter plus marks, and their corresponding base letters."""
    decomposed = {
        char: unicodedata.normalize("NFD", char)
        for char in map(chr, range(0xC0, 0x2200))
    }
    bases = {
        char: base
        for char, (base, *marks) in decomposed.items()
        if marks and "LATIN" in unicodedata.name(base)
    }
    return "".join(bases), "".join(bases.values())

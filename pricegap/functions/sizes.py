"""Extract sizes from the marketplace's free-text specs and query the retailer's per-size stock arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, exists, lit, to_json, when

from pricegap.functions.text import first_match

# Patterns for European and Korean sizes ("EU 42.5 KR 270") and apparel sizes ("Navy/SIZE XL") in a spec.
EU_SIZE_PATTERN = r"(?U)[Ee][Uu]\s+([0-9]+(?:\.[0-9]+)?)"
KR_SIZE_PATTERN = r"(?U)[Kk][Rr]\s+([0-9]+)"
APPAREL_SIZE_PATTERN = r"(?U)SIZE\s+([A-Z0-9]+)"


def extract_eu_size(spec: Column | str) -> Column:
    return first_match(spec, EU_SIZE_PATTERN)


def kr_size(spec: Column | str) -> Column:
    return first_match(spec, KR_SIZE_PATTERN)


def apparel_size(spec: Column | str) -> Column:
    return first_match(spec, APPAREL_SIZE_PATTERN)


def extract_retail_size(label: Column) -> Column:
    """Extract the leading digits of a retailer's size label: ``265`` for ``265mm``, null for ``EU 42``."""
    return first_match(label, r"\A([0-9]+)")


def filter_sizes_by_availability(sizes: Column | str, available: bool | None) -> Column:
    """Return the size labels that are available (True), sold out (False) or unknown (None), preserving order."""
    return F.filter(sizes, lambda entry: entry["available"].eqNullSafe(lit(available)))[
        "size"
    ]


def entry_count(entries: Column | str) -> Column:
    """Return the array length, or 0 for a null array."""
    return coalesce(array_size(entries), lit(0))


def any_available(sizes: Column | str) -> Column:
    """Check whether any size is in stock. Unknown availability and a null array count as out of stock."""
    return coalesce(exists(sizes, lambda entry: entry["available"]), lit(False))


def size_status(sizes: Column | str, size_kr: Column) -> Column:
    """Return a Korean size's stock status, in order of precedence: available, unknown, sold_out or not_offered."""

    def has_matching_entry(available: bool | None) -> Column:
        labels = filter_sizes_by_availability(sizes, available)
        return exists(
            labels,
            lambda label: label.startswith(size_kr)
            & (extract_retail_size(label) == size_kr),
        )

    return (
        when(has_matching_entry(True), "available")
        .when(has_matching_entry(None), "unknown")
        .when(has_matching_entry(False), "sold_out")
        .otherwise("not_offered")
    )


def sizes_as_json(sizes: Column | str) -> Column:
    """Serialize a stock array as compact JSON with an explicit ``null`` for unknown stock; null for an empty array."""
    return when(entry_count(sizes) > 0, to_json(sizes, {"ignoreNullFields": "false"}))

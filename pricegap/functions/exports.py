"""Parsers for export file names and cell values, and the filter rules that select which rows to load."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract,
    replace,
    substring_index,
    try_to_date,
    when,
)

from pricegap.functions.text import first_match, to_integer

# File name of the marketplace's daily export; the digits are the date as YYYYMMDD.
EXPORT_NAME_PATTERN = r"\AExport item search results([0-9]{8})\.xlsx\z"
EXPORT_GLOB = "Export item search results*.xlsx"

# These columns must be non-null for a row to be loaded.
KEY_COLUMNS = ("spu_id", "sku_id", "listing_status")


def extract_file_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def folder_of(path: Column | str) -> Column:
    """Return the parent directory (everything before the last slash), or an empty string for a bare file name."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def extract_date_stamp(file_name: Column | str) -> Column:
    """Extract the eight digits from an export's file name without validating the date; null for other files."""
    return first_match(file_name, EXPORT_NAME_PATTERN)


def export_date(file_name: Column | str) -> Column:
    """Parse the date from an export's file name; null for file copies, lock files and invalid dates."""
    date_stamp = extract_date_stamp(file_name)
    return try_to_date(when(~date_stamp.startswith("0000"), date_stamp), "yyyyMMdd")


def parse_price(text: Column | str) -> Column:
    """Parse a price such as ``KRW85,000`` to 85000. Non-integer values, such as ``-`` or ``85000.0``, become null."""
    return to_integer(replace(replace(text, lit("KRW")), lit(",")))


def parse_sales(text: Column | str) -> Column:
    """Parse a sales count such as ``1,500+`` to 1500."""
    return to_integer(replace(replace(text, lit(",")), lit("+")))


def has_average() -> Column:
    """Check whether the variant has a non-null 30-day average, even if it is unparseable."""
    return col("avg_30_day").isNotNull()


def is_sales_bucket(text: str = "total_sales") -> Column:
    """Check whether sales are reported as a bucket such as ``100+``; low-volume items show ``7`` or ``<5`` instead."""
    return col(text).isNotNull() & col(text).rlike(r"(?U)\A\s*+[0-9,]++\+\s*+\z")


def is_traded_category() -> Column:
    """Check that the category is not underwear, which is not resold."""
    return ~col("primary_cat").eqNullSafe("Underwear")


def is_regular_spec() -> Column:
    """Check that the size spec does not start with ``A/``."""
    return col("size_spec").isNull() | ~col("size_spec").rlike(r"(?U)\A\s*+A/")


# Filter rules in the order they are applied. No rule evaluates to null.
FILTER_RULES: dict[str, Callable[[], Column]] = {
    "has_average": has_average,
    "sales_bucket": is_sales_bucket,
    "category": is_traded_category,
    "spec_prefix": is_regular_spec,
}
LOAD_RULES = tuple(FILTER_RULES)
RECONCILE_RULES = ("has_average", "sales_bucket", "category")
PREVIEW_RULES = ("has_average", "sales_bucket")


def passes_rules(rules: Iterable[str] = LOAD_RULES) -> Column:
    """Check whether a raw export row passes all the named rules."""
    return reduce(and_, (FILTER_RULES[rule]() for rule in rules), lit(True))


def count_rules_passed(rules: Sequence[str] = LOAD_RULES) -> Column:
    """Count the rules that a raw export row passes before its first failure."""
    return coalesce(
        *(when(~FILTER_RULES[rule](), index) for index, rule in enumerate(rules)),
        lit(len(rules))
    )


def has_null_key() -> Column:
    return reduce(or_, map(isnull, KEY_COLUMNS))

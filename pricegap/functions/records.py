"""Helpers for building structs and replacing nulls with defaults."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, struct


def make_struct(**fields: object) -> Column:
    """Build a struct with the given field names. Non-column values become literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def coalesce_zero(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def coalesce_false(column: Column | str) -> Column:
    return coalesce(column, lit(False))

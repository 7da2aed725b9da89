"""Change detection and alert formatting for the monitor.

Rows have two structs: ``state``, the observed values, and ``previous``, which is null for a key's first observation.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from pricegap.functions.money import with_thousands
from pricegap.functions.records import coalesce_zero, make_struct
from pricegap.functions.text import coalesce_empty

STATE_FIELDS = ("cn_lowest", "offer_price", "in_stock")
PREVIOUS_FIELDS = tuple(f"prev_{name}" for name in STATE_FIELDS)
SEED, CHANGE = "seed", "change"


def price_state() -> Column:
    """Build a row's state struct. Null prices default to 0, while unknown stock remains a distinct value."""
    return make_struct(
        cn_lowest=coalesce_zero("cn_lowest"),
        offer_price=coalesce_zero("offer_price"),
        in_stock=col("in_stock"),
    )


def is_seed_or_change() -> Column:
    """Check whether the row is a seed (a key's first observation) or a state change."""
    return ~col("state").eqNullSafe(col("previous"))


def is_change() -> Column:
    return col("previous").isNotNull() & is_seed_or_change()


def has_changed(field: str) -> Column:
    """Check whether ``field`` differs from the previous state; false for a seed."""
    return col("previous").isNotNull() & ~col("state")[field].eqNullSafe(
        col("previous")[field]
    )


def format_change_message() -> Column:
    """Format the alert message for a change, or return null for a seed or an unchanged row.

    Example: ``Acme AB1234-100 (265) | market 100,000→0 | stock Y→N``.
    """

    def format_stock_flag(in_stock: Column) -> Column:
        return when(in_stock, "Y").otherwise("N")

    def format_field_change(
        label: str, field: str, formatter: Callable[[Column], Column]
    ) -> Column:
        old = formatter(col("previous")[field])
        new = formatter(col("state")[field])
        return when(has_changed(field), concat(lit(f"{label} "), old, lit("→"), new))

    subject = concat(
        coalesce_empty("brand"), lit(" "), "style_id", lit(" ("), "size_kr", lit(")")
    )
    field_changes = (
        format_field_change("market", "cn_lowest", with_thousands),
        format_field_change("retail", "offer_price", with_thousands),
        format_field_change("stock", "in_stock", format_stock_flag),
    )
    return when(is_change(), concat_ws(" | ", subject, *field_changes))

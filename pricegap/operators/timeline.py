"""Time-ordered lookups within a key's history: previous values and as-of joins.

A window partitioned only by key processes the key's entire history in one task. To avoid this skew, these
operators also partition by time period and exchange only one or two boundary rows per period.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    explode,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from pricegap.functions.times import to_day, time_slot
from pricegap.operators.skew import JoinKeys, first_per_key, key_list


def latest_day(df: DataFrame, time_col: str) -> Column:
    """Return the date of the latest ``time_col`` value as a scalar subquery, or null if ``df`` is empty."""
    return df.agg(F.max(time_col).cast("date")).scalar()


def with_previous(
    df: DataFrame,
    keys: JoinKeys,
    period: Column,
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
    keep: Column | None = None,
) -> DataFrame:
    """Add ``output_col`` with each key's previous ``value_col`` in ``order_by`` order, or null for its first row.

    ``period`` is the day or time slot of the leading timestamp in ``order_by``. A descending order gives the next
    value instead. The ``keep`` filter may reference ``output_col`` and drops rows before the second shuffle.
    """
    key_cols = key_list(keys)
    keep = lit(True) if keep is None else keep
    period_window = Window.partitionBy(*key_cols, "_period").orderBy(*order_by)
    lagged_df = df.withColumn("_period", period).withColumns(
        {
            output_col: lag(value_col).over(period_window),
            "_opens": lag("_period").over(period_window).isNull(),
            "_closes": lead("_period").over(period_window).isNull(),
        }
    )
    # The first and last rows of all periods share one partition per key; other rows stay partitioned by period.
    is_boundary = col("_opens") | col("_closes")
    boundary_window = Window.partitionBy(
        *key_cols, when(~is_boundary, col("_period"))
    ).orderBy(*order_by)
    return (
        lagged_df.filter(is_boundary | keep)
        .withColumn(
            output_col,
            when(col("_opens"), lag(value_col).over(boundary_window)).otherwise(
                col(output_col)
            ),
        )
        .filter(keep)
        .drop("_period", "_opens", "_closes")
    )


def asof_join(
    df: DataFrame,
    states_df: DataFrame,
    keys: JoinKeys,
    time_col: str,
    tiebreak_col: str,
    value_col: str,
    coverage: DataFrame | None = None,
) -> DataFrame:
    """Add ``value_col`` from the key's latest state at or before each row's timestamp, or null if there is none.

    Both sides must have ``time_col``; ties between states go to the highest ``tiebreak_col``. Rows and states
    are sorted together per key and day, then forward-filled starting from the day's opening state. ``coverage``
    is an optional DataFrame that has the same keys and days as ``df`` but is cheaper to compute.
    """
    key_cols = key_list(keys)
    day = to_day(time_col).alias("_day")
    states_df = first_per_key(
        states_df, [*key_cols, time_col], desc(tiebreak_col)
    ).select(*key_cols, day, time_col, value_col)

    closing_states_df = first_per_key(
        states_df, [*key_cols, "_day"], desc(time_col)
    ).drop(time_col)
    requested_days_df = (
        (df if coverage is None else coverage)
        .select(*key_cols, day, lit(True).alias("_asked"))
        .distinct()
    )
    history_window = Window.partitionBy(*key_cols).orderBy(
        "_day", asc_nulls_last("_asked")
    )
    opening_states_df = (
        closing_states_df.unionByName(requested_days_df, allowMissingColumns=True)
        .withColumn(value_col, _forward_fill(value_col, history_window))
        .filter(col("_asked") & col(value_col).isNotNull())
        .drop("_asked")
    )

    # Relies on nulls sorting first: the opening state has a null timestamp, and all states have a null _is_row.
    day_window = Window.partitionBy(*key_cols, "_day").orderBy(time_col, "_is_row")
    return (
        df.select("*", day, lit(True).alias("_is_row"))
        .unionByName(states_df, allowMissingColumns=True)
        .unionByName(opening_states_df, allowMissingColumns=True)
        .withColumn(value_col, _forward_fill(value_col, day_window))
        .filter("_is_row")
        .drop("_day", "_is_row")
    )


def explode_lookback_slots(timestamp: Column, lookback: timedelta) -> Column:
    """Explode into the two slots of length ``lookback`` that cover ``timestamp - lookback`` to ``timestamp``."""
    slot = time_slot(timestamp, lookback)
    return explode(array(slot - 1, slot))


def join_next_within(
    df: DataFrame,
    events_df: DataFrame,
    keys: JoinKeys,
    time_col: str,
    tiebreak_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Left join each row to its key's first event at or up to ``tolerance`` after the row's timestamp.

    Both sides must have ``time_col``; ties between events go to the lowest ``tiebreak_col``. Rows and events are
    sorted together per key and time slot in descending time order, then events are forward-filled onto rows.
    """
    key_cols = key_list(keys)
    has_key = reduce(and_, map(isnotnull, [*key_cols, time_col]))
    event_cols = [
        name for name in events_df.columns if name not in (*key_cols, time_col)
    ]
    deduplicated_events_df = first_per_key(
        events_df.filter(has_key), [*key_cols, time_col], tiebreak_col
    ).select(
        *key_cols,
        time_col,
        struct(time_col, *event_cols).alias("_event"),
        explode_lookback_slots(col(time_col), tolerance).alias("_slot")
    )
    # Rows with a null key or timestamp never match, so spread them across partitions by hash.
    slot = when(has_key, time_slot(col(time_col), tolerance)).otherwise(
        xxhash64(*df.columns)
    )
    descending_window = Window.partitionBy(*key_cols, "_slot").orderBy(
        desc(time_col), "_is_row"
    )
    event = when(
        col("_event")[time_col] <= col(time_col) + lit(tolerance), col("_event")
    )
    return (
        df.withColumns({"_slot": slot, "_is_row": lit(True)})
        .unionByName(deduplicated_events_df, allowMissingColumns=True)
        .withColumn("_event", _forward_fill("_event", descending_window))
        .filter("_is_row")
        .select(*df.columns, *(event[name].alias(name) for name in event_cols))
    )


def _forward_fill(value_col: str, window: WindowSpec) -> Column:
    return last(value_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )

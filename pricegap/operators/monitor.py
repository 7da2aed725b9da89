"""Detect price and stock changes per product and size.

Several colours and listings can share a product and size. Each key is deduplicated to its lowest
``sku_id`` per cycle so that they do not overwrite each other's state and cause flapping alerts.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    struct,
    when,
)

from pricegap.functions.changes import (
    CHANGE,
    SEED,
    STATE_FIELDS,
    format_change_message,
    has_changed,
    is_change,
    price_state,
)
from pricegap.functions.records import coalesce_zero, make_struct
from pricegap.functions.times import to_day
from pricegap.operators.skew import first_per_key, skew_join
from pricegap.operators.timeline import asof_join, with_previous

KEY_COLUMNS = ["spu_id", "size_kr"]
CYCLE_KEY_COLUMNS = [*KEY_COLUMNS, "observed_at"]


def saved_states(history: DataFrame) -> DataFrame:
    """Return the latest state and ``highest_seq`` per product and size, from history rows or previous results."""
    latest_state = F.max(struct("snapshot_at", "seq", *STATE_FIELDS, "goods_no")).alias(
        "newest"
    )
    max_seq = F.max("highest_seq" if "highest_seq" in history.columns else "seq").alias(
        "highest_seq"
    )
    return (
        history.groupBy(*KEY_COLUMNS)
        .agg(latest_state, max_seq)
        .select(*KEY_COLUMNS, "newest.*", "highest_seq")
    )


def to_history_rows(events: DataFrame) -> DataFrame:
    """Convert seed and change events to price-history rows, with an alert ``message`` for each change."""
    return events.withColumns(
        {
            "kind": when(col("previous").isNull(), SEED).otherwise(CHANGE),
            **{name: col("state")[name] for name in STATE_FIELDS},
            **{f"prev_{name}": col("previous")[name] for name in STATE_FIELDS},
            "est_payout": coalesce_zero("est_payout"),
            "avg_30_day": lit(0),
            "total_sales": lit(0),
            "snapshot_at": col("observed_at"),
            "message": format_change_message(),
        }
    ).drop("state", "previous")


def compare_with_states(
    intersection: DataFrame, states: DataFrame, now: Column
) -> DataFrame:
    """Return one cycle's ``state`` and the saved ``previous`` state for each key in the market intersection.

    A row is never timestamped before its previous state, so it becomes the latest even under clock skew.
    """
    previous_states = states.select(
        *KEY_COLUMNS, price_state().alias("previous"), "snapshot_at"
    )
    return (
        first_per_key(intersection, KEY_COLUMNS, "sku_id", desc("offer_seq"))
        .withColumn("state", price_state())
        .join(previous_states, KEY_COLUMNS, "left")
        .withColumn("observed_at", greatest(now, "snapshot_at"))
    )


def find_initial_observations(observations: DataFrame, history: DataFrame) -> DataFrame:
    """Return the first observation of each product and size that has no history yet."""
    earliest = first_per_key(
        observations, KEY_COLUMNS, "observed_at", "sku_id", desc("seq")
    )
    unmatched = skew_join(
        earliest, history.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "anti"
    )
    return unmatched.withColumns(
        {"state": price_state(), "previous": when(lit(False), price_state())}
    )


def cycle_states(observations: DataFrame) -> DataFrame:
    """Deduplicate observations by product, size and cycle, and add their ``state``."""
    return first_per_key(
        observations, CYCLE_KEY_COLUMNS, "sku_id", desc("seq")
    ).withColumn("state", price_state())


def replay_cycles(observations: DataFrame, keep: Column | None = None) -> DataFrame:
    """Pair each cycle's ``state`` with the ``previous`` one by event time, regardless of arrival order."""
    states = cycle_states(observations)
    return with_previous(
        states,
        KEY_COLUMNS,
        to_day("observed_at"),
        ["observed_at"],
        "state",
        "previous",
        keep,
    )


def cycle_summary(comparisons: DataFrame, *group_columns: str) -> DataFrame:
    """Count the checked, seeded and changed keys, and the changes per field."""
    return comparisons.groupBy(*group_columns).agg(
        count("*").alias("checked"),
        count_if(col("previous").isNull()).alias("seeded"),
        count_if(is_change()).alias("changed"),
        count_if(has_changed("cn_lowest")).alias("cn_changes"),
        count_if(has_changed("offer_price")).alias("price_changes"),
        count_if(has_changed("in_stock")).alias("stock_changes"),
    )


def differences_from_history(observations: DataFrame, history: DataFrame) -> DataFrame:
    """Return observations that differ from the saved state as of their timestamp, with per-field change flags."""
    history_states = history.filter(col("size_kr").isNotNull()).select(
        *KEY_COLUMNS,
        col("snapshot_at").alias("observed_at"),
        "seq",
        make_struct(seq=col("seq"), state=price_state()).alias("saved"),
    )
    observed_states = cycle_states(observations).select(*CYCLE_KEY_COLUMNS, "state")
    return (
        asof_join(
            observed_states,
            history_states,
            KEY_COLUMNS,
            "observed_at",
            "seq",
            "saved",
            coverage=observations,
        )
        .withColumn("previous", col("saved.state"))
        .filter(is_change())
        .select(
            *CYCLE_KEY_COLUMNS,
            col("saved.seq").alias("state_seq"),
            has_changed("cn_lowest").alias("cn_changed"),
            has_changed("offer_price").alias("price_changed"),
            has_changed("in_stock").alias("stock_changed"),
        )
    )


def find_observation_gaps(
    observations: DataFrame, gap_threshold: timedelta
) -> DataFrame:
    """Find observation gaps longer than ``gap_threshold`` per product and size, during which no alert could fire.

    ``seen_again_at`` is null for a key that was still missing in the latest cycle.
    """
    observed_at = col("observed_at")
    seen_again_at = col("seen_again_at")
    deadline = observed_at + lit(gap_threshold)
    gaps = with_previous(
        observations.select(*CYCLE_KEY_COLUMNS).distinct(),
        KEY_COLUMNS,
        to_day("observed_at"),
        [observed_at.desc()],
        "observed_at",
        "seen_again_at",
        keep=seen_again_at.isNull() | (seen_again_at > deadline),
    )
    latest_cycle = observations.agg(F.max(observed_at)).scalar()
    long_gaps = gaps.filter(coalesce(seen_again_at, latest_cycle) > deadline)
    return long_gaps.select(
        *KEY_COLUMNS, observed_at.alias("last_seen_at"), seen_again_at
    )


def key_conflicts(observations: DataFrame) -> DataFrame:
    """Find the products and sizes whose colours or listings have conflicting states within a cycle."""
    state_count = col("states")
    conflicts = (
        observations.withColumns(
            {name: coalesce_zero(name) for name in ("cn_lowest", "offer_price")}
        )
        .select(*CYCLE_KEY_COLUMNS, *STATE_FIELDS)
        .distinct()
        .groupBy(*CYCLE_KEY_COLUMNS)
        .agg(count("*").alias("states"))
        .groupBy(*KEY_COLUMNS)
        .agg(
            count("*").alias("cycle_count"),
            count_if(state_count > 1).alias("conflict_cycles"),
            F.max(state_count).alias("max_states"),
        )
        .filter(col("conflict_cycles") > 0)
    )
    distinct_counts = (
        observations.select(*KEY_COLUMNS, "sku_id", "goods_no")
        .distinct()
        .groupBy(*KEY_COLUMNS)
        .agg(
            count_distinct("sku_id").alias("variant_count"),
            count_distinct("goods_no").alias("listing_count"),
        )
    )
    return conflicts.join(distinct_counts, KEY_COLUMNS)

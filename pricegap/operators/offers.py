"""Derive current offers, price changes and stockouts from the retail lookup log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    col,
    count,
    datediff,
    desc,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from pricegap.functions.money import margin_permille, permille_to_percent
from pricegap.functions.records import coalesce_false, coalesce_zero, make_struct
from pricegap.functions.sizes import filter_sizes_by_availability
from pricegap.functions.text import has_text, style_key
from pricegap.functions.times import time_slot
from pricegap.operators.skew import first_per_key, skew_join
from pricegap.operators.timeline import latest_day, with_previous
from pricegap.sources.tables import LISTING_COLUMNS

# An offer older than this many days is stale.
FRESH_DAYS = 3


def log_minute() -> Column:
    """Return the minute bucket that partitions a key's log rows. Lookups are bursty, so a day is too coarse."""
    return time_slot(col("updated_at"), timedelta(minutes=1))


def with_style_key(offer_log: DataFrame) -> DataFrame:
    """Add ``style_key`` to each log row."""
    return offer_log.select(style_key(), "*")


def current_offers(offer_log: DataFrame) -> DataFrame:
    """Return the latest found row per style. A later not-found lookup does not invalidate it."""
    return first_per_key(
        with_style_key(offer_log).filter("found"),
        "style_key",
        desc("updated_at"),
        desc("seq"),
    )


def lookups_to_offers(offer_log: DataFrame) -> DataFrame:
    """Convert each log row to a single-lookup offer for :func:`merge_offers`."""
    is_found = col("found")
    return with_style_key(offer_log).withColumns(
        {
            "found_at": when(is_found, col("updated_at")),
            "found_seq": when(is_found, col("seq")),
            "lookup_count": lit(1),
        }
    )


def merge_offers(offers: DataFrame) -> DataFrame:
    """Merge offers to one per style, keeping the latest found offer's fields and the maximum ``updated_at``.

    The merge is associative and commutative, so it works for stored tables, batches and streams.
    """
    recency = when(col("found"), struct("found_at", "found_seq"))
    fields = [*LISTING_COLUMNS, "sizes", "in_stock", "found", "found_at", "found_seq"]
    return (
        offers.groupBy("style_key")
        .agg(
            max_by(struct(*fields), recency).alias("latest"),
            F.max("updated_at").alias("updated_at"),
            F.sum("lookup_count").alias("lookup_count"),
        )
        .select("style_key", "latest.*", "updated_at", "lookup_count")
        .withColumns(
            {"found": coalesce_false("found"), "in_stock": coalesce_false("in_stock")}
        )
    )


def stale_offers(
    offer_log: DataFrame,
    max_age_days: int = FRESH_DAYS,
    current: DataFrame | None = None,
) -> DataFrame:
    """Return current offers older than ``max_age_days`` or followed by a not-found lookup of their style.

    Pass ``current`` to reuse the log's current offers if they are already computed.
    """
    current = current_offers(offer_log) if current is None else current
    sort_key = struct("updated_at", "seq")
    offers = current.select(
        "style_key", "goods_no", "price", sort_key.alias("last_found")
    )
    not_found = offer_log.filter(~col("found")).select(
        style_key(), sort_key.alias("missed")
    )
    later_misses = skew_join(
        not_found, offers, "style_key", where=col("missed") > col("last_found")
    )
    found_at = col("last_found.updated_at")
    return (
        offers.join(later_misses.groupBy("style_key").count(), "style_key", "left")
        .select(
            "style_key",
            "goods_no",
            "price",
            found_at.alias("found_at"),
            datediff(latest_day(offer_log, "updated_at"), found_at.cast("date")).alias(
                "age_days"
            ),
            coalesce_zero("count").alias("misses_since"),
        )
        .filter((col("misses_since") > 0) | (col("age_days") > max_age_days))
    )


def shared_listings(current: DataFrame) -> DataFrame:
    """Return the ``goods_no`` of each listing that is the current offer for more than one style."""
    return (
        current.groupBy("goods_no")
        .count()
        .filter(has_text("goods_no") & (col("count") > 1))
    )


def price_changes(offer_log: DataFrame) -> DataFrame:
    """Return lookups where a listing's price differs from its previous lookup, regardless of the searched style."""
    price = col("price")
    prev_price = col("prev_price")
    offers = offer_log.filter(col("found") & has_text("goods_no") & (price > 0))
    order_by = ["updated_at", "seq"]
    changes = with_previous(
        offers,
        "goods_no",
        log_minute(),
        order_by,
        "price",
        "prev_price",
        keep=price != prev_price,
    )
    change_pct = permille_to_percent(margin_permille(price, prev_price))
    return changes.select(
        "goods_no",
        "seq",
        "updated_at",
        prev_price,
        price,
        change_pct.alias("change_pct"),
    )


def size_checks(offer_log: DataFrame) -> DataFrame:
    """Return one row per log row and size with known stock. A duplicated size is available if any entry is."""
    available = array_distinct(filter_sizes_by_availability("sizes", True))
    sold_out = array_except(filter_sizes_by_availability("sizes", False), available)
    size_groups = array(
        make_struct(available=True, labels=available),
        make_struct(available=False, labels=sold_out),
    )
    return (
        offer_log.filter(col("goods_no").isNotNull())
        .select("goods_no", "updated_at", "seq", inline(size_groups))
        .select(
            "goods_no",
            explode("labels").alias("size"),
            "updated_at",
            "seq",
            "available",
        )
        .filter(col("size").isNotNull())
    )


def stockout_periods(offer_log: DataFrame) -> DataFrame:
    """Find runs of consecutive sold-out checks per listing and size (gaps and islands), with restock times.

    Runs are pre-aggregated per minute. Only a minute's first and last runs can cross its boundaries, so at
    most two rows per minute enter the window over the size's full history, however often it was checked.
    """
    is_available = col("available")
    checks = size_checks(offer_log).select(
        "goods_no",
        "size",
        log_minute().alias("part"),
        col("seq").alias("start_seq"),
        col("updated_at").alias("sold_out_at"),
        when(is_available, col("updated_at")).alias("restocked_at"),
        (~is_available).cast("bigint").alias("check_count"),
    )
    is_complete = (col("run") > 0) & col("restocked_at").isNotNull()
    has_checks = col("check_count") > 0
    minute_runs = _merge_runs(checks).filter(~is_complete | has_checks)
    periods = _merge_runs(
        minute_runs.withColumn("part", when(is_complete, col("part")))
    )
    return periods.filter(has_checks).drop("part", "run")


def _merge_runs(segments: DataFrame) -> DataFrame:
    """Merge consecutive segments up to and including a restock, per listing, size and ``part``."""
    keys = ["goods_no", "size", "part"]
    window = Window.partitionBy(*keys).orderBy("sold_out_at", "start_seq")
    prior_restocks = count("restocked_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumns(
            {"run": prior_restocks, "place": row_number().over(window)}
        )
        .groupBy(*keys, "run")
        .agg(
            min_by("start_seq", "place").alias("start_seq"),
            F.min("sold_out_at").alias("sold_out_at"),
            F.max("restocked_at").alias("restocked_at"),
            F.sum("check_count").alias("check_count"),
        )
    )

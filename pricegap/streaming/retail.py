"""Streaming jobs over retailer data: lookup results, and search pages joined with listing visits."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    sqrt,
)

from pricegap.functions.sizes import entry_count, filter_sizes_by_availability
from pricegap.functions.times import time_slot
from pricegap.operators.lookups import (
    MAX_VISIT_DELAY,
    listing_matches,
    parse_visit_stock,
)
from pricegap.operators.offers import merge_offers, lookups_to_offers
from pricegap.operators.timeline import explode_lookback_slots
from pricegap.sources import tables
from pricegap.sources.tables import (
    LISTING_GRIDS,
    OFFER_LOG,
    OPTION_PAYLOADS,
    SEARCH_PAGES,
    STOCKED_LISTINGS,
)
from pricegap.sources.warehouse import Warehouse
from pricegap.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    read_source_stream,
    format_batch_name,
    run_stream,
    choose_state_partitions,
    with_event_time,
)
from pricegap.streaming.upserts import KeyedTable

LIVE_OFFERS = KeyedTable(tables.LIVE_OFFERS, ("style_key",))

# Minimum salt grid side N: the join replicates each row N times and spreads each listing over N x N cells.
_DEFAULT_GRID_SIDE = 4
# Grid cells are hash-partitioned, so several per partition are needed to balance the load.
_CELLS_PER_PARTITION = 4


def stream_offers(
    warehouse: Warehouse, pace: StreamConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert and return the current offer and lookup count per style. Log rows may arrive out of order."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        LIVE_OFFERS.upsert(warehouse, batch_df, batch_id)

    offers = merge_offers(
        lookups_to_offers(read_source_stream(warehouse, OFFER_LOG, pace))
    )
    run_stream(offers, warehouse, LIVE_OFFERS.table, write_batch, pace, "update")
    return LIVE_OFFERS.read(warehouse)


def compute_salt_grids(payloads: DataFrame, num_partitions: int) -> DataFrame:
    """Return the ``grid_side`` of each hot listing whose share of visits needs a larger salt grid than the default.

    Each has more than four partitions' worth of visits, so the result has fewer than ``num_partitions / 4`` rows.
    """
    visits = payloads.filter(isnotnull("goods_no"))
    visit_share = col("count") / visits.groupBy().count().scalar()
    grid_side = (
        ceil(sqrt(visit_share * num_partitions * _CELLS_PER_PARTITION))
        .cast("int")
        .alias("grid_side")
    )
    return (
        visits.groupBy("goods_no")
        .count()
        .select("goods_no", grid_side)
        .filter(col("grid_side") > _DEFAULT_GRID_SIDE)
    )


def join_listings_with_stock(
    pages: DataFrame,
    payloads: DataFrame,
    lateness: timedelta | None = None,
    salt_grids: DataFrame | None = None,
) -> DataFrame:
    """Join each matched search to every visit to its listing within the following ``MAX_VISIT_DELAY``.

    Both sides are parsed first, so the join state holds a few fields rather than raw documents. The time slot is
    part of the join key, which avoids scanning a listing's full history for each row. Streaming joins have no
    automatic skew handling, so the key is also salted with a grid: a search is replicated across one grid row
    and a visit across one grid column, so each pair matches in exactly one cell.

    ``salt_grids`` comes from :func:`compute_salt_grids`. It determines the state keys, so it must stay the same
    across restarts.
    """
    salt_grids = (
        LISTING_GRIDS.empty(pages.sparkSession) if salt_grids is None else salt_grids
    )
    searched_at = col("fetched_at")
    visited_at = col("visited_at")
    matches = listing_matches(pages).select(
        "lookup_id",
        "style_id",
        "goods_no",
        "price",
        searched_at,
        time_slot(searched_at, MAX_VISIT_DELAY).alias("slot"),
    )
    visits = parse_visit_stock(payloads).select(
        "visit_id",
        "goods_no",
        col("fetched_at").alias("visited_at"),
        entry_count(filter_sizes_by_availability("sizes", True)).alias(
            "available_count"
        ),
    )
    matches = _add_grid_salt(matches, salt_grids, "lookup_id", "row", "column")
    visits = _add_grid_salt(visits, salt_grids, "visit_id", "column", "row")
    visits = visits.withColumn(
        "slot", explode_lookback_slots(visited_at, MAX_VISIT_DELAY)
    )
    search_event_time = col("searched")
    visit_event_time = col("visited")
    return (
        with_event_time(matches, "fetched_at", "searched", lateness)
        .join(
            with_event_time(visits, "visited_at", "visited", lateness),
            ["goods_no", "slot", "row", "column"],
        )
        .filter(
            (visit_event_time >= search_event_time)
            & (visit_event_time <= search_event_time + lit(MAX_VISIT_DELAY))
        )
        .select(*STOCKED_LISTINGS.columns)
    )


def _add_grid_salt(
    df: DataFrame,
    salt_grids: DataFrame,
    id_col: str,
    hashed_axis: str,
    exploded_axis: str,
) -> DataFrame:
    grid_side = coalesce("grid_side", lit(_DEFAULT_GRID_SIDE))
    hashed_salt = pmod(F.hash(id_col), grid_side).alias(hashed_axis)
    exploded_salt = explode(sequence(lit(0), grid_side - 1)).alias(exploded_axis)
    return df.join(broadcast(salt_grids), "goods_no", "left").select(
        *df.columns, hashed_salt, exploded_salt
    )


def _get_or_create_salt_grids(warehouse: Warehouse) -> DataFrame:
    """Return the salt grids computed on the stream's first run. A stream started without any keeps the default."""
    if not warehouse.exists(LISTING_GRIDS) and not warehouse.exists(STOCKED_LISTINGS):
        payloads = warehouse.read(OPTION_PAYLOADS, missing_ok=True)
        warehouse.replace(
            {
                LISTING_GRIDS: compute_salt_grids(
                    payloads, choose_state_partitions(warehouse.spark)
                )
            }
        )
    return warehouse.read(LISTING_GRIDS, missing_ok=True)


def stream_stocked_listings(
    warehouse: Warehouse, pace: StreamConfig = AVAILABLE_NOW
) -> DataFrame:
    """Append each search-visit pair as soon as both sides have arrived, in either order, and return all pairs."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append(STOCKED_LISTINGS, batch_df, format_batch_name(batch_id))

    pages = read_source_stream(warehouse, SEARCH_PAGES, pace)
    payloads = read_source_stream(warehouse, OPTION_PAYLOADS, pace)
    joined_df = join_listings_with_stock(
        pages, payloads, pace.lateness, _get_or_create_salt_grids(warehouse)
    )
    run_stream(joined_df, warehouse, STOCKED_LISTINGS, write_batch, pace)
    return warehouse.read(STOCKED_LISTINGS, missing_ok=True)

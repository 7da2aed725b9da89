"""Jobs that append picks to the pick log and publish the dashboard feed."""

import logging
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pricegap.functions.money import PAYOUT_RATIO, pick_reason
from pricegap.functions.records import coalesce_zero
from pricegap.functions.times import timestamp_ntz_literal
from pricegap.jobs.layout import join_catalog_with_offers
from pricegap.jobs.offers import OFFER_VIEW
from pricegap.operators.feed import (
    LISTING_URL,
    MARKET_SEARCH_URL,
    build_feed,
    sort_for_display,
    listing_names,
)
from pricegap.operators.pick_log import brand_summary, daily_pick_counts
from pricegap.operators.picks import filter_profitable
from pricegap.operators.sketches import daily_pick_sketches
from pricegap.operators.skew import with_surrogate_ids
from pricegap.session import observe_metrics, run_concurrently
from pricegap.sources.tables import (
    FEED,
    FEED_DATES,
    FEED_STATUS,
    LISTING_NAMES,
    OFFER_LOG,
    PICK_LOG,
    PICK_SKETCHES,
    PICK_SUMMARIES,
)
from pricegap.sources.views import MaterializedView
from pricegap.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Name history of each listing, refreshed whenever the feed is published.
NAME_VIEW = MaterializedView(LISTING_NAMES, OFFER_LOG, listing_names)


@dataclass(frozen=True)
class PickReport:
    """Result of a pick run. ``summary`` has one row per brand, or is None for a dry run or a run without picks."""

    run_id: str
    pick_count: int
    saved: bool
    picks: DataFrame = field(repr=False, compare=False)
    summary: DataFrame | None = field(default=None, repr=False, compare=False)


@dataclass(frozen=True)
class FeedReport:
    location: str
    feed_rows: int
    published_at: datetime


def run_picks(
    warehouse: Warehouse,
    run_at: datetime,
    run_id: str | None = None,
    dry_run: bool = False,
    ratio: Decimal = PAYOUT_RATIO,
) -> PickReport:
    """Append the current picks to the pick log with timestamp ``run_at``. A dry run only counts them.

    Writes are idempotent per ``run_id``, which is derived from ``run_at`` by default.
    """
    run_id = run_id or f"run-{run_at:%Y%m%d-%H%M%S}"
    picks = filter_profitable(
        join_catalog_with_offers(warehouse, OFFER_VIEW.read(warehouse)), ratio
    )
    if not dry_run:
        snapshot = picks.withColumns(
            {
                "snapshot_at": timestamp_ntz_literal(run_at),
                "pick_reason": pick_reason(ratio),
            }
        )
        with_ids = with_surrogate_ids(
            snapshot, "pick_id", "sku_id", warehouse.read(PICK_LOG, missing_ok=True)
        )
        picks = warehouse.append(PICK_LOG, with_ids, run_id)
    pick_count, summary = picks.count(), None
    if pick_count and not dry_run:
        summary = warehouse.append(
            PICK_SUMMARIES,
            brand_summary(picks).withColumn("run_id", lit(run_id)),
            run_id,
        )
    report = PickReport(run_id, pick_count, not dry_run, picks, summary)
    log.info("%s", report)
    return report


def publish_feed(
    warehouse: Warehouse,
    market_url: str = MARKET_SEARCH_URL,
    listing_url: str = LISTING_URL,
    published_at: datetime | None = None,
) -> FeedReport:
    """Overwrite the dashboard feed, its daily counts and its publish timestamp (default: now) together.

    The feed is written as JSON Lines; reading the files in name order gives the display order. The offer log is read
    incrementally, covering only batches added since the last publish.
    """
    pick_log = warehouse.read(PICK_LOG, missing_ok=True)
    feed = build_feed(pick_log, NAME_VIEW.read(warehouse), market_url, listing_url)
    published_at = published_at or datetime.now()
    published_at_col = lit(f"{published_at:%Y-%m-%d %H:%M:%S}").alias("published_at")
    status = warehouse.spark.range(1, numPartitions=1).select(published_at_col)
    feed, get_metrics = observe_metrics(sort_for_display(feed), rows=count("*"))
    publish = partial(
        warehouse.replace,
        {FEED: feed, FEED_DATES: daily_pick_counts(pick_log), FEED_STATUS: status},
    )
    # Refreshing the name view only benefits the next publish, so run it concurrently rather than first.
    run_concurrently(warehouse.spark, [publish, partial(NAME_VIEW.refresh, warehouse)])
    report = FeedReport(warehouse.location(FEED), get_metrics()["rows"], published_at)
    log.info("%s", report)
    return report


def get_feed_status(warehouse: Warehouse) -> DataFrame:
    """Return one row with the published feed's timestamp, size and date coverage."""
    feed, dates, status = warehouse.read_together(FEED, FEED_DATES, FEED_STATUS)
    coverage = dates.agg(
        count("*").alias("date_count"),
        coalesce_zero(F.sum("pick_count")).alias("pick_count"),
        F.max("snap_date").alias("latest_snap_date"),
    )
    row_count = feed.groupBy().count()
    return coverage.select(
        status.scalar().alias("published_at"),
        row_count.scalar().alias("feed_rows"),
        "*",
    )


def store_pick_sketches(warehouse: Warehouse, since: date | None = None) -> DataFrame:
    """Store sketches per brand and day, so reach over any date range can be queried without scanning the pick log.

    If ``since`` is given, keep the stored sketches for earlier days and recompute only from that date onward.
    """
    if since is None:
        sketches = daily_pick_sketches(warehouse.read(PICK_LOG))
    else:
        existing = warehouse.read(PICK_SKETCHES).filter(col("snap_date") < since)
        sketches = existing.unionByName(
            daily_pick_sketches(warehouse.read_days(PICK_LOG, since))
        )
    warehouse.replace({PICK_SKETCHES: sketches})
    return warehouse.read(PICK_SKETCHES)

"""Jobs that maintain the offer log and the current offers table."""

import logging
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count_if

from pricegap.functions.text import fold
from pricegap.operators import lookups, offers
from pricegap.operators.skew import with_surrogate_ids
from pricegap.operators.worklist import next_batch, build_worklist
from pricegap.session import cached, collect_scalars
from pricegap.sources.tables import (
    OFFER_LOG,
    OFFERS,
    OPTION_PAYLOADS,
    PRODUCTS,
    SEARCH_PAGES,
    VARIANTS,
    WATCHED_OFFERS,
)
from pricegap.sources.views import MaterializedView
from pricegap.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The latest found offer for each style. Refreshed by the monitor and read by the picks job.
OFFER_VIEW = MaterializedView(
    WATCHED_OFFERS, OFFER_LOG, lambda df: offers.current_offers(df.drop("style_key"))
)


@dataclass(frozen=True)
class LookupReport:
    """Result of a lookup run.

    Due styles with neither an offer nor a not-found marker had no usable page, and remain due.
    """

    run_day: date | None
    styles_due: int
    found_count: int
    in_stock_count: int
    marker_count: int
    appended: DataFrame = field(repr=False, compare=False)


def get_last_run_date(offer_log: DataFrame) -> date | None:
    return offer_log.agg(F.max("updated_at").cast("date")).first()[0]


def get_due_styles(
    warehouse: Warehouse, day: date, limit: int | None = None, price_floor: int = 0
) -> DataFrame:
    """Return the worklist of styles to fetch pages for on ``day``, or only its first ``limit`` rows if given."""
    offer_log = warehouse.read_days(OFFER_LOG, day, day)
    styles = build_worklist(
        *warehouse.read_together(PRODUCTS, VARIANTS), offer_log, day, price_floor
    )
    return next_batch(styles, limit).drop("position") if limit else styles


def run_lookups(
    warehouse: Warehouse,
    run_day: date | None = None,
    limit: int | None = None,
    price_floor: int = 0,
) -> LookupReport:
    """Look up the styles due on ``run_day`` in the stored pages, and append the results to the offer log.

    ``run_day`` defaults to the log's latest day; if the log is also empty, nothing is looked up. A logged style is
    no longer due that day, so a rerun processes only the remaining styles.
    """
    offer_log = warehouse.read(OFFER_LOG, missing_ok=True)
    run_day = run_day or get_last_run_date(offer_log)
    if run_day is None:
        return LookupReport(
            None,
            0,
            0,
            0,
            0,
            warehouse.append(OFFER_LOG, OFFER_LOG.empty(warehouse.spark)),
        )

    # The page and payload tables do not exist before the first fetch, so every style remains due.
    missing_ok = not warehouse.exists(SEARCH_PAGES)
    pages, payloads = (
        warehouse.read(table, missing_ok) for table in (SEARCH_PAGES, OPTION_PAYLOADS)
    )
    pages = lookups.filter_searches_by_day(pages, run_day)
    visits = lookups.filter_visits_by_search_day(payloads, run_day)
    with cached(
        get_due_styles(warehouse, run_day, limit, price_floor)
        .select("style_key")
        .distinct()
    ) as due_df:
        if limit:
            # At most ``limit`` styles are due, so broadcast them to filter out the other pages before parsing.
            pages = pages.join(
                broadcast(due_df), fold("style_id") == col("style_key"), "semi"
            )
        records = lookups.offer_records(
            lookups.first_successful_outcomes(lookups.lookup_outcomes(pages), due_df),
            visits,
        )
        appended_df = warehouse.append(
            OFFER_LOG, with_surrogate_ids(records, "seq", "lookup_id", offer_log)
        )
        metrics = array(
            count_if("found"), count_if("in_stock"), count_if(~col("found"))
        )
        counts = collect_scalars(
            due=due_df.groupBy().count(), results=appended_df.agg(metrics)
        )
    report = LookupReport(run_day, counts["due"], *counts["results"], appended_df)
    log.info("%s", report)
    return report


def upsert_offers(warehouse: Warehouse, lookups_batch: DataFrame) -> None:
    """Upsert offer log rows into the stored offers. Batches may overlap, be replayed or arrive out of order."""
    existing_df = warehouse.read(OFFERS, missing_ok=True)
    combined_df = offers.lookups_to_offers(lookups_batch).unionByName(
        existing_df, allowMissingColumns=True
    )
    warehouse.replace({OFFERS: offers.merge_offers(combined_df)})

"""The daily pipeline, from ingesting the latest export to publishing the dashboard feed.

Stages do not checkpoint their progress. Each derives its remaining work from the tables, so to recover from
any interruption, rerun the pipeline for that day.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime, time
from decimal import Decimal

from pyspark.sql.functions import col, count, lit

from pricegap.functions.money import PAYOUT_RATIO
from pricegap.jobs import catalog, imports, offers, picks
from pricegap.jobs.layout import refresh_buckets
from pricegap.jobs.verification import check_content
from pricegap.operators.feed import LISTING_URL, MARKET_SEARCH_URL
from pricegap.operators.integrity import load_action
from pricegap.sources.tables import PRODUCTS, VARIANTS
from pricegap.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The time of day used to timestamp a daily run's picks.
RUN_TIME = time(7)

REJECTED = "refused"
SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Settings:
    """A seller's pipeline settings.

    If ``inbox`` is set, its latest workbook is landed first, filtered to ``brands`` if any are given. Otherwise
    the stored export rows are used. Styles with a variant below ``price_floor`` are not looked up. Feed links are
    built by appending a style to ``market_url`` and a listing number to ``listing_url``. With ``verify_content``,
    an export whose row counts match the catalog is still reloaded if any value differs.
    """

    inbox: str | None = None
    brands: Sequence[str] = ()
    price_floor: int = 0
    ratio: Decimal = PAYOUT_RATIO
    market_url: str = MARKET_SEARCH_URL
    listing_url: str = LISTING_URL
    verify_content: bool = False


DEFAULT_SETTINGS = Settings()


@dataclass(frozen=True)
class IngestReport:
    """Result of the ingest stage.

    ``action`` is the load action taken, or None if there was no export. For a rejected export, ``cleaning``
    holds the only metrics.
    """

    file_name: str | None = None
    run_day: date | None = None
    action: str | None = None
    product_count: int | None = None
    variant_count: int | None = None
    kr_sized: int | None = None
    apparel_sized: int | None = None
    styles_due: int | None = None
    found_count: int | None = None
    in_stock_count: int | None = None
    marker_count: int | None = None
    unsized: int | None = None
    cleaning: catalog.CleaningReport | None = None
    archived: catalog.ArchiveReport | None = None
    sizes: catalog.SizeReport | None = None

    @property
    def failed(self) -> bool:
        return self.action in (None, REJECTED)


@dataclass
class DailyRunReport:
    """The status and report of each pipeline stage."""

    stages: dict[str, str] = field(
        default_factory=lambda: dict.fromkeys(("ingest", "pick", "report"), SKIPPED)
    )
    ingest: IngestReport | None = None
    pick: picks.PickReport | None = None
    feed: picks.FeedReport | None = None
    errors: list[Exception] = field(default_factory=list, repr=False)

    @property
    def failed(self) -> bool:
        return FAILED in self.stages.values()


def refresh_catalog(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> IngestReport:
    """Load the latest export unless it is already loaded, and extract sizes. The report has no lookup metrics."""
    if settings.inbox:
        imports.land_exports(warehouse, settings.inbox, brands=settings.brands)
    export = catalog.get_latest_export(warehouse)
    if export is None:
        log.error("there is no dated export to ingest")
        return IngestReport()

    loader = catalog.ExportLoader(warehouse, export)
    action = _choose_load_action(
        warehouse, export, loader.kept_lines, settings.verify_content
    )
    report = IngestReport(
        export.file_name, export.load_date, action, cleaning=loader.cleaning
    )
    if action in ("load", "reload"):
        try:
            product_count, (archived, coverage, sizes) = (
                loader.product_count,
                loader.finish(with_sizes=True),
            )
        except catalog.ExportValidationError as error:
            log.error("refused: %s", error)
            return replace(report, action=REJECTED)
    else:
        product_count = warehouse.read(PRODUCTS).count()
        archived = catalog.ArchiveReport()
        coverage, sizes = catalog.republish_with_sizes(warehouse)
    refresh_buckets(warehouse)
    return replace(
        report,
        product_count=product_count,
        archived=archived,
        sizes=sizes,
        **asdict(coverage)
    )


def _choose_load_action(
    warehouse: Warehouse,
    export: catalog.Export,
    expected_count: int,
    verify_content: bool,
) -> str:
    """Choose the load action by comparing expected and loaded row counts, and optionally their content.

    ``expected_count`` must reflect all load rules. Counting rows that a load drops would force a reload on every run.
    """
    loaded_df = warehouse.read(VARIANTS, missing_ok=True).filter(
        col("file_name") == export.file_name
    )
    action = loaded_df.agg(
        load_action(lit(expected_count).cast("bigint"), count("*"))
    ).first()[0]
    if action == "accept" and verify_content:
        return check_content(warehouse, export.file_name).verdicts.first().action
    return action


def run_ingest(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> IngestReport:
    """Refresh the catalog, and look up the styles that are due on the export date."""
    report = refresh_catalog(warehouse, settings)
    if not report.failed:
        lookup_report = offers.run_lookups(
            warehouse, report.run_day, price_floor=settings.price_floor
        )
        report = replace(
            report,
            styles_due=lookup_report.styles_due,
            found_count=lookup_report.found_count,
            in_stock_count=lookup_report.in_stock_count,
            marker_count=lookup_report.marker_count,
        )
    log.info("%s", report)
    return report


def run_day(
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    run_id: str | None = None,
) -> DailyRunReport:
    """Run the ingest, pick and report stages.

    A failed ingest skips the downstream stages, but the feed is still published if the pick stage fails.
    Picks are saved once per day. Pass a new ``run_id`` to generate picks again on the same day.
    """
    report = DailyRunReport()

    def run_stage(stage: str, stage_fn: Callable):
        try:
            result = stage_fn()
        except Exception as error:
            log.exception("stage %s failed", stage)
            report.errors.append(error)
            result = None
        report.stages[stage] = (
            FAILED if result is None or getattr(result, "failed", False) else SUCCEEDED
        )
        return result

    report.ingest = run_stage("ingest", lambda: run_ingest(warehouse, settings))
    if not report.failed:
        run_at = datetime.combine(report.ingest.run_day, RUN_TIME)
        report.pick = run_stage(
            "pick",
            lambda: picks.run_picks(warehouse, run_at, run_id, ratio=settings.ratio),
        )
        base_urls = settings.market_url, settings.listing_url
        report.feed = run_stage(
            "report", lambda: picks.publish_feed(warehouse, *base_urls)
        )
    log.info("stages: %s", report.stages)
    return report

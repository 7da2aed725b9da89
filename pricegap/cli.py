"""Command-line interface: ``python -m pricegap COMMAND --source INPUT --target OUTPUT``.

The exit status is 0 on success and 1 if a load was rejected or a stage failed.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta
from decimal import Decimal
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from pricegap.functions.money import PAYOUT_RATIO
from pricegap.jobs import (
    catalog,
    daily,
    imports,
    layout,
    logs,
    monitor,
    offers,
    picks,
    verification,
)
from pricegap.operators.feed import (
    LISTING_URL,
    MARKET_SEARCH_URL,
    SearchFilter,
    sort_for_display,
    search_feed,
)
from pricegap.operators.files import RECENCIES
from pricegap.operators.sketches import rolling_pick_counts
from pricegap.plans import named_queries
from pricegap.session import build_session
from pricegap.sources.database import Database
from pricegap.sources.inbox import read_workbooks
from pricegap.sources.tables import FEED, OFFER_LOG, Table
from pricegap.sources.warehouse import Warehouse
from pricegap.sources.workbooks import get_non_empty_rows
from pricegap.streaming import changes, exports, inbox, observations, retail
from pricegap.streaming.runner import StreamConfig

Options = argparse.Namespace

STREAMS = {
    "changes": changes.stream_changes,
    "pick-alerts": observations.stream_pick_alerts,
    "brand-windows": observations.stream_brand_windows,
    "offers": retail.stream_offers,
    "stocked-listings": retail.stream_stocked_listings,
    "exports": exports.stream_exports,
}

_COMMON_OPTIONS = {
    "--source": {"help": "folder of input tables, each TABLE.parquet; it is only read"},
    "--target": {
        "required": True,
        "help": "warehouse folder that receives all changes",
    },
    "--master": {"help": "Spark master, unless spark-submit names one"},
    "--verbose": {"action": "store_true", "help": "log each step's report"},
    "folder": {"help": "folder of downloaded workbooks"},
    "--inbox": {"help": "download folder whose newest workbook is landed first"},
    "--brands": {
        "nargs": "+",
        "default": (),
        "help": "keep only these brands of a landed workbook",
    },
    "--limit": {"type": int, "help": "take only this many worklist rows"},
    "--price-floor": {
        "type": int,
        "default": 0,
        "help": "skip styles with a variant that resells for less",
    },
    "--ratio": {
        "type": Decimal,
        "default": PAYOUT_RATIO,
        "help": "share of a resale price left after fees",
    },
    "--market-url": {
        "default": MARKET_SEARCH_URL,
        "help": "address that a style is appended to",
    },
    "--listing-url": {
        "default": LISTING_URL,
        "help": "address that a listing number is appended to",
    },
    "--verify-content": {
        "action": "store_true",
        "help": "reload an export whose counts match but whose values differ",
    },
    "--first": {
        "type": date.fromisoformat,
        "help": "open no workbook that is named for an earlier date",
    },
    "--last": {
        "type": date.fromisoformat,
        "help": "open no workbook that is named for a later date",
    },
    "--seconds": {
        "type": float,
        "help": "keep running at this interval instead of stopping once caught up",
    },
    "--files-per-batch": {"type": int},
    "--output": {
        "help": "new Parquet folder for the whole result; by default its first rows are shown"
    },
}
_URL_OPTIONS = ("--market-url", "--listing-url")
_DATE_OPTIONS = ("--first", "--last")
_PACE_OPTIONS = ("--seconds", "--files-per-batch")

# Parsers for query parameters, keyed by the type of the parameter's default value.
_TYPE_PARSERS = {
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple: lambda text: text.split(","),
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pricegap").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    report = options.run(
        Warehouse(build_session(options.master), options.target, options.source),
        options,
    )
    if report is not None:
        print(report)
    return int(getattr(report, "failed", False))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricegap",
        description="Price research across two markets.",
        epilog="@FILE reads further arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        summary: str,
        handler: Callable[[Warehouse, Options], object],
        *common_flags: str,
    ) -> Callable:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for flag in ("--source", "--target", "--master", "--verbose", *common_flags):
            subparser.add_argument(flag, **_COMMON_OPTIONS[flag])
        return subparser.add_argument

    for add_command_group in (
        _add_daily_commands,
        _add_catalog_commands,
        _add_offer_commands,
        _add_monitor_commands,
        _add_read_commands,
    ):
        add_command_group(add_command)
    return parser


def _add_daily_commands(command: Callable) -> None:
    ingest_flags = ("--inbox", "--brands", "--price-floor", "--verify-content")
    add_arg = command(
        "daily",
        "ingest, pick and publish the feed",
        _cmd_daily,
        *ingest_flags,
        "--ratio",
        *_URL_OPTIONS,
    )
    add_arg(
        "--run-id", help="name of the pick run; a new one picks again on the same day"
    )
    command(
        "ingest",
        "verify or load the newest export, extract sizes, look up offers",
        _cmd_ingest,
        *ingest_flags,
    )


def _add_catalog_commands(command: Callable) -> None:
    add_arg = command(
        "fresh",
        "print the export that saves a new download, if there is one",
        _cmd_fresh,
        "folder",
    )
    add_arg("--recency", choices=RECENCIES, default="today")
    add_arg = command(
        "land",
        "turn one download folder's workbooks into export rows",
        _cmd_land,
        "folder",
        "--brands",
    )
    add_arg(
        "--all",
        action="store_true",
        help="all dated exports instead of only the newest",
    )
    command(
        "import-workbooks",
        "store the lines of all exports under a folder",
        _cmd_import_workbooks,
        "folder",
    )
    workbook_flags = ("folder", *_DATE_OPTIONS, "--output")
    command(
        "workbooks",
        "read the lines of the exports under a folder",
        _workbooks,
        *workbook_flags,
    )
    command(
        "inbox",
        "keep a catalog per download folder; list the refused workbooks",
        _cmd_inbox,
        *workbook_flags,
        *_PACE_OPTIONS,
    )

    add_arg = command(
        "import-database",
        "copy the tables of a relational database",
        _cmd_import_database,
    )
    add_arg("url", help="JDBC address")
    add_arg(
        "--options",
        type=_read_json_file,
        default={},
        help="JSON file of JDBC options such as user and password",
    )
    add_arg(
        "--layout",
        type=_read_json_file,
        default={},
        help="JSON file: per table its name, split_by and renamed",
    )
    add_arg("--connections", type=int, default=8, help="connections per table")

    command(
        "load",
        "load the newest export",
        lambda warehouse, _: catalog.load_catalog(warehouse),
    )
    command(
        "backfill",
        "rebuild catalog and snapshots",
        lambda warehouse, _: catalog.backfill_catalog(warehouse),
    )
    command(
        "catch-up",
        "load all pending exports in turn",
        lambda warehouse, _: catalog.catch_up_catalog(warehouse),
    )
    command(
        "merge",
        "upsert all exports into the variants",
        lambda warehouse, _: catalog.merge_exports(warehouse),
    )
    command(
        "sizes",
        "extract sizes from the variants' specs",
        lambda warehouse, _: catalog.enrich_sizes(warehouse),
    )
    add_arg = command("archive", "snapshot the catalog under a date", _cmd_archive)
    add_arg("date", type=date.fromisoformat)
    command(
        "verify",
        "compare the catalog with its exports, value by value",
        _cmd_verify,
        "--output",
    )
    command(
        "size-charts",
        "store EU-to-Korean size charts and list the sizes that they propose",
        _cmd_charts,
        "--output",
    )
    add_arg = command(
        "bucket",
        "keep a bucketed copy of the catalog for picks and the monitor",
        _cmd_bucket,
    )
    add_arg("--buckets", type=int, help="by default the number of shuffle partitions")
    add_arg(
        "--shard-rows",
        type=int,
        default=layout.SHARD_ROWS,
        help="split products with more variants than this",
    )


def _add_offer_commands(command: Callable) -> None:
    filter_flags = ("--limit", "--price-floor")
    add_arg = command(
        "worklist",
        "list the styles whose pages are to be fetched",
        _cmd_worklist,
        *filter_flags,
        "--output",
    )
    add_arg(
        "--day",
        type=date.fromisoformat,
        default=date.today(),
        help="the run day; by default today",
    )
    add_arg = command(
        "lookup", "answer the due styles from stored pages", _cmd_lookup, *filter_flags
    )
    add_arg(
        "--day",
        type=date.fromisoformat,
        help="the run day; by default the offer log's latest",
    )
    add_arg = command(
        "merge-offers",
        "merge the offer log into the table of current offers",
        _cmd_merge_offers,
    )
    add_arg("--after-seq", type=int, help="merge only log rows with a greater seq")

    add_arg = command("pick", "save the current picks", _cmd_pick, "--ratio")
    add_arg("--dry-run", action="store_true", help="count the picks and write nothing")
    add_arg("--at", type=datetime.fromisoformat, help="the run's time; by default now")
    add_arg("--run-id", help="name of the run; repeating one adds nothing")
    add_arg = command(
        "reach",
        "update the daily pick sketches and estimate the trailing reach",
        _reach,
        "--output",
    )
    add_arg(
        "--since",
        type=date.fromisoformat,
        help="keep the stored sketches of earlier days",
    )
    add_arg("--days", type=int, default=7)
    command("dashboard", "publish the dashboard feed", _cmd_dashboard, *_URL_OPTIONS)


def _add_monitor_commands(command: Callable) -> None:
    add_arg = command("monitor", "watch for changes in price and stock", _cmd_monitor)
    add_arg(
        "--minutes",
        type=float,
        default=monitor.INTERVAL.total_seconds() / 60,
        help="pause between cycles",
    )
    add_arg("--cycles", type=int, help="stop after this many")
    add_arg(
        "--no-quiet-start",
        dest="quiet_start",
        action="store_false",
        help="compare in the first cycle too",
    )
    add_arg(
        "--log-alerts",
        action="store_true",
        help="write each alert to the log as well as to the table of alerts",
    )
    command("seed", "save first states from the observations", _cmd_seed)
    command("replay", "rebuild a price history from the observations", _cmd_replay)
    command(
        "compact",
        "rewrite the logs' many small batches by day",
        lambda warehouse, _: logs.compact_logs(warehouse),
    )

    add_arg = command("stream", "run a streaming job", _cmd_stream, *_PACE_OPTIONS)
    add_arg("name", choices=STREAMS)
    add_arg(
        "--late-days",
        type=float,
        help="let state go after this long, and drop rows that come later still",
    )
    command(
        "states",
        "list what the stream of changes remembers of each product and size",
        _cmd_states,
        "--output",
    )


def _add_read_commands(command: Callable) -> None:
    add_arg = command(
        "query", "run a ready-made query on the warehouse", _cmd_query, "--output"
    )
    add_arg(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add_arg(
        "settings",
        nargs="*",
        metavar="PARAMETER=VALUE",
        help="for example day=2025-03-20 or wanted=Acme,Bolt",
    )

    add_arg = command("search", "filter the published feed", _cmd_search, "--output")
    add_arg("--date", help="as YYYY-MM-DD")
    add_arg("--brand", help="exactly as spelled in the feed")
    add_arg("--text", help="part of the style or name")

    add_arg = command("locate", "print the folder that holds a table now", _cmd_locate)
    add_arg("table")
    command("superseded", "list folders that are safe to delete", _cmd_superseded)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _read_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _settings(options: Options) -> daily.Settings:
    field_names = {field.name for field in fields(daily.Settings)}
    return daily.Settings(
        **{name: value for name, value in vars(options).items() if name in field_names}
    )


def _cmd_ingest(warehouse: Warehouse, options: Options) -> daily.IngestReport:
    return daily.run_ingest(warehouse, _settings(options))


def _cmd_daily(warehouse: Warehouse, options: Options) -> daily.DailyRunReport:
    return daily.run_day(warehouse, _settings(options), options.run_id)


def _cmd_fresh(warehouse: Warehouse, options: Options) -> str | None:
    return imports.fresh_export(warehouse.spark, options.folder, options.recency)


def _cmd_import_workbooks(
    warehouse: Warehouse, options: Options
) -> imports.WorkbookReport:
    return imports.ingest_workbooks(warehouse, options.folder)


def _cmd_land(warehouse: Warehouse, options: Options) -> str:
    return f"{imports.land_exports(warehouse, options.folder, not options.all, options.brands)} export rows"


def _cmd_import_database(warehouse: Warehouse, options: Options) -> dict[str, int]:
    source_tables = imports.database_tables(options.layout)
    return imports.import_database(
        warehouse,
        Database(options.url, options.options, options.connections),
        source_tables,
    )


def _workbooks(warehouse: Warehouse, options: Options) -> None:
    date_filter = col("load_date").between(
        options.first or date.min, options.last or date.max
    )
    _write_or_show(
        get_non_empty_rows(
            read_workbooks(warehouse.spark, options.folder, date_filter)
        ),
        options,
    )


def _cmd_inbox(warehouse: Warehouse, options: Options) -> None:
    inbox.stream_inbox(
        warehouse,
        options.folder,
        options.first,
        options.last,
        _build_stream_config(options),
    )
    _write_or_show(inbox.read_rejected_workbooks(warehouse), options)


def _cmd_archive(warehouse: Warehouse, options: Options) -> catalog.ArchiveReport:
    return catalog.archive_catalog(warehouse, options.date)


def _cmd_verify(warehouse: Warehouse, options: Options) -> None:
    _write_or_show(verification.check_content(warehouse).verdicts, options)


def _cmd_charts(warehouse: Warehouse, options: Options) -> None:
    _write_or_show(catalog.build_size_charts(warehouse), options)


def _cmd_bucket(warehouse: Warehouse, options: Options) -> layout.BucketLayout:
    return layout.bucket_catalog(warehouse, options.buckets, options.shard_rows)


def _cmd_worklist(warehouse: Warehouse, options: Options) -> None:
    _write_or_show(
        offers.get_due_styles(
            warehouse, options.day, options.limit, options.price_floor
        ),
        options,
    )


def _cmd_lookup(warehouse: Warehouse, options: Options) -> offers.LookupReport:
    return offers.run_lookups(
        warehouse, options.day, options.limit, options.price_floor
    )


def _cmd_merge_offers(warehouse: Warehouse, options: Options) -> None:
    log_df = warehouse.read(OFFER_LOG)
    offers.upsert_offers(
        warehouse,
        (
            log_df
            if options.after_seq is None
            else log_df.filter(col("seq") > options.after_seq)
        ),
    )


def _cmd_pick(warehouse: Warehouse, options: Options) -> picks.PickReport:
    report = picks.run_picks(
        warehouse,
        options.at or datetime.now(),
        options.run_id,
        options.dry_run,
        options.ratio,
    )
    if report.summary is not None:
        report.summary.orderBy(desc("pick_count")).show(
            report.summary.count(), truncate=False
        )
    return report


def _reach(warehouse: Warehouse, options: Options) -> None:
    _write_or_show(
        rolling_pick_counts(
            picks.store_pick_sketches(warehouse, options.since), options.days
        ),
        options,
    )


def _cmd_dashboard(warehouse: Warehouse, options: Options) -> picks.FeedReport:
    return picks.publish_feed(warehouse, options.market_url, options.listing_url)


def _cmd_search(warehouse: Warehouse, options: Options) -> None:
    matches_df = search_feed(
        warehouse.read(FEED),
        {"search": SearchFilter(options.date, options.brand, options.text)},
    )
    _write_or_show(sort_for_display(matches_df.drop("search_name")), options)


def _cmd_monitor(warehouse: Warehouse, options: Options) -> None:
    interval = timedelta(minutes=options.minutes)
    notify = monitor.log_alerts if options.log_alerts else None
    for report in monitor.watch(
        warehouse, interval, options.cycles, notify, quiet_start=options.quiet_start
    ):
        print(report or "the cycle failed", flush=True)


def _cmd_seed(warehouse: Warehouse, _: Options) -> str:
    return f"{monitor.seed_history(warehouse).count()} seeds"


def _cmd_replay(warehouse: Warehouse, _: Options) -> str:
    return f"{monitor.replay_history(warehouse).count()} seeds and changes"


def _build_stream_config(
    options: Options, watermark_delay: timedelta | None = None
) -> StreamConfig:
    trigger_interval = (
        None if options.seconds is None else timedelta(seconds=options.seconds)
    )
    return StreamConfig(trigger_interval, options.files_per_batch, watermark_delay)


def _cmd_stream(warehouse: Warehouse, options: Options) -> None:
    watermark_delay = (
        None if options.late_days is None else timedelta(days=options.late_days)
    )
    STREAMS[options.name](warehouse, _build_stream_config(options, watermark_delay))


def _cmd_states(warehouse: Warehouse, options: Options) -> None:
    _write_or_show(changes.read_state_store(warehouse), options)


def _cmd_query(warehouse: Warehouse, options: Options) -> None:
    query = named_queries()[options.name]
    parsers = {
        name: _TYPE_PARSERS.get(type(param.default))
        for name, param in signature(query).parameters.items()
    }
    query_kwargs = {}
    for name, _, text in (setting.partition("=") for setting in options.settings):
        if parsers.get(name) is None:
            raise SystemExit(
                f"{options.name} has no parameter {name} that can be set here"
            )
        query_kwargs[name] = parsers[name](text)
    _write_or_show(query(warehouse.spark, warehouse, **query_kwargs), options)


def _cmd_locate(warehouse: Warehouse, options: Options) -> str:
    return warehouse.location(Table(options.table, {}))


def _cmd_superseded(warehouse: Warehouse, _: Options) -> str:
    return "\n".join(warehouse.superseded())

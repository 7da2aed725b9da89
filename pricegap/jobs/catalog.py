"""Jobs that maintain the catalog and its snapshots."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import date
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
)

from pricegap.functions.exports import LOAD_RULES, export_date
from pricegap.functions.records import coalesce_zero
from pricegap.functions.times import start_of_day
from pricegap.operators import catalog, exports
from pricegap.operators.integrity import key_violations
from pricegap.operators.size_charts import propose_sizes, size_charts
from pricegap.session import (
    collect_scalars,
    observe_metrics,
    materialize,
    run_concurrently,
)
from pricegap.sources.tables import (
    EXPORT_ROWS,
    PRODUCT_SNAPSHOTS,
    PRODUCTS,
    QUARANTINED_ROWS,
    SIZE_CHARTS,
    SIZE_COLUMNS,
    VARIANT_HISTORY,
    VARIANT_SNAPSHOTS,
    VARIANTS,
    Table,
)
from pricegap.sources.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)

# The variants table plus each row's merge action. Readers of VARIANTS do not see the extra column.
MERGED_VARIANTS = VARIANTS.plus(action="string")


@dataclass(frozen=True)
class Export:
    file_name: str
    load_date: date


@dataclass(frozen=True)
class SizeReport:
    kr_set: int
    apparel_set: int
    apparel_cleared: int


@dataclass(frozen=True)
class Coverage:
    variant_count: int
    kr_sized: int
    apparel_sized: int
    unsized: int


@dataclass(frozen=True)
class CleaningReport:
    """Counts of the rows read from an export and removed by each cleaning rule, in rule order."""

    rows_read: int
    removed_has_average: int
    removed_sales_bucket: int
    removed_category: int
    removed_spec_prefix: int


@dataclass(frozen=True)
class ArchiveReport:
    products_archived: int = 0
    variants_archived: int = 0


@dataclass(frozen=True)
class LoadReport:
    """Result of a catalog load.

    ``refusal`` is the reason nothing was loaded, if any. The counts describe the catalog after the attempt.
    """

    file_name: str | None
    refusal: str | None
    product_count: int
    variant_count: int
    snapshot_dates: int
    cleaning: CleaningReport | None = field(default=None, compare=False)
    archived: ArchiveReport | None = field(default=None, compare=False)

    @property
    def failed(self) -> bool:
        return self.refusal is not None


@dataclass(frozen=True)
class BackfillReport:
    loaded: list[str]
    refused: dict[str, str]
    newest: Export | None


@dataclass(frozen=True)
class MergeReport:
    inserted: int
    updated: int
    kept: int
    quarantined: int


class ExportValidationError(Exception):
    """Raised when an export violates the catalog's key constraints."""


def get_latest_export(warehouse: Warehouse) -> Export | None:
    latest = (
        exports.dated_files(warehouse.read(EXPORT_ROWS))
        .orderBy(desc("load_date"))
        .first()
    )
    return Export(latest.file_name, latest.load_date) if latest else None


def read_export_rows(warehouse: Warehouse, export: Export) -> DataFrame:
    return warehouse.read(EXPORT_ROWS).filter(col("file_name") == export.file_name)


class ExportLoader:
    """Loads an export into the catalog in two scans, observing all report metrics during the writes.

    The first scan runs on construction. It validates the rows, materializes the products in the session's shared
    directory, and sets ``cleaning``, ``kept_lines`` and ``product_count``. The warehouse is not modified until
    :meth:`finish`.
    """

    def __init__(self, warehouse: Warehouse, export: Export):
        self._warehouse = warehouse
        self._export = export
        self._raw = read_export_rows(warehouse, export)
        sum_cols = [
            "line_count",
            "missing_keys",
            "repeated_ids",
            *(f"removed_{rule}" for rule in LOAD_RULES),
        ]
        metrics = {
            "products": count_if("is_product"),
            **{name: coalesce_zero(F.sum(name)) for name in sum_cols},
        }
        checked_df, get_counts = observe_metrics(
            exports.precheck_export(self._raw), **metrics
        )
        self._products = materialize(checked_df.filter("is_product"))
        self.product_count, self.kept_lines, missing_keys, duplicate_ids, *removed = (
            map(get_counts().get, metrics)
        )
        self.cleaning = CleaningReport(self.kept_lines + sum(removed), *removed)
        self._faults = missing_keys, duplicate_ids

    def finish(
        self, with_sizes: bool = False
    ) -> tuple[ArchiveReport, Coverage, SizeReport | None]:
        """If the export is valid, snapshot the stored catalog under the export's date and replace it with the export.

        Archiving is idempotent and publishing is the last step, so an interrupted load leaves the old catalog
        intact and can be rerun. With ``with_sizes``, sizes are extracted before publishing, which avoids
        writing the variants twice.
        """
        if any(self._faults):
            raise ExportValidationError(
                _format_key_violations(self._export.file_name, *self._faults)
            )
        staged_write = StagedWrite(self._warehouse)
        audit_cols = {"created_at": start_of_day(self._export.load_date)}
        variants = _to_variants(exports.clean_export(self._raw)).withColumns(audit_cols)
        if with_sizes:
            variants = catalog.enrich_sizes(variants, self._products)
        writes = [
            partial(archive_catalog, self._warehouse, self._export.load_date),
            partial(_write_variants, staged_write, variants, with_sizes),
            partial(
                staged_write.write, PRODUCTS, self._products.withColumns(audit_cols)
            ),
        ]
        archived, size_metrics, _ = run_concurrently(self._warehouse.spark, writes)
        staged_write.publish()
        return archived, *size_metrics


def load_catalog(warehouse: Warehouse) -> LoadReport:
    """Load the latest export if it is valid, and report the catalog's totals either way."""
    export = get_latest_export(warehouse)
    loader = export and ExportLoader(warehouse, export)
    archived = None
    reason = "there is no dated export"
    totals = {}
    if loader:
        try:
            archived, coverage, _ = loader.finish()
            reason, totals = None, {
                "product_count": loader.product_count,
                "variant_count": coverage.variant_count,
            }
        except ExportValidationError as error:
            reason = str(error)
    tables_to_count = (
        {} if totals else {"product_count": PRODUCTS, "variant_count": VARIANTS}
    )
    totals |= collect_scalars(
        snapshot_dates=warehouse.read(VARIANT_SNAPSHOTS, missing_ok=True).agg(
            count_distinct("load_date")
        ),
        **{
            name: warehouse.read(table, missing_ok=True).groupBy().count()
            for name, table in tables_to_count.items()
        },
    )
    file_name = export and export.file_name
    cleaning = loader and loader.cleaning
    report = LoadReport(
        file_name, reason, **totals, cleaning=cleaning, archived=archived
    )
    log.log(logging.ERROR if reason else logging.INFO, "%s", report)
    return report


def archive_catalog(warehouse: Warehouse, load_date: date) -> ArchiveReport:
    """Snapshot the products and variants that have no snapshot for ``load_date`` yet, and return their counts."""

    def archive_table(table: Table, history: Table, key: str) -> int:
        df, get_counts = observe_metrics(
            _find_new_snapshots(warehouse, table, history, key, load_date),
            count=count("*"),
        )
        warehouse.append(history, df)
        return get_counts()["count"]

    table_specs = (PRODUCTS, PRODUCT_SNAPSHOTS, "spu_id"), (
        VARIANTS,
        VARIANT_SNAPSHOTS,
        "sku_id",
    )
    return ArchiveReport(
        *run_concurrently(
            warehouse.spark, (partial(archive_table, *spec) for spec in table_specs)
        )
    )


def archive_variants(warehouse: Warehouse, load_date: date) -> DataFrame:
    """Snapshot the variants that have no snapshot for ``load_date`` yet, and return the appended rows."""
    new_snapshots_df = _find_new_snapshots(
        warehouse, VARIANTS, VARIANT_SNAPSHOTS, "sku_id", load_date
    )
    return warehouse.append(VARIANT_SNAPSHOTS, new_snapshots_df)


def enrich_sizes(warehouse: Warehouse) -> SizeReport:
    """Extract sizes from the stored variants' specs and republish the variants."""
    _, report = republish_with_sizes(warehouse)
    log.info("%s", report)
    return report


def republish_with_sizes(warehouse: Warehouse) -> tuple[Coverage, SizeReport]:
    """Like :func:`enrich_sizes`, but also return the resulting size coverage."""
    staged_write = StagedWrite(warehouse)
    metrics = _write_variants(
        staged_write,
        catalog.enrich_sizes(*warehouse.read_together(VARIANTS, PRODUCTS)),
        True,
    )
    staged_write.publish()
    return metrics


def build_size_charts(warehouse: Warehouse) -> DataFrame:
    """Store the EU-to-Korean size charts and return the sizes proposed from them. The variants are not modified."""
    catalog_dfs = warehouse.read_together(VARIANTS, PRODUCTS)
    warehouse.replace({SIZE_CHARTS: size_charts(*catalog_dfs)})
    return propose_sizes(*catalog_dfs, warehouse.read(SIZE_CHARTS))


def backfill_catalog(warehouse: Warehouse) -> BackfillReport:
    """Rebuild the catalog and its snapshots as if every valid export had been loaded in date order."""
    report, latest, snapshots = _replay_exports(warehouse, date.min)
    warehouse.replace(
        dict(
            zip(
                (PRODUCTS, VARIANTS, PRODUCT_SNAPSHOTS, VARIANT_SNAPSHOTS),
                latest + snapshots,
            )
        )
    )
    return report


def catch_up_catalog(warehouse: Warehouse) -> BackfillReport:
    """Load, in date order, every valid export dated on or after the latest one in the stored products.

    Existing snapshots are never overwritten and publishing is the last step, so an interrupted job can be rerun.
    """
    current_dfs = [
        warehouse.read(table, missing_ok=True) for table in (PRODUCTS, VARIANTS)
    ]
    since = (
        current_dfs[0]
        .select("file_name")
        .distinct()
        .agg(F.max(export_date("file_name")))
        .first()[0]
        or date.min
    )
    report, latest, snapshots = _replay_exports(warehouse, since)

    def archive_table(
        history: Table, key: str, current_df: DataFrame, replayed_df: DataFrame
    ) -> None:
        df = replayed_df.unionByName(
            current_df.withColumn("load_date", export_date(lit(report.loaded[0]))), True
        )
        existing_df = warehouse.read(history, missing_ok=True).filter(
            col("load_date") >= since
        )
        warehouse.append(history, df.join(existing_df, [key, "load_date"], "anti"))

    if report.loaded:
        table_specs = zip(
            (PRODUCT_SNAPSHOTS, VARIANT_SNAPSHOTS),
            ("spu_id", "sku_id"),
            current_dfs,
            snapshots,
        )
        run_concurrently(
            warehouse.spark, (partial(archive_table, *spec) for spec in table_specs)
        )
        warehouse.replace(dict(zip((PRODUCTS, VARIANTS), latest)))
    return report


def merge_exports(warehouse: Warehouse) -> MergeReport:
    """Upsert all dated exports into the stored variants, and quarantine rows with a missing id."""
    raw_df = warehouse.read(EXPORT_ROWS)
    # Safe to broadcast: there is at most one file per calendar day.
    incoming_df = exports.clean_export(raw_df).join(
        broadcast(exports.dated_files(raw_df)), "file_name"
    )
    merged_df = catalog.upsert_variants(
        warehouse.read(VARIANTS, missing_ok=True), incoming_df
    )
    warehouse.replace(
        {
            MERGED_VARIANTS: merged_df,
            QUARANTINED_ROWS: incoming_df.filter(~catalog.has_keys()),
        }
    )

    def count_action(action: str) -> Column:
        return count_if(col("action") == action)

    counts = collect_scalars(
        actions=warehouse.read(MERGED_VARIANTS).agg(
            array(*map(count_action, ("inserted", "updated", "kept")))
        ),
        quarantined=warehouse.read(QUARANTINED_ROWS).groupBy().count(),
    )
    report = MergeReport(*counts["actions"], counts["quarantined"])
    log.info("%s", report)
    return report


def store_variant_layouts(
    warehouse: Warehouse, dfs_by_layout: Mapping[str, DataFrame]
) -> DataFrame:
    """Append variants with different schemas to the variant history, once per layout name, and return that table.

    Each DataFrame is written with only its own columns. Missing columns are read as null, so older files
    need no rewrite when a column is added.
    """

    def append_layout(name: str) -> None:
        df = dfs_by_layout[name].withColumn("layout", lit(name))
        warehouse.append(
            VARIANT_HISTORY.without(*set(VARIANT_HISTORY.columns) - set(df.columns)),
            df,
            name,
        )

    run_concurrently(
        warehouse.spark, (partial(append_layout, name) for name in dfs_by_layout)
    )
    return warehouse.read(VARIANT_HISTORY)


def _replay_exports(
    warehouse: Warehouse, since: date
) -> tuple[BackfillReport, list[DataFrame], list[DataFrame]]:
    """Replay the exports dated ``since`` or later. Return the report, the products and variants, and their snapshots.

    Each load would archive the previous export, so all loads are done in one pass: the last valid export
    becomes the catalog, and each earlier one becomes a snapshot with the date of the next valid export.
    """
    raw_df = warehouse.read(EXPORT_ROWS)
    # Safe to collect: there is at most one row per calendar day.
    files = exports.filter_dated_files(key_violations(raw_df)).collect()
    files = sorted(
        (file for file in files if file.load_date >= since),
        key=lambda file: file.load_date,
    )
    accepted = [
        Export(file.file_name, file.load_date) for file in files if file.loadable
    ]
    rejected = (file for file in files if not file.loadable)
    report = BackfillReport(
        [file.file_name for file in accepted],
        {
            file.file_name: _format_key_violations(
                file.file_name, file.missing_keys, file.repeated_ids
            )
            for file in rejected
        },
        accepted[-1] if accepted else None,
    )
    for reason in report.refused.values():
        log.warning("refused: %s", reason)
    snapshot_dates = {
        file.file_name: next_file.load_date for file, next_file in pairwise(accepted)
    }
    file_dates = pa.table(
        {
            "file_name": pa.array(report.loaded, pa.string()),
            "created_at": pa.array([file.load_date for file in accepted], pa.date32()),
            "load_date": pa.array(map(snapshot_dates.get, report.loaded), pa.date32()),
        }
    )
    dates_df = broadcast(warehouse.spark.createDataFrame(file_dates))

    def load_exports(file_names: list[str]) -> list[DataFrame]:
        clean_df = exports.clean_export(
            raw_df.filter(col("file_name").isin(file_names))
        )
        return [
            df.join(dates_df, "file_name")
            for df in (exports.deduplicate_products(clean_df), _to_variants(clean_df))
        ]

    return report, load_exports(report.loaded[-1:]), load_exports(report.loaded[:-1])


def _write_variants(
    draft: StagedWrite, variants: DataFrame, enriched: bool
) -> tuple[Coverage, SizeReport | None]:
    """Stage the variants, observing size coverage during the write, plus enrichment counts if ``enriched``."""
    coverage = catalog.size_coverage_aggregates()
    flags = {flag.name: count_if(flag.name) for flag in fields(SizeReport) if enriched}
    observed_df, get_counts = observe_metrics(variants, **coverage, **flags)
    draft.write(VARIANTS, observed_df)
    return Coverage(*map(get_counts().get, coverage)), (
        SizeReport(*map(get_counts().get, flags)) if enriched else None
    )


def _find_new_snapshots(
    warehouse: Warehouse, table: Table, history: Table, key: str, load_date: date
) -> DataFrame:
    return catalog.new_snapshots(
        *warehouse.read_together(table, history, missing_ok=True), key, load_date
    )


def _to_variants(clean_df: DataFrame) -> DataFrame:
    """Convert cleaned export rows to variants with unpopulated size columns."""
    return catalog.with_size_columns(
        clean_df.select(*VARIANTS.without(*SIZE_COLUMNS, "created_at").columns)
    )


def _format_key_violations(
    file_name: str, missing_keys: int, duplicate_ids: int
) -> str:
    return f"{file_name} has {missing_keys} lines without an id or status and {duplicate_ids} repeats of a sku_id"

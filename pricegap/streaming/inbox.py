"""Streaming job that maintains one catalog per download folder as workbooks arrive.

Each micro-batch appends the products and variants of the workbooks that replace a folder's catalog, and then the
validation results for all workbooks it read. Readers use those results as a commit log, so a folder's two tables change
atomically, other folders are unaffected, and a partially written batch is never visible.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count_if,
    desc,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    size,
    when,
)

from pricegap.functions.exports import folder_of, passes_rules
from pricegap.operators.exports import clean_export, deduplicate_products
from pricegap.operators.integrity import key_violations
from pricegap.operators.skew import first_per_key, skew_join
from pricegap.session import cached, run_concurrently
from pricegap.sources.inbox import stream_workbooks
from pricegap.sources.tables import INBOX_LOADS, INBOX_PRODUCTS, INBOX_VARIANTS
from pricegap.sources.warehouse import Warehouse
from pricegap.sources.workbooks import to_export_rows, get_non_empty_rows
from pricegap.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    format_batch_name,
    run_stream,
)

log = logging.getLogger(__name__)

_CATALOG_TABLES = (INBOX_PRODUCTS, INBOX_VARIANTS)
_LOAD_KEY = ["path", "batch_id"]


def stream_inbox(
    warehouse: Warehouse,
    folder: str,
    first: date | None = None,
    last: date | None = None,
    config: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run :func:`maintain_catalogs` on the workbooks under ``folder`` dated from ``first`` through ``last``."""
    return maintain_catalogs(
        warehouse, stream_new_workbooks(warehouse, folder, first, last, config), config
    )


def stream_new_workbooks(
    warehouse: Warehouse,
    folder: str,
    first: date | None = None,
    last: date | None = None,
    config: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Return a stream of the workbooks not yet processed for the warehouse's catalogs."""
    listings_dir = f"{warehouse.stream_checkpoint(INBOX_LOADS)}/listings"
    return stream_workbooks(
        warehouse.spark, folder, listings_dir, first, last, config.files_per_batch
    )


def maintain_catalogs(
    warehouse: Warehouse,
    workbooks_df: DataFrame,
    config: StreamConfig = AVAILABLE_NOW,
    prune_every: int = 50,
) -> DataFrame:
    """Update each folder's catalog from its latest valid workbook, and return :func:`read_catalog_variants`.

    A workbook is rejected if it is unreadable, lacks a header, or violates the catalog's key constraints. Rejections do
    not block other workbooks, and neither rejected nor late-arriving older workbooks replace a catalog. Rows of
    superseded catalogs are pruned every ``prune_every`` batches.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (batch_id + 1) % prune_every == 0:
            warehouse.replace(
                dict(zip(_CATALOG_TABLES, read_folder_catalogs(warehouse)))
            )
        with cached(batch_df):
            raw_df = to_export_rows(get_non_empty_rows(batch_df), file_name=col("path"))
            with cached(
                _validate_workbooks(batch_df, raw_df).withColumn(
                    "batch_id", lit(batch_id).cast("bigint")
                )
            ) as validation_df:
                all_loads_df = warehouse.read(INBOX_LOADS, missing_ok=True).unionByName(
                    validation_df
                )
                new_loads_df = _get_latest_valid_loads(all_loads_df).filter(
                    col("batch_id") == batch_id
                )
                new_loads_df, clean_df = new_loads_df.withColumn(
                    "file_name", col("path")
                ), clean_export(raw_df)
                catalog_dfs = (
                    skew_join(df, new_loads_df, "file_name")
                    for df in (deduplicate_products(clean_df), clean_df)
                )
                writes = [
                    partial(warehouse.append, *pair, format_batch_name(batch_id))
                    for pair in zip(_CATALOG_TABLES, catalog_dfs)
                ]
                run_concurrently(warehouse.spark, writes)
                saved_df = warehouse.append(
                    INBOX_LOADS, validation_df, format_batch_name(batch_id)
                )
        if rejected_count := saved_df.filter(isnotnull("refusal")).count():
            log.warning(
                "%d workbooks were refused; the reasons are in %s",
                rejected_count,
                warehouse.location(INBOX_LOADS),
            )

    run_stream(workbooks_df, warehouse, INBOX_LOADS, write_batch, config, polled=True)
    return read_catalog_variants(warehouse)


def read_folder_catalogs(warehouse: Warehouse) -> list[DataFrame]:
    """Read the current products and variants of every folder."""
    loads_df, *catalog_dfs = warehouse.read_together(
        INBOX_LOADS, *_CATALOG_TABLES, missing_ok=True
    )
    return [
        skew_join(
            df, _get_latest_valid_loads(loads_df).select(*_LOAD_KEY), _LOAD_KEY, "semi"
        )
        for df in catalog_dfs
    ]


def read_catalog_variants(warehouse: Warehouse) -> DataFrame:
    """Read every folder's current variants, joined with their product attributes."""
    products_df, variants_df = read_folder_catalogs(warehouse)
    return skew_join(
        variants_df, products_df.drop("load_date", *_LOAD_KEY), ["folder", "spu_id"]
    ).drop("batch_id")


def read_rejected_workbooks(warehouse: Warehouse) -> DataFrame:
    """Return the workbooks whose latest download was rejected, with the rejection reason."""
    latest_df = first_per_key(
        warehouse.read(INBOX_LOADS, missing_ok=True), "path", desc("batch_id")
    )
    return latest_df.filter(isnotnull("refusal")).select("path", "load_date", "refusal")


def _get_latest_valid_loads(loads_df: DataFrame) -> DataFrame:
    return first_per_key(
        loads_df.filter(isnull("refusal")),
        "folder",
        desc("load_date"),
        "path",
        desc("batch_id"),
    )


def _validate_workbooks(parsed_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return each workbook's valid row count and a ``refusal`` listing its validation errors, or null if none."""

    def format_error(count: Column, template: str, detail: Column) -> Column:
        return when(count > 0, format_string(template, detail))

    parse_error, missing_headers, missing_keys, duplicate_ids = map(
        col, ("problem", "missing_headers", "missing_keys", "repeated_ids")
    )
    errors = concat_ws(
        "; ",
        format_error(length(parse_error), "unreadable: %s", parse_error),
        format_error(
            size(missing_headers),
            "headers missing: %s",
            array_join(missing_headers, ", "),
        ),
        format_error(missing_keys, "%d lines without an id or status", missing_keys),
        format_error(duplicate_ids, "%d repeats of a sku_id", duplicate_ids),
    )
    valid_counts_df = raw_df.groupBy("file_name").agg(
        count_if(passes_rules()).alias("rows_kept")
    )
    metrics_df = (
        key_violations(raw_df)
        .join(valid_counts_df, "file_name")
        .withColumnRenamed("file_name", "path")
    )
    files_df = (
        parsed_df.filter(isnull("row_no"))
        .join(metrics_df, "path", "left")
        .fillna(0, "rows_kept")
    )
    rejection_reason = nullif(errors, lit("")).alias("refusal")
    return files_df.select(
        folder_of("path").alias("folder"),
        "path",
        "load_date",
        "rows_kept",
        rejection_reason,
    )

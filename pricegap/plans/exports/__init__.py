"""Queries on the marketplace's exports before they are loaded."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pricegap.operators import (
    crawls,
    dependencies,
    exports,
    integrity,
    profiling,
    sketches,
)
from pricegap.sources import workbooks
from pricegap.sources.tables import (
    CATALOG_PAGES,
    EXPORT_FILES,
    EXPORT_ROWS,
    METRIC_COLUMNS,
)
from pricegap.sources.warehouse import Source, read, read_as_stored

# Defaults for the queries that depend on a reference time or on seller-specific settings.
FRESH_AT = datetime(2025, 4, 2, 12)
WANTED_BRANDS = (
    "zorvane",
    "KELVORN KIDS",
    "Fenwyra",
    "osker",
    "Osker Ridge",
    "évrillon",
    "Nowhere Made",
)


def workbook_layout(spark: SparkSession, source: Source) -> DataFrame:
    """Report each stored workbook's sheets, size and missing headers to detect layout changes."""
    return workbooks.inspect_workbook_layouts(read(spark, source, EXPORT_FILES))


def catalog_pages_flatten(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten each crawl of the paginated product list into its items, in list order."""
    return crawls.flatten_pages(read(spark, source, CATALOG_PAGES))


def export_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Return the export rows that pass cleaning, with prices and sales parsed as numbers."""
    return exports.clean_export(read(spark, source, EXPORT_ROWS))


def products_dedup(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate each export's products, keeping the first cleaned row per product."""
    return exports.deduplicate_products(export_clean(spark, source))


def export_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the additions, removals and price changes in each dated export."""
    return exports.daily_differences(read(spark, source, EXPORT_ROWS))


def cleaning_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows dropped by each cleaning rule, per export."""
    return profiling.cleaning_funnel(read(spark, source, EXPORT_ROWS))


def constraint_check(spark: SparkSession, source: Source) -> DataFrame:
    """Report each export's catalog constraint violations and which of them would block its load."""
    return integrity.constraint_violations(read(spark, source, EXPORT_ROWS))


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the types, nulls and distinct values of all export columns, including those that are never loaded."""
    return profiling.column_profile(read_as_stored(spark, source, EXPORT_ROWS))


def approx_column_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct count of every column in each export, in a single scan."""
    raw_df = read_as_stored(spark, source, EXPORT_ROWS)
    return sketches.column_cardinality(
        raw_df, "file_name", raw_df.drop("file_name", "row_no").columns
    )


def value_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count each export's usable rows by brand and by category."""
    return profiling.value_distribution(read(spark, source, EXPORT_ROWS))


def top_sales_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 30 most frequent sales labels, to check which ones pass the sales filter."""
    return profiling.top_sales_labels(read(spark, source, EXPORT_ROWS))


def export_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first three rows of each export."""
    preview_cols = (
        "spu_id",
        "sku_id",
        "style_id",
        "item_name",
        "brand",
        "primary_cat",
        "size_spec",
        *METRIC_COLUMNS,
    )
    return profiling.preview(read(spark, source, EXPORT_ROWS)).select(
        "file_name", "position", "row_no", *preview_cols
    )


def export_dependencies(
    spark: SparkSession, source: Source, percent: int = 5
) -> DataFrame:
    """Find each export's functional dependencies and their violations, tolerating ``percent`` of cleaned rows."""
    cleaned_df = exports.clean_export(read(spark, source, EXPORT_ROWS))
    return dependencies.find_approximate_dependencies(
        cleaned_df, "file_name", cleaned_df.drop("file_name", "row_no").columns, percent
    )

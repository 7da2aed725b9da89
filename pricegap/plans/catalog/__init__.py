"""Queries that load, validate and profile the stored catalog."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricegap.jobs import catalog as jobs
from pricegap.jobs.verification import check_content
from pricegap.operators import catalog, integrity
from pricegap.operators.worklist import TRADED_CATEGORY
from pricegap.sources.tables import (
    EXPORT_ROWS,
    METRIC_COLUMNS,
    OBSERVATIONS,
    OFFER_LOG,
    PICK_LOG,
    PRICE_HISTORY,
    PRODUCT_ATTRIBUTES,
    PRODUCT_SNAPSHOTS,
    PRODUCTS,
    SIZE_COLUMNS,
    VARIANT_SNAPSHOTS,
    VARIANTS,
)
from pricegap.sources.warehouse import Source, Warehouse, read, read_as_stored

# Defaults for the queries that take a date.
ARCHIVE_DATE = date(2025, 3, 28)
PAST_DATE = date(2025, 3, 25)

# Foreign key constraints as (child table, key column, parent table).
FOREIGN_KEYS = (
    (VARIANTS, "spu_id", PRODUCTS),
    (PICK_LOG, "spu_id", PRODUCTS),
    (PRICE_HISTORY, "spu_id", PRODUCTS),
    (VARIANT_SNAPSHOTS, "sku_id", VARIANTS),
    (OBSERVATIONS, "sku_id", VARIANTS),
    (PICK_LOG, "goods_no", OFFER_LOG),
)


def catalog_load(spark: SparkSession, source: Source) -> DataFrame:
    """Load the latest export and return the resulting catalog, which is unchanged if the load is rejected."""
    warehouse = Warehouse.scratch(spark, source)
    jobs.load_catalog(warehouse)
    product_cols = ("spu_id", "style_id", "item_name", "brand", "primary_cat")
    return catalog.with_product_attributes(
        warehouse.read(VARIANTS), warehouse.read(PRODUCTS)
    ).select(
        "sku_id",
        *product_cols,
        "size_spec",
        "sku_image",
        "listing_status",
        *METRIC_COLUMNS,
        "file_name",
    )


def catalog_load_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill the catalog from all exports and return every loaded variant with the date it was replaced."""
    warehouse = Warehouse.scratch(spark, source)
    jobs.backfill_catalog(warehouse)
    loaded_df = warehouse.read(VARIANT_SNAPSHOTS).unionByName(
        warehouse.read(VARIANTS), allowMissingColumns=True
    )
    return loaded_df.select(
        "file_name",
        "sku_id",
        "spu_id",
        *METRIC_COLUMNS,
        col("load_date").alias("archived_on"),
    )


def product_snapshot_history(spark: SparkSession, source: Source) -> DataFrame:
    """Load all pending exports, reload the latest one and return the resulting product snapshots."""
    warehouse = Warehouse.scratch(spark, source)
    if latest_export := jobs.catch_up_catalog(warehouse).newest:
        jobs.ExportLoader(warehouse, latest_export).finish()
    snapshots_df = warehouse.read(PRODUCT_SNAPSHOTS, missing_ok=True)
    return snapshots_df.select("spu_id", "load_date", *PRODUCT_ATTRIBUTES, "file_name")


def catalog_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert all dated exports into the variants and return each variant with its merge action."""
    warehouse = Warehouse.scratch(spark, source)
    jobs.merge_exports(warehouse)
    merged_df = warehouse.read(jobs.MERGED_VARIANTS)
    return merged_df.select(
        "sku_id",
        "spu_id",
        "size_spec",
        "size_kr",
        *METRIC_COLUMNS,
        "file_name",
        "action",
    )


def size_enrichment(spark: SparkSession, source: Source) -> DataFrame:
    """Parse sizes from each variant's size spec and return the stored size columns."""
    warehouse = Warehouse.scratch(spark, source)
    jobs.enrich_sizes(warehouse)
    return warehouse.read(VARIANTS).select(
        "sku_id", "spu_id", "size_spec", *SIZE_COLUMNS
    )


def snapshot_archive(
    spark: SparkSession, source: Source, load_date: date = ARCHIVE_DATE
) -> DataFrame:
    """Archive the variants under ``load_date`` and return that date's snapshots, flagging new rows as ``added``."""
    warehouse = Warehouse.scratch(spark, source)
    existing_df = warehouse.read(VARIANT_SNAPSHOTS).filter(
        col("load_date") == load_date
    )
    added_df = jobs.archive_variants(warehouse, load_date)
    snapshots_df = existing_df.withColumn("added", lit(False)).unionByName(
        added_df.withColumn("added", lit(True))
    )
    return snapshots_df.select(
        "sku_id",
        "load_date",
        "spu_id",
        "size_spec",
        *METRIC_COLUMNS,
        "file_name",
        "added",
    )


def variants_as_of(
    spark: SparkSession, source: Source, day: date = PAST_DATE
) -> DataFrame:
    """Return the catalog's variants and prices as of the end of ``day``."""
    as_of_df = catalog.catalog_as_of(
        read(spark, source, VARIANTS), read(spark, source, VARIANT_SNAPSHOTS), day
    )
    return as_of_df.select(
        "sku_id", "spu_id", "size_spec", *METRIC_COLUMNS, "file_name"
    )


def variant_schema_evolve(spark: SparkSession, source: Source) -> DataFrame:
    """Write variants from before and after the size columns were added, and read them back as one table."""
    dfs_by_layout = {
        "old": read_as_stored(spark, source, VARIANT_SNAPSHOTS),
        "new": read_as_stored(spark, source, VARIANTS),
    }
    merged_df = jobs.store_variant_layouts(Warehouse.scratch(spark), dfs_by_layout)
    return merged_df.select(
        "sku_id",
        "load_date",
        "layout",
        "spu_id",
        "size_spec",
        *SIZE_COLUMNS,
        "cn_lowest",
    )


def load_reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each export is already in the catalog, needs loading or needs reloading."""
    return integrity.reconcile(
        *(read(spark, source, table) for table in (EXPORT_ROWS, PRODUCTS, VARIANTS))
    )


def load_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the catalog's totals and the row counts of its five latest snapshots."""
    return integrity.catalog_totals(
        *(
            read(spark, source, table)
            for table in (PRODUCTS, VARIANTS, VARIANT_SNAPSHOTS)
        )
    )


def orphan_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orphaned rows for each foreign key."""
    orphan_counts = []
    for child_table, key_col, parent_table in FOREIGN_KEYS:
        child_df = read(spark, source, child_table)
        parent_df = read(spark, source, parent_table)
        orphan_counts.append(
            integrity.count_orphans(
                f"{child_table.name}.{key_col}", child_df, parent_df, key_col
            )
        )
    return reduce(DataFrame.union, orphan_counts)


def size_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the stored variants by size type."""
    return catalog.size_coverage(read(spark, source, VARIANTS))


def unsized_samples(spark: SparkSession, source: Source) -> DataFrame:
    """Return five sample variants whose size spec could not be parsed into any size."""
    return catalog.unsized_samples(
        read(spark, source, VARIANTS), read(spark, source, PRODUCTS)
    )


def unread_spec_shapes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shoe and apparel size spec pattern that cannot be parsed, with its frequency."""
    sized_categories = (TRADED_CATEGORY, *catalog.APPAREL_CATEGORIES)
    return catalog.unread_spec_shapes(
        read(spark, source, VARIANTS), read(spark, source, PRODUCTS), sized_categories
    )


def catalog_content_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return the products and variants that differ between the stored catalog and its source export."""
    return check_content(Warehouse.scratch(spark, source)).differences


def catalog_content_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the catalog's differences from each source export, with a verdict to accept or reload it."""
    return check_content(Warehouse.scratch(spark, source)).verdicts


def size_chart_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Impute Korean sizes for shoes with only a European size, using charts built from specs that list both."""
    return jobs.build_size_charts(Warehouse.scratch(spark, source))

"""Queries that run the daily pipeline."""

from collections.abc import Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricegap.functions.times import to_day
from pricegap.jobs import daily as jobs
from pricegap.jobs.catalog import CleaningReport, SizeReport
from pricegap.sources.tables import PICK_LOG
from pricegap.sources.warehouse import Source, Warehouse


def morning_report(spark: SparkSession, source: Source) -> DataFrame:
    """Load the latest export, parse sizes and return a one-row summary, or no rows if there is no export."""
    report = jobs.refresh_catalog(Warehouse.scratch(spark, source))
    cleaning_metrics, size_metrics = (
        [field.name for field in fields(report_cls)]
        for report_cls in (CleaningReport, SizeReport)
    )
    metrics = (
        *cleaning_metrics,
        "variants_archived",
        "products_archived",
        "variant_count",
        *size_metrics,
        "unsized",
    )
    return _report_to_dataframe(spark, report, metrics)


def daily_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Run the daily ingest and return its totals as one row, or no rows if there is no export."""
    catalog_metrics = ("product_count", "variant_count", "kr_sized", "apparel_sized")
    lookup_metrics = ("styles_due", "found_count", "in_stock_count", "marker_count")
    return _report_to_dataframe(
        spark,
        jobs.run_ingest(Warehouse.scratch(spark, source)),
        catalog_metrics + lookup_metrics,
    )


def daily_run(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest, pick and publish, then return the day's picks, or no rows if the export is missing or rejected."""
    report = jobs.run_day(Warehouse.scratch(spark, source))
    if report.errors:
        raise ExceptionGroup("the daily run broke down", report.errors)
    picks_df = report.pick.picks if report.pick else PICK_LOG.empty(spark)
    item_cols = (
        "sku_id",
        "spu_id",
        "style_id",
        "brand",
        "item_name",
        "size_kr",
        "cn_lowest",
        "est_payout",
    )
    offer_cols = (
        "offer_price",
        "goods_no",
        "offer_name",
        "margin",
        "cn_margin",
        "cn_margin_pct",
    )
    return picks_df.select(
        *item_cols, *offer_cols, to_day("snapshot_at").alias("snap_date")
    )


def _report_to_dataframe(
    spark: SparkSession, report: jobs.IngestReport, figures: Sequence[str]
) -> DataFrame:
    """Flatten a report into its file name, action and the metrics named in ``figures``. Missing metrics are null."""
    report_values = asdict(report)
    for subreport in filter(None, (report.cleaning, report.archived, report.sizes)):
        report_values |= asdict(subreport)
    column_types = {
        "file_name": "string",
        "action": "string",
        **dict.fromkeys(figures, "bigint"),
    }
    columns = (
        lit(report_values.get(name)).cast(data_type).alias(name)
        for name, data_type in column_types.items()
    )
    return spark.range(1 if report.file_name else 0, numPartitions=1).select(*columns)

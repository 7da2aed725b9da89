"""Streaming job that cleans export rows as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pricegap.operators.exports import clean_export
from pricegap.sources.tables import CLEAN_ROWS, EXPORT_ROWS, LOAD_COUNTS
from pricegap.sources.warehouse import Warehouse
from pricegap.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    read_source_stream,
    format_batch_name,
    run_stream,
)


def stream_exports(
    warehouse: Warehouse, pace: StreamConfig = AVAILABLE_NOW
) -> DataFrame:
    """Append the cleaned rows of every incoming file exactly once, and return the load counts per export."""

    def write_batch(raw_df: DataFrame, batch_id: int) -> None:
        clean_df = warehouse.append(
            CLEAN_ROWS, clean_export(raw_df), format_batch_name(batch_id)
        )
        warehouse.append(
            LOAD_COUNTS,
            _count_batch_rows(raw_df, clean_df),
            format_batch_name(batch_id),
        )

    run_stream(
        read_source_stream(warehouse, EXPORT_ROWS, pace),
        warehouse,
        LOAD_COUNTS,
        write_batch,
        pace,
    )
    return read_load_counts(warehouse)


def read_load_counts(warehouse: Warehouse) -> DataFrame:
    """Sum the load counts per export across all batches. The counts are additive, so the stream can be stateless."""
    totals = (
        F.sum(name).alias(name) for name in LOAD_COUNTS.without("file_name").columns
    )
    return (
        warehouse.read(LOAD_COUNTS, missing_ok=True).groupBy("file_name").agg(*totals)
    )


def _count_batch_rows(raw_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Compute a batch's load counts per file. Cleaned rows are counted from storage to avoid parsing them twice."""
    metrics_df = clean_df.groupBy("file_name").agg(
        count("*").alias("rows_kept"),
        count("cn_lowest").alias("priced_rows"),
        F.sum("cn_lowest").alias("cn_lowest_sum"),
        F.sum("total_sales").alias("total_sales_sum"),
    )
    return (
        raw_df.groupBy("file_name")
        .agg(count("*").alias("rows_read"))
        .join(metrics_df, "file_name", "left")
        .fillna(0)
    )

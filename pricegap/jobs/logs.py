"""Maintenance jobs for the log tables, which grow through many small appends."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from pricegap.functions.records import coalesce_zero
from pricegap.functions.times import to_day
from pricegap.sources.tables import ALERTS, OFFER_LOG, PICK_LOG, PRICE_HISTORY, Table
from pricegap.sources.warehouse import Warehouse

# The log tables that contain prices, mapped to their id and price columns.
PRICED_LOGS = {
    OFFER_LOG: ("seq", "price"),
    PICK_LOG: ("pick_id", "offer_price"),
    PRICE_HISTORY: ("seq", "offer_price"),
}


def compact_logs(
    warehouse: Warehouse, tables: Sequence[Table] = (*PRICED_LOGS, ALERTS)
) -> None:
    """Compact each log table so that each day's file count scales with its size. Concurrent appends are safe."""
    for table in tables:
        warehouse.compact(table)


def compute_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, id range and price sum per log and day. Compaction does not change these totals."""

    def aggregate_by_day(table: Table, id_col: str, price_col: str) -> DataFrame:
        group_cols = lit(table.name).alias("log_name"), to_day(table.dated_by).alias(
            "log_date"
        )
        return (
            warehouse.read(table, missing_ok=True)
            .groupBy(*group_cols)
            .agg(
                count("*").alias("row_count"),
                F.min(id_col).alias("first_id"),
                F.max(id_col).alias("last_id"),
                coalesce_zero(F.sum(price_col)).alias("price_sum"),
            )
        )

    return reduce(
        DataFrame.union,
        (aggregate_by_day(table, *columns) for table, columns in PRICED_LOGS.items()),
    )

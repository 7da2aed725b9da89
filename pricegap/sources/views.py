"""Materialized views over log tables, refreshed incrementally from new batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricegap.sources.tables import Table
from pricegap.sources.warehouse import Batch, Source, Warehouse, get_batch_names

DataFrameFilter = Callable[[DataFrame], DataFrame]


def all_rows(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class MaterializedView:
    """The materialized result of applying ``summarise`` to all rows of ``log``.

    ``summarise`` must accept its own output as well as log rows, and be associative and commutative (e.g. latest row
    per key). The view is stored under the names of the log batches it covers, so new data is detected by batch name
    rather than by timestamp or sequence number. As a result, late-arriving rows are included, a refresh can be safely
    interrupted at any point, and log compaction does not affect the view.

    A refresh appends the aggregate of the unprocessed batches. After ``fold_every`` appends, the view is compacted into
    one batch. Each file is sorted by the table's first column, so filters on that column can skip Parquet pages.
    """

    table: Table
    log: Table
    summarise: Callable[[DataFrame], DataFrame]
    fold_every: int = 48

    def refresh(
        self,
        warehouse: Warehouse,
        missing_ok: bool = False,
        logged: list[Batch] | None = None,
        only: DataFrameFilter = all_rows,
    ) -> DataFrame:
        """Apply new log batches and return the view. Rebuild it if a processed batch is no longer in the log.

        Pass the log's batches as ``logged`` if they have already been listed. ``only`` filters the keys to return and
        is applied before the stored rows are merged.
        """
        logged = logged or warehouse.batches(self.log)
        view_batches = warehouse.batches(self.table)
        log_names = get_batch_names(logged)
        processed_names = get_batch_names(view_batches)
        if not log_names:
            return only(self.summarise(warehouse.read(self.log, missing_ok)))
        if processed_names < log_names and 0 < len(view_batches) < self.fold_every:
            delta_df = warehouse.read_batches(
                self.log, logged, log_names - processed_names
            )
            warehouse.append(
                self.table,
                self._sorted(self.summarise(delta_df)),
                log_names - processed_names,
            )
        elif processed_names != log_names:
            warehouse.replace(
                {
                    self.table: self._sorted(
                        self._caught_up(warehouse, logged, view_batches)
                    )
                },
                log_names,
            )
        view_batches = warehouse.batches(self.table)
        view_df = only(
            warehouse.read_batches(
                self.table, view_batches, get_batch_names(view_batches)
            )
        )
        return view_df if len(view_batches) == 1 else self.summarise(view_df)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the same result as :meth:`refresh` without writing, for jobs that do not maintain the view."""
        view_batches = warehouse.batches(self.table)
        if not view_batches:
            return self.summarise(warehouse.read(self.log))
        return self._caught_up(warehouse, warehouse.batches(self.log), view_batches)

    def of(self, spark: SparkSession, source: Source) -> DataFrame:
        """Read the view from any query source. An input directory stores no view, so its full log is aggregated."""
        return (
            self.read(source)
            if isinstance(source, Warehouse)
            else self.summarise(self.log.read(spark, source))
        )

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(next(iter(self.table.columns)))

    def _caught_up(
        self, warehouse: Warehouse, logged: list[Batch], view_batches: list[Batch]
    ) -> DataFrame:
        log_names = get_batch_names(logged)
        reusable_names = (
            get_batch_names(view_batches)
            if get_batch_names(view_batches) <= log_names
            else frozenset()
        )
        delta_df = self.table.conform(
            self.summarise(
                warehouse.read_batches(self.log, logged, log_names - reusable_names)
            )
        )
        return (
            self.summarise(
                warehouse.read_batches(self.table, view_batches, reusable_names).union(
                    delta_df
                )
            )
            if reusable_names
            else delta_df
        )

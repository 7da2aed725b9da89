"""Keyed warehouse tables that support streaming upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from pricegap.operators.skew import first_per_key
from pricegap.sources.tables import Table
from pricegap.sources.warehouse import Warehouse
from pricegap.streaming.runner import format_batch_name


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that resolves each key to its row with the highest batch ID.

    An upsert appends only the changed rows, so its cost scales with the batch rather than the table. Every
    ``compact_every`` batches, compaction removes the superseded rows.
    """

    table: Table
    keys: tuple[str, ...]
    compact_every: int = 50

    def upsert(self, warehouse: Warehouse, df: DataFrame, batch_id: int) -> None:
        updates_df = self.table.conform(df).withColumn("batch_id", lit(batch_id))
        if (batch_id + 1) % self.compact_every:
            warehouse.append(self._stored, updates_df, format_batch_name(batch_id))
        else:
            compacted_df = self._latest(
                warehouse.read(self._stored, missing_ok=True).unionByName(updates_df)
            )
            warehouse.replace({self._stored: compacted_df}, format_batch_name(batch_id))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(warehouse.read(self._stored, missing_ok=True)).drop(
            "batch_id"
        )

    @property
    def _stored(self) -> Table:
        return self.table.plus(batch_id="bigint")

    def _latest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, desc("batch_id"))

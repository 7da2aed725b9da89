"""Determine which products a monitor cycle has to compare.

After a completed cycle, every watched key matches its saved state. While the catalog is unchanged, the two can only
diverge through a new lookup of the key's style or a new row in its price history. Each cycle therefore records the
batches it has processed, and the next one compares only the products affected by unprocessed batches.

These progress markers are stored as the batch names of ``watched_products``. If any marker refers to something that
does not exist, such as a replaced catalog or a history batch that an interrupted cycle never wrote, the cycle falls
back to a full comparison.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pricegap.functions.text import style_key
from pricegap.jobs.layout import get_catalog_fingerprint
from pricegap.operators.skew import skew_join
from pricegap.session import materialize
from pricegap.sources.tables import (
    OFFER_LOG,
    PRICE_HISTORY,
    PRODUCTS,
    WATCHED_PRODUCTS,
    Table,
)
from pricegap.sources.warehouse import Batch, Warehouse, get_batch_names

# Once watched_products has this many batches, a cycle runs a full comparison and compacts them into one.
FULL_EVERY = 48


@dataclass(frozen=True)
class Scope:
    """The products to compare in one monitor cycle.

    ``touched`` holds the ``spu_id`` and ``style_key`` of the affected products, or is None for a full comparison.
    ``logged`` lists the batches of both logs at the start of the cycle, and ``unsettled`` the markers to commit.
    """

    warehouse: Warehouse
    logged: dict[Table, list[Batch]]
    unsettled: frozenset[str]
    touched: DataFrame | None = None

    @classmethod
    def of_next_cycle(cls, warehouse: Warehouse) -> "Scope":
        """Build the scope of the next cycle.

        Inputs are listed before they are read, so data arriving mid-cycle is picked up by the following cycle.
        """
        log_batches = {
            log: warehouse.batches(log) for log in (OFFER_LOG, PRICE_HISTORY)
        }
        available = frozenset(
            _batch_marker(log, name)
            for log, batches in log_batches.items()
            for name in get_batch_names(batches)
        )
        available |= {f"catalog.{get_catalog_fingerprint(warehouse)}"}
        state_batches = warehouse.batches(WATCHED_PRODUCTS)
        processed = get_batch_names(state_batches)
        if not (0 < len(state_batches) < FULL_EVERY and processed <= available):
            return cls(warehouse, log_batches, available)

        def read_unprocessed(log: Table) -> DataFrame:
            unprocessed = [
                name
                for name in get_batch_names(log_batches[log])
                if _batch_marker(log, name) not in processed
            ]
            return warehouse.read_batches(log, log_batches[log], unprocessed)

        affected = find_affected_products(
            warehouse.read(PRODUCTS),
            read_unprocessed(OFFER_LOG),
            read_unprocessed(PRICE_HISTORY),
        )
        # With no new batches, skip materializing so the optimizer sees an empty relation and prunes the cycle's scans.
        return cls(
            warehouse,
            log_batches,
            available - processed,
            affected if processed == available else materialize(affected),
        )

    def of_products(self, rows: DataFrame) -> DataFrame:
        return self._narrowed(rows, "spu_id")

    def of_styles(self, rows: DataFrame) -> DataFrame:
        return self._narrowed(rows, "style_key")

    def keys_outside(self) -> int:
        """Count the watched keys that are out of scope, and so known to be unchanged."""
        if self.touched is None:
            return 0
        unaffected = skew_join(
            self.warehouse.read(WATCHED_PRODUCTS),
            self.touched.select("spu_id"),
            "spu_id",
            "anti",
        )
        return unaffected.agg(F.sum("key_count")).first()[0] or 0

    def settle(self, compared: DataFrame, history_batch: str | None) -> None:
        """Commit the progress markers and update the in-scope key counts from ``compared``.

        ``history_batch`` names the price history batch for this cycle's changes, if any.
        """
        markers = self.unsettled | (
            {_batch_marker(PRICE_HISTORY, history_batch)} if history_batch else set()
        )
        keys = compared.select("spu_id", lit(1).alias("key_count"))
        if self.touched is None:
            self.warehouse.replace({WATCHED_PRODUCTS: _sum_key_counts(keys)}, markers)
        elif markers:
            retractions = self.of_products(
                self.warehouse.read(WATCHED_PRODUCTS)
            ).select("spu_id", -col("key_count"))
            self.warehouse.append(
                WATCHED_PRODUCTS, _sum_key_counts(keys.union(retractions)), markers
            )

    def _narrowed(self, rows: DataFrame, key: str) -> DataFrame:
        """Filter ``rows`` to the scope with a semi join on ``key``.

        The affected products are materialized, so Spark can choose a broadcast or shuffle join from their size.
        """
        return (
            rows
            if self.touched is None
            else skew_join(rows, self.touched.select(key).distinct(), key, "semi")
        )


def find_affected_products(
    products: DataFrame, lookups: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the products that have a successful style lookup in ``lookups`` or a row in ``history``."""
    product_keys = products.select("spu_id", style_key())
    matched = skew_join(
        product_keys,
        lookups.filter("found").select(style_key()).distinct(),
        "style_key",
        "semi",
    )
    return matched.union(
        skew_join(product_keys, history.select("spu_id").distinct(), "spu_id", "semi")
    ).distinct()


def _sum_key_counts(keys: DataFrame) -> DataFrame:
    return (
        keys.groupBy("spu_id")
        .agg(F.sum("key_count").alias("key_count"))
        .filter("key_count != 0")
    )


def _batch_marker(log: Table, batch: str) -> str:
    return f"{log.name}.{batch}"

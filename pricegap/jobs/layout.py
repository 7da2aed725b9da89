"""A bucketed copy of the catalog, for jobs that repeatedly join it to the offers.

The catalog changes once a day, but the monitor joins it every half hour. Bucketing incurs that shuffle only once.
The copy is optional: if it is missing or stale, the same rows are read from the unbucketed tables.
"""

import logging
from dataclasses import asdict, dataclass, replace
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline

from pricegap.functions.records import make_struct
from pricegap.operators.picks import (
    join_shards_to_offers,
    join_variants_to_offers,
    shard_catalog,
)
from pricegap.session import get_shuffle_partitions
from pricegap.sources.tables import (
    CATALOG_LAYOUT,
    PRODUCTS,
    SHARDED_PRODUCTS,
    SHARDED_VARIANTS,
    VARIANTS,
    Table,
)
from pricegap.sources.views import DataFrameFilter, all_rows
from pricegap.sources.warehouse import Warehouse, get_batch_names

log = logging.getLogger(__name__)

SHARD_ROWS = 128
# Cap on a product's shards per bucket. More shards would not reduce skew any further.
_SHARDS_PER_BUCKET = 16


@dataclass(frozen=True)
class BucketLayout:
    buckets: int
    shard_rows: int
    made_from: str

    @property
    def tables(self) -> list[Table]:
        return [
            replace(table, buckets=self.buckets)
            for table in (SHARDED_PRODUCTS, SHARDED_VARIANTS)
        ]


def bucket_catalog(
    warehouse: Warehouse, buckets: int | None = None, shard_rows: int = SHARD_ROWS
) -> BucketLayout:
    """Write a bucketed copy of the catalog. ``buckets`` defaults to the session's shuffle partition count.

    A product with more than ``shard_rows`` sized variants is split across several buckets.
    """
    # Take the fingerprint before reading, so that a concurrent load leaves the copy marked as stale.
    fingerprint = get_catalog_fingerprint(warehouse)
    products, variants = warehouse.read_together(PRODUCTS, VARIANTS)
    layout = BucketLayout(
        buckets or get_shuffle_partitions(variants), shard_rows, fingerprint
    )
    sharded_dfs = shard_catalog(
        products, variants, shard_rows, _SHARDS_PER_BUCKET * layout.buckets
    )
    layout_df = warehouse.spark.range(1, numPartitions=1).select(
        inline(array(make_struct(**asdict(layout))))
    )
    warehouse.replace(
        {**dict(zip(layout.tables, sharded_dfs)), CATALOG_LAYOUT: layout_df}
    )
    log.info("%s", layout)
    return layout


def refresh_buckets(warehouse: Warehouse) -> None:
    """Rebuild the bucketed copy if it exists and the catalog has changed."""
    layout = _read_layout(warehouse)
    if layout and layout.made_from != get_catalog_fingerprint(warehouse):
        bucket_catalog(warehouse, layout.buckets, layout.shard_rows)


def join_catalog_with_offers(
    warehouse: Warehouse, offers: DataFrame, only: DataFrameFilter = all_rows
) -> DataFrame:
    """Join each sized variant in the stored catalog to its product and its style's ``offers``.

    ``only`` filters both catalog tables by ``spu_id`` before the join.
    """
    while (
        layout := _read_layout(warehouse)
    ) and layout.made_from == get_catalog_fingerprint(warehouse):
        bucketed_dfs = warehouse.read_together(*layout.tables)
        # Recheck the layout: files written with a different bucket count would give incorrect join results.
        if layout == _read_layout(warehouse):
            return join_shards_to_offers(*map(only, bucketed_dfs), offers)
    return join_variants_to_offers(
        *map(only, warehouse.read_together(PRODUCTS, VARIANTS)), offers
    )


def get_catalog_fingerprint(warehouse: Warehouse) -> str:
    """Return a hash of the catalog's batch names, which changes whenever the catalog does. No rows are read."""
    batch_names = [
        sorted(get_batch_names(warehouse.batches(table)))
        for table in (PRODUCTS, VARIANTS)
    ]
    return sha256(repr(batch_names).encode()).hexdigest()


def _read_layout(warehouse: Warehouse) -> BucketLayout | None:
    return (
        BucketLayout(*warehouse.read(CATALOG_LAYOUT).first())
        if warehouse.exists(CATALOG_LAYOUT)
        else None
    )

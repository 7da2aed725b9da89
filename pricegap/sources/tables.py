"""Table definitions and schemas.

Monetary amounts are in whole won. Timestamps are wall-clock times in a single zone (``timestamp_ntz``), so results do
not depend on the session time zone. Columns are resolved by name, and those missing from older files are read as null.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    For log tables, ``dated_by`` is the timestamp column that the warehouse uses to partition rows by day. A bucketed
    table is hashed on ``bucket_by`` into ``buckets`` files and only supports full overwrites.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    dated_by: str | None = None
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def plus(self, **columns: str) -> Table:
        """Return a copy of this table definition with the given columns added."""
        return replace(self, columns={**self.columns, **columns})

    def without(self, *names: str) -> Table:
        """Return a copy of this table definition with the given columns dropped."""
        return replace(
            self,
            columns={
                name: dtype for name, dtype in self.columns.items() if name not in names
            },
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns from ``df``, in schema order and cast to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")

    def path(self, folder: str) -> str:
        """Return this table's path in an input directory. It may be a single Parquet file or a directory."""
        return f"{folder}/{self.name}.parquet"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return spark.read.schema(self.ddl).parquet(self.path(folder))

    def stream(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the table's existing and newly arriving files, oldest first."""
        reader = spark.readStream.schema(self.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source accepts a single file only through a glob pattern, and by default it skips
        # files more than a week older than the newest one it has seen.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{folder}/{{{self.name}.parquet}}"
        )


class StreamTable(Table):
    """A table maintained by a stream. It is tied to that stream's progress, so it is never loaded from a source."""


def _columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, dtype)


TIMESTAMP_TYPE = "timestamp_ntz"
SIZES_TYPE = "array<struct<size:string,available:boolean>>"

PRODUCT_ATTRIBUTES = ("style_id", "item_name", "brand", "primary_cat", "spu_image")
# The 30-day average resale price, the current lowest price, and the estimated seller payout.
PRICE_COLUMNS = ("avg_30_day", "cn_lowest", "est_payout")
METRIC_COLUMNS = (*PRICE_COLUMNS, "total_sales")
SIZE_COLUMNS = ("size_kr", "size_apparel")

# One row per file in the sellers' download directories.
EXPORT_FILES = Table(
    "export_files",
    {"path": "string", "modified_at": TIMESTAMP_TYPE, "content": "binary"},
)

# One row per export sheet row, keyed by file_name and row_no. Metrics are unparsed strings.
EXPORT_ROWS = Table(
    "export_rows",
    {
        "file_name": "string",
        **_columns_of_type("bigint", "row_no", "spu_id", "sku_id"),
        **_columns_of_type("string", *PRODUCT_ATTRIBUTES, "size_spec", "sku_image"),
        "listing_status": "int",
        **_columns_of_type("string", *METRIC_COLUMNS),
    },
)

# One row per JSON page of a brand's product list. May contain duplicate pages.
CATALOG_PAGES = Table(
    "catalog_pages",
    {
        "crawl_id": "bigint",
        "brand": "string",
        "page_num": "int",
        "fetched_at": TIMESTAMP_TYPE,
        "body": "string",
    },
)

# One row per export sheet row across all folders, with every cell as a string.
WORKBOOK_ROWS = Table(
    "workbook_rows",
    {
        "path": "string",
        "row_no": "bigint",
        "load_date": "date",
        **_columns_of_type(
            "string", "spu_id", *PRODUCT_ATTRIBUTES, "sku_id", "size_spec", "sku_image"
        ),
        **_columns_of_type("string", "listing_status", *METRIC_COLUMNS),
    },
)

UNREADABLE_WORKBOOKS = Table(
    "unreadable_workbooks", _columns_of_type("string", "path", "problem")
)

# One row per workbook read by the inbox stream. Those not rejected (null refusal) can become a folder's catalog.
_INBOX_LOAD_COLUMNS = {
    **_columns_of_type("string", "folder", "path"),
    "load_date": "date",
    "batch_id": "bigint",
}

INBOX_LOADS = StreamTable(
    "inbox_loads", {**_INBOX_LOAD_COLUMNS, "rows_kept": "bigint", "refusal": "string"}
)

# Products and variants from every workbook that has served as its folder's catalog.
INBOX_PRODUCTS = StreamTable(
    "inbox_products",
    {
        **_INBOX_LOAD_COLUMNS,
        "spu_id": "bigint",
        **_columns_of_type("string", *PRODUCT_ATTRIBUTES),
    },
)

INBOX_VARIANTS = StreamTable(
    "inbox_variants",
    {
        **_INBOX_LOAD_COLUMNS,
        **_columns_of_type("bigint", "sku_id", "spu_id"),
        **_columns_of_type("string", "size_spec", "sku_image"),
        "listing_status": "int",
        **_columns_of_type("bigint", *METRIC_COLUMNS),
    },
)

# Export rows that pass the cleaning rules, with parsed metrics.
CLEAN_ROWS = StreamTable(
    "clean_rows", {**EXPORT_ROWS.columns, **_columns_of_type("bigint", *METRIC_COLUMNS)}
)

# Cleaned rows excluded from a merge because of a missing id.
QUARANTINED_ROWS = Table("quarantined_rows", CLEAN_ROWS.columns)

# One row per export and micro-batch.
LOAD_COUNTS = StreamTable(
    "load_counts",
    {
        "file_name": "string",
        **_columns_of_type(
            "bigint",
            "rows_read",
            "rows_kept",
            "priced_rows",
            "cn_lowest_sum",
            "total_sales_sum",
        ),
    },
)

# One row per spu_id. Several products may share a style_id.
PRODUCTS = Table(
    "products",
    {
        "spu_id": "bigint",
        **_columns_of_type("string", *PRODUCT_ATTRIBUTES, "file_name"),
        "created_at": TIMESTAMP_TYPE,
    },
)

# One row per sku_id. Several colours of a product may share a size.
VARIANTS = Table(
    "variants",
    {
        **_columns_of_type("bigint", "sku_id", "spu_id"),
        **_columns_of_type("string", "size_spec", *SIZE_COLUMNS, "sku_image"),
        "listing_status": "int",
        **_columns_of_type("bigint", *METRIC_COLUMNS),
        "file_name": "string",
        "created_at": TIMESTAMP_TYPE,
    },
)

# A copy of the catalog bucketed for pick queries. Each product is split into shards based on its variant count.
_SHARD_COLUMNS = {"spu_id": "bigint", "shard": "int"}

SHARDED_VARIANTS = Table(
    "sharded_variants",
    {
        **_SHARD_COLUMNS,
        "sku_id": "bigint",
        "size_kr": "string",
        **_columns_of_type("bigint", *METRIC_COLUMNS),
    },
    bucket_by=tuple(_SHARD_COLUMNS),
)

SHARDED_PRODUCTS = Table(
    "sharded_products",
    {**_SHARD_COLUMNS, **_columns_of_type("string", "style_id", "brand", "item_name")},
    bucket_by=tuple(_SHARD_COLUMNS),
)

# Single row: the bucket count and shard size of the two tables above, and a digest of their source catalog batches.
CATALOG_LAYOUT = Table(
    "catalog_layout",
    {**_columns_of_type("int", "buckets", "shard_rows"), "made_from": "string"},
)

# One row per id and load_date: the rows replaced by that date's load.
PRODUCT_SNAPSHOTS = Table(
    "product_snapshots", {**PRODUCTS.columns, "load_date": "date"}, ("load_date",)
)

VARIANT_SNAPSHOTS = Table(
    "variant_snapshots", {**VARIANTS.columns, "load_date": "date"}, ("load_date",)
)

# One row per product or variant that differs between the stored catalog and its source export.
CATALOG_DIFFERENCES = Table(
    "catalog_differences",
    {
        **_columns_of_type("string", "file_name", "entity"),
        "entity_id": "bigint",
        "kind": "string",
        "changed_columns": "array<string>",
    },
)

# One row per brand and EU size, plus one cross-brand row per EU size with a null brand_key.
SIZE_CHARTS = Table(
    "size_charts",
    {
        **_columns_of_type("string", "basis", "brand_key", "eu_size", "size_kr"),
        **_columns_of_type("bigint", "votes", "pool_size"),
    },
)

# Variant rows from different schema versions, unified under the widest schema.
VARIANT_HISTORY = Table(
    "variant_history", {**VARIANT_SNAPSHOTS.columns, "layout": "string"}
)

# One row per search for a style. The html is null if the fetch failed.
SEARCH_PAGES = Table(
    "search_pages",
    {
        "lookup_id": "bigint",
        "style_id": "string",
        "fetched_at": TIMESTAMP_TYPE,
        "html": "string",
    },
)

# One row per listing visit, with the response bodies in arrival order.
OPTION_PAYLOADS = Table(
    "option_payloads",
    {
        "visit_id": "bigint",
        "goods_no": "string",
        "fetched_at": TIMESTAMP_TYPE,
        **_columns_of_type("array<string>", "options_json", "inventory_json"),
    },
)

LISTING_COLUMNS = {
    **_columns_of_type("string", "brand", "offer_link", "product_name", "goods_no"),
    **_columns_of_type("bigint", "price", "original_price", "discount_rate"),
}

_OFFER_COLUMNS = {
    "found": "boolean",
    **LISTING_COLUMNS,
    "sizes": SIZES_TYPE,
    "in_stock": "boolean",
    "updated_at": TIMESTAMP_TYPE,
}

# One row per saved lookup, ordered by seq. A lookup with no match records only the style and timestamp.
OFFER_LOG = Table(
    "offer_log",
    {"seq": "bigint", "style_id": "string", **_OFFER_COLUMNS, "lookup_id": "bigint"},
    dated_by="updated_at",
)

# One row per style_key: its latest matched lookup. updated_at is the time of its latest lookup, matched or not.
OFFERS = Table(
    "offers",
    {
        "style_key": "string",
        **_OFFER_COLUMNS,
        "found_at": TIMESTAMP_TYPE,
        "found_seq": "bigint",
    },
)

# One row per style_key: its latest matched lookup, limited to the columns that picks and the monitor need.
WATCHED_OFFERS = Table(
    "watched_offers",
    {
        "style_key": "string",
        **OFFER_LOG.without(
            "brand", "offer_link", "original_price", "discount_rate", "lookup_id"
        ).columns,
    },
)

LISTING_NAMES = Table(
    "listing_names", _columns_of_type("string", "goods_no", "product_name")
)

LIVE_OFFERS = StreamTable("live_offers", {**OFFERS.columns, "lookup_count": "bigint"})

# One row per matched search and subsequent visit.
STOCKED_LISTINGS = StreamTable(
    "stocked_listings",
    {
        **_columns_of_type("bigint", "lookup_id", "visit_id"),
        **_columns_of_type("string", "style_id", "goods_no"),
        "price": "bigint",
        "visited_at": TIMESTAMP_TYPE,
        "available_count": "int",
    },
)

# One row per hot listing: the side length of its salt grid in the stocked listings stream.
LISTING_GRIDS = StreamTable("listing_grids", {"goods_no": "string", "grid_side": "int"})

_PRICED_ITEM_COLUMNS = {
    "spu_id": "bigint",
    **_columns_of_type("string", "style_id", "brand", "item_name", "size_kr"),
    **_columns_of_type(
        "bigint", "est_payout", "cn_lowest", "avg_30_day", "total_sales", "offer_price"
    ),
    "goods_no": "string",
    "in_stock": "boolean",
}

# One row per pick and run. Legacy rows lack the columns after snapshot_at.
PICK_LOG = Table(
    "pick_log",
    {
        "pick_id": "bigint",
        **_PRICED_ITEM_COLUMNS,
        "snapshot_at": TIMESTAMP_TYPE,
        **_columns_of_type("bigint", "sku_id", "margin", "cn_margin"),
        **_columns_of_type("double", "margin_pct", "cn_margin_pct"),
        **_columns_of_type("string", "offer_name", "pick_reason"),
    },
    dated_by="snapshot_at",
)

# One row per run and brand.
PICK_SUMMARIES = Table(
    "pick_summaries",
    {
        **_columns_of_type("string", "run_id", "brand"),
        **_columns_of_type("bigint", "pick_count", "avg_offer_price", "avg_cn_lowest"),
        "avg_cn_margin_pct": "double",
    },
)

# One row per brand and day.
PICK_SKETCHES = Table(
    "pick_sketches",
    {
        "brand_key": "string",
        "snap_date": "date",
        "pick_count": "bigint",
        "sketch": "binary",
    },
)

# Dashboard tables: one row per distinct pick, day and listing name, and the daily pick counts.
FEED = Table(
    "feed",
    {
        **_PRICED_ITEM_COLUMNS,
        **_columns_of_type(
            "string", "offer_name", "snap_date", "market_link", "offer_link"
        ),
    },
    file_format="json",
)

FEED_DATES = Table(
    "feed_dates",
    {
        "snap_date": "date",
        "position": "int",
        **_columns_of_type("bigint", "pick_count", "run_count"),
    },
    file_format="json",
)

# Single row: the publish time of the accompanying feed, as YYYY-MM-DD HH:MM:SS.
FEED_STATUS = Table("feed_status", {"published_at": "string"}, file_format="json")

# One current row per variant and day on which it was observed at a profitable price.
PICK_ALERTS = StreamTable(
    "pick_alerts",
    {
        "sku_id": "bigint",
        "alert_date": "date",
        **_columns_of_type(TIMESTAMP_TYPE, "first_seen_at", "last_seen_at"),
        **_columns_of_type("bigint", "best_cn_margin", "total_sales"),
    },
)

# One row per variant and listing observed in a cycle, arriving in seq order. Rows with the same seq are duplicates.
OBSERVATIONS = Table(
    "observations",
    {
        "seq": "bigint",
        "observed_at": TIMESTAMP_TYPE,
        **_columns_of_type("bigint", "spu_id", "sku_id"),
        **_columns_of_type(
            "string", "style_id", "brand", "item_name", "size_kr", "goods_no"
        ),
        **_columns_of_type("bigint", "cn_lowest", "est_payout", "offer_price"),
        "in_stock": "boolean",
    },
)

# One row per saved state of a product and size, ordered by seq. Legacy rows lack the columns after snapshot_at.
PRICE_HISTORY = Table(
    "price_history",
    {
        "seq": "bigint",
        **_PRICED_ITEM_COLUMNS,
        "snapshot_at": TIMESTAMP_TYPE,
        **_columns_of_type("bigint", "sku_id", "prev_cn_lowest", "prev_offer_price"),
        "prev_in_stock": "boolean",
        **_columns_of_type("string", "kind", "message"),
    },
    dated_by="snapshot_at",
)

# One row per product and size in the price history: its latest state and the maximum seq across all its rows.
SAVED_STATES = Table(
    "saved_states",
    {
        "spu_id": "bigint",
        "size_kr": "string",
        "snapshot_at": TIMESTAMP_TYPE,
        **_columns_of_type("bigint", "seq", "cn_lowest", "offer_price"),
        "in_stock": "boolean",
        "goods_no": "string",
        "highest_seq": "bigint",
    },
)

# One row per product and monitor cycle that changed its watched size count. The deltas sum to the current count.
WATCHED_PRODUCTS = Table(
    "watched_products", _columns_of_type("bigint", "spu_id", "key_count")
)

# One row per price history change for which an alert has been emitted.
ALERTS = Table(
    "alerts",
    {
        **_columns_of_type("bigint", "seq", "spu_id"),
        "size_kr": "string",
        "snapshot_at": TIMESTAMP_TYPE,
        "message": "string",
    },
    dated_by="snapshot_at",
)

REPLAYED_HISTORY = Table("replayed_price_history", PRICE_HISTORY.columns)

STREAMED_HISTORY = StreamTable("streamed_price_history", PRICE_HISTORY.columns)

# One row per seq already counted in the brand window aggregates.
COUNTED_OBSERVATIONS = StreamTable(
    "counted_observations",
    {
        "seq": "bigint",
        "observed_at": TIMESTAMP_TYPE,
        "brand_key": "string",
        "in_stock": "boolean",
        "cn_margin": "bigint",
    },
)

# One row per brand, window slide interval and micro-batch.
BRAND_STEPS = StreamTable(
    "brand_steps",
    {
        "step_start": TIMESTAMP_TYPE,
        "brand_key": "string",
        **_columns_of_type(
            "bigint",
            "observation_count",
            "in_stock_count",
            "margin_sum",
            "margin_count",
        ),
    },
)

"""Catalog operators: size enrichment, snapshots and export upserts."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    regexp_replace,
    struct,
    when,
)

from pricegap.functions.exports import export_date
from pricegap.functions.records import coalesce_false
from pricegap.functions.sizes import apparel_size, kr_size
from pricegap.functions.text import fold
from pricegap.functions.times import start_of_day
from pricegap.operators.skew import first_per_key, skew_join
from pricegap.sources.tables import METRIC_COLUMNS, SIZE_COLUMNS

# Apparel sizes are extracted for APPAREL_CATEGORIES and cleared for UNSIZED_CATEGORY.
APPAREL_CATEGORIES = ("Apparel", "Women's Apparel", "Kids' Apparel")
UNSIZED_CATEGORY = "Underwear"

# False positive extracted from specs like "SIZE A/M", where the letter is a garment cut rather than a size.
_CUT_LETTER = "A"

_EXPORT_COLUMNS = (
    "spu_id",
    "size_spec",
    "sku_image",
    "listing_status",
    *METRIC_COLUMNS,
    "file_name",
)


def in_categories(categories: Iterable[str]) -> Column:
    """Check whether ``primary_cat`` is in ``categories``, ignoring case and trailing spaces."""
    return fold("primary_cat").isin([category.upper() for category in categories])


def variants_in_categories(
    variants: DataFrame, products: DataFrame, categories: Iterable[str]
) -> DataFrame:
    """Return the variants whose product is in one of the given categories."""
    return skew_join(
        variants,
        products.filter(in_categories(categories)).select("spu_id"),
        "spu_id",
        "semi",
    )


def with_size_columns(variants: DataFrame) -> DataFrame:
    """Add any size columns missing from the ``variants`` schema, filled with nulls."""
    missing_columns = [name for name in SIZE_COLUMNS if name not in variants.columns]
    return variants.withColumns(
        {name: lit(None).cast("string") for name in missing_columns}
    )


def size_extraction_columns() -> dict[str, Column]:
    """Build expressions for the updated sizes, plus flags showing which were set or cleared.

    Requires ``size_spec``, ``primary_cat`` and the existing size columns. A size that is absent from the spec
    falls back to its existing value.
    """
    parsed_kr = kr_size("size_spec")
    parsed_apparel = when(in_categories(APPAREL_CATEGORIES), apparel_size("size_spec"))
    candidate = coalesce(parsed_apparel, "size_apparel")
    should_clear = candidate.isNotNull() & coalesce_false(
        in_categories([UNSIZED_CATEGORY]) | (fold(candidate) == _CUT_LETTER)
    )
    return {
        "size_kr": coalesce(parsed_kr, "size_kr"),
        "size_apparel": when(~should_clear, candidate),
        "kr_set": parsed_kr.isNotNull(),
        "apparel_set": parsed_apparel.isNotNull(),
        "apparel_cleared": should_clear,
    }


def enrich_sizes(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Apply :func:`size_extraction_columns` to every variant."""
    categories = products.filter(
        in_categories([*APPAREL_CATEGORIES, UNSIZED_CATEGORY])
    ).select("spu_id", "primary_cat")
    joined = skew_join(with_size_columns(variants), categories, "spu_id", "left")
    return joined.withColumns(size_extraction_columns()).drop("primary_cat")


def size_coverage_aggregates() -> dict[str, Column]:
    """Build aggregates that count all variants and those with a Korean size, an apparel size, or neither."""
    return {
        "variant_count": count("*"),
        "kr_sized": count("size_kr"),
        "apparel_sized": count("size_apparel"),
        "unsized": count_if(_is_unsized()),
    }


def size_coverage(variants: DataFrame) -> DataFrame:
    """Compute :func:`size_coverage_aggregates` as a single-row DataFrame."""
    return variants.agg(
        *(agg_expr.alias(name) for name, agg_expr in size_coverage_aggregates().items())
    )


def unsized_samples(
    variants: DataFrame, products: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` unsized variants by ``sku_id``, with their product name and category."""
    unsized = variants.filter(_is_unsized()).select("sku_id", "spu_id", "size_spec")
    enriched = skew_join(
        unsized, products.select("spu_id", "item_name", "primary_cat"), "spu_id"
    )
    return (
        enriched.select("sku_id", "spu_id", "item_name", "primary_cat", "size_spec")
        .orderBy("sku_id")
        .limit(limit)
    )


def unread_spec_shapes(
    variants: DataFrame, products: DataFrame, categories: Iterable[str]
) -> DataFrame:
    """Group unparseable size specs in the given categories by pattern, with a count and an example of each.

    The pattern (``shape``) replaces each run of digits with ``9`` and each word of three or more letters with ``w``.
    """
    spec = col("size_spec")
    unparsed = variants.filter(
        spec.isNotNull() & kr_size(spec).isNull() & apparel_size(spec).isNull()
    )
    spec_pattern = regexp_replace(
        regexp_replace(spec, r"\p{L}{3,}", "w"), "[0-9]+", "9"
    )
    return (
        variants_in_categories(unparsed, products, categories)
        .groupBy(spec_pattern.alias("shape"))
        .agg(count("*").alias("variant_count"), F.min(spec).alias("example"))
    )


def _is_unsized() -> Column:
    return col("size_kr").isNull() & col("size_apparel").isNull()


def with_product_attributes(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Left join product style, name, brand and category onto the variants. Unmatched variants get nulls."""
    attributes = products.select(
        "spu_id", "style_id", "item_name", "brand", "primary_cat"
    )
    return skew_join(variants, attributes, "spu_id", "left")


def new_snapshots(
    current: DataFrame, snapshots: DataFrame, key: str, load_date: date
) -> DataFrame:
    """Return the current rows whose key has no snapshot for ``load_date`` yet, stamped with that date."""
    existing_keys = snapshots.filter(col("load_date") == load_date).select(key)
    return current.join(existing_keys, key, "anti").withColumn(
        "load_date", lit(load_date)
    )


def catalog_as_of(
    current: DataFrame, snapshots: DataFrame, as_of_date: date
) -> DataFrame:
    """Return a point-in-time view of a catalog table at the end of ``as_of_date``.

    A snapshot holds the state before the load on its date, so this reads the first snapshot strictly after
    ``as_of_date``, or the current rows if there has been no later load. Rows from exports dated after
    ``as_of_date`` are excluded, so a date before all history returns no rows.
    """
    next_load_date = (
        snapshots.filter(col("load_date") > as_of_date).agg(F.min("load_date")).scalar()
    )
    snapshot = snapshots.filter(col("load_date") == next_load_date).drop("load_date")
    as_of_rows = snapshot.unionByName(current.filter(next_load_date.isNull()))
    return as_of_rows.filter(~coalesce_false(export_date("file_name") > as_of_date))


def has_keys() -> Column:
    return col("sku_id").isNotNull() & col("spu_id").isNotNull()


def upsert_variants(variants: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert cleaned export rows that have a ``load_date``, recording each variant's outcome in ``action``.

    Uses the first row of each variant's latest export, unless the existing row comes from a more recent export.
    Existing variants keep their sizes and creation timestamps.
    """
    latest = first_per_key(
        incoming.filter(has_keys()), "sku_id", desc("load_date"), "row_no"
    )
    existing = with_size_columns(variants).withColumn("is_stored", lit(True))
    joined = existing.join(
        latest.select("sku_id", struct("load_date", *_EXPORT_COLUMNS).alias("new")),
        "sku_id",
        "full",
    )
    new, action = col("new"), col("action")
    return (
        joined.withColumn(
            "action",
            when(col("is_stored").isNull(), "inserted")
            .when(new.isNull() | (export_date("file_name") > new["load_date"]), "kept")
            .otherwise("updated"),
        )
        .withColumns(
            {
                name: when(action == "kept", col(name)).otherwise(new[name])
                for name in _EXPORT_COLUMNS
            }
        )
        .withColumn(
            "created_at",
            when(col("is_stored"), col("created_at")).otherwise(
                start_of_day(new["load_date"])
            ),
        )
        .drop("new", "is_stored")
    )

"""Pre- and post-load checks: key and length constraints, referential integrity and file reconciliation."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    every,
    inline,
    isnull,
    lit,
    octet_length,
    try_divide,
    when,
)

from pricegap.functions.exports import (
    KEY_COLUMNS,
    RECONCILE_RULES,
    has_null_key,
    passes_rules,
)
from pricegap.functions.records import coalesce_zero, make_struct
from pricegap.operators.digests import ComparisonSpec
from pricegap.operators.exports import clean_export
from pricegap.operators.skew import top_n
from pricegap.session import run_concurrently
from pricegap.sources.tables import METRIC_COLUMNS, PRODUCT_ATTRIBUTES

# Catalog column constraints. Only a violation in a key column blocks a load.
REQUIRED_COLUMNS = (*KEY_COLUMNS, "style_id", "item_name", "brand", "primary_cat")
MAX_LENGTHS = {
    "style_id": 50,
    "brand": 100,
    "primary_cat": 100,
    "item_name": 500,
    "size_spec": 500,
    "spu_image": 500,
    "sku_image": 500,
}

# Maximum difference between a file's stored variant count and expected row count before it is reloaded.
TOLERATED_ROWS = 10
TOLERATED_PERCENT = 1

# The columns loaded from an export, per entity type.
LOADED_CONTENT = {
    "product": ComparisonSpec("file_name", "spu_id", PRODUCT_ATTRIBUTES),
    "variant": ComparisonSpec(
        "file_name",
        "sku_id",
        ("spu_id", "size_spec", "sku_image", "listing_status", *METRIC_COLUMNS),
    ),
}


def constraint_violations(raw: DataFrame) -> DataFrame:
    """Count constraint violations per file, rule and column among the rows that would be loaded."""

    def count_violations(rule: str, column_name: str, is_violation: Column) -> Column:
        return make_struct(
            rule=rule,
            column_name=column_name,
            violations=count_if(col("kept") & is_violation),
        )

    # Row-level checks are aggregated map-side. Only uniqueness needs a shuffle, and it shuffles only ids.
    checks = [
        count_violations("not_null", name, isnull(name)) for name in REQUIRED_COLUMNS
    ]
    checks += [
        count_violations("max_length", name, _exceeds_length(name, limit))
        for name, limit in MAX_LENGTHS.items()
    ]
    row_checks = (
        raw.withColumn("kept", passes_rules())
        .groupBy("file_name")
        .agg(array(*checks).alias("checks"))
    )
    uniqueness = key_violations(raw).select(
        "file_name", lit("unique"), lit("sku_id"), "repeated_ids"
    )
    blocks_load = (col("violations") > 0) & col("column_name").isin(*KEY_COLUMNS)
    return (
        row_checks.select("file_name", inline("checks"))
        .union(uniqueness)
        .withColumn("blocks_load", blocks_load)
    )


def key_violations(raw: DataFrame) -> DataFrame:
    """Count null keys and duplicate ``sku_id`` values in each file's valid rows, and flag ``loadable`` files."""
    is_valid = col("kept")
    valid_sku_id = col("kept_id")
    return (
        raw.withColumn("kept", passes_rules())
        .withColumn("kept_id", when(is_valid, col("sku_id")))
        .groupBy("file_name")
        .agg(
            (count(valid_sku_id) - count_distinct(valid_sku_id)).alias("repeated_ids"),
            count_if(is_valid & has_null_key()).alias("missing_keys"),
        )
        .withColumn("loadable", (col("missing_keys") == 0) & (col("repeated_ids") == 0))
    )


def _exceeds_length(column_name: str, max_length: int) -> Column:
    """Test for more than ``max_length`` characters, short-circuiting on the constant-time byte length."""
    return (octet_length(column_name) > max_length) & (
        char_length(column_name) > max_length
    )


def count_orphans(
    relation: str, child: DataFrame, parent: DataFrame, key_column: str
) -> DataFrame:
    """Return one row counting the non-null foreign keys in ``child`` and those missing from ``parent``."""
    child_keys = child.filter(col(key_column).isNotNull()).select(
        key_column, lit(True).alias("is_use")
    )
    parent_keys = parent.select(key_column, lit(False).alias("is_use"))
    key_stats = (
        child_keys.union(parent_keys)
        .groupBy(key_column)
        .agg(count_if("is_use").alias("uses"), every("is_use").alias("is_orphan"))
    )
    return key_stats.agg(
        lit(relation).alias("relation"),
        coalesce_zero(F.sum("uses")).alias("checked_rows"),
        coalesce_zero(F.sum(when(col("is_orphan"), col("uses")))).alias("orphan_rows"),
        count_if("is_orphan").alias("orphan_keys"),
    )


def load_status(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Count the stored products and variants of each file with at least one variant in the catalog."""
    variant_counts = variants.groupBy("file_name").agg(
        count("*").alias("variants_loaded")
    )
    product_counts = products.groupBy("file_name").agg(
        count("*").alias("products_loaded")
    )
    return variant_counts.join(product_counts, "file_name", "left").fillna(
        0, "products_loaded"
    )


def load_action(expected: Column, loaded: Column) -> Column:
    """Choose a file's load action from its expected and loaded variant counts."""
    difference = F.abs(expected - loaded)
    return (
        when(loaded == 0, "load")
        .when(expected == 0, "unchecked")
        .when(
            (difference <= TOLERATED_ROWS)
            & (difference * 100 <= expected * TOLERATED_PERCENT),
            "accept",
        )
        .otherwise("reload")
    )


def reconcile(
    raw: DataFrame,
    products: DataFrame,
    variants: DataFrame,
    rules: Iterable[str] = RECONCILE_RULES,
) -> DataFrame:
    """Compare each file's count of rows passing ``rules`` with its stored variant count and choose an ``action``."""
    expected = col("expected_rows")
    loaded = col("variants_loaded")
    difference = col("difference")
    action = load_action(expected, loaded)
    return (
        raw.groupBy("file_name")
        .agg(count_if(passes_rules(rules)).alias("expected_rows"))
        .join(load_status(products, variants), "file_name", "left")
        .fillna(0, ["products_loaded", "variants_loaded"])
        .select(
            "file_name",
            "products_loaded",
            loaded,
            expected,
            F.abs(expected - loaded).alias("difference"),
        )
        .withColumns(
            {"difference_pct": try_divide(difference * 100, expected), "action": action}
        )
    )


def referenced_files(raw: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each export referenced by at least one stored variant."""
    return (
        variants.select("file_name")
        .distinct()
        .join(raw.select("file_name").distinct(), "file_name")
    )


def content_differences(
    raw: DataFrame, products: DataFrame, variants: DataFrame
) -> DataFrame:
    """Return the products and variants that differ between each file and its stored rows.

    Valid rows that share an id are deduplicated, keeping the first.
    """
    cleaned = clean_export(raw)

    def diff_entity(entity: str, stored: DataFrame) -> DataFrame:
        spec = LOADED_CONTENT[entity]
        diffs = spec.differences(
            cleaned.dropna(subset=spec.key), stored, first_by="row_no"
        )
        entity_diffs = diffs.withColumn("entity", lit(entity)).withColumnRenamed(
            spec.key, "entity_id"
        )
        return entity_diffs.select(
            "file_name", "entity", "entity_id", "kind", "changed_columns"
        )

    comparisons = [
        partial(diff_entity, "product", products),
        partial(diff_entity, "variant", variants),
    ]
    return DataFrame.union(*run_concurrently(raw.sparkSession, comparisons))


def summarize_content_differences(
    files: DataFrame, differences: DataFrame
) -> DataFrame:
    """Count differing products and variants per checked file; ``action`` is ``reload`` if there are any."""
    counts = (
        count_if(col("entity") == entity).alias(f"differing_{entity}s")
        for entity in LOADED_CONTENT
    )
    summary = differences.groupBy("file_name").agg(
        *counts, lit("reload").alias("action")
    )
    return files.join(summary, "file_name", "left").fillna(0).fillna("accept")


def catalog_totals(
    products: DataFrame, variants: DataFrame, snapshots: DataFrame, max_dates: int = 5
) -> DataFrame:
    """Return the latest snapshots' row counts with the catalog totals, or one row if there are no snapshots."""
    # The null-date placeholder sorts last and is dropped unless it is the only row.
    placeholder = snapshots.sparkSession.sql(
        "SELECT CAST(NULL AS DATE) AS load_date, 0L AS snapshot_rows"
    )
    snapshot_counts = snapshots.groupBy("load_date").agg(
        count("*").alias("snapshot_rows")
    )

    def count_rows(df: DataFrame) -> Column:
        return df.groupBy().count().scalar()

    return (
        top_n(
            snapshot_counts.union(placeholder), max_dates, desc_nulls_last("load_date")
        )
        .filter(col("load_date").isNotNull() | (col("position") == 1))
        .select(
            "position",
            "load_date",
            "snapshot_rows",
            count_rows(products).alias("product_count"),
            count_rows(variants).alias("variant_count"),
            count_rows(snapshot_counts).alias("snapshot_dates"),
        )
    )

"""Transform raw exports into cleaned rows, deduplicated products and daily diffs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    some,
    struct,
    upper,
    when,
)

from pricegap.functions.exports import (
    LOAD_RULES,
    export_date,
    has_null_key,
    parse_price,
    parse_sales,
    passes_rules,
    count_rules_passed,
)
from pricegap.functions.records import make_struct
from pricegap.functions.text import strip
from pricegap.operators.skew import first_per_key
from pricegap.sources.tables import CLEAN_ROWS, PRICE_COLUMNS, PRODUCT_ATTRIBUTES

_DIFF_COLUMNS = ("cn_lowest", "est_payout", "total_sales")


def clean_export(raw: DataFrame, rules: Iterable[str] = LOAD_RULES) -> DataFrame:
    """Keep the rows that pass ``rules``, drop unused columns, and parse prices and sales."""
    metrics = {
        **{name: parse_price(name) for name in PRICE_COLUMNS},
        "total_sales": parse_sales("total_sales"),
    }
    return (
        raw.filter(passes_rules(rules)).select(*CLEAN_ROWS.columns).withColumns(metrics)
    )


def deduplicate_products(df: DataFrame) -> DataFrame:
    """Return one product per file and ``spu_id``, with its row count and all attributes taken from its first row."""
    first_line = min_by(struct("row_no", *PRODUCT_ATTRIBUTES), "row_no")
    return (
        df.filter(col("spu_id").isNotNull())
        .groupBy("spu_id", "file_name")
        .agg(first_line.alias("first_line"), count("*").alias("line_count"))
        .select("file_name", "spu_id", "first_line.*", "line_count")
    )


def precheck_export(raw: DataFrame) -> DataFrame:
    """Compute one raw export's products and pre-load data quality metrics in a single pass.

    Rows flagged ``is_product`` match :func:`deduplicate_products`. Sum the metrics over all output rows: ``line_count``
    counts rows that pass the rules, ``removed_RULE`` those rejected by each rule, and ``missing_keys`` and
    ``repeated_ids`` the passing rows with a null key or a duplicate ``sku_id``. To compute these in one pass, each row is
    grouped twice: by product and by ``sku_id``.
    """
    rules_passed = col("passed")
    by_product = col("by_product")
    is_valid = rules_passed == len(LOAD_RULES)
    count_conditions = {
        "line_count": is_valid,
        "missing_keys": is_valid & has_null_key(),
    }
    count_conditions |= {
        f"removed_{rule}": rules_passed == rule_idx
        for rule_idx, rule in enumerate(LOAD_RULES)
    }
    return (
        raw.withColumn("passed", count_rules_passed())
        .withColumn("by_product", explode(lit([True, False])))
        .filter(by_product | is_valid & isnotnull("sku_id"))
        .groupBy(
            "file_name",
            when(by_product, col("spu_id")).alias("spu_id"),
            when(~by_product, col("sku_id")),
        )
        .agg(
            F.min(
                when(by_product & is_valid, struct("row_no", *PRODUCT_ATTRIBUTES))
            ).alias("first_line"),
            greatest(count_if(~by_product) - 1, lit(0)).alias("repeated_ids"),
            some(by_product).alias("by_product"),
            *(
                count_if(by_product & condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .filter(by_product | (col("repeated_ids") > 0))
        .withColumn("is_product", isnotnull("spu_id") & (col("line_count") > 0))
        .select(
            "is_product",
            "file_name",
            "spu_id",
            "first_line.*",
            "repeated_ids",
            *count_conditions,
        )
    )


def filter_dated_files(files: DataFrame) -> DataFrame:
    """Given one row per file, keep validly named exports and add their ``load_date``. There is at most one per day.

    Filters with ``explode`` to prevent predicate pushdown, which would parse the file name for every raw row.
    """
    return files.withColumn(
        "load_date", explode(array_compact(array(export_date("file_name"))))
    )


def dated_files(raw: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``load_date`` of each export with a valid file name."""
    return filter_dated_files(raw.select("file_name").distinct())


def resolve_brands(raw: DataFrame, requested_brands: Sequence[str]) -> DataFrame:
    """Resolve each brand to its exact ``brand_key``, or else the first substring match. Unmatched brands are omitted."""
    key, name = col("brand_key"), col("wanted")
    matches = F.filter(
        lit(list(requested_brands)).cast("array<string>"),
        lambda brand: key.contains(upper(brand)),
    )
    return (
        raw.select("brand")
        .distinct()
        .select(_export_brand_key())
        .withColumn("wanted", explode(matches))
        .groupBy("wanted")
        .agg(
            coalesce(F.min(when(key == upper(name), key)), F.min(key)).alias(
                "brand_key"
            )
        )
    )


def filter_brands(raw: DataFrame, brand_keys: Iterable[str]) -> DataFrame:
    """Add ``brand_key`` and keep the rows that belong to the given resolved brands."""
    return raw.select("*", _export_brand_key()).filter(
        col("brand_key").isin(sorted(set(brand_keys)))
    )


def _export_brand_key() -> Column:
    return upper(strip("brand")).alias("brand_key")


def daily_differences(raw: DataFrame) -> DataFrame:
    """Return the variants added, removed or changed between consecutive dated exports."""
    date_window = Window.orderBy("load_date")
    calendar = dated_files(raw).withColumns(
        {
            "prev_date": lag("load_date").over(date_window),
            "next_date": lead("load_date").over(date_window),
        }
    )
    # The calendar has at most one row per day, as does each variant after deduplication.
    dated_rows = (
        clean_export(raw)
        .filter(col("sku_id").isNotNull())
        .join(broadcast(calendar), "file_name")
    )
    sku_window = Window.partitionBy("sku_id").orderBy("load_date")
    variants = first_per_key(dated_rows, ["sku_id", "load_date"], "row_no").withColumn(
        "figures", struct(*_DIFF_COLUMNS)
    )
    variants = variants.withColumns(
        {
            "before": when(
                lag("load_date").over(sku_window) == col("prev_date"),
                lag("figures").over(sku_window),
            ),
            "stays": lead("load_date").over(sku_window).eqNullSafe(col("next_date")),
        }
    )

    def make_change_event(
        date_column: str, prev_date_column: str, kind: Column, new: Column, old: Column
    ) -> Column:
        return make_struct(
            load_date=col(date_column),
            prev_date=col(prev_date_column),
            kind=kind,
            new=new,
            old=old,
        )

    # Each row emits an event if it was added or changed, and a removal event if it is missing from the next export.
    metrics = col("figures")
    prev_metrics = col("before")
    upsert_event = when(
        col("prev_date").isNotNull() & ~metrics.eqNullSafe(prev_metrics),
        make_change_event(
            "load_date",
            "prev_date",
            when(prev_metrics.isNull(), "added").otherwise("changed"),
            metrics,
            prev_metrics,
        ),
    )
    removal_event = when(
        ~col("stays"),
        make_change_event("next_date", "load_date", lit("removed"), lit(None), metrics),
    )
    return variants.select(
        "sku_id", inline(array_compact(array(upsert_event, removal_event)))
    ).select(
        "load_date",
        "sku_id",
        "prev_date",
        "kind",
        "new.*",
        *(col("old")[name].alias(f"prev_{name}") for name in _DIFF_COLUMNS),
    )

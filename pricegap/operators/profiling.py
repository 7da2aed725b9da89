"""Profile raw exports: column statistics, most frequent values, and rows that cleaning would remove."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    when,
)

from pricegap.functions.exports import (
    LOAD_RULES,
    PREVIEW_RULES,
    is_sales_bucket,
    passes_rules,
    count_rules_passed,
)
from pricegap.functions.records import make_struct
from pricegap.operators.ordering import with_position
from pricegap.operators.skew import skew_join, top_n, top_n_per_key


def cleaning_funnel(raw_df: DataFrame, rules: Sequence[str] = LOAD_RULES) -> DataFrame:
    """Count rows before and after each rule, per file. A rejected row is attributed to the first rule it fails."""
    remaining_agg = array(
        *(count_if(col("passed") >= step) for step in range(len(rules) + 1))
    )
    row_counts = col("remaining")

    def build_step_stats(step: int, rule: str) -> Column:
        return make_struct(
            step=step,
            rule=rule,
            rows_before=row_counts[step - 1],
            rows_after=row_counts[step],
            rows_removed=row_counts[step - 1] - row_counts[step],
            removed_pct=(row_counts[0] - row_counts[step]) * 100 / row_counts[0],
        )

    return (
        raw_df.select("file_name", count_rules_passed(rules).alias("passed"))
        .groupBy("file_name")
        .agg(remaining_agg.alias("remaining"))
        .select(
            "file_name",
            inline(
                array(
                    *(
                        build_step_stats(step, rule)
                        for step, rule in enumerate(rules, 1)
                    )
                )
            ),
        )
    )


def column_profile(df: DataFrame, max_distinct_cols: int = 10) -> DataFrame:
    """Return each column's type and null counts, plus exact distinct counts for the first ``max_distinct_cols``."""
    fields = df.schema.fields
    aliases = [f"c{index}" for index in range(len(fields))]
    df = df.toDF(*aliases)
    non_null_counts = df.agg(
        count("*").alias("row_count"), *(count(name).alias(name) for name in aliases)
    )
    column_stats = [
        make_struct(
            column_name=field.name,
            position=index + 1,
            data_type=field.dataType.simpleString(),
            filled=col(name),
        )
        for index, (name, field) in enumerate(zip(aliases, fields))
    ]
    profile = non_null_counts.select("row_count", inline(array(*column_stats)))

    # Explode to one narrow row per value so a single shuffle covers all columns. Multiple distinct counts in one
    # aggregate would instead replicate each full row once per column.
    values = array(*(col(name).cast("string") for name in aliases[:max_distinct_cols]))
    distinct_counts = (
        df.select(posexplode(values))
        .filter(col("col").isNotNull())
        .distinct()
        .groupBy((col("pos") + 1).alias("position"))
        .count()
    )
    return profile.join(distinct_counts, "position", "left").select(
        "column_name",
        "position",
        "data_type",
        "row_count",
        (col("row_count") - col("filled")).alias("null_count"),
        col("filled").alias("non_null_count"),
        when(col("position") <= max_distinct_cols, coalesce("count", lit(0))).alias(
            "distinct_count"
        ),
    )


def value_distribution(
    raw_df: DataFrame, dimensions: Sequence[str] = ("brand", "primary_cat")
) -> DataFrame:
    """Count valid rows by value for each file and dimension, ranked by descending frequency in ``position``.

    Counts are partially aggregated before the shuffle. Values are then numbered globally across tasks and offset
    by their group's first position, so this scales to high-cardinality dimensions.
    """
    group_keys = ["file_name", "dimension"]
    value_counts = (
        raw_df.filter(passes_rules(PREVIEW_RULES))
        .unpivot("file_name", list(dimensions), "dimension", "label")
        .filter(col("label").isNotNull())
        .groupBy(*group_keys, "label")
        .agg(count("*").alias("row_count"))
    )
    ranked = with_position(value_counts, *group_keys, desc("row_count"), "label")
    group_offsets = ranked.groupBy(*group_keys).agg(F.min("position").alias("first"))
    position = (col("position") - col("first") + 1).cast("int")
    return (
        skew_join(ranked, group_offsets, group_keys)
        .withColumn("position", position)
        .drop("first")
    )


def top_sales_labels(raw_df: DataFrame, n: int = 30) -> DataFrame:
    """Return the ``n`` most frequent raw sales labels and whether each passes the sales rule."""
    label_counts = (
        raw_df.filter(col("total_sales").isNotNull())
        .groupBy(col("total_sales").alias("label"))
        .agg(count("*").alias("row_count"))
    )
    return top_n(label_counts, n, desc("row_count"), "label").select(
        "label", "position", "row_count", is_sales_bucket("label").alias("accepted")
    )


def preview(raw_df: DataFrame, n: int = 3) -> DataFrame:
    """Return the first ``n`` rows of each file, without cleaning.

    A two-column scan finds the highest ``row_no`` needed, so the full-width scan can skip all later rows.
    """
    max_row_no = (
        top_n_per_key(raw_df, "file_name", n, "row_no").agg(F.max("row_no")).scalar()
    )
    return top_n_per_key(
        raw_df.filter(col("row_no") <= max_row_no), "file_name", n, "row_no"
    )

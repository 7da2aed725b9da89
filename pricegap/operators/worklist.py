"""Build the daily worklist of styles to look up at the retailer."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricegap.functions.text import fold, style_key
from pricegap.functions.times import is_on_day
from pricegap.operators.catalog import in_categories
from pricegap.operators.skew import skew_join, top_n

# Worklist criteria: the style ID format that the retailer's search accepts, the traded category, and the
# sales count that a product's best-selling variant must exceed.
SEARCHABLE_STYLE_PATTERN = r"\A[A-Za-z0-9-]+\z"
TRADED_CATEGORY = "Shoes"
SALES_THRESHOLD = 30


def searchable_products(products_df: DataFrame) -> DataFrame:
    """Filter to shoes whose style ID the retailer's search accepts, and add ``style_key``."""
    is_searchable = in_categories([TRADED_CATEGORY]) & col("style_id").rlike(
        SEARCHABLE_STYLE_PATTERN
    )
    return products_df.filter(is_searchable).select("*", style_key())


def filter_unchecked_styles(
    df: DataFrame, offer_log_df: DataFrame, run_date: date | None
) -> DataFrame:
    """Drop rows whose ``style_key`` was already looked up on ``run_date``, whether or not an offer was found."""
    checked_styles_df = (
        offer_log_df.filter(is_on_day("updated_at", run_date))
        .select(style_key())
        .distinct()
    )
    return skew_join(df, checked_styles_df, "style_key", "anti")


def build_worklist(
    products_df: DataFrame,
    variants_df: DataFrame,
    offer_log_df: DataFrame,
    run_date: date | None,
    price_floor: int = 0,
) -> DataFrame:
    """Return high-selling searchable shoes not yet looked up on ``run_date``, one row per style, brand and name.

    A positive ``price_floor`` excludes styles that have a variant priced below it or no price at all.
    """
    metrics_df = variants_df.groupBy("spu_id").agg(
        F.max("total_sales").alias("sales"), F.min("cn_lowest").alias("price")
    )
    styles_df = (
        searchable_products(products_df)
        .join(metrics_df, "spu_id")
        .groupBy("style_key", fold("brand"), fold("item_name"))
        .agg(
            F.min("brand").alias("brand"),
            F.min("item_name").alias("item_name"),
            F.max("sales").alias("max_sales"),
            F.min("price").alias("min_cn_lowest"),
        )
        .filter(col("max_sales") > SALES_THRESHOLD)
        .select("style_key", "brand", "item_name", "max_sales", "min_cn_lowest")
    )
    if price_floor > 0:
        styles_df = styles_df.filter(col("min_cn_lowest") >= price_floor)
    return filter_unchecked_styles(styles_df, offer_log_df, run_date)


def next_batch(worklist_df: DataFrame, batch_size: int) -> DataFrame:
    """Return the first ``batch_size`` worklist rows ordered by style, with the row number in ``position``."""
    return top_n(worklist_df, batch_size, "style_key", "brand", "item_name").select(
        "position", *worklist_df.columns
    )

"""Reconcile brand names across the two markets, whose spellings differ in case and accents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, nullif, when

from pricegap.functions.text import collate_as_name, fold_accents, has_text, style_key
from pricegap.operators.ordering import with_position
from pricegap.operators.skew import skew_join


def brand_directory(products: DataFrame, offer_log: DataFrame) -> DataFrame:
    """Return one row per brand in either market, with its product count and all-time listing count.

    Spellings are grouped by their :func:`fold_accents` form, which also determines ``position``. Each brand is
    reported under the spelling that sorts first.
    """
    product_counts = products.groupBy("brand").agg(F.count("*").alias("products"))
    listings = (
        offer_log.filter("found")
        .select("brand", nullif("goods_no", lit("")).alias("goods_no"))
        .distinct()
    )
    brands = (
        product_counts.unionByName(
            listings.withColumn("products", lit(0)), allowMissingColumns=True
        )
        .filter(has_text("brand"))
        .groupBy(fold_accents("brand").alias("name"))
        .agg(
            F.min("brand").alias("brand"),
            count_distinct("brand").alias("spelling_count"),
            F.sum("products").alias("product_count"),
            count_distinct("goods_no").alias("listing_count"),
        )
    )
    return _rank_by_name(brands)


def brand_agreement(products: DataFrame, offers: DataFrame) -> DataFrame:
    """Count how often the two markets agree on each brand, to detect styles matched to another brand's listing.

    Of the brand's ``offered_products``, ``agreeing`` have an offer with the same brand and ``disagreeing`` have one
    with a different brand; the remaining offers have no brand. ``foreign_products`` counts other brands' products
    that matched this brand's offers.

    Brands are compared, grouped, joined and sorted using the collation of :func:`collate_as_name`.
    """
    catalog_brands = products.filter(has_text("brand")).select(style_key(), "brand")
    retail_brand = when(has_text("brand"), col("brand")).alias("retail_brand")
    pairs = skew_join(
        catalog_brands, offers.select("style_key", retail_brand), "style_key"
    )
    # Collated comparisons are slow, so aggregate to distinct spelling pairs first.
    pairs = pairs.groupBy("brand", "retail_brand").count()
    is_same_brand = collate_as_name("brand") == collate_as_name("retail_brand")
    count = col("count")
    catalog_stats = pairs.groupBy(collate_as_name("brand").alias("name")).agg(
        F.min("brand").alias("own_spelling"),
        F.sum(count).alias("offered_products"),
        F.sum(when(is_same_brand, count)).alias("agreeing"),
        F.sum(when(~is_same_brand, count)).alias("disagreeing"),
    )
    retail_stats = pairs.groupBy(collate_as_name("retail_brand").alias("name")).agg(
        F.min("retail_brand").alias("retail_spelling"),
        F.sum(when(~is_same_brand, count)).alias("foreign_products"),
    )
    brands = catalog_stats.join(
        retail_stats.filter("foreign_products > 0"), "name", "full"
    ).fillna(0)
    spelling_cols = ("own_spelling", "retail_spelling")
    return _rank_by_name(
        brands.withColumn("brand", coalesce(*spelling_cols)).drop(*spelling_cols)
    )


def _rank_by_name(brands: DataFrame) -> DataFrame:
    metric_cols = brands.drop("name", "brand").columns
    return with_position(brands, "name").select(
        "brand", col("position").cast("int"), *metric_cols
    )

"""Entity resolution: find potential duplicate products by shared style and listing, or by name similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    md5,
    sort_array,
    unhex,
)

from pricegap.functions.records import coalesce_false, coalesce_zero
from pricegap.functions.text import fold, fold_known, words
from pricegap.operators.components import connected_components
from pricegap.operators.similarity import find_similar_sets
from pricegap.operators.skew import skew_join, tiled_join

NAME_SIMILARITY_THRESHOLD = Fraction(7, 10)


def identity_groups(products: DataFrame, offer_log: DataFrame) -> DataFrame:
    """Assign each product to a connected component of shared styles and listings, with the group's size.

    A group with multiple styles indicates that a search was matched to the wrong listing.
    """
    style = fold_known("style_id").alias("style")
    listings = (
        offer_log.select(style, "goods_no")
        .filter(isnotnull("style") & (col("goods_no") != ""))
        .distinct()
    )
    # Linking each style to the listing's minimum style connects them all with one edge per style.
    anchors = (
        listings.groupBy("goods_no")
        .agg(F.min("style").alias("anchor"), count("*").alias("styles"))
        .filter(col("styles") > 1)
    )
    components = connected_components(
        skew_join(listings, anchors, "goods_no").select("style", "anchor")
    )

    product_styles = products.select("spu_id", style)
    style_stats = (
        product_styles.filter(isnotnull("style"))
        .groupBy("style")
        .agg(F.min("spu_id").alias("lowest"), count("*").alias("products"))
        .join(components.withColumnRenamed("node", "style"), "style", "left")
        .withColumn("component", coalesce("parent", "style"))
    )
    group_stats = style_stats.groupBy("component").agg(
        F.min("lowest").alias("group_id"),
        F.sum("products").alias("group_size"),
        count("*").alias("style_count"),
    )
    style_groups = skew_join(
        style_stats.select("style", "component"), group_stats, "component"
    )
    return skew_join(product_styles, style_groups, "style", "left").select(
        "spu_id",
        coalesce("group_id", "spu_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce_zero("style_count").alias("style_count"),
    )


def find_similar_names(
    products: DataFrame, threshold: Fraction = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all product pairs whose names have a token-set similarity of at least ``threshold``.

    Token sets are deduplicated before comparison, then expanded back into product pairs.
    """
    tokenized = (
        products.select(
            "spu_id",
            fold("style_id").alias("style"),
            sort_array(words("item_name")).alias("words"),
        )
        .filter(array_size("words") > 0)
        .withColumn("set_id", unhex(md5(array_join("words", " "))))
    )
    token_sets = tokenized.groupBy("set_id", "words").count()
    self_pairs = token_sets.filter(col("count") > 1).select(
        "set_id", "set_id", lit(1.0)
    )
    pairs = find_similar_sets(token_sets.drop("count"), threshold).union(self_pairs)
    for side in "ab":
        members = tokenized.select("set_id", "spu_id", "style").toDF(
            f"set_{side}", f"spu_{side}", f"style_{side}"
        )
        pairs = tiled_join(pairs, members, f"set_{side}", f"spu_{side}")
    return pairs.filter(
        (col("set_a") != col("set_b")) | (col("spu_a") < col("spu_b"))
    ).select(
        least("spu_a", "spu_b").alias("spu_id_a"),
        greatest("spu_a", "spu_b").alias("spu_id_b"),
        "similarity",
        coalesce_false(
            (col("style_a") == col("style_b")) & (col("style_a") != "")
        ).alias("same_style"),
    )

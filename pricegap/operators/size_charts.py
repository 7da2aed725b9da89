"""Infer Korean sizes for shoes whose spec has only an EU size, using the specs that have both."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    grouping,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
)

from pricegap.functions.records import make_struct
from pricegap.functions.sizes import extract_eu_size, kr_size
from pricegap.functions.text import fold, has_text
from pricegap.operators.catalog import in_categories
from pricegap.operators.skew import skew_join
from pricegap.operators.worklist import TRADED_CATEGORY

# Source of a proposed size: the brand's chart, the all-brands chart, or no match.
BY_BRAND, BY_ALL, BY_NONE = "brand", "all", "none"


def size_charts(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Map each EU size to the Korean size it most often appears with in specs, per brand and across all brands.

    ``pool_size`` counts the specs with both sizes, and ``votes`` those that agree. Ties are broken lexicographically.
    """
    size_pairs = _eu_sized_shoes(variants, products).filter(isnotnull("spec_size"))
    pair_counts = size_pairs.groupingSets(
        [("brand_key", "eu_size", "spec_size"), ("eu_size", "spec_size")],
        "brand_key",
        "eu_size",
        "spec_size",
    ).agg(
        when(grouping("brand_key") == 1, BY_ALL).otherwise(BY_BRAND).alias("basis"),
        count("*").alias("votes"),
    )
    most_frequent_size = F.min(
        make_struct(lead=-col("votes"), size_kr=col("spec_size"))
    )["size_kr"]
    return (
        pair_counts.filter(isnotnull("brand_key") | (col("basis") == BY_ALL))
        .groupBy("basis", "brand_key", "eu_size")
        .agg(
            most_frequent_size.alias("size_kr"),
            F.max("votes").alias("votes"),
            F.sum("votes").alias("pool_size"),
        )
    )


def propose_sizes(
    variants: DataFrame, products: DataFrame, charts: DataFrame
) -> DataFrame:
    """Propose a Korean size, with supporting counts, for each EU-sized shoe that has none stored or in its spec.

    Uses the brand's chart and falls back to the all-brands chart. The size is null if neither has a match.
    """
    missing_sizes = _eu_sized_shoes(
        variants.filter(~has_text("size_kr")), products
    ).filter(isnull("spec_size"))
    entry = struct("size_kr", "basis", "votes", "pool_size")
    for basis, join_keys in (
        (BY_BRAND, ["brand_key", "eu_size"]),
        (BY_ALL, ["eu_size"]),
    ):
        chart = charts.filter(col("basis") == basis).select(
            *join_keys, entry.alias(f"by_{basis}")
        )
        missing_sizes = skew_join(missing_sizes, chart, join_keys, "left")
    default_entry = make_struct(size_kr=None, basis=BY_NONE, votes=0, pool_size=0)
    proposals = missing_sizes.withColumn(
        "entry", coalesce(f"by_{BY_BRAND}", f"by_{BY_ALL}", default_entry)
    )
    return proposals.select("sku_id", "spu_id", "eu_size", "entry.*")


def _eu_sized_shoes(variants: DataFrame, products: DataFrame) -> DataFrame:
    # Use a generator to parse each spec once. With a projection, every downstream filter would rerun the regexes.
    sizes = inline(
        array(
            make_struct(
                eu_size=extract_eu_size("size_spec"), spec_size=kr_size("size_spec")
            )
        )
    )
    shoes = products.filter(in_categories([TRADED_CATEGORY])).select(
        "spu_id", fold("brand").alias("brand_key")
    )
    return skew_join(
        variants.select("sku_id", "spu_id", sizes).filter(isnotnull("eu_size")),
        shoes,
        "spu_id",
    )

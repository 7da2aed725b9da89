"""Impute a resale price for every variant, including those with no current listing.

A variant with a 30-day average is estimated as that average times the expected price-to-average ratio. Other
variants use the expected price. Both expectations are hierarchical means: the mean over the product's other
variants is shrunk towards the brand and category mean, which is in turn shrunk towards the catalog mean.

The model consists of sums and counts, so a leave-one-out estimate only needs to subtract the variant's own
contribution. The sums are decimals, which makes that subtraction exact.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, isnotnull, lit, log, struct, when

from pricegap.functions.records import coalesce_zero
from pricegap.functions.text import brand_key, fold, coalesce_empty
from pricegap.models.regression import clip
from pricegap.operators.skew import skew_join

_LEVELS = ("catalog", "line", "product")
_TARGETS = ("log_price", "log_ratio")

# The prior for each target, and the weight (in variants) given to the parent level's mean.
_TARGET_DEFAULTS = {"log_price": math.log(100_000), "log_ratio": 0.0}
_SHRINKAGE = {"log_price": 0.05, "log_ratio": 2.0}

# Log ratios beyond this come from mistyped listings and are clipped to avoid distorting other variants' estimates.
_MAX_LOG_RATIO = 0.25


def estimate_prices(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Return each variant's ``known_price``, if any, and its leave-one-out ``estimated_price``."""
    avg_price = when(col("avg_30_day") > 0, col("avg_30_day"))
    known_price = when(col("cn_lowest") > 0, col("cn_lowest"))
    prices = variants.select(
        "sku_id",
        "spu_id",
        known_price.alias("known_price"),
        avg_price.alias("average"),
        log(known_price).cast("decimal(8,6)").alias("log_price"),
        clip(log(known_price / avg_price), _MAX_LOG_RATIO)
        .cast("decimal(8,6)")
        .alias("log_ratio"),
    )

    agg_exprs = {f"{target}_sum": F.sum(target) for target in _TARGETS}
    agg_exprs |= {f"{target}_count": F.count(target) for target in _TARGETS}
    rolled_up = struct(*(F.sum(name).alias(name) for name in agg_exprs))
    line_keys = ["brand_key", "category"]
    product_stats = (
        prices.groupBy("spu_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .join(products.select("spu_id", "brand", "primary_cat"), "spu_id", "left")
        .select(
            "spu_id",
            brand_key(),
            coalesce_empty(fold("primary_cat")).alias("category"),
            *agg_exprs,
        )
    )
    line_stats = product_stats.groupBy(*line_keys).agg(rolled_up.alias("line"))
    model = skew_join(product_stats, line_stats, line_keys).select(
        "spu_id", "line", struct(*agg_exprs).alias("product")
    )
    catalog_stats = prices.agg(
        struct(*(expr.alias(name) for name, expr in agg_exprs.items()))
    ).scalar()

    estimate = coalesce(
        col("average") * exp(_leave_one_out_mean("log_ratio")),
        exp(_leave_one_out_mean("log_price")),
    )
    return (
        skew_join(prices, model, "spu_id", "left")
        .withColumn("catalog", catalog_stats)
        .select("sku_id", "known_price", estimate.alias("estimated_price"))
    )


def _leave_one_out_mean(target: str) -> Column:
    """Compute the hierarchically smoothed mean of ``target``, excluding the current row's variant."""
    mean = lit(_TARGET_DEFAULTS[target])
    weight = _SHRINKAGE[target]
    for level in _LEVELS:
        total = coalesce_zero(f"{level}.{target}_sum") - coalesce_zero(target)
        count = col(f"{level}.{target}_count") - isnotnull(target).cast("int")
        mean = (total.cast("double") + weight * mean) / (count + weight)
    return mean

"""Retailer availability models trained on the offer log: which offers sell out, and which products are carried.

Both models train on rows before a cutoff and score later ones. Actual outcomes are returned alongside the
predictions for evaluation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    desc,
    greatest,
    lit,
    log,
    regexp_replace,
    struct,
    try_divide,
)

from pricegap.functions.records import coalesce_false, coalesce_zero
from pricegap.functions.sizes import entry_count, filter_sizes_by_availability
from pricegap.functions.text import fold, coalesce_empty, style_key
from pricegap.functions.times import start_of_day
from pricegap.models.regression import sigmoid, clip, fit_logistic
from pricegap.operators.offers import with_style_key, log_minute
from pricegap.operators.skew import first_per_key, skew_join
from pricegap.operators.timeline import latest_day, with_previous
from pricegap.session import checkpoint

_SELLOUT_FEATURES = ("scarcity", "available_share", "discount")

# Pseudo-count that smooths the hit rate of each brand, category or style shape towards the overall hit rate.
_HIT_SMOOTHING = 10


def predict_sellout_risk(offer_log: DataFrame, holdout_days: int = 3) -> DataFrame:
    """Predict, for each recent in-stock offer, the ``risk`` that the style's next found row is out of stock."""
    available_count = entry_count(filter_sizes_by_availability("sizes", True))
    found_offers = (
        with_style_key(offer_log)
        .filter("found")
        .select(
            "style_key",
            "seq",
            "updated_at",
            "in_stock",
            struct("updated_at", "in_stock").alias("check"),
            (1 / greatest(available_count, lit(1))).alias("scarcity"),
            coalesce_zero(
                F.round(try_divide(available_count, entry_count("sizes")), 1)
            ).alias("available_share"),
            clip(coalesce_zero("discount_rate") / 100, 1.0).alias("discount"),
        )
    )
    newest_first = [desc("updated_at"), desc("seq")]
    offers = with_previous(
        found_offers,
        "style_key",
        log_minute(),
        newest_first,
        "check",
        "next",
        col("in_stock"),
    )
    offers = offers.withColumns(
        {
            "sold_out_next": ~col("next.in_stock"),
            "cutoff": _cutoff(offer_log, holdout_days),
        }
    )
    model = fit_logistic(
        offers.filter("next.updated_at < cutoff"), _SELLOUT_FEATURES, "sold_out_next"
    )
    return offers.filter("updated_at >= cutoff").select(
        "seq", "sold_out_next", model.probability().alias("risk")
    )


def predict_lookup_hit_probability(
    products: DataFrame, offer_log: DataFrame, holdout_days: int = 6
) -> DataFrame:
    """Predict the first-lookup hit probability for each product not looked up before the cutoff.

    The model is naive Bayes: each feature contributes independently to the prior log-odds. Feature
    values not seen in training contribute nothing.
    """
    first_lookups = first_per_key(
        with_style_key(offer_log), "style_key", "updated_at", "seq"
    ).select("style_key", col("found").alias("first_found"), "updated_at")
    features = {
        "brand": fold("brand"),
        "category": fold("primary_cat"),
        "style_shape": regexp_replace(
            regexp_replace(fold("style_id"), "[A-Z]+", "A"), "[0-9]+", "9"
        ),
    }
    product_features = products.select(
        "spu_id",
        style_key(),
        *(coalesce_empty(features[name]).alias(name) for name in features),
    )
    is_known = coalesce_false(col("updated_at") < _cutoff(offer_log, holdout_days))
    examples = skew_join(
        product_features, first_lookups, "style_key", "left"
    ).withColumn("is_known", is_known)

    count_exprs = count_if("first_found").alias("hits"), count("*").alias("lookups")
    training_counts = checkpoint(
        examples.filter("is_known").groupBy(*features).agg(*count_exprs)
    )
    hits = coalesce_zero(F.sum("hits"))
    lookups = coalesce_zero(F.sum("lookups"))
    prior = lit(training_counts.agg((hits + 1) / (lookups + 2)).first()[0])
    shift = _log_odds(
        (hits + prior * _HIT_SMOOTHING) / (lookups + _HIT_SMOOTHING)
    ) - _log_odds(prior)

    scored = examples.filter("NOT is_known")
    for name in features:
        scored = skew_join(
            scored,
            training_counts.groupBy(name).agg(shift.alias(f"{name}_shift")),
            name,
            "left",
        )
    log_odds = _log_odds(prior) + sum(
        coalesce_zero(f"{name}_shift") for name in features
    )
    return scored.select("spu_id", "first_found", sigmoid(log_odds).alias("hit_chance"))


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _cutoff(offer_log: DataFrame, days: int) -> Column:
    return start_of_day(date_sub(latest_day(offer_log, "updated_at"), days))

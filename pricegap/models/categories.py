"""Predict product categories from names and brands with naive Bayes.

The model is a table of counts per token and category, so it is trained with one aggregation and applied with
a join, regardless of vocabulary size. Subtracting a product's own counts gives an exact leave-one-out
prediction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

from pricegap.functions.text import fold, fold_known, coalesce_empty, words
from pricegap.operators.skew import first_per_key, skew_join, top_n

# Added to every product so that even unnamed ones are scored. It maps only to the two largest categories: a category
# that shares no other token with a product is scored on its prior alone, and one of those two scores at least as high.
_PRIOR_TOKEN = ""

# Pseudo-count, in products, that smooths each token's counts towards the category priors.
_SMOOTHING = 2.0


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product's ``known_category``, if any, and its leave-one-out ``predicted_category``."""
    label = col("known_category")
    examples = products.select(
        "spu_id",
        fold_known("primary_cat").alias("known_category"),
        "item_name",
        "brand",
    )
    product_tokens = examples.select("spu_id", label, explode(_tokens()).alias("token"))

    labeled = examples.filter(label.isNotNull())
    category_sizes = labeled.groupBy(label.alias("category")).agg(
        count("*").alias("category_size")
    )
    top_categories = top_n(category_sizes, 2, desc("category_size"), "category")
    fallbacks = top_categories.select(lit(_PRIOR_TOKEN), "category", "category_size")
    is_feature_token = col("token") != _PRIOR_TOKEN
    counts = (
        product_tokens.filter(label.isNotNull() & is_feature_token)
        .groupBy("token", label.alias("category"))
        .count()
        .union(fallbacks)
    )
    model = skew_join(counts, category_sizes, "category").withColumn(
        "total", labeled.groupBy().count().scalar()
    )

    own_count = label.eqNullSafe(col("category")).cast("int")
    other_count = col("count") - own_count
    prior = (col("category_size") - own_count) / (
        col("total") - label.isNotNull().cast("int")
    )
    token_score = when(
        is_feature_token, log1p(other_count / (_SMOOTHING * prior))
    ).otherwise(0)
    scores = (
        skew_join(product_tokens, model, "token", "left", where=other_count > 0)
        .groupBy("spu_id", label, col("category").alias("predicted_category"))
        .agg(F.round(log(F.max(prior)) + F.sum(token_score), 6).alias("score"))
    )
    return first_per_key(
        scores, "spu_id", desc_nulls_last("score"), "predicted_category"
    ).drop("score")


def _tokens() -> Column:
    """Build the prior, brand, unigram and bigram tokens. Bigrams distinguish a "boot bag" from a boot."""
    normalized_name = regexp_replace(
        lower(coalesce_empty("item_name")), r"[^\p{L}\p{N}]+", " "
    )
    bigrams = regexp_extract_all(normalized_name, lit(r"(?<![^ ])(?=([^ ]+ [^ ]+))"), 1)
    base_tokens = array(
        lit(_PRIOR_TOKEN), concat(lit("brand:"), coalesce_empty(fold("brand")))
    )
    return concat(base_tokens, words("item_name"), array_distinct(bigrams))

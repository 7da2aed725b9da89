"""Join the catalog to retail offers and select profitable variants (picks).

``offers`` is a DataFrame of offer log rows with a ``style_key`` and few rows per style, usually ``current_offers``.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pricegap.functions.money import (
    PAYOUT_RATIO,
    cn_margin,
    is_profitable,
    margin_columns,
    net_proceeds,
)
from pricegap.functions.records import coalesce_zero, make_struct
from pricegap.functions.sizes import size_status
from pricegap.functions.text import brand_key, has_text, style_key
from pricegap.operators.offers import with_style_key, shared_listings, stale_offers
from pricegap.operators.ordering import running_total
from pricegap.operators.skew import first_per_key, grid_join, skew_join, top_n_per_key
from pricegap.sources.tables import METRIC_COLUMNS

FEE_LEVELS = (70, 75, 80, 85, 90, 95, 100)


def join_variants_to_offers(
    products: DataFrame, variants: DataFrame, offers: DataFrame
) -> DataFrame:
    """Join each variant that has a Korean size to its product and to every offer for that product's style.

    Products are joined to offers first, so the much larger variant table is shuffled at most once.
    """
    keyed_products = products.select(
        "spu_id", "style_id", "brand", "item_name", style_key()
    )
    return skew_join(
        _select_sized_variants(variants),
        skew_join(keyed_products, _select_offer_columns(offers), "style_key"),
        "spu_id",
    )


def shard_catalog(
    products: DataFrame, variants: DataFrame, rows_per_shard: int, max_shards: int
) -> tuple[DataFrame, DataFrame]:
    """Return products with sized variants, replicated per ``shard``, and those variants, each assigned to one shard.

    A product gets one shard per ``rows_per_shard`` variants, up to ``max_shards``, to avoid skew on the composite
    key of ``spu_id`` and ``shard``.
    """
    sized_variants = _select_sized_variants(variants)
    num_shards = col("shards")
    required_shards = least(ceil(count("*") / rows_per_shard), lit(max_shards)).cast(
        "int"
    )
    shard_counts = sized_variants.groupBy("spu_id").agg(required_shards.alias("shards"))
    replicated = products.join(shard_counts, "spu_id").withColumn(
        "shard", explode(sequence(lit(0), num_shards - 1))
    )
    shard = pmod(xxhash64("sku_id"), coalesce(num_shards, lit(1))).cast("int")
    return replicated, skew_join(
        sized_variants, shard_counts.filter(num_shards > 1), "spu_id", "left"
    ).withColumn("shard", shard)


def join_shards_to_offers(
    products: DataFrame, variants: DataFrame, offers: DataFrame
) -> DataFrame:
    """Join a sharded catalog to offers, as in :func:`join_variants_to_offers`.

    If both tables are bucketed by shard, they are joined without a shuffle. Offers are mapped to shards by a join with
    the product keys, in which a skewed style can be split as usual.
    """
    shard_keys = ["spu_id", "shard"]
    sharded_offers = skew_join(
        products.select(style_key(), *shard_keys),
        _select_offer_columns(offers),
        "style_key",
    )
    return (
        variants.join(products, shard_keys)
        .join(sharded_offers, shard_keys)
        .drop("shard")
    )


def _select_sized_variants(variants: DataFrame) -> DataFrame:
    return variants.filter(has_text("size_kr")).select(
        "sku_id", "spu_id", "size_kr", *METRIC_COLUMNS
    )


def _select_offer_columns(offers: DataFrame) -> DataFrame:
    return offers.select(
        "style_key",
        col("seq").alias("offer_seq"),
        col("price").alias("offer_price"),
        col("product_name").alias("offer_name"),
        "goods_no",
        "sizes",
        "in_stock",
        "updated_at",
    )


def market_intersection(
    products: DataFrame, variants: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return the sized variants whose offer references a listing, regardless of price and stock."""
    return filter_listed_variants(join_variants_to_offers(products, variants, offers))


def filter_listed_variants(variant_offers: DataFrame) -> DataFrame:
    return variant_offers.filter(has_text("goods_no"))


def find_picks(
    products: DataFrame,
    variants: DataFrame,
    offers: DataFrame,
    payout_ratio: Decimal = PAYOUT_RATIO,
) -> DataFrame:
    """Return the variant-offer pairs that pass the pick rule, with their margins. Per-size stock is not checked."""
    return filter_profitable(
        join_variants_to_offers(products, variants, offers), payout_ratio
    )


def filter_profitable(
    variant_offers: DataFrame, payout_ratio: Decimal = PAYOUT_RATIO
) -> DataFrame:
    return variant_offers.filter(is_profitable(payout_ratio)).withColumns(
        margin_columns()
    )


def find_historical_picks(
    products: DataFrame,
    variants: DataFrame,
    offer_log: DataFrame,
    payout_ratio: Decimal = PAYOUT_RATIO,
) -> DataFrame:
    """Return each pair of a variant and a logged offer for its style that passes the pick rule, with ``cn_margin``.

    A style can be heavily skewed on both sides, so a grid join distributes its pairs across all tasks.
    """
    keyed_variants = skew_join(
        _select_sized_variants(variants),
        products.select("spu_id", "style_id", style_key()),
        "spu_id",
    )
    candidates = keyed_variants.select(
        "style_key", "sku_id", "spu_id", "style_id", "size_kr", "cn_lowest"
    )
    in_stock_offers = (
        _select_offer_columns(with_style_key(offer_log))
        .drop("offer_name", "sizes")
        .filter("in_stock")
    )
    return (
        grid_join(candidates, in_stock_offers, "style_key")
        .filter(is_profitable(payout_ratio))
        .withColumn("cn_margin", cn_margin())
    )


def count_at_fee_levels(
    products: DataFrame,
    variants: DataFrame,
    offers: DataFrame,
    levels: Sequence[int] = FEE_LEVELS,
) -> DataFrame:
    """Compute pick count, product count and total margin for each payout percentage, using a single join."""
    ratios = {level: Decimal(level) / 100 for level in levels}
    per_product = (
        find_picks(products, variants, offers, max(ratios.values()))
        .groupBy("spu_id")
        .agg(
            *(
                count_if(is_profitable(ratio)).alias(f"picks_{level}")
                for level, ratio in ratios.items()
            ),
            *(
                F.sum(when(is_profitable(ratio), col("cn_margin"))).alias(
                    f"margin_{level}"
                )
                for level, ratio in ratios.items()
            ),
        )
    )

    def aggregate_level(level: int) -> Column:
        return make_struct(
            ratio_pct=level,
            pick_count=coalesce_zero(F.sum(f"picks_{level}")),
            product_count=count_if(col(f"picks_{level}") > 0),
            cn_margin_sum=coalesce_zero(F.sum(f"margin_{level}")),
        )

    return per_product.agg(array(*map(aggregate_level, ratios)).alias("levels")).select(
        inline("levels")
    )


def with_size_status(picks: DataFrame) -> DataFrame:
    """Add ``size_status``, the availability of the pick's size in the offer's stock list."""
    return picks.withColumn("size_status", size_status("sizes", col("size_kr")))


def with_pick_counts(offers: DataFrame, picks: DataFrame) -> DataFrame:
    """Add ``picks_affected``, the number of picks that depend on each style's offer."""
    counts = picks.groupBy("style_key").agg(count("*").alias("picks_affected"))
    return offers.join(counts, "style_key", "left").fillna(0, "picks_affected")


def with_warnings(
    picks: DataFrame, offers: DataFrame, offer_log: DataFrame
) -> DataFrame:
    """Add ``warnings``, listing any reasons a pick may be unprofitable despite passing the pick rule."""
    stale = stale_offers(offer_log, current=offers).select(
        "style_key", lit(True).alias("is_stale")
    )
    shared = shared_listings(offers).select("goods_no", lit(True).alias("is_shared"))
    avg_price = col("avg_30_day")
    warning_rules = {
        "size_not_in_stock": col("size_status") != "available",
        "stale_offer": col("is_stale"),
        "shared_listing": col("is_shared"),
        "loses_at_average_price": (avg_price > 0)
        & (col("offer_price") >= net_proceeds(avg_price)),
    }
    flagged_picks = skew_join(
        skew_join(with_size_status(picks), stale, "style_key", "left"),
        shared,
        "goods_no",
        "left",
    )
    warnings = array_compact(
        array(*(when(condition, name) for name, condition in warning_rules.items()))
    )
    return flagged_picks.select(*picks.columns, warnings.alias("warnings"))


def best_products_per_brand(picks: DataFrame, n: int = 10) -> DataFrame:
    """Return each brand's ``n`` most profitable products, each with its best variant and pick count."""
    best_variant = F.min(
        struct("cn_margin", "sku_id", "size_kr", "offer_price", "cn_lowest")
    )
    per_product = (
        picks.groupBy("spu_id", "brand")
        .agg(best_variant.alias("best"), count("*").alias("picked_variants"))
        .select(brand_key(), "spu_id", "best.*", "picked_variants")
    )
    return top_n_per_key(per_product, "brand_key", n, "cn_margin", "sku_id")


def plan_purchases(
    picks: DataFrame, budget: int | None = None, cost_fraction: Decimal = Decimal("0.1")
) -> DataFrame:
    """Select the picks to buy within ``budget``, which defaults to ``cost_fraction`` of the total cost of all picks.

    Picks are selected greedily by profit per won until one exceeds the budget. Including that pick would beat
    every feasible selection, so the plan falls short of the optimum by less than that pick's profit.
    """
    resale_price = col("cn_lowest")
    price = col("offer_price")
    candidates = picks.select(
        "sku_id", "spu_id", price, resale_price, (resale_price / price).alias("markup")
    )
    spend_limit = (
        floor(col("grand_total") * lit(cost_fraction))
        if budget is None
        else lit(budget)
    )
    profit = (net_proceeds(resale_price) - price).cast("double")
    return (
        running_total(candidates, [desc("markup"), "sku_id"], price)
        .filter(col("running_total") <= spend_limit)
        .select("sku_id", "spu_id", price, resale_price, profit.alias("profit"))
    )


def coverage_funnel(
    products: DataFrame, variants: DataFrame, offer_log: DataFrame
) -> DataFrame:
    """Count the products that were looked up, found, in stock and picked, per brand and overall."""
    lookups = first_per_key(
        with_style_key(offer_log),
        "style_key",
        desc("found"),
        desc("updated_at"),
        desc("seq"),
    )
    lookup_status = lookups.select(
        "style_key", "found", "in_stock", col("price").alias("offer_price")
    )
    # A product has a pick if and only if its highest-priced sized variant is a pick.
    max_prices = (
        variants.filter(has_text("size_kr"))
        .groupBy("spu_id")
        .agg(F.max("cn_lowest").alias("cn_lowest"))
    )
    product_prices = products.select("spu_id", brand_key(), style_key()).join(
        max_prices, "spu_id", "left"
    )
    found = col("found")
    stages = {
        "product_count": lit(True),
        "looked_up": found.isNotNull(),
        "found_count": found,
        "in_stock_count": found & col("in_stock"),
        "picked": found & is_profitable(),
    }
    brand_counts = (
        skew_join(product_prices, lookup_status, "style_key", "left")
        .groupBy("brand_key")
        .agg(*(count_if(condition).alias(name) for name, condition in stages.items()))
    )
    totals = brand_counts.agg(
        lit(True), lit(""), *(coalesce_zero(F.sum(name)) for name in stages)
    )
    return brand_counts.select(lit(False).alias("is_total"), "*").union(totals)

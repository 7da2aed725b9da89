"""Analyze resale prices over time and across sizes.

A variant has at most one snapshot per day, so windows over its snapshots are bounded by the number of days.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    date_add,
    desc,
    get,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    shiftright,
    sort_array,
    struct,
    unix_date,
    when,
)

from pricegap.functions.money import PAYOUT_RATIO, is_profitable, net_proceeds
from pricegap.functions.records import coalesce_zero, make_struct
from pricegap.functions.text import brand_key, has_text, style_key
from pricegap.functions.times import to_day, seconds_between
from pricegap.operators.catalog import in_categories
from pricegap.operators.offers import with_style_key
from pricegap.operators.ordering import exact_median
from pricegap.operators.skew import first_per_key, skew_join
from pricegap.operators.worklist import TRADED_CATEGORY
from pricegap.session import checkpoint


def filter_priced(df: DataFrame) -> DataFrame:
    """Keep rows with a positive resale price. A ``cn_lowest`` of 0 or null means there are no sellers."""
    return df.filter(col("cn_lowest") > 0)


def daily_bars(observations: DataFrame) -> DataFrame:
    """Compute open, high, low, close (OHLC) and time-weighted average prices per variant and day."""
    price = col("cn_lowest")
    observed_at = col("observed_at")
    day_window = Window.partitionBy("sku_id", "price_date").orderBy(observed_at)
    return (
        first_per_key(
            filter_priced(observations), ["sku_id", "observed_at"], desc("seq")
        )
        .withColumn("price_date", to_day("observed_at"))
        .withColumn(
            "stood", seconds_between(observed_at, lead(observed_at).over(day_window))
        )
        .groupBy("sku_id", "price_date")
        .agg(
            min_by(price, observed_at).alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            max_by(price, observed_at).alias("close_price"),
            F.count("*").alias("points"),
            coalesce(F.sum(price * col("stood")) / F.sum("stood"), F.max(price)).alias(
                "weighted_price"
            ),
        )
    )


def price_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each variant's two prices. Each version is valid until the next one starts."""
    sku_window = Window.partitionBy("sku_id").orderBy("load_date")
    prices = struct("cn_lowest", "est_payout")
    version_starts = snapshots.withColumns(
        {
            "is_start": ~prices.eqNullSafe(lag(prices).over(sku_window)),
            "index": row_number().over(sku_window),
            "total": F.count("*").over(
                sku_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    ).filter("is_start")
    next_index = coalesce(lead("index").over(sku_window), col("total") + 1)
    return version_starts.select(
        "sku_id",
        col("load_date").alias("valid_from"),
        lead("load_date").over(sku_window).alias("valid_to"),
        row_number().over(sku_window).alias("version_no"),
        "cn_lowest",
        "est_payout",
        (next_index - col("index")).alias("snapshot_count"),
    )


def median_of_sorted(values: Column) -> Column:
    """Return the median of a small sorted array, or null if it is empty."""
    count = array_size(values)
    return (
        get(values, shiftright(count - 1, 1)).cast("double")
        + get(values, shiftright(count, 1))
    ) / 2


def price_spikes(
    snapshots: DataFrame, window_days: int = 7, min_points: int = 3, factor: int = 2
) -> DataFrame:
    """Find prices at least ``factor`` times above or below the variant's median over the preceding ``window_days``."""
    price = col("cn_lowest")
    baseline = col("baseline")
    trailing_window = (
        Window.partitionBy("sku_id")
        .orderBy(unix_date("load_date"))
        .rangeBetween(-window_days, -1)
    )
    return (
        filter_priced(snapshots)
        .withColumn("recent", sort_array(collect_list(price).over(trailing_window)))
        .select(
            "sku_id",
            "load_date",
            price,
            array_size("recent").cast("bigint").alias("points"),
            median_of_sorted(col("recent")).alias("baseline"),
        )
        .filter(
            (col("points") >= min_points)
            & ((price >= baseline * factor) | (price <= baseline / factor))
        )
        .withColumn("ratio", price / baseline)
    )


def size_premium(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Compute the median ratio of variant price to product median price, per brand and shoe size."""
    shoes = products.filter(in_categories([TRADED_CATEGORY])).select(
        "spu_id", brand_key()
    )
    sized_variants = (
        filter_priced(variants)
        .filter(has_text("size_kr"))
        .select("spu_id", "size_kr", "cn_lowest")
    )
    product_medians = exact_median(
        sized_variants, "spu_id", "cn_lowest", "typical"
    ).join(shoes, "spu_id")
    group_keys = ["brand_key", "size_kr"]
    ratio = (col("cn_lowest") / col("typical")).alias("ratio")
    ratios = checkpoint(
        skew_join(sized_variants, product_medians, "spu_id").select(
            *group_keys, "spu_id", ratio
        )
    )
    counts = ratios.groupBy(*group_keys).agg(
        F.count("*").alias("variant_count"),
        count_distinct("spu_id").alias("product_count"),
    )
    return counts.join(
        exact_median(ratios, group_keys, "ratio", "median_ratio"), group_keys
    )


def backtest(
    snapshots: DataFrame,
    products: DataFrame,
    offer_log: DataFrame,
    holding_days: int = 7,
    payout_ratio: Decimal = PAYOUT_RATIO,
) -> DataFrame:
    """Count picks per snapshot date using point-in-time offers, and compute their profit after the holding period."""
    styles = products.select("spu_id", style_key())
    product_days = skew_join(
        filter_priced(snapshots).select("spu_id", "load_date").distinct(),
        styles,
        "spu_id",
    )
    offers = _offers_as_of_load_date(
        product_days.select("style_key", "load_date").distinct(), offer_log
    )

    # Sort newest first so the window frame only grows and the nearest eligible snapshot is its last row.
    exit_window = Window.partitionBy("sku_id").orderBy(unix_date("load_date").desc())
    exit_price = last("cn_lowest").over(
        exit_window.rangeBetween(Window.unboundedPreceding, -holding_days)
    )
    candidates = filter_priced(snapshots).select(
        "spu_id", "load_date", "cn_lowest", exit_price.alias("exit_price")
    )
    candidates = skew_join(candidates, styles, "spu_id")
    profit = net_proceeds(col("exit_price"), payout_ratio) - col("offer_price")
    return (
        skew_join(
            candidates,
            offers,
            ["style_key", "load_date"],
            where=is_profitable(payout_ratio),
        )
        .groupBy("load_date")
        .agg(
            F.count("*").alias("pick_count"),
            F.count("exit_price").alias("settled"),
            count_if(profit > 0).alias("winners"),
            coalesce_zero(F.sum(profit)).cast("double").alias("total_profit"),
        )
    )


def _offers_as_of_load_date(style_days: DataFrame, offer_log: DataFrame) -> DataFrame:
    """As-of join each style and ``load_date`` to the latest offer found before the start of that day.

    Offers are first deduplicated to one per style and day, so each window partition is bounded by the number of days.
    """
    found_offers = (
        with_style_key(offer_log)
        .filter("found")
        .withColumn("load_date", date_add(to_day("updated_at"), 1))
    )
    daily_offers = first_per_key(
        found_offers, ["style_key", "load_date"], desc("updated_at"), desc("seq")
    ).select(
        "style_key",
        "load_date",
        make_struct(offer_price=col("price"), in_stock=col("in_stock")).alias("offer"),
    )
    style_window = Window.partitionBy("style_key").orderBy("load_date")
    return (
        style_days.unionByName(daily_offers, allowMissingColumns=True)
        .withColumn(
            "known",
            max_by("offer", when(isnotnull("offer"), col("load_date"))).over(
                style_window
            ),
        )
        .filter(isnull("offer"))
        .select("style_key", "load_date", "known.*")
    )

"""Analytical queries: price behaviour, entity resolution and model predictions."""

from pyspark.sql import DataFrame, SparkSession

from pricegap.models import (
    availability,
    categories,
    forecast,
    listings,
    missing_prices,
    price_index,
    segments,
)
from pricegap.operators import brands, identity, offers, prices, sketches
from pricegap.sources.tables import (
    OBSERVATIONS,
    OFFER_LOG,
    PRODUCTS,
    SEARCH_PAGES,
    VARIANT_SNAPSHOTS,
    VARIANTS,
)
from pricegap.sources.warehouse import Source, read


def daily_price_bars(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each variant's observed resale prices into daily price bars."""
    return prices.daily_bars(read(spark, source, OBSERVATIONS))


def variant_price_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse each variant's snapshots into date ranges of unchanged prices, for point-in-time lookups."""
    return prices.price_versions(read(spark, source, VARIANT_SNAPSHOTS))


def price_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Find outlier snapshots whose price doubled or halved relative to the preceding week."""
    return prices.price_spikes(read(spark, source, VARIANT_SNAPSHOTS))


def size_premium(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the resale premium or discount of each shoe size, per brand."""
    return prices.size_premium(
        read(spark, source, PRODUCTS), read(spark, source, VARIANTS)
    )


def pick_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the pick rule's profit on each past date, assuming a sale one week later."""
    return prices.backtest(
        *(
            read(spark, source, table)
            for table in (VARIANT_SNAPSHOTS, PRODUCTS, OFFER_LOG)
        )
    )


def brand_price_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a daily resale price index per brand, controlling for the mix of listed variants."""
    return price_index.brand_price_index(
        read(spark, source, VARIANT_SNAPSHOTS), read(spark, source, PRODUCTS)
    )


def approx_price_gap_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of the retail-to-resale price ratio, per brand."""
    return sketches.price_ratio_quantiles(read(spark, source, OBSERVATIONS))


def approx_hot_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find the products that account for at least 1% of all observations."""
    return sketches.hot_products(read(spark, source, OBSERVATIONS))


def similar_product_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find product pairs with near-duplicate names, such as re-listings and alternative colours."""
    return identity.find_similar_names(read(spark, source, PRODUCTS))


def product_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group products into connected components linked by shared styles or listings."""
    return identity.identity_groups(
        read(spark, source, PRODUCTS), read(spark, source, OFFER_LOG)
    )


def resale_price_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast each variant's resale price on the latest snapshot date from earlier snapshots."""
    return forecast.forecast_prices(read(spark, source, VARIANT_SNAPSHOTS))


def missing_price_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each variant's resale price, including variants with no listed price."""
    return missing_prices.estimate_prices(
        read(spark, source, VARIANTS), read(spark, source, PRODUCTS)
    )


def sellout_risk_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the sellout risk of each recent in-stock offer."""
    return availability.predict_sellout_risk(read(spark, source, OFFER_LOG))


def lookup_hit_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability that each product's first lookup finds a listing."""
    return availability.predict_lookup_hit_probability(
        read(spark, source, PRODUCTS), read(spark, source, OFFER_LOG)
    )


def category_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict a category for every product, so that uncategorized shoes can be included in the worklist."""
    return categories.predict_categories(read(spark, source, PRODUCTS))


def product_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster products into six segments by price, sales and spread."""
    return segments.segment_products(read(spark, source, VARIANTS))


def listing_match_model(spark: SparkSession, source: Source) -> DataFrame:
    """Return each search page's top-ranked card and whether the substring rule agrees."""
    pages_df = read(spark, source, SEARCH_PAGES)
    return listings.rank_listings(
        pages_df, read(spark, source, PRODUCTS), read(spark, source, OFFER_LOG)
    )


def brand_directory(spark: SparkSession, source: Source) -> DataFrame:
    """List both markets' brands, deduplicated ignoring case and accents, with their products and listings."""
    return brands.brand_directory(
        read(spark, source, PRODUCTS), read(spark, source, OFFER_LOG)
    )


def brand_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Count each brand's products by whether the retailer's current offer has the same or a different brand."""
    return brands.brand_agreement(
        read(spark, source, PRODUCTS),
        offers.current_offers(read(spark, source, OFFER_LOG)),
    )

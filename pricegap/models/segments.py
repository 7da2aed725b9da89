"""Segment products by price level, sales volume and price spread using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
)

from pricegap.functions.records import make_struct
from pricegap.operators.prices import filter_priced
from pricegap.session import checkpoint, run_concurrently

FEATURES = ("log_price", "log_sales", "log_spread")
NUM_SEGMENTS = 6

# The width of a grid cell, in standard deviations.
_GRID_CELL_SIZE = 0.1


def product_features(variants: DataFrame) -> DataFrame:
    """Compute clustering features for each product with at least one priced variant."""
    sales = greatest("total_sales", lit(0)).cast("double")
    return (
        filter_priced(variants)
        .groupBy("spu_id")
        .agg(
            log(avg("cn_lowest")).alias("log_price"),
            log1p(F.sum(sales)).alias("log_sales"),
            log(F.max("cn_lowest") / F.min("cn_lowest")).alias("log_spread"),
        )
    )


def segment_products(
    variants: DataFrame, segments: int = NUM_SEGMENTS, num_runs: int = 3
) -> DataFrame:
    """Return each product's features and ``segment``. Segments are numbered in ascending price order.

    K-means is sensitive to initialization, so the lowest-cost result of ``num_runs`` runs is used.
    """
    products = checkpoint(product_features(variants))
    feature_stats = products.agg(
        *(
            make_struct(
                mean=avg(name),
                spread=stddev_pop(name),
                varies=F.max(name) > F.min(name),
            )
            for name in FEATURES
        )
    ).first()
    if not any(stats.varies for stats in feature_stats):
        return products.withColumn("segment", lit(0))

    scaled = [
        _standardised(name, stats) for name, stats in zip(FEATURES, feature_stats)
    ]
    points = _aggregate_to_grid(products, scaled)
    runs = (partial(_fit_kmeans, points, segments, seed) for seed in range(num_runs))
    _, centroids = min(run_concurrently(variants.sparkSession, runs))
    distances = array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(scaled, centroid))
            for centroid in centroids
        )
    )
    return products.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _aggregate_to_grid(products: DataFrame, scaled: list[Column]) -> DataFrame:
    """Bin products into a fine grid and return each cell's mean feature vector and product count.

    This bounds the input to each k-means iteration by the number of grid cells.
    """
    cells = products.groupBy(
        *(
            floor(value / _GRID_CELL_SIZE).alias(f"{name}_cell")
            for name, value in zip(FEATURES, scaled)
        )
    )
    points = cells.agg(
        array(*map(avg, scaled)).alias("mean"), count("*").alias("weight")
    )
    return checkpoint(
        points.select(array_to_vector(col("mean")).alias("features"), "weight")
    )


def _fit_kmeans(
    points: DataFrame, segments: int, seed: int
) -> tuple[float, list[list[float]]]:
    """Run k-means with one seed and return the sum of squared distances and the sorted centroids."""
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=segments, seed=seed, maxIter=100, tol=0.01, weightCol="weight", solver="row"
    ).fit(points)
    return model.summary.trainingCost, sorted(
        centroid.tolist() for centroid in model.clusterCenters()
    )


def _standardised(name: str, stats: Row) -> Column:
    return (col(name) - stats.mean) / stats.spread if stats.varies else lit(0.0)

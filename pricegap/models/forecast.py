"""Forecast each variant's next lowest resale price.

Prices are mostly stable and revert slowly to their typical level. A price far from that level is nearly
always a mistyped listing that is gone the next day. The model learns both mean-reversion rates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exp,
    isnull,
    lead,
    log,
    sort_array,
    when,
)

from pricegap.models.regression import clip, fit_linear
from pricegap.operators.prices import median_of_sorted, filter_priced
from pricegap.operators.timeline import latest_day

_RECENT_POINTS = 7
_FAR_GAP_THRESHOLD = 0.35
_MAX_PRICE_MOVE = 10.0
_FEATURES = ("near_gap", "far_gap", "recent_gap")


def forecast_prices(snapshots: DataFrame) -> DataFrame:
    """Return predicted and actual prices for the latest snapshot date, training only on earlier dates."""
    target_date = latest_day(snapshots, "load_date")
    features = (
        _build_forecast_features(snapshots)
        .withColumn("target_date", target_date)
        .filter("load_date < target_date")
    )
    is_training = col("next_date") < col("target_date")
    examples = features.filter(is_training).withColumn(
        "move", log(col("next_price") / col("cn_lowest"))
    )
    log_return = fit_linear(examples, _FEATURES, "move").value()
    return features.filter(isnull("next_date") | ~is_training).select(
        "sku_id",
        col("cn_lowest").alias("last_price"),
        col("next_price").alias("actual_price"),
        (col("cn_lowest") * exp(clip(log_return, _MAX_PRICE_MOVE))).alias(
            "predicted_price"
        ),
    )


def _build_forecast_features(snapshots: DataFrame) -> DataFrame:
    """Add price-history features and the next snapshot's date and price to each priced snapshot."""
    price = col("cn_lowest")
    sku_window = Window.partitionBy("sku_id").orderBy("load_date")
    rolling_median = median_of_sorted(col("recent"))
    gap = log(
        when(col("avg_30_day") > 0, col("avg_30_day")).otherwise(rolling_median) / price
    )
    return (
        filter_priced(snapshots)
        .withColumns(
            {
                "recent": sort_array(
                    collect_list(price).over(
                        sku_window.rowsBetween(1 - _RECENT_POINTS, 0)
                    )
                ),
                "next_date": lead("load_date").over(sku_window),
                "next_price": lead(price).over(sku_window),
            }
        )
        .withColumns(
            {
                "near_gap": when(F.abs(gap) <= _FAR_GAP_THRESHOLD, gap).otherwise(0.0),
                "far_gap": when(F.abs(gap) > _FAR_GAP_THRESHOLD, gap).otherwise(0.0),
                "recent_gap": clip(log(rolling_median / price), _FAR_GAP_THRESHOLD),
            }
        )
    )

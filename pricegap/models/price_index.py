"""Compute a daily resale price index per brand from a regression with variant and date fixed effects.

The high-cardinality variant effects are eliminated by centering each variant's log prices on their own mean,
which leaves one normal equation per date. Each task partially aggregates the equations for its variants, so
the final solve needs only a dates-by-dates matrix per brand, regardless of the brand's size.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    date_from_unix_date,
    log,
    struct,
    unix_date,
)

from pricegap.functions.text import brand_key
from pricegap.operators.prices import filter_priced
from pricegap.operators.skew import skew_join
from pricegap.session import register_module_by_value

register_module_by_value(__name__)

_CELL_SCHEMA = "brand_key string, day int, other_day int, overlap double, deviation double, variant_count bigint"
_INDEX_SCHEMA = "brand_key string, day int, variant_count bigint, price_index double"


def brand_price_index(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the price index per brand and date, with the brand's first date as the base of 100.

    The index is null on dates that are not connected to the base date through shared variants.
    """
    point = struct(
        unix_date("load_date").alias("day"), log("cn_lowest").alias("log_price")
    )
    histories = (
        skew_join(
            filter_priced(snapshots), products.select("spu_id", brand_key()), "spu_id"
        )
        .groupBy("sku_id", "brand_key")
        .agg(collect_list(point).alias("points"))
        .select("brand_key", "points.day", "points.log_price")
        .sortWithinPartitions("brand_key")
    )
    equations = (
        histories.mapInPandas(_build_equation_cells, _CELL_SCHEMA)
        .groupBy("brand_key", "day", "other_day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("overlap", "deviation", "variant_count")
            )
        )
    )
    return (
        equations.groupBy("brand_key")
        .applyInPandas(_solve_brand_index, _INDEX_SCHEMA)
        .select(
            "brand_key",
            date_from_unix_date("day").alias("load_date"),
            "variant_count",
            "price_index",
        )
    )


def _build_equation_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's partial normal equations per brand. Assumes at most one point per variant and day."""
    for batch in batches:
        brand_cells = [
            _build_brand_cells(variants).assign(brand_key=brand)
            for brand, variants in batch.groupby("brand_key")
        ]
        if brand_cells:
            yield pd.concat(brand_cells)


def _build_brand_cells(variants: pd.DataFrame) -> pd.DataFrame:
    lengths = variants["day"].map(len).to_numpy()
    variant_idx = np.repeat(np.arange(len(variants)), lengths)
    days, day_idx = np.unique(
        np.concatenate(variants["day"].to_list()), return_inverse=True
    )
    log_price = np.concatenate(variants["log_price"].to_list())
    centered = log_price - (np.bincount(variant_idx, log_price) / lengths)[variant_idx]

    incidence = np.zeros((len(variants), len(days)))
    incidence[variant_idx, day_idx] = 1
    overlap = incidence.T @ (incidence / lengths[:, None])
    row_idx, col_idx = np.nonzero(np.triu(overlap))
    on_diagonal = row_idx == col_idx
    return pd.DataFrame(
        {
            "day": days[row_idx],
            "other_day": days[col_idx],
            "overlap": overlap[row_idx, col_idx],
            "deviation": np.bincount(day_idx, centered)[row_idx] * on_diagonal,
            "variant_count": np.bincount(day_idx)[row_idx] * on_diagonal,
        }
    )


def _solve_brand_index(cells: pd.DataFrame) -> pd.DataFrame:
    dates = cells[cells["day"] == cells["other_day"]].sort_values("day")
    row_idx, col_idx = (
        np.searchsorted(dates["day"], cells[name]) for name in ("day", "other_day")
    )
    overlap = np.zeros((len(dates), len(dates)))
    overlap[row_idx, col_idx] = overlap[col_idx, row_idx] = cells["overlap"]

    connected = frontier = np.arange(len(dates)) == 0
    while frontier.any():
        frontier = overlap[frontier].any(axis=0) & ~connected
        connected = connected | frontier

    # The first date is the base, so its effect is fixed at 0 and its equation is dropped.
    free_idx = np.flatnonzero(connected)[1:]
    matrix = np.diag(dates["variant_count"].to_numpy(float)) - overlap
    date_effects = np.where(connected, 0.0, np.nan)
    date_effects[free_idx] = np.linalg.solve(
        matrix[np.ix_(free_idx, free_idx)], dates["deviation"].to_numpy()[free_idx]
    )
    return dates[["brand_key", "day", "variant_count"]].assign(
        price_index=100 * np.exp(date_effects)
    )

"""Flatten crawls of the marketplace's paginated product list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_size, col, floor, inline, posexplode

from pricegap.functions.payloads import allow_duplicate_json_keys, parse_catalog_page
from pricegap.operators.ordering import running_total_by
from pricegap.operators.skew import skew_join
from pricegap.session import checkpoint

PAGE_SIZE = 20
_PAGES_PER_BLOCK = 1024


def flatten_pages(
    pages: DataFrame, page_size: int = PAGE_SIZE, max_pages: int | None = None
) -> DataFrame:
    """Explode pages into one row per item, with a 1-based ``position`` within each crawl.

    The total reported on page 1 determines how many pages are included. A crawl whose first page is missing or
    malformed returns no rows; later missing or malformed pages are skipped.
    """
    page_num = col("page_num")
    selected = allow_duplicate_json_keys(pages).filter(
        page_num.between(1, max_pages) if max_pages else page_num >= 1
    )
    parsed = selected.select(
        "crawl_id", "brand", "page_num", inline(array(parse_catalog_page("body")))
    )
    # Checkpoint so each body is parsed only once: totals, offsets and items all reuse the parsed pages.
    parsed = checkpoint(
        parsed.filter(col("total").isNotNull()).dropDuplicates(["crawl_id", "page_num"])
    )
    totals = parsed.filter(page_num == 1).select("crawl_id", "total")

    # Out-of-range pages sort last in a crawl, so they can be filtered out after computing offsets.
    item_count = array_size("items")
    with_offsets = running_total_by(
        parsed.drop("total"),
        "crawl_id",
        floor(page_num / _PAGES_PER_BLOCK),
        ["page_num"],
        item_count,
    )
    is_in_range = (page_num == 1) | (
        (page_num.cast("bigint") - 1) * page_size < col("total")
    )
    first_position = col("running_total") - item_count + 1
    return (
        skew_join(with_offsets, totals, "crawl_id", where=is_in_range)
        .select(
            "crawl_id",
            "brand",
            "page_num",
            first_position.alias("first"),
            posexplode("items"),
        )
        .select(
            "crawl_id",
            (col("first") + col("pos")).alias("position"),
            "brand",
            "page_num",
            "col.*",
        )
    )

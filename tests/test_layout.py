"""Test the bucketed copy of the catalog."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricegap.jobs import daily, layout
from pricegap.jobs.monitor import run_cycle
from pricegap.jobs.picks import run_picks
from pricegap.operators.offers import current_offers
from pricegap.operators.picks import join_variants_to_offers
from pricegap.sources.tables import (
    EXPORT_ROWS,
    OFFER_LOG,
    PRODUCTS,
    SHARDED_VARIANTS,
    VARIANTS,
)
from tests.samples import make_export, make_export_row, make_offer
from tests.support import (
    at,
    write_input_file,
    physical_plan,
    settings,
    corrupt_files,
    values,
)

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def bucketed(warehouse, source):
    """Return a warehouse with a bucketed catalog in which product 0 has a third of the variants.

    The catalog also includes orphaned variants and missing styles and sizes.
    """
    write_input_file(
        source,
        PRODUCTS,
        [
            {"spu_id": spu_id, "style_id": f"S-{spu_id % 50}" if spu_id != 7 else None}
            for spu_id in range(200)
        ],
    )
    sizes = ["260", "265", "270", None, " "]
    variants = [
        {
            "sku_id": sku_id,
            "spu_id": sku_id % 3 and sku_id % 211,
            "size_kr": sizes[sku_id % 5],
        }
        for sku_id in range(6000)
    ]
    write_input_file(
        source, VARIANTS, [{**variant, "cn_lowest": 100_000} for variant in variants]
    )
    write_input_file(
        source,
        OFFER_LOG,
        [
            make_offer(seq, f"s-{seq % 40} ", "2026-05-24", 1500 * seq)
            for seq in range(80)
        ],
    )
    layout.bucket_catalog(warehouse, buckets=12, shard_rows=25)
    return warehouse


def read_catalog_with_offers(warehouse):
    return layout.join_catalog_with_offers(
        warehouse, current_offers(warehouse.read(OFFER_LOG))
    )


def assert_matches_plain_join(warehouse) -> None:
    expected_df = join_variants_to_offers(
        *warehouse.read_together(PRODUCTS, VARIANTS),
        current_offers(warehouse.read(OFFER_LOG)),
    )
    assert (
        values(read_catalog_with_offers(warehouse), *expected_df.columns)
        == values(expected_df)
        != []
    )


def test_products_join_variants_without_shuffle(spark, bucketed):
    def flatten_plan(plan) -> list:
        children = (plan.children().apply(i) for i in range(plan.children().size()))
        return [plan, *(node for child in children for node in flatten_plan(child))]

    with settings(spark, NO_BROADCAST_SETTINGS):
        nodes = flatten_plan(
            read_catalog_with_offers(bucketed)._jdf.queryExecution().executedPlan()
        )
        assert_matches_plain_join(bucketed)
    joins = [str(node) for node in nodes if "Join" in node.nodeName()]
    assert any(
        join.count("Bucketed: true") == 2 and "Exchange" not in join for join in joins
    )
    shuffled_columns = {
        name
        for node in nodes
        if "Exchange" in node.nodeName()
        for name in node.schema().fieldNames()
    }
    assert "offer_price" in shuffled_columns and shuffled_columns.isdisjoint(
        {"sku_id", "size_kr", "item_name"}
    )
    assert not spark.catalog.listTables()


def test_each_bucket_is_one_sorted_file_and_hot_product_is_sharded(bucketed):
    files = Path(bucketed.location(SHARDED_VARIANTS).removeprefix("file:")).rglob(
        "*.parquet"
    )
    buckets = [
        list(
            zip(*pq.read_table(file, columns=["spu_id", "shard"]).to_pydict().values())
        )
        for file in files
    ]
    assert len(buckets) == 12 and all(keys == sorted(keys) for keys in buckets)
    assert sum(map(len, buckets)) == 3600 and max(map(len, buckets)) < 600


def test_picks_and_monitor_jobs_read_bucketed_catalog(bucketed, source):
    corrupt_files(PRODUCTS.path(source))
    corrupt_files(VARIANTS.path(source))
    assert (
        run_picks(bucketed, at("2026-05-24")).pick_count
        == read_catalog_with_offers(bucketed).filter("offer_price < 85000").count()
    )
    assert run_cycle(bucketed, at("2026-05-24")).seeded == len(
        set(values(read_catalog_with_offers(bucketed), "spu_id", "size_kr"))
    )


def test_stale_bucketed_catalog_is_ignored(bucketed):
    bucketed.replace({VARIANTS: bucketed.read(VARIANTS).filter("sku_id < 100")})
    assert "Bucketed" not in physical_plan(read_catalog_with_offers(bucketed))
    assert_matches_plain_join(bucketed)


def test_daily_refresh_rebuilds_bucketed_catalog(bucketed, source):
    write_input_file(
        source,
        EXPORT_ROWS,
        [make_export_row("20260524", 1, style_id="S-1"), *make_export()[1:]],
    )
    daily.refresh_catalog(bucketed)
    assert "Bucketed" in physical_plan(read_catalog_with_offers(bucketed))
    assert values(read_catalog_with_offers(bucketed), "sku_id") == [11, 12]

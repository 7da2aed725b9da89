"""Test skew-handling operators against plain Python, using data where one key has a third of the rows."""

import random
import statistics
import time as clock
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    desc,
    input_file_name,
    spark_partition_id,
    xxhash64,
)

from pricegap.functions.times import to_day
from pricegap.operators import feed, ordering, skew, timeline
from pricegap.plans.picks import picks_over_offer_log
from pricegap.sources.tables import (
    OFFER_LOG,
    OPTION_PAYLOADS,
    PICK_LOG,
    PRODUCTS,
    SEARCH_PAGES,
    VARIANTS,
)
from pricegap.streaming.retail import stream_stocked_listings
from tests.samples import card, make_offer, make_search_page, make_visit
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    executed_nodes,
    make_df,
    write_input_file,
    physical_plan,
    settings,
    values,
)

EVENT_SCHEMA = "key bigint, time timestamp_ntz, seq bigint, amount bigint"

SMALL_PARTITION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.shuffle.partitions": "32",
}


def make_events(count: int, seed: int, days: int = 5) -> list[tuple]:
    """Generate skewed events on 30-minute boundaries so that tied and midnight timestamps occur."""
    rng = random.Random(seed)
    return [
        (
            0 if rng.random() < 1 / 3 else rng.randint(1, 40),
            at("2025-03-07") + timedelta(minutes=30 * rng.randrange(48 * days)),
            seq,
            rng.randint(1, 4),
        )
        for seq in range(count)
    ]


def test_first_per_key_reduces_before_shuffle():
    rows = make_events(900, 1)
    first_df = skew.first_per_key(
        make_df(EVENT_SCHEMA, rows), "key", desc("time"), "seq"
    )
    assert "Partial" in physical_plan(first_df).split("Exchange")[1]
    expected = {row[0]: row for row in sorted(rows, key=lambda row: (row[1], -row[2]))}
    assert_same_rows(first_df.collect(), expected.values())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_splits_partitions_even_between_aggregations(spark, how):
    facts_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    totals_df = (
        facts_df.filter("key % 2 = 0").groupBy("key").agg(F.count("*").alias("total"))
    )

    def compute_checksum(df):
        return (
            df.groupBy("key")
            .agg(bit_xor(xxhash64(*df.columns)).alias("code"))
            .agg(bit_xor("code"))
        )

    with settings(spark, SMALL_PARTITION_SETTINGS):
        plain_df = compute_checksum(facts_df.join(totals_df, "key", how))
        skew_df = compute_checksum(skew.skew_join(facts_df, totals_df, "key", how))
        assert skew_df.collect() == plain_df.collect()
    assert "skew=true" in physical_plan(skew_df)
    assert "skew=true" not in physical_plan(plain_df)


def test_skew_join_ignores_null_keys_and_rejects_mismatched_key_types():
    df = make_df("key bigint", [(None,), (1,)])
    assert values(skew.skew_join(df, df, "key")) == [1]
    with pytest.raises(TypeError):
        skew.skew_join(df, make_df("key int", [(1,)]), "key")


def test_tiled_join_preserves_all_matches_and_distributes_hot_key(spark):
    left_df = make_df(
        "key bigint, a bigint",
        [(row[0], row[2]) for row in make_events(300, 2)] + [(None, -1)],
    )
    right_df = make_df(
        "key bigint, b bigint",
        [(row[0], row[2]) for row in make_events(600, 3)] + [(None, -1)],
    )
    with settings(spark, SMALL_PARTITION_SETTINGS):
        pairs = (
            skew.tiled_join(left_df, right_df, "key", "b", tile_rows=4)
            .select("*", spark_partition_id())
            .collect()
        )
    assert_same_rows(
        [pair[:3] for pair in pairs], left_df.join(right_df, "key").collect()
    )
    assert max(Counter(pair[3] for pair in pairs).values()) < len(pairs) / 5


@pytest.mark.parametrize("how", ["inner", "left"])
def test_grid_join_matches_plain_join(how):
    left_df = make_df(
        "key bigint, a bigint",
        [(row[0], row[3]) for row in make_events(300, 2)] + [(None, 1), (77, 1)] * 9,
    )
    right_df = make_df(
        "key bigint, b bigint",
        [(row[0], row[2]) for row in make_events(100, 3)] + [(None, 1), (88, 1)] * 9,
    )
    assert values(skew.grid_join(left_df, right_df, "key", how, tile_rows=4)) == values(
        left_df.join(right_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_grid_join_splits_only_hottest_keys_and_preserves_all_matches(spark, how):
    left_df = make_df(
        "key bigint, a bigint",
        [(n % 3 and n % 500, n) for n in range(6000)] + [(None, 1)],
    )
    right_df = make_df(
        "key bigint, b bigint", [(n % 450 if n % 4 else 499, n) for n in range(1800)]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        split_keys = values(
            skew.plan_skewed_key_grids(left_df, right_df, "key", tile_rows=2), "key"
        )
        assert values(
            skew.grid_join(left_df, right_df, "key", how, tile_rows=2)
        ) == values(left_df.join(right_df, "key", how))
    assert len(split_keys) == 2 * skew.GRIDS_PER_TASK and {0, 499} < set(split_keys)


def test_grid_join_adds_no_unmatched_rows_when_duplicates_leave_tiles_empty():
    left_df = make_df("key bigint, a bigint", [(1, 10), (2, 20)])
    right_df = make_df("key bigint, b bigint", [(1, 7)] * 300)
    assert values(skew.grid_join(left_df, right_df, "key", "left")) == [
        (1, 10, 7)
    ] * 300 + [(2, 20, None)]


def assert_not_skewed(counts: list[int], total: int) -> None:
    assert sum(counts) == total and max(counts) < total / 5


def count_rows_per_partition(df) -> list[int]:
    return values(df.groupBy(spark_partition_id()).count(), "count")


@pytest.mark.parametrize("variants, offers", [(20_000, 500), (12, 50_000)])
def test_picks_over_offer_log_are_not_skewed_by_hot_style(
    spark, source, variants, offers
):
    write_input_file(source, PRODUCTS, [{"spu_id": 1, "style_id": "A"}])
    write_input_file(
        source,
        VARIANTS,
        [
            {"sku_id": n, "spu_id": 1, "size_kr": "265", "cn_lowest": 10**6}
            for n in range(variants)
        ],
    )
    write_input_file(
        source, OFFER_LOG, [make_offer(seq, "a", "2026-05-24") for seq in range(offers)]
    )
    with settings(spark, SMALL_PARTITION_SETTINGS):
        assert_not_skewed(
            count_rows_per_partition(picks_over_offer_log(spark, str(source))),
            variants * offers,
        )


def test_feed_is_not_skewed_by_frequently_renamed_listing(spark):
    picks_df = make_df(
        PICK_LOG, [{"spu_id": spu_id, "goods_no": "9001"} for spu_id in range(5000)]
    )
    offers_df = make_df(
        OFFER_LOG,
        [
            make_offer(seq, "A", "2026-05-24", product_name=f"Name {seq}")
            for seq in range(300)
        ],
    )
    with settings(spark, SMALL_PARTITION_SETTINGS):
        assert_not_skewed(
            count_rows_per_partition(
                feed.build_feed(picks_df, feed.listing_names(offers_df))
            ),
            5000 * 300,
        )


def build_feed_from_tables(spark, dataset: str):
    picks_df, offers_df = (
        table.read(spark, data_dir(dataset)) for table in (PICK_LOG, OFFER_LOG)
    )
    return feed.build_feed(picks_df, feed.listing_names(offers_df))


def test_feed_scans_pick_log_once(spark):
    feed_df = build_feed_from_tables(spark, "sf0.001")
    feed_df.collect()
    assert (
        physical_plan(feed_df)
        .split("== Initial Plan ==")[0]
        .count("FileScan parquet [spu_id")
        == 1
    )


def test_feed_scans_each_log_once_and_shuffles_picks_only_for_merge_and_join(spark):
    with settings(spark, SMALL_PARTITION_SETTINGS):
        feed_df = build_feed_from_tables(spark, "sf0.1")
        feed_df.collect()
    nodes = executed_nodes(feed_df)
    assert sum(node.nodeName().startswith("Scan") for node in nodes) == 2
    assert (
        sum(
            node.nodeName() == "Exchange" and "snap_date" in node.schemaString()
            for node in nodes
        )
        == 2
    )


def test_streaming_join_is_not_skewed_by_hot_listing(spark, warehouse, source):
    write_input_file(
        source,
        SEARCH_PAGES,
        [
            make_search_page(i, "A-1", "2026-05-24 07:00", card("A-1"))
            for i in range(400)
        ],
    )
    write_input_file(
        source,
        OPTION_PAYLOADS,
        [make_visit(i, "9001", "2026-05-24 07:01", {}) for i in range(400)],
    )
    with settings(spark, SMALL_PARTITION_SETTINGS):
        joined_df = stream_stocked_listings(warehouse)
    assert joined_df.distinct().count() == 400 * 400
    assert_not_skewed(
        values(joined_df.groupBy(input_file_name()).count(), "count"), 400 * 400
    )


def test_surrogate_ids_are_unique_deterministic_and_above_existing_ids():
    events_df = make_df(EVENT_SCHEMA, make_events(3000, 4))
    existing_df = make_df("id bigint", [(41,), (None,)])
    ids = values(
        skew.with_surrogate_ids(events_df, "id", "seq", existing_df), "id", "seq"
    )
    assert len(dict(ids)) == 3000 and ids[0][0] > 41
    assert ids == values(
        skew.with_surrogate_ids(events_df.repartition(5), "id", "seq", existing_df),
        "id",
        "seq",
    )


def test_running_total_and_rank_across_range_partitions(spark):
    rows = make_events(2000, 5)
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[2]))
    keys = sorted(row[0] for row in rows)
    with settings(spark, SMALL_PARTITION_SETTINGS):
        totals = values(
            ordering.running_total(
                make_df(EVENT_SCHEMA, rows), [desc("key"), "seq"], "amount"
            ),
            "seq",
            "running_total",
        )
        ranks = values(
            ordering.with_rank(make_df(EVENT_SCHEMA, rows), "key"), "key", "position"
        )
    assert totals == sorted(
        zip((row[2] for row in sorted_rows), accumulate(row[3] for row in sorted_rows))
    )
    assert ranks == [(key, keys.index(key) + 1) for key in keys]


def test_exact_median():
    rng = random.Random(6)
    rows = [
        (row[0], rng.choice([1.0, 1 + rng.random() / 1000, rng.lognormvariate(0, 3)]))
        for row in make_events(400, 6)
    ]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    medians_df = ordering.exact_median(
        make_df("key bigint, value double", rows), "key", "value", "median"
    )
    assert_same_rows(
        medians_df.collect(),
        [(key, statistics.median(group)) for key, group in groups.items()],
    )


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("changes_only", [False, True])
def test_with_previous_lags_across_day_boundaries(backwards, changes_only):
    rows = make_events(900, 7)
    previous_by_key = {}
    expected = []
    for key, _, seq, amount in sorted(rows, reverse=backwards):
        if not changes_only or previous_by_key.get(key) != amount:
            expected.append((seq, previous_by_key.get(key)))
        previous_by_key[key] = amount
    order_by = [desc("time"), desc("seq")] if backwards else ["time", "seq"]
    predicate = ~col("amount").eqNullSafe(col("before")) if changes_only else None
    lagged_df = timeline.with_previous(
        make_df(EVENT_SCHEMA, rows),
        "key",
        to_day("time"),
        order_by,
        "amount",
        "before",
        predicate,
    )
    assert values(lagged_df, "seq", "before") == sorted(expected)


def test_asof_join_finds_latest_state():
    rows = make_events(900, 8, days=12)
    states = [(*row[:3], row[2]) for row in make_events(150, 9, days=10)]
    left_df = make_df(EVENT_SCHEMA, rows).selectExpr("key", "time", "seq AS id")
    joined_df = timeline.asof_join(
        left_df, make_df(EVENT_SCHEMA, states), "key", "time", "seq", "amount"
    )
    expected = [
        (
            seq,
            max(
                (state for state in states if state[0] == key and state[1] <= time),
                default=[None],
            )[-1],
        )
        for key, time, seq, _ in rows
    ]
    assert values(joined_df, "id", "amount") == expected


def test_joins_next_event_within_tolerance():
    rows = make_events(900, 10)
    events = make_events(500, 11)
    tolerance = timedelta(minutes=90)
    left_df = make_df(EVENT_SCHEMA, rows).selectExpr("key", "time", "seq AS id")
    joined_df = timeline.join_next_within(
        left_df, make_df(EVENT_SCHEMA, events), "key", "time", "seq", tolerance
    )
    expected = [
        (
            seq,
            min(
                (
                    event
                    for event in events
                    if event[0] == key and time <= event[1] <= time + tolerance
                ),
                default=[None] * 3,
            )[2],
        )
        for key, time, seq, _ in rows
    ]
    assert values(joined_df, "id", "seq") == expected


def test_join_next_within_handles_single_key_burst_in_linear_time(spark):
    def make_burst(offset_ms: int):
        time_expr = f"timestampadd(MILLISECOND, 6 * id + {offset_ms}, TIMESTAMP_NTZ '2026-05-24 07:00:00') AS time"
        return spark.range(100_000).selectExpr(
            "0 AS key", time_expr, f"id AS id{offset_ms}"
        )

    start_time = clock.monotonic()
    with settings(spark, SMALL_PARTITION_SETTINGS):
        joined_df = timeline.join_next_within(
            make_burst(0), make_burst(3), "key", "time", "id3", timedelta(minutes=10)
        )
        assert joined_df.filter("id0 = id3").count() == 100_000
    assert clock.monotonic() - start_time < 60

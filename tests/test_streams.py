"""Tests that streams match their reference SQL regardless of batching, failures and retries."""

import random
from datetime import timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from pricegap.plans import streams as queries
from pricegap.sources import tables
from pricegap.sources.tables import (
    EXPORT_ROWS,
    OBSERVATIONS,
    OFFER_LOG,
    OPTION_PAYLOADS,
    SEARCH_PAGES,
    VARIANTS,
    Table,
)
from pricegap.sources.warehouse import Warehouse
from pricegap.streaming import changes, exports, observations, retail, runner
from pricegap.streaming.runner import StreamConfig, run_stream
from pricegap.streaming.upserts import KeyedTable
from tests.samples import (
    card,
    make_export,
    make_observation,
    make_search_page,
    make_visit,
)
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    data_dir,
    make_df,
    write_input_file,
    run_sql_statement,
    stop_before_writing,
    values,
)

# Query name -> (stream function, input tables, last table written).
STREAMS = {
    "monitor_stream": (changes.stream_changes, [OBSERVATIONS], tables.STREAMED_HISTORY),
    "pick_alert_stream": (
        observations.stream_pick_alerts,
        [OBSERVATIONS],
        tables.PICK_ALERTS,
    ),
    "observation_window_stream": (
        observations.stream_brand_windows,
        [OBSERVATIONS],
        tables.BRAND_STEPS,
    ),
    "offer_upsert_stream": (retail.stream_offers, [OFFER_LOG], tables.LIVE_OFFERS),
    "lookup_stock_stream": (
        retail.stream_stocked_listings,
        [SEARCH_PAGES, OPTION_PAYLOADS],
        tables.STOCKED_LISTINGS,
    ),
    "export_ingest_stream": (exports.stream_exports, [EXPORT_ROWS], tables.LOAD_COUNTS),
}
NUM_FILES = 5


def split_into_files(table: Table, in_order: bool) -> list:
    rows = pq.read_table(table.path(data_dir("sf0.01")))
    rows = (
        rows.sort_by("seq")
        if in_order
        else rows.take(random.Random(table.name).sample(range(len(rows)), len(rows)))
    )
    rows_per_file = len(rows) // NUM_FILES + 1
    # Observations may be delivered twice, so overlap their files to simulate duplicates.
    overlap = 500 if table is OBSERVATIONS else 0
    return [
        rows.slice(i * rows_per_file, rows_per_file + overlap) for i in range(NUM_FILES)
    ]


def stop_after_publishing(table: Table):
    """Inject a failure after a micro-batch is written but before Spark commits it to the checkpoint."""

    def inject_failure(method):
        def wrapper(warehouse, target, *args):
            result = method(warehouse, target, *args)
            if table.name in [
                written.name
                for written in ([target] if isinstance(target, Table) else target)
            ]:
                raise Stopped(table.name)
            return result

        return wrapper

    return mock.patch.multiple(
        Warehouse,
        append=inject_failure(Warehouse.append),
        replace=inject_failure(Warehouse.replace),
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_across_batches_failures_and_retries(
    spark, warehouse, source, name
):
    stream, input_tables, last_output_table = STREAMS[name]
    files = {
        table: split_into_files(table, in_order=name == "monitor_stream")
        for table in input_tables
    }
    write_input_file(source, VARIANTS, pq.read_table(VARIANTS.path(data_dir("sf0.01"))))

    def write_next_files(count: int) -> None:
        for table in input_tables:
            for _ in range(count):
                write_input_file(source, table, files[table].pop(0))

    write_next_files(2)
    stream(warehouse, StreamConfig(files_per_batch=1))
    write_next_files(1)
    for fail_on in (stop_before_writing, stop_after_publishing):
        with fail_on(last_output_table), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            stream(warehouse)
    stream(warehouse)
    write_next_files(2)
    with mock.patch.object(Warehouse, "scratch", return_value=warehouse):
        result_df = getattr(queries, name)(spark, str(source))
    assert_same_rows(
        result_df.collect(),
        run_sql_statement(data_dir("sf0.01"), name, result_df.columns),
    )
    assert not spark.streams.active


def test_changes_match_sequential_replay_of_out_of_order_events(warehouse, source):
    rng, rows = random.Random(1), []
    for seq in range(-600, 600):
        event_time = at("2026-05-15") + timedelta(
            hours=6 * (seq // 30 + rng.randint(-8, 2))
        )
        spu_id = rng.choice([0, rng.randrange(60)])
        rows.append(
            make_observation(
                seq,
                str(event_time),
                rng.choice([None, 0, 5]),
                in_stock=rng.choice([True, None]),
                spu_id=spu_id,
            )
        )
    expected, latest_by_key = [], {}
    for row in rows:
        latest_time, prev_state = latest_by_key.get(
            row["spu_id"], (at("2000-01-01"), None)
        )
        if row["observed_at"] > latest_time:
            state = (row["cn_lowest"] or 0, row["in_stock"])
            latest_by_key[row["spu_id"]] = (row["observed_at"], state)
            if state != prev_state:
                expected.append((row["seq"], *(prev_state or (None, None))))

    for start in range(0, len(rows), 400):
        write_input_file(source, OBSERVATIONS, rows[max(0, start - 20) : start + 400])
    history_df = changes.stream_changes(warehouse, StreamConfig(files_per_batch=1))
    assert values(history_df, "seq", "prev_cn_lowest", "prev_in_stock") == expected


def collect_state_metrics(spark, warehouse, source) -> list:
    """Run change detection with one file per micro-batch and return each batch's state store metrics."""
    changes_df = changes.detect_changes(
        OBSERVATIONS.stream(spark, str(source), files_per_batch=1)
    )
    with mock.patch.object(
        StreamingQuery, "stop", autospec=True, side_effect=StreamingQuery.stop
    ) as mock_stop:
        run_stream(
            changes_df,
            warehouse,
            tables.STREAMED_HISTORY,
            lambda batch_df, _: batch_df.collect(),
            StreamConfig(),
        )
    return [
        progress.stateOperators[0]
        for progress in mock_stop.call_args.args[0].recentProgress
    ]


def test_micro_batch_accesses_state_only_for_its_own_keys(spark, warehouse, source):
    write_input_file(
        source,
        OBSERVATIONS,
        [make_observation(spu_id, "2026-05-24", spu_id=spu_id) for spu_id in range(50)],
    )
    write_input_file(
        source,
        OBSERVATIONS,
        [
            make_observation(50, "2026-05-25", spu_id=7),
            make_observation(51, "2026-05-23", 1, spu_id=8),
        ],
    )
    first, second = collect_state_metrics(spark, warehouse, source)
    assert (first.numRowsUpdated, second.numRowsUpdated, second.numRowsTotal) == (
        50,
        1,
        50,
    )
    assert (
        first.customMetrics["rocksdbGetCount"] >= 50
        and second.customMetrics["rocksdbGetCount"] <= 4
    )
    assert second.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    assert values(
        changes.read_state_store(warehouse), "spu_id", "observed_at", "cn_lowest"
    ) == [
        (spu_id, at("2026-05-25" if spu_id == 7 else "2026-05-24"), 100_000)
        for spu_id in range(50)
    ]


def test_hot_key_is_deduplicated_before_state_update(warehouse, source):
    write_input_file(
        source,
        OBSERVATIONS,
        [
            make_observation(seq, f"2026-05-{20 + seq // 10_000}", seq)
            for seq in range(30_000)
        ],
    )
    original_advance = changes._advance

    def check_row_count(key, pdfs, state):
        pdfs = list(pdfs)
        if sum(map(len, pdfs)) > 3:
            raise ValueError("more than a row per cycle was shuffled")
        return original_advance(key, pdfs, state)

    with mock.patch.object(changes, "_advance", check_row_count):
        assert values(changes.stream_changes(warehouse), "cn_lowest") == [
            0,
            10_000,
            20_000,
        ]


def write_daily_observations(source, days: range, num_keys: int) -> None:
    """Write one file per day with an observation for every key. Prices change on even days."""
    for day in days:
        rows = [
            make_observation(
                day * num_keys + key, f"2026-05-{day}", day // 2, spu_id=key
            )
            for key in range(num_keys)
        ]
        write_input_file(source, OBSERVATIONS, rows)


def count_non_empty_state_partitions(warehouse: Warehouse) -> int:
    """Count the change stream's state store partitions that contain at least one key."""
    state_df = warehouse.spark.read.load(
        warehouse.stream_checkpoint(tables.STREAMED_HISTORY), "statestore"
    )
    return state_df.select("partition_id").distinct().count()


@pytest.mark.parametrize("keys, partitions", [(100, 8), (300, 12), (600, 24)])
def test_state_partition_count_scales_with_backlog(
    spark, warehouse, source, keys, partitions
):
    # Modification times of copied backlog files may not follow event order.
    write_daily_observations(source, range(23, 19, -1), keys)
    with mock.patch.object(runner, "_ROWS_PER_PARTITION", 100):
        history_df = changes.stream_changes(warehouse)
    assert values(history_df, "seq") == [
        day * keys + key for day in (20, 22) for key in range(keys)
    ]
    assert count_non_empty_state_partitions(warehouse) == partitions
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_restart_recovers_state_from_all_scaled_partitions(spark, warehouse, source):
    write_daily_observations(source, range(20, 24), 300)
    with mock.patch.object(runner, "_ROWS_PER_PARTITION", 100):
        changes.stream_changes(warehouse)
        write_daily_observations(source, range(24, 26), 300)
        with mock.patch.object(Warehouse, "scratch", return_value=warehouse):
            state_df = queries.monitor_stream_state(spark, str(source))
    assert values(state_df, "spu_id", "observed_at", "cn_lowest") == [
        (key, at("2026-05-25"), 12) for key in range(300)
    ]
    assert (
        values(warehouse.read(tables.STREAMED_HISTORY), "kind")
        == ["change"] * 600 + ["seed"] * 300
    )
    assert count_non_empty_state_partitions(warehouse) == 12


@pytest.mark.parametrize("keys", [600, 1200])
def test_rows_per_scan_task_stay_bounded_as_backlog_grows(spark, source, keys):
    for start in range(0, keys, 50):
        write_input_file(
            source,
            OBSERVATIONS,
            [
                make_observation(key, "2026-05-24", spu_id=key)
                for key in range(start, start + 50)
            ],
        )
    original_filter = changes._drop_overtaken

    def check_row_count(batches):
        batches = list(batches)
        if sum(map(len, batches)) > 100:
            raise ValueError("a task read more than its share")
        return original_filter(batches)

    with (
        runner._settings(spark, {"spark.sql.files.minPartitionNum": "2"}),
        mock.patch.object(runner, "_ROWS_PER_PARTITION", 100),
        mock.patch.object(changes, "_drop_overtaken", check_row_count),
    ):
        assert values(
            queries.monitor_stream_state(spark, str(source)), "spu_id"
        ) == list(range(keys))
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "2"


def test_serialized_rows_omit_column_names_keys_and_timestamps(warehouse, source):
    write_input_file(
        source, OBSERVATIONS, [make_observation(424242, "2026-05-24", spu_id=737373)]
    )
    original_advance = changes._advance
    redundant_tokens = [*OBSERVATIONS.columns, "424242", "2026-05-24", "737373"]

    def check_payloads(key, pdfs, state):
        pdfs = list(pdfs)
        strings = [
            value
            for pdf in pdfs
            for value in pdf.to_numpy().flat
            if isinstance(value, str)
        ]
        if any(token in text for token in redundant_tokens for text in strings):
            raise ValueError(f"a row is wider than it need be: {strings}")
        return original_advance(key, pdfs, state)

    with mock.patch.object(changes, "_advance", check_payloads):
        history_df = changes.stream_changes(warehouse)
    assert values(history_df, "seq", "snapshot_at", "spu_id") == [
        (424242, at("2026-05-24"), 737373)
    ]


def test_pandas_state_function_receives_at_most_three_non_key_columns(
    warehouse, source
):
    write_input_file(
        source,
        OBSERVATIONS,
        [make_observation(1, "2026-05-24", 5), make_observation(2, "2026-05-25", 6)],
    )
    original_advance = changes._advance

    def check_column_count(key, pdfs, state):
        pdfs = list(pdfs)
        if len(pdfs[0].columns.difference(["spu_id", "size_kr"])) > 3:
            raise ValueError(
                f"each of these is converted for every key: {list(pdfs[0].columns)}"
            )
        return original_advance(key, pdfs, state)

    with mock.patch.object(changes, "_advance", check_column_count):
        assert values(
            changes.stream_changes(warehouse), "cn_lowest", "prev_cn_lowest"
        ) == [(5, None), (6, 5)]


def test_unchanged_state_emits_no_change_in_later_batch(warehouse, source):
    states = [(None, None, None), (0, -5, False), (2**63 - 1, -(2**63), True)]
    keys = [
        {"spu_id": 1, "item_name": "two\nlines"},
        {"spu_id": None},
        {"spu_id": 3, "size_kr": None},
    ]
    for day, observed in enumerate(
        [states, [(0, 0, None), *states[1:]], [(0, 0, False)] * 3]
    ):
        rows = [
            make_observation(3 * day + i, f"2026-05-2{day}", *observed[i], **key)
            for i, key in enumerate(keys)
        ]
        write_input_file(source, OBSERVATIONS, rows * 2)
    history_df = changes.stream_changes(warehouse, StreamConfig(files_per_batch=1))
    assert values(
        history_df, "seq", "prev_cn_lowest", "prev_offer_price", "prev_in_stock"
    ) == [
        *((seq, None, None, None) for seq in range(3)),
        (6, 0, 0, None),
        (7, *states[1]),
        (8, *states[2]),
    ]


def test_detect_changes_preserves_all_columns_with_null_keys(spark, warehouse, source):
    rows = [
        make_observation(2**60 + key, "2026-05-24", spu_id=2**60 + key)
        for key in range(40)
    ]
    rows += [
        make_observation(
            1,
            "2026-05-24",
            None,
            0,
            None,
            spu_id=None,
            item_name='"운동화",\n\\',
            brand="",
        ),
        make_observation(2, "2026-05-24", 0, None, size_kr=None, brand=None),
        make_observation(3, "2026-05-24", spu_id=3) | {"observed_at": None},
        make_observation(4, "2026-05-24", 1, spu_id=4),
        make_observation(None, "2026-05-25", 2, spu_id=4),
    ]
    write_input_file(source, OBSERVATIONS, rows)
    changes_df = changes.detect_changes(OBSERVATIONS.stream(spark, str(source)))
    emitted = []
    assert changes_df.columns == [*OBSERVATIONS.columns, "previous", "state"]
    changes_df = changes_df.drop("previous", "state")
    run_stream(
        changes_df,
        warehouse,
        tables.STREAMED_HISTORY,
        lambda batch_df, _: emitted.extend(batch_df.collect()),
        StreamConfig(),
    )
    assert sorted(emitted, key=repr) == sorted(
        OBSERVATIONS.read(spark, str(source)).collect(), key=repr
    )


def test_state_round_trips_large_integers_nulls_and_microseconds(warehouse, source):
    # The first timestamp falls in the session time zone's daylight saving gap.
    timestamps = ["2026-03-08 02:30:00.000001", "2026-03-08 02:30:00.000002"]
    large_int = 2**60 + 1
    rows = [
        make_observation(seq, ts, large_int + seq, None, None, est_payout=large_int)
        for seq, ts in enumerate(timestamps)
    ]
    write_input_file(source, OBSERVATIONS, rows)
    columns = (
        "snapshot_at",
        "cn_lowest",
        "prev_cn_lowest",
        "est_payout",
        "prev_offer_price",
        "prev_in_stock",
    )
    assert values(changes.stream_changes(warehouse), *columns) == [
        (at(timestamps[0]), large_int, None, large_int, None, None),
        (at(timestamps[1]), large_int + 1, large_int, large_int, 0, None),
    ]
    assert values(changes.read_state_store(warehouse)) == [
        (1, "265", at(timestamps[1]), large_int + 1, 0, None)
    ]


def test_existing_stream_output_requires_its_checkpoint(spark, warehouse, source):
    write_input_file(source, EXPORT_ROWS, make_export())
    counts = values(exports.stream_exports(warehouse))
    assert values(queries.export_ingest_stream(spark, warehouse)) == counts

    without_checkpoint = Warehouse.scratch(spark, str(source))
    without_checkpoint.append(tables.LOAD_COUNTS, warehouse.read(tables.LOAD_COUNTS))
    with pytest.raises(FileNotFoundError, match="progress"):
        exports.stream_exports(without_checkpoint)


def test_compaction_keeps_latest_row_per_key(warehouse):
    keyed_table = KeyedTable(
        Table("counts", {"key": "string", "total": "bigint"}), ("key",), compact_every=3
    )
    for batch_id, rows in enumerate(
        [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)]]
    ):
        keyed_table.upsert(warehouse, make_df(keyed_table.table, rows), batch_id)
    assert values(keyed_table.read(warehouse)) == [("a", 2), ("b", 4), ("c", 3)]
    assert warehouse.read(keyed_table.table).count() == 4


@pytest.mark.parametrize(
    "lateness, expected", [(None, [1, 2, 3]), (timedelta(days=2), [1, 2])]
)
def test_alerts_drop_late_rows_only_when_lateness_is_set(
    warehouse, source, lateness, expected
):
    write_input_file(source, VARIANTS, [])
    for sku_id, day in enumerate([20, 21, 10], 1):
        write_input_file(
            source,
            OBSERVATIONS,
            [make_observation(sku_id, f"2026-05-{day}", sku_id=sku_id)],
        )
    alerts_df = observations.stream_pick_alerts(
        warehouse, StreamConfig(files_per_batch=1, lateness=lateness)
    )
    assert values(alerts_df, "sku_id") == expected


@pytest.mark.parametrize(
    "lateness, expected", [(None, [10, 20, 21]), (timedelta(days=2), [20, 21])]
)
def test_search_visit_join_respects_allowed_lateness(
    warehouse, source, lateness, expected
):
    for search_day, visit_day in [(10, 20), (20, 21), (21, 22), (23, 10)]:
        write_input_file(
            source,
            SEARCH_PAGES,
            [
                make_search_page(
                    search_day, "A-1", f"2026-05-{search_day} 07:00", card("A-1")
                )
            ],
        )
        write_input_file(
            source,
            OPTION_PAYLOADS,
            [make_visit(visit_day, "9001", f"2026-05-{visit_day} 07:10", {})],
        )
    pairs_df = retail.stream_stocked_listings(
        warehouse, StreamConfig(files_per_batch=1, lateness=lateness)
    )
    assert values(pairs_df, "lookup_id") == expected


@pytest.mark.parametrize(
    "partitions, expected",
    [(8, []), (96, [("hot", 12)]), (3000, [("hot", 64), ("warm", 20)])],
)
def test_salt_grids_scale_with_partition_count_for_hot_keys_only(partitions, expected):
    listings = (
        ["hot"] * 1000 + ["warm"] * 99 + [None] * 500 + list(map(str, range(1901)))
    )
    visits_df = make_df(
        OPTION_PAYLOADS, [{"goods_no": listing} for listing in listings]
    )
    assert values(retail.compute_salt_grids(visits_df, partitions)) == expected
    assert retail.compute_salt_grids(visits_df.limit(0), partitions).isEmpty()


def test_hot_key_keeps_its_salt_grid_after_restart(warehouse, source):
    def write_searches_and_visits(ids: range) -> None:
        write_input_file(
            source,
            SEARCH_PAGES,
            [
                make_search_page(lookup_id, "A-1", "2026-05-24 07:00", card("A-1"))
                for lookup_id in ids
            ],
        )
        write_input_file(
            source,
            OPTION_PAYLOADS,
            [make_visit(visit_id, "9001", "2026-05-24 07:01", {}) for visit_id in ids],
        )

    write_searches_and_visits(range(20))
    retail.stream_stocked_listings(warehouse)
    write_searches_and_visits(range(20, 40))
    write_input_file(
        source,
        OPTION_PAYLOADS,
        [
            make_visit(visit_id, "7", "2026-05-24 07:01", {})
            for visit_id in range(40, 400)
        ],
    )
    pairs = values(retail.stream_stocked_listings(warehouse), "lookup_id", "visit_id")
    assert pairs == [
        (lookup_id, visit_id) for lookup_id in range(40) for visit_id in range(40)
    ]
    assert values(warehouse.read(tables.LISTING_GRIDS)) == [("9001", 6)]

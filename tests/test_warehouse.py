"""Tests for appending to, replacing, compacting and overlaying warehouse tables."""

import re
from datetime import date
from types import SimpleNamespace

import pytest

from pricegap.session import get_shared_dir
from pricegap.sources.tables import OFFER_LOG, Table
from pricegap.sources.warehouse import StagedWrite, Warehouse, get_batch_names
from tests.samples import make_not_found_marker
from tests.support import (
    Stopped,
    after_next_write,
    make_df,
    write_input_file,
    physical_plan,
    corrupt_files,
    stop_before_writing,
    values,
)

LEFT = Table("left", {"id": "bigint"})
RIGHT = Table("right", {"id": "bigint"})


def ids(*row_ids):
    return make_df(LEFT, [(row_id,) for row_id in row_ids])


def test_missing_table_raises_unless_missing_ok(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read(LEFT)
    assert warehouse.read(LEFT, missing_ok=True).dtypes == [("id", "bigint")]


def test_named_batch_append_is_idempotent(warehouse, source):
    write_input_file(source, LEFT, [{"id": 1}])
    assert values(warehouse.append(LEFT, ids(2), "first")) == [2]
    snapshot_df = warehouse.read(LEFT)
    assert values(warehouse.append(LEFT, ids(3), "first")) == [2]
    warehouse.append(LEFT, ids(4), "2")
    assert values(warehouse.read(LEFT)) == [1, 2, 4]
    assert values(snapshot_df) == [1, 2]
    with pytest.raises(ValueError):
        warehouse.append(LEFT, ids(5), "../elsewhere")


def test_replace_supersedes_all_existing_rows(warehouse, source):
    write_input_file(source, LEFT, [{"id": 1}])
    warehouse.append(LEFT, ids(2))
    warehouse.replace({LEFT: ids(3), RIGHT: ids(4)})
    old_location = warehouse.location(LEFT)
    warehouse.replace({LEFT: warehouse.read(LEFT).selectExpr("id * 10 AS id")})
    warehouse.append(LEFT, ids(5))
    assert (values(warehouse.read(LEFT)), values(warehouse.read(RIGHT))) == (
        [5, 30],
        [4],
    )
    assert warehouse.superseded() == [f"file:{warehouse.target}/left", old_location]
    assert values(LEFT.read(warehouse.spark, str(source))) == [1]


def test_multi_table_replace_is_atomic(warehouse):
    warehouse.replace({LEFT: ids(1), RIGHT: ids(1)})
    with stop_before_writing(RIGHT), pytest.raises(Stopped):
        warehouse.replace({LEFT: ids(2), RIGHT: ids(2)})
    assert values(warehouse.read(LEFT)) == values(warehouse.read(RIGHT)) == [1]


def test_multi_table_read_is_consistent_during_concurrent_replace(warehouse):
    warehouse.replace({LEFT: ids(1), RIGHT: ids(1)})
    original_read = warehouse.read
    pending = [{LEFT: ids(2), RIGHT: ids(2)}]

    def read_with_concurrent_replace(*args):
        df = original_read(*args)
        if pending:
            warehouse.replace(pending.pop())
        return df

    warehouse.read = read_with_concurrent_replace
    assert [values(df) for df in warehouse.read_together(LEFT, RIGHT)] == [[2], [2]]


def test_schema_evolution_reads_new_columns_as_null_in_old_files(warehouse):
    evolved_table = LEFT.plus(note="string")
    warehouse.append(LEFT, ids(1))
    warehouse.append(evolved_table, make_df(evolved_table, [(2, "")]))
    assert values(warehouse.read(evolved_table)) == [(1, None), (2, "")]


def make_lookups(*days: int) -> list[dict]:
    return [
        make_not_found_marker(day, "A", f"2026-05-{day} {time}")
        for day in days
        for time in ("00:00", "23:59:59")
    ]


def test_read_days_prunes_date_partitions(warehouse, source):
    write_input_file(source, OFFER_LOG, make_lookups(20, 21))
    warehouse.append(
        OFFER_LOG, make_df(OFFER_LOG, [*make_lookups(20, 21, 22), {"seq": 99}])
    )
    day_df = warehouse.read_days(OFFER_LOG, date(2026, 5, 21), date(2026, 5, 21))
    assert values(day_df, "seq") == [21] * 4 and day_df.columns == list(
        OFFER_LOG.columns
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*day#\d+ >= 2026-05-21", physical_plan(day_df)
    )
    assert values(warehouse.read_days(OFFER_LOG, date(2026, 5, 22)), "seq") == [22, 22]


@pytest.mark.parametrize("replaced", [False, True])
def test_compaction_merges_files_and_preserves_rows(warehouse, source, replaced):
    write_input_file(source, OFFER_LOG, make_lookups(19))
    if replaced:
        warehouse.replace({OFFER_LOG: OFFER_LOG.empty(warehouse.spark)})
    for batch_name in ("007", None):
        warehouse.append(
            OFFER_LOG, make_df(OFFER_LOG, make_lookups(20, 21)), batch_name
        )
        rows_before = values(warehouse.read(OFFER_LOG))
        with stop_before_writing(OFFER_LOG), pytest.raises(Stopped):
            warehouse.compact(OFFER_LOG)
        warehouse.compact(OFFER_LOG)
        assert values(
            warehouse.append(OFFER_LOG, make_df(OFFER_LOG, make_lookups(28)), "007"),
            "seq",
        ) == [20, 20, 21, 21]
        assert values(warehouse.read(OFFER_LOG)) == rows_before
    assert (
        sum(warehouse.target in file for file in warehouse.read(OFFER_LOG).inputFiles())
        == 2
    )
    write_input_file(source, OFFER_LOG, make_lookups(22))
    assert set(values(warehouse.read(OFFER_LOG), "seq")) == (
        {20, 21} if replaced else {19, 20, 21, 22}
    )


def test_batch_appended_during_compaction_is_preserved(warehouse):
    def append_day(day: int):
        return warehouse.append(
            OFFER_LOG, make_df(OFFER_LOG, make_lookups(day)[:1]), f"day-{day}"
        )

    append_day(20)
    for day in (21, 22):
        active_path = warehouse.location(OFFER_LOG).removeprefix("file:")
        with after_next_write(lambda: append_day(day)):
            warehouse.compact(OFFER_LOG)
        assert values(append_day(day), "seq") == [day]
        assert values(warehouse.read(OFFER_LOG), "seq") == list(range(20, day + 1))
        assert values(warehouse.read_days(OFFER_LOG, date(2026, 5, day)), "seq") == [
            day
        ]
        assert f"file:{active_path}" not in warehouse.superseded()

    warehouse.compact(OFFER_LOG)
    assert len(warehouse.superseded()) == 3
    for directory in warehouse.superseded():
        corrupt_files(directory)
    assert values(warehouse.read(OFFER_LOG), "seq") == [20, 21, 22]


def test_compaction_during_append_loses_no_rows(warehouse):
    warehouse.append(OFFER_LOG, make_df(OFFER_LOG, make_lookups(20)))
    with after_next_write(lambda: warehouse.compact(OFFER_LOG)):
        warehouse.append(OFFER_LOG, make_df(OFFER_LOG, make_lookups(21)))
    assert values(warehouse.read(OFFER_LOG), "seq") == [20, 20, 21, 21]


def test_compaction_aborts_on_concurrent_replace(warehouse):
    warehouse.append(OFFER_LOG, make_df(OFFER_LOG, make_lookups(20)))
    replacement = {OFFER_LOG: make_df(OFFER_LOG, make_lookups(21))}
    with after_next_write(lambda: warehouse.replace(replacement)), pytest.raises(
        RuntimeError, match="replaced"
    ):
        warehouse.compact(OFFER_LOG)
    assert values(warehouse.read(OFFER_LOG), "seq") == [21, 21]


def test_named_batch_append_does_not_read_existing_data_files(warehouse):
    warehouse.append(OFFER_LOG, make_df(OFFER_LOG, make_lookups(20)), "old")
    warehouse.compact(OFFER_LOG)
    corrupt_files(warehouse.target)
    with stop_before_writing(OFFER_LOG):
        warehouse.append(OFFER_LOG, make_df(OFFER_LOG, make_lookups(28)), "old")
    assert values(
        warehouse.append(OFFER_LOG, make_df(OFFER_LOG, make_lookups(21)), "new"), "seq"
    ) == [21, 21]


def test_compaction_preserves_all_batch_names(warehouse):
    warehouse.append(OFFER_LOG, make_df(OFFER_LOG, make_lookups(20)), ["b", "a"])
    warehouse.append(OFFER_LOG, make_df(OFFER_LOG, make_lookups(21)), "c")
    for _ in range(2):
        batches = warehouse.batches(OFFER_LOG)
        assert get_batch_names(batches) == {"a", "b", "c"} and warehouse.has_batch(
            OFFER_LOG, "a"
        )
        assert values(
            warehouse.read_batches(OFFER_LOG, batches, {"a", "b"}), "seq"
        ) == [20, 20]
        warehouse.compact(OFFER_LOG)


def test_staged_write_is_not_visible_until_published(warehouse):
    warehouse.replace({LEFT: ids(1)})
    staged = StagedWrite(warehouse)
    staged.write(LEFT, ids(2))
    staged.write(RIGHT, staged.read(LEFT).selectExpr("id + 1 AS id"))
    assert values(warehouse.read(LEFT)) == [1] and not warehouse.exists(RIGHT)
    staged.publish()
    assert (values(warehouse.read(LEFT)), values(warehouse.read(RIGHT))) == ([2], [3])


def test_scratch_warehouse_does_not_modify_source(spark, warehouse):
    warehouse.append(LEFT, ids(1))
    scratch = Warehouse.scratch(spark, warehouse)
    scratch.append(LEFT, ids(2))
    assert (values(scratch.read(LEFT)), values(warehouse.read(LEFT))) == ([1, 2], [1])
    assert scratch.target.startswith(spark.sparkContext.getCheckpointDir())


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

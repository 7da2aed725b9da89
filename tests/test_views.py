"""Tests for materialized views that refresh incrementally from a log table."""

import pytest
from pyspark.sql import functions as F

from pricegap.sources.tables import Table
from pricegap.sources.views import MaterializedView
from pricegap.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    make_df,
    write_input_file,
    corrupt_files,
    stop_before_writing,
    values,
)

READINGS = Table(
    "readings",
    {"key": "string", "level": "bigint", "time": "timestamp_ntz"},
    dated_by="time",
)
PEAKS_VIEW = MaterializedView(
    Table("peaks", {"key": "string", "level": "bigint"}),
    READINGS,
    lambda df: df.groupBy("key").agg(F.max("level").alias("level")),
    fold_every=3,
)


def make_readings(**levels: int) -> list[dict]:
    return [{"key": key, "level": level} for key, level in levels.items()]


def refresh_peaks(warehouse) -> dict:
    return dict(values(PEAKS_VIEW.refresh(warehouse)))


def test_refresh_appends_deltas_until_compaction_threshold(warehouse):
    row_counts = []
    for levels in ({"a": 1, "b": 5, "c": 1}, {"a": 2}, {"b": 3}, {"d": 1}):
        warehouse.append(READINGS, make_df(READINGS, make_readings(**levels)))
        assert refresh_peaks(warehouse) == refresh_peaks(warehouse)
        corrupt_files(warehouse.location(READINGS))
        row_counts.append(warehouse.read(PEAKS_VIEW.table).count())
    assert refresh_peaks(warehouse) == {"a": 2, "b": 5, "c": 1, "d": 1}
    assert row_counts == [3, 4, 5, 4]


def test_no_batch_is_lost_after_failed_refresh_and_compaction(warehouse):
    warehouse.append(READINGS, make_df(READINGS, make_readings(a=1)))
    assert refresh_peaks(warehouse) == {"a": 1}
    warehouse.append(READINGS, make_df(READINGS, make_readings(b=2)))
    with stop_before_writing(PEAKS_VIEW.table), pytest.raises(Stopped):
        refresh_peaks(warehouse)
    warehouse.compact(READINGS)
    assert refresh_peaks(warehouse) == {"a": 1, "b": 2}
    assert warehouse.read(PEAKS_VIEW.table).count() == 2


def test_refresh_drops_rows_removed_from_log(warehouse, source, tmp_path):
    write_input_file(source, READINGS, make_readings(a=9))
    assert refresh_peaks(warehouse) == {"a": 9}
    write_input_file(tmp_path, READINGS, make_readings(a=8))
    part_file = "readings.parquet/part-00000.parquet"
    (source / part_file).write_bytes((tmp_path / part_file).read_bytes())
    assert refresh_peaks(warehouse) == {"a": 8}
    for level in (7, 6):
        warehouse.replace({READINGS: make_df(READINGS, make_readings(a=level))})
        assert refresh_peaks(warehouse) == {"a": level}


def test_scratch_warehouse_refreshes_incrementally_from_source_view(spark, warehouse):
    warehouse.append(READINGS, make_df(READINGS, make_readings(a=1, b=1)))
    refresh_peaks(warehouse)
    corrupt_files(warehouse.location(READINGS))
    scratch = Warehouse.scratch(spark, warehouse)
    scratch.append(READINGS, make_df(READINGS, make_readings(a=2)))
    assert (refresh_peaks(scratch), refresh_peaks(warehouse)) == (
        {"a": 2, "b": 1},
        {"a": 1, "b": 1},
    )


def test_read_includes_unprocessed_batches_without_writing(warehouse):
    warehouse.append(READINGS, make_df(READINGS, make_readings(a=1, b=3)))
    assert values(PEAKS_VIEW.read(warehouse)) == [
        ("a", 1),
        ("b", 3),
    ] and not warehouse.exists(PEAKS_VIEW.table)
    refresh_peaks(warehouse)
    corrupt_files(warehouse.location(READINGS))
    warehouse.append(READINGS, make_df(READINGS, make_readings(a=2, b=2)))
    assert values(PEAKS_VIEW.read(warehouse)) == [("a", 2), ("b", 3)]
    assert values(warehouse.read(PEAKS_VIEW.table)) == [("a", 1), ("b", 3)]


def test_missing_log_raises_unless_missing_ok(warehouse):
    assert PEAKS_VIEW.refresh(warehouse, missing_ok=True).isEmpty()
    with pytest.raises(FileNotFoundError):
        PEAKS_VIEW.refresh(warehouse)

"""Helpers for building small tables and comparing results."""

import math
import os
import re
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricegap.plans.statements import get_sql_statement
from pricegap.sources import warehouse as warehouse_module
from pricegap.sources.tables import Table


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def export_name(date_stamp: str) -> str:
    return f"Export item search results{date_stamp}.xlsx"


def _to_arrow_table(ddl: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert {name for record in records for name in record} <= set(schema.names)
    return pa.Table.from_pylist(records, schema)


def make_df(schema: Table | str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from the given rows. Columns missing from a dict are null."""
    ddl = schema if isinstance(schema, str) else schema.ddl
    return SparkSession.active().createDataFrame(
        _to_arrow_table(ddl, rows), StructType.fromDDL(ddl)
    )


def write_input_file(
    folder: Path, table: Table, rows: Iterable[dict] | pa.Table
) -> None:
    """Append a Parquet file to a table in an input folder. Modification times increase in write order."""
    table_dir = Path(table.path(str(folder)))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index:05d}.parquet"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else _to_arrow_table(table.ddl, rows), path
    )
    os.utime(path, (1_700_000_000 + file_index, 1_700_000_000 + file_index))


def _sort_key(row: Sequence) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows as sorted tuples, nulls first, or as scalars if there is only one column."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            (
                math.isclose(actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(actual_value, float) and isinstance(expected_value, float)
                else actual_value == expected_value
            )
            for actual_value, expected_value in zip(
                actual_row, expected_row, strict=True
            )
        )
        assert all(matches), f"{actual_row} != {expected_row}"


def query_tables(folder: str | Path, sql: str) -> list[tuple]:
    """Run DuckDB SQL over the tables of an input folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_glob}')"
            )
        return connection.execute(sql).fetchall()


def run_sql_statement(
    folder: str | Path, query_name: str, columns: Sequence[str]
) -> list[tuple]:
    """Run the library's SQL statement for a query in DuckDB and return the given columns."""
    select_list = ", ".join(f'"{column}"' for column in columns)
    return query_tables(
        folder, f"SELECT {select_list} FROM (\n{get_sql_statement(query_name)})"
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def executed_nodes(df: DataFrame) -> list:
    """Return the plan nodes that ran when ``df`` was collected, excluding those below a reused exchange."""

    def flatten_plan(node) -> list:
        if node.nodeName() == "AdaptiveSparkPlan":
            return flatten_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return flatten_plan(node.plan())
        children = map(node.children().apply, range(node.children().size()))
        return [
            node,
            *(descendant for child in children for descendant in flatten_plan(child)),
        ]

    return flatten_plan(df._jdf.queryExecution().executedPlan())


@contextmanager
def scans_run(spark: SparkSession):
    """Yield a list that is populated on exit with the first path of every file scan run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scan_paths = []

    def get_latest_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    baseline_id = get_latest_execution_id()
    # Adaptive query execution would list each scan twice, in the initial plan and in the final plan.
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield scan_paths
    for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1):
        if (execution := status_store.execution(execution_id)).isDefined():
            scan_paths += re.findall(
                r"Location: \w+ \[file:([^,\]]+)",
                execution.get().physicalPlanDescription(),
            )


def corrupt_files(folder: str | Path, pattern: str = "*.parquet") -> None:
    """Zero out the matching files under a folder so that readers fail, preserving file sizes and timestamps."""
    for path in filter(
        Path.is_file, Path(str(folder).removeprefix("file:")).rglob(pattern)
    ):
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


class Stopped(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def after_next_write(action):
    """Run ``action`` between the next warehouse write and its commit, to simulate a concurrent process."""
    original_write = warehouse_module._write
    pending_actions = [action]

    def write_then_run_action(*args):
        original_write(*args)
        if pending_actions:
            pending_actions.pop()()

    with mock.patch.object(warehouse_module, "_write", write_then_run_action):
        yield


@contextmanager
def stop_before_writing(table: Table):
    """Make every write to ``table`` raise ``Stopped`` within the block."""
    original_write = warehouse_module._write

    def failing_write(target_table: Table, *args):
        if target_table.name == table.name:
            raise Stopped(table.name)
        original_write(target_table, *args)

    with mock.patch.object(warehouse_module, "_write", failing_write):
        yield


def area_under_roc(labeled_scores: Iterable[tuple[bool | None, float]]) -> float:
    """Compute ROC AUC pairwise, as the probability that a positive example scores above a negative one."""
    labeled_scores = list(labeled_scores)
    positives, negatives = (
        np.array([score for label, score in labeled_scores if label is target_label])
        for target_label in (True, False)
    )
    return float((np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2)

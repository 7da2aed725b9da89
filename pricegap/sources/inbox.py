"""A batch and streaming Spark data source for the sellers' download directories.

Workbooks are pruned by file name, so those outside the requested date range are never opened. As with Spark's built-in
file sources, files are listed during query planning and opened by tasks.
"""

import json
import math
import operator
import re
from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pricegap.functions.exports import EXPORT_NAME_PATTERN
from pricegap.session import register_module_by_value
from pricegap.sources.files import create_file, list_file_sizes, open_file, qualify_path
from pricegap.sources.workbooks import (
    PARSED_ROW_SCHEMA,
    URI_PREFIX_PATTERN,
    parse_file,
    build_error_batch,
)

register_module_by_value(__name__)

FORMAT = "export_workbooks"

# Filters that can be pushed down to the file listing, each evaluated as op(file_value, filter_value).
_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, allowed_values: value in allowed_values,
    datasource.StringStartsWith: str.startswith,
}


class Workbook(NamedTuple):
    """A dated export file. If its size changes (e.g. it was listed mid-download), it is treated as a new file."""

    uri: str
    size: int

    @property
    def path(self) -> str:
        return re.sub(URI_PREFIX_PATTERN, "", self.uri)

    @property
    def load_date(self) -> date | None:
        name_match = re.fullmatch(
            EXPORT_NAME_PATTERN.removesuffix(r"\z"), self.uri.rpartition("/")[2]
        )
        try:
            return name_match and date.fromisoformat(name_match[1])
        except ValueError:
            return None


class WorkbookSource(datasource.DataSource):
    """Reads the sheet rows of all dated exports under a directory as strings, with their ``path`` and ``load_date``.

    Each file also yields one status row with a null ``row_no``, holding its ``missing_headers`` or the ``problem`` that
    made it unreadable. Options: ``first`` and ``last`` bound the date range, and ``tasks`` is the minimum task count.
    Streaming reads require a ``listings`` directory and can be rate-limited with ``files_per_batch``.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return from_arrow_schema(PARSED_ROW_SCHEMA).add("load_date", "date")

    def reader(self, schema: StructType) -> datasource.DataSourceReader:
        return _BatchReader(self.options)

    def streamReader(self, schema: StructType) -> datasource.DataSourceStreamReader:
        return _StreamReader(self.options)


def read_workbooks(
    spark: SparkSession, folder: str, condition: Column | str = "true"
) -> DataFrame:
    """Read the :class:`WorkbookSource` rows that match ``condition``. Date and path predicates prune the files.

    Spark 4.1 keeps one set of pushed filters per loaded Python source, so two uses of a DataFrame would both get the
    filters pushed last. The ``inline`` generator acts as a barrier that blocks pushdown of downstream filters.
    """
    # Spark rejects a Python source that implements filter pushdown unless this is enabled.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    df = spark.read.load(
        qualify_path(spark, folder), FORMAT, **_register_data_source(spark)
    )
    return df.where(condition).select(inline(array(struct("*"))))


def stream_workbooks(
    spark: SparkSession,
    folder: str,
    listings_dir: str,
    first_date: date | None = None,
    last_date: date | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream :class:`WorkbookSource` rows as files arrive. Retain ``listings_dir`` for as long as the checkpoint."""
    raw_options = {
        "first": first_date,
        "last": last_date,
        "files_per_batch": files_per_batch,
        "listings": qualify_path(spark, listings_dir),
    }
    options = {name: str(value) for name, value in raw_options.items() if value}
    return spark.readStream.load(
        qualify_path(spark, folder), FORMAT, **options, **_register_data_source(spark)
    )


def _register_data_source(spark: SparkSession) -> dict[str, int]:
    spark.dataSource.register(WorkbookSource)
    return {"tasks": spark.sparkContext.defaultParallelism}


class _BaseReader:
    """Logic shared by the batch and stream readers: workbook discovery, partition planning and parsing."""

    def __init__(self, options: dict[str, str]):
        self._options = dict(options)

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        for workbook in map(Workbook._make, partition.value):
            try:
                with open_file(workbook.uri) as file:
                    batches = parse_file(workbook.path, file.read())
            except FileNotFoundError as error:
                batches = [build_error_batch(workbook.path, error)]
            for batch in batches:
                yield batch.append_column(
                    "load_date", pa.repeat(workbook.load_date, len(batch))
                )

    def _workbooks(self) -> list[Workbook]:
        first_date = self._options.get("first", str(date.min))
        last_date = self._options.get("last", str(date.max))
        candidates = map(Workbook._make, list_file_sizes(self._options["path"]))
        return sorted(
            workbook
            for workbook in candidates
            if workbook.load_date and first_date <= str(workbook.load_date) <= last_date
        )

    def _deal(
        self, workbooks: Sequence[Workbook], bytes_per_task: int = 1 << 24
    ) -> list[datasource.InputPartition]:
        target_tasks = max(
            int(self._options.get("tasks", 1)),
            math.ceil(sum(size for _, size in workbooks) / bytes_per_task),
        )
        num_tasks = max(min(target_tasks, len(workbooks)), 1)
        by_size = sorted(map(tuple, workbooks), key=operator.itemgetter(1))
        return [
            datasource.InputPartition(by_size[task_index::num_tasks])
            for task_index in range(num_tasks)
        ]


class _BatchReader(_BaseReader, datasource.DataSourceReader):
    _filters: Sequence[datasource.Filter] = ()

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        pushdown_columns = (("load_date",), ("path",))
        self._filters = [
            f
            for f in filters
            if type(f) in _FILTER_OPERATORS and f.attribute in pushdown_columns
        ]
        return [f for f in filters if f not in self._filters]

    def partitions(self) -> list[datasource.InputPartition]:
        def matches_filters(workbook: Workbook) -> bool:
            return all(
                _FILTER_OPERATORS[type(f)](getattr(workbook, *f.attribute), f.value)
                for f in self._filters
            )

        return self._deal(list(filter(matches_filters, self._workbooks())))


class _StreamReader(_BaseReader, datasource.DataSourceStreamReader):
    """Files arrive in any order and with arbitrary timestamps, so neither names nor times can serve as offsets. The
    offset counts *listings*: small, immutable manifest files that each record the new workbooks found in one scan.
    """

    _seen: set[Workbook] | None = None
    _count = 0

    def initialOffset(self) -> dict:
        return {"listings": 0}

    def latestOffset(self) -> dict:
        if self._seen is None:
            listing_files = list_file_sizes(self._options["listings"], missing_ok=True)
            self._count = sum(uri.endswith(".json") for uri, _ in listing_files)
            self._seen = set(self._listed(0, self._count))
        new_workbooks = [
            workbook for workbook in self._workbooks() if workbook not in self._seen
        ]
        if new_workbooks := new_workbooks[
            : int(self._options.get("files_per_batch", len(new_workbooks)))
        ]:
            with create_file(self._listing(self._count)) as file:
                file.write(json.dumps(new_workbooks).encode())
            self._seen.update(new_workbooks)
            self._count += 1
        return {"listings": self._count}

    def partitions(self, start: dict, end: dict) -> list[datasource.InputPartition]:
        return self._deal(list(self._listed(start["listings"], end["listings"])))

    def _listed(self, start: int, stop: int) -> Iterator[Workbook]:
        for index in range(start, stop):
            with open_file(self._listing(index)) as file:
                yield from map(Workbook._make, json.loads(file.read()))

    def _listing(self, index: int) -> str:
        return f"{self._options['listings']}/{index:09d}.json"

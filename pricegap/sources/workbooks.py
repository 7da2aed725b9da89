"""Read export workbooks into DataFrames.

Executors list the files, Spark filters and repartitions the listing, and each task then parses its files. Workbooks
are not splittable, but the format limits a sheet to about a million rows.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    isnotnull,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pricegap.functions.exports import EXPORT_GLOB, export_date, extract_file_name
from pricegap.functions.text import to_integer
from pricegap.session import register_module_by_value, get_shuffle_partitions
from pricegap.sources.files import list_files, open_file
from pricegap.sources.tables import EXPORT_ROWS, WORKBOOK_ROWS
from pricegap.sources.xlsx import CORRUPT_FILE_ERRORS, open_workbook

register_module_by_value(__name__)

# Required export headers, mapped to their column names.
HEADER_TO_COLUMN = {
    "SPU ID": "spu_id",
    "Style ID": "style_id",
    "Item Name": "item_name",
    "Brand": "brand",
    "Primary Category": "primary_cat",
    "SPU Image": "spu_image",
    "SKU ID": "sku_id",
    "Size/Spec/Color": "size_spec",
    "SKU Image": "sku_image",
    "Listing Status: 0: Not Listed; 1: Listed": "listing_status",
    "30-Day Average": "avg_30_day",
    "CN Lowest": "cn_lowest",
    "Est. payout:": "est_payout",
    "Total Sales": "total_sales",
}

# Cell values that are treated as null.
NULL_MARKERS = ("N/A", "n/a", "NA", "#N/A", "NULL", "null", "None", "NaN", "nan")

_CELL_COLUMNS = list(HEADER_TO_COLUMN.values())
_STRING_LIST_TYPE = pa.list_(pa.string())
_NULL_ROW = (None,) * (1 + len(_CELL_COLUMNS))
_LAYOUT_SCHEMA = pa.schema(
    {
        "path": "string",
        "sheet_names": _STRING_LIST_TYPE,
        "headers": _STRING_LIST_TYPE,
        "data_rows": "int64",
    }
)
_ROWS_PER_BATCH = 10_000

# Each record is a sheet row or, when row_no is null, file-level metadata.
PARSED_ROW_SCHEMA = pa.schema(
    {
        "path": "string",
        "problem": "string",
        "missing_headers": _STRING_LIST_TYPE,
        "row_no": "int64",
    }
    | dict.fromkeys(_CELL_COLUMNS, "string")
)

# Matches the scheme and host that precede a URI's path.
URI_PREFIX_PATTERN = r"\A[^/]+:(//[^/]*)?"


def list_exports(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """List files under ``folder`` matching ``EXPORT_GLOB``, with ``uri``, ``modified_at`` and unprefixed ``path``."""
    files_df = list_files(spark, folder, EXPORT_GLOB, recursive)
    return files_df.withColumn("path", regexp_replace("uri", URI_PREFIX_PATTERN, ""))


def parse_exports(files_df: DataFrame) -> DataFrame:
    """Parse all dated exports into ``PARSED_ROW_SCHEMA`` rows. An unreadable file yields one row with ``problem`` set.

    Each input row has a ``path``, and either the file's ``content`` or a ``uri`` that a task can open.
    """
    dated_df = files_df.where(_load_date().isNotNull())
    if "content" in files_df.columns:
        dated_df = dated_df.select("path", "content")
    else:
        dated_df = dated_df.select("path", "uri").repartition(
            get_shuffle_partitions(files_df)
        )
    return dated_df.mapInArrow(_parse_files, from_arrow_schema(PARSED_ROW_SCHEMA))


def parse_file(path: str, content: bytes) -> list[pa.RecordBatch]:
    """Eagerly parse one file into ``PARSED_ROW_SCHEMA`` batches, so that a corrupt file yields no partial data."""
    try:
        return [
            _to_record_batch(rows, PARSED_ROW_SCHEMA)
            for rows in batched(_iter_file_rows(path, content), _ROWS_PER_BATCH)
        ]
    except CORRUPT_FILE_ERRORS as error:
        return [build_error_batch(path, error)]


def build_error_batch(path: str, error: Exception) -> pa.RecordBatch:
    return _to_record_batch(
        [(path, f"{type(error).__name__}: {error}", None, *_NULL_ROW)],
        PARSED_ROW_SCHEMA,
    )


def get_non_empty_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that have at least one non-null cell, as strings, with their file's ``load_date``."""
    cell_cols = {
        name: when(~col(name).isin(*NULL_MARKERS), col(name)) for name in _CELL_COLUMNS
    }
    rows_df = parsed_df.withColumns({**cell_cols, "load_date": _load_date()}).dropna(
        how="all", subset=_CELL_COLUMNS
    )
    return rows_df.select(*WORKBOOK_ROWS.columns)


def get_parse_errors(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(col("problem").isNotNull()).select("path", "problem")


def to_export_rows(rows_df: DataFrame, file_name: Column | None = None) -> DataFrame:
    """Convert workbook rows to the ``EXPORT_ROWS`` schema that loads read. Non-integer IDs become null.

    ``file_name`` identifies each file. It defaults to the base name, which is unique within one download folder.
    """
    file_name = extract_file_name("path") if file_name is None else file_name
    integer_cols = ("spu_id", "sku_id", "listing_status")
    casts = {
        name: to_integer(name).try_cast(EXPORT_ROWS.columns[name])
        for name in integer_cols
    }
    return rows_df.withColumns({"file_name": file_name, **casts}).select(
        *EXPORT_ROWS.columns
    )


def inspect_workbook_layouts(files_df: DataFrame) -> DataFrame:
    """Report whether each ``.xlsx`` file is readable, its sheet names, and the layout of its first sheet."""
    workbooks_df = files_df.where(col("path").endswith(".xlsx")).select(
        "path", "content"
    )
    return workbooks_df.mapInArrow(
        _inspect_files, from_arrow_schema(_LAYOUT_SCHEMA)
    ).select(
        "path",
        isnotnull("sheet_names").alias("readable"),
        "sheet_names",
        array_size("headers").alias("header_count"),
        "data_rows",
        array_size(array_except(lit(list(HEADER_TO_COLUMN)), "headers")).alias(
            "missing_headers"
        ),
    )


def _load_date() -> Column:
    return export_date(extract_file_name("path"))


def _iter_file_contents(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    for path, source in zip(*batch.columns):
        if "uri" in batch.column_names:
            with open_file(source.as_py()) as file:
                yield path.as_py(), file.read()
        else:
            yield path.as_py(), source.as_py()


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in _iter_file_contents(batch):
            yield from parse_file(path, content)


def _iter_file_rows(path: str, content: bytes) -> Iterator[tuple]:
    columns = [None] * len(HEADER_TO_COLUMN)
    for row_number, cells in open_workbook(content)[1]:
        if row_number == 1:
            first_column_by_header = {
                header: column for column, header in sorted(cells.items(), reverse=True)
            }
            columns = [
                first_column_by_header.get(header) for header in HEADER_TO_COLUMN
            ]
        elif cells:
            yield path, None, None, row_number - 1, *map(cells.get, columns)
    yield path, None, [
        header for header, column in zip(HEADER_TO_COLUMN, columns) if column is None
    ], *_NULL_ROW


def _inspect_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _to_record_batch(
            [
                (path, *_inspect_file(content))
                for path, content in _iter_file_contents(batch)
            ],
            _LAYOUT_SCHEMA,
        )


def _inspect_file(content: bytes) -> tuple:
    try:
        sheet_names, rows = open_workbook(content)
        headers, data_row_count = [], 0
        for row_number, cells in rows:
            if row_number == 1:
                headers = list(cells.values())
            elif cells:
                data_row_count += 1
        return sheet_names, headers, data_row_count
    except CORRUPT_FILE_ERRORS:
        return None, None, None

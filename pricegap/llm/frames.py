"""Helpers for applying NumPy code to DataFrames and materializing the results."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from pricegap.functions.records import make_struct
from pricegap.llm.arrays import (
    BLOCK_BYTES,
    TextBuffer,
    to_text_buffer,
    iter_row_slices,
    run_starts,
)
from pricegap.session import materialize

Columns = Mapping[str, object]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a write's shuffle files when it finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_and_cleanup(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Run :func:`materialize`, then immediately delete the shuffle files it produced."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df, folder)


def temp_column_name() -> str:
    """Return a unique column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. A null text has a count of 0."""
    return coalesce(regexp_count("text", lit(r"\S+")), lit(0)).cast("bigint")


def document_key() -> Column:
    """Build a non-null join key from ``doc`` (the id, or the maximum bigint if null) and ``version`` (a text hash)."""
    return _make_join_key(
        doc=coalesce("doc_id", lit((1 << 63) - 1)), version=xxhash64("text")
    )


def serialize_columns(df: DataFrame) -> list[Column]:
    """Return all columns, with nested types serialized as JSON."""
    columns = [
        (col("`{}`".format(name.replace("`", "``"))), dtype)
        for name, dtype in df.dtypes
    ]
    nested_types = ("array", "map", "struct", "variant")
    return [
        to_json(column) if dtype.startswith(nested_types) else column
        for column, dtype in columns
    ]


def row_digest(df: DataFrame, seed: int = 0) -> Column:
    """Return a seeded 128-bit hash of all columns as a struct of ``high`` and ``low``. Only duplicate rows share it."""
    values = [
        part for value in serialize_columns(df) for part in (value.isNull(), value)
    ]
    return _make_join_key(
        **{half: xxhash64(lit(f"{half} {seed}"), *values) for half in ("high", "low")}
    )


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Keep the first row per key, reducing rows before the shuffle. Safe for any input column names."""
    rank_col = temp_column_name()
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(key).orderBy(order_by))
    )
    return ranked_df.where(col(rank_col) == 1).drop(rank_col)


def repeat_rows(df: DataFrame, key: str, per_task: int = 1 << 12) -> DataFrame:
    """Repeat each row ``count`` times (at least once), numbered from 0 in ``copy``. Split large counts across tasks."""
    last_copy = col("count") - 1
    large_chunks_df = df.where(last_copy >= per_task).withColumn(
        "copy", explode(sequence(lit(0), last_copy, lit(per_task)))
    )
    chunks_df = (
        df.where(last_copy < per_task)
        .withColumn("copy", lit(0))
        .union(large_chunks_df.repartition(key, "copy"))
    )
    return chunks_df.withColumn(
        "copy", explode(sequence("copy", least(col("copy") + per_task - 1, last_copy)))
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row. With a plain projection, Spark would inline its expression into every
    downstream filter on one of its fields.
    """
    temp_col = temp_column_name()
    with_struct_df = df.withColumn(temp_col, explode(array(struct_col)))
    return (
        with_struct_df.drop(*with_struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def measure_texts(
    text: Column, func: Callable[[TextBuffer], Columns], schema: str
) -> Column:
    """Compute a struct per row with an Arrow UDF, where ``func`` maps a block of texts to columns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def measure_batch(texts: pa.Array) -> pa.Array:
        blocks = (
            _batch(func(to_text_buffer(texts[row_slice])), arrow_schema)
            for row_slice in iter_row_slices(texts)
        )
        return pa.concat_arrays([block.to_struct_array() for block in blocks])

    return arrow_udf(measure_batch, spark_schema)(text.cast("binary"))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each batch as a mapping of column names to values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (_batch(columns, arrow_schema) for columns in func(batches)),
        schema,
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks with about ``block_bytes`` bytes in the ``data`` column."""
    return (
        batch[row_slice]
        for batch in batches
        if len(batch)
        for row_slice in iter_row_slices(batch["data"], block_bytes)
    )


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each block from :func:`iter_blocks` to any number of output rows."""
    return map_partitions(df, lambda batches: map(func, iter_blocks(batches)), schema)


def map_groups(
    df: DataFrame,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    min_batch_bytes: int = 0,
) -> DataFrame:
    """Group rows by the integer column ``group`` and apply ``func``. The caller must bound the group size.

    Small groups are coalesced into a single call until they reach ``min_batch_bytes``.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for table in _coalesce_batches(batches, min_batch_bytes):
            yield from func(table)

    return map_partitions(
        df.repartition("group").sortWithinPartitions("group"), process_partition, schema
    )


def _make_join_key(**fields: Column) -> Column:
    """Build a struct with the type it has when read from storage, so joining with its stored copy needs no cast.

    A cast would stop Spark from recognizing that rows are already partitioned by the key, causing an extra shuffle.
    """
    return make_struct(**fields).cast(
        StructType([StructField(name, LongType()) for name in fields])
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    buffer = []
    buffered_bytes = 0
    current_group = None
    for batch in batches:
        groups = batch["group"].to_numpy()
        starts = run_starts(groups).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            if (
                buffer
                and buffered_bytes >= min_bytes
                and groups[start] != current_group
            ):
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[start:stop])
            buffered_bytes = buffered_bytes + buffer[-1].nbytes
            current_group = groups[start]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(columns), schema)

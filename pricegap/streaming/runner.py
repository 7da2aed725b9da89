"""Helpers for running streaming queries against a warehouse."""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pricegap.functions.times import as_utc
from pricegap.sources.tables import Table
from pricegap.sources.warehouse import Warehouse

# State is retained for as long as late rows may arrive, so it must be stored on disk rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A scan task may buffer its entire input for the shuffle, and a stateful task sorts its partition before updating state.
_ROWS_PER_PARTITION = 1 << 20


@dataclass(frozen=True)
class StreamConfig:
    """Streaming query options. Without ``interval``, the query processes the available files and then stops.

    By default late rows are never dropped. Streams whose state grows over time (pick alerts and stocked listings)
    use ``lateness`` as the watermark delay: older state is evicted, and rows behind the watermark are dropped.
    """

    interval: timedelta | None = None
    files_per_batch: int | None = None
    lateness: timedelta | None = None


AVAILABLE_NOW = StreamConfig()


def read_source_stream(
    warehouse: Warehouse, table: Table, config: StreamConfig
) -> DataFrame:
    """Read ``table`` as a file stream from the warehouse's source folder."""
    source = warehouse.source
    while isinstance(source, Warehouse):
        source = source.source
    if source is None:
        raise ValueError("a stream needs a source folder")
    return table.stream(warehouse.spark, source, config.files_per_batch)


def with_event_time(
    rows: DataFrame, time: str, name: str, lateness: timedelta | None
) -> DataFrame:
    """Add the event-time column ``name``, with a watermark if ``lateness`` is set.

    Watermarks require an instant, so the wall-clock ``time`` column is interpreted as UTC.
    """
    event_time_df = rows.withColumn(name, as_utc(time))
    return (
        event_time_df
        if lateness is None
        else event_time_df.withWatermark(name, f"{lateness.total_seconds()} seconds")
    )


def format_batch_name(batch_id: int) -> str:
    return f"stream-{batch_id:09d}"


def choose_state_partitions(spark: SparkSession, backlog: int = 0) -> int:
    """Return the number of state partitions for a new stream, which is fixed once the stream starts.

    Adaptive execution cannot coalesce them, so one per core is a better default than Spark's 200. It cannot split
    them either, so the count increases when the first batch has a large ``backlog`` of rows to process.
    """
    default_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return max(default_partitions, math.ceil(backlog / _ROWS_PER_PARTITION))


def _scan_settings(spark: SparkSession, backlog: int) -> dict[str, str]:
    """Return settings that increase scan parallelism for a large ``backlog``.

    Spark splits files by compressed size, which is a poor proxy for row count.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    required_partitions = math.ceil(backlog / _ROWS_PER_PARTITION)
    default_partitions = int(
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism
    )
    return (
        {conf_key: str(required_partitions)}
        if required_partitions > default_partitions
        else {}
    )


def run_stream(
    rows: DataFrame,
    warehouse: Warehouse,
    sink_table: Table,
    write_batch: Callable[[DataFrame, int], object],
    config: StreamConfig,
    output_mode: str = "append",
    polled: bool = False,
    backlog: int = 0,
) -> None:
    """Pass each micro-batch of ``rows`` to ``write_batch`` until the query ends, resuming from its checkpoint.

    The last step of ``write_batch`` must write to ``sink_table`` under :func:`format_batch_name`. Spark replays
    uncommitted batches; if that batch name already exists, the write is skipped.

    Python data sources do not support the ``availableNow`` trigger. Set ``polled`` to poll one until it is drained.

    ``backlog`` is the number of rows pending for a new stream; see :func:`choose_state_partitions`.
    """
    scan_settings_stack = ExitStack()

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        scan_settings_stack.close()
        if warehouse.has_batch(sink_table, format_batch_name(batch_id)):
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    writer = rows.writeStream.outputMode(output_mode).foreachBatch(write_batch_once)
    writer = writer.option(
        "checkpointLocation", warehouse.stream_checkpoint(sink_table)
    )
    if config.interval is not None:
        writer = writer.trigger(
            processingTime=f"{config.interval.total_seconds()} seconds"
        )
    elif not polled:
        writer = writer.trigger(availableNow=True)

    spark = rows.sparkSession
    state_store_defaults = {
        key: value
        for key, value in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    partition_settings = {
        "spark.sql.shuffle.partitions": str(choose_state_partitions(spark, backlog))
    }
    with scan_settings_stack:
        # File splitting uses this session's settings, not the query's copy of them.
        scan_settings_stack.enter_context(
            _settings(spark, _scan_settings(spark, backlog))
        )
        with _settings(spark, state_store_defaults | partition_settings):
            query = writer.start()
        try:
            if polled and config.interval is None:
                query.processAllAvailable()
            else:
                query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

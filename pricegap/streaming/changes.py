"""Streaming change detection on observations, keeping the latest state per product and size in Spark's state store.

An observation is accepted only if it is newer than all earlier arrivals for its key. A row that fails this check within
a subset of the rows also fails it globally, so each task pre-filters its own partition. That leaves at most one row per
key, cycle and task, regardless of how many colours, listings and duplicates the key has.
"""

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    struct,
    timestamp_add,
    to_json,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricegap.functions.changes import STATE_FIELDS, price_state
from pricegap.functions.times import as_utc
from pricegap.operators.monitor import KEY_COLUMNS, to_history_rows
from pricegap.session import register_module_by_value
from pricegap.sources.tables import OBSERVATIONS, STREAMED_HISTORY
from pricegap.sources.warehouse import Warehouse
from pricegap.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    read_source_stream,
    format_batch_name,
    run_stream,
)

register_module_by_value(__name__)

# Per key: the event time of the last accepted observation in microseconds, and that observation's state.
_STATE_STORE_SCHEMA = (
    "moment bigint, cn_lowest bigint, offer_price bigint, in_stock boolean"
)
_STATE_TYPE = "struct<cn_lowest:bigint,offer_price:bigint,in_stock:boolean>"
# These columns stay outside the serialized payload because they are needed for grouping and ordering.
_KEY_AND_ORDER_COLUMNS = [*KEY_COLUMNS, "seq", "moment"]
_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# Number of rows a task buffers before dropping the out-of-order and duplicate ones.
_ROWS_PER_REDUCTION = 1 << 18


def detect_changes(observations: DataFrame) -> DataFrame:
    """Return the observations that seed or change a key's state, each with its ``state`` and the ``previous`` one.

    A micro-batch looks up state only for its own keys. State never expires, since a change after a long gap would
    otherwise be misclassified as a seed.
    """
    timestamped_df = observations.withColumn(
        "moment", unix_micros(as_utc("observed_at"))
    )
    # Serialize the remaining columns as JSON, since pandas would coerce nullable integers to floats. This payload is
    # most of the data a task sorts, so its fields are keyed by index instead of by name.
    payload_names = [
        name
        for name in observations.columns
        if name not in (*_KEY_AND_ORDER_COLUMNS, "observed_at")
    ]
    aliases = {name: str(index) for index, name in enumerate(payload_names)}
    payload_cols = [col(name).alias(alias) for name, alias in aliases.items()]
    payload = to_json(struct(*payload_cols), _TIMESTAMP_FORMAT_OPTIONS).alias("details")
    output_schema = timestamped_df.select(
        *_KEY_AND_ORDER_COLUMNS, payload, lit(None).cast(_STATE_TYPE).alias("previous")
    ).schema
    # Spark builds a pandas Series for every key and column, which costs more than comparing the key's rows. To avoid
    # extra columns, prepend the state to the payload as a line of JSON.
    state_and_payload = concat_ws("\n", _state_as_json(), payload).alias("lines")
    return (
        timestamped_df.mapInArrow(_drop_overtaken, timestamped_df.schema)
        .select(*_KEY_AND_ORDER_COLUMNS, state_and_payload)
        .groupBy(*KEY_COLUMNS)
        .applyInPandasWithState(
            _advance,
            output_schema,
            _STATE_STORE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn(
            "details",
            from_json(
                "details",
                observations.select(*payload_cols).schema,
                _TIMESTAMP_FORMAT_OPTIONS,
            ),
        )
        .withColumns({name: col("details")[alias] for name, alias in aliases.items()})
        .withColumn("observed_at", _micros_to_timestamp("moment"))
        .select(*observations.columns, "previous")
        .withColumn("state", price_state())
    )


def stream_changes(
    warehouse: Warehouse, pace: StreamConfig = AVAILABLE_NOW
) -> DataFrame:
    """Append a history row for each observation that seeds or changes a key's state, and return the history.

    Files must arrive in ``seq`` order. The backlog at first start determines the number of read tasks and state
    partitions, so a large backlog produces more tasks instead of larger ones.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append(
            STREAMED_HISTORY, to_history_rows(batch_df), format_batch_name(batch_id)
        )

    changes_df = detect_changes(read_source_stream(warehouse, OBSERVATIONS, pace))
    backlog = (
        0
        if warehouse.exists(STREAMED_HISTORY)
        else warehouse.read(OBSERVATIONS, missing_ok=True).count()
    )
    run_stream(
        changes_df, warehouse, STREAMED_HISTORY, write_batch, pace, backlog=backlog
    )
    return warehouse.read(STREAMED_HISTORY, missing_ok=True)


def read_state_store(warehouse: Warehouse) -> DataFrame:
    """Return each key's current state and the time it was last observed.

    This reads the state store directly, because the history has no rows for unchanged observations.
    """
    state_df = warehouse.spark.read.load(
        warehouse.stream_checkpoint(STREAMED_HISTORY), "statestore"
    )
    observed_at = _micros_to_timestamp("moment")
    return state_df.select("key.*", "value.groupState.*").select(
        *KEY_COLUMNS, observed_at.alias("observed_at"), *STATE_FIELDS
    )


def _micros_to_timestamp(col_name: str) -> Column:
    return timestamp_add(
        "MICROSECOND", col(col_name), lit("1970-01-01").cast("timestamp_ntz")
    )


def _state_as_json() -> Column:
    """Serialize a row's state as a JSON array without whitespace, so that states can be compared as strings."""
    fields = (
        coalesce(price_state()[name].cast("string"), lit("null"))
        for name in STATE_FIELDS
    )
    return concat(lit("["), concat_ws(",", *fields), lit("]"))


def _drop_overtaken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_REDUCTION:
            yield from _drop_out_of_order_rows(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield from _drop_out_of_order_rows(pa.Table.from_batches(buffer))


def _drop_out_of_order_rows(rows: pa.Table) -> list[pa.RecordBatch]:
    """Keep only the rows that are newer than every row with the same key and a lower ``seq``."""

    def dense_rank(col_name: str) -> np.ndarray:
        return pc.rank(rows[col_name], tiebreaker="dense").to_numpy().astype(np.int64)

    scale = len(rows) + 1
    keys = dense_rank("spu_id") * scale + dense_rank("size_kr")
    order = np.lexsort((rows["seq"].to_numpy(), keys))
    # Offset each key's time ranks above those of the preceding keys, so one running maximum works for all keys.
    offsets = np.cumsum(np.diff(keys[order], prepend=0) > 0) * scale
    running_max = np.maximum.accumulate(offsets + dense_rank("moment")[order])
    return rows.take(order[np.diff(running_max, prepend=0) > 0]).to_batches()


def _advance(
    key: tuple, chunks: Iterator[pd.DataFrame], memory: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one key's state in arrival order and emit its changes. Only the first row of each cycle is buffered."""
    first_by_time = {}
    for chunk in chunks:
        for row in zip(*(chunk[name].tolist() for name in ("seq", "moment", "lines"))):
            if row[1] not in first_by_time or row[0] < first_by_time[row[1]][0]:
                first_by_time[row[1]] = row

    latest_time = prev_state = None
    if memory.exists:
        latest_time = memory.get[0]
        prev_state = json.dumps(memory.get[1:], separators=(",", ":"))
    stored_time, changes = latest_time, []
    for seq, event_time, state_and_payload in sorted(first_by_time.values()):
        if latest_time is None or event_time > latest_time:
            state, _, payload = state_and_payload.partition("\n")
            if state != prev_state:
                changes.append(
                    (
                        *key,
                        seq,
                        event_time,
                        payload,
                        prev_state and dict(zip(STATE_FIELDS, json.loads(prev_state))),
                    )
                )
            latest_time, prev_state = event_time, state
    if latest_time != stored_time:
        memory.update((latest_time, *json.loads(prev_state)))
    if changes:
        # pandas uses an array as is, but would convert a list column by column.
        yield pd.DataFrame(
            np.array(changes, dtype=object),
            columns=[*_KEY_AND_ORDER_COLUMNS, "details", "previous"],
            dtype=object,
        )

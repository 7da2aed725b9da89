"""Shuffle a table into balanced shards with a two-pass external shuffle, using only Spark expressions.

The first pass uses a seeded hash to partition rows into buckets that fit in memory. The second shuffles each bucket
with Fisher-Yates. Concatenating the buckets gives a uniformly random permutation of the table, which is split into
shards. There is no global sort, and rows are sent over the network once.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    expr,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pricegap.functions.binding import let
from pricegap.functions.records import coalesce_zero, make_struct
from pricegap.llm.frames import (
    serialize_columns,
    deduplicate_by_key,
    releasing_shuffles,
    repeat_rows,
    row_digest,
    materialize_and_cleanup,
)
from pricegap.operators.ordering import running_total
from pricegap.session import get_shuffle_partitions

# Per-row memory overhead in a bucket, excluding the column values.
_ROW_BYTES = 256
_BUCKETS_PER_TASK = 32


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position within shard) columns. Shard row counts differ by at most one.

    The result depends on the rows, ``seed`` and ``bucket_bytes``, but not on the input partitioning. Any schema is
    supported. Nulls, empty texts and identical texts are distributed like any other value, and a very long text only
    enlarges its bucket. Duplicate rows are preserved and distributed independently, at the cost of an extra shuffle.
    With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    df = df.drop("shard", "slot")
    row_size = sum(
        (
            coalesce_zero(octet_length(value.cast("string")))
            for value in serialize_columns(df)
        ),
        lit(_ROW_BYTES),
    )
    records_df = df.select(
        row_digest(df, seed).alias("digest"),
        struct("*").alias("row"),
        row_size.alias("weight"),
    )
    counts_df = materialize_and_cleanup(
        records_df.groupBy("digest").agg(
            F.count("*").alias("count"), F.sum("weight").alias("bytes")
        )
    )
    num_rows, num_distinct, total_bytes = counts_df.agg(
        coalesce_zero(F.sum("count")), F.count("*"), coalesce_zero(F.sum("bytes"))
    ).first()
    if num_distinct < num_rows:
        records_df = repeat_rows(
            deduplicate_by_key(records_df, "digest", "weight").join(
                counts_df, "digest"
            ),
            "digest",
        )
        counts_df = repeat_rows(counts_df, "digest")
    else:
        records_df, counts_df = (
            table.withColumn("copy", lit(0).cast("bigint"))
            for table in (records_df, counts_df)
        )

    num_buckets = max(math.ceil(total_bytes / bucket_bytes), 1)
    bucket = pmod(xxhash64("digest.high", "copy"), lit(num_buckets)).alias("bucket")
    offsets_df = running_total(counts_df.groupBy(bucket).count(), ["bucket"], "count")
    # Union the bucket offsets with the rows to avoid a join that would shuffle the collected buckets again.
    bucketed_df = records_df.select(
        bucket,
        make_struct(ticket=struct("digest", "copy"), row=col("row")).alias("card"),
    )
    bucketed_df = bucketed_df.unionByName(
        offsets_df.selectExpr("bucket", "running_total - count AS offset"), True
    )
    num_partitions = max(
        get_shuffle_partitions(df), math.ceil(num_buckets / _BUCKETS_PER_TASK)
    )
    grouped_df = (
        bucketed_df.withColumn(
            "task", expr(f"int(bucket * {num_partitions} DIV {num_buckets})")
        )
        .repartitionById(num_partitions, "task")
        .groupBy("task", "bucket")
        .agg(F.max("offset").alias("offset"), collect_list("card").alias("cards"))
    )

    shuffled_rows = _shuffle_bucket(col("cards"), xxhash64(lit(seed), "bucket"))
    indexed_df = grouped_df.select("offset", posexplode(shuffled_rows)).selectExpr(
        "col AS row", "offset + pos AS position"
    )
    sharded_df = indexed_df.withColumn(
        "shard", expr(f"position * {num_shards} DIV {max(num_rows, 1)}")
    )
    slot = expr(f"position - (shard * {num_rows} + {num_shards - 1}) DIV {num_shards}")
    return sharded_df.select("row.*", col("shard").cast("int"), slot.alias("slot"))


def write_shards(
    df: DataFrame,
    folder: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to a new directory as ``shard=N/*.parquet`` and read it back.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    spark = df.sparkSession
    sharded_df = shuffle_into_shards(df, num_shards, seed, bucket_bytes)
    with releasing_shuffles(spark):
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(folder)
    return spark.read.schema(sharded_df.schema).parquet(folder)


def fisher_yates(count: Column, seed: Column) -> Column:
    """Return the inside-out Fisher-Yates permutation of 0 to ``count - 1``. ``count`` must be positive.

    Step ``k`` picks a position ``j <= k``, moves the element at ``j`` to ``k``, and writes element ``k`` to ``j``.
    Spark arrays are immutable, so this traces each element's moves to avoid copying the array at every step. Event
    ``2k`` writes the displaced element to ``k``, and event ``2k + 1`` writes element ``k`` to ``j``. An element stays
    in place until the next event at its position, which links it to that step's even event. Pointer doubling finds
    the last event in each chain.
    """

    def get_position(event: Column) -> Column:
        step = shiftright(event, 1)
        return when(event % 2 == 0, step).otherwise(
            pmod(xxhash64(seed, step), step + 1).cast("int")
        )

    def build_pointers(writes: Column) -> Column:
        def link_to_successor(write: Column, index: Column) -> Column:
            next_write = get(writes, index + 1)
            successor = when(
                next_write["place"] == write["place"], next_write["event"] - 1
            ).otherwise(write["event"])
            return make_struct(event=write["event"], to=successor)

        return sort_array(transform(writes, link_to_successor))["to"]

    def sort_by_final_position(last_events: Column) -> Column:
        elements = sequence(lit(0), count - 1)
        return sort_array(
            transform(
                elements,
                lambda k: make_struct(
                    place=get_position(last_events[2 * k + 1]), card=k
                ),
            )
        )

    writes = transform(
        sequence(lit(0), 2 * count - 1),
        lambda event: make_struct(place=get_position(event), event=event),
    )
    return aggregate(
        sequence(lit(0), ceil(log2(count))),
        let(sort_array(writes), build_pointers),
        lambda pointers, _: transform(pointers, lambda event: pointers[event]),
        lambda pointers: sort_by_final_position(pointers)["card"],
    )


def _shuffle_bucket(records: Column, seed: Column) -> Column:
    """Shuffle a bucket's rows, sorting by the ``ticket`` key first because their input order is nondeterministic."""
    sorted_indices = sort_array(
        transform(records, lambda record, i: make_struct(ticket=record["ticket"], at=i))
    )["at"]
    return let(
        sorted_indices,
        lambda order: transform(
            fisher_yates(size(records), seed), lambda i: records[order[i]]["row"]
        ),
    )

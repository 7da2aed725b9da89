"""Read and write hash-bucketed Parquet directories, so that joins on the bucket columns avoid a shuffle.

Spark keeps bucketing metadata only in its catalog. A directory is registered as an external table just long enough to
write it or plan a read, so no persistent metastore is needed and dropping the table never deletes data files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def write_buckets(
    df: DataFrame, folder: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write one file per bucket, sorted by the bucket keys."""
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=folder)


def read_buckets(
    spark: SparkSession, folder: str, ddl: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read a directory written by :func:`write_buckets`. ``keys`` and ``num_buckets`` must match the write."""
    columns = ", ".join(keys)
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({ddl}) USING parquet"
            f" CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"pricegap_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

"""Spark session setup, the shared checkpoint directory, and execution helpers."""

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One daily run or monitor cycle compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("pricegap").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which all executors can access.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_dir is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="pricegap-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_dir(spark)}/pricegap-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory (under the shared one by default) and read them back.

    Unlike a checkpoint, the copy is compressed, supports column pruning, and gives the planner size statistics.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_dir(spark)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is preserved, so blocks are recomputed after executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_scalars(**scalar_dfs: DataFrame) -> dict:
    """Collect the values of several one-row, one-column DataFrames as scalar subqueries of a single query."""
    spark = next(iter(scalar_dfs.values())).sparkSession
    return (
        spark.sql("SELECT 1")
        .select(*(df.scalar().alias(name) for name, df in scalar_dfs.items()))
        .first()
        .asDict()
    )


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Attach aggregate metrics to ``rows`` for one write. Return the DataFrame and a getter to call after the write.

    Do not add a shuffle downstream. Spark counts each task of the final stage once, but double-counts tasks of earlier
    stages when they are rerun after executor loss.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return observed_df, lambda: observation.get


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for workloads far larger than their input size suggests."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so the module does not have to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

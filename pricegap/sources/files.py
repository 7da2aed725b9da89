"""List, read and write files directly from tasks, on any file system that Arrow supports."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, timestamp_micros
from pyspark.sql.pandas.types import from_arrow_schema

from pricegap.session import checkpoint, register_module_by_value

register_module_by_value(__name__)

_ENTRY_SCHEMA = pa.schema(
    {"uri": "string", "is_folder": "bool", "modified_ns": "int64"}
)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and host that Spark would resolve it to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return filesystem.makeQualified(hadoop_path).toString()


def list_files(
    spark: SparkSession, folder: str, pattern: str, recursive: bool = True
) -> DataFrame:
    """Return the ``uri`` and ``modified_at`` of each file whose name matches a glob pattern.

    Executors list one directory level at a time. Unlike Spark's built-in listing, this includes empty files, traverses
    directories whose names start with ``_`` or ``.``, and never collects the paths into a single process.
    """
    dirs = spark.range(1, numPartitions=1).select(
        lit(qualify_path(spark, folder)).alias("uri")
    )
    files_by_level = []
    while True:
        entries = checkpoint(
            dirs.mapInArrow(
                partial(_list_folders, pattern=pattern),
                from_arrow_schema(_ENTRY_SCHEMA),
            )
        )
        files_by_level.append(entries.where("NOT is_folder"))
        if not recursive or entries.where("is_folder").isEmpty():
            break
        dirs = entries.where("is_folder").repartition(
            spark.sparkContext.defaultParallelism
        )
    modified_at = timestamp_micros(expr("modified_ns DIV 1000")).cast("timestamp_ntz")
    return reduce(DataFrame.union, files_by_level).select(
        "uri", modified_at.alias("modified_at")
    )


def list_file_sizes(folder: str, missing_ok: bool = False) -> list[tuple[str, int]]:
    """Recursively list file URIs and sizes in this process. ``folder`` must be qualified by :func:`qualify_path`."""
    filesystem, path = _resolve_filesystem(folder)
    entries = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=missing_ok, recursive=True)
    )
    files = (entry for entry in entries if entry.is_file)
    return [
        (posixpath.join(folder, posixpath.relpath(file.path, path)), file.size)
        for file in files
    ]


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``uri`` once it is complete.

    A failed task leaves a hidden temporary file behind, and its retry writes the same target file again.
    """
    filesystem, path = _resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def require_empty_dir(spark: SparkSession, folder: str) -> str:
    """Return the qualified path of an output directory. Raise if it has any content, so outputs are never mixed."""
    folder = qualify_path(spark, folder)
    filesystem, path = _resolve_filesystem(folder)
    if filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    return folder


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``uri`` to a file system and a path. As in Spark, ``uri`` is not treated as percent-encoded."""
    scheme, host, path = re.fullmatch(
        r"(?:(\w+):)?(//[^/]*)?(.*)", uri, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{host or '//'}{quote(path)}"
    )


def _list_folders(
    batches: Iterator[pa.RecordBatch], pattern: str
) -> Iterator[pa.RecordBatch]:
    for folder in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        filesystem, path = _resolve_filesystem(folder)
        entries = [
            (posixpath.join(folder, entry.base_name), not entry.is_file, entry.mtime_ns)
            for entry in filesystem.get_file_info(fs.FileSelector(path))
            if entry.type == fs.FileType.Directory
            or entry.is_file
            and fnmatchcase(entry.base_name, pattern)
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(entries, pa.struct(_ENTRY_SCHEMA))
        )

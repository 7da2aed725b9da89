"""File-based table storage that jobs read and write.

A warehouse overlays a read-only ``source``, which is a directory of ``TABLE.parquet`` or another warehouse,
and writes all changes to ``target``::

    target/TABLE/batch=NAME/                  rows appended to the source table
    target/versions/NUMBER/TABLE/batch=NAME/  a new version of the table, and rows appended to it since

Log table batches are partitioned by ``day``, so that date range reads can prune partitions. A batch that
combines several others, such as a compacted batch, lists their names in a ``_names`` manifest.

Spark writes to ``target/_staging`` and a single rename commits the result, so readers never see a partial
write, even if the writer fails. This requires a file system with atomic directory renames and a single
writer per table, although a compaction may run concurrently. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, md5, unix_micros

from pricegap.functions.times import to_day, start_of_day
from pricegap.session import new_scratch_dir, run_concurrently
from pricegap.sources.buckets import read_buckets, write_buckets
from pricegap.sources.folders import DriverFileSystem, literally
from pricegap.sources.tables import StreamTable, Table

_DAY, _NAMES = "day", "_names"
# Batch names for compaction output. The second holds only appended rows, so the source's rows remain visible.
_COMPACTED = "compacted"
_COMPACTED_APPENDS = "compacted-appends"


@dataclass(frozen=True)
class Batch:
    """An immutable set of rows: an appended directory or a source file under the table directory ``root``."""

    names: frozenset[str]
    path: str
    root: str

    @property
    def is_compacted(self) -> bool:
        return _parse_batch_name(self.path) in (_COMPACTED, _COMPACTED_APPENDS)


class Warehouse:
    """Reads table snapshots, appends batches and replaces tables."""

    def __init__(self, spark: SparkSession, target: str, source: Source | None = None):
        self.spark = spark
        self.target = target
        self.source = source
        self._folders = DriverFileSystem(spark)

    @classmethod
    def scratch(cls, spark: SparkSession, source: Source | None = None) -> Warehouse:
        """Create a warehouse over ``source`` that writes to a new directory in the session's shared scratch space."""
        return cls(spark, new_scratch_dir(spark), source)

    def location(self, table: Table) -> str:
        """Return the directory of the table's current batches. Any Parquet or JSON reader can open it."""
        return (
            self._folders.last_match(f"{self.target}/versions/*/{table.name}")
            or f"{self.target}/{table.name}"
        )

    def read(self, table: Table, missing_ok: bool = False) -> DataFrame:
        """Read a snapshot of the table. Later writes to the warehouse do not affect the returned DataFrame."""
        parts = self._parts(table)
        if parts:
            return reduce(
                DataFrame.unionByName, (self._load(table, *part) for part in parts)
            )
        if missing_ok:
            return table.empty(self.spark)
        raise FileNotFoundError(
            f"table {table.name} is neither in {self.source} nor in {self.target}"
        )

    def read_days(
        self, table: Table, first: date, last: date | None = None
    ) -> DataFrame:
        """Read a log table from day ``first`` through day ``last``, if given. A missing table reads as empty."""
        event_time = col(table.dated_by)
        day = col(_DAY)
        # Source files are not partitioned by day, so they can only be skipped using timestamp column statistics.
        predicate = (event_time >= start_of_day(first)) & (
            day.isNull() | (day >= first)
        )
        if last is not None:
            predicate &= (event_time < start_of_day(last + timedelta(days=1))) & (
                day.isNull() | (day <= last)
            )
        return (
            self.read(table.plus(**{_DAY: "date"}), missing_ok=True)
            .filter(predicate)
            .drop(_DAY)
        )

    def read_together(
        self, *tables: Table, missing_ok: bool = False
    ) -> list[DataFrame]:
        """Read a consistent snapshot of several tables, even if another job replaces them concurrently."""
        while True:
            locations = [self.location(table) for table in tables]
            dfs = [self.read(table, missing_ok) for table in tables]
            if locations == [self.location(table) for table in tables]:
                return dfs

    def exists(self, table: Table) -> bool:
        return bool(self._parts(table))

    def batches(self, table: Table) -> list[Batch]:
        """List the table's batches without scanning data. Compaction preserves batch names; replacement does not."""
        source = self._visible_source(table, self.location(table))
        if isinstance(source, Warehouse):
            source_batches = source.batches(table)
        else:
            source_batches = self._source_files(table.path(source)) if source else []
        return source_batches + self._own_batches(table)

    def read_batches(
        self, table: Table, batches: Collection[Batch], names: Collection[str]
    ) -> DataFrame:
        """Read the rows written under the given batch ``names``, scanning only the batches that contain them."""
        names, full_batches, dfs = frozenset(names), [], []
        for batch in (batch for batch in batches if batch.names & names):
            if batch.names <= names or not batch.is_compacted:
                full_batches.append(batch)
            else:
                df = self._load(
                    table.plus(first_batch="string"), batch.root, batch.path
                )
                dfs.append(
                    df.filter(col("first_batch").isin(*batch.names & names)).drop(
                        "first_batch"
                    )
                )
        dfs += (self._load(table, *part) for part in _group_paths_by_root(full_batches))
        return reduce(DataFrame.union, dfs) if dfs else table.empty(self.spark)

    def has_batch(self, table: Table, batch: str) -> bool:
        """Return whether rows were appended under this name, or under several names of which it sorts first."""
        return self._find(table, batch) is not None

    def append(
        self, table: Table, rows: DataFrame, batch: str | Collection[str] | None = None
    ) -> DataFrame:
        """Append ``rows`` under one or more batch names, creating the table if needed, and return the stored rows.

        Named appends are idempotent. An existing name is treated as a retry: nothing is written, and the rows from
        the first attempt are returned.
        """
        names = _normalize_batch_names(batch)
        if not batch or not self.has_batch(table, names[0]):
            staging_dir = self._staging()
            self._write_batch(table, rows, staging_dir, names)
            self._folders.rename(
                staging_dir, _batch_path(self.location(table), names[0])
            )
        return self.read_batches(table, [self._find(table, names[0])], names)

    def replace(
        self,
        contents: Mapping[Table, DataFrame],
        batch: str | Collection[str] | None = None,
    ) -> None:
        """Atomically replace all the given tables. The new contents may be derived from the old."""
        staged_write = StagedWrite(self, batch)
        run_concurrently(
            self.spark,
            (partial(staged_write.write, table, df) for table, df in contents.items()),
        )
        staged_write.publish()

    def compact(self, table: Table) -> None:
        """Compact a log table's batches into one, with as few files per day partition as its size allows.

        Each row records its original batch, and the manifest keeps all batch names. Retries are therefore still
        detected, and a concurrently appended batch is recognized as uncompacted and read from its original location.
        """
        location = self.location(table)
        batches = self._own_batches(table)
        if not batches:
            return
        tagged_table = table.plus(first_batch="string")
        staging_dir = self._staging()
        df = reduce(
            DataFrame.union,
            (
                self._load(tagged_table.plus(batch="string"), *part)
                for part in _group_paths_by_root(batches)
            ),
        )
        df = df.withColumns(
            {
                "first_batch": coalesce("first_batch", "batch"),
                _DAY: to_day(table.dated_by),
            }
        )
        name = _COMPACTED if self._hides_source(table, location) else _COMPACTED_APPENDS
        folder = _batch_path(f"{staging_dir}/{table.name}", name)
        _write(tagged_table, df.hint("rebalance", _DAY), folder)
        self._folders.write_lines(
            f"{folder}/{_NAMES}", sorted(get_batch_names(batches))
        )
        if self.location(table) != location:
            raise RuntimeError(
                f"{table.name} was replaced while it was being compacted"
            )
        self._publish(staging_dir)

    def superseded(self) -> list[str]:
        """List table directories with no active batches. They can be deleted once no reader uses them."""
        versions = self._folders.matches(f"{self.target}/versions/*/*")
        replaced = {folder.rsplit("/", 1)[1] for folder in versions}
        in_use = {
            batch.path.rsplit("/", 1)[0]
            for name in replaced
            for batch in self._own_batches(Table(name, {}))
        }
        folders = self._folders.matches(f"{self.target}/*") + versions
        return [
            folder
            for folder in folders
            if folder.rsplit("/", 1)[1] in replaced and folder not in in_use
        ]

    def stream_checkpoint(self, table: Table) -> str:
        """Return the checkpoint location of the stream that writes ``table``.

        Without its checkpoint, a stream would restart its batch IDs at 0 and new batches would be skipped as retries.
        """
        folder = f"{self.target}/_checkpoints/{table.name}"
        if not self._folders.exists(folder) and self.exists(table):
            raise FileNotFoundError(
                f"{table.name} was written by a stream whose progress in {folder} is gone"
            )
        return folder

    def _parts(self, table: Table) -> list[tuple[str, ...]]:
        """List the table's existing root paths, each followed by its active batch paths if only some are active."""
        *previous_roots, location = self._lineage(table)
        source = self._visible_source(table, location)
        if isinstance(source, Warehouse):
            source_parts = source._parts(table)
        else:
            source_parts = [(table.path(source),)] if source else []
        parts = [
            part
            for part in (*source_parts, (location,))
            if self._folders.exists(part[0])
        ]
        return parts + _group_paths_by_root(self._left_over(previous_roots, location))

    def _lineage(self, table: Table) -> list[str]:
        """List the table's directories since its last replacement, oldest first. Each compacts the previous ones."""
        folders = [
            f"{self.target}/{table.name}",
            *self._folders.matches(f"{self.target}/versions/*/{table.name}"),
        ]
        start = len(folders) - 1
        while start and self._compacted_names_file(folders[start]):
            start -= 1
        return folders[start:]

    def _compacted_names_file(self, root: str) -> str | None:
        return self._folders.last_match(
            f"{root}/batch={{{_COMPACTED},{_COMPACTED_APPENDS}}}/{_NAMES}"
        )

    def _own_batches(self, table: Table) -> list[Batch]:
        *previous_roots, location = self._lineage(table)
        current_batches = [
            self._batch(location, path)
            for path in self._folders.matches(f"{location}/batch=*")
        ]
        return self._left_over(previous_roots, location) + current_batches

    def _left_over(self, previous_roots: list[str], location: str) -> list[Batch]:
        """List the batches appended to a previous directory after the compaction in ``location`` had listed it."""
        if not previous_roots:
            return []
        compacted = {
            _COMPACTED,
            _COMPACTED_APPENDS,
            *self._folders.read_lines(self._compacted_names_file(location)),
        }
        candidates = (
            (root, path)
            for root in previous_roots
            for path in self._folders.matches(f"{root}/batch=*")
        )
        return [
            self._batch(root, path)
            for root, path in candidates
            if _parse_batch_name(path) not in compacted
        ]

    def _batch(self, root: str, path: str) -> Batch:
        manifest = f"{path}/{_NAMES}"
        names = (
            self._folders.read_lines(manifest)
            if self._folders.exists(manifest)
            else [_parse_batch_name(path)]
        )
        return Batch(frozenset(names), path, root)

    def _find(self, table: Table, name: str) -> Batch | None:
        """Find the named batch, or the compacted batch that contains it, without listing the table's other batches."""
        roots = self._lineage(table)
        candidates = [
            (roots[-1], _COMPACTED),
            (roots[-1], _COMPACTED_APPENDS),
            *((root, name) for root in roots),
        ]
        folders = (
            (root, _batch_path(root, batch_name)) for root, batch_name in candidates
        )
        batches = (
            self._batch(root, folder)
            for root, folder in folders
            if self._folders.exists(folder)
        )
        return next((batch for batch in batches if name in batch.names), None)

    def _source_files(self, root: str) -> list[Batch]:
        """List source files as batches named by a hash of path, size and mtime. An overwritten file is a new batch."""
        if not self._folders.exists(root):
            return []
        files_df = self.spark.read.load(root, "binaryFile")
        name = md5(concat_ws(" ", "path", "length", unix_micros("modificationTime")))
        return [
            Batch(frozenset([name]), path, root)
            for name, path in files_df.select(name, "path").collect()
        ]

    def _visible_source(self, table: Table, location: str) -> Source | None:
        return (
            None
            if isinstance(table, StreamTable) or self._hides_source(table, location)
            else self.source
        )

    def _hides_source(self, table: Table, location: str) -> bool:
        is_version = location != f"{self.target}/{table.name}"
        return is_version and not self._folders.exists(
            _batch_path(location, _COMPACTED_APPENDS)
        )

    def _staging(self) -> str:
        return f"{self.target}/_staging/{_generate_batch_name()}"

    def _write_batch(
        self, table: Table, rows: DataFrame, folder: str, names: list[str]
    ) -> None:
        _write(table, rows, folder)
        if len(names) > 1:
            self._folders.write_lines(f"{folder}/{_NAMES}", names)

    def _publish(self, staging_dir: str) -> None:
        latest_dir = self._folders.last_match(f"{self.target}/versions/*")
        next_version = (
            int(latest_dir.rsplit("/", 1)[1].split("-")[0]) + 1 if latest_dir else 1
        )
        self._folders.rename(
            staging_dir,
            f"{self.target}/versions/{next_version:09d}-{_generate_batch_name()}",
        )

    def _load(self, table: Table, root: str, *only: str) -> DataFrame:
        if table.buckets:
            folder = self._folders.last_match(f"{root}/batch=*")
            return read_buckets(
                self.spark, folder, table.ddl, table.bucket_by, table.buckets
            )
        reader = self.spark.read.format(table.file_format).schema(table.ddl)
        if only and self._folders.is_folder(root):
            return reader.load(list(map(literally, only)), basePath=root).select(
                *table.columns
            )
        return reader.load(root).select(*table.columns)


class StagedWrite:
    """Stages table writes so that they can be validated before they atomically replace the stored tables."""

    def __init__(
        self, warehouse: Warehouse, batch: str | Collection[str] | None = None
    ):
        self._warehouse = warehouse
        self._staging = warehouse._staging()
        self._names = _normalize_batch_names(batch)

    def write(self, table: Table, rows: DataFrame) -> None:
        folder = _batch_path(f"{self._staging}/{table.name}", self._names[0])
        self._warehouse._write_batch(table, rows, folder, self._names)

    def read(self, table: Table) -> DataFrame:
        """Read a staged table. The result is valid only until the write is published."""
        return self._warehouse._load(table, f"{self._staging}/{table.name}")

    def publish(self) -> None:
        self._warehouse._publish(self._staging)


Source = str | Warehouse


def read(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table from a directory of ``TABLE.parquet``, or its current snapshot from a warehouse."""
    return (
        source.read(table)
        if isinstance(source, Warehouse)
        else table.read(spark, source)
    )


def read_as_stored(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Like :func:`read`, but preserve column order and undeclared columns when reading from an input directory."""
    return (
        source.read(table)
        if isinstance(source, Warehouse)
        else spark.read.parquet(table.path(source))
    )


def get_batch_names(batches: Collection[Batch]) -> frozenset[str]:
    return frozenset().union(*(batch.names for batch in batches))


def _generate_batch_name() -> str:
    return f"w{uuid.uuid4().hex[:16]}"


def _normalize_batch_names(batch: str | Collection[str] | None) -> list[str]:
    """Validate and sort the batch names, generating one if none is given."""
    names = (
        [batch] if isinstance(batch, str) else sorted(batch or [_generate_batch_name()])
    )
    for name in names:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", name):
            raise ValueError(
                f"a batch name holds only letters, digits, '_', '.' and '-': {name!r}"
            )
    return names


def _batch_path(location: str, name: str) -> str:
    return f"{location}/batch={name}"


def _parse_batch_name(path: str) -> str:
    return path.rpartition("/batch=")[2]


def _group_paths_by_root(batches: list[Batch]) -> list[tuple[str, ...]]:
    return [
        (root, *(batch.path for batch in group))
        for root, group in groupby(batches, lambda batch: batch.root)
    ]


def _write(table: Table, rows: DataFrame, folder: str) -> None:
    if table.buckets:
        write_buckets(table.conform(rows), folder, table.bucket_by, table.buckets)
        return
    day_col = {_DAY: to_day(table.dated_by)} if table.dated_by else {}
    partition_cols = [*table.partition_by, *day_col]
    table.conform(rows).withColumns(day_col).write.save(
        folder, table.file_format, partitionBy=partition_cols or None
    )

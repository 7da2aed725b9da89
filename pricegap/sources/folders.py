"""Directory operations on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


class DriverFileSystem:
    """Driver-side directory listing, renaming and metadata file I/O, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        filesystem, hadoop_path = self._open(path)
        return filesystem.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        filesystem, hadoop_path = self._open(path)
        return filesystem.getFileStatus(hadoop_path).isDirectory()

    def matches(self, pattern: str) -> list[str]:
        """Return all paths that match the glob ``pattern``, sorted by name."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def rename(self, src: str, dst: str) -> None:
        filesystem, dst_path = self._open(dst)
        filesystem.mkdirs(dst_path.getParent())
        if filesystem.exists(dst_path) or not filesystem.rename(
            self._path(src), dst_path
        ):
            raise OSError(f"could not publish {src} as {dst}")

    def read_lines(self, path: str) -> list[str]:
        filesystem, hadoop_path = self._open(path)
        stream = filesystem.open(hadoop_path)
        try:
            return stream.readAllBytes().decode().splitlines()
        finally:
            stream.close()

    def write_lines(self, path: str, lines: list[str]) -> None:
        """Write a small text file, failing if it already exists."""
        filesystem, hadoop_path = self._open(path)
        stream = filesystem.create(hadoop_path, False)
        try:
            stream.write("\n".join(lines).encode())
        finally:
            stream.close()

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def _glob(self, pattern: str):
        filesystem, hadoop_path = self._open(pattern)
        return filesystem.globStatus(hadoop_path) or []


def literally(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` as a literal."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)

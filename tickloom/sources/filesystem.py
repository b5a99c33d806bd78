"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        statuses = (
            self._files.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def file_sizes(self, directory: str) -> dict[str, int]:
        """Return the size in bytes of each file in a directory, keyed by file name."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._files.listStatus(self._path(directory))
        }

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a uniquely named directory under the root and delete it on exit."""
        temp_dir = f"{self._root}/workspace-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._files.delete(self._path(temp_dir), True)

    def rename(self, source: str, target: str) -> None:
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._files.create(self._path(path), True)) as output_stream:
            output_stream.write(text.encode())

    def read_text(self, path: str) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists(path):
            return ""
        with closing(self._files.open(self._path(path))) as input_stream:
            return bytes(input_stream.readAllBytes()).decode()

    def set_flag(self, path: str, value: bool) -> None:
        """Persist a boolean as a marker file: non-empty for true, empty for false."""
        self.write_text(path, "1" if value else "")

    def flag(self, path: str) -> bool:
        return (
            self.exists(path)
            and self._files.getFileStatus(self._path(path)).getLen() > 0
        )

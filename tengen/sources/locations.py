"""Path operations for any file system that Spark supports."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory accessed via the Hadoop FileSystem API. Use it to read and write only markers and summaries."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._file_system.isDirectory(self._hadoop_path)

    def uri(self) -> str:
        """Return the fully qualified URI, as reported by Spark's file sources."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def size_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths that the caller has just created."""
        self._file_system.delete(self._hadoop_path, True)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Create a small file in this directory by writing a temporary file and renaming it once complete."""
        temp_file = self / f".{uuid.uuid4().hex}"
        target = self / name
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_file._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not create {target.path}")

    def copy_to(self, target: Location) -> None:
        """Copy this file to ``target``, overwriting any existing file."""
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        copy_args = (
            self._file_system,
            self._hadoop_path,
            target._file_system,
            target._hadoop_path,
        )
        delete_source, overwrite = False, True
        file_util.copy(
            *copy_args, delete_source, overwrite, self.spark._jsc.hadoopConfiguration()
        )

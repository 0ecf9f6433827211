"""File system operations on Hadoop-compatible paths that DataFrame readers and writers don't provide."""

import re
import sys
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# URI schemes of stores that have no atomic rename, but make an object visible only once it is fully written.
OBJECT_STORES = {"s3", "s3a", "gs", "oss", "cos"}


class FileInfo(NamedTuple):
    location: str
    size: int
    modified_ms: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def open_in_task(location: str) -> NativeFile:
    """Open a file from ``Files.find`` for random access. Uses Arrow because Python workers can't call Hadoop."""
    fs, path = FileSystem.from_uri(
        quote(re.sub(r"\As3a:", "s3:", location), safe="/:@")
    )
    return fs.open_input_file(path)


class Files:
    """Wrapper around the file system containing ``anchor``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, anchor: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(anchor).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme and host."""
        return self._system.makeQualified(self._path(path)).toUri().getPath()

    def location(self, path: str) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._system.makeQualified(self._path(path)).toString()

    def find(
        self, path: str, suffix: str = "", deep: bool = True
    ) -> Iterator[FileInfo]:
        """Yield files at or under ``path`` that end in ``suffix``, including those Spark treats as hidden."""
        for status in self._system.listStatus(self._path(path)):
            location = status.getPath().toString()
            if status.isDirectory():
                yield from self.find(location, suffix) if deep else ()
            elif location.endswith(suffix):
                yield FileInfo(location, status.getLen(), status.getModificationTime())

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, excluding those Spark treats as hidden."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically, failing if it already exists."""
        is_object_store = self._system.getUri().getScheme() in OBJECT_STORES
        write_path = (
            path
            if is_object_store
            else f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(self._path(write_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not is_object_store:
            self.rename(write_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Permanently delete a path and its contents. Call via ``workspace.discard``, which checks ownership."""
        self._system.delete(self._path(path), True)

"""Marker files and directory listings on any file system Spark supports (HDFS, S3, local disk)."""

import copy
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from os import PathLike

from pyspark.sql import SparkSession

# Glob for the sequence number appended when a name is already taken.
RETRY_SUFFIX = "_[0-9][0-9][0-9][0-9]"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It can list and create, not delete."""

    def __init__(self, spark: SparkSession, path: str | PathLike) -> None:
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(str(path))
        self._fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(jvm_path).toString().rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = self.join(name)
        return child

    def join(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._hadoop_path(self.join(name)))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        paths = (status.getPath().toString() for status in self._matches(pattern) or ())
        return sorted(path[len(self.path) + 1 :] for path in paths)

    def has_match(self, pattern: str) -> bool:
        return bool(self._matches(pattern))

    def _matches(self, pattern: str):
        return self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._fs.getContentSummary(
            self._hadoop_path(self.join(name))
        ).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. Raise ``FileExistsError`` if the target exists or the rename fails."""
        source, target = (
            self._hadoop_path(self.join(path)) for path in (name, new_name)
        )
        if self.exists(new_name) or not self._fs.rename(source, target):
            raise FileExistsError(self.join(new_name))

    def marked(self, marker: str) -> list[str]:
        """Return the sorted names of the subfolders that contain the ``marker`` file."""
        return sorted(path.split("/")[0] for path in self.glob(f"*/{marker}"))

    def unused_name(self, name: str) -> str:
        """Return ``name``, adding the next sequence number if it or a numbered variant exists."""
        numbered = self.glob(f"{escape_glob(name)}{RETRY_SUFFIX}")
        if not numbered and not self.exists(name):
            return name
        return f"{name}_{int(numbered[-1][-4:]) + 1 if numbered else 2:04d}"

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self.join(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def text_writer(
        self, name: str, anew: bool = False
    ) -> Iterator[Callable[[str], None]]:
        """Create a file, overwriting if ``anew`` is set, and yield a function that appends text."""
        stream = self._fs.create(self._hadoop_path(self.join(name)), anew)

        def write(text: str) -> None:
            stream.write(text.encode())
            stream.hflush()

        try:
            yield write
        finally:
            stream.close()

    def create_text(self, name: str, text: str = "") -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with self.text_writer(temp_name) as write:
            write(text)
        self.rename(temp_name, name)


class OwnedFolders:
    """Tracks the subfolders created by the current job, which are the only ones it may delete."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._names: set[str] = set()

    def claim(self, name: str) -> str:
        """Register ownership of a subfolder that is about to be created."""
        if self._folder.exists(name):
            raise FileExistsError(self._folder.join(name))
        self._names.add(name)
        return name

    def free(self, unused_paths: Iterable[str]) -> int:
        """Delete the relative ``unused_paths`` that this job owns and return the bytes freed."""
        folder, freed_bytes = self._folder, 0
        for path in unused_paths:
            if path.partition("/")[0] in self._names:
                freed_bytes += folder.size(path)
                if not folder._fs.delete(folder._hadoop_path(folder.join(path)), True):
                    raise OSError(f"{folder.join(path)} could not be removed")
        return freed_bytes

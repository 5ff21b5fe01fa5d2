"""File system operations not provided by Spark's readers and writers."""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    """A folder's file count and total size in bytes."""

    files: int
    size: int


class Storage:
    """Path operations on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()
        self._working_folders: set[str] = set()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Qualify `path` with its scheme and authority so it resolves identically on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def has_match(self, pattern: str) -> bool:
        fs, hadoop_path = self._locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def folder_names(self, folder: str) -> list[str]:
        """Return the sorted names of immediate subfolders, or an empty list if `folder` does not exist."""
        fs, hadoop_path = self._locate(folder)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def usage(self, folder: str) -> StorageUsage:
        fs, hadoop_path = self._locate(folder)
        summary = fs.getContentSummary(hadoop_path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raise FileExistsError if the target already exists."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path_class(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def working_folder(self, parent: str) -> str:
        """Return a unique temporary path under `parent` that can be deleted with `discard`."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        self._working_folders.add(folder)
        return folder

    def discard(self, folder: str) -> None:
        """Delete a working folder owned by this instance. Raise KeyError for any other path."""
        self._working_folders.remove(folder)
        fs, hadoop_path = self._locate(folder)
        fs.delete(hadoop_path, True)

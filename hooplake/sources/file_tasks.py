"""Bulk file operations (list, read, write, move) that run on executors and support arbitrary file names."""

import os
import posixpath
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from hooplake.sources.storage import Storage
from hooplake.workspace import default_settings

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NAMES_PER_BATCH = 10_000

# A row can hold an entire file, so limit Arrow batches by size in bytes.
_SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 1024 * 1024)
}


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_path` of every file in `folder`, non-recursively.

    Spark's built-in listing skips empty files and names starting with '_' or '.', fails on names
    containing ':', and keeps all names in driver memory.
    """
    return spark.range(0, 1, 1, 1).mapInArrow(
        partial(_list_file_batches, _resolve_uri(spark, folder)), "file_path string"
    )


def read_files(file_paths: DataFrame, folder: str) -> DataFrame:
    """Read each row's `file_path` from `folder` and return it with the file's full `content`."""
    reader = partial(_read, _resolve_uri(file_paths.sparkSession, folder))
    files = file_paths.select("file_path").mapInArrow(
        reader, "file_path string, content binary"
    )
    return files.selectExpr("file_path", "string(content) AS content")


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's `content` to its `file_path`, relative to `folder`."""
    _for_each_row(files.select("file_path", "content"), folder, _write)


def move_files(moves: DataFrame, folder: str) -> None:
    """Move each row's `file_path` to its `new_path`, both relative to `folder`.

    Missing source files are skipped, so the operation is safe to retry. Existing files are never
    overwritten: name collisions get a numeric suffix.
    """
    _for_each_row(moves.select("file_path", "new_path"), folder, _move_file)


def _list_file_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    for _ in batches:
        if isinstance(file_system, LocalFileSystem) and os.path.isdir(root):
            names = (entry.name for entry in os.scandir(root) if entry.is_file())
        else:
            entries = file_system.get_file_info(
                FileSelector(root, allow_not_found=True)
            )
            names = (entry.base_name for entry in entries if entry.is_file)
        while chunk := list(islice(names, _NAMES_PER_BATCH)):
            yield pa.record_batch({"file_path": chunk})


def _read(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    for batch in batches:
        for name in batch["file_path"].to_pylist():
            with file_system.open_input_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                yield pa.record_batch({"file_path": [name], "content": [stream.read()]})


def _write(file_system: FileSystem, root: str, file_path: str, content: str) -> None:
    target = f"{root}/{file_path}"
    file_system.create_dir(posixpath.dirname(target))
    with file_system.open_output_stream(target, compression=None) as stream:
        stream.write(content.encode())


def _move_file(
    file_system: FileSystem, root: str, file_path: str, new_path: str
) -> None:
    def is_absent(path: str) -> bool:
        return file_system.get_file_info(path).type == FileType.NotFound

    if is_absent(f"{root}/{file_path}"):
        return
    file_system.create_dir(posixpath.dirname(f"{root}/{new_path}"))
    candidate_paths = (f"{root}/{new_path}" + (f".{n}" if n else "") for n in count())
    file_system.move(f"{root}/{file_path}", next(filter(is_absent, candidate_paths)))


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    scheme, location = Storage(spark).qualified(folder).split(":", 1)
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"


def _for_each_row(rows: DataFrame, folder: str, action: Callable[..., None]) -> None:
    processed_counts = rows.mapInArrow(
        partial(_run_task, _resolve_uri(rows.sparkSession, folder), action),
        "files bigint",
    )
    with default_settings(rows.sparkSession, _SMALL_ARROW_BATCH_CONF):
        processed_counts.write.format("noop").mode("append").save()


def _run_task(
    uri: str, action: Callable[..., None], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    for batch in batches:
        for index in range(batch.num_rows):
            action(file_system, root, **batch.slice(index, 1).to_pylist()[0])
        yield pa.record_batch({"files": [batch.num_rows]})

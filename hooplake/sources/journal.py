"""Crash recovery for changes that span multiple file operations."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from hooplake.sources.storage import Storage


class WriteAheadLog:
    """Persists each change in full before applying it.

    `apply(entry_dir, metadata)` applies the change recorded in `entry_dir`. It must be idempotent,
    because `resume` calls it again for any entry left unfinished by an interrupted run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, apply: Callable[[str, str], None]
    ):
        self._storage = Storage(spark)
        self._folder = folder
        self._apply = apply

    def run(self, write_entry: Callable[[str], None], metadata: str = "") -> None:
        """Populate a new entry directory with `write_entry`, then apply the change and discard the entry."""
        entry_dir = self._storage.working_folder(self._folder)
        write_entry(entry_dir)
        self._storage.write_text(f"{entry_dir}/_DRAFT", metadata)
        self._storage.move(f"{entry_dir}/_DRAFT", f"{entry_dir}/_READY")
        self._finish(entry_dir, metadata)
        self._storage.discard(entry_dir)

    def resume(self) -> None:
        """Replay pending entries from earlier runs. They are marked as applied and left in place."""
        for name in self._storage.folder_names(self._folder):
            entry_dir = f"{self._folder}/{name}"
            if self._storage.exists(f"{entry_dir}/_READY"):
                self._finish(entry_dir, self._storage.read_text(f"{entry_dir}/_READY"))

    def _finish(self, entry_dir: str, metadata: str) -> None:
        self._apply(entry_dir, metadata)
        self._storage.move(f"{entry_dir}/_READY", f"{entry_dir}/_APPLIED")

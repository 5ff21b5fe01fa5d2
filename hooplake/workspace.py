"""Persist intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hooplake.sources.storage import Storage

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

WRITE_CONF = {
    # With one open writer per partition, a task does not have to sort and spill its rows before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # The JIT never compiles methods above this size, which whole-stage codegen would generate for wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Zstandard halves the size of hex fingerprints, which Snappy cannot compress. Every open file buffers one row group.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 * 1024 * 1024),
}

_settings_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set. They are reference-counted and unset by the last thread to exit."""

    def update_ref_counts(delta: int) -> None:
        with _settings_lock:
            for key, value in settings.items():
                ref_count_key = f"spark.hooplake.users.{key}"
                ref_count = int(spark.conf.get(ref_count_key, "0"))
                if not ref_count and (
                    delta < 0 or spark.conf.get(key, None) is not None
                ):
                    continue
                if ref_count + delta:
                    spark.conf.set(key, value)
                    spark.conf.set(ref_count_key, ref_count + delta)
                else:
                    spark.conf.unset(key)
                    spark.conf.unset(ref_count_key)

    update_ref_counts(1)
    try:
        yield
    finally:
        update_ref_counts(-1)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="hooplake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` so that downstream steps can reuse it without recomputing it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it requires no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class IterationState:
    """The persisted state table of an iterative job.

    Each iteration is written as Parquet. Unlike a checkpoint, this gives the planner the table's actual
    size instead of an estimate that multiplies with every join. Only the latest iteration is retained.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._options = options or {}
        self._storage = Storage(spark)
        self._folder = new_scratch_path(spark, prefix)
        self._newest: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Persist `df` as the new state. This invalidates the DataFrame returned by the previous call."""
        path = self._storage.working_folder(self._folder)
        df.write.options(**self._options).parquet(path)
        if self._newest:
            self._storage.discard(self._newest)
        self._newest = path
        return self._spark.read.schema(df.schema).parquet(path)


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as Parquet. Prefer this to `materialize` for frequent or column-pruned reads."""
    return IterationState(df.sparkSession, prefix).advance(df)


def save_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the tables concurrently, each to a new `folder/<name>`, and return DataFrames over the saved files."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        *(partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()),
    )
    return {
        name: spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in tables.items()
    }

"""Single-writer tables stored as Hive-style partitioned folders that any Spark job can read."""

import operator
import uuid
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from hooplake.functions.keys import quoted
from hooplake.sources.journal import WriteAheadLog
from hooplake.sources.storage import Storage, StorageUsage
from hooplake.workspace import (
    COMPACT_PARQUET_OPTIONS,
    WRITE_CONF,
    default_settings,
    create_small_df,
)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = tuple


class Table:
    """A file-based table with a declared schema, partitioned by integer or date columns.

    A `Partition` is a tuple with one value per partition column. Writes do not shuffle by partition:
    each task writes the rows it holds, so a large season is written in parallel.
    `options` are passed to the DataFrame writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str],
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._format = file_format
        self._options = {
            **(COMPACT_PARQUET_OPTIONS if file_format == "parquet" else {}),
            **(options or {}),
        }
        self._storage = Storage(spark)
        self._journal = WriteAheadLog(spark, f"{self.path}/_journal", self._publish)

    def with_schema(self, schema: StructType) -> "Table":
        """Return a table at the same path with a different schema. Columns missing from a file read as null."""
        return Table(
            self.spark,
            self.path,
            schema,
            self.partition_by,
            self._format,
            self._options,
        )

    def widened(self) -> "Table":
        """Return a table at the same path with the merged schema of all its files, declared columns first."""
        if not self._subfolders(self.path):
            return self
        merged_schema = self.spark.read.load(
            self.path, self._format, mergeSchema=True
        ).schema
        return self.with_schema(
            StructType(
                [
                    *self.schema,
                    *(f for f in merged_schema if f.name not in self.schema.names),
                ]
            )
        )

    def exists(self) -> bool:
        return self._storage.exists(self.path)

    def holds(self, partition: Partition) -> bool:
        return self._storage.exists(f"{self.path}/{self._subfolder(partition)}")

    def partitions(self) -> list[Partition]:
        """List the table's existing partitions."""
        return [self._partition(subfolder) for subfolder in self._subfolders(self.path)]

    def usage(self) -> dict[Partition, StorageUsage]:
        """Return the file count and size in bytes of each partition."""
        return {
            p: self._storage.usage(f"{self.path}/{self._subfolder(p)}")
            for p in self.partitions()
        }

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in `df`."""
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def within(self, df: DataFrame, partitions: Collection[Partition]) -> DataFrame:
        """Filter `df` to the given partitions."""
        return df.filter(self.belongs_in(partitions))

    def belongs_in(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate matching rows in any of the given partitions."""
        return _any_of([self._is_partition(partition) for partition in partitions])

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read all or selected partitions in declared column order. A missing table reads as empty."""
        selected_partitions = (
            None if partitions is None else [p for p in partitions if self.holds(p)]
        )
        if selected_partitions == []:
            return self._no_rows()
        df = self._load(self.path)
        return (
            df if selected_partitions is None else self.within(df, selected_partitions)
        )

    def create(self, df: DataFrame) -> None:
        """Write a new table to a staging path and move it into place once complete."""
        staging_path = f"{self.path}.draft-{uuid.uuid4().hex}"
        self._write(df, staging_path)
        self._storage.move(staging_path, self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self._write(df, self.path, "append")

    def rewrite(self, partitions: Collection[Partition], df: DataFrame) -> None:
        """Overwrite `partitions` with `df`, which may be derived from this table.

        The rows are written once to a staging folder and then moved into place. `recover` completes
        an interrupted swap. Replaced partitions are retained under `_replaced`.
        """
        if partitions:
            replaced_subfolders = "\n".join(
                map(self._subfolder, filter(self.holds, partitions))
            )
            self._journal.run(partial(self._write, df), replaced_subfolders)

    def recover(self) -> None:
        """Complete an interrupted `rewrite`. Writers must call this before reading the table."""
        self._journal.resume()

    def _publish(self, staging_path: str, replaced_subfolders: str) -> None:
        backup_path = f"{self.path}/_replaced/{staging_path.rpartition('/')[2]}"
        for subfolder in replaced_subfolders.splitlines():
            if not self._storage.exists(f"{backup_path}/{subfolder}"):
                self._storage.move(
                    f"{self.path}/{subfolder}", f"{backup_path}/{subfolder}"
                )
        for subfolder in self._subfolders(staging_path):
            self._storage.move(
                f"{staging_path}/{subfolder}", f"{self.path}/{subfolder}"
            )

    def _load(self, path: str) -> DataFrame:
        if not self._storage.has_match(f"{path}/{self.partition_by[0]}=*"):
            return self._no_rows()
        return self.spark.read.load(path, self._format, self.schema).selectExpr(
            *map(quoted, self.schema.names)
        )

    def _write(self, df: DataFrame, path: str, mode: str = "error") -> None:
        conformed = df.selectExpr(*map(quoted, self.schema.names))
        with default_settings(df.sparkSession, WRITE_CONF):
            conformed.write.save(
                path, self._format, mode, self.partition_by, **self._options
            )

    def _no_rows(self) -> DataFrame:
        return create_small_df(self.spark, [], self.schema.toDDL())

    def _is_partition(self, partition: Partition) -> Column:
        partition_spec = zip(self.partition_by, partition, strict=True)
        return reduce(
            operator.and_,
            (F.col(name).eqNullSafe(value) for name, value in partition_spec),
        )

    def _subfolder(self, partition: Partition) -> str:
        partition_spec = zip(self.partition_by, partition, strict=True)
        return "/".join(
            f"{name}={NULL_PARTITION if v is None else v}" for name, v in partition_spec
        )

    def _partition(self, subfolder: str) -> Partition:
        def parse_value(name: str, text: str) -> int | date | None:
            parse = (
                date.fromisoformat if self.schema[name].dataType == DateType() else int
            )
            return None if text == NULL_PARTITION else parse(text)

        return tuple(parse_value(*part.split("=")) for part in subfolder.split("/"))

    def _subfolders(self, root: str) -> list[str]:
        """List the partition folders under `root` as relative paths."""
        subfolders = [""]
        for column in self.partition_by:
            children = (
                (parent, name)
                for parent in subfolders
                for name in self._storage.folder_names(root + parent)
            )
            subfolders = [
                f"{parent}/{name}"
                for parent, name in children
                if name.startswith(f"{column}=")
            ]
        return [subfolder.removeprefix("/") for subfolder in subfolders]


def _any_of(conditions: Sequence[Column]) -> Column:
    """Build a balanced OR tree. Chaining years of daily partitions would overflow the planner's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])

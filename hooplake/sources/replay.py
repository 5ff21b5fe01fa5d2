"""Replay archived data as files and streams to rebuild tables."""

from collections.abc import Iterator
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.operators.skew import get_max_group_rows
from hooplake.sources.file_tasks import write_files
from hooplake.sources.landing import LandingFolder
from hooplake.sources.storage import Storage
from hooplake.workspace import (
    COMPACT_PARQUET_OPTIONS,
    WRITE_CONF,
    default_settings,
    create_small_df,
)


def restore_files(archive: DataFrame, landing: LandingFolder) -> None:
    """Restore archived files to a landing folder.

    Empty, '.' and '..' path segments are prefixed with '%' to prevent path traversal.
    """
    escaped_path = F.regexp_replace("file_path", r"(?<=^|/)\.{0,2}(?=/|\z)", "%$0")
    Storage(landing.spark).make_folder(landing.path)
    write_files(archive.withColumn("file_path", escaped_path), landing.path)


def restore_files_by_day(archive: DataFrame, landing: LandingFolder) -> Iterator[date]:
    """Restore files in `modified_at` date order, yielding each date once its files are restored."""
    modified_date = F.to_date("modified_at")
    for (day,) in sorted(archive.select(modified_date).distinct().collect()):
        restore_files(archive.filter(modified_date == day), landing)
        yield day


def repartition_by_load(versions: DataFrame) -> DataFrame:
    """Repartition history rows by `ingestion_date` so that no task or output file mixes loads."""
    rows_per_task = get_max_group_rows(versions.sparkSession)
    loads = (
        versions.groupBy("ingestion_date")
        .agg(F.ceil(F.count("*") / rows_per_task))
        .collect()
    )
    offsets = [0, *accumulate(num_tasks for _, num_tasks in loads)]
    partition_ranges = [(*load, offset) for load, offset in zip(loads, offsets)]
    ranges_df = create_small_df(
        versions.sparkSession,
        partition_ranges,
        "ingestion_date timestamp_ntz, _tasks int, _first int",
    )
    # Colocate each game's stat lines: they share most of their text and compress much better together.
    partition_id = F.col("_first") + F.pmod(
        F.hash(F.coalesce("game_id", "id", "player_id")), "_tasks"
    )
    return (
        versions.join(ranges_df, "ingestion_date")
        .repartitionById(max(offsets[-1], 1), partition_id)
        .select(*versions.columns)
    )


def assign_scattered_wave(num_waves: int, *columns: str) -> Column:
    """Assign each row to a replay wave by hashing `columns`, independent of data order."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_waves))


def assign_chronological_wave(
    rows: DataFrame, num_waves: int, time_column: str, unit: str, *columns: str
) -> Column:
    """Assign replay waves in non-decreasing order of `time_column`, bucketed by `unit`.

    If `columns` are given, rows within a time bucket are hashed on them and may span two waves.
    """
    bucket = F.expr(
        f"timestampdiff({unit}, TIMESTAMP_NTZ '0001-01-01', to_timestamp_ntz({time_column}))"
    )
    min_bucket, max_bucket = rows.select(
        F.zeroifnull(F.min(bucket)), F.zeroifnull(F.max(bucket))
    ).first()
    bucket_offset = assign_scattered_wave(num_waves, *columns) if columns else 0
    return F.floor(
        ((bucket - min_bucket) * num_waves + bucket_offset)
        / (max_bucket - min_bucket + 1)
    )


class TableReplay:
    """Replays a table as a file stream, in batches (waves) assigned by the `wave` expression."""

    def __init__(self, rows: DataFrame, wave: Column, folder: str):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._waiting = f"{folder}/waiting"
        self._delivered = f"{folder}/delivered"
        with default_settings(self._spark, WRITE_CONF):
            rows.withColumn("wave", wave).write.options(
                **COMPACT_PARQUET_OPTIONS
            ).partitionBy("wave").parquet(self._waiting)
        Storage(self._spark).make_folder(self._delivered)

    def stream(self, session: SparkSession | None = None) -> DataFrame:
        """Read delivered rows as a stream with the table's schema. `session` defaults to the table's session."""
        reader = (session or self._spark).readStream
        return reader.schema(self._schema).parquet(
            self._delivered, recursiveFileLookup=True
        )

    def deliver(self, wave: int) -> None:
        """Move a wave's files, if any, into the stream's input folder."""
        storage = Storage(self._spark)
        if storage.exists(f"{self._waiting}/wave={wave}"):
            storage.move(f"{self._waiting}/wave={wave}", f"{self._delivered}/{wave}")

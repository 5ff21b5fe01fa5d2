"""Read and manage a landing folder in which each file holds one JSON array of records.

File DataFrames have a `file_path` relative to the folder and, once read, the file's full `content`.
"""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.documents import parse_object_array
from hooplake.schemas import RECORD_SCHEMAS
from hooplake.sources.file_tasks import list_files, move_files, read_files
from hooplake.sources.journal import WriteAheadLog
from hooplake.sources.storage import Storage

# A file belongs to a dataset if its name contains all of the dataset's substrings.
FILE_NAME_SUBSTRINGS = {"stats": ("season", ".json"), "players": ("player", ".json")}

PROCESSED = "processed"
REFUSED = "refused"
UNREADABLE = "unreadable"

# File names that Spark's file stream source skips or fails on, and the prefix that marks an escaped name.
_UNSTREAMABLE_NAME_PATTERN = r"^[._]|:|\._COPYING_$"
_ESCAPE_MARKER = "%~"


def feeds_dataset(dataset: str) -> Column:
    """Return a predicate matching the pending files for `dataset`. Files in subfolders never match."""
    name_filter = " AND ".join(
        f"contains(file_path, '{substring}')"
        for substring in FILE_NAME_SUBSTRINGS[dataset]
    )
    return F.expr(f"NOT contains(file_path, '/') AND {name_filter}")


def route_files(files: DataFrame) -> DataFrame:
    """Return one row per file and matching `dataset`, using 'ignored' for files with no match."""
    matched_datasets = F.array_compact(
        F.array(*(F.when(feeds_dataset(name), name) for name in FILE_NAME_SUBSTRINGS))
    )
    return files.withColumn("dataset", F.explode_outer(matched_datasets)).fillna(
        {"dataset": "ignored"}
    )


def parse_files(
    files: DataFrame, datasets: Sequence[str] = tuple(FILE_NAME_SUBSTRINGS)
) -> DataFrame:
    """Replace `content` with one array of parsed records per dataset, and add a `readable` flag.

    A readable file contains exactly one JSON array of objects. A dataset's array is null if the
    file is unreadable or does not belong to that dataset.
    """
    records = {
        name: F.when(
            feeds_dataset(name), parse_object_array("content", RECORD_SCHEMAS[name])
        )
        for name in datasets
    }
    is_readable = F.expr(" OR ".join(f"{name} IS NOT NULL" for name in datasets))
    return (
        files.withColumns(records).drop("content").withColumn("readable", is_readable)
    )


def explode_file_records(parsed: DataFrame, dataset: str) -> DataFrame:
    """Explode the output of `parse_files` into one row per `record` of `dataset`, with its `file_path`."""
    # With a plain explode, Spark infers a filter on the array size, which parses each file again.
    records = parsed.select("file_path", F.explode_outer(dataset).alias("record"))
    return records.filter("record IS NOT NULL")


def scan_json(
    spark: SparkSession, paths: str | Sequence[str], schema: str | None = None
) -> DataFrame:
    """Read JSON Lines or single-line array files, inferring one schema across all files if none is given."""
    return spark.read.json(paths if isinstance(paths, str) else list(paths), schema)


class LandingFolder:
    """The top-level files in `path`. An upload's name must not match a dataset until the upload is complete."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._journal = WriteAheadLog(spark, f"{self.path}/_moves", self._move_listed)

    def listing(self) -> DataFrame:
        """List each `file_path` with its target `dataset`, or 'ignored' if loads skip it."""
        return route_files(list_files(self.spark, self.path))

    def contents(
        self, datasets: Sequence[str] = tuple(FILE_NAME_SUBSTRINGS)
    ) -> DataFrame:
        """Read the pending files for any of `datasets`, including empty files. No other files are opened.

        Every action lists and reads the folder again, so materialize the result before reusing it.
        """
        file_paths = list_files(self.spark, self.path).filter(
            reduce(operator.or_, map(feeds_dataset, datasets))
        )
        return read_files(
            file_paths.repartition(
                self.spark.sparkContext.defaultParallelism, "file_path"
            ),
            self.path,
        )

    def arrivals(
        self,
        dataset: str,
        max_files_per_batch: int = 100_000,
        max_file_age: str = "36500d",
    ) -> DataFrame:
        """Read a dataset's files as a stream. Subfolders, such as the ever-growing archive, are not listed.

        Files with names that Spark cannot stream are renamed first and reported under their original
        names. The stream tracks files within `max_file_age` of the newest file and skips older
        ones, so only lower it if files are never copied in with an old modification time.
        """
        escaped_name = "replace(replace(replace(file_path, '%', '%25'), ':', '%3A'), '_COPYING_', '_COPYING%5F')"
        unstreamable_files = list_files(self.spark, self.path).filter(
            F.col("file_path").rlike(_UNSTREAMABLE_NAME_PATTERN)
        )
        files_to_rename = unstreamable_files.filter(
            feeds_dataset(dataset) | F.col("file_path").contains(":")
        )
        move_files(
            files_to_rename.withColumn(
                "new_path", F.expr(f"'{_ESCAPE_MARKER}' || {escaped_name}")
            ).repartition(1),
            self.path,
        )

        # Without recursiveFileLookup, a name containing a glob character makes the stream read the other
        # files in its micro-batch twice. The filter on file metadata prevents subfolders from being opened.
        files = self.spark.readStream.load(
            f"{self.path}/*{FILE_NAME_SUBSTRINGS[dataset][0]}*",
            "binaryFile",
            "path string, modificationTime timestamp, length bigint, content binary",
            pathGlobFilter=f"*{FILE_NAME_SUBSTRINGS[dataset][1]}*",
            recursiveFileLookup=True,
            maxFilesPerTrigger=max_files_per_batch,
            maxFileAge=max_file_age,
        )
        depth = len(
            re.findall("/+", Storage(self.spark).qualified(self.path).rstrip("/") + "/")
        )
        unescaped_name = f"url_decode(replace(substring(name, {len(_ESCAPE_MARKER) + 1}), '+', '%2B'))"
        return (
            files.filter(f"regexp_count(_metadata.file_path, '/+') = {depth}")
            .selectExpr(
                "substring_index(path, '/', -1) AS name", "string(content) AS content"
            )
            .selectExpr(
                f"IF(startswith(name, '{_ESCAPE_MARKER}'), nvl(try_{unescaped_name}, name), name) AS file_path",
                "content",
            )
        )

    def move(self, moves: DataFrame) -> None:
        """Move each `file_path` into its `subfolder`. Moves are logged first so they can resume after a restart."""
        self._journal.run(moves.write.parquet)

    def finish_moves(self) -> None:
        """Complete an interrupted run's pending moves so that none of its files are reprocessed."""
        self._journal.resume()

    def _move_listed(self, manifest_path: str, _metadata: str) -> None:
        moves = self.spark.read.schema("file_path string, subfolder string").parquet(
            manifest_path
        )
        move_files(
            moves.selectExpr("file_path", "subfolder || '/' || file_path AS new_path"),
            self.path,
        )

"""Raw snapshots of source data, partitioned by date.

    <root>/stats/snapshot_date=<day>/season=<year>/    JSON Lines of {"feed": ..., "record": ...}
    <root>/players/snapshot_date=<day>/                same format
    <root>/failed_pages/run_date=<day>/                failed requests that were skipped
    <root>/processed/, <root>/refused/                 snapshots archived after an accepted or rejected load

The feed is a field rather than a partition column, so the file count scales with data volume and not
with the number of feeds.
"""

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.documents import extract_page_records
from hooplake.operators.joins import join_groups
from hooplake.operators.merge import merge_insert_only, replace_partitions
from hooplake.plans.bronze.pages import classify_requests, get_latest_runs
from hooplake.schemas import RECORD_SCHEMAS, to_ddl
from hooplake.sources.landing import scan_json
from hooplake.sources.storage import Storage
from hooplake.sources.table import Table
from hooplake.workspace import run_concurrently, create_small_df

PARTITION_COLUMNS = {
    "stats": {"snapshot_date": "date", "season": "int"},
    "players": {"snapshot_date": "date"},
}

FAILED_PAGE_SCHEMA = """
    request_id bigint, feed string, endpoint string, season int, run_date date, run_no int,
    page int, http_status int, reason string"""

# Gzip is not splittable (one task reads each file), so cap the file size.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "100000",
}


class SnapshotStore:
    """The bronze layer under one root. Writes gzip if `compressed`, and always reads both plain and gzip files."""

    def __init__(self, spark: SparkSession, root: str, compressed: bool = False):
        self._spark = spark
        self._options = _GZIP_OPTIONS if compressed else {}
        self._root = root.rstrip("/")
        self._storage = Storage(spark)
        self.failed_pages = Table(
            spark, f"{self._root}/failed_pages", FAILED_PAGE_SCHEMA, ["run_date"]
        )

    def land(
        self, pages: DataFrame, datasets: Sequence[str] = tuple(PARTITION_COLUMNS)
    ) -> None:
        """Store the records from successful pages with all their fields, and log the failed pages.

        Each download in `pages` overwrites its own snapshot. Other feeds and dates are unchanged.
        """
        pages = pages.filter(F.col("endpoint").isin(*datasets))
        failed = classify_requests(pages).filter("reason IS NOT NULL")
        run_concurrently(
            self._spark,
            partial(
                merge_insert_only, self.failed_pages, failed, ["run_date", "request_id"]
            ),
            *(partial(self._land_dataset, pages, dataset) for dataset in datasets),
        )

    def pending_days(self) -> list[date]:
        """Return the dates with unprocessed snapshots, oldest first."""
        names = {
            name
            for dataset in PARTITION_COLUMNS
            for name in self._storage.folder_names(f"{self._root}/{dataset}")
        }
        return sorted(
            date.fromisoformat(name.split("=")[1])
            for name in names
            if name.startswith("snapshot_date=")
        )

    def read(self, dataset: str) -> DataFrame:
        """Read the pending snapshots as `feed`, the typed `record` and the partition columns."""
        schema = f"feed string, record {RECORD_SCHEMAS[dataset]}, {to_ddl(PARTITION_COLUMNS[dataset])}"
        if not self._storage.exists(f"{self._root}/{dataset}"):
            return create_small_df(self._spark, [], schema)
        return scan_json(self._spark, f"{self._root}/{dataset}", schema)

    def archive(self, snapshot_date: date, subfolder: str) -> None:
        """Move a date's pending snapshots to the archive `subfolder`. Earlier archives are kept."""
        target = f"{self._root}/{subfolder}/{snapshot_date:%Y%m%d}-{uuid.uuid4().hex}"
        for dataset in PARTITION_COLUMNS:
            snapshot_path = f"{dataset}/snapshot_date={snapshot_date}"
            if self._storage.exists(f"{self._root}/{snapshot_path}"):
                self._storage.move(
                    f"{self._root}/{snapshot_path}", f"{target}/{snapshot_path}"
                )

    def _land_dataset(self, pages: DataFrame, dataset: str) -> None:
        partition_columns = PARTITION_COLUMNS[dataset]
        schema = f"value string, {to_ddl(partition_columns)}"
        table = Table(
            self._spark,
            f"{self._root}/{dataset}",
            schema,
            partition_columns,
            "text",
            self._options,
        )
        table.recover()
        download_key = ["feed", *partition_columns]
        requests = pages.filter(F.col("endpoint") == dataset).withColumnRenamed(
            "run_date", "snapshot_date"
        )
        new_records = (
            get_latest_runs(requests, download_key)
            .withColumn(
                "opening",
                F.expr(
                    """regexp_replace(to_json(struct(feed)), '[}]$', ',"record":')"""
                ),
            )
            .withColumn("record", F.explode(extract_page_records()))
            .select(
                F.concat("opening", _to_json_line("record"), F.lit("}")).alias("value"),
                *partition_columns,
            )
        )
        partitions = table.partitions_of(requests)
        existing = table.read(partitions).withColumn(
            "feed", F.get_json_object("value", "$.feed")
        )
        other_feeds = join_groups(
            existing,
            requests.select(*download_key).distinct(),
            download_key,
            "left_anti",
        )
        replace_partitions(table, partitions, other_feeds.drop("feed"), new_records)


def _to_json_line(element: str) -> Column:
    """Return a single-line JSON object as is, and quote any other element to keep the JSON Lines output valid."""
    quoted = f"regexp_replace(to_json(array({element})), r'^\\[|\\]\\z', '')"
    is_object = f"""startswith({element}, '{{') AND endswith({element}, '}}') AND NOT {element} RLIKE r'[\\r\\n]'"""
    return F.expr(f"IF({is_object}, {element}, {quoted})")

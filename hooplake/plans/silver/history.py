"""Merge loads into the history table. A *load* is the rows of a batch that share an `ingestion_date`.

Each merge strategy is equivalent to applying the loads sequentially, oldest first, but processes them
together, so the table is read once regardless of backlog size. Rows to insert are selected using
only ids and row hashes, which avoids shuffling full rows.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.functions.clock import ingestion_timestamp
from hooplake.functions.keys import digest
from hooplake.operators.joins import join_groups
from hooplake.operators.merge import merge_insert_only
from hooplake.operators.ordering import with_row_number
from hooplake.operators.quality import (
    count_distinct_with_null,
    find_duplicate_keys,
    find_duplicate_rows,
    require_unique,
)
from hooplake.operators.staging import ROW, StagedRows
from hooplake.plans.silver.batch import with_key_and_hash
from hooplake.schemas import HISTORY_COLUMNS, to_ddl
from hooplake.sources.journal import WriteAheadLog
from hooplake.sources.storage import Storage
from hooplake.sources.table import Table
from hooplake.workspace import (
    COMPACT_PARQUET_OPTIONS,
    run_concurrently,
    materialize,
    materialize_as_parquet,
)

log = logging.getLogger(__name__)

LOAD_RECORD_KEY = ("ingestion_date", "id")


@dataclass(frozen=True)
class LoadReport:
    """Pre-write validation results for one load."""

    ingestion_date: datetime
    n_rows: int
    n_ids: int
    null_hashes: int
    repeated_hashes: int
    repeated_rows: int

    @property
    def accepted(self) -> bool:
        return self.n_rows == self.n_ids


def get_history_table(spark: SparkSession, path: str) -> Table:
    """Return the history table at `path`, partitioned by season."""
    return Table(spark, path, to_ddl(HISTORY_COLUMNS), ["game_season"])


def import_versions(history: Table, versions: DataFrame) -> None:
    """Create the history table from externally stored versions if it does not exist."""
    if not history.exists():
        history.create(with_key_and_hash(versions))


def validate_loads(batch: DataFrame) -> list[LoadReport]:
    """Validate and log each load, oldest first. Loads with duplicate ids are rejected."""
    keys = batch.select(*LOAD_RECORD_KEY, digest())
    counts = keys.groupBy("ingestion_date").agg(
        F.count("*").alias("n_rows"),
        count_distinct_with_null("id").alias("n_ids"),
        F.expr("count_if(digest IS NULL) AS null_hashes"),
        F.expr("count(digest) - count(DISTINCT digest) AS repeated_hashes"),
    )
    loads = sorted(counts.collect())
    duplicates_by_load = {}
    # Duplicate rows have equal hashes, so only compare full rows if there are null or duplicate hashes.
    if any(load.null_hashes or load.repeated_hashes for load in loads):
        duplicate_ids = materialize_as_parquet(
            find_duplicate_keys(batch, LOAD_RECORD_KEY).drop("copies"), "repeated-ids"
        )
        candidate_rows = join_groups(batch, duplicate_ids, LOAD_RECORD_KEY, "left_semi")
        duplicate_counts = (
            find_duplicate_rows(candidate_rows)
            .groupBy("ingestion_date")
            .agg(F.expr("sum(copies - 1)"))
        )
        duplicates_by_load = dict(duplicate_counts.collect())
    reports = [
        LoadReport(
            **load.asDict(),
            repeated_rows=duplicates_by_load.get(load.ingestion_date, 0),
        )
        for load in loads
    ]
    for report in reports:
        if report.accepted:
            log.info("accepted %s", report)
        else:
            log.warning("refused for repeated ids: %s", report)
    return reports


def merge_loads(history: Table, batch: DataFrame) -> list[LoadReport]:
    """Insert versions whose row hash is not yet stored. A load with duplicate ids is rejected entirely.

    A stat line that changes A -> B -> A keeps two versions; `merge_loads_with_reverts` would store three.
    """
    staged = StagedRows(batch)
    reports = validate_loads(staged.rows.drop(ROW))
    if accepted := [report for report in reports if report.accepted]:
        history.append(
            staged.pick(
                _find_first_unseen_rows(
                    history, _filter_to_loads(staged.rows, accepted)
                )
            )
        )
    return reports


def merge_backlog(history: Table, backlog: DataFrame) -> DataFrame:
    """Merge a `build_backlog_batch` result as one load and return it. Raises an error on duplicate ids."""
    backlog = require_unique(materialize(backlog), ["id"])
    merge_insert_only(history, backlog, ["hashed"])
    return backlog


def merge_loads_with_quarantine(
    history: Table, quarantine: Table, batch: DataFrame
) -> DataFrame:
    """Like `merge_loads`, but quarantine rows with null or duplicate ids and merge the rest.

    Returns the keys of each row with its `outcome`: 'quarantined', 'known' or 'inserted'.
    """
    staged = StagedRows(batch)
    ids = staged.rows.select(*LOAD_RECORD_KEY, ROW)
    duplicate_ids = materialize_as_parquet(
        find_duplicate_keys(ids.filter("id IS NOT NULL"), LOAD_RECORD_KEY),
        "repeated-ids",
    )
    staged.flag(
        "quarantined",
        join_groups(ids, duplicate_ids, LOAD_RECORD_KEY, "left_semi").union(
            ids.filter("id IS NULL")
        ),
    )
    staged.flag(
        "inserted",
        _find_first_unseen_rows(history, staged.rows.filter("NOT quarantined")),
    )
    run_concurrently(
        history.spark,
        lambda: history.append(staged.rows.filter("inserted")),
        lambda: merge_insert_only(
            quarantine, staged.rows.filter("quarantined"), list(HISTORY_COLUMNS)
        ),
    )
    outcome = "CASE WHEN quarantined THEN 'quarantined' WHEN inserted THEN 'inserted' ELSE 'known' END AS outcome"
    return staged.rows.selectExpr(*LOAD_RECORD_KEY, "source_key", "hashed", outcome)


def merge_loads_with_reverts(history: Table, batch: DataFrame) -> DataFrame:
    """Insert each row that differs from the latest version of its id, even if it matches an older one.

    Returns the inserted rows with `is_revert`. Row hashes cannot distinguish a replay from a revert,
    so the table keeps a marker for each load applied by this strategy.
    """
    storage = Storage(history.spark)

    def get_marker_path(report: LoadReport) -> str:
        return f"_applied_loads/{report.ingestion_date:%Y%m%dT%H%M%S.%f}"

    def commit_loads(staged_path: str, marker_paths: str) -> None:
        rows = history.spark.read.schema(history.schema).parquet(staged_path)
        timestamps = [
            ingestion_timestamp(ts)
            for (ts,) in rows.select("ingestion_date").distinct().collect()
        ]
        load_filter = F.col("ingestion_date").isin(timestamps)
        merge_insert_only(
            history,
            rows,
            ["id", "ingestion_date", "hashed"],
            history.partitions_of(rows),
            load_filter,
        )
        for marker_path in marker_paths.splitlines():
            storage.make_folder(f"{history.path}/{marker_path}")

    wal = WriteAheadLog(history.spark, f"{history.path}/_load_journal", commit_loads)
    history.recover()
    wal.resume()
    staged = StagedRows(batch)
    reports = validate_loads(staged.rows.drop(ROW))
    pending_loads = [
        report
        for report in reports
        if report.accepted
        and not storage.exists(f"{history.path}/{get_marker_path(report)}")
    ]
    changed = materialize_as_parquet(
        _find_changed_versions(
            history.read(), _filter_to_loads(staged.rows, pending_loads)
        ),
        "changed-versions",
    )
    staged.flag("is_revert", changed.filter("is_revert"))
    new_versions = staged.pick(changed)
    if pending_loads:
        wal.run(
            new_versions.write.options(**COMPACT_PARQUET_OPTIONS).parquet,
            "\n".join(map(get_marker_path, pending_loads)),
        )
    return new_versions


def _find_changed_versions(stored: DataFrame, loads: DataFrame) -> DataFrame:
    """Return `ROW` and `is_revert` for each staged row that differs from the previous version of its id."""
    all_versions = stored.select(
        *LOAD_RECORD_KEY, digest(), F.lit(None).cast("bigint").alias(ROW)
    ).union(loads.select(*LOAD_RECORD_KEY, digest(), ROW))
    is_staged = F.col(ROW).isNotNull()
    order = [is_staged.asc(), F.asc("ingestion_date"), F.asc("digest")]
    with_previous_hash = with_row_number(
        all_versions,
        ["id"],
        order,
        "turn",
        lambda window: {"newest": F.lag("digest").over(window)},
    )
    occurrences = with_row_number(
        with_previous_hash, ["id", "digest"], order, "sighting", sized_like=all_versions
    )
    return (
        occurrences.filter(is_staged)
        .filter("NOT digest <=> newest")
        .selectExpr(ROW, "sighting > 1 AS is_revert")
    )


def _find_first_unseen_rows(history: Table, staged_rows: DataFrame) -> DataFrame:
    """Return the `ROW` of each staged row whose hash is in neither the history table nor an earlier load."""
    # Force a sort-merge join: hashes dominate the table's size, but Spark underestimates and would broadcast them.
    stored_hashes = _read_stored_hashes(history).select(digest()).hint("merge")
    unseen = staged_rows.select(digest(), "ingestion_date", ROW).join(
        stored_hashes, "digest", "left_anti"
    )
    load_rank = F.rank().over(Window.partitionBy("digest").orderBy("ingestion_date"))
    return unseen.withColumn("_load", load_rank).filter("_load = 1").select(ROW)


def _filter_to_loads(batch: DataFrame, loads: Iterable[LoadReport]) -> DataFrame:
    return batch.filter(
        F.col("ingestion_date").isin(
            [ingestion_timestamp(load.ingestion_date) for load in loads]
        )
    )


def _read_stored_hashes(history: Table) -> DataFrame:
    """Read row hashes from all seasons. Hashing skips nulls, so rows in different seasons can share a hash."""
    history.recover()
    return history.read().select("hashed")

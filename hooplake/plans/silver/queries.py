"""Silver-layer loads and history views over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.clock import LEAGUE_OFFICE_ZONE
from hooplake.functions.keys import digest
from hooplake.operators.compaction import TARGET_FILE_BYTES, compact
from hooplake.operators.joins import join_groups
from hooplake.operators.ranking import preview
from hooplake.plans.silver import batch, changes, history, versions
from hooplake.plans.silver.extras import format_extras
from hooplake.plans.silver.files import load_landed_files
from hooplake.schemas import VALUE_COLUMNS
from hooplake.sources.inputs import read_history, read_input, read_snapshots
from hooplake.sources.landing import LandingFolder
from hooplake.sources.replay import repartition_by_load, restore_files_by_day
from hooplake.sources.table import Table
from hooplake.workspace import new_scratch_path, create_small_df


def flatten_stat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw stat records into one top-level column per nested field."""
    return batch.flatten_records(read_input(spark, data_dir, "stat_records"))


def silver_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the pending snapshots to typed, deduplicated and hashed history rows."""
    return batch.build_batch(*read_snapshots(spark, data_dir))


def silver_merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the pending loads, merge them into the history table and return all stored versions."""
    table = _import_history_table(spark, data_dir)
    history.merge_loads(table, silver_batch(spark, data_dir))
    return table.read().select(
        "id", "source_key", "game_season", "ingestion_date", "hashed"
    )


def silver_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending rows, quarantining null or duplicate ids, and return each row's outcome."""
    quarantine = history.get_history_table(spark, new_scratch_path(spark, "quarantine"))
    table = _import_history_table(spark, data_dir)
    return history.merge_loads_with_quarantine(
        table, quarantine, silver_batch(spark, data_dir)
    )


def silver_merge_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions inserted by a merge that also records reverted corrections."""
    inserted = history.merge_loads_with_reverts(
        _import_history_table(spark, data_dir), silver_batch(spark, data_dir)
    )
    return inserted.select("id", "source_key", "ingestion_date", "hashed", "is_revert")


def silver_backlog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one catch-up load over all pending days and return the stored rows, one per stat id."""
    table = history.get_history_table(spark, new_scratch_path(spark, "history"))
    merged = history.merge_backlog(
        table, batch.build_backlog_batch(*read_snapshots(spark, data_dir))
    )
    stored = table.read().join(merged.select("id", "snapshot_date"), "id")
    return stored.select(
        "id", "snapshot_date", "source_key", "team_full_name_current", "hashed"
    )


def silver_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived files through the daily file load and return the resulting history."""
    landing = LandingFolder(spark, new_scratch_path(spark, "landing"))
    table = history.get_history_table(spark, new_scratch_path(spark, "history"))
    for day in restore_files_by_day(
        read_input(spark, data_dir, "landing_files"), landing
    ):
        load_landed_files(landing, table, day)
    return table.read().select(
        "id",
        "source_key",
        "game_season",
        "team_full_name_current",
        "ingestion_date",
        "hashed",
    )


def silver_load_open_schema(
    spark: SparkSession, data_dir: str, zone: str = LEAGUE_OFFICE_ZONE
) -> DataFrame:
    """Replay the daily file load with schema evolution and return the history, including new source fields."""
    landing = LandingFolder(spark, new_scratch_path(spark, "landing"))
    table = history.get_history_table(spark, new_scratch_path(spark, "history"))
    for day in restore_files_by_day(
        read_input(spark, data_dir, "landing_files"), landing
    ):
        load_landed_files(landing, table, day, zone=zone, keep_extras=True)
    rows = table.widened().read()
    extras = format_extras(rows).alias("extras")
    return rows.select(
        "id", "source_key", "game_season", "ingestion_date", extras, "hashed"
    )


def history_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Recreate the history table's per-load file layout, compact it and return per-season metrics."""
    table = history.get_history_table(spark, new_scratch_path(spark, "history"))
    history.import_versions(table, repartition_by_load(read_history(spark, data_dir)))
    before = table.usage()
    compact(table, target_bytes)
    usage = [
        (*season, before[season].files, *after)
        for season, after in table.usage().items()
    ]
    file_stats = create_small_df(
        spark,
        usage,
        "game_season int, files_before bigint, files_after bigint, bytes_after bigint",
    )
    counts = (
        table.read()
        .select("game_season", "ingestion_date", digest())
        .groupBy("game_season")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("ingestion_date").alias("n_loads"),
            F.count_distinct("digest").alias("n_hashes"),
        )
    )
    return join_groups(counts, file_stats, ["game_season"])


def latest_stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each player-game stat line."""
    lines = batch.with_source_key(versions.current_lines(read_history(spark, data_dir)))
    return lines.selectExpr(*VALUE_COLUMNS, "source_key", "ingestion_date")


def history_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the `n` latest stored versions for spot-checking a load."""
    columns = [
        "id",
        "player_id",
        "game_id",
        "team_full_name",
        "min",
        "pts",
        "ingestion_date",
    ]
    return preview(
        read_history(spark, data_dir).select(*columns), n, versions.latest_first_order()
    )


def load_log_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's local time and its counts of new and revised stat lines."""
    return versions.build_load_log(read_history(spark, data_dir))


def stat_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each stored version."""
    history_rows = read_history(spark, data_dir)
    return versions.compute_validity_intervals(
        history_rows.select("player_id", "game_id", "id", "pts", "ingestion_date")
    )


def stat_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corrected stat and score with its old and new values."""
    return versions.build_correction_log(read_history(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stat ids that differ between consecutive snapshots of a season."""
    return changes.diff_snapshots(read_input(spark, data_dir, "stat_records"))


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each player's team stints from the daily player snapshots."""
    return changes.compute_team_stints(read_input(spark, data_dir, "player_records"))


def _import_history_table(spark: SparkSession, data_dir: str) -> Table:
    table = history.get_history_table(spark, new_scratch_path(spark, "history"))
    history.import_versions(table, read_history(spark, data_dir))
    return table

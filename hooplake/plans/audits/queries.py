"""Data-quality reports over the tables in a data directory."""

from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from hooplake.operators.quality import (
    find_duplicate_rows,
    profile_nulls,
    find_null_rows,
)
from hooplake.operators.shape import union_batches
from hooplake.plans.audits import lines, loads
from hooplake.plans.gold.players import player_season_stats
from hooplake.plans.silver.batch import build_batch, with_key_and_hash
from hooplake.plans.silver.history import validate_loads
from hooplake.schemas import VALUE_COLUMNS, to_ddl
from hooplake.sources.inputs import read_history, read_input, read_snapshots
from hooplake.workspace import create_small_df


def id_uniqueness_check(
    spark: SparkSession, data_dir: str, fail_on_duplicates: bool = False
) -> DataFrame:
    """Report whether each pending load would pass the id uniqueness check required to write to the history."""
    return loads.check_id_uniqueness(
        *read_snapshots(spark, data_dir), fail_on_duplicates
    )


def load_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the pre-write validation and report duplicate ids and hashes for each pending load."""
    count_columns = ["n_rows", "n_ids", "repeated_hashes"]
    columns = {
        "ingestion_date": "timestamp_ntz",
        **dict.fromkeys(count_columns, "bigint"),
        "accepted": "boolean",
    }
    reports = validate_loads(build_batch(*read_snapshots(spark, data_dir)))
    return create_small_df(spark, map(attrgetter(*columns), reports), to_ddl(columns))


def duplicate_stat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records that are duplicated within a snapshot file."""
    return find_duplicate_rows(read_input(spark, data_dir, "stat_records")).selectExpr(
        "file_name",
        "snapshot_date",
        "record.id",
        "record.player.id AS player_id",
        "record.game.id AS game_id",
        "copies",
    )


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values of each stat field that are silently cast to null."""
    return loads.count_cast_failures(read_input(spark, data_dir, "stat_records"))


def unmatched_stat_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players whose stats a load drops because they are missing from that day's player list."""
    return loads.find_unmatched_players(*read_snapshots(spark, data_dir))


def fingerprint_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row hash collisions across stored and pending rows."""
    stored = with_key_and_hash(read_history(spark, data_dir))
    return loads.find_row_hash_collisions(
        union_batches([stored, build_batch(*read_snapshots(spark, data_dir))])
    )


def history_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and blanks in every value column of the history, by season."""
    return profile_nulls(
        read_history(spark, data_dir), list(VALUE_COLUMNS), by=["game_season"]
    )


def incomplete_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored versions with a null in one of the season tables' grouping columns."""
    group_columns = [
        "game_id",
        "game_season",
        "team_id",
        "team_full_name",
        "team_full_name_current",
    ]
    return find_null_rows(read_history(spark, data_dir), group_columns).select(
        "ingestion_date", "id", "player_id", *group_columns
    )


def gold_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate player-season keys that an upsert would skip, with the cause of the duplication."""
    return lines.find_duplicate_player_keys(
        player_season_stats(read_history(spark, data_dir))
    )


def box_score_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current stat lines with missing keys or arithmetically inconsistent values."""
    return lines.find_rule_violations(read_history(spark, data_dir))


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished games whose stat lines do not sum to the score, a sign of missing or stale lines."""
    return lines.find_score_mismatches(read_history(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag from a game to the first ingestion of its stat lines, and how often they are revised."""
    return lines.summarize_ingestion_lag(read_history(spark, data_dir))

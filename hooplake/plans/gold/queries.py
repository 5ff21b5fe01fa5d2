"""Query entry points that build game and season tables from the history in a data directory."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.clock import ingestion_timestamp
from hooplake.plans.gold import games, players, publish, teams
from hooplake.sources.inputs import read_history
from hooplake.sources.table import Table
from hooplake.workspace import new_scratch_path

FIRST_RUN_AT = datetime(2023, 12, 1)


def gold_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the player-season table, logging a warning if it has duplicate keys."""
    table = publish.season_table(
        spark, new_scratch_path(spark, "player-stats"), players.PLAYER_COLUMNS
    )
    table.create(players.player_season_stats(read_history(spark, data_dir)))
    player_stats = table.read()
    publish.report_duplicate_keys(player_stats, table)
    return player_stats


def gold_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the team-season table, including the league and top-five benchmark rows."""
    table = publish.season_table(
        spark, new_scratch_path(spark, "team-stats"), teams.TEAM_COLUMNS
    )
    table.create(teams.team_season_stats(read_history(spark, data_dir)))
    return table.read()


def gold_player_upsert(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Return the player table after two upserts: loads before `first_run_at`, then all loads."""
    table = _create_run_tracked_table(spark, players.PLAYER_COLUMNS)
    return publish.publish_in_two_runs(
        table, read_history(spark, data_dir), first_run_at, players.player_season_stats
    )


def gold_team_upsert(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Return the team table after two upserts: loads before `first_run_at`, then all loads."""
    table = _create_run_tracked_table(spark, teams.TEAM_COLUMNS)
    return publish.publish_in_two_runs(
        table, read_history(spark, data_dir), first_run_at, teams.team_season_stats
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest load incrementally and return the added, removed and updated player rows."""
    history = read_history(spark, data_dir)
    latest_load_at = history.agg(F.max("ingestion_date")).first()[0]
    table = publish.season_table(
        spark, new_scratch_path(spark, "player-stats"), publish.TRACKED_PLAYER_COLUMNS
    )
    table.create(
        publish.build_tracked_player_rows(
            history.filter(
                F.col("ingestion_date") < ingestion_timestamp(latest_load_at)
            )
        )
    )
    return publish.refresh_player_table(table, history)


def team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box score totals per team and game."""
    return teams.compute_game_totals(read_history(spark, data_dir))


def league_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-game team averages by division, conference and league."""
    return teams.compute_division_rollup(read_history(spark, data_dir))


def team_possession_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's pace and its points scored and allowed per 100 possessions."""
    return teams.compute_possession_ratings(read_history(spark, data_dir))


def season_top_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams in each season's top-five benchmark."""
    return games.get_top_teams(read_history(spark, data_dir))


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's latest score, its winner, and whether it is decided."""
    return games.get_latest_game_results(read_history(spark, data_dir))


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of each team id, including when each name was in use."""
    return games.get_team_name_history(read_history(spark, data_dir))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wins, losses, point differential and rank per team and season."""
    return games.compute_standings(read_history(spark, data_dir))


def player_split_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player-season stats split by team and by regular season or postseason."""
    return players.compute_split_stats(read_history(spark, data_dir))


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's scoring and efficiency over a rolling five-game window."""
    return players.compute_rolling_stats(read_history(spark, data_dir))


def _create_run_tracked_table(spark: SparkSession, columns: Mapping[str, str]) -> Table:
    return publish.season_table(
        spark, new_scratch_path(spark, "season-table"), {**columns, "last_run": "int"}
    )

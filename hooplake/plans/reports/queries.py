"""Report queries over the history table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hooplake.operators import stats
from hooplake.operators.ordering import group_median
from hooplake.plans.daily.lake import Lake
from hooplake.plans.gold.games import get_top_teams
from hooplake.plans.gold.players import (
    PLAYER_COLUMNS,
    filter_player_histories,
    compute_stats_for_season,
    player_season_stats,
    compute_full_season_stats,
)
from hooplake.plans.gold.publish import publish_in_two_runs, season_table
from hooplake.plans.gold.queries import FIRST_RUN_AT
from hooplake.plans.gold.teams import (
    TEAM_COLUMNS,
    compute_team_and_benchmark_averages,
    team_season_stats,
)
from hooplake.plans.reports import players, teams
from hooplake.plans.reports.season import build_season_report
from hooplake.plans.reports.timeline import detect_below_median_changes
from hooplake.plans.silver.versions import get_versions_for_season
from hooplake.sources.inputs import read_history
from hooplake.workspace import run_concurrently, materialize, new_scratch_path

# Default report parameters.
SEASON = 2023
DEFAULT_TEAM = "Quorvane Wayfarers"
DEFAULT_PLAYER = "Tavrin Oskelde"


def team_efficiency_report(
    spark: SparkSession, data_dir: str, season: int = SEASON, team: str = DEFAULT_TEAM
) -> DataFrame:
    """Write both season tables, save the team report built from them, and return its below-median players."""
    history = read_history(spark, data_dir)
    output_dir = new_scratch_path(spark, "team-report")
    player_table = season_table(spark, f"{output_dir}/player_stats", PLAYER_COLUMNS)
    team_table = season_table(spark, f"{output_dir}/team_stats", TEAM_COLUMNS)
    run_concurrently(
        spark,
        lambda: player_table.create(player_season_stats(history)),
        lambda: team_table.create(team_season_stats(history)),
    )
    return (
        teams.team_report(player_table, team_table, season, team)
        .save(f"{output_dir}/report")
        .inefficient_players
    )


def below_median_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualified players below their season's median efficiency, across all seasons and teams."""
    return players.filter_below_median(_load_player_stats(spark, data_dir))


def below_median_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loads at which players entered or left the below-median list, flagging median-only changes."""
    return detect_below_median_changes(read_history(spark, data_dir))


def stored_season_report(
    spark: SparkSession, data_dir: str, season: int = SEASON, team: str = DEFAULT_TEAM
) -> DataFrame:
    """Publish the player table in two runs, save a season's league report from it, and return all its sections."""
    lake_root = new_scratch_path(spark, "lake")
    publish_in_two_runs(
        Lake(spark, lake_root).player_stats,
        read_history(spark, data_dir),
        FIRST_RUN_AT,
        player_season_stats,
    )
    return (
        build_season_report(spark, lake_root, season, team)
        .save(f"{lake_root}/report")
        .stacked()
    )


def season_efficiency_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's exact median efficiency among qualified players, the threshold the reports use."""
    qualified_stats = players.qualified(_load_player_stats(spark, data_dir)).select(
        "game_season", "per"
    )
    return group_median(
        materialize(qualified_stats), "per", ["game_season"], "median_per"
    )


def qualified_players(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Return the players who meet the games and minutes thresholds in a season."""
    qualified_stats = players.qualified(
        compute_stats_for_season(read_history(spark, data_dir), season)
    )
    return qualified_stats.select(
        "team_full_name_current", "player_id", "player", "gp", "mpg", "per"
    )


def active_player_summary(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Return summary statistics of minutes and games played for a season's active players."""
    active_stats = players.filter_active_players(
        compute_stats_for_season(read_history(spark, data_dir), season)
    )
    return stats.summary_stats(active_stats, ["mpg", "gp"])


def player_metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of efficiency and core per-game metrics over all active player-seasons."""
    return stats.correlation_matrix(
        players.filter_active_players(_load_player_stats(spark, data_dir)),
        players.CORE_METRICS,
    )


def report_choice_lists(
    spark: SparkSession, data_dir: str, season: int = SEASON, team: str = DEFAULT_TEAM
) -> DataFrame:
    """Return the report's team and player selection lists."""
    return players.build_selection_lists(
        compute_stats_for_season(read_history(spark, data_dir), season), season, team
    )


def player_career_history(
    spark: SparkSession, data_dir: str, player: str = DEFAULT_PLAYER
) -> DataFrame:
    """Return every active season for all players with the given name."""
    player_history = filter_player_histories(
        read_history(spark, data_dir), players.has_player_name(player)
    )
    return players.career(player_season_stats(player_history), player)


def team_roster_efficiency(
    spark: SparkSession, data_dir: str, season: int = SEASON, team: str = DEFAULT_TEAM
) -> DataFrame:
    """Return efficiency and minutes for a team's active players."""
    roster_history = filter_player_histories(
        read_history(spark, data_dir), players.in_season(season) & players.on_team(team)
    )
    return players.get_roster_efficiency(
        player_season_stats(roster_history), season, team
    )


def team_vs_benchmarks(
    spark: SparkSession, data_dir: str, season: int = SEASON, team: str = DEFAULT_TEAM
) -> DataFrame:
    """Return a team's season averages with the league and top-five benchmarks."""
    history = read_history(spark, data_dir)
    top_teams = get_top_teams(history).filter(players.in_season(season))
    return teams.get_team_with_benchmarks(
        team_season_stats(get_versions_for_season(history, season), top_teams),
        season,
        team,
    )


def team_benchmark_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every team on each metric and compare it to both benchmarks."""
    return teams.compare_to_benchmarks(
        compute_team_and_benchmark_averages(read_history(spark, data_dir))
    )


def deviation_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare qualifying thresholds derived from each season's data with the fixed thresholds."""
    return players.derive_qualifying_thresholds(_load_player_stats(spark, data_dir))


def inefficient_minutes_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return below-median players' share of each team's qualified-player minutes."""
    return players.compute_below_median_minutes_share(
        _load_player_stats(spark, data_dir)
    )


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten players in efficiency, points, rebounds, assists, steals and blocks."""
    return players.get_season_leaders(_load_player_stats(spark, data_dir))


def efficiency_season_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare player efficiency and percentile rank season over season, to distinguish a bad year from a trend."""
    return players.compute_season_over_season_change(
        compute_full_season_stats(read_history(spark, data_dir))
    )


def approx_efficiency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each season's efficiency quartiles and 10th and 90th percentiles in a single pass."""
    qualified_stats = players.qualified(_load_player_stats(spark, data_dir))
    quantiles = stats.approx_quantiles(
        qualified_stats, "per", ["game_season"], [10, 25, 50, 75, 90]
    )
    return quantiles.selectExpr(
        "game_season", "percent", "n", "estimate AS per_estimate"
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players, games and stat IDs in the history in a single pass."""
    count_columns = {"n_players": "player_id", "n_games": "game_id", "n_ids": "id"}
    counts = stats.approx_distinct_rollup(
        read_history(spark, data_dir), "game_season", count_columns
    )
    return counts.selectExpr(
        "IF(is_total, 'all', 'season') AS level",
        "game_season",
        "n_rows",
        *count_columns,
    )


def _load_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_season_stats(read_history(spark, data_dir))

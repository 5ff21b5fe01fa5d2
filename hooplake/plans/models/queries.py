"""Query entry points that fit the models to the history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hooplake.plans.gold.players import player_season_stats, compute_full_season_stats
from hooplake.plans.models import anomalies, forecast, metrics, players, teams
from hooplake.plans.reports.queries import SEASON
from hooplake.plans.silver.versions import get_versions_for_season
from hooplake.sources.inputs import read_history


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team scoring margins adjusted for strength of schedule."""
    return teams.compute_strength_ratings(read_history(spark, data_dir))


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final and peak Elo rating per team and season."""
    return teams.compute_elo_ratings(read_history(spark, data_dir))


def team_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group team ids and names that are linked by renames or shared names."""
    return teams.resolve_team_identities(read_history(spark, data_dir))


def win_factor_model(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Predict home win probabilities for `season` from box scores, training on earlier seasons."""
    return teams.predict_home_win_probability(read_history(spark, data_dir), season)


def adjusted_player_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's effect on the scoring margin, controlling for teammates and opponents."""
    return players.estimate_margin_impact(read_history(spark, data_dir))


def approx_replacement_players(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Find three efficient players with a similar role for each player below median efficiency."""
    return players.find_replacement_players(
        compute_full_season_stats(
            get_versions_for_season(read_history(spark, data_dir), season)
        ),
        season,
    )


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each qualified player-season to one of five playing style clusters."""
    return players.cluster_archetypes(
        player_season_stats(read_history(spark, data_dir))
    )


def next_season_efficiency(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Forecast each player's efficiency in `season` from earlier seasons and include the actual value."""
    return forecast.forecast_efficiency(read_history(spark, data_dir), season)


def efficiency_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a multiple regression of efficiency on the per-game rates."""
    return metrics.fit_efficiency_regression(
        player_season_stats(read_history(spark, data_dir))
    )


def metric_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of the eight player metrics."""
    return metrics.compute_principal_components(
        player_season_stats(read_history(spark, data_dir))
    )


def unusual_stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stat lines that pass validation but are outliers against the player's baseline."""
    return anomalies.detect_anomalous_lines(read_history(spark, data_dir))

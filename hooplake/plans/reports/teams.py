"""Reports that compare teams to league benchmarks."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.operators.joins import join_groups
from hooplake.operators.ordering import with_rank
from hooplake.plans.gold.teams import LEAGUE_OVERALL, LEAGUE_TOP_FIVE, TEAM_MEASURES
from hooplake.plans.reports.players import (
    in_season,
    inefficient_players,
    get_roster_efficiency,
)
from hooplake.sources.table import Table
from hooplake.workspace import materialize, save_tables, materialize_as_parquet


class TeamReport(NamedTuple):
    """A team's players below the league median efficiency, its active roster and its benchmark comparison."""

    inefficient_players: DataFrame
    roster: DataFrame
    benchmarks: DataFrame

    def save(self, output_dir: str) -> "TeamReport":
        """Write each section to a new subdirectory named after it and return the saved report."""
        return TeamReport(**save_tables(self._asdict(), output_dir))


def team_report(
    player_table: Table, team_table: Table, season: int, team: str
) -> TeamReport:
    """Build a team report from the stored season tables, reading only the given season's partitions."""
    player_stats = player_table.read([(season,)])
    return TeamReport(
        inefficient_players(player_stats, season, team),
        get_roster_efficiency(player_stats, season, team),
        get_team_with_benchmarks(team_table.read([(season,)]), season, team),
    )


def get_team_with_benchmarks(
    team_stats: DataFrame, season: int, team: str
) -> DataFrame:
    """Return a team's row and the season's two benchmark rows from the team table."""
    return team_stats.filter(
        in_season(season)
        & F.col("team_full_name").isin(team, LEAGUE_OVERALL, LEAGUE_TOP_FIVE)
    )


def compare_to_benchmarks(averages: DataFrame) -> DataFrame:
    """Compute each team's ratio to both benchmarks and its descending rank for every metric.

    The input comes from `compute_team_and_benchmark_averages`, whose `level` column distinguishes a
    benchmark from a team with the same name.
    """
    metric_values = materialize(
        averages.dropna(subset=["game_season", "team_full_name"])
    ).unpivot(
        ["level", "game_season", "team_full_name"],
        list(TEAM_MEASURES),
        "metric",
        "team_value",
    )
    group_keys = ["game_season", "metric"]
    benchmarks = (
        metric_values.filter("level != 'team'")
        .groupBy(*group_keys)
        .agg(
            F.expr("max(team_value) FILTER (WHERE level = 'league') AS league_value"),
            F.expr("max(team_value) FILTER (WHERE level = 'cohort') AS cohort_value"),
        )
    )
    ranked = with_rank(
        metric_values.filter("level = 'team'"),
        group_keys,
        "team_value",
        "place",
        descending=True,
    )
    return join_groups(
        ranked, materialize_as_parquet(benchmarks, "benchmarks"), group_keys, "left"
    ).selectExpr(
        "game_season",
        "team_full_name",
        "metric",
        "team_value",
        "try_divide(team_value, league_value) AS league_ratio",
        "try_divide(team_value, cohort_value) AS top5_ratio",
        "int(place) AS place",
    )

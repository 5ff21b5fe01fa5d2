"""League report for a season, built only from the stored player table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hooplake.operators.shape import union_batches
from hooplake.operators.stats import correlation_matrix, summary_stats
from hooplake.plans.daily.lake import Lake
from hooplake.plans.reports.players import (
    CORE_METRICS,
    filter_active_players,
    build_selection_lists,
    qualified,
)
from hooplake.workspace import save_tables


class SeasonReport(NamedTuple):
    """A season's playing time summary, metric correlations, qualified players and selection lists."""

    summary: DataFrame
    correlation: DataFrame
    qualified: DataFrame
    team_choice: DataFrame
    player_choice: DataFrame

    def save(self, output_dir: str) -> "SeasonReport":
        """Write each section to a new subdirectory named after it and return the saved report."""
        return SeasonReport(**save_tables(self._asdict(), output_dir))

    def stacked(self) -> DataFrame:
        """Union all sections into one DataFrame with columns `section`, `item`, `detail`, `team` and `figure`."""
        unpivoted_summary = self.summary.unpivot("metric", None, "detail", "figure")
        choice_exprs = ["string(place) AS item", "choice AS detail"]
        player_exprs = [
            "player_id AS item",
            "player AS detail",
            "team_full_name_current AS team",
            "per AS figure",
        ]
        sections = SeasonReport(
            unpivoted_summary.withColumnRenamed("metric", "item"),
            self.correlation.selectExpr(
                "metric_x AS item", "metric_y AS detail", "r AS figure"
            ),
            self.qualified.selectExpr(*player_exprs),
            self.team_choice.selectExpr(*choice_exprs),
            self.player_choice.selectExpr(*choice_exprs),
        )
        labeled_sections = (
            df.selectExpr(f"'{name}' AS section", "*")
            for name, df in sections._asdict().items()
        )
        return union_batches(labeled_sections).select(
            "section", "item", "detail", "team", "figure"
        )


def build_season_report(
    spark: SparkSession, lake_root: str, season: int, team: str
) -> SeasonReport:
    """Build the report from the player table under `lake_root`. Only the correlations read other seasons.

    `team` filters the player selection list.
    """
    player_table = Lake(spark, lake_root).player_stats
    season_stats = player_table.read([(season,)])
    selection_lists = build_selection_lists(season_stats, season, team)
    return SeasonReport(
        summary_stats(filter_active_players(season_stats), ["mpg", "gp"]),
        correlation_matrix(filter_active_players(player_table.read()), CORE_METRICS),
        qualified(season_stats).select(
            "team_full_name_current", "player_id", "player", "gp", "mpg", "per"
        ),
        selection_lists.filter("list_name = 'team'").drop("list_name"),
        selection_lists.filter("list_name = 'player'").drop("list_name"),
    )

"""Streaming season aggregates over history rows, including corrections to earlier rows."""

from pyspark.sql import DataFrame

from hooplake.plans.gold.games import (
    SCORELINE_COLUMNS,
    unpivot_game_sides,
    is_decided_game,
)
from hooplake.plans.gold.players import (
    PLAYER_SEASON_KEY,
    build_measure_columns,
    with_player_name,
)
from hooplake.plans.silver.versions import LINE_KEY
from hooplake.schemas import SUMMED_STATS
from hooplake.streaming.corrections import CorrectedTotals

# Ascending sort keys: latest ingestion date first, then lowest id, with null ids last.
LATEST_FIRST_ORDER = ("TIMESTAMP_NTZ '1970-01-01' - ingestion_date", "id IS NULL", "id")

# History columns required by each table.
PLAYER_INPUT_COLUMNS = (
    *LINE_KEY,
    "id",
    "ingestion_date",
    "game_season",
    "team_full_name_current",
    "player_first_name",
    "player_last_name",
    *SUMMED_STATS,
)
GAME_INPUT_COLUMNS = (
    "game_id",
    "id",
    "ingestion_date",
    "game_season",
    "game_status",
    *SCORELINE_COLUMNS,
)


def build_live_player_stats(
    history_df: DataFrame, folder: str, bulk: bool = False
) -> CorrectedTotals:
    """Aggregate games, minutes, points and efficiency per player-season. See `CorrectedTotals` for `bulk`."""

    def compute_contributions(stat_lines_df: DataFrame) -> DataFrame:
        # Track non-null counts so that a total reverts to null when its last value is retracted.
        return stat_lines_df.selectExpr(
            *PLAYER_SEASON_KEY,
            "sign",
            "int(game_id IS NOT NULL) AS gp",
            *(f"zeroifnull({stat}) AS sum_{stat}" for stat in SUMMED_STATS),
            *(f"int({stat} IS NOT NULL) AS n_{stat}" for stat in SUMMED_STATS),
        )

    def add_derived_measures(totals_df: DataFrame) -> DataFrame:
        sums_df = totals_df.selectExpr(
            "*",
            *(f"IF(n_{stat} > 0, sum_{stat}, NULL) AS {stat}" for stat in SUMMED_STATS),
        )
        return sums_df.select("*", *build_measure_columns("mpg", "ppg", "per")).drop(
            *SUMMED_STATS
        )

    versions_df = with_player_name(history_df).selectExpr(
        *PLAYER_SEASON_KEY, "game_id", "id", "ingestion_date", *SUMMED_STATS
    )
    return CorrectedTotals(
        versions_df,
        folder,
        key=LINE_KEY,
        precedence=LATEST_FIRST_ORDER,
        group=PLAYER_SEASON_KEY,
        contribute=compute_contributions,
        finish=add_derived_measures,
        bulk=bulk,
    )


def live_standings(history_df: DataFrame, folder: str) -> CorrectedTotals:
    """Aggregate wins and losses per team and season, counting only games whose latest version is decided."""

    def compute_contributions(games_df: DataFrame) -> DataFrame:
        team_games_df = unpivot_game_sides(games_df.filter(is_decided_game()))
        return team_games_df.selectExpr(
            "game_season",
            "team_id",
            "sign",
            "int(margin > 0) AS wins",
            "int(margin < 0) AS losses",
        )

    versions_df = history_df.filter("game_id IS NOT NULL").select(*GAME_INPUT_COLUMNS)
    return CorrectedTotals(
        versions_df,
        folder,
        key=["game_id"],
        precedence=LATEST_FIRST_ORDER,
        group=["game_season", "team_id"],
        contribute=compute_contributions,
    )

"""Game results and standings, derived from the game columns denormalized onto every stat line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions.clock import parse_date_prefix
from hooplake.functions.metrics import game_winner
from hooplake.operators.ordering import with_rank
from hooplake.operators.ranking import first_per_key, top_n_per_group
from hooplake.plans.silver.versions import (
    get_current_lines_partitioned_by,
    latest_first_order,
)
from hooplake.workspace import materialize

SCORELINE_COLUMNS = (
    "game_home_team_id",
    "game_home_team_score",
    "game_visitor_team_id",
    "game_visitor_team_score",
)


def is_decided_game() -> Column:
    """Return whether a game is final, has a season, and was won by one of two different teams."""
    return F.expr("""(game_status = 'Final' AND game_season IS NOT NULL
            AND game_home_team_id != game_visitor_team_id
            AND game_home_team_score != game_visitor_team_score) IS TRUE""")


def get_latest_game_results(history: DataFrame) -> DataFrame:
    """Return one row per game, taken from its latest history record."""
    return first_per_key(
        history.filter("game_id IS NOT NULL"), ["game_id"], latest_first_order()
    ).select(
        "game_id",
        "game_season",
        parse_date_prefix("game_date").alias("game_day"),
        "game_status",
        *SCORELINE_COLUMNS,
        game_winner(*SCORELINE_COLUMNS).alias("winner_team_id"),
        is_decided_game().alias("decided"),
    )


def unpivot_game_sides(games: DataFrame) -> DataFrame:
    """Unpivot each game into one row per `side`, with its `team_id`, `opponent_id`, `score` and `margin`."""
    side_structs = ", ".join(
        f"""struct('{side}' AS side, game_{side}_team_id AS team_id, game_{opponent}_team_id AS opponent_id,
                   game_{side}_team_score AS score,
                   bigint(game_{side}_team_score) - game_{opponent}_team_score AS margin)"""
        for side, opponent in (("home", "visitor"), ("visitor", "home"))
    )
    return games.selectExpr("*", f"inline(array({side_structs}))").drop(
        *SCORELINE_COLUMNS
    )


def decided_sides(history: DataFrame) -> DataFrame:
    """Return a home row and a visitor row for every decided game."""
    return unpivot_game_sides(
        get_latest_game_results(history)
        .filter("decided")
        .select("game_id", "game_season", "game_day", *SCORELINE_COLUMNS)
    )


def join_sides_with_totals(history: DataFrame, stats: Sequence[str]) -> DataFrame:
    """Join `decided_sides` to the count (`n_lines`) and totals of its current stat lines; null if a side has none."""
    totals = (
        get_current_lines_partitioned_by(history, "game_id")
        .groupBy("game_id", "team_id")
        .agg(
            F.count("*").alias("n_lines"), *(F.sum(stat).alias(stat) for stat in stats)
        )
    )
    return decided_sides(history).join(totals, ["game_id", "team_id"], "left")


def get_top_teams(history: DataFrame, n: int = 5) -> DataFrame:
    """Return each season's top `n` teams by wins, the cohort used for the top-team benchmark.

    Wins are counted over all input rows: a game stored with two scores counts twice, and a team
    stored under two names can be ranked twice. Pass `current_lines` to exclude stale scores, or
    use `compute_standings`, which has neither limitation.
    """
    wins = (
        history.select("game_season", "game_id", *SCORELINE_COLUMNS)
        .distinct()
        .groupBy("game_season", game_winner(*SCORELINE_COLUMNS).alias("team_id"))
        .agg(F.count("game_id").alias("wins"))
    )
    wins_with_names = wins.join(
        history.select("team_id", "team_full_name").distinct(), "team_id"
    )
    order = [F.desc("wins"), F.asc("team_id"), F.asc_nulls_last("team_full_name")]
    return top_n_per_group(wins_with_names, ["game_season"], order, n).select(
        "game_season", "place", "team_id", "team_full_name", "wins"
    )


def get_team_name_history(history: DataFrame) -> DataFrame:
    """Return every name stored for each team id, with its first and last ingestion date."""
    return (
        history.dropna(subset=["team_id", "team_full_name"])
        .groupBy("team_id", "team_full_name")
        .agg(
            F.min("ingestion_date").alias("first_used"),
            F.max("ingestion_date").alias("last_used"),
        )
    )


def compute_standings(history: DataFrame) -> DataFrame:
    """Compute full standings using each game's latest final score and each team's latest name."""
    team_records = (
        decided_sides(history)
        .groupBy("game_season", "team_id")
        .agg(
            F.expr("count_if(margin > 0) AS wins"),
            F.expr("count_if(margin < 0) AS losses"),
            F.sum("margin").alias("point_diff"),
        )
    )
    latest_names = first_per_key(
        get_team_name_history(history),
        ["team_id"],
        [F.desc("last_used"), F.asc("team_full_name")],
    )
    records_with_names = materialize(
        team_records.join(
            latest_names.select("team_id", "team_full_name"), "team_id", "left"
        )
    )
    return with_rank(
        records_with_names, ["game_season"], "wins", "place", descending=True
    ).selectExpr(
        "game_season",
        "team_id",
        "team_full_name",
        "wins",
        "losses",
        "wins / (wins + losses) AS win_pct",
        "point_diff",
        "int(place) AS place",
    )

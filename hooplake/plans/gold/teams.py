"""Team aggregates: per-game box scores, season averages and league benchmarks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.keys import build_composite_key
from hooplake.functions.metrics import (
    FREE_THROW_WEIGHT,
    PER_GAME_COLUMNS,
    SHOOTING_PCT_COLUMNS,
    ratio,
)
from hooplake.plans.gold.games import join_sides_with_totals, get_top_teams
from hooplake.plans.silver.versions import get_current_lines_partitioned_by

# `team_full_name` values of the benchmark rows.
LEAGUE_OVERALL = "League Overall"
LEAGUE_TOP_FIVE = "League Top 5"

TEAM_AVERAGES = {name: stat for name, stat in PER_GAME_COLUMNS.items() if stat != "min"}
TEAM_STATS = tuple(TEAM_AVERAGES.values())
TEAM_PERCENTAGES = ("ft_pct", "fg3_pct", "fg_pct")
TEAM_MEASURES = (*TEAM_AVERAGES, *TEAM_PERCENTAGES)

TEAM_COLUMNS = {
    "game_season": "int",
    "team_full_name": "string",
    **dict.fromkeys(TEAM_MEASURES, "double"),
    "source_key": "string",
}


def compute_game_totals(history: DataFrame) -> DataFrame:
    """Aggregate the current stat lines into one box score per team and game."""
    return (
        get_current_lines_partitioned_by(history, "game_id")
        .groupBy("game_season", "team_id", "team_full_name", "game_id")
        .agg(*(F.expr(f"sum({stat}) AS {stat}") for stat in TEAM_STATS))
    )


def compute_season_averages(game_totals: DataFrame, cohort: DataFrame) -> DataFrame:
    """Average `game_totals` per season at each aggregation `level`: 'team', 'league' and 'cohort'.

    Games are pre-aggregated into sums and counts per team name. Both benchmarks roll up these partial
    aggregates, which weights every game equally and avoids a second scan.
    """
    team_key = ["game_season", "team_full_name"]
    partial_sums = game_totals.groupBy(*team_key).agg(
        *(F.expr(f"sum({stat}) AS {stat}") for stat in TEAM_STATS),
        *(F.expr(f"count({stat}) AS games_with_{stat}") for stat in TEAM_STATS),
    )
    cohort_teams = cohort.selectExpr(*team_key, "true AS in_cohort").distinct()
    levels_sql = f"""inline(array(
        struct('team' AS level, team_full_name AS label),
        struct('league' AS level, '{LEAGUE_OVERALL}' AS label),
        struct('cohort' AS level, '{LEAGUE_TOP_FIVE}' AS label)))"""
    ratio_columns = {
        name: (stat, f"games_with_{stat}") for name, stat in TEAM_AVERAGES.items()
    }
    ratio_columns |= {name: SHOOTING_PCT_COLUMNS[name] for name in TEAM_PERCENTAGES}
    return (
        partial_sums.join(cohort_teams, team_key, "left")
        .selectExpr("*", levels_sql)
        .filter("level != 'cohort' OR in_cohort")
        .groupBy("level", "game_season", F.col("label").alias("team_full_name"))
        .agg(
            *(
                ratio(f"sum({num})", f"sum({denom})").alias(name)
                for name, (num, denom) in ratio_columns.items()
            )
        )
    )


def compute_team_and_benchmark_averages(history: DataFrame) -> DataFrame:
    """Compute season averages using each season's top five teams by wins as the cohort."""
    return compute_season_averages(compute_game_totals(history), get_top_teams(history))


def team_season_stats(history: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """Build the team table: season averages per team name, plus two benchmark rows per season.

    The top five depend on team names across all seasons. If `history` is a subset of the versions,
    pass the result of `get_top_teams` on the full history as `cohort`.
    """
    averages = compute_season_averages(
        compute_game_totals(history),
        get_top_teams(history) if cohort is None else cohort,
    )
    return averages.drop("level").withColumn(
        "source_key", build_composite_key("team_full_name", "game_season")
    )


def compute_possession_ratings(history: DataFrame) -> DataFrame:
    """Compute each team-season's `pace` (possessions per game) and points scored and allowed per 100 possessions.

    Possessions are estimated from the stat lines and averaged over both teams in a game. Only decided
    games where both teams have non-null points and a positive estimate are included.
    """
    team_games = join_sides_with_totals(
        history, ["pts", "fga", "fta", "oreb", "turnover"]
    )
    game_window = "PARTITION BY game_id"
    return (
        team_games.selectExpr(
            "*", f"fga + {FREE_THROW_WEIGHT}D * fta - oreb + turnover AS estimate"
        )
        .filter("pts IS NOT NULL AND estimate > 0")
        .selectExpr(
            "game_season",
            "team_id",
            "pts",
            f"sum(pts) OVER ({game_window}) - pts AS allowed",
            f"avg(estimate) OVER ({game_window}) AS possessions",
            f"count(*) OVER ({game_window}) AS sides",
        )
        .filter("sides = 2")
        .groupBy("game_season", "team_id")
        .agg(
            F.count("*").alias("games"),
            F.avg("possessions").alias("pace"),
            F.expr("100D * sum(pts) / sum(possessions) AS off_rating"),
            F.expr("100D * sum(allowed) / sum(possessions) AS def_rating"),
        )
    )


def compute_division_rollup(history: DataFrame) -> DataFrame:
    """Roll up each season's per-game team averages to the division, conference and league `level`."""
    hierarchy = ["game_season", "team_conference", "team_division"]
    level_sql = "CASE grouping_id() WHEN 0 THEN 'division' WHEN 1 THEN 'conference' ELSE 'league' END AS level"
    avg_columns = ("ppg", "rpg", "apg")
    return (
        get_current_lines_partitioned_by(history, "game_id")
        .groupBy(*hierarchy, "team_id", "game_id")
        .agg(*(F.sum(stat).alias(stat) for stat in ("pts", "reb", "ast", "fgm", "fga")))
        .groupingSets([hierarchy, hierarchy[:2], hierarchy[:1]], *hierarchy)
        .agg(
            F.expr(level_sql),
            F.count("*").alias("team_games"),
            *(F.avg(PER_GAME_COLUMNS[name]).alias(name) for name in avg_columns),
            ratio("sum(fgm)", "sum(fga)").alias("fg_pct"),
        )
        .select("level", *hierarchy, "team_games", *avg_columns, "fg_pct")
    )

"""Reports built on the player stats table. `stats` is that table, either stored or freshly computed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.operators.joins import join_groups
from hooplake.operators.ordering import (
    filter_below_group_median,
    with_group_median,
    with_row_number,
    with_rank,
)
from hooplake.operators.ranking import top_n_per_group
from hooplake.operators.shape import union_batches
from hooplake.plans.gold.players import PLAYER_SEASON_KEY
from hooplake.workspace import materialize, create_small_df, materialize_as_parquet

# Active players exceed ACTIVE_MPG minutes per game. Qualified players have at least MIN_GP games and MIN_MPG.
ACTIVE_MPG = 2.0
MIN_GP = 5
MIN_MPG = 8.5

CORE_METRICS = ("per", "apg", "bpg", "mpg", "ppg", "rpg", "spg", "tpg")
LEADER_METRICS = ("per", "ppg", "rpg", "apg", "spg", "bpg")

# Player list entry that represents "no player selected".
NO_SELECTION_PLACEHOLDER = "placeholder"


def is_qualified(min_gp: int = MIN_GP, min_mpg: float = MIN_MPG) -> Column:
    """Return a predicate for players who meet the games and minutes thresholds (both inclusive)."""
    return (F.col("gp") >= min_gp) & (F.col("mpg") >= min_mpg)


def in_season(season: int) -> Column:
    """Return a predicate for rows in the season that started in the given year."""
    return F.col("game_season") == season


def on_team(team: str) -> Column:
    """Return a predicate matching `team` exactly against the player's current team, not the team played for."""
    return F.col("team_full_name_current") == team


def has_player_name(player: str) -> Column:
    """Return a predicate matching `player` exactly against the display name."""
    return F.col("player") == player


def filter_active_players(stats: DataFrame, min_mpg: float = ACTIVE_MPG) -> DataFrame:
    """Return rows with strictly more than `min_mpg` minutes per game."""
    return stats.filter(F.col("mpg") > min_mpg)


def qualified(
    stats: DataFrame, min_gp: int = MIN_GP, min_mpg: float = MIN_MPG
) -> DataFrame:
    """Return rows that meet the qualifying thresholds and have a non-null season."""
    return stats.filter(
        is_qualified(min_gp, min_mpg) & F.col("game_season").isNotNull()
    )


def filter_below_median(stats: DataFrame) -> DataFrame:
    """Return qualified players whose efficiency is strictly below their season's median, `median_per`."""
    qualified_stats = materialize(
        qualified(stats).select(*PLAYER_SEASON_KEY, "per", "mpg")
    )
    return filter_below_group_median(
        qualified_stats, "per", ["game_season"], "median_per", few_groups=True
    )


def inefficient_players(stats: DataFrame, season: int, team: str) -> DataFrame:
    """Return a team's players whose efficiency is below the league-wide median."""
    return (
        filter_below_median(stats.filter(in_season(season)))
        .filter(on_team(team))
        .drop("game_season")
    )


def get_roster_efficiency(stats: DataFrame, season: int, team: str) -> DataFrame:
    """Return efficiency and minutes for all active players on a team."""
    roster = filter_active_players(stats).filter(in_season(season) & on_team(team))
    return roster.select("team_full_name_current", "player_id", "player", "per", "mpg")


def career(stats: DataFrame, player: str) -> DataFrame:
    """Return every active season for all players with this exact name."""
    return filter_active_players(stats).filter(has_player_name(player))


def build_selection_lists(stats: DataFrame, season: int, team: str) -> DataFrame:
    """Build sorted, numbered lists of the teams with below-median players and of those players on `team`."""
    below_median = materialize(
        filter_below_median(stats.filter(in_season(season))).select(
            "team_full_name_current", "player"
        )
    )
    team_options = below_median.selectExpr(
        "'team' AS list_name", "team_full_name_current AS choice"
    )
    player_options = below_median.filter(on_team(team)).selectExpr(
        "'player' AS list_name", "player AS choice"
    )
    placeholder = create_small_df(
        stats.sparkSession,
        [("player", NO_SELECTION_PLACEHOLDER)],
        "list_name string, choice string",
    )
    # `is_extra` breaks the tie if a player's name equals the placeholder text.
    options = union_batches(
        [
            team_options.union(player_options).dropna().distinct(),
            placeholder.withColumn("is_extra", F.lit(True)),
        ]
    )
    numbered = with_row_number(
        options, ["list_name"], [F.asc("choice"), F.asc("is_extra")], "place"
    )
    return numbered.selectExpr("list_name", "int(place) AS place", "choice")


def derive_qualifying_thresholds(
    stats: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Derive per-season thresholds one standard deviation below the active-player mean, and count qualifiers."""
    active_stats = materialize(
        filter_active_players(stats)
        .filter("game_season IS NOT NULL")
        .select("game_season", "gp", "mpg")
    )
    # Materialize once: the thresholds are grouping keys below, and a recomputed mean may differ in its last bit.
    thresholds = materialize_as_parquet(
        active_stats.groupBy("game_season").agg(
            F.count("*").alias("n_active"),
            F.expr("avg(gp) - stddev_samp(gp) AS min_gp"),
            F.expr("avg(mpg) - stddev_samp(mpg) AS min_mpg"),
        ),
        "bounds",
    )
    meets_thresholds = F.expr(
        f"gp >= min_gp - {tolerance}D AND mpg >= min_mpg - {tolerance}D"
    )
    return (
        active_stats.join(thresholds, "game_season")
        .groupBy(*thresholds.columns)
        .agg(
            F.count_if(meets_thresholds).alias("n_derived"),
            F.count_if(is_qualified()).alias("n_fixed"),
        )
    )


def compute_below_median_minutes_share(stats: DataFrame) -> DataFrame:
    """Compute below-median players' share of qualified-player minutes for each season and team."""
    group_keys = ["game_season", "team_full_name_current"]
    qualified_stats = materialize(
        qualified(stats).selectExpr(*group_keys, "per", "mpg * gp AS minutes")
    )
    return (
        with_group_median(qualified_stats, "per", ["game_season"], few_groups=True)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_qualified"),
            F.expr("count_if(per < median) AS n_below"),
            F.expr("sum(IF(per < median, minutes, 0)) / sum(minutes) AS below_share"),
        )
    )


def get_season_leaders(stats: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` qualified players per season for each of the `LEADER_METRICS`."""
    metric_values = qualified(stats).unpivot(
        list(PLAYER_SEASON_KEY), list(LEADER_METRICS), "metric", "metric_value"
    )
    sort_order = [
        F.desc("metric_value"),
        *map(F.asc_nulls_last, ("player_id", "team_full_name_current", "player")),
    ]
    return top_n_per_group(
        metric_values.filter("metric_value IS NOT NULL"),
        ["game_season", "metric"],
        sort_order,
        n,
    ).select(
        "game_season",
        "metric",
        "place",
        "player_id",
        "player",
        "team_full_name_current",
        "metric_value",
    )


def compute_season_over_season_change(full_season_stats: DataFrame) -> DataFrame:
    """Return each qualified player's efficiency and `standing` with the previous season's values.

    `standing` is the fraction of the season's qualified players with lower efficiency, compared at
    eight decimal places. The input has one row per player and season.
    """
    qualified_stats = materialize(
        qualified(full_season_stats)
        .filter("per IS NOT NULL")
        .select("player_id", "game_season", "per", F.round("per", 8).alias("level"))
    )
    ranked = with_rank(qualified_stats, ["game_season"], "level", "place")
    season_counts = materialize_as_parquet(
        qualified_stats.groupBy("game_season").count(), "season-sizes"
    )
    percentile_ranks = join_groups(ranked, season_counts, ["game_season"]).selectExpr(
        "player_id", "game_season", "per", "(place - 1) / count AS standing"
    )
    previous_season_window = "PARTITION BY player_id ORDER BY bigint(game_season) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return percentile_ranks.selectExpr(
        "*",
        f"max(per) OVER ({previous_season_window}) AS previous_per",
        f"max(standing) OVER ({previous_season_window}) AS previous_standing",
    )

"""Player measures by season, by split and over a rolling window of games."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hooplake.functions.clock import parse_date_prefix
from hooplake.functions.keys import build_composite_key, display_name
from hooplake.functions.metrics import player_measures, true_shooting_pct
from hooplake.operators.ordering import with_row_number
from hooplake.plans.silver.versions import (
    get_current_lines_partitioned_by,
    get_versions_for_season,
)
from hooplake.schemas import SUMMED_STATS
from hooplake.workspace import materialize_as_parquet

PLAYER_SEASON_KEY = ("game_season", "team_full_name_current", "player_id", "player")

MEASURES = (
    "apg",
    "bpg",
    "mpg",
    "ppg",
    "rpg",
    "spg",
    "tpg",
    "pfpg",
    "fgmpg",
    "fgapg",
    "fg_pct",
    "fg3mpg",
    "fg3apg",
    "fg3_pct",
    "ftmpg",
    "ftapg",
    "ft_pct",
    "per",
    "ts",
    "ato",
    "efg",
)

PLAYER_COLUMNS = {
    "game_season": "int",
    "team_full_name_current": "string",
    "player_id": "string",
    "player": "string",
    "source_key": "string",
    "gp": "bigint",
    **dict.fromkeys(MEASURES, "double"),
}


def build_measure_columns(*names: str) -> list[Column]:
    """Build column expressions for the named measures, to select from the output of `stat_totals`."""
    formulas = player_measures()
    return [formulas[name].alias(name) for name in names]


def stat_totals(
    lines: DataFrame, group_columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum each stat per group, keeping its column name, and count stat lines with a `game_id` as `gp`."""
    totals = (F.expr(f"sum({stat}) AS {stat}") for stat in SUMMED_STATS)
    return lines.groupBy(*group_columns).agg(
        F.count("game_id").alias("gp"), *totals, *extra_aggs
    )


def with_player_name(lines: DataFrame) -> DataFrame:
    """Add the display name as the `player` column."""
    return lines.withColumn(
        "player", display_name("player_first_name", "player_last_name")
    )


def build_player_rows(totals: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Build player table rows from `stat_totals` grouped by `PLAYER_SEASON_KEY`."""
    key = build_composite_key("player_id", "game_season").alias("source_key")
    return totals.select(
        *PLAYER_SEASON_KEY, key, "gp", *build_measure_columns(*MEASURES), *extra_columns
    )


def player_season_stats(history: DataFrame) -> DataFrame:
    """Build the player table of rates, percentages and efficiency per season from the current stat lines.

    Rows are grouped by the current team and player name on each line, so a partially reloaded trade
    splits a player's season into two rows with the same `source_key`.
    """
    return build_player_rows(
        stat_totals(
            with_player_name(get_current_lines_partitioned_by(history, "player_id")),
            PLAYER_SEASON_KEY,
        )
    )


def compute_stats_for_season(history: DataFrame, season: int) -> DataFrame:
    """Compute one season of the player table without reading other seasons' stats."""
    return player_season_stats(get_versions_for_season(history, season)).filter(
        F.col("game_season") == season
    )


def filter_player_histories(history: DataFrame, condition: Column) -> DataFrame:
    """Return all versions for players with at least one version matching `condition`.

    Filtering the history directly would make superseded versions appear current. The semi join
    reduces the data before the shuffle without changing these players' results.
    """
    matching_ids = (
        with_player_name(history).filter(condition).select("player_id").distinct()
    )
    return history.join(
        materialize_as_parquet(matching_ids, "chosen-players"), "player_id", "left_semi"
    )


def compute_full_season_stats(history: DataFrame) -> DataFrame:
    """Compute the player measures with exactly one row per `player_id` and `game_season`."""
    group_columns = ["player_id", "game_season"]
    return stat_totals(
        get_current_lines_partitioned_by(history, "player_id"), group_columns
    ).select(*group_columns, "gp", *build_measure_columns(*MEASURES))


def compute_split_stats(history: DataFrame) -> DataFrame:
    """Compute player season stats split by the team actually played for and by regular season or postseason."""
    group_columns = ["player_id", "game_season", "team_id", "game_postseason"]
    return stat_totals(
        get_current_lines_partitioned_by(history, "player_id"), group_columns
    ).select(
        *group_columns,
        "gp",
        *build_measure_columns("mpg", "ppg", "per", "efg"),
        true_shooting_pct(standard=True).alias("ts_standard"),
    )


def compute_rolling_stats(history: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute scoring and efficiency at each dated game, over the player's last `window_size` games that season."""
    key_columns = ["player_id", "game_id", "game_season", "game_day"]
    dated_lines = (
        get_current_lines_partitioned_by(history, "player_id")
        .withColumn("game_day", parse_date_prefix("game_date"))
        .dropna(subset=key_columns)
    )

    def build_rolling_totals(season_window: WindowSpec) -> dict[str, Column]:
        rolling_window = season_window.rowsBetween(1 - window_size, 0)
        return {
            "gp": F.count("*").over(rolling_window),
            **{stat: F.sum(stat).over(rolling_window) for stat in SUMMED_STATS},
        }

    totals = with_row_number(
        dated_lines.selectExpr(*key_columns, *SUMMED_STATS),
        ["player_id", "game_season"],
        [F.asc("game_day"), F.asc("game_id")],
        "game_no",
        build_rolling_totals,
        reach=window_size - 1,
        sized_like=history,
    )
    return totals.select(
        *key_columns, "gp", *build_measure_columns("ppg", "per")
    ).withColumnsRenamed({"gp": "n_games", "ppg": "form_ppg", "per": "form_per"})

"""History table queries: current versions, validity intervals and change logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions.clock import LEAGUE_OFFICE_ZONE, utc_to_local
from hooplake.operators.joins import join_groups
from hooplake.operators.ordering import with_row_number
from hooplake.operators.ranking import first_per_key
from hooplake.operators.shape import union_batches
from hooplake.operators.skew import apply_colocated
from hooplake.schemas import SUMMED_STATS
from hooplake.sources.table import Partition
from hooplake.workspace import materialize_as_parquet

LINE_KEY = ("player_id", "game_id")
CORRECTABLE_COLUMNS = (*SUMMED_STATS, "game_home_team_score", "game_visitor_team_score")


def latest_first_order() -> list[Column]:
    """Return the sort order for version precedence: latest load, then smallest id."""
    return [F.desc("ingestion_date"), F.asc_nulls_last("id")]


def current_lines(history: DataFrame) -> DataFrame:
    """Return the current version of each stat line."""
    return first_per_key(history, LINE_KEY, latest_first_order())


def get_current_lines_partitioned_by(history: DataFrame, key: str) -> DataFrame:
    """Return `current_lines`, partitioned so that aggregating by `key` (player or game) avoids a second shuffle."""
    return apply_colocated(history, key, current_lines)


def get_versions_for_season(history: DataFrame, season: int) -> DataFrame:
    """Return the versions needed for a season's current lines. Callers must drop results for other seasons.

    A plain filter would treat a line as current even after a correction moved it to another season.
    To prevent this, other seasons' versions of the same games are included, without their stats.
    """
    in_season = F.col("game_season").eqNullSafe(season)
    season_versions = history.filter(F.col("game_season") == season)
    shared_games = (
        history.groupBy("game_id")
        .agg((F.bool_or(in_season) & ~F.bool_and(in_season)).alias("shared"))
        .filter("shared")
    )
    if shared_games.isEmpty():
        return season_versions
    other_versions = history.filter(~in_season).select(
        *LINE_KEY, "game_season", "ingestion_date", "id"
    )
    return union_batches(
        [
            season_versions,
            join_groups(
                other_versions,
                materialize_as_parquet(shared_games, "shared-games"),
                ["game_id"],
                "left_semi",
            ),
        ]
    )


def find_affected_seasons(
    history: DataFrame, is_new: Column
) -> tuple[set[Partition], set[Partition]]:
    """Return the seasons whose current lines new versions may change, and the seasons needed to recompute them.

    A correction can move a line to another season, so seasons that share a game depend on each other.
    """
    by_game = (
        history.groupBy("game_id", "game_season")
        .agg(F.bool_or(is_new).alias("is_new"))
        .groupBy("game_id")
    )
    seasons_per_game = by_game.agg(
        F.sort_array(F.collect_list(F.struct("game_season"))), F.bool_or("is_new")
    ).drop("game_id")
    # Safe to collect: one row per combination of seasons, which is roughly one per season.
    combinations = [
        (set(map(tuple, seasons)), has_new_versions)
        for seasons, has_new_versions in seasons_per_game.distinct().collect()
    ]
    affected = set().union(
        *(seasons for seasons, has_new_versions in combinations if has_new_versions)
    )
    return affected, set().union(
        *(seasons for seasons, _ in combinations if seasons & affected)
    )


def compute_validity_intervals(history: DataFrame) -> DataFrame:
    """Number each stat line's versions and compute their half-open validity intervals (SCD Type 2)."""
    numbered = with_row_number(
        history,
        LINE_KEY,
        [F.asc("ingestion_date"), F.desc_nulls_first("id")],
        "version_no",
        lambda window: {"valid_to": F.lead("ingestion_date").over(window)},
    )
    return numbered.selectExpr(
        *(name for name in history.columns if name != "ingestion_date"),
        "int(version_no) AS version_no",
        "ingestion_date AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def build_correction_log(history: DataFrame) -> DataFrame:
    """Return one row per stat or score that differs between consecutive versions of a stat id."""
    versions = history.filter("id IS NOT NULL").select(
        "id",
        "ingestion_date",
        F.struct(*CORRECTABLE_COLUMNS, "game_status").alias("newer"),
    )
    version_pairs = with_row_number(
        versions,
        ["id"],
        [F.asc("ingestion_date")],
        "version_no",
        lambda window: {"older": F.lag("newer").over(window)},
    )
    change_structs = ", ".join(
        f"struct('{name}' AS column_name, older.{name} AS old_value, newer.{name} AS new_value)"
        for name in CORRECTABLE_COLUMNS
    )
    return (
        version_pairs.filter("version_no > 1")
        .selectExpr(
            "id",
            "ingestion_date AS changed_at",
            f"inline(array({change_structs}))",
            "older.game_status <=> 'Final' AS after_final",
        )
        .filter("NOT old_value <=> new_value")
    )


def build_load_log(history: DataFrame, zone: str = LEAGUE_OFFICE_ZONE) -> DataFrame:
    """Return each load's local time and its counts of new and revised stat lines."""
    first_loads = (
        history.groupBy(*LINE_KEY, "ingestion_date")
        .count()
        .groupBy(*LINE_KEY)
        .agg(
            F.min("ingestion_date").alias("first_load"),
            F.min_by("count", "ingestion_date").alias("n_new"),
        )
    )
    new_line_counts = first_loads.groupBy(
        F.col("first_load").alias("ingestion_date")
    ).agg(F.sum("n_new").alias("n_new"))
    return (
        history.groupBy("ingestion_date")
        .agg(F.count("*").alias("n_rows"))
        .join(new_line_counts, "ingestion_date", "left")
        .fillna({"n_new": 0})
        .withColumn("local_time", utc_to_local("ingestion_date", zone))
        .selectExpr(
            "ingestion_date",
            "local_time",
            "n_rows",
            "n_new",
            "n_rows - n_new AS n_revised",
        )
    )

"""Change tracking for the below-median player list across loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hooplake.operators.ordering import group_median
from hooplake.plans.gold.players import (
    PLAYER_SEASON_KEY,
    build_measure_columns,
    with_player_name,
)
from hooplake.plans.reports.players import is_qualified
from hooplake.plans.silver.versions import compute_validity_intervals
from hooplake.schemas import SUMMED_STATS
from hooplake.workspace import materialize_as_parquet


def detect_below_median_changes(history: DataFrame) -> DataFrame:
    """Return a row each time a player 'entered' or 'left' a season's list, based on the data `as_of` each load.

    `median_only` is true if the load had no rows for that player, so only the median changed. The history
    is aggregated once rather than per load, and each season is evaluated only at the loads that change it.
    """
    efficiency_by_load = materialize_as_parquet(
        _compute_efficiency_by_load(history), "efficiency-by-load"
    )
    # Build a small table with one row per season and load that changes it, numbered by `step` within the season.
    step_number = F.row_number().over(
        Window.partitionBy("game_season").orderBy("as_of")
    )
    season_loads = materialize_as_parquet(
        efficiency_by_load.select("game_season", "as_of")
        .distinct()
        .withColumn("step", step_number),
        "steps",
    )
    next_as_of = F.lead("as_of").over(
        Window.partitionBy(*PLAYER_SEASON_KEY).orderBy("as_of")
    )
    intervals = (
        efficiency_by_load.withColumn("until", next_as_of)
        .filter("per IS NOT NULL")
        .withColumnRenamed("as_of", "since")
    )
    valid_at_load = intervals.join(season_loads, "game_season").filter(
        "as_of >= since AND (until IS NULL OR as_of < until)"
    )
    qualified_stats = materialize_as_parquet(
        valid_at_load.select("game_season", "step", "player_id", "per"), "judged"
    )

    load_keys = ["game_season", "step"]
    medians = materialize_as_parquet(
        season_loads.join(
            group_median(qualified_stats, "per", load_keys, "median_per"),
            load_keys,
            "left",
        ),
        "medians",
    )
    changes = (
        qualified_stats.join(medians, load_keys)
        .filter("per < median_per")
        .groupBy("game_season", "player_id")
        .agg(F.collect_set("step").alias("listed"))
        .selectExpr(
            "*",
            "explode(array_union(listed, transform(listed, step -> step + 1))) AS step",
        )
        .filter("array_contains(listed, step) != array_contains(listed, step - 1)")
        .join(medians, load_keys)
    )
    player_loads = history.selectExpr(
        "player_id", "ingestion_date AS as_of", "true AS loaded"
    ).distinct()
    return changes.join(player_loads, ["player_id", "as_of"], "left").selectExpr(
        "as_of",
        "game_season",
        "player_id",
        "IF(array_contains(listed, step), 'entered', 'left') AS change",
        "median_per",
        "loaded IS NULL AS median_only",
    )


def _compute_efficiency_by_load(history: DataFrame) -> DataFrame:
    """Compute `per` for each player table row after every load that changes it, or null if it does not qualify.

    Each version is added to the running totals when it becomes current and subtracted when it is
    superseded. Tracking non-null counts lets a total revert to null.
    """
    versions = with_player_name(history).select(
        *PLAYER_SEASON_KEY, "game_id", "id", "ingestion_date", *SUMMED_STATS
    )
    signed_versions = compute_validity_intervals(versions).selectExpr(
        "*", "stack(2, valid_from, 1L, valid_to, -1L) AS (as_of, sign)"
    )
    delta_exprs = {"gp": "nvl2(game_id, sign, 0)"}
    for stat in SUMMED_STATS:
        delta_exprs |= {
            f"sum_{stat}": f"sign * {stat}",
            f"n_{stat}": f"nvl2({stat}, sign, 0)",
        }
    cumulative_window = f"PARTITION BY {', '.join(PLAYER_SEASON_KEY)} ORDER BY as_of"
    return (
        signed_versions.dropna(subset=["as_of", "game_season"])
        .groupBy(*PLAYER_SEASON_KEY, "as_of")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in delta_exprs.items()))
        .selectExpr(
            *PLAYER_SEASON_KEY,
            "as_of",
            *(
                f"sum({name}) OVER ({cumulative_window}) AS {name}"
                for name in delta_exprs
            ),
        )
        .selectExpr(
            "*",
            *(f"IF(n_{stat} > 0, sum_{stat}, NULL) AS {stat}" for stat in SUMMED_STATS),
        )
        .select(*PLAYER_SEASON_KEY, "as_of", "gp", *build_measure_columns("mpg", "per"))
        .select(
            *PLAYER_SEASON_KEY,
            "as_of",
            F.when(is_qualified(), F.col("per")).alias("per"),
        )
    )

"""Detect likely data entry errors in stat lines that pass validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.operators.joins import join_groups
from hooplake.plans.audits.lines import passes_validation
from hooplake.plans.models.players import GAME_MINUTES
from hooplake.plans.silver.versions import get_current_lines_partitioned_by
from hooplake.workspace import materialize

MONITORED_STATS = (
    "pts",
    "fga",
    "fg3a",
    "fta",
    "oreb",
    "dreb",
    "ast",
    "stl",
    "blk",
    "turnover",
    "pf",
)


def detect_anomalous_lines(
    history: DataFrame,
    threshold: float = 4.5,
    max_learned_rate: float = 3,
    max_learned_deviance: float = 25,
) -> DataFrame:
    """Return current lines with a stat at least `threshold` standard deviations from the player's baseline.

    The baseline is the player's leave-one-out rate per minute, smoothed with a prior of one game at
    the league rate so it is also defined for new players. `score` is the signed square root of the
    Poisson deviance between line and baseline, scaled by the stat's league-wide dispersion. Each
    flagged line is returned once, with its most anomalous `stat`. Lines with null minutes are compared
    against a full game and flagged only for high values.

    Lines are scored on their raw values, but their contribution to the model is clipped so that one
    extreme outlier cannot mask others. A line contributes at most `max_learned_rate` events per minute
    to the baseline and at most `max_learned_deviance` to the dispersion. Pass infinity to disable a cap.
    """
    line_columns = ["player_id", "game_id", "id", "game_season", "min"]
    valid_lines = get_current_lines_partitioned_by(history, "player_id").filter(
        passes_validation()
    )
    # Minutes are truncated to integers, so actual playing time is half a minute higher on average.
    lines = materialize(
        valid_lines.selectExpr(
            *line_columns,
            "min + 0.5D AS minutes",
            f"array({', '.join(MONITORED_STATS)}) AS counts",
        )
    )
    baselines = materialize(
        _unpivot_stats(lines, max_learned_rate)
        .groupBy("player_id", "position")
        .agg(
            F.sum("taught_events").alias("events"),
            F.sum("taught_minutes").alias("minutes"),
        )
    )
    league_rate_sql = _build_stat_lookup_sql(
        baselines, "(sum(events) + 1) / (sum(minutes) + 1)"
    )
    # Collect each player's baselines into an array so the join shuffles each line once, not once per stat.
    player_baselines = baselines.groupBy("player_id").agg(
        F.expr("sort_array(collect_list(struct(position, events, minutes))) AS norm")
    )

    scored = (
        _unpivot_stats(
            join_groups(lines, player_baselines, ["player_id"]), max_learned_rate
        )
        .selectExpr(
            *line_columns,
            "position",
            "value",
            f"coalesce(minutes, {GAME_MINUTES}) AS exposure",
            f"norm[position].events - taught_events + {GAME_MINUTES} * {league_rate_sql} AS norm_events",
            f"norm[position].minutes - taught_minutes + {GAME_MINUTES} AS norm_minutes",
        )
        .selectExpr(
            "*",
            "norm_events / norm_minutes * exposure AS expected",
            "(value + norm_events) / (exposure + norm_minutes) AS pooled",
            """2 * (IF(value = 0, 0, value * ln(value / exposure / pooled))
                    + norm_events * ln(norm_events / norm_minutes / pooled)) AS deviance""",
        )
    )
    observed = scored.filter("min > 0 AND value IS NOT NULL")
    dispersion_sql = _build_stat_lookup_sql(
        observed, f"greatest(1, avg(least(deviance, double('{max_learned_deviance}'))))"
    )
    return (
        scored.filter(
            f"deviance >= {dispersion_sql} * {threshold**2}D AND (min IS NOT NULL OR value > expected)"
        )
        .groupBy(*line_columns)
        .agg(
            F.expr(
                f"max(struct(sqrt(deviance / {dispersion_sql}) AS size, position, value, expected)) AS worst"
            )
        )
        .select(
            *line_columns,
            F.get(F.lit(list(MONITORED_STATS)), "worst.position").alias("stat"),
            "worst.value",
            "worst.expected",
            F.expr("signum(worst.value - worst.expected) * worst.size AS score"),
        )
    )


def _unpivot_stats(lines: DataFrame, max_rate: float) -> DataFrame:
    """Unpivot to one row per line and `position` in `MONITORED_STATS`, with its clipped baseline contribution."""
    return lines.selectExpr("*", "posexplode(counts) AS (position, value)").selectExpr(
        "*",
        f"nvl2(value + minutes, least(value, double('{max_rate}') * minutes), 0) AS taught_events",
        "nvl2(value + minutes, minutes, 0) AS taught_minutes",
    )


def _build_stat_lookup_sql(df: DataFrame, agg_sql: str) -> str:
    """Evaluate `agg_sql` per monitored stat and return SQL that looks up the result by `position`."""
    lookup = dict(df.groupBy("position").agg(F.expr(agg_sql)).collect())
    return f"array({', '.join(f'{lookup.get(position, 1)}D' for position in range(len(MONITORED_STATS)))})[position]"

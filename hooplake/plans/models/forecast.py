"""Forecast next-season player efficiency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.metrics import efficiency_rating, ratio
from hooplake.operators.stats import fit_least_squares
from hooplake.plans.gold.players import build_measure_columns, stat_totals
from hooplake.plans.reports.players import in_season, is_qualified
from hooplake.plans.silver.versions import get_current_lines_partitioned_by
from hooplake.schemas import SUMMED_STATS
from hooplake.workspace import materialize

# Exponential decay factor applied to a season's weight for each elapsed year.
YEARLY_DECAY = 0.7
# Strength of the prior on each player's baseline, in minutes of league-average play.
PRIOR_MINUTES = 100
# With about this many training examples, the penalty shrinks the correction by half.
CORRECTION_RIDGE_PENALTY = 300


def forecast_efficiency(history: DataFrame, season: int) -> DataFrame:
    """Compute `predicted_per` in `season` for players who qualified in the previous season.

    The baseline is the player's efficiency to date, weighted by minutes and recency and shrunk towards
    the league average. A regression on earlier season pairs predicts the residual from the player's
    role and baseline. Data from `season` is used only for `actual_per`, to evaluate the forecast.
    """
    features = materialize(
        _build_forecast_features(history).filter(
            is_qualified() & F.col("per").isNotNull()
        )
    )
    past_seasons = features.filter(F.col("game_season") < season)
    league_avg = past_seasons.agg(
        F.coalesce(ratio("sum(output)", "sum(minutes)"), F.avg("per"), F.lit(0.0))
    ).first()[0]
    past_seasons = past_seasons.withColumn(
        "baseline",
        (F.col("output") + PRIOR_MINUTES * league_avg)
        / (F.col("minutes") + PRIOR_MINUTES),
    )

    train_df = past_seasons.filter(F.col("game_season") < season - 1).withColumn(
        "miss", F.expr("next_per - baseline")
    )
    residual_model = fit_least_squares(
        train_df, "miss", ["baseline", "mpg", "shot_rate"], CORRECTION_RIDGE_PENALTY
    )
    return past_seasons.filter(in_season(season - 1)).select(
        "player_id",
        F.col("per").alias("last_per"),
        F.col("next_per").alias("actual_per"),
        (F.col("baseline") + residual_model.prediction()).alias("predicted_per"),
    )


def _build_forecast_features(history: DataFrame) -> DataFrame:
    """Build player-season measures, time-decayed running totals of `output` and `minutes`, and `next_per`."""
    # Lines without minutes add output but no playing time, so exclude them from the baseline.
    lines = get_current_lines_partitioned_by(history, "player_id").withColumn(
        "timed", F.expr("min > 0")
    )
    subtotals = stat_totals(
        lines.filter("game_season IS NOT NULL"), ["player_id", "game_season", "timed"]
    ).withColumn("timed_per", F.when(F.col("timed"), efficiency_rating()))
    totals = subtotals.groupBy("player_id", "game_season").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in ("gp", *SUMMED_STATS)),
        F.expr("zeroifnull(sum(timed_per * min)) AS output"),
        F.expr("zeroifnull(sum(min) FILTER (WHERE timed_per IS NOT NULL)) AS minutes"),
    )
    player_seasons = totals.select(
        "player_id",
        "game_season",
        "gp",
        "output",
        "minutes",
        *build_measure_columns("mpg", "per"),
        ratio("fga", "min").alias("shot_rate"),
    )

    # After aggregation, each player's window partition has only one row per season.
    career_window = "OVER (PARTITION BY player_id ORDER BY game_season)"

    def decayed_sum_sql(name: str) -> str:
        weight_sql = f"pow({YEARLY_DECAY}, bigint(game_season) - past.game_season)"
        return f"aggregate(so_far, 0D, (total, past) -> total + past.{name} * {weight_sql}) AS {name}"

    return (
        player_seasons.withColumn("judged_per", F.when(is_qualified(), F.col("per")))
        .selectExpr(
            "*",
            f"collect_list(struct(game_season, output, minutes)) {career_window} AS so_far",
            f"IF(lead(game_season) {career_window} - 1 = game_season, lead(judged_per) {career_window}, NULL) AS next_per",
        )
        .selectExpr(
            "player_id",
            "game_season",
            "gp",
            "mpg",
            "per",
            "shot_rate",
            "next_per",
            decayed_sum_sql("output"),
            decayed_sum_sql("minutes"),
        )
    )

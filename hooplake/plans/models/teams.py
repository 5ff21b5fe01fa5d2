"""Team and game models: ratings, entity resolution and win probability."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hooplake.operators.components import connected_components
from hooplake.operators.joins import join_groups
from hooplake.operators.solver import solve_ridge
from hooplake.plans.gold.games import decided_sides, join_sides_with_totals
from hooplake.workspace import IterationState, materialize, materialize_as_parquet

TEAM_SEASON_KEY = ("game_season", "team_id")

ELO_INITIAL_RATING = 1500
ELO_K_FACTOR = 20
ELO_SCALE = 400

# Win model features as SQL expressions over one team's game totals, used as home-minus-visitor differentials.
WIN_FACTORS = {
    "reb": "reb",
    "ast": "ast",
    "turnover": "turnover",
    "shooting": "try_divide(100D * fgm, fga)",
}


def compute_strength_ratings(
    history: DataFrame, shrinkage: float = 5, tolerance: float = 0.005
) -> DataFrame:
    """Rate each team by its scoring margins, adjusted for its opponents' ratings.

    The ratings satisfy, to within `tolerance` points for every team,
    rating = sum(margin + opponent's rating) / (games + shrinkage).
    """
    matchups = materialize_as_parquet(
        decided_sides(history)
        .groupBy(*TEAM_SEASON_KEY, "opponent_id")
        .agg(F.count("*").alias("games"), F.sum("margin").alias("margin")),
        "meetings",
    )
    equations = matchups.groupBy(*TEAM_SEASON_KEY).agg(
        F.sum("games").alias("diagonal"), F.sum("margin").alias("rhs")
    )

    def sum_rating_differences(ratings: DataFrame) -> DataFrame:
        """Sum each team's rating minus its opponent's over all of its games."""
        contributions_sql = "stack(2, team_id, games * value, opponent_id, -games * value) AS (team_id, share)"
        contributions = matchups.join(ratings, list(TEAM_SEASON_KEY)).selectExpr(
            "game_season", contributions_sql
        )
        return contributions.groupBy(*TEAM_SEASON_KEY).agg(
            F.sum("share").alias("product")
        )

    solution = solve_ridge(
        equations,
        *TEAM_SEASON_KEY,
        sum_rating_differences,
        shrinkage,
        lambda state: state.worst_error <= tolerance,
    )
    return solution.selectExpr(
        *TEAM_SEASON_KEY,
        "diagonal AS games",
        "rhs / diagonal AS mean_margin",
        "solution AS rating",
    )


def compute_elo_ratings(
    history: DataFrame, tolerance: float = 1e-9, max_iterations: int = 400
) -> DataFrame:
    """Compute the final and peak Elo rating per team and season, with one update per game day.

    Processing days sequentially would take one Spark job per day. Instead, each iteration recomputes
    all days at once using opponent ratings from the previous iteration. Iteration n is exact for the
    first n days and the error on later days decays faster than geometrically, so a season converges
    to within `tolerance` points in about ten iterations.
    """
    team_day_key = [*TEAM_SEASON_KEY, "game_day"]
    matchups = materialize_as_parquet(
        decided_sides(history)
        .filter("game_day IS NOT NULL")
        .groupBy(*team_day_key, "opponent_id")
        .agg(F.count("*").alias("games"), F.expr("count_if(margin > 0) AS wins")),
        "meetings",
    )
    state = IterationState(history.sparkSession, "elo")
    rated_matchups = matchups.selectExpr("*", "0D AS own", "0D AS opponent")
    for _ in range(max_iterations):
        daily_ratings = state.advance(_refine_daily_ratings(rated_matchups))
        if daily_ratings.filter(F.col("revision") > tolerance).isEmpty():
            break
        team_ratings = daily_ratings.selectExpr(*team_day_key, "before AS own")
        opponent_ratings = daily_ratings.selectExpr(
            "game_season", "team_id AS opponent_id", "game_day", "before AS opponent"
        )
        rated_matchups = matchups.join(team_ratings, team_day_key).join(
            opponent_ratings, ["game_season", "opponent_id", "game_day"]
        )
    else:
        raise RuntimeError(f"the ratings did not settle within {max_iterations} passes")

    return daily_ratings.groupBy(*TEAM_SEASON_KEY).agg(
        F.sum("games").alias("games"),
        F.expr(f"{ELO_INITIAL_RATING} + max_by(after, game_day) AS rating"),
        F.expr(f"{ELO_INITIAL_RATING} + greatest(max(after), 0) AS peak_rating"),
    )


def _refine_daily_ratings(rated_matchups: DataFrame) -> DataFrame:
    """Refine the estimated ratings `before` and `after` each game day, as offsets from the initial rating.

    Each daily update is linearized around the current estimate of the team's own rating. A season then
    follows the linear recurrence after = decay * before + offset, which is solved with two cumulative sums.
    """
    daily_updates = (
        rated_matchups.withColumn(
            "expected", F.expr(f"1 / (1 + pow(10, (opponent - own) / {ELO_SCALE}))")
        )
        .groupBy(*TEAM_SEASON_KEY, "game_day")
        .agg(
            F.sum("games").alias("games"),
            F.max("own").alias("assumed"),
            F.expr(
                f"{ELO_K_FACTOR} * sum(wins - games * expected) / sum(games) AS move"
            ),
            F.expr(
                "sum(games * expected * (1 - expected)) / sum(games) AS uncertainty"
            ),
        )
        .withColumn(
            "slope", F.col("uncertainty") * (ELO_K_FACTOR * math.log(10) / ELO_SCALE)
        )
    )
    # After aggregation, each window partition has one row per day, regardless of the number of games.
    season_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy("game_day")
    return (
        daily_updates.withColumn(
            "retained", F.exp(F.expr("sum(log1p(-slope))").over(season_window))
        )
        .withColumn(
            "after",
            F.col("retained")
            * F.expr("sum((move + slope * assumed) / retained)").over(season_window),
        )
        .withColumn("before", F.lag("after", default=0.0).over(season_window))
        .selectExpr(
            *TEAM_SEASON_KEY,
            "game_day",
            "games",
            "before",
            "after",
            "abs(before - assumed) AS revision",
        )
    )


def resolve_team_identities(history: DataFrame) -> DataFrame:
    """Group (team id, name) pairs into connected components linked by a shared id or name."""
    pairs = materialize(history.select("team_id", "team_full_name").dropna().distinct())
    # Link each id to the minimum id with the same name to avoid generating all pairwise edges.
    min_id_by_name = pairs.groupBy("team_full_name").agg(
        F.min("team_id").alias("first_bearer")
    )
    components = connected_components(
        join_groups(pairs, min_id_by_name, ["team_full_name"]),
        "team_id",
        "first_bearer",
    )
    grouped = pairs.join(
        components.withColumnRenamed("node", "team_id"), "team_id", "left"
    ).select(
        "team_id", "team_full_name", F.coalesce("root", "team_id").alias("group_id")
    )
    group_sizes = grouped.groupBy("group_id").agg(
        F.count_distinct("team_id").alias("n_ids"),
        F.count_distinct("team_full_name").alias("n_names"),
    )
    return join_groups(grouped, group_sizes, ["group_id"])


def compute_game_differentials(history: DataFrame) -> DataFrame:
    """Compute `home_won` and home-minus-visitor win factors for each decided game with both box scores."""

    def differential_sql(factor: str) -> str:
        return f"double(max({factor}) FILTER (WHERE side = 'home') - max({factor}) FILTER (WHERE side = 'visitor'))"

    return (
        join_sides_with_totals(history, ["reb", "ast", "turnover", "fgm", "fga"])
        .groupBy("game_season", "game_id")
        .agg(
            F.expr("bool_or(side = 'home' AND margin > 0) AS home_won"),
            *(
                F.expr(f"{differential_sql(factor)} AS {name}")
                for name, factor in WIN_FACTORS.items()
            ),
        )
        .dropna()
    )


def predict_home_win_probability(history: DataFrame, season: int) -> DataFrame:
    """Predict `p_home` for each game in `season` with an L2-regularized logistic regression on earlier seasons.

    `p_home` is null unless the training data contains both home wins and home losses.
    """
    differentials = materialize(
        compute_game_differentials(history).filter(F.col("game_season") <= season)
    )
    games = VectorAssembler(
        inputCols=list(WIN_FACTORS), outputCol="features"
    ).transform(differentials)
    train_df = games.filter(F.col("game_season") < season).withColumn(
        "label", F.col("home_won").cast("double")
    )
    test_df = games.filter(F.col("game_season") == season)
    n_games, home_wins = train_df.agg(F.count("*"), F.count_if("home_won")).first()
    if home_wins in (0, n_games):
        return test_df.select(
            "game_id", "home_won", F.lit(None).cast("double").alias("p_home")
        )
    # MLlib averages the loss, so regParam = 1/n is equivalent to adding 0.5 * ||w||^2 to the summed loss.
    model = LogisticRegression(
        regParam=1 / n_games, standardization=False, tol=1e-9, maxIter=200
    ).fit(train_df)
    return model.transform(test_df).select(
        "game_id", "home_won", vector_to_array("probability")[1].alias("p_home")
    )

"""Player models: similarity search, archetype clustering and scoring margin impact."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.operators.neighbours import nearest_neighbours
from hooplake.operators.ordering import with_group_median
from hooplake.operators.ranking import preview
from hooplake.operators.skew import BucketedTable
from hooplake.operators.solver import ConvergenceState, solve_ridge
from hooplake.operators.stats import compute_moments
from hooplake.plans.gold.games import decided_sides
from hooplake.plans.gold.players import PLAYER_SEASON_KEY
from hooplake.plans.reports.players import in_season, is_qualified
from hooplake.plans.silver.versions import current_lines
from hooplake.workspace import run_concurrently, materialize, materialize_as_parquet

GAME_MINUTES = 48

ROLE_METRICS = ("apg", "bpg", "rpg", "spg", "fg3apg")
STYLE_METRICS = ("apg", "bpg", "ppg", "rpg", "spg", "tpg", "fg3apg")


def with_standardized_profile(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add a `profile` array of the metrics' z-scores, using 0 for constant metrics."""
    moments = compute_moments(df, metrics)
    scaling_params = zip(
        metrics, moments.mean.tolist(), moments.unit_scale.tolist(), strict=True
    )
    return df.withColumn(
        "profile",
        F.array(
            *((F.col(name) - mean) * scale for name, mean, scale in scaling_params)
        ),
    )


def find_replacement_players(
    full_season_stats: DataFrame, season: int, k: int = 3
) -> DataFrame:
    """Find the `k` nearest neighbours by per-game role for each qualified player below median efficiency.

    Candidates are the qualified players at or above the median.
    """
    qualified = full_season_stats.filter(in_season(season) & is_qualified()).select(
        "game_season", "player_id", "per", *ROLE_METRICS
    )
    profiles = with_standardized_profile(materialize(qualified.dropna()), ROLE_METRICS)
    profiles_with_median = with_group_median(
        profiles, "per", ["game_season"], few_groups=True
    )
    players = materialize(
        profiles_with_median.selectExpr(
            "player_id AS id", "profile", "per < median AS seeks"
        )
    )
    neighbours = nearest_neighbours(
        players.filter("seeks").drop("seeks"),
        players.filter("NOT seeks").drop("seeks"),
        k,
    )
    return neighbours.withColumnRenamed("id", "player_id")


def cluster_archetypes(stats: DataFrame, k: int = 5, n_init: int = 4) -> DataFrame:
    """Cluster qualified player-seasons into `k` archetypes by their per-minute rates.

    Keeps the lowest-cost model of `n_init` k-means runs. Profiles are deduplicated and weighted by count.
    """
    per_minute = stats.filter(is_qualified()).selectExpr(
        *PLAYER_SEASON_KEY, *(f"{m} / mpg AS {m}" for m in STYLE_METRICS)
    )
    standardized = with_standardized_profile(
        materialize(per_minute.dropna(subset=STYLE_METRICS)), STYLE_METRICS
    )
    profiles = materialize(
        standardized.groupBy("profile").agg(F.count("*").alias("weight"))
    )
    if profiles.count() <= k:
        singleton_clusters = preview(profiles, k, [F.asc("profile")])
        return standardized.join(singleton_clusters, "profile").selectExpr(
            *PLAYER_SEASON_KEY, "place - 1 AS archetype"
        )

    train_df = profiles.withColumn("features", array_to_vector("profile"))
    # With very few profiles, initialization can pick fewer than k centroids, so retry with more steps.
    for init_steps in (2, 8, 32):
        k_means = partial(
            KMeans, k=k, weightCol="weight", initSteps=init_steps, maxIter=100, tol=0.02
        )
        models = run_concurrently(
            stats.sparkSession,
            *(partial(k_means(seed=seed).fit, train_df) for seed in range(n_init)),
        )
        if valid_models := [
            model for model in models if min(model.summary.clusterSizes) > 0
        ]:
            best_model = min(valid_models, key=lambda model: model.summary.trainingCost)
            clustered = best_model.transform(
                standardized.withColumn("features", array_to_vector("profile"))
            )
            return clustered.selectExpr(*PLAYER_SEASON_KEY, "prediction AS archetype")
    raise RuntimeError(f"the profiles are too much alike to give {k} clusters")


def estimate_margin_impact(
    history: DataFrame, penalty: float = 10, tolerance: float = 0.005
) -> DataFrame:
    """Estimate each player's full-game effect on the scoring margin, controlling for teammates and opponents.

    Fits a per-season ridge regression of game margin on each player's share of the game's minutes.
    Iteration stops once the loss is guaranteed to be within a relative `tolerance` of the minimum.
    """
    game_key = ["game_season", "game_id"]
    player_key = ["game_season", "player_id"]
    appearances = (
        current_lines(history)
        .filter("min > 0")
        .select("game_id", "team_id", "player_id", "min")
    )
    lines = materialize_as_parquet(
        appearances.join(decided_sides(history), ["game_id", "team_id"]).selectExpr(
            *game_key,
            "player_id",
            "min",
            f"IF(side = 'home', min, -min) / {GAME_MINUTES} AS weight",
            "IF(side = 'home', 1D, -1D) * margin AS home_margin",
        ),
        "weighted-lines",
    )
    equations = lines.groupBy(*player_key).agg(
        F.count("*").alias("games"),
        F.sum("min").alias("minutes"),
        F.expr("sum(weight * weight) AS diagonal"),
        F.expr("sum(weight * home_margin) AS rhs"),
    )
    margins = lines.select(*game_key, "home_margin").distinct()
    loss_at_zero = dict(
        margins.groupBy("game_season")
        .agg(F.expr("sum(home_margin * home_margin)"))
        .collect()
    )

    weights = lines.select(*game_key, "player_id", "weight")
    by_player, by_game = run_concurrently(
        lines.sparkSession,
        *(partial(BucketedTable, weights, key) for key in (player_key, game_key)),
    )

    def apply_gram_matrix(impacts: DataFrame) -> DataFrame:
        predicted = (
            by_player.join(impacts)
            .groupBy(*game_key)
            .agg(F.expr("sum(weight * value) AS predicted"))
        )
        return (
            by_game.join(predicted)
            .groupBy(*player_key)
            .agg(F.expr("sum(weight * predicted) AS product"))
        )

    def has_converged(state: ConvergenceState) -> bool:
        max_optimality_gap = state.squared_residual / penalty
        return max_optimality_gap <= tolerance * (
            loss_at_zero[state.block] - state.gain - max_optimality_gap
        )

    solution = solve_ridge(
        equations, *player_key, apply_gram_matrix, penalty, has_converged
    )
    return solution.selectExpr(*player_key, "games", "minutes", "solution AS impact")

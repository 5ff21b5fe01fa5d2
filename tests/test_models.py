"""Validate the models against dense, brute-force reference implementations and held-out data."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hooplake.plans.audits.lines import passes_validation
from hooplake.plans.models import queries
from hooplake.plans.models.anomalies import MONITORED_STATS, detect_anomalous_lines
from hooplake.plans.models.forecast import forecast_efficiency
from hooplake.plans.models.metrics import compute_principal_components
from hooplake.plans.models.players import (
    ROLE_METRICS,
    STYLE_METRICS,
    cluster_archetypes,
)
from hooplake.plans.models.teams import (
    compute_elo_ratings,
    predict_home_win_probability,
)
from hooplake.plans.reports.players import CORE_METRICS
from hooplake.plans.silver.versions import current_lines
from hooplake.schemas import COUNTING_STATS
from hooplake.sources.inputs import read_history
from tests.compare import assert_same_rows, rows, run_statement_to_pandas
from tests.samples import day, history, line, make_scoreline, write_inputs


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def rms(errors):
    return np.sqrt(np.mean(np.square(errors)))


def standardise(values):
    stddev = values.std(axis=0, ddof=1)
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, stddev, np.inf
    )


def test_strength_ratings_satisfy_rating_equations(spark, data_dir):
    result = {
        (row.game_season, row.team_id): row
        for row in queries.team_strength_ratings(spark, data_dir).collect()
    }
    teams = run_statement_to_pandas(data_dir, "decided_sides").groupby(
        ["game_season", "team_id"]
    )
    assert set(result) == set(teams.groups)
    for (season, team), games in teams:
        opp_rating_sum = sum(
            result[season, opponent].rating for opponent in games["opponent_id"]
        )
        row = result[season, team]
        assert (row.games, row.mean_margin) == (
            len(games),
            pytest.approx(games["margin"].mean()),
        )
        assert row.rating == pytest.approx(
            (games["margin"].sum() + opp_rating_sum) / (len(games) + 5), abs=0.01
        )


def compute_reference_elo(data_dir):
    rating = defaultdict(lambda: 1500.0)
    peak = defaultdict(lambda: 1500.0)
    games = defaultdict(int)
    for (season, _), sides in run_statement_to_pandas(
        data_dir, "decided_sides"
    ).groupby(["game_season", "game_day"]):
        residuals_by_team = defaultdict(list)
        for side in sides.itertuples():
            elo_diff = rating[season, side.team_id] - rating[season, side.opponent_id]
            residuals_by_team[int(season), side.team_id].append(
                (side.margin > 0) - 1 / (1 + 10 ** (-elo_diff / 400))
            )
        for team, residuals in residuals_by_team.items():
            rating[team] += 20 * sum(residuals) / len(residuals)
            peak[team] = max(peak[team], rating[team])
            games[team] += len(residuals)
    return [(*team, games[team], rating[team], peak[team]) for team in games]


def test_elo_matches_sequential_reference(spark, data_dir):
    assert_same_rows(
        rows(queries.team_elo_ratings(spark, data_dir)), compute_reference_elo(data_dir)
    )


def test_elo_matches_reference_when_three_teams_play_daily_for_months(spark, tmp_path):
    rng, lines = random.Random(2), []
    for game in range(200):
        home, visitor = rng.sample("123", 2)
        scoreline = make_scoreline(
            home, int(home) + rng.choice([-4, 4]), visitor, 2 * int(visitor)
        )
        lines.append(line(1, game, game_date=str(day(game // 2)), **scoreline))
    data_dir = write_inputs(tmp_path, stat_history=lines)
    assert_same_rows(
        rows(compute_elo_ratings(read_history(spark, data_dir))),
        compute_reference_elo(data_dir),
    )


def test_player_impact_loss_is_within_one_percent_of_ridge_optimum(spark, data_dir):
    impacts = (
        queries.adjusted_player_impact(spark, data_dir)
        .toPandas()
        .set_index(["game_season", "player_id"])
    )
    minutes = run_statement_to_pandas(data_dir, "latest_stat_lines")[
        ["game_id", "team_id", "player_id", "min"]
    ].dropna()
    lines = minutes.query("min > 0").merge(
        run_statement_to_pandas(data_dir, "decided_sides")
    )
    home_sign = np.where(lines["side"] == "home", 1.0, -1.0)
    lines = lines.assign(
        weight=home_sign * lines["min"] / 48, margin=home_sign * lines["margin"]
    )
    totals = lines.groupby(["game_season", "player_id"])["min"].agg(["count", "sum"])
    assert (
        impacts.sort_index()[["games", "minutes"]].values.tolist()
        == totals.values.tolist()
    )
    for season, season_lines in lines.groupby("game_season"):
        design = season_lines.pivot(
            index="game_id", columns="player_id", values="weight"
        ).fillna(0)
        x, y = (
            design.to_numpy(float),
            season_lines.groupby("game_id")["margin"].first().to_numpy(),
        )
        optimal_beta = np.linalg.solve(x.T @ x + 10 * np.eye(x.shape[1]), x.T @ y)
        fitted_beta = impacts.loc[season].loc[design.columns, "impact"].to_numpy()
        min_loss, loss = (
            np.sum((y - x @ beta) ** 2) + 10 * beta @ beta
            for beta in (optimal_beta, fitted_beta)
        )
        assert loss <= 1.01 * min_loss


def test_home_win_probabilities_match_newtons_method(spark, data_dir):
    stats = ["reb", "ast", "turnover", "fgm", "fga"]
    lines = run_statement_to_pandas(data_dir, "latest_stat_lines")
    totals = lines.groupby(["game_id", "team_id"])[stats].sum(min_count=1).astype(float)
    totals["shooting"] = 100 * totals.pop("fgm") / totals.pop("fga").replace(0, np.nan)
    sides = (
        run_statement_to_pandas(data_dir, "decided_sides")
        .join(totals, on=["game_id", "team_id"])
        .set_index(["side", "game_id"])
    )
    diffs = (
        sides.loc["home"][totals.columns] - sides.loc["visitor"][totals.columns]
    ).dropna()
    games = sides.loc["home"].loc[diffs.index]
    x = np.c_[np.ones(len(diffs)), diffs]
    won = (games["margin"] > 0).to_numpy()
    is_train = games["game_season"] < 2023
    beta = np.zeros(5)
    penalty = np.diag([0.0, 1, 1, 1, 1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x[is_train] @ beta))
        hessian = x[is_train].T * (p * (1 - p)) @ x[is_train] + penalty
        beta += np.linalg.solve(
            hessian, x[is_train].T @ (won[is_train] - p) - penalty @ beta
        )
    games = games.assign(won=won, p=1 / (1 + np.exp(-x @ beta))).query(
        "game_season == 2023"
    )
    expected = {
        game.Index: (game.won, pytest.approx(game.p, abs=1e-3))
        for game in games.itertuples()
    }
    assert {
        game: (home_won, p)
        for game, home_won, p in rows(queries.win_factor_model(spark, data_dir))
    } == expected


def test_win_probability_is_null_when_home_team_always_won(spark):
    lines = [
        line(team, game, team_id=str(team), game_season=2021 + game)
        for team in (1, 2)
        for game in (1, 2)
    ]
    assert rows(predict_home_win_probability(history(spark, *lines), 2023)) == [
        ("2", True, None)
    ]


def test_replacements_are_the_nearest_efficient_players(spark, data_dir):
    seasons = run_statement_to_pandas(data_dir, "player_measures").dropna(
        subset=["game_season", "per", *ROLE_METRICS]
    )
    qualified = seasons.query(
        "grain == 'season' and game_season == 2023 and gp >= 5 and mpg >= 8.5"
    )
    vectors = standardise(qualified[list(ROLE_METRICS)].to_numpy())
    ids = qualified["player_id"].to_numpy()
    is_low_per = (qualified["per"] < qualified["per"].median()).to_numpy()
    expected = [
        (player_id, rank, distance)
        for player_id, vector in zip(ids[is_low_per], vectors[is_low_per])
        for rank, distance in enumerate(
            sorted(np.linalg.norm(vectors[~is_low_per] - vector, axis=1).tolist())[:3],
            1,
        )
    ]
    actual = queries.approx_replacement_players(spark, data_dir).collect()
    assert_same_rows(
        [(row.player_id, row.place, row.distance) for row in actual], expected
    )
    assert {row.candidate_id for row in actual} <= set(ids[~is_low_per])


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def k_means_cost(points, rng):
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < 5:
        sq_dists = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, points[rng.choice(len(points), p=sq_dists / sq_dists.sum())]]
        )
    for _ in range(100):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_archetype_clustering_cost_is_close_to_best_of_ten_k_means_runs(
    spark, data_dir
):
    archetypes = queries.player_archetypes(spark, data_dir).toPandas()
    qualified = (
        run_statement_to_pandas(data_dir, "gold_player_stats")
        .query("gp >= 5 and mpg >= 8.5")
        .dropna(subset=list(STYLE_METRICS))
    )
    assert (
        len(archetypes)
        == len(qualified)
        == len(qualified := qualified.merge(archetypes))
    )
    points = standardise(
        qualified[list(STYLE_METRICS)].to_numpy() / qualified[["mpg"]].to_numpy()
    )
    labels = qualified["archetype"].to_numpy()
    assert set(labels) == set(range(5))
    sq_dists = squared_distances(
        points,
        np.array([points[labels == cluster].mean(axis=0) for cluster in range(5)]),
    )
    assert np.mean(sq_dists.argmin(axis=1) == labels) >= 0.95
    best_cost = min(
        k_means_cost(points, np.random.default_rng(seed)) for seed in range(10)
    )
    assert sq_dists[np.arange(len(labels)), labels].sum() <= 1.1 * best_cost


def make_player_seasons(spark, num_players, num_profiles):
    base_exprs = [
        "2023 AS game_season",
        "'' AS team_full_name_current",
        "'' AS player",
        "9 AS gp",
        "20D AS mpg",
        "id AS per",
    ]
    return spark.range(num_players).selectExpr(
        "id AS player_id",
        *base_exprs,
        *(f"double(id % {num_profiles}) AS {m}" for m in STYLE_METRICS),
    )


@pytest.mark.parametrize("kinds", [1, 5, 6])
def test_identical_profiles_share_a_cluster_and_all_clusters_are_used_if_possible(
    spark, kinds
):
    assignments = rows(
        cluster_archetypes(make_player_seasons(spark, 60, kinds)),
        "player_id",
        "archetype",
    )
    assert len(assignments) == 60
    assert (
        len({(player % kinds, archetype) for player, archetype in assignments}) == kinds
    )
    assert {archetype for _, archetype in assignments} == set(range(min(kinds, 5)))


def load_core_metrics(data_dir):
    return (
        run_statement_to_pandas(data_dir, "gold_player_stats")
        .query("mpg > 2")[list(CORE_METRICS)]
        .dropna()
        .to_numpy()
    )


def test_efficiency_regression_matches_numpy(spark, data_dir):
    values = load_core_metrics(data_dir)
    coefficients, (sse,), *_ = np.linalg.lstsq(
        np.c_[np.ones(len(values)), values[:, 1:]], values[:, 0]
    )
    fit = queries.efficiency_regression(spark, data_dir).collect()
    assert {row.term: row.coefficient for row in fit} == pytest.approx(
        dict(zip(["intercept", *CORE_METRICS[1:]], coefficients))
    )
    assert (fit[0].n, fit[0].r_squared) == (
        len(values),
        pytest.approx(1 - sse / len(values) / values[:, 0].var()),
    )


def test_principal_components_match_svd(spark, data_dir):
    _, singular_values, directions = np.linalg.svd(
        standardise(load_core_metrics(data_dir)), full_matrices=False
    )
    actual = queries.metric_principal_components(spark, data_dir).collect()
    assert len(actual) == 24
    for component, metric, loading, variance_ratio in actual:
        direction = directions[component - 1]
        assert loading == pytest.approx(
            direction[CORE_METRICS.index(metric)] * np.sign(max(direction, key=abs))
        )
        assert variance_ratio == pytest.approx(
            singular_values[component - 1] ** 2 / (singular_values @ singular_values)
        )


def test_pca_returns_no_components_when_a_metric_is_constant(spark):
    assert compute_principal_components(make_player_seasons(spark, 20, 7)).isEmpty()


def test_forecast_beats_naive_baselines_on_held_out_season(spark, data_root):
    forecast = queries.next_season_efficiency(
        spark, str(data_root / "sf0.1")
    ).toPandas()
    scored = forecast.dropna()
    assert len(scored) > 1000
    rmse = rms(scored["predicted_per"] - scored["actual_per"])
    assert rmse < 0.95 * rms(scored["last_per"] - scored["actual_per"])
    assert rmse < 0.8 * rms(forecast["last_per"].mean() - scored["actual_per"])


def test_forecast_covers_prior_season_qualified_players_without_target_leakage(
    spark, data_dir
):
    lines = read_history(spark, data_dir)
    forecast = forecast_efficiency(lines, 2023)
    qualified_per = run_statement_to_pandas(
        data_dir, "efficiency_season_change"
    ).set_index(["game_season", "player_id"])["per"]
    expected = [
        (player, per, qualified_per[2023].to_dict().get(player))
        for player, per in qualified_per[2022].items()
    ]
    assert_same_rows(rows(forecast.drop("predicted_per")), expected)

    predicted = rows(forecast, "player_id", "predicted_per")
    assert np.isfinite([per for _, per in predicted]).all()
    modified_df = lines.withColumn("stl", F.expr("IF(game_season = 2023, 40, stl)"))
    assert_same_rows(
        rows(forecast_efficiency(modified_df, 2023), "player_id", "predicted_per"),
        predicted,
    )


def test_anomaly_detection_flags_only_injected_errors(spark):
    # Synthetic seasons for passers (even player IDs) and shot blockers (odd IDs), with errors injected into game 0.
    rng, lines = np.random.default_rng(5), {}
    for player in range(40):
        for game in range(40):
            minutes = int(rng.integers(5, 40))
            high_count, low_count = rng.poisson(
                [0.4 * minutes, 0.02 * minutes]
            ).tolist()
            ast, blk = (
                (low_count, high_count) if player % 2 else (high_count, low_count)
            )
            stats = dict.fromkeys(COUNTING_STATS) | {
                "min": minutes,
                "ast": ast,
                "blk": blk,
            }
            lines[player, game] = line(player, game, **stats)
    injected = {
        0: {"blk": 12},
        1: {"ast": 11},
        2: {"ast": 0},
        3: {"ast": 2_000_000_000},
        4: {"blk": 15, "min": None},
    }
    for player, error in injected.items():
        lines[player, 0] |= {
            "min": 38,
            "ast": 1 if player % 2 else 15,
            "blk": 15 if player % 2 else 1,
            **error,
        }
    lines[5, 0] |= {"ast": 30, "stl": -1}
    lines[6, 0] |= {"min": None, "ast": 0}

    flagged = rows(
        detect_anomalous_lines(history(spark, *lines.values())),
        "player_id",
        "game_id",
        "stat",
    )
    assert flagged == [
        (str(player), "0", next(iter(error))) for player, error in injected.items()
    ]


def test_anomaly_detection_finds_injected_errors_in_every_monitored_stat(
    spark, medium_dir, tmp_path
):
    # Synthetic data entry errors. Each adds 45 events while keeping the stat line's totals consistent.
    errors = {stat: {stat: 45} for stat in MONITORED_STATS} | {
        "pts": {"pts": 90, "fgm": 45, "fga": 45},
        "oreb": {"oreb": 45, "reb": 45},
        "dreb": {"dreb": 45, "reb": 45},
    }
    history_df = read_history(spark, medium_dir)
    valid_df = (
        current_lines(history_df)
        .dropna(subset=COUNTING_STATS)
        .where(passes_validation() & F.expr("min BETWEEN 10 AND 25"))
    )
    target_rows = valid_df.orderBy(F.xxhash64("id")).limit(3 * len(errors)).collect()
    injected = {
        (row.id, row.ingestion_date): stat
        for row, stat in zip(target_rows, 3 * MONITORED_STATS, strict=True)
    }
    versions = [row.asDict() for row in history_df.collect()]
    for version in versions:
        for name, delta in errors.get(
            injected.get((version["id"], version["ingestion_date"])), {}
        ).items():
            version[name] += delta

    flagged = set(
        rows(
            queries.unusual_stat_lines(
                spark, write_inputs(tmp_path, stat_history=versions)
            ),
            "id",
            "stat",
        )
    )
    assert flagged >= {(id_, stat) for (id_, _), stat in injected.items()}
    assert len(flagged) < len(injected) + 0.005 * len(versions)


def test_extreme_outlier_causes_false_negatives_or_positives_without_training_caps(
    spark,
):
    lines = [line(player, game) for player in (1, 2) for game in range(1, 100)]
    versions = history(spark, *lines, line(1, 0, ast=1_000_000), line(2, 0, ast=40))
    assert rows(detect_anomalous_lines(versions), "player_id", "game_id") == [
        ("1", "0"),
        ("2", "0"),
    ]
    assert rows(
        detect_anomalous_lines(versions, max_learned_deviance=float("inf")), "player_id"
    ) == [("1",)]
    assert (
        detect_anomalous_lines(versions, max_learned_rate=float("inf"))
        .where("player_id = '1'")
        .count()
        == 100
    )

"""Regression and principal component analysis of the player metrics.

Spark aggregates the rows into means and covariances, leaving an 8x8 problem to solve on the driver.
"""

import numpy as np
from pyspark.sql import DataFrame

from hooplake.operators.stats import fit_least_squares, compute_moments
from hooplake.plans.reports.players import CORE_METRICS, filter_active_players
from hooplake.workspace import create_small_df


def fit_efficiency_regression(stats: DataFrame) -> DataFrame:
    """Fit a multiple linear regression of efficiency on the per-game rates and return its coefficients."""
    model = fit_least_squares(
        filter_active_players(stats),
        "per",
        [name for name in CORE_METRICS if name != "per"],
    )
    terms = {"intercept": model.intercept, **model.weights} if model.n else {}
    rows = [
        (term, coefficient, model.n, model.r_squared)
        for term, coefficient in terms.items()
    ]
    return create_small_df(
        stats.sparkSession,
        rows,
        "term string, coefficient double, n bigint, r_squared double",
    )


def compute_principal_components(stats: DataFrame, n_components: int = 3) -> DataFrame:
    """Return the leading eigenvectors of the metrics' correlation matrix, or no rows if any metric is constant."""
    moments = compute_moments(filter_active_players(stats), CORE_METRICS)
    rows = []
    if moments.deviation.all():
        eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
        for component in range(1, n_components + 1):
            eigenvector = eigenvectors[:, -component]
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            variance_ratio = eigenvalues[-component] / len(CORE_METRICS)
            rows += [
                (component, *entry, variance_ratio)
                for entry in zip(CORE_METRICS, loadings, strict=True)
            ]
    return create_small_df(
        stats.sparkSession,
        rows,
        "component int, metric string, loading double, variance_share double",
    )

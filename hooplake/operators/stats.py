"""Descriptive statistics, each computed in a single pass with small, fixed-size state per group."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.workspace import materialize


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, minimum and maximum."""
    summaries = ", ".join(
        f"""struct('{name}' AS metric, count({name}) AS n, avg(double({name})) AS mean,
                   stddev_samp({name}) AS stddev,
                   min(double({name})) AS min_value, max(double({name})) AS max_value)"""
        for name in columns
    )
    return df.selectExpr(f"array({summaries}) AS summaries").selectExpr(
        "inline(summaries)"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `r` for every ordered pair of columns, over the `n` rows where both are non-null.

    `r` is null where it is undefined: with fewer than two rows, or if either column is constant.
    """

    def build_pair_stats(x: str, y: str) -> str:
        centred_sums = ", ".join(
            f"regr_{name}({y}, {x}) AS {name}" for name in ("sxy", "sxx", "syy")
        )
        max_abs = f"max(abs(double({x}))) AS x_max, max(abs(double({y}))) AS y_max"
        return f"struct('{x}' AS x, '{y}' AS y, regr_count({y}, {x}) AS n, {centred_sums}, {max_abs})"

    pairs = ", ".join(
        build_pair_stats(x, y) for x, y in combinations_with_replacement(columns, 2)
    )
    # Floating-point rounding can give a constant column a tiny nonzero variance.
    both_vary = "sxx > n * pow(1E-14 * x_max, 2) AND syy > n * pow(1E-14 * y_max, 2)"
    return (
        df.selectExpr(f"array({pairs}) AS pairs")
        .selectExpr("inline(pairs)")
        .selectExpr(
            "inline(arrays_zip(array_distinct(array(x, y)), array_distinct(array(y, x)))) AS (metric_x, metric_y)",
            "n",
            f"IF({both_vary}, IF(x = y, 1D, sxy / sqrt(sxx * syy)), NULL) AS r",
        )
    )


@dataclass(frozen=True)
class Moments:
    """Row count, means and sample covariance matrix. Covariances of constant columns are exactly zero."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    @property
    def unit_scale(self) -> np.ndarray:
        """Factors that scale each column to unit standard deviation; 0 for a constant column."""
        stddev = self.deviation
        return np.divide(1.0, stddev, out=np.zeros_like(stddev), where=stddev > 0)

    @property
    def correlation(self) -> np.ndarray:
        return self.covariance * np.outer(self.unit_scale, self.unit_scale)


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of `columns`, skipping rows where any of them is missing."""
    pairs = combinations_with_replacement(columns, 2)
    n, mean, has_variance, upper_triangle = (
        df.dropna(subset=list(columns))
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'coalesce(avg({c}), 0D)' for c in columns)})",
            f"array({', '.join(f'(min({c}) < max({c})) IS TRUE' for c in columns)})",
            f"array({', '.join(f'coalesce(covar_samp({x}, {y}), 0D)' for x, y in pairs)})",
        )
        .first()
    )
    covariance = np.zeros((len(columns), len(columns)))
    rows, cols = np.triu_indices(len(columns))
    covariance[rows, cols] = covariance[cols, rows] = upper_triangle
    return Moments(n, np.array(mean), covariance * np.outer(has_variance, has_variance))


@dataclass(frozen=True)
class LinearFit:
    """A linear model fitted on `n` rows. `r_squared` is None if the target is constant."""

    n: int
    intercept: float
    weights: dict[str, float]
    r_squared: float | None

    def prediction(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def fit_least_squares(
    df: DataFrame, target: str, features: Sequence[str], ridge: float = 0.0
) -> LinearFit:
    """Regress `target` on `features` over complete rows, using the minimum-norm solution if rank-deficient.

    `ridge` is an L2 penalty that shrinks the weights towards 0, like adding that many rows with no signal.
    """
    moments = compute_moments(df, [*features, target])
    scale = moments.unit_scale[:-1]
    target_covariance = moments.covariance[:-1, -1]
    normal_matrix = moments.correlation[:-1, :-1] + np.eye(len(features)) * ridge / max(
        moments.n, 1
    )
    weights = (
        scale
        * np.linalg.lstsq(normal_matrix, scale * target_covariance, rcond=1e-12)[0]
    )
    target_variance = moments.covariance[-1, -1]
    return LinearFit(
        n=moments.n,
        intercept=float(moments.mean[-1] - weights @ moments.mean[:-1]),
        weights=dict(zip(features, weights.tolist(), strict=True)),
        r_squared=(
            float(weights @ target_covariance / target_variance)
            if target_variance
            else None
        ),
    )


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the non-null count `n` and an `estimate` per group and `percent`, within `rank_error * n` ranks."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(value_col, fractions, int(1 / rank_error))
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by)
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(
            *by, "n", F.explode(estimates_by_percentile).alias("percent", "estimate")
        )
    )


def approx_distinct_rollup(
    df: DataFrame, by: str, distinct_cols: Mapping[str, str], precision: int = 14
) -> DataFrame:
    """Return exact `n_rows` and approximate distinct counts per value of `by`, plus a grand total.

    `distinct_cols` maps output names to input columns. The total row has `is_total` set and is computed
    by merging the per-group HyperLogLog sketches, avoiding a second pass. The standard error is about
    1.04 / sqrt(2 ** precision).
    """
    sketch_aggs = [
        F.hll_sketch_agg(column, precision).alias(name)
        for name, column in distinct_cols.items()
    ]
    sketches = materialize(
        df.groupBy(by).agg(F.count("*").alias("n_rows"), *sketch_aggs)
    )
    total = sketches.agg(
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in distinct_cols),
    )
    return (
        sketches.withColumn("is_total", F.lit(False))
        .unionByName(
            total.withColumn("is_total", F.lit(True)), allowMissingColumns=True
        )
        .withColumns({name: F.hll_sketch_estimate(name) for name in distinct_cols})
    )

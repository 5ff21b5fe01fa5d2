"""Conjugate gradient solver for large sparse ridge systems, using joins for matrix-vector products."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.workspace import IterationState


class ConvergenceState(NamedTuple):
    """Convergence metrics for one block."""

    block: object
    # Maximum absolute residual, after dividing each equation's residual by its diagonal entry.
    worst_error: float
    squared_residual: float
    # Reduction in least-squares loss from the all-zero initial solution.
    gain: float


def solve_ridge(
    equations: DataFrame,
    block_col: str,
    key_col: str,
    matvec: Callable[[DataFrame], DataFrame],
    penalty: float,
    has_converged: Callable[[ConvergenceState], bool],
    max_iterations: int = 500,
) -> DataFrame:
    """Solve (M + penalty * I) x = rhs for a symmetric positive semidefinite M.

    `equations` has one row per `block_col` and `key_col`, with `rhs` and M's `diagonal` entry. It is
    returned with a `solution` column added. `matvec` multiplies by M, mapping (block, key, `value`) rows
    to (block, key, `product`) rows. Blocks, such as seasons, are independent and are solved in parallel.

    Uses the preconditioned method of Chronopoulos and Gear (1989), which needs one matrix-vector product
    and one reduction per iteration. Only a few scalars per block are collected to the driver.
    """
    iteration_state = IterationState(equations.sparkSession, "ridge")
    # With A = M + penalty * I: `response` is A times the preconditioned residual, `effect` is A times `direction`.
    preconditioned = f"residual / (diagonal + {penalty}D)"
    initial_columns = [
        "0D AS solution",
        "double(rhs) AS residual",
        "0D AS direction",
        "0D AS effect",
    ]
    state = iteration_state.advance(equations).selectExpr("*", *initial_columns)
    previous: dict[object, tuple[float, float]] = {}
    for _ in range(max_iterations):
        products = matvec(
            state.selectExpr(block_col, key_col, f"{preconditioned} AS value")
        )
        response = f"zeroifnull(product) + {penalty}D * {preconditioned} AS response"
        materialized = iteration_state.advance(
            state.join(products, [block_col, key_col], "left").selectExpr(
                *state.columns, response
            )
        )
        summaries = materialized.groupBy(block_col).agg(
            F.expr(f"max(abs({preconditioned}))"),
            F.expr("sum(residual * residual)"),
            F.expr("sum(solution * (rhs + residual))"),
            F.expr(f"sum(residual * {preconditioned})"),
            F.expr(f"sum(response * {preconditioned})"),
        )

        alphas, betas = {}, {}
        for *metrics, gamma, delta in summaries.collect():
            if not has_converged(ConvergenceState(*metrics)):
                block = metrics[0]
                prev_gamma, prev_alpha = previous.get(block, (float("inf"), 1.0))
                betas[block] = gamma / prev_gamma
                alphas[block] = gamma / (delta - betas[block] * gamma / prev_alpha)
                previous[block] = (gamma, alphas[block])
        if not alphas:
            return materialized.select(*equations.columns, "solution")

        state = (
            materialized.withColumns(
                {
                    "step": _lookup_block_value(block_col, alphas),
                    "carry": _lookup_block_value(block_col, betas),
                }
            )
            .withColumn("direction", F.expr(f"{preconditioned} + carry * direction"))
            .withColumn("effect", F.expr("response + carry * effect"))
            .withColumn("solution", F.expr("solution + step * direction"))
            .withColumn("residual", F.expr("residual - step * effect"))
            .selectExpr(*state.columns)
        )
    raise RuntimeError(f"no solution within {max_iterations} iterations")


def _lookup_block_value(block_col: str, values: Mapping[object, float]) -> Column:
    """Look up each block's value, defaulting to 0 so that converged blocks keep their solution."""
    lookup = F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))
    return F.zeroifnull(F.try_element_at(lookup, F.col(block_col)))

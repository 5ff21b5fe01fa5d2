"""Equi-joins. Spark chooses the join strategy from runtime statistics and handles skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, so nulls match as they do in a group-by.

    `how` is "inner", "left", "full", "left_semi" or "left_anti". The join keys appear once in the result.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    joined = left.join(right.withColumnsRenamed(right_keys), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def enrich(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a dimension's non-key columns onto the facts.

    Identical dimension rows are deduplicated, but conflicting rows for a key still fan out. By default,
    facts with no matching dimension row are dropped; `how="left"` keeps them.
    """
    return facts.join(dimension.distinct(), list(keys), how)

"""Top-N selection per group.

Filtering on the rank directly after the window lets Spark limit each group within every input
partition before the shuffle, so each task shuffles only a few rows for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows per group, numbered from 1 in `rank_col`. Ties beyond `n` are dropped."""
    window = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in `order`. Null is treated as a regular key value."""
    return top_n_per_group(df, keys, order, 1, "_place").drop("_place")


def preview(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """Return the first `n` rows overall, numbered from 1 in a leading `place` column."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias("place"), "*")

"""Data-quality checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions.keys import quoted


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique occurs more than once."""


def count_distinct_with_null(*columns: str) -> Column:
    """Count distinct values, treating null as a value."""
    return F.count_distinct(F.struct(*columns))


def summarize_uniqueness(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `n_rows`, `n_keys` and `is_unique` per group. A null key counts as one distinct value."""
    counts = df.groupBy(*by).agg(
        F.count("*").alias("n_rows"), count_distinct_with_null(*keys).alias("n_keys")
    )
    return counts.withColumn("is_unique", F.expr("n_rows = n_keys"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys, with their row counts in `copies`."""
    return df.groupBy(*keys).agg(F.count("*").alias("copies")).filter("copies > 1")


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return rows duplicated across all columns, with their counts in `copies`."""
    return find_duplicate_keys(df, [quoted(name) for name in df.columns])


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `df` if its keys are unique; otherwise raise DuplicateKeyError with an example."""
    if example := find_duplicate_keys(df, keys).first():
        raise DuplicateKeyError(
            f"({', '.join(keys)}) is not unique, for example {example.asDict()}"
        )
    return df


def find_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows where any of `columns` is null."""
    return df.filter(" OR ".join(f"{quoted(name)} IS NULL" for name in columns))


def profile_nulls(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return row, null and blank (empty or space-only string) counts and the null rate per group and column."""
    types = dict(df.dtypes)

    def count_missing(name: str) -> Column:
        column = quoted(name)
        blank_count = (
            f"count_if(trim({column}) = '')" if types[name] == "string" else "0L"
        )
        return F.expr(
            f"struct(count_if({column} IS NULL) AS n_null, {blank_count} AS n_blank)"
        )

    counts_by_column = F.create_map(
        *(expr for name in columns for expr in (F.lit(name), count_missing(name)))
    )
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("n_rows"), counts_by_column.alias("_columns"))
        .select(*by, "n_rows", F.explode("_columns").alias("column_name", "_counts"))
        .select(*by, "column_name", "n_rows", "_counts.*")
        .withColumn("null_share", F.try_divide("n_null", "n_rows"))
    )

"""Exact row numbers, ranks, sliding windows and medians for groups of any size.

Spark evaluates each group's window or exact median in a single task, which does not scale to a full
season or a hot player key. Only normal-sized groups are processed that way. Larger groups are
range-partitioned into slices, processed in parallel and combined using per-slice offsets.

The input is read more than once, so materialize it if it is expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hooplake.operators.joins import join_groups
from hooplake.operators.skew import get_max_group_rows, route_by_key_size
from hooplake.workspace import materialize, materialize_as_parquet

MAX_SLICES = 50_000


def with_row_number(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    output_col: str,
    window_columns: Callable[[WindowSpec], Mapping[str, Column]] | None = None,
    reach: int = 1,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group as `output_col`. `order` must have no ties.

    `window_columns` takes the group's ordered window and returns extra columns to add, such as `lag`,
    `lead` or sliding sums. These may read at most `reach` preceding or following rows.
    See `route_by_key_size` for `sized_like`.
    """

    def process_normal_keys(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*by).orderBy(*order)
        extra_columns = window_columns(window) if window_columns else {}
        return rows.withColumns(
            {output_col: F.row_number().over(window).cast("bigint"), **extra_columns}
        )

    def process_hot_keys(rows: DataFrame) -> DataFrame:
        numbered = _with_running_total(rows, by, order, F.lit(1), output_col)
        if not window_columns:
            return numbered
        # Replicate rows near a chunk boundary into the adjacent chunk so its window frames are complete.
        chunk_size = max(get_max_group_rows(df.sparkSession), reach)
        chunks = F.expr(
            f"sequence(({output_col} - {reach}) div {chunk_size}, ({output_col} + {reach}) div {chunk_size})"
        )
        return (
            numbered.withColumn("_chunk", F.explode(chunks))
            .withColumns(
                dict(
                    window_columns(
                        Window.partitionBy(*by, "_chunk").orderBy(output_col)
                    )
                )
            )
            .filter(f"_chunk = {output_col} div {chunk_size}")
            .drop("_chunk")
        )

    return route_by_key_size(df, by, process_normal_keys, process_hot_keys, sized_like)


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add the 1-based rank of `value_col` within each group as `output_col`.

    Ties share a rank and leave gaps, as in SQL `RANK`. Null values get a null rank.
    """
    order = F.desc_nulls_last(value_col) if descending else F.asc_nulls_last(value_col)
    has_value = F.col(value_col).isNotNull()

    def process_normal_keys(rows: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(*by).orderBy(order))
        return rows.withColumn(output_col, F.when(has_value, rank.cast("bigint")))

    def process_hot_keys(rows: DataFrame) -> DataFrame:
        value_counts = _cumulative_value_counts(
            rows.filter(has_value), by, value_col, order
        )
        ranks = value_counts.selectExpr(
            *by, value_col, f"_through - _ties + 1 AS {output_col}"
        )
        return join_groups(rows, ranks, [*by, value_col], "left")

    return route_by_key_size(df, by, process_normal_keys, process_hot_keys)


def group_median(
    df: DataFrame, value_col: str, by: Sequence[str], output_col: str = "median"
) -> DataFrame:
    """Return each group's exact median, ignoring nulls and averaging the middle two values for even counts."""

    def process_normal_keys(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*by).agg(F.median(value_col).alias(output_col))

    def process_hot_keys(rows: DataFrame) -> DataFrame:
        value_counts = _cumulative_value_counts(rows, by, value_col, F.asc(value_col))
        group_sizes = rows.groupBy(*by).agg(F.count("*").alias("_size"))
        return (
            join_groups(value_counts, group_sizes, by)
            .filter("2 * _through >= _size AND 2 * (_through - _ties) <= _size")
            .groupBy(*by)
            .agg(F.avg(F.col(value_col).cast("double")).alias(output_col))
        )

    return route_by_key_size(
        df.select(*by, value_col).filter(F.col(value_col).isNotNull()),
        by,
        process_normal_keys,
        process_hot_keys,
    )


def with_group_median(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    output_col: str = "median",
    few_groups: bool = False,
) -> DataFrame:
    """Add the group median of `value_col` to each row.

    Set `few_groups` to broadcast the medians when the number of groups does not grow with the data.
    Otherwise they are materialized as Parquet, so Spark can choose a join strategy from their actual size.
    """
    medians = group_median(df, value_col, by, output_col)
    return join_groups(
        df,
        (
            F.broadcast(medians)
            if few_groups
            else materialize_as_parquet(medians, "medians")
        ),
        by,
        "left",
    )


def filter_below_group_median(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    output_col: str = "median",
    few_groups: bool = False,
) -> DataFrame:
    """Return rows whose `value_col` is strictly below the group median, which is added as `output_col`."""
    return with_group_median(df, value_col, by, output_col, few_groups).filter(
        F.col(value_col) < F.col(output_col)
    )


def _cumulative_value_counts(
    df: DataFrame, by: Sequence[str], value_col: str, order: Column
) -> DataFrame:
    """Return each distinct value with its row count (`_ties`) and inclusive cumulative count (`_through`)."""
    counts = df.groupBy(*by, value_col).agg(F.count("*").alias("_ties"))
    return _with_running_total(counts, by, [order], F.col("_ties"), "_through")


def _with_running_total(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    weight: Column,
    output_col: str,
) -> DataFrame:
    rows = materialize_as_parquet(df, "large-groups")
    n_slices = min(1 + rows.count() // get_max_group_rows(df.sparkSession), MAX_SLICES)
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    partitioned = materialize(
        rows.repartitionByRange(n_slices, *by, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_slices = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(F.sum(weight).alias("_total"))
        .select(*by, "_slice", F.sum("_total").over(preceding_slices).alias("_carried"))
        .filter(F.col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Only a slice's first group can start in an earlier slice, so `offsets` has fewer than MAX_SLICES rows.
    return (
        join_groups(partitioned, F.broadcast(offsets), [*by, "_slice"], "left")
        .withColumn(
            output_col, F.sum(weight).over(running_window) + F.zeroifnull("_carried")
        )
        .drop("_slice", "_carried")
    )

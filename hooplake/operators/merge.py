"""Table merges implemented as joins that touch only the necessary partitions."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame

from hooplake.operators.joins import join_groups
from hooplake.operators.quality import require_unique
from hooplake.sources.table import Partition, Table


def merge_insert_only(
    table: Table,
    source: DataFrame,
    on: Sequence[str],
    partitions: Collection[Partition] | None = None,
    target_filter: Column | None = None,
) -> None:
    """Append source rows whose key is not already in the table, making replays idempotent.

    `partitions` and `target_filter` prune the target scan. They must include every row that could match.
    """
    table.recover()
    target = (
        table.read(partitions)
        if target_filter is None
        else table.read(partitions).filter(target_filter)
    )
    table.append(join_groups(source, target.select(*on), on, "left_anti"))


def merge_upsert(
    table: Table, source: DataFrame, on: Sequence[str], known_unique: bool = False
) -> list[Partition]:
    """Upsert `source` into the table: replace rows with matching keys, insert new keys, and keep all other rows.

    Raises RepeatedKeyError before any write if `source` has duplicate keys; `known_unique` skips that
    check. `source` is read several times, so materialize it if it is expensive to compute. Returns the
    partitions that changed; the others are not rewritten.
    """
    if not known_unique:
        require_unique(source, on)
    table.recover()
    affected_partitions = table.partitions_of(source)
    if table.exists():
        affected_partitions = _find_changed_partitions(
            table, source, on, affected_partitions
        )
    retained_df = join_groups(
        table.read(affected_partitions), source.select(*on), on, "left_anti"
    )
    replace_partitions(
        table,
        affected_partitions,
        retained_df,
        table.within(source, affected_partitions),
    )
    return affected_partitions


def replace_partitions(
    table: Table,
    partitions: Collection[Partition],
    retained_df: DataFrame,
    new_df: DataFrame,
) -> None:
    """Overwrite `partitions` with the union of the existing rows in `retained_df` and the rows in `new_df`."""
    table.rewrite(
        partitions, retained_df.unionByName(new_df.selectExpr(*retained_df.columns))
    )


def _find_changed_partitions(
    table: Table,
    source: DataFrame,
    on: Sequence[str],
    source_partitions: list[Partition],
) -> list[Partition]:
    """Return the partitions that upserting `source` would change.

    Full rows are compared within `source_partitions`; elsewhere only the keys are read. A key found
    elsewhere has a new partition value and must also be removed from its old partition.
    """
    row_expr, partition_expr = (
        f"struct({', '.join(names)})"
        for names in (table.schema.names, table.partition_by)
    )
    other_keys = table.read(
        set(table.partitions()) - set(source_partitions)
    ).selectExpr(*on, f"{partition_expr} AS _home", "NULL")
    target = (
        table.read(source_partitions)
        .selectExpr(*on, f"{partition_expr} AS _home", f"{row_expr} AS _stored")
        .union(other_keys)
    )
    changed_df = join_groups(source, target, on, "left").filter(
        f"NOT {row_expr} <=> _stored"
    )
    return table.partitions_of(
        changed_df.selectExpr(
            f"inline(array({partition_expr}, coalesce(_home, {partition_expr})))"
        )
    )

"""Compaction of the small files created by appends to a table."""

import math
from functools import reduce

from pyspark.sql import DataFrame

from hooplake.sources.table import Partition, Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> set[Partition]:
    """Compact partitions into files of about `target_bytes` and return those rewritten. Rows are unchanged.

    A partition is skipped if its files average at least half the target size, allowing for one extra
    file. Compacted files can shrink enough to be too small again, in which case compaction repeats.
    It is safe to rerun after an interruption at any point.
    """
    table.recover()
    rewritten: set[Partition] = set()
    while target_file_counts := {
        partition: math.ceil(usage.size / target_bytes)
        for partition, usage in table.usage().items()
        if usage.files > 1 + 2 * usage.size / target_bytes
    }:
        df = table.read()
        partition_dfs = (
            _repartition_for_files(table.within(df, [partition]), n_files)
            for partition, n_files in target_file_counts.items()
        )
        table.rewrite(target_file_counts, reduce(DataFrame.union, partition_dfs))
        rewritten |= set(target_file_counts)
    return rewritten


def _repartition_for_files(df: DataFrame, n_files: int) -> DataFrame:
    """Return `df` with `n_files` partitions, shuffling only if the scan has too few to coalesce."""
    return (
        df.coalesce(n_files)
        if n_files == 1 or df.rdd.getNumPartitions() >= n_files
        else df.repartition(n_files)
    )

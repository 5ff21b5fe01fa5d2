"""Incremental aggregation over the latest version of each key, with support for out-of-order arrival.

Spark's state store tracks each key's versions. For each key updated by a batch, the current version
is added and the previous one is retracted. These signed deltas are summed and appended to the stored
totals, so the cost of a batch depends on its size rather than on the size of the history.

State stores read and write one key at a time, which is slow when a batch updates a large fraction of
the keys. Bulk mode stores the versions in a table instead and compares them in a single sorted pass.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hooplake.operators.skew import route_by_key_size, first_per_key_within_batches
from hooplake.sources.table import Table

# At this batch interval, compact the increments if the later ones together are at least as large as the first.
# This keeps reads cheap and compaction cost proportional to the amount of data appended.
FOLD_FROM_BATCHES = 32


class CorrectedTotals:
    """Maintains totals over a stream of `versions`, with all state stored under `folder`.

    For each `key`, only the version with the lowest `precedence` (SQL expressions) is aggregated.
    `contribute` maps each version row to the `group` columns and integer measures, passing `sign`
    through. `finish` adds derived columns to the totals. Use `bulk` for a few large batches, such as a
    backfill: it is much cheaper per row, but each batch scans all earlier versions. The mode is fixed
    by the first run in a folder, and switching it raises ValueError.
    """

    def __init__(
        self,
        versions: DataFrame,
        folder: str,
        *,
        key: Sequence[str],
        precedence: Sequence[str],
        group: Sequence[str],
        contribute: Callable[[DataFrame], DataFrame],
        finish: Callable[[DataFrame], DataFrame] = lambda totals: totals,
        bulk: bool = False,
    ):
        self._folder = folder
        self._group = group
        self._finish = finish
        self._key = key
        self._ranks = {f"_rank_{i}": F.expr(expr) for i, expr in enumerate(precedence)}
        self._contribute = contribute
        self._versions = versions
        self._bulk = bulk
        self._amounts = self._amounts_of(_build_changelog(versions, key, self._ranks))
        self._arrived = self._by_batch(versions, "versions")
        self.increments = self._by_batch(self._amounts, "totals")

    def writer(self) -> DataStreamWriter:
        """Return an unstarted stream writer that keeps the totals up to date."""
        if self.increments.exists() and self._arrived.exists() != self._bulk:
            raise ValueError(f"these totals were started with bulk={not self._bulk}")
        if self._bulk:
            writer = self._versions.writeStream.foreachBatch(self._compare_and_store)
        else:
            writer = self._amounts.writeStream.outputMode("update").foreachBatch(
                self._store
            )
        return writer.option("checkpointLocation", f"{self._folder}/progress")

    def read(self) -> DataFrame:
        """Return the totals as of the last stored batch, omitting groups whose versions were all retracted."""
        return self._finish(
            self._summed(self.increments.read()).filter("n_versions > 0")
        )

    def _by_batch(self, rows: DataFrame, name: str) -> Table:
        schema = rows.selectExpr("*", "0L AS batch_id").schema
        return Table(rows.sparkSession, f"{self._folder}/{name}", schema, ["batch_id"])

    def _amounts_of(self, changelog: DataFrame) -> DataFrame:
        contributions = self._contribute(changelog)
        delta_exprs = [
            f"sign * bigint({name}) AS {name}"
            for name in contributions.columns
            if name not in (*self._group, "sign")
        ]
        return contributions.selectExpr(
            *self._group, "bigint(sign) AS n_versions", *delta_exprs
        )

    def _compare_and_store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._arrived.recover()
        self._arrived.rewrite(
            [(batch_id,)], batch_df.withColumn("batch_id", F.lit(batch_id))
        )
        all_versions = (
            self._arrived.read()
            .withColumn("_new", F.col("batch_id") == batch_id)
            .drop("batch_id")
        )
        self._store(
            self._amounts_of(
                _build_batch_changelog(all_versions, self._key, self._ranks)
            ),
            batch_id,
        )

    def _store(self, deltas: DataFrame, batch_id: int) -> None:
        """Write a batch's increment idempotently. Compaction excludes this batch, so a retry can overwrite it."""
        self.increments.recover()
        if batch_id % FOLD_FROM_BATCHES == 0:
            self._fold(before=batch_id)
        self.increments.rewrite(
            [(batch_id,)], self._summed(deltas).withColumn("batch_id", F.lit(batch_id))
        )

    def _fold(self, before: int) -> None:
        sizes = {
            partition: usage.size
            for partition, usage in self.increments.usage().items()
            if partition < (before,)
        }
        if sizes and sum(sizes.values()) >= 2 * sizes[min(sizes)]:
            compacted = self._summed(self.increments.read(sizes)).filter(
                "n_versions > 0"
            )
            self.increments.rewrite(
                sizes, compacted.withColumn("batch_id", F.lit(max(sizes)[0]))
            )

    def _summed(self, deltas: DataFrame) -> DataFrame:
        measure_columns = [
            name for name in self._amounts.columns if name not in self._group
        ]
        return deltas.groupBy(*self._group).agg(
            *(F.expr(f"sum({name}) AS {name}") for name in measure_columns)
        )


def _build_changelog(
    versions: DataFrame, key: Sequence[str], rank_columns: Mapping[str, Column]
) -> DataFrame:
    """Emit each batch's newly current versions (`sign` 1) and retract the ones they replace (`sign` -1)."""
    value_columns = [name for name in versions.columns if name not in key]
    # In a stream, current_timestamp() is the batch timestamp, even on replay, so it identifies new versions.
    return (
        first_per_key_within_batches(
            versions.withColumns(rank_columns), key, list(rank_columns)
        )
        .select(
            *key,
            F.struct(*rank_columns, *value_columns).alias("version"),
            F.current_timestamp().alias("arrived"),
        )
        .groupBy(*key)
        .agg(F.expr("collect_list(struct(version, arrived)) AS seen"))
        .withColumn("now", F.current_timestamp())
        .selectExpr(
            *key,
            "array_min(filter(seen, entry -> entry.arrived != now).version) AS before",
            "array_min(seen.version) AS after",
        )
        .filter("NOT before <=> after")
        .selectExpr(*key, "stack(2, -1, before, 1, after) AS (sign, version)")
        .filter("version IS NOT NULL")
        .selectExpr(*key, *(f"version.{name}" for name in value_columns), "sign")
    )


def _build_batch_changelog(
    versions: DataFrame, key: Sequence[str], rank_columns: Mapping[str, Column]
) -> DataFrame:
    """Compute one batch's `_build_changelog` output from all versions so far. `_new` flags the batch's rows."""
    value_columns = [name for name in versions.columns if name not in (*key, "_new")]
    key_window = Window.partitionBy(*key).orderBy(*rank_columns, *value_columns, "_new")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def compute_changes(rows: DataFrame) -> DataFrame:
        counts = {
            "_place": F.row_number().over(running_window),
            "_old": F.count_if(~F.col("_new")).over(running_window),
        }
        changed = rows.withColumns(counts).filter(
            "IF(_new, _place = 1, _place > 1 AND _old = 1)"
        )
        return changed.selectExpr(*key, *value_columns, "IF(_new, 1, -1) AS sign")

    # Partition by the first key column so aggregations grouped on it avoid another shuffle.
    return route_by_key_size(
        versions.withColumns(rank_columns),
        key[:1],
        lambda rows: compute_changes(rows.repartition(key[0])),
        lambda rows: compute_changes(
            first_per_key_within_batches(rows, [*key, "_new"], list(rank_columns))
        ),
    )

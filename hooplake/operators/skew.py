"""Data skew handling: detect keys with too many rows for one task and process them separately."""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.operators.joins import join_groups
from hooplake.sources.buckets import MAX_BUCKETS, read_bucketed, write_bucketed
from hooplake.workspace import new_scratch_path, materialize_as_parquet

MAX_GROUP_ROWS_KEY = "spark.hooplake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Expected sample count for a key at the row limit. Keys above half this count are treated as hot,
# so the probability of missing a key at the limit is below one in ten million.
SAMPLE_COUNT_AT_LIMIT = 100

ROWS_PER_BUCKET = 2_000_000
MAX_SALTED_KEYS = 1000

Transform = Callable[[DataFrame], DataFrame]


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that may exceed the per-task row limit, with their sample counts in `sightings`."""
    limit = get_max_group_rows(df.sparkSession)
    fraction = min(1.0, SAMPLE_COUNT_AT_LIMIT / limit)
    counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("sightings"))
    )
    return counts.filter(F.col("sightings") > limit * fraction / 2)


def route_by_key_size(
    df: DataFrame,
    keys: Sequence[str],
    normal_transform: Transform,
    hot_transform: Transform,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Apply `hot_transform` to rows with hot keys and `normal_transform` to the rest, then union the results.

    Hot keys are detected by sampling the key columns. Every row goes through exactly one transform,
    so the result does not depend on the sample. `sized_like` is a cheaper DataFrame to sample instead
    of `df`; it must have at least as many rows for every key.
    """
    detected_keys = detect_hot_keys(
        df if sized_like is None else sized_like, keys
    ).drop("sightings")
    if detected_keys.isEmpty():
        return normal_transform(df)
    # Materialize so both branches see the same keys and Spark knows if they are small enough to broadcast.
    hot_keys = materialize_as_parquet(detected_keys, "hot-keys")
    return normal_transform(join_groups(df, hot_keys, keys, "left_anti")).unionByName(
        hot_transform(join_groups(df, hot_keys, keys, "left_semi"))
    )


def apply_colocated(df: DataFrame, key: str, transform: Transform) -> DataFrame:
    """Repartition by `key`, then apply a `transform` that groups by `key` and additional columns.

    A later aggregation by `key` can reuse this partitioning and avoid shuffling the rows again.
    Hot keys skip the repartition and rely on the finer-grained shuffle in `transform`.
    """
    return route_by_key_size(
        df, [key], lambda rows: transform(rows.repartition(key)), transform
    )


class HotKeys:
    """Keys that exceed the per-task row limit, used to salt skewed joins.

    `key_counts` holds the `keys` and their row counts in the `size` column. Only the hashes of the
    `MAX_SALTED_KEYS` largest keys are collected. Any other key has too small a share of the rows to
    delay a stage and is joined unsalted. Join results do not depend on which keys are treated as hot.
    """

    def __init__(self, key_counts: DataFrame, keys: Sequence[str], size: str):
        self._keys = list(keys)
        limit = get_max_group_rows(key_counts.sparkSession)
        hot_keys = key_counts.filter(F.col(size) > limit).select(
            F.xxhash64(*keys).alias("key"), F.col(size).alias("n")
        )
        largest = hot_keys.orderBy(F.desc("n")).take(MAX_SALTED_KEYS)
        self._hashes = [row.key for row in largest]
        # Cap the salt count at the smallest hot key's row count, so replicas never outnumber the rows they join.
        self._parts = (
            min(math.ceil(largest[0].n / limit), largest[-1].n) if largest else 1
        )

    @classmethod
    def sampled(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Build from a sample when key counts are unavailable, treating every key from `detect_hot_keys` as hot."""
        scale_factor = max(
            get_max_group_rows(rows.sparkSession) / SAMPLE_COUNT_AT_LIMIT, 1
        )
        key_counts = detect_hot_keys(rows, keys).withColumn(
            "_at_most", 2 * scale_factor * F.col("sightings")
        )
        return cls(key_counts, keys, "_at_most")

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        spread_by: str,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join on the keys and `also_on`. For hot keys, salt `rows` by `spread_by` and replicate `other`.

        `how` is "inner", "left", "left_semi" or "left_anti". The keys must have the same types on both sides.
        """
        join_keys = [*self._keys, *also_on]
        if self._parts == 1:
            return rows.join(other, join_keys, how)
        n_salts = F.when(
            F.xxhash64(*self._keys).isin(self._hashes), self._parts
        ).otherwise(1)
        salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), n_salts))
        replicated = other.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


class BucketedTable:
    """A table bucketed by `keys`, so that repeated joins shuffle only the other side.

    Hot keys are salted across several buckets, and matching rows from the other side are replicated to each.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        spark = rows.sparkSession
        self._keys = list(keys)
        hot_keys = detect_hot_keys(rows, keys).selectExpr(
            *keys, f"int(ceil(2 * sightings / {SAMPLE_COUNT_AT_LIMIT})) AS _parts"
        )
        self._hot = (
            None if hot_keys.isEmpty() else materialize_as_parquet(hot_keys, "hot-keys")
        )
        salted = (
            self._with_parts(rows)
            .withColumn("_salt", F.pmod(F.hash(*rows.columns), "_parts"))
            .drop("_parts")
        )
        n_buckets = min(
            max(spark.sparkContext.defaultParallelism, rows.count() // ROWS_PER_BUCKET),
            MAX_BUCKETS,
        )
        path = new_scratch_path(spark, "laid-out")
        write_bucketed(salted, path, [*keys, "_salt"], n_buckets)
        schema = ", ".join(f"{name} {type_}" for name, type_ in salted.dtypes)
        self._rows = read_bucketed(spark, path, schema, [*keys, "_salt"], n_buckets)

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join with `other` on the keys."""
        replicated = self._with_parts(other).selectExpr(
            "*", "explode(sequence(0, _parts - 1)) AS _salt"
        )
        return self._rows.join(replicated, [*self._keys, "_salt"]).drop(
            "_parts", "_salt"
        )

    def _with_parts(self, df: DataFrame) -> DataFrame:
        if self._hot is None:
            return df.withColumn("_parts", F.lit(1))
        return df.join(self._hot, self._keys, "left").fillna({"_parts": 1})


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming joins and deduplication have no map-side combine, so this prevents every duplicate of a
    heavily repeated row from being shuffled to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def first_per_key_within_batches(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by the `order` columns, within each Arrow batch, without a shuffle."""

    def keep_first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by([(name, "ascending") for name in order])
            numbered = (
                pa.table(sorted_batch)
                .select(list(keys))
                .append_column("_row", pa.array(range(len(batch)), "int64"))
            )
            first_idx = numbered.group_by(list(keys), use_threads=False).aggregate(
                [("_row", "min")]
            )["_row_min"]
            yield sorted_batch.take(first_idx.combine_chunks())

    return df.mapInArrow(keep_first_rows, df.schema)

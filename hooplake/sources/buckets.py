"""Read and write Parquet data bucketed and sorted by key, so that joins on that key avoid a shuffle.

Spark only tracks bucketing metadata in its catalog, so each call registers a short-lived external
table. Dropping that table does not delete the data files.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hooplake.sources.storage import Storage

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write `df` to a new `path`, with one sorted file per bucket."""
    spark = df.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=Storage(spark).qualified(path)
    )
    spark.sql(f"DROP TABLE {table_name}")


def read_bucketed(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read data written by `write_bucketed`. `keys` and `num_buckets` must match the write."""
    table_name = f"bucketed_{uuid.uuid4().hex}"
    keys_sql = ", ".join(keys)
    location = Storage(spark).qualified(path).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) USING parquet "
        f"CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")

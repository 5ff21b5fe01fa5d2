"""DataFrame reshaping: flattening, casting, unions and repartitioning."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hooplake.functions.casts import lenient_cast
from hooplake.functions.keys import quoted


def field_paths(
    schema: StructType, leaves_only: bool = True
) -> Iterator[tuple[str, ...]]:
    """Recursively yield field paths in schema order."""
    for field in schema:
        is_struct = isinstance(field.dataType, StructType)
        if not (is_struct and leaves_only):
            yield (field.name,)
        if is_struct:
            yield from (
                (field.name, *path) for path in field_paths(field.dataType, leaves_only)
            )


def flatten_nested(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten structs into one column per leaf field, named by its path. Arrays and maps are unchanged.

    Raises ValueError if two paths produce the same column name.
    """
    paths = list(field_paths(df.schema))
    name_counts = Counter(separator.join(path).lower() for path in paths)
    if collisions := sorted(name for name, count in name_counts.items() if count > 1):
        raise ValueError(
            f"flattening gives several columns named {', '.join(collisions)}"
        )
    return df.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted(separator.join(path))}"
            for path in paths
        )
    )


def conform_schema(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast the listed columns, turning invalid values into nulls. Other columns are unchanged.

    Raises ValueError if a listed column is missing.
    """
    current_types = dict(df.dtypes)
    if missing := [name for name in target_types if name not in current_types]:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    casts = {
        name: type_
        for name, type_ in target_types.items()
        if current_types[name] != type_
    }
    return df.withColumns(
        {
            name: lenient_cast(name, current_types[name], type_)
            for name, type_ in casts.items()
        }
    )


def union_batches(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing fields with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores ahead of expensive per-row processing.

    This is a no-op if the input already has enough partitions, as large inputs always do.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df

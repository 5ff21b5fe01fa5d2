"""Field discovery for JSON documents with an unknown schema."""

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    type(None): "null",
}


def count_leaf_fields(documents: DataFrame, json_col: str) -> DataFrame:
    """Replace each JSON array of objects in `json_col` with counts of its leaf fields.

    Returns one row per document, `field_path` and `json_type`, with `n_values`. Nested objects are
    traversed to any depth; nested arrays count as leaves. SQL cannot traverse an unknown depth in one
    pass, so this uses a Python UDF, which returns a few dozen counts per document instead of every leaf.
    """

    @F.arrow_udf(
        "array<struct<field_path: string, json_type: string, n_values: bigint>>"
    )
    def count_leaves(texts: pa.Array) -> pa.Array:
        leaf_type = pa.struct(
            {
                "field_path": pa.string(),
                "json_type": pa.string(),
                "n_values": pa.int64(),
            }
        )
        return pa.array(
            [list(_iter_leaf_counts(json.loads(text.as_py()))) for text in texts],
            pa.list_(leaf_type),
        )

    return documents.select("*", F.inline(count_leaves(json_col))).drop(json_col)


def _iter_leaf_counts(objects: list[dict]) -> Iterator[tuple[str, str, int]]:
    counts = Counter()
    stack = [("", fields) for fields in objects]
    while stack:
        prefix, fields = stack.pop()
        for key, value in fields.items():
            if isinstance(value, dict):
                stack.append((f"{prefix}{key}.", value))
            else:
                counts[prefix + key, JSON_TYPES[type(value)]] += 1
    for (path, json_type), n_values in counts.items():
        yield path.encode(errors="replace").decode(), json_type, n_values

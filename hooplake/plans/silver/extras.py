"""Schema evolution: propagate new source fields into the history table.

A stat record's *extras* are its non-null leaf fields that are not in the declared schema, named by
joining their paths with '_'. Arrays count as leaves. Extras are stored as strings (non-string values as
compact JSON), so inferred types cannot conflict between loads or change a row hash.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hooplake.functions.keys import KEY_SEPARATOR, quoted
from hooplake.operators.shape import field_paths
from hooplake.schemas import HISTORY_COLUMNS, STAT_RECORD_SCHEMA
from hooplake.sources.landing import scan_json
from hooplake.workspace import new_scratch_path

# Spark's schema inference skips empty JSON keys, so this placeholder replaces them until columns are named.
_EMPTY_KEY = "<empty key>"


def with_extras(records: DataFrame) -> tuple[DataFrame, list[str]]:
    """Replace the `json` column with an `extras` array and return the result with the sorted entry names.

    A single schema is inferred from all records. Names that collide with a history column are prefixed
    with 'extra_'. Paths whose names match case-insensitively share an entry, with their values concatenated.
    """
    records = records.withColumn(
        "json", F.regexp_replace("json", '(?<=[{,])"":', f'"{_EMPTY_KEY}":')
    )
    extras_schema = _get_undeclared_fields(
        _infer_schema(records), StructType.fromDDL(STAT_RECORD_SCHEMA)
    )
    # Access fields by position, since their names may differ only in case.
    positional_schema = _rename_fields_by_position(extras_schema)
    source_columns: dict[str, list[Column]] = defaultdict(list)
    for name, path in zip(
        _iter_column_names(extras_schema), field_paths(positional_schema), strict=True
    ):
        source_columns[name].append(
            reduce(lambda parent, field: parent[field], path, F.col("extras"))
        )
    extra_names = sorted(source_columns)
    values = (
        F.when(
            F.coalesce(*source_columns[n]).isNotNull(),
            F.concat_ws(KEY_SEPARATOR, *source_columns[n]),
        )
        for n in extra_names
    )
    parsed = records.withColumn(
        "extras", F.from_json("json", extras_schema).cast(positional_schema)
    ).drop("json")
    return (
        parsed.withColumn("extras", F.array(*values).cast("array<string>")),
        extra_names,
    )


def expand_extras(history_rows: DataFrame, extra_names: list[str]) -> DataFrame:
    """Expand the `extras` array into one column per entry and include the extras in `hashed`.

    Rows without extras keep their original hash.
    """
    extras_map = F.map_from_arrays(F.lit(extra_names).cast("array<string>"), "extras")
    non_null_extras = F.map_filter(extras_map, lambda _, value: value.isNotNull())
    row_hash = F.when(
        F.size(non_null_extras) > 0,
        F.sha2(F.concat("hashed", F.to_json(non_null_extras)), 256),
    ).otherwise(F.col("hashed"))
    extra_columns = (
        F.col("extras")[index].alias(name) for index, name in enumerate(extra_names)
    )
    return history_rows.withColumn("hashed", row_hash).select(
        *HISTORY_COLUMNS, *extra_columns
    )


def format_extras(history: DataFrame) -> Column:
    """Format a stored row's extras as name=value pairs sorted by name, or null if it has none."""
    extra_names = sorted(set(history.columns) - set(HISTORY_COLUMNS))
    pairs = (F.concat(F.lit(f"{name}="), F.col(quoted(name))) for name in extra_names)
    return F.nullif(F.concat_ws(KEY_SEPARATOR, *pairs), F.lit(""))


def _infer_schema(records: DataFrame) -> StructType:
    scratch_dir = new_scratch_path(records.sparkSession, "record-texts")
    records.select("json").write.text(scratch_dir)
    session = records.sparkSession.newSession()
    session.conf.set("spark.sql.caseSensitive", True)
    return StructType() if records.isEmpty() else scan_json(session, scratch_dir).schema


def _get_undeclared_fields(inferred: StructType, declared: StructType) -> StructType:
    """Return the fields of `inferred` that are missing from `declared`, with every leaf typed as a string."""
    fields = []
    for field in inferred:
        declared_type = (
            declared[field.name].dataType if field.name in declared.names else None
        )
        if isinstance(field.dataType, StructType):
            if nested_schema := _get_undeclared_fields(
                field.dataType,
                (
                    declared_type
                    if isinstance(declared_type, StructType)
                    else StructType()
                ),
            ):
                fields.append(StructField(field.name, nested_schema))
        elif declared_type is None:
            fields.append(StructField(field.name, StringType()))
    return StructType(fields)


def _rename_fields_by_position(schema: StructType) -> StructType:
    types = (
        (
            _rename_fields_by_position(f.dataType)
            if isinstance(f.dataType, StructType)
            else f.dataType
        )
        for f in schema
    )
    return StructType(
        [StructField(f"field{index}", type_) for index, type_ in enumerate(types)]
    )


def _iter_column_names(schema: StructType) -> Iterator[str]:
    canonical_names: dict[str, str] = {}
    for path in field_paths(schema):
        name = "_".join(path).replace(_EMPTY_KEY, "")
        name = f"extra_{name}" if not name or name.lower() in HISTORY_COLUMNS else name
        yield canonical_names.setdefault(name.lower(), name)

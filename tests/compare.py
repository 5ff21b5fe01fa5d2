"""Helpers for comparing Spark results with expected rows and with the reference SQL statements."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from hooplake.sources.inputs import INPUT_SCHEMAS
from hooplake.statements import build_statement


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_statement_to_pandas(data_dir: str, name: str):
    """Run the named SQL statement in DuckDB and return the result as a pandas DataFrame."""
    return connect_duckdb(data_dir).execute(build_statement(name)).df()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as sorted tuples, optionally selecting only `columns`."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(records) -> list[tuple]:
    def sort_key(row: tuple):
        non_floats = [
            (value is None, value)
            for value in row
            if not isinstance(value, float) and value is not None
        ]
        return (
            [value is None for value in row],
            non_floats,
            [value for value in row if isinstance(value, float)],
        )

    return sorted(records, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"\n{row}\nis not\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_statement(df: DataFrame, data_dir: str, name: str) -> None:
    result = connect_duckdb(data_dir).execute(build_statement(name))
    assert df.columns == [column[0] for column in result.description]
    assert_same_rows(map(tuple, df.collect()), result.fetchall())


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(wanted)
        )
    return type(actual) is type(wanted) and actual == wanted


def list_data_files(folder: str) -> set[Path]:
    """Recursively list the data files in `folder`. Every write produces new file names."""
    return set(Path(folder).rglob("part-*"))

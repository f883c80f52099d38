"""Helpers for comparing job output with reference SQL or expected rows, ignoring row order."""

import math
import os
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.sources.tables import HISTORY, LOCATIONS, RAW_MESSAGES, REPLIES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in (LOCATIONS, REPLIES, RAW_MESSAGES, HISTORY):
            path = table.path(data_dir)
            if os.path.exists(path):
                # Materialize the table: Parquet statistics exclude NaN, so predicate pushdown could skip NaN rows.
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create(table.name)
        return pa.table(connection.sql(sql).arrow())


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, with timestamps as naive UTC datetimes."""
    return list(
        zip(*(column.to_pylist() for column in _to_normalized_arrow(result).columns))
    )


def to_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps as naive UTC datetimes."""
    return _to_normalized_arrow(result).to_pylist()


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order. Floats are compared with a tolerance, and NaN equals NaN."""
    actual, expected = sorted(to_tuples(result), key=_row_sort_key), sorted(
        map(tuple, expected), key=_row_sort_key
    )
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual, expected)
        if not _values_match(got, wanted)
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, non-nested types and rows as the SQL query's output."""
    actual = _to_normalized_arrow(result)
    expected = _to_normalized_arrow(run_sql(sql, data_dir))
    assert actual.column_names == expected.column_names
    for got, wanted in zip(actual.schema, expected.schema):
        assert pa.types.is_nested(got.type) or (got.name, got.type) == (
            wanted.name,
            wanted.type,
        )
    assert_rows_equal(actual, to_tuples(expected))


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return pa.table(columns, names=table.column_names)


def _row_sort_key(row: tuple) -> tuple[str, str]:
    """Return a sort key with exact-valued columns first, so floating-point error cannot misalign rows."""
    exact_values = [None if isinstance(value, float | list) else value for value in row]
    return repr(exact_values), " ".join(
        f"{value + 0.0:.7g}" if isinstance(value, float) else "-" for value in row
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return got == wanted

"""Helpers for comparing job output with expected rows or with reference SQL run by DuckDB on the same files."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revpulse.crosscheck import load_statement


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame, or only the given columns, as sorted tuples with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def query(folder: Path | str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the folder's tables."""
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_matches_reference_sql(
    actual: DataFrame, name: str, folder: Path | str
) -> int:
    """Assert that the DataFrame matches the result of the named SQL statement, and return the row count."""
    expected = query(folder, load_statement(name))
    assert_same_rows(actual.toArrow(), expected)
    return expected.num_rows


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and tolerating floating-point error."""
    assert (
        actual.schema.names == expected.schema.names
    ), f"columns are {actual.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"types are {actual.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=1.5e-6,
                equal_nan=True,
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                    )
                ]
            )
        if not matches.all():
            index = int(matches.argmin())
            actual_row = actual.slice(index, 1).to_pylist()
            expected_row = expected.slice(index, 1).to_pylist()
            raise AssertionError(
                f"{field.name} differs in {(~matches).sum()} rows, first: {actual_row} instead of {expected_row}"
            )

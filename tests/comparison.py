"""Helpers for comparing a job's output with a DuckDB reference query over the same files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from toolcrib.model.schemas import COLUMN_TYPES


def run_sql(folder: Path | str, query: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``folder`` and return its rows."""
    return _execute_query(folder, query).to_pylist()


def _execute_query(folder: Path | str, query: str):
    with duckdb.connect() as connection:
        for table in COLUMN_TYPES:
            path = Path(folder) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(query).to_arrow_table()


def _row_sort_key(row: dict) -> str:
    return repr([value for value in row.values() if not isinstance(value, float)])


def _rows_match(left: dict, right: dict) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left.values(), right.values())
    )


def assert_matches_sql(actual_df: DataFrame, folder: Path | str, query: str) -> None:
    """Assert that the DataFrame matches the query result. Column order matters; row order does not."""
    expected = _execute_query(folder, query)
    assert expected.num_rows, "a comparison without rows shows nothing"
    assert actual_df.columns == expected.column_names
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_row_sort_key)
        for table in (actual_df.toArrow(), expected)
    )
    mismatch = next(
        ((a, b) for a, b in zip(actual_rows, expected_rows) if not _rows_match(a, b)),
        None,
    )
    assert mismatch is None, f"found {mismatch[0]}, expected {mismatch[1]}"
    assert len(actual_rows) == len(expected_rows)

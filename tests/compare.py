"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from wardledger.queries.statements import SQL_FOLDER, read_statements
from wardledger.sources.tables import TABLE_SCHEMAS


def _row_sort_key(row: Sequence) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, wanted {expected_row} ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched rows: {(actual_rows[len(expected_rows):] or expected_rows[len(actual_rows):])[:3]}"


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def compute_exact_metrics(query_name: str, data_dir: str) -> pd.DataFrame:
    """Compute the exact metrics used as ground truth for an approximate query."""
    columns, rows = run_sql(read_statements(SQL_FOLDER / "exact")[query_name], data_dir)
    return pd.DataFrame(rows, columns=columns)


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the result matches the reference SQL, which cannot derive ``provider_key`` and may omit it."""
    columns, expected = run_sql(statement, data_dir)
    if "provider_key" not in columns:
        result_df = result_df.drop("provider_key")
    assert result_df.columns == columns
    assert_rows_equal(result_df, expected)


@contextmanager
def started(
    check: Callable[..., None], request: pytest.FixtureRequest
) -> Iterator[dict[tuple, Future]]:
    """Submit ``check`` to a thread pool with the parameters of each selected test that uses the requesting fixture.

    Query planning dominates runtime on small tables, so running queries concurrently saves minutes.
    """
    tests = (test for test in request.session.items if test.module is request.module)
    cases = [
        tuple(test.callspec.params.values())
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(check, *case) for case in cases}
        pool.shutdown(cancel_futures=True)

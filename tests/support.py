"""Test helpers for collecting and comparing query results."""

import math
from collections import Counter
from pathlib import Path

import duckdb

from tripsieve.plans.statements import build_statement
from tripsieve.sources.dataset import TABLE_SCHEMAS


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df, key: str) -> dict:
    rows = collect_rows(df)
    assert (
        max(Counter(row[key] for row in rows).values(), default=1) == 1
    ), f"{key} is not unique"
    return {row[key]: row for row in rows}


def collect_column(df, column: str, order_by: str | None = None) -> list:
    return [
        row[column]
        for row in sorted(
            collect_rows(df),
            key=lambda row: _null_safe_sort_key(row[order_by or column]),
        )
    ]


def query_duckdb(data_dir: str, sql: str):
    with duckdb.connect() as connection:
        for table_name in (*TABLE_SCHEMAS, "forest_models", "forest_nodes"):
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, query_name: str) -> list[dict]:
    """Run one of the library's SQL files in DuckDB and return its rows."""
    return query_duckdb(data_dir, build_statement(query_name)).to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, tolerating floating-point differences due to summation order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_key), sorted(expected, key=_row_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        differences = {
            column: (actual_row[column], value)
            for column, value in expected_row.items()
            if not _values_match(actual_row[column], value)
        }
        assert not differences, f"{differences} in {actual_row}"


def within_sampling_error(observed: float, trials: int, probability: float) -> bool:
    """Return whether a binomial count is within five standard deviations of its expected value."""
    return abs(observed - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _null_safe_sort_key(value):
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _row_key(row: dict):
    values = [row[column] for column in sorted(row)]
    non_float_keys = [
        _null_safe_sort_key(None if isinstance(value, float) else value)
        for value in values
    ]
    return non_float_keys, [_null_safe_sort_key(value) for value in values]

"""Helpers for comparing query results regardless of row order."""

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = (
    "match_events",
    "event_messages",
    "players",
    "matches",
    "metric_samples",
    "metric_scrapes",
)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run ``statement`` in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries, with UTC timestamps regardless of the local time zone."""
    return _as_arrow(result).to_pylist()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given ``columns`` (all by default) as sorted tuples."""
    table = _as_arrow(result)
    sorted_table = _sort_table(table, columns or table.column_names)
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values are compared with a tolerance because summation order can vary.
    """
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    sort_columns = [
        name for name in actual.column_names if name not in double_columns
    ] + double_columns
    actual, expected = _sort_table(actual, sort_columns), _sort_table(
        expected, sort_columns
    )
    for name in sort_columns:
        actual_column = actual[name]
        expected_column = expected[name]
        if pa.types.is_floating(actual_column.type):
            is_equal = np.isclose(
                actual_column, expected_column, rtol=1e-9, atol=1e-12, equal_nan=True
            )
        else:
            is_equal = np.array(
                pc.equal(actual_column, expected_column).fill_null(True), dtype=bool
            )
        mismatches = np.flatnonzero(
            ~is_equal | (np.array(actual_column.is_null()) != expected_column.is_null())
        )[:3]
        assert (
            not mismatches.size
        ), f"{collect_records(actual.take(mismatches))} != {collect_records(expected.take(mismatches))}"


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return (name, type) pairs, ignoring the display time zone of timestamp columns."""
    return [(field.name, str(field.type).partition("=")[0]) for field in table.schema]


def _sort_table(table: pa.Table, columns: Sequence[str]) -> pa.Table:
    return table.select(list(columns)).sort_by(
        [(name, "ascending") for name in columns]
    )

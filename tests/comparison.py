"""Helpers for comparing a Spark result with a DuckDB query over the same data directory."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query).arrow())


def _normalize_timestamp(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [value for value in row if not isinstance(value, float | list)]
        return repr(exact_values), [
            f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
        ]

    return sorted(
        (tuple(map(_normalize_timestamp, row.values())) for row in table.to_pylist()),
        key=sort_key,
    )


def _values_match(a, b, tolerance: float = 1e-9) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        # Vectors are rounded to six decimals, and the two engines may round a borderline value differently.
        return len(a) == len(b) and all(
            _values_match(x, y, 1.1e-6) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame and the DuckDB query have the same columns, types and rows, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )

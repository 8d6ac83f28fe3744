"""Helpers for comparing a job's output with the result of its SQL spec."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.builders import make_input_table
from tillwatch.sources.inputs import INPUT_SCHEMAS, input_path
from tillwatch.specs import build_spec_sql


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(input_path(str(data_dir), name))
            if files := [path] if path.is_file() else list(path.glob("*.parquet")):
                connection.read_parquet(list(map(str, files))).create_view(name)
            else:
                connection.register(name, make_input_table(name, []))
        return pa.table(connection.sql(sql))


def assert_matches_spec(
    result_df: DataFrame, spec_name: str, data_dir: str | Path
) -> None:
    """Assert that the result has the same columns, types and rows as the named SQL spec."""
    assert_same_rows(result_df, run_sql(data_dir, build_spec_sql(spec_name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order, with a 1e-10 float tolerance."""
    actual = _strip_timezones(actual)
    expected = _strip_timezones(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        _to_sorted_records(actual), _to_sorted_records(expected)
    ):
        pairs = {name: (actual_row[name], expected_row[name]) for name in actual_row}
        mismatches = {
            name: pair for name, pair in pairs.items() if _values_differ(*pair)
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {actual_row}"


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries with naive UTC timestamps."""
    return _strip_timezones(data).to_pylist()


def collect_sorted_tuples(df: DataFrame, columns: str) -> list[tuple]:
    """Collect the space-separated ``columns`` as tuples, sorted ascending with nulls last."""
    rows = (tuple(row.values()) for row in collect_records(df.select(*columns.split())))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def values(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a mapping from ``key_col`` to ``value_col``. Keys must be unique."""
    return {key: row[value_col] for key, row in collect_by_key(df, key_col).items()}


def collect_by_key(data: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Collect rows as dictionaries indexed by ``key_cols``. Keys must be unique."""
    records = collect_records(data)
    records_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(map(row.get, key_cols)): row
        for row in records
    }
    assert len(records_by_key) == len(records)
    return records_by_key


def _strip_timezones(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_sorted_records(table: pa.Table) -> list[dict]:
    # Sort by float columns last so rounding errors cannot reorder otherwise distinct rows.
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields]).to_pylist()


def _values_differ(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return not math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual != expected

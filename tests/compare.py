"""Helpers for comparing Spark results with equivalent DuckDB queries."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from rosterlake.sources.tables import TABLE_SCHEMAS, table_path


def parametrize_tables(*names: str) -> pytest.MarkDecorator:
    """Parametrize a test over the named datasets, passed through the ``tables`` fixture."""
    return pytest.mark.parametrize("tables", names, indirect=True)


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(folder: str, sql: str, **dataframes: DataFrame) -> pa.Table:
    """Run ``sql`` in DuckDB on the tables in ``folder`` and ``dataframes``, registered by name."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(folder, name)}'"
            )
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    actual = result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in (*exact_cols, *float_cols)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_cols):
        for actual_row, expected_row in zip(
            *(table.select(exact_cols).to_pylist() for table in (actual, expected))
        ):
            assert actual_row == expected_row
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null())
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9
        )


def read_file_contents(folder: str) -> dict[str, str]:
    """Reconstruct file contents from the inbox tables in ``folder``, keyed by path."""
    sql = """SELECT file_path, coalesce(string_agg(line_text || chr(10), '' ORDER BY line_no), '')
        FROM inbox_files LEFT JOIN inbox_lines USING (file_id) GROUP BY ALL ORDER BY ALL"""
    return dict(zip(*run_sql(folder, sql).to_pydict().values()))

"""Helpers for comparing a Spark result with a SQL query result or another Spark result."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelcast.sources.schemas import SCHEMAS


def run_sql(query: str, input_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB, with the input tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by float columns cast to float32 so that rounding error does not reorder rows."""
    exact_columns = [
        name
        for name in table.column_names
        if not pa.types.is_floating(table[name].type)
    ]
    float_columns = [name for name in table.column_names if name not in exact_columns]
    sort_keys = {name: table[name] for name in exact_columns}
    sort_keys |= {
        name: table[name].cast(pa.float32(), safe=False) for name in float_columns
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point summation error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ], actual.schema
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"

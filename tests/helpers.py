"""Test helpers for comparing results and running the DuckDB reference queries."""

import csv
import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tenderfx.plans.duckdb_sql import load_sql


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first, so that floating-point error can only affect tie-breaking."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value + 0.0 for value in row if isinstance(value, float)]
    return non_floats + [
        f"{value:.{digits}e}" for digits in (7, 16) for value in floats
    ]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = to_arrow(result)
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table | list[tuple], expected: list[tuple]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point error."""
    actual = actual if isinstance(actual, list) else rows(actual)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same column names, types and rows."""
    actual = to_arrow(actual)
    expected = to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(rows(actual), rows(expected))


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(load_sql(query_name)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def read_csv_rows(csv_dir: Path | str) -> list[list[str]]:
    """Return the header, then the records of all CSV part files in file name order."""
    parts = [
        list(csv.reader(io.StringIO(p.read_text())))
        for p in sorted(Path(csv_dir).glob("*.csv"))
    ]
    return [parts[0][0], *(record for part in parts for record in part[1:])]


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

"""Helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Callable, Iterable, Sequence
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crivo.sources.archive import SCHEMAS

Record = Sequence[Any] | dict[str, Any]


def arrow_table(schema: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark: SparkSession, schema: str, records: Iterable[Record]) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or the name of an archive table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        arrow_table(schema, records), StructType.fromDDL(schema)
    )


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, preserving row order."""
    arrow = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow.columns)))


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in rows(df.select(column_fn(col("value"))))]


def run_sql(archive_path: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the archive tables registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{archive_path}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: Any, expected: Any, tolerance: float = 1e-9) -> None:
    """Assert that tables or lists of tuples match in any row order, with a tolerance for floats."""

    def sort_rows(table: Any) -> list[tuple]:
        records = table if isinstance(table, list) else rows(table)
        return sorted(records, key=lambda row: [_sort_key(value) for value in row])

    def values_match(left: Any, right: Any) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    if (
        isinstance(actual, pa.Table)
        and isinstance(expected, pa.Table)
        and _tables_equal(actual, expected)
    ):
        return
    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _tables_equal(left: pa.Table, right: pa.Table) -> bool:
    """Check exact equality, ignoring row order. Used as a fast path for large tables."""
    sort_keys = [(name, "ascending") for name in left.column_names]
    return left.sort_by(sort_keys).columns == right.sort_by(sort_keys).columns


def _sort_key(value: Any) -> tuple:
    return value is not None, round(value, 6) if isinstance(value, float) else value

"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
from functools import cache
from itertools import product

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starclean.schemas import TABLE_SCHEMAS
from starclean.sources.raw import table_path


@cache
def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return in_order(map(tuple, (df.select(*columns) if columns else df).collect()))


def in_order(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (value is not None, f"{value:.9e}" if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            (
                math.isclose(x, y, rel_tol=1e-12)
                if isinstance(x, float) and isinstance(y, float)
                else x == y
            )
            for x, y in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""

    def to_tuples(table: pa.Table):
        return zip(*(column.to_pylist() for column in table.columns))

    actual = df.toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def allowed_quartiles(values) -> list[set[float]]:
    """Return the candidate Q1 and Q3 values within the rank error tolerance of approximate quantiles."""
    sorted_values = sorted(value for value in values if value is not None)
    n = len(sorted_values)
    return [
        {
            value
            for rank, value in enumerate(sorted_values, start=1)
            if abs(rank - n * quantile) <= 0.0001 * n + 1
        }
        for quantile in (0.25, 0.75)
    ]


def assert_flags_fit_approximate_fences(facts: DataFrame) -> None:
    """Assert that ``is_deleted`` flags exactly the IQR outliers for some choice of allowed quartiles for both prices."""
    columns = (
        facts.select("buy_price", "sell_price", "is_deleted").toArrow().to_pydict()
    )

    def get_outlier_sets(prices):
        return {
            frozenset(
                i
                for i, price in enumerate(prices)
                if not q1 - margin <= price <= q3 + margin
            )
            for q1, q3 in product(*allowed_quartiles(prices))
            for margin in [1.5 * (q3 - q1)]
        }

    flagged_indices = {i for i, flag in enumerate(columns["is_deleted"]) if flag == 1}
    assert set(columns["is_deleted"]) <= {0, 1}
    candidates = product(
        get_outlier_sets(columns["buy_price"]), get_outlier_sets(columns["sell_price"])
    )
    assert any(
        buy_outliers | sell_outliers == flagged_indices
        for buy_outliers, sell_outliers in candidates
    )

"""Detect schema drift and conform DataFrames to a target schema."""

from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from starclean.schemas import TableSchema


class SchemaDrift(NamedTuple):
    """Missing and extra columns relative to the expected schema."""

    missing: list[str]
    extra: list[str]


def detect_schema_drift(
    actual_cols: Iterable[str], expected_cols: Iterable[str]
) -> SchemaDrift:
    """Compare actual and expected column names, ignoring order and case as Spark does."""
    actual, expected = (
        {name.lower(): name for name in names} for names in (actual_cols, expected_cols)
    )
    return SchemaDrift(
        [expected[key] for key in expected if key not in actual],
        [actual[key] for key in actual if key not in expected],
    )


def conform_to_schema(
    df: DataFrame,
    schema: TableSchema,
    defaults: Mapping[str, Any] | None = None,
    keep_extra: bool = False,
) -> DataFrame:
    """Select, cast and reorder columns to match ``schema``.

    If missing, ``is_deleted`` defaults to 0, ``is_delete`` is copied from ``is_deleted``, and any other
    column is null. ``defaults`` fills nulls. Extra columns are dropped, or placed last with ``keep_extra``.
    """
    drift = detect_schema_drift(df.columns, schema)

    def get_source_expr(name: str) -> str:
        if name not in drift.missing:
            return f"`{name}`"
        if name == "is_delete" and "is_deleted" in schema:
            return get_source_expr("is_deleted")
        return "0" if name == "is_deleted" else "NULL"

    cast_exprs = [
        f"CAST({get_source_expr(name)} AS {data_type}) AS `{name}`"
        for name, data_type in schema.items()
    ]
    conformed_df = df.selectExpr(
        *cast_exprs, *(f"`{name}`" for name in drift.extra if keep_extra)
    )
    return conformed_df.fillna(dict(defaults)) if defaults else conformed_df

"""Primary key, not-null and foreign key checks for the star schema, since file storage does not enforce them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starclean.operators.joins import lookup_join
from starclean.operators.staging import Staged, create_literal_df, stage, union_all
from starclean.schemas import FOREIGN_KEYS, NOT_NULL_COLUMNS
from starclean.session import run_concurrently

CHECK_SCHEMA = {"table_name": "string", "column_name": "string", "kind": "string"}

_PARENTS = {parent for keys in FOREIGN_KEYS.values() for parent in keys.values()}


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per constraint violation in the star schema, with the ``id`` of the violating row."""
    spark = next(iter(tables.values())).sparkSession
    id_counts = run_concurrently(
        spark, *(partial(_count_ids, name, table) for name, table in tables.items())
    )
    ids_by_table = dict(zip(tables, id_counts))
    return union_all(
        _count_table_violations(name, table, ids_by_table)
        for name, table in tables.items()
    )


def count_violations(violations_df: DataFrame) -> DataFrame:
    """Return the ``violations`` count for every star schema constraint, including 0 for those that pass."""
    checks = [(table, "id", "primary_key") for table in NOT_NULL_COLUMNS]
    checks += [
        (table, column, "not_null")
        for table, columns in NOT_NULL_COLUMNS.items()
        for column in columns
    ]
    checks += [
        (table, column, "foreign_key")
        for table, columns in FOREIGN_KEYS.items()
        for column in columns
    ]
    zero_counts_df = create_literal_df(
        violations_df.sparkSession, checks, CHECK_SCHEMA
    ).selectExpr("*", "0 AS failed")
    counts_df = violations_df.selectExpr(*CHECK_SCHEMA, "1 AS failed").union(
        zero_counts_df
    )
    return counts_df.groupBy(*CHECK_SCHEMA).agg(F.sum("failed").alias("violations"))


def _count_ids(name: str, table: DataFrame) -> Staged:
    """Stage row counts per ID: all IDs for a table referenced by a foreign key, otherwise only duplicates."""
    counts_df = table.filter("id IS NOT NULL").groupBy("id").count()
    return stage(
        counts_df if name in _PARENTS else counts_df.filter("count > 1"),
        repeated=expr("count_if(count > 1)"),
    )


def _count_table_violations(
    name: str, table: DataFrame, ids_by_table: Mapping[str, Staged]
) -> DataFrame:
    """Check all of a table's constraints in a single pass and return one row per violation."""
    foreign_keys = FOREIGN_KEYS.get(name, {})
    df = base_df = table.select(
        *dict.fromkeys([*NOT_NULL_COLUMNS[name], *foreign_keys])
    )
    join_ids = partial(lookup_join, spread_by=base_df.columns, census=base_df)

    violation_exprs = {
        (column, "not_null"): f"{column} IS NULL" for column in NOT_NULL_COLUMNS[name]
    }
    if ids_by_table[name].metrics["repeated"]:
        df = join_ids(df, ids_by_table[name].frame.filter("count > 1"), "id")
        violation_exprs["id", "primary_key"] = "count IS NOT NULL"
    for column, parent in foreign_keys.items():
        df = join_ids(
            df,
            ids_by_table[parent].select(f"id AS {column}", f"true AS has_{column}"),
            column,
        )
        violation_exprs[column, "foreign_key"] = (
            f"{column} IS NOT NULL AND has_{column} IS NULL"
        )

    stack_args = ", ".join(
        f"'{column}', '{kind}', {condition}"
        for (column, kind), condition in violation_exprs.items()
    )
    stack_expr = (
        f"stack({len(violation_exprs)}, {stack_args}) AS (column_name, kind, failed)"
    )
    invalid_df = df.filter(" OR ".join(violation_exprs.values())).selectExpr(
        f"'{name}' AS table_name", stack_expr, "id"
    )
    return invalid_df.filter("failed").drop("failed")

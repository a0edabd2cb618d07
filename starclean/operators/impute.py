"""Mode imputation for missing values. Ties are broken by choosing the smallest value."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, struct

from starclean.functions.text import null_if_placeholder
from starclean.operators.joins import lookup_join
from starclean.operators.staging import stage


class ImputationRule(NamedTuple):
    """Placeholders to treat as missing in a column, and the default for groups with no known values."""

    placeholders: Sequence[str]
    default: str


def impute_from_group(
    df: DataFrame, group_key: Column, rules: Mapping[str, ImputationRule]
) -> DataFrame:
    """Fill missing values with the group's mode and add ``<column>_filled`` flags. Null keys form their own group."""
    staged = stage(df)
    staged_df = staged.frame
    # Wrap the key in a struct to make the join null-safe: null struct fields compare as equal.
    normalized = staged_df.withColumns(
        {"_group": struct(group_key.alias("key"))}
        | {
            f"_known_{column}": null_if_placeholder(col(column), rule.placeholders)
            for column, rule in rules.items()
        }
    )
    value_counts = (
        normalized.unpivot(
            "_group", [f"_known_{column}" for column in rules], "attribute", "value"
        )
        .filter("value IS NOT NULL")
        .groupBy("_group", "attribute", "value")
        .count()
    )
    mode_template = "min_by(value, struct(-count, value)) FILTER (WHERE attribute = '_known_{0}') AS _mode_{0}"
    modes = value_counts.groupBy("_group").agg(
        *(expr(mode_template.format(column)) for column in rules)
    )
    imputed_columns = {
        c: coalesce(f"_known_{c}", f"_mode_{c}", lit(rule.default))
        for c, rule in rules.items()
    }
    imputed = lookup_join(normalized, staged.bounding(modes), "_group").withColumns(
        imputed_columns
    )
    return imputed.selectExpr(
        *staged_df.columns,
        *(f"_known_{column} IS NULL AS {column}_filled" for column in rules),
    )


def impute_from_table(df: DataFrame, column: str, default: str) -> DataFrame:
    """Fill a column's nulls with its table-wide mode, falling back to ``default``, and add an ``imputed`` flag."""
    value_counts = df.filter(isnotnull(column)).groupBy(column).count()
    mode = value_counts.agg(
        expr(f"min_by({column}, struct(-count, {column}))")
    ).scalar()
    return df.withColumns(
        {column: coalesce(column, mode, lit(default)), "imputed": isnull(column)}
    )

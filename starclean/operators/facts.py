"""Fact cleaning: incremental filters, null checks, deduplication, outlier detection and unit conversion."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, when

from starclean.domain import IQR_MULTIPLIER, LOOKBACK, STANDARD_UNIT, UNIT_FACTORS
from starclean.functions.attributes import unit_factor
from starclean.functions.dates import timestamp_ntz_literal
from starclean.operators.group_quartiles import (
    outside_fences_sql,
    exact_group_quartiles,
    unpivot_values,
)
from starclean.operators.joins import lookup_join
from starclean.operators.quartiles import Quartiles, any_outlier_sql, exact_quartiles
from starclean.operators.remap import Mappings, remap
from starclean.operators.staging import stage, store
from starclean.operators.versions import with_superseded_flag, get_latest_records
from starclean.schemas import BUSINESS_KEY, PRICE_COLUMNS, VERSION_ORDER

# Columns that must be non-null in clean facts, and in raw facts processed by the in-place jobs.
REQUIRED_COLUMNS = (*PRICE_COLUMNS, "recorded_at")
IN_PLACE_REQUIRED_COLUMNS = (*PRICE_COLUMNS, "time_id")
SOFT_DELETE_COLUMNS = ("is_deleted", "is_delete")


def is_in_lookback_window(
    watermark: datetime, lookback: timedelta = LOOKBACK
) -> Column:
    """Return a predicate for facts recorded at or after ``watermark - lookback``."""
    return col("recorded_at") >= timestamp_ntz_literal(watermark - lookback)


def is_after_watermark(watermark: datetime) -> Column:
    """Return a predicate for facts recorded strictly after the watermark."""
    return col("recorded_at") > timestamp_ntz_literal(watermark)


def get_max_recorded_at(facts: DataFrame) -> datetime | None:
    """Return the latest ``recorded_at``, or None if there are no non-null values."""
    return facts.agg(F.max("recorded_at")).first()[0]


def has_missing_values(required_columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return a predicate for rows with a null in any required column."""
    return expr(" OR ".join(f"{column} IS NULL" for column in required_columns))


def drop_incomplete(
    facts: DataFrame, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop facts with a null in any required column."""
    return facts.filter(~has_missing_values(required_columns))


def soft_delete(
    facts: DataFrame, condition: str, flag_columns: Sequence[str] = SOFT_DELETE_COLUMNS
) -> DataFrame:
    """Set the flag columns to 1 where the SQL condition holds. Existing flags are never cleared."""
    return facts.withColumns(
        {flag: expr(f"if({condition}, 1, {flag})") for flag in flag_columns}
    )


def flag_incomplete(
    facts: DataFrame,
    scope: Column,
    required_columns: Sequence[str] = IN_PLACE_REQUIRED_COLUMNS,
) -> DataFrame:
    """Soft-delete facts in ``scope`` that lack a required value, and add an ``incomplete`` flag."""
    return soft_delete(
        facts.withColumn(
            "incomplete", scope.eqNullSafe(True) & has_missing_values(required_columns)
        ),
        "incomplete",
    )


def flag_superseded(facts: DataFrame, scope: Column) -> DataFrame:
    """Soft-delete all but the latest version of each quote in ``scope``, and add a ``superseded`` flag."""
    return soft_delete(with_superseded_flag(facts, scope), "superseded")


def flag_outliers(
    facts: DataFrame,
    quartiles: Mapping[str, Quartiles],
    scope: Column,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Set ``is_deleted`` on outliers in ``scope``, and add a ``<column>_outlier`` flag for each column."""
    outlier_flags = {
        f"{column}_outlier": scope.eqNullSafe(True)
        & expr(stats.outside_sql(column, iqr_multiplier))
        for column, stats in quartiles.items()
    }
    return soft_delete(
        facts.withColumns(outlier_flags), " OR ".join(outlier_flags), ["is_deleted"]
    )


def outlier_flag_sql(
    quartiles: Mapping[str, Quartiles], iqr_multiplier: float = IQR_MULTIPLIER
) -> str:
    """Return SQL that recomputes ``is_deleted`` as 1 for outliers and 0 otherwise, ignoring its current value."""
    return f"int({any_outlier_sql(quartiles, iqr_multiplier)})"


def flag_group_outliers(
    facts: DataFrame,
    group_keys: Sequence[str],
    columns: Sequence[str] = PRICE_COLUMNS,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Add a ``<column>_outlier`` flag for each column, based on the exact quartiles of the row's group."""
    quartiles = exact_group_quartiles(
        unpivot_values(facts, group_keys, columns, "_column"), [*group_keys, "_column"]
    )
    pivoted_quartiles = quartiles.groupBy(*group_keys).agg(
        *(
            expr(f"max(if(_column = '{c}', {q}, NULL)) AS _{c}_{q}")
            for c in columns
            for q in ("q1", "q3")
        )
    )
    outlier_flags = (
        "coalesce({} OR {}, false) AS {}_outlier".format(
            *outside_fences_sql(c, f"_{c}_q1", f"_{c}_q3", iqr_multiplier), c
        )
        for c in columns
    )
    return lookup_join(facts, pivoted_quartiles, group_keys).selectExpr(
        *facts.columns, *outlier_flags
    )


def convert_prices(
    facts: DataFrame, factors: Mapping[str, float] = UNIT_FACTORS
) -> DataFrame:
    """Convert prices in known units to the standard unit, and flag those rows as ``comparable``."""
    converted_columns = {
        column: expr(f"{column} * coalesce(_factor, 1)") for column in PRICE_COLUMNS
    } | {
        "unit": when(isnotnull("_factor"), STANDARD_UNIT).otherwise(col("unit")),
        "comparable": isnotnull("_factor"),
    }
    return (
        facts.withColumn("_factor", unit_factor(col("unit"), factors))
        .withColumns(converted_columns)
        .drop("_factor")
    )


def get_current_quotes(
    facts: DataFrame, mappings: Mappings, drop_incomplete_first: bool = False
) -> DataFrame:
    """Remap keys, deduplicate to the latest version of each quote, and drop incomplete rows.

    By default, a quote is dropped if its latest version is incomplete. With ``drop_incomplete_first``,
    it falls back to its latest complete version.
    """
    candidates = drop_incomplete(facts) if drop_incomplete_first else facts
    return drop_incomplete(get_latest_records(remap(candidates, mappings)))


def get_valid_quotes(facts: DataFrame, mappings: Mappings) -> DataFrame:
    """Return current quotes without price outliers, using exact IQR fences over all current quotes."""
    current_quotes = store(get_current_quotes(facts, mappings))
    return current_quotes.filter(
        f"NOT {any_outlier_sql(exact_quartiles(current_quotes, PRICE_COLUMNS))}"
    )


def _cleaning_outcome(latest_quotes: DataFrame) -> Column:
    """Classify a quote's latest version as incomplete, outlier or valid, using fences from ``latest_quotes``."""
    is_outlier = expr(
        any_outlier_sql(exact_quartiles(drop_incomplete(latest_quotes), PRICE_COLUMNS))
    )
    return (
        when(has_missing_values(), "incomplete")
        .when(is_outlier, "outlier")
        .otherwise("valid")
    )


def audit_rows(facts: DataFrame, mappings: Mappings) -> DataFrame:
    """Return each remapped fact with its cleaning ``outcome`` and the id of its latest version (``winner_id``)."""
    remapped = remap(
        facts.select(*BUSINESS_KEY, *VERSION_ORDER, *PRICE_COLUMNS), mappings
    )
    latest_quotes = store(get_latest_records(remapped, count_as="versions"))
    duplicate_keys = latest_quotes.filter("versions > 1").selectExpr(
        *BUSINESS_KEY, "id AS winner_id"
    )
    joined = lookup_join(remapped, duplicate_keys, BUSINESS_KEY).withColumn(
        "winner_id", coalesce("winner_id", "id")
    )
    return joined.withColumn(
        "outcome",
        when(expr("winner_id != id"), "superseded").otherwise(
            _cleaning_outcome(latest_quotes)
        ),
    )


def count_outcomes(facts: DataFrame, type_mapping: DataFrame) -> DataFrame:
    """For each source, count the facts with a remapped ``type_id`` and the facts in each cleaning outcome."""
    mapping = stage(type_mapping)
    remapped = remap(
        facts.select(*BUSINESS_KEY, *VERSION_ORDER, *PRICE_COLUMNS),
        {"type_id": mapping},
    )
    latest_quotes = store(
        get_latest_records(remapped, count_as="versions").select(
            "source_id", "versions", *REQUIRED_COLUMNS
        )
    )
    count_exprs = (
        "sum(versions) AS raw_rows",
        "sum(versions - 1) AS superseded",
        "count_if(outcome = 'incomplete') AS incomplete",
        "count_if(outcome = 'outlier') AS outliers",
        "count_if(outcome = 'valid') AS valid",
    )
    outcome_counts = (
        latest_quotes.withColumn("outcome", _cleaning_outcome(latest_quotes))
        .groupBy("source_id")
        .agg(*map(expr, count_exprs))
    )
    type_counts = facts.groupBy("source_id", col("type_id").alias("old_id")).count()
    remapped_types = lookup_join(
        type_counts, mapping, "old_id", "left_semi", spread_by=["source_id"]
    )
    remapped_counts = remapped_types.groupBy("source_id").agg(
        F.sum("count").alias("repointed")
    )
    columns = (
        "source_id",
        "raw_rows",
        "repointed",
        "superseded",
        "incomplete",
        "outliers",
        "valid",
    )
    return (
        outcome_counts.join(remapped_counts, "source_id", "left")
        .fillna({"repointed": 0})
        .select(*columns)
    )

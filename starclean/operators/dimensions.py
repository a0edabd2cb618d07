"""Dimension table maintenance: upserts, patches and surrogate key assignment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, year

from starclean.functions.dates import calendar_parts
from starclean.operators.sequences import with_consecutive_ids
from starclean.operators.staging import materialize

_NUMBERING_BUCKETS = 1_024


def union_distinct(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union by column name and drop exact duplicates."""
    return stored.unionByName(incoming, allowMissingColumns=True).distinct()


def upsert(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return all incoming rows plus the stored rows that have no match on ``keys``."""
    unmatched_df = stored.join(incoming.select(*keys), list(keys), "left_anti").select(
        *stored.columns
    )
    return unmatched_df.unionByName(incoming, allowMissingColumns=True)


def classify_upsert_actions(
    stored: DataFrame, incoming: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Label each ``id`` from either input with its ``action``: inserted, kept, unchanged or updated."""
    struct_expr = f"struct({', '.join(attributes)})"
    joined_df = stored.selectExpr("id", f"{struct_expr} AS old").join(
        incoming.selectExpr("id", f"{struct_expr} AS new"), "id", "full"
    )
    return joined_df.selectExpr(
        "id",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
            WHEN old = new THEN 'unchanged' ELSE 'updated' END AS action""",
    )


def apply_patches(
    dim_df: DataFrame, patches_df: DataFrame, overwrite: bool = False
) -> DataFrame:
    """Apply partial updates, given as one row per ``id`` where null means no change.

    Only null values are filled unless ``overwrite`` is set. ``patched_cells`` counts the changes per row.
    """
    patch_cols = [column for column in patches_df.columns if column != "id"]
    joined_df = dim_df.join(
        patches_df.select("id", struct(*patch_cols).alias("_patch")), "id", "left"
    )
    patch_exprs = {
        c: f"coalesce(_patch.{c}, {c})" if overwrite else f"coalesce({c}, _patch.{c})"
        for c in patch_cols
    }
    change_count_expr = " + ".join(
        f"int({expr} IS DISTINCT FROM {column})" for column, expr in patch_exprs.items()
    )
    select_exprs = (
        f"{patch_exprs.get(column, column)} AS {column}" for column in dim_df.columns
    )
    return joined_df.selectExpr(*select_exprs, f"{change_count_expr} AS patched_cells")


def assign_surrogate_keys(
    keys_df: DataFrame,
    dim_df: DataFrame,
    natural_key: Column,
    bucket: Column | None = None,
) -> DataFrame:
    """Assign a surrogate key to each row of ``keys_df``, whose ``key`` column must be unique.

    ``natural_key`` derives the same key from a dimension row. ``known_id`` is the smallest matching ID,
    and ``id`` is either that or a new ID above the dimension's current maximum. New IDs are ordered by
    ``bucket`` and then by key. The default bucket is a hash, which distributes ID generation evenly.
    """
    existing_df = dim_df.groupBy(natural_key.alias("key")).agg(
        F.min("id").alias("known_id")
    )
    joined_df = materialize(keys_df.join(existing_df, "key", "left"))
    max_id = dim_df.agg(F.expr("coalesce(max(id), 0)")).first()[0]
    bucket = (
        F.expr(f"pmod(xxhash64(key), {_NUMBERING_BUCKETS})")
        if bucket is None
        else bucket
    )
    new_df = with_consecutive_ids(
        joined_df.filter("known_id IS NULL"), bucket, ["key"], "id", max_id
    )
    return materialize(
        joined_df.filter("known_id IS NOT NULL")
        .withColumn("id", col("known_id"))
        .unionByName(new_df)
    )


def assign_date_keys(days_df: DataFrame, time_dim_df: DataFrame) -> DataFrame:
    """Assign time dimension surrogate keys to distinct dates. New dates get IDs in chronological order."""
    return assign_surrogate_keys(
        days_df.toDF("key"), time_dim_df, F.expr("date(date_time)"), year("key")
    )


def build_new_time_rows(date_keys_df: DataFrame) -> DataFrame:
    """Build rows for the dates that are not yet in the time dimension."""
    date_parts = calendar_parts(col("key"))
    return date_keys_df.filter("known_id IS NULL").select(
        "id", *(part.alias(name) for name, part in date_parts.items())
    )

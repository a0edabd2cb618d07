"""Deduplicate and upsert versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    xxhash64,
)

from starclean.operators.joins import get_broadcast_threshold
from starclean.operators.staging import stage
from starclean.schemas import BUSINESS_KEY, VERSION_ORDER

_SORT_BITS = {"time_id": 12, "source_id": 8, "type_id": 24, "location_id": 19}


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str] = BUSINESS_KEY,
    order_by: Sequence[str] = VERSION_ORDER,
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest record for each key according to ``order_by``; nulls sort lowest.

    Partial aggregation reduces each key to one row per task before the shuffle, however many
    versions it has. ``count_as`` adds a column with the number of versions.
    """
    value_columns = [name for name in df.columns if name not in keys]
    counts = [count("*").alias(count_as)] if count_as else []
    grouped = df.groupBy(_sort_prefix(df, keys), *keys)
    latest = grouped.agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_winner"), *counts
    )
    columns = [
        f"`{name}`" if name in keys else f"_winner.`{name}`" for name in df.columns
    ]
    return latest.selectExpr(*columns, *([count_as] if count_as else []))


def _sort_prefix(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a numeric sort prefix from the key columns.

    Spark sorts for ``max_by``, and its sort is fastest when the first column is a number that distinguishes keys.
    For quotes, the prefix packs the low bits of their ids, time first. Rows in this order compress well.
    """
    if dict(df.select(*keys).dtypes) != dict.fromkeys(_SORT_BITS, "bigint"):
        return xxhash64(*keys)
    packed_key = "0L"
    for key, bits in _SORT_BITS.items():
        packed_key = (
            f"shiftleft({packed_key}, {bits}) | (coalesce({key}, 0) & {2**bits - 1})"
        )
    return expr(packed_key)


def upsert_latest(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str] = BUSINESS_KEY
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, keeping the latest record for each key.

    ``existing`` must already have one row per key. If the incoming key hashes fit within the
    broadcast threshold, existing rows with no matching hash are neither sorted nor shuffled.
    """
    key_hash = xxhash64(
        *(col(key).cast(existing.schema[key].dataType) for key in keys)
    ).alias("_key_hash")
    incoming_hashes = stage(incoming.select(key_hash))
    if incoming_hashes.bytes > get_broadcast_threshold(existing.sparkSession):
        return get_latest_records(existing.unionByName(incoming), keys)
    unmatched, matched = (
        existing.select("*", key_hash)
        .join(broadcast(incoming_hashes.frame), "_key_hash", how)
        .drop("_key_hash")
        for how in ("left_anti", "left_semi")
    )
    return unmatched.unionByName(
        get_latest_records(matched.unionByName(incoming), keys)
    )


def with_superseded_flag(
    df: DataFrame,
    scope: Column,
    keys: Sequence[str] = BUSINESS_KEY,
    order_by: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Add a ``superseded`` flag that is true when both the row and a newer version satisfy ``scope``.

    The latest records are joined back on ``id``, which is unique, so a key with many versions causes
    no skew. Rows outside the scope are passed through without a shuffle.
    """
    in_scope = df.filter(scope)
    out_of_scope = df.filter(~scope.eqNullSafe(True))
    versions = in_scope.select(*dict.fromkeys([*keys, *order_by, "id"]))
    latest_ids = get_latest_records(versions, keys, order_by).selectExpr(
        "id", "true AS _current"
    )
    flagged = in_scope.join(latest_ids, "id", "left").selectExpr(
        *df.columns, "_current IS NULL AS superseded"
    )
    return flagged.unionByName(out_of_scope.withColumn("superseded", lit(False)))


def with_merge_action(
    before: DataFrame, after: DataFrame, keys: Sequence[str] = BUSINESS_KEY
) -> DataFrame:
    """Add an ``action`` column that labels each row of the merged table as inserted, updated or unchanged."""
    existing = before.selectExpr(*keys, "id AS _stored_id")
    action = "CASE WHEN _stored_id IS NULL THEN 'inserted' WHEN _stored_id = id THEN 'unchanged' ELSE 'updated' END"
    return after.join(existing, list(keys), "left").selectExpr(
        *after.columns, f"{action} AS action"
    )

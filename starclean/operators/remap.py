"""Foreign key remapping. A mapping is a DataFrame of ``old_id`` and ``new_id``, unique on ``old_id``."""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, xxhash64

from starclean.operators.digests import checksum, compute_digest
from starclean.operators.joins import lookup_join
from starclean.operators.staging import Staged, stage

Mappings = Mapping[str, DataFrame | Staged]

# The fact table foreign key that each dimension's saved mapping applies to.
MAPPED_KEYS = {"type": "type_id", "location": "location_id"}


def build_mapping(dim_df: DataFrame, target_col: str = "canonical_id") -> DataFrame:
    """Build the mapping from a dimension's ids to ``target_col``, excluding identity entries."""
    return dim_df.filter(f"id != {target_col}").selectExpr(
        "id AS old_id", f"{target_col} AS new_id"
    )


def stage_mapping(mapping: DataFrame) -> Staged:
    """Stage a mapping with its checksum so that ``mapping_version`` can avoid an extra scan."""
    return stage(mapping, checksum=checksum(xxhash64(*mapping.columns)))


def mapping_version(mappings: Mappings) -> str:
    """Return a version hash that changes whenever any of the mappings changes."""

    def get_digest(mapping: DataFrame | Staged) -> str:
        if isinstance(mapping, Staged):
            return mapping.metrics.get("checksum") or compute_digest(mapping.frame)
        return compute_digest(mapping)

    return hashlib.sha256(
        repr([(key, get_digest(mappings[key])) for key in sorted(mappings)]).encode()
    ).hexdigest()


def find_regrouped_ids(old_mapping: DataFrame, new_mapping: DataFrame) -> Staged:
    """Return the canonical ``id`` of each old or new group whose membership differs between two mappings.

    The ``splits`` metric indicates whether any old group was split.
    """
    member_ids = (
        old_mapping.union(new_mapping)
        .selectExpr("explode(array(old_id, new_id)) AS old_id")
        .distinct()
    )
    joined = member_ids.join(old_mapping.toDF("old_id", "was"), "old_id", "left").join(
        new_mapping, "old_id", "left"
    )
    transitions = joined.selectExpr(
        "coalesce(was, old_id) AS was", "coalesce(new_id, old_id) AS now"
    ).distinct()
    endpoints = transitions.selectExpr(
        "was != now AS is_move", "stack(2, was, 1, now, 0) AS (id, exits)"
    )
    groups = endpoints.groupBy("id").agg(
        bool_or("is_move").alias("is_regrouped"), F.sum("exits").alias("exits")
    )
    return stage(
        groups.filter("is_regrouped"), splits=expr("count_if(exits > 1) > 0")
    ).select("id")


def split_saved_mappings(id_mapping: DataFrame) -> dict[str, Staged]:
    """Split the saved id mapping table into one mapping per foreign key column."""
    staged = stage_mapping(id_mapping)

    def select_mapping(dim_name: str) -> Staged:
        return staged.narrowed(
            lambda df: df.filter(f"dim_name = '{dim_name}'").select("old_id", "new_id")
        )

    return {
        column: select_mapping(dim_name) for dim_name, column in MAPPED_KEYS.items()
    }


def remap(
    df: DataFrame,
    mappings: Mappings,
    spread_by: Sequence[str] = ("id",),
    census: DataFrame | None = None,
) -> DataFrame:
    """Apply each column's mapping once (not transitively), preserving unmapped ids and the row count.

    See ``lookup_join`` for ``spread_by`` and ``census``.
    """
    result = df
    census = df if census is None else census
    for column, mapping in mappings.items():
        result = lookup_join(
            result,
            _rename_join_key(mapping, column),
            column,
            spread_by=spread_by,
            census=census,
        )
        result = result.withColumn(column, coalesce("_new_id", column)).select(
            *df.columns
        )
    return result


def _rename_join_key(mapping: DataFrame | Staged, join_key: str) -> Staged:
    staged = mapping if isinstance(mapping, Staged) else stage(mapping)
    return staged.select(f"old_id AS {join_key}", "new_id AS _new_id")


def remap_and_flag(
    df: DataFrame, mappings: Mappings, census: DataFrame | None = None
) -> DataFrame:
    """Apply ``remap`` and add a ``moved`` flag indicating whether any of the row's mapped keys changed."""
    keys_sql = f"array({', '.join(mappings)})"
    remapped = remap(
        df.selectExpr("*", f"{keys_sql} AS _before"), mappings, census=census
    )
    return remapped.selectExpr(*df.columns, f"{keys_sql} != _before AS moved")


def remap_impact(facts: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Count the fact rows that would be remapped, per entry (``fact_rows``) and per dimension (``total_rows``)."""
    stack_args = ", ".join(
        f"'{dim_name}', {column}" for dim_name, column in MAPPED_KEYS.items()
    )
    references = facts.selectExpr(
        f"stack({len(MAPPED_KEYS)}, {stack_args}) AS (dim_name, old_id)"
    )
    counts = (
        id_mapping.filter(col("dim_name").isin(*MAPPED_KEYS))
        .join(
            references.groupBy("dim_name", "old_id").count(),
            ["dim_name", "old_id"],
            "left",
        )
        .selectExpr("dim_name", "old_id", "new_id", "coalesce(count, 0) AS fact_rows")
    )
    sum_exprs = {
        name: expr(f"coalesce(sum(if(dim_name = '{name}', fact_rows, 0)), 0)")
        for name in MAPPED_KEYS
    }
    impact = stage(counts, **sum_exprs)
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {total}L" for name, total in impact.metrics.items()
    )
    return impact.frame.selectExpr(
        "*", f"CASE dim_name {when_clauses} END AS total_rows"
    )

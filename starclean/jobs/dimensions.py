"""Cleans and publishes the location and product dimensions for the daily and streaming jobs.

Each table stores a digest of its inputs in its metadata. An unchanged dimension therefore costs
one scan and no similarity join, and an interrupted run repeats only its unfinished steps.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from starclean.errors import RowCountMismatchError
from starclean.operators.digests import compute_digest
from starclean.operators.dimensions import upsert
from starclean.operators.quality import MIN_PERCENT_REMAINING, merge_checks
from starclean.operators.remap import build_mapping, stage_mapping
from starclean.operators.resolve import clean_types, resolve_locations
from starclean.operators.staging import Staged, stage
from starclean.schemas import TYPE_ATTRIBUTES
from starclean.session import run_concurrently
from starclean.sources.publish import Outcome, publish_guarded
from starclean.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CLEAN_LOCATIONS = "location_dim_clean"
CLEAN_TYPES = "type_dim_clean"


# Snapshot tags for before and after each dimension's cleaning step, and the columns of the "after" snapshot.
STEP_TAGS = {
    "location_dim": ("before_loc_norm", "after_loc_norm"),
    "type_dim": ("before_type_enrich", "after_type_enrich"),
}
_AFTER_STEP = {
    "location_dim": ("canonical_id AS id", "city", "region"),
    "type_dim": (
        "id",
        "type_name",
        "enriched.purity",
        "enriched.category",
        "enriched.brand",
    ),
}


def refresh_dimensions(
    warehouse: Warehouse,
    merge_types: bool = False,
    one_row_per_id: bool = False,
    snapshots: bool = False,
) -> dict[str, Staged]:
    """Refresh both clean dimensions concurrently and return the id mapping for each fact foreign key."""

    def refresh_dimension(name: str, refresh_fn: Callable[[], DataFrame]) -> Staged:
        mapping_task = partial(stage_mapping, build_mapping(refresh_fn()))
        snapshot_tasks = (
            build_snapshot_tasks(warehouse, name, warehouse.raw(name))
            if snapshots
            else []
        )
        return run_concurrently(warehouse.spark, mapping_task, *snapshot_tasks)[0]

    location_mapping, type_mapping = run_concurrently(
        warehouse.spark,
        partial(
            refresh_dimension, "location_dim", partial(refresh_locations, warehouse)
        ),
        partial(
            refresh_dimension,
            "type_dim",
            partial(refresh_types, warehouse, merge_types, one_row_per_id),
        ),
    )
    return {"location_id": location_mapping, "type_id": type_mapping}


def build_snapshot_tasks(
    warehouse: Warehouse, name: str, dimension_df: DataFrame
) -> list[Callable[[], int]]:
    """Return tasks that snapshot a dimension before and after cleaning. It must already be resolved."""
    cleaned_df = (
        warehouse.table(f"{name}_resolved")
        .read()
        .selectExpr(*_AFTER_STEP[name])
        .distinct()
    )
    tagged_dfs = zip(STEP_TAGS[name], (dimension_df, cleaned_df))
    return [partial(warehouse.snapshots.save, df, name, tag) for tag, df in tagged_dfs]


def refresh_locations(warehouse: Warehouse) -> DataFrame:
    """Upsert every location alias into the clean table under its canonical id, and return the resolved rows."""
    resolved_df, input_digest = get_or_build_resolved_table(
        warehouse, "location_dim", warehouse.raw("location_dim"), resolve_locations
    )
    table = warehouse.table(CLEAN_LOCATIONS)
    if table.note("inputs") != input_digest:
        aliases_df = resolved_df.selectExpr(*_AFTER_STEP["location_dim"])
        table.replace(
            (
                upsert_location_aliases(table.read(), aliases_df)
                if table.exists()
                else aliases_df.distinct()
            ),
            inputs=input_digest,
        )
    return resolved_df


def upsert_location_aliases(existing_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Upsert aliases by (city, region), replacing any existing rows that map the same alias to another id."""
    keyed_dfs = (
        df.withColumn("spelling", struct("city", "region"))
        for df in (existing_df, aliases_df.distinct())
    )
    return upsert(*keyed_dfs, keys=["spelling"]).drop("spelling")


def refresh_types(
    warehouse: Warehouse, merge: bool = False, one_row_per_id: bool = False
) -> DataFrame:
    """Upsert the cleaned products into the clean table and return them with their canonical ids.

    With ``merge``, duplicates are remapped to their canonical id and all distinct variants are retained.
    ``one_row_per_id`` keeps only the canonical row and treats a null brand as an empty string.
    """
    raw_df = warehouse.raw("type_dim")
    types_df, input_digest = get_or_build_resolved_table(
        warehouse, "type_dim", raw_df, clean_types, null_brand_as_empty=one_row_per_id
    )
    if not merge:
        types_df = types_df.withColumn("canonical_id", col("id"))
    table = warehouse.table(CLEAN_TYPES)
    input_digest = f"{input_digest} merge={merge}"
    if table.note("inputs") == input_digest:
        return types_df

    members_df = types_df.filter("id = canonical_id") if one_row_per_id else types_df
    output_df = members_df.selectExpr("canonical_id AS id", *TYPE_ATTRIBUTES)
    if merge:
        merged = stage(output_df.distinct())
        _check_merge(
            *types_df.selectExpr("count(*)", "count_if(id != canonical_id)").first(),
            merged.rows,
            one_row_per_id,
        )
        output_df = merged.frame
    if table.exists():
        output_df = output_df.unionByName(
            table.read().join(types_df.select("id"), "id", "left_anti")
        )
    outcome = publish_guarded(table, output_df, raw_df, inputs=input_digest)
    if outcome in (Outcome.FAILED, Outcome.REFUSED_COLUMNS):
        raise RuntimeError(f"the clean products were not published: {outcome}")
    return types_df


def get_or_build_resolved_table(
    warehouse: Warehouse,
    name: str,
    dimension_df: DataFrame,
    clean_fn: Callable[..., DataFrame],
    **options: bool,
) -> tuple[DataFrame, str]:
    """Return ``clean_fn(dimension_df, rules_df)``, cached in ``<name>_resolved``, and a digest of its inputs.

    The table is rebuilt only if the inputs have changed.
    """
    dimension_df = warehouse.settled(dimension_df)
    rules_df = warehouse.settled(warehouse.raw("match_rules"))
    input_digest = f"{compute_digest(dimension_df, rules_df)} {options}"
    table = warehouse.table(f"{name}_resolved")
    if table.note("inputs") != input_digest:
        table.replace(clean_fn(dimension_df, rules_df, **options), inputs=input_digest)
    return table.read(), input_digest


def _check_merge(
    input_count: int, remapped_count: int, remaining_count: int, must_reconcile: bool
) -> None:
    failed_checks = {
        name
        for name, _, _, passed in merge_checks(
            input_count, remapped_count, remaining_count
        )
        if not passed
    }
    if "shrinkage" in failed_checks:
        log.warning(
            "fewer than %d%% of the product rows remain: %d of %d",
            MIN_PERCENT_REMAINING,
            remaining_count,
            input_count,
        )
    if must_reconcile and input_count and failed_checks - {"shrinkage"}:
        raise RowCountMismatchError(
            f"merging {remapped_count} of {input_count} products left {remaining_count}"
        )

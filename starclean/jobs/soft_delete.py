"""Daily in-place job that repairs a writable copy of the tables, using soft deletes instead of removing rows."""

import logging
from datetime import datetime, timedelta
from enum import StrEnum
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, lit

from starclean.domain import DAILY_JOB, LOOKBACK
from starclean.errors import RowCountMismatchError
from starclean.functions.attributes import standard_unit
from starclean.jobs.dimensions import get_or_build_resolved_table, build_snapshot_tasks
from starclean.operators import facts as steps
from starclean.operators.conform import conform_to_schema
from starclean.operators.dimensions import upsert
from starclean.operators.quartiles import Quartiles, exact_quartiles
from starclean.operators.remap import (
    Mappings,
    build_mapping,
    mapping_version,
    remap,
    remap_and_flag,
    stage_mapping,
)
from starclean.operators.resolve import (
    clean_types,
    resolve_locations,
    soft_delete_merged,
)
from starclean.operators.staging import Staged, stage
from starclean.schemas import CLEANED_TABLES, PRICE_COLUMNS, TYPE_DIM_SCHEMA
from starclean.session import run_concurrently
from starclean.sources.formats import CSV
from starclean.sources.tables import partition_by_quote_time
from starclean.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FILLED_TYPES = "filled_types"
_FILLED_COLUMNS = (
    "purity_before",
    "purity AS purity_after",
    "category_before",
    "category AS category_after",
)


class TypeMergeMode(StrEnum):
    """How products are matched when merging their facts: not at all, exactly, or by fuzzy name match."""

    NONE = "none"
    EXACT = "exact"
    FUZZY = "fuzzy"


class SoftDeleteReport(NamedTuple):
    facts_rewritten: int
    newest_read: datetime | None


def run_soft_delete(
    warehouse: Warehouse,
    merge_types: TypeMergeMode = TypeMergeMode.NONE,
    *,
    job_name: str = DAILY_JOB,
    lookback: timedelta = LOOKBACK,
    snapshots: bool = True,
) -> SoftDeleteReport:
    """Clean the products, remap the foreign keys of all facts, and flag invalid facts in the lookback window.

    Repairs are applied to the copies in the output folder. These are initialised from the raw tables, and each
    run first appends any missing raw rows. Products are always cleaned from their raw rows, so a reloaded
    product is merged immediately and no brand is rewritten twice. Every step is idempotent and the
    watermark advances last, so an interrupted run can be completed by rerunning it.
    """
    spark = warehouse.spark
    window = steps.is_in_lookback_window(warehouse.marks.get(job_name), lookback)
    _append_new_rows(warehouse, "type_dim", recent=lit(True))
    _append_new_rows(warehouse, "price_fact", recent=window | isnull("recorded_at"))
    tables = {name: warehouse.current(name) for name in CLEANED_TABLES}
    facts_df = tables["price_fact"]

    def make_snapshot_tasks(tag: str) -> list:
        table_names = CLEANED_TABLES if snapshots else ()
        save = warehouse.snapshots.save
        return [
            partial(
                save,
                warehouse.current(name),
                name,
                tag,
                compressed=name == "price_fact",
            )
            for name in table_names
        ]

    location_mapping, type_mapping, quartiles, max_recorded_at, *_ = run_concurrently(
        spark,
        partial(_stage_location_mapping, warehouse, tables["location_dim"], snapshots),
        partial(_update_types, warehouse, merge_types, snapshots),
        partial(exact_quartiles, facts_df.filter(window), PRICE_COLUMNS),
        partial(steps.get_max_recorded_at, facts_df.filter(window)),
        *make_snapshot_tasks("before"),
    )
    rewritten_count = _update_facts(
        warehouse,
        facts_df,
        {"location_id": location_mapping, "type_id": type_mapping},
        window,
        quartiles,
    )
    run_concurrently(
        spark,
        partial(warehouse.marks.advance, [job_name], max_recorded_at),
        *make_snapshot_tasks("final"),
    )
    log.info(
        "rewrote %d facts; the newest fact read is from %s",
        rewritten_count,
        max_recorded_at,
    )
    return SoftDeleteReport(rewritten_count, max_recorded_at)


def repair_facts(
    facts_df: DataFrame,
    mappings: Mappings,
    window: Column,
    quartiles: dict[str, Quartiles],
) -> DataFrame:
    """Remap foreign keys and standardise units for all facts, then flag invalid or superseded ones in the window."""
    remapped_df = remap(facts_df, mappings).withColumn(
        "unit", standard_unit(col("unit"))
    )
    flagged_df = steps.flag_outliers(
        steps.flag_incomplete(remapped_df, window), quartiles, window
    )
    return steps.flag_superseded(flagged_df.select(*facts_df.columns), window).select(
        *facts_df.columns
    )


def _append_new_rows(warehouse: Warehouse, name: str, recent: Column) -> None:
    """Append raw rows missing from the writable copy: those above its max id, and any others matching ``recent``."""
    table = warehouse.table(name)
    if not table.exists():
        return
    existing_df = table.read()
    raw_df = warehouse.raw(name)
    max_id = existing_df.agg(F.max("id")).first()[0]
    candidates_df = (
        raw_df if max_id is None else raw_df.filter(recent | (col("id") > max_id))
    )
    staged = stage(
        candidates_df.join(existing_df.filter(recent).select("id"), "id", "left_anti")
    )
    if staged.rows:
        table.append(conform_to_schema(staged.frame, dict(existing_df.dtypes)))


def _stage_location_mapping(
    warehouse: Warehouse, locations: DataFrame, snapshots: bool
) -> Staged:
    resolved_df, _ = get_or_build_resolved_table(
        warehouse, "location_dim", locations, resolve_locations
    )
    snapshot_tasks = (
        build_snapshot_tasks(warehouse, "location_dim", locations) if snapshots else []
    )
    return run_concurrently(
        warehouse.spark,
        partial(stage_mapping, build_mapping(resolved_df)),
        *snapshot_tasks,
    )[0]


def _update_types(
    warehouse: Warehouse, merge_types: TypeMergeMode, snapshots: bool
) -> Staged:
    """Upsert cleaned raw products into the copy, report those with imputed attributes, and return the id mapping."""
    raw_df = warehouse.settled(warehouse.raw("type_dim"))
    table = warehouse.table("type_dim")
    cleaned_df, _ = get_or_build_resolved_table(
        warehouse, "type_dim", raw_df, clean_types, keep_invalid_purity=True
    )
    target_id_col = {
        TypeMergeMode.NONE: "id",
        TypeMergeMode.EXACT: "canonical_id",
        TypeMergeMode.FUZZY: "leader_id",
    }[merge_types]
    if merge_types == TypeMergeMode.EXACT:
        updates_df = soft_delete_merged(cleaned_df).select(
            *TYPE_DIM_SCHEMA, "is_deleted"
        )
    elif "is_deleted" in (existing_df := warehouse.current("type_dim")).columns:
        updates_df = cleaned_df.select(*TYPE_DIM_SCHEMA).join(
            existing_df.select("id", "is_deleted"), "id", "left"
        )
    else:
        updates_df = cleaned_df.select(*TYPE_DIM_SCHEMA)
    originals_df = raw_df.selectExpr(
        "id", "purity AS purity_before", "category AS category_before"
    )
    with_originals_df = cleaned_df.filter("purity_filled OR category_filled").join(
        originals_df, "id"
    )
    filled_df = with_originals_df.selectExpr("id", "type_name", *_FILLED_COLUMNS)
    mapping, filled_count, *_ = run_concurrently(
        warehouse.spark,
        partial(stage_mapping, build_mapping(cleaned_df, target_id_col)),
        partial(warehouse.table(FILLED_TYPES, file_format=CSV).replace, filled_df),
        partial(table.merge, updates_df, upsert),
        *(build_snapshot_tasks(warehouse, "type_dim", raw_df) if snapshots else []),
    )
    log.info(
        "filled attributes of %d products and merged %d", filled_count, mapping.rows
    )
    return mapping


def _update_facts(
    warehouse: Warehouse,
    facts_df: DataFrame,
    mappings: Mappings,
    window: Column,
    quartiles: dict[str, Quartiles],
) -> int:
    """Rewrite the partitions containing facts that are in the window or have a stale foreign key or unit.

    If the mappings are unchanged, only facts that may have been ingested since the last run can be stale.
    """
    table = warehouse.table("price_fact", partition_by_quote_time(warehouse.spark))
    affected_partitions = None
    version = mapping_version(mappings)
    max_id = table.note("greatest_id")
    if table.exists():
        if table.note("mappings") == version and max_id is not None:
            facts_df = facts_df.filter(
                window | isnull("recorded_at") | (col("id") > max_id)
            )
        is_affected = (
            window | col("moved") | (col("unit") != standard_unit(col("unit")))
        )
        affected_partitions = table.partition_sizes(
            remap_and_flag(facts_df, mappings).filter(is_affected)
        )
        facts_df = table.read(affected_partitions)
    with table.draft(
        repair_facts(facts_df, mappings, window, quartiles), affected_partitions
    ) as draft:
        expected_count, max_id = facts_df.agg(
            count("*"), greatest(F.max("id"), lit(max_id))
        ).first()
        if draft.rows_written != expected_count:
            raise RowCountMismatchError(
                f"repairing turned {expected_count} facts into {draft.rows_written}"
            )
        draft.notes.update(mappings=version, greatest_id=max_id)
    return draft.rows_written

"""Merges dimension members by saving the id mapping and remapping the fact table's foreign keys."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from starclean.jobs.dimensions import CLEAN_TYPES
from starclean.operators.remap import build_mapping, remap
from starclean.operators.resolve import deduplicate_dimension, with_canonical_id
from starclean.operators.staging import Staged, materialize
from starclean.schemas import TYPE_DIM_SCHEMA
from starclean.session import run_concurrently
from starclean.sources.warehouse import Warehouse


def publish_merge(warehouse: Warehouse, foreign_key: str, mapping: Staged) -> DataFrame:
    """Save the mapping as ``<foreign_key>_merges``, and publish and return the remapped writable facts.

    The facts are published only if their row count is unchanged.
    """
    facts_df = warehouse.current("price_fact")
    _, remapped_df = run_concurrently(
        warehouse.spark,
        partial(warehouse.table(f"{foreign_key}_merges").replace, mapping.frame),
        lambda: warehouse.publish(
            "price_fact",
            remap(facts_df, {foreign_key: mapping}),
            expected_rows=facts_df.count(),
        ),
    )
    return remapped_df


def with_fact_counts(
    dimension_df: DataFrame, facts_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Add ``fact_rows``, the number of facts that reference each dimension row through ``foreign_key``."""
    counts_df = facts_df.groupBy(col(foreign_key).alias("id")).agg(
        count("*").alias("fact_rows")
    )
    return dimension_df.join(counts_df, "id", "left").fillna({"fact_rows": 0})


def publish_deduplicated_types(warehouse: Warehouse) -> DataFrame:
    """Publish one row per distinct product, provided the row count reconciles with the id mapping.

    The returned rows include ``members``, the size of each duplicate group.
    """
    types_df = warehouse.current("type_dim").fillna({"brand": ""})
    deduplicated_df, input_count, remapped_count = run_concurrently(
        warehouse.spark,
        partial(materialize, deduplicate_dimension(types_df)),
        types_df.count,
        lambda: build_mapping(with_canonical_id(types_df)).count(),
    )
    warehouse.table(CLEAN_TYPES).replace(
        deduplicated_df.select(*TYPE_DIM_SCHEMA),
        expected_rows=input_count - remapped_count,
    )
    return deduplicated_df

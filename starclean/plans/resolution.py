"""Queries that clean and deduplicate the location and product dimensions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from starclean.jobs.dimensions import CLEAN_TYPES
from starclean.jobs.merge_members import (
    publish_deduplicated_types,
    publish_merge,
    with_fact_counts,
)
from starclean.operators import resolve
from starclean.operators.dimensions import upsert
from starclean.operators.quality import attribute_changes
from starclean.operators.remap import build_mapping, remap
from starclean.operators.staging import materialize, stage
from starclean.plans.attributes import (
    STANDARD_BRAND_SQL,
    filled_types_sql,
    purity_sql,
    title_sql,
    token_key_sql,
)
from starclean.plans.facts import DUPLICATE_TYPES_SQL, SAME_TYPE_SQL, remapped_sql
from starclean.plans.matching import (
    CITY_LEADERS_SQL,
    PRODUCT_LEADERS_SQL,
    leaders_sql,
    token_scores_sql,
)
from starclean.schemas import TYPE_DIM_SCHEMA
from starclean.sources.raw import read_table, read_tables
from starclean.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def resolve_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a canonical id to each group of matching locations and remap the facts to it."""
    locations = materialize(
        resolve.resolve_locations(
            *read_tables(spark, data_dir, "location_dim", "match_rules")
        )
    )
    facts = publish_merge(
        Warehouse(spark, data_dir, output_dir),
        "location_id",
        stage(build_mapping(locations)),
    )
    return with_fact_counts(locations, facts, "location_id")


RESOLVE_LOCATIONS_SQL = f"""
    WITH resolved AS MATERIALIZED ({CITY_LEADERS_SQL}), facts AS ({remapped_sql(location_id="FROM resolved")})
    SELECT l.*, leader_id AS canonical_id, (SELECT count(*) FROM facts WHERE location_id = l.id) AS fact_rows
    FROM location_dim l JOIN resolved USING (id)"""


def enrich_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing purities and categories from similar products and upsert into the clean product dimension."""
    fill_counts = {
        column: count_if(f"{column}_filled") for column in resolve.TYPE_IMPUTATION_RULES
    }
    enriched = stage(
        resolve.enrich_types(*read_tables(spark, data_dir, "type_dim", "match_rules")),
        **fill_counts,
    )
    Warehouse(spark, data_dir, output_dir).table(CLEAN_TYPES).merge(
        enriched.frame.select(*TYPE_DIM_SCHEMA), upsert
    )
    log.info("filled %(purity)d purities and %(category)d categories", enriched.metrics)
    return enriched.frame.drop("leader_id")


ENRICH_TYPES_SQL = filled_types_sql(
    f"(SELECT *, leader_id AS grp FROM type_dim JOIN ({PRODUCT_LEADERS_SQL}) USING (id))"
)


def canonicalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all spelling variants of each product category to one title-cased label."""
    return resolve.label_categories(
        read_table(spark, data_dir, "type_dim").select("id", "category")
    )


def _labels_sql(types: str) -> str:
    return f"""
        WITH spelt AS MATERIALIZED (SELECT id, category, {token_key_sql("category")} AS name FROM {types}),
        keys AS MATERIALIZED (SELECT min(id) AS id, name FROM spelt WHERE name != '' GROUP BY name),
        named AS (
            SELECT name, first(name) OVER (PARTITION BY leader_id ORDER BY length(name), id) AS shortest
            FROM keys JOIN ({leaders_sql("keys", token_scores_sql("keys"))}) USING (id))
        SELECT id, category, nullif({title_sql("shortest")}, '') AS label FROM spelt LEFT JOIN named USING (name)"""


CANONICALIZE_CATEGORY_SQL = _labels_sql("type_dim")


def clean_type_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the enriched, standardized product dimension and return each row with its canonical id."""
    cleaned = materialize(
        resolve.clean_types(*read_tables(spark, data_dir, "type_dim", "match_rules"))
    )
    Warehouse(spark, data_dir, output_dir).table(CLEAN_TYPES).replace(
        cleaned.select(*TYPE_DIM_SCHEMA)
    )
    return cleaned.select(*TYPE_DIM_SCHEMA, "canonical_id")


def clean_types_sql(invalid_purity: str = "NULL", brand: str = "brand") -> str:
    return f"""
        WITH enriched AS MATERIALIZED ({ENRICH_TYPES_SQL}),
        standard AS (
            SELECT id, type_name, coalesce({purity_sql("purity")}, {invalid_purity}) AS purity, label AS category,
                {brand} AS brand
            FROM enriched JOIN ({_labels_sql("enriched")}) USING (id))
        SELECT * REPLACE ({STANDARD_BRAND_SQL} AS brand)
        FROM (SELECT *, min(id) OVER ({SAME_TYPE_SQL}) AS canonical_id FROM standard)"""


def fresh_mappings_sql(**options: str) -> dict[str, str]:
    """Build SQL for the id mappings produced by cleaning the product and location dimensions."""
    return {
        "type_id": f"SELECT id, canonical_id FROM ({clean_types_sql(**options)})",
        "location_id": CITY_LEADERS_SQL,
    }


CLEAN_TYPE_DIMENSION_SQL = clean_types_sql()


def type_cleaning_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the product attribute values imputed, rewritten or set to null during dimension cleaning."""
    types, rules = read_tables(spark, data_dir, "type_dim", "match_rules")
    return attribute_changes(
        types, resolve.clean_types(types, rules), ("purity", "category", "brand")
    )


TYPE_CLEANING_METRICS_SQL = f"""
    SELECT attribute, count(*) FILTER (old IS NULL AND new IS NOT NULL) AS filled,
        count(*) FILTER (old IS NOT NULL AND new IS NULL) AS nulled, count(*) FILTER (old != new) AS rewritten,
        count(*) FILTER (old IS NOT DISTINCT FROM new) AS unchanged,
        count(DISTINCT old) AS distinct_before, count(DISTINCT new) AS distinct_after
    FROM (SELECT unnest(['purity', 'category', 'brand']) AS attribute,
              unnest([b.purity, b.category, b.brand]) AS old, unnest([a.purity, a.category, a.brand]) AS new
          FROM type_dim b JOIN ({CLEAN_TYPE_DIMENSION_SQL}) a USING (id))
    GROUP BY attribute"""


def merge_types_fuzzy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remap facts to one product per cluster of similar names, leaving the dimension unchanged."""
    facts, types, rules = read_tables(
        spark, data_dir, "price_fact", "type_dim", "match_rules"
    )
    mapping = stage(build_mapping(resolve.group_types(types, rules), "leader_id"))
    publish_merge(Warehouse(spark, data_dir, output_dir), "type_id", mapping)
    remapped = remap(
        facts.selectExpr("id", "type_id AS old_type_id", "type_id"),
        {"type_id": mapping},
    )
    return remapped.selectExpr("*", "type_id != old_type_id AS moved")


MERGE_TYPES_FUZZY_SQL = f"""
    SELECT id, old_type_id, type_id, type_id != old_type_id AS moved
    FROM ({remapped_sql("(SELECT *, type_id AS old_type_id FROM price_fact)", type_id=PRODUCT_LEADERS_SQL)})"""


def merge_types_exact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate products by remapping their facts, then soft-deleting the duplicates."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    types = resolve.soft_delete_merged(
        resolve.with_canonical_id(warehouse.raw("type_dim"))
    )
    facts = publish_merge(warehouse, "type_id", stage(build_mapping(types)))
    return with_fact_counts(
        warehouse.publish("type_dim_merged", types), facts, "type_id"
    )


MERGE_TYPES_EXACT_SQL = f"""
    WITH facts AS ({remapped_sql(type_id=DUPLICATE_TYPES_SQL)})
    SELECT t.*, canonical_id, (canonical_id != id)::INTEGER AS is_deleted,
        (SELECT count(*) FROM facts WHERE type_id = t.id) AS fact_rows
    FROM type_dim t JOIN ({DUPLICATE_TYPES_SQL}) USING (id)"""


def collapse_duplicate_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the product dimension with one row for each distinct product."""
    return publish_deduplicated_types(Warehouse(spark, data_dir, output_dir))


COLLAPSE_DUPLICATE_TYPES_SQL = f"""
    SELECT *, count(*) OVER ({SAME_TYPE_SQL}) AS members
    FROM (SELECT * REPLACE (coalesce(brand, '') AS brand) FROM type_dim) QUALIFY id = min(id) OVER ({SAME_TYPE_SQL})"""

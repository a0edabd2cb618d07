"""Entity resolution and cleaning for the location and product dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lower, min_by, struct

from starclean import domain
from starclean.functions.attributes import standard_brand, standard_purity
from starclean.functions.text import match_key, title_case, token_sort_key
from starclean.operators.conform import conform_to_schema
from starclean.operators.impute import ImputationRule, impute_from_group
from starclean.operators.joins import lookup_join
from starclean.operators.similarity.matching import NameMatcher, with_leader
from starclean.operators.similarity.names import distinct_names
from starclean.operators.staging import materialize
from starclean.schemas import TYPE_ATTRIBUTES, TYPE_DIM_SCHEMA

TYPE_IMPUTATION_RULES = {
    "purity": ImputationRule(domain.PLACEHOLDERS, domain.DEFAULT_PURITY),
    "category": ImputationRule(domain.CATEGORY_PLACEHOLDERS, domain.DEFAULT_CATEGORY),
}


def resolve_locations(
    locations: DataFrame,
    rules: DataFrame | None,
    cosine: float = domain.CITY_COSINE_THRESHOLD,
    keep_apart: Sequence[str] = (),
) -> DataFrame:
    """Add ``canonical_id``, the smallest id in each cluster of matching city names.

    Regions are ignored, so even cities named ``Unknown`` are all merged. Rows whose city is one of the
    lowercase values in ``keep_apart`` are excluded from matching and keep their own id.
    """
    is_excluded = match_key("city").isin(*keep_apart).eqNullSafe(True)
    clustered = with_leader(
        locations.filter(~is_excluded), lower("city"), rules, cosine
    )
    resolved = clustered.unionByName(
        locations.filter(is_excluded).withColumn("leader_id", col("id"))
    )
    return resolved.withColumnRenamed("leader_id", "canonical_id")


def group_types(
    types: DataFrame,
    rules: DataFrame | None,
    cosine: float = domain.PRODUCT_COSINE_THRESHOLD,
) -> DataFrame:
    """Cluster products by name similarity and add ``leader_id``, the smallest id in each cluster."""
    return with_leader(types, lower("type_name"), rules, cosine)


def enrich_types(
    types: DataFrame,
    rules: DataFrame | None,
    cosine: float = domain.PRODUCT_COSINE_THRESHOLD,
) -> DataFrame:
    """Impute missing purity and category values from products with similar names.

    Adds ``leader_id``, ``purity_filled`` and ``category_filled``.
    """
    return impute_from_group(
        group_types(types, rules, cosine), col("leader_id"), TYPE_IMPUTATION_RULES
    )


def label_categories(types: DataFrame) -> DataFrame:
    """Add ``label``, a canonical title-cased name shared by all spelling variants of a category.

    Variants are normalised to token-sorted keys, which are clustered by token-set score. Each
    cluster is labelled with its shortest key, with ties broken by the smallest id.
    """
    keyed = types.withColumn("_key", token_sort_key("category"))
    keys = distinct_names(keyed.filter("_key != ''"), col("_key"))
    followers = NameMatcher.build(keys, rules=None, cosine=None).followers()
    grouped = keys.frame.join(followers, "first_id", "left").withColumn(
        "group", coalesce("leader_id", "first_id")
    )
    shortest_key = expr("min_by(name, struct(length(name), first_id))")
    labels = keys.bounding(
        grouped.groupBy("group").agg(title_case(shortest_key).alias("label"))
    )
    label_lookup = lookup_join(
        grouped, labels, "group", spread_by=["first_id"]
    ).selectExpr("name AS _key", "label")
    return lookup_join(keyed, label_lookup, "_key").select(*types.columns, "label")


def _duplicate_key(attributes: Sequence[str]) -> Column:
    """Build a deduplication key that ignores case and padding. Using a struct makes comparisons null-safe."""
    return struct(
        *(match_key(attribute).alias(attribute) for attribute in attributes)
    ).alias("_duplicate_key")


def with_canonical_id(
    dim_df: DataFrame, attributes: Sequence[str] = TYPE_ATTRIBUTES
) -> DataFrame:
    """Add ``canonical_id``, the smallest id among rows with the same normalised attributes."""
    keyed = dim_df.select("*", _duplicate_key(attributes))
    groups = keyed.groupBy("_duplicate_key").agg(
        expr("min(id) AS _smallest"), expr("count(*) AS _members")
    )
    joined = lookup_join(
        keyed, groups.filter("_members > 1").drop("_members"), "_duplicate_key"
    )
    return joined.selectExpr(*dim_df.columns, "coalesce(_smallest, id) AS canonical_id")


def deduplicate_dimension(
    dim_df: DataFrame, attributes: Sequence[str] = TYPE_ATTRIBUTES
) -> DataFrame:
    """Deduplicate on normalised attributes, keeping the smallest id and adding the group size as ``members``."""
    groups = dim_df.groupBy(_duplicate_key(attributes)).agg(
        min_by(struct(*dim_df.columns), "id").alias("first"),
        count("*").alias("members"),
    )
    return groups.select("first.*", "members")


def soft_delete_merged(dim_df: DataFrame) -> DataFrame:
    """Set ``is_deleted`` on the rows that were merged into another ``canonical_id``."""
    existing_flag = "is_deleted" if "is_deleted" in dim_df.columns else "0"
    return dim_df.withColumn(
        "is_deleted", expr(f"if(id != canonical_id, 1, {existing_flag})")
    )


def clean_types(
    types: DataFrame,
    rules: DataFrame | None,
    keep_invalid_purity: bool = False,
    null_brand_as_empty: bool = False,
) -> DataFrame:
    """Run the full cleaning pipeline on the product dimension, returning one row per input row.

    Attributes are enriched, purity and category are standardised, and the resulting duplicates
    share a ``canonical_id``. Brands are standardised last, so duplicate detection uses their raw
    values. The columns added by ``enrich_types`` are kept, and ``enriched`` holds a snapshot of the
    attributes after that step. The ``brand`` column is optional.
    """
    enriched = materialize(
        enrich_types(conform_to_schema(types, TYPE_DIM_SCHEMA, keep_extra=True), rules)
    )
    cleaned = label_categories(
        enriched.withColumn("enriched", struct("purity", "category", "brand"))
    ).withColumns(
        {
            "purity": standard_purity("purity", keep_invalid_purity),
            "category": col("label"),
        }
    )
    if null_brand_as_empty:
        cleaned = cleaned.fillna({"brand": ""})
    return with_canonical_id(cleaned.drop("label")).withColumn(
        "brand", standard_brand("brand")
    )

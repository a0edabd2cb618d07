"""Queries that normalize or impute individual attributes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starclean.domain import CATEGORY_PLACEHOLDERS, PURITY_PLACEHOLDERS, STANDARD_UNIT
from starclean.functions import text
from starclean.functions.attributes import (
    standard_brand,
    standard_purity,
    standard_unit,
)
from starclean.functions.numbers import coerce_id
from starclean.operators.conform import detect_schema_drift, conform_to_schema
from starclean.operators.facts import (
    IN_PLACE_REQUIRED_COLUMNS,
    convert_prices,
    drop_incomplete,
)
from starclean.operators.impute import impute_from_group, impute_from_table
from starclean.operators.resolve import TYPE_IMPUTATION_RULES
from starclean.operators.staging import evaluate_once
from starclean.schemas import CLEAN_TYPE_DIM_SCHEMA, PRICE_COLUMNS
from starclean.sources.raw import read_table

log = logging.getLogger(__name__)

WHITE_SPACE_SQL = r"[\t-\r\x{85}\p{Z}]"


def stripped_sql(value: str) -> str:
    return (
        f"regexp_replace({value}, '^{WHITE_SPACE_SQL}+|{WHITE_SPACE_SQL}+$', '', 'g')"
    )


def folded_sql(value: str) -> str:
    return f"strip_accents(lower({stripped_sql(value)}))"


def token_key_sql(value: str) -> str:
    tokens = (
        f"list_sort([lower(t) FOR t IN regexp_extract_all({value}, '[A-Za-z0-9]+')])"
    )
    return f"CASE WHEN {value} IS NOT NULL THEN coalesce(array_to_string({tokens}, ' '), '') END"


def title_sql(value: str) -> str:
    segments = f"regexp_extract_all({value}, '[a-z]+|[^a-z]+')"
    return (
        f"coalesce(array_to_string([upper(p[1]) || p[2:] FOR p IN {segments}], ''), '')"
    )


def purity_sql(value: str) -> str:
    normalized = f"replace(replace(replace({value}, '%', ''), ' ', ''), ',', '.')"
    number = f"TRY_CAST(regexp_extract({normalized}, '[0-9.]+') AS DOUBLE)"
    return f"CASE WHEN {number} > 0 AND {number} <= 100 THEN printf('%.2f', {number}) || '%' END"


def filled_types_sql(relation: str) -> str:
    """Build SQL that imputes product purity and category with the group mode. ``relation`` needs a ``grp`` column."""
    mode = "(SELECT {0} FROM known o WHERE o.grp IS NOT DISTINCT FROM known.grp AND {0} IS NOT NULL"
    mode += " GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1)"
    return f"""
        WITH known AS (
            SELECT *,
                if(lower({stripped_sql("purity")}) IN ('', 'unknown', 'nan', 'none'), NULL, purity) AS p,
                if(lower({stripped_sql("category")}) IN ('', 'unknown', 'nan', 'none', 'other'), NULL, category) AS c
            FROM {relation})
        SELECT id, type_name, coalesce(p, {mode.format("o.p")}, '99.99%') AS purity,
            coalesce(c, {mode.format("o.c")}, 'Gold bar') AS category, brand,
            p IS NULL AS purity_filled, c IS NULL AS category_filled
        FROM known"""


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build accent-insensitive comparison keys for city names."""
    keys = text.fold_accents("city").alias("folded"), text.rule_key("city").alias(
        "rule_key"
    )
    return read_table(spark, data_dir, "location_dim").select("id", "city", *keys)


FOLD_ACCENTS_SQL = f"""
    SELECT id, city, {folded_sql("city")} AS folded, replace(folded, 'đ', 'd') AS rule_key FROM location_dim"""


def category_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct category value with its token-sort key, title-cased form and row count."""
    category_counts = (
        read_table(spark, data_dir, "type_dim")
        .filter("category IS NOT NULL")
        .groupBy("category")
        .count()
    )
    return category_counts.withColumn(
        "token_key", text.token_sort_key("category")
    ).select(
        "category",
        "token_key",
        text.title_case("token_key").alias("title"),
        col("count").alias("row_count"),
    )


CATEGORY_KEYS_SQL = f"""
    SELECT category, token_key, {title_sql("token_key")} AS title, row_count
    FROM (SELECT category, {token_key_sql("category")} AS token_key, count(*) AS row_count
          FROM type_dim WHERE category IS NOT NULL GROUP BY category)"""


def null_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace placeholder values in the product dimension with nulls."""
    placeholders = {"purity": PURITY_PLACEHOLDERS, "category": CATEGORY_PLACEHOLDERS}
    return read_table(spark, data_dir, "type_dim").withColumns(
        {
            column: text.null_if_placeholder(col(column), values)
            for column, values in placeholders.items()
        }
    )


NULL_PLACEHOLDERS_SQL = f"""
    SELECT * REPLACE (
        if(lower({stripped_sql("purity")}) IN ('', 'unknown', 'unk', 'nan', 'none'), NULL, purity) AS purity,
        if(lower({stripped_sql("category")}) IN ('', 'unknown', 'nan', 'none', 'other'), NULL, category) AS category)
    FROM type_dim"""


def normalize_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize free-text purity to a percentage with two decimals.

    Invalid values become null in ``purity_clean`` and are preserved in ``purity_kept``.
    """
    purities = read_table(spark, data_dir, "type_dim").select(
        "id",
        "purity",
        standard_purity("purity").alias("purity_clean"),
        standard_purity("purity", keep_invalid=True).alias("purity_kept"),
    )
    counts = purities.selectExpr(
        "count_if(purity != purity_clean)", "count(purity) - count(purity_clean)"
    ).first()
    log.info("%d purities were rewritten and %d are invalid", *counts)
    return purities


NORMALIZE_PURITY_SQL = f"""
    SELECT id, purity, {purity_sql("purity")} AS purity_clean, coalesce(purity_clean, purity) AS purity_kept
    FROM type_dim"""


def normalize_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize brand names and flag those that changed."""
    brands = read_table(spark, data_dir, "type_dim").select(
        "id", "brand", standard_brand("brand").alias("brand_clean")
    )
    return brands.selectExpr("*", "brand IS DISTINCT FROM brand_clean AS changed")


STANDARD_BRAND_SQL = "upper(trim(replace(replace(brand, '.', ''), 'VÀNG ', ''), ' '))"
NORMALIZE_BRAND_SQL = f"""
    SELECT id, brand, {STANDARD_BRAND_SQL} AS brand_clean, brand IS DISTINCT FROM brand_clean AS changed
    FROM type_dim"""


def normalize_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel all known units in the fact table as the standard unit. Prices are not converted."""
    facts = read_table(spark, data_dir, "price_fact").withColumn(
        "standard", standard_unit(col("unit"))
    )
    return facts.selectExpr(
        "id",
        *PRICE_COLUMNS,
        "standard AS unit",
        "standard IS DISTINCT FROM unit AS relabelled",
    )


STANDARD_UNIT_SQL = """
    if(unit IN ('VND/luong', 'VND/chi', 'VND/chỉ', 'VND/gram', 'VND/Gr', 'triệu/lượng'), 'VND/Lượng', unit)"""
NORMALIZE_UNIT_SQL = f"""
    SELECT id, buy_price, sell_price, {STANDARD_UNIT_SQL} AS unit,
        {STANDARD_UNIT_SQL} IS DISTINCT FROM unit AS relabelled
    FROM price_fact"""


def convert_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert fact prices to VND per lượng where the unit is known."""
    return convert_prices(
        read_table(spark, data_dir, "price_fact").select("id", *PRICE_COLUMNS, "unit")
    )


CONVERT_UNIT_PRICES_SQL = """
    SELECT id, buy_price * coalesce(factor, 1) AS buy_price, sell_price * coalesce(factor, 1) AS sell_price,
        if(factor IS NULL, unit, 'VND/Lượng') AS unit, factor IS NOT NULL AS comparable
    FROM price_fact LEFT JOIN (VALUES ('VND/Lượng', 1), ('VND/luong', 1), ('VND/chi', 10), ('VND/chỉ', 10),
        ('VND/gram', 37.5), ('VND/Gr', 37.5), ('triệu/lượng', 1000000)) factors(unit, factor) USING (unit)"""


def coerce_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse operator ids from integer, decimal or float strings, dropping rows that cannot be parsed."""
    facts = read_table(spark, data_dir, "price_fact").select("id", "recorded_by")
    return evaluate_once(facts, operator_id=coerce_id(col("recorded_by"))).filter(
        "operator_id IS NOT NULL"
    )


COERCE_IDS_SQL = r"""
    SELECT id, recorded_by,
        TRY_CAST(trunc(TRY_CAST(trim(recorded_by, ' ') AS DECIMAL(38, 18))) AS BIGINT) AS operator_id
    FROM price_fact
    WHERE regexp_full_match(trim(recorded_by, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND operator_id IS NOT NULL"""


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the snapshot rows to the schema of the clean product table."""
    snapshots = read_table(spark, data_dir, "type_snapshots")
    log.info(
        "missing columns: %s; extra columns: %s",
        *detect_schema_drift(snapshots.columns, CLEAN_TYPE_DIM_SCHEMA),
    )
    return conform_to_schema(snapshots, CLEAN_TYPE_DIM_SCHEMA, defaults={"brand": ""})


CONFORM_SCHEMA_SQL = """
    SELECT id, category, purity, type_name, coalesce(brand, '') AS brand, 0 AS is_deleted FROM type_snapshots"""


def impute_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing purity and category values with the mode for the product's brand."""
    imputed = impute_from_group(
        read_table(spark, data_dir, "type_dim"),
        text.match_key("brand"),
        TYPE_IMPUTATION_RULES,
    )
    return imputed.select("id", *TYPE_IMPUTATION_RULES)


IMPUTE_GROUP_MODE_SQL = f"""
    SELECT id, purity, category FROM ({filled_types_sql("(SELECT *, lower(trim(brand, ' ')) AS grp FROM type_dim)")})"""


def impute_unit_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete fact rows and impute null units with the most frequent unit."""
    complete_facts = drop_incomplete(
        read_table(spark, data_dir, "price_fact"), IN_PLACE_REQUIRED_COLUMNS
    )
    return impute_from_table(complete_facts.select("id", "unit"), "unit", STANDARD_UNIT)


IMPUTE_UNIT_MODE_SQL = """
    WITH complete AS (FROM price_fact WHERE buy_price IS NOT NULL AND sell_price IS NOT NULL AND time_id IS NOT NULL),
        commonest AS (
            SELECT unit FROM complete WHERE unit IS NOT NULL GROUP BY unit ORDER BY count(*) DESC, unit LIMIT 1)
    SELECT id, coalesce(unit, (FROM commonest), 'VND/Lượng') AS unit, unit IS NULL AS imputed FROM complete"""

"""Queries that validate and profile the warehouse and its saved id mappings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starclean.operators import quality, remap
from starclean.operators.constraints import constraint_violations, count_violations
from starclean.operators.graphs import resolve_chains
from starclean.operators.staging import union_all
from starclean.schemas import FOREIGN_KEYS, NOT_NULL_COLUMNS, STAR_TABLES, TABLE_SCHEMAS
from starclean.session import run_concurrently
from starclean.sources.raw import read_table, read_tables
from starclean.sources.warehouse import Warehouse

FREE_TEXT = {
    "price_fact": ("unit", "recorded_by"),
    "type_dim": ("purity", "category", "brand"),
}


def _read_star_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in STAR_TABLES}


def check_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check primary key, not-null and foreign key constraints, which file-based tables do not enforce.

    The offending rows are published as the table ``constraint_violations``.
    """
    violations = constraint_violations(_read_star_tables(spark, data_dir))
    return count_violations(
        Warehouse(spark, data_dir, output_dir).publish(
            "constraint_violations", violations
        )
    )


_CHECK_SQL = """
    SELECT '{0}' AS table_name, '{1}' AS column_name, '{2}' AS kind, count(*) AS violations FROM {0} WHERE {3}"""
_REPEATED_ID_SQL = "id IN (SELECT id FROM {0} GROUP BY id HAVING count(*) > 1)"
CHECK_CONSTRAINTS_SQL = " UNION ALL ".join(
    [
        _CHECK_SQL.format(t, "id", "primary_key", _REPEATED_ID_SQL.format(t))
        for t in NOT_NULL_COLUMNS
    ]
    + [
        _CHECK_SQL.format(t, column, "not_null", f"{column} IS NULL")
        for t in NOT_NULL_COLUMNS
        for column in NOT_NULL_COLUMNS[t]
    ]
    + [
        _CHECK_SQL.format(
            t,
            column,
            "foreign_key",
            f"{column} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)",
        )
        for t in FOREIGN_KEYS
        for column, parent in FOREIGN_KEYS[t].items()
    ]
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count of each star schema column that contains nulls."""
    return quality.null_profile(_read_star_tables(spark, data_dir))


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) FILTER ({column} IS NULL) AS null_rows,
        count(*) AS total_rows FROM {table} HAVING null_rows > 0"""
    for table in STAR_TABLES
    for column in TABLE_SCHEMAS[table]
    if column != "id"
)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values per free-text column, to identify variants that need a normalization rule."""
    return union_all(
        quality.top_values(read_table(spark, data_dir, name), FREE_TEXT[name])
        for name in FREE_TEXT
    )


TOP_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name,
        (row_number() OVER (ORDER BY count(*) DESC, {column} NULLS FIRST))::INTEGER AS value_rank,
        {column} AS value, count(*) AS row_count FROM {table} GROUP BY {column} QUALIFY value_rank <= 10"""
    for table, columns in FREE_TEXT.items()
    for column in columns
)


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate the fraction of each source's fact rows that deduplication would remove."""
    return quality.duplicate_rate(
        read_table(spark, data_dir, "price_fact"), "source_id"
    )


def increment_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of each job's next incremental read, including the one-day lookback."""
    return quality.increment_bounds(
        *read_tables(spark, data_dir, "price_fact", "etl_checkpoint")
    )


INCREMENT_BOUNDS_SQL = """
    SELECT job_name, mark, count(id) AS row_count, count(id) FILTER (recorded_at > mark) AS new_rows,
        min(recorded_at) AS earliest, max(recorded_at) AS latest
    FROM (SELECT job_name, coalesce(last_run, TIMESTAMP '2000-01-01') AS mark FROM etl_checkpoint)
    LEFT JOIN price_fact ON recorded_at >= mark - INTERVAL 1 DAY GROUP BY ALL"""


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts to check whether dimensions merged with the saved mappings are safe to publish."""
    facts, id_mapping = read_tables(spark, data_dir, "price_fact", "id_mapping")
    mappings = remap.split_saved_mappings(id_mapping)

    def reconcile_dimension(dim_name: str, foreign_key: str) -> DataFrame:
        dimension = read_table(spark, data_dir, FOREIGN_KEYS["price_fact"][foreign_key])
        results = quality.reconcile_merge(
            dimension, facts, foreign_key, mappings[foreign_key]
        )
        return results.selectExpr(f"'{dim_name}' AS dim_name", "*")

    return union_all(
        run_concurrently(
            spark,
            *(
                partial(reconcile_dimension, *item)
                for item in remap.MAPPED_KEYS.items()
            ),
        )
    )


_MERGE_COUNTS_SQL = """
    SELECT '{0}' AS dim_name, count(*) AS r, r - (SELECT count(*) FROM id_mapping WHERE dim_name = '{0}') AS e,
        count(DISTINCT coalesce(new_id, id)) AS g, (SELECT count(*) FROM price_fact) AS facts,
        (SELECT count(*) FROM price_fact LEFT JOIN id_mapping ON old_id = {0}_id AND dim_name = '{0}') AS repointed
    FROM {0}_dim LEFT JOIN id_mapping ON old_id = id AND dim_name = '{0}'"""
RECONCILE_COUNTS_SQL = f"""
    SELECT dim_name, unnest(['not_empty', 'min_share', 'near_expected', 'shrinkage', 'fact_rows']) AS check_name,
        unnest([e, e, e, r, facts]) AS expected, unnest([g, g, g, g, repointed]) AS actual,
        unnest([g > 0, g >= 0.9 * e, abs(g - e) <= 5, g >= 0.8 * r, facts = repointed]) AS passed
    FROM ({_MERGE_COUNTS_SQL.format("type")} UNION ALL {_MERGE_COUNTS_SQL.format("location")})"""


def remap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that each saved id mapping would affect."""
    return remap.remap_impact(*read_tables(spark, data_dir, "price_fact", "id_mapping"))


REMAP_IMPACT_SQL = """
    SELECT dim_name, old_id, new_id, count(id) AS fact_rows,
        (sum(count(id)) OVER (PARTITION BY dim_name))::BIGINT AS total_rows
    FROM id_mapping LEFT JOIN (
        SELECT id, unnest(['type', 'location']) AS dim_name, unnest([type_id, location_id]) AS old_id FROM price_fact)
        USING (dim_name, old_id)
    WHERE dim_name IN ('type', 'location') GROUP BY dim_name, old_id, new_id"""


def resolve_mapping_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten chains of saved mappings so that each old id maps directly to its final id, and flag cycles."""
    return resolve_chains(
        read_table(spark, data_dir, "id_mapping"), within=["dim_name"]
    ).frame


RESOLVE_MAPPING_CHAINS_SQL = """
    WITH RECURSIVE walks AS (
        SELECT dim_name, old_id, new_id AS reached, [old_id] AS visited FROM id_mapping
        UNION ALL
        SELECT w.dim_name, w.old_id, m.new_id, visited || [reached]
        FROM walks w JOIN id_mapping m ON m.dim_name = w.dim_name AND m.old_id = reached WHERE reached NOT IN visited)
    SELECT dim_name, old_id, if(reached IN visited, NULL, reached) AS final_id,
        if(reached IN visited, NULL, len(visited))::INTEGER AS hops, reached IN visited AS cyclic
    FROM walks QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY dim_name, old_id)"""

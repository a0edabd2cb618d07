"""Queries that maintain dimension tables and inspect their snapshots."""

from pyspark.sql import DataFrame, SparkSession

from starclean.jobs.load_quotes import extend_time_dimension
from starclean.operators import history
from starclean.operators.dimensions import apply_patches, union_distinct
from starclean.operators.remap import remap, split_saved_mappings
from starclean.operators.staging import stage
from starclean.schemas import TYPE_ATTRIBUTES
from starclean.sources.formats import CSV
from starclean.sources.raw import read_table, read_tables
from starclean.sources.warehouse import Warehouse


def rekey_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge every known location spelling into the alias table under its remapped id."""
    locations, id_mapping = read_tables(spark, data_dir, "location_dim", "id_mapping")
    aliases = Warehouse(spark, data_dir, output_dir).table("location_aliases")
    aliases.merge(
        remap(locations, {"id": split_saved_mappings(id_mapping)["location_id"]}),
        union_distinct,
    )
    return aliases.read()


REKEY_LOCATIONS_SQL = """
    SELECT DISTINCT coalesce(new_id, id) AS id, city, region
    FROM location_dim LEFT JOIN id_mapping ON old_id = id AND dim_name = 'location'"""


def upsert_time_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the time dimension row for each crawl date, inserting rows for missing dates."""
    archive, responses = read_tables(
        spark, data_dir, "quote_archive", "landed_responses"
    )
    time_dim = Warehouse(spark, data_dir, output_dir).writable_copy("time_dim")
    return extend_time_dimension(
        time_dim, archive.select("date").union(responses.select("date"))
    ).selectExpr(
        "key AS crawl_day",
        "id AS time_id",
        "known_id IS NULL AS inserted",
        "year(key) AS year",
        "month(key) AS month",
        "day(key) AS day",
    )


UPSERT_TIME_DIMENSION_SQL = """
    WITH days AS (
        SELECT strptime(date, '%Y%m%d')::DATE AS crawl_day
        FROM (SELECT date FROM quote_archive UNION SELECT date FROM landed_responses)),
    found AS (SELECT *, (SELECT min(id) FROM time_dim WHERE date_time::DATE = crawl_day) AS known FROM days)
    SELECT crawl_day,
        coalesce(known, (SELECT coalesce(max(id), 0) FROM time_dim)
            + row_number() OVER (PARTITION BY known ORDER BY crawl_day)) AS time_id,
        known IS NULL AS inserted, year(crawl_day)::INTEGER AS year, month(crawl_day)::INTEGER AS month,
        day(crawl_day)::INTEGER AS day
    FROM found"""


def snapshot_read_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of the product dimension for each tag."""
    return history.get_latest_snapshots(read_table(spark, data_dir, "type_snapshots"))


SNAPSHOT_READ_LATEST_SQL = """
    SELECT DISTINCT * FROM type_snapshots QUALIFY taken_at = max(taken_at) OVER (PARTITION BY tag)"""


def diff_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return products whose purity or category differs between the latest ``before`` and ``final`` snapshots.

    A non-empty result is also published as the CSV report ``type_changes``.
    """
    latest = snapshot_read_latest(spark, data_dir)
    before = latest.filter("tag = 'before'")
    final = latest.filter("tag = 'final'")
    changes = stage(
        history.find_changed_rows(
            before, final, compared=("purity", "category"), shown=("type_name",)
        )
    )
    if changes.rows:
        Warehouse(spark, data_dir, output_dir).table(
            "type_changes", file_format=CSV
        ).replace(changes.frame)
    return changes.frame


DIFF_SNAPSHOTS_SQL = f"""
    WITH latest AS ({SNAPSHOT_READ_LATEST_SQL})
    SELECT id, b.type_name, b.purity AS purity_before, a.purity AS purity_after,
        b.category AS category_before, a.category AS category_after
    FROM latest b JOIN latest a USING (id)
    WHERE b.tag = 'before' AND a.tag = 'final'
        AND (a.purity IS DISTINCT FROM b.purity OR a.category IS DISTINCT FROM b.category)"""


def patch_types_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each null product attribute with its latest non-null value from the snapshots."""
    type_dim, snapshots = read_tables(spark, data_dir, "type_dim", "type_snapshots")
    return apply_patches(
        type_dim,
        history.get_last_known_values(snapshots, ("purity", "category", "brand")),
    )


_RESTORED_SQL = """coalesce({0}, (SELECT s.{0} FROM type_snapshots s WHERE s.id = t.id AND s.{0} IS NOT NULL
    ORDER BY taken_at DESC, tag DESC LIMIT 1)) AS {0}"""
PATCH_TYPES_FROM_SNAPSHOTS_SQL = f"""
    SELECT * EXCLUDE (known), (list_count([purity, category, brand]) - known)::INTEGER AS patched_cells
    FROM (SELECT id, type_name, {", ".join(map(_RESTORED_SQL.format, ("purity", "category", "brand")))},
              list_count([t.purity, t.category, t.brand]) AS known
          FROM type_dim t)"""


def type_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of product attributes from the snapshots."""
    return history.build_attribute_history(
        read_table(spark, data_dir, "type_snapshots"), TYPE_ATTRIBUTES
    )


TYPE_ATTRIBUTE_HISTORY_SQL = """
    WITH taken AS (
        SELECT *, row_number() OVER in_order AS position, lead(taken_at) OVER in_order AS following
        FROM (SELECT DISTINCT taken_at, tag FROM type_snapshots) WINDOW in_order AS (ORDER BY taken_at, tag)),
    islands AS (
        SELECT *, position - row_number()
            OVER (PARTITION BY id, type_name, purity, category, brand ORDER BY position) AS run
        FROM (SELECT DISTINCT * FROM type_snapshots) JOIN taken USING (taken_at, tag))
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY min(position)))::INTEGER AS version,
        type_name, purity, category, brand, min(taken_at) AS valid_from, last(following ORDER BY position) AS valid_to
    FROM islands GROUP BY id, type_name, purity, category, brand, run"""

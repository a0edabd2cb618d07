"""Queries for the individual fact cleaning steps and the full cleaning pipeline."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starclean.domain import DAILY_JOB, LOOKBACK, STREAM_JOB
from starclean.functions.numbers import format_composite_key
from starclean.jobs.fact_table import CleanFactTable
from starclean.operators import facts as steps
from starclean.operators.remap import build_mapping, remap, split_saved_mappings
from starclean.operators.resolve import with_canonical_id
from starclean.operators.sequences import with_preceding_max
from starclean.operators.versions import get_latest_records
from starclean.schemas import BUSINESS_KEY, PRICE_FACT_SCHEMA
from starclean.sources.marks import WATERMARK_TABLE, get_watermark_or_default
from starclean.sources.raw import read_table, read_tables
from starclean.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

KEY_SQL = "source_id, type_id, location_id, time_id"
BY_VERSION_SQL = (
    f"OVER (PARTITION BY {KEY_SQL} ORDER BY recorded_at DESC NULLS LAST, id DESC)"
)
NEWEST_SQL = f"QUALIFY row_number() {BY_VERSION_SQL} = 1"
COMPLETE_SQL = (
    "(buy_price IS NOT NULL AND sell_price IS NOT NULL AND recorded_at IS NOT NULL)"
)
SAME_TYPE_SQL = """PARTITION BY
    lower(trim(type_name, ' ')), lower(trim(purity, ' ')), lower(trim(category, ' ')), lower(trim(brand, ' '))"""
DUPLICATE_TYPES_SQL = (
    f"SELECT id, min(id) OVER ({SAME_TYPE_SQL}) AS canonical_id FROM type_dim"
)


def watermark_sql(job: str) -> str:
    return f"(SELECT coalesce(max(last_run), TIMESTAMP '2000-01-01') FROM etl_checkpoint WHERE job_name = '{job}')"


def remapped_sql(facts: str = "price_fact", **mappings: str) -> str:
    """Build SQL that remaps each given fact column using a query of (old id, new id) pairs."""
    joins = " ".join(
        f"LEFT JOIN ({sql}) {key}s(old, new) ON {key}s.old = f.{key}"
        for key, sql in mappings.items()
    )
    keys = ", ".join(f"coalesce({key}s.new, f.{key}) AS {key}" for key in mappings)
    return f"SELECT f.* REPLACE ({keys}) FROM {facts} f {joins}"


def fences_sql(price: str, relation: str) -> tuple[str, str]:
    q1 = f"quantile_cont({price}, 0.25)"
    q3 = f"quantile_cont({price}, 0.75)"
    return (
        f"(SELECT {q1} - 1.5 * ({q3} - {q1}) FROM {relation})",
        f"(SELECT {q3} + 1.5 * ({q3} - {q1}) FROM {relation})",
    )


def outlier_sql(relation: str, *price_columns: str) -> str:
    """Build a SQL predicate for any price outside the IQR fences of ``relation``. Checks both prices by default."""
    conditions = (
        "{} NOT BETWEEN {} AND {}".format(p, *fences_sql(p, relation))
        for p in price_columns or ("buy_price", "sell_price")
    )
    return f"coalesce({' OR '.join(conditions)}, false)"


IN_WINDOW_SQL = (
    f"coalesce(recorded_at >= {watermark_sql('daily')} - INTERVAL 1 DAY, false)"
)
SAVED_MAPPINGS_SQL = {
    "type_id": "SELECT old_id, new_id FROM id_mapping WHERE dim_name = 'type'",
    "location_id": "SELECT old_id, new_id FROM id_mapping WHERE dim_name = 'location'",
}


def read_raw_watermark(spark: SparkSession, data_dir: str, job: str) -> datetime:
    """Read a job's watermark from the raw watermark table."""
    return get_watermark_or_default(read_table(spark, data_dir, WATERMARK_TABLE), job)


def daily_lookback_filter(spark: SparkSession, data_dir: str) -> Column:
    """Return a predicate for facts in the lookback window of the next daily run."""
    return steps.is_in_lookback_window(read_raw_watermark(spark, data_dir, DAILY_JOB))


def canonical_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each duplicate product id to the smallest id in its duplicate group."""
    return build_mapping(with_canonical_id(read_table(spark, data_dir, "type_dim")))


CANONICAL_ID_MAP_SQL = f"""
    SELECT id AS old_id, canonical_id AS new_id FROM ({DUPLICATE_TYPES_SQL}) WHERE id != canonical_id"""


def clean_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and publish the clean fact table, keeping each quote's latest version and flagging price outliers."""
    table = CleanFactTable(Warehouse(spark, data_dir, output_dir))
    table.rebuild(
        read_table(spark, data_dir, "price_fact"),
        {"type_id": canonical_id_map(spark, data_dir)},
    )
    return table.read()


CLEAN_FACTS_SQL = f"""
    WITH latest AS (FROM ({remapped_sql(type_id=DUPLICATE_TYPES_SQL)}) {NEWEST_SQL}),
        kept AS (FROM latest WHERE {COMPLETE_SQL})
    SELECT * REPLACE ({outlier_sql("kept")}::INTEGER AS is_deleted) FROM kept"""


def fact_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw fact's cleaning outcome and the id of its latest version."""
    audit = steps.audit_rows(
        read_table(spark, data_dir, "price_fact"),
        {"type_id": canonical_id_map(spark, data_dir)},
    )
    return audit.select("id", "type_id", "winner_id", "outcome")


_AUDITED_SQL = f"""
    WITH marked AS (
            SELECT *, first(id) {BY_VERSION_SQL} AS winner_id FROM ({remapped_sql(type_id=DUPLICATE_TYPES_SQL)})),
        kept AS (FROM marked WHERE id = winner_id AND {COMPLETE_SQL})
    SELECT *, CASE WHEN id != winner_id THEN 'superseded' WHEN NOT {COMPLETE_SQL} THEN 'incomplete'
        WHEN {outlier_sql("kept")} THEN 'outlier' ELSE 'valid' END AS outcome
    FROM marked"""
FACT_ROW_AUDIT_SQL = f"SELECT id, type_id, winner_id, outcome FROM ({_AUDITED_SQL})"


def cleaning_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts remapped, removed and flagged during cleaning, per source."""
    return steps.count_outcomes(
        read_table(spark, data_dir, "price_fact"), canonical_id_map(spark, data_dir)
    )


CLEANING_METRICS_SQL = f"""
    SELECT a.source_id, count(*) AS raw_rows, count(*) FILTER (a.type_id != f.type_id) AS repointed,
        count(*) FILTER (outcome = 'superseded') AS superseded, count(*) FILTER (outcome = 'incomplete') AS incomplete,
        count(*) FILTER (outcome = 'outlier') AS outliers, count(*) FILTER (outcome = 'valid') AS valid
    FROM ({_AUDITED_SQL}) a JOIN price_fact f USING (id) GROUP BY ALL"""


def remap_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap product and location foreign keys using the saved mappings. Mappings are not applied transitively."""
    facts, id_mapping = read_tables(spark, data_dir, "price_fact", "id_mapping")
    return remap(facts, split_saved_mappings(id_mapping))


REMAP_FOREIGN_KEYS_SQL = remapped_sql(**SAVED_MAPPINGS_SQL)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each quote with its business key and version count."""
    latest = get_latest_records(
        read_table(spark, data_dir, "price_fact"), count_as="versions"
    )
    return latest.select(
        *PRICE_FACT_SCHEMA,
        format_composite_key(*BUSINESS_KEY).alias("business_key"),
        "versions",
    )


DEDUP_LATEST_SQL = f"""
    SELECT *, concat_ws('|', {KEY_SQL}) AS business_key, count(*) OVER (PARTITION BY {KEY_SQL}) AS versions
    FROM price_fact {NEWEST_SQL}"""


def flag_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete superseded quote versions in the lookback window, leaving earlier rows unchanged."""
    flagged = steps.flag_superseded(
        read_table(spark, data_dir, "price_fact"),
        daily_lookback_filter(spark, data_dir),
    )
    return flagged.select("id", *steps.SOFT_DELETE_COLUMNS, "superseded")


_SET_FLAGS_SQL = (
    "if({0}, 1, is_deleted) AS is_deleted, if({0}, 1, is_delete) AS is_delete, {0}"
)
FLAG_SUPERSEDED_SQL = f"""
    SELECT id, {_SET_FLAGS_SQL.format("superseded")}
    FROM (SELECT *, {IN_WINDOW_SQL} AND row_number() {BY_VERSION_SQL} > 1 AS superseded FROM price_fact)"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop facts that are missing either price or ``recorded_at``."""
    facts = read_table(spark, data_dir, "price_fact")
    log.info(
        "removing %d incomplete facts", facts.filter(steps.has_missing_values()).count()
    )
    return steps.drop_incomplete(facts)


DROP_INCOMPLETE_SQL = f"SELECT * FROM price_fact WHERE {COMPLETE_SQL}"


def flag_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete facts in the lookback window that are missing either price or ``time_id``."""
    flagged = steps.flag_incomplete(
        read_table(spark, data_dir, "price_fact"),
        daily_lookback_filter(spark, data_dir),
    )
    return flagged.select("id", *steps.SOFT_DELETE_COLUMNS, "incomplete")


FLAG_INCOMPLETE_SQL = f"""
    SELECT id, {_SET_FLAGS_SQL.format("incomplete")}
    FROM (SELECT *, {IN_WINDOW_SQL} AND (buy_price IS NULL OR sell_price IS NULL OR time_id IS NULL) AS incomplete
          FROM price_fact)"""


def filter_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts for the next daily run, starting one day before its watermark (inclusive)."""
    return read_table(spark, data_dir, "price_fact").filter(
        daily_lookback_filter(spark, data_dir)
    )


FILTER_LOOKBACK_SQL = f"SELECT * FROM price_fact WHERE {IN_WINDOW_SQL}"


def scan_since_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts recorded strictly after the stream's watermark. The predicate is pushed down to the scan."""
    return read_table(spark, data_dir, "price_fact").filter(
        steps.is_after_watermark(read_raw_watermark(spark, data_dir, STREAM_JOB))
    )


SCAN_SINCE_MARK_SQL = (
    f"SELECT * FROM price_fact WHERE recorded_at > {watermark_sql('stream')}"
)


def facts_missed_by_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving facts that a run with a one-day lookback could have missed."""
    facts = (
        read_table(spark, data_dir, "price_fact")
        .select("id", "source_id", "recorded_at")
        .dropna()
    )
    facts_with_watermark = with_preceding_max(
        facts, order="id", value="recorded_at", name="mark"
    )
    return facts_with_watermark.filter(
        col("recorded_at")
        < col("mark") - expr(f"INTERVAL {LOOKBACK.total_seconds()} SECONDS")
    )


FACTS_MISSED_BY_LOOKBACK_SQL = """
    SELECT id, source_id, recorded_at,
        max(recorded_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM price_fact QUALIFY recorded_at < mark - INTERVAL 1 DAY"""

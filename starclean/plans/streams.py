"""Streaming jobs exposed as queries: each processes a full raw table in micro-batches and returns the stored output."""

from pyspark.sql import DataFrame, SparkSession

from starclean.jobs.fact_table import CLEAN_FACTS
from starclean.plans.facts import (
    COMPLETE_SQL,
    NEWEST_SQL,
    SAVED_MAPPINGS_SQL,
    fences_sql,
    watermark_sql,
    remapped_sql,
)
from starclean.plans.feeds import LATEST_DOCUMENTS_SQL, quotes_sql
from starclean.schemas import (
    FLAT_QUOTES_SCHEMA,
    PRICE_FACT_SCHEMA,
    TYPE_DIM_SCHEMA,
    to_ddl,
)
from starclean.sources.warehouse import Warehouse
from starclean.streaming import appends, upserts
from starclean.streaming.facts import FactCleaner, start_fact_stream
from starclean.streaming.sources import CATCH_UP, read_backfill_stream


def _clean_all_facts(cleaner: FactCleaner) -> DataFrame:
    start_fact_stream(
        cleaner, read_backfill_stream(cleaner.warehouse, "price_fact"), CATCH_UP
    ).awaitTermination()
    return cleaner.warehouse.table(CLEAN_FACTS).read_or_empty(PRICE_FACT_SCHEMA)


def stream_fact_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the fact stream with the saved ID mappings and return the cleaned facts."""
    return _clean_all_facts(FactCleaner(Warehouse(spark, data_dir, output_dir)))


def stream_clean_all_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the fact stream, also cleaning both dimensions and merging products, and return the cleaned facts."""
    return _clean_all_facts(
        FactCleaner(
            Warehouse(spark, data_dir, output_dir), clean_all=True, merge_types=True
        )
    )


def streamed_facts_sql(mappings: dict[str, str], fact_table: str = "price_fact") -> str:
    """Build SQL for the fact stream's output, excluding ``is_deleted``, which depends on approximate quartiles."""
    return f"""
        SELECT * EXCLUDE (is_deleted) REPLACE (0 AS is_delete)
        FROM ({remapped_sql(fact_table, **mappings)}) WHERE {COMPLETE_SQL} {NEWEST_SQL}"""


def stream_poll_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each raw fact exactly once and return the landing table."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    appends.start_landing(
        warehouse, read_backfill_stream(warehouse, "price_fact"), CATCH_UP
    ).awaitTermination()
    return spark.read.schema(to_ddl(PRICE_FACT_SCHEMA)).parquet(
        warehouse.path(appends.LANDED_FACTS)
    )


STREAM_POLL_TABLE_SQL = "SELECT * FROM price_fact"


def stream_apply_saved_mappings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the saved ID mappings to incoming facts and flag whether their foreign keys exist in the dimensions."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    appends.start_remapping(
        warehouse, read_backfill_stream(warehouse, "price_fact"), CATCH_UP
    ).awaitTermination()
    schema = {
        "id": "bigint",
        "type_id": "bigint",
        "location_id": "bigint",
        "moved": "boolean",
        "known": "boolean",
    }
    return spark.read.schema(to_ddl(schema)).parquet(
        warehouse.path(appends.REMAPPED_FACTS)
    )


STREAM_APPLY_SAVED_MAPPINGS_SQL = f"""
    SELECT id, r.type_id, r.location_id, r.type_id != f.type_id OR r.location_id != f.location_id AS moved,
        r.type_id IN (SELECT id FROM type_dim) AND r.location_id IN (SELECT id FROM location_dim) AS known
    FROM ({remapped_sql(**SAVED_MAPPINGS_SQL)}) r JOIN price_fact f USING (id)"""


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an alert for each incoming price outside the outlier bounds of the history up to the stream's watermark."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    appends.start_alerts(
        warehouse, read_backfill_stream(warehouse, "price_fact"), CATCH_UP
    ).awaitTermination()
    return spark.read.schema(to_ddl(appends.ALERT_SCHEMA)).parquet(
        warehouse.path(appends.PRICE_ALERTS)
    )


_ALERTS_SQL = """
    SELECT id, '{0}' AS price_column, {0} AS price,
        if({0} < low, 'low', 'high') AS side, if({0} < low, low, high) AS fence
    FROM (SELECT *, {1} AS low, {2} AS high FROM arrived) WHERE {0} NOT BETWEEN low AND high"""
STREAM_OUTLIER_ALERTS_SQL = f"""
    WITH history AS (FROM price_fact WHERE recorded_at <= {watermark_sql("stream")}),
        arrived AS (FROM price_fact WHERE recorded_at > {watermark_sql("stream")})
    {_ALERTS_SQL.format("buy_price", *fences_sql("buy_price", "history"))}
    UNION ALL {_ALERTS_SQL.format("sell_price", *fences_sql("sell_price", "history"))}"""


def stream_upsert_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert streamed product snapshots into the product dimension and return it."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    upserts.start_type_upserts(
        warehouse, read_backfill_stream(warehouse, "type_snapshots"), CATCH_UP
    ).awaitTermination()
    return warehouse.table(upserts.CURRENT_TYPES).read_or_empty(
        {**TYPE_DIM_SCHEMA, "taken_at": "timestamp_ntz"}
    )


STREAM_UPSERT_TYPES_SQL = """
    SELECT * EXCLUDE (tag) FROM type_snapshots
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY taken_at DESC, tag DESC) = 1"""


def stream_ingest_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and return flattened quotes. A newer fetch replaces the quotes for the same feed and date."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    upserts.start_quote_ingest(
        warehouse, read_backfill_stream(warehouse, "landed_responses"), CATCH_UP
    ).awaitTermination()
    return warehouse.table(upserts.CURRENT_QUOTES).read_or_empty(FLAT_QUOTES_SCHEMA)


STREAM_INGEST_QUOTES_SQL = quotes_sql(f"({LATEST_DOCUMENTS_SQL})")


def stream_load_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return running row counts and min/max timestamps per source and day."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    upserts.start_load_metrics(
        warehouse, read_backfill_stream(warehouse, "price_fact"), CATCH_UP
    ).awaitTermination()
    return warehouse.table(upserts.LOAD_METRICS).read_or_empty(
        upserts.LOAD_METRICS_SCHEMA
    )


STREAM_LOAD_METRICS_SQL = """
    SELECT source_id, recorded_at::DATE AS load_day, count(*) AS row_count,
        count(*) FILTER (buy_price IS NULL OR sell_price IS NULL) AS incomplete,
        min(recorded_at) AS earliest, max(recorded_at) AS latest
    FROM price_fact WHERE recorded_at IS NOT NULL GROUP BY ALL"""

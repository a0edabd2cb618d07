"""Loads each day's closing quotes from the document archive into the star schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim

from starclean.functions.dates import format_day, parse_day
from starclean.functions.text import match_key
from starclean.operators.conform import conform_to_schema
from starclean.operators.dimensions import (
    assign_date_keys,
    assign_surrogate_keys,
    build_new_time_rows,
    upsert,
)
from starclean.operators.documents import (
    CLOSING_KEY,
    get_closing_quotes,
    flatten_quotes,
    parse_quotes,
)
from starclean.operators.joins import lookup_join
from starclean.operators.staging import repartition_small_scan, store
from starclean.schemas import PRICE_COLUMNS, TABLE_SCHEMAS
from starclean.session import run_concurrently
from starclean.sources.tables import StoredTable, partition_by_feed_day
from starclean.sources.warehouse import Warehouse

LOADED_FACTS = "closing_quote_fact"
_KEYS = ("location_id", "type_id", "time_id")


def run_quote_load(warehouse: Warehouse) -> DataFrame:
    """Upsert the closing quotes into the fact table and return them with their dimension keys.

    New locations, products and dates are first appended to the writable copies of the dimensions,
    which preserves referential integrity and makes the load idempotent. The ``known_*`` ids are
    null for dimension members created by this run.
    """
    archive_df = repartition_small_scan(warehouse.current("quote_archive"))
    quotes_df = store(get_closing_quotes(parse_quotes(flatten_quotes(archive_df))))

    def load_dimension(
        table_name: str, name_col: str, key_col: str, source_col: str
    ) -> DataFrame:
        table = warehouse.writable_copy(table_name)
        incoming_df = quotes_df.groupBy(col(key_col).alias("key")).agg(
            F.min(trim(source_col)).alias(name_col)
        )
        members_df = assign_surrogate_keys(
            incoming_df, table.read(), match_key(name_col)
        )
        table.append(
            conform_to_schema(
                members_df.filter("known_id IS NULL"), TABLE_SCHEMAS[table_name]
            )
        )
        return members_df.selectExpr(f"key AS {key_col}", "known_id", "id")

    def load_time_dimension() -> DataFrame:
        members_df = extend_time_dimension(
            warehouse.writable_copy("time_dim"), quotes_df.select("date")
        )
        return members_df.select(format_day(col("key")).alias("date"), "known_id", "id")

    key_lookups = run_concurrently(
        warehouse.spark,
        partial(load_dimension, "location_dim", "city", "place", "location"),
        partial(load_dimension, "type_dim", "type_name", "product", "gold_type"),
        load_time_dimension,
    )
    facts_df = quotes_df
    for foreign_key, members_df in zip(_KEYS, key_lookups):
        join_key = members_df.columns[0]
        facts_df = lookup_join(
            facts_df,
            members_df.toDF(join_key, f"known_{foreign_key}", foreign_key),
            join_key,
            spread_by=CLOSING_KEY,
            census=quotes_df,
        )

    quote_cols = (*CLOSING_KEY, *PRICE_COLUMNS, "quoted_at")
    fact_table = warehouse.table(LOADED_FACTS, partition_by_feed_day(warehouse.spark))
    fact_table.merge(
        facts_df.select(*quote_cols, *_KEYS), partial(upsert, keys=CLOSING_KEY)
    )
    return facts_df.select(
        *quote_cols, *(f"known_{foreign_key}" for foreign_key in _KEYS), *_KEYS
    )


def extend_time_dimension(time_table: StoredTable, dates_df: DataFrame) -> DataFrame:
    """Append a row for each missing ``date`` (yyyyMMdd) and return the result of ``assign_date_keys``."""
    date_keys_df = assign_date_keys(
        dates_df.distinct().select(parse_day("date")), time_table.read()
    )
    time_table.append(build_new_time_rows(date_keys_df))
    return date_keys_df

"""Price reports over the clean facts."""

from pyspark.sql import DataFrame, SparkSession

from starclean.operators.facts import get_valid_quotes
from starclean.operators.prices import (
    LISTING_KEY,
    build_daily_summary,
    build_price_board,
    with_quote_time,
)
from starclean.plans.facts import CLEAN_FACTS_SQL, canonical_id_map
from starclean.schemas import BUSINESS_KEY, FOREIGN_KEYS, PRICE_COLUMNS, VERSION_ORDER
from starclean.sources.raw import read_table

_NAMES = {"source_id": "source_name", "type_id": "type_name", "location_id": "city"}
_TIMED_QUOTES_SQL = f"""(
    SELECT f.*, date_time AS quoted_at
    FROM ({CLEAN_FACTS_SQL}) f JOIN time_dim t ON t.id = time_id WHERE is_deleted = 0)"""


def _read_timed_quotes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    facts = read_table(spark, data_dir, "price_fact").select(
        *BUSINESS_KEY, *VERSION_ORDER, *PRICE_COLUMNS, *columns
    )
    valid_quotes = get_valid_quotes(
        facts, {"type_id": canonical_id_map(spark, data_dir)}
    )
    return with_quote_time(valid_quotes, read_table(spark, data_dir, "time_dim"))


def current_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid quote per source, product and location, with names from the dimension tables."""
    name_lookups = {
        key: read_table(spark, data_dir, FOREIGN_KEYS["price_fact"][key]).select(
            "id", name_column
        )
        for key, name_column in _NAMES.items()
    }
    board = build_price_board(_read_timed_quotes(spark, data_dir, "unit"), name_lookups)
    return board.select(
        *LISTING_KEY, *_NAMES.values(), "fact_id", "quoted_at", *PRICE_COLUMNS, "unit"
    )


CURRENT_PRICE_BOARD_SQL = f"""
    SELECT source_id, type_id, location_id, source_name, type_name, city, f.id AS fact_id, quoted_at,
        buy_price, sell_price, unit
    FROM {_TIMED_QUOTES_SQL} f LEFT JOIN source_dim s ON s.id = source_id
    LEFT JOIN type_dim t ON t.id = type_id LEFT JOIN location_dim l ON l.id = location_id
    QUALIFY row_number()
        OVER (PARTITION BY source_id, type_id, location_id ORDER BY quoted_at DESC, recorded_at DESC, f.id DESC) = 1"""


def daily_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily price statistics for each product."""
    return build_daily_summary(_read_timed_quotes(spark, data_dir))


DAILY_PRICE_SUMMARY_SQL = f"""
    SELECT type_id, quoted_at::DATE AS quote_day, count(*) AS quotes, count(DISTINCT source_id) AS sources,
        min(buy_price) AS min_buy, max(buy_price) AS max_buy, avg(buy_price) AS avg_buy,
        min(sell_price) AS min_sell, max(sell_price) AS max_sell, avg(sell_price) AS avg_sell
    FROM {_TIMED_QUOTES_SQL} GROUP BY ALL"""

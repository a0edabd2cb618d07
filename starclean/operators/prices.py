"""Price reports over valid quotes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starclean.operators.joins import lookup_join
from starclean.operators.staging import materialize
from starclean.operators.versions import get_latest_records
from starclean.schemas import PRICE_COLUMNS

LISTING_KEY = ("source_id", "type_id", "location_id")


def with_quote_time(quotes: DataFrame, time_dimension: DataFrame) -> DataFrame:
    """Add ``quoted_at`` from the time dimension, dropping unmatched quotes."""
    return lookup_join(
        quotes,
        time_dimension.selectExpr("id AS time_id", "date_time AS quoted_at"),
        "time_id",
        "inner",
    )


def build_price_board(
    timed_quotes: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the latest quote for each source, product and location.

    ``dimensions`` maps each foreign key column to a DataFrame with ``id`` and the descriptive columns to add.
    """
    columns = (*LISTING_KEY, "id", "quoted_at", "recorded_at", *PRICE_COLUMNS, "unit")
    board = latest_quotes = materialize(
        get_latest_records(
            timed_quotes.select(*columns),
            LISTING_KEY,
            ("quoted_at", "recorded_at", "id"),
        )
    )
    for join_key, dimension in dimensions.items():
        board = lookup_join(
            board,
            dimension.withColumnRenamed("id", join_key),
            join_key,
            census=latest_quotes,
        )
    return board.withColumnRenamed("id", "fact_id")


def build_daily_summary(timed_quotes: DataFrame) -> DataFrame:
    """Aggregate quote counts, distinct source counts and min/max/mean buy and sell prices by product and day."""
    price_exprs = [
        f"{agg_func}({side}_price) AS {agg_func}_{side}"
        for side in ("buy", "sell")
        for agg_func in ("min", "max", "avg")
    ]
    return timed_quotes.groupBy("type_id", expr("date(quoted_at) AS quote_day")).agg(
        *map(
            expr,
            [
                "count(*) AS quotes",
                "count(DISTINCT source_id) AS sources",
                *price_exprs,
            ],
        )
    )

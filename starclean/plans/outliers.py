"""Queries that detect price outliers using interquartile range (IQR) fences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starclean.operators.facts import (
    flag_outliers,
    flag_group_outliers,
    outlier_flag_sql,
)
from starclean.operators.group_quartiles import (
    approximate_group_fences,
    unpivot_values,
    trim_outliers_iteratively,
)
from starclean.operators.quartiles import approximate_quartiles, exact_quartiles
from starclean.plans.facts import IN_WINDOW_SQL, daily_lookback_filter, outlier_sql
from starclean.schemas import PRICE_COLUMNS
from starclean.sources.raw import read_table

_VERDICTS = ("buy_price_outlier AS buy_outlier", "sell_price_outlier AS sell_outlier")


def flag_outliers_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete facts in the lookback window whose prices fall outside the window's exact IQR fences."""
    facts = read_table(spark, data_dir, "price_fact")
    in_lookback = daily_lookback_filter(spark, data_dir)
    flagged = flag_outliers(
        facts, exact_quartiles(facts.filter(in_lookback), PRICE_COLUMNS), in_lookback
    )
    return flagged.selectExpr("id", *_VERDICTS, "is_deleted")


FLAG_OUTLIERS_EXACT_SQL = f"""
    WITH recent AS (FROM price_fact WHERE {IN_WINDOW_SQL})
    SELECT id, buy_outlier, sell_outlier, if(buy_outlier OR sell_outlier, 1, is_deleted) AS is_deleted
    FROM (SELECT *, {IN_WINDOW_SQL} AND {outlier_sql("recent", "buy_price")} AS buy_outlier,
              {IN_WINDOW_SQL} AND {outlier_sql("recent", "sell_price")} AS sell_outlier
          FROM price_fact)"""


def flag_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every fact's outlier flag from approximate quartiles and add the quartiles as columns."""
    facts = read_table(spark, data_dir, "price_fact")
    quartiles = approximate_quartiles(facts, PRICE_COLUMNS)
    quartile_columns = {
        f"{price.removesuffix('_price')}_{name}": lit(
            getattr(price_quartiles, name)
        ).cast("double")
        for price, price_quartiles in quartiles.items()
        for name in ("q1", "q3")
    }
    return facts.selectExpr(
        "id", *PRICE_COLUMNS, f"{outlier_flag_sql(quartiles)} AS is_deleted"
    ).withColumns(quartile_columns)


def flag_outliers_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price outliers using per-product IQR fences, since global fences are too coarse across purities."""
    flagged = flag_group_outliers(
        read_table(spark, data_dir, "price_fact"), ["type_id"]
    )
    return flagged.selectExpr("id", "type_id", *_VERDICTS)


_BEYOND_SQL = "greatest({q}[1] - 1.5 * ({q}[2] - {q}[1]) - {v}, {v} - ({q}[2] + 1.5 * ({q}[2] - {q}[1]))) > 0.000001"
FLAG_OUTLIERS_BY_TYPE_SQL = f"""
    SELECT id, type_id, coalesce({_BEYOND_SQL.format(v="buy_price", q="buy")}, false) AS buy_outlier,
        coalesce({_BEYOND_SQL.format(v="sell_price", q="sell")}, false) AS sell_outlier
    FROM price_fact JOIN (
        SELECT type_id, quantile_cont(buy_price, [0.25, 0.75]) AS buy, quantile_cont(sell_price, [0.25, 0.75]) AS sell
        FROM price_fact GROUP BY type_id) USING (type_id)"""


def approx_fences_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's IQR fences for buy and sell prices from approximate quartiles."""
    prices = unpivot_values(
        read_table(spark, data_dir, "price_fact"),
        ["type_id"],
        PRICE_COLUMNS,
        "price_column",
    )
    return approximate_group_fences(prices, ["type_id", "price_column"])


def iterated_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's buy price range after trimming outliers until convergence.

    Trimming is repeated because extreme outliers widen the initial IQR fences.
    """
    prices = (
        read_table(spark, data_dir, "price_fact")
        .selectExpr("type_id", "buy_price AS value")
        .dropna()
    )
    return trim_outliers_iteratively(prices, ["type_id"]).selectExpr(
        "type_id",
        "removals AS rounds",
        "kept",
        "total - kept AS removed",
        "least AS min_buy",
        "greatest AS max_buy",
    )


ITERATED_OUTLIER_FENCES_SQL = f"""
    WITH RECURSIVE trimmed AS (
        SELECT type_id, 0 AS removals, list(buy_price) AS prices, count(*) AS total
        FROM price_fact WHERE buy_price IS NOT NULL GROUP BY type_id
        UNION ALL
        SELECT type_id, removals + 1, [v FOR v IN prices IF NOT {_BEYOND_SQL.format(v="v", q="q")}] AS inside, total
        FROM (SELECT *, list_aggregate(prices, 'quantile_cont', [0.25, 0.75]) AS q FROM trimmed)
        WHERE len(inside) < len(prices))
    SELECT type_id, removals AS rounds, len(prices) AS kept, total - kept AS removed,
        list_min(prices) AS min_buy, list_max(prices) AS max_buy
    FROM trimmed QUALIFY removals = max(removals) OVER (PARTITION BY type_id)"""

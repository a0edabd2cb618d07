"""Incremental crawl state: find each feed's pending days and advance its cursor."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    lag,
    lit,
    sequence,
    when,
)

from starclean.domain import CRAWL_END, CRAWL_START
from starclean.functions.dates import format_day, parse_day
from starclean.schemas import FEED_DAY_KEY


def _with_first_pending(cursors_df: DataFrame, start: date) -> DataFrame:
    return cursors_df.withColumn(
        "first_pending",
        coalesce(date_add(parse_day("last_crawled_date"), 1), lit(start)),
    )


def get_pending_days(
    cursors_df: DataFrame, start: date = CRAWL_START, end: date = CRAWL_END
) -> DataFrame:
    """Return each feed's days after its cursor through ``end``. A feed without a cursor begins at ``start``."""
    pending_feeds_df = _with_first_pending(cursors_df, start).filter(
        col("first_pending") <= lit(end)
    )
    days_df = pending_feeds_df.select(
        "feed_id", explode(sequence("first_pending", lit(end))).alias("day")
    )
    return days_df.select("feed_id", format_day(col("day")).alias("date"))


def exclude_days(days_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``days_df`` whose feed and date do not appear in ``excluded_df``."""
    return days_df.join(
        excluded_df.select(*FEED_DAY_KEY).distinct(), list(FEED_DAY_KEY), "left_anti"
    )


def advance_cursors(
    cursors_df: DataFrame,
    missing_df: DataFrame,
    start: date = CRAWL_START,
    end: date = CRAWL_END,
) -> DataFrame:
    """Advance each cursor to the day before the feed's first pending day in ``missing_df``, or to ``end`` if none.

    Stopping the cursor before a gap makes the next crawl retry the failed day.
    """
    gaps_df = missing_df.groupBy("feed_id").agg(
        F.min(parse_day("date")).alias("first_gap"), count("*").alias("gaps")
    )
    last_complete_day = coalesce(date_sub("first_gap", 1), lit(end))
    new_cursor = when(
        last_complete_day >= col("first_pending"), format_day(last_complete_day)
    ).otherwise(col("last_crawled_date"))
    return (
        _with_first_pending(cursors_df, start)
        .join(gaps_df, "feed_id", "left")
        .withColumn("new_cursor", new_cursor)
        .selectExpr(
            "feed_id",
            "last_crawled_date AS old_cursor",
            "new_cursor",
            "coalesce(gaps, 0) AS missing_days",
        )
    )


def find_archive_gaps(
    cursors_df: DataFrame, archive_df: DataFrame, start: date = CRAWL_START
) -> DataFrame:
    """Return the date ranges missing from the archive, from ``start`` through each feed's cursor.

    A gap lies between two non-consecutive archived days; the day after the cursor is a sentinel that closes
    the last gap. Days are deduplicated first, so a feed's window partition has at most one row per day.
    """
    crawled_df = cursors_df.select(
        "feed_id", parse_day("last_crawled_date").alias("cursor")
    ).filter("cursor IS NOT NULL")
    archived_days_df = (
        archive_df.select(*FEED_DAY_KEY)
        .distinct()
        .select("feed_id", parse_day("date").alias("day"))
    )
    in_range_df = archived_days_df.join(crawled_df, "feed_id").filter(
        col("day").between(lit(start), col("cursor"))
    )
    days_df = in_range_df.select("feed_id", "day").union(
        crawled_df.select("feed_id", date_add("cursor", 1))
    )
    prev_day = lag("day").over(Window.partitionBy("feed_id").orderBy("day"))
    gaps_df = days_df.withColumn(
        "first_day", coalesce(date_add(prev_day, 1), lit(start))
    ).filter("first_day < day")
    return gaps_df.select(
        "feed_id",
        format_day(col("first_day")).alias("first_date"),
        format_day(date_sub("day", 1)).alias("last_date"),
        expr("bigint(datediff(day, first_day)) AS missing_days"),
    )

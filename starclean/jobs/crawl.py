"""Crawl ingestion: archive landed daily responses and advance the feed cursors."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starclean.domain import CRAWL_END, CRAWL_START
from starclean.operators.crawl import advance_cursors, get_pending_days, exclude_days
from starclean.operators.dimensions import upsert
from starclean.operators.documents import (
    FETCH_ORDER,
    get_latest_valid_responses,
    quote_count,
)
from starclean.operators.joins import lookup_join
from starclean.operators.staging import repartition_small_scan, stage, store
from starclean.schemas import FEED_DAY_KEY
from starclean.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MISSING_DAYS = "missing_days"


class CrawlReport(NamedTuple):
    days_archived: int
    days_missing: int


def run_crawl_ingest(
    warehouse: Warehouse, start: date = CRAWL_START, end: date = CRAWL_END
) -> CrawlReport:
    """Archive one document for each pending day with a valid response, then save the updated cursors.

    The archive and cursor tables are copies in the output directory, initialized from the raw tables.
    New feeds in the raw cursor table are also picked up. Pending days that still have no document are
    written to ``missing_days``. Days already in the archive are skipped, so a run that failed before
    saving the cursors is safe to retry.
    """
    archive_table = warehouse.table("quote_archive")
    if not archive_table.exists():
        archive_table.replace(
            warehouse.raw("quote_archive").selectExpr(
                "*", "CAST(NULL AS timestamp_ntz) AS fetched_at"
            )
        )
    cursors_df = warehouse.settled(warehouse.raw("crawl_cursor"))
    cursor_table = warehouse.table("crawl_cursor")
    if cursor_table.exists():
        cursors_df = upsert(cursors_df, cursor_table.read(), ["feed_id"])

    pending_days = stage(
        exclude_days(get_pending_days(cursors_df, start, end), archive_table.read())
    )
    landed_df = repartition_small_scan(
        warehouse.raw("landed_responses").filter("status = 200")
    )
    responses_df = lookup_join(
        landed_df, pending_days, FEED_DAY_KEY, "left_semi", spread_by=FETCH_ORDER
    )
    documents_df = store(
        get_latest_valid_responses(responses_df).select(
            *FEED_DAY_KEY, "data", "fetched_at"
        )
    )

    missing_days_table = warehouse.table(MISSING_DAYS)
    report = CrawlReport(
        archive_table.append(documents_df),
        missing_days_table.replace(exclude_days(pending_days.frame, documents_df)),
    )
    store_cursors(
        warehouse, advance_cursors(cursors_df, missing_days_table.read(), start, end)
    )
    log.info("archived %d days; %d pending days have no usable response", *report)
    return report


def store_cursors(warehouse: Warehouse, cursors_df: DataFrame) -> None:
    """Publish the result of ``advance_cursors`` as the cursor table."""
    warehouse.table("crawl_cursor").replace(
        cursors_df.selectExpr("feed_id", "new_cursor AS last_crawled_date")
    )


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Return the document count, quote count and latest fetch time for each feed and day."""
    return (
        archive_df.withColumn("quotes", quote_count())
        .groupBy(*FEED_DAY_KEY)
        .agg(
            count("*").alias("documents"),
            F.sum("quotes").alias("quotes"),
            F.max("fetched_at").alias("fetched_at"),
        )
    )

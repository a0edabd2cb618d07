"""Streaming upserts into keyed tables: products, flattened quotes and load metrics."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from starclean.operators.dimensions import upsert
from starclean.operators.documents import (
    FETCH_ORDER,
    flatten_quotes,
    get_latest_valid_responses,
)
from starclean.operators.history import SNAPSHOT_KEY
from starclean.operators.joins import lookup_join
from starclean.operators.staging import stage
from starclean.operators.versions import get_latest_records
from starclean.schemas import FEED_DAY_KEY, FLAT_QUOTES_SCHEMA
from starclean.session import override_conf
from starclean.sources.tables import partition_by_feed_day
from starclean.sources.warehouse import Warehouse
from starclean.streaming.sources import EVERY_MINUTE, Trigger, for_each_batch

CURRENT_TYPES = "type_dim_current"
CURRENT_QUOTES = "quotes_current"
LOAD_METRICS = "load_metrics"
LOAD_METRICS_SCHEMA = {
    "source_id": "bigint",
    "load_day": "date",
    "row_count": "bigint",
    "incomplete": "bigint",
    "earliest": "timestamp_ntz",
    "latest": "timestamp_ntz",
}

_IDS_PER_PARTITION = 1_000_000
_STATE_STORE_PARTITIONS = 4


def start_type_upserts(
    warehouse: Warehouse, deliveries: DataFrame, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Upsert each product's latest record into ``type_dim_current``. Older records that arrive late are ignored."""
    table = warehouse.table(CURRENT_TYPES, f"id div {_IDS_PER_PARTITION}")

    def upsert_batch(batch_df: DataFrame) -> None:
        table.merge(
            batch_df,
            lambda existing_df, updates_df: get_latest_records(
                existing_df.unionByName(updates_df), ["id"], SNAPSHOT_KEY
            ),
        )

    return trigger.start(
        for_each_batch(deliveries, upsert_batch), warehouse, CURRENT_TYPES
    )


def start_quote_ingest(
    warehouse: Warehouse, responses: DataFrame, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain the flattened quotes from each feed day's latest valid response in ``quotes_current``.

    The latest responses are stored in a separate table, because a response without quotes must still
    supersede an older one that arrives later. That table is written first and the batch's days are
    rebuilt from it, so a replay recovers from a failure between the two writes.
    """
    partition_by = partition_by_feed_day(warehouse.spark)
    responses_table = warehouse.table("responses_current", partition_by)
    quotes_table = warehouse.table(CURRENT_QUOTES, partition_by)

    def overwrite_feed_days(batch_df: DataFrame) -> None:
        staged_responses = stage(
            get_latest_valid_responses(batch_df).select(
                *FEED_DAY_KEY, *FETCH_ORDER, "data"
            )
        )
        if staged_responses.rows == 0:
            return
        responses_table.merge(
            staged_responses.frame,
            lambda existing_df, updates_df: get_latest_records(
                existing_df.unionByName(updates_df), FEED_DAY_KEY, FETCH_ORDER
            ),
        )
        feed_days = staged_responses.narrowed(lambda df: df.select(*FEED_DAY_KEY))
        affected_partitions = responses_table.partition_sizes(feed_days.frame)
        quotes_df = flatten_quotes(
            lookup_join(
                responses_table.read(affected_partitions),
                feed_days,
                FEED_DAY_KEY,
                "left_semi",
                spread_by=FEED_DAY_KEY,
            )
        )
        if quotes_table.exists():
            affected_partitions = quotes_table.partition_sizes(feed_days.frame)
            quotes_df = quotes_df.unionByName(
                lookup_join(
                    quotes_table.read(affected_partitions),
                    feed_days,
                    FEED_DAY_KEY,
                    "left_anti",
                    spread_by=[*FLAT_QUOTES_SCHEMA],
                )
            )
        quotes_table.replace_partitions(quotes_df, affected_partitions)

    return trigger.start(
        for_each_batch(responses, overwrite_feed_days), warehouse, CURRENT_QUOTES
    )


def load_metrics(facts: DataFrame) -> DataFrame:
    """Compute the row count, incomplete row count and time range per source and recording day."""
    agg_exprs = (
        "count(*) AS row_count",
        "count_if(buy_price IS NULL OR sell_price IS NULL) AS incomplete",
        "min(recorded_at) AS earliest",
        "max(recorded_at) AS latest",
    )
    timestamped_df = facts.filter("recorded_at IS NOT NULL")
    return timestamped_df.groupBy(
        "source_id", expr("date(recorded_at) AS load_day")
    ).agg(*map(expr, agg_exprs))


def start_load_metrics(
    warehouse: Warehouse, facts: DataFrame, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain the ``load_metrics`` table with a streaming aggregation.

    No watermark is set, because late rows must never be dropped. The state is one small row
    per source and day.
    """
    table = warehouse.table(LOAD_METRICS)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        staged_metrics = stage(batch_df)
        if staged_metrics.rows:
            table.merge(
                staged_metrics.frame, partial(upsert, keys=["source_id", "load_day"])
            )

    writer = (
        load_metrics(facts).writeStream.outputMode("update").foreachBatch(upsert_batch)
    )
    # Spark creates one state store per shuffle partition at startup and commits each after every batch.
    with override_conf(
        facts.sparkSession, "spark.sql.shuffle.partitions", _STATE_STORE_PARTITIONS
    ):
        return trigger.start(writer, warehouse, LOAD_METRICS)

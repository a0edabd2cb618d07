"""Streaming queries that maintain the latest version of each quote.

State lives in the published table rather than Spark's state store, so late rows are never dropped,
state grows only on shared storage, and replaying a batch is idempotent.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from starclean.domain import INITIAL_WATERMARK, STREAM_JOB
from starclean.jobs.dimensions import refresh_dimensions
from starclean.jobs.fact_table import CLEAN_FACTS, upsert_newest
from starclean.jobs.layers import Layer, layer_in
from starclean.operators.facts import (
    SOFT_DELETE_COLUMNS,
    is_after_watermark,
    drop_incomplete,
    get_max_recorded_at,
)
from starclean.operators.remap import Mappings, split_saved_mappings
from starclean.session import run_concurrently
from starclean.sources.database import Database
from starclean.sources.marks import DatabaseWatermarks, WatermarkTable
from starclean.sources.tables import partition_by_quote_time
from starclean.sources.warehouse import Warehouse
from starclean.streaming.sources import (
    EVERY_MINUTE,
    Trigger,
    get_or_init_state,
    for_each_batch,
    read_landing_batch,
)

RECENT_FACTS = "price_fact_recent"

StartPosition = Literal["earliest", "latest"]


@dataclass(frozen=True)
class FactCleaner:
    """Micro-batch handler that cleans facts, merges them into the clean table and advances the watermark.

    By default, IDs are remapped using the saved mappings. With ``clean_all``, both dimensions are
    refreshed first to produce new mappings, and ``merge_types`` then also merges duplicate products.
    Mapping changes are applied to stored facts. If a change reverts a merge, the quotes lost to
    deduplication are reloaded from ``landing`` (the stream's input directory) if set, and otherwise
    from the raw fact table. If ``target`` is set, the clean tables and watermark are stored there.
    """

    warehouse: Warehouse
    clean_all: bool = False
    merge_types: bool = False
    job_name: str = STREAM_JOB
    landing: str | None = None
    target: Database | None = None

    @property
    def layer(self) -> Layer:
        return layer_in(self.warehouse, self.target)

    def __call__(self, batch_df: DataFrame) -> None:
        complete_df = _get_latest_complete_facts(batch_df)
        mappings, max_recorded_at = run_concurrently(
            batch_df.sparkSession,
            self._mappings,
            partial(get_max_recorded_at, complete_df),
        )
        self.layer.merge(complete_df, mappings, self._history)
        self.layer.marks.advance([self.job_name], max_recorded_at)

    def _mappings(self) -> Mappings:
        if self.clean_all:
            return refresh_dimensions(
                self.warehouse, self.merge_types, one_row_per_id=True
            )
        return split_saved_mappings(self.warehouse.raw("id_mapping"))

    def _history(self) -> DataFrame:
        if self.landing is None:
            return _get_latest_complete_facts(self.warehouse.raw("price_fact"))
        return _get_latest_complete_facts(
            read_landing_batch(self.warehouse.spark, self.landing, "price_fact")
        )


def _get_latest_complete_facts(facts: DataFrame) -> DataFrame:
    """Drop incomplete rows and reset the soft-delete flags.

    This must run before deduplication, or the result would depend on batch boundaries.
    """
    return drop_incomplete(facts).withColumns(
        {flag: lit(0) for flag in SOFT_DELETE_COLUMNS}
    )


def start_fact_stream(
    cleaner: FactCleaner, facts: DataFrame, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Start a query that updates the clean fact table from a stream of raw facts."""
    return trigger.start(for_each_batch(facts, cleaner), cleaner.warehouse, CLEAN_FACTS)


def start_table_poll(
    cleaner: FactCleaner,
    trigger: Trigger = EVERY_MINUTE,
    start: StartPosition = "earliest",
    lookback: timedelta = timedelta(0),
) -> StreamingQuery:
    """Start a query that polls the raw fact table to update the clean facts, for non-streaming sources.

    Each trigger reads facts recorded after the job's watermark; the filter is pushed down to database
    sources. Late-arriving facts are picked up only within ``lookback``. Nothing is published if a
    poll finds no new data.
    """
    warehouse = cleaner.warehouse
    watermarks = cleaner.layer.marks
    _initialize_watermark(warehouse, watermarks, cleaner.job_name, start)

    def poll(_batch_df: DataFrame, _batch_id: int) -> None:
        since = watermarks.get(cleaner.job_name) - lookback
        incremental_df = warehouse.facts_since(since).filter(is_after_watermark(since))
        if not incremental_df.isEmpty():
            cleaner(incremental_df)

    rate_stream = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return trigger.start(
        rate_stream.writeStream.foreachBatch(poll), warehouse, f"{CLEAN_FACTS}_poll"
    )


def start_from_watermark(
    warehouse: Warehouse,
    facts: DataFrame,
    trigger: Trigger = EVERY_MINUTE,
    start: StartPosition = "earliest",
    job_name: str = STREAM_JOB,
) -> StreamingQuery:
    """Start a query that upserts the latest complete version of each quote into ``price_fact_recent``.

    Only rows recorded after the job's watermark as of the first run are included. The stored
    watermark advances with every publish, but the filter keeps the initial value so that a restart
    does not drop out-of-order rows.
    """
    init_watermark = partial(
        _initialize_watermark, warehouse, warehouse.marks, job_name, start
    )
    starting_watermark = get_or_init_state(
        warehouse, RECENT_FACTS, lambda: init_watermark().isoformat()
    )
    table = warehouse.table(RECENT_FACTS, partition_by_quote_time(warehouse.spark))

    def upsert_batch(batch_df: DataFrame) -> None:
        upsert_newest(table, batch_df)
        warehouse.marks.advance([job_name], get_max_recorded_at(batch_df))

    eligible_df = drop_incomplete(facts).filter(
        is_after_watermark(datetime.fromisoformat(starting_watermark))
    )
    return trigger.start(
        for_each_batch(eligible_df, upsert_batch), warehouse, RECENT_FACTS
    )


def _initialize_watermark(
    warehouse: Warehouse,
    marks: WatermarkTable | DatabaseWatermarks,
    job_name: str,
    start: StartPosition,
) -> datetime:
    """Return the job's stored watermark, initializing and saving it if missing.

    With "earliest", a new watermark precedes all raw facts. With "latest", it is their maximum
    recorded time, if any.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    watermark = marks.stored(job_name)
    if watermark is None:
        watermark = (
            get_max_recorded_at(warehouse.raw("price_fact"))
            if start == "latest"
            else None
        ) or INITIAL_WATERMARK
        marks.advance([job_name], watermark)
    return watermark

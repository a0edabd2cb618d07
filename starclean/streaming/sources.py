"""Streaming sources, triggers and micro-batch helpers."""

import json
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starclean.schemas import TABLE_SCHEMAS, to_ddl
from starclean.sources.files import Folder
from starclean.sources.raw import table_path
from starclean.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Trigger:
    """Trigger at a fixed interval or, with ``until_caught_up``, process all available data and stop."""

    interval_seconds: int = 60
    until_caught_up: bool = False

    def start(
        self, writer: DataStreamWriter, warehouse: Warehouse, name: str
    ) -> StreamingQuery:
        """Start a streaming query checkpointed under ``name``, so it resumes where it stopped."""
        writer = writer.option("checkpointLocation", warehouse.path(f"progress/{name}"))
        if self.until_caught_up:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{self.interval_seconds} seconds").start()


EVERY_MINUTE = Trigger()
CATCH_UP = Trigger(until_caught_up=True)


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder and its subfolders, using the table's declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def read_landing_batch(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read all files currently in a landing folder as a batch DataFrame."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
        str(folder), recursiveFileLookup=True
    )


def read_backfill_stream(
    warehouse: Warehouse, table: str, num_batches: int = 3
) -> DataFrame:
    """Stream a whole raw table in roughly ``num_batches`` micro-batches, to backfill through a streaming job.

    A table with enough files is streamed in place. Otherwise it is copied once into more files,
    partitioned by row hash, so the batches are not ordered by time or key.
    """
    spark, df = warehouse.spark, warehouse.raw(table)

    def write_partitioned_copy() -> str:
        copy_path = warehouse.path(f"backfill/{table}-{uuid.uuid4().hex}")
        bucketed_df = df.withColumn(
            "delivery", pmod(xxhash64(*df.columns), lit(num_batches))
        )
        bucketed_df.write.partitionBy("delivery").parquet(copy_path)
        return copy_path

    folder = table_path(warehouse.source, table)
    files = df.inputFiles()
    if len(files) < num_batches:
        folder = get_or_init_state(
            warehouse, f"{table}_backfill", write_partitioned_copy
        )
        files = spark.read.schema(df.schema).parquet(folder).inputFiles()
    return read_landing_stream(
        spark, folder, table, max(math.ceil(len(files) / num_batches), 1)
    )


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that passes each non-empty micro-batch to ``handler``, which must be idempotent on replay."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if not batch_df.isEmpty():
            handler(batch_df)

    return stream_df.writeStream.foreachBatch(process_batch)


def get_or_init_state(
    warehouse: Warehouse, name: str, initializer: Callable[[], Any]
) -> Any:
    """Return a stream's JSON state, computing it on the first run and persisting it across restarts."""
    folder = Folder(warehouse.spark, warehouse.path("progress"))
    filename = f"{name}.json"
    if not folder.has(filename):
        folder.create_text(filename, json.dumps(initializer()))
    return json.loads(folder.read_text(filename))

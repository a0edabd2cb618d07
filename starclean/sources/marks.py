"""Watermarks that track the latest ``recorded_at`` processed by each job."""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, when

from starclean.domain import INITIAL_WATERMARK
from starclean.functions.dates import timestamp_ntz_literal
from starclean.operators.staging import create_literal_df, materialize
from starclean.schemas import TABLE_SCHEMAS
from starclean.sources.database import Database, timestamp_literal_sql
from starclean.sources.tables import StoredTable

WATERMARK_TABLE = "etl_checkpoint"

# All jobs share the table, so a write is retried when it conflicts with a concurrent update.
_MAX_ATTEMPTS = 5


def get_stored_watermark(watermarks_df: DataFrame, job: str) -> datetime | None:
    """Return the job's watermark, or None if it is missing or null. Job names are case-sensitive."""
    row = watermarks_df.filter(col("job_name") == job).select("last_run").first()
    return row and row.last_run


def get_watermark_or_default(watermarks_df: DataFrame, job: str) -> datetime:
    """Return the job's watermark, falling back to ``INITIAL_WATERMARK``."""
    return get_stored_watermark(watermarks_df, job) or INITIAL_WATERMARK


class WatermarkTable:
    """Watermark storage for all jobs. The table is created when the first watermark is saved."""

    def __init__(self, table: StoredTable):
        self._table = table

    def read(self) -> DataFrame:
        return self._table.read() if self._table.exists() else self._rows([])

    def _rows(self, jobs: Sequence[str]) -> DataFrame:
        return create_literal_df(
            self._table.spark,
            [(job, None) for job in jobs],
            TABLE_SCHEMAS[WATERMARK_TABLE],
        )

    def stored(self, job: str) -> datetime | None:
        return (
            get_stored_watermark(self._table.read(), job)
            if self._table.exists()
            else None
        )

    def get(self, job: str) -> datetime:
        return self.stored(job) or INITIAL_WATERMARK

    def advance(self, jobs: Sequence[str], new_watermark: datetime | None) -> None:
        """Advance the jobs' watermarks to ``new_watermark``. Watermarks never decrease; other jobs are unaffected."""
        if all(
            (watermark := self.stored(job))
            and watermark >= (new_watermark or watermark)
            for job in jobs
        ):
            return
        current = coalesce("last_run", timestamp_ntz_literal(INITIAL_WATERMARK))
        updated = (
            current
            if new_watermark is None
            else greatest(current, timestamp_ntz_literal(new_watermark))
        )
        last_run = when(col("job_name").isin(*jobs), updated).otherwise(col("last_run"))
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            read_version = self._table.version()
            watermarks_df = (
                self.read()
                .union(self._rows(jobs))
                .groupBy("job_name")
                .agg(F.max("last_run").alias("last_run"))
            )
            try:
                with self._table.draft(watermarks_df.withColumn("last_run", last_run)):
                    if self._table.version() != read_version:
                        raise FileExistsError("another job saved its mark meanwhile")
                return
            except FileExistsError:
                if not attempts_left:
                    raise


class DatabaseWatermarks:
    """Database-backed watermark storage. Each job writes only its own row, so jobs can update concurrently."""

    def __init__(self, spark: SparkSession, database: Database):
        self._spark = spark
        self._database = database

    def stored(self, job: str) -> datetime | None:
        return (
            get_stored_watermark(self._rows(), job)
            if self._database.has_table(self._spark, WATERMARK_TABLE)
            else None
        )

    def get(self, job: str) -> datetime:
        return self.stored(job) or INITIAL_WATERMARK

    def _rows(self) -> DataFrame:
        """Materialize the table so job names are compared in Spark; some databases cannot compare long text types."""
        return materialize(
            self._database.read(
                self._spark, WATERMARK_TABLE, TABLE_SCHEMAS[WATERMARK_TABLE]
            )
        )

    def advance(self, jobs: Sequence[str], new_watermark: datetime | None) -> None:
        """Advance the jobs' watermarks to ``new_watermark``, creating the table and rows if they are missing."""
        initial_df = create_literal_df(
            self._spark,
            [(job, INITIAL_WATERMARK) for job in jobs],
            TABLE_SCHEMAS[WATERMARK_TABLE],
        )
        self._database.create_if_missing(initial_df, WATERMARK_TABLE)
        missing_df = initial_df.join(self._rows(), "job_name", "left_anti")
        if not missing_df.isEmpty():
            self._database.write(missing_df, WATERMARK_TABLE, "append")
        quoted_cols = self._database.identifiers(self._spark, WATERMARK_TABLE)
        watermark_literal = timestamp_literal_sql(new_watermark or INITIAL_WATERMARK)
        table = self._database.qualified(WATERMARK_TABLE)
        job_name_col = quoted_cols["job_name"]
        last_run_col = quoted_cols["last_run"]
        update_sql = f"""UPDATE {table} SET {last_run_col} = {watermark_literal}
            WHERE {job_name_col} LIKE ? ESCAPE '!' AND ({last_run_col} IS NULL OR {last_run_col} < {watermark_literal})"""
        for job in jobs:
            self._database.execute(
                self._spark, update_sql, re.sub("[!%_]", r"!\g<0>", job)
            )

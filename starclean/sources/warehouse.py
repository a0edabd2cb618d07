"""Access to a job's raw source tables and output tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from starclean.domain import DEFAULT_MATCH_RULES
from starclean.operators.conform import conform_to_schema
from starclean.operators.facts import is_in_lookback_window
from starclean.operators.staging import create_literal_df, store
from starclean.schemas import TABLE_SCHEMAS
from starclean.session import new_scratch_path
from starclean.sources.database import Database
from starclean.sources.files import Folder
from starclean.sources.formats import PARQUET, FileFormat
from starclean.sources.marks import WATERMARK_TABLE, WatermarkTable
from starclean.sources.raw import read_table, table_path
from starclean.sources.snapshots import SnapshotStore
from starclean.sources.tables import Partitioning, StoredTable

# Optional control tables and the default rows to use when they are missing.
_OPTIONAL_TABLES = {
    "match_rules": DEFAULT_MATCH_RULES,
    "id_mapping": (),
    WATERMARK_TABLE: (),
}


class Warehouse:
    """Read-only raw tables in a folder or database, plus an output folder for all writes.

    ``output_dir`` defaults to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, source: str | Database, output_dir: str | None = None
    ):
        self.spark = spark
        self.source = source
        self.output_dir = str(
            output_dir or new_scratch_path(spark, "warehouse")
        ).rstrip("/")

    def has_raw(self, name: str) -> bool:
        if isinstance(self.source, Database):
            return self.source.has_table(self.spark, name)
        return Folder(self.spark, table_path(self.source, name)).has("")

    def raw(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema, adding any missing flag columns to facts."""
        if name in _OPTIONAL_TABLES and not self.has_raw(name):
            return create_literal_df(
                self.spark, _OPTIONAL_TABLES[name], TABLE_SCHEMAS[name]
            )
        if isinstance(self.source, Database):
            return self.source.read(self.spark, name, TABLE_SCHEMAS[name])
        df = read_table(self.spark, self.source, name)
        if "is_deleted" not in df.columns:
            return df
        source_columns = {
            column.lower()
            for column in self.spark.read.parquet(table_path(self.source, name)).columns
        }
        return conform_to_schema(
            df.select(*(column for column in df.columns if column in source_columns)),
            TABLE_SCHEMAS[name],
        )

    def facts_since(self, start_time: datetime) -> DataFrame:
        """Return a repeatable read of raw facts recorded at or after ``start_time``, using predicate pushdown."""
        if isinstance(self.source, Database):
            return store(
                self.source.read(
                    self.spark,
                    "price_fact",
                    TABLE_SCHEMAS["price_fact"],
                    ("recorded_at", start_time),
                )
            )
        return self.raw("price_fact").filter(
            is_in_lookback_window(start_time, timedelta(0))
        )

    def settled(self, raw_df: DataFrame) -> DataFrame:
        """Materialize a live database read so every scan returns the same rows. File reads are already repeatable."""
        return store(raw_df) if isinstance(self.source, Database) else raw_df

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def table(
        self,
        name: str,
        partition_by: Partitioning | str | None = None,
        file_format: FileFormat = PARQUET,
    ) -> StoredTable:
        """Return a handle to a table in the output folder. The table need not exist yet."""
        return StoredTable(self.spark, self.path(name), partition_by, file_format)

    def current(self, name: str) -> DataFrame:
        """Read the writable copy of a raw table, falling back to the raw table if there is none."""
        table = self.table(name)
        return table.read() if table.exists() else self.settled(self.raw(name))

    def writable_copy(self, name: str) -> StoredTable:
        """Return the writable copy of a raw table, creating it on first use."""
        table = self.table(name)
        if not table.exists():
            table.replace(self.raw(name))
        return table

    def publish(
        self, name: str, df: DataFrame, expected_rows: int | None = None
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        table = self.table(name)
        table.replace(df, expected_rows)
        return table.read()

    def adopt_raw_marks(self) -> None:
        """Seed the watermarks from the raw watermark table, unless the output folder already has its own."""
        self.writable_copy(WATERMARK_TABLE)

    @property
    def marks(self) -> WatermarkTable:
        return WatermarkTable(self.table(WATERMARK_TABLE))

    @property
    def snapshots(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.path("snapshots"))

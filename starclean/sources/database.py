"""Read and write relational database tables over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, raise_error, when

from starclean.errors import RowCountMismatchError, SchemaMismatchError
from starclean.operators.conform import detect_schema_drift, conform_to_schema
from starclean.schemas import TableSchema
from starclean.session import is_local, new_scratch_path

_ROWS_PER_CALL = 10_000
_LOAD_ATTEMPTS = 3
_UTC = "Z"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and table operations. ``options`` are passed to Spark's JDBC source.

    ``readers`` and ``writers`` limit a job's concurrent connections. ``table_names`` maps logical
    table names to physical names where they differ. ``driver_class`` specifies the JDBC driver
    when it cannot be inferred from the URL.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    schema: str | None = None
    readers: int = 8
    writers: int = 8
    table_names: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    driver_class: str | None = None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database. It opens no port, so only a local session can use it."""
        db_uri = urlparse(new_scratch_path(spark, "database"))
        if not is_local(spark) or db_uri.scheme not in ("", "file"):
            raise RuntimeError(
                "an embedded database cannot serve a cluster; name a database that executors can reach"
            )
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{db_uri.path}.log"
        )
        return cls(f"jdbc:derby:{db_uri.path};create=true", writers=4)

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Check the catalog for the table. Unlike a trial read, this cannot mistake an outage for a missing table."""
        schema, _, name = self.qualified(table).rpartition(".")
        with self._transaction(spark) as connection:
            metadata = connection.getMetaData()
            case_funcs = (str, str.upper, str.lower)
            return any(
                metadata.getTables(None, func(schema) or None, func(name), None).next()
                for func in case_funcs
            )

    def identifiers(self, spark: SparkSession, table: str) -> dict[str, str]:
        """Map each lowercase column name to its quoted SQL identifier."""
        with self._transaction(spark) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString().strip()
        return {
            name.lower(): f"{quote}{name}{quote}"
            for name in self._columns(spark, table)
        }

    def read(
        self,
        spark: SparkSession,
        table: str,
        schema: TableSchema | None = None,
        since: tuple[str, datetime] | None = None,
    ) -> DataFrame:
        """Read a table, conforming it to ``schema`` if given. Filters are pushed down to the database.

        ``since`` is a (column, inclusive start time) pair, evaluated in the database regardless of the
        JVM time zone. Tables with an ``id`` are read in parallel, partitioned over the selected ID range.
        """
        quoted_cols = self.identifiers(spark, table)
        relation = self.qualified(table)
        if since:
            relation = f"(SELECT * FROM {relation} WHERE {quoted_cols[since[0]]} >= {timestamp_literal_sql(since[1])}) recent"
        reader = self._reader(spark, relation)
        if "id" in quoted_cols:
            min_id, max_id = self._select(
                spark,
                "MIN({id}) AS low, MAX({id}) AS high".format(**quoted_cols),
                relation,
            )
            if min_id is not None:
                partition_options = {
                    "lowerBound": int(min_id),
                    "upperBound": int(max_id),
                    "numPartitions": self.readers,
                }
                reader = reader.options(partitionColumn="id", **partition_options)
        df = reader.load()
        df = _convert_time_zone(df, _UTC, self._shifting_zone(spark))
        return conform_to_schema(df, schema) if schema else df

    def write(
        self,
        df: DataFrame,
        table: str,
        mode: Literal["overwrite", "append"] = "overwrite",
    ) -> int:
        """Overwrite the table, or append to it in one transaction, and return the number of rows written.

        Overwriting drops the table first. Use ``publish`` if the table is in use or ``df`` reads from it.
        """
        if mode not in ("overwrite", "append"):
            raise ValueError(f"the mode must be 'overwrite' or 'append', not {mode!r}")
        if mode == "overwrite":
            return self._load(df, table)
        with self._staged(self._fitted(df, table)) as (staging_table, row_count):
            self.execute(df.sparkSession, self._copying(staging_table, table))
        return row_count

    def publish(self, df: DataFrame, table: str) -> int:
        """Replace a table's rows in one transaction, preserving its keys and grants, and return the row count.

        The table is left unchanged on empty input, a schema mismatch, a row count mismatch or a failed write.
        """
        with self._staged(self._fitted(df, table)) as (staging_table, row_count):
            if row_count:
                with self._transaction(df.sparkSession) as connection:
                    statement = connection.createStatement()
                    statement.execute(f"DELETE FROM {self.qualified(table)}")
                    statement.execute(self._copying(staging_table, table))
                    result_set = statement.executeQuery(
                        f"SELECT COUNT(*) FROM {self.qualified(table)}"
                    )
                    if not result_set.next() or result_set.getLong(1) != row_count:
                        raise RowCountMismatchError(
                            f"{table} would have {result_set.getLong(1)} rows, not {row_count}"
                        )
        return row_count

    def exchange(
        self, deletes_df: DataFrame, inserts_df: DataFrame, table: str
    ) -> None:
        """Delete the rows whose ``id`` is in ``deletes_df`` and insert ``inserts_df``, in one transaction."""
        spark = inserts_df.sparkSession
        with self._staged(self._fitted(inserts_df, table)) as (
            inserts_table,
            _,
        ), self._staged(deletes_df) as (deletes_table, delete_count):
            target_id_col, delete_id_col = (
                self.identifiers(spark, name)["id"] for name in (table, deletes_table)
            )
            self.execute(
                spark,
                f"CREATE UNIQUE INDEX {deletes_table}_id ON {self.qualified(deletes_table)} ({delete_id_col})",
            )
            with self._transaction(spark) as connection:
                if delete_count:
                    ids_sql = (
                        f"SELECT {delete_id_col} FROM {self.qualified(deletes_table)}"
                    )
                    delete_sql = f"DELETE FROM {self.qualified(table)} WHERE {target_id_col} IN ({ids_sql})"
                    connection.createStatement().execute(delete_sql)
                connection.createStatement().execute(
                    self._copying(inserts_table, table)
                )

    def create_if_missing(self, df: DataFrame, table: str) -> None:
        """Create an empty table with the schema of ``df`` if it does not already exist."""
        self._save(df.limit(0), table, "ignore")

    def execute(self, spark: SparkSession, sql: str, *params: str) -> None:
        """Execute one SQL statement, binding ``params`` to its ``?`` placeholders."""
        with self._transaction(spark) as connection:
            statement = connection.prepareStatement(sql)
            for index, param in enumerate(params, start=1):
                statement.setString(index, param)
            statement.execute()

    def _load(self, df: DataFrame, table: str) -> int:
        """Load a new table in parallel, retrying on a row count mismatch.

        The count is checked because a task lost after its commit is rerun and inserts duplicates.
        """
        expected_count = df.count()
        for _ in range(_LOAD_ATTEMPTS):
            self._save(df, table, "overwrite")
            (loaded_count,) = self._select(
                df.sparkSession, "COUNT(*) AS loaded", self.qualified(table)
            )
            if loaded_count == expected_count:
                return expected_count
        raise RowCountMismatchError(
            f"{loaded_count} rows arrived in {table}, not {expected_count}"
        )

    def _fitted(self, df: DataFrame, table: str) -> DataFrame:
        """Validate and reorder the columns of ``df`` to match the table, creating the table if it is missing."""
        self.create_if_missing(df, table)
        columns = self._columns(df.sparkSession, table)
        if any(drift := detect_schema_drift(df.columns, columns)):
            raise SchemaMismatchError(
                f"the rows for {table} lack the columns {drift.missing} and add {drift.extra}"
            )
        return df.select(*columns)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[tuple[str, int]]:
        """Load ``df`` into a staging table, yield its name and row count, and drop it on exit."""
        spark = df.sparkSession
        staging_table = f"staging_{uuid.uuid4().hex[:16]}"
        try:
            yield staging_table, self._load(df, staging_table)
        finally:
            if self.has_table(spark, staging_table):
                self.execute(spark, f"DROP TABLE {self.qualified(staging_table)}")

    def _copying(self, source: str, target: str) -> str:
        return f"INSERT INTO {self.qualified(target)} SELECT * FROM {self.qualified(source)}"

    def _columns(self, spark: SparkSession, table: str) -> list[str]:
        return self._reader(spark, self.qualified(table)).load().columns

    def qualified(self, table: str) -> str:
        """Return the physical table name, qualified with the database schema if one is set."""
        name = self.table_names.get(table, table)
        return f"{self.schema}.{name}" if self.schema else name

    def _shifting_zone(self, spark: SparkSession) -> str:
        """Return the time zone that JDBC implicitly converts timestamps to on write.

        Except for PostgreSQL, Spark passes ``timestamp_ntz`` values to JDBC as UTC instants, and JDBC
        stores their wall-clock time in the JVM time zone. On a non-UTC JVM this shift must be reversed,
        so timestamp filters can only be pushed down through the ``since`` argument of ``read``.
        """
        if self.url.startswith("jdbc:postgresql"):
            return _UTC
        return spark._jvm.java.time.ZoneId.systemDefault().normalized().getId()

    def _settings(self) -> dict[str, str]:
        base_options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "driver": self.driver_class,
        }
        return {
            name: value
            for name, value in {**base_options, **self.options}.items()
            if value is not None
        }

    def _reader(self, spark: SparkSession, relation: str) -> DataFrameReader:
        reader = spark.read.format("jdbc").options(
            fetchsize=_ROWS_PER_CALL, preferTimestampNTZ=True
        )
        return reader.options(**self._settings(), dbtable=relation)

    def _select(self, spark: SparkSession, aggregates: str, relation: str) -> tuple:
        return (
            self._reader(spark, f"(SELECT {aggregates} FROM {relation}) summary")
            .load()
            .first()
        )

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        tz_adjusted_df = _convert_time_zone(
            df, self._shifting_zone(df.sparkSession), _UTC
        )
        writer = tz_adjusted_df.write.format("jdbc").options(
            batchsize=_ROWS_PER_CALL, numPartitions=self.writers
        )
        writer.options(**self._settings(), dbtable=self.qualified(table)).mode(
            mode
        ).save()

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator:
        """Yield a JDBC connection, committing on success and rolling back on error."""
        if class_name := self._settings().get("driver"):
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                class_name
            )
        properties = spark._jvm.java.util.Properties()
        for name, value in self._settings().items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def timestamp_literal_sql(timestamp: datetime) -> str:
    """Format a naive datetime as a timestamp literal using portable JDBC escape syntax."""
    return f"{{ts '{timestamp.isoformat(' ', 'microseconds')}'}}"


def _convert_time_zone(df: DataFrame, source_tz: str, target_tz: str) -> DataFrame:
    """Convert all ``timestamp_ntz`` columns between time zones. Values in a DST gap of ``source_tz`` raise an error."""

    def convert_column(name: str) -> Column:
        converted = convert_timezone(lit(source_tz), lit(target_tz), name)
        if source_tz == _UTC:
            return converted
        is_nonexistent_time = convert_timezone(
            lit(target_tz), lit(source_tz), converted
        ) != col(name)
        error_expr = raise_error(
            f"{name} has a time that {source_tz} skips; run Java in UTC"
        )
        return when(is_nonexistent_time, error_expr).otherwise(converted)

    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    return (
        df
        if source_tz == target_tz
        else df.withColumns({name: convert_column(name) for name in timestamp_cols})
    )

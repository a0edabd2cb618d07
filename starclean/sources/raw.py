"""Read-only access to raw tables, each stored as a ``<table>.parquet`` file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession

from starclean.schemas import TABLE_SCHEMAS, to_ddl


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema, raising an error if it cannot be read."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
        table_path(data_dir, table)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]

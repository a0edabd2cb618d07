"""Schemas and readers for the corpus tables, each stored as a ``<table>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from starclean.operators.staging import repartition_small_scan
from starclean.sources.raw import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
PAGES_SCHEMA = "page_id bigint, url string, html string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        spark.read.schema(DOCUMENTS_SCHEMA).parquet(table_path(data_dir, "documents"))
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(data_dir, "pages"))

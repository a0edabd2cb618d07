"""Flattens a JSON archive of nested daily documents to CSV."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from starclean.operators.documents import flatten_quotes
from starclean.schemas import TABLE_SCHEMAS, to_ddl
from starclean.sources.files import Folder
from starclean.sources.formats import CSV, JSON_ARRAYS, JSON_LINES

log = logging.getLogger(__name__)

EXPORT_FOLDER = "quotes"


def run_quote_export(
    spark: SparkSession, input_dir: str, output_dir: str, json_arrays: bool = False
) -> DataFrame:
    """Write one CSV row per quote to ``<output_dir>/quotes``, replacing any previous export, and read it back.

    The input is JSON Lines or, with ``json_arrays``, one JSON array per file. Only JSON Lines is
    splittable, so prefer it for large archives. The export is written to a temporary directory and
    renamed on completion. The previous export is kept as ``_replaced-<time>``, which Spark and Arrow
    ignore when reading ``output_dir``.
    """
    json_format = JSON_ARRAYS if json_arrays else JSON_LINES
    quotes_df = flatten_quotes(
        json_format.read(spark, [input_dir], to_ddl(TABLE_SCHEMAS["quote_archive"]))
    )
    output_folder = Folder(spark, output_dir)
    run_timestamp = f"{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
    observation = Observation()
    CSV.writer(quotes_df.observe(observation, expr("count(*) AS rows"))).save(
        f"{output_folder.path}/_unfinished-{run_timestamp}"
    )
    if output_folder.has(EXPORT_FOLDER):
        output_folder.rename(EXPORT_FOLDER, f"_replaced-{run_timestamp}")
    output_folder.rename(f"_unfinished-{run_timestamp}", EXPORT_FOLDER)
    log.info(
        "exported %d quotes to %s/%s",
        observation.get["rows"],
        output_folder.path,
        EXPORT_FOLDER,
    )
    return CSV.read(spark, [f"{output_folder.path}/{EXPORT_FOLDER}"], quotes_df.schema)

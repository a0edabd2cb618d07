"""Post-run check that counts and previews each raw table and its cleaned counterpart."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from starclean.errors import SPARK_ERRORS
from starclean.operators.staging import create_literal_df
from starclean.schemas import CLEANED_TABLES
from starclean.session import run_concurrently
from starclean.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PREVIEW_ROWS = 3
_REPORT_SCHEMA = {
    "table_name": "string",
    "layer": "string",
    "readable": "boolean",
    "row_count": "bigint",
    "first_ids": "string",
}


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by id."""
    return df.orderBy("id").limit(num_rows)


def run_table_check(warehouse: Warehouse) -> DataFrame:
    """Return one row per table with its row count and smallest ids. Unreadable tables are reported without raising."""

    def check_table(
        name: str, layer: str, read_table: Callable[[], DataFrame]
    ) -> tuple:
        try:
            df = read_table()
            row_count = df.count()
            preview_rows = preview(df).collect()
        except (*SPARK_ERRORS, OSError, ValueError) as error:
            log.warning("%s cannot be read: %s", name, error)
            return name, layer, False, None, None
        log.info(
            "%s has %d rows%s",
            name,
            row_count,
            "".join(f"\n  {row.asDict()}" for row in preview_rows),
        )
        return (
            name,
            layer,
            True,
            row_count,
            ",".join(str(row.id) for row in preview_rows),
        )

    checks = []
    for name in CLEANED_TABLES:
        checks.append(partial(check_table, name, "raw", partial(warehouse.raw, name)))
        checks.append(
            partial(
                check_table,
                f"{name}_clean",
                "clean",
                warehouse.table(f"{name}_clean").read,
            )
        )
    return create_literal_df(
        warehouse.spark, run_concurrently(warehouse.spark, *checks), _REPORT_SCHEMA
    )
